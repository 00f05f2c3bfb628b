"""Daily merges: exact after every day, unchanged by a replay, resumed after a stop; derived tables follow quarantined games."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from courtline.functions.records import utc_day
from courtline.plans import ingest
from courtline.sources import feeds
from courtline.streaming import daily


def _rows(df):
    return sorted(map(str, df.collect()))


def _kept_and_quarantined(rows):
    judged = ingest.annotate_box_scores(rows)
    return _rows(ingest.clean_box_scores(rows)), _rows(judged.where("status NOT IN ('latest', 'superseded')").select(*ingest.CLEAN_BOX_COLUMNS, F.col("status").alias("reason")))


def _state(spark, folder, day=None):
    return _rows(daily.table_as_of(spark, folder, day)), _rows(daily.quarantine_as_of(spark, folder, day))


def test_each_day_equals_the_batch_ingest(spark, sf0001, scratch):
    day = F.unix_date(utc_day("loaded_at"))
    raw = feeds.box_scores(spark, sf0001)
    last = raw.select(F.max(day)).first()[0]
    raw = raw.where(day > last - 60).cache()
    days = sorted(r[0] for r in raw.select(day).distinct().collect())[-5:]
    raw = raw.where(day >= days[0])
    for now in days[:3]:
        loaded = raw.where(day <= now)
        assert daily.merge_days(spark, loaded, scratch, runs_between_snapshots=2) == now
        assert _state(spark, scratch) == _kept_and_quarantined(loaded)
    assert daily.finished(spark, f"{scratch}/snapshots") == [days[1]]
    assert daily.merge_days(spark, loaded, scratch) == days[2]  # again: changes nothing
    assert _state(spark, scratch) == _kept_and_quarantined(loaded)
    os.remove(f"{scratch}/changes/through={days[2]}/_SUCCESS")  # as if the last merge had been cut short
    assert _state(spark, scratch) == _kept_and_quarantined(raw.where(day <= days[1]))
    assert daily.merge_days(spark, raw, scratch) == days[-1]  # three days in one run
    for now in days:
        assert _state(spark, scratch, now) == _kept_and_quarantined(raw.where(day <= now))
    kept, held = daily.table_as_of(spark, scratch), daily.quarantine_as_of(spark, scratch)
    assert kept.count() + held.select("game_id", "team_id").distinct().count() == raw.select("game_id", "team_id").distinct().count()


def test_late_rows_release_a_game_and_corrections_replace_rows(spark, scratch):
    """The games are made up for the test."""
    def row(game, team, pts, day):
        values = {"game_id": game, "team_id": team, "pts": pts, "season": "2015-2016", "game_date": "2016-01-02", "loaded_at": dt.datetime(2016, 1, day, 5)}
        return tuple(values.get(f.name) for f in feeds.BOX_SCORES_SCHEMA.fields)

    feed = [row(1, 10, 90, 3), row(2, 12, 70, 3), row(2, 13, 60, 3), row(1, 11, 80, 9), row(2, 12, 71, 5), row(2, 13, 61, 6), row(2, 13, 62, 6), row(2, 13, 63, 8)]
    last = daily.merge_days(spark, spark.createDataFrame(feed, feeds.BOX_SCORES_SCHEMA), scratch)
    points = [{r["team_id"]: r["pts"] for r in daily.table_as_of(spark, scratch, last - 9 + day).collect()} for day in (2, 3, 5, 6, 8, 9)]
    assert points == [{}, {12: 70, 13: 60}, {12: 71, 13: 60}, {}, {12: 71, 13: 63}, {10: 90, 11: 80, 12: 71, 13: 63}]
    reasons = {(r["team_id"], r["reason"]) for r in daily.quarantine_as_of(spark, scratch, last - 3).collect()}
    assert reasons == {(10, "not_two_teams"), (12, "not_two_teams"), (13, "conflict")}


def test_no_rows_make_an_empty_table(spark, scratch):
    assert daily.merge_days(spark, spark.createDataFrame([], feeds.BOX_SCORES_SCHEMA), scratch) is None
    assert daily.table_as_of(spark, scratch).isEmpty()
