"""Season files and feed cleaning on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from courtline.plans import ingest
from courtline.sources import feeds, season_files

SCHEMA = "game_id long, game_day date, season string, city string, rate double, loaded_at timestamp"


def test_files_keep_every_row_and_value(spark, scratch):
    at = dt.datetime(2016, 3, 1, 2, 3, 4, 567)
    rows = [(1, dt.date(2016, 1, 2), "2015-2016", 'a "b", c', 0.1, at), (2, None, "2016-2017", "", None, at), (3, None, None, None, 1e-17, at),
            (4, dt.date(2013, 1, 2), "2013-2014", " two\nlines ", 2.0, at), (5, None, "2014-2015", "é", float("nan"), at)]
    table = spark.createDataFrame(rows, SCHEMA)
    season_files.write_season_files(table, scratch)
    back = season_files.read_season_files(spark, scratch, table.schema)
    assert back.schema == table.schema and sorted(map(str, back.collect())) == sorted(map(str, table.collect()))
    scans = back._jdf.queryExecution().optimizedPlan().toString().count("Relation [")
    assert scans == 2  # one for each header layout, whatever the number of seasons


def test_an_empty_table_stays_empty(spark, scratch):
    table = spark.createDataFrame([], SCHEMA)
    season_files.write_season_files(table, scratch)
    assert season_files.read_season_files(spark, scratch, table.schema).isEmpty()


def test_locations_lose_all_white_space_around_them(spark):
    rows = [tuple({"game_id": 1, "team_id": i, "season": "s", "location": place, "loaded_at": dt.datetime(2016, 1, 1)}.get(f.name) for f in feeds.BETTING_LINES_SCHEMA.fields)
            for i, place in enumerate(["\tHome\n", " away\r", "at home"])]
    clean = ingest.clean_betting_lines(spark.createDataFrame(rows, feeds.BETTING_LINES_SCHEMA))
    assert sorted(row["location"] for row in clean.collect()) == ["away", "home"]
