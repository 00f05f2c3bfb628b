"""As-of joins, closing lines, the streamed line board and ratings on hand-worked cases."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from courtline.operators.asof import latest_before
from courtline.plans import audits, closing, ratings
from courtline.sources import feeds


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2016, 1, day, hour, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("stretch", [60, 86_400, 10**9])
def test_latest_before_equals_a_search(spark, stretch):
    rng = random.Random(stretch)
    moments = [None, *(at(1 + i // 24, i % 24) for i in range(200))]
    rows = [(i, rng.choice([1, 1, 1, 2, 3, None]), rng.choice(moments)) for i in range(300)]
    events = [(rng.choice([1, 1, 2, None]), rng.choice(moments), rng.choice([None, 1.0, 2.0, 3.0])) for _ in range(150)]
    found = latest_before(spark.createDataFrame(rows, "id int, k int, t timestamp"), spark.createDataFrame(events, "k int, since timestamp, v double"),
                          ["k"], "t", "since", {"value": "v"}, stretch)
    assert found.columns == ["id", "k", "t", "value"]
    for row in found.collect():
        _, key, moment = rows[row["id"]]
        before = [(since, v is not None, v or 0) for k, since, v in events if None not in (k, since, key, moment) and k == key and since <= moment]
        latest = max(before, default=(None, False, None))
        assert row["value"] == (latest[2] if latest[1] else None)
    assert found.count() == len(rows)


def test_bets_against_the_closing_line(spark):
    quotes = spark.createDataFrame([
        (1, at(1), -3.0, None), (1, at(2), -4.0, None), (1, at(2), -4.5, None), (1, at(2), -4.5, None),  # two values at one time
        (1, at(4), -6.0, None), (1, at(5), None, 200.0), (1, at(6), float("nan"), None), (2, at(5), 2.0, None)], feeds.LINE_QUOTES_SCHEMA)
    bets = spark.createDataFrame([("m", 1, at(2), True), ("n", 1, at(3), False), ("m", 2, at(4), True), ("m", 3, at(4), False)],
                                 "model_name string, game_id long, placed_at timestamp, bet_on_cover boolean")
    judged = closing.closing_line_value_from(bets, quotes)
    assert {tuple(row)[:2] + tuple(row)[4:] for row in judged.collect()} == {
        ("m", 1, -4.5, -6.0, 1.5), ("n", 1, -4.5, -6.0, -1.5), ("m", 2, None, 2.0, None), ("m", 3, None, None, None)}
    assert {tuple(row) for row in closing.market_beating_rates(judged).collect()} == {("m", 3, 1, 1.5, 1.0), ("n", 1, 1, -1.5, 0.0)}


def test_ratings_by_hand(spark):
    """Two leagues; team 7 belongs to none and plays in both."""
    teams = spark.createDataFrame([(1, 10), (2, 10), (3, 20), (7, None), (8, None)], "team_id long, league_id long")
    day = dt.date(2016, 1, 1)
    games = [(2, day, "s", 1, 2, 90, 80), (1, None, "s", 1, 7, 80, 80), (3, day, "s", 1, 7, None, 80), (4, day, "s", 3, 7, 70, 80), (5, day, "s", 7, 8, 99, 1)]
    got = {(r["game_id"], r["team_id"]): r for r in ratings.team_elo_ratings_from(
        spark.createDataFrame(games, "game_id long, game_day date, season string, a_team_id long, h_team_id long, a_pts int, h_pts int"), teams).collect()}
    assert [got[2, 1][c] for c in ("league_id", "rating_before", "expected", "rating_after")] == [10, 1500.0, 0.5, 1510.0]
    assert got[2, 2]["rating_after"] == 1490.0
    assert got[3, 1]["rating_before"] == got[3, 1]["rating_after"] == 1510.0 and got[3, 7]["rating_after"] == 1500.0
    assert got[1, 1]["rating_before"] == 1510.0 and got[1, 1]["rating_after"] < 1510.0  # without a day: last; a draw against a weaker team
    assert (got[4, 7]["league_id"], got[4, 7]["rating_before"], got[4, 7]["rating_after"]) == (20, 1500.0, 1510.0)
    assert (got[5, 7]["league_id"], got[5, 7]["rating_after"]) == (None, 1510.0)


def test_ratings_equal_a_plain_loop(spark, sf001):
    league = {row["team_id"]: row["league_id"] for row in feeds.teams(spark, sf001).collect()}
    games = audits.pair_scores_by_team_order(spark, sf001).collect()
    held, expected = defaultdict(lambda: 1500.0), {}
    for game in sorted(games, key=lambda g: (g["game_day"] is None, g["game_day"] or dt.date.min, g["game_id"])):
        where = min((league[t] for t in (game["a_team_id"], game["h_team_id"]) if league.get(t) is not None), default=None)
        away, home = (where, game["a_team_id"]), (where, game["h_team_id"])
        chance = 1 / (1 + 10 ** ((held[home] - held[away]) / 400))
        score = None if None in (game["a_pts"], game["h_pts"]) else 0.5 + ((game["a_pts"] > game["h_pts"]) - (game["a_pts"] < game["h_pts"])) / 2
        change = 0 if score is None else 20 * (score - chance)
        for team, sign in ((away, 1), (home, -1)):
            expected[game["game_id"], team[1]] = (where, held[team], held[team] + sign * change)
            held[team] += sign * change
    rows = ratings.team_elo_ratings(spark, sf001).collect()
    assert len(rows) == len(expected) == 2 * len(games)
    for row in rows:
        where, before, after = expected[row["game_id"], row["team_id"]]
        assert row["league_id"] == where and row["rating_before"] == pytest.approx(before) and row["rating_after"] == pytest.approx(after)
