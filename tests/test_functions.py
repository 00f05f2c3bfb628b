"""Hand-worked cases for the column functions and history operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtline.functions import odds as O
from courtline.functions import records as R
from courtline.operators.history import prior_mean, prior_sum, recent_rate
from courtline.operators.pairing import pair_by_position, pair_by_role, unpair


def _vals(df, col):
    return [r[col] for r in df.collect()]


def test_records_rewind_and_win_pct(spark):
    df = spark.createDataFrame([("12-5", 1), ("0-1", 0), (" 3-4 ", 1), ("", 0), (None, 1), ("x-1", 0)],
                               "rec string, won int")
    out = df.select(R.pregame_wins("rec", "won").alias("w"), R.pregame_losses("rec", "won").alias("l"))
    out = out.select("w", "l", R.win_pct("w", "l").alias("p")).collect()
    assert (out[0].w, out[0].l, out[0].p) == (11, 5, 0.6875)
    assert (out[1].w, out[1].l, out[1].p) == (0, 0, None)
    assert (out[2].w, out[2].l) == (2, 4)
    assert all(r.w is None and r.l is None for r in out[3:])


def test_record_with_letters(spark):
    df = spark.createDataFrame([("W12-L5",), ("12 - 5",), ("12-5",)], "rec string")
    assert _vals(df.select(R.record_part("rec", 1, strip_letters=True).alias("w")), "w") == [12, 12, 12]


def test_cover_and_over_labels(spark):
    df = spark.createDataFrame([(5, -4.5), (5, -5.0), (5, None)], "m int, line double")
    assert _vals(df.select(R.cover_label("m", "line").alias("c")), "c") == [1, 0, 0]
    df = spark.createDataFrame([(210, 209.5), (200, 200.0), (None, 1.0)], "t int, line double")
    assert _vals(df.select(R.over_label("t", "line").alias("o")), "o") == [1, 0, 0]


def test_implied_probability_rules(spark):
    df = spark.createDataFrame([(-110.0,), (150.0,), (100.0,), (50.0,), (None,)], "o double")
    sign = _vals(df.select(O.implied_prob("o", "sign").alias("p")), "p")
    thr = _vals(df.select(O.implied_prob("o", "threshold").alias("p")), "p")
    assert sign[:4] == pytest.approx([0.523810, 0.4, 0.5, 0.666667], abs=1e-6) and sign[4] is None
    assert thr[:4] == pytest.approx([0.523810, 0.4, 0.5, -1.0], abs=1e-6) and thr[4] is None


def test_fair_prob_and_logit_gap(spark):
    df = spark.createDataFrame([(-200.0, 170.0)], "h double, a double")
    assert _vals(df.select(O.fair_prob_from_odds("h", "a").alias("p")), "p")[0] == pytest.approx(0.642857, abs=1e-6)
    df = spark.createDataFrame([(0.75, 0.5), (None, 0.5), (0.0, 0.5)], "p double, q double")
    gap = _vals(df.select(O.logit_gap("p", "q").alias("g")), "g")
    assert gap[0] == pytest.approx(1.098612, abs=1e-6) and gap[1] is None
    assert gap[2] == pytest.approx(-13.815510, abs=1e-5)


def test_decimal_odds_and_kelly(spark):
    df = spark.createDataFrame([(-110.0,), (150.0,), (-5.0,), (0.0,)], "o double")
    dec = _vals(df.select(O.decimal_odds("o").alias("d")), "d")
    assert dec[:3] == pytest.approx([1.909091, 2.5, 21.0], abs=1e-6) and dec[3] is None
    df = spark.createDataFrame([(0.55,), (0.5,)], "p double")
    k = _vals(df.select(O.kelly_fraction("p", O.decimal_odds(F.lit(-110.0)), 0.125).alias("k")), "k")
    assert k == pytest.approx([0.006875, 0.0], abs=1e-6)


def test_month_name_and_utc_day(spark):
    df = spark.createDataFrame([(dt.date(2015, 10, 27),), (dt.date(2016, 6, 1),)], "d date")
    assert _vals(df.select(R.month_name("d").alias("m")), "m") == ["October", "June"]


def _series(spark, values, days=None):
    days = days or [dt.date(2015, 1, i + 1) for i in range(len(values))]
    rows = [(1, "2014-2015", days[i], i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "team long, season string, day date, gid long, x double")


def test_prior_mean_fill_and_sum(spark):
    df = _series(spark, [100.0, 110.0, None, 90.0])
    mean = prior_mean(df, ["season", "team"], "day", ["gid"], ["x"]).orderBy("gid")
    assert _vals(mean, "prior_x") == [None, 100.0, 105.0, 105.0]
    filled = prior_mean(df, ["season", "team"], "day", ["gid"], ["x"], fill=0.0).orderBy("gid")
    assert _vals(filled, "prior_x") == [0.0, 100.0, 105.0, 105.0]
    total = prior_sum(df, ["season", "team"], "day", ["gid"], ["x"]).orderBy("gid")
    assert _vals(total, "prior_sum_x") == [0, 100, 210, 210]


def test_prior_mean_orders_by_day_then_id_with_undated_last(spark):
    days = [dt.date(2015, 1, 2), None, dt.date(2015, 1, 1), dt.date(2015, 1, 2)]
    df = _series(spark, [10.0, 20.0, 30.0, 40.0], days)
    out = {r.gid: r.prior_x for r in prior_mean(df, ["season", "team"], "day", ["gid"], ["x"]).collect()}
    # order: gid 2 (Jan 1), gid 0 (Jan 2), gid 3 (Jan 2), gid 1 (undated)
    assert out == {2: None, 0: 30.0, 3: 20.0, 1: pytest.approx(80.0 / 3)}


def test_recent_rate_excludes_same_day(spark):
    days = [dt.date(2015, 1, 1), dt.date(2015, 1, 2), dt.date(2015, 1, 2), dt.date(2015, 1, 3), None]
    rows = [(7, "h", days[i], i, w) for i, w in enumerate([1, 0, 0, 1, 1])]
    df = spark.createDataFrame(rows, "team long, side string, day date, gid long, won int")
    out = {r.gid: (r.n_history, r.recent_rate) for r in
           recent_rate(df, ["team", "side"], "day", ["gid"], "won", n=10).collect()}
    assert out[0] == (0, None)
    assert out[1] == (1, 1.0) and out[2] == (1, 1.0)
    assert out[3][0] == 3 and out[3][1] == pytest.approx(1 / 3)
    assert out[4] == (0, None)


def test_recent_rate_window_of_n(spark):
    rows = [(1, "h", dt.date(2015, 1, 1) + dt.timedelta(days=i), i, i % 2) for i in range(15)]
    df = spark.createDataFrame(rows, "team long, side string, day date, gid long, won int")
    out = {r.gid: (r.n_history, r.recent_rate) for r in recent_rate(df, ["team", "side"], "day", ["gid"], "won", n=4).collect()}
    for i in range(15):
        hist = [j % 2 for j in range(max(0, i - 4), i)]
        assert out[i][0] == len(hist)
        assert out[i][1] == (pytest.approx(sum(hist) / len(hist)) if hist else None)


def test_pairing_round_trip(spark):
    # made-up two-row games: team 3 hosts team 7; a game with two home rows is dropped
    rows = [(1, 3, "home", 100), (1, 7, "away", 90), (2, 5, "home", 80), (2, 6, "home", 85)]
    df = spark.createDataFrame(rows, "game long, team long, loc string, pts int")
    wide = pair_by_role(df, "game", "loc", ["team", "pts"])
    assert [(r.game, r.h_team, r.a_team) for r in wide.collect()] == [(1, 3, 7)]
    by_id = pair_by_position(df.where("game = 1"), "game", "team", ["team", "pts"])
    assert [(r.a_team, r.h_team) for r in by_id.collect()] == [(3, 7)]
    back = unpair(wide, ["game"], ["team", "pts"])
    assert sorted((r.game, r.team, r.role, r.pts) for r in back.collect()) == [(1, 3, "home", 100), (1, 7, "away", 90)]


def test_no_leakage_and_partition_invariance(spark, sf0001):
    from courtline.plans import ingest
    from courtline.plans import matchups as M

    box = ingest.box_scores_clean(spark, sf0001).cache()
    dated = box.where(F.col("game_day").isNotNull()).orderBy("game_day", "game_id", "team_id")
    target = dated.offset(dated.count() // 2).limit(1).collect()[0]
    changed = box.withColumn("pts", F.when((F.col("game_id") == target.game_id) & (F.col("team_id") == target.team_id),
                                           F.col("pts") + 50).otherwise(F.col("pts")))
    before = {(r.game_id, r.team_id): r.prior_pts for r in M.prior_season_means_from(box).collect()}
    after = {(r.game_id, r.team_id): (r.prior_pts, r.game_day) for r in M.prior_season_means_from(changed).collect()}
    own = (target.game_id, target.team_id)
    assert after[own][0] == before[own]
    later_changed = False
    for key, (value, day) in after.items():
        if day is not None and day < target.game_day:
            assert value == before[key]
        if key[1] == target.team_id and day is not None and day > target.game_day and value != before[key]:
            later_changed = True
    assert later_changed
    shuffled = {(r.game_id, r.team_id): r.prior_pts
                for r in M.prior_season_means_from(box.repartition(17)).collect()}
    assert shuffled == before
