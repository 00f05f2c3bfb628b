"""Small made-up tables for the column and row operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtline.operators import columns as C
from courtline.operators.history import running_before


def test_project_and_drop_matching(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0, 4.0, 5.0)], "game_id long, ml_kestrel double, best_line_ou double, "
                                                           "avg_line_ou double, open_line_spread double")
    assert C.project(df, keep=["game_id"]).columns == ["game_id"]
    with pytest.raises(ValueError):
        C.project(df, keep=["nope"])
    assert C.project(df, keep=["game_id", "nope"], strict=False).columns == ["game_id"]
    out = C.drop_matching(df, ["kestrel", "best", "open"], keep=["open_line_spread"])
    assert out.columns == ["game_id", "avg_line_ou", "open_line_spread"]


def test_rename_reorder_cast(spark):
    df = spark.createDataFrame([("1", "x", "7")], "a string, b string, c string")
    assert C.rename_columns(df, prefix="h_").columns == ["h_a", "h_b", "h_c"]
    assert C.reorder_columns(df, first=["c"], last=["a"]).columns == ["c", "b", "a"]
    assert C.cast_columns(df, {"a": "int", "b": "int"}).first().asDict() == {"a": 1, "b": None, "c": "7"}


def test_on_dates_and_ordering(spark):
    cal = spark.createDataFrame([(dt.date(2015, 2, 15),)], "excl_date date")
    games = spark.createDataFrame([(1, dt.date(2015, 2, 15)), (2, dt.date(2015, 2, 16)), (3, None)], "g long, d date")
    assert [r.g for r in C.on_dates(games, ["d"], cal).collect()] == [1]
    assert sorted(r.g for r in C.on_dates(games, ["d"], cal, keep=False).collect()) == [2, 3]
    assert [r.g for r in C.sort_rows(games, ["d", "g"]).collect()] == [1, 2, 3]
    scores = spark.createDataFrame([("a", 0.2), ("b", 0.9), ("c", 0.9)], "f string, v double")
    assert [r.f for r in C.top_k(scores, "v", 2, "f").collect()] == ["b", "c"]
    assert C.argmax_row(scores, "v", "f").first().f == "b"


def test_running_total_and_numbering(spark):
    rows = [("m", dt.date(2020, 1, 1), 2, 5.0), ("m", dt.date(2020, 1, 1), 1, -2.0), ("m", dt.date(2020, 1, 3), 3, 1.0)]
    df = spark.createDataFrame(rows, "k string, d date, g long, p double")
    total = {r.g: r.running_total for r in C.running_total(df, ["k"], "d", ["g"], "p", 1000.0).collect()}
    assert total == {1: 998.0, 2: 1003.0, 3: 1004.0}
    seq = {r.g: r.seq for r in C.sequence_number(df, ["k"], "d", ["g"]).collect()}
    assert seq == {1: 1, 2: 2, 3: 3}
    last = C.keep_last(df, ["k", "d"], "g", ["p"]).orderBy("d").collect()
    assert [(r.g, r.p) for r in last] == [(2, 5.0), (3, 1.0)]


def test_union_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "id long, s string")
    b = spark.createDataFrame([(2,)], "id long")
    assert sorted((r.id, r.s) for r in C.union_tables([a, b]).collect()) == [(1, "x"), (2, None)]


def test_sums_do_not_depend_on_the_order_of_equal_games(spark):
    """Made-up rows that repeat a game's id with different values."""
    rows = [("a", 1, 7, float(v)) for v in range(5)] + [("a", None, 8, 1.0), (None, 1, 7, 2.0)]
    found = []
    for given in (rows, rows[::-1]):
        df = spark.createDataFrame(given, "team string, day int, game int, x double").coalesce(1)
        found.append(sorted(map(str, running_before(df, ["team"], "day", ["game"], {"s": F.col("x")}).collect())))
    assert found[0] == found[1] and len(found[0]) == len(rows)
