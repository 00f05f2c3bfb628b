"""Tables that several steps read are worked out once, and shuffles carry only what is read later."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from courtline.operators.dedup import version_status
from courtline.operators.history import running_before
from courtline.plans import matchups


def test_market_features_read_the_feeds_once(spark, sf0001):
    assert not [f for f in matchups.market_features_table(spark, sf0001).inputFiles() if sf0001 in f]


def test_unread_columns_are_not_shuffled(spark, capsys):
    rows = spark.createDataFrame([(1, 1, "a", None), (1, 1, "a", None), (1, 1, None, "a"), (2, 1, "a", "b")], "k long, v long, note string, other string")
    found = version_status(rows, ["k"], "v").select("k", "n_copies", "version_status")
    found.explain()
    carried = re.search(r"REPARTITION_BY_COL.*\n.*Project \[(.*?)xxhash64", capsys.readouterr().out)[1]
    assert "k#" in carried and "note#" not in carried
    assert sorted(map(tuple, found.collect())) == [(1, 1, "conflict"), (1, 2, "conflict"), (2, 1, "latest")]


@pytest.mark.parametrize("undated", [False, True])
def test_running_sums_equal_a_plain_window(spark, undated):
    first = dt.date(1969, 12, 1)
    rows = [(None if i % 5 == 0 else "x", None if undated and i % 7 == 0 else first + dt.timedelta(days=i * i % 83), i, i % 11) for i in range(300)]
    df = spark.createDataFrame(rows, "team string, day date, id long, n long")
    late = F.coalesce("day", F.lit(dt.date(9999, 1, 1)))
    by = Window.partitionBy("team")
    earlier, days = by.orderBy(late, "id").rowsBetween(Window.unboundedPreceding, -1), by.orderBy(F.unix_date(late)).rangeBetween(Window.unboundedPreceding, -1)
    expected = df.select("id", *[F.coalesce(F.sum("n").over(w), F.lit(0)) for w in (earlier, days)], *[F.count("*").over(w) for w in (earlier, days)])
    found = running_before(df, ["team"], "day", ["id"], {"s": F.col("n")}).select("id", "s", "s_prev_days", "seq_pos", "seq_pos_day")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
