import random

import pytest
from pyspark.sql import functions as F

from courtline.operators import profile
from courtline.operators.history import even_blocks, running_before


def test_blocks_hold_equal_numbers_of_rows_however_values_lie(spark):
    rows = spark.range(40_000).select((F.lit(0.5) + F.rand(3) * 1e-6).alias("score")).union(spark.createDataFrame([(-1e9,), (1e9,), (None,)], "score double"))
    blocked = even_blocks(rows, ["score"], rows=2_000)
    sizes = [row["count"] for row in blocked.groupBy("_block").count().collect()]
    assert len(sizes) > 15 and max(sizes) < 6_000 and sum(sizes) == 40_003
    edges = sorted(tuple(r)[1:] for r in blocked.where("score IS NOT NULL").groupBy("_block").agg(F.min("score"), F.max("score")).collect())
    assert all(a[1] < b[0] for a, b in zip(edges, edges[1:]))


def test_running_sums_over_blocks_equal_a_plain_loop(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", None]), i, rng.randrange(9)) for i in range(3_000)]
    blocked = even_blocks(spark.createDataFrame(rows, "side string, at long, n long"), ["side", "at"], rows=200)
    found = {row.at: (row.before, row.seq_pos) for row in running_before(blocked, ["side"], "_block", ["at"], {"before": F.col("n")}).collect()}
    sums = {}
    for side, at, n in rows:
        before, seen = sums.get(side, (0, 0))
        assert found[at] == (before, seen)
        sums[side] = before + n, seen + 1


def test_quantiles_do_not_depend_on_block_size(spark):
    rng = random.Random(6)
    values = [round(rng.expovariate(1), 3) for _ in range(2_501)]
    long = spark.createDataFrame([("x", v) for v in values], "column_name string, value double")
    row = profile.exact_quantiles(long, {"q25": 0.25, "q50": 0.5, "q99": 0.99}, block_rows=100).first()
    ordered = sorted(values)
    assert row.n == 2_501 and row.q25 == ordered[625] and row.q50 == ordered[1250] and row.q99 == pytest.approx(ordered[2475])
    assert profile.exact_quantiles(long.limit(0), {"q50": 0.5}).count() == 0
