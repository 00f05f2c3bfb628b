"""Walk-forward training and the backtest of fresh predictions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from courtline.plans import datasets as DS


@pytest.fixture(scope="module")
def seasons(spark):
    """Made-up games of four seasons: the home side covers when x exceeds y."""
    rng = np.random.default_rng(3)
    rows = [(i, f"201{i % 4}", float(x), float(y), int(x > y)) for i, (x, y) in enumerate(rng.normal(3, 2, size=(1200, 2)))]
    return spark.createDataFrame(rows, "game_id long, season string, x double, y double, h_cover int").cache()


def test_merged_moments_equal_one_pass(seasons):
    parts = seasons.groupBy("season").agg(*DS.moments(["x", "y"])).collect()
    merged, whole = DS.scaler_from(parts, ["x", "y"]), DS.fit_scaler(seasons, ["x", "y"], F.lit(True))
    plain = seasons.select(F.avg("x"), F.stddev_pop("x")).first()
    assert merged == whole and (whole.means["x"], whole.sds["x"]) == pytest.approx(tuple(plain))


def test_moments_of_many_columns_equal_one_aggregate(spark):
    """Made-up values of very different sizes, some of them missing, in two groups."""
    names = [f"c{i}" for i in range(30)]
    rows = [("ab"[i % 2], *(None if (i + k) % 7 == 0 else (i - 20) * 10.0 ** (k % 12 - 4) / 3 for k in range(30))) for i in range(50)]
    df = spark.createDataFrame(rows, ["side", *names])
    found, plain = DS.moments_by(df, names, "side"), df.groupBy("side").agg(F.count("*").alias("rows"), *DS.moments(names)).sort("side").collect()
    assert [row.asDict() for row in found] == [row.asDict() for row in plain]
    scaler, (means, sds) = DS.fit_scaler(df, names, F.lit(True)), (df.select(*(f(c).alias(c) for c in names)).first() for f in (F.avg, F.stddev_pop))
    assert all((scaler.means[c], scaler.sds[c]) == pytest.approx((means[c], sds[c]), rel=1e-6) for c in names)
