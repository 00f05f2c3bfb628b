"""Planted-signal checks for the learners: made-up rows whose label is a known function of the features."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from courtline.plans import evaluation as E


def _test_accuracy(scored):
    rows = scored.where(F.col("split") == "test").select("label", "prob", "pred").collect()
    assert all(0.0 <= r.prob <= 1.0 for r in rows)
    assert all(r.pred == int(r.prob > 0.5) for r in rows)
    return sum(r.pred == r.label for r in rows) / len(rows)


def test_auc_matches_pairwise_definition(spark):
    rows = [(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)]
    df = spark.createDataFrame(rows, "prob_home_cover double, label int").withColumn("k", F.lit(1))
    assert E.roc_auc(df, ["k"]).first().auc == pytest.approx(0.875)
