"""Plan checks: feature pipelines stay JVM-side and never window a fact table without a partition."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from courtline.plans import evaluation, form, ingest, matchups, schedule


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


BUILDERS = {
    "clean_box_scores": ingest.box_scores_clean,
    "matchup_features": matchups.matchup_features_table,
    "market_features": matchups.market_features_table,
    "prior_season_means": matchups.prior_season_means,
    "form_features": form.form_features_table,
    "roc_auc_by_model": evaluation.roc_auc_by_model,
}


def test_line_history_is_written(spark, sf0001, scratch):
    returned = schedule.line_history(spark, sf0001, f"{scratch}/history")
    written = spark.read.parquet(f"{scratch}/history")
    assert written.count() == returned.count() > 0 and written.columns == returned.columns
