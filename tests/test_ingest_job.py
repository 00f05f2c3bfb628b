"""The ingest job's written outputs on the odd tables: clean, quarantine with reasons, per-season counts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from courtline.plans import ingest
from courtline.sources import feeds
from tests.conftest import data_root


def test_box_score_ingest_outputs(spark, scratch):
    data = os.path.join(data_root(), "odd")
    if not os.path.isdir(data):
        data = os.path.join(data_root(), "sf0.01")
    raw = feeds.box_scores(spark, data)
    out = ingest.write_box_scores_ingest(raw, scratch)
    clean = spark.read.parquet(out.clean_path)
    quarantine = spark.read.parquet(out.quarantine_path)
    counts = spark.read.parquet(out.counts_path)
    assert clean.groupBy("game_id").count().where("count != 2").count() == 0
    assert clean.groupBy("game_id", "team_id").count().where("count > 1").count() == 0
    assert {r.reason for r in quarantine.select("reason").distinct().collect()} <= {"conflict", "not_two_teams"}
    assert counts.agg(F.sum("rows_read")).first()[0] == raw.count()
    assert counts.agg(F.sum("rows_kept")).first()[0] == clean.count()
    kept_keys = clean.select("game_id", "team_id")
    assert quarantine.join(kept_keys, ["game_id", "team_id"], "left_semi").count() == 0


def test_line_ingest_normalises_location(spark, scratch):
    data = os.path.join(data_root(), "sf0.01")
    out = ingest.write_betting_lines_ingest(feeds.betting_lines(spark, data), scratch)
    clean = spark.read.parquet(out.clean_path)
    assert {r.location for r in clean.select("location").distinct().collect()} == {"home", "away"}
    reasons = {r.reason for r in spark.read.parquet(out.quarantine_path).select("reason").distinct().collect()}
    assert reasons <= {"conflict", "bad_location"}
