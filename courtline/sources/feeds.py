"""Declared schemas and readers for the raw feeds and reference tables.

Every table is read with an explicit schema, so a file with a missing or
re-typed column fails fast instead of silently changing types downstream.
Readers return lazy DataFrames; Catalyst pushes later filters and column
selections into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_TS, _DATE = T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


#: Quarter and overtime point columns, in feed order.
QUARTER_COLS = [f"pts_qtr{i}" for i in range(1, 5)]
OVERTIME_COLS = [f"pts_ot{i}" for i in range(1, 11)]
#: Box statistics that are rates (0 to 1) and may arrive as NaN.
RATE_COLS = ["fg_pct", "ft_pct", "fg3_pct"]
#: Counting box statistics.
COUNT_COLS = ["pts", "ast", "reb", "tov"]

BOX_SCORES_SCHEMA = _schema(
    ("game_id", _L), ("team_id", _L), ("game_sequence", _I),
    ("game_date", _S), ("game_date_est", _S), ("season", _S), ("source_file", _S),
    ("team_abbreviation", _S), ("team_city_name", _S), ("team_wins_losses", _S),
    *[(c, _I) for c in QUARTER_COLS], *[(c, _I) for c in OVERTIME_COLS],
    *[(c, _I) for c in COUNT_COLS], *[(c, _D) for c in RATE_COLS],
    ("loaded_at", _TS),
)

#: Single-book moneyline columns of the lines feed.
BOOK_COLS = ["ml_harborline", "ml_pinecrest", "ml_kestrel", "ml_tallyhouse", "ml_bluegate"]

BETTING_LINES_SCHEMA = _schema(
    ("game_id", _L), ("team_id", _L), ("line_date", _DATE), ("season", _S),
    ("location", _S), ("team", _S), ("opp_team", _S),
    ("avg_line_ml", _D), ("avg_line_spread", _D), ("avg_odds_spread", _D),
    ("avg_line_ou", _D), ("avg_odds_ou", _D),
    ("percent_bet_ml", _D), ("percent_bet_spread", _D),
    ("open_line_spread", _D), ("best_line_ml", _D), ("worst_line_ml", _D), ("best_line_ou", _D),
    *[(c, _D) for c in BOOK_COLS],
    ("pts", _I), ("spread", _I), ("total", _I), ("result", _S),
    ("loaded_at", _TS),
)

TEAMS_SCHEMA = _schema(
    ("team_id", _L), ("league_id", _L), ("abbreviation", _S), ("city", _S),
    ("nickname", _S), ("conference", _S), ("founded_year", _I),
)

MODEL_PREDICTIONS_SCHEMA = _schema(
    ("prediction_id", _L), ("game_id", _L), ("model_name", _S),
    ("prob_home_cover", _D), ("pred_home_cover", _I), ("scored_at", _TS),
)

STRATEGIES_SCHEMA = _schema(
    ("strategy_id", _L), ("model_name", _S), ("staking", _S), ("edge", _D),
    ("kelly_scale", _D), ("fixed_wager", _D), ("start_bankroll", _D),
    ("max_wager", _D), ("settlement", _S),
)

CALENDAR_EXCLUSIONS_SCHEMA = _schema(("excl_date", _DATE), ("season", _S), ("kind", _S))

LINE_QUOTES_SCHEMA = _schema(("game_id", _L), ("quoted_at", _TS), ("h_line_spread", _D), ("line_ou", _D))

SCHEMAS: dict[str, T.StructType] = {
    "box_scores": BOX_SCORES_SCHEMA,
    "betting_lines": BETTING_LINES_SCHEMA,
    "teams": TEAMS_SCHEMA,
    "model_predictions": MODEL_PREDICTIONS_SCHEMA,
    "strategies": STRATEGIES_SCHEMA,
    "calendar_exclusions": CALENDAR_EXCLUSIONS_SCHEMA,
    "line_quotes": LINE_QUOTES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    path = os.path.join(data_dir, f"{name}.parquet")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "box_scores")


def betting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "betting_lines")


def model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_predictions")


def strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "strategies")


def calendar_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "calendar_exclusions")


def teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "teams")


def line_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "line_quotes")
