"""Ingest: raw feeds to clean, typed tables of one row per game and team.

Box scores:
    exact repeats count once; the latest ``loaded_at`` version of a
    (game, team) wins; a tie between different rows at the latest stamp is a
    conflict and the whole key goes to quarantine; NaN rates become NULL;
    season falls back to the ``season=`` part of the source path; the game
    day is ``game_date`` or the day part of ``game_date_est``. Finally a game
    whose kept rows are not exactly two is quarantined with its rows.

Betting lines:
    the same versioning; ``location`` is trimmed and lower-cased, and rows
    whose side is then not ``home`` or ``away`` go to quarantine. Opening,
    best, worst and single-book prices are not carried.

Every step partitions by ``game_id`` once; nothing is keyed by team, so the
touring team that appears in a fifth of all games never forms a hot group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.records import first_valid_date, nan_to_null, season_from_path
from courtline.operators.dedup import CONFLICT, LATEST, flag_incomplete_groups, version_status
from courtline.session import job_dir
from courtline.sources import feeds

NOT_TWO_TEAMS = "not_two_teams"
BAD_LOCATION = "bad_location"

#: Columns of the clean box-score table, in order.
CLEAN_BOX_COLUMNS = [
    "game_id", "team_id", "game_sequence", "game_day", "season",
    "team_abbreviation", "team_city_name", "team_wins_losses",
    *feeds.QUARTER_COLS, *feeds.OVERTIME_COLS, *feeds.COUNT_COLS, *feeds.RATE_COLS,
    "loaded_at",
]

#: Columns of the clean betting-line table, in order.
CLEAN_LINE_COLUMNS = [
    "game_id", "team_id", "line_date", "season", "location", "team", "opp_team",
    "avg_line_ml", "avg_line_spread", "avg_odds_spread", "avg_line_ou", "avg_odds_ou",
    "percent_bet_ml", "percent_bet_spread", "pts", "spread", "total", "result",
]

LINE_PRICES = ["avg_line_ml", "avg_line_spread", "avg_odds_spread", "avg_line_ou",
                 "avg_odds_ou", "percent_bet_ml", "percent_bet_spread"]


def annotate_box_scores(raw: DataFrame) -> DataFrame:
    """Every distinct raw box-score row with clean columns, ``n_copies`` and ``status``.

    ``status`` is ``latest`` (kept), ``superseded``, ``conflict`` or ``not_two_teams``.
    """
    versions = version_status(raw, ["game_id", "team_id"], "loaded_at",
                              cluster_keys=["game_id"], status_col="status")
    flagged = flag_incomplete_groups(versions, ["game_id"], "status", LATEST, 2, NOT_TWO_TEAMS)
    return flagged.select(
        "game_id", "team_id", "game_sequence",
        first_valid_date("game_date", "game_date_est").alias("game_day"),
        F.coalesce(F.col("season"), season_from_path("source_file")).alias("season"),
        "team_abbreviation", "team_city_name", "team_wins_losses",
        *feeds.QUARTER_COLS, *feeds.OVERTIME_COLS, *feeds.COUNT_COLS,
        *[nan_to_null(c).alias(c) for c in feeds.RATE_COLS],
        "loaded_at", "n_copies", "status",
    )


def clean_box_scores(raw: DataFrame) -> DataFrame:
    """The clean box-score table: one row per kept (game_id, team_id), two per game."""
    return annotate_box_scores(raw).where(F.col("status") == LATEST).select(*CLEAN_BOX_COLUMNS)


def clean_location() -> Column:
    """The side of a betting line, without white space around it and in lower case."""
    return F.lower(F.btrim("location", F.lit(" \t\n\v\f\r")))


def annotate_betting_lines(raw: DataFrame) -> DataFrame:
    """Every distinct raw line row with clean columns, ``n_copies`` and ``status``."""
    versions = version_status(raw, ["game_id", "team_id"], "loaded_at",
                              cluster_keys=["game_id"], status_col="status")
    location = clean_location()
    status = (F.when((F.col("status") == LATEST) & ~F.coalesce(location.isin("home", "away"), F.lit(False)),
                     F.lit(BAD_LOCATION))
              .otherwise(F.col("status")))
    return versions.select(
        "game_id", "team_id", "line_date", "season", location.alias("location"), "team", "opp_team",
        *[nan_to_null(c).alias(c) for c in LINE_PRICES],
        "pts", "spread", "total", "result", "loaded_at", "n_copies", status.alias("status"),
    )


def clean_betting_lines(raw: DataFrame) -> DataFrame:
    """The clean betting-line table: one row per kept (game_id, team_id)."""
    return annotate_betting_lines(raw).where(F.col("status") == LATEST).select(*CLEAN_LINE_COLUMNS)


def wide_betting_lines(raw: DataFrame) -> DataFrame:
    """The rows of the clean betting-line table with every column of the feed: opening, best, worst and single-book prices too."""
    kept = version_status(raw, ["game_id", "team_id"], "loaded_at", cluster_keys=["game_id"], status_col="status").where(F.col("status") == LATEST)
    prices = [name for name, kind in raw.dtypes if kind == "double"]
    return kept.withColumns({"location": clean_location(), **{c: nan_to_null(c) for c in prices}}).where(F.col("location").isin("home", "away")).select(*raw.columns)


def load_counts(annotated: DataFrame) -> DataFrame:
    """Per season: raw rows read, rows kept and rows quarantined (distinct rows)."""
    quarantined = ~F.col("status").isin(LATEST, "superseded")
    return (annotated.groupBy("season")
            .agg(F.sum("n_copies").alias("rows_read"),
                 F.count_if(F.col("status") == LATEST).alias("rows_kept"),
                 F.count_if(quarantined).alias("rows_quarantined"),
                 F.count_if(F.col("status") == CONFLICT).alias("rows_conflict")))


def box_scores_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean box scores read from ``data_dir`` (lazy)."""
    return clean_box_scores(feeds.box_scores(spark, data_dir))


def betting_lines_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean betting lines read from ``data_dir`` (lazy)."""
    return clean_betting_lines(feeds.betting_lines(spark, data_dir))


@dataclass
class IngestOutput:
    clean_path: str
    quarantine_path: str
    counts_path: str | None


def _write_ingest(annotated: DataFrame, columns: list[str], out_dir: str, with_counts: bool) -> IngestOutput:
    annotated = annotated.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean_path, quarantine_path = f"{out_dir}/clean", f"{out_dir}/quarantine"
        (annotated.where(F.col("status") == LATEST).select(*columns)
         .write.mode("overwrite").partitionBy("season").parquet(clean_path))
        (annotated.where(~F.col("status").isin(LATEST, "superseded"))
         .select(*columns, F.col("status").alias("reason"))
         .write.mode("overwrite").parquet(quarantine_path))
        counts_path = None
        if with_counts:
            counts_path = f"{out_dir}/load_counts"
            load_counts(annotated).coalesce(1).write.mode("overwrite").parquet(counts_path)
        return IngestOutput(clean_path, quarantine_path, counts_path)
    finally:
        annotated.unpersist()


def write_box_scores_ingest(raw: DataFrame, out_dir: str) -> IngestOutput:
    """Write the clean table (partitioned by season), the quarantine with reasons and per-season counts."""
    return _write_ingest(annotate_box_scores(raw), CLEAN_BOX_COLUMNS, out_dir, with_counts=True)


def write_betting_lines_ingest(raw: DataFrame, out_dir: str) -> IngestOutput:
    """Write the clean lines (partitioned by season) and the quarantine with reasons."""
    return _write_ingest(annotate_betting_lines(raw), CLEAN_LINE_COLUMNS, out_dir, with_counts=True)


def ingest_box_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the box-score ingest job and return the clean table as written.

    Writes the clean table partitioned by season, the quarantine with reasons
    and per-season load counts under ``out_dir`` (by default a fresh folder
    under the session's shared checkpoint folder).
    """
    out = out_dir or job_dir(spark, "ingest_box_scores")
    raw = feeds.box_scores(spark, data_dir)
    written = write_box_scores_ingest(raw, out)
    schema = clean_box_scores(raw).schema
    return spark.read.schema(schema).parquet(written.clean_path).select(*CLEAN_BOX_COLUMNS)


def ingest_betting_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the betting-line ingest job and return the clean table as written."""
    out = out_dir or job_dir(spark, "ingest_betting_lines")
    raw = feeds.betting_lines(spark, data_dir)
    written = write_betting_lines_ingest(raw, out)
    schema = clean_betting_lines(raw).schema
    return spark.read.schema(schema).parquet(written.clean_path).select(*CLEAN_LINE_COLUMNS)


def _sql_nan_to_null(c: str) -> str:
    # Tested through text: DuckDB folds isnan() to false when Parquet statistics show no NaN.
    return f"CASE WHEN lower(CAST({c} AS VARCHAR)) = 'nan' THEN NULL ELSE {c} END AS {c}"


_VERSIONED_SQL = """
    distinct_rows AS (SELECT *, count(*) AS n_copies FROM {table} GROUP BY ALL),
    flagged AS (
        SELECT *, coalesce(loaded_at = max(loaded_at) OVER (PARTITION BY game_id, team_id), false) AS is_latest
        FROM distinct_rows),
    versions AS (
        SELECT *, count(*) FILTER (WHERE is_latest) OVER (PARTITION BY game_id, team_id) AS n_latest
        FROM flagged),
    kept AS (SELECT * FROM versions WHERE is_latest AND n_latest = 1)"""

#: DuckDB statement for the clean box-score table, over a view named ``box_scores``.
CLEAN_BOX_SCORES_SQL = f"""
WITH {_VERSIONED_SQL.format(table="box_scores")},
    complete AS (SELECT *, count(*) OVER (PARTITION BY game_id) AS n_rows FROM kept)
SELECT game_id, team_id, game_sequence,
    coalesce(try_strptime(game_date, '%Y-%m-%d'),
             try_strptime(substr(game_date_est, 1, 10), '%Y-%m-%d'))::DATE AS game_day,
    coalesce(season, nullif(regexp_extract(source_file, 'season=([0-9]{{4}}-[0-9]{{4}})', 1), '')) AS season,
    team_abbreviation, team_city_name, team_wins_losses,
    {", ".join(feeds.QUARTER_COLS + feeds.OVERTIME_COLS + feeds.COUNT_COLS)},
    {", ".join(_sql_nan_to_null(c) for c in feeds.RATE_COLS)},
    loaded_at
FROM complete WHERE n_rows = 2
"""

#: DuckDB statement for the clean betting-line table, over a view named ``betting_lines``.
CLEAN_BETTING_LINES_SQL = f"""
WITH {_VERSIONED_SQL.format(table="betting_lines")}
SELECT game_id, team_id, line_date, season, lower(regexp_replace(location, '^\\s+|\\s+$', '', 'g')) AS location, team, opp_team,
    {", ".join(_sql_nan_to_null(c) for c in LINE_PRICES)},
    pts, spread, total, result
FROM kept WHERE lower(regexp_replace(location, '^\\s+|\\s+$', '', 'g')) IN ('home', 'away')
"""

#: DuckDB statement for the same rows with every column of the feed.
WIDE_BETTING_LINES_SQL = f"""
WITH {_VERSIONED_SQL.format(table="betting_lines")}
SELECT * EXCLUDE (n_copies, is_latest, n_latest)
    REPLACE (lower(regexp_replace(location, '^\\s+|\\s+$', '', 'g')) AS location,
             {", ".join(_sql_nan_to_null(f.name) for f in feeds.BETTING_LINES_SCHEMA if f.dataType.typeName() == "double")})
FROM kept WHERE lower(regexp_replace(location, '^\\s+|\\s+$', '', 'g')) IN ('home', 'away')
"""
