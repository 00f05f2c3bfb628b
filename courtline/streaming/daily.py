"""The clean box-score table kept current by daily merges, with its state on every earlier day.

A batch holds what was loaded on one calendar day, so a later batch always supersedes an earlier one. What a
batch changes is therefore known from its own rows: the latest version of every (game, team) in it. Merging
appends just that and reads nothing back, and any number of waiting days merge in one job. A table as of a
day is the latest change of each key until then, judged by the rules of the ingest: late rows complete their
game and release it from quarantine, corrections replace what they correct.

Changes are written to a folder for each run, named after its last day; a folder without its marker was cut
short and is neither read nor counted, so a restart goes on after the last merged day. Every so many runs the latest
rows of all keys are written as a snapshot, so reading the table does not grow with its history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.records import utc_day
from courtline.operators.dedup import LATEST, version_status
from courtline.plans import ingest
from courtline.session import job_dir
from courtline.sources import feeds

KEYS = ["game_id", "team_id"]
RAW_COLUMNS = [field.name for field in feeds.BOX_SCORES_SCHEMA.fields]
#: Rows of the state: the raw columns and the batch's day, counted from 1970-01-01.
STATE_SCHEMA = T.StructType([*feeds.BOX_SCORES_SCHEMA.fields, T.StructField("day", T.IntegerType())])
#: Runs after which the changes since the last snapshot are compacted.
RUNS_BETWEEN_SNAPSHOTS = 30


def finished(spark: SparkSession, folder: str) -> list[int]:
    """The last days of the runs that were written to the end, ascending."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    markers = files.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/through=*/_SUCCESS")) or []
    return sorted(int(marker.getPath().getParent().getName().removeprefix("through=")) for marker in markers)


def state_rows(spark: SparkSession, state_dir: str, day: int | None = None) -> DataFrame:
    """The changes that matter for the table as of ``day`` (default: now): the last snapshot until then and what came after it."""
    runs = finished(spark, f"{state_dir}/changes")
    snapshot = max((n for n in finished(spark, f"{state_dir}/snapshots") if day is None or n <= day), default=None)
    # A run may reach beyond the day asked for, but later runs begin after it.
    needed, before = [], None
    for run in runs:
        if (snapshot is None or run > snapshot) and (day is None or before is None or before < day):
            needed.append(f"{state_dir}/changes/through={run}")
        before = run
    if snapshot is not None:
        needed.append(f"{state_dir}/snapshots/through={snapshot}")
    if not needed:
        return spark.createDataFrame([], STATE_SCHEMA)
    rows = spark.read.schema(STATE_SCHEMA).parquet(*needed)
    return rows if day is None else rows.where(F.col("day") <= day)


def latest_rows(rows: DataFrame) -> DataFrame:
    """Of each key the rows of its last batch: one, or several if they contradict each other."""
    last = F.max("day").over(Window.partitionBy(*KEYS))
    return rows.withColumn("_last", last).where("day = _last").drop("_last")


def table_as_of(spark: SparkSession, state_dir: str, day: int | None = None) -> DataFrame:
    """The clean table after the merge of ``day`` (default: of the last merged day)."""
    return ingest.clean_box_scores(latest_rows(state_rows(spark, state_dir, day)).select(*RAW_COLUMNS))


def quarantine_as_of(spark: SparkSession, state_dir: str, day: int | None = None) -> DataFrame:
    """Rows in quarantine after the merge of ``day``: contradictions and games without exactly two teams, with the ``reason``."""
    judged = ingest.annotate_box_scores(latest_rows(state_rows(spark, state_dir, day)).select(*RAW_COLUMNS))
    return judged.where(F.col("status") != LATEST).select(*ingest.CLEAN_BOX_COLUMNS, F.col("status").alias("reason"))


def compact(spark: SparkSession, state_dir: str) -> None:
    """Write the latest rows of all keys as a snapshot of the last merged day."""
    runs = finished(spark, f"{state_dir}/changes")
    if runs:
        latest_rows(state_rows(spark, state_dir)).write.mode("overwrite").parquet(f"{state_dir}/snapshots/through={runs[-1]}")


def merge_days(spark: SparkSession, raw: DataFrame, state_dir: str, runs_between_snapshots: int = RUNS_BETWEEN_SNAPSHOTS) -> int | None:
    """Merge all days of ``raw`` after the last merged one; returns the last merged day, None before the first.

    Days are complete when they are merged: pass what was loaded until yesterday. Rows of merged days are skipped,
    so merging anything again changes nothing.
    """
    runs = finished(spark, f"{state_dir}/changes")
    waiting = raw.select(*RAW_COLUMNS, F.unix_date(utc_day("loaded_at")).alias("day"))
    if runs:
        waiting = waiting.where(F.col("day") > runs[-1])
    last = waiting.agg(F.max("day")).first()[0]
    if last is None:
        return runs[-1] if runs else None
    changes = version_status(waiting, [*KEYS, "day"], "loaded_at", cluster_keys=["game_id"], status_col="_status")
    changes.where("_status != 'superseded'").select(*STATE_SCHEMA.names).write.mode("overwrite").parquet(f"{state_dir}/changes/through={last}")
    snapshot = max(finished(spark, f"{state_dir}/snapshots"), default=-1)
    if sum(run > snapshot for run in [*runs, last]) >= runs_between_snapshots:
        compact(spark, state_dir)
    return last


def upsert_box_scores(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge the feed's waiting days into the table under ``state_dir`` (default: a new one in the shared folder) and return it."""
    state_dir = state_dir or job_dir(spark, "upsert_box_scores")
    merge_days(spark, feeds.box_scores(spark, data_dir), state_dir)
    return table_as_of(spark, state_dir)
