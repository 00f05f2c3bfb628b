"""Session helpers: building a session for command-line runs and finding the shared folder.

Jobs that must write tables or cut lineage use the folder named by the
cluster's ``spark.checkpoint.dir`` setting, which on a cluster is shared
storage visible to every executor.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

#: Settings every session should carry. Timestamps are UTC and adaptive
#: execution coalesces shuffle partitions and splits skewed joins at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "courtline",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session.

    Reads ``spark.checkpoint.dir`` from the session, then the folder given to
    ``SparkContext.setCheckpointDir``. Raises when neither is set: output of a
    distributed job must not land on one machine's local disk.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to storage every executor can reach."
    )


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of one job under the shared folder."""
    run = run_id or uuid.uuid4().hex[:12]
    return f"{shared_dir(spark)}/courtline/{job}/{run}"


def table_path(base_dir: str, name: str) -> str:
    """Path of a Parquet table called ``name`` inside ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")
