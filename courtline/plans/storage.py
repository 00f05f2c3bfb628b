"""Writing job outputs to the shared folder and reading them back.

Reading a written table back cuts the lineage: downstream work starts from
files on shared storage, so a lost executor never forces a recomputation of
the whole upstream plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.session import job_dir


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Overwrite a Parquet table at ``path``; returns the path."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def materialize(spark: SparkSession, df: DataFrame, name: str, out_path: str | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` (to ``out_path`` or a fresh folder under the shared folder) and read it back.

    Columns and types come back exactly as written, in the original order.
    """
    path = out_path or f"{job_dir(spark, name)}/{name}"
    write_table(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
