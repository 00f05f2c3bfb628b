"""Versioned-row deduplication: exact repeats, corrected resends and conflicts.

Feeds resend rows: an exact copy of a row counts once, and a later version of
a key supersedes earlier ones. When two *different* rows share the latest
version stamp, the feed contradicts itself and the key is a conflict.

One shuffle does all of it: the input is hash-partitioned on a cluster key
that is a prefix of the row key (for box scores, ``game_id``), and the
distinct-row aggregate and every window after it reuse that partitioning.
A single cluster key never holds more than a handful of rows, so no task
receives a hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Status values assigned to distinct rows.
LATEST, SUPERSEDED, CONFLICT = "latest", "superseded", "conflict"


def version_status(df: DataFrame, keys: list[str], version_col: str,
                   cluster_keys: list[str] | None = None,
                   copies_col: str = "n_copies", status_col: str = "version_status") -> DataFrame:
    """One row per distinct input row, with its number of copies and a status.

    ``status`` is ``latest`` for the single newest version of its key,
    ``superseded`` for older versions and ``conflict`` for every version of a
    key whose newest stamp is shared by two different rows.
    """
    cluster = cluster_keys or keys
    fixed = list(dict.fromkeys([*cluster, *keys, version_col]))
    # Two 64-bit hashes stand for the whole row, so columns that nobody reads later are not shuffled. Hashes pass over NULL: flags mark it.
    row = [*df.columns, *[F.isnull(c) for c in df.columns]]
    hashed = df.withColumns({f"_row_{i}": F.xxhash64(F.lit(i), *row) for i in range(2)})
    distinct_rows = (hashed.repartition(*cluster)
                     .groupBy(*fixed, "_row_0", "_row_1")
                     .agg(F.count(F.lit(1)).alias(copies_col),
                          *[F.any_value(c).alias(c) for c in df.columns if c not in fixed])
                     .select(*df.columns, copies_col))
    by_key = Window.partitionBy(*keys)
    is_latest = F.coalesce(F.col(version_col) == F.max(version_col).over(by_key), F.lit(False))
    with_flag = distinct_rows.withColumn("_is_latest", is_latest)
    n_latest = F.count_if(F.col("_is_latest")).over(by_key)
    return (with_flag
            .withColumn(status_col,
                        F.when(n_latest > 1, F.lit(CONFLICT))
                        .when(F.col("_is_latest"), F.lit(LATEST))
                        .otherwise(F.lit(SUPERSEDED)))
            .drop("_is_latest"))


def flag_incomplete_groups(df: DataFrame, group_keys: list[str], status_col: str,
                           keep_status: str, expected: int, bad_status: str) -> DataFrame:
    """Re-label ``keep_status`` rows of groups that do not hold exactly ``expected`` of them."""
    n_kept = F.count_if(F.col(status_col) == keep_status).over(Window.partitionBy(*group_keys))
    return df.withColumn(
        status_col,
        F.when((F.col(status_col) == keep_status) & (n_kept != expected), F.lit(bad_status))
        .otherwise(F.col(status_col)))
