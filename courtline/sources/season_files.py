"""Per-season CSV files: export in two header layouts and read back by header name.

Exported folders are named ``season=YYYY-YYYY``, below one for each layout, and carry no season column.
Seasons starting in an even year list the columns in table order; odd ones
list them in reverse, with a blank header in place of ``game_day`` (as some
historical files have). Reading binds columns by header name: the header
line of a folder is parsed first and the declared types are arranged in
that order, because Spark's CSV reader binds a given schema by position.

The options keep values exact: NULL is an unquoted empty field, an empty
string is a quoted empty field, quotes are doubled, surrounding spaces are
kept, and timestamps carry microseconds and their offset.
"""

from __future__ import annotations

import csv
import io
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "dateFormat": "yyyy-MM-dd",
}
#: Quoted empty fields are read as this marker and turned back into ``''``; Spark
#: would otherwise compare them with the NULL marker and return NULL.
EMPTY_MARKER = "\u0001"
READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": EMPTY_MARKER, "multiLine": "true", "mode": "FAILFAST"}


#: Header layouts and their folders: columns in order, or reversed with a blank date header.
LAYOUTS = ("in_order", "reversed")


def reversed_layout(season: str = "season") -> Column:
    """Seasons that start in an odd year use the reversed layout; rows without a season don't."""
    return F.coalesce(F.substring(season, 1, 4).try_cast("int") % 2 == 1, F.lit(False))


def write_season_files(df: DataFrame, base: str, blank_col: str = "game_day") -> None:
    """Write CSV files into a folder for each season, below one for its header layout. Rows without a season have a folder too."""
    columns = [c for c in df.columns if c != "season"]
    for layout in LAYOUTS:
        if layout == "reversed":
            out = df.where(reversed_layout()).select("season", *[F.col(c).alias("" if c == blank_col else c) for c in reversed(columns)])
        else:
            out = df.where(~reversed_layout()).select("season", *columns)
        out.write.mode("overwrite").options(**CSV_OPTIONS).partitionBy("season").csv(f"{base}/{layout}")


def header_names(spark: SparkSession, folder: str) -> list[str]:
    """Column names from a folder's header line (a blank name stays blank); none if it holds no file."""
    first = spark.read.schema("value string").text(folder).first()
    return next(csv.reader(io.StringIO(first["value"]))) if first else []


def read_season_files(spark: SparkSession, base: str, schema: T.StructType, blank_col: str = "game_day") -> DataFrame:
    """All seasons' files, read once for each header layout.

    Columns are bound by header name with the declared types, and ``season`` comes from the folder's name.
    """
    by_name = {f.name: f for f in schema.fields}
    parts = [spark.createDataFrame([], schema)]
    for layout in LAYOUTS:
        names = [n if n != "" else blank_col for n in header_names(spark, f"{base}/{layout}")]
        if names:
            ordered = T.StructType([*(T.StructField(f"_c{i}", by_name[n].dataType) for i, n in enumerate(names)), by_name["season"]])
            rows = spark.read.schema(ordered).options(**READ_OPTIONS).csv(f"{base}/{layout}")
            found = {n: F.col(f"_c{i}") for i, n in enumerate(names)}
            for n, column in found.items():
                if isinstance(by_name[n].dataType, T.StringType):
                    found[n] = F.when(column == EMPTY_MARKER, F.lit("")).otherwise(column)
            parts.append(rows.select(*[(found[n] if n in found else F.col(n)).alias(n) for n in schema.names]))
    return reduce(DataFrame.unionByName, parts)


def season_files_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the clean box scores as per-season CSV folders and read them back with declared types."""
    from courtline.plans import ingest
    from courtline.session import job_dir

    from pyspark import StorageLevel

    clean = ingest.box_scores_clean(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    base = out_dir or f"{job_dir(spark, 'season_files')}/csv"
    try:
        write_season_files(clean, base)
    finally:
        clean.unpersist()
    return read_season_files(spark, base, clean.schema)
