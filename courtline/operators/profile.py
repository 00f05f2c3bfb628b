"""Profiling operators: missing values, distribution summaries, group-size checks.

Exact quantiles are computed without gathering a column into one task: the
column is reduced to a histogram of distinct values (a distributed
aggregate), cumulative counts over the sorted values come from the blocked
running-sum operator, and each requested rank is then located with a filter.
Approximate quantiles use Spark's mergeable quantile sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.operators.history import BLOCK_ROWS, even_blocks, running_before

#: Size parameter of quantile sketches: about 35 kB each.
SKETCH_SIZE = 2_000


def _numeric_types() -> tuple[str, ...]:
    return ("byte", "short", "integer", "long", "float", "double", "decimal")


def is_numeric(dtype) -> bool:
    return dtype.typeName() in _numeric_types() or dtype.typeName().startswith("decimal")


def missing_flag(df: DataFrame, column: str) -> Column:
    """NULL, or NaN in a floating column; an empty string is not missing."""
    dtype = df.schema[column].dataType.typeName()
    c = F.col(column)
    return (c.isNull() | F.isnan(c)) if dtype in ("double", "float") else c.isNull()


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, missing rows, share missing and an any-missing flag.

    One pass: a single aggregate computes every column's count, then a
    ``stack`` turns the one wide row into one row per column.
    """
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("n_rows"),
                  *[F.count_if(missing_flag(df, c)).alias(f"m{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c}', m{i}" for i, c in enumerate(cols))
    long = wide.selectExpr("n_rows", f"stack({len(cols)}, {pairs}) AS (column_name, n_missing)")
    return long.select(
        F.lit(table_name).alias("table_name"), "column_name", "n_rows",
        F.col("n_missing").cast("long").alias("n_missing"),
        F.try_divide(F.col("n_missing").cast("double"), F.col("n_rows").cast("double")).alias("missing_share"),
        (F.col("n_missing") > 0).alias("any_missing"))


def melt(df: DataFrame, columns: list[str], name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Long form (column name, value) of the listed columns, NULL values dropped; no shuffle."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias(value_col))
                      for c in columns])
    return df.select(F.inline(pairs)).where(F.col(value_col).isNotNull())


def exact_quantiles(long: DataFrame, probs: dict[str, float], name_col: str = "column_name",
                    value_col: str = "value", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Exact quantiles by linear interpolation at 0-based rank ``(n - 1) q``, per name.

    ``long`` holds (name, value) rows with no NULL value. Returns one row per
    name with ``n`` and one column per entry of ``probs``.
    """
    hist = long.groupBy(name_col, value_col).agg(F.count(F.lit(1)).alias("cnt"))
    blocked = even_blocks(hist, [name_col, value_col], block_rows)
    cum = running_before(blocked, [name_col], "_block", [value_col], {"below": F.col("cnt")})
    cum = cum.join(blocked.groupBy(name_col).agg(F.sum("cnt").alias("n")), name_col)
    cum = cum.withColumn("upto", F.col("below") + F.col("cnt"))
    aggs = []
    for label, q in probs.items():
        pos = (F.col("n") - 1) * F.lit(q)
        k_lo, k_hi = F.floor(pos), F.ceil(pos)
        at = lambda k: (F.col("below") <= k) & (k < F.col("upto"))
        aggs += [F.max(F.when(at(k_lo), F.col(value_col))).alias(f"_{label}_lo"),
                 F.max(F.when(at(k_hi), F.col(value_col))).alias(f"_{label}_hi"),
                 F.first(pos - k_lo).alias(f"_{label}_frac")]
    picked = cum.groupBy(name_col).agg(F.first("n").alias("n"), *aggs)
    return picked.select(name_col, F.col("n").cast("long").alias("n"), *[
        (F.col(f"_{label}_lo") + F.col(f"_{label}_frac") * (F.col(f"_{label}_hi") - F.col(f"_{label}_lo"))).alias(label)
        for label in probs])


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of each column's non-null values."""
    long = melt(df, columns)
    moments = long.groupBy("column_name").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    quartiles = exact_quantiles(long, {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    return (moments.join(quartiles, "column_name")
            .select("column_name", "n", "mean", "std", "min", "q25", "q50", "q75", "max"))


def quantile_sketches(df: DataFrame, columns: list[str], by: list[str]) -> DataFrame:
    """Per group and column: ``n``, exact ``min`` and ``max``, and a ``sketch`` of the non-null values.

    Sketches stay small whatever a group holds, and can be merged later: keep them, and new groups need no second look at old rows.
    """
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]))
    return df.select(*by, values).where("value IS NOT NULL").groupBy(*by, "column_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))


def merged_quantiles(sketches: DataFrame, probs: dict[str, float], by: list[str] | None = None) -> DataFrame:
    """Distribution of each column over all groups of ``sketches`` (or within coarser groups ``by``): one column per entry of ``probs``.

    Each quantile is a value of the column; its rank is off by about 0.2 % of the rows.
    """
    keys = [*(by or []), "column_name"]
    merged = sketches.groupBy(*keys).agg(F.sum("n").alias("n"), F.min("min").alias("min"), F.max("max").alias("max"),
                                         F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    found = merged.withColumn("_q", F.kll_sketch_get_quantile_double("sketch", F.array(*[F.lit(float(q)) for q in probs.values()])))
    return found.select(*keys, "n", "min", *[F.get("_q", i).alias(label) for i, label in enumerate(probs)], "max")


def group_size_violations(df: DataFrame, key: str, expected: int = 2, distinct_col: str | None = None) -> DataFrame:
    """Keys whose row count differs from ``expected``, with the count (and distinct values of a column)."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    if distinct_col:
        aggs.append(F.count_distinct(distinct_col).alias(f"n_{distinct_col}s"))
    return df.groupBy(key).agg(*aggs).where(F.col("n_rows") != expected)


def column_means(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row with the mean of each column's non-null values (booleans count as 0/1)."""
    return df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns])


def impute_mean(df: DataFrame, columns: list[str]) -> DataFrame:
    """NULLs replaced by the column mean over the whole table; a column with no value stays NULL.

    The means come from one distributed aggregate whose single result row is
    applied as literals, so the table is scanned once for the fit.
    """
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns]).first()
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(means[c]).cast("double")) for c in columns})
