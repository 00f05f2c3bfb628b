"""Column and row operators used across the jobs: projection, renaming, filtering, ordering, sets.

They are small compositions of DataFrame methods, written once so that the
rules (strict or lenient names, whole-token matching, NULLs last with a
unique tie-break) stay the same everywhere.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.operators.history import running_before


def project(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None,
            strict: bool = True) -> DataFrame:
    """Keep and/or drop listed columns; a missing name raises when ``strict``, else is ignored."""
    missing = [c for c in [*(keep or []), *(drop or [])] if c not in df.columns]
    if strict and missing:
        raise ValueError(f"unknown columns: {missing}")
    out = df.select(*[c for c in keep if c in df.columns]) if keep is not None else df
    return out.drop(*[c for c in (drop or []) if c in out.columns])


def _tokens(name: str) -> list[str]:
    return name.lower().split("_")


def drop_matching(df: DataFrame, substrings: list[str], keep: list[str] | None = None, anywhere: bool = False) -> DataFrame:
    """Drop columns whose lower-case name contains any of ``substrings``, except ``keep``.

    A text must be a whole ``_`` token of the name, or with ``anywhere`` may stand at any place in it.
    """
    wanted = [s.lower() for s in substrings]
    kept = set(keep or [])
    cols = [c for c in df.columns if c in kept or not any(w in (c.lower() if anywhere else _tokens(c)) for w in wanted)]
    return df.select(*cols)


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None, prefix: str | None = None,
                   strip: str | None = None) -> DataFrame:
    """Rename by mapping, then add ``prefix`` to or strip ``strip`` from every other column name."""
    mapping = dict(mapping or {})
    for c in df.columns:
        if c in mapping:
            continue
        if prefix:
            mapping[c] = f"{prefix}{c}"
        elif strip and c.startswith(strip):
            mapping[c] = c[len(strip):]
    return df.withColumnsRenamed(mapping)


def reorder_columns(df: DataFrame, first: list[str] | None = None, last: list[str] | None = None) -> DataFrame:
    """Move ``first`` to the front and ``last`` to the end, keeping the rest in order."""
    first, last = list(first or []), list(last or [])
    middle = [c for c in df.columns if c not in first and c not in last]
    return df.select(*first, *middle, *last)


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any column (or in ``subset``)."""
    return df.dropna(subset=subset)


def on_dates(df: DataFrame, date_cols: list[str], calendar: DataFrame, calendar_col: str = "excl_date",
             keep: bool = True) -> DataFrame:
    """Rows where any of ``date_cols`` is a calendar date (``keep``), or where none is.

    The calendar holds at most one row per day, so it is broadcast; semi and
    anti joins keep NULL dates out of matches.
    """
    days = F.broadcast(calendar.select(F.col(calendar_col).alias("_cal")).distinct())
    cond = reduce(lambda a, b: a | b, [df[c] == days["_cal"] for c in date_cols])
    return df.join(days, cond, "left_semi" if keep else "left_anti")


def cast_columns(df: DataFrame, types: dict[str, str], strict: bool = False) -> DataFrame:
    """Cast columns; unreadable values become NULL unless ``strict`` (ANSI cast, which raises)."""
    return df.withColumns({c: (F.col(c).cast(t) if strict else F.col(c).try_cast(t)) for c, t in types.items()})


def sort_rows(df: DataFrame, keys: list[str | Column], descending: bool = False) -> DataFrame:
    """Global sort with NULLs last; pass a unique last key for a total order."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return df.orderBy(*[(c.desc_nulls_last() if descending else c.asc_nulls_last()) for c in cols])


def slice_rows(df: DataFrame, order: list[str], start: int, n: int) -> DataFrame:
    """Rows ``start`` to ``start + n - 1`` in ``order`` (NULLs last)."""
    return sort_rows(df, order).offset(start).limit(n)


def top_k(df: DataFrame, col: str, k: int, tiebreak: str) -> DataFrame:
    """The ``k`` rows with the largest ``col`` (ties by ``tiebreak`` ascending); a top-k, not a full sort."""
    return df.orderBy(F.col(col).desc_nulls_last(), F.col(tiebreak).asc_nulls_last()).limit(k)


def argmax_row(df: DataFrame, col: str, tiebreak: str) -> DataFrame:
    """The first row holding the highest ``col``."""
    return top_k(df, col, 1, tiebreak)


def union_tables(dfs: list[DataFrame]) -> DataFrame:
    """Union by column name; columns absent from a table become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).distinct()


def column_mean(df: DataFrame, cols: list[str]) -> DataFrame:
    """Mean of non-NULL values per column; booleans count as 0 and 1."""
    return df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols])


def running_total(df: DataFrame, keys: list[str], day: str, order: list[str], col: str, start: float,
                  name: str = "running_total") -> DataFrame:
    """``start`` plus the sum of ``col`` up to and including each row, per group, in (day, order) order."""
    hist = running_before(df, keys, day, order, {"_before": F.coalesce(F.col(col).cast("double"), F.lit(0.0))})
    return hist.withColumn(name, F.lit(start) + F.col("_before") + F.coalesce(F.col(col).cast("double"), F.lit(0.0))) \
        .drop("_before", "_before_prev_days", "seq_pos", "seq_pos_day")


def sequence_number(df: DataFrame, keys: list[str], day: str, order: list[str], name: str = "seq") -> DataFrame:
    """Numbers rows from 1 per group in (day, order) order, without a group-wide window."""
    hist = running_before(df, keys, day, order, {"_one": F.lit(1)})
    return hist.withColumn(name, (F.col("seq_pos") + 1).cast("int")) \
        .drop("_one", "_one_prev_days", "seq_pos", "seq_pos_day")


def keep_last(df: DataFrame, keys: list[str], order: str, value_cols: list[str]) -> DataFrame:
    """One row per key: the values of the row with the largest ``order`` (an aggregate, not a sort)."""
    last = F.max_by(F.struct(*value_cols), F.col(order))
    return df.groupBy(*keys).agg(F.max(order).alias(order), last.alias("_last")) \
        .select(*keys, order, *[F.col(f"_last.{c}").alias(c) for c in value_cols])


def attach(left: DataFrame, right: DataFrame, on: list[str], prefix: str = "", how: str = "left") -> DataFrame:
    """Join ``right`` onto ``left`` by keys, prefixing ``right``'s other columns (side features, lines)."""
    renamed = right.select(*on, *[F.col(c).alias(f"{prefix}{c}") for c in right.columns if c not in on])
    return left.join(renamed, on, how)
