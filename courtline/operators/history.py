"""Point-in-time history operators for entity-by-time tables.

All of them answer "what was known before this row?" over a sequence ordered
by a day column and a tie-break column, inside a group such as (season, team).

Scale design. A plain ``Window.partitionBy(group).orderBy(day)`` puts a whole
group in one task, and one entity (a touring team present in a fifth of all
games) can hold a large share of the rows. These operators split the
sequence into *blocks* (one block per day):

1. rows are hash-partitioned by (group, day) and running sums are taken
   within each block;
2. block totals form a small table (one row per group and day) on which the
   running offsets over earlier days are computed;
3. offsets are joined back on (group, day).

The largest task then holds one entity's rows of one day, and the only
group-wide window runs over the small block table. Group and day form one key,
so the rows of step 1 stay where they are in step 3. Steps 1 and 2 each read
the input, but share its shuffle: pass a written table where much work lies
behind it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.plans.storage import materialize

_UNBOUNDED = Window.unboundedPreceding
#: Rows of a block where blocks are cut by size.
BLOCK_ROWS = 500_000


def even_blocks(df: DataFrame, order_cols: list[str], rows: int = BLOCK_ROWS) -> DataFrame:
    """``df`` with a number ``_block`` that cuts its rows, in the order of ``order_cols``, into blocks of about ``rows`` rows.

    The blocks follow the data, however unevenly its values lie, so none grows with the table; rows equal in
    ``order_cols`` share a block. The cuts come from Spark's range partitioning, which samples the rows. They are
    therefore written once and read back: every later use, and every rerun of a lost task, sees the same blocks.
    """
    spark = df.sparkSession
    written = materialize(spark, df, "rows_to_order")
    blocks = 1 + written.count() // rows
    if blocks == 1:
        return written.withColumn("_block", F.lit(0))
    ranges = written.repartitionByRange(blocks, *order_cols)
    return materialize(spark, ranges.withColumn("_block", F.spark_partition_id()), "ordered_blocks")


def running_before(df: DataFrame, group_cols: list[str], day_col: str, order_cols: list[str],
                   sums: dict[str, Column]) -> DataFrame:
    """Sums over strictly earlier rows of the same group, in (day, order) order.

    Rows with a NULL day come after every dated row. Adds, for every name ``k``
    in ``sums``:

    * ``k`` — sum over all strictly earlier rows (0 when there are none);
    * ``k + '_prev_days'`` — sum over rows on strictly earlier days;

    and ``seq_pos`` (0-based position in the group) and ``seq_pos_day``
    (number of rows on strictly earlier days).
    """
    names = list(sums)
    # Unlike the columns in it, the key is never NULL, so a plain equality joins on it.
    key = F.struct(*group_cols, F.col(day_col).isNull().alias("_day_null"), F.col(day_col).alias("_day"))
    at = F.col("_at").getField
    # Group and day travel within the key, and the values are worked out after the shuffle, which then carries each column once.
    inside = {**{c: at(c) for c in group_cols}, day_col: at("_day")}
    dealt = df.withColumn("_at", key).drop(*inside).repartition("_at")
    tmp = dealt.withColumns(inside).withColumns({f"_v_{k}": v for k, v in sums.items()})
    block = Window.partitionBy("_at")
    # All other columns break ties. So reruns agree, and both uses of the rows need the same columns and share one shuffle.
    ordered = block.orderBy(*order_cols, *[c for c, kind in dealt.dtypes if c not in ("_at", *order_cols) and "map<" not in kind and "variant" not in kind])
    running = ordered.rowsBetween(_UNBOUNDED, -1)
    with_block = tmp.withColumns({
        "_in_pos": F.row_number().over(ordered) - 1,
        "_blk_n": F.count(F.lit(1)).over(block),
        **{f"_in_{k}": F.coalesce(F.sum(f"_v_{k}").over(running), F.lit(0)) for k in names},
        **{f"_blk_{k}": F.coalesce(F.sum(f"_v_{k}").over(block), F.lit(0)) for k in names},
    })
    earlier_days = Window.partitionBy(*[at(c) for c in group_cols]).orderBy(at("_day_null"), at("_day")).rowsBetween(_UNBOUNDED, -1)
    offsets = with_block.where(F.col("_in_pos") == 0).select(
        "_at", *[F.coalesce(F.sum(f"_blk_{k}").over(earlier_days), F.lit(0)).alias(f"_off_{k}") for k in ["n", *names]])
    return with_block.join(offsets, "_at").select(
        *df.columns,
        *[(F.col(f"_off_{k}") + F.col(f"_in_{k}")).alias(k) for k in names],
        *[F.col(f"_off_{k}").alias(f"{k}_prev_days") for k in names],
        (F.col("_off_n") + F.col("_in_pos")).cast("long").alias("seq_pos"),
        F.col("_off_n").cast("long").alias("seq_pos_day"),
    )


def prior_mean(df: DataFrame, group_cols: list[str], day_col: str, order_cols: list[str],
               value_cols: list[str], prefix: str = "prior_", fill: float | None = None) -> DataFrame:
    """Mean of each non-null value over strictly earlier rows of the group.

    NULL when there is no earlier non-null value, or ``fill`` when given.
    """
    sums = {}
    for c in value_cols:
        sums[f"_s_{c}"] = F.col(c).cast("double")
        sums[f"_c_{c}"] = F.col(c).isNotNull().cast("long")
    hist = running_before(df, group_cols, day_col, order_cols, sums)
    means = {}
    for c in value_cols:
        mean = F.try_divide(F.col(f"_s_{c}"), F.col(f"_c_{c}").cast("double"))
        means[f"{prefix}{c}"] = F.coalesce(mean, F.lit(fill)) if fill is not None else mean
    return hist.withColumns(means).select(*df.columns, *means)


def prior_sum(df: DataFrame, group_cols: list[str], day_col: str, order_cols: list[str],
              value_cols: list[str], prefix: str = "prior_sum_") -> DataFrame:
    """Sum of each value over strictly earlier rows of the group, NULL counted as 0; 0 when none."""
    sums = {f"{prefix}{c}": F.coalesce(F.col(c).cast("long"), F.lit(0)) for c in value_cols}
    return running_before(df, group_cols, day_col, order_cols, sums).select(*df.columns, *sums)


def recent_rate(df: DataFrame, group_cols: list[str], day_col: str, order_cols: list[str],
                flag_col: str, n: int = 10, count_name: str = "n_history",
                rate_name: str = "recent_rate") -> DataFrame:
    """Share of ``flag_col`` over the group's last ``n`` rows on strictly earlier days.

    Rows with a NULL day are never history and get no history themselves
    (count 0, rate NULL). The last-``n`` frame is found by position: with
    ``C`` rows on earlier days, the frame is positions ``[C - n, C)``, and
    its flag total is the running total at ``C`` minus the running total at
    ``C - n``, fetched with an equi-join on position. No window spans the
    whole group.
    """
    dated = df.where(F.col(day_col).isNotNull())
    undated = df.where(F.col(day_col).isNull())
    hist = running_before(dated, group_cols, day_col, order_cols,
                          {"_w": F.coalesce(F.col(flag_col).cast("long"), F.lit(0))})
    hist = materialize(df.sparkSession, hist, "running_rates")
    lookup = hist.select(*[F.col(c).alias(f"_l_{c}") for c in group_cols],
                         F.col("seq_pos").alias("_l_pos"), F.col("_w").alias("_l_w"))
    start = F.col("seq_pos_day") - n
    cond = reduce(lambda a, b: a & b,
                  [hist[c].eqNullSafe(lookup[f"_l_{c}"]) for c in group_cols]) & (start == lookup["_l_pos"])
    joined = hist.join(lookup, cond, "left")
    n_hist = F.least(F.col("seq_pos_day"), F.lit(n))
    wins = F.col("_w_prev_days") - F.when(start > 0, F.col("_l_w")).otherwise(F.lit(0))
    result = joined.select(*df.columns, n_hist.cast("int").alias(count_name),
                           F.try_divide(wins.cast("double"), n_hist.cast("double")).alias(rate_name))
    return result.unionByName(undated.select(*df.columns, F.lit(0).alias(count_name),
                                             F.lit(None).cast("double").alias(rate_name)))


def center_by_group(df: DataFrame, group_cols: list[str], value_cols: list[str], suffix: str = "_rel") -> DataFrame:
    """Each value minus the mean of its group's non-null values (NULL stays NULL).

    Group means come from an aggregate (map-side partial sums) joined back,
    so no window holds a whole group.
    """
    means = (df.groupBy(*group_cols).agg(*[F.avg(c).alias(f"_mean_{c}") for c in value_cols])
             .select(*[F.col(c).alias(f"_g_{c}") for c in group_cols], *[f"_mean_{c}" for c in value_cols]))
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in group_cols])
    joined = df.join(means, cond, "left")
    return joined.select(*df.columns,
                         *[(F.col(c) - F.col(f"_mean_{c}")).alias(f"{c}{suffix}") for c in value_cols])
