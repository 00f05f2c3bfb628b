"""As-of joins: for every row, what was last known at its time?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Seconds of a stretch of time in which rows and events of one key are sorted together.
STRETCH = 86_400


def latest_before(rows: DataFrame, events: DataFrame, keys: list[str], at: str, event_at: str, values: dict[str, str],
                  stretch: int = STRETCH) -> DataFrame:
    """Add to each of ``rows`` the values of its key's latest event at or before its time.

    ``rows`` and ``events`` share the columns ``keys``; ``at`` and ``event_at`` are their timestamps; ``values`` maps new
    columns to those of ``events``. Rows stay as they are, with nulls where no event came before, or where a key or
    the time is null. Of several events at one time the one with the largest values counts, in the order given.

    Rows and events are sorted together within a key and a ``stretch`` of time only. What earlier stretches leave behind
    comes from a small table with a row for each of them, so a key that holds a large share of all rows is no single task.
    """
    block = F.floor(F.unix_micros("_time") / (stretch * 1_000_000))
    event = F.struct(F.col(event_at).alias("_since"), *[F.col(source).alias(name) for name, source in values.items()])
    named = [F.col(key).alias(f"_key{i}") for i, key in enumerate(keys)]
    groups = [f"_key{i}" for i in range(len(keys))]
    seen = events.dropna(subset=[*keys, event_at]).select(*named, F.col(event_at).alias("_time"), event.alias("_event"))
    asked = rows.select(*named, F.col(at).alias("_time"), F.struct(*rows.columns).alias("_row"))
    both = asked.unionByName(seen, allowMissingColumns=True).withColumn("_block", block)
    order = Window.partitionBy(*groups, "_block").orderBy("_time", F.col("_row").isNotNull(), "_event")
    within = both.withColumn("_event", F.last("_event", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    earlier = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(*groups, "_block").agg(F.max("_event").alias("_last")).withColumn("_carried", F.last("_last", ignorenulls=True).over(earlier))
    found = within.where("_row IS NOT NULL").join(carried.drop("_last"), [*groups, "_block"], "left").withColumn("_event", F.coalesce("_event", "_carried"))
    return found.select("_row.*", *[F.col("_event")[name].alias(name) for name in values])
