"""Chat formatting from every participant's perspective.

A dialogue of several speakers yields one training text for each of them: that speaker's turns are the
assistant's, the other speakers are users with their names, and masks mark what the model learns to write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.session import table_path

START, END = "<|im_start|>", "<|im_end|>"
#: The role that gives instructions and takes no part in the dialogue.
SYSTEM = "system"


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """One row for each conversation and participant, from ``conv_id``, ``turn``, ``role`` and ``text``.

    ``text`` is the dialogue as that ``speaker`` lives it. ``masks`` lists the stretches to learn (code
    points, end exclusive): the speaker's own words with their end mark. System turns keep their place
    and are nobody's perspective, so a conversation of system turns alone gives no row.

    Turns are ordered by number, then role, then text; exact repeats of a turn count once. A null role is
    the speaker ``unknown``, a null text is empty, and rows without ``conv_id`` form one conversation.
    Turn marks inside a text are broken up, so that no text can pose as another speaker's turn.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit("unknown"))
    text = F.replace(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit("<|"), F.lit("< |"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_set(F.struct(
        F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"), role.alias("role"), text.alias("text")))).alias("turns"))
    speakers = F.array_sort(F.array_distinct(F.filter(F.transform("turns", lambda x: x["role"]), lambda x: x != SYSTEM)))
    seen = grouped.select("conv_id", "turns", F.explode(speakers).alias("speaker"))

    def head(turn: Column) -> Column:
        return F.concat(F.lit(START), F.when(turn["role"] == F.col("speaker"), F.lit("assistant")).when(turn["role"] == SYSTEM, F.lit(SYSTEM))
                        .otherwise(F.concat(F.lit("user name="), turn["role"])), F.lit("\n"))

    def mask(state: Column, piece: Column) -> Column:
        first = state["at"] + F.length(piece["head"])
        last = first + F.length(piece["body"])
        own = F.array(F.struct(first.alias("start"), (last - 1).alias("end")))
        return F.struct(last.alias("at"), F.when(piece["own"], F.concat(state["masks"], own)).otherwise(state["masks"]).alias("masks"))

    pieces = F.transform("turns", lambda x: F.struct(head(x).alias("head"), F.concat(x["text"], F.lit(END + "\n")).alias("body"), (x["role"] == F.col("speaker")).alias("own")))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("masks"))
    return seen.withColumn("pieces", pieces).select(
        "conv_id", "speaker", F.size("turns").alias("n_turns"),
        F.array_join(F.transform("pieces", lambda x: F.concat(x["head"], x["body"])), "").alias("text"),
        F.aggregate("pieces", empty, mask, lambda x: x["masks"]).alias("masks"))


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation once for each of its participants."""
    return rotate_perspectives(spark.read.parquet(table_path(data_dir, "conversations")))
