"""A board of every game's market spread, kept up to date as quotes stream in.

The stream's state holds, for each game, its different quotes: a handful of pairs of time and handicap. As a set
has no order and no repeats, the board is the same whatever order, batches or repeats the quotes arrive in.
Each micro-batch writes the revised rows of the games it touched under its own number; a replay after a restart
overwrites them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.sources import feeds
from courtline.streaming.derived import read_current

BOARD_SCHEMA = T.StructType([
    T.StructField("game_id", T.LongType()), T.StructField("open_line", T.DoubleType()), T.StructField("current_line", T.DoubleType()),
    T.StructField("low_line", T.DoubleType()), T.StructField("high_line", T.DoubleType()), T.StructField("n_quotes", T.LongType()),
    T.StructField("last_quoted_at", T.TimestampType())])


def line_board(quotes: DataFrame) -> DataFrame:
    """Opening, current, lowest and highest home handicap of each game, for a table or a stream of quotes.

    Quotes without a handicap don't count; of several at one time only the smallest does.
    """
    valid = quotes.where("h_line_spread IS NOT NULL AND NOT isnan(h_line_spread)")
    held = valid.groupBy("game_id").agg(F.sort_array(F.collect_set(F.struct("quoted_at", F.col("h_line_spread").alias("line")))).alias("quotes"))
    first_of_time = F.filter("quotes", lambda quote, i: (i == 0) | (quote["quoted_at"] != F.get(F.col("quotes"), i - 1)["quoted_at"]))
    board = held.select("game_id", first_of_time.alias("quotes"))
    return board.select("game_id", F.element_at("quotes", 1)["line"].alias("open_line"), F.element_at("quotes", -1)["line"].alias("current_line"),
                        F.array_min("quotes.line").alias("low_line"), F.array_max("quotes.line").alias("high_line"),
                        F.size("quotes").cast("long").alias("n_quotes"), F.element_at("quotes", -1)["quoted_at"].alias("last_quoted_at"))


def start_line_board_stream(spark: SparkSession, source_dir: str, work_dir: str, files_per_trigger: int = 1):
    """Stream quote files from ``source_dir`` into the board under ``work_dir``; returns the started query."""
    stream = spark.readStream.schema(feeds.LINE_QUOTES_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)

    def revise(rows: DataFrame, batch: int) -> None:
        rows.withColumn("_tombstone", F.lit(False)).write.mode("overwrite").parquet(f"{work_dir}/board/batch={batch}")

    return (line_board(stream).writeStream.outputMode("update").foreachBatch(revise)
            .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start())


def current_board(spark: SparkSession, work_dir: str) -> DataFrame:
    """The latest row of each game; no rows before the first batch."""
    board = read_current(spark, f"{work_dir}/board", ["game_id"], BOARD_SCHEMA)
    return spark.createDataFrame([], BOARD_SCHEMA) if board is None else board


# --- reference SQL (DuckDB), used by the tests --------------------------------

LINE_BOARD_SQL = """
WITH q AS (
    SELECT game_id, quoted_at, min(h_line_spread) AS line FROM line_quotes
    WHERE h_line_spread IS NOT NULL AND NOT isnan(h_line_spread) GROUP BY ALL)
SELECT game_id, arg_min(line, quoted_at) AS open_line, arg_max(line, quoted_at) AS current_line, min(line) AS low_line,
    max(line) AS high_line, count(*) AS n_quotes, max(quoted_at) AS last_quoted_at
FROM q GROUP BY game_id
"""
