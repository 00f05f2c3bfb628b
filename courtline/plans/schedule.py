"""Games and market lines along the calendar: rest between games and the history of each line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.operators.history import running_before
from courtline.plans import ingest
from courtline.plans.storage import materialize
from courtline.session import table_path


def rest_days_from(clean: DataFrame) -> DataFrame:
    """Days since each team's previous game of the season, and the advantage over the opponent.

    ``clean`` holds two rows for each game. Games are numbered within team and season by day-blocked running
    counts and joined to the next number, so a team of very many games never forms one task.
    """
    rows = clean.select("game_id", "team_id", "season", "game_day", F.coalesce("season", F.lit("")).alias("_season"))
    numbered = running_before(rows.where("game_day IS NOT NULL"), ["_season", "team_id"], "game_day", ["game_id"], {"_one": F.lit(1)})
    earlier = numbered.select("_season", "team_id", (F.col("seq_pos") + 1).alias("seq_pos"), F.col("game_day").alias("_before"))
    rested = numbered.join(earlier, ["_season", "team_id", "seq_pos"], "left").select(
        "game_id", "team_id", F.datediff("game_day", "_before").alias("rest_days"))
    out = rows.drop("_season").join(rested, ["game_id", "team_id"], "left")
    # The two rows of a game: their sum less the own value is the opponent's.
    game = Window.partitionBy("game_id")
    other = F.when(F.count("rest_days").over(game) == 2, F.sum("rest_days").over(game) - F.col("rest_days"))
    return out.select("game_id", "team_id", "season", "game_day", "rest_days",
                      F.when(F.col("rest_days") <= 1, 1).otherwise(0).alias("back_to_back"),
                      (F.col("rest_days") - other).cast("int").alias("rest_advantage"))


def rest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rest before every team's game, a common pre-game feature."""
    return rest_days_from(ingest.box_scores_clean(spark, data_dir))


def line_history_from(quotes: DataFrame) -> DataFrame:
    """From when to when each value of a game's spread and total held.

    Repeated quotes count once; of several values at one time the smallest counts; a quote equal to the one
    before it prolongs the stretch. A game has a handful of quotes, so its window stays small.
    """
    markets = F.explode(F.array(*(F.struct(F.lit(name).alias("market"), F.nanvl(column, F.lit(None).cast("double")).alias("line"))
                                  for name, column in (("spread", "h_line_spread"), ("total", "line_ou")))))
    lines = (quotes.select("game_id", "quoted_at", markets.alias("m")).where("m.line IS NOT NULL")
             .groupBy("game_id", "m.market", "quoted_at").agg(F.min("m.line").alias("line")))
    order = Window.partitionBy("game_id", "market").orderBy("quoted_at")
    turns = lines.withColumn("before", F.lag("line").over(order)).where("before IS NULL OR line != before")
    return turns.select("game_id", "market", F.row_number().over(order).alias("stretch_no"), "line", F.col("quoted_at").alias("valid_from"),
                        F.lead("quoted_at").over(order).alias("valid_to"), (F.col("line") - F.col("before")).alias("moved"))


def line_history(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the history of every game's market lines (to ``out_path``, default: shared folder) and return it."""
    return materialize(spark, line_history_from(spark.read.parquet(table_path(data_dir, "line_quotes"))), "line_history", out_path)


# --- reference SQL (DuckDB), used by the tests --------------------------------

REST_DAYS_SQL = f"""
WITH c AS ({ingest.CLEAN_BOX_SCORES_SQL}),
r AS (
    SELECT game_id, team_id, game_day - lag(game_day) OVER (PARTITION BY season, team_id ORDER BY game_day, game_id) AS rest
    FROM c WHERE game_day IS NOT NULL),
j AS (SELECT c.game_id, c.team_id, c.season, c.game_day, r.rest FROM c LEFT JOIN r USING (game_id, team_id))
SELECT j.game_id, j.team_id, j.season, j.game_day, j.rest::INTEGER AS rest_days,
    CASE WHEN j.rest <= 1 THEN 1 ELSE 0 END AS back_to_back, (j.rest - o.rest)::INTEGER AS rest_advantage
FROM j LEFT JOIN j o ON o.game_id = j.game_id AND o.team_id <> j.team_id
"""

LINE_HISTORY_SQL = """
WITH q AS (
    SELECT game_id, 'spread' AS market, quoted_at, h_line_spread AS line FROM line_quotes
    UNION ALL SELECT game_id, 'total', quoted_at, line_ou FROM line_quotes),
d AS (SELECT game_id, market, quoted_at, min(line) AS line FROM q WHERE line IS NOT NULL AND NOT isnan(line) GROUP BY ALL),
l AS (SELECT *, lag(line) OVER (PARTITION BY game_id, market ORDER BY quoted_at) AS before FROM d)
SELECT game_id, market, (row_number() OVER w)::INTEGER AS stretch_no, line, quoted_at AS valid_from,
    lead(quoted_at) OVER w AS valid_to, line - before AS moved
FROM l WHERE before IS NULL OR line <> before WINDOW w AS (PARTITION BY game_id, market ORDER BY quoted_at)
"""
