"""Bets judged by the market: a bet that got a better handicap than the closing line was a good one, won or lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.asof import latest_before
from courtline.plans import audits, backtest, evaluation
from courtline.plans.storage import materialize
from courtline.sources import feeds


def spread_quotes(quotes: DataFrame) -> DataFrame:
    """``game_id``, ``quoted_at`` and the home handicap quoted then; of several at one time the smallest."""
    return (quotes.where("h_line_spread IS NOT NULL AND NOT isnan(h_line_spread)")
            .groupBy("game_id", "quoted_at").agg(F.min("h_line_spread").alias("h_line_spread")))


def closing_line_value_from(bets: DataFrame, quotes: DataFrame) -> DataFrame:
    """The handicap each bet got when it was placed, the closing one, and the points gained on it.

    ``bets`` has ``model_name``, ``game_id``, ``placed_at`` and ``bet_on_cover``. Backing the home side gains when the home handicap
    falls after the bet. Bets without a quote stay, with nulls.
    """
    lines = spread_quotes(quotes)
    closing = lines.groupBy("game_id").agg(F.max_by("h_line_spread", "quoted_at").alias("close_line"))
    placed = latest_before(bets, lines, ["game_id"], "placed_at", "quoted_at", {"bet_line": "h_line_spread"})
    gained = F.col("bet_line") - F.col("close_line")
    return placed.join(closing, "game_id", "left").select(
        "model_name", "game_id", "placed_at", "bet_on_cover", "bet_line", "close_line",
        F.when(F.col("bet_on_cover"), gained).otherwise(-gained).alias("points_gained"))


def market_beating_rates(judged: DataFrame) -> DataFrame:
    """Per model: bets, mean points gained, and the share of bets that beat the close, both over bets with quotes."""
    return judged.groupBy("model_name").agg(F.count(F.lit(1)).alias("n_bets"), F.count("points_gained").alias("n_quoted"),
                                            F.avg("points_gained").alias("mean_points_gained"),
                                            F.avg((F.col("points_gained") > 0).cast("double")).alias("share_beating_close"))


def closing_line_value(spark: SparkSession, data_dir: str, out_path: str | None = None, rates_path: str | None = None) -> DataFrame:
    """Judge every value bet by the closing line; writes the bets and each model's rates (default: shared folder)."""
    predictions = evaluation.latest_predictions_table(spark, data_dir)
    bets = backtest.edge_bets_from(backtest.candidates_from(predictions, audits.pair_lines_by_location(spark, data_dir))).where("should_bet")
    placed = bets.join(predictions.select("model_name", "game_id", F.col("scored_at").alias("placed_at")), ["model_name", "game_id"])
    judged = closing_line_value_from(placed.select("model_name", "game_id", "placed_at", "bet_on_cover"), feeds.line_quotes(spark, data_dir))
    judged = materialize(spark, judged, "closing_line_value", out_path)
    materialize(spark, market_beating_rates(judged), "market_beating_rates", rates_path)
    return judged


# --- reference SQL (DuckDB), used by the tests --------------------------------

CLOSING_LINE_VALUE_SQL = f"""
WITH b AS (
    SELECT e.model_name, e.game_id, p.scored_at AS placed_at, e.bet_on_cover
    FROM ({backtest.EDGE_BETS_SQL}) e JOIN ({evaluation.LATEST_PREDICTIONS_SQL}) p USING (model_name, game_id) WHERE e.should_bet),
q AS (
    SELECT game_id, quoted_at, min(h_line_spread) AS line FROM line_quotes
    WHERE h_line_spread IS NOT NULL AND NOT isnan(h_line_spread) GROUP BY ALL),
c AS (SELECT game_id, arg_max(line, quoted_at) AS close_line FROM q GROUP BY ALL),
j AS (SELECT b.*, q.line AS bet_line FROM b ASOF LEFT JOIN q ON b.game_id = q.game_id AND b.placed_at >= q.quoted_at)
SELECT model_name, j.game_id, placed_at, bet_on_cover, bet_line, close_line,
    CASE WHEN bet_on_cover THEN bet_line - close_line ELSE close_line - bet_line END AS points_gained
FROM j LEFT JOIN c ON j.game_id = c.game_id
"""
