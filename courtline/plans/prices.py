"""Market prices next to games: lines attached to other tables, opening against closing spreads, and books that disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions import odds as O
from courtline.functions import records as R
from courtline.operators.columns import drop_matching
from courtline.operators.pairing import pair_by_role
from courtline.plans import audits, form, ingest
from courtline.plans.storage import materialize
from courtline.sources import feeds

#: Texts in the names of columns that hold a single book's price or the points of one playing period.
DETAIL_NAMES = ["harborline", "pinecrest", "kestrel", "tallyhouse", "bluegate", "qtr", "pts_ot"]
#: Side columns of a line, by their name in the paired table.
SIDE_LINES = ["line_ml", "line_spread", "odds_spread"]


# --- tables of both feeds -----------------------------------------------------------------

def combined_team_games_from(box: DataFrame, lines: DataFrame) -> DataFrame:
    """One wide row per team and game found in both feeds: all columns but those of single books and playing periods.

    Columns go by name, so a further book or period in a feed changes nothing. The day and the season are the market's, the
    day falls back to the box score's; points are the box score's.
    """
    games = drop_matching(box, DETAIL_NAMES, anywhere=True).drop("season", "source_file", "loaded_at")
    market = drop_matching(lines, DETAIL_NAMES, anywhere=True).drop("pts", "team", "source_file", "loaded_at")
    joined = games.join(market, ["game_id", "team_id"]).withColumn("game_day", F.coalesce("line_date", "game_day")).drop("line_date")
    first = ["game_id", "team_id", "game_day", "season"]
    return joined.select(*first, *[c for c in joined.columns if c not in first])


def combined_team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine clean box scores and market lines into one wide row per team and game."""
    return combined_team_games_from(ingest.box_scores_clean(spark, data_dir), ingest.wide_betting_lines(feeds.betting_lines(spark, data_dir)))


def attach_lines(games: DataFrame, paired_lines: DataFrame) -> DataFrame:
    """``games`` with the market lines of their two teams, whether or not a game has any.

    The sides ``h_`` and ``a_`` of ``games`` need not be the venue: each team gets its own line and ``location``. ``has_lines`` tells
    games without lines from games whose lines are empty. Every row of ``games`` comes back once.
    """
    lines = paired_lines.select("game_id", *[F.col(c).alias(f"_{c}") for c in ["line_ou", "odds_ou", *[f"{s}_{c}" for s in "ha" for c in ["team_id", *SIDE_LINES]]]])
    joined = games.join(lines.withColumn("_found", F.lit(True)), "game_id", "left")
    sides = []
    for side in "ha":
        team = F.col(f"{side}_team_id")
        home, away = team == F.col("_h_team_id"), team == F.col("_a_team_id")
        sides += [F.when(home, "home").when(away, "away").alias(f"{side}_location"),
                  *[F.when(home, F.col(f"_h_{c}")).when(away, F.col(f"_a_{c}")).alias(f"{side}_{c}") for c in SIDE_LINES]]
    return joined.select(*games.columns, F.coalesce("_found", F.lit(False)).alias("has_lines"), *sides,
                         F.col("_line_ou").alias("line_ou"), F.col("_odds_ou").alias("odds_ou"))


def form_features_with_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The form table with market lines where there are any."""
    return attach_lines(form.form_features_table(spark, data_dir), audits.pair_lines_by_location(spark, data_dir))


# --- what prices tell ---------------------------------------------------------------------

def home_prices(wide_lines: DataFrame) -> DataFrame:
    """Per game with both sides: the home side's closing and opening spread, every book's moneyline on it, and the result."""
    shared = {"season": "season", "avg_line_spread": "close_line", "open_line_spread": "open_line", "spread": "h_spread"}
    return pair_by_role(wide_lines, "game_id", "location", ["team_id"], shared | {c: c for c in feeds.BOOK_COLS})


def line_movement_from(games: DataFrame) -> DataFrame:
    """How far each game's spread moved from opening to closing, towards which side, and whether home covered either line."""
    moved = F.col("close_line") - F.col("open_line")
    direction = F.when(moved < 0, "home").when(moved > 0, "away").when(moved == 0, "none")
    return games.select("game_id", "season", "open_line", "close_line", moved.alias("moved"), direction.alias("direction"), "h_spread",
                        R.cover_label("h_spread", "close_line").alias("h_cover"), R.cover_label("h_spread", "open_line").alias("h_cover_open"))


def line_movement(spark: SparkSession, data_dir: str, out_path: str | None = None, rates_path: str | None = None) -> DataFrame:
    """Set each game's line movement against its outcome; writes the games and the cover rates of each direction."""
    games = line_movement_from(home_prices(ingest.wide_betting_lines(feeds.betting_lines(spark, data_dir))))
    games = materialize(spark, games, "line_movement", out_path)
    rates = games.groupBy("direction").agg(F.count(F.lit(1)).alias("n_games"), F.avg("h_cover").alias("cover_rate"), F.avg("h_cover_open").alias("cover_rate_open"))
    materialize(spark, rates, "line_movement_rates", rates_path)
    return games


def book_gaps_from(games: DataFrame) -> DataFrame:
    """Per game priced by two books or more: the gap between their highest and lowest home win probability, and ``h_cover``."""
    chances = F.filter(F.array(*[O.implied_prob(c) for c in feeds.BOOK_COLS]), lambda p: p.isNotNull())
    return (games.withColumn("chances", chances).where(F.size("chances") > 1)
            .select("game_id", (F.array_max("chances") - F.array_min("chances")).alias("gap"), R.cover_label("h_spread", "close_line").alias("h_cover")))


def book_disagreement(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Home cover rates by how many points of probability the books lie apart; writes the gap of every game."""
    gaps = book_gaps_from(home_prices(ingest.wide_betting_lines(feeds.betting_lines(spark, data_dir))))
    points = F.floor(F.round(F.col("gap") * 100, 6)).cast("int")
    return (materialize(spark, gaps, "book_gaps", out_path).groupBy(points.alias("gap_points"))
            .agg(F.count(F.lit(1)).alias("n_games"), F.avg("gap").alias("mean_gap"), F.avg("h_cover").alias("cover_rate")))


# --- reference SQL (DuckDB), used by the tests --------------------------------

COMBINED_TEAM_GAMES_SQL = f"""
SELECT b.game_id, b.team_id, coalesce(l.line_date, b.game_day) AS game_day, l.season, b.game_sequence, b.team_abbreviation, b.team_city_name,
    b.team_wins_losses, b.pts, b.ast, b.reb, b.tov, b.fg_pct, b.ft_pct, b.fg3_pct, l.location, l.opp_team, l.avg_line_ml, l.avg_line_spread,
    l.avg_odds_spread, l.avg_line_ou, l.avg_odds_ou, l.percent_bet_ml, l.percent_bet_spread, l.open_line_spread, l.best_line_ml,
    l.worst_line_ml, l.best_line_ou, l.spread, l.total, l.result
FROM ({ingest.CLEAN_BOX_SCORES_SQL}) b JOIN ({ingest.WIDE_BETTING_LINES_SQL}) l ON b.game_id = l.game_id AND b.team_id = l.team_id
"""


def _side_sql(side: str) -> str:
    columns = {"location": ("'home'", "'away'"), **{c: (f"p.h_{c}", f"p.a_{c}") for c in SIDE_LINES}}
    return ", ".join(f"CASE f.{side}_team_id WHEN p.h_team_id THEN {home} WHEN p.a_team_id THEN {away} END AS {side}_{c}"
                     for c, (home, away) in columns.items())


FORM_FEATURES_WITH_LINES_SQL = f"""
SELECT f.*, p.game_id IS NOT NULL AS has_lines, {_side_sql("h")}, {_side_sql("a")}, p.line_ou, p.odds_ou
FROM ({form.FORM_FEATURES_SQL}) f LEFT JOIN ({audits.PAIR_LINES_BY_LOCATION_SQL}) p ON f.game_id = p.game_id
"""

_HOME_SQL = f"""
SELECT p.game_id, p.season, w.open_line_spread AS open_line, p.h_line_spread AS close_line, p.h_spread, {", ".join("w." + c for c in feeds.BOOK_COLS)}
FROM ({audits.PAIR_LINES_BY_LOCATION_SQL}) p JOIN ({ingest.WIDE_BETTING_LINES_SQL}) w ON p.game_id = w.game_id AND p.h_team_id = w.team_id
    AND w.location = 'home'
"""

LINE_MOVEMENT_SQL = f"""
SELECT game_id, season, open_line, close_line, close_line - open_line AS moved,
    CASE sign(close_line - open_line) WHEN -1 THEN 'home' WHEN 1 THEN 'away' WHEN 0 THEN 'none' END AS direction, h_spread,
    CASE WHEN h_spread + close_line > 0 THEN 1 ELSE 0 END AS h_cover, CASE WHEN h_spread + open_line > 0 THEN 1 ELSE 0 END AS h_cover_open
FROM ({_HOME_SQL})
"""

BOOK_DISAGREEMENT_SQL = f"""
WITH prices AS (UNPIVOT ({_HOME_SQL}) ON {", ".join(feeds.BOOK_COLS)} INTO NAME book VALUE o),
gaps AS (
    SELECT game_id, max(p) - min(p) AS gap, any_value(CASE WHEN h_spread + close_line > 0 THEN 1 ELSE 0 END) AS h_cover
    FROM (SELECT *, CASE WHEN o < 0 THEN -o / (100 - o) ELSE 100 / (o + 100) END AS p FROM prices) GROUP BY game_id HAVING count(*) > 1)
SELECT CAST(floor(round(100 * gap, 6)) AS INTEGER) AS gap_points, count(*) AS n_games, avg(gap) AS mean_gap, avg(h_cover) AS cover_rate
FROM gaps GROUP BY ALL
"""
