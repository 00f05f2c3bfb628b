"""Reshaping, audit and profiling jobs over the clean and raw feeds.

Each public function takes ``(spark, data_dir)`` and returns a lazy
DataFrame; ``*_from`` variants take already-built inputs so pipelines can
reuse one clean table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions import odds as O
from courtline.functions import records as R
from courtline.operators import profile as P
from courtline.operators.history import center_by_group
from courtline.operators.pairing import pair_by_position, pair_by_role
from courtline.plans import ingest
from courtline.plans import matchups as M
from courtline.plans.storage import materialize
from courtline.sources import feeds

BOX_STATS = ["pts", "ast", "reb", "tov", "fg_pct", "ft_pct", "fg3_pct"]
MARKET_COLS = ["avg_line_ml", "avg_line_spread", "avg_odds_spread", "avg_line_ou", "percent_bet_ml"]

PAIRED_LINE_COLUMNS = ["game_id", "line_date", "season", "h_team_id", "a_team_id", "h_line_ml", "a_line_ml",
                       "h_line_spread", "a_line_spread", "h_odds_spread", "a_odds_spread", "line_ou", "odds_ou",
                       "h_spread", "total", "h_result", "a_result"]
_PAIR_SCORE_SIDE = ["team_id", "team_abbreviation", "team_wins_losses", "pts", "ast", "reb", "tov",
                    "fg_pct", "ft_pct", "fg3_pct"]


# --- reshaping ------------------------------------------------------------------

def pair_lines_by_location_from(lines: DataFrame) -> DataFrame:
    """One row per game with exactly one home and one away clean line row."""
    side = {"team_id": "team_id", "avg_line_ml": "line_ml", "avg_line_spread": "line_spread",
            "avg_odds_spread": "odds_spread", "result": "result"}
    shared = {"line_date": "line_date", "season": "season", "avg_line_ou": "line_ou",
              "avg_odds_ou": "odds_ou", "spread": "h_spread", "total": "total"}
    return pair_by_role(lines, "game_id", "location", side, shared).select(*PAIRED_LINE_COLUMNS)


def pair_lines_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_lines_by_location_from(ingest.betting_lines_clean(spark, data_dir))


def pair_scores_by_team_order_from(box: DataFrame) -> DataFrame:
    """One row per game; the lower team id gives ``a_`` columns, the higher ``h_``."""
    return pair_by_position(box, "game_id", "team_id", _PAIR_SCORE_SIDE, ["game_day", "season", "game_sequence"])


def pair_scores_by_team_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_scores_by_team_order_from(ingest.box_scores_clean(spark, data_dir))


def with_opponent_points(box: DataFrame) -> DataFrame:
    """Adds ``opp_pts``: the other row's points of the same two-row game.

    A window over one game holds two rows, and the clean table is already
    partitioned by game, so this adds no shuffle.
    """
    game = Window.partitionBy("game_id")
    low_team = F.min("team_id").over(game)
    return box.withColumn("opp_pts", F.when(F.col("team_id") == low_team, F.max_by("pts", "team_id").over(game))
                          .otherwise(F.min_by("pts", "team_id").over(game)))


def unpair_games_from(box: DataFrame, paired_lines: DataFrame) -> DataFrame:
    """Team-game rows with role, opponent and result; roles from the paired lines."""
    roles = paired_lines.select("game_id", "line_date", "h_team_id", "a_team_id")
    rows = with_opponent_points(box).join(roles, "game_id", "inner")
    role = F.when(F.col("team_id") == F.col("h_team_id"), F.lit("home")) \
        .when(F.col("team_id") == F.col("a_team_id"), F.lit("away"))
    return (rows.withColumn("role", role).where(F.col("role").isNotNull())
            .select("game_id", "team_id", "role",
                    F.when(F.col("role") == "home", F.col("a_team_id")).otherwise(F.col("h_team_id")).alias("opponent_id"),
                    F.coalesce("line_date", "game_day").alias("game_day"), "season", "pts", "opp_pts",
                    R.win_flag("pts", "opp_pts").alias("won")))


def unpair_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpair_games_from(ingest.box_scores_clean(spark, data_dir),
                             pair_lines_by_location(spark, data_dir))


def game_cross_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every box team of a game with every line team of the game (join on game alone)."""
    box = ingest.box_scores_clean(spark, data_dir).select("game_id", F.col("team_id").alias("score_team_id"), "pts")
    lines = ingest.betting_lines_clean(spark, data_dir).select(
        "game_id", F.col("team_id").alias("line_team_id"), F.col("pts").alias("line_pts"))
    return (box.join(lines, "game_id", "inner")
            .select("game_id", "score_team_id", "line_team_id",
                    (F.col("score_team_id") == F.col("line_team_id")).alias("same_team"), "pts", "line_pts"))


# --- audits ---------------------------------------------------------------------

def scores_lines_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and status (both, scores_only, lines_only): matched keys and games."""
    box = ingest.box_scores_clean(spark, data_dir).select("game_id", "team_id", F.col("season").alias("b_season"),
                                                          F.lit(True).alias("in_box"))
    lines = ingest.betting_lines_clean(spark, data_dir).select("game_id", "team_id", F.col("season").alias("l_season"),
                                                               F.lit(True).alias("in_lines"))
    keys = box.join(lines, ["game_id", "team_id"], "full")
    status = (F.when(F.col("in_box") & F.col("in_lines"), F.lit("both"))
              .when(F.col("in_box"), F.lit("scores_only")).otherwise(F.lit("lines_only")))
    return (keys.select("game_id", F.coalesce("b_season", "l_season").alias("season"), status.alias("status"))
            .groupBy("season", "status")
            .agg(F.count(F.lit(1)).alias("n_keys"), F.count_distinct("game_id").alias("n_games")))


def game_row_count_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games whose raw feed rows (repeats included) are not exactly two."""
    raw = feeds.box_scores(spark, data_dir)
    return (P.group_size_violations(raw, "game_id", 2, "team_id")
            .select("game_id", "n_rows", F.col("n_team_ids").alias("n_teams")))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of both raw feeds, largest share first."""
    box = P.null_counts(feeds.box_scores(spark, data_dir), "box_scores")
    lines = P.null_counts(feeds.betting_lines(spark, data_dir), "betting_lines")
    return box.unionByName(lines).orderBy(F.desc("missing_share"), "table_name", "column_name")


def overtime_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overtime total, overtime periods played, regulation total and whether periods add up."""
    box = ingest.box_scores_clean(spark, data_dir)
    pts_ot = R.row_sum(feeds.OVERTIME_COLS)
    regulation = R.row_sum(feeds.QUARTER_COLS)
    return box.select("game_id", "team_id", pts_ot.cast("int").alias("pts_ot"),
                      R.count_positive(feeds.OVERTIME_COLS).cast("int").alias("n_ot_periods"),
                      regulation.cast("int").alias("regulation"),
                      (F.col("pts") == regulation + pts_ot).alias("consistent"))


def game_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated team-games with ISO text, full month name and next day."""
    box = ingest.box_scores_clean(spark, data_dir).where(F.col("game_day").isNotNull())
    return box.select("game_id", "team_id", "game_day",
                      F.date_format("game_day", "yyyy-MM-dd").alias("iso_text"),
                      R.month_name("game_day").alias("month_name"),
                      F.date_add("game_day", 1).alias("next_day"))


def season_ordinals_from(df: DataFrame) -> DataFrame:
    """Distinct non-null seasons numbered from 1 in text order, with row counts.

    The ranking window runs over the aggregated table (one row per season).
    """
    counts = df.where(F.col("season").isNotNull()).groupBy("season").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("season", F.dense_rank().over(Window.orderBy("season")).cast("int").alias("season_ordinal"),
                         "n_rows")


def season_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    return season_ordinals_from(ingest.box_scores_clean(spark, data_dir))


def highest_total_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, the game with the most combined points (smaller game id on ties)."""
    box = ingest.box_scores_clean(spark, data_dir)
    games = (box.groupBy("game_id")
             .agg(F.min("season").alias("season"), F.sum("pts").alias("total_pts"),
                  F.count_if(F.col("pts").isNull()).alias("n_null"))
             .where(F.col("n_null") == 0))
    best = F.max(F.struct(F.col("total_pts"), (-F.col("game_id")).alias("neg_id")))
    return (games.groupBy("season").agg(best.alias("b"))
            .select("season", (-F.col("b.neg_id")).alias("game_id"), F.col("b.total_pts").cast("int").alias("total_pts")))


def team_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and team: games, wins, losses, scoring averages and first and last days.

    A plain grouped aggregate: partial aggregation runs map-side, so a team
    that plays far more games than others adds no hot task.
    """
    box = with_opponent_points(ingest.box_scores_clean(spark, data_dir))
    return (box.groupBy("season", "team_id")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.count_if(F.col("pts") > F.col("opp_pts")).alias("wins"),
                 F.count_if(F.col("pts") < F.col("opp_pts")).alias("losses"),
                 F.avg("pts").alias("avg_pts"), F.avg("opp_pts").alias("avg_opp_pts"),
                 F.avg("ast").alias("avg_ast"), F.avg("reb").alias("avg_reb"), F.avg("tov").alias("avg_tov"),
                 F.avg("fg_pct").alias("avg_fg_pct"),
                 F.min("game_day").alias("first_day"), F.max("game_day").alias("last_day")))


def season_centered_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team-game statistic minus its whole-season mean; descriptive only, never a model input."""
    box = ingest.box_scores_clean(spark, data_dir).select("game_id", "team_id", "season", *BOX_STATS)
    centered = center_by_group(box, ["season"], BOX_STATS)
    return centered.select("game_id", "team_id", "season", *[f"{c}_rel" for c in BOX_STATS])


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of the main box statistics."""
    return P.describe(ingest.box_scores_clean(spark, data_dir), BOX_STATS)


def approx_quantiles(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Market-column summaries with approximate quantiles; writes each season's sketches, from which later runs can go on."""
    sketches = P.quantile_sketches(ingest.betting_lines_clean(spark, data_dir), MARKET_COLS, ["season"])
    return P.merged_quantiles(materialize(spark, sketches, "market_sketches", out_path),
                              {"q05": 0.05, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q95": 0.95})


def implied_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moneyline and spread prices as probabilities under both rules, and as decimal odds."""
    lines = ingest.betting_lines_clean(spark, data_dir)
    cols = []
    for src, prefix in (("avg_line_ml", "ml_"), ("avg_odds_spread", "spread_")):
        cols += [O.implied_prob(src, "sign").alias(f"{prefix}prob_sign"),
                 O.implied_prob(src, "threshold").alias(f"{prefix}prob_threshold"),
                 O.decimal_odds(src).alias(f"{prefix}decimal")]
    return lines.select("game_id", "team_id", *cols)


def _shape(name: str, df: DataFrame) -> DataFrame:
    n_cols = len(df.columns)
    n_non_numeric = sum(1 for f in df.schema.fields if not P.is_numeric(f.dataType))
    return (df.groupBy("season").agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(name).alias("table_name"), "season", "n_rows",
                    F.lit(n_cols).cast("int").alias("n_columns"),
                    F.lit(n_non_numeric).cast("int").alias("n_non_numeric")))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per season, column count and non-numeric column count of the main tables."""
    box = ingest.box_scores_clean(spark, data_dir)
    lines = ingest.betting_lines_clean(spark, data_dir)
    matchups = M.matchup_features_from(box, lines)
    market = M.market_features_from(matchups)
    parts = [_shape("ingest_box_scores", box), _shape("ingest_betting_lines", lines),
             _shape("matchup_features", matchups), _shape("market_features", market)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- reference SQL (DuckDB), used by the tests --------------------------------

_CB = f"cb AS ({ingest.CLEAN_BOX_SCORES_SQL})"
_CL = f"cl AS ({ingest.CLEAN_BETTING_LINES_SQL})"

#: DuckDB: clean lines paired into one row per game.
PAIR_LINES_BY_LOCATION_SQL = f"""
WITH {_CL},
ok AS (SELECT game_id FROM cl GROUP BY game_id
       HAVING count(*) FILTER (WHERE location = 'home') = 1 AND count(*) FILTER (WHERE location = 'away') = 1),
h AS (SELECT * FROM cl WHERE location = 'home' AND game_id IN (SELECT game_id FROM ok)),
a AS (SELECT * FROM cl WHERE location = 'away' AND game_id IN (SELECT game_id FROM ok))
SELECT h.game_id, h.line_date, h.season, h.team_id AS h_team_id, a.team_id AS a_team_id,
    h.avg_line_ml AS h_line_ml, a.avg_line_ml AS a_line_ml, h.avg_line_spread AS h_line_spread,
    a.avg_line_spread AS a_line_spread, h.avg_odds_spread AS h_odds_spread, a.avg_odds_spread AS a_odds_spread,
    h.avg_line_ou AS line_ou, h.avg_odds_ou AS odds_ou, h.spread AS h_spread, h.total,
    h.result AS h_result, a.result AS a_result
FROM h JOIN a ON h.game_id = a.game_id
"""

#: DuckDB: box rows paired by team id order.
PAIR_SCORES_BY_TEAM_ORDER_SQL = f"""
WITH {_CB},
lo AS (SELECT * FROM cb QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY team_id) = 1),
hi AS (SELECT * FROM cb QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY team_id DESC) = 1)
SELECT lo.game_id, lo.game_day, lo.season, lo.game_sequence,
    {", ".join(f"lo.{c} AS a_{c}" for c in _PAIR_SCORE_SIDE)},
    {", ".join(f"hi.{c} AS h_{c}" for c in _PAIR_SCORE_SIDE)}
FROM lo JOIN hi ON lo.game_id = hi.game_id
"""

_OPP = """ob AS (SELECT b.*, o.pts AS opp_pts FROM cb b
           LEFT JOIN cb o ON o.game_id = b.game_id AND o.team_id <> b.team_id)"""

#: DuckDB: team-game rows with roles from paired lines.
UNPAIR_GAMES_SQL = f"""
WITH {_CB}, {_OPP}, pl AS ({PAIR_LINES_BY_LOCATION_SQL})
SELECT ob.game_id, ob.team_id, CASE WHEN ob.team_id = pl.h_team_id THEN 'home' ELSE 'away' END AS role,
    CASE WHEN ob.team_id = pl.h_team_id THEN pl.a_team_id ELSE pl.h_team_id END AS opponent_id,
    coalesce(pl.line_date, ob.game_day) AS game_day, ob.season, ob.pts, ob.opp_pts,
    CASE WHEN ob.pts > ob.opp_pts THEN 1 ELSE 0 END AS won
FROM ob JOIN pl ON ob.game_id = pl.game_id
WHERE ob.team_id = pl.h_team_id OR ob.team_id = pl.a_team_id
"""

#: DuckDB: box rows by line rows of the same game.
GAME_CROSS_ROWS_SQL = f"""
WITH {_CB}, {_CL}
SELECT b.game_id, b.team_id AS score_team_id, l.team_id AS line_team_id, b.team_id = l.team_id AS same_team,
    b.pts, l.pts AS line_pts
FROM cb b JOIN cl l ON b.game_id = l.game_id
"""

#: DuckDB: key coverage between the clean feeds.
SCORES_LINES_COVERAGE_SQL = f"""
WITH {_CB}, {_CL},
k AS (SELECT coalesce(b.game_id, l.game_id) AS game_id, coalesce(b.season, l.season) AS season,
        CASE WHEN b.game_id IS NOT NULL AND l.game_id IS NOT NULL THEN 'both'
             WHEN b.game_id IS NOT NULL THEN 'scores_only' ELSE 'lines_only' END AS status
      FROM cb b FULL JOIN cl l ON b.game_id = l.game_id AND b.team_id = l.team_id)
SELECT season, status, count(*) AS n_keys, count(DISTINCT game_id) AS n_games FROM k GROUP BY season, status
"""

#: DuckDB: raw games without exactly two rows.
GAME_ROW_COUNT_VIOLATIONS_SQL = """
SELECT game_id, count(*) AS n_rows, count(DISTINCT team_id) AS n_teams
FROM box_scores GROUP BY game_id HAVING count(*) <> 2
"""


def _null_profile_sql(table: str) -> str:
    fields = feeds.SCHEMAS[table].fields
    parts = []
    for f in fields:
        miss = f"{f.name} IS NULL"
        if f.dataType.typeName() == "double":
            miss = f"({f.name} IS NULL OR lower(CAST({f.name} AS VARCHAR)) = 'nan')"
        parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS n_rows, "
                     f"count(*) FILTER (WHERE {miss}) AS n_missing FROM {table}")
    return " UNION ALL ".join(parts)


#: DuckDB: missing values per raw column.
NULL_PROFILE_SQL = f"""
SELECT table_name, column_name, n_rows, n_missing, n_missing::DOUBLE / n_rows AS missing_share,
    n_missing > 0 AS any_missing
FROM ({_null_profile_sql("box_scores")} UNION ALL {_null_profile_sql("betting_lines")}) t
"""

_Z = lambda cols: " + ".join(f"coalesce({c}, 0)" for c in cols)

#: DuckDB: overtime and regulation totals.
OVERTIME_POINTS_SQL = f"""
WITH {_CB}
SELECT game_id, team_id, ({_Z(feeds.OVERTIME_COLS)})::INTEGER AS pts_ot,
    ({" + ".join(f"CASE WHEN {c} > 0 THEN 1 ELSE 0 END" for c in feeds.OVERTIME_COLS)})::INTEGER AS n_ot_periods,
    ({_Z(feeds.QUARTER_COLS)})::INTEGER AS regulation,
    pts = ({_Z(feeds.QUARTER_COLS)}) + ({_Z(feeds.OVERTIME_COLS)}) AS consistent
FROM cb
"""

#: DuckDB: resolved dates and derived parts.
GAME_DATES_SQL = f"""
WITH {_CB}
SELECT game_id, team_id, game_day, strftime(game_day, '%Y-%m-%d') AS iso_text,
    strftime(game_day, '%B') AS month_name, (game_day + INTERVAL 1 DAY)::DATE AS next_day
FROM cb WHERE game_day IS NOT NULL
"""

#: DuckDB: season numbering.
SEASON_ORDINALS_SQL = f"""
WITH {_CB}
SELECT season, dense_rank() OVER (ORDER BY season)::INTEGER AS season_ordinal, count(*) AS n_rows
FROM cb WHERE season IS NOT NULL GROUP BY season
"""

#: DuckDB: highest-scoring game per season.
HIGHEST_TOTAL_GAME_SQL = f"""
WITH {_CB},
g AS (SELECT game_id, min(season) AS season, sum(pts) AS total_pts FROM cb GROUP BY game_id
      HAVING count(*) FILTER (WHERE pts IS NULL) = 0)
SELECT season, game_id, total_pts::INTEGER AS total_pts FROM g
QUALIFY row_number() OVER (PARTITION BY season ORDER BY total_pts DESC, game_id) = 1
"""

#: DuckDB: per team and season summary.
TEAM_SEASON_SUMMARY_SQL = f"""
WITH {_CB}, {_OPP}
SELECT season, team_id, count(*) AS games, count(*) FILTER (WHERE pts > opp_pts) AS wins,
    count(*) FILTER (WHERE pts < opp_pts) AS losses, avg(pts) AS avg_pts, avg(opp_pts) AS avg_opp_pts,
    avg(ast) AS avg_ast, avg(reb) AS avg_reb, avg(tov) AS avg_tov, avg(fg_pct) AS avg_fg_pct,
    min(game_day) AS first_day, max(game_day) AS last_day
FROM ob GROUP BY season, team_id
"""

#: DuckDB: statistics relative to the season mean.
SEASON_CENTERED_STATS_SQL = f"""
WITH {_CB}
SELECT game_id, team_id, season,
    {", ".join(f"{c} - avg({c}) OVER (PARTITION BY season) AS {c}_rel" for c in BOX_STATS)}
FROM cb
"""

#: DuckDB: describe the box statistics with exact interpolated quartiles.
DESCRIBE_NUMERIC_SQL = f"""
WITH {_CB},
long AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c}::DOUBLE AS value FROM cb WHERE {c} IS NOT NULL" for c in BOX_STATS)})
SELECT column_name, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
    quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
    max(value) AS max
FROM long GROUP BY column_name
"""


def _sql_prob(o: str, rule: str) -> str:
    if rule == "sign":
        return f"CASE WHEN {o} < 0 THEN -{o} / (100 - {o}) ELSE 100 / ({o} + 100) END"
    return f"CASE WHEN {o} >= 100 THEN 100 / ({o} + 100) ELSE -{o} / (-{o} + 100) END"


def _sql_decimal(o: str) -> str:
    return f"CASE WHEN {o} >= 100 THEN {o} / 100 + 1 WHEN {o} <> 0 THEN 100 / abs({o}) + 1 END"


#: DuckDB: implied probabilities and decimal odds.
IMPLIED_PROBABILITIES_SQL = f"""
WITH {_CL}
SELECT game_id, team_id,
    {_sql_prob('avg_line_ml', 'sign')} AS ml_prob_sign, {_sql_prob('avg_line_ml', 'threshold')} AS ml_prob_threshold,
    {_sql_decimal('avg_line_ml')} AS ml_decimal,
    {_sql_prob('avg_odds_spread', 'sign')} AS spread_prob_sign,
    {_sql_prob('avg_odds_spread', 'threshold')} AS spread_prob_threshold,
    {_sql_decimal('avg_odds_spread')} AS spread_decimal
FROM cl
"""
