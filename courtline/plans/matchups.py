"""The main pre-game tables: matchups (one row per game) and model-ready market features.

matchup_features
    Clean box scores joined to clean lines on (game, team); games with one
    home and one away row become one row with ``h_``/``a_`` columns. Records
    are rewound by the game's own result, and each side gets its
    season-to-date means of seven box statistics over earlier matchup games
    (home and away pooled). Labels: ``h_cover``, ``over_result``,
    ``h_result``, ``a_result``; nothing else uses the game's own outcome.

market_features
    Adds the fair (margin-free) home win and cover probabilities and the
    public-versus-market log-odds gap, then keeps complete rows only.

prior_season_means
    Every clean box row with its team's season-to-date means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions import odds as O
from courtline.functions import records as R
from courtline.operators.history import prior_mean
from courtline.operators.pairing import pair_by_role, unpair
from courtline.plans import ingest
from courtline.plans.storage import materialize

#: The seven box statistics whose season-to-date means are features.
MEAN_STATS = ["pts", "fg_pct", "ft_pct", "fg3_pct", "ast", "reb", "tov"]
LABELS = ["h_cover", "over_result", "h_result", "a_result"]


def _side(prefix: str) -> list[str]:
    return [f"{prefix}wins", f"{prefix}losses", f"{prefix}games_played", f"{prefix}win_pct"]


MATCHUP_COLUMNS = [
    "game_id", "game_day", "season", "game_sequence", "h_team_id", "a_team_id",
    "h_line_ml", "a_line_ml", "h_line_spread", "h_odds_spread", "a_odds_spread", "line_ou", "odds_ou",
    "h_percent_bet_ml", "a_percent_bet_ml", "h_percent_bet_spread", "a_percent_bet_spread",
    *_side("h_"), *_side("a_"),
    *[f"h_season_{s}_avg" for s in MEAN_STATS], *[f"a_season_{s}_avg" for s in MEAN_STATS],
    *LABELS,
]
MARKET_COLUMNS = [*MATCHUP_COLUMNS, "h_vegas_win_prob", "h_public_favorability", "h_vegas_cover_prob"]
#: Columns that are neither keys, metadata nor labels: the model features.
NON_FEATURES = ["game_id", "game_day", "season", "game_sequence", "h_team_id", "a_team_id", *LABELS]
FEATURE_COLUMNS = [c for c in MARKET_COLUMNS if c not in NON_FEATURES]

_LINE_SIDE = {"team_id": "team_id", "avg_line_ml": "line_ml", "avg_line_spread": "line_spread",
              "avg_odds_spread": "odds_spread", "percent_bet_ml": "percent_bet_ml",
              "percent_bet_spread": "percent_bet_spread", "result": "result_text",
              "team_wins_losses": "record", **{s: s for s in MEAN_STATS}}
_LINE_SHARED = {"line_date": "line_date", "game_day": "box_day", "season": "season",
                "game_sequence": "game_sequence", "avg_line_ou": "line_ou", "avg_odds_ou": "odds_ou",
                "spread": "h_spread", "total": "total"}


def joined_sides(box: DataFrame, lines: DataFrame) -> DataFrame:
    """Clean box rows joined to their clean line rows, paired into home and away columns."""
    line_cols = lines.select("game_id", "team_id", "line_date", "location", "avg_line_ml", "avg_line_spread",
                             "avg_odds_spread", "avg_line_ou", "avg_odds_ou", "percent_bet_ml",
                             "percent_bet_spread", "spread", "total", "result")
    box_cols = box.select("game_id", "team_id", "game_sequence", "game_day", "season", "team_wins_losses",
                          *MEAN_STATS)
    joined = box_cols.join(line_cols, ["game_id", "team_id"], "inner")
    return pair_by_role(joined, "game_id", "location", _LINE_SIDE, _LINE_SHARED)


def _with_records(games: DataFrame) -> DataFrame:
    cols = {}
    for s in ("h_", "a_"):
        won = R.result_flag(f"{s}result_text")
        cols[f"{s}result"] = won
        cols[f"{s}wins"] = R.pregame_wins(f"{s}record", won)
        cols[f"{s}losses"] = R.pregame_losses(f"{s}record", won)
    games = games.withColumns(cols)
    games = games.withColumns({f"{s}games_played": F.col(f"{s}wins") + F.col(f"{s}losses") for s in ("h_", "a_")})
    return games.withColumns({f"{s}win_pct": R.win_pct(f"{s}wins", f"{s}losses") for s in ("h_", "a_")})


def side_season_means(games: DataFrame, stats: list[str] = MEAN_STATS) -> DataFrame:
    """Per game, each side's mean of ``stats`` over the team's earlier games of the season.

    Works on the long (team-game) form so home and away games pool; returns
    ``game_id`` with ``h_season_<x>_avg`` and ``a_season_<x>_avg``.
    """
    long = unpair(games, ["game_id", "game_day", "season"], ["team_id", *stats])
    prior = prior_mean(long, ["season", "team_id"], "game_day", ["game_id"], stats, prefix="season_avg_")
    renamed = {f"season_avg_{s}": f"season_{s}_avg" for s in stats}
    return pair_by_role(prior, "game_id", "role", renamed)


def matchup_features_from(box: DataFrame, lines: DataFrame, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """The matchup table from clean box scores and clean lines.

    ``extra_cols`` keeps further columns of the paired table, such as the
    home margin ``h_spread`` used to count pushes. The paired table and the
    result are written once, as both are read several times.
    """
    spark = box.sparkSession
    games = materialize(spark, joined_sides(box, lines), "paired_games").withColumn("game_day", F.coalesce("line_date", "box_day"))
    games = _with_records(games).withColumns({
        "h_cover": R.cover_label("h_spread", "h_line_spread"),
        "over_result": R.over_label("total", "line_ou"),
    })
    means = side_season_means(games.select("game_id", "game_day", "season",
                                           *[F.col(f"{s}{c}") for s in ("h_", "a_") for c in ["team_id", *MEAN_STATS]]))
    return materialize(spark, games.join(means, "game_id", "inner").select(*MATCHUP_COLUMNS, *extra_cols), "matchups")


def matchup_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main pre-game table from the raw feeds in ``data_dir``."""
    return matchup_features_from(ingest.box_scores_clean(spark, data_dir),
                                 ingest.betting_lines_clean(spark, data_dir))


def matchup_features(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the matchup table, overwrite it at ``out_path`` (default: shared folder) and return it."""
    return materialize(spark, matchup_features_table(spark, data_dir), "matchup_features", out_path)


def scale_percent(df: DataFrame, col: str) -> F.Column:
    """``col`` divided by 100 on every row when its maximum over ``df`` exceeds 1.

    The maximum is a scalar subquery: Spark runs the global aggregate (with
    map-side partial maxima) as its own small job and inlines the value.
    """
    needs_scaling = df.agg(F.max(col) > 1).scalar()
    return F.when(needs_scaling, F.col(col) / 100.0).otherwise(F.col(col))


def add_market_columns(matchups: DataFrame) -> DataFrame:
    """Fair probabilities and the public-versus-market gap (before dropping incomplete rows)."""
    win_prob = O.fair_prob_from_odds("h_line_ml", "a_line_ml")
    return (matchups
            .withColumn("h_percent_bet_ml", scale_percent(matchups, "h_percent_bet_ml"))
            .withColumns({
                "h_vegas_win_prob": win_prob,
                "h_vegas_cover_prob": O.fair_prob_from_odds("h_odds_spread", "a_odds_spread"),
            })
            .withColumn("h_public_favorability", O.logit_gap("h_percent_bet_ml", "h_vegas_win_prob"))
            .select(*MARKET_COLUMNS, *[c for c in matchups.columns if c not in MARKET_COLUMNS]))


def market_features_from(matchups: DataFrame) -> DataFrame:
    """Model-ready table: market columns added, rows with any NULL dropped."""
    return add_market_columns(matchups).dropna(subset=MARKET_COLUMNS).select(*MARKET_COLUMNS)


def market_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready table from the raw feeds in ``data_dir``."""
    return market_features_from(matchup_features_table(spark, data_dir))


def market_features(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the model-ready table, write it and return it."""
    return materialize(spark, market_features_table(spark, data_dir), "market_features", out_path)


def prior_season_means_from(box: DataFrame) -> DataFrame:
    """Each clean box row with its team's season-to-date means, before that game."""
    rows = box.select("game_id", "team_id", "season", "game_day", *MEAN_STATS)
    out = prior_mean(rows, ["season", "team_id"], "game_day", ["game_id"], MEAN_STATS, prefix="prior_")
    return out.select("game_id", "team_id", "season", "game_day", *[f"prior_{s}" for s in MEAN_STATS])


def prior_season_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return prior_season_means_from(ingest.box_scores_clean(spark, data_dir))


# --- reference SQL (DuckDB), used by the tests --------------------------------

def _rec(col: str, part: int) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}), '[0-9]+-[0-9]+') "
            f"THEN TRY_CAST(split_part(trim({col}), '-', {part}) AS INTEGER) END")


_PRIOR = "OVER (PARTITION BY season, team_id ORDER BY game_day NULLS LAST, game_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

#: DuckDB statement for the matchup table over views ``box_scores`` and ``betting_lines``.
MATCHUP_FEATURES_SQL = f"""
WITH cb AS ({ingest.CLEAN_BOX_SCORES_SQL}),
cl AS ({ingest.CLEAN_BETTING_LINES_SQL}),
j AS (
    SELECT b.game_id, b.team_id, b.game_sequence, b.game_day, b.season, b.team_wins_losses,
        b.pts, b.fg_pct, b.ft_pct, b.fg3_pct, b.ast, b.reb, b.tov,
        l.line_date, l.location, l.avg_line_ml, l.avg_line_spread, l.avg_odds_spread, l.avg_line_ou,
        l.avg_odds_ou, l.percent_bet_ml, l.percent_bet_spread, l.spread, l.total, l.result
    FROM cb b JOIN cl l ON b.game_id = l.game_id AND b.team_id = l.team_id),
ok AS (SELECT game_id FROM j GROUP BY game_id
       HAVING count(*) FILTER (WHERE location = 'home') = 1 AND count(*) FILTER (WHERE location = 'away') = 1),
h AS (SELECT * FROM j WHERE location = 'home' AND game_id IN (SELECT game_id FROM ok)),
a AS (SELECT * FROM j WHERE location = 'away' AND game_id IN (SELECT game_id FROM ok)),
g AS (
    SELECT h.game_id, coalesce(h.line_date, h.game_day) AS game_day, h.season, h.game_sequence,
        h.team_id AS h_team_id, a.team_id AS a_team_id,
        h.avg_line_ml AS h_line_ml, a.avg_line_ml AS a_line_ml, h.avg_line_spread AS h_line_spread,
        h.avg_odds_spread AS h_odds_spread, a.avg_odds_spread AS a_odds_spread,
        h.avg_line_ou AS line_ou, h.avg_odds_ou AS odds_ou,
        h.percent_bet_ml AS h_percent_bet_ml, a.percent_bet_ml AS a_percent_bet_ml,
        h.percent_bet_spread AS h_percent_bet_spread, a.percent_bet_spread AS a_percent_bet_spread,
        CASE WHEN h.result = 'W' THEN 1 ELSE 0 END AS h_result,
        CASE WHEN a.result = 'W' THEN 1 ELSE 0 END AS a_result,
        {_rec('h.team_wins_losses', 1)} AS h_w, {_rec('h.team_wins_losses', 2)} AS h_l,
        {_rec('a.team_wins_losses', 1)} AS a_w, {_rec('a.team_wins_losses', 2)} AS a_l,
        CASE WHEN h.spread + h.avg_line_spread > 0 THEN 1 ELSE 0 END AS h_cover,
        CASE WHEN h.total > h.avg_line_ou THEN 1 ELSE 0 END AS over_result,
        {", ".join(f"h.{s} AS h_{s}, a.{s} AS a_{s}" for s in MEAN_STATS)}
    FROM h JOIN a ON h.game_id = a.game_id),
long AS (
    SELECT game_id, game_day, season, 'h' AS side, h_team_id AS team_id, {", ".join(f"h_{s} AS {s}" for s in MEAN_STATS)} FROM g
    UNION ALL
    SELECT game_id, game_day, season, 'a', a_team_id, {", ".join(f"a_{s}" for s in MEAN_STATS)} FROM g),
prior AS (SELECT game_id, side, {", ".join(f"avg({s}) {_PRIOR} AS m_{s}" for s in MEAN_STATS)} FROM long),
r AS (SELECT *, h_w - h_result AS h_wins, h_l - (1 - h_result) AS h_losses,
             a_w - a_result AS a_wins, a_l - (1 - a_result) AS a_losses FROM g)
SELECT r.game_id, r.game_day, r.season, r.game_sequence, r.h_team_id, r.a_team_id,
    h_line_ml, a_line_ml, h_line_spread, h_odds_spread, a_odds_spread, line_ou, odds_ou,
    h_percent_bet_ml, a_percent_bet_ml, h_percent_bet_spread, a_percent_bet_spread,
    h_wins, h_losses, h_wins + h_losses AS h_games_played,
    CASE WHEN h_wins + h_losses <> 0 THEN h_wins::DOUBLE / (h_wins + h_losses) END AS h_win_pct,
    a_wins, a_losses, a_wins + a_losses AS a_games_played,
    CASE WHEN a_wins + a_losses <> 0 THEN a_wins::DOUBLE / (a_wins + a_losses) END AS a_win_pct,
    {", ".join(f"ph.m_{s} AS h_season_{s}_avg" for s in MEAN_STATS)},
    {", ".join(f"pa.m_{s} AS a_season_{s}_avg" for s in MEAN_STATS)},
    h_cover, over_result, h_result, a_result
FROM r JOIN prior ph ON ph.game_id = r.game_id AND ph.side = 'h'
       JOIN prior pa ON pa.game_id = r.game_id AND pa.side = 'a'
"""


def _sql_prob(o: str) -> str:
    return f"(CASE WHEN {o} < 0 THEN -{o} / (100 - {o}) ELSE 100 / ({o} + 100) END)"


def _sql_clip(x: str) -> str:
    return f"(CASE WHEN {x} < 1e-6 THEN 1e-6 WHEN {x} > 1 - 1e-6 THEN 1 - 1e-6 ELSE {x} END)"


def _sql_logit(x: str) -> str:
    return f"ln({_sql_clip(x)} / (1 - {_sql_clip(x)}))"


#: DuckDB statement: matchups with market columns, before dropping incomplete rows.
MARKET_COLUMNS_SQL = f"""
WITH m AS ({MATCHUP_FEATURES_SQL}),
s AS (SELECT max(h_percent_bet_ml) > 1 AS scale FROM m),
p AS (
    SELECT m.* REPLACE (CASE WHEN s.scale THEN h_percent_bet_ml / 100 ELSE h_percent_bet_ml END AS h_percent_bet_ml),
        {_sql_prob('h_line_ml')} / ({_sql_prob('h_line_ml')} + {_sql_prob('a_line_ml')}) AS h_vegas_win_prob,
        {_sql_prob('h_odds_spread')} / ({_sql_prob('h_odds_spread')} + {_sql_prob('a_odds_spread')}) AS h_vegas_cover_prob
    FROM m CROSS JOIN s)
SELECT {", ".join(MATCHUP_COLUMNS)}, h_vegas_win_prob,
    {_sql_logit('h_percent_bet_ml')} - {_sql_logit('h_vegas_win_prob')} AS h_public_favorability,
    h_vegas_cover_prob
FROM p
"""

#: DuckDB statement for the model-ready market table.
MARKET_FEATURES_SQL = f"""
SELECT * FROM ({MARKET_COLUMNS_SQL}) t
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in MARKET_COLUMNS)}
"""

#: DuckDB statement for season-to-date means of every clean box row.
PRIOR_SEASON_MEANS_SQL = f"""
WITH cb AS ({ingest.CLEAN_BOX_SCORES_SQL})
SELECT game_id, team_id, season, game_day,
    {", ".join(f"avg({s}) {_PRIOR} AS prior_{s}" for s in MEAN_STATS)}
FROM cb
"""
