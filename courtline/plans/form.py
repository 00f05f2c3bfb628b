"""Box-score form tables: regular-season games, same-side form, recent form and team history.

In these jobs the two rows of a game
are ordered by team id (the lower id is the ``a_`` side, the higher ``h_``),
whatever the real venue. ``cover_model_input`` re-aligns the sides with the
real venue from the betting lines before modelling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions import odds as O
from courtline.functions import records as R
from courtline.operators.history import prior_mean, recent_rate, running_before
from courtline.operators.pairing import pair_by_position, pair_by_role, unpair
from courtline.plans import ingest
from courtline.plans.storage import materialize
from courtline.sources import feeds

SUM_STATS = ["pts", "ast", "reb", "tov"]
RATE_STATS = ["fg_pct", "ft_pct", "fg3_pct"]
#: Playing this many games means the regular season is over for a team.
SEASON_GAMES = 82
SIDES = ("h", "a")

FORM_COLUMNS = [
    "game_id", "game_day", "season", "a_team_id", "h_team_id", "home_win", "is_playoff_game",
    "h_wins", "h_losses", "h_games_played", "a_wins", "a_losses", "a_games_played",
    *[f"h_season_{s}_lag" for s in SUM_STATS], *[f"h_season_{s}_avg" for s in RATE_STATS],
    "h_win_pct", "h_win_pct_last10",
    *[f"a_season_{s}_lag" for s in SUM_STATS], *[f"a_season_{s}_avg" for s in RATE_STATS],
    "a_win_pct", "a_win_pct_last10",
]


def games_by_team_order(box: DataFrame) -> DataFrame:
    """Clean box rows paired by team id, with this game's result per side.

    ``h_won`` is 1 when the higher-id side scored more; ``a_won`` is its complement.
    """
    paired = pair_by_position(box, "game_id", "team_id",
                              ["team_id", "team_wins_losses", *SUM_STATS, *RATE_STATS],
                              ["game_day", "season", "game_sequence"])
    home_win = R.win_flag("h_pts", "a_pts")
    return paired.withColumns({"home_win": home_win, "h_won": home_win, "a_won": F.lit(1) - home_win})


def with_pregame_records(games: DataFrame) -> DataFrame:
    """Adds ``s_wins``, ``s_losses``, ``s_games_played`` and ``s_win_pct`` for both sides."""
    cols = {}
    for s in SIDES:
        wins = R.pregame_wins(f"{s}_team_wins_losses", f"{s}_won")
        losses = R.pregame_losses(f"{s}_team_wins_losses", f"{s}_won")
        cols.update({f"{s}_wins": wins, f"{s}_losses": losses, f"{s}_games_played": wins + losses,
                     f"{s}_win_pct": R.win_pct(wins, losses)})
    return games.withColumns(cols)


def _reached(col: str) -> Column:
    return F.coalesce(F.col(col) >= SEASON_GAMES, F.lit(False))


def drop_excluded_and_late(games: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Removes games on an excluded date and games where either side has played 82.

    The calendar holds at most one row per day, so its size is bounded by the
    calendar and it is broadcast for the anti join. Undated games and unknown
    counts are kept.
    """
    days = F.broadcast(exclusions.select(F.col("excl_date")).distinct())
    kept = games.join(days, games["game_day"] == days["excl_date"], "left_anti")
    return kept.where(~(_reached("h_games_played") | _reached("a_games_played")))


def form_features_from(box: DataFrame, exclusions: DataFrame) -> DataFrame:
    """The regular-season form table (one row per kept game)."""
    games = with_pregame_records(games_by_team_order(box))
    games = games.withColumn("is_playoff_game",
                             F.when(_reached("h_games_played") | _reached("a_games_played"), 1).otherwise(0))
    kept = materialize(box.sparkSession, drop_excluded_and_late(games, exclusions), "regular_season_games")

    long = unpair(kept, ["game_id", "game_day", "season"],
                  ["team_id", "won", "win_pct", *SUM_STATS, *RATE_STATS],
                  role_col="side", home="h", away="a")
    sums = {f"season_{s}_lag": F.coalesce(F.col(s).cast("long"), F.lit(0)) for s in SUM_STATS}
    for s in RATE_STATS:
        sums[f"_s_{s}"] = F.col(s).cast("double")
        sums[f"_c_{s}"] = F.col(s).isNotNull().cast("long")
    season_hist = running_before(long, ["season", "team_id", "side"], "game_day", ["game_id"], sums)
    season_hist = season_hist.select(
        "game_id", "side", *[f"season_{s}_lag" for s in SUM_STATS],
        *[F.try_divide(F.col(f"_s_{s}"), F.col(f"_c_{s}").cast("double")).alias(f"season_{s}_avg") for s in RATE_STATS])
    recent = recent_rate(long.select("game_id", "game_day", "team_id", "side", "won", "win_pct"), ["team_id", "side"], "game_day",
                         ["game_id"], "won", 10, count_name="_n_hist", rate_name="_last10")
    recent = recent.withColumn("win_pct_last10", F.when(F.col("_n_hist") > 0, F.col("_last10")).otherwise(F.col("win_pct")))
    per_side = [*[f"season_{s}_lag" for s in SUM_STATS], *[f"season_{s}_avg" for s in RATE_STATS]]
    sides = pair_by_role(season_hist, "game_id", "side", per_side, home="h", away="a")
    last_ten = pair_by_role(recent, "game_id", "side", ["win_pct_last10"], home="h", away="a")
    return kept.join(sides, "game_id").join(last_ten, "game_id").select(*FORM_COLUMNS)


def form_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return form_features_from(ingest.box_scores_clean(spark, data_dir), feeds.calendar_exclusions(spark, data_dir))


def form_features(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the form table, write it and return it."""
    return materialize(spark, form_features_table(spark, data_dir), "form_features", out_path)


def recent_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game and side (team-id order): games in the last-ten history and the win rate over them."""
    games = with_pregame_records(games_by_team_order(ingest.box_scores_clean(spark, data_dir)))
    long = unpair(games, ["game_id", "game_day"], ["team_id", "won", "win_pct"], role_col="side", home="h", away="a")
    recent = recent_rate(long, ["team_id", "side"], "game_day", ["game_id"], "won", 10,
                         count_name="n_history", rate_name="_rate")
    return recent.select("game_id", "side", "team_id", "game_day", "n_history",
                         F.when(F.col("n_history") > 0, F.col("_rate")).otherwise(F.col("win_pct")).alias("last10"))


def regular_season_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games (team-id order) that are not on an excluded date and where neither side has played 82."""
    games = pair_scores(spark, data_dir)
    counted = games.withColumns({
        f"{s}_games_played": R.record_part(f"{s}_team_wins_losses", 1) + R.record_part(f"{s}_team_wins_losses", 2) - 1
        for s in SIDES})
    kept = drop_excluded_and_late(counted, feeds.calendar_exclusions(spark, data_dir))
    return kept.select("game_id", "game_day", "season", "a_team_id", "h_team_id", "a_games_played", "h_games_played")


def pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    box = ingest.box_scores_clean(spark, data_dir)
    return pair_by_position(box, "game_id", "team_id", ["team_id", "team_wins_losses"],
                            ["game_day", "season", "game_sequence"])


def games_on_excluded_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games whose day is an excluded calendar date, with the date's kind."""
    days = F.broadcast(feeds.calendar_exclusions(spark, data_dir).select("excl_date", "kind"))
    games = pair_scores(spark, data_dir)
    return (games.join(days, games["game_day"] == days["excl_date"], "inner")
            .select("game_id", "game_day", "season", "kind"))


#: Quarter, overtime and box columns averaged season-to-date in the team history.
HISTORY_STATS = [*feeds.QUARTER_COLS, *feeds.OVERTIME_COLS, "pts", "ast", "reb", "tov", "fg_pct", "ft_pct", "fg3_pct"]
HISTORY_COLUMNS = ["game_id", "team_id", "season", "game_day", "team_wins", "team_losses", "avg_ppg",
                   *[f"avg_{s}" for s in HISTORY_STATS]]


def team_history_from(box: DataFrame) -> DataFrame:
    """Every clean row with its parsed record, all-time points mean and season-to-date means (0 when none)."""
    rows = materialize(box.sparkSession, box.select("game_id", "team_id", "season", "game_day", "team_wins_losses", *HISTORY_STATS), "history_rows")
    all_time = prior_mean(rows.select("game_id", "team_id", "game_day", "pts"), ["team_id"], "game_day",
                          ["game_id"], ["pts"], prefix="all_time_", fill=0.0)
    season = prior_mean(rows, ["season", "team_id"], "game_day", ["game_id"], HISTORY_STATS, prefix="avg_", fill=0.0)
    joined = season.join(all_time.select("game_id", "team_id", F.col("all_time_pts").alias("avg_ppg")),
                         ["game_id", "team_id"], "inner")
    return joined.select(
        "game_id", "team_id", "season", "game_day",
        R.record_part("team_wins_losses", 1, strip_letters=True).alias("team_wins"),
        R.record_part("team_wins_losses", 2, strip_letters=True).alias("team_losses"),
        "avg_ppg", *[f"avg_{s}" for s in HISTORY_STATS])


def write_csv(df: DataFrame, path: str) -> str:
    """Overwrite a CSV folder with a header line; NULL is written as an empty field."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return path


def team_history(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the team history, write it as CSV with a header (overwriting) and return the table."""
    from courtline.session import job_dir

    history = team_history_from(ingest.box_scores_clean(spark, data_dir))
    path = out_path or f"{job_dir(spark, 'team_history')}/team_history_csv"
    write_csv(history, path)
    return spark.read.schema(history.schema).option("header", True).csv(path).select(*HISTORY_COLUMNS)


# --- cover-model input: form sides aligned with the real venue --------------------

COVER_INPUT_COLUMNS = [
    "game_id", "game_day", "season", "h_team_id", "a_team_id", "h_odds_spread", "h_cover",
    "h_fg_pct_avg", "h_ft_pct_avg", "h_fg3_pct_avg", "h_win_pct", "h_win_pct_last10",
    "h_percent_bet_ml", "h_percent_bet_spread",
    "a_fg_pct_avg", "a_ft_pct_avg", "a_fg3_pct_avg", "a_win_pct", "a_win_pct_last10",
    "a_percent_bet_ml", "a_percent_bet_spread",
    "line_ou", "odds_ou", "h_vegas_win_prob", "h_public_favorability",
]
#: The 18 features of the form-and-market cover model.
COVER_FEATURES = [c for c in COVER_INPUT_COLUMNS
                  if c not in ("game_id", "game_day", "season", "h_team_id", "a_team_id", "h_odds_spread", "h_cover")]
_FORM_SIDE = ["fg_pct_avg", "ft_pct_avg", "fg3_pct_avg", "win_pct", "win_pct_last10"]


def cover_model_input_from(form: DataFrame, lines: DataFrame) -> DataFrame:
    """Form features joined to venue-paired lines, with public shares on a 0-1 scale."""
    lines = materialize(lines.sparkSession, lines.select("game_id", "location", "team_id", "line_date", "season", *ingest.LINE_PRICES, "spread"), "clean_lines")
    scaled = lines.withColumns({
        c: F.when(lines.agg(F.max(c) > 1).scalar(), F.col(c) / 100.0).otherwise(F.col(c))
        for c in ("percent_bet_ml", "percent_bet_spread")})
    side = {"team_id": "team_id", "avg_line_ml": "line_ml", "avg_line_spread": "line_spread",
            "avg_odds_spread": "odds_spread", "percent_bet_ml": "percent_bet_ml",
            "percent_bet_spread": "percent_bet_spread"}
    shared = {"line_date": "line_date", "season": "season", "avg_line_ou": "line_ou", "avg_odds_ou": "odds_ou",
              "spread": "h_spread"}
    paired = pair_by_role(scaled, "game_id", "location", side, shared)
    f = form.select("game_id", *[F.col(f"{s}_team_id").alias(f"f_{s}_team_id") for s in SIDES],
                    *[F.col(f"{s}_season_{c}" if c.endswith("pct_avg") else f"{s}_{c}").alias(f"f_{s}_{c}")
                      for s in SIDES for c in _FORM_SIDE])
    joined = paired.join(f, "game_id", "inner")
    same = (F.col("f_h_team_id") == F.col("h_team_id")) & (F.col("f_a_team_id") == F.col("a_team_id"))
    swapped = (F.col("f_a_team_id") == F.col("h_team_id")) & (F.col("f_h_team_id") == F.col("a_team_id"))
    joined = joined.where(same | swapped)

    def form_side(venue: str, c: str) -> Column:
        other = "a" if venue == "h" else "h"
        return F.when(same, F.col(f"f_{venue}_{c}")).otherwise(F.col(f"f_{other}_{c}"))

    win_prob = O.fair_prob_from_odds("h_line_ml", "a_line_ml")
    return joined.select(
        "game_id", F.col("line_date").alias("game_day"), "season", "h_team_id", "a_team_id", "h_odds_spread",
        R.cover_label("h_spread", "h_line_spread").alias("h_cover"),
        *[form_side("h", c).alias(f"h_{c}") for c in _FORM_SIDE], "h_percent_bet_ml", "h_percent_bet_spread",
        *[form_side("a", c).alias(f"a_{c}") for c in _FORM_SIDE], "a_percent_bet_ml", "a_percent_bet_spread",
        "line_ou", "odds_ou", win_prob.alias("h_vegas_win_prob"),
        O.logit_gap("h_percent_bet_ml", win_prob).alias("h_public_favorability"),
    )


def cover_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18-feature cover-model input (form features plus venue-aligned market columns)."""
    return cover_model_input_from(form_features_table(spark, data_dir), ingest.betting_lines_clean(spark, data_dir))


# --- reference SQL (DuckDB), used by the tests --------------------------------

def _rec(col: str, part: int, strip: bool = False) -> str:
    text = f"regexp_replace({col}, '[WL ]', '', 'g')" if strip else f"trim({col})"
    return (f"CASE WHEN regexp_full_match({text}, '[0-9]+-[0-9]+') "
            f"THEN TRY_CAST(split_part({text}, '-', {part}) AS INTEGER) END")


def _pct(w: str, l: str) -> str:
    return f"CASE WHEN {w} + {l} <> 0 THEN {w}::DOUBLE / ({w} + {l}) END"


_STATS = SUM_STATS + RATE_STATS

_GAMES_BY_TEAM_ORDER_SQL = f"""
cb AS ({ingest.CLEAN_BOX_SCORES_SQL}),
lo AS (SELECT * FROM cb QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY team_id) = 1),
hi AS (SELECT * FROM cb QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY team_id DESC) = 1),
g0 AS (
    SELECT lo.game_id, lo.game_day, lo.season, lo.team_id AS a_team_id, hi.team_id AS h_team_id,
        CASE WHEN hi.pts > lo.pts THEN 1 ELSE 0 END AS home_win,
        hi.team_wins_losses AS h_rec, lo.team_wins_losses AS a_rec,
        {", ".join(f"hi.{s} AS h_{s}, lo.{s} AS a_{s}" for s in _STATS)}
    FROM lo JOIN hi ON lo.game_id = hi.game_id),
g1 AS (
    SELECT *, {_rec('h_rec', 1)} - home_win AS h_wins, {_rec('h_rec', 2)} - (1 - home_win) AS h_losses,
        {_rec('a_rec', 1)} - (1 - home_win) AS a_wins, {_rec('a_rec', 2)} - home_win AS a_losses
    FROM g0),
g2 AS (SELECT *, h_wins + h_losses AS h_games_played, a_wins + a_losses AS a_games_played,
              {_pct('h_wins', 'h_losses')} AS h_win_pct, {_pct('a_wins', 'a_losses')} AS a_win_pct FROM g1)"""


def _last10_sql(source: str) -> str:
    """Last-ten form over rows of ``source`` (game_id, side, team_id, game_day, won): n_hist and rate."""
    return f"""
dated AS (SELECT *, row_number() OVER (PARTITION BY team_id, side ORDER BY game_day, game_id) AS rn
          FROM {source} WHERE game_day IS NOT NULL),
firsts AS (SELECT *, min(rn) OVER (PARTITION BY team_id, side, game_day) AS first_rn FROM dated),
hist AS (SELECT f.game_id, f.side, count(p.rn) AS n_hist, avg(p.won::DOUBLE) AS rate
         FROM firsts f LEFT JOIN dated p
           ON p.team_id = f.team_id AND p.side = f.side AND p.rn BETWEEN f.first_rn - 10 AND f.first_rn - 1
         GROUP BY f.game_id, f.side)"""


_W_SEASON = ("(PARTITION BY season, team_id, side ORDER BY game_day NULLS LAST, game_id "
             "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")

#: DuckDB statement for the form table.
FORM_FEATURES_SQL = f"""
WITH {_GAMES_BY_TEAM_ORDER_SQL},
kept AS (
    SELECT *, CASE WHEN coalesce(h_games_played >= 82, false) OR coalesce(a_games_played >= 82, false)
                   THEN 1 ELSE 0 END AS is_playoff_game
    FROM g2
    WHERE NOT (coalesce(h_games_played >= 82, false) OR coalesce(a_games_played >= 82, false))
      AND (game_day IS NULL OR game_day NOT IN (SELECT excl_date FROM calendar_exclusions))),
long AS (
    SELECT game_id, game_day, season, 'h' AS side, h_team_id AS team_id, home_win AS won, h_win_pct AS win_pct,
        {", ".join(f"h_{s} AS {s}" for s in _STATS)} FROM kept
    UNION ALL
    SELECT game_id, game_day, season, 'a', a_team_id, 1 - home_win, a_win_pct,
        {", ".join(f"a_{s}" for s in _STATS)} FROM kept),
season_hist AS (
    SELECT game_id, side, win_pct,
        {", ".join(f"coalesce(sum({s}) OVER {_W_SEASON}, 0)::BIGINT AS {s}_lag" for s in SUM_STATS)},
        {", ".join(f"avg({s}) OVER {_W_SEASON} AS {s}_avg" for s in RATE_STATS)}
    FROM long),
{_last10_sql("long")},
sides AS (
    SELECT s.*, CASE WHEN coalesce(h.n_hist, 0) > 0 THEN h.rate ELSE s.win_pct END AS last10
    FROM season_hist s LEFT JOIN hist h ON h.game_id = s.game_id AND h.side = s.side)
SELECT k.game_id, k.game_day, k.season, k.a_team_id, k.h_team_id, k.home_win, k.is_playoff_game,
    k.h_wins, k.h_losses, k.h_games_played, k.a_wins, k.a_losses, k.a_games_played,
    {", ".join(f"h.{s}_lag AS h_season_{s}_lag" for s in SUM_STATS)},
    {", ".join(f"h.{s}_avg AS h_season_{s}_avg" for s in RATE_STATS)},
    h.win_pct AS h_win_pct, h.last10 AS h_win_pct_last10,
    {", ".join(f"a.{s}_lag AS a_season_{s}_lag" for s in SUM_STATS)},
    {", ".join(f"a.{s}_avg AS a_season_{s}_avg" for s in RATE_STATS)},
    a.win_pct AS a_win_pct, a.last10 AS a_win_pct_last10
FROM kept k JOIN sides h ON h.game_id = k.game_id AND h.side = 'h'
            JOIN sides a ON a.game_id = k.game_id AND a.side = 'a'
"""

#: DuckDB statement for last-ten form of every game and side.
RECENT_WIN_RATE_SQL = f"""
WITH {_GAMES_BY_TEAM_ORDER_SQL},
long AS (
    SELECT game_id, game_day, 'h' AS side, h_team_id AS team_id, home_win AS won, h_win_pct AS win_pct FROM g2
    UNION ALL
    SELECT game_id, game_day, 'a', a_team_id, 1 - home_win, a_win_pct FROM g2),
{_last10_sql("long")}
SELECT l.game_id, l.side, l.team_id, l.game_day, coalesce(h.n_hist, 0)::INTEGER AS n_history,
    CASE WHEN coalesce(h.n_hist, 0) > 0 THEN h.rate ELSE l.win_pct END AS last10
FROM long l LEFT JOIN hist h ON h.game_id = l.game_id AND h.side = l.side
"""

#: DuckDB statement for regular-season games.
REGULAR_SEASON_GAMES_SQL = f"""
WITH {_GAMES_BY_TEAM_ORDER_SQL},
c AS (SELECT game_id, game_day, season, a_team_id, h_team_id,
          {_rec('a_rec', 1)} + {_rec('a_rec', 2)} - 1 AS a_games_played,
          {_rec('h_rec', 1)} + {_rec('h_rec', 2)} - 1 AS h_games_played FROM g0)
SELECT * FROM c
WHERE NOT (coalesce(h_games_played >= 82, false) OR coalesce(a_games_played >= 82, false))
  AND (game_day IS NULL OR game_day NOT IN (SELECT excl_date FROM calendar_exclusions))
"""

#: DuckDB statement for games on excluded dates.
GAMES_ON_EXCLUDED_DATES_SQL = f"""
WITH {_GAMES_BY_TEAM_ORDER_SQL}
SELECT g0.game_id, g0.game_day, g0.season, e.kind FROM g0 JOIN calendar_exclusions e ON g0.game_day = e.excl_date
"""

_W_TEAM = "(PARTITION BY team_id ORDER BY game_day NULLS LAST, game_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_W_TEAM_SEASON = ("(PARTITION BY season, team_id ORDER BY game_day NULLS LAST, game_id "
                  "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")

#: DuckDB statement for the team history.
TEAM_HISTORY_SQL = f"""
WITH cb AS ({ingest.CLEAN_BOX_SCORES_SQL})
SELECT game_id, team_id, season, game_day,
    {_rec('team_wins_losses', 1, strip=True)} AS team_wins, {_rec('team_wins_losses', 2, strip=True)} AS team_losses,
    coalesce(avg(pts) OVER {_W_TEAM}, 0) AS avg_ppg,
    {", ".join(f"coalesce(avg({s}) OVER {_W_TEAM_SEASON}, 0) AS avg_{s}" for s in HISTORY_STATS)}
FROM cb
"""


def _sql_prob(o: str) -> str:
    return f"(CASE WHEN {o} < 0 THEN -{o} / (100 - {o}) ELSE 100 / ({o} + 100) END)"


def _sql_logit(x: str) -> str:
    clip = f"(CASE WHEN {x} < 1e-6 THEN 1e-6 WHEN {x} > 1 - 1e-6 THEN 1 - 1e-6 ELSE {x} END)"
    return f"ln({clip} / (1 - {clip}))"


_WIN_PROB = f"{_sql_prob('h.avg_line_ml')} / ({_sql_prob('h.avg_line_ml')} + {_sql_prob('a.avg_line_ml')})"

#: DuckDB statement for the cover-model input.
COVER_MODEL_INPUT_SQL = f"""
WITH ff AS ({FORM_FEATURES_SQL}),
cl0 AS ({ingest.CLEAN_BETTING_LINES_SQL}),
sc AS (SELECT max(percent_bet_ml) > 1 AS s_ml, max(percent_bet_spread) > 1 AS s_sp FROM cl0),
cl AS (SELECT cl0.* REPLACE (
          CASE WHEN sc.s_ml THEN percent_bet_ml / 100 ELSE percent_bet_ml END AS percent_bet_ml,
          CASE WHEN sc.s_sp THEN percent_bet_spread / 100 ELSE percent_bet_spread END AS percent_bet_spread)
       FROM cl0 CROSS JOIN sc),
ok AS (SELECT game_id FROM cl GROUP BY game_id
       HAVING count(*) FILTER (WHERE location = 'home') = 1 AND count(*) FILTER (WHERE location = 'away') = 1),
h AS (SELECT * FROM cl WHERE location = 'home' AND game_id IN (SELECT game_id FROM ok)),
a AS (SELECT * FROM cl WHERE location = 'away' AND game_id IN (SELECT game_id FROM ok)),
fs AS (
    SELECT game_id, h_team_id AS team_id, h_season_fg_pct_avg AS fg, h_season_ft_pct_avg AS ft,
        h_season_fg3_pct_avg AS fg3, h_win_pct AS wp, h_win_pct_last10 AS l10 FROM ff
    UNION ALL
    SELECT game_id, a_team_id, a_season_fg_pct_avg, a_season_ft_pct_avg, a_season_fg3_pct_avg,
        a_win_pct, a_win_pct_last10 FROM ff),
m AS (SELECT h.*, ph.fg AS hf, ph.ft AS hft, ph.fg3 AS hf3, ph.wp AS hwp, ph.l10 AS hl10,
          pa.fg AS af, pa.ft AS aft, pa.fg3 AS af3, pa.wp AS awp, pa.l10 AS al10,
          a.team_id AS a_tid, a.percent_bet_ml AS a_pml, a.percent_bet_spread AS a_psp, a.avg_line_ml AS a_ml
      FROM h JOIN a ON h.game_id = a.game_id
      JOIN fs ph ON ph.game_id = h.game_id AND ph.team_id = h.team_id
      JOIN fs pa ON pa.game_id = h.game_id AND pa.team_id = a.team_id
      WHERE h.team_id <> a.team_id)
SELECT game_id, line_date AS game_day, season, team_id AS h_team_id, a_tid AS a_team_id,
    avg_odds_spread AS h_odds_spread, CASE WHEN spread + avg_line_spread > 0 THEN 1 ELSE 0 END AS h_cover,
    hf AS h_fg_pct_avg, hft AS h_ft_pct_avg, hf3 AS h_fg3_pct_avg, hwp AS h_win_pct, hl10 AS h_win_pct_last10,
    percent_bet_ml AS h_percent_bet_ml, percent_bet_spread AS h_percent_bet_spread,
    af AS a_fg_pct_avg, aft AS a_ft_pct_avg, af3 AS a_fg3_pct_avg, awp AS a_win_pct, al10 AS a_win_pct_last10,
    a_pml AS a_percent_bet_ml, a_psp AS a_percent_bet_spread,
    avg_line_ou AS line_ou, avg_odds_ou AS odds_ou, win_prob AS h_vegas_win_prob,
    {_sql_logit('percent_bet_ml')} - {_sql_logit('win_prob')} AS h_public_favorability
FROM (SELECT m.*, {_sql_prob('m.avg_line_ml')} / ({_sql_prob('m.avg_line_ml')} + {_sql_prob('m.a_ml')}) AS win_prob FROM m) t
"""
