import pytest
from pyspark.sql import functions as F

from courtline.plans import prices
from courtline.sources import feeds


def test_further_books_and_periods_change_nothing(spark):
    box = spark.createDataFrame([(1, 5, "2016-01-02", 90, 20), (2, 5, "2016-01-03", 80, 21)], "game_id long, team_id long, game_day string, pts int, PTS_QTR9 int")
    lines = spark.createDataFrame([(1, 5, None, "s", "home", 3.0, 7)], "game_id long, team_id long, line_date string, season string, location string, new_Kestrel_price double, pts int")
    rows = prices.combined_team_games_from(box, lines)
    assert rows.columns == ["game_id", "team_id", "game_day", "season", "pts", "location"]
    assert [tuple(r) for r in rows.collect()] == [(1, 5, "2016-01-02", "s", 90, "home")]


def test_games_without_lines_stay_and_teams_get_their_own_line(spark):
    games = spark.createDataFrame([(1, 10, 20), (2, 10, 20), (3, 10, 20)], "game_id long, h_team_id long, a_team_id long")
    paired = spark.createDataFrame([(1, 20, 10, -150.0, 130.0, -3.5, 3.5, -110.0, -105.0, 210.0, -108.0), (3, 10, 99, None, 130.0, -1.0, 1.0, -110.0, -105.0, 200.0, -108.0)],
                                   "game_id long, h_team_id long, a_team_id long, h_line_ml double, a_line_ml double, h_line_spread double, a_line_spread double,"
                                   "h_odds_spread double, a_odds_spread double, line_ou double, odds_ou double")
    rows = {r.game_id: r for r in prices.attach_lines(games, paired).collect()}
    assert len(rows) == 3 and [rows[i].has_lines for i in (1, 2, 3)] == [True, False, True]
    assert (rows[1].h_location, rows[1].h_line_ml, rows[1].h_line_spread, rows[1].a_location, rows[1].a_line_ml) == ("away", 130.0, 3.5, "home", -150.0)
    assert (rows[2].h_location, rows[2].line_ou) == (None, None)
    assert (rows[3].h_location, rows[3].h_line_ml, rows[3].a_location, rows[3].a_line_spread, rows[3].line_ou) == ("home", None, None, None, 200.0)


def test_moves_and_gaps_by_hand(spark):
    games = spark.createDataFrame([(1, "s", -5.0, -3.0, 5, -150.0, 120.0), (2, "s", 2.0, 2.0, -2, -110.0, None), (3, "s", 1.5, None, None, 100.0, 100.0)],
                                  "game_id long, season string, close_line double, open_line double, h_spread int, ml_harborline double, ml_pinecrest double")
    games = games.withColumns({c: F.lit(None).cast("double") for c in feeds.BOOK_COLS[2:]})
    moves = {r.game_id: (r.moved, r.direction, r.h_cover, r.h_cover_open) for r in prices.line_movement_from(games).collect()}
    assert moves == {1: (-2.0, "home", 0, 1), 2: (0.0, "none", 0, 0), 3: (None, None, 0, 0)}  # a push is no cover
    gaps = {r.game_id: r.gap for r in prices.book_gaps_from(games).collect()}
    assert gaps == {1: pytest.approx(0.6 - 100 / 220), 3: 0.0}
