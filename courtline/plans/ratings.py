"""Team ratings from results so far, a pre-game feature."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.plans import audits
from courtline.sources import feeds
from courtline.tasks import ship_by_value

ship_by_value(__name__)

START_RATING = 1500.0
#: Points that a win against an equal team moves twice.
STEP = 20.0
#: A lead of so many points makes a win ten times as likely as a loss.
SCALE = 400.0

SCHEMA = "game_id long, team_id long, league_id long, season string, game_day date, rating_before double, expected double, rating_after double"


def with_league(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Add ``league_id``: the smaller one of the two teams' leagues, null if neither has one."""
    leagues = teams.groupBy("team_id").agg(F.min("league_id").alias("league"))
    for side in ("a", "h"):
        games = games.join(leagues.select(F.col("team_id").alias(f"{side}_team_id"), F.col("league").alias(f"{side}_league")), f"{side}_team_id", "left")
    return games.withColumn("league_id", F.least("a_league", "h_league"))


def team_elo_ratings_from(games: DataFrame, teams: DataFrame, step: float = STEP) -> DataFrame:
    """Elo ratings of both teams before and after every game; ``games`` has a row for each game with ``a_`` and ``h_`` columns.

    A rating depends on all earlier games of the league, as each game moves two teams together. So leagues are rated side by
    side, and the games of one in order. Its games stream through the task: only the current ratings are held, however
    long the history. Games without a day come last; games without points move nothing.
    """
    fields = ["league_id", "game_day", "game_id", "season", "a_team_id", "h_team_id", "a_pts", "h_pts"]
    names = [part.split()[0] for part in SCHEMA.split(", ")]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        league, ratings = None, {}
        for batch in batches:
            rows = []
            for game in zip(*(column.to_pylist() for column in batch.columns)):
                now, day, game_id, season, away, home, away_points, home_points = game
                if now != league:
                    league, ratings = now, {}
                before = [ratings.get(team, START_RATING) for team in (away, home)]
                expected = [1 / (1 + 10 ** ((other - own) / SCALE)) for own, other in (before, before[::-1])]
                change = 0.0
                if away_points is not None and home_points is not None:
                    change = step * ((1 + (away_points > home_points) - (away_points < home_points)) / 2 - expected[0])
                for team, rating, chance, moved in zip((away, home), before, expected, (change, -change)):
                    ratings[team] = rating + moved
                    rows.append((game_id, team, now, season, day, rating, chance, rating + moved))
            columns = list(zip(*rows)) or [[]] * len(names)
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.date32(), pa.float64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)], names)

    dealt = with_league(games, teams).select(*fields).repartition("league_id")
    ordered = dealt.sortWithinPartitions("league_id", F.col("game_day").asc_nulls_last(), "game_id")
    return ordered.mapInArrow(rate, SCHEMA)


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every team of every league before and after each of its games."""
    return team_elo_ratings_from(audits.pair_scores_by_team_order(spark, data_dir), feeds.teams(spark, data_dir))
