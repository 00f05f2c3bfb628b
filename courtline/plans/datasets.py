"""Dataset preparation for modelling: splits, scaling, imputation and feature views.

The scaler is a one-row statistics table fitted on training rows only and
saved next to the model that uses it, so scoring always applies the same
transformation the model was trained with.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from courtline.plans import form as FM
from courtline.plans import ingest
from courtline.plans import matchups as M

#: Season label to split.
SEASON_SPLITS = {
    "2012-2013": "train", "2013-2014": "train", "2014-2015": "train", "2015-2016": "train",
    "2016-2017": "validation",
    "2017-2018": "test", "2018-2019": "test",
}


def season_split_col(season: str = "season") -> Column:
    """``train``/``validation``/``test`` by season label; any other season is ``other``."""
    expr = F.lit("other")
    for label in ("train", "validation", "test"):
        seasons = [s for s, v in SEASON_SPLITS.items() if v == label]
        expr = F.when(F.col(season).isin(*seasons), F.lit(label)).otherwise(expr)
    return expr


def with_season_split(df: DataFrame) -> DataFrame:
    return df.withColumn("split", season_split_col())


def season_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model-ready game with its season split."""
    return with_season_split(M.market_features_table(spark, data_dir)).select("game_id", "season", "split")


def with_ordinal_split(df: DataFrame, train_max: int = 3, validation: int = 4) -> DataFrame:
    """Numbers distinct non-null seasons from 1 (text order) and splits on the number.

    The ranking window runs over the distinct seasons only (one row per
    season); the numbered seasons are joined back and adaptive execution
    broadcasts them at run time when they are small.
    """
    seasons = df.where(F.col("season").isNotNull()).select("season").distinct()
    numbered = seasons.select(F.col("season").alias("_season"),
                              F.dense_rank().over(Window.orderBy("season")).cast("int").alias("season_ordinal"))
    joined = df.join(numbered, df["season"] == numbered["_season"], "left").drop("_season")
    o = F.col("season_ordinal")
    split = (F.when(o.isNull(), F.lit("other")).when(o <= train_max, F.lit("train"))
             .when(o == validation, F.lit("validation")).otherwise(F.lit("test")))
    return joined.withColumn("split", split)


def ordinal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every form-table game with its season ordinal and split."""
    return with_ordinal_split(FM.form_features_table(spark, data_dir)).select("game_id", "season", "season_ordinal", "split")


def hash_fraction(key: str, seed: int = 42) -> Column:
    """A number in [0, 1) that depends only on the key's value and the seed (MD5 based)."""
    digest = F.md5(F.concat(F.col(key).cast("string"), F.lit(f"#{seed}")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(float(16 ** 8))


def random_split(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded train/test split of the model-ready games, stable under reruns and repartitioning."""
    games = M.market_features_table(spark, data_dir)
    return games.select("game_id", F.when(hash_fraction("game_id", seed) < test_share, F.lit("test"))
                        .otherwise(F.lit("train")).alias("split"))


# --- standardisation ---------------------------------------------------------

#: Values are added up as whole numbers of these units: counts of each stay below 2**32, so two billion rows fit a long.
LARGEST, UNITS = 2.0 ** 87, (2.0 ** 56, 2.0 ** 24, 2.0 ** -8, 2.0 ** -40)


@dataclass
class Scaler:
    """Fitted standardisation: per-column mean and population deviation over training rows.

    Like an MLlib model, the fitted statistics (two numbers per column) live on
    the driver and are applied as literals; ``save`` keeps them as a one-row
    table beside the model that uses them.
    """

    columns: list[str]
    means: dict[str, float | None]
    sds: dict[str, float | None]

    def transform(self, df: DataFrame) -> DataFrame:
        """``(x - mean) / sd``; an ``sd`` of 0 divides by 1; NULL stays NULL."""
        out = {}
        for c in self.columns:
            mean, sd = self.means[c], self.sds[c]
            divisor = 1.0 if not sd else sd
            out[c] = (F.col(c).cast("double") - F.lit(mean).cast("double")) / F.lit(divisor)
        return df.withColumns(out)

    def save(self, spark: SparkSession, path: str) -> None:
        row = {**{f"{c}_mean": self.means[c] for c in self.columns}, **{f"{c}_sd": self.sds[c] for c in self.columns}}
        schema = ", ".join(f"`{k}` double" for k in row)
        spark.createDataFrame([tuple(row.values())], schema).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, columns: list[str]) -> "Scaler":
        row = spark.read.parquet(path).first().asDict()
        return cls(columns, {c: row[f"{c}_mean"] for c in columns}, {c: row[f"{c}_sd"] for c in columns})


def whole_sums(value: Column, name: str) -> list[Column]:
    """The sum of a double as sums of whole numbers of each of ``UNITS``; from ``LARGEST`` on, values count as missing."""
    kept = F.when(F.abs(value) < LARGEST, value)
    counts = [kept % above / unit for above, unit in zip((LARGEST, *UNITS), UNITS)]
    counts[-1] = F.rint(counts[-1])
    return [F.sum(count.cast("long")).alias(f"{name}_{i}") for i, count in enumerate(counts)]


def moments(columns: list[str]) -> list[Column]:
    """Count, sum and sum of squares of each column, exact to twelve decimals: the same in whatever order rows are added up."""
    value = {c: F.col(c).cast("double") for c in columns}
    return [*(F.count(c).alias(f"{c}_n") for c in columns), *(part for c in columns for part in whole_sums(value[c], f"{c}_sum")),
            *(part for c in columns for part in whole_sums(value[c] * value[c], f"{c}_squares"))]


def moments_by(df: DataFrame, columns: list[str], *keys: str) -> list[Row]:
    """A row of ``moments`` for each group of ``keys``, ascending, with ``rows``, the number of its rows.

    Values are added up one to a row: aggregates of dozens of columns at once make a program too long for the JVM to compile.
    """
    values = F.posexplode(F.array(*(F.col(c).cast("double") for c in columns))).alias("_at", "value")
    found = df.select(*keys, values).groupBy(*keys, "_at").agg(F.count(F.lit(1)).alias("rows"), *moments(["value"])).collect()
    groups: dict[tuple, dict] = {}
    for row in found:
        group = groups.setdefault(tuple(row[k] for k in keys), {k: row[k] for k in keys} | {"rows": row["rows"]})
        group.update({columns[row["_at"]] + k.removeprefix("value"): v for k, v in row.asDict().items() if k.startswith("value_")})
    return [Row(**groups[key]) for key in sorted(groups)]


def scaler_from(rows: Iterable[Row], columns: list[str]) -> Scaler:
    """A scaler for all rows behind several ``moments`` together."""
    means, sds, rows = {}, {}, list(rows)
    for c in columns:
        n = sum(row[f"{c}_n"] for row in rows)
        total, squares = (sum(Fraction(unit) * (row[f"{c}_{part}_{i}"] or 0) for row in rows for i, unit in enumerate(UNITS)) for part in ("sum", "squares"))
        means[c] = float(total / n) if n else None
        sds[c] = math.sqrt(max(squares / n - (total / n) ** 2, 0)) if n else None
    return Scaler(list(columns), means, sds)


def fit_scaler(df: DataFrame, columns: list[str], train: Column) -> Scaler:
    """Fit on the non-null values of training rows: one distributed aggregate returning a row for each column."""
    return scaler_from(moments_by(df.where(train), columns), columns)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features standardised with training-season statistics, for every model-ready game."""
    games = with_season_split(M.market_features_table(spark, data_dir))
    scaler = fit_scaler(games, M.FEATURE_COLUMNS, F.col("split") == "train")
    return scaler.transform(games).select("game_id", "split", *M.FEATURE_COLUMNS)


# --- feature views -------------------------------------------------------------

IMPUTED_COLUMNS = [*[f"h_season_{s}_avg" for s in M.MEAN_STATS], *[f"a_season_{s}_avg" for s in M.MEAN_STATS],
                   "h_win_pct", "a_win_pct"]


def impute_mean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matchup features with missing means and win rates filled by column means."""
    from courtline.operators.profile import impute_mean

    matchups = M.matchup_features_table(spark, data_dir)
    return impute_mean(matchups, IMPUTED_COLUMNS).select("game_id", *IMPUTED_COLUMNS)


DIFF_BASES = ["games_played", "win_pct", *[f"season_{s}_avg" for s in M.MEAN_STATS]]


def side_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-minus-away differences of the pre-game features."""
    market = M.market_features_table(spark, data_dir)
    return market.select("game_id", *[(F.col(f"h_{b}") - F.col(f"a_{b}")).alias(f"{b}_diff") for b in DIFF_BASES])


def _market_columns_table(spark: SparkSession, data_dir: str) -> DataFrame:
    matchups = M.matchup_features_from(ingest.box_scores_clean(spark, data_dir),
                                       ingest.betting_lines_clean(spark, data_dir), extra_cols=("h_spread",))
    return M.add_market_columns(matchups)


def season_market_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: cover, over and home-win rates next to the market's mean home win probability."""
    games = _market_columns_table(spark, data_dir)
    return (games.groupBy("season")
            .agg(F.count(F.lit(1)).alias("n_games"), F.avg("h_cover").alias("cover_rate"),
                 F.avg("over_result").alias("over_rate"), F.avg("h_result").alias("home_win_rate"),
                 F.avg("h_vegas_win_prob").alias("mean_vegas_win_prob"),
                 F.count_if(F.col("h_spread") + F.col("h_line_spread") == 0).alias("n_pushes")))


def prob_bin(p: str, bins: int = 10) -> Column:
    """Right-closed equal-width bin of a probability: (0.4, 0.5] is 5; 0 goes to bin 1."""
    return F.greatest(F.ceil(F.col(p) * bins), F.lit(1)).cast("int")


def market_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market fair home win probability against the observed home win rate, in ten bins."""
    games = _market_columns_table(spark, data_dir).where(F.col("h_vegas_win_prob").isNotNull())
    return (games.groupBy(prob_bin("h_vegas_win_prob").alias("bin"))
            .agg(F.count(F.lit(1)).alias("n_games"), F.avg("h_vegas_win_prob").alias("mean_prob"),
                 F.avg("h_result").alias("home_win_rate")))


# --- reference SQL (DuckDB), used by the tests --------------------------------

def _sql_split(season: str = "season") -> str:
    cases = " ".join(f"WHEN {season} IN ({', '.join(repr(s) for s, v in SEASON_SPLITS.items() if v == label)}) "
                     f"THEN '{label}'" for label in ("train", "validation", "test"))
    return f"CASE {cases} ELSE 'other' END"


#: DuckDB statement for the season split.
SEASON_SPLIT_SQL = f"SELECT game_id, season, {_sql_split()} AS split FROM ({M.MARKET_FEATURES_SQL}) t"

#: DuckDB statement for the ordinal split of the form table.
ORDINAL_SPLIT_SQL = f"""
WITH f AS ({FM.FORM_FEATURES_SQL}),
o AS (SELECT season, dense_rank() OVER (ORDER BY season)::INTEGER AS season_ordinal
      FROM (SELECT DISTINCT season FROM f WHERE season IS NOT NULL) s)
SELECT f.game_id, f.season, o.season_ordinal,
    CASE WHEN o.season_ordinal IS NULL THEN 'other' WHEN o.season_ordinal <= 3 THEN 'train'
         WHEN o.season_ordinal = 4 THEN 'validation' ELSE 'test' END AS split
FROM f LEFT JOIN o ON f.season = o.season
"""

_FEATURE_SQL = ", ".join(M.FEATURE_COLUMNS)

#: DuckDB statement for standardised features.
STANDARDIZED_FEATURES_SQL = f"""
WITH m AS (SELECT *, {_sql_split()} AS split FROM ({M.MARKET_FEATURES_SQL}) t),
s AS (SELECT {", ".join(f"avg({c}::DOUBLE) AS {c}_mean, stddev_pop({c}::DOUBLE) AS {c}_sd" for c in M.FEATURE_COLUMNS)}
      FROM m WHERE split = 'train')
SELECT game_id, split,
    {", ".join(f"({c}::DOUBLE - {c}_mean) / CASE WHEN {c}_sd = 0 THEN 1 ELSE {c}_sd END AS {c}" for c in M.FEATURE_COLUMNS)}
FROM m CROSS JOIN s
"""

#: DuckDB statement for mean imputation.
IMPUTE_MEAN_FEATURES_SQL = f"""
WITH m AS ({M.MATCHUP_FEATURES_SQL})
SELECT game_id, {", ".join(f"coalesce({c}, avg({c}) OVER ()) AS {c}" for c in IMPUTED_COLUMNS)} FROM m
"""

#: DuckDB statement for side differences.
SIDE_DIFFERENCES_SQL = f"""
SELECT game_id, {", ".join(f"h_{b} - a_{b} AS {b}_diff" for b in DIFF_BASES)} FROM ({M.MARKET_FEATURES_SQL}) t
"""

#: DuckDB statement for per-season market outcomes.
SEASON_MARKET_OUTCOMES_SQL = f"""
WITH m AS ({M.MARKET_COLUMNS_SQL}),
cl AS ({ingest.CLEAN_BETTING_LINES_SQL}),
h AS (SELECT game_id, team_id, spread FROM cl WHERE location = 'home')
SELECT m.season, count(*) AS n_games, avg(h_cover) AS cover_rate, avg(over_result) AS over_rate,
    avg(h_result) AS home_win_rate, avg(h_vegas_win_prob) AS mean_vegas_win_prob,
    count(*) FILTER (WHERE h.spread + m.h_line_spread = 0) AS n_pushes
FROM m JOIN h ON h.game_id = m.game_id AND h.team_id = m.h_team_id GROUP BY m.season
"""

#: DuckDB statement for market calibration bins.
MARKET_CALIBRATION_SQL = f"""
SELECT greatest(ceil(h_vegas_win_prob * 10), 1)::INTEGER AS bin, count(*) AS n_games,
    avg(h_vegas_win_prob) AS mean_prob, avg(h_result) AS home_win_rate
FROM ({M.MARKET_COLUMNS_SQL}) t WHERE h_vegas_win_prob IS NOT NULL GROUP BY 1
"""
