"""Long <-> wide reshaping of game-by-team tables.

Pairing is a grouped aggregate on the game key: each game holds a bounded
number of rows (two sides), so partial aggregation runs map-side and no group
can grow with the data. When the input is already hash-partitioned on the
game key (as every ingest output is), no shuffle is added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _side_struct(cols: list[str] | dict[str, str]) -> Column:
    mapping = cols if isinstance(cols, dict) else {c: c for c in cols}
    return F.struct(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def pair_by_role(df: DataFrame, key: str, role_col: str, side_cols: list[str] | dict[str, str],
                 shared_cols: list[str] | dict[str, str] | None = None,
                 home: str = "home", away: str = "away",
                 home_prefix: str = "h_", away_prefix: str = "a_") -> DataFrame:
    """One row per game with exactly one ``home`` and one ``away`` row; others are dropped.

    ``side_cols`` become ``h_``/``a_`` columns; ``shared_cols`` come from the
    home row only. Both accept a list or a ``{source: output}`` mapping.
    """
    shared = shared_cols or []
    side_map = side_cols if isinstance(side_cols, dict) else {c: c for c in side_cols}
    shared_map = shared if isinstance(shared, dict) else {c: c for c in shared}
    role = F.col(role_col)
    grouped = (df.groupBy(key)
               .agg(F.count_if(role == home).alias("_n_home"),
                    F.count_if(role == away).alias("_n_away"),
                    F.first(F.when(role == home, _side_struct({**side_map, **{k: f"_s_{v}" for k, v in shared_map.items()}})),
                            ignorenulls=True).alias("_h"),
                    F.first(F.when(role == away, _side_struct(side_map)), ignorenulls=True).alias("_a"))
               .where((F.col("_n_home") == 1) & (F.col("_n_away") == 1)))
    return grouped.select(
        key,
        *[F.col(f"_h._s_{v}").alias(v) for v in shared_map.values()],
        *[F.col(f"_h.{v}").alias(f"{home_prefix}{v}") for v in side_map.values()],
        *[F.col(f"_a.{v}").alias(f"{away_prefix}{v}") for v in side_map.values()],
    )


def pair_by_position(df: DataFrame, key: str, order_col: str, side_cols: list[str],
                     shared_cols: list[str] | None = None,
                     low_prefix: str = "a_", high_prefix: str = "h_") -> DataFrame:
    """One row per game: the row with the smaller ``order_col`` gives ``a_`` columns, the larger ``h_``.

    Shared columns come from the smaller row. Intended for games with exactly
    two rows (as the clean box-score table guarantees).
    """
    shared = shared_cols or []
    low = F.min_by(F.struct(*[F.col(c) for c in dict.fromkeys(side_cols + shared)]), F.col(order_col))
    high = F.max_by(F.struct(*[F.col(c) for c in side_cols]), F.col(order_col))
    grouped = df.groupBy(key).agg(low.alias("_lo"), high.alias("_hi"))
    return grouped.select(
        key,
        *[F.col(f"_lo.{c}").alias(c) for c in shared],
        *[F.col(f"_lo.{c}").alias(f"{low_prefix}{c}") for c in side_cols],
        *[F.col(f"_hi.{c}").alias(f"{high_prefix}{c}") for c in side_cols],
    )


def unpair(games: DataFrame, key_cols: list[str], side_cols: list[str], role_col: str = "role",
           home_prefix: str = "h_", away_prefix: str = "a_",
           home: str = "home", away: str = "away", opponent_cols: list[str] | None = None) -> DataFrame:
    """Wide to long: one row per game and side, with a role column; no shuffle.

    ``opponent_cols`` are also taken from the other side as ``opp_<col>``.
    """
    opp = opponent_cols or []

    def side(prefix: str, other: str, label: str) -> Column:
        return F.struct(F.lit(label).alias(role_col),
                        *[F.col(f"{prefix}{c}").alias(c) for c in side_cols],
                        *[F.col(f"{other}{c}").alias(f"opp_{c}") for c in opp])

    both = F.array(side(home_prefix, away_prefix, home), side(away_prefix, home_prefix, away))
    return games.select(*key_cols, F.inline(both))
