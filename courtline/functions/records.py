"""Column expressions for records, labels, dates and feed cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

#: A season record such as ``12-5``: wins, a hyphen, losses.
RECORD_PATTERN = r"^([0-9]+)-([0-9]+)$"
#: The season label inside a feed file path, such as ``season=2015-2016``.
SEASON_IN_PATH = r"season=([0-9]{4}-[0-9]{4})"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL, so comparisons and means treat it as missing."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def season_from_path(path: ColumnOrName) -> Column:
    """The ``YYYY-YYYY`` following ``season=`` in a path, or NULL."""
    return F.nullif(F.regexp_extract(_col(path), SEASON_IN_PATH, 1), F.lit(""))


def parse_date(text: ColumnOrName) -> Column:
    """``yyyy-MM-dd`` text to a date; anything unreadable gives NULL."""
    return F.try_to_date(_col(text), "yyyy-MM-dd")


def first_valid_date(date_text: ColumnOrName, est_text: ColumnOrName) -> Column:
    """The game date: ``date_text`` if it reads as a date, else the day part of ``est_text``."""
    return F.coalesce(parse_date(date_text), parse_date(F.substring(_col(est_text), 1, 10)))


def record_part(record: ColumnOrName, part: int, strip_letters: bool = False) -> Column:
    """Wins (``part=1``) or losses (``part=2``) of a ``W-L`` record, NULL if unreadable.

    The text is trimmed first. With ``strip_letters`` the letters W and L and
    every space are removed instead, so ``W12-L5`` also reads.
    """
    text = _col(record)
    text = F.regexp_replace(text, "[WL ]", "") if strip_letters else F.trim(text)
    return F.when(text.rlike(RECORD_PATTERN),
                  F.regexp_extract(text, RECORD_PATTERN, part).try_cast("int"))


def result_flag(result: ColumnOrName) -> Column:
    """1 for ``W``; anything else, missing included, is 0."""
    return F.when(_col(result) == "W", 1).otherwise(0)


def win_flag(pts: ColumnOrName, opp_pts: ColumnOrName) -> Column:
    """1 when ``pts`` is strictly greater than ``opp_pts``; ties and NULLs give 0."""
    return F.when(_col(pts) > _col(opp_pts), 1).otherwise(0)


def pregame_wins(record: ColumnOrName, won: ColumnOrName) -> Column:
    """Wins before this game, from the post-game record and this game's 0/1 result."""
    return record_part(record, 1) - _col(won)


def pregame_losses(record: ColumnOrName, won: ColumnOrName) -> Column:
    """Losses before this game, from the post-game record and this game's 0/1 result."""
    return record_part(record, 2) - (F.lit(1) - _col(won))


def win_pct(wins: ColumnOrName, losses: ColumnOrName) -> Column:
    """Wins over games played; NULL at 0-0."""
    w, l = _col(wins), _col(losses)
    return F.try_divide(w.cast("double"), (w + l).cast("double"))


def cover_label(margin: ColumnOrName, line: ColumnOrName) -> Column:
    """1 when the margin plus the handicap is above 0; a push or a NULL gives 0."""
    return F.when(_col(margin) + _col(line) > 0, 1).otherwise(0)


def over_label(total: ColumnOrName, line: ColumnOrName) -> Column:
    """1 when total points exceed the over/under line; NULL gives 0."""
    return F.when(_col(total) > _col(line), 1).otherwise(0)


def row_sum(cols: list[str]) -> Column:
    """Sum of columns with NULL counted as 0."""
    total = F.lit(0)
    for c in cols:
        total = total + F.coalesce(F.col(c), F.lit(0))
    return total


def count_positive(cols: list[str]) -> Column:
    """How many of the columns hold a value above 0."""
    total = F.lit(0)
    for c in cols:
        total = total + F.when(F.col(c) > 0, 1).otherwise(0)
    return total


#: Full English month names, January first.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June",
               "July", "August", "September", "October", "November", "December"]


def month_name(d: ColumnOrName) -> Column:
    """Full English month name of a date, such as ``October``; locale independent."""
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    return F.get(names, F.month(_col(d)) - 1)


def utc_day(ts: ColumnOrName) -> Column:
    """Calendar day (UTC) of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))
