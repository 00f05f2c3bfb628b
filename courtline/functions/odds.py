"""Betting-market arithmetic as Column expressions.

American odds ``o`` quote a price: negative for the favourite (stake ``-o`` to
win 100), positive for the underdog (stake 100 to win ``o``). Two conversion
rules are provided:

* ``sign``: branch on the sign of ``o``; every price maps into (0, 1].
* ``threshold``: branch at ``o >= 100``; quotes between 0 and 100, which an
  averaged moneyline can produce, map to 0 or a negative number. Backtests
  use this rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def implied_prob(odds: ColumnOrName, rule: str = "sign") -> Column:
    """Probability implied by American odds, under the ``sign`` or ``threshold`` rule."""
    o = _col(odds).cast("double")
    if rule == "sign":
        return F.when(o < 0, -o / (F.lit(100.0) - o)).otherwise(F.lit(100.0) / (o + 100.0))
    if rule == "threshold":
        return F.when(o >= 100, F.lit(100.0) / (o + 100.0)).otherwise(-o / (-o + F.lit(100.0)))
    raise ValueError(f"unknown odds rule: {rule!r}")


def decimal_odds(odds: ColumnOrName) -> Column:
    """Decimal odds (total return per unit staked); NULL for a quote of 0."""
    o = _col(odds).cast("double")
    return F.when(o >= 100, o / 100.0 + 1.0).otherwise(F.try_divide(F.lit(100.0), F.abs(o)) + 1.0)


def fair_prob(home_prob: ColumnOrName, away_prob: ColumnOrName) -> Column:
    """Home probability with the bookmaker's margin removed: ``ph / (ph + pa)``."""
    ph, pa = _col(home_prob), _col(away_prob)
    return F.try_divide(ph, ph + pa)


def fair_prob_from_odds(home_odds: ColumnOrName, away_odds: ColumnOrName) -> Column:
    """Fair home probability from two American prices (sign rule)."""
    return fair_prob(implied_prob(home_odds), implied_prob(away_odds))


def clip_prob(p: ColumnOrName, eps: float = 1e-6) -> Column:
    """Clip to ``[eps, 1 - eps]``, keeping NULL as NULL (``least``/``greatest`` would not)."""
    c = _col(p)
    return F.when(c < eps, F.lit(eps)).when(c > 1 - eps, F.lit(1 - eps)).otherwise(c)


def logit(p: ColumnOrName) -> Column:
    c = _col(p)
    return F.ln(c / (F.lit(1.0) - c))


def logit_gap(public: ColumnOrName, market: ColumnOrName, eps: float = 1e-6) -> Column:
    """Public log-odds minus market log-odds, both clipped to ``[eps, 1 - eps]``."""
    return logit(clip_prob(public, eps)) - logit(clip_prob(market, eps))


def kelly_fraction(prob: ColumnOrName, dec_odds: ColumnOrName, scale: ColumnOrName | float = 0.125) -> Column:
    """Scaled Kelly stake share ``scale * max((b p - (1 - p)) / b, 0)`` with ``b = dec - 1``.

    NULL when the decimal odds are NULL.
    """
    p = _col(prob)
    b = _col(dec_odds) - 1.0
    s = scale if isinstance(scale, Column) else (F.col(scale) if isinstance(scale, str) else F.lit(scale))
    raw = F.try_divide(b * p - (F.lit(1.0) - p), b)
    return s * F.when(raw > 0, raw).when(raw.isNotNull(), F.lit(0.0))
