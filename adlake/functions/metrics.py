"""Report metrics as exact decimal Column expressions.

Every ratio is an exact decimal quotient rounded to two places, halves away
from zero, and NULL when the divisor is zero or NULL. Counts are cast to
decimals before dividing, and scale factors multiply the numerator before the
division, so no value ever passes through a double (a double rounds 23 clicks
in 160 impressions to 14.37 instead of 14.38).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlake.schema import TOTAL

COUNT_DECIMAL = "decimal(20,0)"
#: Narrow, so that a quotient keeps enough places to be rounded once only.
SCALE_DECIMAL = "decimal(4,0)"


def _dec(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, divisor: Column | str, scale: int = 1) -> Column:
    """round(scale * numerator / divisor, 2), halves away from zero; NULL on a 0 divisor."""
    num = _dec(numerator)
    if scale != 1:
        num = num * F.lit(scale).cast(SCALE_DECIMAL)
    return F.round(F.try_divide(num, _dec(divisor)), 2).cast(TOTAL)


def count_ratio(numerator: Column | str, divisor: Column | str, scale: int = 1) -> Column:
    """ratio() for two integer counts, computed in decimals."""
    return ratio(_dec(numerator).cast(COUNT_DECIMAL), _dec(divisor).cast(COUNT_DECIMAL), scale)


def ctr(clicks: Column | str, impressions: Column | str) -> Column:
    """Click-through rate in percent."""
    return count_ratio(clicks, impressions, 100)


def per_count(amount: Column | str, count: Column | str, scale: int = 1) -> Column:
    """An amount per counted unit: cost per impression, per click, per thousand."""
    return ratio(amount, _dec(count).cast(COUNT_DECIMAL), scale)


def cost_per_impression(cost: Column | str, impressions: Column | str) -> Column:
    return per_count(cost, impressions)


def cpc(cost: Column | str, clicks: Column | str) -> Column:
    """Cost of all impressions per click."""
    return per_count(cost, clicks)


def cpm(cost: Column | str, impressions: Column | str) -> Column:
    """Cost per thousand impressions."""
    return per_count(cost, impressions, 1000)


def budget_share(spend: Column | str, budget: Column | str) -> Column:
    """Percent of a budget spent (utilisation, consumption)."""
    return ratio(spend, budget, 100)


def roi(revenue: Column | str, cost: Column | str) -> Column:
    """Return on spend in percent, rounded half to even."""
    gain = (_dec(revenue) - _dec(cost)) * F.lit(100).cast(SCALE_DECIMAL)
    return F.bround(F.try_divide(gain, _dec(cost)), 2).cast(TOTAL)


def clicked(was_clicked: Column | str = "was_clicked") -> Column:
    """1 for a click, else 0; NULL flags are not clicks."""
    return F.when(_dec(was_clicked), 1).otherwise(0)


def click_count(was_clicked: Column | str = "was_clicked") -> Column:
    """Aggregate: the number of clicked rows."""
    return F.count_if(F.coalesce(_dec(was_clicked), F.lit(False)))


def impressions() -> Column:
    """Aggregate: the number of events (no column needs to be read)."""
    return F.count(F.lit(1))
