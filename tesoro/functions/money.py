"""Money arithmetic: amounts are doubles with two places, sums are exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
TOTAL = "decimal(38,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c) -> Column:
    """A double amount as an exact two-place decimal."""
    return _col(c).cast(MONEY)


def money_sum(c) -> Column:
    """Exact decimal sum at two places; 0 when there is nothing to sum."""
    return F.coalesce(F.sum(money(c)), F.lit(0)).cast(TOTAL)


def money_sum_if(cond: Column, c) -> Column:
    """Exact decimal sum of the amounts on rows where ``cond`` holds; 0 if none."""
    return money_sum(F.when(cond, _col(c)))


def zero_total() -> Column:
    return F.lit(0).cast(TOTAL)


def ratio(num, den) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def round_half_up(c, places: int) -> Column:
    """Round half away from zero for positive values, as floor(x*10^p + 0.5)/10^p."""
    scale = float(10 ** places)
    return F.floor(_col(c) * scale + 0.5) / scale
