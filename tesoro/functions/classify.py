"""Loan arrears classes and category case restoration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Arrears bucket labels, in order of days past due.
BUCKETS = ["Al_Dia", "1-30", "31-60", "61-90", "Mayor_90"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dpd_bucket(dpd) -> Column:
    """0 Al_Dia, 1-30, 31-60, 61-90, above 90 Mayor_90; NULL for negative or NULL days."""
    d = _col(dpd)
    return (F.when(d < 0, None)
            .when(d == 0, "Al_Dia")
            .when(d <= 30, "1-30")
            .when(d <= 60, "31-60")
            .when(d <= 90, "61-90")
            .when(d > 90, "Mayor_90"))


def dpd_status(dpd) -> Column:
    """Vigente up to 30 days, Vencido 31-90, Castigado above 90; NULL for negative or NULL."""
    d = _col(dpd)
    return (F.when(d < 0, None)
            .when(d <= 30, "Vigente")
            .when(d <= 90, "Vencido")
            .when(d > 90, "Castigado"))


def restore_case(c, domain: Sequence[str]) -> Column:
    """Rewrite a value whose lower case matches a domain value to that exact value."""
    x = _col(c)
    expr = None
    for v in domain:
        cond = F.lower(x) == F.lit(v.lower())
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr.otherwise(x)


def case_variant(c, domain: Sequence[str]) -> Column:
    """True when the value is not exactly a domain value but its lower case matches one."""
    x = _col(c)
    lowered = F.array(*[F.lit(v.lower()) for v in domain])
    return (~x.isin(*domain)) & F.array_contains(lowered, F.lower(x))
