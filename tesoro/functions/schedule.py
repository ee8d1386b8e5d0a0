"""Loan schedule and daily KPI formulas of the portfolio model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def loan_maturity(disbursed: Column, term_months: Column) -> Column:
    """Disbursement date plus 30 days per month of term."""
    return F.date_add(disbursed, (term_months * 30).cast("int"))


def loan_balance(amount: Column, disbursed: Column, term_months: Column, as_of: Column, k: Column) -> Column:
    """amount * max(0, 1 - min(1, elapsed days / (30 * term)) * k)."""
    elapsed = F.least(F.lit(1.0), F.datediff(as_of, disbursed) / (term_months * 30.0))
    return amount * F.greatest(F.lit(0.0), 1 - elapsed * k)


def loan_payment(amount: Column, term_months: Column, k: Column) -> Column:
    """amount / term * k; the interest rate plays no part."""
    return amount / term_months * k


def seasonal_trend(base: Column, day: Column, start: Column, month_factors: list[float], noise: Column) -> Column:
    """base * (1 + 4% a year of linear growth) * the month's factor * noise."""
    t = F.datediff(day, start)
    factor = F.element_at(F.array(*[F.lit(f) for f in month_factors]), F.month(day))
    return base * (1 + 0.04 * t / 365.0) * factor * noise


def gated_growth(day: Column, value: Column, first_year: int = 2025) -> Column:
    """Year-on-year growth exists only from ``first_year`` on; NULL before."""
    return F.when(F.year(day) >= first_year, value)
