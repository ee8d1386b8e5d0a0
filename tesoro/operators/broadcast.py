"""Broadcast a join side only behind a proven row bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSION_ROW_BOUND = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = DIMENSION_ROW_BOUND) -> DataFrame:
    """Hint a broadcast when the side has at most ``max_rows`` rows, else leave it to the planner.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the join
    stays a shuffle join, which adaptive execution may still turn into a
    broadcast from measured sizes.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
