"""Joins that split hot keys from the rest.

A key holding at least ``hot_share`` of the fact rows is hot; there are at most
1/hot_share of them, so their dimension rows are a bounded set that is
broadcast. Hot fact rows join that small side locally; the other rows take the
ordinary shuffle join, where no key is large. The split needs one grouped count
of the fact's key, combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

HOT_SHARE = 0.01


def hot_keys(fact: DataFrame, key: str, hot_share: float = HOT_SHARE) -> DataFrame:
    """Keys holding at least ``hot_share`` of the rows (at most 1/hot_share keys)."""
    total = fact.count()
    threshold = max(1, int(total * hot_share))
    return (fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= threshold).select(key))


def split_hot_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "left",
                   hot_share: float = HOT_SHARE, key_source: DataFrame | None = None) -> DataFrame:
    """``fact.join(dim, key, how)`` with hot keys joined through a broadcast of their dimension rows.

    ``how`` is "left" or "inner"; ``dim`` should hold at most one row per key
    for the result to equal the plain join row for row. Hot keys are found in
    ``key_source`` when given (for instance the raw table's key column, which
    is cheaper to count than a derived fact); which keys are marked hot only
    changes the work split, never the result.
    """
    hot = F.broadcast(materialize(hot_keys(key_source if key_source is not None else fact, key, hot_share), "hot_keys"))
    hot_dim = F.broadcast(dim.join(hot, key, "left_semi"))
    hot_part = fact.join(hot, key, "left_semi").join(hot_dim, key, how)
    cold_part = fact.join(hot, key, "left_anti").join(dim, key, how)
    return hot_part.unionByName(cold_part)
