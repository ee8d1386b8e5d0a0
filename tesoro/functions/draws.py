"""Repeatable random draws keyed on row values, not on partitioning.

A draw is ``u = (h + 0.5) / 2^52`` where ``h`` is the first 13 hex digits of the
MD5 of ``seed|stream|key...``. It depends only on the seed, the stream name and
the key, so the same rows come out at any partitioning and in any engine that
has MD5. Every draw in a job uses its own stream name.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_52 = float(2 ** 52)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seeded_uniform(seed: int, stream: str, *keys) -> Column:
    """Uniform in (0, 1) from the seed, the stream name and key columns."""
    parts = [F.lit(str(seed)), F.lit(stream)] + [_col(k).cast("string") for k in keys]
    text = F.concat_ws("|", *parts)
    h = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(TWO_52)


def uniform_choice(values, u: Column) -> Column:
    """Equal-probability pick from a list literal or an array column."""
    arr = F.array(*[F.lit(v) for v in values]) if isinstance(values, (list, tuple)) else _col(values)
    idx = (F.floor(u * F.size(arr)) + 1).cast("int")
    return F.element_at(arr, idx)


def weighted_choice(values: Sequence, weights: Sequence[float], u: Column) -> Column:
    """Categorical draw: the first value whose cumulative weight exceeds u."""
    total = float(sum(weights))
    expr = None
    cum = 0.0
    for i, (v, w) in enumerate(zip(values, weights)):
        cum += w / total
        if i == len(values) - 1:
            expr = F.lit(v) if expr is None else expr.otherwise(F.lit(v))
        else:
            cond = u < F.lit(cum)
            expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr


def uniform_range(lo, hi, u: Column, integer: bool = False) -> Column:
    """A value in [lo, hi); integers truncate."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    v = lo_c + u * (hi_c - lo_c)
    return F.floor(v).cast("bigint") if integer else v


def random_date(start, span_days: int, u: Column) -> Column:
    """start plus 0 to span_days - 1 days."""
    start_c = start if isinstance(start, Column) else F.lit(start)
    return F.date_add(start_c, F.floor(u * span_days).cast("int"))


def standard_normal(u1: Column, u2: Column) -> Column:
    """Box-Muller transform of two uniforms."""
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def lognormal_amount(median: Column, sigma: float, z: Column, floor_value: float = 1.0) -> Column:
    """max(floor, exp(ln(median) + sigma * z))."""
    return F.greatest(F.lit(floor_value), F.exp(F.log(median) + F.lit(sigma) * z))


def conditional_choice(by: Column, values: Sequence, weights_by_key: dict, u: Column, default_key) -> Column:
    """Categorical draw whose weights depend on another column; unknown keys use ``default_key``'s row."""
    key = F.when(by.isin(*weights_by_key), by).otherwise(F.lit(default_key))
    expr = None
    for k, weights in weights_by_key.items():
        choice = weighted_choice(values, weights, u)
        expr = F.when(key == k, choice) if expr is None else expr.when(key == k, choice)
    return expr


def lookup_default(c: Column, mapping: dict, default) -> Column:
    """Case-sensitive lookup in a literal map with a fallback for missing or NULL keys."""
    pairs = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), F.lit(default))
