"""Expand per-group counts into entity rows, and dense per-group numbering.

Expansion works in chunks: a group of n entities first becomes ceil(n/chunk)
chunk rows, which are spread over tasks and only then exploded, so a large group
is generated by many tasks. Offsets come from a running sum over the group
table, which has one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK = 100_000


def expand_entities(groups: DataFrame, group_col: str, count_col: str, chunk: int = CHUNK,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """(group, index_in_group 1..n, global_index 1..total) in group order, then index order."""
    g = groups.select(group_col, F.greatest(F.coalesce(F.col(count_col).cast("bigint"), F.lit(0)), F.lit(0))
                      .alias("_n"), *keep)
    before = Window.orderBy(group_col).rowsBetween(Window.unboundedPreceding, -1)
    g = g.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    chunks = g.where(F.col("_n") > 0).withColumn(
        "_c", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / chunk).cast("bigint"))))
    chunks = chunks.repartition(group_col, "_c")
    lo = F.col("_c") * chunk + 1
    hi = F.least((F.col("_c") + 1) * chunk, F.col("_n"))
    rows = chunks.withColumn("index_in_group", F.explode(F.sequence(lo, hi)))
    return rows.select(group_col, "index_in_group", (F.col("_offset") + F.col("index_in_group")).alias("global_index"),
                       *keep)


def dense_index(df: DataFrame, group_cols: list[str], order_col: str, buckets: int = 64) -> DataFrame:
    """Number the rows of each group 0..n-1 (a fixed bijection) without holding a group in one task.

    Rows are hashed into buckets; bucket sizes give offsets (a small table) and
    rows are numbered inside (group, bucket). Returns ``df`` plus ``_idx``.
    """
    b = F.pmod(F.xxhash64(F.col(order_col)), F.lit(buckets))
    x = df.withColumn("_b", b)
    sizes = x.groupBy(*group_cols, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    prior = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_boff", F.coalesce(F.sum("_bn").over(prior), F.lit(0)))
    within = Window.partitionBy(*group_cols, "_b").orderBy(order_col)
    numbered = x.join(sizes.select(*group_cols, "_b", "_boff"), [*group_cols, "_b"])
    return numbered.withColumn("_idx", F.col("_boff") + F.row_number().over(within) - 1).drop("_b", "_boff")
