"""Number rows in order where one group may hold most of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def number_rows(df: DataFrame, group: str, order: list[str], keep: list | None = None) -> DataFrame:
    """``df`` with ``place``, the 1-based place of each row in its group by ``order``; rows without a group go.

    The table is sorted over range partitions, which also cut through a large group. Each partition numbers its own
    rows, and the rows that a group has in earlier partitions are added. ``keep`` lists what to carry on in place of
    all columns; it is computed after the sort.
    """
    by = [group, *order]
    ordered = df.where(F.col(group).isNotNull()).repartitionByRange(*by).sortWithinPartitions(*by)
    rows = materialize(ordered.select(group, *(keep or [c for c in df.columns if c != group]),
                                      F.spark_partition_id().alias("_part"),
                                      F.monotonically_increasing_id().alias("_row")), "places")
    parts = rows.groupBy(group, "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1
    return (rows.join(parts.select(group, "_part", shift.alias("_shift")), [group, "_part"])
            .withColumn("place", F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift"))
