"""Exact bin limits that cut weighted values into equal parts, without sorting a whole group in one task.

Approximate percentiles deal the values out to ordered ranges. The counts of the ranges, a small table, and a running sum
inside each range then give every value's exact place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 64


def equal_bins(values: DataFrame, group: str, value: str, count: str, bins: int) -> DataFrame:
    """(group, edges): edge i is the smallest value that at least i/bins of the group's counted rows do not exceed.

    ``values`` holds each value of a group once, with the number of its rows.
    """
    spread = values.groupBy(group).agg(F.percentile_approx(value, [i / RANGES for i in range(1, RANGES)], 10_000).alias("_cuts"))
    ranged = values.join(spread, group).withColumn("_range", F.size(F.filter("_cuts", lambda c: c < F.col(value)))).drop("_cuts")
    totals = ranged.groupBy(group, "_range").agg(F.sum(count).alias("_n"))
    whole = Window.partitionBy(group)
    totals = totals.select(group, "_range", (F.sum("_n").over(whole.orderBy("_range")) - F.col("_n")).alias("_before"),
                           F.sum("_n").over(whole).alias("_all"))
    inside = F.sum(count).over(Window.partitionBy(group, "_range").orderBy(value))
    placed = ranged.join(F.broadcast(totals), [group, "_range"]).select(group, value, "_all", (F.col("_before") + inside).alias("_upto"))
    edge = lambda i: F.min(F.when(F.col("_upto") * bins >= F.col("_all") * i, F.col(value)))
    return placed.groupBy(group).agg(F.array(*(edge(i) for i in range(1, bins))).alias("edges"))
