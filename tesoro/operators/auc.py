"""Exact area under the ROC curve per group, without sorting a whole group in one task.

Rows are first counted per (group, score). Scores are cut into fixed buckets;
bucket totals (a small table) give the negatives below each bucket, and a
window inside each (group, bucket) gives the negatives below each score. Ties
count one half, as in the Mann-Whitney statistic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def grouped_auc(df: DataFrame, group_cols: list[str], score: str, label: str, buckets: int = BUCKETS) -> DataFrame:
    """(group..., positives, negatives, auc); auc NULL when a group lacks positives or negatives.

    Scores are expected in [0, 1]; others are clamped into the end buckets.
    """
    counted = df.where(F.col(label).isNotNull()).groupBy(*group_cols, score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg"))
    b = F.least(F.greatest(F.floor(F.col(score) * buckets), F.lit(0)), F.lit(buckets - 1)).cast("int")
    counted = counted.withColumn("_b", b)
    totals = counted.groupBy(*group_cols, "_b").agg(F.sum("_neg").alias("_bneg"))
    before_bucket = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*[F.col(g).alias(f"_t_{g}") for g in group_cols], F.col("_b").alias("_t_b"),
                           F.coalesce(F.sum("_bneg").over(before_bucket), F.lit(0)).alias("_below_b"))
    before_score = Window.partitionBy(*group_cols, "_b").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    j = counted.join(totals, [*[F.col(g).eqNullSafe(F.col(f"_t_{g}")) for g in group_cols],
                              F.col("_b") == F.col("_t_b")]).select(
        *group_cols, score, "_pos", "_neg", "_b", "_below_b")
    j = j.withColumn("_below", F.col("_below_b") + F.coalesce(F.sum("_neg").over(before_score), F.lit(0)))
    contrib = F.col("_pos") * (F.col("_below") + 0.5 * F.col("_neg"))
    out = j.groupBy(*group_cols).agg(F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"),
                                     F.sum(contrib).alias("_u"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_u") / (F.col("positives").cast("double") * F.col("negatives").cast("double")))
    return out.select(*group_cols, "positives", "negatives", auc.alias("auc"))
