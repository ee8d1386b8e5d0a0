"""Customer churn: activity decay features at a cutoff date, a model on them, and their drift."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import APPROVED, AS_OF
from ..functions.dates import lit_date, month_start
from ..functions.money import money_sum, ratio
from ..operators.auc import grouped_auc
from ..operators.bins import equal_bins
from ..operators.broadcast import bounded_broadcast
from ..operators.dedup import distinct_transactions
from ..session import fresh_dir, materialize
from ..sources.tables import read_table
from .models import with_split

CUTOFF = dt.date(2026, 3, 31)
HORIZON_DAYS = 30
WINDOW_DAYS = 90
HALF_LIFE_DAYS = 30


def churn_features(customers: DataFrame, tx: DataFrame, cutoff: dt.date = CUTOFF, horizon: int = HORIZON_DAYS) -> DataFrame:
    """One row per customer with an approved transaction up to the cutoff.

    Transactions are summed per customer and day first, so the features of the most active customer come from one row
    per day. Only ``churned`` looks beyond the cutoff: it is 1 if no transaction follows within ``horizon`` days.
    """
    approved = distinct_transactions(tx, ["customer_id", "transaction_date", "amount", "status"]).where(
        (F.col("status") == APPROVED) & (F.col("transaction_date") <= F.date_add(lit_date(cutoff), horizon)))
    daily = approved.groupBy("customer_id", "transaction_date").agg(F.count(F.lit(1)).alias("n"), money_sum("amount").alias("total"))
    daily = daily.withColumn("age", F.datediff(lit_date(cutoff), "transaction_date"))
    age = F.col("age")
    recent, previous = age.between(0, WINDOW_DAYS - 1), age.between(WINDOW_DAYS, 2 * WINDOW_DAYS - 1)
    count = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")
    amount = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("total"))), F.lit(0)).cast("decimal(38,2)")
    known = age >= 0
    found = daily.groupBy("customer_id").agg(
        count(recent).alias("tx_90d"), amount(recent).alias("amount_90d"),
        count(previous).alias("tx_prev_90d"), amount(previous).alias("amount_prev_90d"),
        F.min(F.when(known, age)).cast("long").alias("days_since_last"),
        F.size(F.collect_set(F.when(known, month_start("transaction_date")))).cast("long").alias("active_months"),
        F.sum(F.when(known, F.col("n") * F.pow(F.lit(0.5), age / HALF_LIFE_DAYS))).alias("decayed_tx"),
        F.min(F.when(age < 0, 0).otherwise(1)).alias("churned"))
    return found.where(F.col("days_since_last").isNotNull()).join(customers.select("customer_id"), "customer_id", "left_semi").select(
        "customer_id", "tx_90d", "amount_90d", "tx_prev_90d", "amount_prev_90d", ratio("tx_90d", "tx_prev_90d").alias("tx_ratio"),
        "days_since_last", "active_months", "decayed_tx", F.col("churned").cast("int"))


def customer_churn_features(spark: SparkSession, base_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Activity decay features per customer at the cutoff, with the churn label of the month after it."""
    return churn_features(read_table(spark, base_dir, "dim_clientes"), read_table(spark, base_dir, "fact_transacciones"), cutoff)


CUSTOMER_CHURN_FEATURES_SQL = """
WITH t AS (
  SELECT customer_id, transaction_date AS d, CAST(amount AS DECIMAL(18,2)) AS a,
    date_diff('day', transaction_date, DATE '2026-03-31') AS age
  FROM (SELECT DISTINCT ON (transaction_id) * FROM fact_transacciones)
  WHERE status = 'Aprobada' AND transaction_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM dim_clientes))
SELECT customer_id, COUNT(*) FILTER (age BETWEEN 0 AND 89) AS tx_90d,
  CAST(COALESCE(SUM(a) FILTER (age BETWEEN 0 AND 89), 0) AS DECIMAL(38,2)) AS amount_90d,
  COUNT(*) FILTER (age BETWEEN 90 AND 179) AS tx_prev_90d,
  CAST(COALESCE(SUM(a) FILTER (age BETWEEN 90 AND 179), 0) AS DECIMAL(38,2)) AS amount_prev_90d,
  (COUNT(*) FILTER (age BETWEEN 0 AND 89)) / NULLIF(COUNT(*) FILTER (age BETWEEN 90 AND 179), 0) AS tx_ratio,
  MIN(age) FILTER (age >= 0) AS days_since_last, COUNT(DISTINCT date_trunc('month', d)) FILTER (age >= 0) AS active_months,
  SUM(pow(0.5, age / 30.0)) FILTER (age >= 0) AS decayed_tx,
  CASE WHEN COUNT(*) FILTER (age BETWEEN -30 AND -1) = 0 THEN 1 ELSE 0 END AS churned
FROM t GROUP BY customer_id HAVING COUNT(*) FILTER (age >= 0) > 0
"""

FEATURES = ["tx_90d", "amount_90d", "tx_prev_90d", "amount_prev_90d", "tx_ratio", "days_since_last", "active_months", "decayed_tx"]
SKEWED = ["tx_90d", "amount_90d", "tx_prev_90d", "amount_prev_90d", "decayed_tx"]


def _inputs(features: DataFrame) -> DataFrame:
    """Customers still active at the cutoff, with model inputs that have no gaps and no long tails."""
    number = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FEATURES}
    inputs = {f"in_{c}": F.log1p(F.greatest(v, F.lit(0.0))) if c in SKEWED else v for c, v in number.items()}
    return features.where("tx_90d > 0").withColumns(inputs)


def train_churn_model(features: DataFrame, model_dir: str) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training customers, save the model, and return it with the split customers and their scores."""
    split = materialize(with_split(_inputs(features)), "churn_split")
    train = split.where(~F.col("is_test"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"in_{c}" for c in FEATURES], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(featuresCol="features", labelCol="churned", maxIter=100, regParam=0.001)])
    model = pipeline.fit(train)
    model.write().overwrite().save(model_dir)
    return model, split


def churn_scores(model: PipelineModel, features: DataFrame) -> DataFrame:
    """(customer_id, probability) of churn for the customers active at the features' cutoff."""
    return model.transform(_inputs(features)).select("customer_id", vector_to_array("probability")[1].alias("probability"))


def churn_model(spark: SparkSession, base_dir: str, out_dir: str | None = None, scored_at: dt.date = AS_OF) -> DataFrame:
    """Train the churn model and report its held-out ranking quality.

    ``out_dir`` receives the model (``model``) and a table of the customers active at ``scored_at`` with their
    probability of churn (``scores``). Without a training or test customer of each kind the quality is NULL; without
    one of each kind to train on, nothing is written.
    """
    root = out_dir or fresh_dir(spark, "churn")
    features = materialize(customer_churn_features(spark, base_dir), "churn_features")
    split = with_split(features.where("tx_90d > 0"))
    test = F.col("is_test")
    report = split.agg(F.count_if(~test).alias("train_rows"), F.count_if(test).alias("test_rows"),
                       F.count_if(test & (F.col("churned") == 1)).alias("test_positives"),
                       F.count_if(~test & (F.col("churned") == 1)).alias("train_positives")).first()
    quality = None
    if 0 < report["train_positives"] < report["train_rows"]:
        model, scored = train_churn_model(features, f"{root}/model")
        churn_scores(model, customer_churn_features(spark, base_dir, scored_at)).write.mode("overwrite").parquet(f"{root}/scores")
        if 0 < report["test_positives"] < report["test_rows"]:
            held_out = model.transform(scored.where("is_test")).select(
                F.lit(1).alias("part"), "churned", vector_to_array("probability")[1].alias("score"))
            quality = grouped_auc(held_out, ["part"], "score", "churned").first()["auc"]
    return spark.createDataFrame([(report["train_rows"], report["test_rows"], report["test_positives"], quality)],
                                 "train_rows bigint, test_rows bigint, test_positives bigint, auc double")


DRIFT_FEATURES = ["tx_90d", "amount_90d", "tx_prev_90d", "amount_prev_90d", "tx_ratio", "days_since_last"]
BASELINE = dt.date(2025, 12, 31)
BINS = 10
LEAST_SHARE = 0.0001


def population_stability(baseline: DataFrame, current: DataFrame, features: Sequence[str] = DRIFT_FEATURES) -> DataFrame:
    """Per feature, how far the current values have moved between the tenths of the baseline (population stability index).

    Missing values are a bin of their own. The index is NULL if either table is empty.
    """
    long = lambda df: df.select(F.explode(F.array(*(
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features))).alias("v")).select("v.*")
    values = long(baseline).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("before"), F.lit(0).cast("long").alias("after")).unionByName(
        long(current).groupBy("feature", "value").agg(F.lit(0).cast("long").alias("before"), F.count(F.lit(1)).alias("after")))
    values = materialize(values, "feature_values")
    edges = equal_bins(values.where("before > 0 and value is not null"), "feature", "value", "before", BINS)
    place = F.when(F.col("value").isNull(), BINS).otherwise(F.size(F.filter(F.coalesce("edges", F.array().cast("array<double>")), lambda e: e < F.col("value"))))
    binned = values.join(bounded_broadcast(edges), "feature", "left").groupBy("feature", place.alias("bin")).agg(
        F.sum("before").alias("before"), F.sum("after").alias("after"))
    whole = Window.partitionBy("feature")
    p, q = (F.greatest(ratio(c, F.sum(c).over(whole)), F.lit(LEAST_SHARE)) for c in ("before", "after"))
    moved = binned.select("*", ((q - p) * F.ln(q / p)).alias("moved")).groupBy("feature").agg(
        F.sum("before").alias("baseline_rows"), F.sum("after").alias("current_rows"),
        *(F.coalesce(F.sum(F.when(F.col("bin") == BINS, F.col(c))), F.lit(0)).alias(f"{name}_missing")
          for c, name in (("before", "baseline"), ("after", "current"))), F.sum("moved").alias("psi"))
    named = baseline.sparkSession.createDataFrame([(f,) for f in features], "feature string").join(moved, "feature", "left")
    counts = ["baseline_rows", "current_rows", "baseline_missing", "current_missing"]
    both = (F.col("baseline_rows") > 0) & (F.col("current_rows") > 0)
    return named.select("feature", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts), F.when(both, F.col("psi")).alias("psi"))


def feature_drift(spark: SparkSession, base_dir: str, baseline: dt.date = BASELINE, current: dt.date = CUTOFF) -> DataFrame:
    """How far each activity feature has moved since the date at which the served model was trained."""
    return population_stability(*(customer_churn_features(spark, base_dir, day) for day in (baseline, current)))


FEATURE_DRIFT_SQL = f"""
WITH b AS ({CUSTOMER_CHURN_FEATURES_SQL.replace("2026-03-31", "2025-12-31")}), c AS ({CUSTOMER_CHURN_FEATURES_SQL}),
v AS ({" UNION ALL ".join(f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS value, {n} AS late FROM {t}"
                          for f in DRIFT_FEATURES for n, t in ((0, "b"), (1, "c")))}),
r AS (SELECT feature, value, COUNT(*) OVER (PARTITION BY feature ORDER BY value) AS below, COUNT(*) OVER (PARTITION BY feature) AS n
      FROM v WHERE late = 0 AND value IS NOT NULL),
e AS (SELECT feature, i, MIN(value) AS edge FROM r, range(1, 10) t(i) WHERE below * 10 >= i * n GROUP BY 1, 2),
x AS (SELECT feature, late, CASE WHEN value IS NULL THEN 10 ELSE (SELECT COUNT(*) FROM e WHERE e.feature = v.feature AND e.edge < v.value) END AS bin FROM v),
h AS (SELECT feature, bin, COUNT(*) FILTER (late = 0) AS p, COUNT(*) FILTER (late = 1) AS q FROM x GROUP BY 1, 2),
s AS (SELECT *, GREATEST(p / SUM(p) OVER (PARTITION BY feature), 0.0001) AS ps, GREATEST(q / SUM(q) OVER (PARTITION BY feature), 0.0001) AS qs FROM h)
SELECT feature, CAST(SUM(p) AS BIGINT) AS baseline_rows, CAST(SUM(q) AS BIGINT) AS current_rows,
  CAST(COALESCE(SUM(p) FILTER (bin = 10), 0) AS BIGINT) AS baseline_missing, CAST(COALESCE(SUM(q) FILTER (bin = 10), 0) AS BIGINT) AS current_missing,
  CASE WHEN SUM(p) > 0 AND SUM(q) > 0 THEN SUM((qs - ps) * ln(qs / ps)) END AS psi
FROM s GROUP BY feature
"""
