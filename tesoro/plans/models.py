"""Credit scoring: features, a default model with MLlib, batch scoring, monitoring, clusters and group lines."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import APPROVED, AS_OF, SEED, SEGMENTS
from ..functions.classify import restore_case
from ..functions.dates import lit_date
from ..functions.draws import seeded_uniform
from ..functions.money import money_sum, zero_total
from ..operators.auc import grouped_auc
from ..operators.dedup import distinct_transactions, resolve_customers
from ..session import fresh_dir, materialize, path_exists
from ..sources.tables import read_table

TEST_SHARE = 0.2
SPLIT_STREAM = "split"
DEFAULT_SHARE_NPL = 0.05
CATEGORICAL = ["segment", "country_code", "kyc_status"]
NUMERIC = ["credit_score", "tenure_days", "loans", "original_total", "balance_total", "tx_90d", "amount_90d"]


def build_credit_features(customers: DataFrame, loans: DataFrame, tx: DataFrame, as_of: dt.date = AS_OF,
                          window_days: int = 90) -> DataFrame:
    """One row per customer: profile, exposure and recent activity, with the default label."""
    as_of_c = lit_date(as_of)
    attrs = resolve_customers(customers, ["credit_score", "segment", "country_code", "kyc_status", "acquisition_date"])
    dpd = F.col("days_past_due")
    loan_agg = loans.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_loans"), F.count_if(dpd > 90).alias("_npl"),
        money_sum("original_amount").alias("_orig"), money_sum("outstanding_balance").alias("_bal"))
    recent = distinct_transactions(tx, ["customer_id", "transaction_date", "amount", "status"]).where(
        (F.col("status") == APPROVED) & F.col("transaction_date").between(
            F.date_sub(as_of_c, window_days - 1), as_of_c))
    tx_agg = recent.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"), money_sum("amount").alias("_a"))
    j = attrs.join(loan_agg, "customer_id", "left").join(tx_agg, "customer_id", "left")
    label = F.when(F.col("_loans") > 0, (F.col("_npl") / F.col("_loans") > DEFAULT_SHARE_NPL).cast("int"))
    return j.select(
        "customer_id", "credit_score", restore_case("segment", SEGMENTS).alias("segment"), "country_code",
        "kyc_status", F.datediff(as_of_c, F.col("acquisition_date")).cast("bigint").alias("tenure_days"),
        F.coalesce("_loans", F.lit(0)).cast("bigint").alias("loans"),
        F.coalesce("_orig", zero_total()).alias("original_total"),
        F.coalesce("_bal", zero_total()).alias("balance_total"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("tx_90d"),
        F.coalesce("_a", zero_total()).alias("amount_90d"),
        label.alias("label"))


def credit_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The credit-scoring feature table."""
    return build_credit_features(read_table(spark, base_dir, "dim_clientes"),
                                 read_table(spark, base_dir, "fact_cartera_creditos"),
                                 read_table(spark, base_dir, "fact_transacciones"))


CREDIT_FEATURES_SQL = """
WITH c AS (
  SELECT customer_id, arg_min_null(credit_score, (acquisition_date, customer_name)) AS credit_score,
    arg_min_null(segment, (acquisition_date, customer_name)) AS segment,
    arg_min_null(country_code, (acquisition_date, customer_name)) AS country_code,
    arg_min_null(kyc_status, (acquisition_date, customer_name)) AS kyc_status, MIN(acquisition_date) AS acquisition_date
  FROM dim_clientes GROUP BY customer_id),
l AS (SELECT customer_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE days_past_due > 90) AS npl,
        SUM(CAST(original_amount AS DECIMAL(18,2))) AS o, SUM(CAST(outstanding_balance AS DECIMAL(18,2))) AS b
      FROM fact_cartera_creditos GROUP BY 1),
t AS (SELECT customer_id, COUNT(*) AS n, SUM(CAST(amount AS DECIMAL(18,2))) AS a
      FROM (SELECT DISTINCT ON (transaction_id) * FROM fact_transacciones)
      WHERE status = 'Aprobada' AND transaction_date BETWEEN DATE '2026-04-30' - INTERVAL 89 DAY AND DATE '2026-04-30'
      GROUP BY 1)
SELECT c.customer_id, credit_score,
  CASE lower(segment) WHEN 'retail' THEN 'Retail' WHEN 'pyme' THEN 'PYME' WHEN 'corporativo' THEN 'Corporativo'
    WHEN 'premium' THEN 'Premium' ELSE segment END AS segment,
  country_code, kyc_status, CAST(date_diff('day', acquisition_date, DATE '2026-04-30') AS BIGINT) AS tenure_days,
  CAST(COALESCE(l.n, 0) AS BIGINT) AS loans, CAST(COALESCE(l.o, 0) AS DECIMAL(38,2)) AS original_total,
  CAST(COALESCE(l.b, 0) AS DECIMAL(38,2)) AS balance_total, CAST(COALESCE(t.n, 0) AS BIGINT) AS tx_90d,
  CAST(COALESCE(t.a, 0) AS DECIMAL(38,2)) AS amount_90d,
  CASE WHEN l.n > 0 THEN CAST(CAST(l.npl AS DOUBLE) / l.n > 0.05 AS INTEGER) END AS label
FROM c LEFT JOIN l USING (customer_id) LEFT JOIN t USING (customer_id)
"""


def with_split(features: DataFrame, seed: int = SEED) -> DataFrame:
    """Adds ``is_test``: the customer's seeded uniform (stream 'split') is below the test share."""
    return features.withColumn("is_test", seeded_uniform(seed, SPLIT_STREAM, "customer_id") < TEST_SHARE)


def _model_input(features: DataFrame) -> DataFrame:
    casts = {f"_num_{c}": F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC}
    casts.update({f"_log_{c}": F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0)))
                  for c in ("original_total", "balance_total", "amount_90d")})
    return features.withColumns(casts)


def default_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"_{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"_{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"_{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    numeric = [f"_num_{c}" for c in NUMERIC] + [f"_log_{c}" for c in ("original_total", "balance_total", "amount_90d")]
    assembler = VectorAssembler(inputCols=numeric + [f"_{c}_vec" for c in CATEGORICAL], outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=False, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="_label", maxIter=100, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, scaler, lr])


def train_default_model(features: DataFrame, model_dir: str, seed: int = SEED) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training split of labelled customers, save the model, return (model, scored test rows)."""
    labelled = materialize(_model_input(with_split(features, seed).where(F.col("label").isNotNull())).withColumn(
        "_label", F.col("label").cast("double")), "labelled_customers")
    model = default_pipeline().fit(labelled.where(~F.col("is_test")))
    model.write().overwrite().save(model_dir)
    test = score(model, labelled.where(F.col("is_test")))
    return model, test


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(_model_input(features) if "_log_amount_90d" not in features.columns else features)
    return scored.withColumn("probability_1", vector_to_array("probability")[1])


def credit_score_model(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train the default classifier, save it and report held-out ranking quality."""
    features = credit_features(spark, base_dir)
    path = model_dir or fresh_dir(spark, "credit_model")
    _, test = train_default_model(features, path)
    quality = grouped_auc(test.withColumn("_all", F.lit(1)), ["_all"], "probability_1", "label")
    split = with_split(features).where(F.col("label").isNotNull()).agg(
        F.count_if(~F.col("is_test")).alias("train_rows"), F.count_if(F.col("is_test")).alias("test_rows")).first()
    return quality.select(F.lit(split["train_rows"]).cast("bigint").alias("train_rows"),
                          F.lit(split["test_rows"]).cast("bigint").alias("test_rows"),
                          F.col("positives").alias("test_positives"), "auc")


def _load_or_train(spark: SparkSession, base_dir: str, features: DataFrame, model_dir: str | None) -> PipelineModel:
    if model_dir and path_exists(spark, model_dir):
        return PipelineModel.load(model_dir)
    model, _ = train_default_model(features, model_dir or fresh_dir(spark, "credit_model"))
    return model


def score_customers(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    features = with_split(credit_features(spark, base_dir))
    model = _load_or_train(spark, base_dir, features, model_dir)
    return score(model, features)


def credit_score_batch(spark: SparkSession, base_dir: str, model_dir: str | None = None,
                       scores_dir: str | None = None) -> DataFrame:
    """Score every customer with the trained default model and write the scores table."""
    scored = score_customers(spark, base_dir, model_dir).select(
        "customer_id", F.col("probability_1").alias("probability"),
        (F.col("probability_1") >= 0.5).cast("int").alias("predicted"), "label")
    path = scores_dir or fresh_dir(spark, "credit_scores")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def credit_model_group_auc(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Per country: held-out customers, positives, default rate and AUC of the model's probabilities."""
    test = score_customers(spark, base_dir, model_dir).where(F.col("is_test") & F.col("label").isNotNull())
    aucs = grouped_auc(test, ["country_code"], "probability_1", "label")
    return aucs.select("country_code", (F.col("positives") + F.col("negatives")).alias("customers"), "positives",
                       (F.col("positives") / (F.col("positives") + F.col("negatives"))).alias("default_rate"), "auc")


def customer_clusters(spark: SparkSession, base_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Behavioural clusters (k-means on standardised credit features) per customer."""
    features = _model_input(credit_features(spark, base_dir))
    cols = ["_num_credit_score", "_num_tenure_days", "_num_loans", "_num_tx_90d", "_log_original_total",
            "_log_balance_total", "_log_amount_90d"]
    assembled = VectorAssembler(inputCols=cols, outputCol="_raw").transform(features)
    scaled = materialize(StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(
        assembled).transform(assembled), "scaled_features")
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select("customer_id", "segment", "country_code", "credit_score", "loans",
                                          "balance_total", "tx_90d", F.col("cluster").cast("int"))


_EXACT = "decimal(38,0)"


def group_lines(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Least-squares line of days past due on credit score per (country_code, segment).

    Scores and days are integers, so the sums are exact; loans are summed per
    borrower before the join, one row per borrower.
    """
    per = loans.where(F.col("days_past_due") >= 0).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("days_past_due").alias("_sy"))
    attrs = resolve_customers(customers, ["country_code", "segment", "credit_score"]).where(
        F.col("credit_score").isNotNull())
    j = per.join(attrs, "customer_id")
    x = F.col("credit_score").cast(_EXACT)
    n_c = F.col("_n").cast(_EXACT)
    g = j.groupBy("country_code", "segment").agg(
        F.sum("_n").alias("n"), F.sum(n_c * x).alias("_sx"), F.sum(F.col("_sy").cast(_EXACT)).alias("_syy"),
        F.sum(x * F.col("_sy").cast(_EXACT)).alias("_sxy"), F.sum(n_c * x * x).alias("_sxx"))
    n = F.col("n").cast(_EXACT)
    den = (n * F.col("_sxx") - F.col("_sx") * F.col("_sx"))
    ok = (F.col("n") >= 2) & (den != 0)
    slope = F.when(ok, (n * F.col("_sxy") - F.col("_sx") * F.col("_syy")).cast("double") / den.cast("double"))
    out = g.withColumn("slope", slope)
    intercept = F.when(ok, (F.col("_syy").cast("double") - F.col("slope") * F.col("_sx").cast("double"))
                       / F.col("n").cast("double"))
    return out.select("country_code", "segment", "n", "slope", intercept.alias("intercept"))


def group_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country and segment, the least-squares line of loan days past due on borrower credit score."""
    return group_lines(read_table(spark, base_dir, "fact_cartera_creditos"), read_table(spark, base_dir, "dim_clientes"))


GROUP_MODELS_SQL = """
WITH c AS (SELECT customer_id, arg_min_null(country_code, (acquisition_date, customer_name)) AS country_code,
             arg_min_null(segment, (acquisition_date, customer_name)) AS segment,
             arg_min_null(credit_score, (acquisition_date, customer_name)) AS credit_score
           FROM dim_clientes GROUP BY 1),
j AS (SELECT c.country_code, c.segment, CAST(c.credit_score AS DOUBLE) AS x, CAST(l.days_past_due AS DOUBLE) AS y
      FROM fact_cartera_creditos l JOIN c USING (customer_id) WHERE c.credit_score IS NOT NULL AND l.days_past_due >= 0)
SELECT country_code, segment, COUNT(*) AS n,
  CASE WHEN COUNT(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
  CASE WHEN COUNT(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept
FROM j GROUP BY 1, 2
"""
