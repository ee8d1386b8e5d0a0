"""Anti-money-laundering alerts: amount spikes, structuring below the reporting threshold, triage.

Transactions are first summed per customer and day. Rolling frames then run
over each customer's days, so the rows a frame holds are bounded by the
calendar even for a customer with a large share of all transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import APPROVED
from ..functions.dates import day_number
from ..functions.money import money_sum
from ..functions.text import name_key
from ..operators.dedup import distinct_transactions, resolve_customers
from ..operators.near_strings import near_strings
from ..session import materialize
from ..sources.tables import read_table

REPORTING_THRESHOLD = 10000.0

# Integer cents make the rolling sums of amounts and squares exact.
_CENTS = "bigint"
_EXACT = "decimal(38,0)"


def eligible_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    tx = distinct_transactions(read_table(spark, base_dir, "fact_transacciones"),
                               ["customer_id", "transaction_date", "amount", "status"])
    return tx.where((F.col("status") == APPROVED) & F.col("transaction_date").isNotNull() & (F.col("amount") > 0))


def spike_alerts(tx: DataFrame, days: int = 90, sigmas: float = 3.0, min_prior: int = 2) -> DataFrame:
    """Transactions above mean + sigmas * sample sd of the same customer's prior ``days`` days."""
    cents = F.round(F.col("amount") * 100).cast(_CENTS)
    daily = tx.groupBy("customer_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(cents).alias("_s"),
        F.sum(cents.cast(_EXACT) * cents.cast(_EXACT)).alias("_ss"))
    prior = Window.partitionBy("customer_id").orderBy(day_number("transaction_date")).rangeBetween(-days, -1)
    stats = daily.select("customer_id", "transaction_date",
                         F.sum("_n").over(prior).alias("prior_n"), F.sum("_s").over(prior).alias("_ps"),
                         F.sum("_ss").over(prior).alias("_pss")).where(F.col("prior_n") >= min_prior)
    n = F.col("prior_n").cast(_EXACT)
    ps = F.col("_ps").cast(_EXACT)
    var_cents = (n * F.col("_pss") - ps * ps).cast("double") / (F.col("prior_n") * (F.col("prior_n") - 1)).cast("double")
    stats = stats.select("customer_id", "transaction_date", "prior_n",
                         (F.col("_ps") / F.col("prior_n") / 100.0).alias("prior_mean"),
                         (F.sqrt(F.greatest(var_cents, F.lit(0.0))) / 100.0).alias("prior_sd"))
    joined = tx.join(stats, ["customer_id", "transaction_date"])
    return (joined.where(F.col("amount") > F.col("prior_mean") + sigmas * F.col("prior_sd"))
            .select("transaction_id", "customer_id", "transaction_date", "amount", "prior_n", "prior_mean",
                    "prior_sd"))


def aml_alerts_spike(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approved amounts far above the customer's own previous 90 days."""
    return spike_alerts(eligible_transactions(spark, base_dir))


AML_ALERTS_SPIKE_SQL = """
WITH t AS (SELECT * FROM (SELECT DISTINCT ON (transaction_id) * FROM fact_transacciones)
           WHERE status = 'Aprobada' AND transaction_date IS NOT NULL AND amount > 0),
s AS (SELECT a.transaction_id, a.customer_id, a.transaction_date, a.amount,
        (SELECT COUNT(*) FROM t b WHERE b.customer_id = a.customer_id
           AND b.transaction_date BETWEEN a.transaction_date - INTERVAL 90 DAY AND a.transaction_date - INTERVAL 1 DAY) AS prior_n,
        (SELECT AVG(b.amount) FROM t b WHERE b.customer_id = a.customer_id
           AND b.transaction_date BETWEEN a.transaction_date - INTERVAL 90 DAY AND a.transaction_date - INTERVAL 1 DAY) AS prior_mean,
        (SELECT STDDEV_SAMP(b.amount) FROM t b WHERE b.customer_id = a.customer_id
           AND b.transaction_date BETWEEN a.transaction_date - INTERVAL 90 DAY AND a.transaction_date - INTERVAL 1 DAY) AS prior_sd
      FROM t a)
SELECT * FROM s WHERE prior_n >= 2 AND amount > prior_mean + 3 * prior_sd
"""


def structuring_alerts(tx: DataFrame, customer: str = "customer_id", day: str = "transaction_date",
                       window_days: int = 7, min_count: int = 3,
                       threshold: float = REPORTING_THRESHOLD) -> DataFrame:
    """Customer-days whose trailing ``window_days`` hold ``min_count``+ sub-threshold amounts reaching it."""
    small = tx.where((F.col("amount") > 0) & (F.col("amount") < threshold))
    daily = small.groupBy(customer, day).agg(F.count(F.lit(1)).alias("_n"), money_sum("amount").alias("_t"))
    frame = Window.partitionBy(customer).orderBy(day_number(day)).rangeBetween(-(window_days - 1), 0)
    rolled = daily.select(customer, F.col(day).alias("window_end"), F.sum("_n").over(frame).alias("transactions"),
                          F.sum("_t").over(frame).cast("decimal(38,2)").alias("total"))
    return rolled.where((F.col("transactions") >= min_count) & (F.col("total") >= threshold))


def aml_alerts_structuring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three or more approved amounts under 10,000 totalling 10,000 or more within seven days."""
    return structuring_alerts(eligible_transactions(spark, base_dir))


AML_ALERTS_STRUCTURING_SQL = """
WITH t AS (SELECT * FROM (SELECT DISTINCT ON (transaction_id) * FROM fact_transacciones)
           WHERE status = 'Aprobada' AND transaction_date IS NOT NULL AND amount > 0 AND amount < 10000),
d AS (SELECT DISTINCT customer_id, transaction_date AS window_end FROM t),
w AS (SELECT d.customer_id, d.window_end, COUNT(*) AS transactions,
        CAST(SUM(CAST(t.amount AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS total
      FROM d JOIN t ON t.customer_id = d.customer_id
        AND t.transaction_date BETWEEN d.window_end - INTERVAL 6 DAY AND d.window_end
      GROUP BY 1, 2)
SELECT * FROM w WHERE transactions >= 3 AND total >= 10000
"""


def aml_alert_triage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer, the count of spike and structuring alerts with risk and KYC status."""
    tx = eligible_transactions(spark, base_dir)
    spikes = spike_alerts(tx).groupBy("customer_id").agg(F.count(F.lit(1)).alias("spike_alerts"))
    struct_ = structuring_alerts(tx).groupBy("customer_id").agg(F.count(F.lit(1)).alias("structuring_alerts"))
    both = spikes.join(struct_, "customer_id", "full")
    attrs = resolve_customers(read_table(spark, base_dir, "dim_clientes"),
                              ["segment", "country_code", "risk_profile", "kyc_status"])
    return both.join(attrs, "customer_id", "left").select(
        "customer_id", F.coalesce("spike_alerts", F.lit(0)).cast("bigint").alias("spike_alerts"),
        F.coalesce("structuring_alerts", F.lit(0)).cast("bigint").alias("structuring_alerts"),
        "segment", "country_code", "risk_profile", "kyc_status")


def screen_names(customers: DataFrame, watch_list: DataFrame, max_edits: int = 2) -> DataFrame:
    """Customers whose name is within ``max_edits`` typing errors of a name on the watch list.

    Both tables have ``customer_name``. Names are compared by key, so case, accents, punctuation and the
    order of words do not matter; names without a letter or digit match nothing. One row per ``customer_id``
    and ``listed_key``, with the fewest ``edits`` over all names of the customer. The keys are stored first, as
    they are read more than once.
    """
    key = name_key("customer_name").alias("text")
    named = materialize(customers.select("customer_id", key).distinct(), "name_keys").where("text != ''")
    listed = materialize(watch_list.select(key).distinct(), "listed_keys").where("text != ''")
    near = near_strings(named, listed, max_edits).withColumnRenamed("left_text", "text")
    return named.hint("merge").join(near, "text").groupBy("customer_id", F.col("right_text").alias("listed_key")).agg(F.min("edits").alias("edits"))
