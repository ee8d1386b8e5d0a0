"""Transaction activity: branches, channels, products, growth, first customers and amount profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import APPROVED, PRODUCTS
from ..functions.dates import month_start
from ..functions.money import money_sum, money_sum_if, ratio
from ..operators.broadcast import bounded_broadcast
from ..operators.dedup import distinct_transactions, resolve_branches, resolve_customers
from ..operators.skew import split_hot_join
from ..sources.tables import read_table
from .customers import RESOLVED_CUSTOMERS_SQL

DISTINCT_TX_SQL = "SELECT DISTINCT ON (transaction_id) * FROM fact_transacciones"


def _tx(spark: SparkSession, base_dir: str, cols) -> DataFrame:
    return distinct_transactions(read_table(spark, base_dir, "fact_transacciones"), cols)


def _approved() -> F.Column:
    return F.col("status") == APPROVED


def branch_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly transactions, approved amount and distinct customers per branch id."""
    tx = _tx(spark, base_dir, ["branch_id", "customer_id", "transaction_date", "amount", "status"])
    tx = tx.where(F.col("transaction_date").isNotNull()).withColumn("month", month_start("transaction_date"))
    agg = tx.groupBy("branch_id", "month").agg(
        F.count(F.lit(1)).alias("transactions"),
        money_sum_if(_approved(), "amount").alias("approved_amount"),
        F.countDistinct("customer_id").alias("customers"))
    known = bounded_broadcast(read_table(spark, base_dir, "dim_sucursales").select("branch_id").distinct()
                              .withColumn("known", F.lit(True)))
    return agg.join(known, "branch_id", "left").select(
        "branch_id", "month", "transactions", "approved_amount", "customers",
        F.coalesce("known", F.lit(False)).alias("known"))


BRANCH_ACTIVITY_SQL = f"""
WITH t AS ({DISTINCT_TX_SQL})
SELECT branch_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, COUNT(*) AS transactions,
  CAST(COALESCE(SUM(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE status = 'Aprobada'), 0) AS DECIMAL(38,2)) AS approved_amount,
  COUNT(DISTINCT customer_id) AS customers,
  branch_id IN (SELECT branch_id FROM dim_sucursales WHERE branch_id IS NOT NULL) AS known
FROM t WHERE transaction_date IS NOT NULL GROUP BY 1, 2
"""


def channel_mix_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions per channel and month with their share of the month and approval rate."""
    tx = _tx(spark, base_dir, ["channel", "transaction_date", "status"])
    tx = tx.where(F.col("transaction_date").isNotNull()).withColumn("month", month_start("transaction_date"))
    agg = tx.groupBy("month", "channel").agg(F.count(F.lit(1)).alias("transactions"),
                                             F.count_if(_approved()).alias("_approved"))
    month_total = F.sum("transactions").over(Window.partitionBy("month"))
    return agg.select("month", "channel", "transactions", ratio(F.col("transactions"), month_total).alias("share"),
                      ratio("_approved", "transactions").alias("approval_rate"))


CHANNEL_MIX_MONTHLY_SQL = f"""
WITH t AS ({DISTINCT_TX_SQL}),
g AS (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, channel, COUNT(*) AS transactions,
        COUNT(*) FILTER (WHERE status = 'Aprobada') AS ap
      FROM t WHERE transaction_date IS NOT NULL GROUP BY 1, 2)
SELECT month, channel, transactions,
  CAST(transactions AS DOUBLE) / SUM(transactions) OVER (PARTITION BY month) AS share,
  CAST(ap AS DOUBLE) / transactions AS approval_rate
FROM g
"""


def _approved_by_customer_month(spark: SparkSession, base_dir: str, extra=()) -> DataFrame:
    """Approved, dated, distinct transactions summed per customer, month and ``extra`` columns."""
    tx = _tx(spark, base_dir, ["customer_id", "transaction_date", "amount", "status", *extra])
    tx = tx.where(_approved() & F.col("transaction_date").isNotNull()).withColumn(
        "month", month_start("transaction_date"))
    return tx.groupBy("customer_id", "month", *extra).agg(
        F.count(F.lit(1)).alias("_n"), money_sum("amount").alias("_amount"))


def product_pivot_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approved amount per customer country and month, one column per account product."""
    per = _approved_by_customer_month(spark, base_dir, ["product"])
    countries = resolve_customers(read_table(spark, base_dir, "dim_clientes"), ["country_code"])
    joined = per.join(countries, "customer_id", "left")
    cols = {p.lower(): F.col("product") == p for p in PRODUCTS}
    known = F.col("product").isin(*PRODUCTS)
    sums = [F.coalesce(F.sum(F.when(cond, F.col("_amount"))), F.lit(0)).cast("decimal(38,2)").alias(name)
            for name, cond in cols.items()]
    other = F.coalesce(F.sum(F.when(~known | F.col("product").isNull(), F.col("_amount"))), F.lit(0))
    return joined.groupBy("country_code", "month").agg(
        *sums, other.cast("decimal(38,2)").alias("other_products"),
        F.sum("_amount").cast("decimal(38,2)").alias("total"))


PRODUCT_PIVOT_MONTHLY_SQL = f"""
WITH c AS ({RESOLVED_CUSTOMERS_SQL}),
t AS (SELECT customer_id, product, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
        CAST(amount AS DECIMAL(18,2)) AS a
      FROM ({DISTINCT_TX_SQL}) WHERE status = 'Aprobada' AND transaction_date IS NOT NULL)
SELECT c.country_code, month,
  CAST(COALESCE(SUM(a) FILTER (WHERE product = 'Cuenta_Ahorros'), 0) AS DECIMAL(38,2)) AS cuenta_ahorros,
  CAST(COALESCE(SUM(a) FILTER (WHERE product = 'Cuenta_Corriente'), 0) AS DECIMAL(38,2)) AS cuenta_corriente,
  CAST(COALESCE(SUM(a) FILTER (WHERE product = 'Tarjeta_Credito'), 0) AS DECIMAL(38,2)) AS tarjeta_credito,
  CAST(COALESCE(SUM(a) FILTER (WHERE product = 'Deposito_Plazo'), 0) AS DECIMAL(38,2)) AS deposito_plazo,
  CAST(COALESCE(SUM(a) FILTER (WHERE product IS NULL OR product NOT IN
    ('Cuenta_Ahorros', 'Cuenta_Corriente', 'Tarjeta_Credito', 'Deposito_Plazo')), 0) AS DECIMAL(38,2)) AS other_products,
  CAST(SUM(a) AS DECIMAL(38,2)) AS total
FROM t LEFT JOIN c USING (customer_id) GROUP BY 1, 2
"""


def branch_type_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions and approved amount by branch type (case restored) and region."""
    tx = _tx(spark, base_dir, ["branch_id", "amount", "status"])
    per_branch = tx.groupBy("branch_id").agg(F.count(F.lit(1)).alias("_n"),
                                             money_sum_if(_approved(), "amount").alias("_amount"))
    branches = bounded_broadcast(resolve_branches(read_table(spark, base_dir, "dim_sucursales"))
                                 .select("branch_id", "branch_type", "region"))
    joined = per_branch.join(branches, "branch_id", "left")
    return joined.groupBy("branch_type", "region").agg(
        F.countDistinct("branch_id").alias("branches"), F.sum("_n").alias("transactions"),
        F.sum("_amount").cast("decimal(38,2)").alias("approved_amount"))


BRANCH_TYPE_PERFORMANCE_SQL = f"""
WITH b AS (SELECT branch_id, arg_min_null(branch_type, branch_name) AS bt, arg_min_null(region, branch_name) AS region
           FROM dim_sucursales GROUP BY branch_id),
t AS ({DISTINCT_TX_SQL})
SELECT CASE lower(bt) WHEN 'sucursal' THEN 'Sucursal' WHEN 'agencia' THEN 'Agencia'
         WHEN 'corresponsal' THEN 'Corresponsal' WHEN 'digital' THEN 'Digital' ELSE bt END AS branch_type,
  region, COUNT(DISTINCT t.branch_id) AS branches, COUNT(*) AS transactions,
  CAST(COALESCE(SUM(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE status = 'Aprobada'), 0) AS DECIMAL(38,2)) AS approved_amount
FROM t LEFT JOIN b USING (branch_id) GROUP BY 1, 2
"""


def monthly_yoy_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approved volume per customer country and month with growth on the same month a year before."""
    per = _approved_by_customer_month(spark, base_dir)
    countries = resolve_customers(read_table(spark, base_dir, "dim_clientes"), ["country_code"])
    monthly = per.join(countries, "customer_id", "left").groupBy("country_code", "month").agg(
        F.sum("_n").alias("transactions"), F.sum("_amount").cast("decimal(38,2)").alias("amount"))
    prior = monthly.select(F.col("country_code").alias("_pc"), F.add_months("month", 12).alias("_pm"),
                           F.col("amount").alias("prior_amount"))
    joined = monthly.join(prior, monthly["country_code"].eqNullSafe(prior["_pc"]) & (monthly["month"] == prior["_pm"]),
                          "left")
    return joined.select("country_code", "month", "transactions", "amount", "prior_amount",
                         (ratio("amount", "prior_amount") - 1).alias("growth"))


MONTHLY_YOY_TRANSACTIONS_SQL = f"""
WITH c AS ({RESOLVED_CUSTOMERS_SQL}),
t AS (SELECT * FROM ({DISTINCT_TX_SQL}) WHERE status = 'Aprobada' AND transaction_date IS NOT NULL),
m AS (SELECT c.country_code, CAST(date_trunc('month', transaction_date) AS DATE) AS month, COUNT(*) AS transactions,
        CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS amount
      FROM t LEFT JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT m.country_code, m.month, m.transactions, m.amount, p.amount AS prior_amount,
  CAST(m.amount AS DOUBLE) / NULLIF(CAST(p.amount AS DOUBLE), 0) - 1 AS growth
FROM m LEFT JOIN m p ON m.country_code IS NOT DISTINCT FROM p.country_code AND p.month = m.month - INTERVAL 12 MONTH
"""


def first_active_customers(spark: SparkSession, base_dir: str, n: int = 600) -> DataFrame:
    """The first n distinct customers by their first transaction, in order of first appearance."""
    tx = read_table(spark, base_dir, "fact_transacciones").where(F.col("customer_id").isNotNull())
    first = tx.groupBy("customer_id").agg(
        F.min(F.struct(F.col("transaction_date").isNull().alias("nd"), F.col("transaction_date").alias("d"),
                       F.col("transaction_id").alias("t"))).alias("_f"))
    first = first.select("customer_id", F.col("_f.d").alias("first_date"), F.col("_f.t").alias("first_transaction_id"))
    order = [F.col("first_date").asc_nulls_last(), F.col("first_transaction_id").asc_nulls_last(),
             F.col("customer_id").asc()]
    top = first.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.select("rank", "customer_id", "first_date", "first_transaction_id")


FIRST_ACTIVE_CUSTOMERS_SQL = """
WITH f AS (
  SELECT customer_id, arg_min_null(transaction_date, (transaction_date IS NULL, transaction_date, transaction_id)) AS first_date,
    arg_min_null(transaction_id, (transaction_date IS NULL, transaction_date, transaction_id)) AS first_transaction_id
  FROM fact_transacciones WHERE customer_id IS NOT NULL GROUP BY customer_id),
r AS (SELECT *, row_number() OVER (ORDER BY first_date NULLS LAST, first_transaction_id NULLS LAST, customer_id) AS rank FROM f)
SELECT CAST(rank AS BIGINT) AS rank, customer_id, first_date, first_transaction_id FROM r WHERE rank <= 600
"""


def tx_amount_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of approved amounts per segment and country.

    ``percentile_approx`` is a mergeable sketch, so it is built map-side; its
    rank error is at most n / accuracy. Customers holding many transactions
    get their attributes through a broadcast of just their rows.
    """
    tx = _tx(spark, base_dir, ["customer_id", "amount", "status"]).where(_approved())
    attrs = resolve_customers(read_table(spark, base_dir, "dim_clientes"), ["segment", "country_code"])
    raw_keys = read_table(spark, base_dir, "fact_transacciones").select("customer_id")
    joined = split_hot_join(tx, attrs, "customer_id", "left", key_source=raw_keys)
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    out = joined.groupBy("segment", "country_code").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("segment", "country_code", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def approx_distinct_customers(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct transacting customers (HyperLogLog++) and exact rows per month and channel."""
    tx = read_table(spark, base_dir, "fact_transacciones").where(F.col("transaction_date").isNotNull())
    tx = tx.withColumn("month", month_start("transaction_date"))
    return tx.groupBy("month", "channel").agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers"), F.count(F.lit(1)).alias("transactions"))
