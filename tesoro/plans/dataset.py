"""Data-set summaries: table counts, the country summary, category distributions and generator lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import (ACTIVE_DAYS_PER_30, BASE_AMOUNT, CHANNEL_WEIGHTS, CHANNELS, DEFAULT_ACTIVE_DAYS,
                      DEFAULT_BASE_AMOUNT, DEFAULT_MULTIPLIER, KYC_STATUSES, KYC_WEIGHTS, LOAN_PRODUCT_WEIGHTS,
                      LOAN_PRODUCTS, RISK_PROFILES, RISK_WEIGHTS, SEGMENT_WEIGHTS, SEGMENTS, TX_STATUS_WEIGHTS,
                      TX_STATUSES)
from ..operators.broadcast import bounded_broadcast
from ..sources.tables import PUBLISHED, read_table


def count_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and row count, repeats included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of the five published banking tables."""
    return count_tables({t: read_table(spark, base_dir, t) for t in PUBLISHED})


TABLE_COUNTS_SQL = " UNION ALL ".join(f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in PUBLISHED)


def country_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers, branches and base portfolio per configured country, plus a total row."""
    customers = read_table(spark, base_dir, "dim_clientes").groupBy("country_code").agg(
        F.count(F.lit(1)).alias("_c"))
    branches = read_table(spark, base_dir, "dim_sucursales").groupBy("country_code").agg(
        F.count(F.lit(1)).alias("_b"))
    rows = (read_table(spark, base_dir, "dim_paises").select("country_code", "base_portfolio_musd")
            .join(customers, "country_code", "left").join(branches, "country_code", "left"))
    return rows.rollup("country_code").agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce(F.sum("_b"), F.lit(0)).cast("bigint").alias("branches"),
        F.sum("base_portfolio_musd").alias("base_portfolio_musd"))


COUNTRY_SUMMARY_SQL = """
WITH r AS (
  SELECT p.country_code,
    (SELECT COUNT(*) FROM dim_clientes c WHERE c.country_code = p.country_code) AS customers,
    (SELECT COUNT(*) FROM dim_sucursales b WHERE b.country_code = p.country_code) AS branches,
    p.base_portfolio_musd
  FROM dim_paises p)
SELECT * FROM r
UNION ALL SELECT NULL, CAST(SUM(customers) AS BIGINT), CAST(SUM(branches) AS BIGINT), SUM(base_portfolio_musd) FROM r
"""

# Checked columns and their configured generation weights.
DISTRIBUTIONS = {
    ("dim_clientes", "segment"): dict(zip(SEGMENTS, SEGMENT_WEIGHTS)),
    ("dim_clientes", "risk_profile"): dict(zip(RISK_PROFILES, RISK_WEIGHTS)),
    ("dim_clientes", "kyc_status"): dict(zip(KYC_STATUSES, KYC_WEIGHTS)),
    ("fact_transacciones", "channel"): dict(zip(CHANNELS, CHANNEL_WEIGHTS)),
    ("fact_transacciones", "status"): dict(zip(TX_STATUSES, TX_STATUS_WEIGHTS)),
    ("fact_cartera_creditos", "product_type"): dict(zip(LOAN_PRODUCTS, LOAN_PRODUCT_WEIGHTS)),
}
OTHER = "(other)"


def distribution_check(spark: SparkSession, base_dir: str, sigmas: float = 4.0) -> DataFrame:
    """Observed category shares against configured weights, flagged outside ``sigmas`` binomial errors.

    Each table is scanned once: its checked columns are stacked into (column,
    value) pairs and counted together, leaving a few rows per column.
    """
    parts = []
    for table in dict.fromkeys(t for t, _ in DISTRIBUTIONS):
        checks = {c: w for (t, c), w in DISTRIBUTIONS.items() if t == table}
        df = read_table(spark, base_dir, table)
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                    for c in checks]))
        stacked = df.select(pairs.alias("_p")).select("_p.*").where(F.col("value").isNotNull())
        label = None
        for c, weights in checks.items():
            cond = (F.col("column_name") == c) & F.col("value").isin(*weights)
            label = F.when(cond, F.col("value")) if label is None else label.when(cond, F.col("value"))
        counted = stacked.withColumn("value", label.otherwise(F.lit(OTHER))).groupBy("column_name", "value").agg(
            F.count(F.lit(1)).alias("_n"))
        expected = spark.createDataFrame(
            [(c, v, float(w)) for c, ws in checks.items() for v, w in [*ws.items(), (OTHER, 0.0)]],
            "column_name string, value string, expected_share double")
        totals = counted.groupBy("column_name").agg(F.sum("_n").alias("rows"))
        joined = (expected.join(counted, ["column_name", "value"], "left").join(totals, "column_name", "left")
                  .withColumn("rows", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")))
        observed = F.try_divide(F.coalesce(F.col("_n"), F.lit(0)).cast("double"), F.col("rows").cast("double"))
        parts.append(joined.select(F.lit(table).alias("table_name"), "column_name", "value", "expected_share",
                                   observed.alias("observed_share"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    e, o = F.col("expected_share"), F.col("observed_share")
    bound = F.lit(sigmas) * F.sqrt(e * (1 - e) / F.col("rows"))
    within = F.when(F.col("value") == OTHER, F.coalesce(o == 0, F.lit(True))).otherwise(F.abs(o - e) <= bound)
    return out.withColumn("within", within)


def _distribution_sql() -> str:
    parts = []
    for (t, c), weights in DISTRIBUTIONS.items():
        values = ", ".join(f"('{v}', {w})" for v, w in weights.items())
        vlist = ", ".join(f"'{v}'" for v in weights)
        parts.append(f"""
SELECT '{t}' AS table_name, '{c}' AS column_name, e.value, e.expected_share,
  CAST(COALESCE((SELECT COUNT(*) FROM {t} WHERE CAST({c} AS VARCHAR) = e.value), 0) AS DOUBLE)
    / (SELECT COUNT({c}) FROM {t}) AS observed_share, (SELECT COUNT({c}) FROM {t}) AS rows
FROM (VALUES {values}) e(value, expected_share)
UNION ALL
SELECT '{t}', '{c}', '(other)', 0.0,
  CAST((SELECT COUNT({c}) FROM {t} WHERE CAST({c} AS VARCHAR) NOT IN ({vlist})) AS DOUBLE) / (SELECT COUNT({c}) FROM {t}),
  (SELECT COUNT({c}) FROM {t})""")
    body = " UNION ALL ".join(parts)
    return f"""
SELECT *, CASE WHEN value = '(other)' THEN COALESCE(observed_share = 0, true)
  ELSE abs(observed_share - expected_share) <= 4 * sqrt(expected_share * (1 - expected_share) / rows) END AS within
FROM ({body})
"""


DISTRIBUTION_CHECK_SQL = _distribution_sql()


def _literal_map(mapping: dict) -> F.Column:
    return F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(float(v)))])


def lookup_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's activity frequency, base amount and country multiplier with the generator's defaults."""
    customers = read_table(spark, base_dir, "dim_clientes").select("customer_id", "segment", "country_code")
    mult = bounded_broadcast(read_table(spark, base_dir, "dim_paises").select(
        F.col("country_code").alias("_cc"), F.col("amount_multiplier").alias("_m")))
    j = customers.join(mult, customers["country_code"] == mult["_cc"], "left")
    seg = F.col("segment")
    return j.select(
        "customer_id", "segment", "country_code",
        F.coalesce(F.try_element_at(_literal_map(ACTIVE_DAYS_PER_30), seg), F.lit(DEFAULT_ACTIVE_DAYS))
        .alias("active_days_per_30"),
        F.coalesce(F.try_element_at(_literal_map(BASE_AMOUNT), seg), F.lit(DEFAULT_BASE_AMOUNT)).alias("base_amount"),
        F.coalesce(F.col("_m"), F.lit(DEFAULT_MULTIPLIER)).alias("amount_multiplier"))


LOOKUP_DEFAULTS_SQL = """
SELECT customer_id, segment, c.country_code,
  CASE segment WHEN 'Retail' THEN 8.0 WHEN 'PYME' THEN 15.0 WHEN 'Corporativo' THEN 25.0 WHEN 'Premium' THEN 12.0 ELSE 8.0 END AS active_days_per_30,
  CASE segment WHEN 'Retail' THEN 350.0 WHEN 'PYME' THEN 5000.0 WHEN 'Corporativo' THEN 50000.0 WHEN 'Premium' THEN 8000.0 ELSE 350.0 END AS base_amount,
  COALESCE(p.amount_multiplier, 1.0) AS amount_multiplier
FROM dim_clientes c LEFT JOIN dim_paises p ON c.country_code = p.country_code
"""
