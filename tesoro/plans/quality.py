"""Data quality: the 21 rules of the data set, violation lists, the scorecard and its audit history.

Rules are data. A rule is a row predicate, or one of three set checks: a key
held by several rows (duplicate), a foreign key absent from its dimension
(orphan) or a code absent from a reference list (unknown). Set checks are
computed as an aggregate or a distinct key set and joined back, so a key that
holds many rows is combined map-side rather than gathered into one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import (APPROVED, AS_OF, BRANCH_TYPES, EXCESS_BALANCE_FACTOR, GROWTH_SENTINEL, SCORE_MAX, SCORE_MIN,
                      SEGMENTS)
from ..functions.classify import case_variant, dpd_bucket
from ..functions.dates import lit_date
from ..operators.broadcast import bounded_broadcast
from ..operators.skew import split_hot_join
from ..sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    table: str
    name: str
    kind: str = "row"                      # row, duplicate, orphan or unknown
    predicate: Callable[[], Column] | None = None
    key: str | None = None                 # the tested key column for set checks
    ref_table: str | None = None           # the dimension of orphan and unknown checks
    ref_key: str | None = None


def data_quality_rules(as_of: dt.date = AS_OF) -> list[Rule]:
    """The 21 rules in scorecard order."""
    c = F.col
    as_of_c = lit_date(as_of)
    return [
        Rule("dim_clientes", "customer_null_country", predicate=lambda: c("country_code").isNull()),
        Rule("dim_clientes", "future_acquisition", predicate=lambda: c("acquisition_date") > as_of_c),
        Rule("dim_clientes", "duplicate_customer", kind="duplicate", key="customer_id"),
        Rule("dim_clientes", "segment_case", predicate=lambda: case_variant("segment", SEGMENTS)),
        Rule("dim_clientes", "score_range",
             predicate=lambda: (c("credit_score") < SCORE_MIN) | (c("credit_score") > SCORE_MAX)),
        Rule("dim_sucursales", "branch_null_country", predicate=lambda: c("country_code").isNull()),
        Rule("dim_sucursales", "duplicate_branch", kind="duplicate", key="branch_id"),
        Rule("dim_sucursales", "branch_type_case", predicate=lambda: case_variant("branch_type", BRANCH_TYPES)),
        Rule("fact_transacciones", "zero_approved", predicate=lambda: (c("amount") == 0) & (c("status") == APPROVED)),
        Rule("fact_transacciones", "null_tx_date", predicate=lambda: c("transaction_date").isNull()),
        Rule("fact_transacciones", "orphan_customer", kind="orphan", key="customer_id", ref_table="dim_clientes",
             ref_key="customer_id"),
        Rule("fact_transacciones", "negative_amount", predicate=lambda: c("amount") < 0),
        Rule("fact_cartera_creditos", "negative_dpd", predicate=lambda: c("days_past_due") < 0),
        Rule("fact_cartera_creditos", "maturity_order", predicate=lambda: c("maturity_date") < c("disbursement_date")),
        Rule("fact_cartera_creditos", "excess_balance",
             predicate=lambda: c("outstanding_balance") > EXCESS_BALANCE_FACTOR * c("original_amount")),
        Rule("fact_cartera_creditos", "null_rate",
             predicate=lambda: c("interest_rate").isNull() | F.isnan("interest_rate")),
        Rule("fact_cartera_creditos", "bucket_mismatch",
             predicate=lambda: (c("days_past_due") >= 0)
             & F.coalesce(c("dpd_bucket") != dpd_bucket("days_past_due"), F.lit(True))),
        Rule("fact_kpis_diarios", "npl_range", predicate=lambda: (c("npl_ratio") > 1) | F.isnan("npl_ratio")),
        Rule("fact_kpis_diarios", "zero_portfolio",
             predicate=lambda: (c("total_portfolio") == 0) & (c("new_disbursements") > 0)),
        Rule("fact_kpis_diarios", "growth_sentinel", predicate=lambda: c("yoy_portfolio_growth") == GROWTH_SENTINEL),
        Rule("fact_kpis_diarios", "unknown_country", kind="unknown", key="country_code", ref_table="dim_paises",
             ref_key="country_code"),
    ]


RULE_TABLES = ["dim_clientes", "dim_sucursales", "fact_transacciones", "fact_cartera_creditos", "fact_kpis_diarios"]


def _flag(rule: Rule) -> str:
    return f"_dq_{rule.name}"


def flag_rules(spark: SparkSession, base_dir: str, df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add one boolean column per rule (never NULL) to the rows of one table."""
    out = df
    for r in rules:
        if r.kind == "row":
            out = out.withColumn(_flag(r), F.coalesce(r.predicate(), F.lit(False)))
        elif r.kind == "duplicate":
            dup = (df.groupBy(r.key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                   .select(r.key, F.lit(True).alias(_flag(r))))
            out = out.join(dup, r.key, "left").withColumn(_flag(r), F.coalesce(F.col(_flag(r)), F.lit(False)))
        else:
            ref = read_table(spark, base_dir, r.ref_table).select(F.col(r.ref_key).alias("_ref")).where(
                F.col("_ref").isNotNull()).distinct().withColumn("_known", F.lit(True))
            if r.kind == "unknown":
                ref = bounded_broadcast(ref)
                joined = out.join(ref, out[r.key] == ref["_ref"], "left")
            else:
                joined = split_hot_join(out, ref.withColumnRenamed("_ref", r.key).withColumn("_ref", F.col(r.key)),
                                        r.key, "left")
            missing = F.col("_known").isNull()
            flag = missing if r.kind == "unknown" else (missing & F.col(r.key).isNotNull())
            out = joined.withColumn(_flag(r), flag).drop("_ref", "_known")
    return out


def violations(spark: SparkSession, base_dir: str, table: str, as_of: dt.date = AS_OF) -> DataFrame:
    """One row per (input row, failed rule) of ``table``, with all input columns and ``rule``."""
    rules = [r for r in data_quality_rules(as_of) if r.table == table]
    df = read_table(spark, base_dir, table)
    flagged = flag_rules(spark, base_dir, df, rules)
    failed = F.filter(F.array(*[F.when(F.col(_flag(r)), F.lit(r.name)) for r in rules]), lambda x: x.isNotNull())
    return flagged.select(*df.columns, F.explode(failed).alias("rule"))


def dq_customer_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer rows breaking the customer rules, one row per broken rule."""
    return violations(spark, base_dir, "dim_clientes")


def dq_branch_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Branch rows breaking the branch rules, one row per broken rule."""
    return violations(spark, base_dir, "dim_sucursales")


def dq_transaction_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction rows breaking the transaction rules, orphans included."""
    return violations(spark, base_dir, "fact_transacciones")


def dq_loan_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loan rows breaking the loan rules, bucket mismatches included."""
    return violations(spark, base_dir, "fact_cartera_creditos")


def dq_kpi_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily KPI rows breaking the KPI rules, unknown countries included."""
    return violations(spark, base_dir, "fact_kpis_diarios")


def scorecard(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Rows checked, rows failed and pass rate per rule; one aggregation pass per table."""
    rules = data_quality_rules(as_of)
    parts = []
    for table in RULE_TABLES:
        trules = [r for r in rules if r.table == table]
        flagged = flag_rules(spark, base_dir, read_table(spark, base_dir, table), trules)
        agg = flagged.agg(F.count(F.lit(1)).alias("checked"),
                          *[F.count_if(F.col(_flag(r))).alias(r.name) for r in trules])
        stacked = agg.select(F.lit(table).alias("table_name"), "checked", F.explode(F.array(*[
            F.struct(F.lit(r.name).alias("rule"), F.col(r.name).alias("failed")) for r in trules])).alias("_r"))
        parts.append(stacked.select("table_name", F.col("_r.rule").alias("rule"), "checked",
                                    F.col("_r.failed").alias("failed")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    pass_rate = F.when(F.col("checked") > 0, 1 - F.col("failed") / F.col("checked"))
    return out.withColumn("pass_rate", pass_rate)


def dq_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regulatory data-quality scorecard: checked, failed and pass rate for each of the 21 rules."""
    return scorecard(spark, base_dir)


AUDIT_RUN_AT = dt.datetime(2026, 5, 1, 0, 0, tzinfo=dt.timezone.utc)


def append_dq_run(spark: SparkSession, base_dir: str, history_dir: str, run_id: int, run_at: dt.datetime,
                  as_of: dt.date = AS_OF) -> DataFrame:
    """Write a scorecard run into the audit history and return the whole history with changes.

    The history is partitioned by run_id and written with dynamic partition
    overwrite, so a rerun of a run_id replaces that run instead of adding copies.
    """
    run = scorecard(spark, base_dir, as_of).select(
        F.lit(run_id).cast("bigint").alias("run_id"), F.lit(run_at).cast("timestamp").alias("run_at"),
        "table_name", "rule", "checked", "failed", "pass_rate")
    (run.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id")
     .parquet(history_dir))
    history = spark.read.parquet(history_dir).select("run_id", "run_at", "table_name", "rule", "checked", "failed",
                                                     "pass_rate")
    prev = F.lag("failed").over(Window.partitionBy("rule").orderBy("run_id"))
    return history.withColumn("previous_failed", prev).withColumn(
        "change", F.col("failed") - F.col("previous_failed"))


def dq_audit(spark: SparkSession, base_dir: str, history_dir: str | None = None, run_id: int = 1,
             run_at: dt.datetime = AUDIT_RUN_AT) -> DataFrame:
    """Append a data-quality run to the audit history (a new one unless given) and show the changes."""
    from ..session import fresh_dir
    return append_dq_run(spark, base_dir, history_dir or fresh_dir(spark, "dq_audit"), run_id, run_at)


# Identifier patterns: whole value, case-sensitive.
CUSTOMER_ID_PATTERN = r"^BANK-([A-Z]{2})-CLI-[0-9]{6,}\z"
BRANCH_ID_PATTERN = r"^SUC-([A-Z]{2})-[0-9]{4,}\z"
LOAN_ID_PATTERN = r"^BANK-([A-Z]{2})-([A-Z]{3})-[0-9]{6,}\z"


def _id_issues(df: DataFrame, table: str, id_col: str, pattern: str, extra_ok: Column | None = None) -> DataFrame:
    ident = F.col(id_col)
    matched = F.coalesce(ident.rlike(pattern), F.lit(False))
    if extra_ok is not None:
        matched = matched & F.coalesce(extra_ok, F.lit(False))
    embedded = F.regexp_extract(ident, pattern, 1)
    issue = (F.when(~matched, "pattern")
             .when(F.col("country_code").isNotNull() & (embedded != F.col("country_code")), "country_mismatch"))
    return (df.select(F.lit(table).alias("table_name"), ident.alias("id"), "country_code", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def id_pattern_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identifier formats and the country code embedded in customer, branch and loan ids."""
    customers = _id_issues(read_table(spark, base_dir, "dim_clientes"), "dim_clientes", "customer_id",
                           CUSTOMER_ID_PATTERN)
    branches = _id_issues(read_table(spark, base_dir, "dim_sucursales"), "dim_sucursales", "branch_id",
                          BRANCH_ID_PATTERN)
    loans_df = read_table(spark, base_dir, "fact_cartera_creditos")
    product_ok = F.regexp_extract("loan_id", LOAN_ID_PATTERN, 2) == F.upper(F.substring("product_type", 1, 3))
    loans = _id_issues(loans_df, "fact_cartera_creditos", "loan_id", LOAN_ID_PATTERN, product_ok)
    return customers.unionByName(branches).unionByName(loans)


ID_PATTERN_CHECK_SQL = r"""
WITH c AS (SELECT 'dim_clientes' AS table_name, customer_id AS id, country_code,
             COALESCE(regexp_full_match(customer_id, 'BANK-([A-Z]{2})-CLI-[0-9]{6,}'), false) AS ok,
             regexp_extract(customer_id, '^BANK-([A-Z]{2})-', 1) AS cc FROM dim_clientes),
b AS (SELECT 'dim_sucursales', branch_id, country_code,
             COALESCE(regexp_full_match(branch_id, 'SUC-([A-Z]{2})-[0-9]{4,}'), false),
             regexp_extract(branch_id, '^SUC-([A-Z]{2})-', 1) FROM dim_sucursales),
l AS (SELECT 'fact_cartera_creditos', loan_id, country_code,
             COALESCE(regexp_full_match(loan_id, 'BANK-([A-Z]{2})-([A-Z]{3})-[0-9]{6,}')
               AND regexp_extract(loan_id, '^BANK-[A-Z]{2}-([A-Z]{3})-', 1) = upper(substr(product_type, 1, 3)), false),
             regexp_extract(loan_id, '^BANK-([A-Z]{2})-', 1) FROM fact_cartera_creditos),
a AS (SELECT * FROM c UNION ALL SELECT * FROM b UNION ALL SELECT * FROM l)
SELECT table_name, id, country_code, CASE WHEN NOT ok THEN 'pattern' ELSE 'country_mismatch' END AS issue
FROM a WHERE NOT ok OR (country_code IS NOT NULL AND cc <> country_code)
"""


def branch_geo_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Branches outside their country's bounding box, or with a missing or unknown country."""
    countries = bounded_broadcast(read_table(spark, base_dir, "dim_paises").select(
        F.col("country_code").alias("_cc"), "lat_range", "lon_range"))
    b = read_table(spark, base_dir, "dim_sucursales")
    j = b.join(countries, b["country_code"] == countries["_cc"], "left")
    lat, lon = F.col("latitude"), F.col("longitude")
    inside = (lat.between(F.col("lat_range.lo"), F.col("lat_range.hi"))
              & lon.between(F.col("lon_range.lo"), F.col("lon_range.hi")))
    issue = F.when(F.col("_cc").isNull(), "no_country").when(~F.coalesce(inside, F.lit(False)), "outside_box")
    return (j.select("branch_id", "country_code", "latitude", "longitude", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


BRANCH_GEO_CHECK_SQL = """
SELECT branch_id, b.country_code, latitude, longitude,
  CASE WHEN p.country_code IS NULL THEN 'no_country' ELSE 'outside_box' END AS issue
FROM dim_sucursales b LEFT JOIN dim_paises p ON b.country_code = p.country_code
WHERE p.country_code IS NULL OR NOT COALESCE(latitude BETWEEN p.lat_range.lo AND p.lat_range.hi
  AND longitude BETWEEN p.lon_range.lo AND p.lon_range.hi, false)
"""


def city_country_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers and branches whose city is not one of their country's configured cities."""
    countries = bounded_broadcast(read_table(spark, base_dir, "dim_paises").select(
        F.col("country_code").alias("_cc"), "cities"))
    parts = []
    for table, id_col in (("dim_clientes", "customer_id"), ("dim_sucursales", "branch_id")):
        df = read_table(spark, base_dir, table).select(id_col, "country_code", "city")
        j = df.join(countries, df["country_code"] == countries["_cc"], "inner")
        bad = ~F.coalesce(F.array_contains("cities", F.col("city")), F.lit(False))
        parts.append(j.where(bad).select(F.lit(table).alias("table_name"), F.col(id_col).alias("id"),
                                         "country_code", "city"))
    return parts[0].unionByName(parts[1])


CITY_COUNTRY_CHECK_SQL = """
SELECT 'dim_clientes' AS table_name, customer_id AS id, c.country_code, city
FROM dim_clientes c JOIN dim_paises p ON c.country_code = p.country_code
WHERE NOT COALESCE(list_contains(p.cities, c.city), false)
UNION ALL
SELECT 'dim_sucursales', branch_id, b.country_code, city
FROM dim_sucursales b JOIN dim_paises p ON b.country_code = p.country_code
WHERE NOT COALESCE(list_contains(p.cities, b.city), false)
"""


def _violation_sql(table: str, cols: str, rules_sql: str) -> str:
    return f"""
SELECT {cols}, rule FROM (
  SELECT *, unnest(list_filter([{rules_sql}], lambda x: x IS NOT NULL)) AS rule FROM ({table}))
"""


_CUST_COLS = ("customer_id, customer_name, segment, country_code, country_name, city, credit_score, risk_profile, "
              "kyc_status, acquisition_date, relationship_manager")
DQ_CUSTOMER_VIOLATIONS_SQL = _violation_sql(
    "SELECT *, COUNT(*) OVER (PARTITION BY customer_id) AS n FROM dim_clientes", _CUST_COLS,
    "CASE WHEN country_code IS NULL THEN 'customer_null_country' END, "
    "CASE WHEN acquisition_date > DATE '2026-04-30' THEN 'future_acquisition' END, "
    "CASE WHEN n > 1 THEN 'duplicate_customer' END, "
    "CASE WHEN segment NOT IN ('Retail', 'PYME', 'Corporativo', 'Premium') AND lower(segment) IN "
    "('retail', 'pyme', 'corporativo', 'premium') THEN 'segment_case' END, "
    "CASE WHEN credit_score < 300 OR credit_score > 850 THEN 'score_range' END")

_BRANCH_COLS = "branch_id, branch_name, city, country_code, country_name, branch_type, region, latitude, longitude"
DQ_BRANCH_VIOLATIONS_SQL = _violation_sql(
    "SELECT *, COUNT(*) OVER (PARTITION BY branch_id) AS n FROM dim_sucursales", _BRANCH_COLS,
    "CASE WHEN country_code IS NULL THEN 'branch_null_country' END, "
    "CASE WHEN n > 1 THEN 'duplicate_branch' END, "
    "CASE WHEN branch_type NOT IN ('Sucursal', 'Agencia', 'Corresponsal', 'Digital') AND lower(branch_type) IN "
    "('sucursal', 'agencia', 'corresponsal', 'digital') THEN 'branch_type_case' END")

_TX_COLS = ("transaction_id, customer_id, branch_id, transaction_date, amount, transaction_type, channel, product, "
            "currency, status")
DQ_TRANSACTION_VIOLATIONS_SQL = _violation_sql(
    "SELECT *, customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_clientes "
    "WHERE customer_id IS NOT NULL) AS orphan FROM fact_transacciones", _TX_COLS,
    "CASE WHEN amount = 0 AND status = 'Aprobada' THEN 'zero_approved' END, "
    "CASE WHEN transaction_date IS NULL THEN 'null_tx_date' END, "
    "CASE WHEN orphan THEN 'orphan_customer' END, "
    "CASE WHEN amount < 0 THEN 'negative_amount' END")

_LOAN_COLS = ("loan_id, customer_id, product_type, disbursement_date, maturity_date, original_amount, "
              "outstanding_balance, monthly_payment, days_past_due, dpd_bucket, status, interest_rate, country_code")
DQ_LOAN_VIOLATIONS_SQL = _violation_sql(
    "SELECT *, CASE WHEN days_past_due = 0 THEN 'Al_Dia' WHEN days_past_due BETWEEN 1 AND 30 THEN '1-30' "
    "WHEN days_past_due BETWEEN 31 AND 60 THEN '31-60' WHEN days_past_due BETWEEN 61 AND 90 THEN '61-90' "
    "WHEN days_past_due > 90 THEN 'Mayor_90' END AS eb FROM fact_cartera_creditos", _LOAN_COLS,
    "CASE WHEN days_past_due < 0 THEN 'negative_dpd' END, "
    "CASE WHEN maturity_date < disbursement_date THEN 'maturity_order' END, "
    "CASE WHEN outstanding_balance > 1.2 * original_amount THEN 'excess_balance' END, "
    "CASE WHEN interest_rate IS NULL OR isnan(interest_rate) THEN 'null_rate' END, "
    "CASE WHEN days_past_due >= 0 AND (dpd_bucket IS NULL OR dpd_bucket <> eb) THEN 'bucket_mismatch' END")

_KPI_COLS = ("kpi_date, country_code, country_name, total_portfolio, npl_ratio, new_disbursements, collections, "
             "provision_expense, active_customers, new_customers, yoy_portfolio_growth")
DQ_KPI_VIOLATIONS_SQL = _violation_sql(
    "SELECT *, country_code IS NULL OR country_code NOT IN (SELECT country_code FROM dim_paises) AS unknown "
    "FROM fact_kpis_diarios", _KPI_COLS,
    "CASE WHEN npl_ratio > 1 OR isnan(npl_ratio) THEN 'npl_range' END, "
    "CASE WHEN total_portfolio = 0 AND new_disbursements > 0 THEN 'zero_portfolio' END, "
    "CASE WHEN yoy_portfolio_growth = 999.99 THEN 'growth_sentinel' END, "
    "CASE WHEN unknown THEN 'unknown_country' END")

_SCORE_PARTS = [
    ("dim_clientes", ["customer_null_country", "future_acquisition", "duplicate_customer", "segment_case",
                      "score_range"], DQ_CUSTOMER_VIOLATIONS_SQL),
    ("dim_sucursales", ["branch_null_country", "duplicate_branch", "branch_type_case"], DQ_BRANCH_VIOLATIONS_SQL),
    ("fact_transacciones", ["zero_approved", "null_tx_date", "orphan_customer", "negative_amount"],
     DQ_TRANSACTION_VIOLATIONS_SQL),
    ("fact_cartera_creditos", ["negative_dpd", "maturity_order", "excess_balance", "null_rate", "bucket_mismatch"],
     DQ_LOAN_VIOLATIONS_SQL),
    ("fact_kpis_diarios", ["npl_range", "zero_portfolio", "growth_sentinel", "unknown_country"],
     DQ_KPI_VIOLATIONS_SQL),
]

DQ_SCORECARD_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, r.rule, (SELECT COUNT(*) FROM {t}) AS checked,
  (SELECT COUNT(*) FROM ({v}) x WHERE x.rule = r.rule) AS failed,
  CASE WHEN (SELECT COUNT(*) FROM {t}) > 0 THEN 1 - (SELECT COUNT(*) FROM ({v}) x WHERE x.rule = r.rule)
    / (SELECT COUNT(*) FROM {t}) END AS pass_rate
FROM (SELECT unnest([{", ".join(f"'{n}'" for n in names)}]) AS rule) r"""
    for t, names, v in _SCORE_PARTS)

DQ_AUDIT_SQL = f"""
SELECT CAST(1 AS BIGINT) AS run_id, TIMESTAMP '2026-05-01 00:00:00' AS run_at, table_name, rule, checked, failed,
  pass_rate, CAST(NULL AS BIGINT) AS previous_failed, CAST(NULL AS BIGINT) AS change
FROM ({DQ_SCORECARD_SQL})
"""
