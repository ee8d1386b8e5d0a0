"""Medallion layers: bronze ingestion, silver cleansing with quarantine, gold activity and nightly loads.

Every silver job returns each input row exactly once, with ``quarantined`` and
the ordered list of rules it failed, so clean plus quarantined equals the
input. Row-level rules are column expressions; "one row per key" rules take the
winner with a grouped ``min`` (combined map-side) and join it back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import (AS_OF, APPROVED, BRANCH_TYPES, CHANNELS, EXCESS_BALANCE_FACTOR, GROWTH_SENTINEL, PRODUCTS,
                      SCORE_MAX, SCORE_MIN, SEGMENTS, TRANSACTION_TYPES, TX_STATUSES)
from ..functions.classify import dpd_bucket, restore_case
from ..functions.dates import lit_date, month_start
from ..functions.money import money_sum
from ..functions.text import canonical_form
from ..operators.broadcast import bounded_broadcast
from ..operators.partitions import read_partitions, replace_partitions
from ..operators.skew import split_hot_join
from ..session import fresh_dir, materialize, path_exists
from ..sources.ingest import read_fitting
from ..sources.tables import ROW_ID, SCHEMAS, read_table, table_path, with_row_id

TX_COLUMNS = SCHEMAS["fact_transacciones"].fieldNames()


# ---------------------------------------------------------------- bronze

def ingest_bronze(spark: SparkSession, source: str, bronze_dir: str, batch_id: int,
                  rejects_dir: str | None = None) -> DataFrame:
    """Load the fitting files of ``source`` into the bronze table as batch ``batch_id``.

    The bronze table is partitioned by batch_id: loading a batch again
    replaces it, also when no file fits any more. Rejected files and
    their reasons go to ``rejects_dir``.
    """
    schema = SCHEMAS["fact_transacciones"]
    rows, rejected = read_fitting(spark, source, schema)
    batch = spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id"))
    replace_partitions(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), "batch_id", batch, bronze_dir)
    if rejects_dir is not None:
        replace_partitions(rejected.withColumn("batch_id", F.lit(batch_id).cast("bigint")), "batch_id", batch, rejects_dir)
    bronze = read_partitions(spark, bronze_dir).where(F.col("batch_id") == batch_id)
    return bronze.select(*TX_COLUMNS, "source_file", F.col("batch_id").cast("bigint"))


def medallion_bronze_transactions(spark: SparkSession, base_dir: str, batch_id: int = 1) -> DataFrame:
    """Ingest the raw transaction files unchanged, tagged with their source file and load batch."""
    root = fresh_dir(spark, "bronze")
    return ingest_bronze(spark, table_path(base_dir, "fact_transacciones"), f"{root}/bronze", batch_id,
                         f"{root}/rejects")


# ---------------------------------------------------------------- silver

def _failed_list(rules: list[tuple[str, Column]]) -> Column:
    return F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
                    lambda x: x.isNotNull())


def _keep_one(df: DataFrame, keys: list[str], order: list[Column], passing: Column, rule: str) -> DataFrame:
    """Add ``_dup``: among passing rows sharing ``keys``, all but the smallest by ``order`` fail ``rule``.

    Ties are broken by the row id. Without ordering columns the winner is the
    plain minimum of the numeric row id, a hash aggregate.
    """
    key = F.struct(*order, F.col(ROW_ID).alias("_rid")) if order else F.col(ROW_ID)
    ranked = df.withColumn("_ord", key)
    winners = (ranked.where(passing).groupBy(*keys).agg(F.min("_ord").alias("_win"))
               .select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_win"))
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    joined = ranked.join(winners, cond, "left")
    return joined.withColumn("_dup", passing & (F.col("_ord") != F.col("_win"))).drop(
        "_ord", "_win", *[f"_k_{k}" for k in keys])


def _finish(df: DataFrame, columns: list[str], rules: list[tuple[str, Column]],
            clean_values: dict[str, Column] | None = None) -> DataFrame:
    out = df.withColumn("failed_rules", _failed_list(rules)).withColumn(
        "quarantined", F.size("failed_rules") > 0)
    values = {c: F.when(~F.col("quarantined"), v).otherwise(F.col(c)) for c, v in (clean_values or {}).items()}
    return out.select(*[values[c].alias(c) if c in values else F.col(c) for c in columns], "quarantined",
                      "failed_rules")


def silver_customers(customers: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Cleansed customers: segment case restored, one row per id, other failures quarantined."""
    c = F.col
    seg = restore_case("segment", SEGMENTS)
    row_rules = [
        ("customer_null_country", c("country_code").isNull()),
        ("future_acquisition", c("acquisition_date") > lit_date(as_of)),
        ("score_range", c("credit_score").isNull() | (c("credit_score") < SCORE_MIN) | (c("credit_score") > SCORE_MAX)),
        ("segment_domain", ~F.coalesce(seg.isin(*SEGMENTS), F.lit(False))),
    ]
    passing = ~F.greatest(*[F.coalesce(cond, F.lit(False)) for _, cond in row_rules])
    df = customers.withColumn("_pass", passing)
    df = _keep_one(df, ["customer_id"], [c("acquisition_date"), c("customer_name")], c("_pass"),
                   "duplicate_customer")
    return _finish(df, SCHEMAS["dim_clientes"].fieldNames(), row_rules + [("duplicate_customer", c("_dup"))],
                   {"segment": seg})


def silver_branches(branches: DataFrame) -> DataFrame:
    """Cleansed branches: branch type case restored, one row per id, other failures quarantined."""
    c = F.col
    btype = restore_case("branch_type", BRANCH_TYPES)
    row_rules = [
        ("branch_null_country", c("country_code").isNull()),
        ("branch_type_domain", ~F.coalesce(btype.isin(*BRANCH_TYPES), F.lit(False))),
    ]
    passing = ~F.greatest(*[F.coalesce(cond, F.lit(False)) for _, cond in row_rules])
    df = _keep_one(branches.withColumn("_pass", passing), ["branch_id"], [c("branch_name")], c("_pass"),
                   "duplicate_branch")
    return _finish(df, SCHEMAS["dim_sucursales"].fieldNames(), row_rules + [("duplicate_branch", c("_dup"))],
                   {"branch_type": btype})


def silver_transactions(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Cleansed transactions: text codes normalised, repeats dropped, bad rows quarantined."""
    c = F.col
    ttype = canonical_form("transaction_type", TRANSACTION_TYPES)
    currency = F.upper(F.trim(c("currency")))
    known = customers.select("customer_id").where(c("customer_id").isNotNull()).distinct().withColumn(
        "_known", F.lit(True))
    df = split_hot_join(tx, known, "customer_id", "left")
    in_domain = (ttype.isin(*TRANSACTION_TYPES) & c("channel").isin(*CHANNELS) & c("product").isin(*PRODUCTS)
                 & c("status").isin(*TX_STATUSES))
    row_rules = [
        ("null_tx_date", c("transaction_date").isNull()),
        ("orphan_customer", c("_known").isNull()),
        ("negative_amount", c("amount") < 0),
        ("zero_approved", (c("amount") == 0) & (c("status") == APPROVED)),
        ("domain", ~F.coalesce(in_domain, F.lit(False))),
    ]
    passing = ~F.greatest(*[F.coalesce(cond, F.lit(False)) for _, cond in row_rules])
    df = _keep_one(df.withColumn("_pass", passing), ["transaction_id"], [], c("_pass"), "repeated_row")
    return _finish(df, TX_COLUMNS, row_rules + [("repeated_row", c("_dup"))],
                   {"transaction_type": ttype, "currency": currency})


def silver_loans(loans: DataFrame) -> DataFrame:
    """Cleansed loans: arrears bucket recomputed from days past due, impossible loans quarantined."""
    c = F.col
    row_rules = [
        ("negative_dpd", c("days_past_due") < 0),
        ("maturity_order", c("maturity_date") < c("disbursement_date")),
        ("excess_balance", c("outstanding_balance") > EXCESS_BALANCE_FACTOR * c("original_amount")),
        ("null_rate", c("interest_rate").isNull() | F.isnan("interest_rate")),
    ]
    df = _keep_one(loans.withColumn("_pass", F.lit(True)), ["loan_id"], [], F.lit(True), "repeated_row")
    recomputed = F.when(c("days_past_due") >= 0, dpd_bucket("days_past_due")).otherwise(c("dpd_bucket"))
    return _finish(df, SCHEMAS["fact_cartera_creditos"].fieldNames(), row_rules + [("repeated_row", c("_dup"))],
                   {"dpd_bucket": recomputed})


def silver_kpis(kpis: DataFrame, countries: DataFrame) -> DataFrame:
    """Cleansed daily KPIs: one row per country-day, impossible or unknown values quarantined."""
    c = F.col
    codes = bounded_broadcast(countries.select(F.col("country_code").alias("_cc")).distinct())
    df = kpis.join(codes, kpis["country_code"] == codes["_cc"], "left")
    row_rules = [
        ("unknown_country", c("_cc").isNull()),
        ("npl_range", (c("npl_ratio") > 1) | F.isnan("npl_ratio")),
        ("zero_portfolio", (c("total_portfolio") == 0) & (c("new_disbursements") > 0)),
        ("growth_sentinel", c("yoy_portfolio_growth") == GROWTH_SENTINEL),
    ]
    passing = ~F.greatest(*[F.coalesce(cond, F.lit(False)) for _, cond in row_rules])
    df = _keep_one(df.withColumn("_pass", passing), ["kpi_date", "country_code"], [-c("total_portfolio")],
                   c("_pass"), "repeated_day")
    return _finish(df, SCHEMAS["fact_kpis_diarios"].fieldNames(), row_rules + [("repeated_day", c("_dup"))])


def write_silver(result: DataFrame, silver_dir: str, quarantine_dir: str) -> DataFrame:
    """Write clean rows as the silver table and quarantined rows with their rules; both fully replaced.

    Returns every row, read back from the two written tables.
    """
    columns = [c for c in result.columns if c not in ("quarantined", "failed_rules")]
    result = result.persist()
    try:
        result.where(~F.col("quarantined")).select(*columns).write.mode("overwrite").parquet(silver_dir)
        result.where(F.col("quarantined")).write.mode("overwrite").parquet(quarantine_dir)
    finally:
        result.unpersist()
    spark = result.sparkSession
    clean = spark.read.parquet(silver_dir).select(*columns, F.lit(False).alias("quarantined"),
                                                  F.array().cast("array<string>").alias("failed_rules"))
    return clean.unionByName(spark.read.parquet(quarantine_dir).select(*columns, "quarantined", "failed_rules"))


def _silver_job(spark: SparkSession, name: str, result: DataFrame, out_dir: str | None) -> DataFrame:
    root = out_dir or fresh_dir(spark, f"silver_{name}")
    return write_silver(result, f"{root}/silver", f"{root}/quarantine")


def medallion_silver_customers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleanse customers into a silver table and a quarantine table."""
    return _silver_job(spark, "customers", silver_customers(read_table(spark, base_dir, "dim_clientes", True)), out_dir)


def medallion_silver_branches(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleanse branches into a silver table and a quarantine table."""
    return _silver_job(spark, "branches", silver_branches(read_table(spark, base_dir, "dim_sucursales", True)),
                       out_dir)


def medallion_silver_transactions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleanse transactions into a silver table and a quarantine table."""
    result = silver_transactions(read_table(spark, base_dir, "fact_transacciones", True),
                                 read_table(spark, base_dir, "dim_clientes"))
    return _silver_job(spark, "transactions", result, out_dir)


def medallion_silver_loans(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleanse loans into a silver table and a quarantine table."""
    return _silver_job(spark, "loans", silver_loans(read_table(spark, base_dir, "fact_cartera_creditos", True)),
                       out_dir)


def medallion_silver_kpis(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleanse daily KPIs into a silver table and a quarantine table."""
    result = silver_kpis(read_table(spark, base_dir, "fact_kpis_diarios", True),
                         read_table(spark, base_dir, "dim_paises"))
    return _silver_job(spark, "kpis", result, out_dir)


# ---------------------------------------------------------------- gold

GOLD_KEYS = ["month", "country_code", "segment", "channel"]


def gold_activity(clean_tx: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """Approved count and exact amount by month, customer country, segment and channel.

    Transactions are summed per customer first, so the join to customers moves
    one row per customer, month and channel.
    """
    approved = clean_tx.where(F.col("status") == APPROVED).withColumn("month", month_start("transaction_date"))
    per = approved.groupBy("customer_id", "month", "channel").agg(
        F.count(F.lit(1)).alias("_n"), money_sum("amount").alias("_a"))
    joined = per.join(clean_customers.select("customer_id", "country_code", "segment"), "customer_id")
    return joined.groupBy(*GOLD_KEYS).agg(F.sum("_n").alias("transactions"),
                                          F.sum("_a").cast("decimal(38,2)").alias("amount"))


def _clean(result: DataFrame) -> DataFrame:
    return result.where(~F.col("quarantined")).drop("quarantined", "failed_rules")


def write_gold(gold: DataFrame, months: DataFrame, gold_dir: str) -> None:
    """Replace the gold rows of ``months``."""
    replace_partitions(gold, "month", months, gold_dir)


def read_gold(spark: SparkSession, gold_dir: str) -> DataFrame:
    g = read_partitions(spark, gold_dir)
    return g.select(F.col("month").cast("date").alias("month"), "country_code", "segment", "channel",
                    "transactions", "amount")


def medallion_gold_activity(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build silver customers and transactions, then overwrite the gold activity table from them."""
    root = out_dir or fresh_dir(spark, "gold")
    write_silver(silver_customers(read_table(spark, base_dir, "dim_clientes", True)),
                 f"{root}/silver_customers", f"{root}/quarantine_customers")
    write_silver(silver_transactions(read_table(spark, base_dir, "fact_transacciones", True),
                                     read_table(spark, base_dir, "dim_clientes")),
                 f"{root}/silver_transactions", f"{root}/quarantine_transactions")
    gold = gold_activity(spark.read.parquet(f"{root}/silver_transactions"), spark.read.parquet(
        f"{root}/silver_customers"))
    months = spark.read.parquet(f"{root}/silver_transactions").select(month_start("transaction_date").alias("month"))
    if path_exists(spark, f"{root}/gold"):
        months = months.unionByName(read_gold(spark, f"{root}/gold").select("month"))
    write_gold(gold, months, f"{root}/gold")
    return read_gold(spark, f"{root}/gold")


def refresh_gold(spark: SparkSession, transactions: DataFrame, customers: DataFrame, gold_dir: str,
                 batch: DataFrame, changed_customers: DataFrame | None = None) -> DataFrame:
    """Recompute the gold rows of the months a batch touches, from the whole source; other months stay.

    ``transactions`` is the whole source after the batch was added. Months of
    every transaction of a changed customer are recomputed too. The gold table
    is partitioned by month and written with dynamic partition overwrite, so a
    rerun rewrites the same months with the same rows.

    The rows of these months are stored first, as cleansing reads them several
    times. Files without a date between the first and the last month are skipped.
    """
    months = batch.where(F.col("transaction_date").isNotNull()).select(month_start("transaction_date").alias("month"))
    if changed_customers is not None:
        months = months.unionByName(transactions.join(changed_customers.select("customer_id").distinct(),
                                                      "customer_id", "left_semi")
                                    .where(F.col("transaction_date").isNotNull())
                                    .select(month_start("transaction_date").alias("month")))
    months = materialize(months.distinct(), "gold_months")
    first, last = months.agg(F.min("month"), F.add_months(F.max("month"), 1)).first()
    near = (F.col("transaction_date") >= F.lit(first)) & (F.col("transaction_date") < F.lit(last))
    scoped = materialize(with_row_id(transactions).where(near).withColumn("_m", month_start("transaction_date")).join(
        F.broadcast(months.withColumnRenamed("month", "_m")), "_m", "left_semi").drop("_m"), "gold_source")
    clean_tx = _clean(silver_transactions(scoped, customers))
    clean_customers = _clean(silver_customers(with_row_id(customers)))
    write_gold(gold_activity(clean_tx, clean_customers), months, gold_dir)
    return read_gold(spark, gold_dir)


_SILVER_CUSTOMERS_SQL = """
SELECT customer_id, country_code,
  CASE lower(segment) WHEN 'retail' THEN 'Retail' WHEN 'pyme' THEN 'PYME' WHEN 'corporativo' THEN 'Corporativo'
    WHEN 'premium' THEN 'Premium' ELSE segment END AS segment
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY acquisition_date, customer_name) AS rn
      FROM dim_clientes
      WHERE country_code IS NOT NULL AND acquisition_date <= DATE '2026-04-30'
        AND credit_score BETWEEN 300 AND 850 AND lower(segment) IN ('retail', 'pyme', 'corporativo', 'premium'))
WHERE rn = 1
"""

MEDALLION_GOLD_ACTIVITY_SQL = f"""
WITH t AS (
  SELECT DISTINCT ON (transaction_id) * FROM fact_transacciones
  WHERE transaction_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM dim_clientes)
    AND amount >= 0 AND NOT (amount = 0 AND status = 'Aprobada')
    AND nfc_normalize(transaction_type) IN ('Débito', 'Crédito', 'Transferencia', 'Pago')
    AND channel IN ('Sucursal', 'App', 'ATM', 'Web', 'Corresponsal')
    AND product IN ('Cuenta_Ahorros', 'Cuenta_Corriente', 'Tarjeta_Credito', 'Deposito_Plazo')
    AND status IN ('Aprobada', 'Rechazada', 'Pendiente')),
c AS ({_SILVER_CUSTOMERS_SQL})
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, c.country_code, c.segment, t.channel,
  COUNT(*) AS transactions, CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS amount
FROM t JOIN c USING (customer_id) WHERE t.status = 'Aprobada' GROUP BY 1, 2, 3, 4
"""


# ---------------------------------------------------------------- nightly load

def nightly_load(spark: SparkSession, source: DataFrame, target_dir: str, reject_dir: str,
                 dates: list[dt.date] | None = None) -> DataFrame:
    """Replace the target days in ``dates`` with the source rows of those days; None means all days of source and target.

    A day without source rows ends up empty. Other days are untouched and a rerun
    changes nothing. Rows without a date go to the reject table.
    """
    source.where(F.col("transaction_date").isNull()).write.mode("overwrite").parquet(reject_dir)
    rows = source.where(F.col("transaction_date").isNotNull())
    if dates is not None:
        rows = rows.where(F.col("transaction_date").isin(*dates))
        days = spark.createDataFrame([(d,) for d in dates], "transaction_date date")
    else:
        days = rows.select("transaction_date")
        if path_exists(spark, target_dir):
            days = days.unionByName(read_partitions(spark, target_dir).select(F.col("transaction_date").cast("date")))
    replace_partitions(rows, "transaction_date", days, target_dir)
    target = read_partitions(spark, target_dir)
    return target.select(*[F.col(c).cast("date").alias(c) if c == "transaction_date" else F.col(c)
                           for c in TX_COLUMNS])


def nightly_load_transactions(spark: SparkSession, base_dir: str, target_dir: str | None = None,
                              months_per_batch: int = 4) -> DataFrame:
    """Load every dated transaction into the day-partitioned target in batches of whole months."""
    root = target_dir or fresh_dir(spark, "nightly")
    source = read_table(spark, base_dir, "fact_transacciones")
    dated = source.select("transaction_date")
    if path_exists(spark, f"{root}/target"):
        dated = dated.unionByName(read_partitions(spark, f"{root}/target").select(F.col("transaction_date").cast("date")))
    months = [r[0] for r in dated.where(F.col("transaction_date").isNotNull())
              .select(month_start("transaction_date").alias("m")).distinct().orderBy("m").collect()]
    result = None
    for i in range(0, len(months), months_per_batch):
        days = [m + dt.timedelta(k) for m in months[i:i + months_per_batch] for k in range(31)
                if (m + dt.timedelta(k)).month == m.month]
        result = nightly_load(spark, source, f"{root}/target", f"{root}/rejects", days)
    return result if result is not None else source.limit(0)


NIGHTLY_LOAD_TRANSACTIONS_SQL = "SELECT * FROM fact_transacciones WHERE transaction_date IS NOT NULL"


def _silver_sql(table: str, columns: list[str], rules: list[tuple[str, str]], dup_rule: str, partition: str,
                order: str, passing_only: bool = True, clean: dict[str, str] | None = None, extra: str = "") -> str:
    flags = ", ".join(f"COALESCE({cond}, false) AS r_{name}" for name, cond in rules)
    passing = " AND ".join(f"NOT r_{name}" for name, _ in rules) if passing_only else "true"
    listed = ", ".join(f"CASE WHEN r_{name} THEN '{name}' END" for name, _ in rules)
    values = ", ".join(f"CASE WHEN q THEN {c} ELSE {clean[c]} END AS {c}" if clean and c in clean else c
                       for c in columns)
    return f"""
WITH b AS (SELECT *, {flags} FROM {table} {extra}),
p AS (SELECT *, {passing} AS pass FROM b),
d AS (SELECT *, pass AND row_number() OVER (PARTITION BY pass, {partition} ORDER BY {order}) > 1 AS r_dup FROM p),
f AS (SELECT *, list_filter([{listed}, CASE WHEN r_dup THEN '{dup_rule}' END], lambda x: x IS NOT NULL) AS failed_rules FROM d),
q AS (SELECT *, len(failed_rules) > 0 AS q FROM f)
SELECT {values}, q AS quarantined, failed_rules FROM q
"""


_SEG = ("CASE lower(segment) WHEN 'retail' THEN 'Retail' WHEN 'pyme' THEN 'PYME' WHEN 'corporativo' THEN 'Corporativo' "
        "WHEN 'premium' THEN 'Premium' ELSE segment END")
MEDALLION_SILVER_CUSTOMERS_SQL = _silver_sql(
    "dim_clientes", SCHEMAS["dim_clientes"].fieldNames(),
    [("customer_null_country", "country_code IS NULL"), ("future_acquisition", "acquisition_date > DATE '2026-04-30'"),
     ("score_range", "credit_score IS NULL OR credit_score < 300 OR credit_score > 850"),
     ("segment_domain", f"{_SEG} NOT IN ('Retail', 'PYME', 'Corporativo', 'Premium')")],
    "duplicate_customer", "customer_id", "acquisition_date, customer_name", clean={"segment": _SEG})

_BT = ("CASE lower(branch_type) WHEN 'sucursal' THEN 'Sucursal' WHEN 'agencia' THEN 'Agencia' WHEN 'corresponsal' "
       "THEN 'Corresponsal' WHEN 'digital' THEN 'Digital' ELSE branch_type END")
MEDALLION_SILVER_BRANCHES_SQL = _silver_sql(
    "dim_sucursales", SCHEMAS["dim_sucursales"].fieldNames(),
    [("branch_null_country", "country_code IS NULL"),
     ("branch_type_domain", f"{_BT} NOT IN ('Sucursal', 'Agencia', 'Corresponsal', 'Digital')")],
    "duplicate_branch", "branch_id", "branch_name", clean={"branch_type": _BT})

MEDALLION_SILVER_TRANSACTIONS_SQL = _silver_sql(
    "fact_transacciones", TX_COLUMNS,
    [("null_tx_date", "transaction_date IS NULL"),
     ("orphan_customer", "customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim_clientes "
                         "WHERE customer_id IS NOT NULL)"),
     ("negative_amount", "amount < 0"), ("zero_approved", "amount = 0 AND status = 'Aprobada'"),
     ("domain", "NOT (nfc_normalize(transaction_type) IN ('Débito', 'Crédito', 'Transferencia', 'Pago') "
                "AND channel IN ('Sucursal', 'App', 'ATM', 'Web', 'Corresponsal') AND product IN "
                "('Cuenta_Ahorros', 'Cuenta_Corriente', 'Tarjeta_Credito', 'Deposito_Plazo') "
                "AND status IN ('Aprobada', 'Rechazada', 'Pendiente'))")],
    "repeated_row", "transaction_id", "transaction_id",
    clean={"transaction_type": "nfc_normalize(transaction_type)", "currency": "upper(trim(currency))"})

_DPD = ("CASE WHEN days_past_due < 0 THEN dpd_bucket WHEN days_past_due = 0 THEN 'Al_Dia' WHEN days_past_due <= 30 "
        "THEN '1-30' WHEN days_past_due <= 60 THEN '31-60' WHEN days_past_due <= 90 THEN '61-90' "
        "WHEN days_past_due > 90 THEN 'Mayor_90' ELSE dpd_bucket END")
MEDALLION_SILVER_LOANS_SQL = _silver_sql(
    "fact_cartera_creditos", SCHEMAS["fact_cartera_creditos"].fieldNames(),
    [("negative_dpd", "days_past_due < 0"), ("maturity_order", "maturity_date < disbursement_date"),
     ("excess_balance", "outstanding_balance > 1.2 * original_amount"),
     ("null_rate", "interest_rate IS NULL OR isnan(interest_rate)")],
    "repeated_row", "loan_id", "loan_id", passing_only=False, clean={"dpd_bucket": _DPD})

MEDALLION_SILVER_KPIS_SQL = _silver_sql(
    "fact_kpis_diarios", SCHEMAS["fact_kpis_diarios"].fieldNames(),
    [("unknown_country", "country_code IS NULL OR country_code NOT IN (SELECT country_code FROM dim_paises)"),
     ("npl_range", "npl_ratio > 1 OR isnan(npl_ratio)"),
     ("zero_portfolio", "total_portfolio = 0 AND new_disbursements > 0"),
     ("growth_sentinel", "yoy_portfolio_growth = 999.99")],
    "repeated_day", "kpi_date, country_code", "total_portfolio DESC")
