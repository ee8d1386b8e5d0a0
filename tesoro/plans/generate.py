"""Generate the banking tables from country settings as distributed Spark jobs.

Every random choice is a seeded draw keyed on the entity (see
``functions.draws``), so output does not depend on partitioning and the same
seed gives the same rows. Tables are built clean; defects are planted after
(``plans.defects``).
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import (ACTIVE_DAYS_PER_30, AMOUNT_SIGMA, AS_OF, BASE_AMOUNT, BRANCH_TYPE_WEIGHTS, BRANCH_TYPES,
                      BUCKET_DAYS, BUCKET_STATUS, BUCKET_WEIGHTS_BY_RISK, CHANNEL_WEIGHTS, CHANNELS, CURRENCY,
                      CUSTOMER_SINCE, CUSTOMER_SPAN_DAYS, DEFAULT_ACTIVE_DAYS, DEFAULT_BASE_AMOUNT, DEFAULT_MULTIPLIER,
                      DEFAULT_RISK, ID_PREFIX, KPI_END, KPI_START, KYC_STATUSES, KYC_WEIGHTS, LOAN_AMOUNT_RANGE,
                      LOAN_PRODUCT_WEIGHTS, LOAN_PRODUCTS, LOAN_RATE_RANGE, LOAN_SINCE, LOAN_SPAN_DAYS, LOAN_TERMS,
                      LOAN_UNIT_USD, MANAGERS, MONTH_FACTORS, PRODUCTS, REGIONS, RISK_PROFILES, RISK_SCORE_RANGE,
                      RISK_WEIGHTS, SEED, SEGMENT_WEIGHTS, SEGMENTS, TRANSACTION_TYPES, TX_CUSTOMER_SAMPLE, TX_END,
                      TX_START, TX_STATUS_WEIGHTS, TX_STATUSES)
from ..functions.classify import BUCKETS
from ..functions.dates import lit_date
from ..functions.draws import (TWO_52, conditional_choice, lognormal_amount, lookup_default, random_date,
                               seeded_uniform, standard_normal, uniform_choice, uniform_range, weighted_choice)
from ..functions.money import round_half_up
from ..functions.schedule import gated_growth, loan_balance, loan_maturity, loan_payment, seasonal_trend
from ..operators.broadcast import bounded_broadcast
from ..operators.dedup import random_pick_join, resolve_customers
from ..operators.expand import expand_entities
from ..operators.sampling import bernoulli_fanout, sample_rows
from ..session import fresh_dir
from ..sources.tables import PUBLISHED, ROW_ID, SCHEMAS, read_table
from .dataset import count_tables
from .defects import inject_defects

CUSTOMERS_PER_COUNTRY = 300


def _map(mapping: dict) -> Column:
    def v(x):
        if isinstance(x, (list, tuple)):
            return F.array(*[F.lit(i) for i in x])
        return F.lit(x)
    return F.create_map(*[c for k, x in mapping.items() for c in (F.lit(k), v(x))])


def _lookup(mapping: dict, key: Column) -> Column:
    return F.try_element_at(_map(mapping), key)


def _customer_count(per_country: int | dict[str, int]) -> Column:
    """One number for all countries, or each country's own; countries that the mapping lacks get the default."""
    if isinstance(per_country, dict):
        return lookup_default(F.col("country_code"), per_country, CUSTOMERS_PER_COUNTRY) if per_country \
            else F.lit(CUSTOMERS_PER_COUNTRY)
    return F.lit(per_country)


def _countries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "dim_paises")


# ---------------------------------------------------------------- entity expansion and draws

def expand_country_entities(countries: DataFrame, count_col: str) -> DataFrame:
    return expand_entities(countries, "country_code", count_col)


def expand_entities_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per planned branch of each country, with its index in the country and a global index."""
    return expand_country_entities(_countries(spark, base_dir), "branches")


EXPAND_ENTITIES_SQL = """
WITH g AS (SELECT country_code, GREATEST(branches, 0) AS n,
             COALESCE(SUM(GREATEST(branches, 0)) OVER (ORDER BY country_code ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
           FROM dim_paises)
SELECT country_code, CAST(i AS BIGINT) AS index_in_group, CAST(off + i AS BIGINT) AS global_index
FROM g, generate_series(1, n) t(i) WHERE n > 0
"""


def seeded_draws(spark: SparkSession, base_dir: str, seed: int = SEED, stream: str = "segment") -> DataFrame:
    """A repeatable uniform per distinct customer_id from a seed and a stream name."""
    ids = read_table(spark, base_dir, "dim_clientes").select("customer_id").where(
        F.col("customer_id").isNotNull()).distinct()
    return ids.withColumn("u", seeded_uniform(seed, stream, "customer_id"))


SEEDED_DRAWS_SQL = f"""
SELECT customer_id,
  (CAST(('0x' || substr(md5('42|segment|' || customer_id), 1, 13)) AS BIGINT) + 0.5) / {TWO_52} AS u
FROM (SELECT DISTINCT customer_id FROM dim_clientes WHERE customer_id IS NOT NULL)
"""


def sample_exact(spark: SparkSession, base_dir: str, n: int = 1000, seed: int = SEED) -> DataFrame:
    """Exactly min(n, eligible) approved transactions, without replacement and repeatable for a seed."""
    tx = read_table(spark, base_dir, "fact_transacciones", row_ids=True)
    return sample_rows(tx, n, seed, ROW_ID, "sample_exact", F.col("status") == "Aprobada").drop(ROW_ID)


# ---------------------------------------------------------------- customers and branches

def generate_customers(countries: DataFrame, per_country: int | dict[str, int] = CUSTOMERS_PER_COUNTRY,
                       seed: int = SEED) -> DataFrame:
    """A clean customer dimension with ``per_country`` customers per country, or each country's own number."""
    c = countries.select("country_code", "country_name", "cities", _customer_count(per_country).alias("_n"))
    keys = expand_entities(c, "country_code", "_n", keep=("country_name", "cities"))

    def u(stream: str) -> Column:
        return seeded_uniform(seed, f"customer.{stream}", "global_index")

    risk = weighted_choice(RISK_PROFILES, RISK_WEIGHTS, u("risk"))
    lo = _lookup({k: v[0] for k, v in RISK_SCORE_RANGE.items()}, F.col("risk_profile"))
    hi = _lookup({k: v[1] for k, v in RISK_SCORE_RANGE.items()}, F.col("risk_profile"))
    out = keys.withColumn("risk_profile", risk)
    return out.select(
        F.format_string(f"{ID_PREFIX}-%s-CLI-%06d", "country_code", "global_index").alias("customer_id"),
        F.format_string("Cliente %s %04d", "country_code", "index_in_group").alias("customer_name"),
        weighted_choice(SEGMENTS, SEGMENT_WEIGHTS, u("segment")).alias("segment"),
        "country_code", "country_name",
        uniform_choice("cities", u("city")).alias("city"),
        uniform_range(lo, hi, u("score"), integer=True).alias("credit_score"),
        "risk_profile",
        weighted_choice(KYC_STATUSES, KYC_WEIGHTS, u("kyc")).alias("kyc_status"),
        random_date(lit_date(CUSTOMER_SINCE), CUSTOMER_SPAN_DAYS, u("acquired")).alias("acquisition_date"),
        F.concat(uniform_choice(MANAGERS, u("manager")), F.lit(" ("), F.col("country_code"), F.lit(")"))
        .alias("relationship_manager"))


def gen_customers(spark: SparkSession, base_dir: str, per_country: int | dict[str, int] = CUSTOMERS_PER_COUNTRY,
                  seed: int = SEED) -> DataFrame:
    """A clean customer dimension from the country settings."""
    return generate_customers(_countries(spark, base_dir), per_country, seed)


def generate_branches(countries: DataFrame, seed: int = SEED) -> DataFrame:
    """The planned number of branches per country with type, region and a point inside the country."""
    keys = expand_entities(countries, "country_code", "branches",
                           keep=("country_name", "cities", "lat_range", "lon_range"))

    def u(stream: str) -> Column:
        return seeded_uniform(seed, f"branch.{stream}", "global_index")

    def coord(rng: str, stream: str) -> Column:
        lo, hi = F.col(f"{rng}.lo"), F.col(f"{rng}.hi")
        return F.least(round_half_up(lo + u(stream) * (hi - lo), 6), hi - F.lit(1e-6))

    out = keys.withColumn("city", uniform_choice("cities", u("city")))
    return out.select(
        F.format_string("SUC-%s-%04d", "country_code", "global_index").alias("branch_id"),
        F.concat(F.lit(f"{ID_PREFIX} "), F.col("city"), F.lit(" #"), F.col("index_in_group").cast("string"))
        .alias("branch_name"),
        "city", "country_code", "country_name",
        weighted_choice(BRANCH_TYPES, BRANCH_TYPE_WEIGHTS, u("type")).alias("branch_type"),
        uniform_choice(REGIONS, u("region")).alias("region"),
        coord("lat_range", "lat").alias("latitude"), coord("lon_range", "lon").alias("longitude"))


def gen_branches(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """A clean branch dimension from the country settings."""
    return generate_branches(_countries(spark, base_dir), seed)


# ---------------------------------------------------------------- transactions

def generate_transactions(customers: DataFrame, branches: DataFrame, countries: DataFrame, seed: int = SEED,
                          sample: int = TX_CUSTOMER_SAMPLE, start: dt.date = TX_START,
                          end: dt.date = TX_END) -> DataFrame:
    """Daily account transactions of the ``sample`` smallest customer ids at branches of their country.

    Each customer-day is active with probability f/30 and then yields 1-3
    rows. Ids are numbered gap-free in customer, date order: per-customer
    counts give offsets (one row per sampled customer), rows are numbered
    within their customer.
    """
    ids = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    chosen = ids.orderBy("customer_id").limit(sample)
    attrs = resolve_customers(customers.join(chosen, "customer_id", "left_semi"), ["segment", "country_code"])
    mult = bounded_broadcast(countries.select(F.col("country_code").alias("_cc"), "amount_multiplier"))
    attrs = attrs.join(mult, attrs["country_code"] == mult["_cc"], "left").drop("_cc")
    attrs = attrs.select(
        "customer_id", "country_code",
        lookup_default(F.col("segment"), ACTIVE_DAYS_PER_30, DEFAULT_ACTIVE_DAYS).alias("_f"),
        (lookup_default(F.col("segment"), BASE_AMOUNT, DEFAULT_BASE_AMOUNT)
         * F.coalesce(F.col("amount_multiplier"), F.lit(DEFAULT_MULTIPLIER))).alias("_median"))

    # Branch pools: branches whose id carries the country code; otherwise the five smallest ids.
    ids_b = branches.select("branch_id").where(F.col("branch_id").isNotNull()).distinct()
    coded = ids_b.withColumn("_pool", F.regexp_extract("branch_id", r"^SUC-([A-Z]{2})-", 1)).where(
        (F.col("_pool") != "") & F.col("branch_id").contains(F.col("_pool")))
    fallback = ids_b.orderBy("branch_id").limit(5).withColumn("_pool", F.lit("*"))
    pools = coded.unionByName(fallback)
    pools = pools.withColumn("_pi", F.row_number().over(Window.partitionBy("_pool").orderBy("branch_id")) - 1)
    pools = bounded_broadcast(pools.withColumn("_ps", F.count(F.lit(1)).over(Window.partitionBy("_pool"))))
    sizes = pools.select("_pool", "_ps").distinct()
    attrs = attrs.join(sizes.select(F.col("_pool").alias("country_code"), F.lit(True).alias("_has")),
                       "country_code", "left")
    attrs = attrs.withColumn("_pool", F.when(F.col("_has"), F.col("country_code")).otherwise(F.lit("*")))
    attrs = attrs.join(sizes, "_pool").drop("_has")

    def u(stream: str, *keys) -> Column:
        return seeded_uniform(seed, f"tx.{stream}", "customer_id", "transaction_date", *keys)

    days = attrs.withColumn("transaction_date", F.explode(F.sequence(lit_date(start), lit_date(end))))
    rows = bernoulli_fanout(days, F.col("_f") / 30, u("active"), u("count"), max_repeat=3)
    z = standard_normal(u("z1", "_k"), u("z2", "_k"))
    rows = rows.withColumns({
        "amount": round_half_up(lognormal_amount(F.col("_median"), AMOUNT_SIGMA, z), 2),
        "_pi": F.floor(u("branch", "_k") * F.col("_ps")).cast("int"),
    })
    rows = rows.join(pools.select("_pool", "_pi", "branch_id"), ["_pool", "_pi"])
    per_customer = rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_cn"))
    before = Window.orderBy("customer_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_customer.withColumn("_off", F.coalesce(F.sum("_cn").over(before), F.lit(0))).drop("_cn")
    within = Window.partitionBy("customer_id").orderBy("transaction_date", "_k")
    rows = rows.join(offsets, "customer_id").withColumn("_seq", F.col("_off") + F.row_number().over(within))
    return rows.select(
        F.format_string("TX-%s-%08d", F.coalesce(F.col("country_code"), F.lit("XX")), "_seq").alias("transaction_id"),
        "customer_id", "branch_id", "transaction_date", "amount",
        uniform_choice(TRANSACTION_TYPES, u("type", "_k")).alias("transaction_type"),
        weighted_choice(CHANNELS, CHANNEL_WEIGHTS, u("channel", "_k")).alias("channel"),
        uniform_choice(PRODUCTS, u("product", "_k")).alias("product"),
        F.lit(CURRENCY).alias("currency"),
        weighted_choice(TX_STATUSES, TX_STATUS_WEIGHTS, u("status", "_k")).alias("status"))


def gen_transactions(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Simulated daily transactions of the first 600 customers over 2025-01-01 to 2026-04-30."""
    return generate_transactions(read_table(spark, base_dir, "dim_clientes"),
                                 read_table(spark, base_dir, "dim_sucursales"), _countries(spark, base_dir), seed)


# ---------------------------------------------------------------- loans

def generate_loans(customers: DataFrame, countries: DataFrame, seed: int = SEED, as_of: dt.date = AS_OF) -> DataFrame:
    """The loan portfolio snapshot: floor(base portfolio / 25,000) loans per country."""
    plan = countries.select("country_code", F.floor(F.col("base_portfolio_musd") * 1e6 / LOAN_UNIT_USD)
                            .cast("bigint").alias("_loans"))
    keys = expand_entities(plan, "country_code", "_loans")

    def u(stream: str) -> Column:
        return seeded_uniform(seed, f"loan.{stream}", "global_index")

    pool = customers.select("country_code", "customer_id").where(F.col("country_code").isNotNull())
    keys = random_pick_join(keys, pool, "country_code", u("borrower"), "customer_id",
                            fallback=F.format_string(f"{ID_PREFIX}-%s-CLI-%06d", "country_code", F.lit(1)))
    risk = resolve_customers(customers, ["risk_profile"]).withColumnRenamed("risk_profile", "_risk")
    loans = keys.join(risk, "customer_id", "left")

    product = weighted_choice(LOAN_PRODUCTS, LOAN_PRODUCT_WEIGHTS, u("product"))
    loans = loans.withColumn("product_type", product)
    p = F.col("product_type")
    term = uniform_choice(_lookup(LOAN_TERMS, p), u("term"))
    amount_lo = _lookup({k: v[0] for k, v in LOAN_AMOUNT_RANGE.items()}, p)
    amount_hi = _lookup({k: v[1] for k, v in LOAN_AMOUNT_RANGE.items()}, p)
    rate_lo = _lookup({k: v[0] for k, v in LOAN_RATE_RANGE.items()}, p)
    rate_hi = _lookup({k: v[1] for k, v in LOAN_RATE_RANGE.items()}, p)
    loans = loans.withColumns({
        "_term": term,
        "disbursement_date": random_date(lit_date(LOAN_SINCE), LOAN_SPAN_DAYS, u("disbursed")),
        "original_amount": round_half_up(uniform_range(amount_lo, amount_hi, u("amount")), 2),
        "interest_rate": round_half_up(uniform_range(rate_lo, rate_hi, u("rate")), 4),
        "dpd_bucket": conditional_choice(F.col("_risk"), BUCKETS, BUCKET_WEIGHTS_BY_RISK, u("bucket"), DEFAULT_RISK),
    })
    k = uniform_range(0.8, 1.2, u("paydown"))
    k2 = uniform_range(1.0, 1.05, u("payment"))
    days_lo = _lookup({b: d[0] for b, d in BUCKET_DAYS.items()}, F.col("dpd_bucket"))
    days_hi = _lookup({b: d[1] for b, d in BUCKET_DAYS.items()}, F.col("dpd_bucket"))
    return loans.select(
        F.format_string(f"{ID_PREFIX}-%s-%s-%06d", "country_code", F.upper(F.substring(p, 1, 3)), "global_index")
        .alias("loan_id"),
        "customer_id", "product_type", "disbursement_date",
        loan_maturity(F.col("disbursement_date"), F.col("_term")).alias("maturity_date"),
        "original_amount",
        round_half_up(loan_balance(F.col("original_amount"), F.col("disbursement_date"), F.col("_term"),
                                   lit_date(as_of), k), 2).alias("outstanding_balance"),
        round_half_up(loan_payment(F.col("original_amount"), F.col("_term"), k2), 2).alias("monthly_payment"),
        uniform_range(days_lo, days_hi, u("days"), integer=True).alias("days_past_due"),
        "dpd_bucket", _lookup(BUCKET_STATUS, F.col("dpd_bucket")).alias("status"),
        "interest_rate", "country_code")


def gen_loans(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Simulated loan portfolio snapshot at 2026-04-30 over the given customers."""
    return generate_loans(read_table(spark, base_dir, "dim_clientes"), _countries(spark, base_dir), seed)


# ---------------------------------------------------------------- daily KPIs

def generate_daily_kpis(countries: DataFrame, seed: int = SEED, customers_per_country: int | dict[str, int] = CUSTOMERS_PER_COUNTRY,
                        start: dt.date = KPI_START, end: dt.date = KPI_END) -> DataFrame:
    """Daily country KPIs: trend and seasonality, NPL ratio, flows, customers and growth."""
    rows = countries.select("country_code", "country_name", "base_portfolio_musd", "base_npl",
                            F.explode(F.sequence(lit_date(start), lit_date(end))).alias("kpi_date"))

    def u(stream: str) -> Column:
        return seeded_uniform(seed, f"kpi.{stream}", "country_code", "kpi_date")

    def normal(stream: str) -> Column:
        return standard_normal(u(stream + ".1"), u(stream + ".2"))

    factor = F.element_at(F.array(*[F.lit(f) for f in MONTH_FACTORS]), F.month("kpi_date"))
    rows = rows.withColumns({
        "_f": factor,
        "total_portfolio": round_half_up(seasonal_trend(F.col("base_portfolio_musd") * 1e6, F.col("kpi_date"),
                                                        lit_date(start), MONTH_FACTORS,
                                                        1 + 0.03 * normal("portfolio")), 2),
        "npl_ratio": round_half_up(F.greatest(F.lit(0.005), F.col("base_npl") + 0.003 * normal("npl")), 4),
    })
    pf = F.col("total_portfolio")
    return rows.select(
        "kpi_date", "country_code", "country_name", "total_portfolio", "npl_ratio",
        round_half_up(pf * uniform_range(0.008, 0.025, u("disbursed")) * F.col("_f"), 2).alias("new_disbursements"),
        round_half_up(pf * uniform_range(0.005, 0.015, u("collected")), 2).alias("collections"),
        round_half_up(pf * F.col("npl_ratio") * uniform_range(0.15, 0.30, u("provision")), 2).alias("provision_expense"),
        F.floor(_customer_count(customers_per_country) * uniform_range(0.75, 0.95, u("active"))).cast("bigint")
        .alias("active_customers"),
        F.floor(u("new") * 8).cast("bigint").alias("new_customers"),
        gated_growth(F.col("kpi_date"), round_half_up(0.04 + 0.02 * normal("growth"), 4)).alias("yoy_portfolio_growth"))


def gen_daily_kpis(spark: SparkSession, base_dir: str, seed: int = SEED,
                   customers_per_country: int | dict[str, int] = CUSTOMERS_PER_COUNTRY) -> DataFrame:
    """Simulated daily KPIs per country from 2024-01-01 to 2026-04-30."""
    return generate_daily_kpis(_countries(spark, base_dir), seed, customers_per_country)


# ---------------------------------------------------------------- publishing

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def publish(spark: SparkSession, tables: dict[str, DataFrame], namespace: str, location: str) -> DataFrame:
    """Overwrite each table in ``namespace`` (created if absent) and count it back from the catalog.

    ``namespace`` is a schema of the current catalog or ``catalog.schema``; the catalog must exist.
    """
    levels = namespace.split(".")
    if len(levels) > 2:
        raise ValueError(f"not a schema or catalog.schema: {namespace!r}")
    for name in (*levels, *tables):
        if not _IDENTIFIER.match(name):
            raise ValueError(f"not a plain identifier: {name!r}")
    if "'" in location:
        raise ValueError("location may not contain a quote")
    namespace = ".".join(f"`{level}`" for level in levels)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location}'")
    for name, df in tables.items():
        df.write.mode("overwrite").format("parquet").saveAsTable(f"{namespace}.{name}")
    return count_tables({name: spark.table(f"{namespace}.{name}") for name in tables})


def publish_tables(spark: SparkSession, base_dir: str, namespace: str = "banca",
                   location: str | None = None) -> DataFrame:
    """Publish the five banking tables into a namespace by full overwrite and report their row counts."""
    tables = {t: read_table(spark, base_dir, t) for t in PUBLISHED}
    return publish(spark, tables, namespace, location or fresh_dir(spark, f"warehouse_{namespace}"))


PUBLISH_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in PUBLISHED)


def build_dataset(spark: SparkSession, countries: DataFrame, seed: int = SEED,
                  per_country: int | dict[str, int] = CUSTOMERS_PER_COUNTRY) -> tuple[dict[str, DataFrame], DataFrame]:
    """Generate the five tables, plant the defects and return (tables, ledger).

    By design both facts read the already corrupted customers,
    while transactions draw branches from the branch ids before corruption.
    Each intermediate is written to the work folder, which keeps every stage's
    plan short and its input fixed.
    """
    root = fresh_dir(spark, "build")

    def stage(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    countries = stage(countries, "countries")
    clean_customers = stage(generate_customers(countries, per_country, seed), "clean_customers")
    clean_branches = stage(generate_branches(countries, seed), "clean_branches")
    ledgers = []

    def dirty(df: DataFrame, table: str, key: Column) -> DataFrame:
        planted, ledger = inject_defects(df.withColumn(ROW_ID, key), table, seed)
        ledgers.append(ledger)
        return stage(planted.drop(ROW_ID, "planted"), table)

    customers = dirty(clean_customers, "dim_clientes", F.col("customer_id"))
    branches = dirty(clean_branches, "dim_sucursales", F.col("branch_id"))
    tx = stage(generate_transactions(customers, clean_branches, countries, seed), "clean_transactions")
    loans = stage(generate_loans(customers, countries, seed), "clean_loans")
    kpis = stage(generate_daily_kpis(countries, seed, per_country), "clean_kpis")
    tables = {
        "dim_clientes": customers,
        "dim_sucursales": branches,
        "fact_transacciones": dirty(tx, "fact_transacciones", F.col("transaction_id")),
        "fact_cartera_creditos": dirty(loans, "fact_cartera_creditos", F.col("loan_id")),
        "fact_kpis_diarios": dirty(kpis, "fact_kpis_diarios",
                                   F.concat_ws("|", F.col("country_code"), F.col("kpi_date").cast("string"))),
    }
    ledger = ledgers[0]
    for led in ledgers[1:]:
        ledger = ledger.unionByName(led)
    ledger.write.mode("overwrite").parquet(f"{root}/ledger")
    tables = {name: df.select(*SCHEMAS[name].fieldNames()) for name, df in tables.items()}
    return tables, spark.read.parquet(f"{root}/ledger")


def build_banking_dataset(spark: SparkSession, base_dir: str, namespace: str = "banca_build",
                          seed: int = SEED) -> DataFrame:
    """Build the five tables from the country settings, plant defects, publish them and count the rows."""
    tables, _ = build_dataset(spark, _countries(spark, base_dir), seed)
    return publish(spark, tables, namespace, fresh_dir(spark, f"warehouse_{namespace}"))
