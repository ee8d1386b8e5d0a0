"""Column- and row-level security extracts, and an anonymous one.

The first two produce restricted copies for a reader; they do not stop a user who can
read the base tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import SEGMENTS
from ..functions.classify import restore_case
from ..operators.anonymity import k_groups
from ..operators.broadcast import bounded_broadcast
from ..operators.dedup import resolve_customers
from ..session import materialize
from ..sources.tables import read_table

FULL_ACCESS_ROLES = ("oficial_cumplimiento", "auditor_interno")
PARTIAL_ACCESS_ROLES = ("analista_riesgo",)
CUSTOMER_COLUMNS = ["customer_id", "customer_name", "segment", "country_code", "country_name", "city",
                    "credit_score", "risk_profile", "kyc_status", "acquisition_date", "relationship_manager"]


def hash_id(c) -> F.Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes; NULL stays NULL."""
    return F.sha2(F.col(c), 256)


def mask_customers(customers: DataFrame, role: str) -> DataFrame:
    """Hash identifiers and mask personal columns according to the reader's role."""
    if role in FULL_ACCESS_ROLES:
        return customers.select(*CUSTOMER_COLUMNS)
    if role in PARTIAL_ACCESS_ROLES:
        masked = {"customer_id": hash_id("customer_id"),
                  "customer_name": F.concat(F.substring("customer_name", 1, 1), F.lit("***"))}
    else:
        masked = {"customer_id": hash_id("customer_id"),
                  "customer_name": F.lit(None).cast("string"), "city": F.lit(None).cast("string"),
                  "credit_score": F.lit(None).cast("bigint"), "relationship_manager": F.lit(None).cast("string")}
    return customers.select(*[masked[c].alias(c) if c in masked else F.col(c) for c in CUSTOMER_COLUMNS])


def mask_columns(spark: SparkSession, base_dir: str, role: str = "analista_riesgo") -> DataFrame:
    """A customer extract masked for ``role``."""
    return mask_customers(read_table(spark, base_dir, "dim_clientes"), role)


MASK_COLUMNS_SQL = """
SELECT sha256(customer_id) AS customer_id, substr(customer_name, 1, 1) || '***' AS customer_name, segment, country_code,
  country_name, city, credit_score, risk_profile, kyc_status, acquisition_date, relationship_manager
FROM dim_clientes
"""

AS_OF_TS = dt.datetime(2026, 4, 30, 23, 59, 59, tzinfo=dt.timezone.utc)


def entitled_countries(entitlements: DataFrame, principal: str, as_of: dt.datetime = AS_OF_TS) -> DataFrame:
    """Country codes in force for a principal at ``as_of``."""
    ts = F.lit(as_of).cast("timestamp")
    return (entitlements.where((F.col("principal") == principal) & (F.col("granted_at") <= ts)
                               & (F.col("revoked_at").isNull() | (F.col("revoked_at") > ts))
                               & F.col("country_code").isNotNull())
            .select("country_code").distinct())


def filter_loans(loans: DataFrame, entitlements: DataFrame, principal: str, as_of: dt.datetime = AS_OF_TS) -> DataFrame:
    """Loans whose country is entitled to the principal; a semi join, so entitlements never repeat loans."""
    allowed = bounded_broadcast(entitled_countries(entitlements, principal, as_of))
    return loans.join(allowed, "country_code", "left_semi").select(*loans.columns)


def filter_rows(spark: SparkSession, base_dir: str, principal: str = "grp_analista_riesgo_05",
                as_of: dt.datetime = AS_OF_TS) -> DataFrame:
    """The loans a principal may see by the country entitlements in force."""
    return filter_loans(read_table(spark, base_dir, "fact_cartera_creditos"),
                        read_table(spark, base_dir, "permisos_pais"), principal, as_of)


FILTER_ROWS_SQL = """
SELECT * FROM fact_cartera_creditos
WHERE country_code IN (
  SELECT country_code FROM permisos_pais
  WHERE principal = 'grp_analista_riesgo_05' AND granted_at <= TIMESTAMPTZ '2026-04-30 23:59:59+00'
    AND (revoked_at IS NULL OR revoked_at > TIMESTAMPTZ '2026-04-30 23:59:59+00') AND country_code IS NOT NULL)
"""


def anonymize_customers(customers: DataFrame, k: int = 10, salt: str = "extract", **limits: int) -> DataFrame:
    """Customers with a salted key and, in place of their own traits, those of a group of at least ``k`` customers.

    Country, segment, credit score and acquisition date could single somebody out together, so only the group's
    countries, segments and ranges are given. With fewer than ``k`` customers there are no rows.
    """
    traits = ["credit_score", "acquired", "country_name", "segment"]
    own = resolve_customers(customers, ["country_name", "segment", "credit_score", "acquisition_date", "risk_profile", "kyc_status"])
    own = materialize(own.withColumns({"segment": restore_case("segment", SEGMENTS), "acquired": F.unix_date("acquisition_date").cast("long")}),
                      "single_customers")
    groups = materialize(k_groups(own, traits[:2], traits[2:], k, **limits), "customer_groups")
    day = lambda c: F.date_from_unix_date(c.cast("int"))
    shown = groups.groupBy("part", "number").agg(
        F.sort_array(F.collect_set("country_name")).alias("countries"), F.sort_array(F.collect_set("segment")).alias("segments"),
        F.min("credit_score").alias("score_min"), F.max("credit_score").alias("score_max"),
        day(F.min("acquired")).alias("acquired_min"), day(F.max("acquired")).alias("acquired_max"))
    return own.join(groups.join(shown, ["part", "number"]), traits).select(
        F.sha2(F.concat(F.lit(f"{salt}|"), "customer_id"), 256).alias("customer_key"), "countries", "segments", "score_min", "score_max",
        "acquired_min", "acquired_max", "risk_profile", "kyc_status")


def anonymous_customer_extract(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """A customer extract for outside analysts: at least ``k`` customers share every combination of identifying traits."""
    return anonymize_customers(read_table(spark, base_dir, "dim_clientes"), k)
