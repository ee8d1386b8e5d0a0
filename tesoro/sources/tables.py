"""Declared schemas of the banking tables and their scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DateType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampType)

S, D, L, DT, TS = StringType(), DoubleType(), LongType(), DateType(), TimestampType()


def _schema(*fields) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


RANGE = _schema(("lo", D), ("hi", D))

SCHEMAS: dict[str, StructType] = {
    "dim_paises": _schema(("country_code", S), ("country_name", S), ("cities", ArrayType(S)),
                          ("lat_range", RANGE), ("lon_range", RANGE), ("branches", L),
                          ("base_portfolio_musd", D), ("amount_multiplier", D), ("base_npl", D)),
    "dim_clientes": _schema(("customer_id", S), ("customer_name", S), ("segment", S), ("country_code", S),
                            ("country_name", S), ("city", S), ("credit_score", L), ("risk_profile", S),
                            ("kyc_status", S), ("acquisition_date", DT), ("relationship_manager", S)),
    "dim_sucursales": _schema(("branch_id", S), ("branch_name", S), ("city", S), ("country_code", S),
                              ("country_name", S), ("branch_type", S), ("region", S), ("latitude", D),
                              ("longitude", D)),
    "fact_transacciones": _schema(("transaction_id", S), ("customer_id", S), ("branch_id", S),
                                  ("transaction_date", DT), ("amount", D), ("transaction_type", S),
                                  ("channel", S), ("product", S), ("currency", S), ("status", S)),
    "fact_cartera_creditos": _schema(("loan_id", S), ("customer_id", S), ("product_type", S),
                                     ("disbursement_date", DT), ("maturity_date", DT), ("original_amount", D),
                                     ("outstanding_balance", D), ("monthly_payment", D), ("days_past_due", L),
                                     ("dpd_bucket", S), ("status", S), ("interest_rate", D), ("country_code", S)),
    "fact_kpis_diarios": _schema(("kpi_date", DT), ("country_code", S), ("country_name", S),
                                 ("total_portfolio", D), ("npl_ratio", D), ("new_disbursements", D),
                                 ("collections", D), ("provision_expense", D), ("active_customers", L),
                                 ("new_customers", L), ("yoy_portfolio_growth", D)),
    "core_movimientos": _schema(("movement_seq", L), ("transaction_id", S), ("customer_id", S),
                                ("posting_ts", TS), ("amount", D), ("currency", S), ("status", S), ("op", S),
                                ("narrative", S), ("batch_id", L), ("ingested_at", TS)),
    "permisos_pais": _schema(("principal", S), ("role", S), ("country_code", S), ("granted_at", TS),
                             ("revoked_at", TS)),
    "dim_ciudades": _schema(("city", S), ("country_code", S), ("latitude", D), ("longitude", D)),
}
SCHEMAS["fact_cartera_anterior"] = SCHEMAS["fact_cartera_creditos"]

# The five published tables of the data set, in build order.
PUBLISHED = ["dim_clientes", "dim_sucursales", "fact_transacciones", "fact_cartera_creditos", "fact_kpis_diarios"]

ROW_ID = "_row_id"


def country_table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Country settings from Python rows, typed with the declared ``dim_paises`` schema.

    A row is (code, name, cities, (lat lo, lat hi), (lon lo, lon hi), planned branches,
    base portfolio in USD millions, amount multiplier, base NPL ratio).
    """
    return spark.createDataFrame(rows, SCHEMAS["dim_paises"])


def conform_schema(df: DataFrame, name: str) -> DataFrame:
    """Reorder and cast a DataFrame's columns to the declared schema of table ``name``."""
    return df.to(SCHEMAS[name])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, row_ids: bool = False) -> DataFrame:
    """Scan one table. With ``row_ids`` each row gets a stable identity (see ``with_row_id``)."""
    df = spark.read.parquet(table_path(base_dir, name))
    return with_row_id(df) if row_ids else df


FILE_ROWS_BITS = 40


def _normal_path(path: str) -> str:
    from urllib.parse import unquote
    path = unquote(path)
    return "file:/" + path[len("file:"):].lstrip("/") if path.startswith("file:") else path


def with_row_id(scan: DataFrame) -> DataFrame:
    """Add ``_row_id``, a unique bigint per row of a DataFrame read directly from Parquet files.

    The id is (ordinal of the file among the sorted input files) * 2^40 + the
    row's index in its file. It tells exact repeated rows apart and does not
    depend on how the scan is split into partitions. A single input file needs
    no lookup; several files look their ordinal up in a broadcast list bounded
    by the number of files.
    """
    if ROW_ID in scan.columns:
        return scan
    files = sorted(_normal_path(f) for f in scan.inputFiles())
    index = F.col("_metadata.row_index")
    cols = [F.col(c) for c in scan.columns]
    if len(files) <= 1:
        return scan.select(*cols, index.alias(ROW_ID))
    spark = scan.sparkSession
    ordinals = F.broadcast(spark.createDataFrame(list(enumerate(files)), "_ord bigint, _path string"))
    path = F.col("_metadata.file_path")
    normal = F.url_decode(path)
    normal = F.when(normal.startswith("file:"), F.concat(F.lit("file:/"), F.regexp_replace(
        F.substring(normal, 6, 100000), "^/+", ""))).otherwise(normal)
    tagged = scan.select(*cols, normal.alias("_path"), index.alias("_idx"))
    joined = tagged.join(ordinals, "_path", "left")
    rid = F.col("_ord") * F.lit(1 << FILE_ROWS_BITS) + F.col("_idx")
    return joined.select(*cols, rid.alias(ROW_ID))
