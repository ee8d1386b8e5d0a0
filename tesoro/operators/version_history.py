"""Every version of each core-banking posting, with the period in which it was the known one.

The history table is partitioned by the UTC posting day of each version. Adding postings works out the periods of their
transactions anew, from all versions seen so far, and rewrites only the days on which those transactions have versions.
So neither the order of deliveries nor their repetition matters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampType

from ..functions.dates import utc_date
from ..session import materialize, path_exists
from ..sources.tables import SCHEMAS
from .partitions import read_partitions, replace_partitions

POSTING_FIELDS = ["transaction_id", "movement_seq", "customer_id", "posting_ts", "amount", "currency", "status", "op", "narrative",
                  "batch_id", "ingested_at"]
STORED_SCHEMA = StructType([*(SCHEMAS["core_movimientos"][c] for c in POSTING_FIELDS), StructField("version", LongType()),
                            StructField("known_from", TimestampType()), StructField("known_to", TimestampType()),
                            StructField("posting_day", DateType())])
HISTORY_COLUMNS = ["transaction_id", "version", *POSTING_FIELDS[1:-1], "known_from", "known_to"]


def with_periods(movements: DataFrame) -> DataFrame:
    """One row per movement_seq with its version number and the period in which it was the known version.

    A version is known from its arrival on, or from that of an earlier version if that one arrived later. It is replaced when
    the next version becomes known.
    """
    single = movements.select(*POSTING_FIELDS).repartition("transaction_id").dropDuplicates(["transaction_id", "movement_seq"])
    order = Window.partitionBy("transaction_id").orderBy("movement_seq")
    known = single.withColumns({"version": F.row_number().over(order).cast("long"), "known_from": F.max("ingested_at").over(order)})
    return known.withColumns({"known_to": F.lead("known_from").over(order), "posting_day": utc_date("posting_ts")})


def merge_into_history(spark: SparkSession, movements: DataFrame, history_dir: str) -> None:
    """Add postings to the history table and close the versions that they replace."""
    incoming = materialize(movements.select(*POSTING_FIELDS), "incoming_versions")
    touched = incoming.select("transaction_id").distinct()
    days = incoming.select(utc_date("posting_ts").alias("posting_day"))
    kept = None
    if path_exists(spark, history_dir):
        stored = read_partitions(spark, history_dir, STORED_SCHEMA)
        days = days.unionByName(stored.select("transaction_id", "posting_day").join(touched, "transaction_id", "left_semi").select("posting_day"))
    days = materialize(days.distinct(), "touched_days")
    if path_exists(spark, history_dir):
        stored = stored.join(F.broadcast(days), "posting_day", "left_semi")  # one row per calendar day
        kept = stored.join(touched, "transaction_id", "left_anti")
        incoming = incoming.unionByName(stored.join(touched, "transaction_id", "left_semi").select(*POSTING_FIELDS))
    rows = with_periods(incoming).select(*STORED_SCHEMA.names)
    replace_partitions(rows if kept is None else rows.unionByName(kept.select(*STORED_SCHEMA.names)), "posting_day", days, history_dir)


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    return read_partitions(spark, history_dir, STORED_SCHEMA).select(*HISTORY_COLUMNS)


def known_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The live transactions as they were known at a moment: at most one version each, reversed ones left out."""
    at = F.lit(moment).cast("timestamp")
    return history.where((F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at)) & (F.col("op") != "D"))
