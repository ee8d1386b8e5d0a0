"""Current state of the core-banking postings and its incremental upkeep.

The state table holds one row per transaction_id: the version with the greatest
movement_seq, with reversals kept as tombstones (op 'D') so that a late,
older version can never bring a reversed transaction back. It is partitioned
by the UTC posting day. Merging a batch rewrites only the days the batch
touches, with dynamic partition overwrite, and the merge rule (greatest
movement_seq wins) makes a repeated or resumed batch change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ..functions.dates import utc_date
from ..session import materialize, path_exists
from ..sources.tables import SCHEMAS
from .partitions import read_partitions, replace_partitions

VERSION_FIELDS = ["customer_id", "posting_ts", "amount", "currency", "status", "narrative", "op", "batch_id"]
STATE_COLUMNS = ["transaction_id", "customer_id", "posting_ts", "amount", "currency", "status", "narrative", "op",
                 "last_movement_seq", "last_batch_id", "posting_day"]
STATE_SCHEMA = StructType([StructField("posting_day", DateType()) if c == "posting_day"
                           else StructField(c, SCHEMAS["core_movimientos"][c.removeprefix("last_")].dataType) for c in STATE_COLUMNS])
OUTPUT_COLUMNS = ["transaction_id", "customer_id", "posting_ts", "amount", "currency", "status", "narrative",
                  "last_movement_seq", "last_batch_id"]


def latest_versions(movements: DataFrame) -> DataFrame:
    """Per transaction_id the version with the greatest movement_seq, tombstones included."""
    v = movements.groupBy("transaction_id").agg(
        F.max(F.struct("movement_seq", *VERSION_FIELDS)).alias("_v"))
    return v.select("transaction_id", *[F.col(f"_v.{c}").alias(c) for c in VERSION_FIELDS[:-1]],
                    F.col("_v.movement_seq").alias("last_movement_seq"), F.col("_v.batch_id").alias("last_batch_id"),
                    utc_date("_v.posting_ts").alias("posting_day"))


def current_state(movements: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """The live transactions: latest versions that are not reversals.

    With ``fields`` only those version fields are carried, so the scan reads
    only the columns a caller needs.
    """
    if fields is None:
        return latest_versions(movements).where(F.col("op") != "D").select(*OUTPUT_COLUMNS, "posting_day")
    keep = list(dict.fromkeys(["posting_ts", "op", *fields]))
    v = movements.groupBy("transaction_id").agg(F.max(F.struct("movement_seq", *keep)).alias("_v"))
    live = v.where(F.col("_v.op") != "D")
    return live.select("transaction_id", *[F.col(f"_v.{c}").alias(c) for c in fields],
                       utc_date("_v.posting_ts").alias("posting_day"))


def merge_into_state(spark: SparkSession, movements: DataFrame, state_dir: str, track_moved: bool = True,
                     journal: str | None = None) -> DataFrame:
    """Merge postings into the state table; returns the posting days that were rewritten.

    The days a merge rewrites are the posting days of the incoming versions
    and, with ``track_moved``, the days where those transactions were stored
    before; finding those reads the state's transaction_id column. A source
    whose postings never change day can turn it off, so a merge reads only the
    partitions of its own days.

    ``journal`` is a folder for the list of days, written before the state
    changes. A merge repeated after a failure finds there the days that it can no
    longer see in the state.
    """
    incoming = materialize(latest_versions(movements).select(*STATE_COLUMNS), "incoming_postings")
    days = incoming.select("posting_day").distinct()
    merged, old = incoming, None
    if path_exists(spark, state_dir):
        existing = read_partitions(spark, state_dir, incoming.schema)
        if track_moved:
            days = days.unionByName(existing.join(incoming.select("transaction_id"), "transaction_id", "left_semi")
                                    .select("posting_day"))
        old = existing
    if journal is not None and path_exists(spark, f"{journal}/_SUCCESS"):
        days = days.unionByName(spark.read.schema(days.schema).parquet(journal))
    days = materialize(days.distinct(), "touched_days")
    if journal is not None and not path_exists(spark, f"{journal}/_SUCCESS"):
        days.write.mode("overwrite").parquet(journal)
    if old is not None:
        winners = old.join(F.broadcast(days), "posting_day", "left_semi").unionByName(incoming).groupBy("transaction_id").agg(
            F.max(F.struct("last_movement_seq", *[c for c in STATE_COLUMNS if c not in ("transaction_id", "last_movement_seq")]))
            .alias("_v"))
        merged = winners.select("transaction_id", *[F.col(f"_v.{c}").alias(c) for c in STATE_COLUMNS[1:]])
    replace_partitions(merged, "posting_day", days, state_dir)
    return days


def read_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The live rows of a state table."""
    return read_partitions(spark, state_dir, STATE_SCHEMA).where(F.col("op") != "D").select(*OUTPUT_COLUMNS, "posting_day")
