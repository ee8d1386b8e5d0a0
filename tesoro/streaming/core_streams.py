"""Streaming jobs over core-banking posting files: bronze with replay removal, daily totals, AML alerts.

The feed is a folder of Parquet files read with the declared extract schema.
Each micro-batch is applied with ``foreachBatch`` as an idempotent partition
rewrite: the rows a batch touches are recomputed from what is already stored
plus the new rows and written with dynamic partition overwrite. A batch that
is replayed after a failure, or a restart from the checkpoint, therefore
writes the same partitions again and neither loses nor doubles rows. No
streaming state store is needed, so late rows are never dropped by a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import APPROVED
from ..functions.money import money_sum
from ..operators.current_state import merge_into_state, read_state
from ..operators.partitions import read_partitions, replace_partitions
from ..plans.aml import REPORTING_THRESHOLD, structuring_alerts
from ..session import materialize, path_exists
from ..sources.tables import SCHEMAS

CORE_SCHEMA = SCHEMAS["core_movimientos"]
CORE_COLUMNS = CORE_SCHEMA.fieldNames()


def core_feed(spark: SparkSession, source_dir: str, files_per_trigger: int = 4) -> DataFrame:
    """The posting feed as a stream, in file arrival order."""
    return (spark.readStream.schema(CORE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source_dir))


def _run(stream: DataFrame, handler, checkpoint_dir: str) -> None:
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_core_bronze(spark: SparkSession, source_dir: str, bronze_dir: str, checkpoint_dir: str,
                    files_per_trigger: int = 4) -> None:
    """Append the feed to a bronze table partitioned by batch_id, keeping one row per movement_seq.

    Replays are exact copies, so they share their batch_id: each micro-batch
    rewrites the batch_id partitions it touches from their stored rows plus the
    new ones, without duplicates.
    """
    def handle(batch: DataFrame, epoch_id: int) -> None:
        incoming = materialize(batch.select(*CORE_COLUMNS), "incoming_movements")
        touched = incoming.select("batch_id").distinct()
        merged = incoming
        if path_exists(spark, bronze_dir):
            stored = read_partitions(spark, bronze_dir, CORE_SCHEMA).join(F.broadcast(touched), "batch_id", "left_semi")
            merged = stored.select(*CORE_COLUMNS).unionByName(incoming)
        replace_partitions(merged.dropDuplicates(["movement_seq"]), "batch_id", touched, bronze_dir)

    _run(core_feed(spark, source_dir, files_per_trigger), handle, checkpoint_dir)


def read_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return read_partitions(spark, bronze_dir, CORE_SCHEMA).select(*CORE_COLUMNS)


def run_daily_posting_totals(spark: SparkSession, source_dir: str, state_dir: str, totals_dir: str,
                             checkpoint_dir: str, files_per_trigger: int = 4) -> None:
    """Keep daily totals of approved live postings correct as late rows, updates and reversals arrive.

    Each micro-batch is merged into the current-state table; the posting days
    it rewrote are then totalled again from that state and replaced in the
    totals table.
    """
    def handle(batch: DataFrame, epoch_id: int) -> None:
        days = merge_into_state(spark, batch.select(*CORE_COLUMNS), state_dir, journal=f"{state_dir}_touched/{epoch_id}")
        live = read_state(spark, state_dir).join(F.broadcast(days), "posting_day", "left_semi")
        totals = live.where(F.col("status") == APPROVED).groupBy("posting_day").agg(
            F.count(F.lit(1)).alias("postings"), money_sum("amount").alias("amount"))
        replace_partitions(totals.withColumnRenamed("posting_day", "day"), "day", days.withColumnRenamed("posting_day", "day"),
                           totals_dir)

    _run(core_feed(spark, source_dir, files_per_trigger), handle, checkpoint_dir)


def read_daily_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    return read_partitions(spark, totals_dir).select(F.col("day").cast("date").alias("day"), "postings", "amount")


def run_structuring_alerts(spark: SparkSession, source_dir: str, state_dir: str, alerts_dir: str,
                           checkpoint_dir: str, window_days: int = 7, files_per_trigger: int = 4) -> None:
    """Structuring alerts over the current state, revised as late or changed postings arrive.

    A posting on day d can change the windows ending on d .. d+6, so those
    window-end days are recomputed from the state rows of the days they cover
    and replaced in the alerts table.
    """
    def handle(batch: DataFrame, epoch_id: int) -> None:
        days = merge_into_state(spark, batch.select(*CORE_COLUMNS), state_dir, journal=f"{state_dir}_touched/{epoch_id}")
        ends = days.select(F.explode(F.sequence(F.col("posting_day"), F.date_add("posting_day", window_days - 1)))
                           .alias("window_end")).distinct()
        covered = ends.select(F.explode(F.sequence(F.date_sub("window_end", window_days - 1), F.col("window_end")))
                              .alias("posting_day")).distinct()
        live = read_state(spark, state_dir).join(F.broadcast(covered), "posting_day", "left_semi")
        eligible = live.where((F.col("status") == APPROVED) & (F.col("amount") > 0)
                              & (F.col("amount") < REPORTING_THRESHOLD))
        alerts = structuring_alerts(eligible, day="posting_day", window_days=window_days).join(
            F.broadcast(ends), "window_end", "left_semi").select(
            "customer_id", "window_end", F.col("transactions").alias("postings"), "total")
        replace_partitions(alerts, "window_end", ends, alerts_dir)

    _run(core_feed(spark, source_dir, files_per_trigger), handle, checkpoint_dir)


def read_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    return read_partitions(spark, alerts_dir).select(
        "customer_id", F.col("window_end").cast("date").alias("window_end"), "postings", "total")
