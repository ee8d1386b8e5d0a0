"""First-row-per-key lookups and duplicate handling.

Winners are chosen with a grouped ``min`` over a struct of the ordering columns
followed by the payload. It is an aggregate, so Spark combines it map-side and a
key held by many rows never has to sit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import BRANCH_TYPES
from ..functions.classify import restore_case

CUSTOMER_ATTRS = ["customer_name", "segment", "country_code", "country_name", "city", "credit_score",
                  "risk_profile", "kyc_status", "acquisition_date", "relationship_manager"]
#: Transactions that one task compares with each other, on average; they take about 200 MB.
TASK_ROWS = 500_000


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  payload: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the smallest by ``order`` (ascending), ties broken by the payload."""
    keys = list(keys)
    order = list(order)
    payload = [c for c in (payload if payload is not None else df.columns) if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + payload]).alias("_w")
    return df.groupBy(*keys).agg(F.min(packed).alias("_w")).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order + payload])


def resolve_customers(customers: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One attribute row per customer_id: earliest acquisition_date, then smallest customer_name."""
    wanted = list(columns) if columns is not None else CUSTOMER_ATTRS
    payload = [c for c in CUSTOMER_ATTRS if c not in ("acquisition_date", "customer_name")]
    resolved = first_per_key(customers.select("customer_id", *CUSTOMER_ATTRS), ["customer_id"],
                             ["acquisition_date", "customer_name"], payload)
    return resolved.select("customer_id", *[c for c in wanted if c != "customer_id"])


def resolve_branches(branches: DataFrame) -> DataFrame:
    """One row per branch_id: the smallest branch_name; branch type case restored."""
    resolved = first_per_key(branches, ["branch_id"], ["branch_name"])
    return resolved.withColumn("branch_type", restore_case("branch_type", BRANCH_TYPES))


def distinct_transactions(tx: DataFrame, columns: Sequence[str], task_rows: int = TASK_ROWS) -> DataFrame:
    """One row per transaction_id, keeping only ``columns``.

    The transaction table promises that rows sharing a transaction_id are exact
    copies, so a distinct over the kept columns is one row per id. It plans as
    a hash aggregate on the columns, and filters on them are pushed below it.

    Ids hardly repeat, so nothing is gained by a distinct in each scanning task, which would hold all of the
    task's rows in memory. Rows are dealt out by id first, over all shuffle partitions whatever their size,
    or over more where a task would get over ``task_rows`` rows. Counting an unfiltered table reads only its files' footers.
    """
    cols = list(dict.fromkeys(["transaction_id", *columns]))
    partitions = max(int(tx.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-tx.count() // task_rows))
    return tx.select(*cols).repartition(partitions, "transaction_id").distinct()


def random_pick_join(facts: DataFrame, pool: DataFrame, group: str, u, value: str, fallback=None) -> DataFrame:
    """Give each fact row a uniformly chosen ``value`` from the pool rows of its group, with replacement.

    The pool is numbered densely per group (without holding a group in one
    task); each fact picks index floor(u * pool size) and takes it with an
    equi-join on (group, index). Groups with an empty pool get ``fallback``.
    """
    from pyspark.sql import Column
    from .expand import dense_index

    numbered = dense_index(pool.select(group, value).where(F.col(value).isNotNull()).distinct(), [group], value)
    sizes = numbered.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    picked = facts.join(sizes, group, "left").withColumn("_idx", F.floor(u * F.col("_size")).cast("bigint"))
    picked = picked.join(numbered.select(group, "_idx", value), [group, "_idx"], "left").drop("_idx", "_size")
    if fallback is not None:
        fb = fallback if isinstance(fallback, Column) else F.lit(fallback)
        picked = picked.withColumn(value, F.coalesce(F.col(value), fb))
    return picked
