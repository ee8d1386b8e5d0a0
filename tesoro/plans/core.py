"""Core-banking posting extract: validation, merge into current state, reconciliation and arrival lags."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import APPROVED
from ..functions.dates import date_spine, lit_date, utc_date, yyyymmdd
from ..functions.money import TOTAL, money, money_sum
from ..operators.dedup import distinct_transactions
from ..operators.current_state import OUTPUT_COLUMNS, current_state, merge_into_state, read_state
from ..operators.matching import match_one_to_one
from ..operators.version_history import merge_into_history, read_history
from ..session import fresh_dir, materialize, path_exists, work_root
from ..sources.tables import ROW_ID, SCHEMAS, read_table

CORE_COLUMNS = SCHEMAS["core_movimientos"].fieldNames()
REQUIRED = ["movement_seq", "transaction_id", "customer_id", "posting_ts", "amount", "status", "op", "batch_id",
            "ingested_at"]
VALID_OPS = ["I", "U", "D"]
VALID_STATUSES = ["Aprobada", "Rechazada", "Pendiente"]
WINDOW_START, WINDOW_END = dt.date(2026, 1, 1), dt.date(2026, 4, 30)
AMOUNT_TOLERANCE = 0.005


def validate_movements(core: DataFrame) -> DataFrame:
    """Flag extract rows that break its rules; exact repeats after the first copy fail ``replay``.

    ``core`` must carry the row id of ``read_table(..., row_ids=True)``; the
    copy with the smallest row id passes. Copies are found by movement_seq and
    a 64-bit hash of all columns, so grouping and the join back use two longs
    instead of every column. Copies are identical, so which one passes does not
    change the output.
    """
    c = F.col
    missing = F.concat(*(c(k).isNull().cast("string") for k in CORE_COLUMNS))  # the hash itself passes over NULLs
    keyed = core.withColumn("_h", F.xxhash64(missing, *CORE_COLUMNS))
    first = (keyed.groupBy(F.col("movement_seq").alias("_f_seq"), F.col("_h").alias("_f_h"))
             .agg(F.min(ROW_ID).alias("_first")))
    joined = keyed.join(first, c("movement_seq").eqNullSafe(c("_f_seq")) & (c("_h") == c("_f_h"))).select(
        *CORE_COLUMNS, F.col(ROW_ID).alias("_me"), "_first")
    rules = [
        ("missing_field", F.greatest(*[c(k).isNull() for k in REQUIRED])),
        ("bad_op", ~c("op").isin(*VALID_OPS)),
        ("bad_status", ~c("status").isin(*VALID_STATUSES)),
        ("batch_date", c("batch_id") != yyyymmdd(utc_date("ingested_at"))),
        ("time_order", c("ingested_at") < c("posting_ts")),
        ("bad_amount", F.isnan("amount") | (c("amount") <= 0)),
        ("replay", c("_me") != c("_first")),
    ]
    failed = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
                      lambda x: x.isNotNull())
    out = joined.select(*CORE_COLUMNS, failed.alias("failed_rules"))
    return out.select(*CORE_COLUMNS, (F.size("failed_rules") == 0).alias("valid"), "failed_rules")


def validate_core_extract(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate posting batches on arrival: failing rows go to ``quarantine``, valid rows pass on to ``valid``.

    Both are tables in ``out_dir``; the result holds the rows of both.
    """
    root = out_dir or fresh_dir(spark, "core_extract")
    checked = materialize(validate_movements(read_table(spark, base_dir, "core_movimientos", row_ids=True)), "checked_postings")
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(f"{root}/quarantine")
    checked.where("valid").select(*CORE_COLUMNS).write.mode("overwrite").parquet(f"{root}/valid")
    return checked


_CORE_COLS_SQL = ", ".join(CORE_COLUMNS)
VALIDATE_CORE_EXTRACT_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY {_CORE_COLS_SQL}) AS copy FROM core_movimientos),
f AS (SELECT {_CORE_COLS_SQL}, list_filter([
    CASE WHEN {" OR ".join(f"{k} IS NULL" for k in REQUIRED)} THEN 'missing_field' END,
    CASE WHEN op NOT IN ('I', 'U', 'D') THEN 'bad_op' END,
    CASE WHEN status NOT IN ('Aprobada', 'Rechazada', 'Pendiente') THEN 'bad_status' END,
    CASE WHEN batch_id <> CAST(strftime(ingested_at AT TIME ZONE 'UTC', '%Y%m%d') AS BIGINT) THEN 'batch_date' END,
    CASE WHEN ingested_at < posting_ts THEN 'time_order' END,
    CASE WHEN isnan(amount) OR amount <= 0 THEN 'bad_amount' END,
    CASE WHEN copy > 1 THEN 'replay' END], lambda x: x IS NOT NULL) AS failed_rules FROM r)
SELECT {_CORE_COLS_SQL}, len(failed_rules) = 0 AS valid, failed_rules FROM f
"""


def _progress_dir(state_dir: str) -> str:
    return state_dir.rstrip("/") + "_progress"


def batch_contents(movements: DataFrame) -> DataFrame:
    """(batch_id, rows, content): what has been delivered of each batch, as a count and an order-free checksum."""
    return movements.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"),
                                             F.sum(F.xxhash64(*CORE_COLUMNS).cast("decimal(20,0)")).cast("string").alias("content"))


def apply_batches(spark: SparkSession, movements: DataFrame, table_dir: str, batches_per_merge: int,
                  merge: Callable[[SparkSession, DataFrame, str], object]) -> None:
    """Give posting batches to ``merge`` in ascending batch_id, to be added to the table in ``table_dir``.

    A batch is skipped if it was merged before with the same rows, so a stopped run resumes where it left off. A
    batch of which more has arrived since is merged again, and one that arrives after later ones is still applied;
    merging rows twice changes nothing. A merge may take several batches at once: the winning version is the same.
    """
    seen, todo = _progress_dir(table_dir), batch_contents(movements)
    if path_exists(spark, seen):
        done = spark.read.schema(todo.schema).parquet(seen)
        todo = todo.join(done, [todo[c].eqNullSafe(done[c]) for c in todo.columns], "left_anti")
    batches = todo.orderBy("batch_id").collect()
    if not batches and not path_exists(spark, table_dir):
        merge(spark, movements, table_dir)
    for i in range(0, len(batches), max(1, batches_per_merge)):
        chunk = batches[i:i + max(1, batches_per_merge)]
        own = F.col("batch_id").isin(*(r["batch_id"] for r in chunk if r["batch_id"] is not None))
        unnamed = any(r["batch_id"] is None for r in chunk)
        merge(spark, movements.where(own | F.col("batch_id").isNull() if unnamed else own), table_dir)
        spark.createDataFrame(chunk, todo.schema).write.mode("append").parquet(seen)


def merge_core_batches(spark: SparkSession, movements: DataFrame, state_dir: str,
                       batches_per_merge: int = 1) -> DataFrame:
    """Apply posting batches to the current-state table, as ``apply_batches`` does, and return its live rows."""
    apply_batches(spark, movements, state_dir, batches_per_merge, merge_into_state)
    return read_state(spark, state_dir).select(*OUTPUT_COLUMNS)


def merge_core_movements(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                         batches_per_merge: int = 48) -> DataFrame:
    """Upsert the extract's batches into a current-state table, one row per live transaction."""
    work_root(spark)
    movements = read_table(spark, base_dir, "core_movimientos")
    return merge_core_batches(spark, movements, state_dir or fresh_dir(spark, "core_state"), batches_per_merge)


CURRENT_STATE_SQL = """
  SELECT transaction_id, arg_max_null(customer_id, movement_seq) AS customer_id, arg_max_null(posting_ts, movement_seq) AS posting_ts,
    arg_max_null(amount, movement_seq) AS amount, arg_max_null(currency, movement_seq) AS currency,
    arg_max_null(status, movement_seq) AS status, arg_max_null(narrative, movement_seq) AS narrative,
    MAX(movement_seq) AS last_movement_seq, arg_max_null(batch_id, movement_seq) AS last_batch_id,
    arg_max_null(op, movement_seq) AS op
  FROM core_movimientos GROUP BY transaction_id
"""

MERGE_CORE_MOVEMENTS_SQL = f"""
SELECT transaction_id, customer_id, posting_ts, amount, currency, status, narrative, last_movement_seq, last_batch_id
FROM ({CURRENT_STATE_SQL}) WHERE op <> 'D'
"""


def state_by_batch(accepted: DataFrame, batches: DataFrame) -> DataFrame:
    """(batch_id, state_rows, approved_amount) of the current state after each batch, held ones included.

    A batch changes the state by the transactions whose latest version it brings. Only these changes are added up, so no
    earlier state is built again.
    """
    latest = accepted.groupBy("transaction_id", "batch_id").agg(F.max(F.struct("movement_seq", "op", "status", money("amount").alias("amount"))).alias("v"))
    so_far = Window.partitionBy("transaction_id").orderBy("batch_id")
    moves = latest.withColumn("now", F.max("v").over(so_far)).withColumn("then", F.lag("now").over(so_far))
    live = lambda v: F.coalesce((F.col(f"{v}.op") != "D").cast("long"), F.lit(0))
    approved = lambda v: F.coalesce(F.when((F.col(f"{v}.op") != "D") & (F.col(f"{v}.status") == APPROVED), F.col(f"{v}.amount")), F.lit(0)).cast(TOTAL)
    change = moves.groupBy("batch_id").agg(F.sum(live("now") - live("then")).alias("rows"), F.sum(approved("now") - approved("then")).alias("amount"))
    upto = Window.orderBy("batch_id")  # one row per nightly batch
    return batches.join(change, "batch_id", "left").select(
        "batch_id", F.coalesce(F.sum("rows").over(upto), F.lit(0)).alias("state_rows"),
        F.coalesce(F.sum("amount").over(upto), F.lit(0)).cast(TOTAL).alias("approved_amount"))


def nightly_core_close(spark: SparkSession, base_dir: str, out_dir: str | None = None, max_failed: float = 0.02,
                       batches_per_merge: int = 48) -> DataFrame:
    """Check every posting batch, hold back bad ones, merge the rest and report the state reached after each night.

    ``out_dir`` receives ``state``, the current-state table; ``quarantine``, the failing rows of accepted batches; and
    ``held``, the batches of which more than ``max_failed`` of the rows fail, whole. A rerun goes on where the last run
    stopped and changes nothing that is done.
    """
    root = out_dir or fresh_dir(spark, "core_close")
    checked = materialize(validate_movements(read_table(spark, base_dir, "core_movimientos", row_ids=True)), "checked_postings")
    report = checked.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("valid")).alias("failed"))
    report = materialize(report.withColumn("accepted", F.col("failed") / F.col("rows") <= max_failed), "batch_report")
    of = lambda accepted: checked.join(F.broadcast(report.where(F.col("accepted") == accepted).select("batch_id")), "batch_id", "left_semi")
    of(False).write.mode("overwrite").parquet(f"{root}/held")
    of(True).where(~F.col("valid")).write.mode("overwrite").parquet(f"{root}/quarantine")
    good = of(True).where("valid").select(*CORE_COLUMNS)
    apply_batches(spark, good, f"{root}/state", batches_per_merge, merge_into_state)
    return report.join(state_by_batch(good, report.select("batch_id")), "batch_id").select(
        "batch_id", "rows", "failed", "accepted", "state_rows", "approved_amount")


NIGHTLY_CORE_CLOSE_SQL = f"""
WITH c AS ({VALIDATE_CORE_EXTRACT_SQL}),
b AS (SELECT batch_id, COUNT(*) AS rows, COUNT(*) FILTER (NOT valid) AS failed, COUNT(*) FILTER (NOT valid) / COUNT(*) <= 0.02 AS accepted
      FROM c GROUP BY 1),
s AS (
  SELECT b.batch_id, transaction_id, arg_max((op, status, CAST(amount AS DECIMAL(18,2))), movement_seq) AS v
  FROM b JOIN c ON c.batch_id <= b.batch_id AND c.valid AND c.batch_id IN (SELECT batch_id FROM b WHERE accepted) GROUP BY 1, 2),
t AS (SELECT batch_id, COUNT(*) AS n, SUM(v[3]) FILTER (v[2] = 'Aprobada') AS a FROM s WHERE v[1] <> 'D' GROUP BY 1)
SELECT b.*, COALESCE(n, 0) AS state_rows, CAST(COALESCE(a, 0) AS DECIMAL(38,2)) AS approved_amount FROM b LEFT JOIN t USING (batch_id)
"""


def core_posting_history(spark: SparkSession, base_dir: str, history_dir: str | None = None, batches_per_merge: int = 48) -> DataFrame:
    """Add the extract's batches to a history table that keeps every version of a posting and when it was the known one.

    Auditors restore any past state with ``operators.version_history.known_at``.
    """
    history_dir = history_dir or fresh_dir(spark, "core_history")
    apply_batches(spark, read_table(spark, base_dir, "core_movimientos"), history_dir, batches_per_merge, merge_into_history)
    return read_history(spark, history_dir)


CORE_POSTING_HISTORY_SQL = """
WITH v AS (
  SELECT *, row_number() OVER w AS version, MAX(ingested_at) OVER w AS known_from
  FROM (SELECT DISTINCT ON (movement_seq) * FROM core_movimientos) WINDOW w AS (PARTITION BY transaction_id ORDER BY movement_seq))
SELECT transaction_id, version, movement_seq, customer_id, posting_ts, amount, currency, status, op, narrative, batch_id, known_from,
  LEAD(known_from) OVER (PARTITION BY transaction_id ORDER BY movement_seq) AS known_to
FROM v
"""


def _warehouse_window(spark: SparkSession, base_dir: str, start: dt.date, end: dt.date) -> DataFrame:
    tx = read_table(spark, base_dir, "fact_transacciones").where(
        F.col("transaction_date").between(lit_date(start), lit_date(end)))
    return distinct_transactions(tx, ["customer_id", "transaction_date", "amount"])


def _core_window(spark: SparkSession, base_dir: str, start: dt.date, end: dt.date) -> DataFrame:
    state = current_state(read_table(spark, base_dir, "core_movimientos"), ["customer_id", "amount"])
    return state.where(F.col("posting_day").between(lit_date(start), lit_date(end)))


def reconcile_core_transactions(spark: SparkSession, base_dir: str, start: dt.date = WINDOW_START,
                                end: dt.date = WINDOW_END, tolerance: float = AMOUNT_TOLERANCE) -> DataFrame:
    """Warehouse transactions against the core current state, labelled per transaction."""
    left = _warehouse_window(spark, base_dir, start, end).select(
        "transaction_id", F.col("customer_id").alias("left_customer_id"), F.col("amount").alias("left_amount"))
    right = _core_window(spark, base_dir, start, end).select(
        "transaction_id", F.col("customer_id").alias("right_customer_id"), F.col("amount").alias("right_amount"))
    j = left.join(right, "transaction_id", "full")
    diff = F.col("left_amount") - F.col("right_amount")
    label = (F.when(F.col("right_amount").isNull() & F.col("right_customer_id").isNull(), "left_only")
             .when(F.col("left_amount").isNull() & F.col("left_customer_id").isNull(), "right_only")
             .when((F.col("left_customer_id") == F.col("right_customer_id")) & (F.abs(diff) <= tolerance), "matched")
             .otherwise("different"))
    return j.select("transaction_id", "left_customer_id", "right_customer_id", "left_amount", "right_amount",
                    diff.alias("difference"), label.alias("label"))


_LEFT_SQL = ("SELECT DISTINCT ON (transaction_id) transaction_id, customer_id, transaction_date, amount "
             "FROM fact_transacciones WHERE transaction_date BETWEEN DATE '2026-01-01' AND DATE '2026-04-30'")
_RIGHT_SQL = (f"SELECT *, CAST(posting_ts AT TIME ZONE 'UTC' AS DATE) AS day FROM ({CURRENT_STATE_SQL}) "
              "WHERE op <> 'D' AND CAST(posting_ts AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-04-30'")

RECONCILE_CORE_TRANSACTIONS_SQL = f"""
WITH l AS ({_LEFT_SQL}), r AS ({_RIGHT_SQL})
SELECT COALESCE(l.transaction_id, r.transaction_id) AS transaction_id, l.customer_id AS left_customer_id,
  r.customer_id AS right_customer_id, l.amount AS left_amount, r.amount AS right_amount,
  l.amount - r.amount AS difference,
  CASE WHEN r.transaction_id IS NULL THEN 'left_only' WHEN l.transaction_id IS NULL THEN 'right_only'
       WHEN l.customer_id = r.customer_id AND abs(l.amount - r.amount) <= 0.005 THEN 'matched' ELSE 'different' END AS label
FROM l FULL OUTER JOIN r ON l.transaction_id = r.transaction_id
"""


def match_core_postings(spark: SparkSession, base_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END,
                        max_days: int = 3, max_gap: float = 1.0) -> DataFrame:
    """Pair warehouse transactions with live core postings by customer, amount and date, as if they shared no id.

    Every transaction and posting of the window appears once, alone where nothing free is near enough. Ids only name
    the rows and break ties. An amount that is not a number matches nothing.
    """
    side = lambda df, day: df.select(F.col("transaction_id").alias("id"), F.col("customer_id").alias("party"), F.col(day).alias("day"),
                                     (money(F.nanvl("amount", F.lit(None).cast("double"))) * 100).cast("long").alias("cents"))
    matched = match_one_to_one(side(_warehouse_window(spark, base_dir, start, end), "transaction_date"),
                               side(_core_window(spark, base_dir, start, end), "posting_day"), max_days, round(max_gap * 100))
    return matched.select("left_id", "right_id", F.col("party").alias("customer_id"), "days_apart",
                          (F.col("cents_apart").cast("decimal(20,0)") / 100).cast(TOTAL).alias("amount_gap"))


def reconcile_daily_totals(spark: SparkSession, base_dir: str, start: dt.date = WINDOW_START,
                           end: dt.date = WINDOW_END, tolerance: float = AMOUNT_TOLERANCE) -> DataFrame:
    """Daily counts and exact amounts of the warehouse against the core current state, every day of the window."""
    left = _warehouse_window(spark, base_dir, start, end).groupBy(F.col("transaction_date").alias("day")).agg(
        F.count(F.lit(1)).alias("left_rows"), money_sum("amount").alias("left_amount"))
    right = _core_window(spark, base_dir, start, end).groupBy(F.col("posting_day").alias("day")).agg(
        F.count(F.lit(1)).alias("right_rows"), money_sum("amount").alias("right_amount"))
    days = date_spine(spark, start, end)
    j = days.join(left, "day", "left").join(right, "day", "left")
    zero = F.lit(0).cast("decimal(38,2)")
    out = j.select("day", F.coalesce("left_rows", F.lit(0)).cast("bigint").alias("left_rows"),
                   F.coalesce("right_rows", F.lit(0)).cast("bigint").alias("right_rows"),
                   F.coalesce("left_amount", zero).alias("left_amount"),
                   F.coalesce("right_amount", zero).alias("right_amount"))
    out = out.withColumn("amount_diff", (F.col("left_amount") - F.col("right_amount")).cast("decimal(38,2)"))
    return out.withColumn("matched", (F.col("left_rows") == F.col("right_rows"))
                          & (F.abs(F.col("amount_diff")) <= tolerance))


RECONCILE_DAILY_TOTALS_SQL = f"""
WITH l AS (SELECT transaction_date AS day, COUNT(*) AS n, SUM(CAST(amount AS DECIMAL(18,2))) AS a FROM ({_LEFT_SQL}) GROUP BY 1),
r AS (SELECT day, COUNT(*) AS n, SUM(CAST(amount AS DECIMAL(18,2))) AS a FROM ({_RIGHT_SQL}) GROUP BY 1),
d AS (SELECT CAST(g AS DATE) AS day FROM generate_series(DATE '2026-01-01', DATE '2026-04-30', INTERVAL 1 DAY) t(g)),
o AS (SELECT d.day, CAST(COALESCE(l.n, 0) AS BIGINT) AS left_rows, CAST(COALESCE(r.n, 0) AS BIGINT) AS right_rows,
        CAST(COALESCE(l.a, 0) AS DECIMAL(38,2)) AS left_amount, CAST(COALESCE(r.a, 0) AS DECIMAL(38,2)) AS right_amount
      FROM d LEFT JOIN l USING (day) LEFT JOIN r USING (day))
SELECT *, CAST(left_amount - right_amount AS DECIMAL(38,2)) AS amount_diff,
  left_rows = right_rows AND abs(left_amount - right_amount) <= 0.005 AS matched
FROM o
"""


def late_arrivals_report(spark: SparkSession, base_dir: str, late_after_days: int = 1) -> DataFrame:
    """Per nightly batch: rows, late rows, the greatest lag in days and the late share."""
    core = read_table(spark, base_dir, "core_movimientos").dropDuplicates(["movement_seq"])
    lagged = core.withColumn("_lag", F.datediff(utc_date("ingested_at"), utc_date("posting_ts")))
    out = lagged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("movements"), F.count_if(F.col("_lag") > late_after_days).alias("late"),
        F.max("_lag").cast("bigint").alias("max_lag_days"))
    return out.withColumn("late_share", F.col("late") / F.col("movements"))


LATE_ARRIVALS_REPORT_SQL = """
WITH c AS (SELECT DISTINCT ON (movement_seq) *,
             date_diff('day', CAST(posting_ts AT TIME ZONE 'UTC' AS DATE), CAST(ingested_at AT TIME ZONE 'UTC' AS DATE)) AS lag
           FROM core_movimientos)
SELECT batch_id, COUNT(*) AS movements, COUNT(*) FILTER (WHERE lag > 1) AS late, CAST(MAX(lag) AS BIGINT) AS max_lag_days,
  CAST(COUNT(*) FILTER (WHERE lag > 1) AS DOUBLE) / COUNT(*) AS late_share
FROM c GROUP BY batch_id
"""
