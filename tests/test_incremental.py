"""Merges, nightly loads, bronze ingestion, gold refresh and streaming: reruns and restarts change nothing."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tesoro.operators.current_state import current_state
from tesoro.operators.partitions import read_partitions
from tesoro.plans import core, medallion
from tesoro.sources.tables import SCHEMAS, read_table
from tesoro.streaming import core_streams as cs

UTC = dt.timezone.utc


def _new_dir():
    return tempfile.mkdtemp(prefix="tesoro-test-", dir="/tmp")


def _mv(seq, tx, op, status, amount, batch, posted=dt.datetime(2026, 1, 5, 10, tzinfo=UTC), ingested=None,
        customer="BANK-EC-CLI-000001", narrative="n"):
    ingested = ingested or dt.datetime(2026, 1, int(str(batch)[-2:]), 2, tzinfo=UTC)
    return (seq, tx, customer, posted, amount, "USD", status, op, narrative, batch, ingested)


# Made-up postings for the test: a pending posting later approved, one reversed, a late older version after
# the reversal, and an exact replay.
MOVES = [
    _mv(1, "T1", "I", "Pendiente", 50.0, 20260106),
    _mv(2, "T2", "I", "Aprobada", 7000.0, 20260106),
    _mv(3, "T3", "I", "Aprobada", 4000.0, 20260106, posted=dt.datetime(2026, 1, 6, 9, tzinfo=UTC)),
    _mv(4, "T1", "U", "Aprobada", 50.0, 20260108),
    _mv(5, "T2", "D", "Aprobada", 7000.0, 20260109),
    _mv(5, "T2", "D", "Aprobada", 7000.0, 20260109),
    _mv(6, "T4", "I", "Aprobada", 3000.0, 20260110, posted=dt.datetime(2026, 1, 7, 9, tzinfo=UTC)),
    _mv(7, "T5", "I", "Aprobada", 3500.0, 20260110, posted=dt.datetime(2026, 1, 8, 9, tzinfo=UTC)),
]


@pytest.fixture()
def moves(spark):
    return spark.createDataFrame(MOVES, SCHEMAS["core_movimientos"])


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_batch_by_batch_equals_rule_and_is_idempotent(spark, moves):
    expected = _rows(current_state(moves).drop("posting_day"))
    state = _new_dir() + "/state"
    one = _rows(core.merge_core_batches(spark, moves, state, batches_per_merge=1))
    assert one == expected and {r[0] for r in one} == {"T1", "T3", "T4", "T5"}
    again = _rows(core.merge_core_batches(spark, moves, state, batches_per_merge=1))
    assert again == expected
    other = _new_dir() + "/state"
    core.merge_core_batches(spark, moves.where(F.col("batch_id") <= 20260108), other)
    resumed = _rows(core.merge_core_batches(spark, moves, other, batches_per_merge=3))
    assert resumed == expected


def _land(spark, moves, landing, batches):
    moves.where(F.col("batch_id").isin(*batches)).coalesce(1).write.mode("append").parquet(landing)


def test_streams_survive_restart(spark, moves):
    root = _new_dir()
    landing = f"{root}/landing"
    _land(spark, moves, landing, [20260106, 20260108])
    runs = [
        lambda: cs.run_core_bronze(spark, landing, f"{root}/bronze", f"{root}/cp1"),
        lambda: cs.run_daily_posting_totals(spark, landing, f"{root}/s2", f"{root}/totals", f"{root}/cp2"),
        lambda: cs.run_structuring_alerts(spark, landing, f"{root}/s3", f"{root}/alerts", f"{root}/cp3"),
    ]
    for run in runs:
        run()
    _land(spark, moves, landing, [20260109, 20260110])
    for run in runs:
        run()
        run()
    bronze = cs.read_bronze(spark, f"{root}/bronze")
    assert bronze.count() == 7 and bronze.select("movement_seq").distinct().count() == 7
    totals = {r["day"]: (r["postings"], float(r["amount"])) for r in cs.read_daily_totals(spark, f"{root}/totals").collect()}
    assert totals == {dt.date(2026, 1, 5): (1, 50.0), dt.date(2026, 1, 6): (1, 4000.0),
                      dt.date(2026, 1, 7): (1, 3000.0), dt.date(2026, 1, 8): (1, 3500.0)}
    alerts = _rows(cs.read_alerts(spark, f"{root}/alerts"))
    assert [(a[1], a[2], float(a[3])) for a in alerts] == [(dt.date(2026, 1, 8), 4, 10550.0)]


def test_bronze_rejects_misfit_files_and_replaces_batches(spark, sf001):
    root = _new_dir()
    src = f"{root}/landing"
    tx = read_table(spark, sf001, "fact_transacciones").limit(100)
    tx.write.parquet(f"{src}/good")
    tx.withColumn("amount", F.col("amount").cast("string")).write.parquet(f"{src}/bad_type")
    tx.drop("currency").write.parquet(f"{src}/bad_columns")
    out = medallion.ingest_bronze(spark, src, f"{root}/bronze", 7, f"{root}/rejects")
    assert out.count() == 100 and out.where(~F.col("source_file").contains("/good/")).count() == 0
    assert read_partitions(spark, f"{root}/rejects").count() == 2
    medallion.ingest_bronze(spark, src, f"{root}/bronze", 7)
    medallion.ingest_bronze(spark, src, f"{root}/bronze", 8)
    counts = dict(read_partitions(spark, f"{root}/bronze").groupBy("batch_id").count().collect())
    assert counts == {7: 100, 8: 100}


def test_nightly_load_replaces_only_batch_days(spark, sf001):
    root = _new_dir()
    src = read_table(spark, sf001, "fact_transacciones")
    day_a, day_b = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
    medallion.nightly_load(spark, src, f"{root}/t", f"{root}/r", [day_a, day_b])
    changed = src.withColumn("amount", F.when(F.col("transaction_date") == day_b, F.lit(1.0)).otherwise(F.col("amount")))
    out = medallion.nightly_load(spark, changed, f"{root}/t", f"{root}/r", [day_b])
    a = out.where(F.col("transaction_date") == day_a)
    assert a.exceptAll(src.where(F.col("transaction_date") == day_a)).count() == 0
    assert out.where((F.col("transaction_date") == day_b) & (F.col("amount") != 1.0)).count() == 0
    before = _rows(out)
    again = medallion.nightly_load(spark, changed, f"{root}/t", f"{root}/r", [day_b])
    assert _rows(again) == before
    assert spark.read.parquet(f"{root}/r").count() == src.where(F.col("transaction_date").isNull()).count()


def test_gold_refresh_recomputes_customer_change(spark, sf001):
    from tesoro.sources.tables import with_row_id
    root = _new_dir()
    tx = read_table(spark, sf001, "fact_transacciones")
    tx.write.parquet(f"{root}/source")
    customers = read_table(spark, sf001, "dim_clientes")
    customers.write.parquet(f"{root}/customers")
    full = spark.read.parquet(f"{root}/source")
    medallion.refresh_gold(spark, full, spark.read.parquet(f"{root}/customers"), f"{root}/gold", full)
    changed = customers.withColumn("segment", F.when(F.col("customer_id") == "BANK-EC-CLI-000001", "Premium")
                                   .otherwise(F.col("segment")))
    changed.write.parquet(f"{root}/customers2")
    cust2 = spark.read.parquet(f"{root}/customers2")
    gold = medallion.refresh_gold(spark, full, cust2, f"{root}/gold", full.limit(0),
                                  changed_customers=cust2.where(F.col("customer_id") == "BANK-EC-CLI-000001"))
    clean_tx = medallion._clean(medallion.silver_transactions(with_row_id(full), cust2))
    expected = medallion.gold_activity(clean_tx, medallion._clean(medallion.silver_customers(with_row_id(cust2))))
    assert _rows(gold) == _rows(expected.select(*gold.columns))


def test_audit_history_changes_and_rerun_replaces(spark, sf001, odd):
    from tesoro.plans import quality
    history = _new_dir() + "/history"
    at = dt.datetime(2026, 5, 1, tzinfo=UTC)
    quality.append_dq_run(spark, sf001, history, 1, at)
    quality.append_dq_run(spark, odd, history, 2, at)
    out = quality.append_dq_run(spark, odd, history, 2, at).collect()
    assert len(out) == 42
    runs = {(r["run_id"], r["rule"]): r for r in out}
    for (run, rule), r in runs.items():
        if run == 1:
            assert r["previous_failed"] is None and r["change"] is None
        else:
            assert r["previous_failed"] == runs[(1, rule)]["failed"]
            assert r["change"] == r["failed"] - r["previous_failed"]
    assert any(r["change"] != 0 for r in out if r["run_id"] == 2)


def test_late_batch_and_moved_posting(spark, moves):
    state = _new_dir() + "/state"
    core.merge_core_batches(spark, moves.where(F.col("batch_id") != 20260108), state)
    moved = spark.createDataFrame([_mv(9, "T5", "U", "Aprobada", 3500.0, 20260112, posted=dt.datetime(2026, 1, 9, 9, tzinfo=UTC))],
                                  SCHEMAS["core_movimientos"])
    everything = moves.unionByName(moved)
    got = _rows(core.merge_core_batches(spark, everything, state))
    assert got == _rows(current_state(everything).drop("posting_day"))


def test_stream_totals_follow_a_moved_posting(spark, moves):
    root = _new_dir()
    run = lambda: cs.run_daily_posting_totals(spark, f"{root}/in", f"{root}/state", f"{root}/totals", f"{root}/cp")
    _land(spark, moves, f"{root}/in", [20260110])
    run()
    moved = spark.createDataFrame([_mv(9, "T5", "U", "Aprobada", 3500.0, 20260112, posted=dt.datetime(2026, 1, 9, 9, tzinfo=UTC))],
                                  SCHEMAS["core_movimientos"])
    moved.write.mode("append").parquet(f"{root}/in")
    run()
    days = {r["day"]: r["postings"] for r in cs.read_daily_totals(spark, f"{root}/totals").collect()}
    assert days == {dt.date(2026, 1, 7): 1, dt.date(2026, 1, 9): 1}


def test_gold_refresh_cleanses_stored_rows_of_touched_months(spark, sf001, monkeypatch):
    tx, customers = read_table(spark, sf001, "fact_transacciones"), read_table(spark, sf001, "dim_clientes", row_ids=True)
    march = tx.where(F.trunc("transaction_date", "month") == F.lit(dt.date(2025, 3, 1)))
    given, cleanse = [], medallion.silver_transactions
    monkeypatch.setattr(medallion, "silver_transactions", lambda rows, known: given.append(rows) or cleanse(rows, known))
    medallion.refresh_gold(spark, tx, customers, f"{_new_dir()}/gold", march)
    assert not set(given[0].inputFiles()) & set(tx.inputFiles())
    assert given[0].count() == march.count()


def test_emptied_days_months_and_batches_lose_their_rows(spark, sf001):
    root = _new_dir()
    tx, customers = read_table(spark, sf001, "fact_transacciones"), read_table(spark, sf001, "dim_clientes", row_ids=True)
    day, month = dt.date(2025, 3, 1), F.trunc("transaction_date", "month")
    medallion.nightly_load(spark, tx, f"{root}/t", f"{root}/r", [day])
    assert medallion.nightly_load(spark, tx.where(F.col("transaction_date") != day), f"{root}/t", f"{root}/r", [day]).count() == 0

    march = tx.where(month == F.lit(dt.date(2025, 3, 1)))
    assert medallion.refresh_gold(spark, march, customers, f"{root}/gold", march).count() > 0
    assert medallion.refresh_gold(spark, march.withColumn("status", F.lit("Rechazada")), customers, f"{root}/gold", march).count() == 0

    bad = tx.limit(5).withColumn("amount", F.col("amount").cast("string"))
    bad.write.parquet(f"{root}/bad")
    assert medallion.ingest_bronze(spark, f"{root}/bad", f"{root}/first", 1).count() == 0
    tx.limit(5).write.parquet(f"{root}/good")
    assert medallion.ingest_bronze(spark, f"{root}/good", f"{root}/bronze", 1).count() == 5
    assert medallion.ingest_bronze(spark, f"{root}/bad", f"{root}/bronze", 1).count() == 0


def test_core_extract_is_split_into_two_tables(spark, tables):
    write, base = tables
    one, other = list(_mv(1, "T1", "I", "Aprobada", 5.0, 20260106)), list(_mv(1, "T1", "I", "Aprobada", 5.0, 20260106))
    one[7], one[8], other[7], other[8] = None, "I", "I", None  # equal but for the place of the missing value
    write("core_movimientos", [tuple(one), tuple(other), tuple(other)])
    core.validate_core_extract(spark, base, f"{base}/out")
    assert spark.read.parquet(f"{base}/out/valid").count() + spark.read.parquet(f"{base}/out/quarantine").count() == 3
    replays = spark.read.parquet(f"{base}/out/quarantine").where(F.array_contains("failed_rules", "replay"))
    assert replays.count() == 1


def test_a_batch_that_arrives_in_parts_is_merged_whole(spark, moves):
    state = _new_dir() + "/state"
    core.merge_core_batches(spark, moves.where("batch_id <= 20260110 and movement_seq != 7"), state)
    assert _rows(core.merge_core_batches(spark, moves, state)) == _rows(current_state(moves).drop("posting_day"))
    only_the_rest = spark.createDataFrame([_mv(8, "T8", "I", "Aprobada", 1.0, 20260110)], SCHEMAS["core_movimientos"])
    got = core.merge_core_batches(spark, only_the_rest, state)
    assert {r["transaction_id"] for r in got.collect()} == {"T1", "T3", "T4", "T5", "T8"}


def test_an_empty_extract_makes_an_empty_state(spark, moves):
    state = _new_dir() + "/state"
    assert core.merge_core_batches(spark, moves.limit(0), state).count() == 0
    assert core.merge_core_batches(spark, moves, state).count() == 4


def test_stored_tables_hold_nothing_but_their_rows(spark, sf001, moves):
    """Read with Spark's plain reader, as any other user of the tables would."""
    root = _new_dir()
    tx = read_table(spark, sf001, "fact_transacciones").where(F.col("transaction_date") < dt.date(2025, 2, 1))
    days = [dt.date(2025, 1, 1) + dt.timedelta(k) for k in range(40)]
    medallion.nightly_load(spark, tx, f"{root}/t", f"{root}/r", days)
    assert spark.read.parquet(f"{root}/t").count() == tx.count()
    rest = tx.where(F.col("transaction_date") != dt.date(2025, 1, 7))
    medallion.nightly_load(spark, rest, f"{root}/t", f"{root}/r", days)
    stored = spark.read.parquet(f"{root}/t")
    assert stored.count() == rest.count() and dict(stored.dtypes)["transaction_date"] == "date"
    gold = medallion.medallion_gold_activity(spark, sf001, f"{root}/gold")
    assert spark.read.parquet(f"{root}/gold/gold").count() == gold.count()
    _land(spark, moves, f"{root}/in", [20260106, 20260110])
    cs.run_core_bronze(spark, f"{root}/in", f"{root}/bronze", f"{root}/cp")
    assert spark.read.parquet(f"{root}/bronze").count() == 5


def test_nightly_close_holds_back_bad_batches_and_can_be_repeated(spark, tables):
    """Made-up postings: half of the second batch fails, one of a hundred rows of the third does."""
    write, base = tables
    rows = [_mv(1, "T1", "I", "Aprobada", 10.0, 20260106), _mv(2, "T2", "I", "Aprobada", 5.0, 20260106),
            _mv(3, "T1", "D", "Aprobada", 10.0, 20260107), _mv(4, "T3", "I", "Aprobada", -1.0, 20260107)]
    rows += [_mv(10 + i, f"U{i}", "I", "Pendiente", 1.0, 20260108) for i in range(98)]
    rows += [_mv(200, "T2", "U", "Aprobada", 7.5, 20260108), _mv(201, "T9", "I", "Aprobada", 0.0, 20260108)]
    write("core_movimientos", rows)
    for _ in range(2):
        got = sorted((r["batch_id"], r["rows"], r["failed"], r["accepted"], r["state_rows"], float(r["approved_amount"]))
                     for r in core.nightly_core_close(spark, base, f"{base}/close").collect())
        assert got == [(20260106, 2, 0, True, 2, 15.0), (20260107, 2, 1, False, 2, 15.0), (20260108, 100, 1, True, 100, 17.5)]
        count = {t: spark.read.parquet(f"{base}/close/{t}").count() for t in ("state", "held", "quarantine")}
        assert count == {"state": 100, "held": 2, "quarantine": 1}
