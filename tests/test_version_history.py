"""The history of posting versions: deliveries in any order, repeated or in parts, give one result."""

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from tesoro.operators.current_state import current_state
from tesoro.operators.version_history import known_at, merge_into_history, read_history, with_periods
from tesoro.plans import core
from tesoro.sources.tables import read_table

UTC = dt.timezone.utc


def test_deliveries_in_any_order_give_one_history(spark, odd):
    moves = read_table(spark, odd, "core_movimientos").where("batch_id < 20260110").cache()
    want = sorted(map(str, with_periods(moves).select(*core.read_history(spark, _stored(spark, moves)).columns).collect()))
    history = tempfile.mkdtemp(prefix="history-") + "/table"
    parts = [moves.where(F.abs(F.hash("movement_seq")) % 4 == i) for i in range(4)]
    random.Random(3).shuffle(parts)
    for part in [*parts, parts[0]]:
        merge_into_history(spark, part, history)
    assert sorted(map(str, read_history(spark, history).collect())) == want


def _stored(spark, moves):
    folder = tempfile.mkdtemp(prefix="history-") + "/table"
    core.apply_batches(spark, moves, folder, 100, merge_into_history)
    return folder


def test_a_past_state_is_what_had_arrived_by_then(spark, odd):
    moves = read_table(spark, odd, "core_movimientos")
    history = with_periods(moves)
    live = lambda df: {(r["transaction_id"], r[1]) for r in df.collect()}
    now = live(known_at(history, dt.datetime(2030, 1, 1, tzinfo=UTC)).select("transaction_id", "movement_seq"))
    assert now == live(current_state(moves).select("transaction_id", "last_movement_seq"))
    moment = dt.datetime(2026, 2, 1, tzinfo=UTC)
    then = known_at(history, moment).select("transaction_id", "movement_seq")
    assert then.count() == then.select("transaction_id").distinct().count() > 0
    assert live(then) == live(current_state(moves.where(F.col("ingested_at") <= F.lit(moment))).select("transaction_id", "last_movement_seq"))
