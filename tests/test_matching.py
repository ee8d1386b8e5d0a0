"""One-to-one matching against a plain greedy pass over all pairs."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tesoro.operators.matching import match_one_to_one
from tesoro.plans import core

SCHEMA = "id string, party string, day date, cents long"
START = dt.date(2026, 1, 1)


def greedy(left, right, max_days, max_cents):
    """All possible pairs in order of rank; a pair counts while both rows are free."""
    pairs = sorted((abs(a[3] - b[3]), abs((a[2] - b[2]).days), a[0], b[0]) for a in left for b in right
                   if None not in a and None not in b and a[1] == b[1]
                   and abs(a[3] - b[3]) <= max_cents and abs((a[2] - b[2]).days) <= max_days)
    used_left, used_right, out = set(), set(), set()
    for cents, days, a, b in pairs:
        if a not in used_left and b not in used_right:
            used_left.add(a)
            used_right.add(b)
            out.add((a, b, days, cents))
    return (out | {(a[0], None, None, None) for a in left if a[0] not in used_left}
            | {(None, b[0], None, None) for b in right if b[0] not in used_right})


def matched(spark, left, right, max_days=3, max_cents=100):
    out = match_one_to_one(spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA), max_days, max_cents).collect()
    found = {(r["left_id"], r["right_id"], r["days_apart"], r["cents_apart"]) for r in out}
    assert len(found) == len(out)
    return found


@pytest.mark.parametrize("seed,amounts,days", [(1, 4, 6), (2, 300, 12), (3, 3000, 40)])
def test_equals_a_greedy_pass(spark, seed, amounts, days):
    """Made-up postings: few amounts make many ties, many amounts make chains of near ones."""
    draw = random.Random(seed)
    rows = lambda name: [(f"{name}{draw.randrange(10**9)}-{i}", draw.choice(["A", "A", "A", "B", None]), START + dt.timedelta(draw.randrange(days)),
                          draw.choice([draw.randrange(amounts), draw.randrange(amounts), draw.randrange(amounts), -draw.randrange(60)]))
                         for i in range(150)]
    left, right = rows("L"), rows("R")
    assert matched(spark, left, right) == greedy(left, right, 3, 100)


def test_large_classes_are_matched_whole(spark):
    """800 equal amounts booked a day early or late are matched in one round, not one by one."""
    left = [(f"L{i:04d}", "A", START + dt.timedelta(1), 500) for i in range(800)]
    right = [(f"R{i * 7919 % 800:04d}", "A", START + dt.timedelta(2 * (i % 2)), 500) for i in range(800)]
    assert matched(spark, left, right) == {(f"L{i:04d}", f"R{i:04d}", 1, 0) for i in range(800)}


def test_nothing_to_match(spark):
    assert matched(spark, [], []) == set()
    assert matched(spark, [("L", None, None, None)], []) == {("L", None, None, None)}


def test_every_posting_appears_once(spark, odd):
    out = core.match_core_postings(spark, odd)
    named = core.reconcile_core_transactions(spark, odd)
    sides = named.agg(F.count("left_customer_id"), F.count("right_customer_id")).first()
    count = out.agg(F.count("left_id"), F.count("right_id"), F.count_distinct("left_id"), F.count_distinct("right_id")).first()
    assert tuple(count) == (*sides, *sides)
    assert out.dtypes == [("left_id", "string"), ("right_id", "string"), ("customer_id", "string"), ("days_apart", "bigint"),
                          ("amount_gap", "decimal(38,2)")]
