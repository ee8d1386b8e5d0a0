"""Name screening against a plain comparison of all pairs."""

import random

import pytest

from tesoro.functions.text import name_key_value
from tesoro.operators.near_strings import near_strings
from tesoro.plans.aml import screen_names


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_pairs_equal_a_comparison_of_all(spark, edits):
    draw = random.Random(edits)
    texts = ["".join(draw.choices("abñ ", k=draw.randint(0, 9))) for _ in range(150)] + ["x" * 300, "x" * 298 + "yz"]
    left, right = texts[::2] + [None, texts[1]], texts[1::2] + [None, texts[1]]
    found = near_strings(*(spark.createDataFrame([(t,) for t in side], "text string") for side in (left, right)), edits)
    want = {(a, b, distance(a, b)) for a in left for b in right if None not in (a, b) and abs(len(a) - len(b)) <= edits}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == {w for w in want if w[2] <= edits}


def test_too_many_edits_are_refused(spark):
    with pytest.raises(ValueError):
        near_strings(spark.range(0), spark.range(0), 4)


def test_forms_and_customers_are_not_broadcast(spark, capsys):
    # Names made up for this test.
    names = spark.createDataFrame([("1", "Ana García"), ("2", "Luis Pérez")], "customer_id string, customer_name string")
    screen_names(names, names).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_screening_ignores_case_accents_and_word_order(spark):
    # Names made up for this test.
    customers = spark.createDataFrame([("1", "  GARCÍA, Ana"), ("1", "Ana Garcja"), ("2", "Ana Gracia"), ("3", "Luis Pérez"),
                                       ("4", None), ("5", "--"), ("6", "Ana García")], "customer_id string, customer_name string")
    listed = spark.createDataFrame([("Ana García",), ("ana garcia",), ("...",), (None,)], "customer_name string")
    assert {tuple(r) for r in screen_names(customers, listed).collect()} == {
        ("1", "ana garcia", 0), ("2", "ana garcia", 2), ("6", "ana garcia", 0)}
    assert name_key_value("Ñandú  S.A. 24") == "24 a nandu s"
