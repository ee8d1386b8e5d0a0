"""Mixed order: weights hold at every slot, and every row keeps its place once."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tesoro.llm import mixing


def test_each_source_stays_within_one_block_of_its_weight(spark):
    for weights in ([3, 1, 1], [7, 5, 5, 2, 1], [50, 13, 13, 13, 11], [1]):
        frame = spark.createDataFrame([(f"s{k}", w) for k, w in enumerate(weights)], "source string, weight int")
        got = mixing.cycle_slots(frame).collect()
        cycle = sum(weights)
        order = dict((t, r["source"]) for r in got for t in r["slots"])
        assert sorted(order) == list(range(cycle))
        placed = Counter()
        for t in range(cycle):
            placed[order[t]] += 1
            assert all(abs(placed[r["source"]] - (t + 1) * r["weight"] / cycle) < 1 for r in got)


def test_default_weights_fill_a_cycle(spark):
    sizes = spark.createDataFrame([("a", 10 ** 9), ("b", 10 ** 6), ("c", 0), ("", 5)], "source string, chars long")
    got = dict(mixing.default_weights(sizes).collect())
    assert sum(got.values()) == mixing.CYCLE and got["a"] > got["b"] > got["c"] >= 1


def test_rows_are_whole_and_blocks_follow_the_text(spark):
    rows = [(k, "x" * (k % 50), f"s{k % 3}", 1) for k in range(3000)] + [(k, "hot" * 9, "hot", 2) for k in range(4000)]
    rows += [(None, None, None, 3), (5, "", None, 3), (7, "twin", "s1", 4), (7, "twin", "s1", 4)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, mix int")
    got = mixing.with_position(frame, "place", block_chars=1000, slice_chars=5000)
    assert sorted(map(str, got.drop("place").collect())) == sorted(map(str, frame.collect()))
    blocks = got.groupBy("source", "place.block").agg(F.sum(F.length("text")).alias("n"), F.min("place.start").alias("a"),
                                                      F.countDistinct("place.slot").alias("slots")).collect()
    assert all(r["slots"] == 1 for r in blocks)
    hot = sorted((r["block"], r["n"]) for r in blocks if r["source"] == "hot")
    assert [b for b, _ in hot] == list(range(108)) and all(900 < n < 1100 for _, n in hot[:-1])
    assert mixing.mix(frame).columns == frame.columns and mixing.mix(frame).count() == len(rows)
    assert mixing.mix(frame.limit(0)).count() == 0


@pytest.mark.parametrize("weights", [[("a", 1)], [("a", 1), ("b", 0), (None, 2)], [("a", 1), ("b", 3)]])
def test_no_source_is_dropped_for_want_of_a_weight(spark, weights):
    docs = spark.createDataFrame([(1, "x", "a"), (2, "y", "b"), (3, "z", None)], "doc_id long, text string, source string")
    with pytest.raises(ValueError, match="without a weight"):
        mixing.mix(docs, weights=spark.createDataFrame(weights, "source string, weight int"))
    whole = spark.createDataFrame([("a", 1), ("b", 3), (None, 1), ("gone", 2)], "source string, weight int")
    assert mixing.mix(docs, weights=whole).count() == 3
