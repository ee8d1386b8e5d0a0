"""Seeded draws equal their plain definition, and weighted choices follow cumulative weights."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tesoro.functions.draws import seeded_uniform, weighted_choice


def _python_uniform(seed, stream, key):
    h = hashlib.md5(f"{seed}|{stream}|{key}".encode("utf-8")).hexdigest()[:13]
    return (int(h, 16) + 0.5) / 2 ** 52


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(min_size=1, max_size=12), min_size=1, max_size=40), st.integers(0, 10 ** 6))
def test_seeded_uniform_matches_definition(spark, keys, seed):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = df.select("k", seeded_uniform(seed, "stream", "k").alias("u")).collect()
    for r in got:
        assert r["u"] == _python_uniform(seed, "stream", r["k"])
        assert 0 < r["u"] < 1


def test_weighted_choice_boundaries(spark):
    us = [0.0, 0.2999, 0.3, 0.6499, 0.65, 0.9999]
    df = spark.createDataFrame([(u,) for u in us], "u double")
    got = [r[0] for r in df.select(weighted_choice(["a", "b", "c"], [0.3, 0.35, 0.35], F.col("u"))).collect()]
    assert got == ["a", "a", "b", "b", "c", "c"]
