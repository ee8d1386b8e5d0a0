"""Conversation trie against a plain dictionary of prefixes. The turns are made up for the test."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tesoro.llm.places import number_rows
from tesoro.llm.prefixtrie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string"


def plain_trie(turns, ids):
    convs = {c: [] for c in ids}
    for c, t, role, text, _ in turns:
        if c is not None:
            convs.setdefault(c, []).append((t is not None, t or 0, role or "", text or ""))
    paths = {c: tuple((r, x) for _, _, r, x in sorted(v)) for c, v in convs.items()}
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for c in sorted(paths):
        for d in range(len(paths[c]) + 1):
            members[paths[c][:d]].append(c)
    for p in members:
        if p:
            children[p[:-1]] += 1
    for p, m in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        for d in range(len(p) + 1):
            leaves[p[:d]] += children[p] == 0
            saved[p[:d]] += (len(m) - 1) * words
    digest = {p: hashlib.sha256(",".join(str(c) for c in m if paths[c] == p).encode()).hexdigest() for p, m in members.items()}
    return sorted(((m[0], len(p), members[p[:-1]][0] if p else None, len(m), children[p], leaves[p], saved[p], digest[p])
                   for p, m in members.items()), key=str)


def made_up_turns():
    """Branching talks of up to 40 turns, one talk repeated 700 times, and odd rows."""
    rng, talks = random.Random(5), [[]]
    for _ in range(150):
        start = rng.choice(talks)
        talks.append(start[:rng.randrange(len(start) + 1)] + [f"say {rng.randrange(3)} \t again" for _ in range(rng.randrange(9))])
    talks += [[f"long {k % 2}" for k in range(n)] for n in (39, 40, 17)] + [["one", "two three", "four"]] * 700
    turns = [(c, t, "user" if t % 2 else "assistant", text, "x") for c, talk in enumerate(talks) for t, text in enumerate(talk)]
    turns += [(9000, None, "user", "first", "x"), (9000, -5, None, None, "x"), (9000, 3, "b", "x", None), (9000, 3, "a", "y", None),
              (9001, 1, "user", "twice", None), (9001, 1, "user", "twice", None), (None, 1, "user", "nobody", "x"),
              (9002, 0, "user", "word " * 30_000, "x"), (9003, 0, "u", "serx", "x"), (9004, 0, "us", "erx", "x")]
    rng.shuffle(turns)
    return turns


@pytest.mark.parametrize("parts", [1, 7])
def test_trie_equals_plain_prefixes(spark, parts):
    turns, ids = made_up_turns(), [-7, 0, 9000, 10 ** 12]
    frame = spark.createDataFrame(turns, TURNS).repartition(parts)
    got = prefix_trie(frame, spark.createDataFrame([(c,) for c in [*ids, None]], "conv_id long"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain_trie(turns, ids)


def test_only_turnless_conversations_and_no_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    got = prefix_trie(none, spark.createDataFrame([(3,), (12,)], "conv_id long")).collect()
    assert [tuple(r) for r in got] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,12").hexdigest())]
    assert prefix_trie(none).collect() == []


def test_numbers_run_on_through_a_group_in_many_partitions(spark):
    df = spark.range(5000).selectExpr("if(id < 4000, 1, id) as g", "id * 7919 % 5000 as v")
    placed = number_rows(df, "g", ["v"]).where("g = 1").orderBy("v").collect()
    assert [r["place"] for r in placed] == list(range(1, 4001))
