"""Automaton lengths against greedy longest match."""

import random

from tesoro.llm.piececount import WORD, PieceAutomaton, with_token_count


def greedy(word, pieces):
    count = 0
    while word:
        size = next((k for k in range(len(word), 0, -1) if word[:k] in pieces), 0)
        if not size:
            return 1
        count, word = count + 1, word[size:]
    return count


def test_lengths_equal_greedy_matching():
    rng = random.Random(4)
    for letters in (b"ab", b"abc"):
        for _ in range(60):
            pieces = {bytes(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(rng.randint(1, 14))}
            automaton = PieceAutomaton(pieces)
            for _ in range(80):
                word = bytes(rng.choices(letters, k=rng.randint(1, 14)))
                assert automaton.length(word) == greedy(word, pieces), (word, pieces)


def test_counts_of_odd_texts(spark):
    pieces = {b"un", b"able", b"a", b"b", b"l", b"e", b"!", "é".encode()}
    rows = [(1, "Unable, able!!"), (2, None), (3, ""), (4, "é é\n" * 5000), (4, "zzz")]
    frame = spark.createDataFrame(rows, "counts long, text string")
    got = [tuple(r["n"]) for r in with_token_count(frame, PieceAutomaton(pieces), "n").collect()]
    want = [(len(w := WORD.findall((t or "").lower())), sum(greedy(x.encode(), pieces) for x in w)) for _, t in rows]
    assert got == want
