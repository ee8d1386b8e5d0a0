"""Groups of near duplicates against exact set comparison."""

import random

from tesoro.llm import neardup

DOCS = "doc_id long, text string, kept string"


def shingle_set(text, size):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    w = lower.replace("\t", " ").replace("\n", " ").split(" ")
    w = [x for x in w if x]
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def plain_groups(docs, size):
    sets = [shingle_set(t, size) for _, t, _ in docs]
    group = list(range(len(docs)))
    def find(i):
        while group[i] != i:
            i = group[i]
        return i
    for i, x in enumerate(sets):
        for j in range(i):
            if docs[i][0] is not None and docs[j][0] is not None and x and 100 * len(x & sets[j]) >= 80 * len(x | sets[j]):
                group[find(i)] = find(j)
    lowest = {}
    for i, (k, _, _) in enumerate(docs):
        if k is not None:
            lowest[find(i)] = min(k, lowest.get(find(i), k))
    return sorted(((k, len(sets[i]), lowest.get(find(i))) for i, (k, _, _) in enumerate(docs)), key=str)


def edited(rng, words, changes):
    out = list(words)
    for _ in range(changes):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10 ** 9)}"
    return out


def sample(seed=1):
    """Originals with copies that lie further from each other than from the original, and odd rows."""
    rng = random.Random(seed)
    texts = []
    for copies in (150, 30, 3, 2, 1, 1, 1):
        base = [f"w{rng.randrange(5000)}" for _ in range(200)]
        texts += [base] + [edited(rng, base, rng.randrange(1, 8)) for _ in range(copies)]
    texts += [[f"w{rng.randrange(5000)}" for _ in range(rng.randrange(1, 60))] for _ in range(150)]
    texts += [texts[0]] * 40 + [["One", "two"], ["one", "TWO"], ["two", "one"]]
    ids = rng.sample(range(10 ** 6), len(texts))
    docs = [(i, " ".join(t), "x") for i, t in zip(ids, texts)]
    return docs + [(-5, None, None), (-4, "", "x"), (-3, " \t\n", "x"), (None, " ".join(texts[1]), "x"), docs[3]]


def test_groups_equal_those_of_exact_comparison(spark):
    docs = sample()
    got = neardup.near_duplicates(spark.createDataFrame(docs, DOCS), size=4).collect()
    assert sorted(((r[0], r[1], r[2]) for r in got), key=str) == plain_groups(docs, 4)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_one_document_of_each_group_stays(spark):
    docs = sample(2)
    frame = spark.createDataFrame(docs, DOCS)
    kept = neardup.keep_one(frame, size=4)
    want = {k for k, _, c in plain_groups(docs, 4) if k == c}
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == frame.columns and set(ids) == want and len(ids) == len(want)
    assert neardup.keep_one(frame.limit(0)).count() == 0


def test_regions_grow_deeper_where_many_share_a_prefix():
    import numpy as np

    prefix = np.array([0] + [neardup.DEPTH] * 300 + [0, 3, 2, 5])
    runs = neardup.regions(prefix)
    assert (301, 303) in runs and (303, 305) in runs
    assert all(b - a <= neardup.REGION for a, b in runs) and sum(b - a for a, b in runs if b <= 301) == 301


def test_a_link_behind_many_closer_looking_texts_is_found(spark):
    rng = random.Random(4)
    template = [f"t{k}" for k in range(170)]
    own = lambda n: [f"o{rng.randrange(10 ** 12)}" for _ in range(n)]
    docs = [template + own(24) for _ in range(100)]
    pairs = []
    for text in docs[:40]:
        pairs.append(text[:174] + own(20))
    texts = docs + pairs
    rows = [(k, " ".join(t), "x") for k, t in enumerate(texts)]
    got = neardup.near_duplicates(spark.createDataFrame(rows, DOCS), size=1).collect()
    assert sorted(((r[0], r[1], r[2]) for r in got), key=str) == plain_groups(rows, 1)


def test_thousands_of_copies_meet_their_original(spark):
    """The copies share 85% of their words with the original and 73% with each other."""
    rng = random.Random(9)
    original = [f"w{k}" for k in range(200)]
    rows = [(0, " ".join(original), "x")]
    for k in range(1, 4001):
        changed = set(rng.sample(range(200), 16))
        rows.append((k, " ".join(f"c{k}_{i}" if i in changed else w for i, w in enumerate(original)), "x"))
    got = neardup.near_duplicates(spark.createDataFrame(rows, DOCS), size=1)
    assert got.where("component_id != 0").count() == 0
