"""Benchmark windows against a plain search, for whole texts, odd rows and several benchmark parts."""

import random
import re

from tesoro.llm import decontaminate as d

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, overlap string"
ITEMS = "item_id string, text string"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, n):
    have, hit, found = words(text), set(), set()
    for name, item in items:
        w = words(item)
        size = min(n, len(w))
        for k in range(len(w) - size + 1 if size else 0):
            for i in range(len(have) - size + 1):
                if have[i:i + size] == w[k:k + size]:
                    hit |= set(range(i, i + size))
                    if name is not None:
                        found.add(name)
    return len(have), len(hit), sorted(found)


def rows(seed=3, n=120):
    rng = random.Random(seed)
    vocab = ["a", "B", "é", "x9", "ñandú", "the", "日本", "Zz"]
    text = lambda k: "".join(rng.choice(vocab) + rng.choice([" ", "  ", ", ", "\n", "_"]) for _ in range(k))
    items = [(f"i{k}", text(rng.choice([3, 4, 5, 6, 9, 30]))) for k in range(12)]
    items += [("i1", items[1][1]), (None, text(6)), ("none", None), ("empty", "--"), ("twin", items[2][1])]
    docs = [(k, text(rng.choice([0, 1, 5, 40, 300])), "x") for k in range(n)]
    docs += [(900, None, None), (901, "", "x"), (None, items[5][1], "x"), (7, items[0][1] * 3, "x"), (7, items[0][1] * 3, "x")]
    return docs, items


def result(df):
    return sorted(((r["doc_id"] if r["doc_id"] is not None else -1, r["found"]["n_words"],
                    sum(b - a for a, b in zip(r["found"]["ranges"][::2], r["found"]["ranges"][1::2])),
                    r["found"]["items"]) for r in df.collect()), key=str)


def test_every_window_is_found(spark):
    docs, items = rows()
    want = sorted(((-1 if i is None else i, *plain(t, items, 5)) for i, t, _ in docs), key=str)
    bench = spark.createDataFrame(items, ITEMS)
    frame = spark.createDataFrame(docs, DOCS)
    assert result(d.with_overlap(frame, bench, "found", n=5)) == want
    assert result(d.with_overlap(frame, bench, "found", n=5, part_bytes=300)) == want


def test_documents_without_passages_stay_as_they_are(spark):
    docs, items = rows()
    long_items = [(i, t) for i, t in items if len(words(t)) >= 5]
    bench, frame = spark.createDataFrame(items, ITEMS), spark.createDataFrame(docs, DOCS)
    kept = d.drop_contaminated(frame, bench, n=5, least_words=5)
    assert kept.columns == frame.columns
    assert sorted(map(str, kept.collect())) == sorted(
        str(r) for r in frame.collect() if not plain(r["text"], long_items, 5)[1])
    assert d.drop_contaminated(frame, bench.limit(0)).count() == len(docs)
    assert d.drop_contaminated(frame.limit(0), bench).count() == 0


def test_cut_passages_leaves_the_rest(spark):
    passage = " ".join(f"word{k}" for k in range(12))
    frame = spark.createDataFrame([(1, f"Before, {passage.upper()}! After ü.", None), (2, None, None)], DOCS)
    bench = spark.createDataFrame([("q", passage)], ITEMS)
    assert [r["text"] for r in d.cut_passages(frame, bench).orderBy("doc_id").collect()] == ["Before, ! After ü.", None]


def test_documents_with_a_short_item_go(spark):
    frame = spark.createDataFrame([(1, "So: name the largest moon of Saturn, please.", None), (2, "name the largest moon", None),
                                   (3, "Yes, of course.", None)], DOCS)
    bench = spark.createDataFrame([("q", "Name the largest moon of Saturn."), ("phrase", "of course")], ITEMS)
    assert sorted(r["doc_id"] for r in d.drop_contaminated(frame, bench, least_words=5).collect()) == [2, 3]
    assert [r["doc_id"] for r in d.drop_contaminated(frame, bench).collect()] == [2]
