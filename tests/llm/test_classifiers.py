"""Language codes, quality rules and toxic spans: exact parts by brute force, learned parts on held-out texts."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tesoro.llm import langid, linear, textquality, toxicity
from tesoro.llm import textscan as ts

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = SPACE.findall(text or "")
    lines = [x for x in (text or "").split("\n") if SPACE.search(x)]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    hit = {j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(i, i + 3)}
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(hit)]


def test_base_counts_equal_a_plain_count():
    rng = random.Random(8)
    texts = ["".join(rng.choice(["a", "b", "é#", "日", "x y", "|"]) + rng.choice([" ", "\n", "\t", "\n\n", "\x85", "\r\n"])
                     for _ in range(rng.choice([0, 2, 9, 200]))) for _ in range(150)] + [None, "", "\n", " a\n a\na"]
    for block_bytes in (50, 1 << 20):
        got = [np.stack(textquality.base_counts(b), axis=1) for b in ts.blocks(pa.array(texts), block_bytes)]
        assert np.concatenate(got).tolist() == [plain_counts(t) for t in texts]


def sentences(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))


LANGUAGES = {"aa": ["ka", "lo", "mi"], "bb": ["str", "en", "ung"], "cc": ["que", "ción", "os"], "dd": ["éau", "ou", "x"]}


def test_languages_of_unseen_texts(spark):
    rng = random.Random(6)
    rows = [(k, sentences(rng, LANGUAGES[x], 40), x) for k, x in enumerate(rng.choices(list(LANGUAGES), k=400))]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = langid.learn_languages(frame.where("doc_id < 200"))
    got = langid.with_language(frame, model, "lang_").where("doc_id >= 200")
    assert got.where(F.col("lang") != F.col("lang_.lang")).count() == 0
    odd = spark.createDataFrame([(1, None, None), (2, "", "aa"), (3, "12 %% 3", None), (4, rows[0][1], None)], frame.schema)
    assert [r["lang_"]["lang"] for r in langid.with_language(odd, model, "lang_").collect()] == ["und"] * 3 + [rows[0][2]]
    assert {r["doc_id"] for r in langid.keep_known(frame.unionByName(odd)).collect()} == set(range(400))
    one = langid.learn_languages(frame.where("lang = 'aa'"))
    assert langid.with_language(frame, one, "x").where("x.lang != 'aa'").count() == 0
    none = langid.learn_languages(frame.limit(0))
    assert langid.with_language(odd, none, "x").where("x.lang != 'und'").count() == 0


def test_samples_are_the_smallest_hashes_of_each_label(spark):
    keys = spark.range(4000).select(F.col("id").alias("doc_id"), (F.col("id") % 10 == 0).cast("int").alias("label"))
    repeated = keys.unionByName(keys.where("doc_id = 7").withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(5000)))).drop("n"))
    got = {(r["label"], r["doc_id"]) for r in linear.bounded_sample(repeated, "label", 30).collect()}
    ranked = keys.orderBy(F.xxhash64("doc_id")).collect()
    assert got == {(x, r["doc_id"]) for x in (0, 1) for r in [r for r in ranked if r["label"] == x][:30]}
    assert linear.bounded_sample(keys, "label", 1000).count() == 1400


def test_codewords_lie_apart():
    for n in (2, 3, 4, 6, 9, 40):
        code = langid.codewords(n)
        apart = [(a != b).sum() for a, b in itertools.combinations(code, 2)]
        assert min(apart) >= (1 if n < 3 else 2 ** (n - 2) if n <= 6 else 4)


def test_quality_of_unseen_texts(spark):
    rng = random.Random(3)
    good = lambda: sentences(rng, ["ka", "lo", "mi", "str", "en", "que"], 80)
    rows = [(k, good() if k % 3 else re.sub(" ", "## ", good()).upper()) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ratings = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(150)] + [(None, 1), (3, None)], "doc_id long, quality int")
    kept = textquality.keep_good(docs, ratings)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {k for k in range(300) if k % 3}
    odd = textquality.with_quality(spark.createDataFrame([(1, None), (2, "few words")], docs.schema), None, "q").collect()
    assert [r["q"]["kept"] for r in odd] == [False, False]


def test_marginals_equal_the_sum_over_all_taggings():
    rng = np.random.default_rng(2)
    tagger = toxicity.SpanTagger(rng.normal(size=toxicity.FEATURES << toxicity.BITS), -0.3, np.array([0.4, -0.7, 0.9]))
    form = rng.integers(1, 1 << 63, (600, toxicity.FEATURES - 2), dtype=np.uint64)
    doc = np.repeat(np.arange(75), 8)
    seen = toxicity.features(form, doc)
    got, evidence = tagger.marginals(seen, doc), tagger.evidence(seen)
    into, out, stay = np.exp(tagger.moves)
    for d in (0, 31, 32, 74):
        total, toxic = 0, np.zeros(8)
        for tags in itertools.product([0, 1], repeat=8):
            moves = [[[1, into], [out, stay]][a][b] for a, b in zip(tags, tags[1:])]
            weight = np.prod(evidence[doc == d] ** tags) * np.prod(moves)
            total, toxic = total + weight, toxic + weight * np.array(tags)
        assert np.allclose(got[doc == d], toxic / total)


def test_toxic_words_are_found_in_unseen_texts(spark):
    rng = random.Random(5)
    rows = []
    for k in range(600):
        words = sentences(rng, ["ka", "lo", "mi", "str", "en", "que"], 60).split()
        if k % 4 == 0:  # made-up insults for the test; the second comes with endings
            words[rng.randrange(60)] = "Zorgblat" if k % 8 else "mugwumpf" + rng.choice(["a", "en", "ist"])
        rows.append((k, "É, " + " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)] + [(None, 1)], "doc_id long, toxic int")
    got = toxicity.with_toxicity(docs, toxicity.learn_toxicity(docs, labels), "t").where("doc_id >= 300").collect()
    assert all((r["t"]["score"] >= toxicity.THRESHOLD) == (r["doc_id"] % 4 == 0) for r in got)
    spans = [r["text"][s["from"]:s["to"]].lower() for r in got for s in r["t"]["spans"]]
    assert len(spans) >= 75 and all(s.startswith(("zorgblat", "mugwumpf")) for s in spans)
    odd = docs.limit(1).select("doc_id", F.lit(None).cast("string").alias("text"))
    assert toxicity.with_toxicity(odd, None, "t").first()["t"]["score"] == 0
