"""Toxic spans with a linear-chain conditional random field.

Each word is tagged clean or toxic. A word's evidence comes from itself and its two
neighbours, and the tags of adjacent words influence each other. Exact
forward-backward sums give every word's probability of being toxic. The
probabilities of a text's words add up to its score, and words more likely
toxic than not make up the offending spans.

Labels exist for whole documents only, so the training words are labelled first:
words and word stems are taken one at a time, the one that explains the most toxic
documents not yet explained and hardly appears in clean ones, until none explains
enough of them.

A text without words scores what a text without toxic words scores. Without both
toxic and clean labelled documents every score is 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import linear
from . import textscan as ts
from .arrowmap import add_struct
from .textquality import calibrate

#: Labelled documents used for each label.
TEXTS_PER_LABEL = 1500
BITS = 17
THRESHOLD = 0.7
#: Words of context around a labelled word, and length of the clean runs, in the training sequences.
REACH = 8
#: A word must explain this many documents to be labelled toxic, and this share of the toxic ones. Each further share
#: starts anew with all documents and the words not taken yet, and so finds words that mostly occur beside others.
LEAST_DOCS, SHARES = 3, (0.01, 0.05, 0.05, 0.05)
#: ... and at most this share of the documents that hold it may be clean.
MOST_CLEAN = 0.15
#: Lengths of word stems in bytes.
STEMS = (4, 5, 6, 7, 8)
FEATURES = len(STEMS) + 3
CHUNK = 256
_LIMIT = 30.0


def forms(block: ts.Block, words: ts.Words) -> np.ndarray:
    """Hashes of every word and of its stems, its first ``STEMS`` bytes; 0 where a word is no longer than the stem."""
    out = np.zeros((len(words.start), 1 + len(STEMS)), dtype=np.uint64)
    out[:, 0] = block.span_hashes(words.start, words.end, lower=True)
    for k, size in enumerate(STEMS, 1):
        longer = words.end - words.start > size
        start = words.start[longer]
        out[longer, k] = block.span_hashes(start, start + size, lower=True) ^ np.uint64(k)
    return out


def label_words(form: np.ndarray, doc: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Flags of the words that make documents toxic. ``toxic`` has a flag for each document."""
    edge = np.searchsorted(doc, np.arange(len(toxic) + 1))
    own = [np.unique(form[a:b]) for a, b in zip(edge[:-1], edge[1:])]
    owner = np.repeat(np.arange(len(toxic), dtype=np.int32), [len(x) for x in own])
    found = np.concatenate(own)
    owner, found = owner[found > 0], found[found > 0]
    names, at, count = np.unique(found, return_inverse=True, return_counts=True)
    clean = np.bincount(at, ~toxic[owner], len(names))
    use = (clean <= MOST_CLEAN * count)[at] & toxic[owner]
    at, owner, chosen = at[use], owner[use], []
    for share in SHARES:
        least = max(LEAST_DOCS, share * toxic.sum())
        left, whose = at, owner
        while len(left):
            fresh = np.bincount(left, minlength=len(names)) - clean
            best = fresh.argmax()
            if fresh[best] < least:
                break
            chosen.append(best)
            rest = ~np.isin(whose, whose[left == best])
            left, whose = left[rest], whose[rest]
        rest = ~np.isin(at, chosen)
        at, owner = at[rest], owner[rest]
    return np.isin(form, names[chosen]).any(axis=1)


def features(form: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Feature buckets of every word: its own forms and its left and right neighbour; 0 where there is none."""
    bucket = (form >> np.uint64(64 - BITS)).astype(np.int32)
    out = np.zeros((len(form), form.shape[1] + 2), dtype=np.int32)
    out[:, :-2] = bucket
    same = doc[1:] == doc[:-1]
    out[1:, -2] = np.where(same, bucket[:-1, 0], 0)
    out[:-1, -1] = np.where(same, bucket[1:, 0], 0)
    return out + np.arange(out.shape[1], dtype=np.int32) * (1 << BITS)


def _one_way(evidence: np.ndarray, begins: np.ndarray, into: float, out: float, stay: float) -> np.ndarray:
    """Odds of toxic against clean up to each word, given the words before it.

    A word turns the odds r before it into e * (into + stay * r) / (1 + out * r). Such
    steps combine like 2x2 matrices, so all chunks of the sequence are folded side by
    side, then joined, then filled in side by side.
    """
    n = len(evidence)
    width = -(-n // CHUNK)
    e, first = np.ones(width * CHUNK), np.ones(width * CHUNK, dtype=bool)
    e[:n], first[:n] = evidence, begins
    e, first = e.reshape(width, CHUNK).T, first.reshape(width, CHUNK).T
    a, b = np.where(first, 0, e * stay), np.where(first, e, e * into)
    c = np.where(first, 0, out)
    p, q, r, s = np.ones(width), np.zeros(width), np.zeros(width), np.ones(width)
    for k in range(CHUNK):
        p, q, r, s = a[k] * p + b[k] * r, a[k] * q + b[k] * s, c[k] * p + r, c[k] * q + s
        scale = 1 / (p + q + r + s)
        p, q, r, s = p * scale, q * scale, r * scale, s * scale
    odds, before = 0.0, np.empty(width)
    for k, (pk, qk, rk, sk) in enumerate(zip(p.tolist(), q.tolist(), r.tolist(), s.tolist())):
        before[k] = odds
        odds = (pk * odds + qk) / (rk * odds + sk)
    made, odds = np.empty((CHUNK, width)), before
    for k in range(CHUNK):
        odds = (a[k] * odds + b[k]) / (c[k] * odds + 1)
        made[k] = odds
    return made.T.ravel()[:n]


@dataclass
class SpanTagger:
    """``weights`` by feature bucket; ``moves`` are the scores of clean-toxic, toxic-clean and toxic-toxic."""

    weights: np.ndarray
    bias: float
    moves: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def evidence(self, seen: np.ndarray) -> np.ndarray:
        return np.exp(np.clip(self.weights[seen].sum(axis=1) + self.bias, -_LIMIT, _LIMIT))

    def marginals(self, seen: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Probability that each word is toxic."""
        return self.sums(seen, doc)[0]

    def sums(self, seen: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Marginals, evidence, and the forward and backward odds of each word."""
        if not len(doc):
            return (np.zeros(0),) * 4
        e = self.evidence(seen)
        into, out, stay = np.exp(self.moves)
        change = np.append(True, doc[1:] != doc[:-1])
        forward = _one_way(e, change, into, out, stay)
        # Seen from the right, entering and leaving swap, and a word's own evidence counts once only.
        backward = _one_way(e[::-1], np.append(change[1:], True)[::-1], out, into, stay)[::-1] / e
        odds = forward * backward
        return odds / (1 + odds), e, forward, backward

    def score(self, p: np.ndarray, doc: np.ndarray, n_docs: int) -> np.ndarray:
        """Probability that each text is toxic, from the marginals of its words."""
        return 1 / (1 + np.exp(-np.clip(self.slope * toxic_words(p, doc, n_docs) + self.shift, -_LIMIT, _LIMIT)))


def toxic_words(p: np.ndarray, doc: np.ndarray, n_docs: int) -> np.ndarray:
    """Logarithm of each text's number of toxic words. Cubes keep thousands of nearly clean words from adding up."""
    return np.log(ts.per_doc(doc, n_docs, p ** 3).astype(float) + 1e-3)


def fit_tagger(seen: np.ndarray, doc: np.ndarray, tag: np.ndarray, steps: int = 80, ridge: float = 1e-4) -> SpanTagger:
    """Maximise the likelihood of the tags; each step compares expected with observed counts."""
    tagger = SpanTagger(np.zeros(FEATURES << BITS), -2.0, np.zeros(3))
    joined = np.flatnonzero(doc[1:] == doc[:-1])
    left, right = tag[joined], tag[joined + 1]
    observed = np.array([(~left & right).sum(), (left & ~right).sum(), (left & right).sum()])
    value = np.concatenate([tagger.weights, [tagger.bias], tagger.moves])
    first, second = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        p, e, forward, backward = tagger.sums(seen, doc)
        into, out, stay = np.exp(tagger.moves)
        f, g = forward[joined], (e * backward)[joined + 1]
        parts = np.stack([into * g, out * f, stay * f * g])
        wanted = (parts / (1 + parts.sum(axis=0))).sum(axis=1)
        miss = p - tag
        slope = np.concatenate([np.bincount(seen.ravel(), np.repeat(miss, FEATURES), FEATURES << BITS), [miss.sum()], wanted - observed])
        slope = slope / max(tag.sum(), 1) + ridge * value
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        value = value - 0.2 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        tagger = SpanTagger(value[:-4], float(value[-4]), value[-3:].clip(-8, 8))
    return tagger


def train(texts: pa.ChunkedArray, toxic: np.ndarray) -> SpanTagger | None:
    """Label the words of whole texts, fit the tagger on runs of words, and calibrate scores on whole texts."""
    if toxic.all() or not toxic.any():
        return None
    parts = []
    for block in ts.blocks(texts):
        words = block.words(ts.ALNUM)
        parts.append((forms(block, words), words.doc + block.first_row))
    form, doc = (np.concatenate(x) for x in zip(*parts))
    tag = label_words(form, doc, toxic)
    if not tag.any():
        return None
    seen = features(form, doc)
    near = ts.covered(np.maximum(np.flatnonzero(tag) - REACH, 0), 2 * REACH + 1, len(tag) + 2 * REACH + 1)[:len(tag)]
    use = near | (np.random.default_rng(5).random(len(tag) // 32 + 1) < 0.25).repeat(32)[:len(tag)]
    run = np.cumsum(np.append(True, (doc[1:] != doc[:-1]) | (use[1:] != use[:-1])))
    tagger = fit_tagger(seen[use], run[use], tag[use])
    tagger.slope, tagger.shift = calibrate(toxic_words(tagger.marginals(seen, doc), doc, len(toxic)), toxic)
    return tagger


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                   per_label: int = TEXTS_PER_LABEL) -> SpanTagger | None:
    """Train on up to ``per_label`` documents of each label, chosen by the hash of their key."""
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias("label"))
    chosen = linear.bounded_sample(known, "label", per_label, key)
    rows = docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).where(F.col("text").isNotNull())
    rows = rows.groupBy("text").agg(F.max("label").alias("label"))
    table = rows.orderBy(F.xxhash64("text")).select("text", "label").toArrow()
    return train(table["text"], table["label"].to_numpy() == 1)


def with_toxicity(docs: DataFrame, tagger: SpanTagger | None, name: str, text: str = "text") -> DataFrame:
    """``docs`` plus a struct column: score and toxic spans as character offsets (from, to)."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def make():
        def compute(batch: pa.RecordBatch) -> list:
            tagger, scores, spans = shared.value, [], []
            for block in ts.blocks(batch.column(text)):
                own = [[] for _ in range(block.n_docs)]
                if tagger is None:
                    scores.append(np.zeros(block.n_docs))
                else:
                    words = block.words(ts.ALNUM)
                    p = tagger.marginals(features(forms(block, words), words.doc), words.doc)
                    scores.append(tagger.score(p, words.doc, block.n_docs))
                    bad = np.flatnonzero(p > 0.5)
                    if len(bad):
                        letters = np.append(0, np.cumsum((block.data & 0xC0) != 0x80))
                        base = letters[block.offsets[words.doc[bad]]]
                        for d, a, b in zip(words.doc[bad].tolist(), (letters[words.start[bad]] - base).tolist(),
                                           (letters[words.end[bad]] - base).tolist()):
                            own[d].append({"from": a, "to": b})
                spans += own
            return [np.concatenate(scores),
                    pa.array(spans, pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())])))]
        return compute

    return add_struct(docs, name, "score double, spans array<struct<`from`: long, `to`: long>>", make)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: toxicity score and prediction, learned from two thirds of the labelled documents."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    held_out = linear.remainder("doc_id", 3) == 1
    found = with_toxicity(docs, learn_toxicity(docs, labels.where(~held_out)), "found")
    return found.select("doc_id", held_out.alias("held_out"), "found.score",
                        (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"), "found.spans")
