"""Quality rules: counts that any text must pass, then a classifier trained on rated documents.

The classifier is a logistic regression over hashed character and word n-grams.
Its probability is calibrated on rated documents it was not trained on and held
against a fixed threshold.

A null or empty text has no words, so it fails the base rules. Without rated
documents of both kinds the base rules decide alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import linear
from . import textscan as ts
from .arrowmap import add_struct, free_name

#: Rated documents used for each rating.
TEXTS_PER_RATING = 1500
GRAMS = linear.Kinds(chars=(3,), words=True)
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Documents at least this likely to be good are kept; a doubtful text stays.
THRESHOLD = 0.25
SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeats(key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of entries that occur again in their document, and of those that occurred before."""
    order = np.lexsort((np.arange(len(key)), key, doc))
    same = (key[order][1:] == key[order][:-1]) & (doc[order][1:] == doc[order][:-1])
    twice, later = np.zeros(len(key), dtype=bool), np.zeros(len(key), dtype=bool)
    twice[order] = np.append(same, False) | np.append(False, same)
    later[order] = np.append(False, same)[:len(key)]
    return twice, later


def base_counts(block: ts.Block) -> list[np.ndarray]:
    """Words, characters in words, symbols, repeated lines and words in repeated three-word runs of each document."""
    docs, data = block.n_docs, block.data
    words = block.words(ts.NON_SPACE)
    hashes = block.span_hashes(words.start, words.end)
    inside = ts.NON_SPACE[data]
    total = lambda flags: np.diff(np.append(0, np.cumsum(flags))[block.offsets])
    lines = block.runs(data != ord("\n"))
    first_word = np.searchsorted(words.start, lines.start)
    filled = first_word < np.searchsorted(words.start, lines.end)
    start, end, doc = lines.start[filled], lines.end[filled], lines.doc[filled]
    _, again = _repeats(block.span_hashes(start, end), doc)
    window, first = ts.window_hashes(hashes, words.doc, 3)
    twice, _ = _repeats(window, words.doc[first])
    covered = ts.covered(first[twice], 3, len(hashes))
    return [ts.per_doc(words.doc, docs), total(inside & ((data & 0xC0) != 0x80)), total(SYMBOLS[data]),
            ts.per_doc(doc[again], docs), ts.per_doc(words.doc[covered], docs)]


@dataclass
class QualityModel:
    classifier: linear.LinearModel
    slope: float
    shift: float

    def probability(self, block: ts.Block) -> np.ndarray:
        margin = self.classifier.margins(block)[:, 0]
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def calibrate(margin: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift that turn margins into probabilities, by Newton steps on smoothed targets."""
    high, low = (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2)
    target = np.where(good, high, low)
    x, w = np.stack([margin, np.ones(len(margin))], axis=1), np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        w -= np.clip(np.linalg.solve(curve, x.T @ (p - target) + 1e-3 * (w - [1, 0])), -1, 1)
    return max(float(w[0]), 1e-3), float(w[1])


def learn_quality(docs: DataFrame, ratings: DataFrame, key: str = "doc_id", text: str = "text",
                  rating: str = "quality", per_rating: int = TEXTS_PER_RATING) -> QualityModel | None:
    """Train on up to ``per_rating`` documents of each rating (1 good, 0 bad); None if one kind is missing."""
    rated = ratings.where(F.col(rating).isin(0, 1) & F.col(key).isNotNull()).select(key, F.col(rating).alias("rating"))
    chosen = linear.bounded_sample(rated.groupBy(key).agg(F.min("rating").alias("rating")), "rating", per_rating, key)
    rows = docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).where(F.col("text").isNotNull())
    table = rows.orderBy(F.xxhash64("text")).select("text", "rating").toArrow()
    good = table["rating"].to_numpy() == 1
    known = len(good) * 3 // 4
    if any(len(np.unique(part)) < 2 for part in (good[:known], good[known:])):
        return None
    x = linear.features(table["text"], GRAMS)
    classifier = linear.fit(x[:known], np.where(good[:known], 1, -1)[:, None].astype(np.float32), GRAMS)
    margin = (x[known:] @ np.concatenate(classifier.weights) + classifier.bias)[:, 0]
    return QualityModel(classifier, *calibrate(margin, good[known:]))


def with_quality(docs: DataFrame, model: QualityModel | None, name: str, text: str = "text",
                 threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` plus a struct column: the base counts, whether they fail, the probability of a good text, the verdict."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def compute(batch: pa.RecordBatch) -> list:
            out = []
            for block in ts.blocks(batch.column(text)):
                counts = base_counts(block)
                failed = (counts[0] < MIN_WORDS) | (100 * counts[4] > MAX_REPEATED_PERCENT * counts[0])
                p = shared.value.probability(block) if shared.value else np.ones(block.n_docs)
                out.append([*counts, failed, p, ~failed & (p >= threshold)])
            return [np.concatenate(x) for x in zip(*out)]
        return compute

    fields = ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, good double, kept boolean"
    return add_struct(docs, name, fields, make)


def keep_good(docs: DataFrame, ratings: DataFrame, **options) -> DataFrame:
    """Documents that pass the rules, with their columns unchanged."""
    name = free_name(docs, "rules")
    return with_quality(docs, learn_quality(docs, ratings), name, **options).where(f"{name}.kept").drop(name)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the base counts, whether they fail, and the verdict of the rules and the classifier."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    model = learn_quality(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return with_quality(docs, model, "rules").select("doc_id", "rules.*")
