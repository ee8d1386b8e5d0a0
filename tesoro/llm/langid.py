"""Language identification with error-correcting output codes.

Every language has a codeword. Each bit of the code is a yes-or-no question about
a group of languages, answered by a classifier over character 3-grams and 4-grams. A text
gets the language whose codeword loses least against the answers, where a bit
weighs as much as its classifier was right on texts it had not seen. A text whose
two best codewords are almost level is flagged as ambiguous.

Texts that are null or hold no letter are ``und`` with score 0. With one known
language every text with a letter gets it. Without any labelled text all are
``und``.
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

#: Labelled texts used for each language.
TEXTS_PER_LANGUAGE = 600
GRAMS = linear.Kinds(chars=(3, 4), lower=True)
UNKNOWN = "und"
#: A text whose best language is less likely than this against the second best is ambiguous.
CLEAR = 0.55


def codewords(n: int) -> np.ndarray:
    """A row of -1 and 1 for each of ``n`` classes; columns differ and none is constant.

    Up to six classes get every possible question. More classes get the random code, out of 200 drawn, whose
    closest codewords lie furthest apart.
    """
    if n <= 6:
        questions = range(1, 2 ** (n - 1))
        return np.array([[1 if k == 0 else 1 - 2 * (q >> (k - 1) & 1) for q in questions] for k in range(n)])
    bits, best, rng = int(np.ceil(8 * np.log2(n))), (-1, None), np.random.default_rng(n)
    for _ in range(200):
        code = rng.choice([-1, 1], (n, bits))
        apart = (bits - code @ code.T) / 2 + bits * np.eye(n)
        worth = apart.min() if (np.abs(code.sum(axis=0)) < n).all() else -1
        best = max(best, (worth, code), key=lambda x: x[0])
    return best[1]


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    bit_weight: np.ndarray
    classifiers: linear.LinearModel | None

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest codeword and its probability against the second nearest."""
        loss = np.logaddexp(0, -margins[:, None, :] * self.code[None]) @ self.bit_weight
        order = np.sort(loss, axis=1)
        return loss.argmin(axis=1), 1 / (1 + np.exp(np.clip(order[:, 0] - order[:, 1], -30, 0)))


def train(texts: pa.ChunkedArray, labels: list[str]) -> LanguageModel:
    """Fit the bit classifiers on four fifths of the texts and weigh the bits on the rest."""
    languages = sorted(set(labels))
    if len(languages) < 2:
        return LanguageModel(languages, np.ones((len(languages), 1)), np.ones(1), None)
    code = codewords(len(languages))
    target = code[np.searchsorted(languages, labels)].astype(np.float32)
    x = linear.features(texts, GRAMS)
    known = len(x) * 4 // 5
    classifiers = linear.fit(x[:known], target[:known], GRAMS)
    raw = x[known:] @ np.concatenate(classifiers.weights) + classifiers.bias
    wrong = ((raw * target[known:] <= 0).sum(axis=0) + 1) / (len(x) - known + 2)
    weight = np.log((1 - wrong) / wrong).clip(0.01)
    return LanguageModel(languages, code, weight / weight.mean(), classifiers)


def learn_languages(labelled: DataFrame, lang: str = "lang", text: str = "text", key: str = "doc_id",
                    per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Train on up to ``per_language`` documents of each language, chosen by the hash of their key; null texts are left out."""
    usable = labelled.where(F.col(lang).isNotNull() & F.col(key).isNotNull())
    chosen = linear.bounded_sample(usable.select(key, lang), lang, per_language, key)
    rows = usable.join(F.broadcast(chosen), [key, lang], "left_semi").where(F.col(text).isNotNull()).select(lang, text)
    table = rows.orderBy(F.xxhash64(text)).toArrow()
    return train(table[text], table[lang].to_pylist())


def with_language(docs: DataFrame, model: LanguageModel, name: str, text: str = "text") -> DataFrame:
    """``docs`` plus a struct column: language, score from 0 to 1, whether the two best languages are level."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    letter = free_name(docs, "has_letter")

    def make():
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], dtype=object)

        def compute(batch: pa.RecordBatch) -> list:
            has = batch.column(letter).to_numpy(zero_copy_only=False)
            if known.classifiers is None:
                best, score = np.zeros(len(has), dtype=int), np.ones(len(has))
            else:
                out = [known.decode(known.classifiers.margins(b)) for b in ts.blocks(batch.column(text))]
                best, score = (np.concatenate(x) for x in zip(*out))
            has = has & bool(known.languages)
            return [pa.array(names[np.where(has, best, len(known.languages))], pa.string()), np.where(has, score, 0.0),
                    has & (score < CLEAR)]
        return compute

    marked = docs.withColumn(letter, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    return add_struct(marked, name, "lang string, score double, ambiguous boolean", make, drop=(letter,))


def keep_known(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> DataFrame:
    """Documents written in one of the languages that the table's own labels name; columns stay as they are.

    Texts without letters go. An ambiguous text still is in a known language and stays.
    """
    name = free_name(docs, "found")
    found = with_language(docs, learn_languages(docs, lang, text, key), name, text)
    return found.where(F.col(f"{name}.lang") != UNKNOWN).drop(name)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the predicted language and its score, learned from three quarters of the labelled documents."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    held_out = linear.remainder("doc_id", 4) == 2
    found = with_language(docs.select("doc_id", "text"), learn_languages(docs.where(~held_out)), "found").drop("text")
    return found.select("doc_id", held_out.alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score",
                        "found.ambiguous")
