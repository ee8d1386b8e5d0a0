"""Linear models over the shares of hashed character and word n-grams of a text.

A feature is the share of a text's n-grams that fall into a hash bucket, divided
by the bucket's spread in the training texts. The models are logistic
regressions, several at once, fitted by gradient steps on a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import textscan as ts

CHAR_BITS = 13
WORD_BITS = 12


def char_grams(block: ts.Block, n: int, lower: bool, bits: int = CHAR_BITS) -> np.ndarray:
    """Bucket of the ``n`` bytes that begin at each byte; the extra bucket 2**bits where they pass a text's end."""
    size = len(block.data)
    data = np.zeros(size + n, dtype=np.uint32)
    data[:size] = ts._LOWER[block.data] if lower else block.data
    gram = np.zeros(size, dtype=np.uint32)
    for k in range(n):
        gram = gram * np.uint32(0x01000193) ^ data[k:k + size]
    gram = (gram * np.uint32(2654435761)) >> np.uint32(32 - bits)
    for k in range(1, n):
        at = block.offsets[1:] - k
        gram[at[at >= 0]] = 1 << bits
    return gram


@dataclass
class Grams:
    """N-gram buckets of a block, with the first entry of each document."""

    ids: np.ndarray
    edge: np.ndarray
    dims: int

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum of each document's weights; one column for each column of ``weights``."""
        out = np.empty((len(self.edge) - 1, weights.shape[1]))
        for k in range(weights.shape[1]):
            total = np.zeros(len(self.ids) + 1)
            np.cumsum(np.append(weights[:, k], 0)[self.ids], out=total[1:])
            out[:, k] = total[self.edge[1:]] - total[self.edge[:-1]]
        return out

    def shares(self) -> np.ndarray:
        doc = np.repeat(np.arange(len(self.edge) - 1), np.diff(self.edge))
        counts = np.bincount(doc * (self.dims + 1) + self.ids, minlength=(len(self.edge) - 1) * (self.dims + 1))
        return (counts.reshape(-1, self.dims + 1)[:, :-1] / np.maximum(np.diff(self.edge), 1)[:, None]).astype(np.float32)


@dataclass(frozen=True)
class Kinds:
    """Which n-grams count: the lengths of character n-grams, words and word pairs, and whether A-Z equal a-z."""

    chars: tuple[int, ...]
    words: bool = False
    lower: bool = False


def grams(block: ts.Block, kinds: Kinds) -> list[Grams]:
    out = [Grams(char_grams(block, n, kinds.lower), block.offsets, 1 << CHAR_BITS) for n in kinds.chars]
    if kinds.words:
        found = block.words(ts.NON_SPACE)
        hashes = block.span_hashes(found.start, found.end, kinds.lower)
        for n in (1, 2):
            gram, first = ts.window_hashes(hashes, found.doc, n)
            edge = np.searchsorted(found.doc[first], np.arange(block.n_docs + 1))
            out.append(Grams((gram >> np.uint64(64 - WORD_BITS)).astype(np.int64), edge, 1 << WORD_BITS))
    return out


@dataclass
class LinearModel:
    """Several binary classifiers that share their features. ``weights`` has one array for each kind of n-gram."""

    kinds: Kinds
    weights: list[np.ndarray]
    bias: np.ndarray

    def margins(self, block: ts.Block) -> np.ndarray:
        out = np.tile(self.bias.astype(float), (block.n_docs, 1))
        for g, w in zip(grams(block, self.kinds), self.weights):
            out += g.sums(w) / np.maximum(np.diff(g.edge), 1)[:, None]
        return out


def features(texts: pa.Array | pa.ChunkedArray, kinds: Kinds) -> np.ndarray:
    """Dense feature shares of a bounded number of texts."""
    out = np.empty((len(texts), (len(kinds.chars) << CHAR_BITS) + (2 * kinds.words << WORD_BITS)), dtype=np.float32)
    for block in ts.blocks(texts, 1 << 18):
        at = 0
        for g in grams(block, kinds):
            out[block.first_row:block.first_row + block.n_docs, at:at + g.dims] = g.shares()
            at += g.dims
    return out


def fit(x: np.ndarray, target: np.ndarray, kinds: Kinds, steps: int = 120, ridge: float = 1e-3) -> LinearModel:
    """Fit one classifier for each column of ``target`` (entries -1 and 1) on the rows of ``x``, which it scales in place."""
    mean = x.mean(axis=0)
    spread = np.sqrt(np.maximum(np.einsum("ij,ij->j", x, x) / len(x) - mean ** 2, 0)) + np.float32(1e-5)
    mean = mean / spread
    x /= spread
    w = np.zeros((x.shape[1], target.shape[1]), dtype=np.float32)
    bias = np.zeros(target.shape[1], dtype=np.float32)
    first, second = [np.zeros_like(w), np.zeros_like(bias)], [np.zeros_like(w), np.zeros_like(bias)]
    for step in range(1, steps + 1):
        margin = x @ w - mean @ w + bias
        slope = (-target / (1 + np.exp(np.clip(margin * target, -30, 30))) / len(x)).astype(np.float32)
        slopes = [x.T @ slope - np.outer(mean, slope.sum(axis=0)) + ridge * w, slope.sum(axis=0)]
        for k, (value, g) in enumerate(zip((w, bias), slopes)):
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            value -= 0.01 * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    dims = [1 << CHAR_BITS] * len(kinds.chars) + [1 << WORD_BITS] * (2 * kinds.words)
    scaled = w / spread[:, None]
    return LinearModel(kinds, np.split(scaled, np.cumsum(dims)[:-1]), bias - mean @ w)


def bounded_sample(keys: DataFrame, label: str, per_label: int, key: str = "doc_id") -> DataFrame:
    """Up to ``per_label`` distinct keys of each label, those with the smallest hashes.

    Only about twice as many keys as wanted are ranked: the rest have hashes too large for the label's number of keys.
    """
    order = F.xxhash64(key)
    sizes = F.broadcast(keys.groupBy(label).agg(F.approx_count_distinct(key).alias("_n")))  # a row for each label
    share = order / F.lit(2.0 ** 64) + 0.5
    few = keys.join(sizes, label).where(share * F.col("_n") < 2 * per_label + 50).drop("_n").distinct()
    ranked = few.withColumn("_rank", F.row_number().over(Window.partitionBy(label).orderBy(order, key)))
    return ranked.where(F.col("_rank") <= per_label).drop("_rank")


def remainder(key: str, n: int) -> Column:
    """crc32 of the key's text modulo ``n``; a missing key counts as an empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % n
