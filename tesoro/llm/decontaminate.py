"""Find and remove benchmark passages in training documents.

Every run of ``n`` consecutive words of a benchmark item is a window; an item
with fewer words, but at least one, is a single window. The windows' hashes are
broadcast, each document's own windows are looked up among them, and every match
is then compared letter by letter. ASCII letters are lower-cased; words are runs
of digits, letters and characters outside ASCII.

The broadcast has a bound: a benchmark with more than ``part_bytes`` of text is
cut into parts, and the documents are scanned once per part. Nothing is shuffled.

Null and empty texts have no words and no hits. Repeated benchmark rows count
once; items without an id mark words but are not listed. An empty benchmark
leaves every document clean.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from . import textscan as ts
from .arrowmap import add_struct, free_name

WINDOW_WORDS = 10
PART_BYTES = 32 << 20
FIELDS = "n_words long, ranges array<long>, items array<string>"


@dataclass
class Windows:
    """The distinct windows of one length, ordered by hash, with the items that hold each."""

    length: int
    hashes: np.ndarray
    seen: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    item_at: np.ndarray
    item: np.ndarray


@dataclass
class Index:
    data: np.ndarray
    names: list[str | None]
    windows: list[Windows]


SEEN_BITS = 20


def build_index(names: list[str | None], texts: pa.Array, n: int = WINDOW_WORDS) -> Index:
    """Index the windows of benchmark texts; ``names`` are the item ids as strings."""
    by_length: dict[int, list] = {}
    data, base = [], 0
    for block in ts.blocks(texts):
        words = block.words(ts.ALNUM)
        hashes = block.span_hashes(words.start, words.end, lower=True)
        count = ts.per_doc(words.doc, block.n_docs)
        for length in np.unique(np.minimum(count[count > 0], n)).tolist():
            whole = count >= n if length == n else count == length
            found, first = ts.window_hashes(hashes, words.doc, length)
            use = whole[words.doc[first]]
            found, first = found[use], first[use]
            at = first[:, None] + np.arange(length)
            by_length.setdefault(length, []).append(
                (found, words.start[at] + base, words.end[at] + base, words.doc[first] + block.first_row))
        data.append(ts._LOWER[block.data])
        base += len(block.data)
    windows = []
    for length, parts in sorted(by_length.items()):
        found, start, end, item = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((item, found))
        found, item = found[order], item[order]
        fresh = np.append(True, (found[1:] != found[:-1]) | (item[1:] != item[:-1]))
        order, found, item = order[fresh], found[fresh], item[fresh]
        hashes, first = np.unique(found, return_index=True)
        seen = np.zeros(1 << SEEN_BITS, dtype=bool)
        seen[hashes >> np.uint64(64 - SEEN_BITS)] = True
        windows.append(Windows(length, hashes, seen, start[order[first]], end[order[first]],
                               np.append(first, len(found)), item))
    return Index(np.concatenate(data) if data else np.zeros(0, np.uint8), names, windows)


def _same_words(block: ts.Block, start: np.ndarray, end: np.ndarray, index: Index, ref_start: np.ndarray,
                ref_end: np.ndarray) -> np.ndarray:
    """For each row of word positions, whether all its words equal the reference row's."""
    size = end - start
    same = (size == ref_end - ref_start).all(axis=1)
    row = np.flatnonzero(same)
    sizes = size[row].ravel()
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    left = ts._LOWER[block.data[np.repeat(start[row].ravel(), sizes) + within]]
    right = index.data[np.repeat(ref_start[row].ravel(), sizes) + within]
    owner = np.repeat(np.repeat(row, size.shape[1]), sizes)
    same[owner[left != right]] = False
    return same


def _expand(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All integers of the ranges [first, last), and the range each is from."""
    sizes = last - first
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return first[owner] + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes), owner


def scan_block(block: ts.Block, index: Index, ranges: list, items: list, compare: int = 1 << 14) -> tuple:
    """Word counts, merged ranges of hit words and item ids by document; adds to those of earlier parts."""
    words = block.words(ts.ALNUM)
    hashes = block.span_hashes(words.start, words.end, lower=True)
    first_word = np.searchsorted(words.doc, np.arange(block.n_docs + 1))
    hit = np.zeros(len(hashes), dtype=bool)
    for doc, known in enumerate(ranges):
        for a, b in zip(known[::2], known[1::2]):
            hit[first_word[doc] + a:first_word[doc] + b] = True
    pairs = []
    for w in index.windows:
        found, first = ts.window_hashes(hashes, words.doc, w.length)
        maybe = np.flatnonzero(w.seen[found >> np.uint64(64 - SEEN_BITS)])
        at = np.minimum(np.searchsorted(w.hashes, found[maybe]), len(w.hashes) - 1)
        equal = w.hashes[at] == found[maybe]
        first, at = first[maybe[equal]], at[equal]
        for k in range(0, len(first), compare):
            f, a = first[k:k + compare], at[k:k + compare]
            span = f[:, None] + np.arange(w.length)
            same = _same_words(block, words.start[span], words.end[span], index, w.starts[a], w.ends[a])
            hit |= ts.covered(f[same], w.length, len(hashes))
            doc_window = np.unique(np.stack([words.doc[f[same]], a[same]]), axis=1)
            which, owner = _expand(w.item_at[doc_window[1]], w.item_at[doc_window[1] + 1])
            pairs.append(np.unique(np.stack([doc_window[0][owner], w.item[which]]), axis=1))
    items = [set(x) for x in items]
    for doc, item in np.concatenate(pairs, axis=1).T.tolist() if pairs else []:
        if index.names[item] is not None:
            items[doc].add(index.names[item])
    edge = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]))).reshape(-1, 2) if len(hit) else np.zeros((0, 2), int)
    merged = [[] for _ in range(block.n_docs)]
    for a, b in edge.tolist():  # a run of hit words may go on into the next documents
        doc = int(words.doc[a])
        while a < b:
            to = min(b, int(first_word[doc + 1]))
            if to > a:
                merged[doc] += [a - int(first_word[doc]), to - int(first_word[doc])]
            a, doc = max(a, to), doc + 1
    return np.diff(first_word), merged, [sorted(x) for x in items]


def with_overlap(docs: DataFrame, benchmark: DataFrame, name: str, text: str = "text", item_id: str = "item_id",
                 item_text: str = "text", n: int = WINDOW_WORDS, part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` plus a struct column: word count, ranges of hit words (from, to, from, ...) and item ids."""
    spark = docs.sparkSession
    bench = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")).distinct()
    size = bench.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // part_bytes) + 1
    before = None
    for part in range(parts):
        rows = bench if parts == 1 else bench.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        table = rows.toArrow()
        index = spark.sparkContext.broadcast(
            build_index(table["item"].to_pylist(), table["text"], n))
        column = name if part == parts - 1 else free_name(docs, f"{name}_{part}")

        def make(index=index, before=before):
            def compute(batch: pa.RecordBatch) -> list:
                ranges = items = [[]] * batch.num_rows
                if before:
                    known = batch.column(before)
                    ranges, items = known.field("ranges").to_pylist(), known.field("items").to_pylist()
                out = [scan_block(b, index.value, ranges[b.first_row:b.first_row + b.n_docs],
                                  items[b.first_row:b.first_row + b.n_docs]) for b in ts.blocks(batch.column(text))]
                return [np.concatenate([x[0] for x in out]),
                        pa.array([r for x in out for r in x[1]], pa.list_(pa.int64())),
                        pa.array([r for x in out for r in x[2]], pa.list_(pa.string()))]
            return compute

        docs = add_struct(docs, column, FIELDS, make, drop=(before,) if before else ())
        if part < parts - 1:
            docs, before = materialize(docs, "overlap"), column
    return docs


def hit_words(overlap: str) -> F.Column:
    """Number of words inside the ranges of an overlap column."""
    ranges = F.col(f"{overlap}.ranges")
    return F.aggregate(F.transform(ranges, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0).cast("long"),
                       lambda a, x: a + x)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW_WORDS, least_words: int = 1,
                      **options) -> DataFrame:
    """Documents without a benchmark passage, with their columns unchanged.

    An item of fewer than ``n`` words counts where a document holds it whole. Very
    short items may be ordinary phrases: those of fewer than ``least_words`` words
    condemn no document.
    """
    if least_words > 1:
        item_text = options.get("item_text", "text")
        words = F.regexp_count(F.lower(item_text), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"))
        benchmark = benchmark.where(words >= least_words)
    name = free_name(docs, "overlap")
    return with_overlap(docs, benchmark, name, n=n, **options).where(F.size(f"{name}.ranges") == 0).drop(name)


def cut_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """Documents with their benchmark passages cut out; the columns are those of ``docs``."""
    name, cut = free_name(docs, "overlap"), free_name(docs, "cut")
    found = with_overlap(docs, benchmark, name, text=text, **options)

    def make():
        def compute(batch: pa.RecordBatch) -> list:
            texts, ranges = batch.column(text), batch.column(name).field("ranges").to_pylist()
            out = texts.to_pylist()
            for block in ts.blocks(texts):
                words = None
                for doc in range(block.n_docs):
                    if known := ranges[block.first_row + doc]:
                        words = words or block.words(ts.ALNUM)
                        first = np.searchsorted(words.doc, doc)
                        keep, at = [], block.offsets[doc]
                        for a, b in zip(known[::2], known[1::2]):
                            keep.append(block.data[at:words.start[first + a]])
                            at = words.end[first + b - 1]
                        keep.append(block.data[at:block.offsets[doc + 1]])
                        out[block.first_row + doc] = np.concatenate(keep).tobytes().decode()
            return [pa.array(out, pa.string())]
        return compute

    out = add_struct(found, cut, "text string", make, drop=(name,))
    return out.select(*(F.col(f"{cut}.text").alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, how many lie in a benchmark window, and the items whose windows occur."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    found = with_overlap(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"), "overlap").drop("text")
    return found.select(
        "doc_id", F.col("overlap.n_words").alias("n_words"), hit_words("overlap").alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "overlap.items"), 256).alias("items_sha256"),
        (F.size("overlap.ranges") > 0).alias("contaminated"))
