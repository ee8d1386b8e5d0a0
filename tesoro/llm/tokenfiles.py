"""Token ids in binary shards, with constant-time access by document key.

A shard holds the documents of one key range in ascending order:

- the token ids, two bytes each where the vocabulary allows it, else four;
- a minimal perfect hash index: one displacement for each bucket of keys, and for each
  slot a fingerprint of its key, the number of its first row and of its rows;
- the end of every row's ids and the row's key;
- a JSON footer with the sizes of these parts, and the footer's own length.

To find a key, its bucket's displacement gives the slot, the fingerprint tells whether the
key is there, and the row's end gives its place among the ids.

Each attempt of a task writes a file of its own; the manifest lists the files of the
attempts that succeeded. Null texts are empty documents. Rows without a key stand
first and are not in the index. Rows that share a key follow each other.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import fresh_dir, materialize
from .arrowmap import free_name
from .piececount import byte_alphabet
from .store import locate
from .textscan import mix

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
#: Distinct words whose ids a Python worker remembers at once.
REMEMBERED = 200_000
#: Bytes of text that are cut into words at once.
SLICE_BYTES = 4 << 20
#: What may follow a word without changing the word's own ids.
MARKS = ".,;:!?#$%&*"
KEYS_PER_BUCKET = 3
#: Whoever reads a shard from one end to the other asks the store for this many bytes at a time.
READ_AHEAD = 4 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPELLING = {byte: name for name, byte in byte_alphabet().items()}


def build_index(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Displacement of each bucket, and slot of each of the distinct ``keys``; slots are 0 to n - 1.

    Buckets are placed from the largest down, all of one size at a time: those whose slots are free at the current
    displacement take them, the others try the next. Single keys take the slots that are left.
    """
    n = len(keys)
    hashed = mix(keys.astype(np.int64).view(np.uint64) + _STEP)
    shift = np.zeros(max(1, -(-n // KEYS_PER_BUCKET)), dtype=np.int64)
    bucket = (hashed % np.uint64(len(shift))).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    names, first, size = np.unique(bucket[order], return_index=True, return_counts=True)
    slot, free = np.empty(n, dtype=np.int64), np.ones(n, dtype=bool)
    for many in sorted(set(size.tolist()) - {1}, reverse=True):
        which = np.flatnonzero(size == many)
        rows, tried = order[first[which][:, None] + np.arange(many)], 0
        while len(rows):
            tried += 1
            wish = _slots(hashed[rows], np.int64(tried), n)
            good = free[wish].all(axis=1) & (np.diff(np.sort(wish, axis=1), axis=1) > 0).all(axis=1)
            at = np.flatnonzero(good)
            _, owner = np.unique(wish[at].ravel(), return_index=True)
            alone = np.bincount(owner // many, minlength=len(at)) == many
            at = at[alone]
            slot[rows[at]], free[wish[at]], shift[names[which[at]]] = wish[at], False, tried
            rest = np.ones(len(rows), dtype=bool)
            rest[at] = False
            rows, which = rows[rest], which[rest]
    single = np.flatnonzero(size == 1)
    slot[order[first[single]]] = np.flatnonzero(free)
    shift[names[single]] = -1 - np.flatnonzero(free)
    return shift, slot


def _slots(hashed: np.ndarray, shift: np.ndarray, n: int) -> np.ndarray:
    return (mix(hashed + np.asarray(shift).astype(np.uint64) * _STEP) % np.uint64(n)).astype(np.int64)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.int64).view(np.uint64) ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype(np.uint32)


class Encoder(dict):
    """Token ids of texts as bytes.

    A tokenizer that drops white space treats each word between spaces alone, so words' ids are remembered. If it also
    takes a run of letters as one piece in lower case, words of Latin letters go straight to its model, without the
    steps that would not change them. Other tokenizers get whole texts.
    """

    def __init__(self, tokenizer: str) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.model = Tokenizer.from_str(tokenizer)
        self.width = np.dtype("<u2" if max(self.model.get_vocab_size(), END_ID) <= 1 << 16 else "<u4")
        alone = [self._ids(x) for x in ("one", "two", "'", "three")]
        self.by_word = self._ids(" one  two\n' three ") == sum(alone, [])
        self.by_letters = self.by_word and self._keeps_letters()
        self.pieces = self.model.model

    def _ids(self, text: str) -> list[int]:
        return self.model.encode(text, add_special_tokens=False).ids

    def _keeps_letters(self) -> bool:
        """Whether a run of Latin letters becomes one piece, its lower-case bytes, apart from the marks after it."""
        steps, letters = self.model.normalizer, "".join(c for c in map(chr, range(256)) if c.isalpha())
        if steps is None or self.model.pre_tokenizer is None:
            return False
        made = self.model.pre_tokenizer.pre_tokenize_str(steps.normalize_str(letters + MARKS))
        return [piece for piece, _ in made] == [_byte_names(letters.lower()), MARKS]

    def _learn(self, words: list[str]) -> None:
        rest = []
        for word in words:
            letters = word.rstrip(MARKS)
            if self.by_letters and letters.isalpha() and max(letters) <= "\xff":
                name, marks = letters.lower(), word[len(letters):]
                if name not in self:
                    self[name] = np.array([t.id for t in self.pieces.tokenize(_byte_names(name))], self.width).tobytes()
                if marks not in self:
                    self[marks] = np.array(self._ids(marks), self.width).tobytes()
                self[word] = self[name] + self[marks]
            else:
                rest.append(word)
        for word, found in zip(rest, self.model.encode_batch_fast(rest, add_special_tokens=False)):
            self[word] = np.array(found.ids, self.width).tobytes()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; no text is null."""
        if not self.by_word:
            return [np.array(e.ids, self.width).tobytes()
                    for e in self.model.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
        if len(self) > REMEMBERED:  # common words came first, so the latest are forgotten
            for word in list(self)[REMEMBERED // 2:]:
                del self[word]
        split = pc.split_pattern(pc.replace_substring(texts.cast(pa.large_string()), "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([word for word in words if word not in self])
        ids = pa.array([self[word] for word in words], pa.large_binary()).take(coded.indices)
        _, ends, data = ids.buffers()
        edges = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()].tolist()
        data = memoryview(data) if data is not None else b""
        return [bytes(data[a:b]) for a, b in zip(edges, edges[1:])]


def _byte_names(text: str) -> str:
    """A text as byte-level vocabularies spell it."""
    return text if text.isascii() else text.encode().decode("latin-1").translate(_SPELLING)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Runs of whole texts of about ``size`` bytes; a longer text is a run of its own."""
    ends, at = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64), 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
        yield texts.slice(at, to - at)
        at = to


@lru_cache(maxsize=1)
def worker_encoder(tokenizer: str) -> Encoder:
    """The encoder of this Python worker, which serves many tasks one after the other."""
    return Encoder(tokenizer)


def _write_shards(folder: str, tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sizes, keys, path = worker_encoder(tokenizer), [], [], f"{folder}/{uuid.uuid4().hex}.ids"
        end = np.array([end_id], encoder.width).tobytes()
        files, place = locate(path)
        files.create_dir(place.rpartition("/")[0], recursive=True)
        with files.open_output_stream(place) as out:
            for batch in batches:
                keys.append(batch.column("key"))
                texts = batch.column("text").fill_null("")
                for part in slices(texts):
                    for ids in encoder.encode(part):
                        out.write(ids + end)
                        sizes.append(len(ids) // encoder.width.itemsize + 1)
                    # The worker stays for later tasks, which need this memory.
                    pa.default_memory_pool().release_unused()
            key = pa.chunked_array(keys, pa.int64())
            unnamed = key.null_count
            named = key.slice(unnamed).to_numpy()
            distinct, first, count = np.unique(named, return_index=True, return_counts=True)
            shift, slot = build_index(distinct)
            order = np.argsort(slot)
            parts = {"shift": shift, "fingerprint": fingerprints(distinct)[order],
                     "row": (first + unnamed)[order].astype(np.int64), "rows": count[order].astype(np.int64),
                     "ends": np.cumsum(sizes, dtype=np.int64), "keys": named.astype(np.int64)}
            for array in parts.values():
                out.write(array.astype(array.dtype.newbyteorder("<")).tobytes())
            footer = json.dumps({"ids": int(sum(sizes)), "width": encoder.width.str, "unnamed": unnamed,
                                 "parts": {k: [v.dtype.newbyteorder("<").str, len(v)] for k, v in parts.items()}}).encode()
            out.write(footer + len(footer).to_bytes(8, "little"))
        if sizes:
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "path": [path],
                "first_key": pa.array([named[0] if len(named) else None], pa.int64()),
                "last_key": pa.array([named[-1] if len(named) else None], pa.int64()),
                "n_docs": [len(sizes)], "n_ids": [int(sum(sizes))]})
    return run


def file_positions(docs: DataFrame, name: str = "position") -> DataFrame:
    """``docs``, which must come straight from files, plus each row's number in the order of the files and their rows.

    Files are in order of the number that Spark gives them (``part-00012``), then of their paths.
    """
    path, row, before = (free_name(docs, c) for c in ("file", "row", "before"))
    place = [F.col("_metadata.file_path").alias(path), F.col("_metadata.row_index").alias(row)]
    sizes = docs.select(*place).groupBy(path).agg((F.max(row) + 1).alias("n"))
    number = F.regexp_extract(path, r"part-(\d+)[^/]*$", 1).try_cast("long")
    earlier = F.sum("n").over(Window.orderBy(number, path)) - F.col("n")
    starts = materialize(sizes.select(path, earlier.alias(before)), "file_rows")
    return docs.select("*", *place).join(starts, path).select(*docs.columns, (F.col(before) + F.col(row)).alias(name))


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text",
                 end_id: int = END_ID) -> DataFrame:
    """Write the token ids of ``docs`` in key order and return the manifest: a row for each shard, with its start.

    ``tokenizer`` is the tokenizer's JSON text.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    shards = materialize(ordered.mapInArrow(
        _write_shards(folder, tokenizer, end_id),
        "part int, path string, first_key long, last_key long, n_docs long, n_ids long"), "token_shards")
    return shards.withColumn("start", F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids"))


class Shard:
    """An open shard. The index is read at once, token ids when they are asked for.

    ``ahead`` is the least number of bytes to read at a time, for readers that go on to the next rows.
    """

    def __init__(self, path: str, ahead: int = 0) -> None:
        self.ahead, self.held, self.held_at = ahead, b"", 0
        files, place = locate(path)
        self.file = files.open_input_file(place)
        size = self.file.size()
        tail = int.from_bytes(self.file.read_at(8, size - 8), "little")
        self.footer = json.loads(self.file.read_at(tail, size - 8 - tail))
        self.width = np.dtype(self.footer["width"])
        at = self.footer["ids"] * self.width.itemsize
        for name, (kind, length) in self.footer["parts"].items():
            kind = np.dtype(kind)
            setattr(self, name, np.frombuffer(self.file.read_at(length * kind.itemsize, at), kind))
            at += length * kind.itemsize

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and number of rows of each key; no rows for keys that are not in the shard."""
        n = len(self.row)
        if not n:
            return np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=np.int64)
        hashed = mix(keys.astype(np.int64).view(np.uint64) + _STEP)
        shift = self.shift[(hashed % np.uint64(len(self.shift))).astype(np.int64)]
        slot = np.where(shift < 0, -1 - shift, _slots(hashed, np.maximum(shift, 0), n))
        there = self.fingerprint[slot] == fingerprints(keys)
        return self.row[slot], np.where(there, self.rows[slot], 0)

    def ids(self, row: int, to: int | None = None) -> np.ndarray:
        """Token ids of a row, or of the rows from ``row`` up to ``to``."""
        first = int(self.ends[row - 1]) if row else 0
        last = int(self.ends[(row if to is None else to - 1)])
        begin, end = first * self.width.itemsize, last * self.width.itemsize
        if begin < self.held_at or end > self.held_at + len(self.held):
            stop = min(max(end, begin + self.ahead), self.footer["ids"] * self.width.itemsize)
            self.held, self.held_at = self.file.read_at(stop - begin, begin), begin
        return np.frombuffer(self.held, self.width, last - first, begin - self.held_at)


def read_documents(manifest: DataFrame) -> DataFrame:
    """Every stored document, each key looked up in its shard's index: key, start, number and crc32 of its ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                shard = Shard(path, READ_AHEAD)
                first, count = shard.find(np.unique(shard.keys))
                rows = np.concatenate([np.arange(shard.footer["unnamed"]), np.repeat(first - np.cumsum(count) + count, count)
                                       + np.arange(count.sum())]).astype(np.int64)
                keys = pa.array([None] * shard.footer["unnamed"] + shard.keys[rows[shard.footer["unnamed"]:] - shard.footer["unnamed"]].tolist(), pa.int64())
                begin = np.append(0, shard.ends)[rows]
                sums = np.fromiter((zlib.crc32(shard.ids(r).astype("<u4").tobytes()) for r in rows.tolist()), np.int64, len(rows))
                yield pa.RecordBatch.from_arrays([keys, pa.array(begin + start), pa.array(shard.ends[rows] - begin), pa.array(sums)],
                                                 names=["key", "start", "n_tokens", "ids_crc32"])
    # A number of partitions of its own keeps adaptive execution from merging the few small rows into one reading task.
    return manifest.select("path", "start").repartition(max(1, manifest.count())).mapInArrow(run, "key long, start long, n_tokens long, ids_crc32 long")


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer's JSON text; the file defaults to one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def write_in_file_order(docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write token files that keep the order of ``docs``' own files, and read them back: position, key, place and sum."""
    position = free_name(docs, "position")
    numbered = file_positions(docs, position)
    found = read_documents(write_tokens(numbered, folder, tokenizer, position, text)).withColumnRenamed("key", "position")
    return found.join(numbered.select(F.col(position).alias("position"), F.col(key).alias("doc_id")), "position")


def document_tokens(spark: SparkSession, base_dir: str, tokenizer: str | None = None, folder: str | None = None) -> DataFrame:
    """Write the documents' token files and read every document back."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    manifest = write_tokens(docs, folder or fresh_dir(spark, "tokens"), read_tokenizer(tokenizer))
    return read_documents(manifest).withColumnRenamed("key", "doc_id")
