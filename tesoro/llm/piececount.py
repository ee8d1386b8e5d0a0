"""Token counts from a longest-match automaton, without building the pieces.

The vocabulary is a trie of byte strings. A node's failure link leads to where
matching goes on after the longest pieces that fit the node's text have been taken,
and the node stores how many pieces that was. Reading a word is then one pass over
its bytes that adds up stored numbers.

Words are runs of letters, digits and marks, or runs of other visible characters.
A word with a part that no piece covers counts as one unknown token. Null and
empty texts have no tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .arrowmap import add_struct

WORD = re.compile(r"\w+|[^\w\s]+")
VOCABULARY = "word_bpe_49k.json"
#: Distinct words whose lengths a task remembers at once.
REMEMBERED = 500_000


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabularies.

    Printable bytes stand for themselves; the others follow from code point 256 in order.
    """
    printable = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def read_pieces(path: str) -> set[bytes]:
    """Byte strings of a byte-level vocabulary file, without its marks for the end of a word."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    end, alphabet = model.get("end_of_word_suffix") or "", byte_alphabet()
    names = (name.removesuffix(end) if end else name for name in model["vocab"])
    return {bytes(alphabet[c] for c in name) for name in names if name and all(c in alphabet for c in name)}


class PieceAutomaton:
    """Greedy longest-match lengths in one pass over a word's bytes."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        self.next: dict[int, int] = {}
        self.fail, self.popped = [-1], [0]
        ends, order = [False], []
        for piece in sorted(pieces):
            node = 0
            for byte in piece:
                child = self.next.get(node << 8 | byte)
                if child is None:
                    child = self.next[node << 8 | byte] = len(ends)
                    ends.append(False)
                    order.append((len(order), node, byte, child))
                node = child
            ends[node] = True
        self.fail, self.popped = [-1] * len(ends), [0] * len(ends)
        depth = [0] * len(ends)
        for _, parent, _, child in order:  # a parent is numbered before its children
            depth[child] = depth[parent] + 1
        for _, parent, byte, child in sorted(order, key=lambda x: depth[x[3]]):
            if ends[child]:
                self.fail[child], self.popped[child] = 0, 1
                continue
            count, at = self.popped[parent], self.fail[parent]
            while at >= 0 and (at << 8 | byte) not in self.next:
                count, at = count + self.popped[at], self.fail[at]
            if at >= 0:
                self.fail[child], self.popped[child] = self.next[at << 8 | byte], count

    def length(self, word: bytes) -> int:
        """Number of pieces; 1 for a word that cannot be covered."""
        count, node = 0, 0
        for byte in word:
            while (child := self.next.get(node << 8 | byte)) is None:
                count, node = count + self.popped[node], self.fail[node]
                if node < 0:
                    return 1
            node = child
        while node > 0:
            count, node = count + self.popped[node], self.fail[node]
        return count if node == 0 else 1


class _Lengths(dict):
    """Lengths of words met so far; forgets them all when there are too many."""

    def __init__(self, automaton: PieceAutomaton) -> None:
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = length = self.automaton.length(word.encode())
        return length


def with_token_count(docs: DataFrame, automaton: PieceAutomaton, name: str, text: str = "text", lower: bool = True) -> DataFrame:
    """``docs`` plus a struct column: number of words and of tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def make():
        lengths = _Lengths(shared.value)

        def compute(batch: pa.RecordBatch) -> list:
            out = np.zeros((batch.num_rows, 2), dtype=np.int64)
            for row, value in enumerate(batch.column(text)):
                if value := value.as_py():
                    words = WORD.findall(value.lower() if lower else value)
                    out[row] = len(words), sum(map(lengths.__getitem__, words))
            return [out[:, 0].copy(), out[:, 1].copy()]
        return compute

    return add_struct(docs, name, "n_words long, n_tokens long", make)


def document_token_counts(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Per document: words and greedy word-piece tokens; the vocabulary file defaults to one in ``TOKENIZER_DIR``."""
    automaton = PieceAutomaton(read_pieces(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return with_token_count(docs, automaton, "counts").select("doc_id", "counts.*")
