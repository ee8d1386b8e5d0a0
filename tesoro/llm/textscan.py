"""Words, word hashes and word windows of whole Arrow text columns, computed with numpy.

The per-document operators run inside ``mapInArrow``. They read the UTF-8 bytes
of a batch in place and work on blocks of whole documents, so that a task holds
a few megabytes of arrays whatever the size of its batch. A single document
larger than a block makes a block of its own.

Word classes are sets of bytes. Bytes from 0x80 up only occur in characters
outside ASCII, so a class that holds all of them treats those characters as
part of a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

_ODD = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1


def byte_class(ranges: str) -> np.ndarray:
    """256 flags from ranges such as ``"09 az"``; bytes from 0x80 up always belong."""
    flags = np.zeros(256, dtype=bool)
    flags[0x80:] = True
    for pair in ranges.split():
        flags[ord(pair[0]):ord(pair[1]) + 1] = True
    return flags


#: Digits, ASCII letters and everything outside ASCII.
ALNUM = byte_class("09 AZ az")
#: Everything but ASCII white space.
NON_SPACE = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, up to the longest block seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES * 2)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


@dataclass
class Words:
    """Words of a block: byte positions and the document each belongs to."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray


@dataclass
class Block:
    """Whole documents laid end to end. ``offsets`` has one entry more than there are documents."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n_docs(self) -> int:
        return len(self.offsets) - 1

    def text(self, doc: int) -> bytes:
        return self.data[self.offsets[doc]:self.offsets[doc + 1]].tobytes()

    def runs(self, member: np.ndarray) -> Words:
        """Maximal runs of flagged bytes that do not cross a document's border."""
        if not len(self.data):
            none = np.zeros(0, dtype=np.int64)
            return Words(none, none, none)
        border = np.zeros(len(self.data) + 1, dtype=bool)
        border[self.offsets] = True
        begins = member.copy()
        begins[1:] &= ~member[:-1] | border[1:-1]
        ends = member.copy()
        ends[:-1] &= ~member[1:] | border[1:-1]
        start = np.flatnonzero(begins)
        return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(self.offsets, start, "right") - 1)

    def words(self, members: np.ndarray) -> Words:
        return self.runs(members[self.data])

    def span_hashes(self, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
        """64-bit hashes of byte spans; equal spans have equal hashes wherever they stand."""
        up, down = _POWERS.upto(len(self.data) + 1)
        values = _VALUES[_LOWER] if lower else _VALUES
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(values[self.data] * up[:-1], out=sums[1:])
        return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole documents. A null counts as an empty text."""
    first = 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        chunk = chunk.cast(pa.large_string()).fill_null("")
        _, offsets, data = chunk.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[chunk.offset:chunk.offset + len(chunk) + 1] if len(chunk) \
            else np.zeros(1, dtype=np.int64)
        data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
        at = 0
        while at < len(chunk):
            to = int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1
            to = min(max(to, at + 1), len(chunk))
            yield Block(first + at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
            at = to
        first += len(chunk)


def equal_rows(column: pa.Array, width: int) -> np.ndarray:
    """The values of a binary column, all ``width`` bytes long and none null, as rows of bytes; nothing is copied."""
    _, offsets, data = column.cast(pa.large_binary()).buffers()
    if not len(column):
        return np.zeros((0, width), dtype=np.uint8)
    first = int(np.frombuffer(offsets, dtype=np.int64)[column.offset])
    return np.frombuffer(data, np.uint8, len(column) * width, first).reshape(-1, width)


def window_hashes(hashes: np.ndarray, doc: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside one document, and the index of each run's first word."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        total += hashes[k:k + count] * np.uint64(pow(_ODD, k + 1, 1 << 64))
    first = np.flatnonzero(doc[:count] == doc[n - 1:])
    return mix(total[first]), first


def covered(first: np.ndarray, n: int, n_words: int) -> np.ndarray:
    """Flags of the words inside any of the runs of ``n`` words that begin at ``first``."""
    steps = np.zeros(n_words + 1, dtype=np.int64)
    np.add.at(steps, first, 1)
    np.add.at(steps, first + n, -1)
    return np.cumsum(steps[:-1]) > 0


def per_doc(doc: np.ndarray, n_docs: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Count, or sum of weights, by document."""
    sums = np.bincount(doc, weights=weights, minlength=n_docs)
    return sums.astype(np.int64) if weights is None or weights.dtype.kind in "biu" else sums
