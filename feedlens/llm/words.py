"""Words of Arrow text columns as numpy arrays.

A word is a maximal run of bytes other than space and the control bytes 0x09-0x0D.
Texts are taken in blocks of half a megabyte, so the memory of a task follows the block
size and the longest single text, never the number of rows. All arrays of a block are
built by vectorized steps over its bytes; nothing loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
SPACES = np.array([9, 10, 11, 12, 13, 32], np.uint8)

IS_WORD = np.ones(256, bool)
IS_WORD[SPACES] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUE = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUE[SPACES] = 0


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 2**64)
    return tuple(np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size - 1, b, np.uint64)]))
                 for b in (_BASE, inverse))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def polynomial_hashes(values: np.ndarray, data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start to the next, wherever in the data they stand.

    ``values``: one odd number a byte, or 0 for bytes that do not count."""
    out, first = np.empty(len(start), np.uint64), 0
    while first < len(start):  # a block of bytes at a time, or one longer piece
        stop = max(int(np.searchsorted(start, start[first] + BLOCK_BYTES)), first + 1)
        own = start[first:stop] - start[first]
        part = values[data[start[first] : start[stop] if stop < len(start) else len(data)]]
        powers, inverse = _powers(1 << max(len(part).bit_length(), BLOCK_BYTES.bit_length()))
        out[first:stop] = np.add.reduceat(part * powers[: len(part)], own) * inverse[own]
        first = stop
    return mixed(out)


def range_hashes(h: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the values from each begin to its end; ranges may overlap."""
    powers, inverse = _powers(1 << max(len(h).bit_length(), BLOCK_BYTES.bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(h * powers[: len(h)])])
    return mixed((sums[end] - sums[begin]) * inverse[begin])


def ranges(start: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - counts), counts)


def text_column(rows: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset of each row in them; null is empty."""
    texts = rows.column(rows.schema.get_field_index(column)).cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each piece holds about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(column))), 0)
        offsets = np.concatenate([[0], np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)])
        row = 0
        while row < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
            stop = min(max(stop, row + 1), batch.num_rows)
            yield batch.slice(row, stop - row)
            row = stop


def with_texts(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Batches whose first column holds whole rows, with one field of these as column ``text``.

    So a text is sent to Python and held in memory only once."""
    for batch in batches:
        yield batch.append_column("text", batch.column(0).field(column))


class Words:
    """The words of one slice: byte ranges, word counts by row and 64-bit hashes."""

    def __init__(self, rows: pa.RecordBatch, column: str, lower: bool = False):
        self.rows = rows
        data, self.offsets = text_column(rows, column)
        self.data = _LOWER[data] if lower else data
        inside = IS_WORD[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        full = self.offsets[:-1][np.diff(self.offsets) > 0]
        begins[full] = inside[full]
        last = self.offsets[1:][np.diff(self.offsets) > 0] - 1
        ends[last] = inside[last]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.offsets)  # by row, and the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def row(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """One 64-bit hash a word, equal for equal bytes in every task and run."""
        return polynomial_hashes(_BYTE_VALUE, self.data, self.start)

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of ``size`` consecutive words of one row, and the index of each run's first word."""
        h = self.hashes
        if len(h) < size:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        at = np.flatnonzero(self.row[: len(h) - size + 1] == self.row[size - 1 :])
        return run_hashes(h, size)[at], at

    def texts(self) -> np.ndarray:
        """The bytes of each word (for few words: one Python object each)."""
        raw = self.data.tobytes()
        return np.array([raw[a:b] for a, b in zip(self.start.tolist(), self.end.tolist())], object)


def run_hashes(h: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive values."""
    total = np.zeros(len(h) - size + 1, np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + h[k : k + len(total)]
    return mixed(total)


def word_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", lower: bool = False) -> Iterator[Words]:
    for rows in slices(batches, column):
        yield Words(rows, column, lower)
