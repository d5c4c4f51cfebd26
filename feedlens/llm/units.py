"""Texts cut into short units that tokenizers treat alone, so that equal ones are handled once.

A space is set before each text, and the text is cut before every space that stands between
other characters and begins a word. Byte-pair tokenizers that hold spaces only at the start of a
token, or split words off before they merge, never build a token across such a cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from feedlens.llm.words import text_column

UNIT_TEXT_BLOCK = 4 << 20

# Bytes after which a space may be cut off: not a space, nor the last byte of U+2581, which
# SentencePiece reads as one. Some characters that end in this byte are only cut less often.
_BEFORE = np.ones(256, bool)
_BEFORE[[0x20, 0x81]] = False

# Bytes that may follow the space: no white space, nor the first byte of white space or of U+2581.
_AFTER = np.ones(256, bool)
_AFTER[:0x21] = _AFTER[[0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False


class Units:
    """The units of a text column.

    ``distinct``: their bytes; ``number``: by unit, its place there; ``first``: by row, its first
    unit, and the end. Null and empty texts have no units. ``apart`` marks further pairs of
    bytes to cut between."""

    def __init__(self, rows: pa.RecordBatch, column: str, apart: np.ndarray | None = None):
        data, offsets = text_column(rows, column)
        full = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][full], 0x20)
        offsets = offsets + np.concatenate([[0], np.cumsum(full)])
        cut = np.zeros(len(data), bool)
        cut[1:-1] = (data[1:-1] == 0x20) & _BEFORE[data[:-2]] & _AFTER[data[2:]]
        if apart is not None:
            cut[1:] |= apart[data[:-1], data[1:]]
        cut[offsets[:-1][full]] = True
        start = np.flatnonzero(cut)
        ends = np.append(start, len(data)).astype(np.int64)
        pieces = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])
        found = pieces.dictionary_encode()
        self.distinct: list[bytes] = found.dictionary.to_pylist()
        self.number = found.indices.to_numpy()
        self.first = np.searchsorted(start, offsets)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum over each text of a value that each distinct unit has."""
        return np.diff(np.concatenate([[0], np.cumsum(values[self.number], dtype=np.int64)])[self.first])
