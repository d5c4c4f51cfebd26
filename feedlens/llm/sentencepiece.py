"""SentencePiece encoding and decoding with a byte-pair model, for whole text columns.

Two characters that stand side by side in no piece always belong to different tokens. Texts
are cut there into units (mostly a space and a word, or punctuation), which are encoded on
their own; equal units of a block are encoded once. Their texts are joined and indexed by a suffix array as deep as the
longest piece. A binary search for every piece gives its range of occurrences there; the
occurrences are the edges of a lattice, kept by position and length. The edges are then
relaxed: in every unit, the best-scored edge that joins two neighbouring tokens replaces
them (the leftmost of equals), until none is left. Characters without a piece become
bytes. The ids equal those of the SentencePiece library.

Null texts stay null, empty texts have no ids. A literal U+2581 reads back as a space.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from sentencepiece import SentencePieceProcessor

from feedlens.llm.words import polynomial_hashes, ranges, slices, text_column, with_texts

SPACE = "▁"
TEXT_BLOCK = 2 << 20
UNIT_BLOCK = 1 << 17  # characters of distinct units that one suffix array covers
LONG_UNIT = 512       # longer units are merged one by one
NONE = np.iinfo(np.int32).max

_BYTE = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


class PieceTable:
    """The pieces of a model: texts, ids, ranks (equal scores share one) and byte ids."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        size = model.vocab_size()
        texts = [model.id_to_piece(k) for k in range(size)]
        plain = [k for k in range(size) if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k)
                                                or model.is_unused(k))]
        self.ids = np.array(plain, np.int32)
        self.texts = [texts[k] for k in plain]
        self.longest = max(map(len, self.texts))
        _, self.ranks = np.unique([-model.get_score(k) for k in plain], return_inverse=True)
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.chars = self._characters()
        self.place = {t: k for k, t in enumerate(self.texts)}
        raw = [t.replace(SPACE, " ").encode() for t in texts]
        for k in range(size):
            if model.is_byte(k):
                raw[k] = bytes([int(texts[k][3:5], 16)])
            elif model.is_control(k):
                raw[k] = b""
        self.bytes = np.frombuffer(b"".join(raw), np.uint8)
        self.byte_offsets = np.concatenate([[0], np.cumsum([len(r) for r in raw])])
        # By two bytes in a row: whether a token may hold both. Bytes of longer characters always may.
        self.joined = np.zeros((256, 256), bool)
        self.joined[128:] = self.joined[:, 128:] = True
        for t in self.texts:
            raw = t.replace(SPACE, " ").encode()
            self.joined[list(raw[:-1]), list(raw[1:])] = True

    def _characters(self) -> tuple[np.ndarray, np.ndarray]:
        """By piece: its code points, -1 behind its end, and how many it has."""
        lengths = np.array([len(t) for t in self.texts])
        chars = np.full((len(lengths), self.longest), -1, np.int64)
        chars[np.arange(self.longest) < lengths[:, None]] = np.frombuffer("".join(self.texts).encode("utf-32-le"), np.uint32)
        return chars, lengths

    def merge_long(self, text: str) -> list[int]:
        """Token lengths of one unit, by a heap of possible merges: linear memory for any length."""
        length, before, after = [1] * len(text), list(range(-1, len(text) - 1)), list(range(1, len(text) + 1))
        heap: list[tuple[int, int, int]] = []

        def offer(a: int) -> None:
            if a >= 0 and after[a] < len(text):
                size = length[a] + length[after[a]]
                place = self.place.get(text[a : a + size]) if size <= self.longest else None
                if place is not None:
                    heapq.heappush(heap, (int(self.ranks[place]), a, size))

        for a in range(len(text)):
            offer(a)
        while heap:
            _, a, size = heapq.heappop(heap)
            b = after[a]
            if not length[a] or b >= len(text) or length[a] + length[b] != size:
                continue
            length[a], length[b], after[a] = size, 0, after[b]
            if after[b] < len(text):
                before[after[b]] = a
            offer(before[a])
            offer(a)
        return length


def default_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _bisect(columns: list[np.ndarray], wanted: list[np.ndarray], right: bool) -> np.ndarray:
    """Insertion places of keys of several columns in rows sorted by them."""
    low, high = np.zeros(len(wanted[0]), np.int64), np.full(len(wanted[0]), len(columns[0]))
    while (open_ := low < high).any():
        middle = np.minimum((low + high) // 2, len(columns[0]) - 1)
        below, equal = np.zeros(len(low), bool), np.ones(len(low), bool)
        for column, want in zip(columns, wanted):
            have = column[middle]
            below |= equal & (have < want)
            equal &= have == want
        below |= equal & right
        low, high = np.where(open_ & below, middle + 1, low), np.where(open_ & ~below, middle, high)
    return low


def _edges(codes: np.ndarray, ends: np.ndarray, table: PieceTable) -> np.ndarray:
    """By position and length: the piece that stands there, or -1.

    ``codes``: the characters of all units; ``ends``: by position, the end of its unit."""
    depth = table.longest
    rank = np.zeros(0x110000, np.int64)
    alphabet = np.flatnonzero(np.bincount(codes))
    rank[alphabet] = np.arange(1, len(alphabet) + 1)
    bits = int(len(alphabet) + 1).bit_length()
    width = 63 // bits
    ranked = np.concatenate([rank[codes], np.zeros(depth, np.int64)])
    room = ends - np.arange(len(codes))
    chars, lengths = table.chars
    piece_ranks = np.where(chars >= 0, rank[chars], 0)
    usable = ((piece_ranks > 0).sum(1) == lengths)
    columns, low, high = [], [], []
    for first in range(0, depth, width):
        key, least, most = np.zeros(len(codes), np.int64), np.zeros(usable.sum(), np.int64), np.zeros(usable.sum(), np.int64)
        for k in range(first, first + width):
            inside = k < depth
            key = (key << bits) | (ranked[k : k + len(codes)] * (room > k) if inside else 0)
            own = piece_ranks[usable, k] if inside else np.zeros(len(least), np.int64)
            least = (least << bits) | own
            most = (most << bits) | np.where(k < lengths[usable], own, (1 << bits) - 1)
        columns.append(key)
        low.append(least)
        high.append(most)
    suffixes = np.lexsort(columns[::-1])
    columns = [c[suffixes] for c in columns]
    start, stop = _bisect(columns, low, False), _bisect(columns, high, True)
    position = suffixes[ranges(start, stop - start)]
    piece = np.repeat(np.flatnonzero(usable), stop - start)
    by_position = np.full((len(codes), depth + 1), -1, np.int32)
    by_position[position, lengths[piece]] = piece
    return by_position


def _relax(by_position: np.ndarray, unit_start: np.ndarray, size: int, table: PieceTable) -> np.ndarray:
    """By position: the length of the token that starts there, 0 inside tokens."""
    depth = table.longest
    length = np.ones(size, np.int64)
    ranks = np.append(table.ranks, NONE)  # of piece -1: none
    at = np.arange(size)
    unit = np.repeat(np.arange(len(unit_start)), np.diff(np.append(unit_start, size)))
    while len(at) > 1:
        joined = length[at[:-1]] + length[at[1:]]
        possible = (unit[:-1] == unit[1:]) & (joined <= depth)
        rank = np.full(len(at), NONE, np.int64)
        rank[:-1][possible] = ranks[by_position[at[:-1][possible], joined[possible]]]
        first = np.flatnonzero(np.concatenate([[True], unit[1:] != unit[:-1]]))
        best = np.minimum.reduceat((rank << 32) | np.arange(len(at)), first)
        merging = (best >> 32) < NONE
        left = best[merging] & 0xFFFFFFFF
        length[at[left]] += length[at[left + 1]]
        length[at[left + 1]] = 0
        keep = np.repeat(merging, np.diff(np.append(first, len(at))))
        keep[left + 1] = False
        at, unit = at[keep], unit[keep]
    return length


def _encode_units(units: list[str], table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all units, one after another, and how many each has."""
    codes = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32).astype(np.int64)
    sizes = np.array([len(u) for u in units])
    start = np.cumsum(sizes) - sizes
    if len(units) == 1 and sizes[0] > LONG_UNIT:
        length = np.array(table.merge_long(units[0]))
        token = np.flatnonzero(length)
        piece = np.array([table.place.get(units[0][a : a + n], -1) for a, n in zip(token.tolist(), length[token].tolist())])
    else:
        by_position = _edges(codes, np.repeat(start + sizes, sizes), table)
        length = _relax(by_position, start, len(codes), table)
        token = np.flatnonzero(length)
        piece = by_position[token, length[token]]
    # A character without a piece gives one id for each of its UTF-8 bytes.
    code = codes[token]
    n_bytes = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
    counts = np.where(piece < 0, n_bytes, 1)
    first = np.cumsum(counts) - counts
    ids = np.empty(counts.sum(), np.int32)
    ids[first[piece >= 0]] = table.ids[piece[piece >= 0]]
    for k in np.flatnonzero(piece < 0).tolist():
        ids[first[k] : first[k] + counts[k]] = table.byte_ids[list(chr(code[k]).encode())]
    tokens_before = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(token, np.append(start, len(codes)))]
    return ids, np.diff(tokens_before)


def encode_texts(rows: pa.RecordBatch, column: str, table: PieceTable) -> pa.ListArray:
    """The ids of each text of a column."""
    data, offsets = text_column(rows, column)
    sizes = np.diff(offsets)
    data = np.insert(data, offsets[:-1][sizes > 0], 32)  # every text begins with a space
    offsets = np.concatenate([[0], np.cumsum(sizes + (sizes > 0))])
    if not len(data):
        ids, row_ends = np.empty(0, np.int32), np.zeros(len(offsets), np.int64)
    else:
        begins = np.ones(len(data), bool)
        begins[1:] = ~table.joined[data[:-1], data[1:]]
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(begins)
        _, one, unit = np.unique(polynomial_hashes(_BYTE, data, start), return_index=True, return_inverse=True)
        unit, ends = unit.astype(np.int32), np.append(start, len(data))[one + 1]
        texts = [data[a:b].tobytes().decode().replace(" ", SPACE) for a, b in zip(start[one].tolist(), ends.tolist())]
        parts, counts, block, size = [], np.zeros(len(texts), np.int64), [], 0
        firsts = np.zeros(len(texts), np.int64)
        total = 0

        def flush() -> None:
            nonlocal total
            found, n = _encode_units([texts[k] for k in block], table)
            counts[block], firsts[block] = n, total + np.cumsum(n) - n
            parts.append(found)
            total += len(found)

        for k, text in enumerate(texts):
            if len(text) > LONG_UNIT:
                waiting, block = block, [k]
                flush()
                block = waiting
                continue
            block.append(k)
            size += len(text)
            if size >= UNIT_BLOCK:
                flush()
                block, size = [], 0
        if block:
            flush()
        ids = np.concatenate(parts)[ranges(firsts[unit], counts[unit])]
        row_ends = np.concatenate([[0], np.cumsum(counts[unit])])[np.searchsorted(start, offsets)]
    missing = rows.column(rows.schema.get_field_index(column)).is_null()
    return pa.ListArray.from_arrays(pa.array(row_ends, pa.int32()), pa.array(ids, pa.int32()), mask=missing)


def decode_ids(ids: pa.ListArray, table: PieceTable) -> pa.Array:
    """The text of each list of ids; byte sequences that are no UTF-8 read as U+FFFD."""
    values = ids.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    sizes = np.diff(table.byte_offsets)[values]
    raw = table.bytes[ranges(table.byte_offsets[values], sizes)].tobytes()
    rows = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
    ends = np.concatenate([[0], np.cumsum(sizes)])[rows].tolist()
    texts = [raw[a:b].removeprefix(b" ").decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]
    return pa.array(texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False))


def with_ids(docs: DataFrame, model_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of its text in column ``ids``, which replaces one of that name."""
    table = PieceTable(model_file)
    marked = docs.select(F.struct("*").alias("row"))
    schema = marked.withColumn("ids", F.lit(None).cast("array<int>")).schema

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(with_texts(batches, text), "text", TEXT_BLOCK):
            yield pa.RecordBatch.from_arrays([rows.column(0), encode_texts(rows, "text", table)], ["row", "ids"])

    kept = [F.col(f"row.`{c}`") for c in docs.columns if c != ids]
    return marked.mapInArrow(encode, schema).select(*kept, F.col("ids").alias(ids))


def with_text(docs: DataFrame, model_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text that its ids stand for in column ``text``, which replaces one of that name."""
    table = PieceTable(model_file)
    marked = docs.select(F.struct("*").alias("row"), F.col(ids).alias("ids"))
    schema = marked.select("row").withColumn("text", F.lit(None).cast("string")).schema

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for first in range(0, rows.num_rows, 1000):
                part = rows.slice(first, 1000)
                yield pa.RecordBatch.from_arrays([part.column(0), decode_ids(part.column(1), table)], ["row", "text"])

    kept = [F.col(f"row.`{c}`") for c in docs.columns if c != text]
    return marked.mapInArrow(decode, schema).select(*kept, F.col("text").alias(text))


def document_tokens(spark: SparkSession, sf_dir: str, model_file: str | None = None) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    model_file = model_file or default_model()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    both = with_text(with_ids(docs, model_file), model_file)
    return both.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
                       (F.col("decoded") == F.col("text")).alias("restored"))
