"""Align the tokens of two tokenizers on the bytes of each text.

Tokens and bytes form incidence matrices in compressed sparse rows: entry (t, b) of a
tokenizer's matrix is 1 if token t covers byte b. The product A * B^T, built row by row as
Gustavson does, links the tokens that overlap; its values count their shared bytes. Offsets
where tokens of both end cut the tokens into groups, and the product of the two token-group
matrices links the tokens of a group. Its rows are equal within a group, so each is kept as a
range of tokens and a long group takes no more room than its tokens.

Texts are cut into units that both tokenizers treat alone, and equal units of a block are aligned
once. A linked pair of ids counts the documents that hold it. These counts are of the whole corpus:
every block sends each of its pairs once, and gets the totals back.

Special tokens in a text are plain text. Null and empty texts, and texts whose tokens do not spell
a space and the text (such as those with U+2581), have no tokens. Repeated rows count each.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedlens.llm.units import Units
from feedlens.llm.words import ranges, slices
from feedlens.session import new_work_dir

TEXT_BLOCK = 4 << 20
ENCODED_AT_ONCE = 1 << 14  # units


class SparseRows(NamedTuple):
    """A matrix in compressed sparse rows: where each row starts (and the end), columns, values, width."""
    first: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of_ranges(cls, start: np.ndarray, sizes: np.ndarray, width: int) -> SparseRows:
        """Rows of ones, each from its start on."""
        columns = ranges(start, sizes)
        return cls(np.concatenate([[0], np.cumsum(sizes)]), columns, np.ones(len(columns), np.int64), width)

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def transposed(self) -> SparseRows:
        order = np.argsort(self.columns, kind="stable")
        first = np.searchsorted(self.columns[order], np.arange(self.width + 1))
        return SparseRows(first, self.rows()[order], self.values[order], len(self.first) - 1)

    def __matmul__(self, other: SparseRows) -> SparseRows:
        """Gustavson's product: a row is the sum of the other matrix's rows that its entries name."""
        sizes = np.diff(other.first)[self.columns]
        entry = ranges(other.first[self.columns], sizes)
        place = np.repeat(self.rows(), sizes) * other.width + other.columns[entry]
        values = np.repeat(self.values, sizes) * other.values[entry]
        order = np.argsort(place, kind="stable")
        place = place[order]
        new = np.flatnonzero(np.diff(place, prepend=-1))
        sums = np.add.reduceat(values[order], new) if len(new) else values
        place = place[new]
        first = np.searchsorted(place, np.arange(len(self.first)) * other.width)
        return SparseRows(first, place % other.width, sums, other.width)


class Vocabulary(NamedTuple):
    """The bytes of every token: all of them in a row, and where each token's begin."""
    data: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Vocabulary:
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in tokens])]))

    def sizes(self, ids: np.ndarray) -> np.ndarray:
        return self.first[ids + 1] - self.first[ids]

    def spelled(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ranges(self.first[ids], self.sizes(ids))]


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write bytes as: visible ones stand for themselves."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TokenizerPair:
    """A byte-level tokenizer (A) and a SentencePiece model (B)."""

    def __init__(self, byte_level_file: str, piece_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.a, self.b = Tokenizer.from_file(byte_level_file), SentencePieceProcessor(model_file=piece_file)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        letters = _byte_letters()
        entries = (self.a.id_to_token(k) or "" for k in range(self.a.get_vocab_size()))
        self.a_bytes = Vocabulary.of([bytes(letters.get(c, 0x3F) for c in t) for t in entries])
        pieces = [self.b.id_to_piece(k) for k in range(self.b.vocab_size())]
        self.b_bytes = Vocabulary.of([
            bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else b"" if self.b.is_control(k) or self.b.is_unknown(k)
            else p.replace("▁", " ").encode() for k, p in enumerate(pieces)])

    def encode(self, units: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of units that begin with a space; B sets it before each text itself."""
        a: list[list[int]] = []
        for k in range(0, len(units), ENCODED_AT_ONCE):
            a += [e.ids for e in self.a.encode_batch(units[k : k + ENCODED_AT_ONCE], add_special_tokens=False)]
        return a, self.b.encode([u[1:] for u in units], num_threads=1)


@lru_cache(maxsize=2)
def _pair(byte_level_file: str, piece_file: str) -> TokenizerPair:
    return TokenizerPair(byte_level_file, piece_file)


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and how many each unit has."""
    sizes = np.array([len(x) for x in ids], np.int64)
    return np.fromiter((t for x in ids for t in x), np.int64, sizes.sum()), sizes


def _spelled(units: list[bytes], ids: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Which units their tokens spell byte by byte."""
    sizes = np.array([len(u) for u in units], np.int64)
    unit = np.repeat(np.arange(len(units)), counts)
    right = np.bincount(unit, vocabulary.sizes(ids), len(units)) == sizes
    differ = np.frombuffer(b"".join([u for u, ok in zip(units, right) if ok]), np.uint8) != vocabulary.spelled(ids[right[unit]])
    right[np.repeat(np.flatnonzero(right), sizes[right])[differ]] = False
    return right


class Alignment:
    """The tokens of distinct units, their groups and links.

    ``valid``: by unit, whether both tokenizers spell it. Other units have no tokens here.
    ``overlaps``: by token of A, the tokens of B that share bytes with it, and how many.
    ``group_links``: by token of A, the range of tokens of B in its group."""

    def __init__(self, units: list[bytes], pair: TokenizerPair):
        sides = [_flat(ids) for ids in pair.encode([u.decode() for u in units])]
        vocabularies = pair.a_bytes, pair.b_bytes
        self.valid = np.logical_and.reduce([_spelled(units, *side, v) for side, v in zip(sides, vocabularies)])
        (self.a, self.n_a), (self.b, self.n_b) = (
            (ids[np.repeat(self.valid, n)], n * self.valid) for ids, n in sides)
        sizes = pair.a_bytes.sizes(self.a), pair.b_bytes.sizes(self.b)
        ends = [np.cumsum(s) for s in sizes]
        width = int(ends[0][-1]) if len(ends[0]) else 0
        covers = [SparseRows.of_ranges(end - size, size, width) for end, size in zip(ends, sizes)]
        self.overlaps = covers[0] @ covers[1].transposed()
        common = np.intersect1d(*ends, assume_unique=True)
        self.a_group, self.b_group = (np.searchsorted(common, end) for end in ends)
        in_group = SparseRows.of_ranges(self.b_group, np.ones(len(self.b), np.int64), len(common)).transposed()
        self.group_links = in_group.first[self.a_group], in_group.first[self.a_group + 1]
        self.groups = self._written()

    def _written(self) -> list[str]:
        """By group: its ids as ``a1,a2|b1``."""
        sides = []
        for ids, group in ((self.a, self.a_group), (self.b, self.b_group)):
            ends = np.diff(group, append=-1) != 0
            marked = (str(t) + (";" if end else ",") for t, end in zip(ids.tolist(), ends.tolist()))
            sides.append("".join(marked).split(";")[:-1])
        return list(map("|".join, zip(*sides)))


BLOCKS = ("block long, id array<{key}>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
          "n_group_links array<long>, groups_sha256 array<string>, held array<int>, pair array<int>, times array<int>, "
          "a array<int>, b array<int>, documents array<int>")


def _align_block(rows: pa.RecordBatch, block: int, pair: TokenizerPair) -> pa.RecordBatch:
    """One row: the results of each text, its distinct linked pairs, and the pairs of the block with their documents."""
    units = Units(rows, "text")
    found = Alignment(units.distinct, pair)
    whole = units.sums(~found.valid) == 0
    token_unit = np.repeat(np.arange(len(found.n_a)), found.n_a)
    by_unit = lambda unit, values: np.bincount(unit, values, len(units.distinct)).astype(np.int64)
    link_unit = token_unit[found.overlaps.rows()]
    n_links = by_unit(link_unit, None)
    n_group_links = by_unit(token_unit, found.group_links[1] - found.group_links[0])
    # Groups never reach over the end of a unit, so a unit's groups stand in a row.
    group_unit = np.empty(len(found.groups), np.int64)
    group_unit[found.a_group] = token_unit
    n_groups = by_unit(group_unit, None)
    edges = np.concatenate([[0], np.cumsum(n_groups)]).tolist()
    written = [";".join(found.groups[a:b]) for a, b in zip(edges, edges[1:])]
    hashes = [sha256(";".join([written[u] for u in units.number[a:b].tolist()]).encode()).hexdigest() if ok and b > a else ""
              for a, b, ok in zip(units.first.tolist(), units.first[1:].tolist(), whole.tolist())]
    # Pairs of ids by unit, then by text: each once, with its occurrences.
    codes, number = np.unique(found.a[found.overlaps.rows()] << 32 | found.b[found.overlaps.columns], return_inverse=True)
    text = np.repeat(np.arange(len(whole)), np.diff(units.first))
    kept = whole[text]
    own, unit = text[kept], units.number[kept].astype(np.int64)
    entries, times = np.unique(own * max(len(units.distinct), 1) + unit, return_counts=True)
    own, unit = np.divmod(entries, max(len(units.distinct), 1))
    first = np.cumsum(n_links) - n_links
    entry = ranges(first[unit], n_links[unit])
    size = max(len(codes), 1)
    order = np.repeat(own, n_links[unit]) * size + number[entry]
    held, at = np.unique(order, return_inverse=True)
    times = np.bincount(at, np.repeat(times, n_links[unit]), len(held)).astype(np.int32)
    documents = np.bincount(held % size, minlength=len(codes))
    per_text = [np.where(whole, units.sums(x), 0) for x in (found.n_a, found.n_b, n_groups, n_links, n_group_links)]
    values = [np.int64(block), rows.column(0), *per_text, hashes, np.bincount(held // size, minlength=len(whole)),
              (held % size), times, codes >> 32, codes & 0xFFFFFFFF, documents]
    one = lambda v, kind: pa.array([v], kind) if np.isscalar(v) else pa.ListArray.from_arrays(
        pa.array([0, len(v)], pa.int32()), v if isinstance(v, pa.Array) else pa.array(v, kind))
    kinds = [pa.int64(), None, *[pa.int64()] * 5, pa.string(), *[pa.int32()] * 6]
    return pa.RecordBatch.from_arrays([one(v, k) for v, k in zip(values, kinds)], [
        "block", "id", "n_a", "n_b", "n_groups", "n_links", "n_group_links", "groups_sha256", "held", "pair", "times",
        "a", "b", "documents"])


def align_texts(docs: DataFrame, byte_level_file: str, piece_file: str, key: str = "doc_id",
                text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Blocks of aligned texts (``BLOCKS``), and (a, b, documents, best) for each linked pair of ids.

    ``best`` marks the pairs whose count is the highest of their id of A."""
    spark = docs.sparkSession
    path = f"{new_work_dir(spark, 'alignment')}/blocks"
    schema = BLOCKS.format(key=docs.schema[key].dataType.simpleString())

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for rows in slices(batches, "text", TEXT_BLOCK):
            yield _align_block(rows, block, _pair(byte_level_file, piece_file))
            block += 1

    # A row holds megabytes. One row a row group: tasks that write or read many blocks hold one at a time.
    docs.select(F.col(key), F.col(text).alias("text")).mapInArrow(align, schema).write.options(
        **{"compression": "zstd", "parquet.block.row.count.limit": "1"}).parquet(path)
    blocks = spark.read.schema(schema).parquet(path)
    counts = _linked_pairs(blocks).groupBy("a", "b").agg(F.sum("documents").alias("documents"))
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    return blocks, counts.join(highest, "a").select("a", "b", "documents", (F.col("documents") == F.col("highest")).alias("best"))


def _linked_pairs(blocks: DataFrame) -> DataFrame:
    """(block, place, a, b, documents): the linked pairs of each block."""
    return blocks.select("block", F.posexplode(F.arrays_zip("a", "b", "documents")).alias("place", "pair")).select(
        "block", "place", "pair.*")


def alignment_report(docs: DataFrame, byte_level_file: str, piece_file: str, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256, n_group_links) of each text.

    ``n_best`` counts the links that are the best of their A id, ``count_sum`` adds up the documents of all links."""
    blocks, counts = align_texts(docs, byte_level_file, piece_file, key, text)
    totals = _linked_pairs(blocks).drop("documents").join(counts, ["a", "b"]).select(
        F.col("block").alias("to_block"), "place", "documents", "best")

    def report(own: pa.Table, replies: pa.Table) -> pa.Table:
        replies = replies.sort_by("place")
        documents, best = replies.column("documents").to_numpy(), replies.column("best").to_numpy()
        parts = []
        for row in own.to_batches():
            for k in range(row.num_rows):
                value = {name: row.column(name).slice(k, 1).flatten() for name in row.schema.names if name != "block"}
                pair, times = value["pair"].to_numpy(), value["times"].to_numpy().astype(np.int64)
                edges = np.concatenate([[0], np.cumsum(value["held"].to_numpy())])
                sums = [np.diff(np.concatenate([[0], np.cumsum(times * x[pair])])[edges]).astype(np.int64) for x in (best, documents)]
                parts.append(pa.table([value["id"], *(value[c] for c in ("n_a", "n_b", "n_groups", "n_links")),
                                       *map(pa.array, sums), value["groups_sha256"], value["n_group_links"]], names))
        return pa.concat_tables(parts)

    names = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_group_links"]
    kinds = [docs.schema[key].dataType.simpleString(), *["long"] * 6, "string", "long"]
    return blocks.groupBy("block").cogroup(totals.groupBy("to_block")).applyInArrow(
        report, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of every document under the two models in the folder ``TOKENIZER_DIR``, aligned."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment_report(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"),
                            os.path.join(folder, "piece_bpe_32k.model")).withColumnRenamed("id", "doc_id")
