"""Find benchmark items that leaked into documents.

A document is read in windows as long as an item; one shorter than the item is a single
window. Every window that shares a five-word shingle with such an item gets a SimHash
fingerprint (others have similarity zero). Item fingerprints are indexed by each of their
eight bytes: two fingerprints within 23 bits differ by two bits at most in one byte at
least, so probing each byte with up to two flipped bits finds all of them. Those candidates
are then compared exactly, by the weighted Jaccard similarity of their shingles, a
shingle's weight being its count.

Letters A-Z count as lower case; null and empty texts hold no leak. An item of fewer than
five words is a single shingle, so only the same words are similar to it. Of equally similar
windows the first is reported; repeated rows are searched each. Items are taken in
blocks of bounded size, each a pass over the documents, so the benchmark may be large.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from feedlens.llm.words import Words, run_hashes, with_texts, word_blocks

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BYTE_FLIPS = 2
RADIUS = 8 * (BYTE_FLIPS + 1) - 1
ITEM_BLOCK = 4096  # items that one pass looks for; bounds what a task receives
COMPARED = 1 << 22  # windows times items that are looked up at once


def _bit_sums(shingles: np.ndarray) -> np.ndarray:
    """Running counts of the 64 bits of shingle hashes."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])


def _window_fingerprints(sums: np.ndarray, start: np.ndarray, size: int) -> np.ndarray:
    set_bits = sums[start + size] - sums[start]
    return np.packbits(2 * set_bits > size, axis=1).view(np.uint64).ravel()


def similarity(one: Counter, other: Counter) -> float:
    """Weighted Jaccard similarity of two shingle counts."""
    shared = (one & other).total()
    return shared / (one.total() + other.total() - shared)


class ItemIndex:
    """Benchmark items of one block, by length: shingle counts and fingerprints by byte."""

    def __init__(self, ids: list, texts: list[str]):
        w = Words(pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"]), "text", lower=True)
        self.ids, self.items, by_size, self.short = [], [], {}, {}
        for item, a, b in zip(ids, w.first.tolist(), w.first[1:].tolist()):
            if b > a:
                self.items.append(run_hashes(w.hashes[a:b], min(b - a, SHINGLE_WORDS)))
                if b - a < SHINGLE_WORDS:
                    self.short.setdefault(b - a, {}).setdefault(int(self.items[-1][0]), []).append(len(self.ids))
                else:
                    by_size.setdefault(b - a, []).append(len(self.ids))
                self.ids.append(item)
        self.counts = [Counter(x.tolist()) for x in self.items]
        # Each shingle with the sizes it occurs in.
        pairs = sorted({(int(h), len(self.items[k])) for members in by_size.values() for k in members for h in self.items[k]})
        self.shingles = np.array([h for h, _ in pairs], np.uint64)
        self.sizes = np.array([n for _, n in pairs], np.int64)
        self.likely = np.zeros(1 << 16, bool)
        self.likely[self.shingles >> np.uint64(48)] = True
        self.by_size = {}
        for members in by_size.values():
            size = len(self.items[members[0]])
            prints = np.concatenate([_window_fingerprints(_bit_sums(self.items[k]), np.array([0]), size)
                                     for k in members])
            flips = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None, None]
                                     ^ prints.view(np.uint8).reshape(-1, 8).T[None])
            self.by_size[size] = np.array(members), prints, (flips <= BYTE_FLIPS).transpose(1, 0, 2)

    def within_radius(self, windows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(window, item) for every pair of fingerprints within ``RADIUS`` bits."""
        members, prints, near = self.by_size[size]
        step = max(COMPARED // len(members), 1)
        if len(windows) > step:
            parts = [(first, *self.within_radius(windows[first : first + step], size)) for first in range(0, len(windows), step)]
            return np.concatenate([first + w for first, w, _ in parts]), np.concatenate([item for *_, item in parts])
        probes = windows.view(np.uint8).reshape(-1, 8)
        candidates = np.zeros((len(windows), len(members)), bool)
        for position in range(8):
            candidates |= near[position][probes[:, position]]
        window, item = np.nonzero(candidates)
        close = np.bitwise_count(windows[window] ^ prints[item]) <= RADIUS
        return window[close], members[item[close]]

    def leaks(self, w: Words) -> Iterator[tuple[int, int, int, int, float]]:
        """(row, item, first word, words, similarity) of the most similar window of each item in a text."""
        yield from self._short_leaks(w)
        runs, at = w.runs(SHINGLE_WORDS)
        hits = np.flatnonzero(self.likely[runs >> np.uint64(48)])
        low, high = (np.searchsorted(self.shingles, runs[hits], side) for side in ("left", "right"))
        hits, low, high = hits[high > low], low[high > low], high[high > low]
        entry = np.repeat(low - np.concatenate([[0], np.cumsum(high - low)[:-1]]).astype(np.int64), high - low)
        entry += np.arange(len(entry))
        hits, sizes = np.repeat(hits, high - low), self.sizes[entry]
        rows = w.row[at[hits]]
        for row in np.unique(rows).tolist():
            begin, end = np.searchsorted(at, w.first[row]), np.searchsorted(at, w.first[row + 1])
            sums, found = _bit_sums(runs[begin:end]), {}
            for size in np.unique(sizes[rows == row]).tolist():
                length = int(min(size, end - begin))  # a text shorter than the item is one window
                if length / size < MIN_SIMILARITY:  # no similarity can be higher
                    continue
                place = hits[(rows == row) & (sizes == size)] - begin
                start = np.unique(place[:, None] - np.arange(size))
                start = start[(start >= 0) & (start + length <= end - begin)]
                for window, item in zip(*self.within_radius(_window_fingerprints(sums, start, length), size)):
                    s = int(start[window])
                    score = similarity(Counter(runs[begin + s : begin + s + length].tolist()), self.counts[item])
                    if score >= max(MIN_SIMILARITY, found.get(item, (0, 0, 0.0))[2] + 1e-12):
                        found[item] = s, length + SHINGLE_WORDS - 1, score
            for item, (s, n, score) in found.items():
                yield row, int(item), s, n, score

    def _short_leaks(self, w: Words) -> Iterator[tuple[int, int, int, int, float]]:
        for size, items in self.short.items():
            runs, at = w.runs(size)
            hits = np.flatnonzero(np.isin(runs, np.array(list(items), np.uint64)))
            _, first = np.unique(np.stack([w.row[at[hits]].astype(np.uint64), runs[hits]]), axis=1, return_index=True)
            for place in hits[first].tolist():
                row = int(w.row[at[place]])
                for item in items[int(runs[place])]:
                    yield row, item, int(at[place] - w.first[row]), size, 1.0


def item_indexes(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> Iterator[ItemIndex]:
    """The indexes of a benchmark's items, ``ITEM_BLOCK`` of them in each on average."""
    items = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")).where("text is not null").distinct()
    blocks = -(-items.count() // ITEM_BLOCK)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("text", "item").collect()
        yield ItemIndex([r["item"] for r in rows], [r["text"] for r in rows])


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item: str = "item_id") -> DataFrame:
    """(key, item, first_word, n_words, similarity): one row for each item in each document that holds it."""
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kinds = [frame.schema[name].dataType.simpleString() for frame, name in ((docs, key), (benchmark, item))]
    schema = f"`{key}` {kinds[0]}, `{item}` {kinds[1]}, first_word long, n_words long, similarity double"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in item_indexes(benchmark, item):
        item_type = pa.array(index.ids).type if index.ids else pa.int64()

        def search(batches: Iterable[pa.RecordBatch], index=index, item_type=item_type) -> Iterator[pa.RecordBatch]:
            for w in word_blocks(batches, lower=True):
                leaks = list(index.leaks(w))
                if leaks:
                    rows, items, start, size, score = zip(*leaks)
                    yield pa.RecordBatch.from_arrays(
                        [w.rows.column(0).take(pa.array(rows)), pa.array([index.ids[k] for k in items], item_type),
                         pa.array(start), pa.array(size), pa.array(score)],
                        [key, item, "first_word", "n_words", "similarity"])

        found = found.union(texts.mapInArrow(search, schema))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark item."""
    for index in item_indexes(benchmark):
        marked = docs.select(F.struct("*").alias("row"))

        def clean(batches: Iterable[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for w in word_blocks(with_texts(batches, text), lower=True):
                keep = np.ones(w.rows.num_rows, bool)
                keep[[leak[0] for leak in index.leaks(w)]] = False
                yield pa.RecordBatch.from_arrays([w.rows.column(0).filter(pa.array(keep))], ["row"])

        docs = marked.mapInArrow(clean, marked.schema).select("row.*")
    return docs


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in the documents table."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                      spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
