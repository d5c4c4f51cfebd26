"""Remove passages that an earlier document holds already, word by word.

A window is ``WINDOW`` consecutive words. A word goes if a window over it also stands in a
document with a smaller id, judged on the texts as they came.

Texts are dealt once into chunks of bounded size. Chunks then ask shards, which see what all
chunks sent them, and only hashes and short contexts cross between the two:

1. Every window has an anchor: the run of six words in it with the smallest hash. Texts are
   cut into pieces of some dozens of windows where the anchor changes to one with certain
   bits, so equal passages are cut at equal places, wherever they stand. Chunks send the
   hashes of their pieces and learn which ones an earlier document holds: every window of
   those is repeated.
2. Equal windows have equal anchors, so in all other pieces only anchors that two pieces hold
   need a closer look. Chunks send their anchors, packed, and get those back that others hold.
3. The windows around shared anchors are cut out as short contexts and dealt to shards by
   anchor, each once a chunk. Anchors of very many pieces are dealt window by window instead,
   so no shard grows with them.
4. Each shard builds a compressed FM-index of its contexts and streams their windows
   through it: backward search gives all places of a window, and so its first document.
5. Chunks get the windows with an earlier document and drop the words they cover.

Null texts have no words. Documents without an id neither lose words nor count as earlier.
Rows that repeat an id are documents of their own with equal rank: neither is earlier.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from feedlens.llm.fm_index import FMIndex
from feedlens.llm.words import Words, mixed, range_hashes, ranges, run_hashes

WINDOW = 13
ANCHOR_WORDS = 6
CHUNK_BYTES = 4 << 20
SHARD_CHUNKS = 8  # chunks' worth of hashes that one shard compares
HOT_PIECES = 5_000  # an anchor of more pieces is dealt window by window
PIECE_ANCHORS, MOST_ANCHORS = 8, 128  # anchors in a piece: on average, and at most
PLACES = WINDOW - ANCHOR_WORDS + 1

# What shards answer: hashes by kind, with a value for each.
ANSWER = "chunk long, kind string, shard long, hashes binary, values binary"
EARLIER_PIECES, SHARED_ANCHORS, EARLIER_WINDOWS = "pieces", "anchors", "windows"


def _anchors(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: first window (by its first word), how many, and the anchor's hash."""
    h = w.hashes
    if len(h) < WINDOW:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    grams = run_hashes(h, ANCHOR_WORDS)
    size = len(h) - WINDOW + 1
    least = grams[:size].copy()
    for k in range(1, PLACES):
        np.minimum(least, grams[k : k + size], out=least)
    place = np.zeros(size, np.int64)
    for k in range(PLACES - 1, -1, -1):
        place[grams[k : k + size] == least] = k
    place += np.arange(size)
    window = np.flatnonzero(w.row[:size] == w.row[WINDOW - 1 :])
    place, row = place[window], w.row[window]
    new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (row[1:] != row[:-1])])[: len(place)])
    return window[new], np.diff(np.append(new, len(window))), least[window[new]]


class _Chunk:
    """The words of a chunk's texts, their runs of windows with one anchor, and the pieces these make."""

    def __init__(self, texts: pa.Table):
        rows = texts.combine_chunks().to_batches()[0]
        self.words = w = Words(rows, "text")
        ids = rows.column(rows.schema.get_field_index("id"))
        self.ids = ids.fill_null(0).to_numpy(zero_copy_only=False)
        start, count, anchors = _anchors(w)
        known = ids.is_valid().to_numpy(zero_copy_only=False)[w.row[start]]
        self.start, self.count, self.anchors = start[known], count[known], anchors[known]
        row, run = w.row[self.start], np.arange(len(self.start))
        new = self.anchors % np.uint64(PIECE_ANCHORS) == 0
        new[:1] = True
        new[1:] |= row[1:] != row[:-1]
        since = run - np.maximum.accumulate(np.where(new, run, 0))
        first = np.flatnonzero(since % MOST_ANCHORS == 0)
        self.piece_of_run = np.cumsum(since % MOST_ANCHORS == 0) - 1
        self.begin = self.start[first]
        self.windows = np.add.reduceat(self.count, first) if len(first) else np.empty(0, np.int64)
        self.owner = self.ids[row[first]]
        self.end = self.begin + self.windows + WINDOW - 1
        self.pieces = range_hashes(w.hashes, self.begin, self.end)

    def first_owners(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pieces: a place of each, its smallest id here, and the number of each piece among them."""
        _, place, at = np.unique(self.pieces, return_index=True, return_inverse=True)
        least = np.full(len(place), np.iinfo(np.int64).max)
        np.minimum.at(least, at, self.owner)
        return place, least, at

    def is_repeated(self, answers: pa.Table) -> np.ndarray:
        """Whether an earlier document holds a piece, by piece."""
        _, least, at = self.first_owners()
        return (self.owner > least[at]) | np.isin(self.pieces, _answered(answers, EARLIER_PIECES, np.uint8)[0])


def _answered(answers: pa.Table, kind: str, value: type = np.int64) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of one kind in all answers to a chunk, in order, and their values."""
    rows = [r for r in answers.select(["kind", "hashes", "values"]).to_pylist() if r["kind"] == kind]
    hashes = np.concatenate([np.empty(0, np.uint64), *[np.frombuffer(r["hashes"], np.uint64) for r in rows]])
    values = np.concatenate([np.empty(0, value), *[np.frombuffer(r["values"], value) for r in rows]])
    order = np.argsort(hashes, kind="stable")
    return hashes[order], values[order] if len(values) else values


def _packed(keys: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    """A row for each distinct key: the key, and the values of each column as bytes."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    ends = np.append(first[1:], len(keys))
    pack = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(first, ends)], pa.binary())
    return {"key": pa.array(keys[first].astype(np.int64)), **{name: pack(c[order]) for name, c in columns.items()}}


def _unpacked(table: pa.Table, **columns: type) -> tuple[np.ndarray, ...]:
    """The chunk of each packed value, and the values of each column."""
    parts = [[np.frombuffer(x, kind) for x in table.column(name).to_pylist()] for name, kind in columns.items()]
    chunk = np.repeat(table.column("chunk").to_numpy(), [len(p) for p in parts[0]])
    return chunk, *[np.concatenate(p) for p in parts]


def _answer(table: pa.Table, kind: str, chunk: np.ndarray, hashes: np.ndarray, values: np.ndarray) -> pa.Table:
    """Answers to each chunk in the columns of ``ANSWER``."""
    rows = _packed(chunk, hashes=hashes, values=values)
    size = len(rows["key"])
    return pa.table({"chunk": rows["key"], "kind": pa.array([kind] * size, pa.string()),
                     "shard": pa.array([table.column("shard")[0].as_py()] * size, pa.int64()),
                     "hashes": rows["hashes"], "values": rows["values"]})


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (hashes >> np.uint64(32)) % np.uint64(shards)


def _earlier_pieces(dealt: DataFrame, shards: int) -> DataFrame:
    """The pieces of each chunk that a document before all of the chunk's own holds."""

    def send(texts: pa.Table) -> pa.Table:
        c = _Chunk(texts)
        place, least, _ = c.first_owners()
        checks = range_hashes(mixed(c.words.hashes), c.begin[place], c.end[place]).astype(np.uint32)
        rows = _packed(_shard(c.pieces[place], shards), pieces=c.pieces[place], checks=checks, ids=least)
        return pa.table({"shard": rows.pop("key"), "chunk": _same(texts, len(rows["pieces"])), **rows})

    def compare(table: pa.Table) -> pa.Table:
        chunk, pieces, checks, ids = _unpacked(table, pieces=np.uint64, checks=np.uint32, ids=np.int64)
        order = np.lexsort((ids, checks, pieces))
        chunk, pieces, checks, ids = chunk[order], pieces[order], checks[order], ids[order]
        new = np.concatenate([[True], (pieces[1:] != pieces[:-1]) | (checks[1:] != checks[:-1])])
        later = ids > ids[np.flatnonzero(new)][np.cumsum(new) - 1]
        return _answer(table, EARLIER_PIECES, chunk[later], pieces[later], np.ones(int(later.sum()), np.uint8))

    sent = dealt.groupBy("chunk").applyInArrow(send, "shard long, chunk long, pieces binary, checks binary, ids binary")
    return sent.groupBy("shard").applyInArrow(compare, ANSWER)


def _same(texts: pa.Table, size: int) -> pa.Array:
    return pa.array([texts.column("chunk")[0].as_py()] * size, pa.int64())


def _ask(dealt: DataFrame, answers: DataFrame, function, schema: str) -> DataFrame:
    """Apply a function of (texts, answers) to each chunk."""
    empty = pa.table({f: pa.array([], t) for f, t in (
        ("kind", pa.string()), ("hashes", pa.binary()), ("values", pa.binary()))})

    def call(texts: pa.Table, given: pa.Table) -> pa.Table:
        return function(texts, given if given.num_rows else empty)

    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(call, schema)


def _shared_anchors(dealt: DataFrame, earlier: DataFrame, shards: int, hot: int) -> DataFrame:
    """The anchors of each chunk that two pieces hold; the value tells whether more than ``hot`` do."""

    def send(texts: pa.Table, answers: pa.Table) -> pa.Table:
        c = _Chunk(texts)
        own = ~c.is_repeated(answers)[c.piece_of_run]
        anchors, pieces = c.anchors[own], c.pieces[c.piece_of_run[own]]
        order = np.lexsort((pieces, anchors))
        anchors, pieces = anchors[order], pieces[order]
        new = np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (pieces[1:] != pieces[:-1])])[: len(anchors)]
        anchors, counts = np.unique(anchors[new], return_counts=True)
        rows = _packed(_shard(anchors, shards), anchors=_low(anchors), counts=np.minimum(counts, 65535).astype(np.uint16))
        return pa.table({"shard": rows.pop("key"), "chunk": _same(texts, len(rows["anchors"])), **rows})

    def compare(table: pa.Table) -> pa.Table:
        chunk, anchors, counts = _unpacked(table, anchors=np.uint32, counts=np.uint16)
        _, at = np.unique(anchors, return_inverse=True)
        total = np.bincount(at, counts)[at]
        many = total > 1
        shard = np.uint64(table.column("shard")[0].as_py() << 32)
        return _answer(table, SHARED_ANCHORS, chunk[many], shard | anchors[many].astype(np.uint64),
                       (total[many] > hot).astype(np.uint8))

    sent = _ask(dealt, earlier, send, "shard long, chunk long, anchors binary, counts binary")
    return sent.groupBy("shard").applyInArrow(compare, ANSWER)


def _low(anchors: np.ndarray) -> np.ndarray:
    """The bits of an anchor that its shard does not tell."""
    return anchors.astype(np.uint32)


def _contexts(dealt: DataFrame, answers: DataFrame, shards: int, index_shards: int) -> DataFrame:
    """(chunk, shard, least, most, words): the distinct contexts of shared anchors in each chunk, with the
    smallest and largest id of their documents."""

    def cut(texts: pa.Table, given: pa.Table) -> pa.Table:
        c = _Chunk(texts)
        keys, is_hot = _answered(given, SHARED_ANCHORS, np.uint8)
        wanted = (_shard(c.anchors, shards) << np.uint64(32)) | _low(c.anchors).astype(np.uint64)
        at = np.searchsorted(keys, wanted)
        found = np.append(keys, np.uint64(0))[at] == wanted
        found &= (at < len(keys)) & ~c.is_repeated(given)[c.piece_of_run]
        start, count, deal, hot = c.start[found], c.count[found], c.anchors[found], is_hot[at[found]] == 1
        # Hot anchors: one context a window, dealt by all of its words.
        times = np.where(hot, count, 1)
        start, count = ranges(start, times), np.repeat(np.where(hot, 1, count), times)
        deal, hot = np.repeat(deal, times), np.repeat(hot, times)
        if hot.any():
            deal[hot] = run_hashes(c.words.hashes, WINDOW)[start[hot]]
        end = start + count + WINDOW - 1
        _, place, at = np.unique(range_hashes(c.words.hashes, start, end), return_index=True, return_inverse=True)
        owner = c.ids[c.words.row[start]]
        least, most = np.full(len(place), np.iinfo(np.int64).max), np.full(len(place), np.iinfo(np.int64).min)
        np.minimum.at(least, at, owner)
        np.maximum.at(most, at, owner)
        raw = c.words.data.tobytes()
        begins, ends = c.words.start[start[place]].tolist(), c.words.end[end[place] - 1].tolist()
        words = pa.array([b" ".join(raw[a:b].split()) for a, b in zip(begins, ends)], pa.binary()).cast(pa.string())
        return pa.table({"chunk": _same(texts, len(place)), "shard": pa.array(_shard(deal[place], index_shards).astype(np.int64)),
                         "least": pa.array(least), "most": pa.array(most), "words": words})

    return _ask(dealt, answers, cut, "chunk long, shard long, least long, most long, words string")


def _earlier_windows(table: pa.Table) -> pa.Table:
    """For each chunk, the windows of its contexts with an earlier document, and the first document of each."""
    coded = table.column("words").combine_chunks().dictionary_encode()
    code = coded.indices.to_numpy()
    w = Words(pa.RecordBatch.from_arrays([coded.dictionary], ["words"]), "words")
    documents = np.full(len(w.counts), np.iinfo(np.int64).max)
    np.minimum.at(documents, code, table.column("least").to_numpy())
    numbers = np.unique(w.hashes, return_inverse=True)[1] + 1
    symbols = np.zeros(len(numbers) + len(w.counts), np.int64)  # a zero stands between contexts
    symbols[np.arange(len(numbers)) + w.row] = numbers
    index = FMIndex(symbols, WINDOW)
    in_order = documents[np.repeat(np.arange(len(w.counts)), w.counts + 1)[index.suffixes]]
    windows = w.counts - WINDOW + 1
    word = ranges(w.first[:-1], windows)
    begin = word + w.row[word]
    first = np.empty(len(begin), np.int64)
    for a in range(0, len(begin), 100_000):
        low, high = index.search(symbols[begin[a : a + 100_000, None] + np.arange(WINDOW)])
        distinct, at = np.unique(low, return_index=True)  # ranges of different windows are disjoint
        pairs = np.stack([distinct, high[at]], 1).ravel()
        least = np.minimum.reduceat(np.append(in_order, in_order[-1:]), pairs)[::2]
        first[a : a + 100_000] = least[np.searchsorted(distinct, low)]
    of_context = np.concatenate([[0], np.cumsum(windows)])
    asked = ranges(of_context[code], windows[code])
    chunk = np.repeat(table.column("chunk").to_numpy(), windows[code])
    earlier = first[asked] < np.repeat(table.column("most").to_numpy(), windows[code])
    asked = asked[earlier]
    return _answer(table, EARLIER_WINDOWS, chunk[earlier], run_hashes(w.hashes, WINDOW)[word[asked]], first[asked])


def _shorten(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Texts without the words that repeated windows cover."""
    c = _Chunk(texts)
    w, repeated = c.words, c.is_repeated(answers)
    start = ranges(c.begin, c.windows)
    gone = np.repeat(repeated, c.windows)
    hashes, first = _answered(answers, EARLIER_WINDOWS)
    if len(hashes):
        own = run_hashes(w.hashes, WINDOW)[start]
        at = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
        gone |= (hashes[at] == own) & (first[at] < c.ids[w.row[start]])
    covered = np.zeros(len(w.start) + 1, np.int64)
    covered[start[gone]] += 1
    covered[start[gone] + WINDOW] -= 1
    gone = np.cumsum(covered[:-1]) > 0
    removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[w.first])
    raw, digests, texts_left = w.data.tobytes(), [], []
    for row, (a, b) in enumerate(zip(w.offsets[:-1].tolist(), w.offsets[1:].tolist())):
        words = raw[a:b].split()
        if removed[row]:
            words = [x for x, g in zip(words, gone[w.first[row] : w.first[row + 1]].tolist()) if not g]
        kept = b" ".join(words)
        digests.append(hashlib.sha256(kept).hexdigest())
        texts_left.append(kept if removed[row] else None)
    return pa.table({"id": texts.column("id"), "n_words": pa.array(w.counts), "n_removed": pa.array(removed),
                     "kept_sha256": pa.array(digests, pa.string()),
                     "kept": pa.array(texts_left, pa.binary()).cast(pa.string())})


def without_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                              hot: int = HOT_PIECES) -> DataFrame:
    """(id, n_words, n_removed, kept_sha256, kept) of each document.

    ``kept``: the words that stay, joined by one space; null where nothing was removed.
    ``key`` must be a whole number: its order decides which document is earlier."""
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    chunks = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // CHUNK_BYTES
    shards = 1 + chunks // SHARD_CHUNKS
    dealt = texts.withColumn("chunk", F.pmod(F.xxhash64("id", "text"), F.lit(chunks))).repartition("chunk")
    pieces = _earlier_pieces(dealt, shards)
    anchors = _shared_anchors(dealt, pieces, shards, hot)
    contexts = _contexts(dealt, pieces.union(anchors), shards, chunks)
    windows = contexts.groupBy("shard").applyInArrow(_earlier_windows, ANSWER)
    return _ask(dealt, pieces.union(windows), _shorten,
                "id long, n_words long, n_removed long, kept_sha256 string, kept string")


def document_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document keeps when passages of earlier documents are removed."""
    found = without_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", "kept_sha256")
