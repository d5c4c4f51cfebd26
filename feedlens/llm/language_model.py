"""Score texts with a hierarchical Pitman-Yor language model learned from the corpus.

Each word is drawn in the restaurant of the word before it. These restaurants share a
parent, the restaurant of single words: each of their tables is a customer there. Its menu
is an endless list of words, spelled by the character restaurants of ``restaurants``; each
known word has one table there (the usual shortcut of Kneser-Ney smoothing).

Counts cover the whole training part. Documents are dealt into chunks of bounded size; each
chunk sends the hashes and counts of its words and word pairs, packed, to shards, and gets
back their totals. No task ever holds the vocabulary, nor all pairs of a frequent word.

Gibbs sweeps draw the tables of every pair anew. The random numbers follow from the hashes,
so all chunks with a pair draw the same; one of them, its owner, reports the tables. The
probability of a word is averaged over the sweeps.

A text ends with an end token, which is also the context of its first word. Letters A-Z
count as lower case. Null and empty texts consist of the end token alone.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from feedlens.llm.perplexity import count_trigrams, trigram_codes
from feedlens.llm.restaurants import STRENGTH, RestaurantModel, draw_tables, normal
from feedlens.llm.words import Words, mixed, ranges
from feedlens.session import new_work_dir

CHUNK_BYTES = 4 << 20
SWEEPS = 2  # each draws all tables anew
END = np.uint64(0x5851F42D4C957F2D)  # stands for the end token

# Folded bytes share a symbol: the share of one of them, as log10.
_SHARE = np.zeros(256)
_SHARE[128:192], _SHARE[192:] = np.log10(1 / 8), np.log10(1 / 4)


class Root(NamedTuple):
    """The restaurant of single words: training tokens, distinct ones, customers, and the discount."""
    tokens: int
    distinct: int
    customers: int
    discount: float

    def chance(self, customers: np.ndarray, menu: np.ndarray) -> np.ndarray:
        """Probabilities of words by customers and by their log10 probability on the menu."""
        fresh = (STRENGTH + self.discount * self.distinct) * 10.0 ** np.maximum(menu, -300)
        return (np.maximum(customers - self.discount, 0) + fresh) / (STRENGTH + self.customers)


def _discount(once: int, twice: int) -> float:
    return min(max(once / max(once + 2 * twice, 1), 0.05), 0.95)


def _spelled(w: Words, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of chosen words, each closed by a space, and their offsets; the word after the last is empty."""
    start, end = np.append(w.start, 0), np.append(w.end, 0)
    sizes = end[word] - start[word] + 1
    at = ranges(start[word], sizes)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    data = np.append(w.data, np.uint8(32))[at]
    data[offsets[1:] - 1] = 32
    return data, offsets


def fit_spelling(texts: DataFrame) -> RestaurantModel:
    """Learn the character restaurants from the distinct words of every block of text."""

    def distinct_words(rows: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
        w = Words(rows, column, lower=True)
        return _spelled(w, _numbered(w.hashes)[1])

    counts = count_trigrams(texts, read=distinct_words).orderBy("code").toPandas()
    return RestaurantModel(counts["code"].to_numpy(), counts["n"].to_numpy())


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers in the smallest type that holds them, after the type's letter."""
    kind = np.min_scalar_type(int(values.max(initial=0)))
    return kind.char.encode() + values.astype(kind).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed[1:], packed[:1].decode()).astype(np.int64)


def _uniform(hashes: np.ndarray, seed: int) -> np.ndarray:
    """Two rows of uniform values that follow from the hashes."""
    return np.stack([(mixed(hashes + np.uint64(2 * seed + k + 1)) >> np.uint64(11)) * 2.0**-53 for k in range(2)])


def _sorted_places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of 64-bit hashes in their order, and the hashes in that order.

    Plain numbers sort several times faster than places do, so each place takes the low bits of its hash."""
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    keys = np.sort((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64))
    order = (keys & low).astype(np.int64)
    ordered = hashes[order]
    if (ordered[1:] < ordered[:-1]).any():  # some differ in the low bits only
        order = np.argsort(hashes)
        ordered = hashes[order]
    return order, ordered


def _numbered(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values in order, a place of each, and by place the number of its value."""
    order, ordered = _sorted_places(hashes)
    new = np.ones(len(order), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    return ordered[new], order[new], number


class _Distinct:
    """Distinct hashes in the order of their shards, with their training counts and places."""

    def __init__(self, hashes: np.ndarray, learning: np.ndarray, shards: int):
        self.hashes, self.one, self.number = _numbered(hashes)
        # Shards are ranges of hashes, so the order by hash is the one by shard.
        self.shard = ((self.hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
        self.counts = np.bincount(self.number, learning, len(self.hashes)).astype(np.int64)

    def send(self, chunk: int, *values: np.ndarray) -> pa.Table:
        """One row for each shard."""
        first = np.flatnonzero(np.diff(self.shard, prepend=-1))
        parts = list(zip(first, np.append(first[1:], len(self.shard))))
        return pa.table({
            "shard": pa.array(self.shard[first]), "chunk": pa.array(np.full(len(first), chunk)),
            "hashes": pa.array([self.hashes[a:b].tobytes() for a, b in parts], pa.binary()),
            "counts": pa.array([_pack(np.concatenate([v[a:b] for v in values])) for a, b in parts], pa.binary())})


PAIRS = -1
SENT = "shard long, chunk long, hashes binary, counts binary"
REPLY = "chunk long, shard long, sweep int, totals binary, stats array<long>"


def _add(table: pa.Table, sweep: int) -> pa.Table:
    """Totals of a shard for each chunk: of words after a sweep, in three rows; of pairs (``PAIRS``), with an owner's mark.

    ``stats``, once a shard: the sum of the counts, distinct ones, and in the last row of totals the
    sum, those of one and those of two."""
    table = table.sort_by("chunk")
    packed = [np.frombuffer(x, np.uint64) for x in table.column("hashes").to_pylist()]
    rows = 1 if sweep == PAIRS else 3
    counts = np.concatenate([_unpack(x).reshape(rows, -1) for x in table.column("counts").to_pylist()], axis=1)
    _, one, at = _numbered(np.concatenate(packed))
    totals = np.stack([np.bincount(at, c, len(one)).astype(np.int64) for c in counts])
    stats = [totals[0].sum(), (totals[0] > 0).sum(), totals[-1].sum(), (totals[-1] == 1).sum(), (totals[-1] == 2).sum()]
    replies = totals[:, at]
    if sweep == PAIRS:
        replies = 2 * replies
        replies[0, one] += 1
    parts = np.split(replies, np.cumsum([len(p) for p in packed])[:-1], axis=1)
    return pa.table({
        "chunk": table.column("chunk"), "shard": table.column("shard"), "sweep": pa.array([sweep] * len(parts), pa.int32()),
        "totals": pa.array([_pack(p.ravel()) for p in parts], pa.binary()),
        "stats": pa.array([[int(x) for x in stats]] + [[0] * 5] * (len(parts) - 1), pa.list_(pa.int64()))})


class _Chunk:
    """The texts of one chunk as tokens and pairs of tokens."""

    def __init__(self, table: pa.Table, shards: int):
        rows = table.select(["id", "text", "learn"]).combine_chunks().to_batches()[0]
        self.w = w = Words(rows, "text", lower=True)
        self.learn = rows.column(2).to_numpy(zero_copy_only=False).astype(bool)
        self.chunk = table.column("chunk")[0].as_py()
        ends = w.first[1:]
        tokens = np.insert(w.hashes, ends, END)
        self.word = np.insert(np.arange(len(w.start)), ends, len(w.start))
        learning = np.repeat(self.learn, w.counts + 1)
        self.first = w.first + np.arange(len(w.first))
        self.words = _Distinct(tokens, learning, shards)
        # The last token of a chunk is an end, so it can stand before the first.
        self.pairs = _Distinct(mixed(np.roll(tokens, 1) * np.uint64(0xD6E8FEB86659FD93) + tokens), learning, shards)
        self.context, self.dish = self.words.number[self.pairs.one - 1], self.words.number[self.pairs.one]

    def read(self, replies: pa.Table) -> None:
        """Totals of pairs, and by sweep those of words: counts, tables as context, customers in the root."""
        replies = replies.sort_by("shard")
        found = {}
        for sweep, packed in zip(replies.column("sweep").to_pylist(), replies.column("totals").to_pylist()):
            found.setdefault(sweep, []).append(_unpack(packed))
        pairs = np.concatenate(found.pop(PAIRS))
        self.totals, self.owned = pairs >> 1, pairs & 1
        self.after = {sweep: np.concatenate([x.reshape(3, -1) for x in parts], axis=1) for sweep, parts in found.items()}

    def menu(self, spelling: RestaurantModel) -> np.ndarray:
        """log10 probability of each distinct word's spelling."""
        data, offsets = _spelled(self.w, self.word[self.words.one])
        codes = trigram_codes(data, offsets)
        seen = np.flatnonzero(np.bincount(codes, minlength=1))
        table = np.zeros(seen[-1] + 1)
        table[seen] = np.log10(spelling.probabilities(seen))
        return np.diff(np.concatenate([[0.0], np.cumsum(table[codes] + _SHARE[data])])[offsets])

    def seat(self, sweep: int, root: Root | None, menu: np.ndarray | None, discount: float) -> np.ndarray:
        """Tables of each pair in a sweep, drawn given the state after the one before; one each in the first."""
        tables = np.minimum(self.totals, 1)
        if root is None:
            return tables
        _, opened, customers = self.after[sweep - 1]
        chance = root.chance(customers, menu)
        many = np.flatnonzero(self.totals > 1)
        context = self.context[many]
        shape = STRENGTH / discount + opened[context]
        # A gamma variable for each context, by the cube of a normal one.
        noise = normal(_uniform(self.words.hashes[context], sweep))
        rate = shape * np.maximum(1 - 1 / (9 * shape) + noise / (3 * np.sqrt(shape)), 0.01) ** 3
        tables[many] = draw_tables(self.totals[many], discount * rate * chance[self.dish[many]], discount,
                                   _uniform(self.pairs.hashes[many], sweep))
        return tables


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, learn, n_tokens, n_known, train_tokens, base_score, score) of each document.

    ``learn`` marks the documents that the model learns from; null means no. ``base_score``
    is the log10 probability under single tokens with add-one smoothing, ``score`` under the model."""
    spark = docs.sparkSession
    root_dir = new_work_dir(spark, "language-model")
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    spelling = fit_spelling(texts.where("learn"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = 1 + size // CHUNK_BYTES
    dealt = texts.withColumn("chunk", F.pmod(F.xxhash64("id", F.length("text")), F.lit(chunks))).repartition("chunk")

    def stored(sent: DataFrame, name: str, sweep: int) -> tuple[DataFrame, list[int]]:
        replies = sent.groupBy("shard").applyInArrow(lambda table: _add(table, sweep), REPLY)
        replies.write.option("compression", "zstd").parquet(f"{root_dir}/{name}")
        found = spark.read.schema(REPLY).parquet(f"{root_dir}/{name}")
        return found, list(found.agg(*(F.coalesce(F.sum(F.get("stats", F.lit(k))), F.lit(0)) for k in range(5))).first())

    def send_pairs(table: pa.Table) -> pa.Table:
        c = _Chunk(table, chunks)
        return c.pairs.send(c.chunk, c.pairs.counts)

    pairs, stats = stored(dealt.groupBy("chunk").applyInArrow(send_pairs, SENT), "pairs", PAIRS)
    discount = _discount(*stats[3:])

    def seating(sweep: int, root: Root | None) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def send_words(own: pa.Table, replies: pa.Table) -> pa.Table:
            c = _Chunk(own, chunks)
            c.read(replies)
            tables = c.owned * c.seat(sweep, root, c.menu(spelling) if root else None, discount)
            sums = [np.bincount(at, tables, len(c.words.hashes)).astype(np.int64) for at in (c.context, c.dish)]
            return c.words.send(c.chunk, c.words.counts, *sums)
        return send_words

    latest, replies, roots = pairs, pairs, []
    for sweep in range(SWEEPS + 1):
        sent = dealt.groupBy("chunk").cogroup(latest.groupBy("chunk")).applyInArrow(
            seating(sweep, roots[-1] if roots else None), SENT)
        words, stats = stored(sent, f"words-{sweep}", sweep)
        roots.append(Root(*stats[:3], _discount(*stats[3:])))
        latest, replies = pairs.union(words), replies.union(words)

    def score(own: pa.Table, replies: pa.Table) -> pa.Table:
        c = _Chunk(own, chunks)
        c.read(replies)
        menu = c.menu(spelling)
        chance = 0.0
        for sweep in range(1, SWEEPS + 1):
            tables = c.seat(sweep, roots[sweep - 1], menu, discount)  # as it was drawn in that sweep
            counts, opened, customers = c.after[sweep]
            fresh = (STRENGTH + discount * opened[c.context]) * roots[sweep].chance(customers, menu)[c.dish]
            chance = chance + (c.totals - discount * tables + fresh) / (STRENGTH + counts[c.context])
        under_model, root = np.log10(chance / SWEEPS), roots[-1]
        base = np.log10((counts + 1) / (root.tokens + root.distinct + 1))
        by_text = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[c.first])
        return pa.table([
            c.w.rows.column(0), pa.array(c.learn), pa.array(c.w.counts + 1),
            pa.array(by_text((counts > 0).astype(np.int64)[c.words.number])),
            pa.array(np.full(len(c.learn), root.tokens)), pa.array(by_text(base[c.words.number])),
            pa.array(by_text(under_model[c.pairs.number]))],
            ["id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return dealt.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(
        score, f"id {docs.schema[key].dataType.simpleString()}, learn boolean, n_tokens long, n_known long, "
               "train_tokens long, base_score double, score double")


def document_language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of every document; one document in seven is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), ~held_out)
    return scores.select(F.col("id").alias("doc_id"), (~F.col("learn")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
