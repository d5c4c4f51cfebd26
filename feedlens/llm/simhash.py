"""Near-duplicate documents by SimHash fingerprints of word shingles.

Fingerprints of 64 bits are taken as eight positional bytes. Two that differ in three bits
at most share at least five of them, so they share all bytes of one of fourteen fixed
sets of four positions (every five positions contain such a set). An inverted index from
these positional bytes to fingerprints brings the candidates together; inside a posting
list, the shared bytes of a pair are tallied, pairs with fewer than five are dropped and
the rest verified bit by bit. Equal fingerprints are one entry, and long posting lists are
dealt out in pairs of blocks, so no task holds a whole hot list.

Null texts have no words; texts without words have fingerprint zero. Documents with a null
id are grouped like others but never name a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh64_intdigest

from feedlens.llm.components import connected_components
from feedlens.llm.words import slices, text_column
from feedlens.session import new_work_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
SHARED_BYTES = 8 - MAX_BITS
SEED = 42
LIST_BLOCK = 4096  # fingerprints of one posting list that are compared in one piece

# Quadruples of byte positions whose indexes cancel out under XOR: any five positions hold one.
POSITION_SETS = [c for c in combinations(range(8), 4) if c[0] ^ c[1] ^ c[2] ^ c[3] == 0]

# By byte: its bits as eight counters of one byte each.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def _fingerprints(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One fingerprint a text: the bits that more than half of its hashes have set."""
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    counts = counts[full]
    # Up to 255 hashes are summed in one-byte counters, then those sums by text.
    parts = -(-counts // 255)
    first = np.concatenate([[0], np.cumsum(parts)])[:-1]
    within = np.arange(parts.sum()) - np.repeat(first, parts)
    start = np.repeat(np.concatenate([[0], np.cumsum(counts)])[:-1], parts) + 255 * within
    sums = np.add.reduceat(_SPREAD[hashes.view(np.uint8).reshape(-1, 8)], start, axis=0)
    bits = np.add.reduceat(sums.view(np.uint8).reshape(-1, 64), first, axis=0, dtype=np.int64)
    out[full] = np.packbits(2 * bits > counts[:, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def fingerprint_texts(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint) of each document; letters A-Z count as lower case."""

    def fingerprint(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            data, offsets = text_column(rows, "text")
            raw, hashes, counts = data.tobytes().lower(), [], []
            for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
                words = raw[a:b].split()
                shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle))))
                n = len(words) - shingle + 1
                if n < 1:
                    shingles, n = [b" ".join(words)], min(len(words), 1)
                hashes.append(np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)[:n])
                counts.append(n)
            found = _fingerprints(np.concatenate(hashes), np.array(counts))
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    return texts.mapInArrow(fingerprint, f"id {docs.schema[key].dataType.simpleString()}, fingerprint long")


def _near(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which pairs share enough positional bytes and differ in few enough bits."""
    differing = one[:, None] ^ others
    bytes_differing = differing | (differing >> np.uint64(4))
    bytes_differing |= bytes_differing >> np.uint64(2)
    bytes_differing |= bytes_differing >> np.uint64(1)
    tally = 8 - np.bitwise_count(bytes_differing & np.uint64(0x0101010101010101))
    return (tally >= SHARED_BYTES) & (np.bitwise_count(differing) <= MAX_BITS)


def _list_links(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a posting list that chains of near pairs connect."""
    rest, parents, children = np.unique(fingerprints), [], []
    while len(rest) > 1:
        reached, rest = rest[:1], rest[1:]
        while len(reached) and len(rest):
            near = _near(reached[:256], rest)
            hit = near.any(axis=0)
            parents.append(reached[:256][near.argmax(axis=0)[hit]])
            children.append(rest[hit])
            reached, rest = np.concatenate([reached[256:], rest[hit]]), rest[~hit]
    join = lambda x: np.concatenate(x) if x else np.empty(0, np.uint64)
    return join(parents), join(children)


def link_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) between the distinct values of column ``fingerprint``, enough to connect
    whatever chains of fingerprints within ``MAX_BITS`` bits connect."""
    taken = lambda positions: F.lit(sum(0xFF << (8 * p) for p in positions)
                                    - (2**64 if 7 in positions else 0)).cast("long")
    postings = fingerprints.select("fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(taken(p)) for p in POSITION_SETS])).alias("positions", "bytes"))
    sizes = postings.groupBy("positions", "bytes").count().where("count > 1")
    blocks = F.ceil(F.col("count") / LIST_BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    dealt = (postings.join(sizes, ["positions", "bytes"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .where((F.col("own") != F.col("other")) | (F.col("count") <= LIST_BLOCK))
             .select("positions", "bytes", "fingerprint", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high")))

    def compare(table: pa.Table) -> pa.Table:
        found = _list_links(table.column("fingerprint").to_numpy().view(np.uint64))
        return pa.table([pa.array(x.view(np.int64)) for x in found], ["a", "b"])

    return dealt.groupBy("positions", "bytes", "low", "high").applyInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint, component) of each document; component is the smallest id of its group."""
    spark = docs.sparkSession
    path = new_work_dir(spark, "fingerprints")
    fingerprint_texts(docs, key, text, shingle).write.parquet(path)
    found = spark.read.parquet(path)
    distinct = found.groupBy("fingerprint").agg(F.min("id").alias("id"))
    groups = connected_components(spark, link_fingerprints(distinct))
    named = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    names = named.groupBy("root").agg(F.min("id").alias("component"))
    return found.join(named.join(names, "root").select("fingerprint", "component"), "fingerprint").select(
        "id", "fingerprint", "component")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     shingle: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate group: the smallest id.

    Rows that repeat id and text count once; different texts under one id are different
    documents. Rows without an id cannot be told apart and all stay.
    """
    row = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.xxhash64(text).alias("hash"))
    texts = docs.select(F.when(F.col(key).isNotNull(), F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("hash"))).alias("id"),
                        F.col(text).alias("text"))
    kept = near_duplicates(texts, "id", "text", shingle).where("id = component").select("id.key", "id.hash").distinct()
    # Plain columns as keys, so that both steps need one shuffle.
    with_id = row.where("key is not null").join(kept, ["key", "hash"], "left_semi").dropDuplicates(["key", "hash"])
    return with_id.select("row.*").union(row.where("key is null").select("row.*"))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))
