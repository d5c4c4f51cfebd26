"""Lexicon sentiment: normalize a lexicon, rate sentences, roll ratings up per post.

A sentence is rated 2 plus the sum of the lexicon weights of its tokens (each
occurrence counted), clamped to 0..4. A post's class is the mean of its rated
sentences weighted by sentence length in code points, rounded half up in integers:
(2R + W) div (2W). Unrated sentences carry no weight, and a post without weight
keeps a NULL class instead of being dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions import text as T
from feedlens.operators.common import MAX_BROADCAST_ROWS

_EDGE_SPACE = r"^\s+|\s+$"


def lexicon_load(lexicon: DataFrame) -> DataFrame:
    """(token, weight, raw_rows, conflict): tokens trimmed, NFC, lower-cased.

    The greatest weight wins; ``conflict`` marks tokens whose rows disagree.
    Tokens empty after trimming are dropped.
    """
    trimmed = lexicon.withColumn("_t", F.regexp_replace("token", _EDGE_SPACE, ""))
    norm = T.with_nfc(trimmed, "_t", "_n").withColumn("_n", F.lower("_n"))
    return (norm.filter(F.col("_n").isNotNull() & (F.col("_n") != ""))
            .groupBy(F.col("_n").alias("token"))
            .agg(F.max("weight").cast("int").alias("weight"),
                 F.count(F.lit(1)).alias("raw_rows"),
                 (F.countDistinct("weight") > 1).alias("conflict")))


def lexicon_findings(loaded: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Validation findings: tokens with conflicting weights and rows with empty tokens."""
    conflicts = loaded.filter("conflict").select(
        F.lit("conflict").alias("finding"), "token", F.col("raw_rows").alias("rows"))
    empty = (lexicon.filter(F.regexp_replace("token", _EDGE_SPACE, "") == "")
             .groupBy().agg(F.count(F.lit(1)).alias("rows"))
             .filter("rows > 0")
             .select(F.lit("empty_token").alias("finding"), F.lit("").alias("token"), "rows"))
    return conflicts.unionByName(empty)


def _weight_sums(tokens: Column, words: pa.Array, weights: np.ndarray) -> Column:
    """The summed weights of an array of tokens; tokens that are not among ``words`` weigh 0."""

    @F.arrow_udf("bigint")
    def sums(rows: pa.Array) -> pa.Array:
        found = pc.fill_null(pc.index_in(rows.flatten(), value_set=words), len(words)).to_numpy(zero_copy_only=False)
        ends = np.cumsum(pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        totals = np.concatenate([[0], np.cumsum(weights[found])])
        return pa.array(np.diff(totals[ends], prepend=0))

    return sums.asNondeterministic()(tokens)  # once, though the rating and its label both read it


def lexicon_hits(posts: DataFrame, lexicon: DataFrame, text_col: str = "text") -> DataFrame:
    """(posts, tokens, hits, posts_with_hit, token): counts to be added up, and the lexicon's tokens that occur.

    Each task gives a row of counts for a batch of posts and a row for each token that it finds first."""
    words = pa.array(lexicon.select("token").toPandas()["token"], pa.string())
    normalized = T.with_nfc(posts.select(text_col), text_col, "_nfc")  # composes nothing across sentences
    tokens = normalized.select(F.flatten(F.transform(T.sentences(F.col("_nfc")), T.tokens)).alias("tokens"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(words), bool)
        for rows in batches:
            own = rows.column(0)
            place = pc.fill_null(pc.index_in(own.flatten(), value_set=words), -1).to_numpy(zero_copy_only=False)
            ends = np.cumsum(pc.fill_null(pc.list_value_length(own), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            by_post = np.diff(np.concatenate([[0], np.cumsum(place >= 0)])[ends], prepend=0)
            new = np.unique(place[place >= 0])
            new = new[~seen[new]]
            seen[new] = True
            sums = [rows.num_rows, len(place), by_post.sum(), (by_post > 0).sum()]
            columns = [pa.array(np.append(n, np.zeros(len(new), np.int64)).astype(np.int64)) for n in sums]
            yield pa.RecordBatch.from_arrays([*columns, pa.concat_arrays([pa.nulls(1, pa.string()), words.take(pa.array(new))])],
                                             ["posts", "tokens", "hits", "posts_with_hit", "token"])

    return tokens.mapInArrow(count, "posts long, tokens long, hits long, posts_with_hit long, token string")


def sentence_sentiment(sentences: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(post_id, pos, sentence, sentiment, label) for sentences (post_id, pos, sentence).

    ``lexicon`` is a loaded lexicon (token, weight). Each sentence is rated in place, so
    no row is exploded or aggregated; a lexicon too large to be held by every task is
    joined token by token instead.
    """
    normalized = T.with_nfc(sentences.select("post_id", "pos", "sentence"), "sentence", "_nfc")
    held = lexicon.select("token", "weight").limit(MAX_BROADCAST_ROWS + 1).toPandas()
    if len(held) <= MAX_BROADCAST_ROWS:
        words = pa.array(held["token"], pa.string())
        weights = np.append(held["weight"].fillna(0).to_numpy(np.int64), 0)
        summed = normalized.select("post_id", "pos", "sentence",
                                   _weight_sums(T.tokens(F.col("_nfc")), words, weights).alias("_s"))
    else:
        toks = normalized.select("post_id", "pos", "sentence",
                                 F.explode_outer(T.tokens(F.col("_nfc"))).alias("token"))
        summed = (toks.join(lexicon.select("token", F.col("weight").alias("_w")), "token", "left")
                  .groupBy("post_id", "pos")
                  .agg(F.first("sentence").alias("sentence"),
                       F.coalesce(F.sum("_w"), F.lit(0)).alias("_s")))
    rating = F.least(F.greatest(F.lit(2) + F.col("_s"), F.lit(0)), F.lit(4)).cast("int")
    return summed.select("post_id", "pos", "sentence", rating.alias("sentiment"),
                         T.sentiment_label(rating).alias("label"))


def weighted_sentiment(rated: DataFrame, posts: DataFrame | None = None,
                       id_col: str = "post_id") -> DataFrame:
    """(post_id, sentiment, label): length-weighted roll-up of sentence ratings.

    ``rated`` holds (post_id, sentence, sentiment). When ``posts`` is given, every
    one of its ids appears, with NULL for posts without rated sentences.
    """
    length = F.length("sentence").cast("long")
    rated_len = F.when(F.col("sentiment").isNotNull(), length)
    sums = (rated.groupBy(id_col)
            .agg(F.sum(F.col("sentiment").cast("long") * rated_len).alias("_r"),
                 F.sum(rated_len).alias("_w")))
    if posts is not None:
        sums = posts.select(id_col).join(sums, id_col, "left")
    cls = F.when(F.col("_w") > 0,
                 F.floor((F.col("_r") * 2 + F.col("_w")) / (F.col("_w") * 2))).cast("int")
    return sums.select(id_col, cls.alias("sentiment"), T.sentiment_label(cls).alias("label"))
