"""Per-post text operators: character bigrams, hashed term frequencies, sentences, tokens."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions import text as T
from feedlens.functions.blocks import bigram_counts, by_blocks


def text_projection(posts: DataFrame, id_col: str = "post_id", text_col: str = "text") -> DataFrame:
    """(id, text) of every row, values untouched; nested paths such as geo.lat are allowed."""
    return posts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))


def char_ngrams(posts: DataFrame, id_col: str = "post_id", text_col: str = "text") -> DataFrame:
    """(post_id, pos, gram): overlapping two-code-point windows of the raw text."""
    pairs = posts.select(F.col(id_col).alias("post_id"),
                         F.posexplode(T.bigram_pairs(T.code_points(F.col(text_col))))
                         .alias("pos", "pair"))
    return pairs.select("post_id", "pos", T.pair_gram(F.col("pair")).alias("gram"))


def bucket_counts(text: Column, num_features: int = 1000) -> Column:
    """Array of (bucket, tf) structs by bucket: the hashed bigram counts of ``text``; empty for NULL."""

    @F.arrow_udf("array<struct<bucket:int,tf:bigint>>")
    def counts(texts: pa.Array) -> pa.Array:
        return by_blocks(block, texts)

    def block(texts: pa.Array) -> pa.Array:
        row, bucket, n = bigram_counts(texts, num_features)
        first = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
        entries = pa.StructArray.from_arrays([pa.array(bucket, pa.int32()), pa.array(n, pa.int64())], ["bucket", "tf"])
        return pa.ListArray.from_arrays(pa.array(first), entries)

    return counts(text)


def hashed_tf(posts: DataFrame, num_features: int = 1000, id_col: str = "post_id",
              text_col: str = "text") -> DataFrame:
    """(post_id, bucket, tf): bigram counts per hash bucket, unscaled.

    The bucket of a window with code points a, b is (31*a + b) mod num_features. Each
    text is counted in place, so no shuffle or aggregation follows.
    """
    counted = posts.select(F.col(id_col).alias("post_id"), bucket_counts(F.col(text_col), num_features).alias("_c"))
    return counted.select("post_id", F.inline("_c"))


def sentence_split(posts: DataFrame, id_col: str = "post_id", text_col: str = "text",
                   pattern: str = T.SENTENCE_PATTERN, keep_empty: bool = False) -> DataFrame:
    """(post_id, pos, sentence): the sentences of each post, end punctuation kept.

    With ``keep_empty``, a post without sentences gives one row of NULLs beside its id.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return posts.select(
        F.col(id_col).alias("post_id"),
        explode(T.sentences(F.col(text_col), pattern)).alias("pos", "sentence"))


def tokenize(sentences: DataFrame) -> DataFrame:
    """(post_id, pos, token_pos, token): lower-case NFC word tokens of each sentence."""
    normalized = T.with_nfc(sentences.select("post_id", "pos", "sentence"), "sentence", "_nfc")
    return normalized.select(
        "post_id", "pos",
        F.posexplode(T.tokens(F.col("_nfc"))).alias("token_pos", "token"))


def text_tokens(df: DataFrame, text_col: str = "text", out: str = "tokens") -> DataFrame:
    """Add ``out``: the lower-case NFC word tokens of the whole text, in order."""
    normalized = T.with_nfc(df, text_col, "_nfc")
    return normalized.withColumn(out, T.tokens(F.col("_nfc"))).drop("_nfc")
