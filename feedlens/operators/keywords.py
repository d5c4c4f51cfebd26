"""Tracked keyword phrases: validation and matching against post tokens.

A post matches a phrase when every token of the phrase occurs among the post's
tokens, in any order and case. Matching is a broadcast join of each post's
distinct tokens to the phrase tokens, then a count per (post, phrase) compared with
the phrase's number of distinct tokens, so it scales with the phrase list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.common import bounded_broadcast
from feedlens.operators.text import text_tokens


def phrase_load(phrases: DataFrame) -> DataFrame:
    """(phrase_id, tokens, usable, duplicate_of) for every phrase.

    ``usable`` is active with at least one token. ``duplicate_of`` is the least id of
    an earlier usable phrase with the same set of distinct tokens.
    """
    tok = text_tokens(phrases, "phrase", "tokens")
    usable = F.coalesce(F.col("active"), F.lit(False)) & (F.size("tokens") > 0)
    keyed = tok.select("phrase_id", "tokens", usable.alias("usable"),
                       F.array_sort(F.array_distinct("tokens")).alias("_set"))
    first_id = F.min(F.when(F.col("usable"), F.col("phrase_id"))).over(Window.partitionBy("_set"))
    return keyed.select(
        "phrase_id", "tokens", "usable",
        F.when(F.col("usable") & (first_id < F.col("phrase_id")), first_id)
        .cast("int").alias("duplicate_of"))


def phrase_findings(loaded: DataFrame) -> DataFrame:
    """Validation findings: phrases without tokens (they match nothing), and repeats."""
    return loaded.select(
        "phrase_id",
        F.when(F.size("tokens") == 0, F.lit("no_tokens"))
        .when(F.col("duplicate_of").isNotNull(), F.lit("duplicate")).alias("finding"),
        "duplicate_of").filter(F.col("finding").isNotNull())


def usable_phrase_tokens(phrases: DataFrame) -> DataFrame:
    """(phrase_id, token, needed) for active phrases with tokens."""
    loaded = phrase_load(phrases).filter("usable")
    return loaded.select("phrase_id", F.explode(F.array_distinct("tokens")).alias("token"),
                         F.size(F.array_distinct("tokens")).alias("needed"))


def phrase_matches(posts: DataFrame, phrases: DataFrame, id_col: str = "post_id",
                   text_col: str = "text") -> DataFrame:
    """(id, phrase_id) for every post and usable phrase that it matches."""
    wanted = bounded_broadcast(usable_phrase_tokens(phrases))
    post_tokens = text_tokens(posts.select(id_col, text_col), text_col, "_toks")
    distinct_tokens = post_tokens.select(id_col, F.explode(F.array_distinct("_toks")).alias("token"))
    return (distinct_tokens.join(wanted, "token")
            .groupBy(id_col, "phrase_id")
            .agg(F.count(F.lit(1)).alias("_hit"), F.first("needed").alias("_need"))
            .filter(F.col("_hit") == F.col("_need"))
            .select(id_col, "phrase_id"))


def keyword_track(posts: DataFrame, phrases: DataFrame, id_col: str = "post_id",
                  text_col: str = "text") -> DataFrame:
    """Posts matching at least one usable phrase, with the sorted matching phrase ids.

    With no usable phrase at all, every post is kept with an empty array. The check
    is one tiny aggregate over the phrase table.
    """
    if usable_phrase_tokens(phrases).limit(1).count() == 0:
        return posts.withColumn("phrase_ids", F.array().cast("array<int>"))
    ids = (phrase_matches(posts, phrases, id_col, text_col)
           .groupBy(id_col)
           .agg(F.array_sort(F.collect_set("phrase_id")).alias("phrase_ids")))
    return posts.join(ids, id_col)
