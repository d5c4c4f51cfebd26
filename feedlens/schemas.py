"""Declared schemas of the tables the jobs read and write. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

POST_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang_hint", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("reply_to_post_id", T.LongType()),
    T.StructField("repost_of_post_id", T.LongType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("like_count", T.LongType()),
    T.StructField("geo", T.StructType([
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ])),
])

RAW_FEED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

ACCOUNT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("handle", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("followers", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("bio", T.StringType()),
])

LABELLED_POST_SCHEMA = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("sentiment", T.IntegerType()),
    T.StructField("annotator", T.StringType()),
    T.StructField("labelled_at", T.TimestampType()),
])

LEXICON_SCHEMA = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("weight", T.IntegerType()),
])

PROFILE_FILE_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("n_words", T.ArrayType(T.LongType())),
    T.StructField("freq", T.MapType(T.StringType(), T.LongType())),
])

CENTROID_SCHEMA = T.StructType([
    T.StructField("cluster", T.IntegerType()),
    T.StructField("center", T.ArrayType(T.DoubleType())),
])

PHRASE_SCHEMA = T.StructType([
    T.StructField("phrase_id", T.IntegerType()),
    T.StructField("phrase", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("added_at", T.TimestampType()),
])

RATED_SENTENCE_SCHEMA = T.StructType([
    T.StructField("sentence_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("sentiment", T.IntegerType()),
    T.StructField("rater", T.StringType()),
])

TABLE_SCHEMAS = {
    "posts": POST_SCHEMA,
    "raw_feed": RAW_FEED_SCHEMA,
    "accounts": ACCOUNT_SCHEMA,
    "labelled_posts": LABELLED_POST_SCHEMA,
    "lexicon": LEXICON_SCHEMA,
    "rated_sentences": RATED_SENTENCE_SCHEMA,
    "lang_profiles": PROFILE_FILE_SCHEMA,
    "cluster_centers": CENTROID_SCHEMA,
    "tracked_phrases": PHRASE_SCHEMA,
}
