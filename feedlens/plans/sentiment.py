"""Sentiment and keyword jobs: sentences, tokens, ratings, roll-ups and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions import text as T
from feedlens.operators import keywords as K
from feedlens.operators import sentiment as S
from feedlens.operators import sentiment_model as M
from feedlens.operators.language import tag_language
from feedlens.operators.text import sentence_split, tokenize
from feedlens.plans.archive import LATEST_POSTS_SQL, latest_texts
from feedlens.plans.language import LANGUAGE_DETECT_SQL, LANGUAGE_FILTER_SQL, imported_profiles
from feedlens.session import new_work_dir
from feedlens.sources.store import path_exists
from feedlens.sources.tables import read_table


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.lexicon_load(read_table(spark, data_dir, "lexicon"))


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracked_phrases")


def english_posts(spark: SparkSession, data_dir: str, lang: str = "en") -> DataFrame:
    """Latest post versions detected as ``lang`` with the imported profiles."""
    tagged = tag_language(latest_texts(spark, data_dir), imported_profiles(spark, data_dir))
    return tagged.filter(F.lower(F.trim("lang")) == lang.strip().lower()).drop("lang")


def stored_english_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``english_posts`` written to the work folder, for jobs that read them several times."""
    path = f"{new_work_dir(spark, 'english_posts')}/posts"
    english = english_posts(spark, data_dir).select("post_id", "created_at", "user_id", "text")
    english.write.parquet(path)
    return spark.read.schema(english.schema).parquet(path)


def rate_posts(posts: DataFrame, lex: DataFrame) -> DataFrame:
    """(post_id, sentiment, label) for every post: sentences rated, then rolled up.

    Posts without sentences stay in the same branch, so ``posts`` is computed once.
    """
    return S.weighted_sentiment(S.sentence_sentiment(sentence_split(posts, keep_empty=True), lex))


def sentence_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentence_split(latest_texts(spark, data_dir))


_SENTENCE = "[^.!? \\t\\r\\n](?:[^.!?]*[^.!? \\t\\r\\n])?(?:[ \\t\\r\\n]*[.!?]+)?"

SENTENCE_SPLIT_SQL = f"""
SELECT post_id, CAST(generate_subscripts(s, 1) - 1 AS INTEGER) AS pos, unnest(s) AS sentence
FROM (SELECT post_id, regexp_extract_all(text, '{_SENTENCE}') AS s FROM ({LATEST_POSTS_SQL}))
"""


def tokenize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenize(sentence_split(latest_texts(spark, data_dir)))


TOKENIZE_SQL = f"""
SELECT post_id, pos, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS token_pos, unnest(t) AS token
FROM (SELECT post_id, pos, regexp_extract_all(lower(nfc_normalize(sentence)), '[\\p{{L}}\\p{{N}}_]+') AS t
      FROM ({SENTENCE_SPLIT_SQL}))
"""

# The lexicon normalized: trimmed, NFC, lower-cased; the greatest weight wins.
_LEXICON_SQL = """
SELECT lower(nfc_normalize(trim(token))) AS token, CAST(max(weight) AS INTEGER) AS weight,
       count(*) AS raw_rows, count(DISTINCT weight) > 1 AS conflict
FROM lexicon WHERE trim(token) <> '' GROUP BY 1
"""

LEXICON_LOAD_SQL = _LEXICON_SQL

_SENTENCE_RATINGS_SQL = f"""
WITH t AS ({TOKENIZE_SQL}), s AS ({SENTENCE_SPLIT_SQL}), lx AS ({_LEXICON_SQL}),
hit AS (SELECT post_id, pos, sum(weight) AS w FROM t JOIN lx USING (token) GROUP BY post_id, pos)
SELECT s.post_id, s.pos, s.sentence,
       CAST(least(greatest(2 + coalesce(hit.w, 0), 0), 4) AS INTEGER) AS sentiment
FROM s LEFT JOIN hit USING (post_id, pos)
"""

_LABEL_SQL = """CASE {0} WHEN 0 THEN 'STRONG_NEGATIVE' WHEN 1 THEN 'WEAK_NEGATIVE'
  WHEN 2 THEN 'NEUTRAL' WHEN 3 THEN 'WEAK_POSITIVE' WHEN 4 THEN 'STRONG_POSITIVE' END"""

SENTENCE_SENTIMENT_SQL = f"""
SELECT post_id, pos, sentence, sentiment, {_LABEL_SQL.format('sentiment')} AS label
FROM ({_SENTENCE_RATINGS_SQL})
"""

_WEIGHTED_SQL = f"""
WITH r AS ({_SENTENCE_RATINGS_SQL}),
agg AS (SELECT post_id, sum(sentiment * length(sentence)) AS rr, sum(length(sentence)) AS ww
        FROM r GROUP BY post_id),
c AS (SELECT v.post_id,
             CASE WHEN ww > 0 THEN CAST((2 * rr + ww) // (2 * ww) AS INTEGER) END AS sentiment
      FROM ({LATEST_POSTS_SQL}) v LEFT JOIN agg USING (post_id))
SELECT post_id, sentiment, {_LABEL_SQL.format('sentiment')} AS label FROM c
"""


def sentence_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sentence_sentiment(sentence_split(latest_texts(spark, data_dir)),
                                lexicon(spark, data_dir))


def weighted_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_posts(latest_texts(spark, data_dir), lexicon(spark, data_dir))


WEIGHTED_SENTIMENT_SQL = _WEIGHTED_SQL


def lexicon_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalized lexicon; conflicting weights and empty tokens go to a findings table."""
    raw = read_table(spark, data_dir, "lexicon")
    loaded = S.lexicon_load(raw)
    root = new_work_dir(spark, "lexicon_load")
    S.lexicon_findings(loaded, raw).write.mode("overwrite").parquet(f"{root}/findings")
    loaded.write.mode("overwrite").parquet(f"{root}/lexicon")
    return spark.read.parquet(f"{root}/lexicon")


def post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post_id, sentiment, label) of every English post in the archive."""
    english = english_posts(spark, data_dir)
    return rate_posts(english, lexicon(spark, data_dir))


POST_SENTIMENT_SQL = f"""
SELECT w.* FROM ({_WEIGHTED_SQL}) w JOIN ({LANGUAGE_FILTER_SQL}) e USING (post_id)
"""


def phrase_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.phrase_load(phrases(spark, data_dir))


def keyword_track_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts matching a tracked phrase; phrases that cannot match go to a findings table."""
    tracked = phrases(spark, data_dir)
    root = new_work_dir(spark, "keyword_track")
    K.phrase_findings(K.phrase_load(tracked)).write.mode("overwrite").parquet(f"{root}/findings")
    return K.keyword_track(latest_texts(spark, data_dir).select("post_id", "text"), tracked)


_PHRASE_TOKENS_SQL = """
SELECT phrase_id, topic, active, regexp_extract_all(lower(nfc_normalize(phrase)), '[\\p{L}\\p{N}_]+') AS tokens
FROM tracked_phrases
"""

MATCHES_SQL = f"""
WITH v AS ({LATEST_POSTS_SQL}),
pt AS (SELECT post_id, text, list_distinct(regexp_extract_all(lower(nfc_normalize(text)), '[\\p{{L}}\\p{{N}}_]+')) AS toks FROM v),
ph AS (SELECT * FROM ({_PHRASE_TOKENS_SQL}) WHERE active AND len(tokens) > 0)
SELECT pt.post_id, pt.text, ph.phrase_id, ph.topic
FROM pt, ph WHERE list_has_all(pt.toks, ph.tokens)
"""

KEYWORD_TRACK_SQL = f"""
SELECT post_id, any_value(text) AS text, list_sort(list(DISTINCT phrase_id)) AS phrase_ids
FROM ({MATCHES_SQL}) GROUP BY post_id
"""


def keyword_counts(versions: DataFrame, phrase_table: DataFrame) -> DataFrame:
    """(phrase_id, topic, hour, posts): matching posts per phrase and hour of creation."""
    matches = K.phrase_matches(versions.select("post_id", "text"), phrase_table)
    return (matches.join(versions.select("post_id", "created_at"), "post_id")
            .groupBy("phrase_id", F.date_trunc("hour", "created_at").alias("hour"))
            .agg(F.countDistinct("post_id").alias("posts"))
            .join(F.broadcast(phrase_table.select("phrase_id", "topic")), "phrase_id")
            .select("phrase_id", "topic", "hour", "posts"))


def keyword_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyword_counts(latest_texts(spark, data_dir), phrases(spark, data_dir))


KEYWORD_COUNTS_SQL = f"""
SELECT m.phrase_id, m.topic, date_trunc('hour', v.created_at) AS hour, count(DISTINCT m.post_id) AS posts
FROM ({MATCHES_SQL}) m JOIN ({LATEST_POSTS_SQL}) v USING (post_id)
GROUP BY 1, 2, 3
"""


def keyword_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracked phrase: English matching posts, rated posts, mean class and class groups."""
    english = stored_english_posts(spark, data_dir)
    matches = K.phrase_matches(english.select("post_id", "text"), phrases(spark, data_dir))
    rated = rate_posts(english.join(matches.select("post_id").distinct(), "post_id", "left_semi"),
                       lexicon(spark, data_dir))
    s = F.col("sentiment")
    return (matches.join(rated, "post_id")
            .groupBy("phrase_id")
            .agg(F.count(F.lit(1)).alias("posts"), F.count(s).alias("rated"),
                 F.avg(s).alias("mean_sentiment"),
                 F.count(F.when(s <= 1, 1)).alias("negative"),
                 F.count(F.when(s == 2, 1)).alias("neutral"),
                 F.count(F.when(s >= 3, 1)).alias("positive")))


KEYWORD_SENTIMENT_SQL = f"""
WITH m AS ({MATCHES_SQL}), w AS ({POST_SENTIMENT_SQL})
SELECT phrase_id, count(*) AS posts, count(sentiment) AS rated, avg(sentiment) AS mean_sentiment,
       count(*) FILTER (WHERE sentiment <= 1) AS negative,
       count(*) FILTER (WHERE sentiment = 2) AS neutral,
       count(*) FILTER (WHERE sentiment >= 3) AS positive
FROM m JOIN w USING (post_id) GROUP BY phrase_id
"""


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: how many English token occurrences the lexicon covers.

    Each post's tokens are looked up where its text is, in one pass over the English posts."""
    found = S.lexicon_hits(stored_english_posts(spark, data_dir), lexicon(spark, data_dir))
    totals = found.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
                         for c in ("posts", "tokens", "hits", "posts_with_hit")],
                       F.countDistinct("token").alias("distinct_hit_tokens"))
    return totals.select(
        "posts", "tokens", "hits",
        F.when(F.col("tokens") > 0, F.col("hits") / F.col("tokens")).alias("hit_share"),
        "posts_with_hit", "distinct_hit_tokens")


LEXICON_COVERAGE_SQL = f"""
WITH e AS ({LANGUAGE_FILTER_SQL}),
t AS (SELECT t.* FROM ({TOKENIZE_SQL}) t JOIN e USING (post_id)),
lx AS ({_LEXICON_SQL}),
th AS (SELECT t.post_id, t.token, lx.token IS NOT NULL AS hit FROM t LEFT JOIN lx USING (token)),
pp AS (SELECT post_id, count(*) FILTER (WHERE hit) AS h FROM th GROUP BY post_id)
SELECT (SELECT count(*) FROM e) AS posts,
       (SELECT count(*) FROM th) AS tokens,
       (SELECT count(*) FROM th WHERE hit) AS hits,
       CASE WHEN (SELECT count(*) FROM th) > 0
            THEN (SELECT count(*) FROM th WHERE hit) / (SELECT count(*) FROM th) END AS hit_share,
       (SELECT count(*) FROM pp WHERE h > 0) AS posts_with_hit,
       (SELECT count(DISTINCT token) FROM th WHERE hit) AS distinct_hit_tokens
"""


def top_tokens_by_language(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent tokens of each detected language.

    Each post's tokens are counted under its language in one pass over the posts, without a
    join. Token counts are aggregated per (language, token) with map-side combining, and
    ``row_number() <= k`` keeps only each language's top rows inside every task
    before the final shuffle.
    """
    tagged = tag_language(latest_texts(spark, data_dir).select("post_id", "text"), imported_profiles(spark, data_dir))
    sents = (tagged.filter(F.col("lang").isNotNull())
             .select("lang", F.explode(T.sentences(F.col("text"))).alias("sentence")))
    toks = T.with_nfc(sents, "sentence", "_nfc").select("lang", F.explode(T.tokens(F.col("_nfc"))).alias("token"))
    counts = toks.groupBy("lang", "token").agg(F.count(F.lit(1)).alias("occurrences"))
    order = Window.partitionBy("lang").orderBy(F.col("occurrences").desc(), F.col("token"))
    return (counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("lang", F.col("rank").cast("int"), "token", "occurrences"))


TOP_TOKENS_BY_LANGUAGE_SQL = f"""
WITH d AS ({LANGUAGE_DETECT_SQL}),
t AS ({TOKENIZE_SQL}),
c AS (SELECT d.lang, t.token, count(*) AS occurrences FROM t JOIN d USING (post_id)
      WHERE d.lang IS NOT NULL GROUP BY 1, 2)
SELECT lang, CAST(rank AS INTEGER) AS rank, token, occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY lang ORDER BY occurrences DESC, token) AS rank FROM c)
WHERE rank <= 20
"""


def author_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: English posts, rated posts, mean class and share of negative classes."""
    english = stored_english_posts(spark, data_dir)
    rated = rate_posts(english.select("post_id", "text"), lexicon(spark, data_dir))
    s = F.col("sentiment")
    per = (english.filter(F.col("user_id").isNotNull()).select("post_id", "user_id")
           .join(rated, "post_id")
           .groupBy("user_id")
           .agg(F.count(F.lit(1)).alias("posts"), F.count(s).alias("rated"),
                F.avg(s).alias("mean_sentiment"),
                F.count(F.when(s <= 1, 1)).alias("_neg")))
    accounts = read_table(spark, data_dir, "accounts").select("user_id", "handle")
    return (per.join(accounts, "user_id", "left")
            .select("user_id", "handle", "posts", "rated", "mean_sentiment",
                    F.when(F.col("rated") > 0, F.col("_neg") / F.col("rated"))
                    .alias("negative_share")))


AUTHOR_SENTIMENT_SQL = f"""
WITH w AS ({POST_SENTIMENT_SQL}), v AS ({LATEST_POSTS_SQL}),
per AS (SELECT v.user_id, count(*) AS posts, count(w.sentiment) AS rated,
               avg(w.sentiment) AS mean_sentiment,
               count(*) FILTER (WHERE w.sentiment <= 1) AS neg
        FROM w JOIN v USING (post_id) WHERE v.user_id IS NOT NULL GROUP BY v.user_id)
SELECT per.user_id, a.handle, posts, rated, mean_sentiment,
       CASE WHEN rated > 0 THEN neg / rated END AS negative_share
FROM per LEFT JOIN accounts a USING (user_id)
"""


def sentence_length_quantiles(spark: SparkSession, data_dir: str,
                              qs: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of sentence length (code points), accuracy 1e-4."""
    sents = sentence_split(latest_texts(spark, data_dir))
    est = sents.agg(F.percentile_approx(F.length("sentence"), list(qs), 10000).alias("_q"))
    return est.select(F.posexplode("_q").alias("_i", "length_est")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col("length_est").cast("long").alias("length_est"))


def lexicon_sentiment_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion table of hand labels against lexicon ratings of labelled samples."""
    samples = (read_table(spark, data_dir, "labelled_posts").distinct()
               .filter(F.col("sentiment").isNotNull())
               .select(F.col("sample_id").alias("post_id"), "text", "sentiment"))
    rated = rate_posts(samples.select("post_id", "text"), lexicon(spark, data_dir))
    return (samples.select("post_id", F.col("sentiment").alias("labelled"))
            .join(rated.select("post_id", F.col("sentiment").alias("predicted")), "post_id")
            .groupBy("labelled", "predicted").agg(F.count(F.lit(1)).alias("samples")))


def sentiment_backfill(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rate all English posts and write them as a table partitioned by day of creation.

    ``root`` is the lasting folder of the table; without one, each run writes a table of its own.

    Dynamic partition overwrite replaces the days being written. Every day stored before
    gets a row without an id, so days that lost their last post are replaced as well and
    no outdated rating stays behind. Each task writes its own rows,
    sorted by day so it holds one open file at a time; a day is never funnelled
    through a single task.
    """
    english = stored_english_posts(spark, data_dir)
    sents = sentence_split(english)
    counts = sents.groupBy("post_id").agg(F.count(F.lit(1)).cast("int").alias("sentences"))
    rated = S.weighted_sentiment(S.sentence_sentiment(sents, lexicon(spark, data_dir)))
    out = (english.join(counts, "post_id", "left").join(rated, "post_id", "left")
           .select("post_id", F.to_date("created_at").alias("day"), "created_at", "user_id",
                   F.coalesce("sentences", F.lit(0)).alias("sentences"), "sentiment", "label"))
    path = f"{root or new_work_dir(spark, 'sentiment_backfill')}/rated_posts"
    if path_exists(spark, path):
        stored = spark.read.schema("day DATE").parquet(path).distinct().collect()  # one row a day
        marks = spark.createDataFrame([(r["day"],) for r in stored], "day DATE")
        out = out.unionByName(marks, allowMissingColumns=True)
    (out.sortWithinPartitions("day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))
    back = spark.read.schema(
        "post_id BIGINT, created_at TIMESTAMP, user_id BIGINT, sentences INT, sentiment INT, "
        "label STRING, day DATE").parquet(path)
    return back.where("post_id IS NOT NULL").select(
        "post_id", "day", "created_at", "user_id", "sentences", "sentiment", "label")


def approx_top_tokens(spark: SparkSession, data_dir: str, k: int = 20,
                      max_items_tracked: int = 10000) -> DataFrame:
    """The heaviest word tokens of the archive from one mergeable frequent-items sketch.

    Each task keeps a sketch of at most ``max_items_tracked`` counters and the
    sketches merge in the final aggregation, so memory stays bounded however many
    distinct tokens the archive holds.
    """
    toks = tokenize(sentence_split(latest_texts(spark, data_dir).select("post_id", "text")))
    top = toks.agg(F.expr(f"approx_top_k(token, {int(k)}, {int(max_items_tracked)})").alias("t"))
    return top.select(F.explode("t").alias("e")).select(
        F.col("e.item").alias("token"), F.col("e.count").cast("long").alias("count_est"))


def _labelled_samples(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Samples to train the sentiment classifier on, and the held-out fifth."""
    samples = (read_table(spark, data_dir, "labelled_posts").distinct()
               .filter(F.col("sentiment").isNotNull())
               .select("sample_id", "text", "sentiment"))
    is_test = F.pmod(F.col("sample_id"), F.lit(5)) == 0
    return samples.filter(~is_test), samples.filter(is_test)


def sentiment_classifier_fit(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Train the sentiment classifier on labelled samples and predict the held-out fifth.

    The model is saved as ``<root>/model``, where ``trained_sentence_sentiment`` finds it."""
    path = f"{root or new_work_dir(spark, 'sentiment_classifier')}/model"
    train, test = _labelled_samples(spark, data_dir)
    M.fit_classifier(train, path)
    return M.predict(test.select("sample_id", "text"), path).select("sample_id", "predicted", "label")


def trained_sentence_sentiment(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """(post_id, pos, sentence, sentiment, label): every sentence rated by the trained classifier.

    Uses the model that ``sentiment_classifier_fit`` saved under ``root``, and trains one if there is none."""
    root = root or new_work_dir(spark, "sentiment_classifier")
    if not path_exists(spark, f"{root}/model/choice/_SUCCESS"):
        M.fit_classifier(_labelled_samples(spark, data_dir)[0], f"{root}/model")
    return M.model_sentence_sentiment(sentence_split(latest_texts(spark, data_dir)), f"{root}/model")


def trained_post_sentiment(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """(post_id, ratings, sentiment, label, lexicon_sentiment): English posts rated by a trained model and by the lexicon.

    The model learns from rated sentences and is saved as ``<root>/model``; a later run with the same
    ``root`` loads it instead of training again. ``ratings`` holds the class of each sentence in order."""
    root = root or new_work_dir(spark, "trained_post_sentiment")
    if not path_exists(spark, f"{root}/model/choice/_SUCCESS"):
        rated = read_table(spark, data_dir, "rated_sentences").distinct().where("sentiment BETWEEN 0 AND 4")
        M.fit_classifier(rated, f"{root}/model", id_col="sentence_id", num_features=1 << 15)
    run = new_work_dir(spark, "rated_posts")
    posts = stored_english_posts(spark, data_dir).select("post_id", "text")
    M.model_sentence_sentiment(sentence_split(posts), f"{root}/model").write.parquet(f"{run}/sentences")
    sentences = spark.read.parquet(f"{run}/sentences")
    in_order = F.array_sort(F.collect_list(F.struct("pos", "sentiment")))
    ratings = sentences.groupBy("post_id").agg(in_order["sentiment"].alias("ratings"))
    by_lexicon = rate_posts(posts, lexicon(spark, data_dir)).select("post_id", F.col("sentiment").alias("lexicon_sentiment"))
    return (posts.select("post_id").join(ratings, "post_id", "left").join(S.weighted_sentiment(sentences), "post_id", "left")
            .join(by_lexicon, "post_id", "left")
            .select("post_id", F.coalesce("ratings", F.array().cast("array<int>")).alias("ratings"), "sentiment", "label",
                    "lexicon_sentiment"))


PHRASE_LOAD_SQL = f"""
WITH t AS ({_PHRASE_TOKENS_SQL}),
u AS (SELECT phrase_id, tokens, coalesce(active, false) AND len(tokens) > 0 AS usable,
             list_sort(list_distinct(tokens)) AS token_set FROM t)
SELECT a.phrase_id, a.tokens, a.usable,
       CAST(CASE WHEN a.usable THEN (SELECT min(b.phrase_id) FROM u b
                                     WHERE b.usable AND b.token_set = a.token_set
                                       AND b.phrase_id < a.phrase_id) END AS INTEGER) AS duplicate_of
FROM u a
"""

SENTIMENT_BACKFILL_SQL = f"""
WITH w AS ({POST_SENTIMENT_SQL}), v AS ({LATEST_POSTS_SQL}),
s AS (SELECT post_id, count(*) AS c FROM ({SENTENCE_SPLIT_SQL}) GROUP BY post_id)
SELECT w.post_id, CAST(v.created_at AS DATE) AS day, v.created_at, v.user_id,
       CAST(coalesce(s.c, 0) AS INTEGER) AS sentences, w.sentiment, w.label
FROM w JOIN v USING (post_id) LEFT JOIN s USING (post_id)
"""
