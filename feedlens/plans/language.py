"""Language jobs: profile loading and fitting, detection, and its quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import language as L
from feedlens.plans.archive import LATEST_POSTS_SQL, latest_posts, latest_texts
from feedlens.session import new_work_dir
from feedlens.sources.models import (load_profiles, read_profile_files, save_profiles,
                                     write_profile_files)
from feedlens.sources.tables import read_table


def imported_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.profile_scan(read_table(spark, data_dir, "lang_profiles"))


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_posts")


def detected_posts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(versions, detection) with imported profiles, text kept in its case."""
    versions = latest_posts(spark, data_dir)
    return versions, L.detect_language(versions, imported_profiles(spark, data_dir))


def profile_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return imported_profiles(spark, data_dir)


PROFILE_SCAN_SQL = """
SELECT lang, gram, CAST(length(gram) AS INTEGER) AS n, freq,
       CASE WHEN length(gram) BETWEEN 1 AND len(n_words) THEN n_words[length(gram)] END AS total
FROM (SELECT lower(trim(name)) AS lang, n_words, unnest(map_keys(freq)) AS gram,
             unnest(map_values(freq)) AS freq FROM lang_profiles)
WHERE freq IS NOT NULL
"""


def profile_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit profiles on all labelled samples and keep them as a table marked lower-cased."""
    fitted = L.profile_fit(labelled(spark, data_dir))
    path = f"{new_work_dir(spark, 'profile_fit')}/profiles"
    save_profiles(fitted, path, lower_cased=True)
    return load_profiles(spark, path).drop("lower_cased")


# Grams of lower-cased letter runs padded with a space, 1 to 3 code points.
_FIT_GRAMS_SQL = """
WITH s AS (SELECT DISTINCT * FROM labelled_posts),
l AS (SELECT CASE WHEN lower(trim(lang)) IN ('und', '') THEN NULL ELSE lower(trim(lang)) END AS lang,
             text FROM s),
w AS (SELECT lang, ' ' || unnest(regexp_extract_all(lower(text), '\\p{L}+')) || ' ' AS p
      FROM l WHERE lang IS NOT NULL),
g AS (SELECT lang, p, unnest(range(1, length(p) + 1)) AS i FROM w),
n AS (SELECT lang, substring(p, i, k) AS gram FROM g, (VALUES (1), (2), (3)) t(k)
      WHERE i + k - 1 <= length(p) AND substring(p, i, k) <> ' ')
SELECT lang, gram, count(*) AS freq FROM n GROUP BY lang, gram
"""

PROFILE_FIT_SQL = f"""
SELECT lang, gram, CAST(length(gram) AS INTEGER) AS n, freq,
       CAST(sum(freq) OVER (PARTITION BY lang, length(gram)) AS BIGINT) AS total
FROM ({_FIT_GRAMS_SQL})
"""


def profile_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write fitted profiles as one file per language and read them back."""
    fitted = L.profile_fit(labelled(spark, data_dir))
    path = f"{new_work_dir(spark, 'profile_export')}/profiles"
    write_profile_files(L.profile_export(fitted), path, lower_cased=True)
    return read_profile_files(spark, path).drop("lower_cased")


# Detection of each latest post version against imported profiles.
_DETECT_SQL = f"""
WITH v AS ({LATEST_POSTS_SQL}),
p AS ({PROFILE_SCAN_SQL}),
wt AS (SELECT gram, lang, CAST(round(1e6 * ln(1 + (freq / total) / 5e-5)) AS BIGINT) AS w
       FROM p WHERE total > 0),
w AS (SELECT post_id, ' ' || unnest(regexp_extract_all(text, '\\p{{L}}+')) || ' ' AS p FROM v),
g AS (SELECT post_id, p, unnest(range(1, length(p) + 1)) AS i FROM w),
n AS (SELECT post_id, substring(p, i, k) AS gram FROM g, (VALUES (1), (2), (3)) t(k)
      WHERE i + k - 1 <= length(p) AND substring(p, i, k) <> ' '),
s AS (SELECT post_id, lang, sum(w) AS score FROM n JOIN wt USING (gram) GROUP BY post_id, lang),
b AS (SELECT post_id, arg_min(lang, (-score, lang)) AS lang, CAST(max(score) AS BIGINT) AS score
      FROM s GROUP BY post_id)
SELECT v.post_id, b.lang, b.score FROM v LEFT JOIN b USING (post_id)
"""


def language_detect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, detected = detected_posts(spark, data_dir)
    return detected


LANGUAGE_DETECT_SQL = _DETECT_SQL


def language_filter_job(spark: SparkSession, data_dir: str, lang: str = "en") -> DataFrame:
    versions, detected = detected_posts(spark, data_dir)
    return L.language_filter(versions, detected, lang).select("post_id", "text")


LANGUAGE_FILTER_SQL = f"""
SELECT v.post_id, v.text FROM ({LATEST_POSTS_SQL}) v JOIN ({_DETECT_SQL}) d USING (post_id)
WHERE lower(trim(d.lang)) = 'en'
"""


def language_detect_eval(samples: DataFrame, test_fraction_mod: int = 5) -> DataFrame:
    """Held-out accuracy: fit on sample_id mod 5 <> 0, detect the rest with lower-cased text."""
    clean = (samples.distinct()
             .select("sample_id", "text", L.normalize_label(F.col("lang")).alias("label"))
             .filter(F.col("label").isNotNull()))
    is_test = F.pmod(F.col("sample_id"), F.lit(test_fraction_mod)) == 0
    train = clean.filter(~is_test).select("sample_id", "text", F.col("label").alias("lang"))
    test = clean.filter(is_test)
    profiles = L.profile_fit(train)
    detected = L.detect_language(test.select("sample_id", "text"), profiles, lower=True,
                                 id_col="sample_id")
    scored = test.join(detected, "sample_id", "left").select(
        "label", (F.coalesce(F.col("lang") == F.col("label"), F.lit(False))).cast("long")
        .alias("ok"))
    per = scored.groupBy(F.col("label").alias("lang")).agg(
        F.count(F.lit(1)).alias("samples"), F.sum("ok").alias("correct"))
    overall = scored.agg(F.count(F.lit(1)).alias("samples"), F.sum("ok").alias("correct")) \
        .select(F.lit("all").alias("lang"), "samples", "correct")
    both = per.unionByName(overall)
    return both.select("lang", "samples", F.coalesce("correct", F.lit(0)).cast("long").alias("correct"),
                       (F.col("correct") / F.col("samples")).alias("accuracy"))


def language_detect_eval_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return language_detect_eval(labelled(spark, data_dir))


def lang_hint_agreement(versions: DataFrame, detected: DataFrame) -> DataFrame:
    """(lang_hint, detected, posts): the feed's tag against detected language."""
    return (versions.select("post_id", F.lower(F.trim("lang_hint")).alias("lang_hint"))
            .join(detected.select("post_id", F.col("lang").alias("detected")), "post_id")
            .groupBy("lang_hint", "detected").agg(F.count(F.lit(1)).alias("posts")))


def lang_hint_agreement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    versions, detected = detected_posts(spark, data_dir)
    return lang_hint_agreement(versions, detected)


LANG_HINT_AGREEMENT_SQL = f"""
SELECT lower(trim(v.lang_hint)) AS lang_hint, d.lang AS detected, count(*) AS posts
FROM ({LATEST_POSTS_SQL}) v JOIN ({_DETECT_SQL}) d USING (post_id)
GROUP BY 1, 2
"""


def post_language_fitted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect every post with profiles fitted on all labelled samples, written once and reused."""
    path = f"{new_work_dir(spark, 'post_language_fitted')}/profiles"
    save_profiles(L.profile_fit(labelled(spark, data_dir)), path, lower_cased=True)
    profiles = load_profiles(spark, path)
    return L.detect_language(latest_texts(spark, data_dir), profiles, lower=True)


def approx_distinct_authors_by_language(versions: DataFrame, detected: DataFrame,
                                        rsd: float = 0.01) -> DataFrame:
    """(lang, posts, authors_est): exact posts and estimated distinct authors per language."""
    return (versions.select("post_id", "user_id").join(detected.select("post_id", "lang"), "post_id")
            .groupBy("lang")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.approx_count_distinct("user_id", rsd).cast("double").alias("authors_est")))


def approx_distinct_authors_by_language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    versions, detected = detected_posts(spark, data_dir)
    return approx_distinct_authors_by_language(versions, detected)


def per_text(statement: str) -> str:
    """A per-post statement rewritten to run once per distinct text.

    Each distinct text (NULL included) stands in as a post whose id is its rank;
    stream jobs score every arriving row by its own text, so joining rows to
    these results by text states their output.
    """
    return statement.replace(LATEST_POSTS_SQL, DISTINCT_TEXTS_SQL)


# Every distinct text with a stand-in id.
DISTINCT_TEXTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY text NULLS FIRST) AS BIGINT) AS post_id, text
FROM (SELECT DISTINCT text FROM posts)
"""
