"""Character n-gram language profiles: loading, fitting and naive-Bayes detection.

A profile is a table (lang, gram, n, freq, total): how often each 1- to 3-code-point
gram occurs in a language, and the total count of that language's grams of length n.
Grams are cut from letter runs padded with one space on each side, so word edges count.

Detection scores a text against every language by summing, over its grams with
repeats, the integer weight round(1e6 * ln(1 + P(gram | lang) / 5e-5)); grams absent
from a language weigh 0, which makes a sparse inner join exact. The best score wins,
ties going to the smallest code; a text with no gram in any profile gets NULL.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import text as T
from feedlens.functions.blocks import by_blocks, code_points, gram_key, gram_keys

SMOOTHING = 5e-5
WEIGHT_SCALE = 1e6

# Weights (one per gram and language) that every task may hold at once.
MAX_HELD_WEIGHTS = 1_000_000


def normalize_label(lang):
    """Language labels as codes: trimmed and lower-cased; 'und' and empty become NULL."""
    code = F.lower(F.trim(lang))
    return F.when(code.isin("und", "") | code.isNull(), F.lit(None).cast("string")).otherwise(code)


def profile_scan(profile_files: DataFrame) -> DataFrame:
    """Flatten one-row-per-language profiles (name, n_words, freq) to (lang, gram, n, freq, total)."""
    entries = profile_files.select(
        F.lower(F.trim("name")).alias("lang"), "n_words",
        F.explode("freq").alias("gram", "freq"))
    n = F.length("gram")
    return (entries.filter(F.col("freq").isNotNull())
            .select("lang", "gram", n.cast("int").alias("n"), "freq",
                    F.when(n > 0, F.try_element_at("n_words", n)).alias("total")))


def text_grams(df: DataFrame, keys: list[str], text_col: str, lower: bool,
               max_n: int = 3) -> DataFrame:
    """(keys..., gram, cnt): gram occurrences per key, counting each distinct word once.

    Words repeat heavily, so the letter runs are counted per key first and each
    distinct word is expanded into grams once, weighted by its count.
    """
    text = F.lower(F.col(text_col)) if lower else F.col(text_col)
    words = (df.select(*keys, F.explode(T.letter_runs(text)).alias("word"))
             .groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("wcnt")))
    return (words.select(*keys, "wcnt",
                         F.explode(T.padded_word_grams(F.col("word"), max_n)).alias("gram"))
            .groupBy(*keys, "gram").agg(F.sum("wcnt").alias("cnt")))


def profile_fit(labelled: DataFrame, max_n: int = 3, min_count: int = 1,
                text_col: str = "text", label_col: str = "lang") -> DataFrame:
    """Per-language gram counts from labelled samples; the text is lower-cased first.

    Exact repeated rows count once; 'und', empty and NULL labels are left out. Counts
    are keyed by (language, word) and then (language, gram), so the shuffles carry
    one row per distinct word or gram of a language, not one per occurrence.
    """
    samples = (labelled.distinct()
               .select(normalize_label(F.col(label_col)).alias("lang"), F.col(text_col))
               .filter(F.col("lang").isNotNull()))
    counts = (text_grams(samples, ["lang"], text_col, lower=True, max_n=max_n)
              .withColumnRenamed("cnt", "freq")
              .filter(F.col("freq") >= min_count)
              .withColumn("n", F.length("gram").cast("int")))
    by_length = Window.partitionBy("lang", "n")
    return counts.select("lang", "gram", "n", "freq",
                         F.sum("freq").over(by_length).alias("total"))


def gram_weights(profiles: DataFrame) -> DataFrame:
    """(gram, lang, w): integer detection weight of each profile gram."""
    p = F.col("freq") / F.col("total")
    w = F.round(F.lit(WEIGHT_SCALE) * F.log(F.lit(1.0) + p / F.lit(SMOOTHING))).cast("long")
    return (profiles.filter(F.col("freq").isNotNull() & (F.col("total") > 0))
            .select("gram", "lang", w.alias("w")))


def _scores_in_place(text: Column, weights: DataFrame, langs: list[str]) -> Column:
    """Array of the summed weights of each language for ``text``, NULL where no gram matches."""
    numbers = F.array_position(F.array(*[F.lit(lang) for lang in langs]), F.col("lang")) - 1
    rows = weights.select("gram", numbers.cast("int").alias("i"), "w").toPandas()  # as many as a broadcast may have
    own = rows["gram"].map(gram_key).to_numpy(np.int64)
    keys = np.unique(np.append(own, 0))
    place = np.searchsorted(keys, own) * len(langs) + rows["i"].to_numpy()
    sums = np.bincount(place, rows["w"], len(keys) * len(langs)).reshape(-1, len(langs))
    weightless = (np.bincount(place, minlength=sums.size).reshape(sums.shape) > 0) & (sums == 0)

    def block(texts: pa.Array) -> pa.Array:
        points, first = code_points(texts)
        at, grams = gram_keys(points)
        found = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        known = keys[found] == grams
        found, row = found[known], np.repeat(np.arange(len(texts)), np.diff(first))[at[known]]
        by_row = lambda values: np.stack([np.bincount(row, v[found], len(texts)) for v in values.T], axis=1)
        scores = by_row(sums)
        missing = scores == 0
        if weightless.any():
            missing &= by_row(weightless) == 0
        values = pa.array(scores.astype(np.int64).ravel(), mask=missing.ravel())
        return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * len(langs)), values)

    @F.arrow_udf("array<bigint>")
    def scores(texts: pa.Array) -> pa.Array:
        return by_blocks(block, texts)

    return scores.asNondeterministic()(T.spaced_letters(text))  # so that a filter does not score every text again


def _best(scores: list[Column], langs: list[str]) -> Column:
    """Struct (neg, lang) of the highest score, the smallest code on ties; NULL without any."""
    return F.array_min(F.array(*[
        F.when(w.isNotNull(), F.struct((-w).alias("neg"), F.lit(lang).cast("string").alias("lang")))
        for w, lang in zip(scores, langs)]))


def tag_language(posts: DataFrame, profiles: DataFrame, id_col: str = "post_id", text_col: str = "text") -> DataFrame:
    """``posts`` of distinct ids with their detected ``lang``, found as ``detect_language`` does, without a join."""
    weights = gram_weights(profiles)
    sizes = weights.groupBy("lang").count().orderBy("lang").collect()  # one row a language
    langs = [r["lang"] for r in sizes]
    if not langs or None in langs or sum(r["count"] for r in sizes) > MAX_HELD_WEIGHTS:
        return posts.join(detect_language(posts, profiles, id_col=id_col, text_col=text_col).select(id_col, "lang"), id_col)
    scored = posts.withColumn("_s", _scores_in_place(F.col(text_col), weights, langs))
    return scored.withColumn("lang", _best([F.col("_s")[i] for i in range(len(langs))], langs)["lang"]).drop("_s")


def detect_language(posts: DataFrame, profiles: DataFrame, lower: bool = False,
                    id_col: str = "post_id", text_col: str = "text") -> DataFrame:
    """(id, lang, score), one row per id of the input; NULL when no gram matches.

    ``lower`` lower-cases the text first, as profiles fitted here require; imported
    profiles keep case. A post's grams are looked up and summed where its text is: input that
    is partitioned by id needs no shuffle, and only the profiles are read while planning.
    Profiles too large to be held by every task are joined gram by gram instead.
    """
    weights = gram_weights(profiles)
    sizes = weights.groupBy("lang").count().orderBy("lang").collect()  # one row a language
    langs = [r["lang"] for r in sizes]
    if not langs:
        return posts.select(id_col, F.lit(None).cast("string").alias("lang"),
                            F.lit(None).cast("long").alias("score")).distinct()
    text = F.lower(F.col(text_col)) if lower else F.col(text_col)
    if sum(r["count"] for r in sizes) <= MAX_HELD_WEIGHTS and None not in langs:
        scored = posts.select(F.col(id_col), _scores_in_place(text, weights, langs).alias("_s")).select(
            id_col, *[F.col("_s")[i].alias(f"w{i}") for i in range(len(langs))])
    else:
        by_gram = weights.groupBy("gram").agg(
            *[F.sum(F.when(F.col("lang").eqNullSafe(F.lit(lang)), F.col("w"))).alias(f"w{i}")
              for i, lang in enumerate(langs)])
        grams = (posts.select(F.col(id_col), F.explode_outer(T.letter_windows(text)).alias("at"))
                 .select(id_col, F.explode(T.window_grams(F.col("at"))).alias("gram")))
        scored = grams.join(by_gram, "gram", "left")
    scores = scored.groupBy(id_col).agg(*[F.sum(f"w{i}").alias(f"w{i}") for i in range(len(langs))])
    best = _best([F.col(f"w{i}") for i in range(len(langs))], langs)
    return scores.select(id_col, best.alias("_b")).select(
        id_col, F.col("_b.lang").alias("lang"), (-F.col("_b.neg")).alias("score"))


def language_filter(posts: DataFrame, detected: DataFrame, lang: str = "en",
                    id_col: str = "post_id") -> DataFrame:
    """Rows of ``posts`` whose detected language equals ``lang``, ignoring case and spaces."""
    wanted = lang.strip().lower()
    keep = detected.filter(F.lower(F.trim("lang")) == F.lit(wanted)).select(id_col)
    return posts.join(keep, id_col, "left_semi")


def profile_export(profiles: DataFrame) -> DataFrame:
    """One row per language (name, n_words, freq), the form imported profiles take."""
    totals = F.array(*[F.coalesce(F.max(F.when(F.col("n") == k, F.col("total"))), F.lit(0))
                       .cast("long") for k in (1, 2, 3)])
    return (profiles.groupBy("lang")
            .agg(totals.alias("n_words"),
                 F.map_from_entries(F.collect_list(F.struct("gram", "freq"))).alias("freq"))
            .select(F.col("lang").alias("name"), "n_words", "freq"))
