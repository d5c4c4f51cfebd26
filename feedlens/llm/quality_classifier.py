"""Quality classifier: naive Bayes features under a linear support vector machine.

A text is the set of its character trigrams, and one more feature for a word that stands
three times in a row. Each feature is scaled by the log-ratio of how common it is in texts
of either class; a linear hinge-loss model over them is fitted by dual coordinate descent,
and its margins are turned into probabilities.

The model is fitted on a bounded sample of the labelled documents (``SAMPLE`` of each class,
chosen by a hash of their ids); every document is scored by its whole text. Null texts
count as empty; a text without features gets the score of the model's intercept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from feedlens.llm.perplexity import BITS, ORDER, trigram_codes
from feedlens.llm.words import Words, word_blocks

SAMPLE = 3000
FEATURES = (1 << (ORDER * BITS)) + 1
STUTTER = FEATURES - 1
SMOOTHING = 1.0
PENALTY = 1.0  # largest dual weight of a sampled text
EPOCHS = 20


class QualityClassifier(NamedTuple):
    weights: np.ndarray  # one a feature: a table of fixed size
    intercept: float
    scale: float
    shift: float

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * margins + self.shift, -50, 50)))


def _features(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of each distinct feature of each text."""
    codes = trigram_codes(w.data, w.offsets).astype(np.int64)
    codes |= np.repeat(np.arange(len(w.counts)), np.diff(w.offsets)) << 22
    h, row = w.hashes, w.row
    stutter = np.flatnonzero((h[2:] == h[1:-1]) & (h[1:-1] == h[:-2]) & (row[2:] == row[:-2])) if len(h) > 2 else []
    keys = np.sort(np.concatenate([codes, (row[stutter] << 22) | STUTTER]).astype(np.int64))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]]
    return keys >> 22, keys & ((1 << 22) - 1)


def _margins(w: Words, model: QualityClassifier) -> np.ndarray:
    row, feature = _features(w)
    counts = np.bincount(row, minlength=len(w.counts))
    return np.bincount(row, model.weights[feature], len(w.counts)) / np.sqrt(np.maximum(counts, 1)) + model.intercept


def fit_sets(sets: list[np.ndarray], good: np.ndarray, share_good: float, seed: int = 1) -> QualityClassifier:
    """Fit on feature sets and their classes; ``share_good`` is the share of good texts among all labelled ones."""
    if not len(sets) or good.all() or not good.any():
        return QualityClassifier(np.zeros(FEATURES), 0.0, 0.0, 50.0 if share_good > 0.5 else -50.0)
    present = [np.bincount(np.concatenate([s for s, g in zip(sets, good) if g == side]), minlength=FEATURES) + SMOOTHING
               for side in (True, False)]
    ratio = np.log(present[0] / (good.sum() + 2 * SMOOTHING)) - np.log(present[1] / ((~good).sum() + 2 * SMOOTHING))
    side = np.where(good, 1.0, -1.0)
    values = [ratio[s] / np.sqrt(max(len(s), 1)) for s in sets]
    norms = np.array([v @ v + 1 for v in values])
    weights, intercept, dual = np.zeros(FEATURES), 0.0, np.zeros(len(sets))
    random = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for k in random.permutation(len(sets)):
            slope = side[k] * (weights[sets[k]] @ values[k] + intercept) - 1
            new = min(max(dual[k] - slope / norms[k], 0), PENALTY)
            if new != dual[k]:
                step = (new - dual[k]) * side[k]
                weights[sets[k]] += step * values[k]
                intercept, dual[k] = intercept + step, new
    margins = np.array([weights[s] @ v for s, v in zip(sets, values)]) + intercept
    # Probabilities: a logistic curve over the margins, with the classes weighted as labelled.
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    share = np.where(good, share_good / good.mean(), (1 - share_good) / (~good).mean())
    a, b = 1.0, 0.0
    for _ in range(500):
        error = share * (target - 1 / (1 + np.exp(-np.clip(a * margins + b, -50, 50))))
        a, b = a + 0.5 * (error * margins).mean(), b + 0.5 * error.mean()
    return QualityClassifier(weights * ratio, intercept, a, b)


def fit_quality_classifier(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                           label: str = "quality", sample: int = SAMPLE) -> QualityClassifier:
    """Fit on up to ``sample`` labelled documents of each class."""
    known = labels.select(F.col(key).alias("id"), (F.col(label) == 1).alias("good")).where(
        "id is not null and good is not null")
    counts = {r["good"]: r["count"] for r in known.groupBy("good").count().collect()}
    chosen = [known.where(F.col("good") == side).orderBy(F.xxhash64("id"), "id").limit(sample) for side in (True, False)]
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    rows = texts.join(F.broadcast(chosen[0].union(chosen[1])), "id").select("id", "text", "good")

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for w in word_blocks(batches):
            row, feature = _features(w)
            ends = np.searchsorted(row, np.arange(len(w.counts) + 1))
            packed = [feature[a:b].astype(np.int32).tobytes() for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([w.rows.column(0), w.rows.column(2), pa.array(packed, pa.binary())],
                                             ["id", "good", "features"])

    kind = labels.schema[key].dataType.simpleString()
    found = rows.mapInArrow(features, f"id {kind}, good boolean, features binary").orderBy("id", "features").collect()
    return fit_sets([np.frombuffer(r["features"], np.int32) for r in found], np.array([r["good"] for r in found], bool),
                    counts.get(True, 0) / max(sum(counts.values()), 1))


def quality_scores(docs: DataFrame, model: QualityClassifier, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) of each document: the probability that its text is good."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for w in word_blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [w.rows.column(0), pa.array(model.probabilities(_margins(w, model)))], [key, "score"])

    return docs.select(F.col(key), F.col(text).alias("text")).mapInArrow(
        score, f"`{key}` {docs.schema[key].dataType.simpleString()}, score double")


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; the labels of one document in four are held out."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_quality_classifier(docs, labels.where(~_held_out()))
    return quality_scores(docs, model).select("doc_id", _held_out().alias("held_out"), "score",
                                              (F.col("score") >= 0.7).cast("int").alias("predicted"))
