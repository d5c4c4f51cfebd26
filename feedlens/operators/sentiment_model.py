"""A trained five-class sentiment classifier, usable in place of a word lexicon.

Text is tokenized as everywhere else (NFC, lower case, word runs), hashed into a
sparse term-frequency vector, IDF-weighted and fed to multinomial logistic
regression -- an MLlib pipeline that trains and predicts distributed. Only hash buckets
that the training texts fill are kept: others would weigh 0, but each gradient would
hold them. Before the
final fit, a held-back part of the training split compares the classifier with
always predicting the most frequent training class, and the better of the two is
kept, so the model is never worse than that baseline on comparable data.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, VectorSlicer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import sentiment_label
from feedlens.operators.text import text_tokens

NUM_HASH_FEATURES = 1 << 18


def _hashing(num_features: int) -> HashingTF:
    return HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features)


def _filled_buckets(prepared: DataFrame, num_features: int) -> list[int]:
    """The hash buckets that hold a token of the training texts; one at least."""
    counts = IDF(inputCol="tf", outputCol="features").fit(_hashing(num_features).transform(prepared)).docFreq
    return np.flatnonzero(counts).tolist() or [0]


def _pipeline(num_features: int, buckets: list[int], max_iter: int = 50, reg: float = 0.01) -> Pipeline:
    return Pipeline(stages=[
        _hashing(num_features),
        VectorSlicer(inputCol="tf", outputCol="filled", indices=buckets),
        IDF(inputCol="filled", outputCol="features", minDocFreq=1),
        LogisticRegression(featuresCol="features", labelCol="label_d", family="multinomial",
                           maxIter=max_iter, regParam=reg,
                           aggregationDepth=4),  # gradients are added up on the executors; a few reach the driver
    ])


def _prepare(df: DataFrame, text_col: str = "text") -> DataFrame:
    return text_tokens(df, text_col, "tokens")


def majority_class(train: DataFrame, label_col: str = "sentiment") -> int:
    """The most frequent class, ties to the lower class."""
    row = (train.groupBy(label_col).agg(F.count(F.lit(1)).alias("c"))
           .orderBy(F.col("c").desc(), F.col(label_col)).first())
    return int(row[label_col])


def fit_classifier(train: DataFrame, path: str, label_col: str = "sentiment",
                   id_col: str = "sample_id", num_features: int = NUM_HASH_FEATURES) -> dict:
    """Fit on ``train`` (text, label), save under ``path``; return the chosen kind."""
    prepared = _prepare(train).withColumn("label_d", F.col(label_col).cast("double"))
    holdout = F.pmod(F.xxhash64(F.col(id_col)), F.lit(4)) == 0
    fit_part, check_part = prepared.filter(~holdout), prepared.filter(holdout)
    majority = majority_class(train, label_col)
    use_model = False
    if check_part.limit(1).count() > 0 and fit_part.select(label_col).distinct().count() > 1:
        buckets = _filled_buckets(prepared, num_features)
        trial = _pipeline(num_features, buckets).fit(fit_part)
        scored = trial.transform(check_part)
        acc = scored.agg(F.avg((F.col("prediction") == F.col("label_d")).cast("double"))).first()[0]
        base = check_part.agg(F.avg((F.col(label_col) == majority).cast("double"))).first()[0]
        use_model = acc is not None and base is not None and acc >= base
    if use_model:
        model = _pipeline(num_features, buckets).fit(prepared)
        model.write().overwrite().save(f"{path}/pipeline")
    spark = train.sparkSession
    spark.createDataFrame([(use_model, majority)], "use_model BOOLEAN, majority INT") \
        .write.mode("overwrite").parquet(f"{path}/choice")
    return {"use_model": use_model, "majority": majority}


def predict(df: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """Add ``predicted`` (0..4) and its ``label`` using the saved classifier."""
    spark = df.sparkSession
    choice = spark.read.parquet(f"{path}/choice").first()
    if choice["use_model"]:
        model = PipelineModel.load(f"{path}/pipeline")
        scored = model.transform(_prepare(df, text_col))
        out = scored.withColumn("predicted", F.col("prediction").cast("int")).drop(
            "tokens", "tf", "filled", "features", "rawPrediction", "probability", "prediction")
    else:
        out = df.withColumn("predicted", F.lit(int(choice["majority"])))
    return out.withColumn("label", sentiment_label(F.col("predicted")))


def model_sentence_sentiment(sentences: DataFrame, path: str) -> DataFrame:
    """Rate sentences (post_id, pos, sentence) with the saved classifier instead of a lexicon."""
    rated = predict(sentences.select("post_id", "pos", "sentence"), path, text_col="sentence")
    return rated.select("post_id", "pos", "sentence", F.col("predicted").alias("sentiment"),
                        "label")
