"""Sentiment classifiers: training from human consensus labels and batched inference.

``train_cue_classifier`` fits a multinomial logistic regression with Spark ML on each
post's cue-tag counts and text length; ``predict_labels`` applies it inside the JVM.
``train_classifier`` fits a bag-of-words logistic regression over each post's lemmas
(and optionally its tags).  ``BagOfWordsModel`` is the fitted
model in portable form (features, weights, intercepts) and ``batch_scorer`` runs any
such model over ``processed_text`` as an Arrow-batched UDF: texts are cut into tokens,
truncated at the model's token limit, padded per batch and scored with one matrix
gather per batch.  The resulting ``probs`` struct feeds ``postlens.plans.score``.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.scoring import LABELS, count_tags_in

# Words are hashed into so many features, so a vocabulary of any size fits the model that travels with every task.
WORD_FEATURES = 1 << 18
# Texts are scored in batches of this many rows, each padded to its longest text.
BATCH_SIZE = 32
# Tokens beyond this position are ignored, as a transformer's input limit would.
MAX_TOKENS = 512

PROBS_TYPE = T.StructType([T.StructField(name, T.DoubleType()) for name in LABELS])


def feature_tokens(text: Column | None, tags: Column | None = None) -> Column:
    """Lemmas of the processed text and/or the tags, as one token array."""
    parts = []
    if text is not None:
        parts.append(F.filter(F.split(F.coalesce(text, F.lit("")), " "), lambda t: t != ""))
    if tags is not None:
        parts.append(F.coalesce(tags, F.array().cast("array<string>")))
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def word_features(tokens: Column, width: int = WORD_FEATURES) -> Column:
    """The feature of every token, as text: its CRC-32 modulo ``width``."""
    return F.transform(tokens, lambda t: (F.crc32(t.cast("binary")) % width).cast("string"))


@dataclass(frozen=True)
class BagOfWordsModel:
    """A linear model over counts of hashed tokens: ``softmax(W[features].sum() + b)``.

    ``features`` holds the features seen in training, ``weights`` is ``(len(features), 3)`` and ``intercepts`` has
    3 entries; ``labels`` names the output columns in weight order and ``width`` is the number of features there can be.
    """

    features: tuple[int, ...]
    weights: np.ndarray
    intercepts: np.ndarray
    labels: tuple[str, ...] = LABELS
    width: int = WORD_FEATURES


def train_classifier(
    labeled: DataFrame,
    use_tags: bool = True,
    width: int = WORD_FEATURES,
    reg_param: float = 0.05,
    use_lemmas: bool = True,
) -> tuple[BagOfWordsModel, DataFrame]:
    """Fit the classifier on rows with ``processed_text``, ``tags`` and a ``label``.

    Labels are ``negative``, ``neutral`` or ``positive``.  Returns the portable model,
    which ``batch_scorer`` applies to any post table, and the training frame with its
    feature vectors, for inspection.
    """
    tokens = feature_tokens(F.col("processed_text") if use_lemmas else None, F.col("tags") if use_tags else None)
    data = labeled.select(
        word_features(tokens, width).alias("tokens"),
        F.when(F.col("label") == LABELS[0], 0.0).when(F.col("label") == LABELS[1], 1.0).otherwise(2.0).alias("y"),
    )
    cv = CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=width).fit(data)
    vectors = cv.transform(data)
    lr = LogisticRegression(
        featuresCol="features", labelCol="y", family="multinomial", regParam=reg_param, maxIter=200
    ).fit(vectors)
    coef = lr.coefficientMatrix.toArray()  # (classes, features)
    classes = coef.shape[0]
    weights = np.zeros((len(cv.vocabulary), 3))
    intercepts = np.zeros(3)
    weights[:, :classes] = coef.T
    intercepts[:classes] = lr.interceptVector.toArray()
    if classes < 3:
        # Classes never seen in training can never win.
        intercepts[classes:] = -1e9
    model = BagOfWordsModel(tuple(map(int, cv.vocabulary)), weights, intercepts, width=width)
    return model, vectors


def _softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def make_batch_predictor(model: BagOfWordsModel, max_tokens: int = MAX_TOKENS, use_tags: bool = False):
    """A ``predict_batch_udf`` factory: padded token-id batches -> class probabilities."""

    def make_predict_fn():
        index = {feature: i for i, feature in enumerate(model.features)}
        pad = len(model.features)
        table = np.vstack([model.weights, np.zeros((1, model.weights.shape[1]))])

        def score(texts, tags):
            rows = []
            for i, text in enumerate(texts):
                toks = [t for t in (text or "").split(" ") if t][:max_tokens]
                if tags is not None and tags[i] is not None:
                    toks = toks + [t for t in str(tags[i]).split(",") if t]
                rows.append([index.get(crc32(t.encode()) % model.width, pad) for t in toks])
            width = max((len(r) for r in rows), default=0)
            ids = np.full((len(rows), max(width, 1)), pad, dtype=np.int64)
            for i, r in enumerate(rows):
                ids[i, : len(r)] = r
            probs = _softmax(table[ids].sum(axis=1) + model.intercepts)
            return {name: probs[:, j] for j, name in enumerate(model.labels)}

        if use_tags:

            def predict_with_tags(texts: np.ndarray, tags: np.ndarray):
                return score(texts, tags)

            return predict_with_tags

        def predict(texts: np.ndarray):
            return score(texts, None)

        return predict

    return make_predict_fn


def batch_scorer(
    model: BagOfWordsModel,
    batch_size: int = BATCH_SIZE,
    max_tokens: int = MAX_TOKENS,
    use_tags: bool = False,
):
    """A scorer adding ``probs`` from ``model`` over ``processed_text`` (and ``tags_str``).

    Every post is scored, the empty text included; batches of ``batch_size`` rows are
    padded to their longest text and texts are cut at ``max_tokens`` tokens.
    """
    udf = predict_batch_udf(
        make_batch_predictor(model, max_tokens, use_tags), return_type=PROBS_TYPE, batch_size=batch_size
    )

    def scorer(df: DataFrame) -> DataFrame:
        text = F.coalesce(F.col("processed_text"), F.lit(""))
        if use_tags:
            tags = F.coalesce(F.col("tags_str"), F.array_join(F.col("tags"), ","), F.lit(""))
            return df.withColumn("probs", udf(text, tags))
        return df.withColumn("probs", udf(text))

    return scorer


# Tags whose counts describe a post's tone; with the text length they are the features of
# the cue classifier.
CUE_TAGS = (
    "TAG_EMO_POS",
    "TAG_SLANG_POS",
    "TAG_EXCLAM_STRONG",
    "TAG_EMO_NEG",
    "TAG_SLANG_NEG",
    "TAG_PROFANITY",
    "TAG_SARCASM",
    "TAG_LAUGHTER",
    "TAG_QUESTION_STRONG",
    "TAG_ELONGATED",
)


def cue_features(df: DataFrame) -> DataFrame:
    """Add ``features``: per-post counts of each cue tag and log(1 + number of lemmas)."""
    counts = [count_tags_in("tags", [name]).cast("double").alias(name) for name in CUE_TAGS]
    length = F.log1p(F.coalesce(F.col("n_lemmas"), F.lit(0))).alias("log_lemmas")
    with_cols = df.select("*", *counts, length)
    assembled = VectorAssembler(inputCols=[*CUE_TAGS, "log_lemmas"], outputCol="features").transform(with_cols)
    return assembled.drop(*CUE_TAGS, "log_lemmas")


def train_cue_classifier(labeled: DataFrame, reg_param: float = 0.01) -> LogisticRegressionModel:
    """Multinomial logistic regression of the label on cue-tag counts and text length.

    Few dense features generalise from a few hundred judged posts far better than a
    bag of lemmas, which overfits them.
    """
    data = cue_features(labeled).withColumn(
        "y", F.when(F.col("label") == LABELS[0], 0.0).when(F.col("label") == LABELS[1], 1.0).otherwise(2.0)
    )
    return LogisticRegression(featuresCol="features", labelCol="y", family="multinomial", regParam=reg_param).fit(data)


def predict_labels(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """Add ``predicted`` (negative, neutral or positive) for every row of ``df``."""
    names = F.array(*[F.lit(x) for x in LABELS])
    out = model.transform(cue_features(df))
    return out.withColumn("predicted", F.element_at(names, F.col("prediction").cast("int") + 1)).drop(
        "features", "rawPrediction", "probability", "prediction"
    )
