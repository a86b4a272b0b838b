"""The scoring job: blend classifier probabilities with boost-tag counts into a sentiment.

A *scorer* is a function ``DataFrame -> DataFrame`` that adds a struct column ``probs``
with fields ``negative``, ``neutral`` and ``positive``.  Probabilities are always read
by field name, so a model's own label order never permutes the labels.  Scorers backed by
a model run as Arrow-batched UDFs (see ``postlens.operators.classifier``); the blend
itself is plain column arithmetic with no shuffle.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.scoring import count_tags_in, fuse_scores, round4, sentiment_label, winning_score
from postlens.profile import Profile
from postlens.sources.stage import write_brand_partitions

Scorer = Callable[[DataFrame], DataFrame]


def fill_missing(df: DataFrame) -> DataFrame:
    """A missing processed text becomes ``''`` and missing tags an empty list; no row is dropped."""
    out = df.withColumn("processed_text", F.coalesce(F.col("processed_text"), F.lit("")))
    if "tags" in df.columns:
        out = out.withColumn("tags", F.coalesce(F.col("tags"), F.array().cast("array<string>")))
    elif "tags_str" in df.columns:
        out = out.withColumn(
            "tags",
            F.when(F.coalesce(F.col("tags_str"), F.lit("")) == "", F.array().cast("array<string>")).otherwise(
                F.split(F.col("tags_str"), ",")
            ),
        )
    else:
        out = out.withColumn("tags", F.array().cast("array<string>"))
    return out


def boost_counts(df: DataFrame, profile: Profile) -> DataFrame:
    """Add ``tag_pos`` and ``tag_neg``: tags in the boost sets, repeats counted."""
    return df.withColumn("tag_pos", count_tags_in("tags", profile.boost_pos)).withColumn(
        "tag_neg", count_tags_in("tags", profile.boost_neg)
    )


def blend(df: DataFrame, profile: Profile, alpha: float | None = None, beta: float | None = None) -> DataFrame:
    """Add the blended scores, the sentiment label and its confidence.

    Needs ``probs`` and ``tag_pos``/``tag_neg``.  Adds ``score_negative``,
    ``score_neutral``, ``score_positive``, ``sentiment`` and ``sentiment_confidence``
    (the winning score, rounded half up at four decimals).
    """
    a = profile.alpha if alpha is None else alpha
    b = profile.beta if beta is None else beta
    fused = fuse_scores("probs.negative", "probs.neutral", "probs.positive", "tag_pos", "tag_neg", a, b)
    out = df.withColumn("_scores", fused).withColumns(
        {
            "score_negative": F.col("_scores.negative"),
            "score_neutral": F.col("_scores.neutral"),
            "score_positive": F.col("_scores.positive"),
        }
    )
    out = out.withColumn("sentiment", sentiment_label("score_negative", "score_neutral", "score_positive"))
    return out.withColumn(
        "sentiment_confidence",
        round4(winning_score("sentiment", "score_negative", "score_neutral", "score_positive")),
    ).drop("_scores")


def score_posts(preprocessed: DataFrame, scorer: Scorer, profile: Profile) -> DataFrame:
    """Score every preprocessed post; all preprocessed columns are kept."""
    filled = fill_missing(preprocessed)
    probed = scorer(filled)
    return blend(boost_counts(probed, profile), profile)


def run_score(preprocessed: DataFrame, scorer: Scorer, profile: Profile, out_path: str, by_brand: bool = False) -> None:
    """Score a preprocessed table and store the scored table, replacing the previous one.

    ``by_brand`` says that ``preprocessed`` is read from a table stored by brand (see ``write_brand_partitions``).
    """
    scored = score_posts(preprocessed, scorer, profile).drop("probs")
    write_brand_partitions(scored, out_path, replace_all=True, by_brand=by_brand)
