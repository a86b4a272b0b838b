"""Sentiment score math: softmax, boost-tag counts, the blend, the label and its confidence."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABELS = ("negative", "neutral", "positive")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def softmax3(l_neg, l_neu, l_pos) -> Column:
    """Struct ``(negative, neutral, positive)`` of probabilities from three logits.

    The largest logit is subtracted first, so large logits do not overflow.
    """
    l_neg, l_neu, l_pos = _col(l_neg), _col(l_neu), _col(l_pos)
    top = F.greatest(l_neg, l_neu, l_pos)
    e_neg, e_neu, e_pos = F.exp(l_neg - top), F.exp(l_neu - top), F.exp(l_pos - top)
    total = e_neg + e_neu + e_pos
    return F.struct(
        (e_neg / total).alias("negative"),
        (e_neu / total).alias("neutral"),
        (e_pos / total).alias("positive"),
    )


def count_tags_in(tags, names) -> Column:
    """Number of entries of the tag array equal to one of ``names``; repeats count."""
    tags = _col(tags)
    if not names:
        return F.lit(0)
    names = list(names)
    return F.coalesce(F.size(F.filter(tags, lambda t: t.isin(*names))), F.lit(0)).cast("int")


def fuse_scores(p_neg, p_neu, p_pos, tag_pos, tag_neg, alpha: float, beta: float) -> Column:
    """Struct of blended, renormalised scores ``(negative, neutral, positive)``.

    pos = alpha * p_pos + beta * (tag_pos * 0.1), neg likewise with tag_neg,
    neu = alpha * p_neu; each is then divided by their sum.  The boost has no cap.
    """
    pos = F.lit(alpha) * _col(p_pos) + F.lit(beta) * (_col(tag_pos) * F.lit(0.1))
    neg = F.lit(alpha) * _col(p_neg) + F.lit(beta) * (_col(tag_neg) * F.lit(0.1))
    neu = F.lit(alpha) * _col(p_neu)
    total = pos + neg + neu
    return F.struct((neg / total).alias("negative"), (neu / total).alias("neutral"), (pos / total).alias("positive"))


def sentiment_label(s_neg, s_neu, s_pos) -> Column:
    """Top score wins; a tie goes to positive, then neutral, then negative."""
    s_neg, s_neu, s_pos = _col(s_neg), _col(s_neu), _col(s_pos)
    return (
        F.when((s_pos >= s_neu) & (s_pos >= s_neg), F.lit("positive"))
        .when(s_neu >= s_neg, F.lit("neutral"))
        .otherwise(F.lit("negative"))
    )


def round4(x) -> Column:
    """Round half up at four decimals on the binary value: floor(x * 1e4 + 0.5) / 1e4."""
    return F.floor(_col(x) * F.lit(10000.0) + F.lit(0.5)) / F.lit(10000.0)


def winning_score(label, s_neg, s_neu, s_pos) -> Column:
    label = _col(label)
    return (
        F.when(label == "positive", _col(s_pos))
        .when(label == "neutral", _col(s_neu))
        .otherwise(_col(s_neg))
    )


def named_probabilities(values, label_order) -> Column:
    """Struct ``(negative, neutral, positive)`` from a model's output array.

    ``label_order`` names the array positions as the model emits them (for example
    ``("neutral", "positive", "negative")``), so the probabilities are always read by
    label and a model's own class order can never permute the sentiments.
    """
    order = list(label_order)
    if sorted(order) != sorted(LABELS):
        raise ValueError(f"label_order must name {LABELS} once each, got {order}")
    values = _col(values)
    return F.struct(*[F.get(values, order.index(name)).cast("double").alias(name) for name in LABELS])
