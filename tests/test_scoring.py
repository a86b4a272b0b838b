"""Blend, label and confidence: hand-derived cases and properties."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.functions.scoring import fuse_scores, round4, sentiment_label, softmax3, winning_score

BLEND_CASES = [
    # negative, neutral, positive, tag_pos, tag_neg, label, confidence
    (0.2, 0.3, 0.5, 0, 0, "positive", 0.5),
    (0.30, 0.36, 0.34, 2, 0, "positive", 0.3714),
    (0.34, 0.36, 0.30, 0, 3, "negative", 0.386),
    (0.25, 0.375, 0.375, 0, 0, "positive", 0.375),
    (0.375, 0.375, 0.25, 0, 0, "neutral", 0.375),
    (0.5, 0.25, 0.25, 1, 1, "negative", 0.5),
]


def _blend(spark, rows, alpha=0.8, beta=0.2):
    df = spark.createDataFrame(rows, "n double, u double, p double, tp int, tn int")
    s = fuse_scores("n", "u", "p", "tp", "tn", alpha, beta)
    out = df.select(s["negative"].alias("sn"), s["neutral"].alias("su"), s["positive"].alias("sp"))
    lab = sentiment_label("sn", "su", "sp")
    return out.select("sn", "su", "sp", lab.alias("label"), round4(winning_score(lab, "sn", "su", "sp")).alias("conf"))


def test_blend_golden(spark):
    got = _blend(spark, [c[:5] for c in BLEND_CASES]).collect()
    for row, case in zip(got, BLEND_CASES):
        assert row.label == case[5]
        assert row.conf == pytest.approx(case[6], abs=1e-9)


def test_beta_zero_gives_plain_argmax(spark):
    row = _blend(spark, [(0.30, 0.36, 0.34, 2, 0)], beta=0.0).first()
    assert row.label == "neutral"
    assert row.conf == pytest.approx(0.36)


def test_round_half_up_at_four_decimals(spark):
    values = [0.33335, 0.12345, 0.371428571, 1.0, 1 / 3]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.r for r in df.select(round4("x").alias("r")).collect()]
    assert got == [math.floor(v * 10000 + 0.5) / 10000 for v in values]


def test_softmax_laws(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0), (1.0, 2.0, 3.0), (101.0, 102.0, 103.0)], "a double, b double, c double")
    rows = df.select(softmax3("a", "b", "c").alias("p")).collect()
    assert rows[0].p.negative == pytest.approx(1 / 3)
    for r in rows:
        assert r.p.negative + r.p.neutral + r.p.positive == pytest.approx(1.0)
    assert rows[1].p.positive == pytest.approx(rows[2].p.positive)


probability = st.tuples(
    st.integers(1, 20), st.integers(1, 20), st.integers(1, 20), st.integers(0, 6), st.integers(0, 6)
)


@settings(max_examples=25, deadline=None)
@given(st.lists(probability, min_size=1, max_size=20))
def test_scores_sum_to_one_and_label_is_top(spark, rows):
    data = []
    for a, b, c, tp, tn in rows:
        t = a + b + c
        data.append((a / t, b / t, c / t, tp, tn))
    for r in _blend(spark, data).collect():
        assert r.sn + r.su + r.sp == pytest.approx(1.0)
        top = max(r.sn, r.su, r.sp)
        assert {"negative": r.sn, "neutral": r.su, "positive": r.sp}[r.label] == top


def test_named_probabilities_follow_the_label_order(spark):
    from postlens.functions.scoring import named_probabilities

    df = spark.createDataFrame([([0.1, 0.7, 0.2],)], "p array<double>")
    got = df.select(named_probabilities("p", ("neutral", "positive", "negative")).alias("s")).first().s
    assert (got.negative, got.neutral, got.positive) == (0.2, 0.1, 0.7)
    with pytest.raises(ValueError):
        named_probabilities("p", ("neutral", "positive"))
