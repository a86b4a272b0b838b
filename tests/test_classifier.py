"""Classifiers: batch-size invariance of the batched scorer and held-out accuracy."""

import pytest
from pyspark.sql import functions as F

from postlens.functions.scoring import sentiment_label
from postlens.operators import classifier
from postlens.plans import jobs


def _posts(spark, n=240):
    # Made-up posts: the sentiment follows the cue tags, with every fifth post flipped.
    rows = []
    for i in range(n):
        kind = ("positive", "negative", "neutral")[i % 3]
        tags = {"positive": ["TAG_SLANG_POS", "TAG_EMO_POS"], "negative": ["TAG_SLANG_NEG"], "neutral": []}[kind]
        words = {"positive": "отлично быстро", "negative": "ужасно долго", "neutral": "заказ пришёл"}[kind]
        label = kind if i % 5 else ("neutral" if kind != "neutral" else "positive")
        rows.append((i, f"{words} товар{i % 7}", tags, len(words.split()) + 1, label))
    return spark.createDataFrame(rows, "post_id long, processed_text string, tags array<string>, n_lemmas int, label string")


def test_batched_scores_do_not_depend_on_batch_size(spark):
    data = _posts(spark)
    model, _ = classifier.train_classifier(data, use_tags=False)
    results = []
    for size in (1, 7, 32):
        scored = classifier.batch_scorer(model, batch_size=size)(data.repartition(3))
        results.append({r.post_id: (r.probs.negative, r.probs.neutral, r.probs.positive) for r in scored.collect()})
    for other in results[1:]:
        for k, v in results[0].items():
            assert other[k] == pytest.approx(v)


def test_truncation_ignores_tokens_past_the_limit(spark):
    data = _posts(spark)
    model, _ = classifier.train_classifier(data, use_tags=False)
    long_text = spark.createDataFrame([(1, "отлично " * 3 + "ужасно " * 50)], "post_id long, processed_text string")
    short = classifier.batch_scorer(model, max_tokens=3)(long_text).first().probs
    cut = spark.createDataFrame([(1, "отлично отлично отлично")], "post_id long, processed_text string")
    assert short == classifier.batch_scorer(model)(cut).first().probs


def test_cue_classifier_beats_majority_on_held_out_rows(spark):
    data = _posts(spark, 600)
    held = F.pmod("post_id", F.lit(5)) == 1
    model = classifier.train_cue_classifier(data.filter(~held))
    pred = classifier.predict_labels(model, data.filter(held))
    acc = pred.select((F.col("predicted") == F.col("label")).cast("double").alias("h")).agg(F.avg("h")).first()[0]
    majority = data.filter(held).groupBy("label").count().agg(F.max("count")).first()[0] / data.filter(held).count()
    assert acc > majority


def test_bag_of_words_model_labels_clear_cases(spark):
    data = _posts(spark)
    model, _ = classifier.train_classifier(data, use_tags=False)
    probe = spark.createDataFrame([(1, "отлично быстро"), (2, "ужасно долго")], "post_id long, processed_text string")
    scored = classifier.batch_scorer(model)(probe)
    got = {r.post_id: r.l for r in scored.select("post_id", sentiment_label("probs.negative", "probs.neutral", "probs.positive").alias("l")).collect()}
    assert got == {1: "positive", 2: "negative"}


def test_no_word_is_lost_however_many_there_are(spark):
    """Made-up posts whose only telling words are rare: each label has 40,000 words, used once each."""
    rows = [(i, " ".join(f"{label[:2]}{i}x{k}" for k in range(400)) + f" {label[:2]}", [], 1, label) for i in range(200) for label in ("positive", "negative")]
    data = spark.createDataFrame(rows, "post_id long, processed_text string, tags array<string>, n_lemmas int, label string")
    model, _ = classifier.train_classifier(data, use_tags=False)
    assert len(model.features) > 1 << 16
    probe = spark.createDataFrame([(r[0], r[1].split()[7], r[4]) for r in rows[:40]], "post_id long, processed_text string, label string")
    found = classifier.batch_scorer(model)(probe).collect()
    assert sum((r.probs.positive > r.probs.negative) == (r.label == "positive") for r in found) > 30


def test_only_judged_posts_are_annotated_for_training(spark, data_root):
    folder = f"{data_root}/sf0.001"
    judged = jobs.label_consensus(spark, folder).filter("label is not null").select("post_id", "label")
    found = jobs._labeled_posts(spark, folder)
    want = jobs.preprocessed(spark, folder).join(judged, "post_id")
    columns = ["post_id", "label", "processed_text", "tags_str", "n_lemmas"]
    assert sorted(map(tuple, found.select(columns).collect())) == sorted(map(tuple, want.select(columns).collect()))
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
