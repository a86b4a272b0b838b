import numpy as np
import pytest

from postlens.llm.language_codes import codewords, fit_language_codes, held_out_languages, identify_languages
from postlens.llm.quality_votes import fit_quality_voters, held_out_quality, score_quality


def test_quality_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = held_out_quality(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    assert (rows.predicted == rows.quality).mean() > 0.98
    assert rows.predicted[rows.quality == 1].mean() > 0.99
    assert rows.score.between(0, 1).all()


def test_quality_of_odd_texts(spark, make_docs):
    docs = make_docs([None, "", "x", "the cat sat on the mat", "the cat sat on the mat", "buy buy buy buy buy buy", "é" * 100_000])
    labels = spark.createDataFrame([(3, 1), (5, 0), (None, 1), (2, None), (99, 1)], "doc_id long, quality int")
    scores = {r.doc_id: r.quality_score for r in score_quality(docs, fit_quality_voters(docs, labels)).collect()}
    assert len(scores) == 7 and scores[0] == scores[1] == 0.5
    assert scores[3] == scores[4] > 0.5 > scores[5]
    nothing = fit_quality_voters(docs, labels.limit(0))
    assert {r.quality_score for r in score_quality(docs, nothing).collect()} == {0.5}
    assert score_quality(make_docs([]), nothing).count() == 0


def test_languages_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = held_out_languages(spark, folder).join(docs, "doc_id").where("held_out").toPandas()
    assert (rows.lang_pred == rows.lang).mean() > 0.99
    assert rows.ambiguous.mean() < 0.05


def test_languages_of_odd_texts(make_docs):
    known = [(i, "the other thing with that", "s", "en") for i in range(5)]
    known += [(i, "der andere und nicht auch", "s", "de") for i in range(5, 10)]
    docs = make_docs(known + [(10, None, "s", "en"), (11, "12 34 ½ ² Ⅷ !?", None, None), (12, "", "s", "de"), (13, "the thing", "s", None)])
    found = {r.doc_id: r for r in identify_languages(docs, fit_language_codes(docs)).collect()}
    assert [found[i].lang_pred for i in (0, 9, 10, 11, 12, 13)] == ["en", "de", "und", "und", "und", "en"]
    assert found[11].ambiguous and found[11].lang_score == 0
    unlearned = fit_language_codes(docs.where("lang is null"))
    assert {r.lang_pred for r in identify_languages(docs, unlearned).collect()} == {"und"}
    assert identify_languages(make_docs([]), unlearned).count() == 0


@pytest.mark.parametrize("languages", [2, 4, 6, 40])
def test_codewords_are_far_apart(languages):
    code = codewords(languages)
    distances = (code.shape[1] - code @ code.T) / 2
    assert distances[~np.eye(languages, dtype=bool)].min() >= {2: 1, 4: 4, 6: 16, 40: 15}[languages]
