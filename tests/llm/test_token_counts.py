import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from postlens.llm import token_counts
from postlens.llm.token_counts import count_tokens, document_token_counts, frequent_units


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_counts_equal_whole_texts_encoded_at_once(spark, data_root, model, folder):
    path = f"{data_root}/{folder}"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    for row in document_token_counts(spark, path).collect():
        text = texts[row.doc_id]
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(model.encode(text)))
        assert row.over_limit == (row.n_tokens > 4096)


def test_odd_texts(make_docs, model, model_file):
    letters = " \n\t\r▁ab.,é한😀\x00<s>1 　"
    draw = random.Random(3)
    texts = ["", None, " ", "\n", "▁", "  a", "a  \n b", "</s> <unk>", "word " * 300_000, "x" * 50_000, "a" + " " * 5_000 + "b"]
    texts += ["".join(draw.choices(letters, k=draw.randrange(15))) for _ in range(2_000)]
    counted = count_tokens(make_docs(texts), model_file)
    assert counted.columns[-1] == "n_tokens" and "component" in counted.columns
    assert {r.doc_id: r.n_tokens for r in counted.collect()} == {i: len(model.encode(t or "")) for i, t in enumerate(texts)}
    assert count_tokens(make_docs([]), model_file).count() == 0


def test_a_full_cache_starts_again_from_the_shared_table(model, monkeypatch):
    monkeypatch.setattr(token_counts, "CACHE_BYTES", 1_000)
    lengths = token_counts.UnitLengths(frequent_units(model), model)
    text = " ".join(f"qz{i}" for i in range(500))
    assert lengths.of_text(text) == len(model.encode(text))
    assert len(lengths) < len(lengths.frequent) + 20
