"""Language identification by error-correcting output codes.

Every language has a codeword of plus and minus ones. One linear classifier per position predicts
it from byte trigrams, and a text gets the language whose codeword costs the least over all
positions. Some classifiers may err without changing the result; a small distance to the second
language marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.samples import bounded_sample, fold
from postlens.llm.words import pieces
from postlens.sources.tables import read_table

TRIGRAMS = 1024
UNDETERMINED = "und"


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """One row of plus and minus ones for each language.

    Up to six languages get every way to part them once; more get the random code, of about
    ten positions per doubling, whose closest rows are farthest apart.
    """
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 6:
        columns = [(1, *rest) for rest in product((1, -1), repeat=languages - 1)][1:]
        return np.array(columns).T
    width, best, apart = int(10 * np.ceil(np.log2(languages))), None, -1
    rng = np.random.default_rng(seed)
    for _ in range(50):
        code = rng.choice((-1, 1), (languages, width))
        distance = ((width - code @ code.T) / 2 + width * np.eye(languages)).min()
        if distance > apart:
            best, apart = code, distance
    return best


def trigram_features(text: str) -> np.ndarray:
    """Unit vector of the square roots of hashed trigram counts, with a constant beside it."""
    codes = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    grams = (codes[:-2] * np.uint32(65536) + codes[1:-1] * np.uint32(256) + codes[2:]) * np.uint32(0x9E3779B1)
    counts = np.sqrt(np.bincount(grams >> np.uint32(22), minlength=TRIGRAMS))
    return np.append(counts / max(np.linalg.norm(counts), 1e-9), 1).astype(np.float32)


@dataclass
class LanguageCodes:
    """Classifier weights for every position of the codewords."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def decode(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the best language of every row, and its share against the others.

        The cost of a codeword is the exponential loss of its positions, so confident classifiers
        count more than hesitant ones.
        """
        margins = np.clip(3 * features @ self.weights, -3, 3)
        losses = np.exp(-margins[:, None, :] * self.code[None]).mean(axis=2)
        shares = np.exp(-4 * (losses - losses.min(axis=1, keepdims=True)))
        shares /= shares.sum(axis=1, keepdims=True)
        best = losses.argmin(axis=1)
        return best, shares[np.arange(len(best)), best]


def fit_language_codes(docs: DataFrame, sample: int = 2000) -> LanguageCodes:
    """Learn from the ``lang`` of about ``sample`` documents of each language; null ones are ignored.

    Tasks send sums of products, whose size depends on the features alone.
    """
    known = docs.where("doc_id is not null and lang is not null and text is not null").select("doc_id", "lang")
    languages = sorted(r.lang for r in known.select("lang").distinct().collect())
    code = codewords(len(languages))
    numbers = {language: i for i, language in enumerate(languages)}

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((TRIGRAMS + 1, TRIGRAMS + 1 + code.shape[1]), np.float32)
        for rows in pieces(batches):
            table = np.array([trigram_features(t) for t in rows.column("text").to_pylist()])
            answers = code[[numbers[x] for x in rows.column("lang").to_pylist()]]
            total += table.T @ np.hstack([table, answers])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["products"])

    if not languages:
        return LanguageCodes([], code, np.zeros((TRIGRAMS + 1, 1)))
    chosen = F.broadcast(bounded_sample(known, "doc_id", sample, "lang").select("doc_id"))
    rows = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang").join(chosen, "doc_id", "left_semi")
    total = np.zeros((TRIGRAMS + 1, TRIGRAMS + 1 + code.shape[1]))
    for row in rows.repartition(8).mapInArrow(products, "products binary").toLocalIterator():
        total += np.frombuffer(row.products, np.float32).reshape(total.shape)
    gram, answers = total[:, : TRIGRAMS + 1], total[:, TRIGRAMS + 1 :]
    return LanguageCodes(languages, code, np.linalg.solve(gram + np.eye(TRIGRAMS + 1), answers).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageCodes, clear: float = 0.6) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``lang_score`` (0 to 1) and ``ambiguous`` (a score below ``clear``).

    A null text, or one without a letter, is ``und`` with score 0 and ambiguous, as is every text
    when no language was learned. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageCodes(**shared.value)
        for rows in pieces(batches):
            texts = rows.column("text").to_pylist()
            found = [i for i, t in enumerate(texts) if model.languages and t and any(map(str.isalpha, t))]
            names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            if found:
                best, scores[found] = model.decode(np.array([trigram_features(texts[i]) for i in found]))
                for i, language in zip(found, best, strict=True):
                    names[i] = model.languages[language]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(names, pa.string()), pa.array(scores), pa.array(scores < clear)],
                ["doc_id", "lang_pred", "lang_score", "ambiguous"],
            )

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(identify, "doc_id long, lang_pred string, lang_score double, ambiguous boolean")


def held_out_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned without the quarter of the documents marked as held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_language_codes(docs.where(fold("doc_id", 4) != 2))
    return identify_languages(docs, model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "ambiguous"
    )
