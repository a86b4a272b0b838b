"""Quality of documents by the votes of similar labelled documents.

Texts become latent-semantic vectors: counts of byte pairs, weighted by rarity, projected on the
main directions of the labelled sample (a truncated SVD), with two measures of repetition beside
them. Every document is compared with every labelled vector, block by block, and its closest
neighbours vote with the weight of their cosine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.samples import bounded_sample, fold
from postlens.llm.words import Chunk, runs, word_chunks
from postlens.sources.tables import read_table

PAIRS = 512
DIRECTIONS = 32
REPETITION_WEIGHT = 2.0
SHARPNESS = 20


def text_features(chunk: Chunk) -> np.ndarray:
    """One row per document: logarithmic counts of hashed byte pairs, then two repetition shares."""
    table = np.zeros((len(chunk), PAIRS + 2), np.float32)
    texts = pc.fill_null(chunk.rows.column("text"), "").cast(pa.binary()).to_pylist()
    for i, text in enumerate(texts):
        codes = np.frombuffer(text, np.uint8).astype(np.uint32)
        pairs = ((codes[:-1] * np.uint32(256) + codes[1:]) * np.uint32(0x9E3779B1)) >> np.uint32(23)
        table[i, :PAIRS] = np.log1p(np.bincount(pairs, minlength=PAIRS))
        words = chunk.of(i)
        if len(words) > 2:
            table[i, PAIRS] = (words[1:] == words[:-1]).mean()
            triples = runs(words, 3)
            table[i, PAIRS + 1] = 1 - len(np.unique(triples)) / len(triples)
    return table


@dataclass
class QualityVoters:
    """Labelled vectors and the projection that puts a text beside them."""

    projection: np.ndarray  # byte pairs to directions, rarity included
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def place(self, features: np.ndarray) -> np.ndarray:
        latent = _unit(features[:, :PAIRS] @ self.projection)
        return _unit(np.hstack([latent, REPETITION_WEIGHT * features[:, PAIRS:]]))

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Share of label 1 among the closest neighbours; without any, that of all labels."""
        prior = self.labels.mean() if len(self.labels) else 0.5
        if not len(self.labels):
            return np.full(len(features), prior)
        cosines = self.place(features) @ self.vectors.T
        count = min(self.neighbours, len(self.labels))
        closest = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
        weights = np.clip(np.take_along_axis(cosines, closest, 1), 0, 1) ** SHARPNESS
        total = weights.sum(axis=1)
        votes = (weights * self.labels[closest]).sum(axis=1)
        return np.clip(np.where(total > 1e-9, votes / np.maximum(total, 1e-9), prior), 0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in word_chunks(batches):
        rows = [row.tobytes() for row in text_features(chunk)]
        yield pa.RecordBatch.from_arrays(
            [chunk.rows.column("doc_id"), chunk.rows.column("quality"), pa.array(rows, pa.binary())],
            ["doc_id", "quality", "features"],
        )


def fit_quality_voters(docs: DataFrame, labels: DataFrame, sample: int = 4000, neighbours: int = 15) -> QualityVoters:
    """Learn from about ``sample`` labelled documents, which bounds what is sent to every task.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows without either are ignored.
    """
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = F.broadcast(bounded_sample(known, "doc_id", sample))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").mapInArrow(_features, "doc_id long, quality int, features binary")
    found = sorted((r.doc_id, r.quality, bytes(r.features)) for r in rows.collect())
    table = np.array([np.frombuffer(f, np.float32) for _, _, f in found], np.float32).reshape(len(found), PAIRS + 2)
    answers = np.array([q for _, q, _ in found], np.float32)
    rarity = np.log((1 + len(table)) / (1 + (table[:, :PAIRS] > 0).sum(axis=0))) + 1
    _, _, directions = np.linalg.svd(_unit(table[:, :PAIRS] * rarity), full_matrices=False)
    voters = QualityVoters((rarity[:, None] * directions[:DIRECTIONS].T).astype(np.float32), table, answers, neighbours)
    voters.vectors = voters.place(table)
    return voters


def score_quality(docs: DataFrame, voters: QualityVoters) -> DataFrame:
    """``doc_id`` and ``quality_score`` (0 to 1) of every row.

    Null and empty texts resemble nothing and get the share of label 1 among all labelled rows;
    equal texts get equal scores. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(voters))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = QualityVoters(**shared.value)
        for chunk in word_chunks(batches):
            scores = voters.scores(text_features(chunk))
            yield pa.RecordBatch.from_arrays([chunk.rows.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "quality_score"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(score, "doc_id long, quality_score double")


def keep_good(docs: DataFrame, voters: QualityVoters, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns included, whose quality score is at least ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(voters))

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = QualityVoters(**shared.value)
        for chunk in word_chunks(batches):
            yield chunk.rows.filter(pa.array(voters.scores(text_features(chunk)) >= least))

    return docs.mapInArrow(keep, docs.schema)


def held_out_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned without the third of the documents marked as held out."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(fold("doc_id", 3) != 1)
    return score_quality(docs, fit_quality_voters(docs, labels)).select(
        "doc_id",
        (fold("doc_id", 3) == 1).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )
