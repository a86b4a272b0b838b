"""Benchmark passages in documents, verbatim or paraphrased.

1. Benchmark items are cut into passages and become TF-IDF vectors; the rarity of a word is counted
   over all documents. A randomised SVD over the distributed passages finds the directions they span.
2. Every document is searched in overlapping windows. A window whose vector points the way of a
   passage in this space is a candidate. So is one that holds half of a passage by weight, as a
   short passage among other words of the benchmark hardly turns the vector.
3. A candidate is a leak if it has most of the passage's words in order (the longest common
   subsequence), and, unless nearly all, also the passage's end, where the answer stands.

The benchmark is a query set: it is handled in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.words import word_chunks
from postlens.session import shared_dir
from postlens.sources.tables import read_table

PASSAGE = 48  # words
WINDOW, STEP = 64, 32
HELD = 0.5  # share of a passage's weight that makes a window a candidate
BLOCK = 256  # passages searched for at once, on average


@dataclass
class PassageIndex:
    """Some passages and their words in the latent space."""

    items: list[int]
    passages: list[np.ndarray]
    words: np.ndarray  # sorted hashes of all words of the passages
    weighted: np.ndarray  # words to latent directions, rarity included; then a row of zeros
    latent: np.ndarray  # unit vectors of the passages
    lengths: np.ndarray  # of the passages' vectors before they became unit vectors


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in word_chunks(batches, lower=True):
        ids, passages = [], []
        for i, item in enumerate(chunk.rows.column("item_id").to_pylist()):
            words = chunk.of(i)
            for part in np.array_split(words, -(-len(words) // PASSAGE)) if len(words) else []:
                ids.append(item)
                passages.append(part.view(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(passages, pa.list_(pa.int64()))], ["item_id", "words"])


def _places(words: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Index of every word in the sorted ``among``, or -1."""
    at = np.minimum(np.searchsorted(among, words), len(among) - 1)
    return np.where(among[at] == words, at, -1)


def word_rarity(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """Logarithm of the inverse share of documents that hold each of the sorted ``words``."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        holders, documents = np.zeros(len(words) + 1, np.int64), 0
        for chunk in word_chunks(batches, lower=True):
            owners = np.repeat(np.arange(len(chunk)), np.diff(chunk.bounds))
            at = _places(chunk.hashes, words)
            pairs = np.unique((owners * len(words) + at)[at >= 0])
            holders[: len(words)] += np.bincount(pairs % len(words), minlength=len(words))
            documents += len(chunk)
        holders[-1] = documents
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(holders))), pa.array(holders)], ["word", "holders"])

    totals = docs.select("text").mapInArrow(count, "word long, holders long").groupBy("word").agg(F.sum("holders").alias("holders"))
    found = np.zeros(len(words) + 1)
    for row in totals.collect():
        found[row.word] = row.holders
    return np.log((1 + found[-1]) / (1 + found[:-1])) + 0.1


def latent_directions(passages: DataFrame, words: np.ndarray, rarity: np.ndarray, rank: int, rounds: int = 2) -> np.ndarray:
    """Main directions of the TF-IDF vectors of ``passages(words)``, by a randomised SVD.

    Random directions are sent through the passages and back a few times; each task returns the
    sum over its own passages.
    """
    basis = np.random.default_rng(0).standard_normal((len(words), rank)).astype(np.float32)
    for _ in range(rounds + 1):
        shared = passages.sparkSession.sparkContext.broadcast(np.linalg.qr(basis)[0].astype(np.float32))

        def turn(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shared.value.shape, np.float32)
            for batch in batches:
                for passage in batch.column("words"):
                    at = np.unique(_places(passage.values.to_numpy().view(np.uint64), words))
                    total[at] += rarity[at, None] * (rarity[at] @ shared.value[at])
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

        sums = [np.frombuffer(r.total, np.float32) for r in passages.coalesce(8).mapInArrow(turn, "total binary").collect()]
        basis = np.sum(sums, axis=0).reshape(basis.shape)
    return np.linalg.qr(basis)[0].astype(np.float32)


def index_passages(passages: DataFrame, docs: DataFrame) -> PassageIndex:
    """Index of one block of ``passages(item_id, words)``, with rarities counted over ``docs``.

    There are as many directions as passages: with fewer, short passages would be lost first.
    """
    rows = sorted((r.item_id, r.words) for r in passages.collect())
    found = [np.array(w, np.int64).view(np.uint64) for _, w in rows]
    words = np.unique(np.concatenate(found))
    rarity = word_rarity(docs, words).astype(np.float32)
    directions = latent_directions(passages, words, rarity, min(len(found), len(words)))
    at = [np.unique(_places(p, words)) for p in found]
    latent = np.array([rarity[a] @ directions[a] for a in at])
    lengths = np.maximum(np.linalg.norm(latent, axis=1), 1e-9)
    latent /= lengths[:, None]
    weighted = np.vstack([rarity[:, None] * directions, np.zeros_like(directions[:1])])
    return PassageIndex([i for i, _ in rows], found, words, weighted, latent.astype(np.float32), lengths)


def common_subsequence(first: np.ndarray, second: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit for each element of ``first``."""
    places: dict[int, int] = {}
    for i, word in enumerate(first.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(first)) - 1
    open_ = full
    for word in second.tolist():
        if held := places.get(word):
            met = open_ & held
            open_ = ((open_ + met) | (open_ - met)) & full
    return len(first) - open_.bit_count()


def window_cosines(words: np.ndarray, index: PassageIndex, cosine: float, steps: int = 512) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First word, cosines with all passages and the candidates among them, of every window of a
    document that has any, in bounded pieces."""
    for first in range(0, max(1, len(words) - STEP), steps * STEP):
        at = _places(words[first : first + (steps + 1) * STEP], index.words)
        held = np.flatnonzero(at >= 0)
        if not len(held):
            continue
        # Each word is added to its step, and two neighbouring steps make a window.
        edges = np.searchsorted(held, np.arange(0, len(at), STEP))
        sums = np.add.reduceat(index.weighted[np.append(at[held], -1)], edges)  # steps at the end may be empty
        sums[np.diff(np.append(edges, len(held))) == 0] = 0
        windows = sums[:-1] + sums[1:] if len(sums) > 1 else sums
        along = windows @ index.latent.T
        cosines = along / np.maximum(np.linalg.norm(windows, axis=1, keepdims=True), 1e-9)
        near = (cosines >= cosine) | (along >= HELD * index.lengths)
        for i in np.flatnonzero(near.any(axis=1)).tolist():
            yield first + i * STEP, cosines[i], np.flatnonzero(near[i])


def leaks_in(words: np.ndarray, index: PassageIndex, cosine: float, common: float) -> Iterator[tuple[int, int, float, float]]:
    """(item, first word of the window, cosine, common share) of every leak in one document."""
    for start, cosines, near in window_cosines(words, index, cosine):
        for k in near.tolist():
            passage = index.passages[k]
            n = len(passage)
            around = words[max(0, start - n) : start + WINDOW + n]
            if cosines[k] < cosine:  # scattered words do not count here: take the best stretch of twice the length
                stretches = [around[i : i + 2 * n] for i in range(0, len(around), n)]
                around = max(stretches, key=lambda stretch: common_subsequence(passage, stretch))
            share = common_subsequence(passage, around) / n
            if share < common:
                continue
            answer = passage[-max(1, n // 4) :]
            if share >= 0.8 or common_subsequence(answer, around) >= common * len(answer):
                yield index.items[k], start, float(cosines[k]), share


def find_leaks(docs: DataFrame, benchmark: DataFrame, cosine: float = 0.4, common: float = 0.6) -> DataFrame:
    """``doc_id, item_id, at_word, cosine, common_share`` of every document with a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. There is one row per document and item, at the best
    window. Null and empty texts, of documents or items, match nothing; rows without ``doc_id``
    or ``item_id`` are left out; repeated rows count once. Other columns are ignored.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    passages = items.mapInArrow(_cut, "item_id long, words array<long>").distinct().checkpoint()
    blocks = -(-passages.count() // BLOCK)

    def search(index: PassageIndex) -> DataFrame:
        shared = spark.sparkContext.broadcast(vars(index))

        def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = PassageIndex(**shared.value)
            for chunk in word_chunks(batches, lower=True):
                ids = chunk.rows.column("doc_id").to_pylist()
                found = [(doc, *leak) for i, doc in enumerate(ids) for leak in leaks_in(chunk.of(i), held, cosine, common)]
                columns = zip(*found, strict=True) if found else [[]] * 5
                types = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        names = ["doc_id", "item_id", "at_word", "cosine", "common_share"]
        return docs.mapInArrow(find, "doc_id long, item_id long, at_word long, cosine double, common_share double")

    block = F.pmod(F.xxhash64("words"), F.lit(max(blocks, 1)))
    parts = [passages.where(block == b) for b in range(blocks)]
    found = [search(index_passages(part, docs)) for part in parts if not part.isEmpty()]
    if not found:
        return spark.createDataFrame([], "doc_id long, item_id long, at_word long, cosine double, common_share double")
    best = F.max(F.struct("common_share", "cosine", (-F.col("at_word")).alias("before"))).alias("best")
    return reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.before")).alias("at_word"), "best.cosine", "best.common_share"
    )


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
