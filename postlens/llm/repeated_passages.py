"""Removal of passages that occur earlier in the corpus, word by word.

Every word covered by a window of ``window`` words whose exact word sequence also starts
earlier (in a smaller ``doc_id``, or earlier in the same document) is removed.

1. *Confirm recurring phrases.* Of the eight-word phrases inside every window, the one with the
   smallest hash is picked, so equal windows pick equal phrases. An aggregate by phrase keeps those
   picked in two texts or twice in one. This moves one hash for about every seven words.
2. *Locate every occurrence.* Documents are dealt into shards of bounded text. Each shard compiles the
   confirmed phrases of its documents into an Aho-Corasick automaton and streams its documents through
   it. Phrases are confirmed without places; the automaton says where they stand.
3. *Judge windows.* Only windows around a located phrase can recur. A shard settles those that its own
   documents repeat and sends the first of each kind on, so a passage that all documents share has one
   row for each shard. Of these, every one but the first marks its words.

Whole copies of a text are settled by their digest and stay out of these steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.words import pieces, runs, word_chunks
from postlens.session import shared_dir
from postlens.sources.tables import read_table

PHRASE = 8
# Documents of a shard have about so many words together.
SHARD_WORDS = 2_000_000
NOTHING = hashlib.sha256(b"").hexdigest()


def _texts(rows: pa.RecordBatch) -> list[bytes]:
    return pc.fill_null(rows.column("text"), "").cast(pa.binary()).to_pylist()


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in pieces(batches):
        words = [text.split() for text in _texts(rows)]  # bytes split at space and bytes 9 to 13
        yield pa.RecordBatch.from_arrays(
            [
                rows.column("doc_id"),
                pa.array([len(w) for w in words], pa.int64()),
                pa.array([hashlib.sha256(b" ".join(w)).hexdigest() for w in words]),
            ],
            ["doc_id", "n_words", "digest"],
        )


def picked_phrases(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of the phrases with the smallest hash of some window."""
    phrases, inside = runs(words, PHRASE), window - PHRASE + 1
    if len(phrases) < inside:
        return phrases[:0], np.empty(0, np.int64)
    lowest = np.lib.stride_tricks.sliding_window_view(phrases, inside).argmin(axis=1)
    at = np.unique(lowest + np.arange(len(lowest)))
    return phrases[at], at


def _phrases_task(window: int):
    """Hashes of the picked phrases of every document, once each, and whether it has them twice."""

    def phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in word_chunks(batches):
            words = [chunk.of(i) for i in range(len(chunk))]
            found = [np.unique(picked_phrases(w, window)[0], return_counts=True) for w in words]
            sizes = [len(phrase) for phrase, _ in found]
            # The same for equal texts: their phrases do not recur for being copied.
            keys = [(w * (2 * np.arange(len(w), dtype=np.uint64) + np.uint64(1))).sum(dtype=np.uint64) for w in words]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([phrase for phrase, _ in found]).view(np.int64)),
                    pa.array(np.repeat(chunk.rows.column("shard").to_numpy(), sizes), pa.int32()),
                    pa.array(np.repeat(np.array(keys, np.uint64), sizes).view(np.int64)),
                    pa.array(np.concatenate([n > 1 for _, n in found])),
                ],
                ["phrase", "shard", "text_key", "twice"],
            )

    return phrases


def automaton_of(phrases: Iterable[str]) -> ahocorasick.Automaton:
    """An automaton that finds whole words only: phrases start and end with a space."""
    automaton = ahocorasick.Automaton()
    for phrase in phrases:
        automaton.add_word(f" {phrase} ", 0)
    automaton.make_automaton()
    return automaton


def located(automaton: ahocorasick.Automaton, text: str) -> np.ndarray:
    """The first word of every occurrence of a phrase of ``PHRASE`` words."""
    words = [w.decode() for w in text.encode().split()]  # bytes split at space and bytes 9 to 13 only
    spaces = np.cumsum([len(w) + 1 for w in words])
    ends = np.fromiter((end for end, _ in automaton.iter(f" {' '.join(words)} ")), np.int64)
    return np.searchsorted(spaces, ends) - PHRASE + 1


def _first_of_kind(words: np.ndarray) -> np.ndarray:
    """For each of the sorted values, the place of the first equal one."""
    new = np.ones(len(words), bool)
    new[1:] = words[1:] != words[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(words)), 0))


def _windows_task(window: int):
    """Windows around the confirmed phrases of a shard.

    The first of each kind comes with the hash of its words. Those that the shard has earlier are
    certain to go: they come as runs from ``at`` to ``last``, with any number for ``words``.
    """

    def windows(docs: pa.Table, wanted: pa.Table) -> pa.Table:
        docs = docs.filter(pc.is_in(docs["doc_id"], wanted["first_id"].drop_null().combine_chunks()))
        confirmed = np.sort(wanted["phrase"].drop_null().to_numpy().view(np.uint64))
        chunks = list(word_chunks(docs.select(["doc_id", "text"]).to_batches())) if len(confirmed) else []
        phrases = set()
        for chunk in chunks:
            for i, text in enumerate(_texts(chunk.rows)):
                picked, at = picked_phrases(chunk.of(i), window)
                at = at[confirmed[np.searchsorted(confirmed[:-1], picked)] == picked].tolist()
                words = text.split() if at else []
                phrases.update(b" ".join(words[p : p + PHRASE]).decode() for p in at)
        automaton = automaton_of(phrases) if phrases else None
        found, ids, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for chunk in chunks if automaton else []:
            for i, (doc, text) in enumerate(zip(chunk.rows.column("doc_id").to_pylist(), _texts(chunk.rows), strict=True)):
                hashes = runs(chunk.of(i), window)
                if not len(hashes):
                    continue
                at = located(automaton, text.decode())
                reach = np.zeros(len(hashes) + window + 1, np.int64)
                np.add.at(reach, np.maximum(at - (window - PHRASE), 0), 1)
                np.add.at(reach, at + 1, -1)
                at = np.flatnonzero(np.cumsum(reach)[: len(hashes)])
                found.append(hashes[at])
                ids.append(np.full(len(at), doc, np.int64))
                starts.append(at)
        words, ids, starts = (np.concatenate(column) for column in (found, ids, starts))
        order = np.lexsort((starts, ids, words))
        words, ids, starts = words[order], ids[order], starts[order]
        first = _first_of_kind(words)
        later = (ids != ids[first]) | (starts != starts[first])
        heads = first == np.arange(len(words))
        gone = np.flatnonzero(later)
        gone = gone[np.lexsort((starts[gone], ids[gone]))]
        breaks = np.flatnonzero((np.diff(ids[gone]) != 0) | (np.diff(starts[gone]) > 1)) + 1
        begin, end = (gone[at] for at in (np.concatenate(([0], breaks)), np.concatenate((breaks, [len(gone)])) - 1)) if len(gone) else (gone, gone)
        last = pa.concat_arrays([pa.nulls(int(heads.sum()), pa.int32()), pa.array(starts[end], pa.int32())])
        rows = np.concatenate((np.flatnonzero(heads), begin))
        return pa.table([pa.array(words[rows].view(np.int64)), pa.array(ids[rows]), pa.array(starts[rows], pa.int32()), last], ["words", "doc_id", "at", "last"])

    return windows


def _later(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows whose words also start earlier; rows come sorted by words, document and place."""
    known = None
    for batch in batches:
        certain = pc.is_valid(batch.column("last"))
        yield batch.filter(certain).select(["doc_id", "at", "last"])
        batch = batch.filter(pc.invert(certain))
        if not batch.num_rows:
            continue
        words, doc, at = (batch.column(i).to_numpy() for i in range(3))
        if known:  # the first of the kind that the last batch ended with
            words, doc, at = (np.concatenate(([k], v)) for k, v in zip(known, (words, doc, at), strict=True))
        first = _first_of_kind(words)
        known = (words[-1], doc[first[-1]], at[first[-1]])
        later = (doc != doc[first]) | (at != at[first])
        places = pa.array(at[later], pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(doc[later]), places, places], ["doc_id", "at", "last"])


def _cut_task(window: int):
    """The texts of a shard without the words of the windows in ``places``."""

    def cut(docs: pa.Table, places: pa.Table) -> pa.Table:
        gone = dict(zip(places["doc_id"].to_pylist(), places["places"].combine_chunks(), strict=True)) if len(places) else {}
        docs = docs.filter(pc.is_in(docs["doc_id"], pa.array(list(gone), pa.int64())))
        ids, kept, removed = [], [], []
        for rows in docs.select(["doc_id", "text"]).to_batches():
            for doc, text in zip(rows.column("doc_id").to_pylist(), _texts(rows), strict=True):
                words, (at, last) = text.split(), (side.to_numpy() for side in gone[doc].values.flatten())
                change = np.zeros(len(words) + window + 1, np.int64)
                np.add.at(change, at, 1)
                np.add.at(change, last + window, -1)
                stays = np.cumsum(change)[: len(words)] == 0
                ids.append(doc)
                kept.append(b" ".join([words[i] for i in np.flatnonzero(stays)]).decode())
                removed.append(len(words) - int(stays.sum()))
        return pa.table([pa.array(ids, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "cut_words", "kept_text"])

    return cut


def cut_repeats(docs: DataFrame, window: int = 20) -> tuple[DataFrame, DataFrame]:
    """What every document loses, and the remaining texts of those cut in part.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The first result has one
    row per document: ``doc_id``, ``n_words``, ``digest`` (SHA-256 of its words joined by single
    spaces) and ``copy_of``, the smallest ``doc_id`` with the same words. Where ``copy_of`` is
    smaller than ``doc_id``, nothing remains of a text of ``window`` words or more, and a
    shorter text stays whole. The second has ``doc_id``, ``cut_words`` and ``kept_text`` for first
    copies that lose words. Null and empty texts have no words and lose none; rows without
    ``doc_id`` are left out; repeated rows count once. Sequences are compared by 64-bit hashes.
    """
    shared_dir(docs.sparkSession)
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    digests = docs.mapInArrow(_digest, "doc_id long, n_words long, digest string").distinct().checkpoint()
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("copy_of"))
    summary = digests.join(firsts, "digest")

    shards = (digests.agg(F.sum("n_words")).first()[0] or 0) // SHARD_WORDS + 1
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard")
    dealt = docs.select("doc_id", "text", shard)
    recurs = (F.min("text_key") != F.max("text_key")) | F.max("twice")
    picked = dealt.mapInArrow(_phrases_task(window), "phrase long, shard int, text_key long, twice boolean")
    confirmed = picked.groupBy("phrase").agg(F.collect_set("shard").alias("shards"), recurs.alias("recurs")).where("recurs")
    first_ids = summary.where((F.col("copy_of") == F.col("doc_id")) & (F.col("n_words") >= window)).select("doc_id", shard)
    wanted = confirmed.select(F.explode("shards").alias("shard"), "phrase", F.lit(None).cast("long").alias("first_id")).unionByName(
        first_ids.select("shard", F.lit(None).cast("long").alias("phrase"), F.col("doc_id").alias("first_id"))
    )
    found = dealt.groupBy("shard").cogroup(wanted.groupBy("shard")).applyInArrow(_windows_task(window), "words long, doc_id long, at int, last int")
    later = found.repartition(F.when(F.col("last").isNull(), F.col("words")).otherwise(F.xxhash64("doc_id", "at"))).sortWithinPartitions("words", "doc_id", "at").mapInArrow(_later, "doc_id long, at int, last int")
    places = later.groupBy("doc_id").agg(F.collect_list(F.struct("at", "last")).alias("places"))
    # Dealt as before, so the texts are exchanged once for both steps.
    placed = places.select("doc_id", "places", shard)
    cut = dealt.groupBy("shard").cogroup(placed.groupBy("shard")).applyInArrow(_cut_task(window), "doc_id long, cut_words long, kept_text string")
    return summary, cut


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and removed words of every document, with the SHA-256 of the words that stay."""
    window = 20
    summary, cut = cut_repeats(read_table(spark, tables_dir, "documents"), window)
    cut = cut.select("doc_id", "cut_words", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("cut_digest")).distinct()
    copied = (F.col("copy_of") < F.col("doc_id")) & (F.col("n_words") >= window)
    return summary.join(cut, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.when(copied, F.col("n_words")).otherwise(F.coalesce("cut_words", F.lit(0))).cast("long").alias("n_removed"),
        F.when(copied, F.lit(NOTHING)).otherwise(F.coalesce("cut_digest", "digest")).alias("kept_sha256"),
    )
