import random
import re
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from postlens.llm import jaccard_join
from postlens.llm.jaccard_join import link_classes, near_duplicate_classes, shingle_set, signatures, similar_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(texts, words, percent):
    """Class of every document by comparing all pairs of shingle sets."""
    sets = {}
    for doc, text in texts.items():
        w = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[doc] = {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    holders, parent = {}, {d: d for d in sets}
    for d, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(d)

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    for d, s in sets.items():
        for e in {e for x in s for e in holders[x] if e < d}:
            if 100 * len(s & sets[e]) >= percent * len(s | sets[e]):
                a, b = sorted((root(d), root(e)))
                parent[b] = a
    return {d: (len(s), root(d)) for d, s in sets.items()}


def result(frame):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in frame.collect()}


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_classes_equal_comparing_all_pairs(spark, data_root, size):
    folder = f"{data_root}/{size}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert result(near_duplicate_classes(spark, folder)) == brute(texts, 4, 85)
    assert result(similar_documents(docs)) == brute(texts, 5, 80)


def test_a_very_long_text_and_its_near_copy(make_docs):
    draw = random.Random(9)
    text = [f"w{draw.randrange(10**9)}" for _ in range(150_000)]
    other = [word if i % 400 else "new" for i, word in enumerate(text)]
    rows = [" ".join(text), " ".join(other), " ".join(text[:3_000])]
    assert {i: c for i, (_, c) in result(similar_documents(make_docs(rows))).items()} == {0: 0, 1: 0, 2: 2}


def test_odd_texts_and_chains(make_docs):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(60)]
    rows = [None, "", " \n\t", "One", "one", "two words", "two  Words", "x " * 50, "X " * 90]
    for _ in range(40):
        base = list(base)
        base[rng.randrange(len(base))] = f"v{rng.random()}"
        rows.append(" ".join(base))
    docs = make_docs(rows + [(3, "One", "s", None), (None, "One", None, None)])
    assert result(similar_documents(docs)) == brute(dict(enumerate(rows)), 5, 80)


def test_groups_are_compared_in_blocks_without_loss(spark, data_root, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 2)
    folder = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert result(near_duplicate_classes(spark, folder)) == brute(texts, 4, 85)


def test_empty_table(make_docs):
    assert similar_documents(make_docs([])).count() == 0


def test_only_texts_without_words(make_docs):
    assert result(similar_documents(make_docs([None, "", " "]))) == {i: (0, i) for i in range(3)}


def test_documents_go_on_only_if_others_hold_most_of_their_shingles(make_docs, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CHUNK_DOCUMENTS", 3)
    passage = " ".join(f"p{i}" for i in range(30))
    rows = [f"{passage} " + " ".join(f"w{n}.{i}" for i in range(30)) for n in range(40)]
    seen = jaccard_join._seen(make_docs([*rows, rows[7] + " more"]), 5, 80).collect()
    assert sorted(r.doc_id for r in seen if r.n_shingles is not None) == list(range(41))
    assert {r.doc_id for r in seen if r.key is not None} == {7, 40}


def test_memory_does_not_follow_the_number_of_documents(monkeypatch):
    monkeypatch.setattr(jaccard_join, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    texts = [" ".join(f"{n}w{i}" for i in range(500)) for n in range(5_000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(5_000), "text": texts})
    tracemalloc.start()
    chunks = {chunk for part in jaccard_join._spread_task(5, 64)([batch]) for chunk in part.column("chunk").to_pylist()}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(chunks) > 1 and peak < 60e6


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(3)
    for size in (1, 5, 6, 7, 13, 40, 300, 2000):
        for _ in range(40):
            first = rng.integers(0, 2**63, size, np.uint64) * np.uint64(2)
            out = rng.integers(0, size * 15 // 100 + 1)
            new = rng.integers(0, out + 1)
            other = np.concatenate([first[out:], rng.integers(0, 2**63, new, np.uint64) * np.uint64(2) + np.uint64(1)])
            if 100 * (size - out) >= 85 * (size + new) and len(other):
                shared = np.intersect1d(signatures(np.sort(first), 85), signatures(np.sort(other), 85))
                assert len(shared), (size, out, new)


def test_links_join_classes_once():
    sets = [np.arange(10, dtype=np.uint64)] * 4 + [np.arange(20, 30, dtype=np.uint64), np.empty(0, np.uint64)]
    assert len(link_classes(sets, 85)) == 3
    assert len(shingle_set(np.arange(3, dtype=np.uint64), 4)) == 1


def test_links_join_the_same_classes_as_all_pairs():
    rng = np.random.default_rng(5)
    for _ in range(100):
        sets = []
        for _ in range(rng.integers(0, 25)):
            fresh = rng.integers(0, 200, rng.integers(0, 40))
            if sets and rng.random() < 0.6:
                copied = sets[rng.integers(len(sets))]
                fresh = np.concatenate([copied[rng.random(len(copied)) > 0.1], fresh[:2].astype(np.uint64)])
            sets.append(np.unique(fresh.astype(np.uint64)))

        def classes(links, count=len(sets)):
            name = list(range(count))
            for a, b in links:
                name = [min(name[a], name[b]) if n in (name[a], name[b]) else n for n in name]
            return name

        pairs = [(i, j) for i in range(len(sets)) for j in range(i) if len(sets[i]) and len(sets[j])]
        alike = [
            (i, j) for i, j in pairs
            if 100 * len(np.intersect1d(sets[i], sets[j])) >= 85 * len(np.union1d(sets[i], sets[j]))
        ]
        assert classes(link_classes(sets, 85)) == classes(alike)
