import re

import numpy as np
import pytest

from postlens.llm.hash_ring import assign_cells, shard_documents, shards_of_equal_bytes
from postlens.llm.source_mix import mix_by_weights, mix_sources

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Share the words by weight; cut what is over a limit and share it again, until none is."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, spare = dict.fromkeys(sizes, 0.0), share * sum(sizes.values())
    while spare > 1e-6:
        free = [s for s in order if target[s] < most * sizes[s] - 1e-9]
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += spare * weight[s] / total
        spare = sum(max(0, target[s] - most * sizes[s]) for s in order)
        target = {s: min(target[s], most * sizes[s]) for s in order}
    return target


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_sources_come_near_their_targets(spark, data_root, size):
    folder = f"{data_root}/{size}"
    rows = mix_by_weights(spark, folder).toPandas()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    assert dict(zip(rows.doc_id, rows["size"], strict=True)) == {d: len(WORD.findall(t or "")) for d, t in texts.items()}
    sizes = rows.groupby("source")["size"].sum().to_dict()
    targets = expected_targets(sizes)
    for source, group in rows.groupby("source"):
        assert group.target.iloc[0] == pytest.approx(targets[source])
        assert abs(group.taken.sum() - targets[source]) <= 0.02 * targets[source]
    assert (rows.taken <= 2 * rows["size"]).all()
    again = mix_by_weights(spark, folder).toPandas()
    assert rows.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()


def test_every_document_keeps_its_expected_share(make_docs):
    docs = make_docs([(i, "w " * (5 + i % 7), "ab"[i % 2], None) for i in range(60)])
    runs = [mix_sources(docs, [1, 3], share=0.5, seed=s).toPandas().sort_values("doc_id").copies.to_numpy() for s in range(0, 1000, 100)]
    means = np.mean(runs, axis=0)
    assert {*np.unique(runs)} == {0, 1}
    for source, asked in ((0, 0.25), (1, 0.75)):  # shares of each source's words
        assert abs(means[source::2].mean() - asked) < 0.05
        assert means[source::2].std() < 0.25


def test_odd_rows_are_mixed(make_docs):
    docs = make_docs([(1, None, None, None), (2, "", "a", None), (3, "one", None, None), (3, "one", None, None), (None, "b c", "b", None)])
    rows = mix_sources(docs, [3, 1, 2]).toPandas()
    assert len(rows) == 5 and rows.copies.between(0, 2).all()
    assert mix_sources(make_docs([]), [1]).count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_shards_are_equal_and_slots_gapless(spark, data_root, size):
    rows = shards_of_equal_bytes(spark, f"{data_root}/{size}").toPandas()
    loads = rows.groupby("shard")["size"].sum()
    assert len(loads) == 40 and loads.max() < 1.02 * loads.mean() and loads.min() > 0.98 * loads.mean()
    for _, slots in rows.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_one_more_shard_moves_few_cells():
    rng = np.random.default_rng(1)
    cells, loads = np.arange(20_000), rng.integers(1, 1000, 20_000)
    before, after = (assign_cells(cells, loads, n, 64, 0.05) for n in (20, 21))
    assert loads[before != after].sum() < 0.3 * loads.sum()


def test_odd_rows_are_sharded(make_docs):
    docs = make_docs([(1, None, None, None), (2, "", "a", None), (3, "é", None, None), (3, "é", None, None), (None, "b", "b", None)])
    rows = shard_documents(docs, 3).toPandas()
    assert sorted(rows["size"]) == [16, 16, 17, 18, 18] and rows.shard.between(0, 2).all()
    assert rows.groupby("shard").slot.max().add(1).sum() == 5
    assert shard_documents(make_docs([]), 3).count() == 0
