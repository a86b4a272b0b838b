import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from postlens.llm.vector_codes import codes_of_embeddings, encode_vectors


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Every part compared with every entry in every round, in plain Python."""
    rows = [(i, v, label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    vectors = {i: [math.floor(4096 * x) for x in v] for i, v, _ in rows}
    width = len(next(iter(vectors.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in vectors.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            of = defaultdict(list)
            for v in cut.values():
                of[nearest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(x) // len(of[e]) for x in zip(*of[e], strict=True)] if of[e] else entry for e, entry in enumerate(book)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    totals = defaultdict(int)
    for i, _, label in rows:
        totals[label] += sum(d for d, _ in found[i])
    sha = hashlib.sha256(text.encode()).hexdigest()
    return {i: ("".join(f"{e:02x}" for _, e in found[i]), sum(d for d, _ in found[i]), totals[label], sha) for i, _, label in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_codes_equal_plain_rounds(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert {r.vec_id: tuple(r[1:]) for r in codes_of_embeddings(spark, path).collect()} == plain_codes(rows)


def test_ties_and_repeats(spark):
    draw = np.random.default_rng(5)
    # Few distinct values, so that many distances are equal and some entries are never used.
    rows = [(i, (draw.integers(-2, 3, 16) / 4096).tolist(), None) for i in range(400)]
    encoded, books = encode_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert {r.vec_id: (r.code, r.error, books.digest()) for r in encoded.collect()} == {
        i: (code, error, sha) for i, (code, error, _, sha) in plain_codes(rows).items()
    }


def test_odd_vectors(spark):
    schema = "vec_id long, embedding array<double>, code string, error string"
    good = [(i, [float(i)] * 8, "x", None) for i in range(5)]
    bad = [(9, None, "x", None), (10, [], "x", None), (11, [1.0] * 7 + [None], "x", None), (12, [float("nan")] * 8, "x", None)]
    bad += [(13, [float("-inf")] * 8, "x", None), (14, [1.0] * 9, "x", None), (15, [1.0] * 16, "x", None)]
    huge = [(16, [1e300] * 8, "x", None), (None, [2.0] * 8, "x", None), (3, [3.0] * 8, "x", None)]
    encoded, books = encode_vectors(spark.createDataFrame(good + bad + huge, schema))
    rows = sorted((r.vec_id is None, r.vec_id, r.code, r.error) for r in encoded.select("vec_id", "code", "error").collect())
    assert [r[1] for r in rows] == [0, 1, 2, 3, 3, 4, 16, None]
    assert {r[3] for r in rows} == {0} and books.entries.shape == (8, 8, 1)
    empty, books = encode_vectors(spark.createDataFrame(bad[:6], schema))
    assert empty.collect() == [] and books.digest() == hashlib.sha256(b"").hexdigest()
