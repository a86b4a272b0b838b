import hashlib
import random
import re

import numpy as np

from postlens.llm.benchmark_leaks import PassageIndex, common_subsequence, find_leaks, leaked_benchmark_items, window_cosines
from postlens.llm.linked_secrets import find_secrets, secrets_by_document

PATTERNS = {
    "assign": re.compile(r"""((?:[Pp][Aa][Ss][Ss][Ww](?:[Oo][Rr])?[Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile("AKIA[A-Z0-9]+"),
    "hex": re.compile("[0-9a-f]+"),
}


def plain_scan(text):
    spans = [("assign", *m.span()) for m in PATTERNS["assign"].finditer(text) if len(m[2]) >= 8]
    spans += [("access", *m.span()) for m in PATTERNS["access"].finditer(text) if len(m[0]) >= 16]
    spans += [("hex", *m.span()) for m in PATTERNS["hex"].finditer(text) if len(m[0]) >= 32]
    return sorted(spans, key=lambda s: (s[1], list(PATTERNS).index(s[0])))


def test_base_secrets_of_every_document(spark, data_root):
    folder = f"{data_root}/sf0.1"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = secrets_by_document(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = plain_scan(texts[r.doc_id] or "")
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[0] == k for s in spans) for k in PATTERNS]
        written = [":".join(map(str, s)) for s in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert set(written) <= set(r.spans.split(","))


def test_weak_parts_need_their_complement(make_docs):
    # All credentials here are made up for the test.
    key = "q9XvT2mLw8ZrB4nKc7Hd/5PsYf"
    rows = [
        f"user: someone\nkey {key}\nat db://host.example/x",
        f"key {key} alone",
        "user: someone alone, see http://host.example",
        f"user: someone\n\nkey {key}",
        f"user: someone {'. ' * 300} key {key}",
        "é password=token=abcdefgh secret:abc:defghijkl",
        None,
        "",
    ]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_secrets(make_docs([*rows, (7, "", None, None)])).collect()}
    assert [k for k, _, _ in found[0]] == ["login", "random", "endpoint"]
    assert found[5] == [("assign", 2, 25)]
    assert all(found[i] == [] for i in (1, 2, 3, 4, 6, 7)) and len(found) == 8
    assert find_secrets(make_docs([])).count() == 0


def test_benchmark_items_in_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = {(r.doc_id, r.item_id) for r in leaked_benchmark_items(spark, folder).collect()}
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    items = spark.read.parquet(f"{folder}/benchmark.parquet").collect()
    verbatim = {(d.doc_id, b.item_id) for d in docs for b in items if b.text in (d.text or "")}
    assert verbatim and verbatim <= found and len(found) <= 1.2 * len(verbatim)


def test_paraphrases_and_odd_rows(spark, make_docs):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    items = [[word() for _ in range(40)] for _ in range(6)]
    noise = lambda n: [word() for _ in range(n)]
    changed = [w if i % 5 else word() for i, w in enumerate(items[0])]
    no_end = items[1][:26] + noise(60)
    rows = [" ".join(noise(75) + changed + noise(90)), " ".join(no_end), " ".join(noise(300)), None, "", " ".join(items[2]).upper()]
    rows += [" ".join(noise(50)) for _ in range(20)] + [(5, " ".join(items[2]).upper(), "s", None), (None, " ".join(items[3]), None, None)]
    bench = [(i, " ".join(x), 1) for i, x in enumerate(items)] + [(6, None, 1), (7, "", 1), (None, "a b", 1), (2, " ".join(items[2]), 2)]
    benchmark = spark.createDataFrame(bench, "item_id long, text string, words int")
    found = {(r.doc_id, r.item_id) for r in find_leaks(make_docs(rows), benchmark).collect()}
    assert found == {(0, 0), (5, 2)}
    assert find_leaks(make_docs(rows), benchmark.limit(0)).count() == 0
    assert find_leaks(make_docs([]), benchmark).count() == 0


def test_short_items_of_a_large_benchmark(spark, make_docs):
    rng = random.Random(7)
    noise = lambda n: [f"w{rng.randrange(4000)}" for _ in range(n)]
    items = [noise(45 if i % 3 else 8) for i in range(990)]
    changed = lambda words: [w if i % 6 != 3 else "other" for i, w in enumerate(words)]
    # Every other word of the documents is one of the benchmark's, too.
    rows = [" ".join(noise(150) + (changed(items[i]) if i % 2 else items[i]) + noise(150)) for i in range(120)]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(make_docs(rows), benchmark).collect()}
    assert found == {(i, i) for i in range(120)}


def test_windows_before_an_empty_end_hold_all_their_words():
    words = np.array([1, 2, 3], np.uint64)
    passage = np.full((1, 3), 3**-0.5, np.float32)
    index = PassageIndex([0], [words], words, np.eye(4, 3, dtype=np.float32), passage, np.array([3**0.5]))
    document = np.concatenate([words, np.full(60, 9, np.uint64)])
    (window,) = window_cosines(document, index, 0.4)
    assert window[0] == 0 and window[1][0] > 0.999


def test_common_subsequence():
    assert common_subsequence(np.array([1, 2, 3, 4, 2]), np.array([9, 2, 1, 3, 2, 2])) == 3
    assert common_subsequence(np.array([1]), np.array([], int)) == 0
