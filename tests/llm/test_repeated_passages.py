import hashlib
import random
import re

import pytest

from postlens.llm.repeated_passages import automaton_of, cut_repeats, located, remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(texts, window):
    """Words, removed words and kept words of every document, window by window."""
    seen, result = set(), {}
    for doc in sorted(texts):
        words, gone = WORD.findall(texts[doc] or ""), set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        result[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return result


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_equals_judging_every_window(spark, data_root, size):
    folder = f"{data_root}/{size}"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    expected = {d: (n, r, hashlib.sha256(k.encode()).hexdigest()) for d, (n, r, k) in brute(texts, 20).items()}
    assert {r[0]: tuple(r[1:]) for r in remove_repeated_passages(spark, folder).collect()} == expected


def test_odd_texts(make_docs):
    rng = random.Random(2)
    passage = " ".join(f"p{i}" for i in range(25))
    rows = [None, "", " \n", "a " * 19, "a " * 19, "a " * 60, "é " * 21 + passage, passage, passage, passage + " end"]
    rows += [" ".join(rng.choice("ab") for _ in range(400)) for _ in range(5)] + [f"x\t{passage}\x0b\n{passage}"]
    rows += [passage.replace(" ", " ")]
    docs = make_docs(rows).unionByName(make_docs([(7, passage, "s", None), (None, passage, None, None)]))
    summary, cut = cut_repeats(docs)
    cuts = {r.doc_id: (r.cut_words, r.kept_text) for r in cut.collect()}
    got = {}
    for r in summary.collect():
        if r.copy_of < r.doc_id and r.n_words >= 20:
            got[r.doc_id] = (r.n_words, r.n_words, "")
        else:
            removed, text = cuts.get(r.doc_id, (0, " ".join(WORD.findall(rows[r.doc_id] or ""))))
            got[r.doc_id] = (r.n_words, removed, text)
    assert got == brute(dict(enumerate(rows)), 20)


def test_empty_table(make_docs):
    summary, cut = cut_repeats(make_docs([]))
    assert summary.count() == cut.count() == 0


def test_automaton_finds_overlapping_phrases_at_word_borders():
    automaton = automaton_of(["a b c d e f g h", "b c d e f g h a"])
    assert located(automaton, "a b c\td e f g h  a b c d e f g h").tolist() == [0, 1, 8]
    assert located(automaton, "xa b c d e f g hh").tolist() == []


def test_result_comes_from_the_automata(make_docs, monkeypatch):
    passage = " ".join(f"p{i}" for i in range(30))
    docs = make_docs([passage + " one", passage + " two"])
    assert [r.cut_words for r in cut_repeats(docs)[1].collect()] == [30]
    monkeypatch.setattr("postlens.llm.repeated_passages.automaton_of", lambda phrases: automaton_of(["no such phrase"]))
    assert cut_repeats(docs)[1].collect() == []


def test_a_passage_in_many_shards(make_docs, monkeypatch):
    """The passage is cut everywhere but in the first document, whichever shards the others are in."""
    monkeypatch.setattr("postlens.llm.repeated_passages.SHARD_WORDS", 100)
    passage = " ".join(f"p{i}" for i in range(30))
    rows = [f"{passage} n{i} " + " ".join(f"w{i}x{j}" for j in range(i % 7)) for i in range(60)]
    cut = {r.doc_id: (r.cut_words, r.kept_text) for r in cut_repeats(make_docs(rows))[1].collect()}
    assert cut == {i: (removed, kept) for i, (_, removed, kept) in brute(dict(enumerate(rows)), 20).items() if removed}
