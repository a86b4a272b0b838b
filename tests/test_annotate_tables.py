"""The Spark annotation jobs against the plain-Python annotator, over whole stored tables."""

import pytest

from postlens.plans import jobs
from postlens.profile import WIDE_LETTERS
from tests import bruteforce as bf


def _expected(folder, letters="а-яё", parsed=False):
    raw = bf.load(folder, "raw_posts")
    lex = bf.load(folder, "lexicon")
    sets = bf.lexicon_sets(lex)
    lemmas = dict(zip(bf.load(folder, "lemmas")["word"], bf.load(folder, "lemmas")["lemma"]))
    order = {}
    for k, v, o in zip(lex["kind"], lex["value"], lex["ord"]):
        if k == "topic" and v is not None and o == o and o is not None:
            order[v] = min(order.get(v, 1 << 30), int(o))
    heads = {}
    if parsed:
        p = bf.load(folder, "negation_parse")
        for r, h in zip(p["row_id"], p["head_pos"]):
            heads.setdefault(int(r), set()).add(int(h))
    out = {}
    for rid, title, body in zip(raw["row_id"], raw["title"], raw["post_text"]):
        h = heads.get(int(rid), set()) if parsed else None
        text, tags, topics = bf.annotate(bf.combined(title, body), sets, lemmas, letters, h)
        out[int(rid)] = (text, tags, ",".join(sorted(topics, key=lambda t: (order[t], t))))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_annotate_text_matches_plain_python(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r.post_id: (r.processed_text, r.tags_str, r.topics_str) for r in jobs.annotate_text(spark, d).collect()}
    want = _expected(d)
    assert set(got) == set(want)
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, (bad[:3], [got[k] for k in bad[:1]], [want[k] for k in bad[:1]])
    assert any(t for _, t, _ in got.values()) and any(not t for _, t, _ in got.values())


def test_wide_profile_matches_plain_python(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = {r.post_id: (r.processed_text, r.tags_str, r.topics_str) for r in jobs.annotate_text_wide_profile(spark, d).collect()}
    want = _expected(d, letters=WIDE_LETTERS)
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, bad[:3]


def test_parsed_negation_matches_plain_python(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = {r.post_id: (r.processed_text, r.tags_str, r.topics_str) for r in jobs.annotate_text_parsed_negation(spark, d).collect()}
    want = _expected(d, parsed=True)
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, bad[:3]


def test_every_tag_kind_fires_somewhere(spark, data_root):
    tags = jobs.tag_frequency_by_brand(spark, f"{data_root}/sf0.01").select("tag").distinct().collect()
    kinds = {r.tag for r in tags if not r.tag.startswith("TAG_BRAND_")}
    assert kinds >= {
        "TAG_EMO_POS", "TAG_EMO_NEG", "TAG_SARCASM", "TAG_EXCLAM_STRONG", "TAG_QUESTION_STRONG",
        "TAG_LAUGHTER", "TAG_HASHTAG", "TAG_ELONGATED", "TAG_SLANG_POS", "TAG_SLANG_NEG", "TAG_PROFANITY",
    }
