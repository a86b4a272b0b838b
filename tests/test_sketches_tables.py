"""Approximate per-brand statistics against exact answers computed in plain Python."""

import collections
import re

import pytest

from postlens.plans import jobs
from tests import bruteforce as bf


@pytest.fixture(scope="module")
def exact(spark, data_root):
    d = f"{data_root}/sf0.01"
    pre = jobs.preprocessed(spark, d).select("brand", "processed_text").collect()
    by_brand = collections.defaultdict(list)
    for r in pre:
        by_brand[r.brand].append(r.processed_text)
    return d, by_brand


def test_distinct_lemmas_within_five_percent(spark, exact):
    d, by_brand = exact
    got = {r.brand: r.distinct_lemmas for r in jobs.approx_distinct_lemmas_by_brand(spark, d).collect()}
    for brand, texts in by_brand.items():
        truth = len({w for t in texts for w in t.split(" ") if w})
        assert abs(got[brand] - truth) <= 0.05 * truth


def test_top_lemmas_within_tolerance(spark, exact):
    d, by_brand = exact
    rows = jobs.approx_top_lemmas_by_brand(spark, d).collect()
    for brand, texts in by_brand.items():
        counts = collections.Counter(w for t in texts for w in t.split(" ") if w)
        total = sum(counts.values())
        mine = {r.lemma: r.est_count for r in rows if r.brand == brand}
        assert sorted(r.rank for r in rows if r.brand == brand) == list(range(1, min(20, len(counts)) + 1))
        for lemma, est in mine.items():
            assert abs(est - counts[lemma]) <= 0.001 * total
        twentieth = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
        for lemma, c in counts.items():
            if c > twentieth + 0.002 * total:
                assert lemma in mine


def test_length_quantiles_within_rank_tolerance(spark, exact):
    d, by_brand = exact
    got = {r.brand: r for r in jobs.approx_text_length_quantiles(spark, d).collect()}
    for brand, texts in by_brand.items():
        lengths = sorted(len(t) for t in texts)
        n = len(lengths)
        for q, value in ((0.5, got[brand].p50), (0.9, got[brand].p90), (0.99, got[brand].p99)):
            ranks = [i for i, v in enumerate(lengths) if v == value]
            assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


def test_vocabulary_counts_every_lookup(spark, data_root):
    d = f"{data_root}/sf0.01"
    raw = bf.load(d, "raw_posts")
    sets = bf.lexicon_sets(bf.load(d, "lexicon"))
    lem = bf.load(d, "lemmas")
    lemmas = dict(zip(lem["word"], lem["lemma"]))
    brands, stop = set(sets["brand"]), set(sets["stopword"])
    want = collections.Counter()
    for title, body in zip(raw["title"], raw["post_text"]):
        low = bf.URL.sub(" ", bf.combined(title, body).lower())
        for w in re.findall("#|[а-яё]+", low):
            if w != "#" and w not in brands and w not in stop and len(w) >= 3:
                want[bf.ELONG.sub(r"\1", w)] += 1
    got = {r.word: (r.lemma, r.known, r.occurrences) for r in jobs.build_vocabulary(spark, d).collect()}
    assert {w: c for w, (_, _, c) in got.items()} == dict(want)
    for w, (lemma, known, _) in got.items():
        assert lemma == lemmas.get(w, w) and known == (w in lemmas)


def test_negation_disagreement_matches_sets(spark, data_root):
    d = f"{data_root}/sf0.01"
    rule = {(r.post_id, r.pos) for r in jobs.negation_scope(spark, d).collect()}
    parse = {(r.post_id, r.pos) for r in jobs.negation_scope_parsed(spark, d).collect()}
    brand = {r.post_id: r.brand for r in jobs.posts(spark, d).select("post_id", "brand").collect()}
    want = collections.defaultdict(lambda: [0, 0, 0, set()])
    for key in rule | parse:
        b = want[brand[key[0]]]
        if key in rule and key in parse:
            b[0] += 1
        elif key in rule:
            b[1] += 1
            b[3].add(key[0])
        else:
            b[2] += 1
            b[3].add(key[0])
    got = {r.brand: (r.both, r.rule_only, r.parse_only, r.posts_differing) for r in jobs.negation_rule_disagreement(spark, d).collect()}
    assert set(got) == set(brand.values())
    for b, (both, ro, po, posts) in want.items():
        assert got[b] == (both, ro, po, len(posts))
