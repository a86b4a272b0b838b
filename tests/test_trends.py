"""Rising words against a plain count over all posts."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from profiles import lexicon_df

from postlens.operators.trends import rising_lemmas
from postlens.plans import jobs


def plain(posts, topics):
    """``posts`` as (brand, date, text): the rows by brand, month and lemma."""
    total, having = Counter(), defaultdict(Counter)
    for brand, date, text in posts:
        if date is not None:
            key = (brand, 12 * date.year + date.month - 1)
            total[key] += 1
            having[key].update(set((text or "").split(" ")) - {""} - topics)
    rows = {}
    for (brand, month), n in total.items():
        before = [(brand, month - k) for k in (1, 2, 3)]
        m = sum(total[k] for k in before)
        for lemma, a in having[brand, month].items():
            b = sum(having[k][lemma] for k in before if k in having)
            if a * m > b * n:
                chi = (n + m) * (a * m - b * n) ** 2 / ((a + b) * (n + m - a - b) * n * m)
                rows[brand, dt.date(month // 12, month % 12 + 1, 1), lemma] = (a, b, chi)
    return rows


def check(rows, want):
    got = {tuple(r[:3]): tuple(r[3:]) for r in rows}
    assert got.keys() == want.keys() and len(got) == len(rows)
    assert all(got[k][:2] == want[k][:2] and math.isclose(got[k][2], want[k][2], rel_tol=1e-9) for k in want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_plain_counts(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    posts = jobs.preprocessed(spark, path).select("brand", "date", "processed_text").collect()
    topics = {r.term for r in spark.read.parquet(f"{path}/lexicon.parquet").collect() if r.kind == "topic"}
    want = plain(posts, topics)
    assert want
    check(jobs.rising_lemmas(spark, path).collect(), want)


def test_gaps_repeats_and_empty_texts(spark):
    day = dt.datetime
    rows = [("a", day(2023, 11, 30, 23, 59), "x y"), ("a", day(2024, 1, 31), "y"), ("a", day(2024, 2, 1), "z z y"), ("a", day(2024, 2, 2), "")]
    rows += [("a", day(2024, 8, 1), "new"), ("b", day(2024, 2, 1), "z"), ("a", None, "z"), ("a", day(2024, 3, 1), None)]
    posts = spark.createDataFrame(rows, "brand string, date timestamp_ntz, processed_text string")
    found = rising_lemmas(posts, lexicon_df(spark)).collect()
    check(found, plain(rows, set()))
    assert {(r.brand, r.month.month, r.lemma) for r in found} == {("a", 2, "z")}
    assert rising_lemmas(posts.limit(0), lexicon_df(spark)).count() == 0
