"""Word-list versions side by side, merged deliveries, stored report runs and delivery checks, against plain calculations."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from bruteforce import MARKERS, load
from profiles import golden_profile, lemmas_df, lexicon_df
from pyspark.sql import functions as F

from postlens.operators.annotate import annotate_posts
from postlens.operators.labels import label_consensus, lexicon_candidates
from postlens.operators.versions import annotate_versions
from postlens.plans import jobs, report
from postlens.plans.changes import lexicon_impact, merge_delivery
from postlens.profile import Profile
from postlens.sources.snapshots import read_snapshot
from postlens.sources.tables import read_table


def by_tags(df):
    """A made-up model: longer texts are more negative."""
    length = F.length("processed_text") % 7 + 1.0
    return df.withColumn("probs", F.struct((length / 10).alias("negative"), F.lit(0.2).alias("neutral"), (0.8 - length / 10).alias("positive")))


def changed(lexicon):
    more = lexicon.where("kind = 'profanity'").withColumn("kind", F.lit("slang_neg"))
    kinds = F.when(F.col("term") == "это", "negator").otherwise(F.col("kind"))
    return lexicon.where("term <> 'цена' and kind <> 'emoji_pos'").withColumn("kind", kinds).unionByName(more)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_versions_equal_single_annotations(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    posts, lemmas, lexicon = jobs.posts(spark, path), read_table(spark, path, "lemmas"), read_table(spark, path, "lexicon")
    profiles = [Profile.from_lexicon(lexicon), Profile.from_lexicon(changed(lexicon))]
    both = annotate_versions(posts, profiles, lemmas)
    columns = ("processed_text", "tags", "tags_str", "topics_str")
    for i, profile in enumerate(profiles):
        want = {r.post_id: tuple(r[1:]) for r in annotate_posts(posts, profile, lemmas).select("post_id", *columns).collect()}
        got = {r.post_id: tuple(r[1:]) for r in both.select("post_id", *[f"version_{i}.{c}" for c in columns]).collect()}
        assert got == want
    with pytest.raises(ValueError):
        annotate_versions(posts, [profiles[0], profiles[0].with_letters("a-z")], lemmas)


def test_impact_counts_posts_that_differ(spark):
    texts = ["блин цена", "круто 👍", "не это топ", None, "", "блин блин ужас"]
    posts = spark.createDataFrame([(i, "b", t) for i, t in enumerate(texts)], "post_id long, brand string, combined_text string")
    before, after = golden_profile(), Profile.from_lexicon(changed(lexicon_df(spark)))
    same = lexicon_impact(posts, before, before, lemmas_df(spark), by_tags).collect()
    assert sum(r.posts for r in same) == 6 and all(r.sentiment_before == r.sentiment_after and not r.tags_changed + r.topics_changed for r in same)
    rows = lexicon_impact(posts, before, after, lemmas_df(spark), by_tags).collect()
    assert (sum(r.posts for r in rows), sum(r.tags_changed for r in rows), sum(r.topics_changed for r in rows)) == (6, 4, 1)


def test_deliveries_merge_to_the_last_fetch_of_each_address(spark, data_root, scratch):
    path = f"{data_root}/sf0.001"
    raw, lemmas, profile = jobs.raw_posts(spark, path), read_table(spark, path, "lemmas"), jobs.profile(spark, path)
    late, early = raw.where("fetched_at >= '2024-01-01'"), raw.where("fetched_at < '2024-02-01'")
    for part in (late, early, late):
        merge_delivery(part, scratch, profile, lemmas, by_tags)
    want = {(r.post_url, r.post_id, r.fetched_at) for r in jobs.dedupe_refetched_posts(spark, path).collect()}
    stored = read_snapshot(spark, scratch)
    assert {tuple(r) for r in stored.select("post_url", "post_id", "fetched_at").collect()} == want and stored.count() == len(want)
    texts = {r.post_id: r.processed_text for r in jobs.annotate_text(spark, path).collect()}
    assert all(texts[r.post_id] == r.processed_text for r in stored.collect())


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_share_shift_over_calendar_days(spark, zone):
    days = [0, 0, 1, 28, 29, 29, 57, 90, None]
    start = dt.datetime(2024, 1, 31, 23, 30)
    rows = [(b, None if d is None else start + dt.timedelta(d), s) for b in "ab" for d, s in zip(days, ["negative", "positive"] * 5)]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = report.negative_share_shift(spark.createDataFrame(rows, "brand string, date timestamp_ntz, sentiment string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    posts = [(b, d.date(), s == "negative") for b, d, s in rows if d]
    want = {}
    for brand, day in {p[:2] for p in posts}:
        now = [n for b, d, n in posts if (b, d) == (brand, day)]
        past = [n for b, d, n in posts if b == brand and 1 <= (day - d).days <= 28]
        share, base = sum(now) / len(now), sum(past) / len(past) if past else None
        want[brand, day] = (len(now), share, len(past), base, None if base is None else share - base)
    assert {(r.brand, r.day): tuple(r[2:]) for r in found} == want


def test_compared_runs(spark, scratch):
    schema = "section string, item string, day date, value string"
    day = dt.date(2024, 1, 1)
    one = spark.createDataFrame([("kpi", "posts", None, "1"), ("trend", "a", day, "2"), ("source", "x", None, None), ("trend", "b", day, None)], schema)
    two = spark.createDataFrame([("kpi", "posts", None, "3"), ("trend", "b", day, "0"), ("source", "x", None, None), ("trend", "a", None, "2")], schema)
    found = {tuple(r) for r in report.compare_runs(one, two).collect()}
    assert found == {
        ("kpi", "posts", None, "changed", "1", "3"), ("trend", "b", day, "changed", None, "0"),
        ("trend", "a", day, "removed", "2", None), ("trend", "a", None, "added", None, "2"),
    }
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {tuple(r) for r in report.compare_runs(two, one).collect()} == {(*r[:3], swap[r[3]], r[5], r[4]) for r in found}
    assert report.compare_runs(one, one).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivery_counts(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    raw = load(path, "raw_posts")
    parsed = {r.post_id for r in jobs.parse_date_utc(spark, path).where("date is not null").collect()}
    want, seen = defaultdict(Counter), set()
    for r in raw.sort_values(["fetched_at", "row_id"]).itertuples():
        missing = {name: getattr(r, name) is None or getattr(r, name) in MARKERS for name in ("date", "title", "post_text", "source")}
        want[r.file_name] += Counter(
            records=1, dates_missing=missing["date"], dates_unparseable=not missing["date"] and r.row_id not in parsed,
            texts_missing=missing["title"] and missing["post_text"], sources_missing=missing["source"], refetches=r.post_url in seen,
        )
        seen.add(r.post_url)
    for row in jobs.delivery_quality(spark, path).collect():
        assert all(row[name] == want[row.file_name][name] for name in row.asDict() if name != "file_name")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lexicon_candidates_equal_plain_counts(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    consensus = {r.post_id: r.label for r in jobs.label_consensus(spark, path).collect()}
    texts = {r.post_id: r.processed_text for r in jobs.annotate_text(spark, path).collect()}
    posts = {label: [set(texts[i].split()) for i, found in consensus.items() if found == label and i in texts] for label in ("positive", "negative")}
    lexicon = load(path, "lexicon")
    known = set(lexicon[lexicon.kind.isin(["slang_pos", "slang_neg", "profanity"])].term)
    counts = {label: Counter(lemma for post in found for lemma in post) for label, found in posts.items()}
    p, n = (len(posts[label]) for label in ("positive", "negative"))
    rows = {r.lemma: r for r in jobs.lexicon_candidates(spark, path).collect()}
    assert set(rows) == (set(counts["positive"]) | set(counts["negative"])) - known
    for lemma, row in rows.items():
        a, b = counts["positive"][lemma], counts["negative"][lemma]
        below = (a + b) * (p + n - a - b) * p * n
        assert (row.positive_posts, row.negative_posts) == (a, b)
        assert row.leaning == ("positive" if a * n > b * p else "negative" if a * n < b * p else None)
        assert row.chi_square is None if not below else math.isclose(row.chi_square, (p + n) * (a * n - b * p) ** 2 / below, abs_tol=1e-12)


def test_one_label_alone_gives_no_chi_square(spark):
    posts = spark.createDataFrame([(1, "а б а"), (2, "")], "post_id long, processed_text string")
    judged = spark.createDataFrame([(1, "x", "positive", None), (2, "x", "positive", None)], "row_id long, annotator string, label string, labeled_at timestamp")
    rows = lexicon_candidates(label_consensus(judged), posts, lexicon_df(spark)).collect()
    assert {tuple(r) for r in rows} == {("а", 1, 0, None, None), ("б", 1, 0, None, None)}
