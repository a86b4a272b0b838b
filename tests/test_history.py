"""Versions of edited posts, topics added to stored posts, posts to judge next, and damaged records."""

import datetime as dt
import random

import pytest
from profiles import golden_profile, lemmas_df
from pyspark.sql import functions as F

from postlens.operators import labels
from postlens.operators.history import post_versions, posts_as_of
from postlens.operators.opinions import brand_opinions
from postlens.plans import changes, jobs
from postlens.plans.preprocess import preprocess_posts
from postlens.profile import Profile
from postlens.sources import snapshots
from postlens.sources.quarantine import read_checked_files, store_checked
from postlens.sources.tables import read_table

START = dt.datetime(2024, 1, 1)
FETCHES = "post_url string, post_id long, fetched_at timestamp_ntz, title string, post_text string, sentiment string"


def random_fetches():
    """Made-up fetches: few texts, so that they often return, equal times and missing texts."""
    draw = random.Random(5)
    return [
        (f"u{draw.randrange(12)}", i, START + dt.timedelta(days=draw.randrange(60)), draw.choice([None, "", "t"]), draw.choice(["a", "b", None]), str(i))
        for i in draw.sample(range(200), 200)
    ]


def plain_versions(rows):
    found = {}
    for url, post_id, time, title, text, sentiment in sorted(rows, key=lambda r: (r[2], r[1])):
        versions = found.setdefault(url, [])
        if versions and versions[-1]["text"] == (title, text):
            versions[-1]["fetches"] += 1
            continue
        if versions:
            versions[-1]["to"] = time
        versions.append({"text": (title, text), "id": post_id, "from": time, "to": None, "fetches": 1, "sentiment": sentiment})
    return {(url, i, v["id"], v["from"], v["to"], v["fetches"], v["sentiment"]) for url, vs in found.items() for i, v in enumerate(vs, 1)}


def test_versions_equal_a_plain_walk(spark):
    rows = random_fetches()
    fetches = spark.createDataFrame(rows, FETCHES)
    assert {tuple(r) for r in post_versions(fetches).collect()} == plain_versions(rows)
    then = START + dt.timedelta(days=30)
    want = {v[2] for v in plain_versions([r for r in rows if r[2] <= then]) if v[4] is None}
    assert {r.post_id for r in posts_as_of(fetches, then).collect()} == want


def by_id(df):
    """A made-up model: certainty follows from the post's number."""
    part = (F.col("post_id") % 5 + 1) / 10
    return df.withColumn("probs", F.struct(part.alias("negative"), F.lit(0.2).alias("neutral"), (0.8 - part).alias("positive")))


def test_history_is_the_same_after_deliveries_in_any_order(spark, data_root, scratch):
    path = f"{data_root}/sf0.001"
    raw, lemmas, profile = jobs.raw_posts(spark, path), read_table(spark, path, "lemmas"), jobs.profile(spark, path)
    late, early = raw.where("fetched_at >= '2024-01-01'"), raw.where("fetched_at < '2024-02-01'")
    for part in (late, early, late):
        changes.record_fetches(part, scratch, profile, lemmas, by_id)
    stored = snapshots.read_snapshot(spark, scratch)
    assert stored.count() == raw.count()
    rows = [tuple(r) for r in stored.select("post_url", "post_id", "fetched_at", "title", "post_text", "sentiment").collect()]
    assert {tuple(r) for r in post_versions(stored).collect()} == plain_versions(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_added_topic_equals_preprocessing_with_it(spark, data_root, scratch, folder, monkeypatch):
    path = f"{data_root}/{folder}"
    lexicon, lemmas, posts = (read_table(spark, path, "lexicon"), read_table(spark, path, "lemmas"), jobs.posts(spark, path))
    before, after = Profile.from_lexicon(lexicon.where("not value <=> 'TOPIC_PRICING'")), Profile.from_lexicon(lexicon.unionByName(lexicon))
    columns = ["post_id", "processed_text", "tags_str", "topics_str", "topics", *after.topics]

    def rows(df):
        return sorted(map(str, df.select(columns).collect()))

    snapshots.append_rows(preprocess_posts(posts, before, lemmas), scratch, "brand")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(snapshots, "_publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        changes.add_topic(spark, scratch, after, "TOPIC_PRICING")
    assert "TOPIC_PRICING" not in snapshots.read_snapshot(spark, scratch).columns
    want = rows(preprocess_posts(posts, after, lemmas))
    for _ in range(2):
        changes.add_topic(spark, scratch, after, "TOPIC_PRICING")
        assert rows(snapshots.read_snapshot(spark, scratch)) == want


def test_posts_to_label(spark):
    rows = [  # address, post, brand, certainty, lemmas
        ("u1", 1, "a", 0.3, "x"), ("u1", 9, "a", 0.9, "x"), ("u2", 2, "a", 0.5, "x"), ("u3", 3, "a", 0.5, "x"),
        ("u4", 4, "a", 0.1, ""), ("u5", 5, "a", 0.1, "x"), ("u5", 6, "a", 0.1, "x"), ("u6", 7, "b", 0.7, "x"), ("u7", 8, "a", 0.8, "x"),
    ]
    scored = spark.createDataFrame(
        [(*r, START + dt.timedelta(days=r[1]), f"text {r[1]}") for r in rows],
        "post_url string, post_id long, brand string, sentiment_confidence double, processed_text string, fetched_at timestamp_ntz, combined_text string",
    )
    judged = [(5, "ann", "Positive ", START), (7, "ann", "mixed", START), (2, "ann", None, START)]
    consensus = labels.label_consensus(spark.createDataFrame(judged, "row_id long, annotator string, label string, labeled_at timestamp_ntz"))
    found = sorted(tuple(r) for r in labels.posts_to_label(scored, scored, consensus, per_brand=3).collect())
    assert found == [("a", 1, 2, 0.5, "text 2"), ("a", 2, 3, 0.5, "text 3"), ("a", 3, 8, 0.8, "text 8"), ("b", 1, 7, 0.7, "text 7")]


def test_opinions_count_only_sentences_that_name_the_retailer(spark):
    rows = [
        (1, "Озон топ", "вб ужас! доставка круто.\nОзон и вб блин?! топ"),
        (2, None, "озон.топ озон… ужас"),  # no white space after the first stop, so one sentence
        (3, "ничего", None),
        (4, None, None),
        (5, "", "не круто озон!! ozon"),
    ]
    posts = spark.createDataFrame(rows, "post_id long, title string, post_text string")
    found = {tuple(r) for r in brand_opinions(posts, golden_profile(), lemmas_df(spark)).collect()}
    assert found == {
        (1, "OZON", 2, 1, 1, "neutral"), (1, "Wildberries", 2, 0, 2, "negative"),
        (2, "OZON", 1, 1, 0, "positive"), (5, "OZON", 1, 1, 0, "positive"),
    }


def test_damaged_records_are_set_aside_and_change_no_other(spark, scratch):
    # Deliberately damaged records, made up for this test.
    text = (
        'row_id,title,post_text,source\n'
        '1,"a ""b""\nc",t,s\n'
        '2,"x\ny",t,s,more\n'
        '3,only\n'
        '4?,"q\n5,fake,t,s",t,s\n'
        '6,t,t,\n'
        '7,t,t,s,\n'
        '8,"t","t","","x","y"\n'
        ',t,t,s\n'
        '9,NA,t,"s,"\n'
    )
    with open(f"{scratch}/forum_posts_м 1+.csv", "w", encoding="utf-8", newline="") as file:
        file.write(text)
    checked = read_checked_files(spark, scratch)
    store_checked(checked, f"{scratch}/kept", f"{scratch}/bad")
    kept = {tuple(r) for r in spark.read.parquet(f"{scratch}/kept").select("record_id", "brand", "title", "post_text", "source").collect()}
    assert kept == {
        ("1", "м 1+", 'a "b"\nc', "t", "s"), ("3", "м 1+", "only", None, None), ("6", "м 1+", "t", "t", None), ("9", "м 1+", None, "t", "s,")
    }
    bad = {tuple(r) for r in spark.read.parquet(f"{scratch}/bad").select("record_id", "reason", "record").collect()}
    assert bad == {
        ("2", "fields", '2,"x\ny",t,s,more'), ("4?", "id", '4?,"q\n5,fake,t,s",t,s'), ("7", "fields", "7,t,t,s,"),
        ("8", "fields", '8,"t","t","","x","y"'), ("", "id", ",t,t,s"),
    }
