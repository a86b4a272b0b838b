"""Jobs for what changes over time: the word lists, and posts that are delivered again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.versions import annotate_versions
from postlens.plans.preprocess import preprocess_posts
from postlens.plans.score import Scorer, score_posts
from postlens.profile import Profile
from postlens.sources.posts import ingest_posts
from postlens.sources.snapshots import merge_newest, read_snapshot, replace_rows

# Posts are kept by the month they were written in: fetching them again touches few months.
POST_MONTH = "coalesce(date_format(date, 'yyyy-MM'), 'unknown')"

FETCH_MONTH = "date_format(fetched_at, 'yyyy-MM')"


def lexicon_impact(posts: DataFrame, before: Profile, after: Profile, lemmas: DataFrame, scorer: Scorer) -> DataFrame:
    """What adopting the word lists of ``after`` would change, for each brand and pair of sentiments.

    ``tags_changed`` and ``topics_changed`` count the posts whose tags or topics would differ.
    """
    found = annotate_versions(posts, [before, after], lemmas)
    for name, profile, sentiment in (("version_0", before, "sentiment_before"), ("version_1", after, "sentiment_after")):
        scored = score_posts(found.select("*", f"{name}.processed_text", f"{name}.tags"), scorer, profile)
        found = scored.select(*found.columns, F.col("sentiment").alias(sentiment))

    def differs(field: str):
        return F.count_if(~F.col(f"version_0.{field}").eqNullSafe(F.col(f"version_1.{field}")))

    return found.groupBy("brand", "sentiment_before", "sentiment_after").agg(
        F.count("*").alias("posts"), differs("tags_str").alias("tags_changed"), differs("topics_str").alias("topics_changed")
    )


def merge_delivery(raw: DataFrame, table: str, profile: Profile, lemmas: DataFrame, scorer: Scorer) -> None:
    """Score delivered records and merge them into the stored table of posts, which holds the last fetch of every address.

    Of two records fetched at the same time the one with the greater ``row_id`` counts. Deliveries may come in any
    order and more than once.
    """
    scored = score_posts(preprocess_posts(ingest_posts(raw), profile, lemmas), scorer, profile).drop("probs")
    merge_newest(scored, table, key="post_url", newest=["fetched_at", "post_id"], part=POST_MONTH)


def record_fetches(raw: DataFrame, table: str, profile: Profile, lemmas: DataFrame, scorer: Scorer) -> None:
    """Score delivered records and add them to the stored history, which keeps every fetch of every post.

    Deliveries may come in any order and more than once. ``postlens.operators.history`` reads versions from the table.
    """
    scored = score_posts(preprocess_posts(ingest_posts(raw), profile, lemmas), scorer, profile).drop("probs")
    merge_newest(scored, table, key="post_id", newest=["fetched_at"], part=FETCH_MONTH)


def add_topic(spark: SparkSession, table: str, profile: Profile, topic: str, part: str = "brand") -> None:
    """Add a ``topic`` of the profile to a stored table of preprocessed posts, from their stored lemmas.

    The topic gets its column of 0 and 1 and its place in the topic lists. Adding it again gives the same table, and
    with other terms it is computed anew. The change takes effect in one step.
    """
    posts = read_snapshot(spark, table)
    terms = F.array(*[F.lit(term) for term, name in profile.topic_terms if name == topic]).cast("array<string>")
    flag = F.coalesce(F.arrays_overlap(F.split("processed_text", " "), terms), F.lit(False))
    found = F.when(flag, F.array(F.lit(topic))).otherwise(F.array().cast("array<string>"))
    named = F.concat(F.array_remove(F.coalesce("topics", F.array().cast("array<string>")), topic), found)
    in_order = F.array_intersect(F.array(*[F.lit(name) for name in profile.topics]), named)
    posts = posts.withColumn(topic, flag.cast("int")).withColumn("topics", F.array_union(in_order, named))
    replace_rows(posts.withColumn("topics_str", F.array_join("topics", ",")), table, part)
