"""Versions of posts that their authors edited, from all times they were fetched."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def post_versions(fetches: DataFrame) -> DataFrame:
    """One row for each version of a post: ``post_url, version, post_id, valid_from, valid_to, fetches, sentiment``.

    A fetch starts a version if its title or text differs from that of the fetch before it, so a text that
    returns after a change is a new version. ``post_id`` and ``sentiment`` are those of the fetch that starts it;
    the last version has no ``valid_to``.
    """
    text = F.sha2(F.to_json(F.struct("title", "post_text")), 256)  # a missing text differs from an empty one
    light = fetches.select("post_url", "post_id", "fetched_at", "sentiment", text.alias("text"))
    in_order = Window.partitionBy("post_url").orderBy("fetched_at", "post_id")
    starts = F.coalesce(F.col("text") != F.lag("text").over(in_order), F.lit(True)).cast("int")
    numbered = light.withColumn("starts", starts).withColumn("version", F.sum("starts").over(in_order).cast("int"))
    first = F.min(F.struct("fetched_at", "post_id", "sentiment")).alias("first")
    versions = numbered.groupBy("post_url", "version").agg(first, F.count("*").alias("fetches"))
    following = F.lead("first.fetched_at").over(Window.partitionBy("post_url").orderBy("version"))
    return versions.select(
        "post_url", "version", "first.post_id", F.col("first.fetched_at").alias("valid_from"), following.alias("valid_to"), "fetches", "first.sentiment"
    )


def posts_as_of(fetches: DataFrame, time: dt.datetime) -> DataFrame:
    """The stored posts in the version that was valid at ``time``, as a report of that time would have read them."""
    known = fetches.where(F.col("fetched_at") <= F.lit(time).cast("timestamp_ntz"))
    return known.join(post_versions(known).where("valid_to is null").select("post_id"), "post_id", "left_semi")
