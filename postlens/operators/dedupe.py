"""Re-fetched posts: keep one record per post address, the latest fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_fetch(raw: DataFrame) -> DataFrame:
    """One row per ``post_url``: the record with the greatest ``fetched_at`` (then ``row_id``).

    Returns ``post_url, post_id, post_text, fetched_at, fetches``.  The text is the raw
    delivered value.  Records with different addresses are never merged, even when their
    text is equal.  A single aggregation with a map-side partial step, so an address
    fetched many times costs one small buffer per task.
    """
    best = F.max_by(
        F.struct(F.col("row_id").alias("post_id"), "post_text", "fetched_at"),
        F.struct("fetched_at", "row_id"),
    )
    return (
        raw.groupBy("post_url")
        .agg(best.alias("k"), F.count(F.lit(1)).alias("fetches"))
        .select("post_url", "k.post_id", "k.post_text", "k.fetched_at", "fetches")
    )
