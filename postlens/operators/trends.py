"""Words that come up: what the posts of a month speak of more than those of the months before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rising_lemmas(preprocessed: DataFrame, lexicon: DataFrame, months: int = 3) -> DataFrame:
    """Lemmas that a larger share of a brand's posts contain than in the ``months`` calendar months before.

    Returns ``brand, month`` (its first day), ``lemma, posts`` and ``posts_before`` (posts with the lemma in
    the month and before it) and ``chi_square``, which tells how sure the rise is. Topic keywords of the
    lexicon are left out, as the topics already count them. A month without posts before it has no rows, and
    posts without a date or without lemmas add none; a lemma counts once for each post.

    Posts are counted by month first. Only these counts are added to the months that follow.
    """
    dated = preprocessed.where("date is not null").select(
        "brand", F.trunc(F.to_date("date"), "month").alias("in_month"), F.array_distinct(F.split("processed_text", " ")).alias("lemmas")
    )

    def now_and_before(counts: DataFrame, *keys: str, now: str, before: str) -> DataFrame:
        ahead = counts.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(months))))
        return ahead.groupBy("brand", F.add_months("in_month", F.col("ahead")).alias("month"), *keys).agg(
            F.sum(F.when(F.col("ahead") == 0, F.col("count")).otherwise(0)).alias(now),
            F.sum(F.when(F.col("ahead") > 0, F.col("count")).otherwise(0)).alias(before),
        )

    words = dated.select("brand", "in_month", F.explode("lemmas").alias("lemma")).where("lemma <> ''")
    words = words.groupBy("brand", "in_month", "lemma").count()
    topics = lexicon.where("kind = 'topic'").select(F.col("term").alias("lemma"))
    found = now_and_before(words.join(topics, "lemma", "left_anti"), "lemma", now="posts", before="posts_before")
    totals = now_and_before(dated.groupBy("brand", "in_month").count(), now="n", before="m")
    a, b, n, m = (F.col(c).cast("double") for c in ("posts", "posts_before", "n", "m"))
    rise = a * m - b * n
    return found.join(totals, ["brand", "month"]).where(F.col("posts") * F.col("m") > F.col("posts_before") * F.col("n")).select(
        "brand", "month", "lemma", "posts", "posts_before", ((n + m) * rise * rise / ((a + b) * (n + m - a - b) * n * m)).alias("chi_square")
    )
