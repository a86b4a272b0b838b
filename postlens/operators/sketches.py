"""Approximate per-brand vocabulary statistics: distinct lemmas, top lemmas, length quantiles.

All three are mergeable aggregates (HyperLogLog++, quantile summaries, partial counts),
so a brand holding a large share of all posts is summarised by every task in parallel and
only small sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.text import code_point_length

# Salt buckets for the first round of the per-brand top-k.
TOP_K_SALTS = 64


def lemma_rows(preprocessed: DataFrame) -> DataFrame:
    """One row per lemma occurrence: ``brand, lemma`` (space-separated items of processed_text)."""
    return (
        preprocessed.select("brand", F.explode(F.split(F.col("processed_text"), " ")).alias("lemma"))
        .filter(F.col("lemma") != "")
    )


def approx_distinct_lemmas(preprocessed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct final lemmas per brand (relative error about ``rsd``)."""
    return lemma_rows(preprocessed).groupBy("brand").agg(
        F.approx_count_distinct("lemma", rsd=rsd).cast("long").alias("distinct_lemmas")
    )


def top_lemmas(preprocessed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent lemmas per brand: ``brand, rank, lemma, est_count``.

    Counts are exact (a partial count per task, then one shuffle of distinct pairs).  The
    ranking runs in two rounds so that no window holds all lemmas of a large brand: first
    the top ``k`` within each of ``TOP_K_SALTS`` hash buckets of the lemma, then the top
    ``k`` of those candidates.  Ties are broken by lemma.
    """
    counts = lemma_rows(preprocessed).groupBy("brand", "lemma").agg(F.count(F.lit(1)).alias("est_count"))
    order = [F.col("est_count").desc(), F.col("lemma").asc()]
    salted = counts.withColumn("salt", F.pmod(F.xxhash64("lemma"), F.lit(TOP_K_SALTS)))
    first = salted.withColumn("r", F.row_number().over(Window.partitionBy("brand", "salt").orderBy(*order))).filter(
        F.col("r") <= k
    )
    final = first.withColumn("rank", F.row_number().over(Window.partitionBy("brand").orderBy(*order)).cast("int"))
    return final.filter(F.col("rank") <= k).select("brand", "rank", "lemma", F.col("est_count").cast("long"))


def text_length_quantiles(preprocessed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of processed-text length per brand."""
    q = F.percentile_approx(code_point_length("processed_text"), [0.5, 0.9, 0.99], accuracy)
    return preprocessed.groupBy("brand").agg(q.alias("q")).select(
        "brand",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )
