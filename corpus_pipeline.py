"""From raw documents to shards of training data, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps, with their
columns; the last adds the place in the shards. ``run`` writes the result of every stage as Parquet
below the shared work folder and reads it again, so a failure costs one stage at most.

The first stage gives every row a number, ``_row``, as ``doc_id`` may repeat or be missing. The
stages that compare or mix documents go by it, and the mix drops it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.benchmark_leaks import find_leaks
from postlens.llm.hash_ring import shard_documents
from postlens.llm.jaccard_join import similar_documents
from postlens.llm.quality_votes import fit_quality_voters, keep_good
from postlens.llm.source_mix import mix_sources
from postlens.session import new_work_dir
from postlens.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that resemble those labelled as bad, and number the rows."""
    good = keep_good(docs, fit_quality_voters(docs, read_table(spark, tables_dir, "labels")))
    return good.withColumn("_row", F.monotonically_increasing_id())


def _by_row(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("_row").alias("doc_id"), "text")


def one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of every class of near duplicates, that with the smallest ``doc_id``."""
    classes = similar_documents(_by_row(docs)).select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    first = classes.join(docs.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min(order).alias("first"))
    return docs.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_leaks(_by_row(docs), read_table(spark, tables_dir, "benchmark"))
    leaks = leaks.select(F.col("doc_id").alias("_row")).distinct()
    return docs.join(leaks, "_row", "left_anti").select(docs.columns)


def mixed_by_weight(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources, in turn, weigh 3, 1 and 2.

    Every row counts for itself, also where its ``doc_id`` is missing or repeats.
    """
    copies = mix_sources(docs.withColumn("doc_id", F.col("_row")), [3, 1, 2]).select(F.col("doc_id").alias("_row"), "copies")
    taken = docs.join(copies.where("copies > 0"), "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies")))
    return taken.select(docs.columns).drop("_row")


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every row in one of forty shards of equal size."""
    return shard_documents(docs, 40)


STAGES = [
    ("quality classifier", good_quality),
    ("n-gram Jaccard join", one_of_each_class),
    ("benchmark decontamination", without_benchmark),
    ("mixing sources to target weights", mixed_by_weight),
    ("sharding", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send the documents of ``tables_dir`` through all stages."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
