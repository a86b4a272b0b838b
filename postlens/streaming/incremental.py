"""Incremental processing of delivered post records with Structured Streaming.

Two kinds of streaming job are offered:

* **incremental stage writers** (``run_incremental_preprocess``, ``run_incremental_score``):
  post files are read as a stream with a declared schema; every micro-batch is
  annotated (and scored) with the batch operators and appended to a brand-partitioned
  table.  Each micro-batch lands in its own ``ingest_batch`` sub-partition, written with
  dynamic partition overwrite, so a micro-batch replayed after a failure replaces its
  own earlier output instead of adding a second copy.  Progress lives in the checkpoint,
  so a stopped job resumes with the next unread file.
* **streaming aggregates**: the scored table is read back as a stream.
  ``run_streaming_counts`` keeps counts per scored batch and replaces those of batches with
  new files; ``run_watermarked_daily_counts`` uses Spark's stateful aggregation.

Jobs run with ``availableNow`` triggers: they process what has arrived, stop, and pick
up where they left off on the next run.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.plans.preprocess import preprocess_posts
from postlens.plans.report import daily_trend
from postlens.plans.score import Scorer, score_posts
from postlens.profile import Profile
from postlens.sources.posts import RAW_POSTS_SCHEMA, ingest_posts
from postlens.sources.stage import write_brand_partitions

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def post_record_stream(
    spark: SparkSession,
    input_dir: str,
    schema: T.StructType = RAW_POSTS_SCHEMA,
    files_per_trigger: int = 1,
    name_glob: str = "*.csv",
) -> DataFrame:
    """Delivered post records as a stream, read from CSV files below ``input_dir``.

    The schema is declared (no inference); new files are taken in arrival order,
    ``files_per_trigger`` per micro-batch.
    """
    return (
        spark.readStream.schema(schema)
        .options(**CSV_OPTIONS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", name_glob)
        .csv(input_dir)
    )


def _run_available(query_builder, checkpoint: str, batch_fn: Callable[[DataFrame, int], None]) -> None:
    query = (
        query_builder.writeStream.foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_incremental_preprocess(
    spark: SparkSession,
    input_dir: str,
    table_path: str,
    checkpoint: str,
    profile: Profile,
    lemmas: DataFrame,
    files_per_trigger: int = 1,
) -> None:
    """Preprocess newly delivered records and append them to the preprocessed table.

    Records with unparseable dates are kept and late records count: there is no
    event-time cutoff.  Re-running with the same checkpoint processes only new files.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        pre = preprocess_posts(ingest_posts(batch), profile, lemmas, materialize=False)
        write_brand_partitions(pre.withColumn("ingest_batch", F.lit(batch_id)), table_path, extra_partitions=("ingest_batch",))

    _run_available(post_record_stream(spark, input_dir, files_per_trigger=files_per_trigger), checkpoint, write_batch)


def run_incremental_score(
    spark: SparkSession,
    input_dir: str,
    table_path: str,
    checkpoint: str,
    profile: Profile,
    lemmas: DataFrame,
    scorer: Scorer,
    files_per_trigger: int = 1,
) -> None:
    """Preprocess and score newly delivered records; append them to the scored table."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        pre = preprocess_posts(ingest_posts(batch), profile, lemmas, materialize=False)
        scored = score_posts(pre, scorer, profile).drop("probs")
        write_brand_partitions(
            scored.withColumn("ingest_batch", F.lit(batch_id)), table_path, extra_partitions=("ingest_batch",)
        )

    _run_available(post_record_stream(spark, input_dir, files_per_trigger=files_per_trigger), checkpoint, write_batch)


def scored_stream(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """The scored table as a stream of its new files; files replaced before they are read are skipped."""
    options = {"maxFilesPerTrigger": 1000, "ignoreMissingFiles": "true"}
    return spark.readStream.schema(schema).options(**options).parquet(table_path)


def run_streaming_counts(
    spark: SparkSession,
    scored_path: str,
    scored_schema: T.StructType,
    result_path: str,
    checkpoint: str,
    by=("brand", "sentiment"),
    daily: bool = False,
) -> None:
    """Running post counts per ``by`` (and UTC day when ``daily``) over the scored stream.

    Counts are kept per ``ingest_batch`` of the scored table, next to the checkpoint. New
    files only tell which of those batches to count; a batch is counted from the table as
    it stands and replaces its earlier counts, so one that was scored twice counts once.
    Each trigger rewrites the result table with the sums. Null dates are left out of daily
    counts; late records of any lag still count.
    """
    counts_path = f"{checkpoint}/batch_counts"
    keys = [*by, "day"] if daily else list(by)

    def recount(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        changed = batch.select("ingest_batch").distinct()
        table = session.read.schema(scored_schema).parquet(scored_path).join(changed, "ingest_batch", "left_semi")
        if daily:
            counts = daily_trend(table, by=("ingest_batch", *(c for c in by if c != "sentiment")))
        else:
            counts = table.groupBy("ingest_batch", *by).agg(F.count(F.lit(1)).alias("posts"))
        counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ingest_batch").parquet(counts_path)
        stored = session.read.schema(counts.schema).parquet(counts_path)
        stored.groupBy(*keys).agg(F.sum("posts").alias("posts")).write.mode("overwrite").parquet(result_path)

    _run_available(scored_stream(spark, scored_path, scored_schema), checkpoint, recount)


def run_watermarked_daily_counts(
    spark: SparkSession,
    scored_path: str,
    scored_schema: T.StructType,
    result_path: str,
    checkpoint: str,
    lateness: str = "3 days",
) -> None:
    """Daily sentiment counts that close each day once the watermark passes it.

    The event time is the post time.  A day is emitted (appended to the result table)
    when the watermark - the latest post time seen minus ``lateness`` - passes its end;
    records for a day already closed are dropped, as are records without a date.  Days are
    those of the UTC wall clock, whatever the session's time zone.
    """
    stream = scored_stream(spark, scored_path, scored_schema).filter(F.col("date").isNotNull())
    counts = (
        stream.withColumn("event_time", F.timestamp_seconds(F.lit(0)) + (F.col("date") - F.lit("1970-01-01").cast("timestamp_ntz")))
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day").alias("w"), "sentiment")
        .agg(F.count(F.lit(1)).alias("posts"))
        .select(F.date_from_unix_date((F.unix_seconds("w.start") / 86400).cast("int")).alias("day"), "sentiment", "posts")
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("emitted_batch", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("emitted_batch").parquet(result_path)

    query = (
        counts.writeStream.outputMode("append")
        .foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
