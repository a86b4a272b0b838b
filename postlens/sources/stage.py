"""Stage tables: the preprocessed and scored post tables, stored as Parquet partitioned by brand.

Brand values are arbitrary file-name fragments (``м маркет+1``, ``007``), so they are
always read back as strings: Spark's partition-type inference would turn ``007`` into
the integer 7.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.sources.posts import brand_from_path, decoded_file_path


# Posts are stored once and read often; this takes about a third less room than Spark's default.
COMPRESSION = "zstd"

# What the preprocessing and the scoring job store for each post, besides one column for each topic.
PREPROCESSED_COLUMNS = """
    post_id long, brand string, date timestamp_ntz, source string, combined_text string, processed_text string,
    tags_str string, topics_str string, title string, post_text string, row_id long, file_name string, line_no long,
    date_text string, author string, rating string, post_url string, fetched_at timestamp_ntz, n_lemmas int,
    tags array<string>, topics array<string>
"""
SCORE_COLUMNS = """
    tag_pos int, tag_neg int, score_negative double, score_neutral double, score_positive double,
    sentiment string, sentiment_confidence double
"""


def declared_schema(topics: Iterable[str], scored: bool = False, added: str = "") -> T.StructType:
    """The schema of the preprocessed or the scored table under a profile's ``topics``.

    ``added`` declares further columns, such as those that a delivery brought along. Files that lack a
    declared column give null for it.
    """
    flags = ", ".join(f"`{topic}` int" for topic in topics)
    parts = [PREPROCESSED_COLUMNS, SCORE_COLUMNS if scored else "", flags, added]
    return T.StructType.fromDDL(", ".join(part for part in parts if part))


def stage_schema(spark: SparkSession, path: str, partition_cols=("brand",)) -> T.StructType:
    """The merged schema of a stored stage table, with partition columns as strings."""
    inferred = spark.read.option("mergeSchema", "true").parquet(path).schema
    return T.StructType(
        [
            T.StructField(f.name, T.StringType() if f.name in partition_cols else f.dataType, True)
            for f in inferred.fields
        ]
    )


def read_stage_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    partition_cols=("brand",),
) -> DataFrame:
    """Read a stage table of all brands, file schemas merged by column name.

    With a ``schema`` (see ``declared_schema``) no file is opened before the rows are read. Without one, the
    schemas of all files are merged and every partition column is declared a string, so brand
    values come back exactly as written.
    """
    return spark.read.schema(schema or stage_schema(spark, path, partition_cols)).parquet(path)


def write_brand_partitions(
    df: DataFrame, path: str, replace_all: bool = False, extra_partitions=(), by_brand: bool = False
) -> None:
    """Store ``df`` partitioned by brand.

    By default only the brands present in ``df`` are replaced and every other stored
    brand stays as it is (dynamic partition overwrite); ``replace_all`` replaces the whole
    table.  Rows are clustered by brand with a rebalance, so each task writes few files,
    and adaptive execution splits the partition of a brand holding a large share of all
    rows into several tasks instead of one.  Rows that come straight from a table stored by brand
    lie together already: with ``by_brand`` they are written where they are read, without an exchange.
    """
    cols = ["brand", *extra_partitions]
    rows = df if by_brand else df.hint("rebalance", *cols)
    writer = rows.write.mode("overwrite").option("compression", COMPRESSION).partitionBy(*cols)
    writer.option("partitionOverwriteMode", "static" if replace_all else "dynamic").parquet(path)


def union_brand_files(
    spark: SparkSession,
    paths,
    prefix: str = "preprocessed_",
    suffix: str = ".parquet",
) -> DataFrame:
    """Read per-brand stage files as one table, matching columns by name.

    ``paths`` is a path, glob or list of them.  A column missing from some brand's files
    is null on its rows, duplicates stay, and ``brand`` is taken from the name of the file
    or folder (``preprocessed_<brand>.parquet``), overriding any stored brand column.
    """
    df = spark.read.option("mergeSchema", "true").parquet(*([paths] if isinstance(paths, str) else paths))
    holder = F.regexp_extract(decoded_file_path(), r"([^/]*" + suffix.replace(".", r"\.") + r")(/|$)", 1)
    return df.drop("brand").withColumn("brand", brand_from_path(holder, prefix, suffix))
