"""Post files with damaged records: the damaged ones are set aside with a reason, all others are ingested."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.text import null_if_missing
from postlens.sources.posts import POST_FILE_GLOB, brand_from_path, decoded_file_path, files_by_header

FORMAT = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_record"}


def read_checked_files(spark: SparkSession, root: str, name_glob: str = POST_FILE_GLOB) -> DataFrame:
    """Every record of the post files: ``record_id, brand, reason, record`` and the files' columns, all as text.

    ``record_id`` is the record's first field as written. ``reason`` is ``fields`` for a record with more fields than
    its file's header, ``id`` for one whose first field is no whole number, else null. ``record`` is the
    record's text as delivered. Fields that a short record lacks are null.
    """
    files = files_by_header(spark, root, name_glob)
    if not files:
        raise FileNotFoundError(f"no post file matching {name_glob!r} below {root!r}")
    checked = [_checked(spark, header, paths) for header, paths in files.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), checked)


def _records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``record``, the text of every record below the files' headers, with quoted line breaks.

    No record fits the declared schema of one date, so the reader hands over the text of each.
    """
    rows = spark.read.schema("_date date, _record string").options(header="true", multiLine="true", **FORMAT).csv(paths)
    text = F.coalesce("_record", F.col("_date").cast("string"))
    return rows.select(text.alias("record"), brand_from_path(decoded_file_path()).alias("brand"))


def _checked(spark: SparkSession, header: tuple[str, ...], paths: list[str]) -> DataFrame:
    schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in (*header, "_more", "_record"))
    rows = _records(spark, paths).withColumn("_fields", F.from_csv("record", F.lit(schema), FORMAT))
    # A further field that is empty reads as missing. It is told apart by giving it a content.
    filled = F.from_csv(F.concat("record", F.lit("x")), F.lit(schema), FORMAT)["_more"]
    more = F.coalesce(F.col("_fields")["_more"], F.when(F.col("record").endswith(","), filled))
    number = F.coalesce(F.col("_fields")[header[0]], F.lit(""))
    reason = F.when(more.isNotNull(), "fields").when(~number.rlike(r"\A[+-]?[0-9]+\z"), "id")
    fields = [null_if_missing(F.col("_fields")[name]).alias(name) for name in header]
    return rows.select(number.alias("record_id"), "brand", reason.alias("reason"), "record", *fields)


def store_checked(checked: DataFrame, kept_path: str, quarantine_path: str) -> None:
    """Store the sound records, and apart from them the damaged ones with their text as delivered."""
    checked.where("reason is null").drop("reason", "record").write.mode("append").parquet(kept_path)
    checked.where("reason is not null").select("record_id", "brand", "reason", "record").write.mode("append").parquet(quarantine_path)
