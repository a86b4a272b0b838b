"""Stored tables that change in one step, so that an interrupted job never leaves them half changed.

The rows lie in folders that are never touched once written, each holding rows of one *part* of the table, such
as a brand or a month. A small list names the folders that make up the table. A change writes new folders
first and then the next list, a single file; readers take the newest list. Whatever stops a job before that
file is in place, the table is still the one before. Of two jobs that change the same list, the second fails
and can be run again.

A merge writes only new rows. The places of the rows that they replace are stored beside them, and readers leave
those rows out, so a merge costs what the delivery holds, whatever the size of the table.

Folders of earlier lists stay, so that running readers finish. They can be removed once no list in use names them.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_BYTES = 128 << 20
PART = "_part"
PLACE = "_file string, _row long"


@dataclass(frozen=True)
class Folder:
    """Rows of one part or, if ``replaced``, the places of rows in other folders that no longer count."""

    part: str | None
    path: str
    replaced: bool = False


def current_folders(spark: SparkSession, table: str) -> tuple[int, list[Folder]]:
    """Number of the newest list and the folders that it names; ``(0, [])`` for a table not yet written."""
    try:
        lists = spark.read.schema("part string, path string, replaced boolean, number int").parquet(f"{table}/lists")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, []
    newest = lists.groupBy("number").agg(F.collect_list(F.struct("part", "path", F.coalesce("replaced", F.lit(False)))).alias("folders")).orderBy(F.desc("number")).first()
    return newest.number, [Folder(*folder) for folder in newest.folders]


def _publish(spark: SparkSession, table: str, number: int, folders: list[Folder]) -> None:
    rows = spark.createDataFrame([(folder.part, folder.path, folder.replaced) for folder in folders], "part string, path string, replaced boolean")
    rows.coalesce(1).write.mode("error").parquet(f"{table}/lists/number={number}")


def _write_folders(rows: DataFrame, table: str) -> list[Folder]:
    """Store rows below a new folder, one subfolder for each value of their ``_part`` column."""
    spark, target = rows.sparkSession, f"{table}/data/{uuid.uuid4().hex}"
    rows.write.partitionBy(PART).parquet(target)
    if not (files := spark.read.schema("x int").parquet(target).inputFiles()):
        return []
    marker = f"/{PART}="
    found = {unquote(file.rsplit("/", 1)[0]) for file in files}
    return [Folder(unquote(path.rsplit(marker, 1)[1]), path) for path in sorted(found)]


def _stored(spark: SparkSession, folders: list[Folder]) -> DataFrame:
    """All rows of the folders, replaced ones included."""
    return spark.read.option("mergeSchema", "true").parquet(*[folder.path for folder in folders if not folder.replaced])


def _placed(spark: SparkSession, folders: list[Folder]) -> DataFrame:
    """The rows that count, with their places: ``_file`` and ``_row``."""
    rows = _stored(spark, folders).select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    replaced = [folder.path for folder in folders if folder.replaced]
    return rows.join(spark.read.schema(PLACE).parquet(*replaced), ["_file", "_row"], "left_anti") if replaced else rows


def _read(spark: SparkSession, folders: list[Folder]) -> DataFrame:
    if any(folder.replaced for folder in folders):
        return _placed(spark, folders).drop("_file", "_row")
    return _stored(spark, folders)


def read_snapshot(spark: SparkSession, table: str, parts: list[str] | None = None) -> DataFrame:
    """The rows of the table as of now, or those of some parts; later changes don't affect the result."""
    _, folders = current_folders(spark, table)
    return _read(spark, [folder for folder in folders if parts is None or folder.replaced or folder.part in parts])


def append_rows(rows: DataFrame, table: str, part: str) -> None:
    """Add ``rows``; ``part`` is the SQL expression of the part of the table that a row belongs to."""
    number, folders = current_folders(rows.sparkSession, table)
    new = _write_folders(rows.withColumn(PART, F.expr(part)), table)
    _publish(rows.sparkSession, table, number + 1, folders + new)


def replace_rows(rows: DataFrame, table: str, part: str) -> None:
    """Make ``rows`` the whole table; they may be computed from what it held before."""
    number, _ = current_folders(rows.sparkSession, table)
    _publish(rows.sparkSession, table, number + 1, _write_folders(rows.withColumn(PART, F.expr(part)).hint("rebalance", PART), table))


def merge_newest(rows: DataFrame, table: str, key: str, newest: list[str], part: str) -> None:
    """Merge ``rows`` into a table with one row for each ``key``: of all rows ever merged, the one with the greatest ``newest``.

    Merging rows again, or late, therefore changes nothing. No stored row is written anew; folders of which no row
    counts any more leave the list.
    """
    spark = rows.sparkSession
    number, folders = current_folders(spark, table)
    rows = _newest_of(rows, key, newest).withColumn(PART, F.expr(part))
    if folders:
        rows = rows.checkpoint()
        stored = _placed(spark, folders).select(F.col(key).alias("_key"), F.struct(*newest).alias("_held"), "_file", "_row")
        versions = rows.select(F.col(key).alias("_new_key"), F.struct(*newest).alias("_new"))
        met = stored.join(versions, F.col("_key").eqNullSafe(F.col("_new_key"))).checkpoint()
        known = met.where("_held >= _new").select("_key").distinct()
        rows = rows.join(known, F.col(key).eqNullSafe(F.col("_key")), "left_anti")
        old = met.join(known.withColumnRenamed("_key", "_known"), F.col("_key").eqNullSafe(F.col("_known")), "left_anti").select("_file", "_row")
        folders = _without(spark, table, folders, stored, old)
    _publish(spark, table, number + 1, folders + _write_folders(rows.hint("rebalance", PART), table))


def _without(spark: SparkSession, table: str, folders: list[Folder], stored: DataFrame, old: DataFrame) -> list[Folder]:
    """The folders without the rows at the places ``old``."""
    if old.isEmpty():
        return folders
    places = Folder(None, f"{table}/replaced/{uuid.uuid4().hex}", True)
    old.coalesce(1).write.parquet(places.path)
    left = stored.join(spark.read.schema(PLACE).parquet(places.path), ["_file", "_row"], "left_anti").select("_file").distinct()
    left = {_place(unquote(row[0]).rsplit("/", 1)[0]) for row in left.collect()}  # one row for each file
    return [folder for folder in folders if folder.replaced or _place(folder.path) in left] + [places]


def _place(path: str) -> str:
    """A path without its scheme, which is written in more than one way."""
    return re.sub("^[^/:]+:/*", "", path).lstrip("/")


def _newest_of(rows: DataFrame, key: str, newest: list[str]) -> DataFrame:
    best = rows.groupBy(key).agg(F.max_by(F.struct(*rows.columns), F.struct(*newest)).alias("best"))
    return best.select("best.*")


def files_by_part(spark: SparkSession, table: str) -> DataFrame:
    """Number and bytes of the data files of each part: ``part, files, bytes``."""
    _, folders = current_folders(spark, table)
    return _files(spark, folders).groupBy("part").agg(F.sum("files").alias("files"), F.sum("bytes").alias("bytes"))


def _files(spark: SparkSession, folders: list[Folder]) -> DataFrame:
    """Files and bytes of each folder, from the files' own records; no column is read."""
    names = spark.createDataFrame([(folder.part, folder.path) for folder in folders if not folder.replaced], "part string, path string")
    found = _stored(spark, folders).select("_metadata.file_path", "_metadata.file_size").distinct()
    place = F.regexp_extract(F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B"))), "^(?:[^/:]+:/*)?(.*)/[^/]*$", 1)
    found = found.groupBy(place.alias("place")).agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes"))
    return names.join(found, F.regexp_extract("path", "^(?:[^/:]+:/*)?(.*)$", 1) == F.col("place")).drop("place")


def compact(spark: SparkSession, table: str, part: str, file_bytes: int = FILE_BYTES) -> int:
    """Merge small files, so that each part has about as many as its bytes need; returns the number of files saved.

    Only folders whose files are on average smaller than half of ``file_bytes`` are rewritten, and only where that
    leaves fewer files. ``part`` must be the expression that the rows were stored with. No row changes.
    """
    number, folders = current_folders(spark, table)
    small = [row for row in _files(spark, folders).collect() if row.bytes < row.files * file_bytes / 2] if folders else []
    wanted = {}
    for name in {row.part for row in small}:
        own = [row for row in small if row.part == name]
        files = -(-sum(row.bytes for row in own) // file_bytes)
        if files < sum(row.files for row in own):
            wanted[name] = files
    if not wanted:
        return 0
    old = {row.path: row.files for row in small if row.part in wanted}
    rows = _read(spark, [folder for folder in folders if folder.replaced or folder.path in old])
    plan = F.broadcast(spark.createDataFrame(list(wanted.items()), f"{PART} string, _files long"))  # one row for each part
    place = F.pmod(F.xxhash64(*rows.columns), F.col("_files"))
    rows = rows.withColumn(PART, F.expr(part)).join(plan, PART).withColumn("_place", place)
    rows = rows.repartition(sum(wanted.values()), PART, "_place").drop("_files", "_place")
    new = _write_folders(rows, table)
    _publish(spark, table, number + 1, [folder for folder in folders if folder.path not in old] + new)
    return sum(old.values()) - int(_files(spark, new).agg(F.sum("files")).first()[0])
