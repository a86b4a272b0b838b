"""Post records: reading delivered CSV files and ingesting them into the post table.

Delivered files are named ``<folder>/forum_posts_<brand>.csv``; the brand exists only in
the file name.  ``read_post_files`` scans them (quoted multi-line fields, doubled
quotes) and ``ingest_posts`` turns raw records - from those files or from a table of the
same shape - into the post table every later stage reads.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote, urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.dates import parse_date_utc
from postlens.functions.text import MISSING_MARKERS, combine_text, null_if_missing

POST_FILE_PREFIX = "forum_posts_"
POST_FILE_SUFFIX = ".csv"
POST_FILE_GLOB = "forum_posts_*.csv"
# So many files are asked for their header at a time.
HEADER_READERS = 16

# Declared types of the known delivery columns; any other column is read as a string.
DELIVERY_TYPES = {
    "row_id": T.LongType(),
    "line_no": T.LongType(),
    "fetched_at": T.TimestampNTZType(),
}

RAW_POSTS_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("post_text", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("post_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quote(s: str) -> str:
    return "\\Q" + s + "\\E" if s else ""


def brand_from_path(path, prefix: str = POST_FILE_PREFIX, suffix: str = POST_FILE_SUFFIX) -> Column:
    """The brand in a post file path: the base name without the prefix and the suffix.

    Everything else is kept exactly (case, spaces, ``+``, digits, Cyrillic), so
    ``crawl_000/forum_posts_м маркет+1.csv`` gives ``м маркет+1``.
    """
    base = F.regexp_extract(_col(path), r"([^/]*)$", 1)
    without_prefix = F.regexp_replace(base, "^" + _quote(prefix), "")
    return F.regexp_replace(without_prefix, _quote(suffix) + "$", "")


def decoded_file_path() -> Column:
    """The scanned file's path from ``_metadata``, with URI escapes decoded.

    ``+`` is protected before decoding, since the path is URI-escaped and a literal
    ``+`` must not turn into a space.
    """
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def _root_key(root: str) -> str:
    if "://" in root or root.startswith("file:"):
        path = urlparse(root).path
    else:
        path = os.path.abspath(root)
    return path.rstrip("/")


def files_by_header(spark: SparkSession, root: str, name_glob: str) -> dict[tuple[str, ...], list[str]]:
    """The paths of all post files, by their column names. Only the first line of each file is read."""
    found = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", name_glob)
    try:
        paths = sorted(unquote(path) for path in found.text(root).inputFiles())
    except AnalysisException:
        return {}
    # Without multi-line records the reader stops after the header, as no types are inferred.
    first_line = spark.read.option("header", "true").option("escape", '"')
    with ThreadPoolExecutor(HEADER_READERS) as readers:
        headers = list(readers.map(lambda path: tuple(first_line.csv(path).columns), paths))
    files: dict[tuple[str, ...], list[str]] = {}
    for header, path in zip(headers, paths, strict=True):
        if header:
            files.setdefault(header, []).append(path)
    return files


def read_post_files(
    spark: SparkSession,
    root: str,
    name_glob: str = POST_FILE_GLOB,
    types: dict | None = None,
    line_numbers: bool = True,
) -> DataFrame:
    """Read every post file below ``root`` whose name matches ``name_glob``.

    Files are CSV with a header row, quoted fields that may span lines, and doubled
    quotes inside quotes.  Each file is read by its own header and the files are combined by
    column name; a column that a file lacks is null on its rows.  Known delivery columns get their
    declared types (``DELIVERY_TYPES``) and every other column is kept as a string.
    Field values equal to a missing marker become null.  Adds ``file_name`` (path relative
    to ``root``) and ``line_no`` (record position in its file, from 1).

    A glob matching no file is an error.  Multi-line CSV cannot be split, so each file is
    read by one task; ``line_no`` is derived from the scan order inside that task and a
    tiny per-file minimum, with no shuffle of the records, but it costs a second pass
    over the files: jobs that key records by their delivery number pass
    ``line_numbers=False`` and get ``line_no`` as null.
    """
    types = {**DELIVERY_TYPES, **(types or {})}
    options = {
        "header": "true",
        "multiLine": "true",
        "quote": '"',
        "escape": '"',
        "mode": "PERMISSIVE",
        "recursiveFileLookup": "true",
        "pathGlobFilter": name_glob,
    }
    files = files_by_header(spark, root, name_glob)
    if not files:
        raise FileNotFoundError(f"no post file matching {name_glob!r} below {root!r}")
    root_key = _root_key(root)
    scanned = [
        spark.read.options(**options)
        .schema(T.StructType([T.StructField(c, T.StringType()) for c in header]))
        .csv(paths)
        .select(
            *[null_if_missing(F.col(c), MISSING_MARKERS).alias(c) for c in header if c not in ("file_name", "line_no")],
            F.regexp_extract(decoded_file_path(), _quote(root_key + "/") + "(.*)$", 1).alias("file_name"),
        )
        for header, paths in files.items()
    ]
    scanned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scanned)
    header = [c for c in scanned.columns if c != "file_name"]
    if line_numbers:
        scanned = scanned.withColumn("_scan_id", F.monotonically_increasing_id())
        # One row per file, of files that the driver has listed to read them.
        first = F.broadcast(scanned.groupBy("file_name").agg(F.min("_scan_id").alias("_first_id")))
        with_lines = scanned.join(first, "file_name").withColumn(
            "line_no", (F.col("_scan_id") - F.col("_first_id") + 1).cast("long")
        )
    else:
        with_lines = scanned.withColumn("line_no", F.lit(None).cast("long"))
    typed = [
        F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c)
        for c in header
    ]
    return with_lines.select("file_name", "line_no", *typed)


def ingest_posts(
    raw: DataFrame,
    id_col: str = "row_id",
    file_col: str = "file_name",
    prefix: str = POST_FILE_PREFIX,
    suffix: str = POST_FILE_SUFFIX,
) -> DataFrame:
    """Turn raw post records into the post table.

    * ``post_id`` is the delivery record number ``id_col`` (unique and stable, so every
      recomputation gives the same ids; repeated records keep their own ids);
    * every string field equal to a missing marker becomes null, other text is kept
      byte for byte;
    * ``brand`` comes from the file name and overrides any brand column of the data;
    * ``date`` is the UTC wall clock of the scraped date text (null when unparseable),
      the text itself is kept as ``date_text``;
    * ``combined_text`` is title, one space, body.
    """
    string_cols = [
        f.name
        for f in raw.schema.fields
        if isinstance(f.dataType, T.StringType) and f.name not in (file_col,)
    ]
    fields = [f.name for f in raw.schema.fields if f.name != "brand"]
    cleaned = raw.select(
        *[null_if_missing(F.col(c)).alias(c) if c in string_cols else F.col(c) for c in fields]
    )
    lead = {
        "post_id": F.col(id_col).cast("long"),
        "brand": brand_from_path(F.col(file_col), prefix, suffix),
        "date": parse_date_utc(F.col("date")),
        "title": F.col("title"),
        "post_text": F.col("post_text"),
        "source": F.col("source"),
        "combined_text": combine_text(F.col("title"), F.col("post_text")),
    }
    rest = [F.col(c).alias("date_text") if c == "date" else F.col(c) for c in fields if c not in lead or c == "date"]
    return cleaned.select(*[e.alias(k) for k, e in lead.items()], *rest)


def unparseable_dates(posts: DataFrame) -> DataFrame:
    """One row: records whose date text is present but does not parse, and all records."""
    return posts.agg(
        F.count_if(F.col("date_text").isNotNull() & F.col("date").isNull()).alias("unparseable_dates"),
        F.count(F.lit(1)).alias("records"),
    )
