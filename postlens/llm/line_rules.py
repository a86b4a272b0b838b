"""Quality rules on words and lines, with the lines that a source repeats across documents.

Within a document, the rules look at the number and length of words, symbols, repeated lines and repeated
five-word windows. Across documents, a line that many different texts of one source hold (navigation,
licences, disclaimers) is taken out, and the rules judge what is left as they judge the whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.session import new_work_dir, shared_dir
from postlens.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Characters of an average word, and the greatest shares of symbols among characters and of repeated lines.
WORD_LENGTH = (3, 10)
SYMBOL_SHARE = 0.1
DUP_LINE_SHARE = 0.3


def _covered(places: str) -> Column:
    """Number of words in the windows that start at the given ascending places."""
    places = F.col(places)
    reach = F.transform(places, lambda at, i: F.coalesce(F.least(F.get(places, i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)))
    return F.aggregate(reach, F.lit(0).cast("long"), lambda total, words: total + words)


def with_repetition(docs: DataFrame, text_col: str = "text", name: str = "found") -> DataFrame:
    """Add a struct ``name`` of ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines``.

    ``n_lines`` counts the lines that hold a word. Such a line repeats if it equals an earlier line of the
    text. A word repeats if it lies in a window of five words that the text has twice or more, the first
    one included.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    docs = docs.withColumn("words", words)
    windows = F.transform("words", lambda w, i: F.xxhash64(w, *(F.get("words", i + k) for k in range(1, WINDOW))))
    docs = docs.withColumn("windows", F.slice(windows, 1, F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))))
    # Few texts repeat a window; only those have them sorted.
    pairs = F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    docs = docs.withColumn("sorted", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), pairs))
    ordered = F.col("sorted")
    again = F.filter(
        ordered,
        lambda p, i: F.coalesce(F.get(ordered, i - 1)["w"] == p["w"], F.lit(False))
        | F.coalesce(F.get(ordered, i + 1)["w"] == p["w"], F.lit(False)),
    )
    docs = docs.withColumn("places", F.sort_array(F.transform(again, lambda p: p["i"])))
    docs = docs.withColumn("full_lines", _full_lines(text))
    found = F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_covered("places"), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("full_lines").cast("long").alias("n_lines"),
    )
    return docs.withColumn(name, found).drop("words", "windows", "sorted", "places", "full_lines")


def _full_lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _plain(line: Column) -> Column:
    """A line in lower case without punctuation; one of punctuation alone stays as it is."""
    bare = F.trim(F.lower(F.regexp_replace(line, r"[\s\p{Punct}]+", " ")))
    return F.when(bare == "", line).otherwise(bare)


def _line_key(line: Column) -> Column:
    return F.xxhash64(_plain(line))


def common_lines(docs: DataFrame, share: float, least: int) -> DataFrame:
    """The lines that many texts of a source hold: ``source, common``, an array of their hashes.

    At most ``1 / share`` times the lines of an average text are common to a source.
    """
    keys = F.array_distinct(F.transform(_full_lines(F.coalesce("text", F.lit(""))), _line_key))
    rows = docs.select("source", F.xxhash64("text").alias("text_key"), keys.alias("lines")).checkpoint()
    texts = rows.select("source", "text_key").distinct().groupBy("source").agg(F.count("*").alias("texts"))
    held = rows.select("source", "text_key", F.explode("lines").alias("line")).distinct()
    held = held.groupBy("source", "line").agg(F.count("*").alias("holders")).where(F.col("holders") > least)
    same_source = F.col("source").eqNullSafe(F.col("of"))
    common = held.join(texts.withColumnRenamed("source", "of"), same_source).where(F.col("holders") > share * F.col("texts"))
    return common.groupBy("source").agg(F.collect_list("line").alias("common"))


def _repetitive(found: str) -> Column:
    """Under ten words, or over a fifth of them repeated."""
    words = F.col(f"{found}.n_words")
    return (words < 10) | (100 * F.col(f"{found}.n_repeat_words") > 20 * words)


def _poor(found: str) -> Column:
    """Too short or repetitive, of unusual words, full of symbols, or with many repeated lines."""
    words, chars = F.col(f"{found}.n_words"), F.col(f"{found}.word_chars")
    length = (chars < WORD_LENGTH[0] * words) | (chars > WORD_LENGTH[1] * words)
    symbols = F.col(f"{found}.n_symbols") > SYMBOL_SHARE * chars
    lines = F.col(f"{found}.n_dup_lines") > DUP_LINE_SHARE * F.col(f"{found}.n_lines")
    return _repetitive(found) | length | symbols | lines


def apply_line_rules(
    docs: DataFrame, share: float = 0.05, least: int = 20, remaining: float = 0.5
) -> DataFrame:
    """Measures, verdict and remaining text of every document, one row per row of ``docs``.

    A line, compared without case and punctuation, is taken out if more than ``least`` different texts
    and more than ``share`` of all different texts of the source hold it. ``text`` is what is left, and the
    measures are those of the whole text. ``kept`` is false when the rules (see ``_poor``) reject the whole text or
    what is left of it, or when less than ``remaining`` of the words stay. Copies of a text count once, so being
    copied condemns no text. A null ``source`` is a source of its own; null and empty texts fail for lack of words.
    Of the columns, only ``doc_id``, ``text`` and ``source`` are used.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "text")
    # Stored, so that Spark knows how few they are and leaves the texts where they lie.
    stored = new_work_dir(spark, "common-lines")
    common_lines(rows, share, least).write.parquet(stored)
    common = spark.read.schema("source string, common array<long>").parquet(stored).withColumnRenamed("source", "of")
    rows = rows.join(common, F.col("source").eqNullSafe(F.col("of")), "left")

    lines = F.split("text", "\n")
    left = F.filter(lines, lambda line: ~F.array_contains("common", _line_key(line)))
    rows = rows.withColumn("left_lines", F.when(F.col("common").isNotNull(), left))
    shorter = F.size("left_lines") < F.size(lines)
    rows = rows.withColumn("rest", F.when(shorter, F.array_join("left_lines", "\n")))
    # Texts that lose no line are measured once.
    rows = with_repetition(with_repetition(rows, "text", "whole"), "rest", "others")
    rows = rows.withColumn("left", F.when(F.col("rest").isNull(), F.col("whole")).otherwise(F.col("others")))
    enough = F.col("left.n_words") >= remaining * F.col("whole.n_words")
    return rows.select(
        "doc_id",
        *[f"whole.{name}" for name in MEASURES],
        _repetitive("whole").alias("base_failed"),
        (~_poor("whole") & ~_poor("left") & enough).alias("kept"),
        (F.col("whole.n_words") - F.col("left.n_words")).alias("n_common_words"),
        F.coalesce("rest", "text").alias("text"),
    )


def judge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document under the default rules."""
    return apply_line_rules(read_table(spark, tables_dir, "documents")).drop("text")
