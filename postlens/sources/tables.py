"""Access to the stored input tables of a deployment folder (one Parquet file per table).

Tables: ``raw_posts`` (delivered records), ``lexicon`` (the profile's word lists),
``lemmas`` (morphological analyser output), ``negation_parse`` (dependency heads of
negators) and ``sentiment_labels`` (human judgements).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.profile import RUSSIAN_LETTERS, Profile
from postlens.sources.posts import RAW_POSTS_SCHEMA

# Declared schemas of the input tables: reading them needs no footer inference.
SCHEMAS = {
    "raw_posts": RAW_POSTS_SCHEMA.simpleString()[len("struct<") : -1].replace(":", " "),
    "lexicon": "kind string, term string, value string, ord int",
    "lemmas": "word string, lemma string",
    "negation_parse": "row_id bigint, token_pos int, head_pos int",
    "sentiment_labels": "row_id bigint, annotator string, label string, labeled_at timestamp_ntz",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<tables_dir>/<name>.parquet``, with its declared schema."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def load_profile(spark: SparkSession, tables_dir: str, letters: str = RUSSIAN_LETTERS) -> Profile:
    """The analysis profile built from the folder's lexicon table."""
    return Profile.from_lexicon(read_table(spark, tables_dir, "lexicon"), letters=letters)
