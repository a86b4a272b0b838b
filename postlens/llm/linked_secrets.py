"""Secret scan that links the parts of a credential.

Some finds are secrets by themselves: assigned passwords and tokens, access keys, long hexadecimal
strings. Others are only suspicious beside their counterpart: a login name, a random-looking string,
the address of a service. The scan lists the parts of every text; the parts of a paragraph
are then joined by their distance, and a weak part is reported only where its complement is near.

| Weak part | Reported near |
| --- | --- |
| ``login`` | a secret: ``assign``, ``hex`` or ``random`` |
| ``random`` | an identifier: ``access`` or ``login`` |
| ``endpoint`` | an identifier and a secret |
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.words import pieces
from postlens.sources.tables import read_table

KINDS = ("assign", "access", "hex", "login", "random", "endpoint")
BASE = KINDS[:3]

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
LOGIN = re.compile(r"""(?ai:\b(?:user(?:_?name|_?id)?|login|client_?id))["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@+-]{3,}""")
RANDOM = re.compile(
    r"(?<![A-Za-z0-9/+_-])(?=[A-Za-z/+_-]*[0-9])(?=[a-z0-9/+_-]*[A-Z])(?=[A-Z0-9/+_-]*[a-z])[A-Za-z0-9/+_-]{20,}"
)
ENDPOINT = re.compile(r"""(?a:\b[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+)""")
BLANK_LINE = re.compile(r"\n[\x20\t\r]*\n")

Span = tuple[str, int, int]


def base_spans(text: str) -> list[Span]:
    """Secrets by themselves, as (kind, start, end) in characters."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8] if ":" in text or "=" in text else []
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def weak_spans(text: str, base: list[Span]) -> list[Span]:
    """Parts that count only beside others, outside the ``base`` spans.

    Kinds whose complement is absent from the whole text are not looked for.
    """
    base = sorted(base, key=lambda s: s[1])
    starts, ends = [s[1] for s in base], list(accumulate((s[2] for s in base), max))

    def outside(kind: str, pattern: re.Pattern) -> list[Span]:
        spans = (m.span() for m in pattern.finditer(text))
        return [(kind, a, b) for a, b in spans if not (k := bisect_right(starts, b - 1)) or ends[k - 1] <= a]

    logins = outside("login", LOGIN) if ":" in text or "=" in text else []
    if not logins and all(kind != "access" for kind, _, _ in base):
        return []
    found = logins + outside("random", RANDOM)
    if any(kind in ("assign", "hex", "random") for kind, _, _ in base + found):
        found += outside("endpoint", ENDPOINT)
    return found


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per part, with the paragraph it starts in; a text without parts gives one row."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("text_key", pa.int64()), ("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("paragraph", pa.int64())]
    )
    for rows in pieces(batches):
        found = []
        for doc, key, text in zip(*(rows.column(c).to_pylist() for c in ("doc_id", "text_key", "text")), strict=True):
            text = text or ""
            base = base_spans(text)
            spans = base + weak_spans(text, base)
            if not spans:
                found.append((doc, key, None, None, None, None))
                continue
            breaks = [m.end() for m in BLANK_LINE.finditer(text)]
            found += [(doc, key, *span, bisect_right(breaks, span[1])) for span in spans]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), schema, strict=True)], schema=schema)


def find_secrets(docs: DataFrame, reach: int = 400) -> DataFrame:
    """``doc_id`` and ``spans`` of every document: an array of (start, order, end, kind), ascending.

    A complement counts within ``reach`` characters and the same paragraph. Null and empty texts have
    no spans. Rows that repeat both ``doc_id`` and text give one row. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    parts = docs.mapInArrow(_scan, "doc_id long, text_key long, kind string, start long, end long, paragraph long")
    near = Window.partitionBy("doc_id", "text_key", "paragraph").orderBy("start").rangeBetween(-reach, reach)

    def beside(*kinds: str) -> Column:
        return F.count(F.when(F.col("kind").isin(*kinds), 1)).over(near) > 0

    parts = parts.withColumn("identified", beside("access", "login")).withColumn("secret", beside("assign", "hex", "random"))
    reported = (
        F.col("kind").isin(*BASE)
        | ((F.col("kind") == "login") & F.col("secret"))
        | ((F.col("kind") == "random") & F.col("identified"))
        | ((F.col("kind") == "endpoint") & F.col("identified") & F.col("secret"))
    )
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.when(reported, F.struct("start", order.alias("order"), "end", "kind"))
    return parts.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set(span)).alias("spans")).drop("text_key")


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of secrets of each kind in every document, and where all reported parts are."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    counts = [F.size(F.filter("spans", _is(kind))).cast("long").alias(f"n_{kind}") for kind in BASE]
    return found.select("doc_id", *counts, F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))


def _is(kind: str):
    return lambda span: span["kind"] == kind
