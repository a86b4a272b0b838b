"""Short codes for vectors: each is cut into parts, and each part becomes the number of a codebook entry.

The codebooks are learnt by Lloyd rounds in whole numbers: parts go to their nearest entry, and
entries to the middle of their parts. After the first round few entries still move. A part whose
entry stayed where it was keeps its exact distance, so only the entries that moved can come nearer;
only parts whose entry moved are compared with all entries again.

Vectors are packed in blocks, one row each, with the codes and distances of the last round. A round
needs no shuffle but that of the sums of each entry, and a lost block is computed again from its
own vectors alone.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.session import shared_dir
from postlens.sources.tables import read_table

SCALE = 4096
BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class Codebooks:
    """``entries[p, e]`` is entry e for part p of the vectors; ``moved[p, e]`` tells whether it just changed."""

    entries: np.ndarray
    moved: np.ndarray

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def updated(self, sums: np.ndarray, counts: np.ndarray) -> Codebooks:
        """Entries moved to the middle of their parts, rounded down; those without parts stay."""
        middle = sums // np.maximum(counts, 1)[..., None]
        entries = np.where(counts[..., None] > 0, middle, self.entries)
        return Codebooks(entries, (entries != self.entries).any(axis=2))


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """Components in steps of 1 / ``SCALE``, rounded down, and held where squared distances fit 63 bits."""
    limit = math.isqrt((1 << 63) // max(1, vectors.shape[1])) // 2
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -limit, limit).astype(np.int32)


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    found = np.zeros((len(parts), len(entries)), np.int64)
    for at in range(parts.shape[1]):  # position by position, so that only this table is held
        found += (parts[:, at, None] - entries[None, :, at]) ** 2
    return found


def reassign(parts: np.ndarray, codes: np.ndarray, distances: np.ndarray, entries: np.ndarray, moved: np.ndarray) -> None:
    """Bring the nearest entries of one part position up to date, in place; ties go to the lower entry."""
    lost = moved[codes]
    everywhere = squared_distances(parts[lost], entries)
    active = np.flatnonzero(moved)
    kept = np.flatnonzero(~lost)
    if len(active) and len(kept):
        near = squared_distances(parts[kept], entries[active])
        best = near.argmin(axis=1)
        rival, distance = active[best], near[np.arange(len(kept)), best]
        closer = (distance < distances[kept]) | ((distance == distances[kept]) & (rival < codes[kept]))
        codes[kept[closer]], distances[kept[closer]] = rival[closer], distance[closer]
    codes[lost], distances[lost] = everywhere.argmin(axis=1), everywhere.min(axis=1)


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with an ``embedding`` into blocks; every part starts at entry 0, which counts as moved."""
    for batch in batches:
        column = batch.column("embedding")
        size = max(1, BLOCK_BYTES // (4 * max(1, len(column.flatten()) // max(1, len(column)))))
        for first in range(0, batch.num_rows, size):
            rows = batch.slice(first, size)
            numbers = whole_numbers(rows.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1))
            others = rows.drop_columns("embedding")
            lists = [pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), column) for column in others.columns]
            state = [pa.array([data], pa.binary()) for data in (numbers.tobytes(), b"", b"")]
            yield pa.RecordBatch.from_arrays([*lists, *state], [*others.schema.names, "vectors", "codes", "distances"])


def _assign(books: Codebooks):
    parts, entries, width = books.entries.shape

    def assign(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks:
            for at in range(batch.num_rows):
                block = batch.slice(at, 1)
                vectors, codes, distances = (block.column(name)[0].as_py() for name in ("vectors", "codes", "distances"))
                cut = np.frombuffer(vectors, np.int32).reshape(-1, parts, width).astype(np.int64)
                new = not codes
                codes = np.zeros((len(cut), parts), np.uint8) if new else np.frombuffer(codes, np.uint8).reshape(-1, parts).copy()
                distances = np.zeros(codes.shape, np.int64) if new else np.frombuffer(distances, np.int64).reshape(-1, parts).copy()
                sums = np.zeros((parts, entries, width + 1), np.int64)
                for part in range(parts):
                    reassign(cut[:, part], codes[:, part], distances[:, part], books.entries[part], books.moved[part])
                    held = (codes[:, part] == np.arange(entries)[:, None]).astype(np.int64)
                    sums[part] = held @ np.pad(cut[:, part], ((0, 0), (0, 1)), constant_values=1)
                names = [name for name in block.schema.names if name not in ("codes", "distances", "sums")]
                state = [pa.array([codes.tobytes()]), pa.array([distances.tobytes()]), pa.array([sums.ravel()], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([*map(block.column, names), *state], [*names, "codes", "distances", "sums"])

    return assign


def _unpack(parts: int):
    def unpack(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks:
            for at in range(batch.num_rows):
                block = batch.slice(at, 1)
                codes = block.column("codes")[0].as_py()
                errors = np.frombuffer(block.column("distances")[0].as_py(), np.int64).reshape(-1, parts).sum(axis=1)
                names = [name for name in block.schema.names if name not in ("vectors", "codes", "distances", "sums")]
                texts = pa.array([codes[i : i + parts].hex() for i in range(0, len(codes), parts)], pa.string())
                yield pa.RecordBatch.from_arrays([*(block.column(n).flatten() for n in names), texts, pa.array(errors)], [*names, "code", "error"])

    return unpack


def encode_vectors(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, keep: tuple[str, ...] = ()
) -> tuple[DataFrame, Codebooks]:
    """Learn codebooks for ``vectors(vec_id, embedding)`` and encode every vector.

    The codebooks start as the ``entries`` vectors with the smallest ``vec_id`` (rows that repeat one come by their
    components, and those without one last), or as all if there are fewer; 256 is the most that fits a code. Returns ``vec_id``, the ``keep`` columns, ``code`` (two hexadecimal digits for each part) and ``error``, the
    squared distance to the entries in steps of 1 / 4096, and the codebooks. Left out are vectors that are null,
    hold a null or a component that is not finite, can't be cut into ``parts`` equal parts, or differ in length from
    the first one. Without any vector the result is empty.
    """
    shared_dir(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = vectors.where(finite & (F.size("embedding") > 0) & (F.size("embedding") % parts == 0))
    whole = whole.select("vec_id", *keep, F.col("embedding").cast("array<double>").alias("embedding"))
    first = [row.embedding for row in whole.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).collect()]
    width = len(first[0]) if first else parts
    first = [vector for vector in first if len(vector) == width]
    start = whole_numbers(np.array(first, np.float64).reshape(-1, width)).astype(np.int64)
    start = start.reshape(len(start), parts, width // parts).transpose(1, 0, 2)
    books = Codebooks(start, np.ones(start.shape[:2], bool))

    others = [field for field in whole.schema if field.name != "embedding"]
    packed = [T.StructField(field.name, T.ArrayType(field.dataType)) for field in others]
    packed += [T.StructField(name, T.BinaryType()) for name in ("vectors", "codes", "distances")]
    state = whole.where(F.size("embedding") == width).mapInArrow(_pack, T.StructType(packed))
    packed.append(T.StructField("sums", T.ArrayType(T.LongType())))
    held = []
    for _ in range(rounds if first else 0):
        state = state.mapInArrow(_assign(books), T.StructType(packed)).persist()
        held.append(state)
        cells = state.select(F.posexplode("sums").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).collect()
        sums = np.zeros((*books.entries.shape[:2], books.entries.shape[2] + 1), np.int64)
        sums.ravel()[[cell["at"] for cell in cells]] = [cell.n for cell in cells]
        books = books.updated(sums[..., :-1], sums[..., -1])
        for old in held[:-1]:
            old.unpersist()
    if first:
        state = state.mapInArrow(_assign(books), T.StructType(packed))
    schema = T.StructType([*others, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    encoded = state.mapInArrow(_unpack(parts), schema).checkpoint()
    for old in held:
        old.unpersist()
    return encoded, books


def codes_of_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight-byte codes of all embeddings, with the error of each and of all that share its label."""
    encoded, books = encode_vectors(read_table(spark, tables_dir, "embeddings"), keep=("label",))
    errors = encoded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return encoded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )
