"""Words of whole texts as 64-bit hashes, computed for many documents at once.

A word is a maximal run of characters other than space and the control characters 9 to 13.
Texts come as Arrow batches and are worked through in chunks of bounded size, so memory
follows the chunk and the longest single text, never the batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 20
# Hashing words takes many times the room of their text, so it goes by smaller chunks.
HASHED_BYTES = 1 << 18


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the xorshift-multiply finaliser)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


@dataclass
class Chunk:
    """Some documents of a batch: the words of document i are ``bounds[i]`` to ``bounds[i + 1]``."""

    rows: pa.RecordBatch
    hashes: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return self.rows.num_rows

    def of(self, document: int) -> np.ndarray:
        return self.hashes[self.bounds[document] : self.bounds[document + 1]]


class WordHasher:
    """Hashes words by a polynomial over their bytes, for a whole buffer in a few array steps."""

    FACTOR = 0x9E3779B97F4A7C15

    def __init__(self) -> None:
        self._grow(1 << 12)  # small at first: small groups of rows come by the thousand

    def _grow(self, length: int) -> None:
        def powers(base: int) -> np.ndarray:
            table = np.full(length, base, np.uint64)
            table[0] = 1
            return np.cumprod(table, dtype=np.uint64)

        self._powers = powers(self.FACTOR)
        self._inverse = powers(pow(self.FACTOR, -1, 1 << 64))

    def positions(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end byte of every word."""
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
        edges = np.diff(inside)
        return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)

    def hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of every word; equal words have equal hashes wherever they stand."""
        found = np.empty(len(starts), np.uint64)
        at = 0
        while at < len(starts):  # piece by piece, each ending with a word
            origin = starts[at]
            stop = max(at + 1, int(np.searchsorted(ends, origin + HASHED_BYTES, "right")))
            piece = data[origin : ends[stop - 1]]
            if len(piece) >= len(self._powers):
                self._grow(max(len(piece) + 1, 2 * len(self._powers)))
            sums = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * self._powers[: len(piece)], out=sums[1:])
            first, end = starts[at:stop] - origin, ends[at:stop] - origin
            found[at:stop] = (sums[end] - sums[first]) * self._inverse[first] + (end - first).astype(np.uint64)
            at = stop
        return mix(found)


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts take about ``limit`` bytes together."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // limit
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for first, end in zip(edges[:-1], edges[1:], strict=True):
            if end > first:
                yield batch.slice(first, end - first)


def word_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", lower: bool = False
) -> Iterator[Chunk]:
    """The word hashes of every document, chunk by chunk; a null text has no words.

    ``lower`` turns A-Z into a-z first.
    """
    hasher = WordHasher()
    for rows in pieces(batches, column, HASHED_BYTES):
        texts = pc.fill_null(rows.column(column), "").cast(pa.binary()).to_pylist()
        data = np.frombuffer(b"\n".join(texts), np.uint8)
        if lower:
            data = data + np.uint8(32) * ((data >= 65) & (data <= 90))
        ends_of_texts = np.cumsum([len(text) + 1 for text in texts])
        starts, ends = hasher.positions(data)
        bounds = np.concatenate(([0], np.searchsorted(starts, ends_of_texts)))
        yield Chunk(rows, hasher.hashes(data, starts, ends), bounds)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, in order; none if there are fewer words."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for offset in range(length):
        total = total * np.uint64(0x9FB21C651E98DF25) + hashes[offset : offset + count]
    return mix(total)
