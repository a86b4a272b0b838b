"""Bounded, repeatable samples of labelled rows to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """Fold 0 to ``folds - 1`` of a row, from the CRC-32 of its key written as text."""
    return F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))), F.lit(folds))


def bounded_sample(rows: DataFrame, key: str, size: int, label: str | None = None) -> DataFrame:
    """About ``size`` rows of each ``label`` (of all rows without one), or all if there are fewer.

    A row is chosen by the hash of its key, so reruns choose the same rows.
    """
    by = [F.col(label)] if label else [F.lit(0)]
    counts = rows.groupBy(*[c.alias("of") for c in by]).agg(F.count("*").alias("available"))
    draw = F.pmod(F.xxhash64(key), F.lit(1_000_003)) / 1_000_003
    return (
        rows.join(F.broadcast(counts), by[0] == F.col("of"))
        .where(draw * F.col("available") < size)
        .drop("of", "available")
    )
