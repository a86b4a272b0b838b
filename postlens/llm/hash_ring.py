"""Sharding on a consistent-hash ring with bounded loads.

The ring is cut into cells, and every document falls into one by its hash. Each shard stands at
many points of the ring (virtual nodes). A cell goes to the next point clockwise whose shard still
has room, so no shard gets more than its share, and a change of the number of shards moves few
documents. Only the loads of the cells, whose number is fixed, pass through the driver.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.sources.tables import read_table

CELLS = 1 << 16
ROW_BYTES = 16  # kept for every row beside its text


def ring_points(shards: int, nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the virtual nodes on the ring, ascending, and the shard of each."""
    places = [
        (int.from_bytes(hashlib.sha256(f"{shard}/{node}".encode()).digest()[:8]) % CELLS, shard)
        for shard in range(shards)
        for node in range(nodes)
    ]
    return tuple(np.array(sorted(places)).T)


def assign_cells(cells: np.ndarray, loads: np.ndarray, shards: int, nodes: int, slack: float) -> np.ndarray:
    """Shard of every cell, none above its share by more than ``slack``, as far as cells allow.

    Heavy cells choose first, so light ones fill what is left. A cell that fits nowhere goes to
    the shard with the lowest load.
    """
    places, owners = ring_points(shards, nodes)
    # Clockwise from every point, the shards in the order they are met.
    ways = np.empty((len(places), shards), np.int64)
    seen: list[int] = []
    for point in [*range(len(places)), *range(len(places))][::-1]:
        seen = [owners[point], *(s for s in seen if s != owners[point])]
        if len(seen) == shards:
            ways[point] = seen
    room = np.full(shards, loads.sum() / shards * (1 + slack))
    chosen = np.empty(len(cells), np.int64)
    start = np.searchsorted(places, cells) % len(places)
    for i in np.lexsort((cells, -loads)):
        way = ways[start[i]]
        fits = room[way] >= loads[i]
        chosen[i] = way[fits.argmax()] if fits.any() else room.argmax()
        room[chosen[i]] -= loads[i]
    return chosen


def shard_documents(docs: DataFrame, shards: int, nodes: int = 64, slack: float = 0.0001) -> DataFrame:
    """Add ``size``, ``text_crc32``, ``shard`` and ``slot`` to every row of ``docs``.

    ``size`` is the text's length in bytes plus a fixed part for the row. ``slot`` numbers the rows
    of a shard from 0 without gaps. A null text counts as empty. Rows with the same ``doc_id`` and
    text share a cell and follow each other; those without ``doc_id`` are spread by their text.
    Columns of ``docs`` with the names of the new ones are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.withColumns(
        {"size": (F.octet_length(text) + ROW_BYTES).cast("long"), "text_crc32": F.crc32(text)}
    ).withColumn("_cell", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(CELLS)).cast("int"))
    loads = rows.groupBy("_cell").agg(F.sum("size").alias("load"), F.count("*").alias("n")).toPandas().sort_values("_cell")
    loads["shard"] = assign_cells(loads._cell.to_numpy(), loads.load.to_numpy(), shards, nodes, slack) if len(loads) else []
    loads["first"] = loads.groupby("shard").n.cumsum() - loads.n
    table = [tuple(map(int, row)) for row in loads[["_cell", "shard", "first"]].itertuples(index=False)]
    homes = F.broadcast(docs.sparkSession.createDataFrame(table, "_cell int, shard int, _first long"))  # a row per cell
    place = F.row_number().over(Window.partitionBy("_cell").orderBy("doc_id", "text_crc32")) - 1
    rows = rows.drop("shard", "slot").withColumn("_place", place).join(homes, "_cell")
    return rows.withColumn("slot", F.col("_first") + F.col("_place")).drop("_cell", "_first", "_place")


def shards_of_equal_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in forty shards of nearly equal size."""
    placed = shard_documents(read_table(spark, tables_dir, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
