"""The trie of conversation prefixes: which conversations begin alike, and what storing that once saves.

Every conversation passes one node for each number of its turns, from the root without turns. A node
is known by a digest of its turns, so no text moves. Most nodes belong to one conversation only. A
count-min sketch of the digests finds them: it never counts too few, so an estimate of one is proof.
Such tails are written where they are. Only prefixes that may be shared are shuffled and grouped.

Each node belongs to its smallest member, and so do all nodes below it on that member's way. From its
first own node on, a conversation adds to the trie; before it, it repeats others. Sums over subtrees
are therefore plain sums over members, however deep the trie is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import shared_dir

# Counters in each of the sketch's two rows. Only "once" or "more" is kept of a count, so a row takes 4 MB.
CELLS = 1 << 25
# Nodes with more than this part of all children are looked up in a broadcast table, of as many rows at most.
HOT_SHARE = 10_000
NODE = ("a", "b")
PARENT = ("parent_a", "parent_b")


def _passed_nodes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for each conversation and node it passes: digests, depth and bytes, but no text."""
    text, role = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("text", "role"))
    said = turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("said"), "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(text, F.lit(1), role).alias("y"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    ids = said.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select("conv_id"))
    none = [F.lit(0).alias("said"), F.lit(None).alias("turn"), *(F.lit(0).cast("long").alias(name) for name in ("x", "y", "bytes"))]
    rows = said.unionByName(ids.distinct().select("conv_id", *none))

    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("said", F.col("turn").asc_nulls_first(), "x", "y")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("depth", (F.row_number().over(order) - 1).cast("long"))
    # A turn counts with its place, so the exclusive or of the first turns stands for their sequence.
    placed = [F.when(F.col("depth") > 0, F.xxhash64("depth", *pair)).otherwise(0) for pair in (("x", "y"), ("y", "x"))]
    rows = rows.withColumns({"x": placed[0], "y": placed[1]})
    rows = rows.select(
        "conv_id", "depth", F.bit_xor("x").over(so_far).alias("a"), F.bit_xor("y").over(so_far).alias("b"), "x", "y",
        (F.sum("bytes").over(so_far) - F.col("bytes")).alias("before"),
        F.sum("bytes").over(whole).alias("total"), F.max("depth").over(whole).alias("length"),
    )
    parents = [F.col(node).bitwiseXOR(F.col(own)).alias(parent) for node, own, parent in zip(NODE, "xy", PARENT, strict=True)]
    return rows.select("conv_id", "depth", *NODE, *parents, "before", "total", "length")


def _cell(row: int, node: tuple[str, str]):
    return F.pmod(F.xxhash64(F.lit(row), *node), F.lit(CELLS))


def _with_estimates(rows: DataFrame) -> DataFrame:
    """Add ``shared`` and ``parent_shared``: false where the sketch proves that only one conversation passes the node."""
    for row in (0, 1):
        often = rows.groupBy(_cell(row, NODE).alias("cell")).agg(F.count("*").alias("n")).where("n > 1")
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("cell") % 64).cast("int"))
        marks = F.broadcast(often.groupBy(F.shiftright("cell", 6).alias("word")).agg(F.bit_or(bit).alias("marks")))  # at most CELLS / 64 rows
        for name, node in (("shared", NODE), ("parent_shared", PARENT)):
            cell = _cell(row, node)
            rows = rows.join(marks, F.shiftright(cell, 6) == F.col("word"), "left").drop("word")
            marked = F.coalesce(F.getbit("marks", cell % 64) == 1, F.lit(False))
            rows = rows.withColumn(name, marked & F.col(name) if row else marked).drop("marks")
    return rows


def _join_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of each node as text, in pieces; rows come sorted by node and id."""
    for batch in batches:
        if batch.num_rows:
            table = pa.table({name: batch.column(name) for name in (*NODE, "conv_id")})
            table = table.append_column("text", pc.cast(table["conv_id"], pa.string()))
            pieces = table.group_by(list(NODE), use_threads=False).aggregate([("conv_id", "min"), ("text", "list")])
            ids = pc.binary_join(pieces["text_list"].combine_chunks(), ",")
            yield pa.RecordBatch.from_arrays([*(pieces[name].combine_chunks() for name in (*NODE, "conv_id_min")), ids], [*NODE, "first", "ids"])


def _hash_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined ids of each node; pieces come sorted by node and first id, and are held one at a time."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(name) for name in (*NODE, "ids")), strict=True):
            if (a, b) == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.as_buffer())
        if done:
            yield _hashed(done)
    if node:
        yield _hashed([(*node, digest.hexdigest())])


def _hashed(rows: list[tuple]) -> pa.RecordBatch:
    a, b, texts = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array([x.as_py() for x in a]), pa.array([x.as_py() for x in b]), pa.array(texts)], [*NODE, "ends"])


def _ends(shared: DataFrame) -> DataFrame:
    """Hash of the ids of the conversations that end at each node, whatever their number."""
    ids = shared.where("depth = length").select(*NODE, "conv_id")
    order = [*NODE, "conv_id"]
    pieces = ids.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_join_ids, "a long, b long, first long, ids string")
    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(_hash_ids, "a long, b long, ends string")


def _with_parents(nodes: DataFrame, shared_nodes: DataFrame, hot: int) -> DataFrame:
    """Add the smallest member of the parent to nodes whose parent is shared; parents of many nodes are broadcast."""
    parents = shared_nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    often = F.broadcast(parents.where(F.col("n_children") > hot).drop("n_children"))  # at most HOT_SHARE rows
    near = nodes.join(often, list(PARENT), "left")
    rest = near.where("parent_conv_id is null").drop("parent_conv_id")
    rest = rest.join(parents.where(F.col("n_children") <= hot).drop("n_children"), list(PARENT))
    return near.where("parent_conv_id is not null").unionByName(rest)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of ``turns(conv_id, turn, role, text)``.

    Turns go by ``turn``, null first; those with the same number go by a hash of their content. A null role or
    text is empty. ``conversations(conv_id)`` may name conversations without turns, which pass the root alone. Rows
    without ``conv_id`` are left out, and without any conversation there is no node. Other columns are ignored.

    Returns for each node: ``conv_id``, its smallest member; ``depth``, its number of turns; ``parent_conv_id``,
    null for the root; ``n_convs``, its members; ``n_children``; ``n_leaves``, the nodes without children
    in its subtree, itself included; ``saved_tokens``, the text bytes in its subtree that members after the first
    repeat; and ``ends_sha256``, of the ids of the members that end there, ascending and joined by commas.
    """
    shared_dir(turns.sparkSession)
    rows = _passed_nodes(turns, conversations).checkpoint()
    rows = _with_estimates(rows).checkpoint()
    shared, alone = rows.where("shared"), rows.where("not shared")

    first = F.min(F.struct("conv_id", "depth", "before", "length")).alias("first")
    owners = shared.groupBy(*NODE).agg(first, F.max("length").alias("longest")).select("first.*", "longest")
    heads = alone.where("parent_shared or depth = 0").select("conv_id", "depth", "before", F.lit(1).alias("leaf"))
    owned = heads.unionByName(
        owners.select("conv_id", "depth", "before", F.when(F.greatest("length", "longest") == F.col("depth"), 1).otherwise(0).alias("leaf"))
    )
    owned = owned.groupBy(F.col("conv_id").alias("owner")).agg(F.min(F.struct("depth", "before")).alias("own"), F.max("leaf").alias("leaf"))

    members = shared.join(owned, F.col("conv_id") == F.col("owner"), "left")
    repeated = F.coalesce("own.before", "total") - F.col("before")
    continues = (F.col("depth") < F.col("length")) & (F.col("depth") + 1 >= F.col("own.depth"))
    nodes = members.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.count_if(continues).alias("n_children"), F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"),
        F.sum(F.greatest(repeated, F.lit(0))).alias("saved_tokens"),
        *(F.min(name).alias(name) for name in PARENT), F.max("parent_shared").alias("parent_shared"),
    )
    nodes = nodes.join(_ends(shared), list(NODE), "left").checkpoint()

    ends = F.when(F.col("depth") == F.col("length"), F.col("conv_id").cast("string"))
    single = alone.select(
        "conv_id", "depth", F.lit(1).cast("long").alias("n_convs"), (F.col("depth") < F.col("length")).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"), F.sha2(ends, 256).alias("ends"), *PARENT, "parent_shared",
    )
    found = nodes.drop(*NODE).unionByName(single)
    below = (F.col("depth") > 0) & F.col("parent_shared")
    alike = found.where(~below).withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    trie = alike.unionByName(_with_parents(found.where(below), nodes, rows.count() // HOT_SHARE))
    return trie.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
