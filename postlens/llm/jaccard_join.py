"""Near-duplicate documents by the Jaccard similarity of their word shingles, without loss.

The join finds every pair of documents whose shingle sets overlap by at least a threshold:

1. *Equal sets* count as one document from the start.
2. *Rare shingles*. With all shingles in one fixed order, two similar sets share one of their first ones: the
   first fifth and one more at 80%. The order puts those first that occur once, then those that are rare in
   the corpus, so a passage that many texts quote brings few of them together. Most documents share none
   of their rarest shingles with any other and are done; the rest falls into groups. The counts are exact,
   so this step rules out as many documents of a large corpus as of a small one.
3. *Signatures* (PartEnum). Sets are put into bands of similar size. Within a band, two
   similar sets differ in at most ``k`` shingles. The range of shingle hashes is cut into
   parts, three to a section; with more than ``k / 2`` sections, some section holds at most
   one difference, so two of its three parts are equal in both sets. Every pair of parts of
   every section is therefore one signature, and similar sets share at least one. Documents of
   a group stay together only if signatures chain them.
4. *Check*. The documents of a group are compared exactly, inside tasks. Only the links that
   join two classes leave a task, never all pairs. A large group is cut into blocks, and every
   pair of blocks is one task, so no task grows with the group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.components import connected_components
from postlens.llm.words import mix, runs, word_chunks
from postlens.session import new_work_dir, shared_dir
from postlens.sources.tables import read_table

# A task compares at most about two blocks; a block has about so many shingles or documents.
BLOCK_SHINGLES = 1_500_000
BLOCK_DOCUMENTS = 3_000
# Shingles are counted in so many slabs at least, and go there from so many documents or shingles at a time.
LEAST_SLABS = 1024
CHUNK_SHINGLES = 1 << 19
CHUNK_DOCUMENTS = 1 << 16
# Shingles that more sets hold count as equally frequent.
MOST_COUNTED = (1 << 16) - 1


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``length`` words; a shorter text is one shingle."""
    if not len(words):
        return np.empty(0, np.uint64)
    if len(words) < length:
        return runs(words, len(words)) ^ np.uint64(len(words))
    return np.unique(runs(words, length))


def size_band(size: int, percent: int) -> int:
    """Number of the band a set size belongs to; similar sets are in the same or the next band."""
    band, low = 0, 1
    while (high := low * 100 // percent) < size:
        band, low = band + 1, high + 1
    return band


def band_end(band: int, percent: int) -> int:
    """Largest set size in a band."""
    low = 1
    for _ in range(band):
        low = low * 100 // percent + 1
    return low * 100 // percent


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one set, for its own band and the next one."""
    sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix(shingles), out=sums[1:])
    own, found = size_band(len(shingles), percent), []
    for band in (own, own + 1):
        differences = 2 * band_end(band, percent) * (100 - percent) // (100 + percent)
        if not differences:  # similar means equal here
            found.append(mix(sums[-1:] + np.uint64(band)))
            continue
        # Parts with hardly any shingle are alike in unrelated documents. With twice ``spare`` sections
        # more than needed, each set may leave out its ``spare`` emptiest: one that counts is in both.
        needed = differences // 2 + 1
        spare = 1 + needed // 20
        sections = needed + 2 * spare
        edges = (np.arange(1, 3 * sections, dtype=np.float64) * (2.0**64 / (3 * sections))).astype(np.uint64)
        at = np.concatenate(([0], np.searchsorted(shingles, edges), [len(shingles)]))
        parts = (sums[at[1:]] - sums[at[:-1]]).reshape(sections, 3)
        counts = np.diff(at).reshape(sections, 3)
        names = np.arange(sections, dtype=np.uint64) * np.uint64(3) + np.uint64(band << 40)
        fullest = np.argsort(-(counts.sum(axis=1) - counts.max(axis=1)), kind="stable")[:-spare]
        for k, (first, second) in enumerate(((0, 1), (0, 2), (1, 2))):
            pair = mix(parts[:, first] + names + np.uint64(k)) + parts[:, second]
            found.append(mix(pair[fullest]))
    return np.concatenate(found)


SPREAD = "slab int, chunk long, docs binary, low binary, place binary, n binary"
SEEN = "doc_id long, n_shingles long, set_key binary, key long"


def _table(schema: str, **columns: pa.Array) -> pa.Table:
    """Rows of the columns of ``schema``, null where not given."""
    length = len(next(iter(columns.values())))
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [column.split() for column in schema.split(", ")]
    return pa.table([columns[name].cast(types[kind]) if name in columns else pa.nulls(length, types[kind]) for name, kind in fields], [name for name, _ in fields])


def _cut(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The bytes of each run of values, from one start to the next."""
    ends = np.append(starts, len(values))[1:]
    return pa.array([values[i:j].tobytes() for i, j in zip(starts, ends, strict=True)], pa.binary())


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _spread_task(length: int, slabs: int):
    """Cut the sets of many documents at a time into slabs of the range of hashes.

    A row holds what one slab gets from one *chunk* of documents: the low half of each hash and the place of its
    document in the chunk. One further row holds id, size and key of every document of the chunk.
    """

    def rows(chunk: int, ids: list[int], sets: list[np.ndarray]) -> pa.Table:
        sizes, shingles = [len(s) for s in sets], np.concatenate(sets)
        keys = [(int(mix(s).sum(dtype=np.uint64)), int(np.bitwise_xor.reduce(s))) if len(s) else (0, 0) for s in sets]
        docs = np.column_stack([np.array(ids, np.int64), np.array(sizes, np.int64), np.array(keys, np.uint64).view(np.int64)])
        whole = _table(SPREAD, slab=pa.array([chunk % slabs]), chunk=pa.array([chunk]), docs=pa.array([docs.tobytes()]))
        slab = ((shingles >> np.uint64(32)) % np.uint64(slabs)).astype(np.int32)
        order = np.argsort(slab, kind="stable")
        found, starts = np.unique(slab[order], return_index=True)
        if not len(found):
            return whole
        low, place = shingles.astype(np.uint32)[order], np.repeat(np.arange(len(sets), dtype=np.uint16), sizes)[order]
        cut = _table(SPREAD, slab=pa.array(found), chunk=pa.array(np.full(len(found), chunk)), low=_cut(low, starts), place=_cut(place, starts))
        return pa.concat_tables([whole, cut])

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, held, ids, sets = TaskContext.get().partitionId() << 32, 0, [], []
        for words in word_chunks(batches, lower=True):
            for i, doc_id in enumerate(words.rows.column("doc_id").to_pylist()):
                ids.append(doc_id)
                sets.append(shingle_set(words.of(i), length))
                held += len(sets[-1])
                if held >= CHUNK_SHINGLES or len(sets) == CHUNK_DOCUMENTS:
                    yield from rows(chunk, ids, sets).to_batches()
                    chunk, held, ids, sets = chunk + 1, 0, [], []
        if sets:
            yield from rows(chunk, ids, sets).to_batches()

    return spread


def _recurring(slab: pa.Table) -> pa.Table:
    """The shingles of a slab that several sets hold, each with the number of those sets."""
    whole, cut = slab.filter(pc.is_valid(slab["docs"])), slab.filter(pc.is_valid(slab["low"]))
    if not len(cut):
        return whole
    low, place = _joined(cut["low"], np.uint32), _joined(cut["place"], np.uint16)
    _, at, n = np.unique(low, return_inverse=True, return_counts=True)
    n = np.minimum(n, MOST_COUNTED).astype(np.uint16)[at]
    rows = np.repeat(np.arange(len(cut)), pc.binary_length(cut["low"]).to_numpy() // 4)[n > 1]
    left, starts = np.unique(rows, return_index=True)
    low, place, n = (_cut(values[n > 1], starts) for values in (low, place, n))
    cut = cut.take(pa.array(left))
    return pa.concat_tables([whole, _table(SPREAD, slab=cut["slab"], chunk=cut["chunk"], low=low, place=place, n=n)])


def _rarest_task(percent: int):
    """Size and key of every set of a chunk, and its rarest shingles as far as other sets hold them.

    The rarest are so many that every similar set has one of them among its own.
    """

    def rarest(chunk: pa.Table) -> pa.Table:
        docs = _joined(chunk["docs"].drop_null(), np.int64).reshape(-1, 4)
        ids, sizes = docs[:, 0], docs[:, 1]
        seen = _table(SEEN, doc_id=pa.array(ids), n_shingles=pa.array(sizes), set_key=pa.array([key.tobytes() for key in docs[:, 2:]], pa.binary()))
        cut = chunk.filter(pc.is_valid(chunk["low"]))
        place, n = _joined(cut["place"], np.uint16), _joined(cut["n"], np.uint16)
        high = np.repeat(cut["slab"].to_numpy().astype(np.int64), pc.binary_length(cut["low"]).to_numpy() // 4)
        keys = (high << 32) + _joined(cut["low"], np.uint32)
        # Shingles that no other set holds come first, and need no row.
        wanted = sizes * (100 - percent) // 100 + 1 - (sizes - np.bincount(place, minlength=len(docs)))
        unsure = wanted[place] > 0
        place, n, keys = place[unsure], n[unsure], keys[unsure]
        order = np.lexsort((keys, n, place))
        place, keys = place[order], keys[order]
        first = np.arange(len(place)) - np.searchsorted(place, place) < wanted[place]
        return pa.concat_tables([seen, _table(SEEN, doc_id=pa.array(ids[place[first]]), key=pa.array(keys[first]))])

    return rarest


def _seen(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Size and key of every document's set, and a row for each of its rarest shingles that others hold: ``SEEN``.

    Every shingle is counted exactly. It moves once, in about six bytes; only those that recur go back to their documents.
    """
    slabs = max(LEAST_SLABS, 4 * docs.rdd.getNumPartitions())
    recurring = docs.mapInArrow(_spread_task(length, slabs), SPREAD).groupBy("slab").applyInArrow(_recurring, SPREAD)
    return recurring.groupBy("chunk").applyInArrow(_rarest_task(percent), SEEN)


def _keys_task(length: int, keys_of: Callable[[np.ndarray], np.ndarray]):
    """One row for each key that ``keys_of`` gives for a document's set, mixed with its ``group`` if it has one."""

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in word_chunks(batches, lower=True):
            sets = (shingle_set(chunk.of(i), length) for i in range(len(chunk)))
            found = [keys_of(s) if len(s) else s for s in sets]
            sizes, rows = [len(s) for s in found], np.concatenate(found)
            if "group" in chunk.rows.schema.names:
                rows = mix(rows ^ mix(np.repeat(chunk.rows.column("group").to_numpy().astype(np.uint64), sizes)))
            ids = np.repeat(chunk.rows.column("doc_id").to_numpy(), sizes)
            yield pa.RecordBatch.from_arrays([pa.array(rows.view(np.int64)), pa.array(ids)], ["key", "doc_id"])

    return keys


def _chain(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link every document to the first one with the same key; rows come sorted by both.

    The first and last key of a task may go on in others, so they are told with their first document.
    """
    last, head, ends = None, None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, ids = batch.column("key").to_numpy(), batch.column("doc_id").to_numpy()
        new = np.concatenate(([keys[0] != last], keys[1:] != keys[:-1]))
        firsts = np.maximum.accumulate(np.where(new, np.arange(len(keys)), -1))
        heads = np.where(firsts >= 0, ids[firsts], head if head is not None else 0)
        if last is None:
            ends.append((heads[0], keys[0]))
        last, head = keys[-1], heads[-1]
        linked = heads != ids
        pairs = np.unique(np.stack([ids[linked], heads[linked]]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1]), pa.nulls(pairs.shape[1], pa.int64())], ["a", "b", "key"])
    if last is not None:
        heads, keys = (pa.array(column, pa.int64()) for column in zip(*ends, (head, last), strict=True))
        yield pa.RecordBatch.from_arrays([heads, heads, keys], ["a", "b", "key"])


def _groups(keyed: DataFrame) -> DataFrame:
    """Documents chained together by equal keys: ``doc_id, group``. Those that share no key are left out.

    The rows are cut into even ranges, so a key of many documents is spread over several tasks.
    """
    folder = new_work_dir(keyed.sparkSession, "keys")
    keyed.write.parquet(folder)
    ordered = keyed.sparkSession.read.schema(keyed.schema).parquet(folder)
    ordered = ordered.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
    chained = ordered.mapInArrow(_chain, "a long, b long, key long").checkpoint()
    across = chained.where("key is not null").select("a", F.min("a").over(Window.partitionBy("key")).alias("b"))  # two rows for each task
    return connected_components(chained.where("key is null").select("a", "b").unionByName(across)).toDF("doc_id", "group")


def link_classes(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the classes of similar sets, at most one fewer than there are sets.

    One set at a time is compared with all that remain and is then done with. Sets are compared
    only if they share one of their rarest shingles, as similar ones must, so a passage that all
    have in common costs nothing. Only pairs across classes can add a link, so the work ends when
    all remaining sets are in one class: near copies take a few steps. Empty sets link with nothing.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    owners = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    _, ids, holders = np.unique(np.concatenate([*sets, np.empty(0, np.uint64)]), return_inverse=True, return_counts=True)
    rarity = np.empty(len(holders), np.int32)
    rarity[np.argsort(holders, kind="stable")] = np.arange(len(holders))
    ids = rarity[ids]
    ids = ids[np.lexsort((ids, owners))]  # the rarest shingles of each set first
    rare = np.arange(len(ids)) - starts[owners] <= sizes[owners] * (100 - percent) // 100
    order = np.argsort(ids[rare], kind="stable")
    rare_ids, rare_owners = ids[rare][order], owners[rare][order]
    rare_counts = np.bincount(owners[rare], minlength=len(sets))

    parent, left, links = np.arange(len(sets)), sizes > 0, []
    marked = np.zeros(len(holders), bool)
    while True:
        rest = np.flatnonzero(left)
        outside = rest[parent[rest] != np.argmax(np.bincount(parent[rest], minlength=1))]
        if not len(outside):
            return links
        one = outside[0]
        left[one] = False
        own = ids[starts[one] : starts[one + 1]]
        first, last = (np.searchsorted(rare_ids, own[: rare_counts[one]], side) for side in ("left", "right"))
        near = np.zeros(len(sets), bool)
        near[rare_owners[_ranges(first, last)]] = True
        near &= left & (parent != parent[one])
        near &= 100 * np.minimum(sizes, sizes[one]) >= percent * np.maximum(sizes, sizes[one])
        others = np.flatnonzero(near)
        if not len(others):
            continue
        marked[own] = True
        theirs = marked[ids[_ranges(starts[others], starts[others + 1])]]
        shared = np.add.reduceat(theirs, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
        marked[own] = False
        similar = others[100 * shared >= percent * (sizes[others] + sizes[one] - shared)]
        for root, at in zip(*np.unique(parent[similar], return_index=True), strict=True):
            links.append((int(one), int(similar[at])))
            parent[parent == root] = parent[one]


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers from each ``first`` up to its ``last``, end exclusive, one range after another."""
    lengths = last - first
    return np.arange(lengths.sum()) + np.repeat(first - np.cumsum(lengths) + lengths, lengths)


def _likely_among(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is in ``wanted``, with few others, without moving ``docs``.

    The ids are marked in a map of 2**26 bits, held in at most 2**20 rows whatever their number.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 26))
    cell, mark = F.shiftright(bit, 6).alias("cell"), F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    marks = wanted.select(cell, mark.alias("mark")).groupBy("cell").agg(F.bit_or("mark").alias("marks"))
    held = docs.withColumn("cell", cell).withColumn("mark", mark).join(F.broadcast(marks), "cell")
    return held.where(F.col("marks").bitwiseAND(F.col("mark")) != 0).select(docs.columns)


def _compare_task(length: int, percent: int):
    def compare(group: pa.Table) -> pa.Table:
        ids, sets = [], []
        for chunk in word_chunks(group.select(["doc_id", "text"]).to_batches(), lower=True):
            ids += chunk.rows.column("doc_id").to_pylist()
            sets += [shingle_set(chunk.of(i), length) for i in range(len(chunk))]
        links = link_classes(sets, percent)
        pairs = [[ids[pair[end]] for pair in links] for end in (0, 1)]
        return pa.table([pa.array(side, pa.int64()) for side in pairs], ["a", "b"])

    return compare


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Class of every document under links of ``percent`` Jaccard similarity of ``words``-word shingles.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    distinct ``doc_id`` set: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    reachable through links. A text without words (null, empty, only spaces) has no shingles and
    is alone. A text shorter than a shingle is one shingle. A row without ``doc_id`` is left
    out; rows repeating a ``doc_id`` with the same shingles count once.
    """
    shared_dir(docs.sparkSession)
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    seen = _seen(docs, words, percent).checkpoint()
    sets = seen.where("key is null").select("doc_id", "n_shingles", "set_key")
    filled = sets.where("n_shingles > 0")
    leaders = filled.groupBy("set_key").agg(F.min("doc_id").alias("leader"))
    members = filled.join(leaders, "set_key").select("doc_id", "leader", "n_shingles").distinct().checkpoint()
    weights = members.where("doc_id = leader").select("doc_id", "n_shingles")

    rare = seen.where("key is not null").select("key", "doc_id")
    near = weights.join(_groups(rare.join(weights, "doc_id", "left_semi")), "doc_id").checkpoint()
    texts = _likely_among(docs, near).join(near, "doc_id").checkpoint()
    signed = texts.mapInArrow(_keys_task(words, lambda s: signatures(s, percent)), "key long, doc_id long")
    texts = texts.drop("group").join(_groups(signed), "doc_id")

    blocks = texts.groupBy("group").agg(
        F.greatest(
            F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_DOCUMENTS)
        ).cast("int").alias("blocks")
    )
    placed = (
        texts.join(blocks, "group")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc_id", "text", "group", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    )
    links = placed.groupBy("group", "i", "j").applyInArrow(_compare_task(words, percent), "a long, b long")
    classes = connected_components(links).toDF("leader", "component")
    # The smallest leader of a class is its smallest document, as a leader is the smallest of its set.
    joined = members.join(classes, "leader", "left").select(
        "doc_id", F.coalesce("component", "leader").alias("component_id")
    ).groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    return (
        sets.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
        .join(joined, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class under 85% similarity of four-word shingles."""
    return similar_documents(read_table(spark, tables_dir, "documents"), words=4, percent=85)
