"""Mix of sources by target weights: how often every document is taken.

A document of a source is taken as often as the source's target asks, for example 1.3 times: once
for sure, and once more with probability 0.3. The probabilities are rounded dependently, by the
pivotal method: two documents meet, and one passes words to the other at random until one of
them is taken or left for good; the undecided one goes on. The expected number of copies of every
document stays as asked, and the sum of a source's words never changes on the way.

The meetings form a tree. Blocks of documents of similar length are settled side by side, and
each sends one undecided document up, so a source of any size needs few steps. What remains in the
end, one document for each length band of a source, is fitted to the rest of the target.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.words import WORD
from postlens.session import shared_dir
from postlens.sources.tables import read_table

BLOCK = 48  # documents that meet in one block, on average
NEAR = 1e-6  # words; closer to none or all than this is settled


def source_targets(sizes: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of every source, from ``sizes(source, size)``.

    Sources take the weights in turn, in code point order with null last, and share
    ``share`` times all words by weight. No target exceeds ``most`` times the source; what is over
    goes to the others by weight. This handles one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    ranked = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
    ranked = ranked.withColumn("most", F.col("source_size") * F.lit(float(most)))
    # Sources reach their limit in the order of limit by weight: find how far the shared words carry.
    by_need = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("most").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    ranked = ranked.withColumn("full", F.col("most") / F.col("weight") <= (budget - before) / after)
    left = budget - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everything)
    unit = left / F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("most")).otherwise(F.least("most", unit * F.col("weight")))
    return ranked.select("source", "source_size", target.alias("target"))


def _chance(seed: int, *keys: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1 << 30)) / float(1 << 30)


def _settled(document: Column, mass: Column) -> Column:
    return (mass <= NEAR) | (mass >= document["size"] - NEAR)


def _decided(document: Column, mass: Column) -> Column:
    return F.struct(document["doc_id"].alias("doc_id"), document["size"].alias("size"), (mass > document["size"] / 2).alias("extra"))


def _meet(state: Column, other: Column, seed: int) -> Column:
    """One meeting: the words that ``open`` gains or loses are such that no expectation changes."""
    open_ = state["open"]
    gain = F.least(open_["size"] - open_["mass"], other["mass"])
    loss = F.least(open_["mass"], other["size"] - other["mass"])
    gains = _chance(seed, open_["doc_id"], other["doc_id"]) * (gain + loss) < loss
    moved = F.when(gains, gain).otherwise(-loss)
    mine, yours = open_["mass"] + moved, other["mass"] - moved
    first_done = _settled(open_, mine)
    stays = F.when(first_done, other.withField("mass", yours)).otherwise(open_.withField("mass", mine))
    done = F.when(first_done, _decided(open_, mine)).otherwise(_decided(other, yours))
    return F.struct(stays.alias("open"), F.concat(state["done"], F.array(done)).alias("done"))


def _fit(state: Column, document: Column) -> Column:
    """Take the next shorter remaining document if that brings the words closer to the target.

    Leaving it can still be made up by all shorter ones together.
    """
    over = document["size"] - state["missing"]
    shorter = state["shorter"] - document["size"]
    take = (over <= 0) | (over < state["missing"] - shorter)
    done = F.struct(document["doc_id"].alias("doc_id"), document["size"].alias("size"), take.alias("extra"))
    missing = state["missing"] - F.when(take, document["size"]).otherwise(0)
    return F.struct(missing.cast("double").alias("missing"), shorter.alias("shorter"), F.concat(state["done"], F.array(done)).alias("done"))


def _round_up_the_tree(fractions: DataFrame, seed: int) -> DataFrame:
    """``source, doc_id, size, extra`` for ``fractions(source, doc_id, size, mass)``, 0 < mass < size."""
    nothing = F.expr("cast(array() as array<struct<doc_id: bigint, size: bigint, extra: boolean>>)")
    open_ = fractions.withColumn("band", F.floor(F.log2("size")).cast("int")).checkpoint()
    decided, level = [], 0
    while True:
        groups = open_.groupBy("source", "band").agg(F.count("*").alias("n"))
        if groups.where("n > 1").isEmpty():
            break
        blocks = groups.select(F.col("source").alias("of"), F.col("band").alias("in"), F.ceil(F.col("n") / BLOCK).alias("blocks"))
        met = open_.join(blocks, F.col("source").eqNullSafe(F.col("of")) & (F.col("band") == F.col("in")))
        block = F.pmod(F.xxhash64(F.lit(seed + level), "doc_id", "size"), "blocks")
        met = met.groupBy("source", "band", block.alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("doc_id", "size", "mass"))).alias("documents")
        )
        start = F.struct(F.col("documents")[0].alias("open"), nothing.alias("done"))
        rest = F.slice("documents", 2, F.size("documents"))
        met = met.select("source", "band", F.aggregate(rest, start, lambda s, d: _meet(s, d, seed)).alias("end")).checkpoint()
        decided.append(met.select("source", F.explode("end.done").alias("d")).select("source", "d.*"))
        open_ = met.select("source", "band", "end.open.*")
        level += 1
    last = open_.groupBy("source").agg(
        F.sort_array(F.collect_list(F.struct("size", "doc_id", "mass")), asc=False).alias("documents"),
        F.sum("mass").alias("missing"),
        F.sum("size").alias("shorter"),
    )
    start = F.struct(F.col("missing").cast("double").alias("missing"), "shorter", nothing.alias("done"))
    last = last.select("source", F.explode(F.aggregate("documents", start, _fit)["done"]).alias("d")).select("source", "d.*")
    return reduce(DataFrame.unionByName, decided, last)


def mix_sources(
    docs: DataFrame, weights: list[int], share: float = 1.5, most: float = 2.0, seed: int = 1
) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` of every row of ``docs``.

    ``size`` counts words; a null or empty text has none and no effect on the mix. Rows with the same
    ``doc_id`` are decided one by one; a null ``source`` is a source of its own. The same rows give
    the same mix again, however they are stored. Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    sizes = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).checkpoint()
    targets = source_targets(sizes, weights, share, most).checkpoint()
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = targets.select(F.col("source").alias("of"), "source_size", "target", F.floor(rate).alias("sure"), (rate - F.floor(rate)).alias("part"))
    rated = sizes.join(rates, F.col("source").eqNullSafe(F.col("of"))).withColumn("mass", F.col("part") * F.col("size"))
    undecided = (F.col("mass") > NEAR) & (F.col("mass") < F.col("size") - NEAR)
    extra = _round_up_the_tree(rated.where(undecided).select("source", "doc_id", "size", "mass"), seed)
    plain = rated.where(~undecided).select("source", "doc_id", "size", ((F.col("mass") > NEAR) & (F.col("size") > 0)).alias("extra"))
    return (
        extra.unionByName(plain)
        .join(rates, F.col("source").eqNullSafe(F.col("of")))
        .select("doc_id", "source", "size", "source_size", "target", (F.col("sure") + F.col("extra").cast("int")).cast("int").alias("copies"))
    )


def mix_by_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken of every document when the sources weigh 3, 1 and 2 in turn."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"), [3, 1, 2])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
