"""Post annotation: lemmatised text, ordered tags with repeats, topics and topic flags.

``annotate_posts`` is the whole text stage.  Its plan is:

1. hash-partition the posts on ``post_id``, once for their tokens and once for the result;
2. cut tokens, explode, join the lemma table (broadcast when small), derive token tags;
3. regroup tokens per post; the rows are already partitioned on ``post_id``, so this
   aggregation and the join back to the posts run without another exchange;
4. prepend the post-level tags and widen topics into flags.

Posts whose text yields no token keep empty annotations, and repeated records are
annotated separately under their own ``post_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.tags import post_level_tag_string
from postlens.functions.text import lowercase
from postlens.operators.tokens import TOPICS_PER_MASK, parse_heads, token_features
from postlens.profile import Profile
from postlens.session import checkpoint_partitioned

EMPTY_STRINGS = "array<string>"


def assemble_tokens(features: DataFrame) -> DataFrame:
    """Regroup token rows per post.

    Returns ``post_id, processed_text, n_lemmas, token_tags, topic_mask_0, ...``: the final
    lemmas joined by single spaces in token order, their number, the token tags joined by
    commas in token order with repeats (null when none), and the OR of the token topic
    masks.  The aggregation needs no exchange when the tokens keep the post partitioning
    of their input.
    """
    masks = [c for c in features.columns if c.startswith("topic_mask_")]
    grouped = features.groupBy("post_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "final", "tags"))).alias("toks"),
        F.count("final").cast("int").alias("n_lemmas"),
        *[F.bit_or(mask).alias(mask) for mask in masks],
    )
    toks = F.col("toks")
    token_tags = F.array_join(F.transform(toks, lambda t: t["tags"]), ",")
    return grouped.select(
        "post_id",
        F.array_join(F.transform(toks, lambda t: t["final"]), " ").alias("processed_text"),
        "n_lemmas",
        F.when(token_tags != "", token_tags).alias("token_tags"),
        *masks,
    )


def topic_string(profile: Profile):
    """Names of the topics whose bit is set in the topic masks, in topic order, joined by commas."""

    def is_set(i: int):
        mask = F.col(f"topic_mask_{i // TOPICS_PER_MASK}")
        return mask.bitwiseAND(F.lit(1 << i % TOPICS_PER_MASK)) != 0

    return F.concat_ws(",", *[F.when(is_set(i), F.lit(t)) for i, t in enumerate(profile.topics)])


def split_list(joined):
    """A comma-joined list back as an array; the empty string gives an empty array."""
    return F.when(joined == "", F.array().cast(EMPTY_STRINGS)).otherwise(F.split(joined, ","))


def topic_flags(df: DataFrame, profile: Profile, topics_col: str = "topics") -> DataFrame:
    """One int column per configured topic: 1 when the post's topic list holds it, else 0."""
    return df.withColumns(
        {t: F.coalesce(F.array_contains(F.col(topics_col), F.lit(t)), F.lit(False)).cast("int") for t in profile.topics}
    )


def annotate_posts(
    posts: DataFrame,
    profile: Profile,
    lemmas: DataFrame,
    text_col: str = "combined_text",
    parse: DataFrame | None = None,
    materialize: bool = False,
) -> DataFrame:
    """Add ``processed_text, n_lemmas, tags, topics, tags_str, topics_str`` to every post.

    ``posts`` needs a unique, non-null ``post_id`` and the text column.  With ``parse``
    (``negation_parse`` rows) negation follows the supplied dependency heads; otherwise a
    negator negates the next token when it is a word.

    With ``materialize`` the post-partitioned posts are checkpointed in the shared
    checkpoint folder: the text is shuffled once, both the token branch and the join back
    read the stored partitions with their known partitioning, and a lost executor
    re-reads them instead of recomputing the scan and the shuffle.  Without it, the default,
    the text is exchanged twice and nothing is left in the checkpoint folder.
    """
    if materialize:
        by_post = checkpoint_partitioned(posts, "post_id")
    else:
        by_post = posts.repartition("post_id")
    heads = parse_heads(parse) if parse is not None else None
    features = token_features(
        by_post.select("post_id", text_col),
        profile,
        lemmas,
        text_col=text_col,
        heads=heads,
    )
    ann = assemble_tokens(features)
    base = by_post.withColumn("_lowered", lowercase(F.col(text_col))).withColumn(
        "_post_tags", post_level_tag_string(F.col("_lowered"), profile)
    )
    out = base.join(ann, "post_id", "left")
    out = (
        out.withColumn("processed_text", F.coalesce(F.col("processed_text"), F.lit("")))
        .withColumn("n_lemmas", F.coalesce(F.col("n_lemmas"), F.lit(0)))
        .withColumn("tags_str", F.concat_ws(",", F.col("_post_tags"), F.col("token_tags")))
        .withColumn("topics_str", topic_string(profile))
        .withColumn("tags", split_list(F.col("tags_str")))
        .withColumn("topics", split_list(F.col("topics_str")))
        .drop("_lowered", "_post_tags", "token_tags", *[c for c in ann.columns if c.startswith("topic_mask_")])
    )
    return out
