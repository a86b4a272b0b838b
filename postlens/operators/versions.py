"""Annotation under several versions of the word lists at once, over one tokenisation.

A token's row carries the results of every version side by side. Text is cut into tokens once, lemmas
are looked up once, and the tokens are brought together by post once, whatever the number of versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.tags import post_level_tag_string
from postlens.functions.text import lowercase, tokens_of
from postlens.operators.annotate import split_list, topic_string
from postlens.operators.tokens import lemmatize, lexicon_features, surface_features
from postlens.profile import Profile

SURFACE = ("negated", "is_hash", "brand", "kept", "normalized", "elongated")


def _with_surface(rows: DataFrame, profile: Profile, name: str) -> DataFrame:
    """Add a struct ``name`` of what the version sees in the word itself."""
    negated = F.coalesce(F.col("previous").isin(*profile.negators), F.lit(False)) & (F.col("word") != "#")
    found = surface_features(rows.withColumn("negated", negated), profile)
    return found.select(*rows.columns, F.struct(*SURFACE).alias(name))


def _with_final(rows: DataFrame, profile: Profile, name: str) -> DataFrame:
    """Replace the struct ``name`` by the version's final lemma, tags and topics of the token."""
    others = [column for column in rows.columns if column != name]
    found = lexicon_features(rows.select("post_id", "pos", "lemma", *others[3:], f"{name}.*"), profile)
    masks = [column for column in found.columns if column.startswith("topic_mask_")]
    return found.select(*others, F.struct("final", "tags", *masks).alias(name))


def _assembled(name: str, profile: Profile, rows: DataFrame) -> DataFrame:
    """Bring the tokens' results of one version into one struct for the post."""
    masks = [field for field in rows.schema[f"{name}_masks"].dataType.names]
    flat = rows.select("*", *[F.coalesce(F.col(f"{name}_masks")[mask], F.lit(0)).alias(mask) for mask in masks])
    text, token_tags = F.array_join(f"{name}_tokens.final", " "), F.array_join(f"{name}_tokens.tags", ",")
    tags = F.concat_ws(",", post_level_tag_string(lowercase("combined_text"), profile), F.when(token_tags != "", token_tags))
    result = F.struct(F.coalesce(text, F.lit("")).alias("processed_text"), tags.alias("tags_str"), topic_string(profile).alias("topics_str"))
    return flat.withColumn(name, result).drop(*masks, f"{name}_masks", f"{name}_tokens")


def annotate_versions(posts: DataFrame, profiles: Sequence[Profile], lemmas: DataFrame) -> DataFrame:
    """Add ``version_0``, ``version_1``, ... to every post: its ``processed_text``, ``tags``, ``tags_str`` and ``topics_str``
    under each profile, as ``annotate_posts`` gives them one by one.

    The profiles may differ in everything but their letters, which decide what a token is.
    """
    if len({profile.letters for profile in profiles}) != 1:
        raise ValueError("profiles with different letters cut texts into different tokens")
    names = [f"version_{i}" for i in range(len(profiles))]
    by_post = posts.repartition("post_id")
    words = by_post.select("post_id", tokens_of(F.col("combined_text"), profiles[0].letters).alias("words"))
    before = F.transform("words", lambda _, i: F.get(F.col("words"), i - 1))
    rows = words.select("post_id", F.posexplode(F.arrays_zip(F.col("words").alias("word"), before.alias("previous"))).alias("pos", "token"))
    rows = rows.select("post_id", "pos", "token.word", "token.previous")
    for name, profile in zip(names, profiles, strict=True):
        rows = _with_surface(rows, profile, name)
    rows = rows.drop("previous", "word")
    kept = F.greatest(*[F.col(f"{name}.kept") for name in names])
    tagged = F.greatest(*[F.col(f"{name}.is_hash") | F.col(f"{name}.brand").isNotNull() for name in names])
    rows = rows.withColumn("kept", kept).withColumn("normalized", F.coalesce(*[F.col(f"{name}.normalized") for name in names]))
    rows = lemmatize(rows.where(kept | tagged), lemmas).select("post_id", "pos", "lemma", *names)
    for name, profile in zip(names, profiles, strict=True):
        rows = _with_final(rows, profile, name)

    collected = []
    for name in names:
        masks = [field for field in rows.schema[name].dataType.names if field.startswith("topic_mask_")]
        found = F.struct("pos", F.col(f"{name}.final").alias("final"), F.col(f"{name}.tags").alias("tags"))
        collected.append(F.sort_array(F.collect_list(found)).alias(f"{name}_tokens"))
        collected.append(F.struct(*[F.bit_or(f"{name}.{mask}").alias(mask) for mask in masks]).alias(f"{name}_masks"))
    out = by_post.join(rows.groupBy("post_id").agg(*collected), "post_id", "left")
    for name, profile in zip(names, profiles, strict=True):
        out = _assembled(name, profile, out)
        out = out.withColumn(name, F.col(name).withField("tags", split_list(F.col(f"{name}.tags_str"))))
    return out
