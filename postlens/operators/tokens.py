"""Token-level operators: tokenise, negation scope, hashtags, brands, stop words,
elongation, lemmas, negation marking, slang, profanity and topic keywords.

Two representations are used, chosen by what each step needs:

* **token arrays** (``with_token_arrays``): one array column per post holding its
  tokens and per-token negation flags.  Everything that needs only the profile (hash
  signs, brand aliases, negation by rule or by parse) is computed here without any
  shuffle.
* **token rows** (``token_features``): the arrays exploded into one row per token, so
  the lemma table can be *joined* rather than shipped to every task as a map.  The
  join fits the table's size.  Rows keep the post partitioning of their input, so regrouping them per
  post (``postlens.operators.annotate``) needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import collapse_elongation, tokens_of
from postlens.profile import Profile

# Topics are carried as bits of longs, so many in each.
TOPICS_PER_MASK = 62


def string_map(pairs) -> Column | None:
    """A literal ``map<string,string>`` of the pairs, or None when there are none."""
    pairs = list(pairs)
    if not pairs:
        return None
    return F.create_map(*[F.lit(x) for kv in pairs for x in kv])


def parse_heads(parse: DataFrame) -> DataFrame:
    """Distinct syntactic heads of negators per post: ``(post_id, neg_heads array<int>)``.

    Reads ``negation_parse (row_id, token_pos, head_pos)``; repeated rows and negators
    sharing a head collapse.  The result is hash-partitioned on ``post_id``.
    """
    return (
        parse.select(F.col("row_id").alias("post_id"), F.col("head_pos").cast("int").alias("head_pos"))
        .groupBy("post_id")
        .agg(F.collect_set("head_pos").alias("neg_heads"))
    )


def with_token_arrays(
    posts: DataFrame,
    profile: Profile,
    text_col: str = "combined_text",
    heads: DataFrame | None = None,
) -> DataFrame:
    """Add ``tokens`` and per-token negation flags to each post.

    * ``tokens``: ``#`` signs and maximal letter runs of the cleaned text, in order.
    * ``neg_rule``: token i is negated when token i-1 is a negator and token i is a word.
    * ``neg_parse`` (only with ``heads``): token i is negated when i is the syntactic head
      of a negator and token i is a word.  Posts without parse rows negate nothing.
    """
    negators = list(profile.negators)
    out = posts.withColumn("tokens", tokens_of(F.col(text_col), profile.letters))
    toks = F.col("tokens")
    if negators:
        out = out.withColumn(
            "neg_rule",
            F.transform(
                toks,
                lambda w, i: F.coalesce(F.get(toks, i - 1).isin(*negators), F.lit(False)) & (w != F.lit("#")),
            ),
        )
    else:
        out = out.withColumn("neg_rule", F.transform(toks, lambda w: F.lit(False)))
    if heads is not None:
        out = out.join(heads, "post_id", "left").withColumn(
            "neg_parse",
            F.transform(
                toks,
                lambda w, i: F.coalesce(F.array_contains(F.col("neg_heads"), i), F.lit(False)) & (w != F.lit("#")),
            ),
        ).drop("neg_heads")
    return out


def brand_mentions(tokens: Column, profile: Profile) -> Column:
    """Canonical brand of every token that is exactly a brand alias, in token order."""
    bmap = string_map(profile.brands)
    if bmap is None:
        return F.array().cast("array<string>")
    return F.filter(F.transform(tokens, lambda w: F.try_element_at(bmap, w)), lambda b: b.isNotNull())


def explode_tokens(posts_with_arrays: DataFrame, negation: str = "neg_rule", keep=()) -> DataFrame:
    """One row per token: ``post_id, pos, word, negated`` plus the ``keep`` columns."""
    zipped = F.arrays_zip(F.col("tokens").alias("word"), F.col(negation).alias("negated"))
    return posts_with_arrays.select(
        "post_id", *keep, F.posexplode(zipped).alias("pos", "t")
    ).select("post_id", *keep, F.col("pos").cast("int").alias("pos"), F.col("t.word").alias("word"), F.col("t.negated").alias("negated"))


def surface_features(tokens: DataFrame, profile: Profile) -> DataFrame:
    """Hash signs, brand aliases, stop words, length and elongation, on the surface form.

    Adds ``is_hash``, ``brand`` (canonical name or null), ``kept`` (the token reaches
    lemmatisation), ``normalized`` and ``elongated``, all in one projection.
    """
    word = F.col("word")
    bmap = string_map(profile.brands)
    aliases = [a for a, _ in profile.brands]
    is_hash = word == F.lit("#")
    is_alias = word.isin(*aliases) if aliases else F.lit(False)
    # The hash-set test keeps the map lookup off the vast majority of tokens.
    brand = F.when(~is_hash & is_alias, F.try_element_at(bmap, word)) if bmap is not None else F.lit(None).cast("string")
    stop = word.isin(*profile.stopwords) if profile.stopwords else F.lit(False)
    kept = ~is_hash & ~is_alias & ~stop & (F.char_length(word) >= profile.min_token_length)
    collapsed = collapse_elongation(word)
    return tokens.select(
        "*",
        is_hash.alias("is_hash"),
        brand.alias("brand"),
        kept.alias("kept"),
        F.when(kept, collapsed).alias("normalized"),
        (kept & (collapsed != word)).alias("elongated"),
    )


def dedupe_lemmas(lemmas: DataFrame) -> DataFrame:
    """One lemma per word (the smallest), so a repeated word cannot duplicate tokens."""
    return lemmas.groupBy("word").agg(F.min("lemma").alias("lemma"))


def lemmatize(tokens: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Add ``lemma``: the lemma-table entry of ``normalized``, else ``normalized`` itself.

    The table is deduplicated on ``word`` first.  Spark picks the join by the table's size in bytes: a small
    one is broadcast, which keeps the token rows where they are; for a large one both sides are shuffled on the
    word, and adaptive execution splits the partition of a very frequent word.
    """
    table = dedupe_lemmas(lemmas).select(F.col("word").alias("lk_word"), F.col("lemma").alias("lk_lemma"))
    joined = tokens.join(table, tokens["normalized"] == table["lk_word"], "left")
    lemma = F.when(F.col("kept"), F.coalesce(F.col("lk_lemma"), F.col("normalized"))).alias("lemma")
    return joined.select(*tokens.columns, lemma)


def topic_masks(final: Column, profile: Profile) -> list[Column]:
    """The topics whose keywords equal ``final``, as bits of as many longs as the topics need.

    Bit ``i % TOPICS_PER_MASK`` of mask ``i // TOPICS_PER_MASK`` stands for the i-th topic.
    """
    terms: dict[str, list[str]] = {t: [] for t in profile.topics}
    for term, topic in profile.topic_terms:
        terms[topic].append(term)
    masks = []
    for start in range(0, max(len(profile.topics), 1), TOPICS_PER_MASK):
        mask = F.lit(0).cast("long")
        for i, topic in enumerate(profile.topics[start : start + TOPICS_PER_MASK]):
            if terms[topic]:
                mask = mask + F.when(final.isin(*terms[topic]), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
        masks.append(mask)
    return masks


def lexicon_features(tokens: DataFrame, profile: Profile) -> DataFrame:
    """``final`` (lemma, ``NEG_``-prefixed when negated), slang, profanity, token tags, topics.

    The prefix is applied before any lookup, so a negated word yields no slang,
    profanity or topic.  ``tags`` holds the token's tags joined by commas (null when it
    has none), in order: ``TAG_HASHTAG`` for ``#``, ``TAG_BRAND_<name>`` for a brand alias,
    otherwise ``TAG_ELONGATED``, then ``TAG_SLANG_POS`` or ``TAG_SLANG_NEG``, then
    ``TAG_PROFANITY``.  ``topic_mask_0`` and following hold the token's topics
    (see ``topic_masks``).  Everything is a plain expression, so the whole step is generated code.
    """
    final = F.when(
        F.col("kept"),
        F.when(F.col("negated"), F.concat(F.lit("NEG_"), F.col("lemma"))).otherwise(F.col("lemma")),
    )
    f = F.col("final")
    slang_pos = f.isin(*profile.slang_pos) if profile.slang_pos else F.lit(False)
    slang_neg = f.isin(*profile.slang_neg) if profile.slang_neg else F.lit(False)
    profane = f.isin(*profile.profanity) if profile.profanity else F.lit(False)
    tag_string = F.concat_ws(
        ",",
        F.when(F.col("is_hash"), F.lit("TAG_HASHTAG")),
        F.when(F.col("brand").isNotNull(), F.concat(F.lit("TAG_BRAND_"), F.col("brand"))),
        F.when(F.col("elongated"), F.lit("TAG_ELONGATED")),
        F.when(F.col("slang") == "pos", F.lit("TAG_SLANG_POS")).when(F.col("slang") == "neg", F.lit("TAG_SLANG_NEG")),
        F.when(F.col("profane"), F.lit("TAG_PROFANITY")),
    )
    slang = F.when(F.col("kept") & F.coalesce(slang_pos, F.lit(False)), F.lit("pos")).when(
        F.col("kept") & F.coalesce(slang_neg, F.lit(False)), F.lit("neg")
    )
    profane_flag = F.col("kept") & F.coalesce(profane, F.lit(False))
    with_final = tokens.select("*", final.alias("final"))
    with_lexicon = with_final.select("*", slang.alias("slang"), profane_flag.alias("profane"))
    return with_lexicon.select(
        "*",
        F.when(tag_string != "", tag_string).alias("tags"),
        *[
            F.when(F.col("kept"), mask).otherwise(F.lit(0).cast("long")).alias(f"topic_mask_{i}")
            for i, mask in enumerate(topic_masks(f, profile))
        ],
    )


def token_features(
    posts: DataFrame,
    profile: Profile,
    lemmas: DataFrame,
    text_col: str = "combined_text",
    heads: DataFrame | None = None,
    keep=(),
) -> DataFrame:
    """Every token that reaches lemmatisation or carries a tag, with all token-level results.

    Stop words and words below the minimum length are left out (they yield nothing).

    Columns: ``post_id, pos, word, negated, is_hash, brand, kept, normalized, elongated,
    lemma, final, slang, profane, tags, topic_mask_0, ...`` plus ``keep``.  With ``heads`` the
    negation comes from the supplied parse, otherwise from the next-word rule.
    """
    arrays = with_token_arrays(posts, profile, text_col=text_col, heads=heads)
    negation = "neg_parse" if heads is not None else "neg_rule"
    rows = explode_tokens(arrays, negation=negation, keep=keep)
    rows = surface_features(rows, profile)
    # Stop words and short words carry neither a lemma nor a tag: drop them before the
    # lemma lookup, so neither the join nor the regrouping sees them.
    rows = rows.filter(F.col("kept") | F.col("is_hash") | F.col("brand").isNotNull())
    rows = lemmatize(rows, lemmas)
    return lexicon_features(rows, profile)
