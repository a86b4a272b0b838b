"""Jobs over a folder of stored tables: each function takes ``(spark, tables_dir)`` and
returns a DataFrame.

They read ``raw_posts``, ``lexicon``, ``lemmas``, ``negation_parse`` and
``sentiment_labels`` from ``tables_dir`` (one Parquet file per table), run the library's
operators over the whole tables and return the result without collecting it.  They are
the entry points a scheduler or a notebook calls; the operators they compose live in
``postlens.operators``, ``postlens.functions`` and ``postlens.plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import dates as date_fns
from postlens.functions import tags as tag_fns
from postlens.functions import text as text_fns
from postlens.functions.scoring import count_tags_in
from postlens.operators import checks, classifier, dedupe, labels, opinions, sketches, tokens, trends
from postlens.plans import report
from postlens.plans.preprocess import preprocess_posts
from postlens.profile import RUSSIAN_LETTERS, WIDE_LETTERS, Profile
from postlens.sources.posts import brand_from_path, ingest_posts
from postlens.sources.tables import load_profile, read_table

# ----------------------------------------------------------------------------- inputs


def raw_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_posts")


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingested posts of the folder's ``raw_posts`` table."""
    return ingest_posts(raw_posts(spark, tables_dir))


def profile(spark: SparkSession, tables_dir: str, letters: str = RUSSIAN_LETTERS) -> Profile:
    return load_profile(spark, tables_dir, letters)


def preprocessed(
    spark: SparkSession, tables_dir: str, letters: str = RUSSIAN_LETTERS, parsed_negation: bool = False
) -> DataFrame:
    """Preprocessed posts (annotations and topic flags) of the folder's tables."""
    parse = read_table(spark, tables_dir, "negation_parse") if parsed_negation else None
    return preprocess_posts(
        posts(spark, tables_dir), profile(spark, tables_dir, letters), read_table(spark, tables_dir, "lemmas"), parse=parse
    )


def token_rows(spark: SparkSession, tables_dir: str, parsed_negation: bool = False) -> DataFrame:
    """Every token with all token-level results (see ``tokens.token_features``)."""
    heads = tokens.parse_heads(read_table(spark, tables_dir, "negation_parse")) if parsed_negation else None
    return tokens.token_features(
        posts(spark, tables_dir).select("post_id", "combined_text"),
        profile(spark, tables_dir),
        read_table(spark, tables_dir, "lemmas"),
        heads=heads,
    )


def surface_token_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens with hash, brand, stop-word and elongation results; no lemma lookup."""
    prof = profile(spark, tables_dir)
    arrays = tokens.with_token_arrays(posts(spark, tables_dir).select("post_id", "combined_text"), prof)
    return tokens.surface_features(tokens.explode_tokens(arrays), prof)


# ----------------------------------------------------------------------------- ingest


def brand_from_filename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand derived from each delivered file name, with the file's record count."""
    return (
        raw_posts(spark, tables_dir)
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("posts"))
        .select("file_name", brand_from_path(F.col("file_name")).alias("brand"), "posts")
    )


def parse_date_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's scraped date as a UTC wall-clock timestamp, null when unparseable."""
    raw = raw_posts(spark, tables_dir)
    return raw.select(F.col("row_id").alias("post_id"), date_fns.parse_date_utc(text_fns.null_if_missing("date")).alias("date"))


def combine_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's title and body joined into the text all analysis reads."""
    return posts(spark, tables_dir).select("post_id", "combined_text")


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest post time: the report's default date range."""
    return report.date_bounds(posts(spark, tables_dir))


def facet_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sources and brands offered as report filters, in code-point order."""
    return report.facet_values(posts(spark, tables_dir).select("source", "brand"))


def dedupe_refetched_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per post address, the latest fetch, with the number of fetches."""
    return dedupe.latest_fetch(raw_posts(spark, tables_dir))


def validate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon and lemma entries that would duplicate tokens, never match, or conflict."""
    return checks.validate_profile(read_table(spark, tables_dir, "lexicon"), read_table(spark, tables_dir, "lemmas"))


def delivery_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and unreadable fields and re-fetched posts of every delivered file."""
    return checks.delivery_quality(raw_posts(spark, tables_dir))


# ----------------------------------------------------------------------------- text columns


def lowercase_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts(spark, tables_dir).select("post_id", text_fns.lowercase("combined_text").alias("lowered"))


def strip_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    lowered = text_fns.lowercase("combined_text")
    return posts(spark, tables_dir).select(
        "post_id", text_fns.strip_urls(lowered).alias("no_urls"), text_fns.count_urls(lowered).alias("urls")
    )


def keep_alphabet(spark: SparkSession, tables_dir: str) -> DataFrame:
    prof = profile(spark, tables_dir)
    return posts(spark, tables_dir).select(
        "post_id", text_fns.clean_text(F.col("combined_text"), prof.letters).alias("cleaned")
    )


def tag_emoji(spark: SparkSession, tables_dir: str) -> DataFrame:
    prof = profile(spark, tables_dir)
    lowered = text_fns.lowercase("combined_text")
    return posts(spark, tables_dir).select(
        "post_id",
        tag_fns.has_any_char(lowered, prof.emoji_pos).alias("emo_pos"),
        tag_fns.has_any_char(lowered, prof.emoji_neg).alias("emo_neg"),
    )


def tag_sarcasm(spark: SparkSession, tables_dir: str) -> DataFrame:
    prof = profile(spark, tables_dir)
    lowered = text_fns.lowercase("combined_text")
    return posts(spark, tables_dir).select("post_id", tag_fns.has_sarcasm(lowered, prof.sarcasm).alias("sarcasm"))


def tag_exclamation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts(spark, tables_dir).select(
        "post_id", tag_fns.has_strong_exclamation("combined_text").alias("exclam_strong")
    )


def tag_question(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts(spark, tables_dir).select(
        "post_id", tag_fns.has_strong_question("combined_text").alias("question_strong")
    )


def tag_laughter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts(spark, tables_dir).select(
        "post_id", tag_fns.has_laughter(text_fns.lowercase("combined_text")).alias("laughter")
    )


# ----------------------------------------------------------------------------- tokens


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positioned tokens of every post: ``#`` signs and maximal letter runs."""
    prof = profile(spark, tables_dir)
    arrays = tokens.with_token_arrays(posts(spark, tables_dir).select("post_id", "combined_text"), prof)
    return tokens.explode_tokens(arrays).select("post_id", "pos", "word")


def negation_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens negated by the next-word rule."""
    prof = profile(spark, tables_dir)
    arrays = tokens.with_token_arrays(posts(spark, tables_dir).select("post_id", "combined_text"), prof)
    return tokens.explode_tokens(arrays).filter("negated").select("post_id", "pos")


def negation_scope_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens negated according to the supplied dependency parse."""
    prof = profile(spark, tables_dir)
    heads = tokens.parse_heads(read_table(spark, tables_dir, "negation_parse"))
    arrays = tokens.with_token_arrays(posts(spark, tables_dir).select("post_id", "combined_text"), prof, heads=heads)
    return tokens.explode_tokens(arrays, negation="neg_parse").filter("negated").select("post_id", "pos")


def negation_rule_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per brand: negated positions found by both methods, by one only, and posts that differ."""
    prof = profile(spark, tables_dir)
    heads = tokens.parse_heads(read_table(spark, tables_dir, "negation_parse"))
    arrays = tokens.with_token_arrays(
        posts(spark, tables_dir).select("post_id", "brand", "combined_text"), prof, heads=heads
    )

    def count(rule: bool, parse: bool):
        return F.size(
            F.filter(
                F.transform("neg_rule", lambda r, i: (r == F.lit(rule)) & (F.get(F.col("neg_parse"), i) == F.lit(parse))),
                lambda x: x,
            )
        )

    per_post = arrays.select(
        "brand",
        count(True, True).alias("both"),
        count(True, False).alias("rule_only"),
        count(False, True).alias("parse_only"),
    )
    return per_post.groupBy("brand").agg(
        F.sum("both").cast("long").alias("both"),
        F.sum("rule_only").cast("long").alias("rule_only"),
        F.sum("parse_only").cast("long").alias("parse_only"),
        F.count_if((F.col("rule_only") + F.col("parse_only")) > 0).alias("posts_differing"),
    )


def tag_hashtag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash-sign tokens per post."""
    prof = profile(spark, tables_dir)
    arrays = tokens.with_token_arrays(posts(spark, tables_dir).select("post_id", "combined_text"), prof)
    return arrays.select("post_id", F.size(F.filter("tokens", lambda w: w == "#")).cast("int").alias("hashtags"))


def tag_brand_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand tags per post, in token order with repeats; posts without mentions left out."""
    prof = profile(spark, tables_dir)
    arrays = tokens.with_token_arrays(posts(spark, tables_dir).select("post_id", "combined_text"), prof)
    mentions = tokens.brand_mentions(F.col("tokens"), prof)
    return (
        arrays.select("post_id", mentions.alias("m"))
        .filter(F.size("m") > 0)
        .select(
            "post_id",
            F.array_join(F.transform("m", lambda b: F.concat(F.lit("TAG_BRAND_"), b)), ",").alias("brand_tags"),
            F.size("m").cast("int").alias("mentions"),
        )
    )


def brand_mention_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file brand and mentioned canonical brand: posts mentioning it and total mentions."""
    prof = profile(spark, tables_dir)
    arrays = tokens.with_token_arrays(posts(spark, tables_dir).select("post_id", "brand", "combined_text"), prof)
    per_post = arrays.select("brand", tokens.brand_mentions(F.col("tokens"), prof).alias("m")).filter(F.size("m") > 0)
    counted = per_post.select(
        "brand",
        F.explode(
            F.transform(
                F.array_distinct("m"),
                lambda b: F.struct(b.alias("mentioned"), F.size(F.filter("m", lambda x: x == b)).alias("n")),
            )
        ).alias("c"),
    )
    return counted.groupBy("brand", F.col("c.mentioned").alias("mentioned")).agg(
        F.count(F.lit(1)).alias("posts"), F.sum("c.n").cast("long").alias("mentions")
    )


def drop_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content tokens: not ``#``, not a brand alias, not a stop word, long enough."""
    return surface_token_rows(spark, tables_dir).filter("kept").select("post_id", "pos", "word")


def normalize_elongation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept tokens with stretched letters collapsed, flagged when changed."""
    return surface_token_rows(spark, tables_dir).filter("kept").select("post_id", "pos", "normalized", "elongated")


def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct looked-up words with their lemma, whether the table knows them, and frequency."""
    words = (
        surface_token_rows(spark, tables_dir)
        .filter("kept")
        .groupBy(F.col("normalized").alias("word"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    table = tokens.dedupe_lemmas(read_table(spark, tables_dir, "lemmas"))
    return words.join(table, "word", "left").select(
        "word",
        F.coalesce(F.col("lemma"), F.col("word")).alias("lemma"),
        F.col("lemma").isNotNull().alias("known"),
        "occurrences",
    )


def lemmatize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary form of every kept token; unknown words map to themselves."""
    return token_rows(spark, tables_dir).filter("kept").select("post_id", "pos", "lemma")


def mark_negated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final lemma of every kept token, ``NEG_``-prefixed when negated."""
    return token_rows(spark, tables_dir).filter("kept").select("post_id", "pos", "final")


# ----------------------------------------------------------------------------- annotations


def annotate_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lemmatised text, ordered tags and topics of every post, default profile."""
    return preprocessed(spark, tables_dir).select("post_id", "processed_text", "tags_str", "topics_str")


def annotate_text_wide_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``annotate_text`` with Latin letters kept, so Latin aliases and keywords match."""
    return preprocessed(spark, tables_dir, letters=WIDE_LETTERS).select("post_id", "processed_text", "tags_str", "topics_str")


def annotate_text_parsed_negation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``annotate_text`` with negation from the supplied dependency parse."""
    return preprocessed(spark, tables_dir, parsed_negation=True).select(
        "post_id", "processed_text", "tags_str", "topics_str"
    )


def attach_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preprocessed(spark, tables_dir).select(
        "post_id", "brand", "combined_text", "processed_text", "tags_str", "topics_str"
    )


def assemble_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preprocessed(spark, tables_dir).select("post_id", "processed_text", "n_lemmas")


def assemble_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preprocessed(spark, tables_dir).select("post_id", "tags_str")


def detect_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preprocessed(spark, tables_dir).select("post_id", "topics_str")


def join_label_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preprocessed(spark, tables_dir).select(
        "post_id", "tags_str", "topics_str", F.size("tags").cast("int").alias("n_tags")
    )


def topic_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    prof = profile(spark, tables_dir)
    return preprocessed(spark, tables_dir).select("post_id", *prof.topics)


def text_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preprocessed(spark, tables_dir).select(
        "post_id", text_fns.code_point_length("processed_text").alias("text_length")
    )


def tag_slang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative slang occurrences per post."""
    return preprocessed(spark, tables_dir).select(
        "post_id",
        count_tags_in("tags", ["TAG_SLANG_POS"]).alias("slang_pos"),
        count_tags_in("tags", ["TAG_SLANG_NEG"]).alias("slang_neg"),
    )


def tag_profanity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profane lemma occurrences per post."""
    return preprocessed(spark, tables_dir).select(
        "post_id", count_tags_in("tags", ["TAG_PROFANITY"]).alias("profanity")
    )


def count_boost_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags that push the score up or down, per post, repeats included."""
    prof = profile(spark, tables_dir)
    return preprocessed(spark, tables_dir).select(
        "post_id",
        count_tags_in("tags", prof.boost_pos).alias("tag_pos"),
        count_tags_in("tags", prof.boost_neg).alias("tag_neg"),
    )


def topic_counts_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per brand that discuss each topic, zero counts included."""
    prof = profile(spark, tables_dir)
    pre = preprocessed(spark, tables_dir)
    sums = pre.groupBy("brand").agg(*[F.sum(t).cast("long").alias(t) for t in prof.topics])
    return sums.select(
        "brand",
        F.explode(F.array(*[F.struct(F.lit(t).alias("topic"), F.col(t).alias("posts")) for t in prof.topics])).alias("r"),
    ).select("brand", "r.topic", "r.posts")


def tag_frequency_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each tag per brand, and the posts carrying it at least once."""
    pre = preprocessed(spark, tables_dir)
    per_post = pre.select(
        "brand",
        F.explode(
            F.transform(
                F.array_distinct("tags"),
                lambda t: F.struct(t.alias("tag"), F.size(F.filter("tags", lambda x: x == t)).alias("n")),
            )
        ).alias("c"),
    )
    return per_post.groupBy("brand", F.col("c.tag").alias("tag")).agg(
        F.sum("c.n").cast("long").alias("occurrences"), F.count(F.lit(1)).alias("posts")
    )


# ----------------------------------------------------------------------------- sketches


def approx_distinct_lemmas_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_lemmas(preprocessed(spark, tables_dir))


def approx_top_lemmas_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.top_lemmas(preprocessed(spark, tables_dir), k=20)


def approx_text_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.text_length_quantiles(preprocessed(spark, tables_dir))


# ----------------------------------------------------------------------------- labels and models


def label_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One consensus label per judged post."""
    return labels.label_consensus(read_table(spark, tables_dir, "sentiment_labels"))


def _labeled_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The judged posts with their label; no other post is annotated."""
    consensus = label_consensus(spark, tables_dir).filter(F.col("label").isNotNull()).select("post_id", "label")
    judged = posts(spark, tables_dir).join(consensus, "post_id", "left_semi")
    found = preprocess_posts(judged, profile(spark, tables_dir), read_table(spark, tables_dir, "lemmas"))
    return found.join(consensus, "post_id")


def lexicon_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lemmas that tell positive posts from negative ones and are in no sentiment list."""
    return labels.lexicon_candidates(
        label_consensus(spark, tables_dir), preprocessed(spark, tables_dir), read_table(spark, tables_dir, "lexicon")
    )


def rising_lemmas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a brand's posts use more than in the three months before and that no topic covers."""
    return trends.rising_lemmas(preprocessed(spark, tables_dir), read_table(spark, tables_dir, "lexicon"))


def brand_opinions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each post speaks of every retailer that it names, by the sentences that name it."""
    return opinions.brand_opinions(posts(spark, tables_dir), profile(spark, tables_dir), read_table(spark, tables_dir, "lemmas"))


def train_sentiment_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a classifier on consensus-labelled posts and predict the held-out fifth.

    Posts whose id is divisible by five are held out.  The features are the counts of
    each cue tag and the number of lemmas of the post.  Returns ``post_id, predicted``.
    """
    data = _labeled_posts(spark, tables_dir)
    held_out = F.pmod(F.col("post_id"), F.lit(5)) == 0
    model = classifier.train_cue_classifier(data.filter(~held_out))
    return classifier.predict_labels(model, data.filter(held_out)).select("post_id", "predicted")


def batch_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class probabilities of every post from a classifier trained on the human labels.

    The classifier reads ``processed_text`` only; batches of 32 texts are padded to their
    longest text and texts are cut at 512 tokens.
    """
    model, _ = classifier.train_classifier(_labeled_posts(spark, tables_dir), use_tags=False)
    scored = classifier.batch_scorer(model)(preprocessed(spark, tables_dir))
    return scored.select(
        "post_id",
        F.col("probs.negative").alias("negative"),
        F.col("probs.neutral").alias("neutral"),
        F.col("probs.positive").alias("positive"),
    )
