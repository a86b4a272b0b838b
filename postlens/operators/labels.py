"""Human sentiment judgements: cleaning, consensus, evaluation and blend calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.scoring import fuse_scores, sentiment_label

VALID_LABELS = ("positive", "neutral", "negative")

# Weight grid searched by ``calibrate_blend``.
ALPHA_GRID = (0.5, 0.6, 0.7, 0.8, 0.9, 1.0)
BETA_GRID = (0.0, 0.1, 0.2, 0.3, 0.4, 0.5)


def latest_judgements(labels: DataFrame) -> DataFrame:
    """One valid judgement per post and annotator: ``post_id, annotator, label``.

    Labels are trimmed and lower-cased; anything but positive, neutral or negative is
    ignored.  The latest ``labeled_at`` wins; at equal times the smallest label wins, so
    identical resubmissions count once.
    """
    clean = (
        labels.select(
            F.col("row_id").alias("post_id"),
            "annotator",
            F.lower(F.trim(F.col("label"))).alias("label"),
            "labeled_at",
        )
        .filter(F.col("label").isin(*VALID_LABELS))
        # Partitioned by post once: the per-annotator and the per-post aggregation both
        # reuse it, so the judgements are shuffled a single time.
        .repartition("post_id")
    )
    # On a time tie prefer the smallest label: negative < neutral < positive.
    preference = F.when(F.col("label") == "negative", 3).when(F.col("label") == "neutral", 2).otherwise(1)
    return clean.groupBy("post_id", "annotator").agg(
        F.max_by("label", F.struct("labeled_at", preference.alias("p"))).alias("label")
    )


def label_consensus(labels: DataFrame) -> DataFrame:
    """One row per judged post: ``post_id, label, votes, unanimous``.

    ``label`` is the most frequent label among the annotators' latest valid votes, null
    when the top count is shared; ``unanimous`` says all votes agree.
    """
    votes = latest_judgements(labels)
    counts = votes.groupBy("post_id").agg(
        F.count(F.lit(1)).cast("int").alias("votes"),
        *[F.count_if(F.col("label") == lab).alias(f"n_{lab}") for lab in VALID_LABELS],
    )
    top = F.greatest(*[F.col(f"n_{lab}") for lab in VALID_LABELS])
    winners = sum((F.col(f"n_{lab}") == top).cast("int") for lab in VALID_LABELS)
    label = F.when(winners == 1, F.coalesce(*[F.when(F.col(f"n_{lab}") == top, F.lit(lab)) for lab in VALID_LABELS]))
    return counts.select("post_id", label.alias("label"), "votes", (top == F.col("votes")).alias("unanimous"))


def confusion_matrix(consensus: DataFrame, scored: DataFrame) -> DataFrame:
    """Posts per (consensus label, scored sentiment); labels of unknown posts are ignored."""
    judged = consensus.filter(F.col("label").isNotNull()).select("post_id", "label")
    return (
        judged.join(scored.select("post_id", "sentiment"), "post_id")
        .groupBy("label", "sentiment")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def calibrate_blend(consensus: DataFrame, scored_inputs: DataFrame, alphas=ALPHA_GRID, betas=BETA_GRID) -> DataFrame:
    """The blend weights that best reproduce the consensus: one row ``alpha, beta, accuracy``.

    ``scored_inputs`` holds ``post_id``, ``probs`` and ``tag_pos``/``tag_neg``.  Every grid
    pair is evaluated in a single aggregation pass over the judged posts; ties go to the
    smaller beta, then the larger alpha.
    """
    judged = consensus.filter(F.col("label").isNotNull()).select("post_id", F.col("label").alias("truth"))
    joined = judged.join(scored_inputs.select("post_id", "probs", "tag_pos", "tag_neg"), "post_id")
    pairs = [(a, b) for a in alphas for b in betas]
    hits = []
    for i, (a, b) in enumerate(pairs):
        s = fuse_scores("probs.negative", "probs.neutral", "probs.positive", "tag_pos", "tag_neg", a, b)
        hit = sentiment_label(s["negative"], s["neutral"], s["positive"]) == F.col("truth")
        hits.append(F.avg(hit.cast("double")).alias(f"acc_{i}"))
    grid = joined.agg(*hits)
    rows = grid.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(a).alias("alpha"), F.lit(b).alias("beta"), F.col(f"acc_{i}").alias("accuracy"))
                    for i, (a, b) in enumerate(pairs)
                ]
            )
        ).alias("r")
    ).select("r.alpha", "r.beta", "r.accuracy")
    return rows.orderBy(F.col("accuracy").desc_nulls_last(), F.col("beta").asc(), F.col("alpha").desc()).limit(1)


def lexicon_candidates(consensus: DataFrame, preprocessed: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Lemmas that tell posts judged positive from those judged negative, and that no sentiment list holds yet.

    Counts the posts of each label that contain a lemma, however often. ``leaning`` is the label in which the lemma
    is more frequent, null when it is as frequent in both; ``chi_square`` tells how sure that is, null when all
    or none of the posts contain the lemma or one label has no posts.
    """
    judged = consensus.where(F.col("label").isin("positive", "negative")).select("post_id", "label")
    judged = judged.join(preprocessed.select("post_id", "processed_text"), "post_id")
    items = judged.select("label", F.explode(F.array_distinct(F.split("processed_text", " "))).alias("lemma")).where("lemma <> ''")

    def of(label: str):
        return F.count_if(F.col("label") == label)

    counts = items.groupBy("lemma").agg(of("positive").alias("positive_posts"), of("negative").alias("negative_posts"))
    known = lexicon.where(F.col("kind").isin("slang_pos", "slang_neg", "profanity")).select(F.col("term").alias("lemma"))
    totals = F.broadcast(judged.agg(of("positive").cast("double").alias("p"), of("negative").cast("double").alias("n")))  # one row
    a, b, p, n = (F.col(name) for name in ("positive_posts", "negative_posts", "p", "n"))
    lean = a * n - b * p
    return counts.join(known, "lemma", "left_anti").crossJoin(totals).select(
        "lemma", "positive_posts", "negative_posts",
        F.when(lean > 0, "positive").when(lean < 0, "negative").alias("leaning"),
        F.try_divide((p + n) * lean * lean, (a + b) * (p + n - a - b) * p * n).alias("chi_square"),
    )


def posts_to_label(posts: DataFrame, scored: DataFrame, consensus: DataFrame, per_brand: int = 100) -> DataFrame:
    """The posts that annotators should judge next: for each brand, those whose sentiment is least certain.

    Of a post fetched several times the last fetch counts. Posts without lemmas are left out, and so are those of
    which any fetch has a valid judgement. ``rank`` counts from 1 within the brand; ties go to the smaller ``post_id``.
    """
    last = scored.groupBy("post_url").agg(
        F.max_by(F.struct("post_id", "brand", "sentiment_confidence", (F.col("processed_text") == "").alias("empty")), F.struct("fetched_at", "post_id")).alias("last")
    )
    judged = posts.join(consensus.select("post_id"), "post_id", "left_semi").select("post_url")
    open_posts = last.join(judged, "post_url", "left_anti").select("last.*").where("not empty")
    least_certain = Window.partitionBy("brand").orderBy("sentiment_confidence", "post_id")
    ranked = open_posts.withColumn("rank", F.row_number().over(least_certain)).where(F.col("rank") <= per_brand)
    return ranked.join(posts.select("post_id", "combined_text"), "post_id").select("brand", "rank", "post_id", "sentiment_confidence", "combined_text")
