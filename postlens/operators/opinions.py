"""What posts say about each retailer, judged only by the sentences that name it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.scoring import count_tags_in
from postlens.functions.text import tokens_of
from postlens.operators.annotate import annotate_posts
from postlens.operators.tokens import brand_mentions
from postlens.profile import Profile

# A sentence ends at a line break, or after closing marks that white space follows.
SENTENCE_END = r"[\n\r]|(?<=[.!?…])(?=[\s\x{85}\p{Z}])"


def sentences(posts: DataFrame) -> DataFrame:
    """``post_id, sentence, text``: the sentences of every title and body, numbered within the post."""
    parts = [F.coalesce(F.split(field, SENTENCE_END), F.array().cast("array<string>")) for field in ("title", "post_text")]
    return posts.select("post_id", F.posexplode(F.concat(*parts)).alias("sentence", "text"))


def brand_opinions(posts: DataFrame, profile: Profile, lemmas: DataFrame) -> DataFrame:
    """For each post and retailer that it names: the sentences that name it, and their leaning by boost tags.

    A sentence that names two retailers counts for both. Sentences without a retailer are dropped before
    anything is shuffled.
    """
    named = F.array_distinct(brand_mentions(tokens_of("text", profile.letters), profile))
    naming = sentences(posts).withColumn("named", named).where(F.size("named") > 0)
    naming = naming.select(F.struct("post_id", "sentence").alias("post_id"), "text", "named")
    tags = annotate_posts(naming, profile, lemmas, text_col="text").select(
        "post_id.post_id", F.explode("named").alias("mentioned"),
        count_tags_in("tags", profile.boost_pos).alias("pos"), count_tags_in("tags", profile.boost_neg).alias("neg"),
    )
    found = tags.groupBy("post_id", "mentioned").agg(
        F.count("*").cast("int").alias("sentences"), F.sum("pos").cast("int").alias("tag_pos"), F.sum("neg").cast("int").alias("tag_neg")
    )
    lean = F.col("tag_pos") - F.col("tag_neg")
    return found.withColumn("leaning", F.when(lean > 0, "positive").when(lean < 0, "negative").otherwise("neutral"))
