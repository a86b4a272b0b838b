"""The preprocessing job: raw post records -> annotated posts with topic flags.

``preprocess_posts`` is the transformation, ``run_preprocess`` the job that validates the
profile, annotates and stores the brand-partitioned preprocessed table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from postlens.operators.annotate import annotate_posts, topic_flags
from postlens.operators.checks import validate_profile
from postlens.profile import Profile
from postlens.sources.posts import ingest_posts
from postlens.sources.stage import write_brand_partitions

log = logging.getLogger(__name__)

STAGE_LEAD_COLUMNS = (
    "post_id",
    "brand",
    "date",
    "source",
    "combined_text",
    "processed_text",
    "tags_str",
    "topics_str",
)


def preprocess_posts(
    posts: DataFrame,
    profile: Profile,
    lemmas: DataFrame,
    parse: DataFrame | None = None,
    materialize: bool = False,
) -> DataFrame:
    """Annotate ingested posts and add one 0/1 column per configured topic.

    Every post survives, including posts whose text yields no token (empty text, empty
    tags, zero flags) and repeated records.  Besides the lead columns the result keeps
    ``tags`` and ``topics`` as string arrays and every ingested column.
    """
    annotated = annotate_posts(posts, profile, lemmas, parse=parse, materialize=materialize)
    flagged = topic_flags(annotated, profile)
    lead = [*STAGE_LEAD_COLUMNS, *profile.topics]
    rest = [c for c in flagged.columns if c not in lead]
    return flagged.select(*lead, *rest)


def check_profile(lexicon: DataFrame, lemmas: DataFrame, profile: Profile, strict: bool = False) -> dict:
    """Validate the lexicon and lemma tables; log a summary, raise when ``strict``.

    Problems that would change results (conflicting brand or topic values, repeated
    lemma words) make a strict run fail; the job itself resolves them deterministically.
    """
    summary = {
        r["problem"]: r["n"]
        for r in validate_profile(lexicon, lemmas, profile.letters).groupBy("problem").agg(F.count("*").alias("n")).collect()
    }
    if summary:
        log.warning("profile problems: %s", summary)
    if strict and (summary.get("conflict") or summary.get("lemma_dup")):
        raise ValueError(f"profile has conflicting entries: {summary}")
    return summary


def run_preprocess(
    raw: DataFrame,
    lexicon: DataFrame,
    lemmas: DataFrame,
    out_path: str,
    letters: str | None = None,
    parse: DataFrame | None = None,
    strict: bool = False,
) -> dict:
    """Preprocess raw records and store them partitioned by brand under ``out_path``.

    Only the brands present in ``raw`` are replaced, so re-running over the same input
    gives the same rows and nothing is appended twice.  Returns the profile check summary
    and the number of records of this run whose date text did not parse.
    """
    profile = Profile.from_lexicon(lexicon, **({"letters": letters} if letters else {}))
    problems = check_profile(lexicon, lemmas, profile, strict=strict)
    posts = ingest_posts(raw)
    pre = preprocess_posts(posts, profile, lemmas, parse=parse)
    dates = Observation()
    unparsed = F.count_if(F.col("date_text").isNotNull() & F.col("date").isNull())
    write_brand_partitions(pre.observe(dates, unparsed.alias("n")), out_path)
    bad_dates = dates.get["n"]
    if bad_dates:
        log.warning("%d records have a date that does not parse", bad_dates)
    return {"profile_problems": problems, "unparseable_dates": bad_dates}
