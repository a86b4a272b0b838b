"""Physical-plan properties the jobs rely on at scale."""

import datetime as dt
import re

from postlens.operators import labels
from postlens.operators.annotate import annotate_posts
from postlens.plans import report
from postlens.plans.report import ReportFilters
from postlens.sources.stage import read_stage_table, write_brand_partitions
from tests.profiles import golden_profile, lemmas_df

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(text: str) -> list[str]:
    return [line for line in text.splitlines() if re.search(r"\bExchange\b", line) and "Broadcast" not in line]


def _posts(spark):
    rows = [(i, t) for i, t in enumerate(["Озон топ!! Цены 👍", "это не круто", "12345", "#скидки вб"])]
    return spark.createDataFrame(rows, "post_id long, combined_text string")


def _stored_lemmas(spark, folder):
    """The lemmas as a stored table, whose size Spark knows when it plans."""
    lemmas_df(spark).write.parquet(f"{folder}/lemmas")
    return spark.read.parquet(f"{folder}/lemmas")


def test_annotation_runs_without_python_and_one_text_shuffle(spark, scratch):
    out = annotate_posts(_posts(spark), golden_profile(), _stored_lemmas(spark, scratch), materialize=True)
    text = plan(out)
    assert not any(node in text for node in PYTHON_NODES)
    assert "BroadcastHashJoin" in text
    # The posts were partitioned once (stored in the checkpoint); the only remaining
    # exchange deduplicates the small lemma table.
    remaining = exchanges(text)
    assert len(remaining) == 1 and "word" in remaining[0]


def test_small_inputs_skip_the_checkpoint(spark, scratch):
    out = annotate_posts(_posts(spark).coalesce(1), golden_profile(), _stored_lemmas(spark, scratch))
    # Without the stored copy both branches exchange the posts on post_id.
    assert len([e for e in exchanges(plan(out)) if "post_id" in e]) == 2


def test_consensus_shuffles_judgements_once(spark):
    rows = [(1, "a", "Positive ", dt.datetime(2024, 1, 1)), (1, "b", "neutral", dt.datetime(2024, 1, 2))]
    df = spark.createDataFrame(rows, "row_id long, annotator string, label string, labeled_at timestamp_ntz")
    assert len(exchanges(plan(labels.label_consensus(df)))) == 1


def test_report_filters_reach_the_stored_table(spark, scratch):
    rows = [(1, dt.datetime(2024, 3, 1, 9), "s1", "ozon", "positive", "топ", 1)]
    df = spark.createDataFrame(
        rows, "post_id long, date timestamp_ntz, source string, brand string, sentiment string, processed_text string, TOPIC_PRICING int"
    )
    write_brand_partitions(df, scratch)
    stored = read_stage_table(spark, scratch)
    f = ReportFilters(brands=("ozon",), sentiments=("positive",), date_range=(dt.date(2024, 3, 1), dt.date(2024, 3, 2)))
    text = plan(report.kpis(report.apply_filters(stored, f)))
    assert re.search(r"PartitionFilters: \[[^\]]*brand", text)
    assert re.search(r"PushedFilters: \[[^\]]*sentiment", text)
    assert re.search(r"PushedFilters: \[[^\]]*date", text)
    assert "ReadSchema: struct<date:timestamp_ntz,sentiment:string,processed_text:string>" in text
