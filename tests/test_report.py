"""Report filters and KPIs on five hand-made scored posts."""

import datetime as dt

import pytest

from postlens.plans import report
from postlens.plans.report import ReportFilters

ROWS = [
    (1, dt.datetime(2024, 3, 1, 9), "s1", "ozon", "positive", "топ цена", 1, 0),
    (2, dt.datetime(2024, 3, 1, 18), "s1", "wb", "negative", "доставка ужас", 0, 1),
    (3, dt.datetime(2024, 3, 2, 0), None, "ozon", "neutral", "", 0, 0),
    (4, dt.datetime(2024, 3, 2, 12), "s2", "wb", "positive", "скидка курьер", 1, 1),
    (5, None, "s2", "ozon", "negative", "NEG_круто", 0, 0),
]
SCHEMA = (
    "post_id long, date timestamp_ntz, source string, brand string, sentiment string, "
    "processed_text string, TOPIC_PRICING int, TOPIC_DELIVERY_TIME int"
)


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(ROWS, SCHEMA).withColumn("combined_text", report.F.col("processed_text"))


def _kpis(scored, filters):
    kept = report.apply_filters(scored, filters)
    ids = sorted(r.post_id for r in kept.select("post_id").collect())
    return ids, report.kpis(kept).first()


@pytest.mark.parametrize(
    "filters, ids, avg, pos, neg",
    [
        (ReportFilters(), [1, 2, 3, 4, 5], 8, 2 / 5, 2 / 5),
        (ReportFilters(date_range=(dt.date(2024, 3, 1), dt.date(2024, 3, 2))), [1, 2, 3], 7, 1 / 3, 1 / 3),
        (ReportFilters(topics=("TOPIC_PRICING", "TOPIC_DELIVERY_TIME")), [1, 2, 4], 11, 2 / 3, 1 / 3),
        (ReportFilters(text_pattern="^NEG_"), [5], 9, 0.0, 1.0),
    ],
)
def test_filters_and_kpis(scored, filters, ids, avg, pos, neg):
    got_ids, k = _kpis(scored, filters)
    assert got_ids == ids
    assert k.posts == len(ids)
    assert k.avg_length == avg
    assert k.positive_share == pytest.approx(pos)
    assert k.negative_share == pytest.approx(neg)


def test_empty_sentiment_selection_keeps_nothing(scored):
    ids, k = _kpis(scored, ReportFilters(sentiments=()))
    assert ids == []
    assert (k.posts, k.avg_length, k.positive_share, k.negative_share) == (0, None, None, None)


def test_empty_source_selection_keeps_everything(scored):
    assert _kpis(scored, ReportFilters(sources=()))[0] == [1, 2, 3, 4, 5]
    assert _kpis(scored, ReportFilters(sources=("s1",)))[0] == [1, 2]


def test_one_date_end_applies_no_filter(scored):
    assert _kpis(scored, ReportFilters(date_range=(dt.date(2024, 3, 1), None)))[0] == [1, 2, 3, 4, 5]


def test_include_end_day(scored):
    f = ReportFilters(date_range=(dt.date(2024, 3, 1), dt.date(2024, 3, 2)), include_end_day=True)
    assert _kpis(scored, f)[0] == [1, 2, 3, 4]


def test_topic_ranking_keeps_zero_and_breaks_ties_by_name(scored):
    rows = report.topic_ranking(scored, ["TOPIC_PRICING", "TOPIC_DELIVERY_TIME"]).collect()
    assert [(r.topic, r.posts, r.rank) for r in rows] == [("TOPIC_DELIVERY_TIME", 2, 1), ("TOPIC_PRICING", 2, 2)]


def test_daily_trend_drops_null_dates(scored):
    rows = sorted(report.daily_trend(scored).collect())
    assert sum(r.posts for r in rows) == 4
    assert (dt.date(2024, 3, 2), "neutral", 1) in [tuple(r) for r in rows]


def test_preview_first_rows_by_id(scored):
    rows = report.preview(scored, rows=2).collect()
    assert [r.post_id for r in rows] == [1, 2]


def test_facets_and_sentiment_values(scored):
    facets = {(r.facet, r.value): r.ord for r in report.facet_values(scored).collect()}
    assert facets == {("source", "s1"): 1, ("source", "s2"): 2, ("brand", "ozon"): 1, ("brand", "wb"): 2}
    values = [(r.sentiment, r.ord) for r in report.sentiment_values(scored).orderBy("ord").collect()]
    assert values == [("positive", 1), ("negative", 2), ("neutral", 3)]


def test_topic_sentiment_counts_each_topic_of_a_post(scored):
    rows = {(r.brand, r.topic, r.sentiment): r.posts for r in report.topic_sentiment(scored).collect()}
    assert rows == {
        ("ozon", "TOPIC_PRICING", "positive"): 1,
        ("wb", "TOPIC_DELIVERY_TIME", "negative"): 1,
        ("wb", "TOPIC_PRICING", "positive"): 1,
        ("wb", "TOPIC_DELIVERY_TIME", "positive"): 1,
    }


def test_mention_sentiment_counts_a_post_once_per_brand(spark):
    df = spark.createDataFrame(
        [("positive", ["TAG_BRAND_OZON", "TAG_SLANG_POS", "TAG_BRAND_OZON"]), ("negative", ["TAG_BRAND_OZON"]), ("neutral", [])],
        "sentiment string, tags array<string>",
    )
    rows = sorted(tuple(r) for r in report.mention_sentiment(df).collect())
    assert rows == [("OZON", "negative", 1), ("OZON", "positive", 1)]


def test_sentiment_share_sums_to_one_per_group(scored):
    shares = {}
    for r in report.sentiment_share(scored, "brand").collect():
        shares[r.brand] = shares.get(r.brand, 0) + r.share
    assert all(abs(v - 1) < 1e-12 for v in shares.values())


def test_positions_within_groups_span_partitions(spark):
    # Made-up facet values spread over several range partitions.
    values = [("a", f"v{i:04d}") for i in range(0, 900, 3)] + [("b", f"w{i:03d}") for i in range(57)]
    df = spark.createDataFrame(values, "facet string, value string").repartition(5)
    got = {(r.facet, r.value): r.ord for r in report.positions_within(df, "facet", "value").collect()}
    want = {}
    for facet in ("a", "b"):
        for i, v in enumerate(sorted(v for f, v in values if f == facet)):
            want[(facet, v)] = i + 1
    assert got == want


def test_report_rows_hold_every_section(scored):
    rows = report.report_rows(report.sentiment_report(scored, ReportFilters())).collect()
    sections = {r.section for r in rows}
    filters = {"source", "brand", "sentiment", "dates"}
    assert sections == filters | {"kpi", "sentiment_count", "trend", "topic", "preview_text", "preview_sentiment"}
    kpi = {r.item: r.value for r in rows if r.section == "kpi"}
    assert kpi["posts"] == "5" and kpi["avg_length"] == "8" and kpi["positive_share"].count(".") == 1
    assert sum(int(r.value) for r in rows if r.section == "sentiment_count") == 5
    assert sum(int(r.value) for r in rows if r.section == "trend") == 4


def test_board_names_are_folded(spark):
    names = ["Board", " board\n", "board", "\u00a0BOARD", None, " ", "bo ard"]
    df = spark.createDataFrame([(n, "neutral") for n in names], "source string, sentiment string")
    got = {r.board: (r.posts, r.variant_posts) for r in report.sentiment_by_board(df).collect()}
    assert got == {"board": (4, 3), None: (1, 0), "": (1, 1), "bo ard": (1, 0)}


def test_report_sections_equal_single_results(scored):
    filters = ReportFilters(sources=("s1", "s2"))
    kept = report.apply_filters(scored, filters)
    single = {
        "facets": report.facet_values(scored), "sentiments": report.sentiment_values(scored), "date_bounds": report.date_bounds(scored),
        "kpis": report.kpis(kept), "sentiment_counts": report.sentiment_counts(kept), "daily_trend": report.daily_trend(kept),
        "topic_ranking": report.topic_ranking(kept), "preview": report.preview(kept),
    }
    found = report.sentiment_report(scored, filters)
    assert found.keys() == single.keys()
    for name, section in found.items():
        assert sorted(map(str, section.collect())) == sorted(map(str, single[name].select(section.columns).collect())), name
