"""The sentiment report: filters, KPIs, histogram, daily trend, topic ranking and preview.

Every result is a DataFrame computed by Spark; nothing post-sized reaches the driver.
Filters combine with AND and are pushed to the Parquet scan where possible (brand
prunes partitions, dates and sentiments become pushed filters).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.text import code_point_length
from postlens.session import shared_dir

SENTIMENTS = ("positive", "neutral", "negative")
PREVIEW_ROWS = 100


@dataclass(frozen=True)
class ReportFilters:
    """The report's selections.

    * ``sentiments``: None keeps every sentiment (the default selection); an empty
      selection keeps **no** row.
    * ``sources``, ``brands``, ``topics``: an empty selection keeps every row; otherwise
      a row must match a selected value exactly (a null source never matches).
    * ``text_pattern``: case-sensitive regular expression searched in ``processed_text``
      (``\\b`` is Unicode-aware); empty means no text filter.
    * ``date_range``: ``(start, end)`` calendar days; applied only when both are given.
      The end means its midnight unless ``include_end_day``.
    """

    sentiments: tuple[str, ...] | None = None
    sources: tuple[str, ...] = ()
    brands: tuple[str, ...] = ()
    text_pattern: str = ""
    date_range: tuple[dt.date | None, dt.date | None] | None = None
    topics: tuple[str, ...] = ()
    include_end_day: bool = False


def filter_sentiment(df: DataFrame, sentiments) -> DataFrame:
    if sentiments is None:
        return df
    if not sentiments:
        return df.filter(F.lit(False))
    return df.filter(F.col("sentiment").isin(*sentiments))


def filter_source(df: DataFrame, sources) -> DataFrame:
    return df.filter(F.col("source").isin(*sources)) if sources else df


def filter_brand(df: DataFrame, brands) -> DataFrame:
    return df.filter(F.col("brand").isin(*brands)) if brands else df


def filter_text(df: DataFrame, pattern: str) -> DataFrame:
    if not pattern:
        return df
    return df.filter(F.coalesce(F.col("processed_text").rlike("(?U)" + pattern), F.lit(False)))


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def filter_date_range(df: DataFrame, start, end, include_end_day: bool = False) -> DataFrame:
    """Keep ``start 00:00 <= date <= end 00:00`` (or ``< end + 1 day``); needs both ends."""
    if start is None or end is None:
        return df
    lo = F.lit(_as_date(start)).cast("timestamp_ntz")
    if include_end_day:
        hi = F.lit(_as_date(end) + dt.timedelta(days=1)).cast("timestamp_ntz")
        return df.filter((F.col("date") >= lo) & (F.col("date") < hi))
    hi = F.lit(_as_date(end)).cast("timestamp_ntz")
    return df.filter((F.col("date") >= lo) & (F.col("date") <= hi))


def filter_topics(df: DataFrame, topics) -> DataFrame:
    if not topics:
        return df
    return df.filter(reduce(lambda a, b: a | b, [F.coalesce(F.col(t), F.lit(0)) > 0 for t in topics]))


def apply_filters(df: DataFrame, filters: ReportFilters) -> DataFrame:
    """All selections of ``filters`` combined with AND."""
    out = filter_sentiment(df, filters.sentiments)
    out = filter_source(out, filters.sources)
    out = filter_brand(out, filters.brands)
    out = filter_text(out, filters.text_pattern)
    if filters.date_range is not None:
        out = filter_date_range(out, *filters.date_range, include_end_day=filters.include_end_day)
    return filter_topics(out, filters.topics)


def text_length(df: DataFrame) -> DataFrame:
    """Add ``text_length``: code points of ``processed_text``, 0 for empty or missing."""
    return df.withColumn("text_length", code_point_length("processed_text"))


def daily_figures(filtered: DataFrame) -> DataFrame:
    """Posts, characters and topics by UTC day and sentiment, from which the report's figures follow.

    One row for each day and sentiment: ``posts``, ``characters`` of the processed texts and the posts of each
    topic in the topic's own column. Posts without a date have a null ``day``.
    """
    return filtered.groupBy(F.col("date").cast("date").alias("day"), "sentiment").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(code_point_length("processed_text").cast("long")).alias("characters"),
        *[F.sum(topic).alias(topic) for topic in topic_columns(filtered)],
    )


def kpis(filtered: DataFrame) -> DataFrame:
    """One row: ``posts``, ``avg_length`` (floor of the mean), ``positive_share``, ``negative_share``.

    With no row, ``posts`` is 0 and the rest are null.
    """
    return kpis_of_figures(daily_figures(filtered))


def kpis_of_figures(figures: DataFrame) -> DataFrame:
    """The KPIs from the sums of ``daily_figures``."""
    n = F.coalesce(F.sum("posts"), F.lit(0))

    def share(sentiment: str) -> Column:
        return F.try_divide(F.coalesce(F.sum(F.when(F.col("sentiment") == sentiment, F.col("posts"))), F.lit(0)), n)

    return figures.agg(
        n.alias("posts"),
        F.floor(F.try_divide(F.sum("characters"), n)).cast("long").alias("avg_length"),
        share("positive").alias("positive_share"),
        share("negative").alias("negative_share"),
    )


def sentiment_counts(filtered: DataFrame) -> DataFrame:
    """Posts per sentiment: the histogram's data."""
    return filtered.groupBy("sentiment").agg(F.count(F.lit(1)).alias("posts"))


def daily_trend(filtered: DataFrame, by=()) -> DataFrame:
    """Posts per UTC calendar day and sentiment (and ``by`` columns); null dates left out."""
    return (
        filtered.filter(F.col("date").isNotNull())
        .groupBy(*by, F.col("date").cast("date").alias("day"), "sentiment")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def topic_columns(df: DataFrame, prefix: str = "TOPIC_") -> list[str]:
    """The topic flag columns of a table, found by their prefix."""
    return [c for c in df.columns if c.startswith(prefix)]


def topic_counts(filtered: DataFrame, topics=None) -> DataFrame:
    """Posts per topic (sum of its flag), one row per topic column, zero counts kept."""
    topics = list(topics) if topics is not None else topic_columns(filtered)
    if not topics:
        return filtered.sparkSession.createDataFrame([], "topic string, posts bigint")
    sums = filtered.agg(*[F.coalesce(F.sum(t), F.lit(0)).cast("long").alias(t) for t in topics])
    return sums.select(
        F.explode(F.array(*[F.struct(F.lit(t).alias("topic"), F.col(t).alias("posts")) for t in topics])).alias("r")
    ).select("r.topic", "r.posts")


def topic_ranking(filtered: DataFrame, topics=None) -> DataFrame:
    """Topics ranked by posts, descending; ties by topic name.  One row per topic."""
    counts = topic_counts(filtered, topics)
    w = Window.orderBy(F.col("posts").desc(), F.col("topic").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def preview(filtered: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``rows`` filtered posts by ``post_id``, with date, sentiment and original text."""
    return filtered.orderBy("post_id").limit(rows).select("post_id", "date", "sentiment", "combined_text")


def positions_within(df: DataFrame, group: str, value: str, name: str = "ord") -> DataFrame:
    """Add the 1-based position of ``value`` within its ``group``, ascending.

    Rows must be unique on ``(group, value)``.  No group is ranked in one task: the rows
    are range-partitioned and sorted, stored in the checkpoint folder so partition
    numbers stay fixed, counted per partition and group (a table of partitions x groups),
    and each row's position is the rows of its group in earlier partitions plus its
    place in its own partition.
    """
    spark = df.sparkSession
    shared_dir(spark)
    stored = df.repartitionByRange(group, value).sortWithinPartitions(group, value).checkpoint(eager=True)
    scanned = stored.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
    per_part = scanned.groupBy("_part", group).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    joined = scanned.join(F.broadcast(offsets.select("_part", group, "_first", "_offset")), ["_part", group])
    position = (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("int")
    return joined.select(*df.columns, position.alias(name))


def facet_values(posts: DataFrame) -> DataFrame:
    """Distinct non-null sources and brands with their 1-based position in code-point order."""
    facets = posts.select(
        F.explode(
            F.array(
                F.struct(F.lit("source").alias("facet"), F.col("source").alias("value")),
                F.struct(F.lit("brand").alias("facet"), F.col("brand").alias("value")),
            )
        ).alias("f")
    ).select("f.facet", "f.value")
    distinct = facets.filter(F.col("value").isNotNull()).distinct()
    return positions_within(distinct, "facet", "value")


def sentiment_values(scored: DataFrame) -> DataFrame:
    """Distinct sentiments in order of first appearance (smallest ``post_id``)."""
    first = scored.groupBy("sentiment").agg(F.min("post_id").alias("first_post_id"))
    return first.withColumn("ord", F.row_number().over(Window.orderBy("first_post_id")).cast("int"))


def date_bounds(posts: DataFrame) -> DataFrame:
    """Earliest and latest post time, ignoring nulls."""
    return posts.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def sentiment_share(scored: DataFrame, by: str) -> DataFrame:
    """Posts per ``by`` value (null is its own group) and sentiment, with the share within it.

    The counts are pre-aggregated before any window, so a value holding a large part of
    all posts costs one partial aggregate, not one large task.
    """
    counts = scored.groupBy(by, "sentiment").agg(F.count(F.lit(1)).alias("posts"))
    w = Window.partitionBy(by)
    return counts.withColumn("share", F.col("posts") / F.sum("posts").over(w))


def sentiment_by_source(scored: DataFrame) -> DataFrame:
    """Posts per board and sentiment, with the share within the board."""
    return sentiment_share(scored, "source")


def topic_sentiment(scored: DataFrame, topics=None, by=("brand",)) -> DataFrame:
    """Posts per ``by`` group, topic and sentiment: which topics carry which sentiment.

    A post counts once for every topic it discusses; posts without topics add nothing.
    """
    topics = list(topics) if topics is not None else topic_columns(scored)
    names = F.array(*[F.when(F.col(t) > 0, F.lit(t)) for t in topics])
    exploded = scored.select(*by, "sentiment", F.explode(F.filter(names, lambda x: x.isNotNull())).alias("topic"))
    return exploded.groupBy(*by, "topic", "sentiment").agg(F.count(F.lit(1)).alias("posts"))


def mention_sentiment(scored: DataFrame) -> DataFrame:
    """Posts per mentioned canonical brand and sentiment, from the posts' brand tags.

    A post mentioning a brand several times counts once for it.
    """
    mentioned = F.filter(F.array_distinct("tags"), lambda t: t.startswith("TAG_BRAND_"))
    exploded = scored.select("sentiment", F.explode(mentioned).alias("tag"))
    return exploded.groupBy(F.expr("substring(tag, 11)").alias("mentioned"), "sentiment").agg(
        F.count(F.lit(1)).alias("posts")
    )


def sentiment_report(scored: DataFrame, filters: ReportFilters = ReportFilters()) -> dict[str, DataFrame]:
    """Every dashboard result for one set of filters, as named DataFrames.

    Facets, the sentiment values and the date bounds follow from one pass over the table, the figures from one
    over the filtered posts; both are kept as small sums in the checkpoint folder. Only the preview reads posts again.
    """
    shared_dir(scored.sparkSession)
    filtered = apply_filters(scored, filters)
    choices = scored.groupBy("source", "brand", "sentiment").agg(
        F.min("post_id").alias("post_id"), F.min("date").alias("first"), F.max("date").alias("last")
    ).checkpoint()
    figures = daily_figures(filtered).checkpoint()
    return {
        "facets": facet_values(choices),
        "sentiments": sentiment_values(choices),
        "date_bounds": choices.agg(F.min("first").alias("min_date"), F.max("last").alias("max_date")),
        "kpis": kpis_of_figures(figures),
        "sentiment_counts": figures.groupBy("sentiment").agg(F.sum("posts").alias("posts")),
        "daily_trend": figures.where("day is not null").select("day", "sentiment", "posts"),
        "topic_ranking": topic_ranking(figures),
        "preview": preview(filtered),
    }


def default_filters(scored: DataFrame) -> ReportFilters:
    """The filters a new report starts with: the days from the first to the last post."""
    first, last = date_bounds(scored).first()
    return ReportFilters() if first is None else ReportFilters(date_range=(first.date(), last.date()))


def report_rows(report: dict[str, DataFrame]) -> DataFrame:
    """The whole report as one long table ``(section, item, day, value)``, values as text.

    The sections ``source``, ``brand``, ``sentiment`` and ``dates`` hold the choices for filters; ``kpi``,
    ``sentiment_count``, ``trend``, ``topic``, ``preview_text`` and ``preview_sentiment`` the filtered posts.
    """
    none = F.lit(None)
    one_decimal = [F.format_string("%.1f", F.round(F.col(c) * 100, 1)) for c in ("positive_share", "negative_share")]
    kpi_values = {"posts": F.col("posts"), "avg_length": F.col("avg_length"), "positive_share": one_decimal[0], "negative_share": one_decimal[1]}
    kpi = report["kpis"].select(
        F.explode(F.array(*[_row("kpi", F.lit(k), none, F.when(F.col("posts") > 0, v.cast("string")).when(F.lit(k == "posts"), "0")) for k, v in kpi_values.items()])).alias("r")
    )
    bounds = report["date_bounds"].select(
        F.explode(F.array(*[_row("dates", F.lit(k), F.col(f"{k}_date"), none) for k in ("min", "max")])).alias("r")
    )
    previews = report["preview"].select(
        F.explode(
            F.array(
                _row("preview_text", F.col("post_id"), F.col("date"), F.col("combined_text")),
                _row("preview_sentiment", F.col("post_id"), F.col("date"), F.col("sentiment")),
            )
        ).alias("r")
    )
    parts = [
        report["facets"].select(_row(F.col("facet"), F.col("value"), none, none).alias("r")),
        report["sentiments"].select(_row("sentiment", F.col("sentiment"), none, F.col("ord")).alias("r")),
        report["sentiment_counts"].select(_row("sentiment_count", F.col("sentiment"), none, F.col("posts")).alias("r")),
        report["daily_trend"].select(_row("trend", F.col("sentiment"), F.col("day"), F.col("posts")).alias("r")),
        report["topic_ranking"].select(_row("topic", F.col("topic"), none, F.col("posts")).alias("r")),
        bounds,
        previews,
    ]
    return reduce(DataFrame.unionByName, parts, kpi).select("r.*")


def _row(section, item, day, value) -> Column:
    section = F.lit(section) if isinstance(section, str) else section
    return F.struct(
        section.alias("section"), item.cast("string").alias("item"), day.cast("date").alias("day"), value.cast("string").alias("value")
    )


def sentiment_by_board(scored: DataFrame) -> DataFrame:
    """Posts per board and sentiment, with board names trimmed and in lower case.

    ``variant_posts`` counts those whose stored name is spelt otherwise.  A null source is a board of
    its own.
    """
    space = r"[\s\x{85}\p{Z}]+"
    board = F.lower(F.regexp_replace("source", rf"\A{space}|{space}\z", ""))
    named = scored.select(board.alias("board"), "sentiment", "source")
    return named.groupBy("board", "sentiment").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(F.col("source") != F.col("board")).alias("variant_posts")
    )


def negative_share_shift(scored: DataFrame, days: int = 28) -> DataFrame:
    """How far each brand's share of negative posts on a day departs from that of the ``days`` calendar days before.

    One row for each brand and UTC day with posts. Days without posts add nothing to the baseline but count as
    days. Posts are summed up by day first, so the window holds one row for each day at most.
    """
    daily = scored.where("date is not null").groupBy("brand", F.col("date").cast("date").alias("day")).agg(
        F.count("*").alias("posts"), F.count_if(F.col("sentiment") == "negative").alias("negative")
    )
    before = Window.partitionBy("brand").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    sums = daily.withColumns(
        {"baseline_posts": F.coalesce(F.sum("posts").over(before), F.lit(0)), "baseline_negative": F.sum("negative").over(before)}
    )
    share, baseline = F.col("negative") / F.col("posts"), F.try_divide("baseline_negative", "baseline_posts")
    return sums.select(
        "brand", "day", "posts", share.alias("negative_share"), "baseline_posts", baseline.alias("baseline_share"), (share - baseline).alias("shift")
    )


def store_report_run(scored: DataFrame, path: str, filters: ReportFilters | None = None) -> DataFrame:
    """Store the report over ``scored`` as a run of its own at ``path`` and return its rows as stored.

    Without ``filters`` the run takes those that a new report starts with.
    """
    report_rows(sentiment_report(scored, filters or default_filters(scored))).write.parquet(path)
    return scored.sparkSession.read.parquet(path)


def compare_runs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every figure that was ``added``, ``removed`` or ``changed`` from one stored run of the report to another.

    Figures are matched by section, item and day, and a missing day or value equals another missing one.
    """
    runs = before.withColumn("run", F.lit(1)).unionByName(after.withColumn("run", F.lit(2)))
    found = runs.groupBy("section", "item", "day").agg(
        *[F.max(F.when(F.col("run") == run, F.col("value"))).alias(name) for run, name in ((1, "value_before"), (2, "value_after"))],
        F.min("run").alias("first_run"), F.max("run").alias("last_run"),
    )
    change = F.when(F.col("first_run") == 2, "added").when(F.col("last_run") == 1, "removed")
    change = change.when(~F.col("value_before").eqNullSafe(F.col("value_after")), "changed")
    return found.withColumn("change", change).where("change is not null").select(
        "section", "item", "day", "change", "value_before", "value_after"
    )
