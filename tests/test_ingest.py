"""Ingest: date parsing, missing markers, combined text, brand from file name, CSV files."""

import csv
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from postlens.functions.dates import parse_date_utc
from postlens.plans.preprocess import run_preprocess
from postlens.sources import posts as post_files
from postlens.sources.posts import RAW_POSTS_SCHEMA, brand_from_path, ingest_posts, read_post_files

DATES = [
    ("2024-03-01T01:30:00+03:00", dt.datetime(2024, 2, 29, 22, 30)),
    ("2024-03-02", dt.datetime(2024, 3, 2)),
    ("2024-10-17T06:21:57.201Z", dt.datetime(2024, 10, 17, 6, 21, 57, 201000)),
    ("2024-06-13T01:55:37-04:00", dt.datetime(2024, 6, 13, 5, 55, 37)),
    ("2024-04-20 23:48:03", dt.datetime(2024, 4, 20, 23, 48, 3)),
    ("14.04.2023 23:58", None),
    ("2024-13-45", None),
    ("2024-02-30", None),
    ("2024-01-01 24:00:00", None),
    ("вчера в 12:30", None),
    ("junk", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("tz", ["UTC", "Europe/Moscow", "America/New_York"])
def test_parse_dates_independent_of_session_zone(spark, tz):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.createDataFrame([(d,) for d, _ in DATES], "d string")
        got = [r.t for r in df.select(parse_date_utc("d").alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [e for _, e in DATES]


def test_brand_from_path(spark):
    names = ["crawl_000/forum_posts_м маркет+1.csv", "forum_posts_kupimart.csv", "a/b/forum_posts_lavka 24.csv"]
    df = spark.createDataFrame([(n,) for n in names], "f string")
    assert [r.b for r in df.select(brand_from_path("f").alias("b")).collect()] == ["м маркет+1", "kupimart", "lavka 24"]


def test_ingest_markers_combined_text_and_repeats(spark):
    rows = [
        (1, "d/forum_posts_x.csv", "2024-03-01", "NA", "тело", "s"),
        (2, "d/forum_posts_x.csv", "NA", "", "", None),
        (3, "d/forum_posts_x.csv", "2024-03-01", "Заголовок", None, "None"),
        (4, "d/forum_posts_x.csv", "2024-03-01", "Заголовок", None, "None"),
    ]
    raw = spark.createDataFrame(rows, "row_id long, file_name string, date string, title string, post_text string, source string")
    got = {r.post_id: r for r in ingest_posts(raw.withColumn("brand", F.lit("other"))).collect()}
    assert got[1].title is None and got[1].combined_text == " тело"
    assert got[2].combined_text == " " and got[2].date is None and got[2].source is None
    assert got[3].combined_text == "Заголовок " and got[3].source is None
    assert got[4].combined_text == got[3].combined_text
    assert {r.brand for r in got.values()} == {"x"}


def test_csv_files_round_trip(spark, scratch):
    # Made-up records with the awkward shapes a scraper delivers: quotes, newlines,
    # a trailing backslash, a no-break space and missing markers.
    records = [
        ("2024-03-01", 'Он сказал "да"', "строка 1\nстрока 2\\", "board a", "NA"),
        ("NA", "", "тело", "", "+12"),
        ("2024-03-01", "Повтор", "тело", "b", "1"),
        ("2024-03-01", "Повтор", "тело", "b", "1"),
    ]
    for name, recs in [("crawl_000/forum_posts_м видео+1.csv", records), ("crawl_001/forum_posts_b.csv", records[:1])]:
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="", encoding="utf-8") as f:
            w = csv.writer(f, quoting=csv.QUOTE_ALL, lineterminator="\n")
            w.writerow(["date", "title", "post_text", "source", "rating"])
            w.writerows(recs)
    df = read_post_files(spark, scratch)
    got = sorted((r.file_name, r.line_no, r.date, r.title, r.post_text, r.source, r.rating) for r in df.collect())
    first = ("crawl_000/forum_posts_м видео+1.csv", 1, "2024-03-01", 'Он сказал "да"', "строка 1\nстрока 2\\", "board a", None)
    assert got[0] == first
    assert got[1] == ("crawl_000/forum_posts_м видео+1.csv", 2, None, None, "тело", None, "+12")
    assert [g[1] for g in got] == [1, 2, 3, 4, 1]
    assert got[4][0] == "crawl_001/forum_posts_b.csv"
    brands = {r.brand for r in ingest_posts(df.withColumn("row_id", F.monotonically_increasing_id())).collect()}
    assert brands == {"м видео+1", "b"}


def test_glob_matching_no_file_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_post_files(spark, scratch, name_glob="forum_posts_*.csv")


def test_reading_without_line_numbers_keeps_every_record(spark, scratch):
    path = os.path.join(scratch, "d", "forum_posts_a.csv")
    os.makedirs(os.path.dirname(path))
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f, quoting=csv.QUOTE_ALL, lineterminator="\n")
        w.writerow(["row_id", "title"])
        w.writerows([["1", "a\nb"], ["2", "c"]])
    df = read_post_files(spark, scratch, line_numbers=False)
    assert sorted((r.row_id, r.title, r.line_no) for r in df.collect()) == [(1, "a\nb", None), (2, "c", None)]


def test_files_are_read_by_their_own_headers(spark, scratch):
    import os

    from postlens.sources.posts import read_post_files

    # Made-up deliveries: reordered, missing and added columns.
    files = {
        "a": "row_id,title,post_text\n1,ta,ba\n",
        "b": 'score,post_text,title,row_id\n+12,"b\nb",tb,2\n',
        "c": "row_id,post_text\n3,bc\n4,bd\n",
    }
    for name, text in files.items():
        os.makedirs(f"{scratch}/crawl_1", exist_ok=True)
        with open(f"{scratch}/crawl_1/forum_posts_{name}.csv", "w") as f:
            f.write(text)
    rows = {int(r.row_id): (r.title, r.post_text, r.score, r.line_no) for r in read_post_files(spark, scratch).collect()}
    assert rows == {1: ("ta", "ba", None, 1), 2: ("tb", "b\nb", "+12", 1), 3: (None, "bc", None, 1), 4: (None, "bd", None, 2)}


def test_bad_dates_are_counted_per_run(spark, scratch):
    def raw(brand, date):
        row = (1, f"crawl_000/forum_posts_{brand}.csv", 1, date, "Озон", "топ", "board", "a", "1", "u1", "2024-03-02 00:00:00")
        return spark.createDataFrame([row], ",".join(f"{f.name} string" for f in RAW_POSTS_SCHEMA)).withColumn("row_id", F.col("row_id").cast("long"))

    lexicon = spark.createDataFrame([("negator", "не", None, None)], "kind string, term string, value string, ord int")
    lemmas = spark.createDataFrame([], "word string, lemma string")
    counts = [
        run_preprocess(raw(brand, date), lexicon, lemmas, f"{scratch}/pre")["unparseable_dates"]
        for brand, date in (("ozon", "yesterday"), ("wb", "2024-03-01"))
    ]
    assert counts == [1, 0]
    assert spark.read.parquet(f"{scratch}/pre").count() == 2


def test_headers_are_read_without_the_file_bodies(spark, scratch):
    for name, header in (("a+b", "title,date"), ("м 1%", "date,title,more")):
        with open(f"{scratch}/forum_posts_{name}.csv", "w", encoding="utf-8") as file:
            file.write("\ufeff" + header + "\n" + '"x ""y""\nz",1,2\n' * 200_000)
    open(f"{scratch}/forum_posts_empty.csv", "w").close()
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem
    before = sum(s.getBytesRead() for s in files.getAllStatistics())
    found = post_files.files_by_header(spark, scratch, "*.csv")
    read = sum(s.getBytesRead() for s in files.getAllStatistics()) - before
    assert {header: [path.rsplit("/", 1)[1] for path in paths] for header, paths in found.items()} == {
        ("title", "date"): ["forum_posts_a+b.csv"], ("date", "title", "more"): ["forum_posts_м 1%.csv"]
    }
    assert read < 1_000_000
