"""Incremental jobs resume from their checkpoint without losing or repeating records."""

import csv
import datetime as dt
import os

from pyspark.sql import functions as F

from postlens.plans.preprocess import preprocess_posts
from postlens.sources.posts import RAW_POSTS_SCHEMA, ingest_posts
from postlens.sources.stage import read_stage_table
from postlens.streaming import incremental
from tests.profiles import golden_profile, lemmas_df

COLUMNS = [f.name for f in RAW_POSTS_SCHEMA.fields]


def _record(i, brand, title, body, date="2024-03-01T10:00:00+03:00"):
    fetched = dt.datetime(2024, 3, 2) + dt.timedelta(hours=i)
    return [i, f"crawl_000/forum_posts_{brand}.csv", i, date, title, body, "board", "a", "1", f"u{i}", str(fetched)]


# Made-up posts for the test.
RECORDS = [
    _record(1, "ozon", "Озон топ!!", "Цены 👍"),
    _record(2, "wb", "Ну да", "доставка ужас! 😡", date="NA"),
    _record(3, "ozon", "", "это не круто"),
    _record(4, "wb", "крууууто", "классс"),
    _record(5, "ozon", "Озон топ!!", "Цены 👍"),
    _record(6, "wb", None, None, date="2024-03-05"),
]


def _deliver(folder, name, records):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f, quoting=csv.QUOTE_ALL, lineterminator="\n")
        w.writerow(COLUMNS)
        for r in records:
            w.writerow(["" if v is None else v for v in r])


def _batch_result(spark):
    raw = spark.createDataFrame([tuple(r) for r in RECORDS], ",".join(f"{c} string" for c in COLUMNS))
    raw = raw.withColumn("row_id", F.col("row_id").cast("long"))
    pre = preprocess_posts(ingest_posts(raw), golden_profile(), lemmas_df(spark), materialize=False)
    return sorted(tuple(r) for r in pre.select("post_id", "brand", "processed_text", "tags_str", "topics_str").collect())


def test_restart_neither_loses_nor_repeats(spark, scratch):
    inbox, table, ckpt = f"{scratch}/inbox", f"{scratch}/table", f"{scratch}/ckpt"
    prof, lemmas = golden_profile(), lemmas_df(spark)
    _deliver(f"{inbox}/a", "records.csv", RECORDS[:3])
    incremental.run_incremental_preprocess(spark, inbox, table, ckpt, prof, lemmas)
    first = read_stage_table(spark, table, partition_cols=("brand", "ingest_batch")).count()
    assert first == 3
    # A run with nothing new changes nothing.
    incremental.run_incremental_preprocess(spark, inbox, table, ckpt, prof, lemmas)
    _deliver(f"{inbox}/b", "records.csv", RECORDS[3:])
    incremental.run_incremental_preprocess(spark, inbox, table, ckpt, prof, lemmas)
    stored = read_stage_table(spark, table, partition_cols=("brand", "ingest_batch"))
    got = sorted(tuple(r) for r in stored.select("post_id", "brand", "processed_text", "tags_str", "topics_str").collect())
    assert got == _batch_result(spark)


def _forget_last_commit(checkpoint):
    """As after a crash between a batch's write and its commit: the restarted query runs it again."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_running_counts_match_batch(spark, scratch):
    inbox, table = f"{scratch}/inbox", f"{scratch}/scored"
    prof, lemmas = golden_profile(), lemmas_df(spark)

    def scorer(df):
        return df.withColumn("probs", F.struct(F.lit(0.2).alias("negative"), F.lit(0.3).alias("neutral"), F.lit(0.5).alias("positive")))

    result = f"{scratch}/counts"
    _deliver(f"{inbox}/a", "records.csv", RECORDS[:4])
    incremental.run_incremental_score(spark, inbox, table, f"{scratch}/c1", prof, lemmas, scorer)
    schema = spark.read.parquet(table).schema
    incremental.run_streaming_counts(spark, table, schema, result, f"{scratch}/c2", by=("brand", "sentiment"))
    _deliver(f"{inbox}/b", "records.csv", RECORDS[4:])
    incremental.run_incremental_score(spark, inbox, table, f"{scratch}/c1", prof, lemmas, scorer)
    incremental.run_streaming_counts(spark, table, schema, result, f"{scratch}/c2", by=("brand", "sentiment"))
    got = {(r.brand, r.sentiment): r.posts for r in spark.read.parquet(result).collect()}
    assert sum(got.values()) == len(RECORDS)
    assert got[("ozon", "positive")] == 3
    # A batch scored again writes new files; its posts still count once.
    _forget_last_commit(f"{scratch}/c1")
    incremental.run_incremental_score(spark, inbox, table, f"{scratch}/c1", prof, lemmas, scorer)
    incremental.run_streaming_counts(spark, table, schema, result, f"{scratch}/c2", by=("brand", "sentiment"))
    assert {(r.brand, r.sentiment): r.posts for r in spark.read.parquet(result).collect()} == got


def test_replayed_batch_replaces_its_own_output(spark, scratch):
    inbox, table, ckpt = f"{scratch}/inbox", f"{scratch}/table", f"{scratch}/ckpt"
    prof, lemmas = golden_profile(), lemmas_df(spark)
    _deliver(f"{inbox}/a", "records.csv", RECORDS[:3])
    _deliver(f"{inbox}/b", "records.csv", RECORDS[3:])
    incremental.run_incremental_preprocess(spark, inbox, table, ckpt, prof, lemmas)
    before = sorted(tuple(r) for r in read_stage_table(spark, table, partition_cols=("brand", "ingest_batch")).select("post_id", "processed_text").collect())
    _forget_last_commit(ckpt)
    incremental.run_incremental_preprocess(spark, inbox, table, ckpt, prof, lemmas)
    after = sorted(tuple(r) for r in read_stage_table(spark, table, partition_cols=("brand", "ingest_batch")).select("post_id", "processed_text").collect())
    assert after == before
    assert len(after) == len(RECORDS)
