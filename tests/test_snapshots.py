"""Tables that change in one step: merged versions, merged files, and jobs that stop midway."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from postlens.sources import snapshots

BRAND = "brand"
SCHEMA = "url string, version int, brand string, tags array<string>"


def rows_of(df):
    return sorted(tuple(map(str, row)) for row in df.collect())


def deliveries(spark):
    """Versions of 60 addresses in five deliveries; an address may change its brand."""
    draw = random.Random(2)
    brands = ["007", "м маркет+1", "a/b=c d%"]
    rows = [(f"u{draw.randrange(60)}", version, draw.choice(brands), [str(version)]) for version in range(200)]
    newest = {row[0]: row for row in rows}
    return [spark.createDataFrame(rows[i::5], SCHEMA) for i in range(5)], sorted(tuple(map(str, row)) for row in newest.values())


def test_any_order_and_repeats_give_the_newest_rows(spark, scratch):
    parts, want = deliveries(spark)
    for run, order in enumerate(([0, 1, 2, 3, 4], [4, 2, 0, 0, 3, 1, 4])):
        table = f"{scratch}/{run}"
        for i in order:
            snapshots.merge_newest(parts[i], table, "url", ["version"], BRAND)
        assert rows_of(snapshots.read_snapshot(spark, table).select("url", "version", "brand", "tags")) == want
        only = snapshots.read_snapshot(spark, table, ["007"])
        assert {row.brand for row in only.select("brand").collect()} == {"007"}


def test_untouched_parts_are_not_written_again(spark, scratch):
    rows = spark.createDataFrame([("u1", 1, "a", []), ("u2", 1, "b", [])], SCHEMA)
    snapshots.merge_newest(rows, scratch, "url", ["version"], BRAND)
    _, before = snapshots.current_folders(spark, scratch)
    snapshots.merge_newest(rows.where("url = 'u1'").withColumn("version", F.lit(2)), scratch, "url", ["version"], BRAND)
    _, after = snapshots.current_folders(spark, scratch)
    assert [f for f in before if f.part == "b"] == [f for f in after if f.part == "b"]
    assert not {f.path for f in before if f.part == "a"} & {f.path for f in after}


def test_a_merge_writes_only_new_rows(spark, scratch):
    rows = spark.range(1000).selectExpr("concat('u', id) url", "1 version", "'a' brand", "array('x') tags")
    for version, count in ((1, 1000), (2, 10), (3, 5), (3, 5)):
        new = rows.limit(count).withColumn("version", F.lit(version))
        snapshots.merge_newest(new, scratch, "url", ["version"], BRAND)
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/data").count() == 1015
    found = {row.version: row["count"] for row in snapshots.read_snapshot(spark, scratch).groupBy("version").count().collect()}
    assert found == {1: 990, 2: 5, 3: 5}
    snapshots.compact(spark, scratch, BRAND)
    assert snapshots.read_snapshot(spark, scratch).count() == 1000


@pytest.mark.parametrize("change", ["merge", "compact"])
def test_a_stopped_change_leaves_the_table_as_it_was(spark, scratch, monkeypatch, change):
    parts, _ = deliveries(spark)
    for rows in parts[:3]:
        snapshots.append_rows(rows, scratch, BRAND)
    before = rows_of(snapshots.read_snapshot(spark, scratch))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(snapshots, "_publish", stop)
        if change == "merge":
            snapshots.merge_newest(parts[3], scratch, "url", ["version"], BRAND)
        else:
            snapshots.compact(spark, scratch, BRAND)
    assert rows_of(snapshots.read_snapshot(spark, scratch)) == before
    assert snapshots.compact(spark, scratch, BRAND) > 0
    assert rows_of(snapshots.read_snapshot(spark, scratch)) == before


def test_compaction_follows_bytes_and_ends(spark, scratch):
    for day in range(6):
        rows = spark.range(4_000).select(
            F.sha2(F.col("id").cast("string"), 256).alias("text"), F.lit(dt.date(2024, 1, 1 + day)).alias("day"),
            F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("brand"),
        )
        snapshots.append_rows(rows.repartition(2), scratch, BRAND)
    before = {row.part: row for row in snapshots.files_by_part(spark, scratch).collect()}
    rows = rows_of(snapshots.read_snapshot(spark, scratch))
    assert snapshots.compact(spark, scratch, BRAND, file_bytes=400_000) > 0
    after = {row.part: row.files for row in snapshots.files_by_part(spark, scratch).collect()}
    assert after["small"] == 1 and 2 <= after["large"] <= -(-before["large"].bytes // 400_000)
    assert rows_of(snapshots.read_snapshot(spark, scratch)) == rows
    listed = snapshots.current_folders(spark, scratch)
    assert list(itertools.islice(iter(lambda: snapshots.compact(spark, scratch, BRAND, file_bytes=400_000), 0), 3)) == []
    assert snapshots.current_folders(spark, scratch) == listed
