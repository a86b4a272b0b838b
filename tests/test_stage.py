"""Brand-partitioned stage tables: skewed writes, partial overwrite, string brands, union by name."""

import os

from pyspark.sql import functions as F

from postlens.sources.stage import declared_schema, read_stage_table, union_brand_files, write_brand_partitions


def test_large_brand_is_written_by_several_tasks(spark, scratch):
    previous = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        df = spark.range(300000).withColumn(
            "brand", F.when(F.col("id") % 3 == 0, F.lit("big")).otherwise(F.concat(F.lit("b"), (F.col("id") % 40).cast("string")))
        ).withColumn("txt", F.repeat(F.lit("x"), 40))
        write_brand_partitions(df, scratch)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", previous)
    files = [f for f in os.listdir(os.path.join(scratch, "brand=big")) if f.endswith(".parquet")]
    assert len(files) > 1
    assert read_stage_table(spark, scratch).count() == 300000


def test_partial_overwrite_keeps_other_brands_and_string_values(spark, scratch):
    first = spark.createDataFrame([(1, "007"), (2, "b"), (3, "м маркет+1")], "post_id long, brand string")
    write_brand_partitions(first, scratch)
    second = spark.createDataFrame([(4, "b"), (5, "b")], "post_id long, brand string")
    write_brand_partitions(second, scratch)
    got = sorted(tuple(r) for r in read_stage_table(spark, scratch).select("post_id", "brand").collect())
    assert got == [(1, "007"), (3, "м маркет+1"), (4, "b"), (5, "b")]


def test_numeric_looking_brands_stay_strings(spark, scratch):
    write_brand_partitions(spark.createDataFrame([(1, "007"), (2, "010")], "post_id long, brand string"), scratch)
    assert sorted(r.brand for r in read_stage_table(spark, scratch).collect()) == ["007", "010"]


def test_union_by_name_with_differing_files(spark, scratch):
    a = spark.createDataFrame([(1, "t1", "n")], "post_id long, topics_str string, extra_note string")
    b = spark.createDataFrame([(2,)], "post_id long")
    a.write.parquet(f"{scratch}/preprocessed_x.parquet")
    b.write.parquet(f"{scratch}/preprocessed_lavka 24.parquet")
    got = union_brand_files(spark, [f"{scratch}/preprocessed_x.parquet", f"{scratch}/preprocessed_lavka 24.parquet"])
    rows = sorted(tuple(r) for r in got.select("post_id", "brand", "topics_str", "extra_note").collect())
    assert rows == [(1, "x", "t1", "n"), (2, "lavka 24", None, None)]


def test_declared_schema_adds_and_fills_columns(spark, scratch):
    write_brand_partitions(spark.createDataFrame([(1, "007", "t", 1)], "post_id long, brand string, title string, TOPIC_A int"), scratch)
    write_brand_partitions(spark.createDataFrame([(2, "b", 5)], "post_id long, brand string, score int"), scratch)
    stored = read_stage_table(spark, scratch, declared_schema(["TOPIC_A"], scored=True, added="score int"))
    found = sorted(tuple(r) for r in stored.select("post_id", "brand", "title", "TOPIC_A", "score", "sentiment").collect())
    assert found == [(1, "007", "t", 1, None, None), (2, "b", None, None, 5, None)]


def test_stored_brands_are_written_where_they_are_read(spark, scratch):
    posts = spark.range(2000).selectExpr("id AS post_id", "concat('b', id % 3) AS brand")
    write_brand_partitions(posts, f"{scratch}/first")
    stored = read_stage_table(spark, f"{scratch}/first")
    write_brand_partitions(stored.withColumn("score", F.col("post_id") + 1), f"{scratch}/second", replace_all=True, by_brand=True)
    got = sorted(tuple(r) for r in read_stage_table(spark, f"{scratch}/second").select("post_id", "brand", "score").collect())
    assert got == [(i, f"b{i % 3}", i + 1) for i in range(2000)]
    assert all(".zstd." in f for f in os.listdir(f"{scratch}/second/brand=b0") if f.endswith(".parquet"))
