import re

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_take_effect(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    seen = {None: docs}
    for name, stage in corpus_pipeline.STAGES:
        before = list(seen.values())[-1]
        seen[name] = stage(spark, before, folder).checkpoint()
        assert set(docs.columns) <= set(seen[name].columns)
    assert "_row" not in seen[name].columns
    good, distinct, clean, mixed, sharded = list(seen.values())[1:]
    rejected = docs.join(good, "doc_id", "left_anti").join(labels, "doc_id").toPandas()
    assert len(rejected) > 20 and (rejected.quality == 0).mean() > 0.95
    texts = [re.sub(r"\s+", " ", r.text).lower() for r in distinct.collect()]
    assert len(set(texts)) == len(texts)
    items = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    assert not any(item in r.text for r in clean.collect() for item in items)
    assert mixed.groupBy("doc_id").count().agg({"count": "max"}).first()[0] == 2
    assert sharded.count() == mixed.count() and sharded.select("shard", "slot").distinct().count() == mixed.count()


def test_odd_documents_pass_through_all_stages(spark, data_root, make_docs):
    for docs in (make_docs([None, "", "a b", "a b", (7, "a b", None, None), (None, "x y z", "s", None)]), make_docs([])):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, f"{data_root}/sf0.001").checkpoint()
        assert docs.count() >= 0


def test_rows_with_repeated_or_missing_ids_are_compared(spark, small_dir, make_docs):
    item = spark.read.parquet(f"{small_dir}/benchmark.parquet").first().text
    one, two = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
    rows = [(5, one, "s", "en"), (5, one, "s", "en"), (3, one, "s", "en"), (None, one, "s", "en"), (5, two, "s", "en")]
    rows += [(None, two, "s", "en"), (None, None, "s", "en"), (None, item, "s", "en")]
    docs = make_docs(rows).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    distinct = corpus_pipeline.one_of_each_class(spark, docs, small_dir).checkpoint()
    left = corpus_pipeline.without_benchmark(spark, distinct, small_dir).collect()
    assert {(r.doc_id, r.text) for r in left} == {(3, one), (5, two), (None, None)} and len(left) == 3


def test_rows_without_id_meet_their_target(spark, small_dir, make_docs):
    docs = make_docs([(None, f"ten words make up this text of no {i} here", "s", "en") for i in range(200)])
    mixed = corpus_pipeline.mixed_by_weight(spark, docs.withColumn("_row", F.monotonically_increasing_id()), small_dir)
    assert abs(mixed.count() - 300) <= 1 and mixed.columns == docs.columns
