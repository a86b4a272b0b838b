import os

import pytest
from pyspark.sql import types as T


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts or (doc_id, text, source, lang) tuples, with a clashing extra column."""

    def make(rows):
        rows = [(i, r, "s", "en") if r is None or isinstance(r, str) else r for i, r in enumerate(rows)]
        schema = T.StructType(
            [
                T.StructField("doc_id", T.LongType()),
                T.StructField("text", T.StringType()),
                T.StructField("source", T.StringType()),
                T.StructField("lang", T.StringType()),
                T.StructField("component", T.StringType()),
                T.StructField("size", T.StringType()),
            ]
        )
        return spark.createDataFrame([(*r, "x", "y") for r in rows], schema)

    return make
