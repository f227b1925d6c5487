"""Every stage of the corpus pipeline on odd rows, on none, and beside columns with the names it uses itself."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("kind", ["odd", "empty", "clashing names"])
def test_stages_keep_the_columns_of_documents(spark, odd, tmp_path, kind):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    if kind == "empty":
        docs = docs.limit(0)
    if kind == "clashing names":
        for name in ("cell", "class_id", "kept", "row", "bucket", "spans"):
            docs = docs.withColumn(name, F.lit("clash"))
    rows = docs.count()
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, odd)
        if i < len(corpus_pipeline.STAGES) - 1:
            assert set(docs.columns) <= set(out.columns)
        out.write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.schema(out.schema).parquet(f"{tmp_path}/{i}")
        assert docs.count() <= rows
        rows = docs.count()
    assert (rows == 0) == (kind == "empty")
    assert docs.select("position").distinct().count() == rows
