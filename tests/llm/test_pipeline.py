"""Every stage of the corpus pipeline on odd documents, and the pipeline as a whole."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, severity string"
PLAIN = [(i, f"Some words about topic {i} and its {i * i} many parts, then a line of its own.", "en", f"s{i % 2}", 75, "kept")
         for i in range(40)]
ODD = [(100, None, None, None, None, None), (101, "", "en", "s0", 0, "kept"), (102, "long text " * 30_000, "en", "s1", 300_000, None),
       (103, "twice the same row", "en", "s0", 18, "a"), (103, "twice the same row", "en", "s0", 18, "a")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(PLAIN + ODD, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, 0), (2, 1), (None, None)], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stage_takes_odd_documents(spark, tables, name, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for given in (docs, docs.limit(0)):
        found = stage(spark, given, tables)
        rows = found.collect()
        assert bool(rows) == bool(given.count())
        if name != "encoding":
            assert found.columns == docs.columns
            # The column that shares a name with the score of the first stage is left as it was.
            assert {r["severity"] for r in rows} <= {"kept", "a", None}


def test_clean_documents_reach_the_end(spark, tables):
    found = corpus_pipeline.run(spark, tables).select("doc_id").distinct()
    kept = {r["doc_id"] for r in found.filter(F.col("doc_id") < 100).collect()}
    assert len(kept) >= 30
