"""Queries that learn from a part of the documents: what is held out must not reach any score."""

import os

import pytest
from pyspark.sql import functions as F

from bazaar.llm import queries
from samples import data_root


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """A sample, and a copy in which everything that says what held-out documents are is changed."""
    given, changed = os.path.join(data_root(), "sf0.01"), tmp_path_factory.mktemp("changed")
    fold = lambda n: F.crc32(F.col("doc_id").cast("string")) % n
    documents, labels = (queries.table(spark, given, t) for t in ("documents", "labels"))
    documents.withColumn("lang", F.when(fold(5) == 0, "xx").otherwise(F.col("lang"))).write.parquet(str(changed / "documents.parquet"))
    (labels.withColumn("toxic", F.when(fold(4) == 2, 1 - F.col("toxic")).otherwise(F.col("toxic")))
     .withColumn("quality", F.when(fold(3) == 1, 1 - F.col("quality")).otherwise(F.col("quality")))
     .write.parquet(str(changed / "labels.parquet")))
    return given, str(changed)


@pytest.mark.parametrize("query, folds, held, threshold", [
    (queries.document_languages, 5, 0, None), (queries.document_toxicity, 4, 2, 0.3), (queries.document_quality, 3, 1, 0.5)])
def test_scores_do_not_depend_on_held_out_labels(spark, folders, query, folds, held, threshold):
    found, again = ({r.doc_id: r for r in query(spark, folder).collect()} for folder in folders)
    assert found == again and len(found) == queries.table(spark, folders[0], "documents").count()
    flags = {r.doc_id: r.flag for r in queries.table(spark, folders[0], "documents").select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % folds == held).alias("flag")).collect()}
    for r in found.values():
        assert r.held_out == flags[r.doc_id] and 0 <= r.score <= 1
        assert threshold is None or r.predicted == (r.score >= threshold)
