"""The corpus pipeline on a small sample and on no documents at all."""

import os

import corpus_pipeline
from bazaar.llm.queries import table


def test_stages_keep_columns_and_only_drop_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    documents = table(spark, folder, "documents")
    docs, none = documents, documents.limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        assert kept.columns == documents.columns and 0.7 * docs.count() < kept.count() <= docs.count()
        assert kept.exceptAll(docs).count() == 0
        assert stage(spark, none, folder).count() == 0
        docs = kept
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
