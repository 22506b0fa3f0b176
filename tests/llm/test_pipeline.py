"""The pipeline's stages on the small copy of the tables with nulls and repeated rows."""

import os

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    kept = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, folder)
        assert after.columns == documents.columns
        kept = spark.createDataFrame(after.collect(), after.schema)
    assert 0 < kept.count() < documents.count()
    assert corpus_pipeline.run(spark, folder).count() == kept.count()


def test_stages_accept_an_empty_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet")).where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents, folder).count() == 0
