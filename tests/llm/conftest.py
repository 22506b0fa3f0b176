import os

import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("copy", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("component_id", T.LongType()),
    ]
)


@pytest.fixture(scope="session")
def make_documents(spark):
    """Documents from (id, text) pairs, with extra columns whose names the operators use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, t, "x", "y", -1, -2) for i, t in rows], DOCUMENTS)

    return make


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
