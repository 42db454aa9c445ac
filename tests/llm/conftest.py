import pytest
from pyspark.sql import SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, kept string"


@pytest.fixture(scope="session")
def documents(spark: SparkSession):
    """Makes documents of (id, text) pairs, with two more columns whose names operators use for their results."""

    def make(rows, lang=None):
        lang = lang or {}
        return spark.createDataFrame([(i, t, lang.get(i), "made up", len(t or ""), "s", "k") for i, t in rows], SCHEMA)

    return make


#: Rows made up for the tests: null and empty texts, repeated rows and texts, no words, a very long text.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "One line"), (4, "One line"), (5, "ONE line"), (None, "no id"), (None, None),
       (6, "été Straße İstanbul Σ <|endoftext|> don't 12 ³"), (7, "word " * 30_000)]


@pytest.fixture(scope="session")
def odd(documents):
    return documents(ODD)
