"""From raw documents to training sequences: each stage keeps, drops or packs what the stage before it left.

Every stage takes the session, its documents and the folder of the tables, and
returns a DataFrame; between two stages the documents are written and read
again, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.exact_copies import drop_copies
from ledgerlake.llm.language import keep_known
from ledgerlake.llm.packing import pack_words
from ledgerlake.llm.quality import keep_good
from ledgerlake.llm.saved import saved
from ledgerlake.llm.simhash import drop_near_copies
from ledgerlake.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return keep_good(docs)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no known language."""
    return keep_known(docs)


def no_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_copies(docs)


def no_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_copies(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the documents into training sequences."""
    return pack_words(spark, docs)


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("exact copies", no_exact_copies),
    ("near copies", no_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequences of the ``documents`` in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
