"""Token totals by source, language and tokenizer version, kept by adding signed changes."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.bpe import share_definition
from ledgerlake.llm.saved import saved
from ledgerlake.sources.tables import TableStore, new_run_folder, read_table

#: How the vocabularies of the .tiktoken files cut a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = ("source", "lang", "tokenizer")


@lru_cache(maxsize=2)
def _encoding(ranks: str) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def count_tokens(text: Column, ranks) -> Column:
    """Tokens of each whole text by a broadcast rank file; 0 for null."""

    @F.arrow_udf("long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _encoding(ranks.value).encode_ordinary
        for batch in batches:
            yield pa.array([len(encode(t.as_py() or "")) for t in batch], pa.int64())

    return counts(text)


def inserts(rows: DataFrame) -> DataFrame:
    """Changes that add rows with a source, lang, tokenizer and n_tokens."""
    return _signed(rows, 1)


def deletes(rows: DataFrame) -> DataFrame:
    """Changes that take back rows as they were counted."""
    return _signed(rows, -1)


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace counts, sources, languages or tokenizer versions."""
    return deletes(before).unionByName(inserts(after))


def _signed(rows: DataFrame, sign: int) -> DataFrame:
    return rows.select(*GROUP, F.lit(sign).cast("long").alias("docs"), (sign * F.coalesce("n_tokens", F.lit(0))).cast("long").alias("tokens"))


class TokenTotals:
    """A rollup below ``root``: one small committed table of sums for each batch of changes.

    Sums add up in any order, so late batches need no care, and a batch whose
    number is already committed is not written again: replaying it after a
    failure changes nothing. A null source or language is a group of its own.

    Whenever ``fold_after`` batches have gathered, they are added to a base
    table, so that reading the totals never takes more tables than that. The
    base lists the batches in it and is committed as a whole: a failure leaves
    every batch counted once.
    """

    def __init__(self, spark: SparkSession, root: str, fold_after: int = 50):
        self.store = TableStore(spark, root)
        self.fold_after = fold_after

    def commit(self, batch: int, changes: DataFrame) -> None:
        """Add a batch of changes; nothing happens if the batch was committed before."""
        if batch not in self.store.versions("deltas"):
            self.store.write("deltas", _summed(changes), version=batch)
        if len(self._unfolded()[1]) >= self.fold_after:
            self.fold()

    def fold(self) -> None:
        """Add all committed batches to the base table."""
        base, fresh = self._unfolded()
        if fresh:
            spark = self.store.spark
            batches = spark.createDataFrame([(n,) for n in fresh], "batch long")
            if base is not None:
                batches = batches.unionByName(base.where("batch is not null").select("batch"))
            self.store.write("base", self.totals().unionByName(batches, allowMissingColumns=True))

    def totals(self) -> DataFrame | None:
        """Documents and tokens of each group that has any; null before the first batch."""
        base, fresh = self._unfolded()
        parts = [] if base is None else [base.where("batch is null").drop("batch")]
        if fresh:
            parts.append(self.store.spark.read.parquet(*fresh.values()))
        return _summed(reduce(DataFrame.unionByName, parts)).where("docs != 0 or tokens != 0") if parts else None

    def _unfolded(self) -> tuple[DataFrame | None, dict[int, str]]:
        """The base table, and the folders of the batches that are not in it."""
        base = self.store.read("base")
        folded = set() if base is None else {r.batch for r in base.where("batch is not null").select("batch").toLocalIterator()}
        return base, {n: folder for n, folder in self.store.versions("deltas").items() if n not in folded}


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))


def document_token_totals(spark: SparkSession, tables_dir: str, tokenizers: str | None = None,
                          versions: tuple[str, str] = ("byte_bpe_50k", "byte_bpe_multi_50k")) -> DataFrame:
    """Token totals of all documents after a change of tokenizer.

    The first batch counts every document by the old version, the second
    revises every count to the new one. ``tokenizers``: the folder of the
    rank files, by default the one that TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    old, new = (share_definition(spark, os.path.join(folder, f"{v}.tiktoken")) for v in versions)
    counted = saved(read_table(spark, tables_dir, "documents").select(
        "source", "lang", count_tokens(F.col("text"), old).alias("old"), count_tokens(F.col("text"), new).alias("new")), "token-counts")
    by = lambda version, column: counted.select("source", "lang", F.lit(version).alias("tokenizer"), F.col(column).alias("n_tokens"))
    rollup = TokenTotals(spark, new_run_folder(spark, "token-totals"))
    rollup.commit(0, inserts(by(versions[0], "old")))
    rollup.commit(1, revisions(by(versions[0], "old"), by(versions[1], "new")))
    return rollup.totals()
