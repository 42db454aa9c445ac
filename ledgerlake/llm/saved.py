"""Small intermediate tables of the jobs, written once so that later steps agree on them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.sources.tables import new_run_folder


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder below ``spark.checkpoint.dir`` and read back.

    Cuts the lineage: a lost executor costs a reread of files that every
    executor can reach, and values that depend on the order of rows stay fixed.
    """
    folder = new_run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
