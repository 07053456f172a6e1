"""Corpus tables and intermediate results in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_run_dir


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table ``<root>/<name>.parquet`` of a corpus folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share and return the stored rows.

    Later steps then start from files, so a lost executor costs one task and not the whole
    chain, and rows whose order decides something are fixed once.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
