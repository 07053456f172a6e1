"""Results written by a job and reused by later jobs with the same inputs and parameters.

A result's folder under the shared work folder is named by a hash of the input
files (names, sizes, modification times), the parameters and the package
version, so a changed delivery, setting or release never reads a stale result.
Files are looked up with Hadoop's file systems, so any storage that Spark reads will do.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import SparkSession

from .. import __version__
from ..session import work_root


def _located(spark: SparkSession, path: str):
    """The file system of ``path`` and its full address there."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop)


def fingerprint(spark: SparkSession, root: str) -> list:
    """Address of a cohort folder with name, size and time of each table, those in parts included."""
    fs, base = _located(spark, root)
    found = []
    for table in fs.listStatus(base) if fs.exists(base) else []:
        for part in fs.listStatus(table.getPath()) if table.isDirectory() else [table]:
            found.append([table.getPath().getName(), part.getPath().getName(), part.getLen(), part.getModificationTime()])
    return [base.toString(), sorted(found)]


def result_path(spark: SparkSession, root: str, what: str, params: dict) -> str:
    key = json.dumps([what, __version__, fingerprint(spark, root), params], sort_keys=True, default=str)
    return f"{work_root(spark)}/results/{what}-{hashlib.sha1(key.encode()).hexdigest()[:16]}"


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet folder was committed (its ``_SUCCESS`` marker exists)."""
    fs, marker = _located(spark, f"{path}/_SUCCESS")
    return fs.exists(marker)
