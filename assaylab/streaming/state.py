"""Tables written batch by batch from ``foreachBatch``, safe under replay and restart.

Structured Streaming replays a micro-batch with the same ``batch_id`` after a
failure.  Writing each batch's output to the partition ``batch=<id>`` with
dynamic partition overwrite makes the replay replace its own earlier attempt.
A restart therefore neither loses nor doubles a batch.  State that can be
folded from the batches' parts in any order is kept as these parts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH_COL = "batch"
MERGE_CACHED = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def with_merged_parts(sink: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``sink``, with small shuffle partitions merged also in what it persists.

    A batch may be small beside the number of shuffle partitions. Kept apart, each of them costs a task in
    every later step and a file in every output, which later batches read again.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf  # the stream's own session
        before = conf.get(MERGE_CACHED)
        conf.set(MERGE_CACHED, True)
        try:
            sink(batch, batch_id)
        finally:
            conf.set(MERGE_CACHED, before)

    return run


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as partition ``batch=<batch_id>`` of ``path``, replacing an earlier attempt."""
    (df.withColumn(BATCH_COL, F.lit(int(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COL).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """Every batch written so far (the batch column dropped), or None before the first."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        return None
    return df.drop(BATCH_COL)


def unseen(batch: DataFrame, seen: DataFrame | None, key: list[str], time: str) -> DataFrame:
    """Distinct rows of ``batch`` whose ``key`` was not in an earlier batch, however late they come.

    ``seen`` holds the keys of earlier batches; only those in the batch's range of ``time`` are read.
    """
    rows = batch.dropDuplicates(key)
    if seen is None:
        return rows
    span = batch.agg(F.min(time).alias("low"), F.max(time).alias("high")).first()
    near = seen.where(F.col(time).between(span["low"], span["high"]) | F.col(time).isNull()).select(*key)
    same = [rows[c].eqNullSafe(near[c]) for c in key]
    return rows.join(near, same, "left_anti")


def earlier_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """All rows written so far, by batches below ``before`` if given, with their batch; None before the first."""
    try:
        rows = spark.read.parquet(path)
    except AnalysisException:
        return None
    return rows if before is None else rows.where(F.col(BATCH_COL) < before)
