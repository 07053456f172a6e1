"""Joining measured samples to metadata and the unreliable-sample rule."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .metadata import labelled_metadata

UNRELIABLE_SHARE = 0.15


def measured_samples(clean: DataFrame, matrix: DataFrame) -> DataFrame:
    """Per sample with a clean value: distinct chips and distinct probes measured.

    Both counts are sample-keyed aggregates with map-side partial aggregation,
    so the pooled reference sample collapses to a few rows per task before
    the shuffle.
    """
    runs = (clean.where(F.col("value").isNotNull())
            .groupBy("sample_id").agg(F.countDistinct("run_id").alias("n_runs")))
    values = (matrix.where(F.col("value").isNotNull())
              .groupBy("sample_id").agg(F.count(F.lit(1)).alias("n_values")))
    return runs.join(values, "sample_id")


def join_metadata(measured: DataFrame, sample_meta: DataFrame) -> DataFrame:
    """Inner join of measured samples and metadata: adds ``y``, ``das`` and ``gender``."""
    return measured.join(labelled_metadata(sample_meta), "sample_id", "inner")


def unreliable_removal(joined: DataFrame, share: float = UNRELIABLE_SHARE) -> tuple[bool, int, int]:
    """Whether samples with neither label nor score are removed: ``m < share * N`` (strict).

    Compared exactly as fractions, so 15 of 100 is not removed.  Returns
    ``(removed, m, N)``; only these two counts reach the driver.
    """
    row = joined.agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(F.col("y").isNull() & F.col("das").isNull()).alias("m")).first()
    n, m = int(row["n"]), int(row["m"])
    return Fraction(m) < Fraction(str(share)) * n, m, n


def keep_reliable(joined: DataFrame, removed: bool) -> DataFrame:
    """Joined samples after the rule, with ``removed`` telling whether it took place."""
    out = joined
    if removed:
        out = out.where(F.col("y").isNotNull() | F.col("das").isNotNull())
    return out.withColumn("removed", F.lit(bool(removed)))
