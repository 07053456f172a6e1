"""Chip effects, measured on the pooled reference sample that is run on every chip."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import bounded_broadcast

POOL_SAMPLE = 100000001


def chip_shifts(clean: DataFrame, pool: int = POOL_SAMPLE) -> DataFrame:
    """``run_id, shift``: the median, over the pool's probes on a chip, of value minus the probe's median over all chips.

    The pool holds a large share of all rows. They are dealt out by probe, then by chip, so no
    task gets the whole sample.
    """
    rows = clean.where((F.col("sample_id") == pool) & F.col("value").isNotNull()).select("run_id", "probe_id", "value")
    usual = rows.groupBy("probe_id").agg(F.median("value").alias("usual"))
    return rows.join(bounded_broadcast(usual), "probe_id").groupBy("run_id").agg(F.median(F.col("value") - F.col("usual")).alias("shift"))


def remove_chip_effects(clean: DataFrame, pool: int = POOL_SAMPLE) -> DataFrame:
    """Clean values with their chip's ``shift`` and ``corrected``, the value without it; null on chips without the pool."""
    return (clean.where("value is not null").join(bounded_broadcast(chip_shifts(clean, pool)), "run_id", "left")
            .select("sample_id", "run_id", "probe_id", "value", "shift", (F.col("value") - F.col("shift")).alias("corrected")))
