"""Seeded, unstratified hold-out and k-fold splits of exact sizes.

Membership is a function of ``(seed, sample_id)`` alone.  Samples are ordered
by ``md5('<seed>:<sample_id>')``, which neither input order, partitioning nor
the label affects.  The split cuts that order at exact counts.  The order
comes from a distributed global index, not a single-task window.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordering import with_global_index


def hash_order(samples: DataFrame, seed: int) -> DataFrame:
    """``samples`` with ``_r``, the 0-based position in seeded hash order."""
    h = F.md5(F.concat(F.lit(f"{int(seed)}:"), F.col("sample_id").cast("string")))
    return with_global_index(samples.withColumn("_h", h), [F.col("_h"), F.col("sample_id")],
                             "_r", start=0).drop("_h")


def test_count(n: int, test_size: float) -> int:
    """``ceil(test_size * n)`` computed exactly in decimal (0.2 of 290 is 58, not 59)."""
    if test_size <= 0:
        return 0
    return int(math.ceil(Decimal(str(test_size)) * n))


def holdout_split(samples: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """``sample_id, is_test`` with exactly ``ceil(test_size * n)`` test rows."""
    n = samples.count()
    k = test_count(n, test_size)
    return hash_order(samples.select("sample_id"), seed).select(
        "sample_id", (F.col("_r") < F.lit(k)).alias("is_test"))


def kfold_split(samples: DataFrame, n_splits: int = 5, seed: int = 42) -> DataFrame:
    """``sample_id, fold`` (1-based); the first ``n mod n_splits`` folds hold one extra row."""
    n = samples.count()
    q, rem = divmod(n, n_splits)
    r = F.col("_r")
    big = F.lit(rem * (q + 1))
    fold = F.when(r < big, F.floor(r / F.lit(q + 1))).otherwise(
        F.lit(rem) + F.floor((r - big) / F.lit(max(q, 1))))
    return hash_order(samples.select("sample_id"), seed).select(
        "sample_id", (fold + 1).cast("int").alias("fold"))
