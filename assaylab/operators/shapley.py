"""Shapley values: how much each feature moves a model's prediction for a sample.

Every subset of the features is scored, the others held at their average, 0.
The work is therefore 2**m predictions per sample for m features, spread over
the cluster as rows; sums per sample are taken map-side.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Beyond this, 2**m subsets per sample are out of reach.
MAX_FEATURES = 20

#: Decimals of a contribution. What lies beyond is rounding of the sums, which would rank features without effect.
DIGITS = 14


def subset_rows(rows: DataFrame, m: int) -> DataFrame:
    """A row per sample and subset of its ``m`` features: ``sample_id`` as ``<id>/<subset>`` and ``x``, 0 outside the subset."""
    if m > MAX_FEATURES:
        raise ValueError(f"{m} features have too many subsets to explain a prediction; at most {MAX_FEATURES} are possible")
    subsets = rows.select("sample_id", "x", F.explode(F.sequence(F.lit(0), F.lit(2**m - 1))).alias("subset"))
    x = F.array(*(F.when(F.col("subset").bitwiseAND(1 << i) != 0, F.col("x")[i]).otherwise(0.0) for i in range(m)))
    return subsets.select(F.concat_ws("/", "sample_id", "subset").alias("sample_id"), x.alias("x"))


def contributions(scored: DataFrame, m: int) -> DataFrame:
    """``sample_id, base, contributions array<double>`` from the scored :func:`subset_rows`.

    A subset of k features with the feature counts for it, one without counts against it. Its weight is the share of
    all orders in which exactly these features come first.
    """
    part = F.split("sample_id", "/")
    v = scored.select(part[0].cast("long").alias("sample_id"), part[1].cast("int").alias("subset"), F.col("y_pred_prob").alias("v"))
    share = F.array(*(F.lit(1 / (m * math.comb(m - 1, k))) for k in range(m)))  # k features before this one
    size = F.bit_count("subset")
    sums = []
    for i in range(m):
        inside = F.col("subset").bitwiseAND(1 << i) != 0
        moved = F.sum(F.when(inside, F.get(share, size - 1) * F.col("v")).otherwise(-F.get(share, size) * F.col("v")))
        sums.append(F.round(moved, DIGITS))
    return v.groupBy("sample_id").agg(F.max(F.when(F.col("subset") == 0, F.col("v"))).alias("base"), F.array(*sums).alias("contributions"))
