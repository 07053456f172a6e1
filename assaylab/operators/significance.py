"""P-values of F scores, and their adjustment for testing many probes at once."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .ordering import with_global_index

#: Neighbouring probes, by p-value, whose running minimum one task takes.
BLOCK_ROWS = 100_000


def beta_share(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The regularised incomplete beta function I_x(a, b), by its continued fraction."""
    x = np.clip(x, 0.0, 1.0)
    swap = x > (a + 1) / (a + b + 2)  # the fraction converges fast on the other side only
    a, b, x = np.where(swap, b, a), np.where(swap, a, b), np.where(swap, 1 - x, x)
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    with np.errstate(divide="ignore"):
        front = np.exp(log_gamma(a + b) - log_gamma(a) - log_gamma(b) + a * np.log(x) + b * np.log1p(-x)) / a
    tiny = 1e-300
    keep = lambda v: np.where(np.abs(v) < tiny, tiny, v)
    c, d = np.ones_like(x), 1 / keep(1 - (a + b) * x / (a + 1))
    total = d.copy()
    for m in range(1, 500):
        for term in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d, c = 1 / keep(1 + term * d), keep(1 + term / c)
            total = total * c * d
        if len(x) == 0 or np.max(np.abs(c * d - 1)) < 1e-15:
            break
    share = front * total
    return np.where(swap, 1 - share, share)


@F.pandas_udf(T.DoubleType())
def _f_tail(f: pd.Series, between: pd.Series, within: pd.Series) -> pd.Series:
    f, between, within = (s.to_numpy(float) for s in (f, between, within))
    known = ~np.isnan(f)
    out = np.full(len(f), np.nan)
    f, between, within = f[known], between[known], within[known]
    out[known] = beta_share(within / 2, between / 2, within / (within + between * f))
    return pd.Series(out)


def f_p_value(f: Column, between: Column, within: Column) -> Column:
    """The chance that an F variable with these degrees of freedom is at least ``f``; null for a null ``f``."""
    return F.when(f.isNotNull(), _f_tail(f.cast("double"), between.cast("double"), within.cast("double")))


def adjust_for_tests(scores: DataFrame, tie_break: str) -> DataFrame:
    """Add ``q_value``: ``p_value`` adjusted for the false discovery rate (Benjamini and Hochberg).

    The i-th smallest of N p-values gets the smallest p * N / j over all j >= i. That running minimum comes
    from the far end: each block of neighbouring rows takes its own, then the least of all later blocks.
    """
    placed = with_global_index(scores, ["p_value", tie_break], "_place")
    total = placed.count()
    blocks = placed.select("*", (F.col("p_value") * total / F.col("_place")).alias("_q"), F.floor(F.col("_place") / BLOCK_ROWS).alias("_block"))
    later = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)  # a row per block
    carried = blocks.groupBy("_block").agg(F.min("_q").alias("_least")).select("_block", F.min("_least").over(later).alias("_later"))
    own = Window.partitionBy("_block").orderBy(F.desc("_place")).rowsBetween(Window.unboundedPreceding, 0)
    q = F.least(F.min("_q").over(own), F.col("_later"), F.lit(1.0))
    return blocks.join(F.broadcast(carried), "_block").select(*scores.columns, q.alias("q_value"))
