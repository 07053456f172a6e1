"""Standardisation: per-probe statistics, z-scores and the activity-score covariate.

Probe statistics are a probe-keyed aggregate with partial aggregation, so
each task ships one small row per probe.  The statistics table is joined back
as a size-checked broadcast; above the bound it becomes a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import bounded_broadcast


def probe_statistics(values: DataFrame) -> DataFrame:
    """``n``, ``mean`` and population deviation ``std_pop`` of non-NULL values per probe."""
    return (values.where(F.col("value").isNotNull())
            .groupBy("probe_id")
            .agg(F.count("value").alias("n"), F.avg("value").alias("mean"),
                 F.stddev_pop("value").alias("std_pop")))


def zscores(values: DataFrame, stats: DataFrame, value_col: str = "value") -> DataFrame:
    """``(value - mean) / std_pop`` per row; 0 for a constant probe, NULL for a NULL value.

    Rows whose probe has no statistics get a NULL z.
    """
    s = bounded_broadcast(stats.select("probe_id", F.col("mean").alias("_mean"),
                                       F.col("std_pop").alias("_std")))
    v = F.col(value_col)
    z = (F.when(v.isNull(), F.lit(None).cast("double"))
         .when(F.col("_std") == 0, F.lit(0.0))
         .otherwise((v - F.col("_mean")) / F.col("_std")))
    return values.join(s, "probe_id", "left").withColumn("z", z).drop("_mean", "_std")


def covariate_statistics(samples: DataFrame, column: str = "das") -> tuple[int, float | None, float | None]:
    """``(n, mean, sample deviation)`` of the non-NULL covariate; the deviation is NULL for n < 2."""
    row = samples.agg(F.count(column).alias("n"), F.avg(column).alias("mean"),
                      F.stddev_samp(column).alias("sd")).first()
    n = int(row["n"])
    sd = row["sd"] if n >= 2 else None
    return n, row["mean"], sd


def standardise_covariate(samples: DataFrame, n: int, mean: float | None, sd: float | None,
                          column: str = "das", out: str = "das_z") -> DataFrame:
    """``(x - mean) / sd`` with the sample deviation; NULL for NULL x, and for all rows
    when fewer than two values exist or the deviation is 0."""
    if n < 2 or sd is None or sd == 0 or mean is None:
        return samples.withColumn(out, F.lit(None).cast("double"))
    return samples.withColumn(out, (F.col(column) - F.lit(float(mean))) / F.lit(float(sd)))
