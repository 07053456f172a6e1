"""Technical replicate concordance: does each chip of a re-measured sample agree with the others?

A sample measured on several chips is averaged into one matrix value per
probe.  Before trusting that average, each chip is compared with the mean of
the sample's *other* chips on the probes they share (a leave-one-out
consensus).  A chip that disagrees (low Pearson r) points to a failed scan
or an unlogged export.

The comparison is linear in rows: a window over ``(sample_id, probe_id)``
gives each chip row the sum and count of its group, and the row subtracts
itself.  No chip pairs are formed, so the pooled reference sample run on
every chip costs the same per row as any other sample; its groups hold one
row per chip, never raw rows of the whole cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.stats import clamp_unit, pearson_from_moments
from ..session import bounded_broadcast

MIN_R = 0.9


def replicate_concordance(clean: DataFrame, chip_rows: DataFrame | None = None, min_r: float = MIN_R) -> DataFrame:
    """Per chip of every sample with at least two chips: shared probes, r against the others, flag.

    ``clean``: distinct clean rows ``sample_id, run_id, probe_id, value``.
    ``chip_rows`` (``sample_id, run_id, value``), when given, finds the
    multi-chip samples without the distinct pass; chips are a set, so
    repeats do not change it.  ``n_probes`` counts the chip's probes that
    another chip of the sample also measured; ``r`` is NULL below two such
    probes or for a constant side; ``discordant`` is true when ``r`` is NULL
    or below ``min_r``.
    """
    rows = clean.where(F.col("value").isNotNull()).select("sample_id", "run_id", "probe_id", "value")
    chips = (chip_rows if chip_rows is not None else rows).where(F.col("value").isNotNull())
    # One row per multi-chip sample; kept so that the size check and the join read it once.
    multi = bounded_broadcast(chips.groupBy("sample_id").agg(F.countDistinct("run_id").alias("chips"))
                              .where(F.col("chips") >= 2).select("sample_id").persist())
    group = Window.partitionBy("sample_id", "probe_id")
    pairs = (rows.join(multi, "sample_id", "left_semi")
             .select("sample_id", "run_id", F.col("value").alias("x"),
                     F.sum("value").over(group).alias("s"), F.count(F.lit(1)).over(group).alias("c"))
             .where(F.col("c") >= 2)
             .select("sample_id", "run_id", "x", ((F.col("s") - F.col("x")) / (F.col("c") - 1)).alias("o")))
    g = pairs.groupBy("sample_id", "run_id").agg(
        F.count(F.lit(1)).alias("n_probes"), F.covar_pop("x", "o").alias("cxo"),
        F.var_pop("x").alias("vx"), F.var_pop("o").alias("vo"))
    r = clamp_unit(pearson_from_moments(F.col("n_probes"), F.col("cxo"), F.col("vx"), F.col("vo")))
    return g.select("sample_id", "run_id", F.col("n_probes").cast("long"), r.alias("r"),
                    (r.isNull() | (r < F.lit(float(min_r)))).alias("discordant"))
