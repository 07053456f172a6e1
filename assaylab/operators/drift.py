"""Normalisation drift per chip, read from housekeeping probes.

Housekeeping probes should read the same on every chip.  For each chip the
median of each housekeeping probe over the chip's samples is compared with
the cohort's median of those chip medians; the chip's shift is the mean of
the differences.  A chip whose shift is large was normalised differently
(lab protocol, platform revision, scanner) and would bias every sample on it.

Medians keep a few unlogged raw intensities from moving a chip.  Both median
groups are bounded: one chip's samples for a probe, and one probe's chips.
No group holds raw rows of the whole cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import bounded_broadcast

HOUSEKEEPING_PANEL = "housekeeping"
MAX_SHIFT = 0.5  # log2 units


def canonical_lab(lab):
    """Lab names as spelled in different exports, folded to one key (case and edge spaces)."""
    return F.lower(F.trim(lab))


def run_drift(clean: DataFrame, panel_probes: DataFrame, assay_runs: DataFrame,
              max_shift: float = MAX_SHIFT) -> DataFrame:
    """Per chip: lab, platform, housekeeping probes read, mean shift against the cohort, flag.

    ``clean``: distinct clean rows ``sample_id, run_id, probe_id, value``;
    ``panel_probes``: the housekeeping ``probe_id`` list.
    """
    hk = bounded_broadcast(panel_probes.select("probe_id").distinct())
    vals = clean.where(F.col("value").isNotNull()).join(hk, "probe_id", "left_semi")
    # Small (chips x panel probes); kept so that the size check and the join read it once.
    chip = vals.groupBy("run_id", "probe_id").agg(F.median("value").alias("chip_median")).persist()
    cohort = bounded_broadcast(chip.groupBy("probe_id").agg(F.median("chip_median").alias("cohort_median")))
    shift = (chip.join(cohort, "probe_id")
             .groupBy("run_id")
             .agg(F.count(F.lit(1)).alias("n_probes"),
                  F.avg(F.col("chip_median") - F.col("cohort_median")).alias("shift")))
    runs = bounded_broadcast(assay_runs.select("run_id", canonical_lab(F.col("lab")).alias("lab"), "platform")
                             .dropDuplicates(["run_id"]))
    return (shift.join(runs, "run_id", "left")
            .select("run_id", "lab", "platform", F.col("n_probes").cast("long"), "shift",
                    (F.abs("shift") > F.lit(float(max_shift))).alias("drifted")))
