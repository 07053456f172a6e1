"""Measurement ingest: de-duplication, quarantine and the long expression matrix.

Shuffle plan.  Exact repeats are removed by a whole-row ``distinct``, which
collapses copies map-side before its exchange hashes on every column.  A
group of identical copies, however large, therefore leaves each map task as
one row, and the distinct rows of one key spread over all reducers.  The
replicate average on ``(sample_id, probe_id)`` is a partial aggregate too,
so the pooled reference sample (about a tenth of all rows, on every chip)
reaches its reducers already summed per map task.  The catalogue check is a
map-side join against the size-checked broadcast probe list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import bounded_broadcast

MEASUREMENT_KEY = ["sample_id", "run_id", "probe_id"]
MEASUREMENT_COLUMNS = ["sample_id", "run_id", "probe_id", "value", "detection",
                       "measured_at", "loaded_at"]
# The columns the matrix needs.  Rows equal in the key are copies, so the
# distinct rows of this projection are exactly one per key, and the scan
# skips the timestamps and detection calls.
VALUE_COLUMNS = ["sample_id", "run_id", "probe_id", "value"]

UNKNOWN_PROBE = "unknown_probe"
NAN_VALUE = "nan_value"


def catalogue_ids(probes: DataFrame) -> DataFrame:
    """Distinct catalogue probe ids with an ``in_catalogue`` marker, broadcast when small."""
    ids = probes.select("probe_id").where(F.col("probe_id").isNotNull()).distinct()
    return bounded_broadcast(ids.withColumn("in_catalogue", F.lit(True)))


def distinct_measurements(measurements: DataFrame, columns: list[str] = MEASUREMENT_COLUMNS) -> DataFrame:
    """Exact repeats counted once.

    Rows equal in the key are copies, so a whole-row ``distinct`` removes
    exactly the repeats.  It plans as a hash aggregate with a map-side
    partial step, where a key-only de-duplication carrying string and
    timestamp columns would sort, and where a shuffle first would send every
    copy of a hot row to one task.
    """
    return measurements.select(*columns).distinct()


def flag_measurements(measurements: DataFrame, probes: DataFrame,
                      columns: list[str] = MEASUREMENT_COLUMNS, dedupe: bool = True) -> DataFrame:
    """Distinct measurement rows with ``in_catalogue`` and a quarantine ``reason``.

    ``reason`` is ``unknown_probe`` for an id outside the catalogue (exact,
    case-sensitive), else ``nan_value`` for a NaN value, else NULL.  A NULL
    value is a missing measurement and is not a fault.  ``dedupe=False``
    keeps exact repeats, for set-valued aggregates that repeats cannot change.
    """
    base = distinct_measurements(measurements, columns) if dedupe else measurements.select(*columns)
    rows = base.join(catalogue_ids(probes), "probe_id", "left")
    in_cat = F.coalesce(F.col("in_catalogue"), F.lit(False))
    reason = (F.when(~in_cat, F.lit(UNKNOWN_PROBE))
              .when(F.isnan("value"), F.lit(NAN_VALUE)))
    return rows.select(*columns, in_cat.alias("in_catalogue"), reason.alias("reason"))


def clean_measurements(flagged: DataFrame, columns: list[str] = MEASUREMENT_COLUMNS) -> DataFrame:
    """The clean measurement table: good distinct rows, columns unchanged."""
    return flagged.where(F.col("reason").isNull()).select(*columns)


def quarantined_measurements(flagged: DataFrame) -> DataFrame:
    """Rows set aside on ingest, each once, with the reason."""
    return flagged.where(F.col("reason").isNotNull()).select(*MEASUREMENT_COLUMNS, "reason")


def sample_probe_matrix(clean: DataFrame) -> DataFrame:
    """One value per sample and probe, replicate chips averaged.

    ``value`` is NULL when every row of the pair is NULL; ``n_runs`` counts the
    chips that contributed a value (a key identifies one chip's row).
    """
    return (clean.groupBy("sample_id", "probe_id")
            .agg(F.avg("value").alias("value"), F.count("value").alias("n_runs")))


def delivery_audit(measurements: DataFrame, probes: DataFrame, sample_meta: DataFrame,
                   assay_runs: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per chip: delivered rows, repeats, rejects, missing values, late blocks, unmatched samples.

    One scan: distinct rows are counted with their number of copies (summed
    map-side first, so a hot group of copies costs one row per task), and
    delivered rows are the sum of copies and repeats the excess.  The run and
    block aggregates read that counted table with partial aggregation.
    """
    counted = (measurements.select(*MEASUREMENT_COLUMNS)
               .groupBy(*MEASUREMENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
               .join(catalogue_ids(probes), "probe_id", "left")
               .withColumn("in_catalogue", F.coalesce(F.col("in_catalogue"), F.lit(False))))
    distinct_stats = counted.groupBy("run_id").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_if(~F.col("in_catalogue")).alias("n_unknown_probe"),
        F.count_if(F.isnan("value")).alias("n_nan"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
    )
    known = bounded_broadcast(sample_meta.select("sample_id").distinct()
                              .withColumn("has_meta", F.lit(True)))
    runs = bounded_broadcast(assay_runs.select("run_id", F.col("loaded_at").alias("run_loaded_at"))
                             .dropDuplicates(["run_id"]))
    blocks = (counted.groupBy("run_id", "sample_id")
              .agg(F.max("loaded_at").alias("block_loaded_at"))
              .join(known, "sample_id", "left")
              .join(runs, "run_id", "left"))
    late = F.col("block_loaded_at") > F.col("run_loaded_at") + F.expr(f"INTERVAL {int(late_after_days)} DAYS")
    block_stats = blocks.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count_if(F.col("has_meta").isNull()).alias("n_unmatched"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("n_late"),
        F.max(F.col("run_loaded_at").isNotNull()).alias("in_runs"),
    )
    return (distinct_stats.join(block_stats, "run_id")
            .select("run_id", F.col("n_rows").cast("long"),
                    (F.col("n_rows") - F.col("n_distinct")).cast("long").alias("n_repeats"),
                    "n_unknown_probe", "n_nan", "n_null", "n_samples", "n_unmatched", "n_late",
                    "in_runs"))
