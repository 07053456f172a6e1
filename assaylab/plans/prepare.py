"""Ingest and preparation jobs: each takes ``(spark, root)`` where ``root`` holds the
cohort's Parquet tables, and returns its result as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import chips, drift, ingest, metadata, quantiles, replicates
from ..session import cut_lineage, new_run_dir
from ..sources.sinks import write_and_read, write_parquet
from .cohort import DEFAULT_PANEL, Cohort


def ingest_measurements(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean measurement table: distinct good rows, written and read back.

    The quarantine is written beside it as a side output.
    """
    c = Cohort.read(spark, root)
    out = out_dir or new_run_dir(spark, "ingest")
    write_parquet(c.quarantine, f"{out}/quarantine")
    return write_and_read(c.clean, f"{out}/measurements_clean")


def replicate_concordance(spark: SparkSession, root: str, min_r: float = replicates.MIN_R) -> DataFrame:
    """Each chip of a sample measured more than once, against the mean of its other chips."""
    c = Cohort.read(spark, root)
    return replicates.replicate_concordance(c.clean_values, c.clean_chips, min_r)


def run_drift(spark: SparkSession, root: str, panel_name: str = drift.HOUSEKEEPING_PANEL,
              max_shift: float = drift.MAX_SHIFT) -> DataFrame:
    """Each chip's housekeeping-probe shift against the cohort, with its lab and platform."""
    c = Cohort.read(spark, root)
    panel = c.tables.probe_panels.where(F.col("panel_name") == panel_name)
    return drift.run_drift(c.clean_values, panel, c.tables.assay_runs, max_shift)


def chip_corrected_values(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean values without the effect of their chip, written and read back."""
    out = out_dir or new_run_dir(spark, "chips")
    return write_and_read(chips.remove_chip_effects(Cohort.read(spark, root).clean_values), f"{out}/measurements_corrected")


def quantile_normalized_values(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean values on the log scale, with every array brought to the same distribution; written and read back."""
    c = Cohort.read(spark, root)
    placed = quantiles.placed_values(quantiles.log_values(c.clean_values)).persist()
    curve = cut_lineage(quantiles.reference_curve(placed, c.n_probes))
    written = write_and_read(quantiles.on_curve(placed, curve, c.n_probes), f"{out_dir or new_run_dir(spark, 'quantiles')}/measurements_normalized")
    placed.unpersist()
    return written


def measurement_quarantine(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Measurement rows rejected on ingest, each once, with the reason."""
    c = Cohort.read(spark, root)
    out = out_dir or new_run_dir(spark, "quarantine")
    return write_and_read(c.quarantine, f"{out}/quarantine")


def delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per chip delivery audit: repeats, rejects, missing values, late blocks, unmatched samples."""
    c = Cohort.read(spark, root)
    return ingest.delivery_audit(c.tables.measurements, c.tables.probes, c.tables.sample_meta,
                                 c.tables.assay_runs)


def sample_probe_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The long expression matrix: one averaged value per sample and probe."""
    return Cohort.read(spark, root).matrix


def preprocess_metadata(spark: SparkSession, root: str) -> DataFrame:
    """One row per sample: binary response, activity score and coded gender."""
    c = Cohort.read(spark, root)
    return metadata.preprocess_metadata(c.tables.sample_meta, c.gender_dictionary)


def constant_column_report(spark: SparkSession, root: str) -> DataFrame:
    """Metadata columns holding a single value, with that value and counts."""
    return metadata.constant_columns(Cohort.read(spark, root).tables.sample_meta)


def encode_gender(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The gender dictionary, saved for scoring later batches."""
    c = Cohort.read(spark, root)
    out = out_dir or new_run_dir(spark, "gender")
    return write_and_read(c.gender_dictionary, f"{out}/gender_dictionary")


def upsert_labels(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Current label table after merging late assessments and corrections."""
    c = Cohort.read(spark, root)
    out = out_dir or new_run_dir(spark, "labels")
    labels = metadata.upsert_labels(c.tables.sample_meta, c.tables.label_updates)
    return write_and_read(labels, f"{out}/labels_current")


def feature_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Model features in fixed order: probes by id, then the covariates."""
    return Cohort.read(spark, root).catalogue


def join_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Measured samples joined to metadata (inner), with chip and probe counts."""
    c = Cohort.read(spark, root)
    return c.joined.join(c.value_counts, "sample_id").select("sample_id", "n_runs", "n_values", "y", "das")


def drop_unreliable_samples(spark: SparkSession, root: str) -> DataFrame:
    """Joined samples after removing those with neither label nor score, when few."""
    return Cohort.read(spark, root).kept.select("sample_id", "y", "das", "removed")


def zscore_features(spark: SparkSession, root: str) -> DataFrame:
    """The scaled expression matrix: per-probe population z-scores over kept samples."""
    return Cohort.read(spark, root).z


def zscore_covariate(spark: SparkSession, root: str) -> DataFrame:
    """The activity score standardised with the sample deviation over kept samples."""
    return Cohort.read(spark, root).samples_prepared.select("sample_id", "das", "das_z")


def scaler_statistics(c: Cohort, probe_stats: DataFrame | None = None) -> DataFrame:
    """Per-probe ``n, mean, std_pop`` (by default of all probes) plus a ``das`` row holding the sample deviation."""
    probe_stats = probe_stats if probe_stats is not None else c.probe_stats
    n, mean, sd = c.das_stats
    das = c.spark.createDataFrame([("das", n, mean, sd)],
                                  "probe_id string, n long, mean double, std_pop double")
    return probe_stats.select("probe_id", F.col("n").cast("long"), "mean", "std_pop").unionByName(das)


def scaler_fit(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fit and save the scaling statistics for reuse when scoring new batches."""
    c = Cohort.read(spark, root)
    out = out_dir or new_run_dir(spark, "scaler")
    return write_and_read(scaler_statistics(c), f"{out}/scaler")


def zscore_selected(spark: SparkSession, root: str, panel_name: str = DEFAULT_PANEL) -> DataFrame:
    """Z-scores of one panel's probes only, equal to the full matrix restricted to them."""
    c = Cohort.read(spark, root)
    return c.panel_z(c.panel_probes(panel_name, in_catalogue_only=False))


def panel_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Each panel row checked against the catalogue and the measured data."""
    c = Cohort.read(spark, root)
    from ..operators.panels import panel_coverage as cover
    return cover(c.tables.probe_panels, c.tables.probes, c.flagged_values)


def project_features(spark: SparkSession, root: str, panel_name: str = DEFAULT_PANEL) -> DataFrame:
    """Kept samples projected onto a panel's ordered probe list (long form)."""
    c = Cohort.read(spark, root)
    from ..operators.panels import project_features as project
    listed = c.panel_probes(panel_name, in_catalogue_only=False)
    missing = c.missing_from_catalogue(listed)
    if missing:
        raise ValueError(f"panel {panel_name!r} lists probes missing from the catalogue: {missing}")
    return project(c.panel_values(listed), c.kept, listed)
