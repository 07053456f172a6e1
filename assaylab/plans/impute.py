"""Label imputation, splits and the whole preparation job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import neighbors, patients, quantiles, scaling, splits
from ..session import bounded_broadcast, cut_lineage, new_run_dir
from ..sources.sinks import write_parquet
from .cohort import Cohort
from .prepare import scaler_statistics

VARIANT_COLUMNS = {"y": "y", "y_augment_0.15": "y_aug_015", "y_augment_0.25": "y_aug_025"}


def neighbour_best(c: Cohort) -> DataFrame:
    """Exact best donors of every unlabelled kept sample (unscaled values)."""
    packed = neighbors.pack_samples(c.kept_values, c.catalogue).join(
        c.kept.select("sample_id", "y"), "sample_id")
    packed = packed.persist()
    cols = [F.col(n).alias(n) for n in ("sample_id", "pos", "vals")]
    targets = packed.where(F.col("y").isNull()).select(*cols)
    donors = packed.where(F.col("y").isNotNull()).select(*cols)
    p = c.n_probes
    return neighbors.exact_neighbours(targets, donors, p, targets.count(), donors.count())


def approx_neighbours(c: Cohort) -> DataFrame:
    """Approximate best cosine donor of every unlabelled kept sample."""
    scored = scaling.zscores(c.kept_values, c.probe_stats)
    packed = neighbors.pack_samples(scored, c.catalogue, with_z=True).join(
        bounded_broadcast(c.kept.select("sample_id", F.col("y").isNull().alias("is_target"))), "sample_id")
    return neighbors.approximate_neighbours(packed.persist(), c.n_probes)


def approx_nearest_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """Approximate nearest labelled neighbour by cosine, for cohorts too large for all pairs."""
    return approx_neighbours(Cohort.read(spark, root))


def report(c: Cohort) -> DataFrame:
    if "_report" not in c.__dict__:
        c.__dict__["_report"] = neighbors.neighbour_report(neighbour_best(c)).persist()
    return c.__dict__["_report"]


def variants(c: Cohort) -> DataFrame:
    """``sample_id, variant, y`` for every kept sample and label variant."""
    if "_variants" not in c.__dict__:
        c.__dict__["_variants"] = neighbors.impute_labels(c.kept, report(c)).persist()
    return c.__dict__["_variants"]


def wide_variants(c: Cohort) -> DataFrame:
    """One row per kept sample with ``y``, ``y_aug_015`` and ``y_aug_025``.

    Without imputation (no kept sample lacks a label) both variants equal ``y``.
    """
    v = variants(c)
    wide = (v.groupBy("sample_id").pivot("variant", list(VARIANT_COLUMNS))
            .agg(F.first("y")))
    for name, col in VARIANT_COLUMNS.items():
        wide = wide.withColumnRenamed(name, col)
    if v.where(F.col("variant") != "y").limit(1).count() == 0:
        wide = wide.withColumn("y_aug_015", F.col("y")).withColumn("y_aug_025", F.col("y"))
    return wide.select("sample_id", F.col("y").cast("int"), F.col("y_aug_015").cast("int"),
                       F.col("y_aug_025").cast("int"))


def nearest_neighbor_report(spark: SparkSession, root: str) -> DataFrame:
    """Most similar labelled sample of each unlabelled one, by three measures."""
    return report(Cohort.read(spark, root))


def imputation_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Hide each known label in turn, fill it from the other labelled samples and count how often it is right."""
    c = Cohort.read(spark, root)
    packed = neighbors.pack_samples(c.kept_values, c.catalogue).join(bounded_broadcast(c.labelled.select("sample_id")), "sample_id").persist()
    n = packed.count()
    best = neighbors.exact_neighbours(packed, packed.select(*(F.col(k).alias(k) for k in packed.columns)), c.n_probes, n, n)
    return neighbors.imputation_accuracy(c.labelled, neighbors.neighbour_report(best))


def impute_labels(spark: SparkSession, root: str) -> DataFrame:
    """Label variants filled from agreeing nearest neighbours under two thresholds."""
    return variants(Cohort.read(spark, root))


def holdout_split(spark: SparkSession, root: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded hold-out split of labelled kept samples."""
    return splits.holdout_split(Cohort.read(spark, root).labelled, test_size, seed)


def kfold_split(spark: SparkSession, root: str, n_splits: int = 5, seed: int = 42) -> DataFrame:
    """Seeded k-fold assignment of labelled kept samples."""
    return splits.kfold_split(Cohort.read(spark, root).labelled, n_splits, seed)


def prepared_samples(c: Cohort) -> DataFrame:
    """The prepared sample table: labels and variants, scaled score, coded gender, probe count."""
    w = wide_variants(c)
    s = c.samples_prepared.join(c.value_counts, "sample_id").select(
        "sample_id", "das_z", F.col("gender_code").cast("int"), F.col("n_values").cast("long"))
    out = s.join(w, "sample_id", "left")
    return out.select("sample_id", "y", "y_aug_015", "y_aug_025", "das_z", "gender_code", "n_values")


def write_prepared(c: Cohort, out: str) -> dict[str, str]:
    """Write every table of the prepared cohort; returns their paths."""
    paths = {
        "quarantine": f"{out}/quarantine",
        "features": f"{out}/features_scaled",
        "samples": f"{out}/samples",
        "scaler": f"{out}/scaler",
        "gender_dictionary": f"{out}/gender_dictionary",
    }
    write_parquet(c.quarantine, paths["quarantine"])
    write_parquet(c.z, paths["features"])
    write_parquet(prepared_samples(c), paths["samples"])
    write_parquet(scaler_statistics(c), paths["scaler"])
    write_parquet(c.gender_dictionary, paths["gender_dictionary"])
    return paths


def prepare_cohort(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole preparation: clean, join, drop unreliable samples, impute, scale and write."""
    c = Cohort.read(spark, root)
    paths = write_prepared(c, out_dir or new_run_dir(spark, "prepare"))
    return spark.read.parquet(paths["samples"])


def read_prepared(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Read a prepared cohort back: scaled values joined to the label variants, nothing recomputed."""
    samples = spark.read.parquet(paths["samples"]).select("sample_id", "y", "y_aug_015", "y_aug_025")
    return spark.read.parquet(paths["features"]).join(samples, "sample_id")


def prepared_table_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the prepared cohort, then read it back as a later run would."""
    c = Cohort.read(spark, root)
    paths = write_prepared(c, out_dir or new_run_dir(spark, "prepared"))
    return read_prepared(spark, paths).select("sample_id", "probe_id", "z", "y", "y_aug_015", "y_aug_025")


def grouped_samples(c: Cohort) -> DataFrame:
    """The kept samples by patient; see :func:`patient_groups`."""
    values = quantiles.log_values(c.clean_values).join(c.kept_ids, "sample_id", "left_semi")
    averaged = values.groupBy("sample_id", "probe_id").agg(F.avg("value").alias("value"))
    packed = cut_lineage(neighbors.pack_samples(averaged, c.catalogue))
    return patients.patient_groups(c.kept.select("sample_id", "y"), patients.links(packed, c.n_probes))


def patient_groups(spark: SparkSession, root: str) -> DataFrame:
    """Kept samples grouped by patient: repeat biopsies are found by their expression, on the log scale."""
    return grouped_samples(Cohort.read(spark, root))
