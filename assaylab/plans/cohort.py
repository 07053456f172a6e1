"""The prepared cohort: shared stages of every job, built once per run.

Stages and their shapes (``n`` samples, ``p`` probes, ``r`` raw rows):

=====================  ==============================  =================
stage                  rows                            partitioned by
=====================  ==============================  =================
flagged                distinct raw rows (~ r)         sample_id, probe_id (not cached)
matrix                 sample x probe pairs (~ r)      sample_id, probe_id
joined / kept          samples (n)                     (small)
probe_stats            probes (p)                      (small)
z                      kept sample x probe (~ r)       sample_id, probe_id
=====================  ==============================  =================

The large stages are persisted with MEMORY_AND_DISK so that several outputs
of one job read them once; a lost executor recomputes its partitions from
the scan.  Sample- and probe-level tables are small and are broadcast
behind a size check.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest, metadata, samples, scaling, screening
from ..session import bounded_broadcast
from ..sources.tables import CohortTables

DEFAULT_PANEL = "response_top10"
DEFAULT_SIGNATURE_PANEL = "response_signature_v2"


def _keep(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


class Cohort:
    """Shared, lazily built stages of the cohort preparation."""

    def __init__(self, spark: SparkSession, tables: CohortTables,
                 unreliable_share: float = samples.UNRELIABLE_SHARE, root: str | None = None):
        self.spark = spark
        self.tables = tables
        self.unreliable_share = unreliable_share
        self.root = root  # the folder the tables came from, when read from one

    @classmethod
    def read(cls, spark: SparkSession, root: str, **kw) -> "Cohort":
        return cls(spark, CohortTables.read(spark, root), root=root, **kw)

    def limited_to(self, sample_ids: DataFrame) -> "Cohort":
        """This cohort with only ``sample_ids`` kept: all statistics, z-scores and ranks are theirs alone."""
        part = Cohort(self.spark, self.tables, self.unreliable_share)
        part.matrix, part.catalogue = self.matrix, self.catalogue
        part.kept = _keep(self.kept.join(sample_ids.select("sample_id"), "sample_id", "left_semi"))
        return part

    # ---- ingest -----------------------------------------------------------------
    @cached_property
    def flagged(self) -> DataFrame:
        # Not persisted: most jobs read only the narrower value projection below.
        return ingest.flag_measurements(self.tables.measurements, self.tables.probes)

    @cached_property
    def clean(self) -> DataFrame:
        return ingest.clean_measurements(self.flagged)

    @cached_property
    def flagged_values(self) -> DataFrame:
        """Flagged distinct rows projected to the value columns (a narrower scan)."""
        return ingest.flag_measurements(self.tables.measurements, self.tables.probes, ingest.VALUE_COLUMNS)

    @cached_property
    def clean_values(self) -> DataFrame:
        return ingest.clean_measurements(self.flagged_values, ingest.VALUE_COLUMNS)

    @cached_property
    def clean_chips(self) -> DataFrame:
        """Clean ``(sample_id, run_id, value)`` rows with repeats kept: enough to list samples and chips."""
        rows = ingest.flag_measurements(self.tables.measurements, self.tables.probes,
                                        ["sample_id", "run_id", "probe_id", "value"], dedupe=False)
        return ingest.clean_measurements(rows, ["sample_id", "run_id", "value"])

    @cached_property
    def quarantine(self) -> DataFrame:
        """Distinct faulty rows; a fault shows in the row alone, so few rows are left to compare."""
        flagged = ingest.flag_measurements(self.tables.measurements, self.tables.probes, dedupe=False)
        return ingest.quarantined_measurements(flagged).distinct()

    @cached_property
    def matrix(self) -> DataFrame:
        return _keep(ingest.sample_probe_matrix(self.clean_values))

    def matrix_of(self, probes: list[str]) -> DataFrame:
        """Matrix rows of a few probes. Only their measurements are read, and the full matrix isn't built."""
        return ingest.sample_probe_matrix(self.clean_values.where(F.col("probe_id").isin(list(probes))))

    # ---- samples ----------------------------------------------------------------
    @cached_property
    def gender_dictionary(self) -> DataFrame:
        return _keep(metadata.gender_dictionary(self.tables.sample_meta))

    @cached_property
    def joined(self) -> DataFrame:
        # The measured samples are a set, which repeats cannot change: no distinct pass over rows.
        measured = self.clean_chips.where(F.col("value").isNotNull()).select("sample_id").distinct()
        return _keep(samples.join_metadata(measured, self.tables.sample_meta))

    @cached_property
    def value_counts(self) -> DataFrame:
        """Chips (``n_runs``) and probes (``n_values``) measured per sample, for the reports that list them."""
        return samples.measured_samples(self.clean_chips, self.matrix)

    @cached_property
    def removal(self) -> tuple[bool, int, int]:
        return samples.unreliable_removal(self.joined, self.unreliable_share)

    @cached_property
    def kept(self) -> DataFrame:
        """Kept samples: ``sample_id, y, das, gender, removed``."""
        return _keep(samples.keep_reliable(self.joined, self.removal[0]))

    @cached_property
    def kept_ids(self) -> DataFrame:
        return bounded_broadcast(self.kept.select("sample_id"))

    @cached_property
    def kept_values(self) -> DataFrame:
        """Matrix rows of kept samples (``value`` may be NULL)."""
        return self.matrix.join(self.kept_ids, "sample_id", "left_semi")

    @cached_property
    def probe_stats(self) -> DataFrame:
        return _keep(scaling.probe_statistics(self.kept_values))

    @cached_property
    def z(self) -> DataFrame:
        """``(sample_id, probe_id, z)`` for every kept-sample matrix row."""
        return _keep(scaling.zscores(self.kept_values, self.probe_stats)
                     .select("sample_id", "probe_id", "z"))

    def panel_values(self, probes: list[str]) -> DataFrame:
        """:attr:`kept_values` of a few probes, read by :meth:`matrix_of`."""
        return _keep(self.matrix_of(probes).join(self.kept_ids, "sample_id", "left_semi"))

    def panel_z(self, probes: list[str]) -> DataFrame:
        """:attr:`z` of a few probes, read by :meth:`matrix_of`."""
        values = self.panel_values(probes)
        return scaling.zscores(values, scaling.probe_statistics(values)).select("sample_id", "probe_id", "z")

    @cached_property
    def das_stats(self) -> tuple[int, float | None, float | None]:
        return scaling.covariate_statistics(self.kept, "das")

    @cached_property
    def samples_prepared(self) -> DataFrame:
        """Kept samples with ``das_z`` and ``gender_code``."""
        n, mean, sd = self.das_stats
        s = scaling.standardise_covariate(self.kept, n, mean, sd)
        return _keep(metadata.encode_gender(s, self.gender_dictionary))

    @cached_property
    def labelled(self) -> DataFrame:
        """Kept samples with a label: ``sample_id, y``."""
        return self.kept.where(F.col("y").isNotNull()).select("sample_id", "y")

    # ---- catalogue and panels ---------------------------------------------------
    @cached_property
    def catalogue(self) -> DataFrame:
        return _keep(metadata.feature_catalogue(self.tables.probes))

    @cached_property
    def n_probes(self) -> int:
        """Number of catalogue probes (feature positions 1..n_probes)."""
        return self.catalogue.where(F.col("kind") != "covariate").count()

    @cached_property
    def catalogue_probes(self) -> list[str]:
        """Catalogue probe ids in feature order (a reference table, read to the driver)."""
        rows = (self.catalogue.where(F.col("kind") != "covariate")
                .select("feature", "position").collect())
        return [r["feature"] for r in sorted(rows, key=lambda r: r["position"])]

    def panel_probes(self, panel_name: str, in_catalogue_only: bool = True) -> list[str]:
        """A panel's distinct probe ids in order of first position."""
        rows = (self.tables.probe_panels.where(F.col("panel_name") == panel_name)
                .groupBy("probe_id").agg(F.min("position").alias("first")).collect())
        ordered = [r["probe_id"] for r in sorted(rows, key=lambda r: (r["first"], r["probe_id"]))]
        if not in_catalogue_only:
            return ordered
        known = {r["probe_id"] for r in self.tables.probes
                 .join(self.tables.probe_panels.where(F.col("panel_name") == panel_name)
                       .select("probe_id"), "probe_id", "left_semi")
                 .select("probe_id").collect()}
        return [p for p in ordered if p in known]

    def missing_from_catalogue(self, probe_ids: list[str]) -> list[str]:
        if not probe_ids:
            return []
        found = {r["probe_id"] for r in self.tables.probes
                 .where(F.col("probe_id").isin(probe_ids)).select("probe_id").collect()}
        return [p for p in probe_ids if p not in found]

    # ---- screening inputs -------------------------------------------------------
    @cached_property
    def labelled_rows(self) -> DataFrame:
        """``(probe_id, sample_id, x, y)``: unscaled values of labelled kept samples."""
        return _keep(screening.labelled_rows(self.kept_values, self.kept))

    @cached_property
    def ranks(self) -> DataFrame:
        return _keep(screening.rank_statistics(self.labelled_rows))

    def rows_for(self, sample_ids: DataFrame | None) -> DataFrame:
        """Labelled rows restricted to ``sample_ids`` (for example training rows)."""
        if sample_ids is None:
            return self.labelled_rows
        return self.labelled_rows.join(bounded_broadcast(sample_ids.select("sample_id")),
                                       "sample_id", "left_semi")
