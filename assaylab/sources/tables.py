"""Declared schemas of the raw cohort tables and a reader for them.

Reading with a declared schema (instead of inferring one) keeps types stable
across deliveries and lets the Parquet scan prune columns and push filters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MEASUREMENTS_SCHEMA = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("probe_id", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("detection", T.StringType()),
    T.StructField("measured_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

SAMPLE_META_SCHEMA = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("sample_code", T.StringType()),
    T.StructField("site_id", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("das28", T.DoubleType()),
    T.StructField("response_status", T.StringType()),
    T.StructField("tissue", T.StringType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("treatment_arm", T.StringType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("notes", T.StringType()),
])

LABEL_UPDATES_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("sample_id", T.LongType()),
    T.StructField("assessed_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("das28", T.DoubleType()),
    T.StructField("response_status", T.StringType()),
    T.StructField("source", T.StringType()),
])

ASSAY_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("batch_code", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("lab", T.StringType()),
    T.StructField("scanned_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("qc_status", T.StringType()),
    T.StructField("chip_temp_c", T.DoubleType()),
])

PROBES_SCHEMA = T.StructType([
    T.StructField("probe_id", T.StringType()),
    T.StructField("gene_symbol", T.StringType()),
    T.StructField("chromosome", T.StringType()),
    T.StructField("is_control", T.BooleanType()),
    T.StructField("description", T.StringType()),
])

PROBE_PANELS_SCHEMA = T.StructType([
    T.StructField("panel_id", T.IntegerType()),
    T.StructField("panel_name", T.StringType()),
    T.StructField("probe_id", T.StringType()),
    T.StructField("position", T.IntegerType()),
])

#: Lines of CSV files that partner studies deliver, one file per study.
STUDY_LINES_SCHEMA = T.StructType([
    T.StructField("study_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "measurements": MEASUREMENTS_SCHEMA,
    "sample_meta": SAMPLE_META_SCHEMA,
    "label_updates": LABEL_UPDATES_SCHEMA,
    "assay_runs": ASSAY_RUNS_SCHEMA,
    "probes": PROBES_SCHEMA,
    "probe_panels": PROBE_PANELS_SCHEMA,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one cohort table ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_study_lines(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The lines of every study's file of one kind: ``matrix_lines`` or ``metadata_lines``."""
    return spark.read.schema(STUDY_LINES_SCHEMA).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class CohortTables:
    """The raw tables of one cohort delivery."""

    measurements: DataFrame
    sample_meta: DataFrame
    probes: DataFrame
    probe_panels: DataFrame
    label_updates: DataFrame
    assay_runs: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "CohortTables":
        return cls(**{name: read_table(spark, root, name) for name in SCHEMAS})
