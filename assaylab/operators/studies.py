"""Partner studies: many gene x sample and metadata CSV files, read line by line in one table.

Each study's file has a header of its own, so a line's cells are named by the header of its
study. Headers are few and short beside the lines and are joined to them by a size-checked
broadcast. Sample names recur between studies; a sample is known by study and name together.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import response_label
from ..functions.stats import safe_ratio
from ..session import bounded_broadcast
from ..sources.csv_files import cells, decimal, present
from .samples import UNRELIABLE_SHARE

#: Headers of the activity score, by precedence.
SCORE_HEADERS = ("disease activity score (das28)", "das")


def _split(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(headers, rows)``: each study's first line that isn't blank, and the others, as cells."""
    filled = lines.where(F.col("line").rlike(r"\S"))
    first = filled.groupBy("study_id").agg(F.min(F.struct("line_no", "line")).alias("first"))
    headers = first.select("study_id", F.col("first.line_no").alias("header_no"), cells(F.col("first.line")).alias("header"))
    rows = (filled.join(bounded_broadcast(headers), "study_id").where("line_no > header_no")
            .select("study_id", "line_no", "header", cells(F.col("line")).alias("cells")))
    return headers, rows


def matrix_cells(lines: DataFrame) -> DataFrame:
    """One row per matrix line and header column: ``study_id, line_no, column_no, probe_id, sample_name, value, rejected``.

    ``lines`` has ``study_id``, ``line_no`` and ``line``. Columns count from 1 after the probe's. ``value`` is null
    where the cell is absent, stands for a missing value or is no decimal number; in the last
    case ``rejected`` holds its text. Blank lines are skipped, and a file with a header alone has no rows.
    """
    _, rows = _split(lines)
    names = F.slice("header", 2, F.greatest(F.size("header") - 1, F.lit(0)))
    wide = rows.select("study_id", "line_no", F.get("cells", F.lit(0)).alias("probe_id"), "cells", F.posexplode(names).alias("at", "sample_name"))
    named = wide.select("study_id", "line_no", (F.col("at") + 1).alias("column_no"), "probe_id", "sample_name",
                        present(F.get("cells", F.col("at") + 1)).alias("cell"))
    value = decimal(F.col("cell"))
    return named.withColumn("value", value).withColumn("rejected", F.when(F.col("value").isNull(), F.col("cell"))).drop("cell")


def metadata_rows(lines: DataFrame) -> DataFrame:
    """One row per metadata line: ``study_id, line_no, sample_name, gender, das, y``, whatever the order of a file's columns.

    A missing cell or column gives null. ``das`` comes from the first of :data:`SCORE_HEADERS` that the
    file has. If two columns have the same header, the first counts.
    """
    _, rows = _split(lines)
    cell = lambda name: present(F.get("cells", F.array_position("header", F.lit(name)).cast("int") - 1))
    known = lambda name: F.when(F.array_contains("header", name), cell(name))
    score, short = SCORE_HEADERS
    return rows.select(
        "study_id", "line_no", known("SampleID").alias("sample_name"), known("Gender").alias("gender"),
        decimal(F.when(F.array_contains("header", score), cell(score)).otherwise(known(short))).alias("das"),
        response_label(known("Response status")).alias("y"))


def joined_samples(matrix_lines: DataFrame, metadata_lines: DataFrame) -> DataFrame:
    """Samples that a study has in both files: ``study_id, sample_name, column_no, y, das, gender``.

    Names are compared as they are. Of a repeated name the first header column and the first metadata line count.
    """
    headers, _ = _split(matrix_lines)
    columns = (headers.select("study_id", F.posexplode("header").alias("column_no", "sample_name")).where("column_no > 0")
               .groupBy("study_id", "sample_name").agg(F.min("column_no").alias("column_no")))
    meta = metadata_rows(metadata_lines).where("sample_name is not null").groupBy("study_id", "sample_name").agg(
        F.min_by(F.struct("y", "das", "gender"), "line_no").alias("m"))
    return columns.join(meta, ["study_id", "sample_name"]).select("study_id", "sample_name", "column_no", "m.y", "m.das", "m.gender")


def first_lines(cells_: DataFrame) -> DataFrame:
    """Matrix cells without those of lines that repeat an earlier line's probe."""
    probes = cells_.where("column_no = 1").groupBy("study_id", "probe_id").agg(F.min("line_no").alias("first_no"), F.count("*").alias("n"))
    repeated = bounded_broadcast(probes.where("n > 1").select("study_id", F.col("probe_id").alias("again"), "first_no"))
    same = (cells_["study_id"] == repeated["study_id"]) & cells_["probe_id"].eqNullSafe(repeated["again"]) & (cells_["line_no"] > repeated["first_no"])
    return cells_.join(repeated, same, "left_anti")


def sample_values(cells_: DataFrame, samples: DataFrame) -> DataFrame:
    """``study_id, sample_name, probe_id, value`` of the given samples, each probe and sample once."""
    wanted = bounded_broadcast(samples.select("study_id", "column_no"))
    return (first_lines(cells_).join(wanted, ["study_id", "column_no"])
            .select("study_id", "sample_name", "probe_id", "value"))


def keep_reliable(samples: DataFrame, share: float = UNRELIABLE_SHARE) -> DataFrame:
    """Drop samples with neither label nor score from the studies in which they are less than ``share`` of all."""
    bad = F.col("y").isNull() & F.col("das").isNull()
    limit = Fraction(str(share))  # compared exactly: 15 of 100 are not under 15%
    studies = samples.groupBy("study_id").agg((F.count_if(bad) * limit.denominator < F.count("*") * limit.numerator).alias("few"))
    return samples.join(bounded_broadcast(studies), "study_id").where(~(bad & F.col("few"))).drop("few")


def zscores(values: DataFrame) -> DataFrame:
    """Values standardised by probe within each study: minus the mean, by the population deviation; 0 if that is 0."""
    known = values.where("value is not null")
    stats = known.groupBy("study_id", "probe_id").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std_pop"))
    return known.join(bounded_broadcast(stats), ["study_id", "probe_id"]).select(
        "study_id", "sample_name", "probe_id", safe_ratio(F.col("value") - F.col("mean"), F.col("std_pop")).alias("z"))
