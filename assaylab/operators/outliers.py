"""Samples whose whole profile lies far from the cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .explore import box_statistics


def profile_distances(z: DataFrame) -> DataFrame:
    """``sample_id, n_values, distance, top_probe``: mean squared z over a sample's probes, and the most extreme one."""
    farthest = F.struct((-F.abs("z")).alias("near"), F.col("probe_id"))
    return z.where("z is not null").groupBy("sample_id").agg(
        F.count("*").alias("n_values"), F.avg(F.col("z") * F.col("z")).alias("distance"), F.min(farthest)["probe_id"].alias("top_probe"))


def flag_outliers(distances: DataFrame, reach: float = 1.5) -> DataFrame:
    """Add ``is_outlier``: beyond the third quartile by more than ``reach`` times the quartiles' distance."""
    box = box_statistics(distances.withColumn("cohort", F.lit(1)), ["cohort"], "distance", "sample_id").first()
    limit = F.lit(box["q3"] + reach * (box["q3"] - box["q1"])) if box else F.lit(None).cast("double")
    return distances.select("sample_id", "n_values", "distance", (F.col("distance") > limit).alias("is_outlier"), "top_probe")
