"""Curated probe panels: validation and projection onto an ordered feature list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import bounded_broadcast


def panel_coverage(panels: DataFrame, probes: DataFrame, flagged: DataFrame) -> DataFrame:
    """Per panel row: catalogue membership, repetition within the panel, samples measured.

    ``n_samples`` counts samples with a distinct non-NULL, non-NaN row for the
    probe id, whether or not the id is in the catalogue.
    """
    panel_ids = bounded_broadcast(panels.select("probe_id").distinct())
    measured = (flagged.where(F.col("value").isNotNull() & ~F.isnan("value"))
                .join(panel_ids, "probe_id", "left_semi")
                .groupBy("probe_id").agg(F.countDistinct("sample_id").alias("n_samples")))
    known = probes.select("probe_id").distinct().withColumn("in_catalogue", F.lit(True))
    earlier = Window.partitionBy("panel_id", "probe_id").orderBy("position")
    return (panels.dropDuplicates(["panel_id", "position"])
            .withColumn("repeated", F.row_number().over(earlier) > 1)
            .join(bounded_broadcast(known), "probe_id", "left")
            .join(measured, "probe_id", "left")
            .select("panel_id", "position", "panel_name", "probe_id",
                    F.coalesce("in_catalogue", F.lit(False)).alias("in_catalogue"), "repeated",
                    F.coalesce("n_samples", F.lit(0)).cast("long").alias("n_samples")))


def project_features(values: DataFrame, samples: DataFrame, features: list[str]) -> DataFrame:
    """One row per kept sample and listed probe (``feature_pos`` from 1), value NULL when absent.

    The grid is the samples with the short feature list exploded onto them,
    left-joined to the matrix rows of those probes.
    """
    spark = values.sparkSession
    feats = spark.createDataFrame([(i + 1, p) for i, p in enumerate(features)],
                                  "feature_pos int, probe_id string")
    grid = samples.select("sample_id", "y").withColumn(
        "_f", F.explode(F.array(*[F.struct(F.lit(i + 1).alias("feature_pos"), F.lit(p).alias("probe_id"))
                                  for i, p in enumerate(features)]))).select("sample_id", "y", "_f.*")
    vals = values.join(F.broadcast(feats.select("probe_id")), "probe_id", "left_semi") \
        .select("sample_id", "probe_id", "value")
    return (grid.join(vals, ["sample_id", "probe_id"], "left")
            .select("sample_id", F.col("feature_pos").cast("int"), "probe_id", "value",
                    F.col("y").cast("int")))
