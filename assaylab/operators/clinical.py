"""Response judged from the change in disease activity, by the EULAR criteria."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.labels import activity_score


def response_category(change: Column, latest: Column) -> Column:
    """``good``, ``moderate`` or ``none`` from the score's improvement and where it ended."""
    return (F.when((change > 1.2) & (latest <= 3.2), "good")
            .when((change > 1.2) | ((change > 0.6) & (latest <= 5.1)), "moderate").otherwise("none"))


def clinical_response(sample_meta: DataFrame, label_updates: DataFrame, labels: DataFrame) -> DataFrame:
    """Each sample's first and latest activity score, the response they imply and whether the recorded label agrees.

    Only samples with both scores are returned. The latest score is that of the last visit after collection; among
    equal visits the last to arrive counts. ``labels``: ``sample_id, y``, the recorded labels.
    """
    score = F.nanvl(activity_score("das28"), F.lit(None).cast("double"))
    first = sample_meta.select("sample_id", "collected_at", score.alias("baseline")).where("baseline is not null")
    visits = label_updates.select("sample_id", "assessed_at", "received_at", "update_id", score.alias("score")).where("score is not null")
    last = F.max(F.struct("assessed_at", "received_at", "update_id", "score"))["score"]
    seen = (visits.join(first, "sample_id").where("assessed_at > collected_at")
            .groupBy("sample_id").agg(F.first("baseline").alias("baseline"), last.alias("latest")))
    judged = seen.withColumn("change", F.round(F.col("baseline") - F.col("latest"), 2)).withColumn(
        "category", response_category(F.col("change"), F.col("latest")))
    y = (F.col("category") != "none").cast("int")
    return judged.withColumn("y_clinical", y).join(labels.select("sample_id", "y"), "sample_id", "left").select(
        "sample_id", "baseline", "latest", "change", "category", "y_clinical", "y", (F.col("y_clinical") == F.col("y")).alias("agrees"))
