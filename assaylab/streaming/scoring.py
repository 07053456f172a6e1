"""Continuous scoring: predictions upserted by sample and model as measurements arrive.

Each micro-batch writes the sum and count of its clean values per sample and
probe, for the model's probes, and rescores only the samples it touched.  It
averages their replicate values over all batches, standardises them with the
saved statistics and scores them with each saved model.  A sample's latest
predictions count when they are read.  A batch therefore writes no more than it
brought, late or repeated rows change a score only through the averaged values,
and a replayed batch replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import models
from ..session import bounded_broadcast
from .measurements import ROW_KEY, read_deliveries
from .state import BATCH_COL, earlier_batches, unseen, with_merged_parts, write_batch

PREDICTION_SCHEMA = "sample_id long, model string, y_pred int, y_pred_prob double, confidence double"


def start_scoring_stream(spark: SparkSession, landing: str, probes: DataFrame, sample_meta: DataFrame,
                         artefacts: dict, out_dir: str, checkpoint: str, files_per_batch: int | None = 1,
                         available_now: bool = True):
    """Start the scoring stream with saved models, feature list and scaling statistics."""
    feats = [r["probe_id"] for r in sorted(spark.read.parquet(artefacts["features"]).collect(),
                                           key=lambda r: r["rank"])]
    stats = bounded_broadcast(spark.read.parquet(artefacts["scaler"]).select("probe_id", "mean", "std_pop").cache())
    fitted = {name: models.load(spark, name, path) for name, path in artefacts["models"].items()}
    wanted = (probes.select("probe_id").distinct()
              .where(F.col("probe_id").isin(*feats)).cache())
    wanted_b = F.broadcast(wanted)
    known = bounded_broadcast(sample_meta.select("sample_id").cache())

    def sink(batch: DataFrame, batch_id: int) -> None:
        good = (batch.where(F.col("value").isNotNull() & ~F.isnan("value"))
                .join(wanted_b, "probe_id", "left_semi"))
        good = unseen(good, earlier_batches(spark, f"{out_dir}/seen", batch_id), ROW_KEY, "loaded_at").persist()
        if good.isEmpty():
            good.unpersist()
            return
        write_batch(good.select(*ROW_KEY), f"{out_dir}/seen", batch_id)
        part = good.groupBy("sample_id", "probe_id").agg(F.sum("value").alias("s"), F.count("value").alias("n"))
        write_batch(part, f"{out_dir}/sums", batch_id)
        touched = part.select("sample_id").distinct().join(known, "sample_id", "left_semi").persist()
        sums = (earlier_batches(spark, f"{out_dir}/sums", batch_id + 1).join(bounded_broadcast(touched), "sample_id", "left_semi")
                .groupBy("sample_id", "probe_id").agg(F.sum("s").alias("s"), F.sum("n").alias("n")))
        z = (sums.join(stats, "probe_id")
             .select("sample_id", "probe_id",
                     F.when(F.col("std_pop") == 0, F.lit(0.0))
                     .otherwise((F.col("s") / F.col("n") - F.col("mean")) / F.col("std_pop")).alias("z")))
        labels = touched.select("sample_id", F.lit(None).cast("int").alias("y"))
        rows = models.panel_matrix(z, labels, feats, require_label=False).cache()
        fresh = None
        for name, f in fitted.items():
            s = f.score(rows).select(
                "sample_id", F.lit(name).alias("model"), "y_pred", "y_pred_prob",
                F.greatest("y_pred_prob", F.lit(1.0) - F.col("y_pred_prob")).alias("confidence"))
            fresh = s if fresh is None else fresh.unionByName(s)
        write_batch(fresh, f"{out_dir}/predictions", batch_id)
        for kept in (rows, touched, good):
            kept.unpersist()

    w = read_deliveries(spark, landing, files_per_batch).writeStream \
        .foreachBatch(with_merged_parts(sink)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def current_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every sample's predictions by the last batch that scored it."""
    batches = earlier_batches(spark, f"{out_dir}/predictions")
    if batches is None:
        return spark.createDataFrame([], PREDICTION_SCHEMA)
    values = ["y_pred", "y_pred_prob", "confidence"]
    last = batches.groupBy("sample_id", "model").agg(F.max(F.struct(BATCH_COL, *values)).alias("last"))
    return last.select("sample_id", "model", *(f"last.{c}" for c in values))
