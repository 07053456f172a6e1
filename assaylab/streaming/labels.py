"""Continuous label updates: the current label table kept right through restarts.

Updates arrive out of assessment order.  The merge is order-insensitive:
per sample, the kept value of each field is the one with the largest
``(assessed_at, received_at, update_id)`` among non-NULL values, a ``max`` of
ordered structs.  A late update assessed earlier can therefore never
override a later one, whatever the arrival order.  Each micro-batch writes its
own per-sample maxima and nothing else; the label table is their maximum over
all batches, taken when it is read.
Exact repeats share ``update_id`` and ``received_at``.  Each batch stores these
keys and drops what an earlier one has, so an update counts once however late it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.metadata import merge_label_state
from ..session import bounded_broadcast
from ..sources.tables import LABEL_UPDATES_SCHEMA
from .state import earlier_batches, read_batches, unseen, with_merged_parts, write_batch

UPDATE_KEY = ["update_id", "received_at"]

STATE_SCHEMA = ("sample_id long, st struct<k:struct<a:timestamp,r:timestamp,u:long>,v:string>, "
                "ds struct<k:struct<a:timestamp,r:timestamp,u:long>,v:double>, "
                "lu struct<a:timestamp,r:timestamp,u:long>, n_updates long")


def _order():
    return F.struct(F.col("assessed_at").alias("a"), F.col("received_at").alias("r"),
                    F.col("update_id").alias("u"))


def batch_state(updates: DataFrame) -> DataFrame:
    """Per-sample maxima of one batch of distinct updates."""
    k = _order()
    return updates.groupBy("sample_id").agg(
        F.max(F.when(F.col("response_status").isNotNull(),
                     F.struct(k.alias("k"), F.col("response_status").alias("v")))).alias("st"),
        F.max(F.when(F.col("das28").isNotNull(), F.struct(k.alias("k"), F.col("das28").alias("v")))).alias("ds"),
        F.max(F.when(F.col("response_status").isNotNull() | F.col("das28").isNotNull(), k)).alias("lu"),
        F.count(F.lit(1)).alias("n_updates"))


def fold_states(batches: DataFrame) -> DataFrame:
    """One state per sample from those of all batches: field maxima and summed update counts."""
    return batches.groupBy("sample_id").agg(*(F.max(c).alias(c) for c in ("st", "ds", "lu")), F.sum("n_updates").alias("n_updates"))


def label_table(sample_meta: DataFrame, state: DataFrame | None) -> DataFrame:
    """The current label table from the folded state."""
    spark = sample_meta.sparkSession
    if state is None:
        state = spark.createDataFrame([], STATE_SCHEMA)
    merged = state.select("sample_id", F.col("st.v").alias("upd_status"), F.col("ds.v").alias("upd_das28"),
                          F.col("lu.u").alias("last_update_id"), "n_updates")
    return merge_label_state(sample_meta, merged)


def start_label_stream(spark: SparkSession, landing: str, sample_meta: DataFrame, out_dir: str,
                       checkpoint: str, files_per_batch: int | None = 1, available_now: bool = True):
    """Start the update stream; each batch adds its part of the state under ``out_dir/state``."""
    known = bounded_broadcast(sample_meta.select("sample_id").cache())
    r = spark.readStream.schema(LABEL_UPDATES_SCHEMA)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", int(files_per_batch))
    updates = r.parquet(landing)

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen(batch, earlier_batches(spark, f"{out_dir}/seen", batch_id), UPDATE_KEY, "received_at").persist()
        write_batch(fresh.select(*UPDATE_KEY), f"{out_dir}/seen", batch_id)
        write_batch(batch_state(fresh.join(known, "sample_id", "left_semi")), f"{out_dir}/state", batch_id)
        fresh.unpersist()

    w = updates.writeStream.foreachBatch(with_merged_parts(sink)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def current_labels(spark: SparkSession, sample_meta: DataFrame, out_dir: str) -> DataFrame:
    batches = read_batches(spark, f"{out_dir}/state")
    return label_table(sample_meta, None if batches is None else fold_states(batches))
