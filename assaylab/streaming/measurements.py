"""Continuous measurement ingest: the batch ingest's result, built micro-batch by micro-batch.

Deliveries arrive as Parquet files in a landing folder, in any order.
Exact repeats share the row key and ``loaded_at``.  A batch drops its own and
those that an earlier batch has written, looked up within the batch's range of
load times, so no row is lost for coming late.  Each micro-batch splits into
clean rows and quarantine with the size-checked catalogue broadcast.  It
writes both as its own batch partition, so replays overwrite themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest
from ..sources.tables import MEASUREMENTS_SCHEMA
from .state import earlier_batches, read_batches, unseen, with_merged_parts, write_batch

#: What identical copies of a row share.
ROW_KEY = [*ingest.MEASUREMENT_KEY, "loaded_at"]


def read_deliveries(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream of measurement rows with the declared schema."""
    r = spark.readStream.schema(MEASUREMENTS_SCHEMA)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", int(files_per_batch))
    return r.parquet(landing)


def start_ingest(spark: SparkSession, landing: str, probes: DataFrame, out_dir: str, checkpoint: str,
                 files_per_batch: int | None = 1, available_now: bool = True):
    """Start the ingest stream; returns the running query.

    ``out_dir/clean`` and ``out_dir/quarantine`` receive one partition per
    micro-batch.
    """
    cat = ingest.catalogue_ids(probes.cache())  # broadcast only after a count proves it small

    def sink(batch: DataFrame, batch_id: int) -> None:
        clean, bad = (earlier_batches(spark, f"{out_dir}/{t}", batch_id) for t in ("clean", "quarantine"))
        seen = clean.select(*ROW_KEY).union(bad.select(*ROW_KEY)) if clean is not None and bad is not None else clean
        flagged = unseen(batch, seen, ROW_KEY, "loaded_at").join(cat, "probe_id", "left")
        in_cat = F.coalesce(F.col("in_catalogue"), F.lit(False))
        reason = (F.when(~in_cat, F.lit(ingest.UNKNOWN_PROBE)).when(F.isnan("value"), F.lit(ingest.NAN_VALUE)))
        flagged = flagged.select(*ingest.MEASUREMENT_COLUMNS, reason.alias("reason")).persist()
        write_batch(flagged.where(F.col("reason").isNull()).drop("reason"), f"{out_dir}/clean", batch_id)
        write_batch(flagged.where(F.col("reason").isNotNull()), f"{out_dir}/quarantine", batch_id)
        flagged.unpersist()

    w = read_deliveries(spark, landing, files_per_batch).writeStream \
        .foreachBatch(with_merged_parts(sink)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def clean_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean measurement table accumulated by the stream."""
    df = read_batches(spark, f"{out_dir}/clean")
    if df is None:
        return spark.createDataFrame([], MEASUREMENTS_SCHEMA)
    return df.select(*ingest.MEASUREMENT_COLUMNS)
