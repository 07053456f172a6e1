"""Streams over made-up deliveries: out of order, repeated and split over two runs, against the batch result."""

import os

from pyspark.sql import functions as F

from assaylab.operators import metadata, models
from assaylab.plans import modeling
from assaylab.plans.cohort import Cohort
from assaylab.sources.tables import CohortTables
from assaylab.streaming import labels, scoring


def _deliver(rows, folder, parts):
    """Append ``rows`` as one file per part, each holding every ``parts``-th row by hash."""
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(3)))
    for k in parts:
        dealt.where(F.col("_part") == k).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_label_stream_keeps_the_last_assessment_and_writes_only_its_batch(spark, data_dir, tmp_path):
    t = CohortTables.read(spark, os.path.join(data_dir, "odd"))
    assert labels.current_labels(spark, t.sample_meta, f"{tmp_path}/out").where("n_updates > 0").count() == 0
    for parts in ([2, 0], [1, 0]):  # part 0 is delivered twice
        _deliver(t.label_updates, f"{tmp_path}/landing", parts)
        labels.start_label_stream(spark, f"{tmp_path}/landing", t.sample_meta, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    got, want = labels.current_labels(spark, t.sample_meta, f"{tmp_path}/out"), metadata.upsert_labels(t.sample_meta, t.label_updates)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    known = t.label_updates.join(t.sample_meta, "sample_id", "left_semi").select("update_id").distinct().count()
    assert spark.read.parquet(f"{tmp_path}/out/state").agg(F.sum("n_updates")).first()[0] == known


def test_scoring_stream_equals_the_batch_scores(spark, data_dir, tmp_path):
    c = Cohort.read(spark, os.path.join(data_dir, "sf0.001"))
    _, saved = modeling.train_models(c, f"{tmp_path}/trained", names=(models.LOGISTIC,))
    for parts in ([2], [0, 1, 2]):
        _deliver(c.tables.measurements, f"{tmp_path}/landing", parts)
        scoring.start_scoring_stream(spark, f"{tmp_path}/landing", c.tables.probes, c.tables.sample_meta, saved, f"{tmp_path}/out",
                                     f"{tmp_path}/checkpoint").awaitTermination()
    got = {r.sample_id: r.y_pred_prob for r in scoring.current_predictions(spark, f"{tmp_path}/out").collect()}
    want = {r.sample_id: r.y_pred_prob for r in modeling.score_batch(spark, c, saved).collect()}
    assert want and got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_a_small_batch_is_written_as_one_file_however_many_shuffle_partitions_there_are(spark, tmp_path):
    times = [F.timestamp_seconds(F.col("id")).alias(c) for c in ("received_at", "assessed_at")]
    made = spark.range(200).select("*", F.col("id").alias("update_id"), F.col("id").alias("sample_id"), F.lit(2.5).alias("das28"), *times)
    updates = made.select(*(F.lit(None).cast(f.dataType).alias(f.name) if f.name not in made.columns else F.col(f.name).cast(f.dataType)
                            for f in labels.LABEL_UPDATES_SCHEMA))
    updates.coalesce(1).write.parquet(f"{tmp_path}/landing")
    labels.start_label_stream(spark, f"{tmp_path}/landing", made.select("sample_id"), f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/out/state").count() == 200
    for table in ("seen", "state"):
        assert len(list((tmp_path / "out" / table / "batch=0").glob("*.parquet"))) == 1
