"""Jobs over time: the cohort as it was once known, and outcomes that arrived after a prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clinical, evaluate, ingest, metadata, models, samples
from ..session import cut_lineage, new_run_dir
from ..sources.sinks import write_and_read
from ..sources.tables import CohortTables
from .modeling import score_run

#: The moment that a snapshot shows unless another is asked for.
AS_OF = "2026-01-01 00:00:00+00:00"


def clinical_response(spark: SparkSession, root: str) -> DataFrame:
    """Response by the change in disease activity up to the latest visit, beside the recorded label."""
    t = CohortTables.read(spark, root)
    return clinical.clinical_response(t.sample_meta, t.label_updates, metadata.upsert_labels(t.sample_meta, t.label_updates))


def cohort_as_of(spark: SparkSession, root: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """The training cohort from what had arrived by ``as_of``, with each sample's label of today (``y_now``).

    ``as_of`` is a timestamp with its zone. The written snapshot also carries it, as a column.
    """
    t = CohortTables.read(spark, root)
    moment = F.lit(as_of).cast("timestamp")
    meta = t.sample_meta.where(F.col("collected_at") <= moment)
    columns = ["sample_id", "probe_id", "value"]
    rows = ingest.flag_measurements(t.measurements.where(F.col("loaded_at") <= moment), t.probes, columns, dedupe=False)
    counts = (ingest.clean_measurements(rows, columns).where("value is not null")
              .groupBy("sample_id").agg(F.countDistinct("probe_id").alias("n_values")))
    labels = metadata.upsert_labels(meta, t.label_updates.where(F.col("received_at") <= moment)).select("sample_id", "y", "das")
    joined = cut_lineage(labels.join(counts, "sample_id"))
    kept = samples.keep_reliable(joined, samples.unreliable_removal(joined)[0])
    today = metadata.upsert_labels(t.sample_meta, t.label_updates).select("sample_id", F.col("y").alias("y_now"))
    snapshot = kept.join(today, "sample_id").select("sample_id", "y", "das", "n_values", "y_now", moment.alias("as_of"))
    return write_and_read(snapshot, f"{out_dir or new_run_dir(spark, 'snapshot')}/cohort").drop("as_of")


def outcomes_by_model(predictions: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Counts and rates per model of ``predictions`` (``model, y_pred, y_pred_prob, y``), where ``y`` is null while pending.

    Every model of ``names`` has a row, also without predictions.
    """
    arrived = predictions.groupBy("model").agg(F.count("y").alias("n_outcomes"), F.count_if(F.col("y").isNull()).alias("n_pending"))
    counts = ["n_outcomes", "n_pending", "tn", "fp", "fn", "tp"]
    named = predictions.sparkSession.createDataFrame([(name,) for name in names], "model string")
    full = (named.join(arrived, "model", "left").join(evaluate.confusion(predictions, ["model"]), "model", "left")
            .select("model", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts)))
    rates = evaluate.rates(full, ["model"]).select("model", "accuracy", "sensitivity", "specificity")
    auc = evaluate.exact_auc(predictions.where("y is not null"), ["model"])
    return full.join(rates, "model").join(auc, "model", "left").select("model", *counts, "accuracy", "sensitivity", "specificity", "roc_auc")


def late_outcomes(t: CohortTables) -> DataFrame:
    """``sample_id, y``: today's label, null while pending, of the samples whose metadata alone hold none."""
    unknown = metadata.labelled_metadata(t.sample_meta).where("y is null")
    return metadata.upsert_labels(t.sample_meta, t.label_updates).join(unknown, "sample_id", "left_semi").select("sample_id", "y")


def prospective_validation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The saved models' predictions against responses that were unknown when the models were trained.

    Samples with a label in the metadata never count, updated or not. Every prediction considered is written to
    ``out_dir`` with its outcome.
    """
    out = out_dir or new_run_dir(spark, "prospective")
    considered = score_run(spark, root, out).join(late_outcomes(CohortTables.read(spark, root)), "sample_id")
    return outcomes_by_model(write_and_read(considered, f"{out}/outcomes"), models.MODEL_NAMES)
