"""Jobs over partner studies, which deliver a matrix and a metadata CSV file each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluate, models, studies
from ..session import bounded_broadcast, cut_lineage, new_run_dir
from ..sources.sinks import write_and_read, write_parquet
from ..sources.tables import read_study_lines
from .cohort import DEFAULT_PANEL
from .modeling import trained


def read_matrix_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every cell of the studies' matrix files, with the text of those that are no numbers."""
    return studies.matrix_cells(read_study_lines(spark, root, "matrix_lines"))


def read_metadata_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the studies' metadata files as label, score and gender."""
    return studies.metadata_rows(read_study_lines(spark, root, "metadata_lines"))


def import_studies(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Import all studies: one row per sample that is measured, described and reliable.

    Written to ``out_dir``: ``measurements`` (long form), ``samples`` (the result) and ``rejected``, the
    matrix cells that are neither missing nor numbers.
    """
    out = out_dir or new_run_dir(spark, "import")
    lines = read_study_lines(spark, root, "matrix_lines")
    cells = write_and_read(studies.matrix_cells(lines), f"{out}/cells")
    write_parquet(cells.where("rejected is not null").drop("value"), f"{out}/rejected")
    samples = cut_lineage(studies.keep_reliable(studies.joined_samples(lines, read_study_lines(spark, root, "metadata_lines"))))
    values = write_and_read(studies.sample_values(cells, samples), f"{out}/measurements")
    counts = values.groupBy("study_id", "sample_name").agg(F.count("value").alias("n_values"))
    result = samples.join(counts, ["study_id", "sample_name"], "left").select(
        "study_id", "sample_name", "y", "das", "gender", F.coalesce("n_values", F.lit(0)).alias("n_values"))
    return write_and_read(result, f"{out}/samples")


def external_validation(spark: SparkSession, root: str, panel_name: str = DEFAULT_PANEL, out_dir: str | None = None) -> DataFrame:
    """How well the cohort's saved models predict response in each partner study.

    A study's values are standardised within the study. Samples that lack a feature are not scored; a
    study without scored samples still has a row per model. The predictions are written to ``out_dir``.
    """
    out = out_dir or new_run_dir(spark, "validation")
    _, artefacts = trained(spark, root, panel_name)
    probes = [r.probe_id for r in spark.read.parquet(artefacts["features"]).orderBy("rank").collect()]
    lines = read_study_lines(spark, root, "matrix_lines")
    samples = cut_lineage(studies.joined_samples(lines, read_study_lines(spark, root, "metadata_lines")).withColumn(
        "sample_id", F.concat_ws("/", "study_id", "column_no")))
    cells = studies.matrix_cells(lines).where(F.col("probe_id").isin(probes))
    z = studies.zscores(studies.sample_values(cells, samples)).join(bounded_broadcast(samples.select("study_id", "sample_name", "sample_id")), ["study_id", "sample_name"])
    rows = cut_lineage(models.panel_matrix(z.select("sample_id", "probe_id", "z"), samples.select("sample_id", "y"), probes, require_label=False))

    scored = None
    for name, path in artefacts["models"].items():
        one = models.load(spark, name, path).score(rows).select("sample_id", F.lit(name).alias("model"), "y_pred", "y_pred_prob")
        scored = one if scored is None else scored.union(one)
    predictions = write_and_read(samples.select("sample_id", "study_id", "sample_name", "y").join(scored, "sample_id").drop("sample_id"), f"{out}/predictions")

    keys = ["study_id", "model"]
    grid = lines.select("study_id").distinct().crossJoin(F.broadcast(spark.createDataFrame([(n,) for n in artefacts["models"]], "model string")))
    counted = predictions.groupBy(*keys).agg(F.count("*").alias("n_scored"), F.count("y").alias("n_labelled"))
    counts = ["n_scored", "n_labelled", "tn", "fp", "fn", "tp"]
    full = (grid.join(counted, keys, "left").join(evaluate.confusion(predictions, keys), keys, "left")
            .select(*keys, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts)))
    rates = evaluate.rates(full, keys).select(*keys, "accuracy", "sensitivity", "specificity")
    auc = evaluate.exact_auc(predictions.where("y is not null"), keys)
    return full.join(rates, keys).join(auc, keys, "left").select(*keys, *counts, "accuracy", "sensitivity", "specificity", "roc_auc")
