"""Screening and exploratory jobs over the prepared cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import arms, coexpression, evaluate, explore, outliers, scaling, screening, significance
from ..session import bounded_broadcast, cut_lineage
from .cohort import DEFAULT_PANEL, DEFAULT_SIGNATURE_PANEL, Cohort


def corr_pearson(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every probe with the response over labelled kept samples."""
    return screening.pearson(Cohort.read(spark, root).labelled_rows)


def corr_spearman(spark: SparkSession, root: str) -> DataFrame:
    """Spearman rank correlation of every probe with the response (average ranks for ties)."""
    return screening.spearman(Cohort.read(spark, root).ranks)


def corr_kendall(spark: SparkSession, root: str) -> DataFrame:
    """Kendall tau-b of every probe with the response."""
    return screening.kendall(Cohort.read(spark, root).ranks)


def anova_f(spark: SparkSession, root: str) -> DataFrame:
    """One-way ANOVA F of every probe between responders and non-responders."""
    return screening.anova_f(Cohort.read(spark, root).labelled_rows)


def response_significance(spark: SparkSession, root: str) -> DataFrame:
    """P-value of every probe's F score, adjusted for testing all of them at once."""
    scores = screening.anova_f(Cohort.read(spark, root).labelled_rows).where("f_score is not null")
    p = significance.f_p_value(F.col("f_score"), F.lit(1), F.col("n") - 2)
    return significance.adjust_for_tests(cut_lineage(scores.withColumn("p_value", p)), "probe_id")


def arm_specific_markers(spark: SparkSession, root: str) -> DataFrame:
    """Every probe's link with response in each treatment arm, and whether it differs between arms."""
    c = Cohort.read(spark, root)
    treated = bounded_broadcast(c.tables.sample_meta.where("treatment_arm is not null").select("sample_id", "treatment_arm"))
    return arms.arm_differences(c.labelled_rows.join(treated, "sample_id"))


def coexpression_partners(spark: SparkSession, root: str, panel_name: str = DEFAULT_PANEL, k: int = 10) -> DataFrame:
    """For each probe of a panel, the ``k`` catalogue probes that move with it most, with their genes."""
    c = Cohort.read(spark, root)
    found = coexpression.partners(c.kept_values, c.panel_values(c.panel_probes(panel_name)), k)
    genes = c.tables.probes.groupBy(F.col("probe_id").alias("partner_id")).agg(F.min("gene_symbol").alias("gene_symbol"))
    return found.join(genes, "partner_id", "left").select("probe_id", "rank", "partner_id", "gene_symbol", "n", "r")


def sample_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Kept samples by their distance from the cohort's mean profile, with those beyond the box-plot fence marked."""
    return outliers.flag_outliers(cut_lineage(outliers.profile_distances(Cohort.read(spark, root).z)))


def probe_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC area of every probe's value as a response score."""
    return screening.roc_auc(Cohort.read(spark, root).ranks)


def approx_probe_auc(spark: SparkSession, root: str, bins: int = 4096) -> DataFrame:
    """ROC area of every probe from binned class histograms (no per-probe sort)."""
    c = Cohort.read(spark, root)
    return explore.binned_auc(c.labelled_rows, F.col("x"), bins=bins)


def top_correlations(spark: SparkSession, root: str) -> DataFrame:
    """The ten most positive and ten most negative Spearman correlations."""
    c = Cohort.read(spark, root)
    return screening.top_correlations(screening.spearman(c.ranks))


def feature_corr_matrix(spark: SparkSession, root: str,
                        panel_name: str = DEFAULT_SIGNATURE_PANEL) -> DataFrame:
    """Absolute Pearson correlation between every pair of a panel's catalogue probes."""
    c = Cohort.read(spark, root)
    return panel_correlations(c, c.panel_probes(panel_name))


def panel_correlations(c: Cohort, probes: list[str]) -> DataFrame:
    """Pairwise absolute correlations of a panel's probes, reading only their measurements."""
    return candidate_matrix(c, probes, screening.labelled_rows(c.panel_values(probes), c.kept))


def candidate_matrix(c: Cohort, candidates: list[str], rows: DataFrame) -> DataFrame:
    """Pairwise absolute correlations of ``candidates`` over labelled ``rows``."""
    sel = F.broadcast(c.spark.createDataFrame([(p,) for p in candidates] or [("",)], "probe_id string"))
    crow = rows.join(sel, "probe_id", "left_semi")
    centres = {r["probe_id"]: r["m"] for r in crow.groupBy("probe_id").agg(F.avg("x").alias("m")).collect()}
    return screening.candidate_correlations(crow, candidates, centres)


def response_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Kept samples counted by response label and raw gender."""
    return explore.response_crosstab(Cohort.read(spark, root).kept)


def das_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box statistics of the activity score by response group (unknown included)."""
    k = Cohort.read(spark, root).kept
    return explore.box_statistics(k, ["y"], "das", tiebreak="sample_id")


def probe_histogram(spark: SparkSession, root: str, probe: str | None = None,
                    panel_name: str = DEFAULT_PANEL) -> DataFrame:
    """Thirty-bin histogram of one probe's raw distinct values, before any join."""
    c = Cohort.read(spark, root)
    if probe is None:
        first = (c.tables.probe_panels.where((F.col("panel_name") == panel_name) & (F.col("position") == 1))
                 .select("probe_id").limit(1).collect())
        if not first:
            raise ValueError(f"panel {panel_name!r} has no probe at position 1")
        probe = first[0]["probe_id"]
    if c.missing_from_catalogue([probe]):
        raise ValueError(f"probe {probe!r} is not in the catalogue")
    vals = c.flagged_values.where((F.col("probe_id") == probe) & F.col("in_catalogue"))
    return explore.histogram(vals, "value")


def ranked_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Kept samples ordered by z for each top screened probe."""
    c = Cohort.read(spark, root)
    top = screening.top_correlations(screening.spearman(c.ranks)).select("probe_id")
    values = c.kept_values.where(F.col("probe_id").isin([r.probe_id for r in top.collect()]))
    return explore.ranked_value_profile(scaling.zscores(values, scaling.probe_statistics(values)), c.kept, top)


def approx_probe_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of every probe's raw distinct values."""
    c = Cohort.read(spark, root)
    return explore.approx_quantiles(c.flagged_values.where(F.col("in_catalogue")))


def _panel_predictions(c: Cohort, panel_name: str) -> DataFrame:
    probes = c.panel_probes(panel_name)
    lab = bounded_broadcast(c.labelled)
    return (c.panel_z(probes).where(F.col("z").isNotNull()).join(lab, "sample_id")
            .select("probe_id", "y", (F.col("z") > 0).cast("int").alias("y_pred")))


def probe_confusion_matrix(spark: SparkSession, root: str, panel_name: str = DEFAULT_PANEL) -> DataFrame:
    """Confusion counts of the above-mean rule for each probe of a panel."""
    c = Cohort.read(spark, root)
    return evaluate.confusion(_panel_predictions(c, panel_name), ["probe_id"])


def probe_classification_rates(spark: SparkSession, root: str, panel_name: str = DEFAULT_PANEL) -> DataFrame:
    """Rates of the above-mean rule for each probe of a panel."""
    c = Cohort.read(spark, root)
    counts = evaluate.confusion(_panel_predictions(c, panel_name), ["probe_id"])
    return evaluate.rates(counts, ["probe_id"]).select("probe_id", *evaluate.RATE_METRICS)
