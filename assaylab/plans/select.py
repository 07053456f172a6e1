"""Feature selection: screening and model votes, redundancy pruning and backfill.

Every list is a DataFrame ``(rank, probe_id, ...)``.  The lists are short
(``2m`` probes each), so the vote, the pruning walk and the backfill run on
the driver over at most a few dozen names.  The statistics and model fits
behind them are Spark jobs over the whole cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..operators import models, screening, splits
from ..session import bounded_broadcast, cut_lineage, new_run_dir
from . import results
from .cohort import DEFAULT_SIGNATURE_PANEL, Cohort
from .screen import candidate_matrix, panel_correlations

DEFAULT_M = 10
PRUNE_THRESHOLD = 0.9
SELECTION_TEST_SIZE = 0.15


def top_k(scores: DataFrame, score_col: str, k: int, out_col: str | None = None) -> DataFrame:
    """The ``k`` highest non-NULL scores, ties to the smaller probe id, ranked from 1.

    The ordered limit keeps ``k`` rows per partition and merges them, so only
    the ``k`` winners are numbered in one task, never the whole catalogue.
    """
    order = [F.col(score_col).desc(), F.col("probe_id")]
    top = scores.where(F.col(score_col).isNotNull()).orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "probe_id", F.col(score_col).alias(out_col or score_col)))


def k_for(c: Cohort, m: int) -> int:
    return min(2 * m, c.n_probes)


def anova_list(c: Cohort, m: int, rows: DataFrame | None = None) -> DataFrame:
    return top_k(screening.anova_f(c.rows_for(rows)), "f_score", k_for(c, m))


def spearman_list(c: Cohort, rows: DataFrame | None = None) -> DataFrame:
    ranks = screening.rank_statistics(c.rows_for(rows)) if rows is not None else c.ranks
    return screening.top_correlations(screening.spearman(ranks))


def _all_probe_rows(c: Cohort, rows: DataFrame | None) -> tuple[DataFrame, list[str]]:
    labels = c.labelled if rows is None else c.labelled.join(bounded_broadcast(rows.select("sample_id")),
                                                             "sample_id", "left_semi")
    probes = c.catalogue_probes
    positions = c.catalogue.where(F.col("kind") != "covariate")
    return cut_lineage(models.catalogue_matrix(c.z, labels, positions, len(probes))), probes


def _fit_lasso(c: Cohort, rows: DataFrame | None) -> DataFrame:
    data, probes = _all_probe_rows(c, rows)
    n = data.count()
    fit = models.lasso(n).fit(models._mllib_frame(data, n, len(probes)).cache())
    coefs = fit.coefficients.toArray()
    return c.spark.createDataFrame([(p, float(w)) for p, w in zip(probes, coefs)], "probe_id string, coef double")


def lasso_coefficients(c: Cohort, rows: DataFrame | None = None) -> DataFrame:
    """``probe_id, coef`` of the L1 logistic model (C = 1) over every probe's z (missing as 0).

    The fit over all labelled kept samples is shared by several jobs, so it
    is kept as a result of the cohort folder.
    """
    if rows is not None or c.root is None:
        return _fit_lasso(c, rows)
    path = results.result_path(c.spark, c.root, "lasso", {})
    if not results.is_complete(c.spark, path):
        _fit_lasso(c, None).write.mode("overwrite").parquet(path)
    return c.spark.read.parquet(path)


def lasso_list(c: Cohort, m: int, rows: DataFrame | None = None, coefs: DataFrame | None = None) -> DataFrame:
    coefs = coefs if coefs is not None else lasso_coefficients(c, rows)
    return top_k(coefs.withColumn("abs_coef", F.abs("coef")), "abs_coef", k_for(c, m))


def _importance_list(c: Cohort, name: str, m: int, rows: DataFrame | None) -> DataFrame:
    data, probes = _all_probe_rows(c, rows)
    f = models.fit(name, data, len(probes))
    imp = f.model.featureImportances.toArray()
    scores = c.spark.createDataFrame([(p, float(v)) for p, v in zip(probes, imp)],
                                     "probe_id string, importance double")
    return top_k(scores, "importance", k_for(c, m))


def forest_list(c: Cohort, m: int, rows: DataFrame | None = None) -> DataFrame:
    return _importance_list(c, models.FOREST, m, rows)


def boosted_list(c: Cohort, m: int, rows: DataFrame | None = None) -> DataFrame:
    return _importance_list(c, models.BOOSTED, m, rows)


def vote(c: Cohort, lists: list[DataFrame]) -> DataFrame:
    """Probes named at least twice across the lists, most votes first, ties by catalogue position."""
    union = lists[0].select("probe_id")
    for l in lists[1:]:
        union = union.unionByName(l.select("probe_id"))
    pos = c.catalogue.select(F.col("feature").alias("probe_id"), "position")
    counts = union.groupBy("probe_id").agg(F.count(F.lit(1)).cast("int").alias("votes")).where("votes >= 2")
    w = Window.orderBy(F.col("votes").desc(), F.col("position"), F.col("probe_id"))
    return (counts.join(pos, "probe_id", "left")
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .select("rank", "probe_id", "votes"))


def prune(candidates: list[str], abs_r: dict[tuple[str, str], float | None], m: int,
          threshold: float = PRUNE_THRESHOLD) -> list[str]:
    """Walk the ordered candidates, keeping one whose |r| with every kept probe is below the threshold.

    With at most ``m`` candidates all are kept; a NULL correlation counts as below.
    """
    if len(candidates) <= m:
        return list(candidates)
    kept: list[str] = []
    for cand in candidates:
        ok = True
        for k in kept:
            r = abs_r.get((min(cand, k), max(cand, k)))
            if r is not None and r >= threshold:
                ok = False
                break
        if ok:
            kept.append(cand)
            if len(kept) == m:
                break
    return kept


def correlations(c: Cohort, candidates: list[str], rows: DataFrame | None = None) -> dict:
    mat = panel_correlations(c, candidates) if rows is None else candidate_matrix(c, candidates, c.rows_for(rows))
    return {(r["probe_a"], r["probe_b"]): r["abs_r"] for r in mat.collect()}


def backfill(kept: list[str], coefs: DataFrame, m: int) -> list[tuple[str, str]]:
    """Append unused probes with a non-zero L1 coefficient, largest first, until ``m`` are listed."""
    out = [(p, "kept") for p in kept]
    if len(kept) >= m:
        return out
    used = set(kept)
    extra = sorted(((abs(r["coef"]), r["probe_id"]) for r in coefs.where(F.col("coef") != 0).collect()),
                   key=lambda t: (-t[0], t[1]))
    for _, p in extra:
        if len(out) >= m:
            break
        if p not in used:
            out.append((p, "backfill"))
            used.add(p)
    return out


def _ranked(spark: SparkSession, names: list, schema: str) -> DataFrame:
    return spark.createDataFrame([(i + 1, *((n,) if isinstance(n, str) else n)) for i, n in enumerate(names)],
                                 schema)


def selection(c: Cohort, m: int = DEFAULT_M, rows: DataFrame | None = None,
              include_boosted: bool = False) -> list[str]:
    """The full selection over ``rows`` (training ids): vote, prune in vote order, backfill."""
    coefs = lasso_coefficients(c, rows)
    lists = [spearman_list(c, rows), anova_list(c, m, rows), lasso_list(c, m, rows, coefs),
             forest_list(c, m, rows)]
    if include_boosted:
        lists.append(boosted_list(c, m, rows))
    voted = [r["probe_id"] for r in sorted(vote(c, lists).collect(), key=lambda r: r["rank"])]
    kept = prune(voted, correlations(c, voted, rows), m)
    return [p for p, _ in backfill(kept, coefs, m)]


def training_rows(c: Cohort, test_size: float = SELECTION_TEST_SIZE, seed: int = 42) -> DataFrame:
    return splits.holdout_split(c.labelled, test_size, seed).where(~F.col("is_test")).select("sample_id")


def selected_list(spark: SparkSession, root: str, m: int = DEFAULT_M) -> list[str]:
    """The selection on the selection training rows, kept as a result of the cohort folder."""
    path = results.result_path(spark, root, "selection", {"m": m})
    if not results.is_complete(spark, path):
        c = Cohort.read(spark, root)
        names = selection(c, m, training_rows(c))
        _ranked(spark, names, "rank int, probe_id string").write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path).collect()
    return [r["probe_id"] for r in sorted(rows, key=lambda r: r["rank"])]


# ---- registered jobs ----------------------------------------------------------------

def select_anova(spark: SparkSession, root: str, m: int = DEFAULT_M) -> DataFrame:
    """Top 2m probes by ANOVA F over labelled kept samples."""
    return anova_list(Cohort.read(spark, root), m)


def select_lasso(spark: SparkSession, root: str, m: int = DEFAULT_M) -> DataFrame:
    """Top 2m probes by absolute L1 logistic coefficient."""
    return lasso_list(Cohort.read(spark, root), m)


def select_forest(spark: SparkSession, root: str, m: int = DEFAULT_M) -> DataFrame:
    """Top 2m probes by random-forest importance."""
    return forest_list(Cohort.read(spark, root), m)


def select_boosted(spark: SparkSession, root: str, m: int = DEFAULT_M) -> DataFrame:
    """Top 2m probes by boosted-tree importance (the optional, slower vote)."""
    return boosted_list(Cohort.read(spark, root), m)


def feature_vote(spark: SparkSession, root: str, m: int = DEFAULT_M) -> DataFrame:
    """Probes named by at least two of the screening and selection lists."""
    c = Cohort.read(spark, root)
    return vote(c, [spearman_list(c), anova_list(c, m), lasso_list(c, m), forest_list(c, m)])


def prune_redundant(spark: SparkSession, root: str, panel_name: str = DEFAULT_SIGNATURE_PANEL,
                    m: int = DEFAULT_M) -> DataFrame:
    """A panel's probes in order, dropping any highly correlated with one already kept."""
    c = Cohort.read(spark, root)
    cands = c.panel_probes(panel_name)
    kept = prune(cands, correlations(c, cands), m)
    return _ranked(spark, kept, "rank int, probe_id string")


def backfill_features(spark: SparkSession, root: str, panel_name: str = DEFAULT_SIGNATURE_PANEL,
                      m: int = DEFAULT_M) -> DataFrame:
    """The pruned panel list, topped up with non-zero L1 probes when short of m."""
    c = Cohort.read(spark, root)
    cands = c.panel_probes(panel_name)
    kept = prune(cands, correlations(c, cands), m)
    return _ranked(spark, backfill(kept, lasso_coefficients(c), m), "rank int, probe_id string, stage string")


def select_features(spark: SparkSession, root: str, m: int = DEFAULT_M, chosen: list[str] | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """The whole selection on the selection training rows; the list is saved for training and scoring."""
    names = list(chosen) if chosen else selected_list(spark, root, m)
    out = _ranked(spark, names, "rank int, probe_id string")
    path = f"{out_dir or new_run_dir(spark, 'selection')}/features"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
