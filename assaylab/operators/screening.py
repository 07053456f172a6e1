"""Per-probe association with the binary response.

Every statistic here is a probe-keyed aggregate over ``(probe_id, sample_id,
value, y)`` rows of labelled kept samples.

* Pearson r and the ANOVA F come from grouped moments (partial aggregation).
* Spearman, Kendall tau-b and the exact ROC area come from one average-rank
  pass.  Rows collapse to tie groups ``(probe, value)`` first.  A running sum
  over each probe's tie groups gives the average ranks.  With a binary label,
  the rank sum of the positives is all three need (Mann-Whitney ``U``).
  No pairs are formed.
* The candidate correlation matrix sums per-partition Gram blocks of a short
  probe list.  A task emits one row per probe pair, never one per sample pair.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.stats import clamp_unit, pearson_from_moments
from ..session import bounded_broadcast


def labelled_rows(values: DataFrame, samples: DataFrame, value_col: str = "value") -> DataFrame:
    """``(probe_id, sample_id, x, y)`` for kept samples with a label and a non-NULL value."""
    lab = bounded_broadcast(samples.where(F.col("y").isNotNull()).select("sample_id", "y"))
    return (values.where(F.col(value_col).isNotNull())
            .join(lab, "sample_id")
            .select("probe_id", "sample_id", F.col(value_col).alias("x"), F.col("y").cast("double").alias("y")))


def pearson(rows: DataFrame) -> DataFrame:
    """Pearson r of value and label per probe; NULL below two pairs or for a constant side."""
    g = rows.groupBy("probe_id").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"))
    r = clamp_unit(pearson_from_moments(F.col("n"), F.col("cxy"), F.col("vx"), F.col("vy")))
    return g.select("probe_id", "n", r.alias("r"))


def rank_statistics(rows: DataFrame) -> DataFrame:
    """Per probe: ``n``, ``n_pos``, ``n_neg``, positive rank sum ``r1``, tie terms.

    Ranks are average ranks of ``x`` among the probe's rows.  The rows are dealt
    by probe once, which serves the tie groups, the running sum and the totals:
    values seldom repeat, so tie groups would shrink little before a shuffle of their own.
    """
    ties = rows.select("probe_id", "x", "y").repartition("probe_id").groupBy("probe_id", "x").agg(
        F.count(F.lit(1)).alias("t"), F.sum("y").alias("t1"))
    w = (Window.partitionBy("probe_id").orderBy("x")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = ties.withColumn("below", F.sum("t").over(w) - F.col("t"))
    avg_rank = F.col("below") + (F.col("t") + F.lit(1.0)) / F.lit(2.0)
    t = F.col("t").cast("double")
    return ranked.groupBy("probe_id").agg(
        F.sum("t").alias("n"),
        F.sum("t1").cast("long").alias("n_pos"),
        F.sum(F.col("t1") * avg_rank).alias("r1"),
        F.sum(t * (t - 1.0) / 2.0).alias("tie_pairs"),
        F.sum(t * t * t - t).alias("tie_cubes"),
    ).withColumn("n_neg", F.col("n") - F.col("n_pos"))


def _u_stat():
    n1 = F.col("n_pos").cast("double")
    return F.col("r1") - n1 * (n1 + 1.0) / 2.0


def spearman(ranks: DataFrame) -> DataFrame:
    """Spearman r: Pearson of average ranks and the label, from rank sums in closed form."""
    n = F.col("n").cast("double")
    n1 = F.col("n_pos").cast("double")
    n0 = F.col("n_neg").cast("double")
    cov = F.col("r1") / n - (n + 1.0) / 2.0 * n1 / n
    var_r = (n * n - 1.0) / 12.0 - F.col("tie_cubes") / (12.0 * n)
    var_y = n1 * n0 / (n * n)
    r = F.when((F.col("n") >= 2) & (var_r > 1e-12 * n * n) & (var_y > 0),
               cov / F.sqrt(var_r * var_y))
    return ranks.select("probe_id", "n", clamp_unit(r).alias("r"))


def kendall(ranks: DataFrame) -> DataFrame:
    """Kendall tau-b with tie corrections: ``(2U - n0 n1) / sqrt((n(n-1)/2 - T) n0 n1)``."""
    n = F.col("n").cast("double")
    n1 = F.col("n_pos").cast("double")
    n0 = F.col("n_neg").cast("double")
    den = (n * (n - 1.0) / 2.0 - F.col("tie_pairs")) * n0 * n1
    r = F.when((F.col("n") >= 2) & (den > 0), (2.0 * _u_stat() - n0 * n1) / F.sqrt(den))
    return ranks.select("probe_id", "n", clamp_unit(r).alias("r"))


def roc_auc(ranks: DataFrame) -> DataFrame:
    """Exact ROC area ``U / (n_pos n_neg)``, ties counting one half; NULL for one class."""
    n1 = F.col("n_pos").cast("double")
    n0 = F.col("n_neg").cast("double")
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), _u_stat() / (n1 * n0))
    return ranks.select("probe_id", F.col("n_pos").cast("long"), F.col("n_neg").cast("long"),
                        auc.alias("auc"))


def anova_f(rows: DataFrame) -> DataFrame:
    """One-way ANOVA F between the label groups per probe.

    With groups 0 and 1, ``SS_between = n0 n1 / n (mean1 - mean0)^2`` and
    ``SS_within = n0 var0 + n1 var1`` (population variances), which avoids
    the cancellation of raw sums of squares.
    """
    g = rows.groupBy("probe_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("y") == 0).alias("n0"), F.count_if(F.col("y") == 1).alias("n1"),
        F.avg(F.when(F.col("y") == 0, F.col("x"))).alias("m0"),
        F.avg(F.when(F.col("y") == 1, F.col("x"))).alias("m1"),
        F.var_pop(F.when(F.col("y") == 0, F.col("x"))).alias("v0"),
        F.var_pop(F.when(F.col("y") == 1, F.col("x"))).alias("v1"),
    )
    n = F.col("n").cast("double")
    k = (F.col("n0") > 0).cast("int") + (F.col("n1") > 0).cast("int")
    ssb = F.col("n0").cast("double") * F.col("n1").cast("double") / n * F.pow(F.col("m1") - F.col("m0"), 2)
    ssw = F.coalesce(F.col("n0") * F.col("v0"), F.lit(0.0)) + F.coalesce(F.col("n1") * F.col("v1"), F.lit(0.0))
    f = F.when((k >= 2) & (F.col("n") > k) & (ssw > 0), (ssb / (k - 1)) / (ssw / (n - k)))
    return g.select("probe_id", "n", f.alias("f_score"))


def top_correlations(corr: DataFrame, per_side: int = 10) -> DataFrame:
    """The ``per_side`` most positive and most negative correlations, ties to the smaller id."""
    c = corr.where(F.col("r").isNotNull() & (F.col("r") != 0))
    c = c.withColumn("direction", F.when(F.col("r") > 0, F.lit("positive")).otherwise(F.lit("negative")))
    w = Window.partitionBy("direction").orderBy(F.abs("r").desc(), F.col("probe_id"))
    return (c.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= per_side)
            .select("direction", "rank", "probe_id", "r"))


_PAIR_SCHEMA = ("a int, b int, n long, sa double, sb double, saa double, sbb double, sab double, "
                "mina double, maxa double, minb double, maxb double")


def _gram_blocks(c: int):
    """Per-partition pairwise sums for ``c`` candidates (pairwise-complete rows)."""

    def run(batches):
        xs, ms = [], []
        for pdf in batches:
            for idx, vals in zip(pdf["idx"], pdf["vals"]):
                row = np.full(c, np.nan)
                row[np.asarray(idx, dtype=np.int64)] = np.asarray(vals, dtype=np.float64)
                xs.append(row)
        if not xs:
            return
        x = np.vstack(xs)
        m = ~np.isnan(x)
        x0 = np.where(m, x, 0.0)
        mf = m.astype(np.float64)
        n = mf.T @ mf
        sa = x0.T @ mf
        saa = (x0 * x0).T @ mf
        sab = x0.T @ x0
        a_idx, b_idx = np.triu_indices(c, k=1)
        # lo[a, b] / hi[a, b]: range of probe a over the rows where both a and b are present
        lo = np.empty((c, c))
        hi = np.empty((c, c))
        for a in range(c):
            both = m[:, a:a + 1] & m
            col = x[:, a:a + 1]
            lo[a] = np.where(both, col, np.inf).min(axis=0)
            hi[a] = np.where(both, col, -np.inf).max(axis=0)
        mina, maxa = lo[a_idx, b_idx], hi[a_idx, b_idx]
        minb, maxb = lo[b_idx, a_idx], hi[b_idx, a_idx]
        yield pd.DataFrame({
            "a": a_idx.astype(np.int32), "b": b_idx.astype(np.int32),
            "n": n[a_idx, b_idx].astype(np.int64),
            "sa": sa[a_idx, b_idx], "sb": sa[b_idx, a_idx],
            "saa": saa[a_idx, b_idx], "sbb": saa[b_idx, a_idx], "sab": sab[a_idx, b_idx],
            "mina": mina, "maxa": maxa, "minb": minb, "maxb": maxb,
        })

    return run


def candidate_correlations(rows: DataFrame, candidates: list[str], centres: dict[str, float]) -> DataFrame:
    """Absolute Pearson r for every unordered candidate pair ``probe_a < probe_b``.

    ``rows`` are ``(probe_id, sample_id, x, y)`` labelled rows; each pair uses
    the samples having both values.  Values are shifted by ``centres`` (the
    probe means) before summing, which keeps the moment sums well conditioned.
    A side is constant when its minimum equals its maximum over the pair's
    rows, which gives a NULL r exactly.
    """
    spark = rows.sparkSession
    cands = sorted(set(candidates))
    c = len(cands)
    schema = "probe_a string, probe_b string, n long, abs_r double"
    if c < 2:
        return spark.createDataFrame([], schema)
    lookup = spark.createDataFrame(
        [(p, i, float(centres.get(p, 0.0) or 0.0)) for i, p in enumerate(cands)],
        "probe_id string, idx int, centre double")
    packed = (rows.join(F.broadcast(lookup), "probe_id")
              .groupBy("sample_id")
              .agg(F.collect_list("idx").alias("idx"),
                   F.collect_list(F.col("x") - F.col("centre")).alias("vals")))
    sums = (packed.mapInPandas(_gram_blocks(c), _PAIR_SCHEMA)
            .groupBy("a", "b").agg(
                F.sum("n").alias("n"), F.sum("sa").alias("sa"), F.sum("sb").alias("sb"),
                F.sum("saa").alias("saa"), F.sum("sbb").alias("sbb"), F.sum("sab").alias("sab"),
                F.min("mina").alias("mina"), F.max("maxa").alias("maxa"),
                F.min("minb").alias("minb"), F.max("maxb").alias("maxb")))
    n = F.col("n").cast("double")
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    va = F.col("saa") - F.col("sa") * F.col("sa") / n
    vb = F.col("sbb") - F.col("sb") * F.col("sb") / n
    ok = ((F.col("n") >= 2) & (F.col("mina") < F.col("maxa")) & (F.col("minb") < F.col("maxb"))
          & (va > 0) & (vb > 0))
    r = F.when(ok, F.least(F.abs(cov / F.sqrt(va * vb)), F.lit(1.0)))
    names = spark.createDataFrame([(i, p) for i, p in enumerate(cands)], "i int, p string")
    na = F.broadcast(names.select(F.col("i").alias("a"), F.col("p").alias("probe_a")))
    nb = F.broadcast(names.select(F.col("i").alias("b"), F.col("p").alias("probe_b")))
    grid = (spark.createDataFrame([(int(a), int(b)) for a in range(c) for b in range(a + 1, c)], "a int, b int"))
    return (grid.join(sums, ["a", "b"], "left").join(na, "a").join(nb, "b")
            .select("probe_a", "probe_b", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                    r.alias("abs_r")))
