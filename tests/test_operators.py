"""Boundary cases of the operators on small inputs built here, including odd rows."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from assaylab.functions.labels import activity_score, response_label
from assaylab.operators import drift, evaluate, ingest, replicates, samples, splits
from assaylab.plans.select import backfill, prune


def test_response_label_lowercases_without_trimming(spark):
    df = spark.createDataFrame([("RESPONDER",), ("Non_responder",), ("non-responder",), (None,),
                                ("Responder ",)], "s string")
    got = [r["y"] for r in df.select(response_label("s").alias("y")).collect()]
    assert got == [1, 0, None, None, None]


def test_activity_score_sentinel(spark):
    df = spark.createDataFrame([(-9.0,), (3.5,), (None,)], "d double")
    assert [r["a"] for r in df.select(activity_score("d").alias("a")).collect()] == [None, 3.5, None]


@pytest.mark.parametrize("n_bad,removed", [(2, True), (3, False), (15, False)])
def test_unreliable_rule_is_strict_and_exact(spark, n_bad, removed):
    n = 20 if n_bad < 15 else 100
    rows = [(i, None, None) if i < n_bad else (i, 1, 2.0) for i in range(n)]
    df = spark.createDataFrame(rows, "sample_id long, y int, das double")
    flag, m, total = samples.unreliable_removal(df)
    assert (flag, m, total) == (removed, n_bad, n)
    kept = samples.keep_reliable(df, flag).count()
    assert kept == (n - n_bad if removed else n)


def test_splits_have_exact_sizes_and_ignore_partitioning(spark):
    ids = spark.range(47).select(F.col("id").alias("sample_id"))
    a = {r["sample_id"]: r["is_test"] for r in splits.holdout_split(ids, 0.2, 42).collect()}
    b = {r["sample_id"]: r["is_test"] for r in splits.holdout_split(ids.repartition(5), 0.2, 42).collect()}
    assert a == b and sum(a.values()) == 10
    folds = [r["fold"] for r in splits.kfold_split(ids.repartition(3), 5, 42).collect()]
    assert sorted(folds.count(f) for f in range(1, 6)) == [9, 9, 9, 10, 10]
    assert splits.test_count(290, 0.2) == 58 and splits.test_count(10, 0.0) == 0


def test_prune_skips_correlated_and_a_dropped_probe_blocks_nothing():
    r = {("a", "b"): 0.95, ("b", "c"): 0.92, ("a", "c"): 0.1}
    assert prune(["a", "b", "c"], r, 2) == ["a", "c"]
    assert prune(["a", "b"], r, 2) == ["a", "b"]
    assert prune(["a", "b", "c"], {("a", "b"): None}, 2) == ["a", "b"]


def test_backfill_appends_nonzero_largest_first(spark):
    coefs = spark.createDataFrame([("p", 0.5), ("q", -2.0), ("r", 0.0), ("a", 9.0)], "probe_id string, coef double")
    out = backfill(["a"], coefs, 3)
    assert out == [("a", "kept"), ("q", "backfill"), ("p", "backfill")]


def _packed(spark, rows):
    return spark.createDataFrame([(sid, list(range(len(v))), [float(x) for x in v]) for sid, v in rows],
                                 "sample_id long, pos array<int>, vals array<double>")


def test_metrics_on_all_zero_predictions(spark):
    pred = spark.createDataFrame([(i, 0, 0, 0.1) for i in range(4)], "sample_id long, y int, y_pred int, y_pred_prob double")
    pred = pred.withColumn("g", F.lit("x"))
    m = {r["metric"]: r["value"] for r in evaluate.metric_rows(pred, ["g"]).collect()}
    assert m["accuracy"] == 1.0 and m["specificity"] == 1.0
    assert m["sensitivity"] == 0.0 and m["precision"] == 0.0 and m["roc_auc"] is None


def test_exact_auc_counts_ties_half(spark):
    pred = spark.createDataFrame([(1, 1, 0.5), (2, 0, 0.5), (3, 1, 0.9), (4, 0, 0.1)],
                                 "sample_id long, y int, y_pred_prob double").withColumn("g", F.lit(1))
    auc = evaluate.exact_auc(pred, ["g"]).first()["roc_auc"]
    s1, s0 = [0.5, 0.9], [0.5, 0.1]
    brute = np.mean([1.0 if a > b else 0.5 if a == b else 0.0 for a in s1 for b in s0])
    assert auc == brute


def _brute_r(x, o):
    x, o = np.asarray(x, float), np.asarray(o, float)
    if len(x) < 2 or x.var() == 0 or o.var() == 0:
        return None
    return float(np.mean((x - x.mean()) * (o - o.mean())) / math.sqrt(x.var() * o.var()))


def test_replicate_concordance_against_leave_one_out_brute_force(spark):
    """Three chips of one sample, a constant chip, a one-probe overlap and a single-chip sample."""
    rows = [
        (1, 10, "a", 5.0), (1, 10, "b", 7.0), (1, 10, "c", 9.0), (1, 10, "d", 4.0),
        (1, 11, "a", 5.5), (1, 11, "b", 6.5), (1, 11, "c", 9.5), (1, 11, "d", None),
        (1, 12, "a", 8.0), (1, 12, "b", 8.0), (1, 12, "c", 8.0),
        (2, 20, "a", 3.0), (2, 20, "b", 4.0), (2, 21, "b", 4.5), (2, 21, "e", 1.0),
        (3, 30, "a", 2.0), (3, 30, "b", 3.0),
    ]
    df = spark.createDataFrame(rows, "sample_id long, run_id long, probe_id string, value double")
    got = {(r["sample_id"], r["run_id"]): r for r in replicates.replicate_concordance(df).collect()}
    vals = {}
    for s, run, p, v in rows:
        if v is not None:
            vals.setdefault((s, p), {})[run] = v
    want = {}
    for (s, p), by_run in vals.items():
        for run, v in by_run.items():
            others = [w for r2, w in by_run.items() if r2 != run]
            if others:
                want.setdefault((s, run), ([], []))
                want[(s, run)][0].append(v)
                want[(s, run)][1].append(sum(others) / len(others))
    assert set(got) == set(want) == {(1, 10), (1, 11), (1, 12), (2, 20), (2, 21)}
    for k, (x, o) in want.items():
        r = _brute_r(x, o)
        assert got[k]["n_probes"] == len(x)
        assert (got[k]["r"] is None) == (r is None)
        if r is not None:
            assert abs(got[k]["r"] - r) < 1e-12
        assert got[k]["discordant"] == (r is None or r < replicates.MIN_R)
    assert got[(1, 12)]["r"] is None and got[(2, 20)]["n_probes"] == 1


def test_run_drift_uses_chip_medians_and_folds_lab_spelling(spark):
    """Two housekeeping probes on three chips; one chip carries an unlogged outlier."""
    rows = [
        (1, 10, "h1", 8.0), (2, 10, "h1", 8.2), (3, 10, "h1", 50000.0), (1, 10, "h2", 6.0),
        (4, 11, "h1", 9.0), (5, 11, "h1", 9.2), (4, 11, "h2", 7.0),
        (6, 12, "h1", 8.1), (6, 12, "h2", 6.1), (6, 12, "x", 1.0),
    ]
    clean = spark.createDataFrame(rows, "sample_id long, run_id long, probe_id string, value double")
    panel = spark.createDataFrame([("h1",), ("h2",), ("h2",)], "probe_id string")
    runs = spark.createDataFrame([(10, "North Lab ", "v2"), (11, "north lab", "v2.1")],
                                 "run_id long, lab string, platform string")
    got = {r["run_id"]: r for r in drift.run_drift(clean, panel, runs).collect()}
    chip = {(10, "h1"): 8.2, (10, "h2"): 6.0, (11, "h1"): 9.1, (11, "h2"): 7.0,
            (12, "h1"): 8.1, (12, "h2"): 6.1}
    cohort = {p: float(np.median([v for (r, q), v in chip.items() if q == p])) for p in ("h1", "h2")}
    for run in (10, 11, 12):
        shift = np.mean([chip[(run, p)] - cohort[p] for p in ("h1", "h2")])
        assert got[run]["n_probes"] == 2
        assert abs(got[run]["shift"] - shift) < 1e-12
        assert got[run]["drifted"] == (abs(shift) > drift.MAX_SHIFT)
    assert got[10]["lab"] == got[11]["lab"] == "north lab"
    assert got[12]["lab"] is None and got[11]["drifted"]


def test_undefined_correlations_stay_null(spark):
    """A probe with one labelled pair and a constant probe have no correlation, not -1."""
    from assaylab.operators import screening
    rows = spark.createDataFrame(
        [("one", 1, 5.0, 1.0), ("flat", 1, 3.0, 1.0), ("flat", 2, 3.0, 0.0), ("flat", 3, 3.0, 1.0),
         ("ok", 1, 1.0, 0.0), ("ok", 2, 2.0, 1.0), ("ok", 3, 3.0, 1.0)],
        "probe_id string, sample_id long, x double, y double")
    ranks = screening.rank_statistics(rows)
    for frame in (screening.pearson(rows), screening.spearman(ranks), screening.kendall(ranks)):
        got = {r["probe_id"]: r["r"] for r in frame.collect()}
        assert got["one"] is None and got["flat"] is None
        assert got["ok"] is not None and -1.0 <= got["ok"] <= 1.0


def test_ranks_take_one_shuffle(spark):
    from assaylab.operators import screening
    rows = spark.createDataFrame([("a", 1, 5.0, 1.0), ("a", 2, 3.0, 0.0)], "probe_id string, sample_id long, x double, y double")
    plan = screening.rank_statistics(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_repeats_collapse_before_the_ingest_shuffle(spark):
    """A hot group of identical rows is de-duplicated map-side and hashed on the whole row."""
    hot = [(1, 7, "p1", 5.0)] * 50 + [(1, 8, "p1", 6.0), (2, 7, "p2", None)]
    df = spark.createDataFrame(hot, "sample_id long, run_id long, probe_id string, value double")
    out = ingest.distinct_measurements(df, ingest.VALUE_COLUMNS)
    assert sorted(out.collect(), key=lambda r: (r["sample_id"], r["run_id"])) == [
        (1, 7, "p1", 5.0), (1, 8, "p1", 6.0), (2, 7, "p2", None)]
    plan = out._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    exchange = [i for i, line in enumerate(lines) if "Exchange" in line]
    assert exchange, plan
    first = lines[exchange[-1]]  # the exchange nearest the scan
    assert all(c in first for c in ("sample_id", "run_id", "probe_id", "value")), first
    assert any("HashAggregate" in line for line in lines[exchange[-1] + 1:]), plan
