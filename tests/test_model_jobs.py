"""Model, selection and component jobs on a small cohort, each against the law it promises."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from assaylab.operators import metadata, models
from assaylab.plans import modeling, prepare, select
from assaylab.plans.cohort import Cohort

ROUNDS = 2  # of boosting, where a job takes it


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def panel(spark, small):
    rows, probes = modeling.panel_rows(Cohort.read(spark, small), labelled=False)
    return rows.orderBy("sample_id").toPandas(), probes


def test_panel_jobs_read_only_their_probes(spark, small):
    c = Cohort.read(spark, small)
    plan = c.matrix_of(["p1", "p2"])._jdf.queryExecution().executedPlan().toString()
    assert "In(probe_id, [p1,p2])" in plan


def test_logistic_gradient_is_zero_and_scores_follow(spark, small, panel):
    rows, probes = panel
    w = {r["feature"]: r["coefficient"] for r in modeling.fit_logistic(spark, small).collect()}
    coef, b = np.array([w[p] for p in probes]), w["(intercept)"]
    lab = rows[rows["y"].notna()]
    x, y = np.stack(lab["x"]), lab["y"].to_numpy(float)
    p = 1 / (1 + np.exp(-(x @ coef + b)))
    assert np.abs(x.T @ (p - y) + coef).max() < 1e-4 and abs((p - y).sum()) < 1e-4
    scores = {r["sample_id"]: r["y_pred_prob"] for r in modeling.predict(spark, small).collect()}
    want = 1 / (1 + np.exp(-(np.stack(rows["x"]) @ coef + b)))
    assert list(scores) and np.allclose([scores[i] for i in rows["sample_id"]], want, atol=1e-6)


def test_tree_importances_are_shares(spark, small, panel):
    for got in (modeling.fit_forest(spark, small), modeling.fit_boosted(spark, small, boosted_rounds=ROUNDS)):
        share = {r["feature"]: r["importance"] for r in got.collect()}
        assert list(share) == panel[1] and min(share.values()) >= 0 and abs(sum(share.values()) - 1) < 1e-9


def test_reloaded_models_score_every_sample(spark, small, panel):
    got = modeling.model_roundtrip(spark, small, boosted_rounds=ROUNDS).groupBy("model").agg(
        F.count("*").alias("n"), F.count_if(F.col("y_pred_prob").between(0, 1)).alias("ok")).collect()
    assert {tuple(r) for r in got} == {(m, len(panel[0]), len(panel[0])) for m in models.MODEL_NAMES}


def test_training_validates_on_the_test_rows_and_scoring_uses_its_models(spark, small, panel, tmp_path):
    metrics, saved = modeling.train_models(Cohort.read(spark, small), str(tmp_path), names=(models.LOGISTIC, models.BOOSTED),
                                           boosted_rounds=ROUNDS)
    n = panel[0]["y"].notna().sum()
    for r in metrics.where("metric in ('tn', 'fp', 'fn', 'tp')").groupBy("model").agg(F.sum("value").alias("n")).collect():
        assert r["n"] == -(-n * 2 // 10)
    scored = modeling.score_batch(spark, Cohort.read(spark, small), saved)
    assert {r["model"] for r in scored.select("model").distinct().collect()} == {models.LOGISTIC, models.BOOSTED}
    assert scored.where("confidence < 0.5 or y_pred != int(y_pred_prob > 0.5)").count() == 0


def test_constant_columns_hold_one_value(spark, small):
    meta = spark.read.parquet(f"{small}/sample_meta.parquet").toPandas()
    got = {r["column_name"]: r["n_null"] for r in prepare.constant_column_report(spark, small).collect()}
    assert got == {c: meta[c].isna().sum() for c in meta if meta[c].nunique() == 1}
    assert metadata.droppable_columns(spark.createDataFrame([(1, "a", "b")], "sample_id long, gender string, tissue string")) == ["tissue"]


def test_pruned_panel_has_no_close_pair_and_is_topped_up(spark, small):
    kept = [r["probe_id"] for r in sorted(select.prune_redundant(spark, small).collect())]
    c = Cohort.read(spark, small)
    r = select.correlations(c, kept)
    assert all(v is None or v < select.PRUNE_THRESHOLD for (a, b), v in r.items() if a != b)
    filled = sorted(select.backfill_features(spark, small, m=len(kept) + 2).collect())
    assert len({f["probe_id"] for f in filled}) == len(filled) >= len(kept)
