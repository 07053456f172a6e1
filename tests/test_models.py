"""Fits and their laws: the four-row fixture, optimum gradients, reloads, names, the network."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from assaylab.operators import models, network

FOUR_ROWS = [(1, 0, [0.1, 0.2]), (2, 1, [1.2, 2.3]), (3, 0, [0.3, 0.24]), (4, 1, [4.4, 2.5])]


@pytest.fixture(scope="module")
def four(spark):
    return spark.createDataFrame(FOUR_ROWS, "sample_id long, y int, x array<double>")


@pytest.mark.parametrize("name", [models.LOGISTIC, models.FOREST])
def test_four_row_fixture_is_reproduced(four, name):
    f = models.fit(name, four, 2)
    got = {r["sample_id"]: r["y_pred"] for r in f.score(four).collect()}
    assert [got[i] for i in (1, 2, 3, 4)] == [0, 1, 0, 1]


def test_logistic_gradient_vanishes_at_optimum(four):
    f = models.fit(models.LOGISTIC, four, 2)
    w = f.model.coefficients.toArray()
    b = f.model.intercept
    x = np.array([r[2] for r in FOUR_ROWS])
    y = np.array([r[1] for r in FOUR_ROWS])
    p = 1 / (1 + np.exp(-(x @ w + b)))
    grad_w = x.T @ (p - y) + w
    grad_b = (p - y).sum()
    assert np.abs(grad_w).max() < 1e-4 and abs(grad_b) < 1e-4


def test_reloaded_models_score_the_same(spark, four, tmp_path):
    for name in (models.LOGISTIC, models.FOREST, models.NETWORK):
        f = models.fit(name, four, 2)
        path = f.save(spark, str(tmp_path / name))
        g = models.load(spark, name, path)
        a = {r["sample_id"]: r["y_pred_prob"] for r in f.score(four).collect()}
        b = {r["sample_id"]: r["y_pred_prob"] for r in g.score(four).collect()}
        assert a == b


def test_unknown_model_name_is_rejected(spark, four):
    with pytest.raises(ValueError):
        models.fit("XGBoost", four, 2)
    with pytest.raises(ValueError):
        models.load(spark, "Perceptron", "/nonexistent")


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(6, 4))
    y = rng.integers(0, 2, size=6)
    params = network.init_weights(4, seed=1)
    masks = [network.dropout_keep(np.arange(6), 1, 1, i, u) for i, u in enumerate(network.HIDDEN)]
    _, grads = network.loss_and_grads(params, x, y, masks)
    for k in (0, 1, 6, 7):
        idx = tuple(rng.integers(0, s) for s in params[k].shape)
        eps = 1e-6
        plus = [p.copy() for p in params]
        minus = [p.copy() for p in params]
        plus[k][idx] += eps
        minus[k][idx] -= eps
        num = (network.loss_and_grads(plus, x, y, masks)[0] - network.loss_and_grads(minus, x, y, masks)[0]) / (2 * eps)
        assert abs(num - grads[k][idx]) < 1e-5 * max(1.0, abs(num))


def test_network_training_ignores_partitioning(spark):
    rng = np.random.default_rng(0)
    rows = [(i, int(rng.integers(0, 2)), rng.normal(size=5).tolist()) for i in range(40)]
    df = spark.createDataFrame(rows, "sample_id long, y int, x array<double>")
    a = network.train_network(df.coalesce(1), 5, epochs=3)
    b = network.train_network(df.repartition(4), 5, epochs=3)
    assert np.allclose(a.losses, b.losses, rtol=1e-10) and all(l > 0 for l in a.losses)
    probs = a.transform(df).select("p0", "p1").collect()
    assert all(abs(r["p0"] + r["p1"] - 1) < 1e-12 for r in probs)


def test_wide_training_rows_are_shared_by_several_tasks(four, monkeypatch):
    assert models.fit_partitions(3_000, 10) == 1 and models.fit_partitions(60_000, 10) == 2
    assert models.fit_partitions(3_000, 12_000) == 36
    monkeypatch.setattr(models, "CELLS_PER_FIT_PARTITION", 4)
    assert models._mllib_frame(four, 4, 2).rdd.getNumPartitions() == 2
