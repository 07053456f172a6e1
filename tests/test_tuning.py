"""Tuning names the best setting, and the usual one scores as in cross-validation; partner studies are scored with saved models."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from assaylab.operators import models
from assaylab.plans import impute, modeling, select, studies
from assaylab.plans.cohort import Cohort


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_settings_reach_the_models():
    assert models.estimator(models.LOGISTIC, 50, setting=10).getRegParam() == pytest.approx(1 / 500)
    assert models.estimator(models.FOREST, 50, setting=5).getMaxDepth() == 5
    assert models.estimator(models.BOOSTED, 50, setting=0.1).getStepSize() == 0.1


def test_external_validation(spark, small, tmp_path, monkeypatch):
    """Every count and rate again from the studies' values, with the saved coefficients."""
    names = (models.LOGISTIC,)
    saved = modeling.train_models(Cohort.read(spark, small), str(tmp_path / "trained"), names=names)
    monkeypatch.setattr(studies, "trained", lambda *_: saved)
    got = {r.study_id: r for r in studies.external_validation(spark, small, out_dir=str(tmp_path)).collect()}
    assert set(got) == {r.study_id for r in spark.read.parquet(f"{small}/matrix_lines.parquet").select("study_id").distinct().collect()}

    model = models.load(spark, *names, saved[1]["models"][models.LOGISTIC]).model
    probes = [r.probe_id for r in spark.read.parquet(saved[1]["features"]).orderBy("rank").collect()]
    cells = studies.read_matrix_csv(spark, small).where(F.col("probe_id").isin(probes)).toPandas()
    meta = studies.read_metadata_csv(spark, small).toPandas().drop_duplicates(["study_id", "sample_name"])
    for study, r in got.items():
        mine = cells[cells.study_id == study].sort_values(["line_no", "column_no"]).drop_duplicates(["probe_id", "sample_name"])
        y = meta[meta.study_id == study].set_index("sample_name").y
        x = mine[mine.sample_name.isin(y.index)].pivot(index="sample_name", columns="probe_id", values="value").reindex(columns=probes)
        z = ((x - x.mean()) / x.std(ddof=0)).dropna()
        p = 1 / (1 + np.exp(-(z.to_numpy() @ model.coefficients.toArray() + model.intercept)))
        want, hit = y.reindex(z.index).to_numpy(float), p > 0.5
        assert r.n_scored == len(z) and r.n_labelled == np.sum(~np.isnan(want))
        assert (r.tn, r.fp, r.fn, r.tp) == tuple(int(np.sum((want == a) & (hit == b))) for a, b in ((0, False), (0, True), (1, False), (1, True)))
        pairs = p[want == 1][:, None] - p[want == 0][None, :]
        assert r.roc_auc == (pytest.approx(np.mean((pairs > 0) + (pairs == 0) / 2)) if pairs.size else None)
