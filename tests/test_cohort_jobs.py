"""Jobs without an exact SQL statement, checked against brute force or their stated bounds."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from assaylab.plans import impute, prepare, screen, select
from assaylab.plans.cohort import Cohort

from .compare import duck
from assaylab.plans import reference_sql as rs


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def mid(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _dense_features(spark, root):
    z = prepare.zscore_features(spark, root).toPandas()
    s = prepare.zscore_covariate(spark, root).toPandas().set_index("sample_id")
    kept = prepare.drop_unreliable_samples(spark, root).toPandas()
    lab = sorted(kept.loc[kept["y"].notna(), "sample_id"])
    probes = sorted(spark.read.parquet(f"{root}/probes.parquet").select("probe_id").toPandas()["probe_id"])
    col = {p: i for i, p in enumerate(probes)}
    def mat(ids):
        x = np.zeros((len(ids), len(probes) + 1))
        row = {sid: i for i, sid in enumerate(ids)}
        zz = z[z["sample_id"].isin(row) & z["z"].notna()]
        x[zz["sample_id"].map(row).to_numpy(), zz["probe_id"].map(col).to_numpy()] = zz["z"].to_numpy()
        d = s.loc[ids, "das_z"].fillna(0.0).to_numpy()
        x[:, -1] = d
        return x
    return mat, lab, sorted(kept["sample_id"])


def test_approx_probe_quantiles_stay_within_rank_bound(spark, mid):
    con = duck(mid)
    vals = con.execute(rs.COHORT_STAGES + """
        SELECT probe_id, list(value ORDER BY value) FROM d
        WHERE probe_id IN (SELECT probe_id FROM cat) AND value IS NOT NULL AND NOT isnan(value)
        GROUP BY probe_id""").fetchall()
    exact = {p: v for p, v in vals}
    for r in screen.approx_probe_quantiles(spark, mid).collect():
        v = exact[r["probe_id"]]
        n = len(v)
        assert r["n"] == n and r["q1"] <= r["median"] <= r["q3"]
        for q, p in ((r["q1"], 0.25), (r["median"], 0.5), (r["q3"], 0.75)):
            lo = v.index(q) + 1
            hi = n - v[::-1].index(q)
            target = math.ceil(p * n)
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.01 * n + 1


def test_approx_auc_close_to_exact(spark, mid):
    exact = {r["probe_id"]: r for r in screen.probe_roc_auc(spark, mid).collect()}
    for r in screen.approx_probe_auc(spark, mid).collect():
        e = exact[r["probe_id"]]
        assert (r["n_pos"], r["n_neg"]) == (e["n_pos"], e["n_neg"])
        assert abs(r["auc"] - e["auc"]) <= 0.01


def test_approx_neighbours_within_bound(spark, mid):
    exact = {r["sample_id"]: r["cos_sim"] for r in impute.nearest_neighbor_report(spark, mid).collect()}
    approx = impute.approx_nearest_neighbors(spark, mid).collect()
    assert {r["sample_id"] for r in approx} == set(exact)
    close = sum(1 for r in approx if exact[r["sample_id"]] - r["cos_sim"] <= 0.01)
    assert close >= 0.95 * len(approx)
    assert all(r["cos_sim"] <= exact[r["sample_id"]] + 1e-12 for r in approx)


def test_selection_lists_follow_their_laws(spark, small):
    for job, col in ((select.select_anova, "f_score"), (select.select_lasso, "abs_coef"),
                     (select.select_forest, "importance")):
        rows = sorted(job(spark, small).collect(), key=lambda r: r["rank"])
        assert len(rows) == 20 and len({r["probe_id"] for r in rows}) == 20
        vals = [r[col] for r in rows]
        assert all(a >= b for a, b in zip(vals, vals[1:])) and all(v >= 0 for v in vals)
    votes = [r["votes"] for r in sorted(select.feature_vote(spark, small).collect(), key=lambda r: r["rank"])]
    assert all(2 <= v <= 4 for v in votes) and votes == sorted(votes, reverse=True)
    chosen = select.select_features(spark, small).collect()
    assert len(chosen) <= 10 and len({r["probe_id"] for r in chosen}) == len(chosen)


def test_ranked_profile_scales_its_probes_only(spark, small, monkeypatch):
    def whole(_):
        raise AssertionError("the whole matrix was scaled")

    monkeypatch.setattr(Cohort, "z", property(whole))
    assert screen.ranked_value_profile(spark, small).select("probe_id").distinct().count() == 20
