"""P-values against known values of the F distribution, adjusted ones against a plain version, imputed labels against hidden ones."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from assaylab.operators import significance
from assaylab.plans import impute, screen
from assaylab.plans.cohort import Cohort

# (f, degrees of freedom between and within, chance of at least f); with 2 between it is (1 + 2f/w)^(-w/2)
KNOWN = [(0.0, 1, 10, 1.0), (4.964603, 1, 10, 0.05), (10.044289, 1, 10, 0.01), (3.841459, 1, 10**7, 0.05), (1.0, 7, 7, 0.5), (161.447639, 1, 1, 0.05),
         (3.0, 2, 20, 1.3**-10), (400.0, 2, 60, (1 + 800 / 60) ** -30), (2.866081, 4, 20, 0.05)]


def test_f_tail(spark):
    df = spark.createDataFrame([*KNOWN, (None, 1, 5, None)], "f double, b int, w int, want double")
    rows = df.select("want", significance.f_p_value(F.col("f"), F.col("b"), F.col("w")).alias("p")).collect()
    assert all(r.p == pytest.approx(r.want, rel=2e-6) if r.want is not None else r.p is None for r in rows)


@pytest.mark.parametrize("block", [3, 1000])
def test_adjusted_p_values(spark, monkeypatch, block):
    monkeypatch.setattr(significance, "BLOCK_ROWS", block)
    p = [0.001, 0.001, 0.02, 0.021, 0.0211, 0.3, 0.9, 0.9, 1.0, 0.0, 0.04, 0.04]
    got = {r.id: r.q_value for r in significance.adjust_for_tests(spark.createDataFrame(list(enumerate(p)), "id int, p_value double"), "id").collect()}
    for i, mine in enumerate(p):  # the least of p * N / (number of p-values up to it)
        assert got[i] == pytest.approx(min(1, *(x * len(p) / sum(y <= x for y in p) for x in p if x >= mine)))
    assert significance.adjust_for_tests(spark.createDataFrame([], "id int, p_value double"), "id").count() == 0


def test_significance_job(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = sorted(screen.response_significance(spark, root).collect(), key=lambda r: r.p_value)
    assert len(rows) == screen.anova_f(spark, root).where("f_score is not null").count()
    assert all(0 <= r.p_value <= r.q_value <= 1 for r in rows)
    assert all(a.q_value <= b.q_value and a.f_score >= b.f_score or a.n != b.n for a, b in zip(rows, rows[1:]))


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_imputation_accuracy_equals_brute_force(spark, data_dir, table):
    root = os.path.join(data_dir, table)
    c = Cohort.read(spark, root)
    y = {r.sample_id: r.y for r in c.labelled.collect()}
    wide = c.kept_values.where(F.col("sample_id").isin(list(y))).toPandas().pivot(index="sample_id", columns="probe_id", values="value").sort_index()
    x, ids = wide.to_numpy(), wide.index.to_numpy()
    want = {t: [len(y), 0, 0, 0, 0] for t in ("0.15", "0.25", "none")}
    for i, row in enumerate(x):
        both = ~np.isnan(x) & ~np.isnan(row)
        a, b = np.where(both, row, 0), np.where(both, x, 0)
        square = ((a - b) ** 2).sum(axis=1)
        cos = (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
        mse, cos[i] = square / both.sum(axis=1), -np.inf
        mse[i] = square[i] = np.inf
        best = mse.argmin()
        if best == cos.argmax() == square.argmin():
            for t, counts in want.items():
                if t == "none" or mse[best] <= float(t):
                    counts[1] += 1
                    counts[3 + int(np.sign(y[ids[i]] - y[ids[best]]) > 0) if y[ids[i]] != y[ids[best]] else 2] += 1
    got = {r.threshold: r for r in impute.imputation_accuracy(spark, root).collect()}
    assert {t: list(r)[1:6] for t, r in got.items()} == want
    assert all(r.share_right == (r.n_right / r.n_filled if r.n_filled else None) for r in got.values())
