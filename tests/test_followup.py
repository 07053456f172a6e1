"""Follow-up jobs, explained predictions and the normalised distribution, each against a plain version or its law."""

import itertools
import math
import os

import pytest
from pyspark.sql import functions as F

from assaylab.operators import clinical, models, shapley
from assaylab.plans import followup, modeling, prepare
from assaylab.plans.cohort import Cohort
from assaylab.sources.tables import CohortTables


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("change,latest,category", [
    (1.21, 3.2, "good"), (1.21, 3.3, "moderate"), (1.2, 3.2, "moderate"), (0.61, 5.1, "moderate"), (0.61, 5.2, "none"),
    (1.3, 6.0, "moderate"), (0.6, 2.0, "none"), (-1.0, 2.0, "none")])
def test_response_category(spark, change, latest, category):
    assert spark.range(1).select(clinical.response_category(F.lit(change), F.lit(latest))).first()[0] == category


def test_a_snapshot_after_the_last_arrival_is_today(spark, small, tmp_path):
    rows = followup.cohort_as_of(spark, small, "2100-01-01 00:00:00+00:00", str(tmp_path)).collect()
    today = {r.sample_id: r.y for r in prepare.upsert_labels(spark, small).collect()}
    assert rows and all(r.y == r.y_now == today[r.sample_id] for r in rows)
    assert spark.read.parquet(f"{tmp_path}/cohort").select(F.year("as_of")).distinct().collect() == [(2100,)]
    assert followup.cohort_as_of(spark, small, "1999-01-01 00:00:00+00:00").count() == 0


def test_outcomes_of_late_labels(spark, small):
    t = CohortTables.read(spark, small)
    at_first = {r.sample_id: (r.response_status or "").lower() for r in t.sample_meta.collect()}
    late = followup.late_outcomes(t)
    ids = {r.sample_id for r in late.collect()}
    assert ids == {i for i, s in at_first.items() if s not in ("responder", "non_responder")}
    made = [("a", 1, 0.9, 1), ("a", 1, 0.6, 0), ("a", 0, 0.2, 0), ("a", 0, 0.6, 1), ("a", 1, 0.8, None), ("b", 1, 0.7, None)]
    got = followup.outcomes_by_model(spark.createDataFrame(made, "model string, y_pred int, y_pred_prob double, y int"), ("a", "b", "c"))
    assert sorted(map(tuple, got.collect())) == [
        ("a", 4, 1, 1, 1, 1, 1, 0.5, 0.5, 0.5, 0.875), ("b", 0, 1, 0, 0, 0, 0, 0.0, 0.0, 0.0, None), ("c", 0, 0, 0, 0, 0, 0, 0.0, 0.0, 0.0, None)]


def test_contributions_equal_the_average_over_all_orders(spark):
    m, x = 4, [0.5, -1.0, 2.0, 3.0]
    model = lambda v: 1 / (1 + math.exp(-(v[0] * v[1] + max(v[2], v[3]) - v[0])))
    rows = shapley.subset_rows(spark.createDataFrame([(8, x)], "sample_id long, x array<double>"), m).collect()
    assert len(rows) == 2**m
    scored = spark.createDataFrame([(r.sample_id, model(r.x)) for r in rows], "sample_id string, y_pred_prob double")
    got = shapley.contributions(scored, m).first()
    want = [0.0] * m
    for order in itertools.permutations(range(m)):
        now = [0.0] * m
        for i in order:
            before, now[i] = model(now), x[i]
            want[i] += (model(now) - before) / math.factorial(m)
    assert (got.sample_id, got.base) == (8, model([0.0] * m)) and got.contributions == pytest.approx(want, abs=1e-12)
    with pytest.raises(ValueError, match="too many subsets"):
        shapley.subset_rows(spark.createDataFrame([(8, x)], "sample_id long, x array<double>"), 21)


def test_explained_predictions_add_up(spark, small, tmp_path):
    c = Cohort.read(spark, small)
    _, saved = modeling.train_models(c, str(tmp_path), names=(models.LOGISTIC, models.NETWORK, models.BOOSTED), boosted_rounds=2)
    rows = modeling.explained(c, saved).persist()
    scores = {(r.sample_id, r.model): r.y_pred_prob for r in modeling.score_batch(spark, c, saved).collect()}
    sums = rows.groupBy("sample_id", "model").agg(F.sum("contribution").alias("moved"), F.min("base").alias("base"), F.collect_set("rank").alias("ranks")).collect()
    assert {(r.sample_id, r.model) for r in sums} == set(scores)
    assert all(r.base + r.moved == pytest.approx(scores[r.sample_id, r.model], abs=1e-9) and len(r.ranks) == 10 for r in sums)
    assert rows.select("model", F.round("base", 12)).distinct().count() == 3
