"""The whole research job and its export, with one quick model in place of four."""

import os
from functools import partial

import pytest

from assaylab.operators import models
from assaylab.plans import select


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_boosted_votes_are_the_largest_importances(spark, small, monkeypatch):
    monkeypatch.setattr(models, "fit", partial(models.fit, boosted_rounds=1))
    rows = sorted(select.select_boosted(spark, small, m=3).collect(), key=lambda r: r["rank"])
    shares = [r.importance for r in rows]
    assert 0 < len(rows) <= 6 and shares == sorted(shares, reverse=True) and shares[0] > 0
