"""Refitted day types keep the numbers of the stored ones."""

import numpy as np
import pytest
from test_fits import SHAPES, planted

from loadshape.operators import mixture as mx
from loadshape.plans.profiles import build_daily_profiles
from loadshape.plans.refit import refit_day_types, refit_report


@pytest.mark.parametrize("seed", [1, 2])
def test_planted_shapes_keep_their_numbers(spark, seed):
    order = [2, 0, 1]
    stored = mx.Mixture({}, "d", np.full(3, 1 / 3), SHAPES[order] + 0.3, np.full((3, 24), 0.05))
    found = refit_report(planted(spark, 100).cache(), stored, seed).orderBy("component").collect()
    assert np.allclose([r["mean"] for r in found], SHAPES[order], atol=0.1)
    assert [(r.component, r.n_days, r.n_kept) for r in found] == [(j, 100, 100) for j in range(3)]
    assert np.allclose([r.distance for r in found], 0.3 * np.sqrt(24), atol=0.2) and min(min(r.variance) for r in found) >= 1e-6


def test_refit_of_stored_day_types(spark, sf0001):
    found = refit_day_types(spark, sf0001).collect()
    assert sorted(r.component for r in found) == list(range(8)) and sum(r.weight for r in found) == pytest.approx(1)
    assert all(r.n_kept <= r.n_days for r in found) and np.isfinite(found[0].log_likelihood)
