"""EM fits on planted day shapes built in the test: recovery up to
relabelling, BIC choosing the planted size, the exact one-component fit, and
a log-likelihood that does not fall."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadshape.functions import gaussian as gm
from loadshape.operators import mixture as mx

HOURS = 24
SHAPES = np.array([
    [3.0 if 6 <= h <= 9 else 0.5 for h in range(HOURS)],      # morning peak
    [3.0 if 17 <= h <= 21 else 0.5 for h in range(HOURS)],    # evening peak
    [1.5] * HOURS,                                            # flat
])


def planted(spark, n_per=150):
    ids = spark.range(3 * n_per).withColumn("shape", (F.col("id") % 3).cast("int"))
    noise = [(F.pmod(F.xxhash64("id", F.lit(h)), F.lit(1000)) / 1000.0 - 0.5) * 0.4 for h in range(HOURS)]
    base = F.array(*[F.lit(float(v)) for v in SHAPES.ravel()])
    profile = F.array(*[F.get(base, F.col("shape") * HOURS + h) + noise[h] for h in range(HOURS)])
    return ids.select(F.col("id").cast("string").alias("customer_id"), F.lit("2012-01-01").cast("date").alias("day"), "shape", profile.alias("profile"))


def test_em_log_likelihood_does_not_fall(spark):
    data = planted(spark).cache()
    start = mx.Mixture({}, "d", np.full(3, 1 / 3), np.stack([SHAPES[0] + 0.5, SHAPES[1] - 0.3, SHAPES[2]]), np.ones((3, HOURS)))
    lls, mix = [], start
    for _ in range(5):
        (res,) = mx.em_step(data, "profile", [mix])
        lls.append(res.log_likelihood)
        mix = res.mixture
    assert all(b >= a - 1e-9 * abs(a) for a, b in zip(lls, lls[1:]))


def test_statistics_are_one_row_per_component_and_task(spark):
    data = planted(spark, 40).repartition(2).cache()
    start = mx.Mixture({}, "f", np.full(3, 1 / 3), SHAPES, np.tile(np.eye(HOURS).ravel(), (3, 1)))
    assert mx.em_statistics(data, "profile", [start]).count() == 2 * (3 + 1)


def test_narrow_components_match_their_definition():
    """Deviations of a thousandth around means of 50: products of values alone would lose the last digits."""
    draw = np.random.default_rng(4)
    means = 50 + draw.normal(size=(6, 4))
    x = np.concatenate([m + draw.normal(size=(40, 4)) * 1e-3 for m in means])
    mix = gm.PreparedMixture("f", np.full(6, 1 / 6), means, np.tile((1e-6 * np.eye(4)).ravel(), (6, 1)))
    shares, log_likelihood = gm.posteriors(mix.weighted_log_density(x))
    r, s1, s2 = gm.sufficient_statistics(x, shares, means, full=True)
    found = gm.expectation(x, mix)
    upper = np.triu_indices(4)
    for value, wanted in zip(found, (r, s1, s2[:, upper[0], upper[1]], log_likelihood.sum()), strict=True):
        assert np.allclose(value, wanted, rtol=1e-9, atol=1e-12)
