"""Mixtures whose parameters stay in a table, against the same steps in NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadshape.functions import gaussian as gm
from loadshape.operators import mixture_table as table

CENTERS = np.array([[0.0, 0.0, 5.0], [4.0, 0.0, 0.0], [9.0, 9.0, 9.0]])


@pytest.fixture(scope="module")
def points():
    draw = np.random.default_rng(5)
    return np.concatenate([c + draw.normal(size=(200, 3)) @ np.diag([0.3, 0.6, 1.0]) for c in CENTERS])


@pytest.fixture(scope="module")
def rows(spark, points):
    return spark.createDataFrame([(p.tolist(),) for p in points] + [(None,)], "profile array<double>").cache()


def test_sizes_at_most_double():
    assert [table.doubling_sizes(k) for k in (1, 2, 3, 8, 9)] == [[1], [1, 2], [1, 2, 3], [1, 2, 4, 8], [1, 2, 4, 8, 9]]


def test_one_step_matches_numpy(spark, points):
    """Many small parts give the sums of all rows; a component far from every row disappears."""
    weights, means, covs = np.array([0.5, 0.3, 0.2]), np.array([[1.0, 0, 3], [8, 8, 8], [1e6, 0, 0]]), np.tile(np.diag([2.0, 3, 4]).ravel(), (3, 1))
    start = table.parameter_frame([table.parameter_row(j, weights[j], means[j], covs[j], 0.0) for j in range(3)])
    parts = spark.createDataFrame([(i % 7, p.tolist()) for i, p in enumerate(points)], "part int, x array<double>")
    found = table.em_table_step(parts, spark.createDataFrame(start, table.PARAMETERS), len(points), 7, reg=0.0)
    found = found.orderBy("component").collect()
    shares, log_likelihood = gm.posteriors(gm.PreparedMixture("f", weights, means, covs).weighted_log_density(points))
    assert [r.component for r in found] == [0, 1]
    assert sum(r.log_likelihood for r in found) == pytest.approx(log_likelihood.sum())
    for r in found:
        share = shares[:, r.component]
        assert r.weight == pytest.approx(share.mean())
        assert np.allclose(r.mean, np.average(points, axis=0, weights=share))
        assert np.allclose(np.reshape(r.cov, (3, 3)), np.cov(points.T, aweights=share, bias=True))


def test_stored_parts_are_not_shuffled_again(spark, rows):
    parts = rows.dropna().select(F.pmod(F.hash("profile"), F.lit(7)).alias("part"), F.col("profile").alias("x")).repartition(12, "part").persist()
    parts.count()
    start = spark.createDataFrame(table.parameter_frame([table.parameter_row(0, 1.0, np.zeros(3), np.eye(3), 0.0)]), table.PARAMETERS)
    plan = table.em_table_step(parts, start, 600, 7)._jdf.queryExecution().executedPlan().toString()
    parts.unpersist()
    assert plan.split("InMemoryRelation")[0].count("Exchange hashpartitioning(part") == 0
