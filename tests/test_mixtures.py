"""Mixture scoring and EM against brute-force NumPy over collected rows, and
the hand-derived one-dimensional cases."""

import math

import numpy as np
import pytest
from compare import assert_same, duck_views

from loadshape.functions import gaussian as gm
from loadshape.operators import mixture as mx
from loadshape.plans import mixtures as M
from loadshape.plans import profiles as P


def test_one_dimensional_cases():
    mix = gm.PreparedMixture("d", [0.5, 0.5], [[0.0], [2.0]], [[1.0], [1.0]])
    x = np.array([[0.0], [1.0], [2.0], [100.0]])
    post, ll = gm.posteriors(mix.weighted_log_density(x))
    assert post[0] == pytest.approx([0.880797, 0.119203], abs=1e-6)
    assert post[1] == pytest.approx([0.5, 0.5])
    assert list(gm.labels(mix.weighted_log_density(x))) == [0, 0, 1, 1]
    assert ll == pytest.approx([-1.485158, -1.418939, -1.485158, -4803.612086], abs=1e-6)
    assert ll[:3].sum() == pytest.approx(-4.389254, abs=1e-6)
    assert gm.free_parameters("d", 2, 1) == 5
    assert -2 * ll[:3].sum() + 5 * math.log(3) == pytest.approx(14.271569, abs=1e-6)
    full = gm.PreparedMixture("f", [1.0], [[0.0, 0.0]], [[2.0, 1.0, 1.0, 2.0]])
    dens = full.log_density(np.array([[1.0, 1.0], [1.0, -1.0]]))[:, 0]
    assert dens == pytest.approx([-2.720517, -3.387183], abs=1e-6)


def test_eligible_and_store(spark, odd):
    con = duck_views(odd)
    assert_same(M.eligible_models(spark, odd), con, M.ELIGIBLE_MODELS_SQL)
    assert_same(M.model_store_round_trip(spark, odd), con, M.MODEL_STORE_SQL, digits=17)


def _profiles_np(con):
    rows = con.execute(f"select customer_id, day, profile from ({P.DAILY_PROFILES_SQL})").fetchall()
    return {(r[0], r[1]): np.array(r[2]) for r in rows}


def _model_np(con, where):
    rows = con.execute(f"select component, weight, mean, cov from mixture_models where {where} order by component").fetchall()
    return [r[1] for r in rows], [r[2] for r in rows], [r[3] for r in rows]


def test_label_days_brute_force(spark, sf001):
    con = duck_views(sf001)
    prof = _profiles_np(con)
    keys = list(prof)
    x = np.stack([prof[k] for k in keys])
    got = {(r.cov1, r.k1, r.customer_id, r.day): r.cluster for r in M.label_days(spark, sf001).collect()}
    models = con.execute(
        "select distinct cov1, k1 from mixture_models where level = 1 and k1 >= 2 and k1 not in (239, 296)"
    ).fetchall()
    assert len(got) == len(models) * len(keys)
    for cov1, k1 in models:
        w, m, c = _model_np(con, f"level = 1 and cov1 = '{cov1}' and k1 = {k1}")
        scores = gm.PreparedMixture(cov1, w, m, c).weighted_log_density(x)
        best = scores.argmax(axis=1)
        for i, key in enumerate(keys):
            lab = got[(cov1, k1, key[0], key[1])]
            if lab != best[i]:
                top = np.sort(scores[i])[-2:]
                assert abs(top[1] - top[0]) <= 1e-9 * abs(top[1])


def test_bic_curves_brute_force(spark, sf001):
    con = duck_views(sf001)
    x = np.stack(list(_profiles_np(con).values()))
    got = {(r.cov1, r.k1): r for r in M.bic_curves(spark, sf001).collect()}
    for (cov1, k1), r in got.items():
        w, m, c = _model_np(con, f"level = 1 and cov1 = '{cov1}' and k1 = {k1}")
        ll = gm.log_sum_exp(gm.PreparedMixture(cov1, w, m, c).weighted_log_density(x)).sum()
        q = (k1 - 1) + 24 * k1 + (24 * k1 if cov1 == "d" else 300 * k1)
        assert r.n == len(x) and r.n_params == q
        assert r.log_likelihood == pytest.approx(ll, rel=1e-9)
        assert r.bic == pytest.approx(-2 * ll + q * math.log(len(x)), rel=1e-9)
    assert (("d", 239) in got) and (("d", 1) in got)


def test_segment_scores_and_entropy(spark, odd):
    scored = M.score_segment_models(spark, odd).collect()
    assert scored
    by_model = {}
    for r in scored:
        assert sum(r.posterior) == pytest.approx(1.0)
        by_model.setdefault((r.cov1, r.k1, r.pct, r.cov2, r.k2), []).append(r)
    for key, rows in by_model.items():
        ent = sum(-p * math.log10(p) for r in rows for p in r.posterior if p > 1e-6) / (len(rows) * key[4])
        assert all(r.entropy == pytest.approx(ent, rel=1e-9, abs=1e-12) for r in rows)
    labels = {(r.cov1, r.k1, r.pct, r.cov2, r.k2, r.customer_id): r.segment for r in M.classify_customers(spark, odd).collect()}
    for r in scored:
        assert labels[(r.cov1, r.k1, r.pct, r.cov2, r.k2, r.customer_id)] == int(np.argmax(r.posterior))


def test_em_step_brute_force(spark, sf001):
    con = duck_views(sf001)
    x = np.stack(list(_profiles_np(con).values()))
    for cov1, job in (("d", M.em_step_diagonal), ("f", M.em_step_full)):
        w, m, c = _model_np(con, f"level = 1 and cov1 = '{cov1}' and k1 = 4")
        post, ll = gm.posteriors(gm.PreparedMixture(cov1, w, m, c).weighted_log_density(x))
        r = post.sum(axis=0)
        got = {row.component: row for row in job(spark, sf001).collect()}
        for j in range(4):
            mean = (post[:, j:j + 1] * x).sum(axis=0) / r[j]
            diff = x - mean
            if cov1 == "d":
                cov = (post[:, j:j + 1] * diff * diff).sum(axis=0) / r[j]
                got_cov = got[j].variance
            else:
                cov = ((diff * post[:, j:j + 1]).T @ diff / r[j]).ravel()
                got_cov = got[j].covariance
            assert got[j].weight == pytest.approx(r[j] / len(x), rel=1e-9)
            assert np.allclose(got[j].mean, mean, rtol=1e-9, atol=1e-12)
            assert np.allclose(got_cov, cov, rtol=1e-7, atol=1e-12)
            assert got[j].start_log_likelihood == pytest.approx(ll.sum(), rel=1e-9)


def test_single_component_fit(spark, sf001):
    con = duck_views(sf001)
    x = np.stack(list(_profiles_np(con).values()))
    got = {r.cov: r for r in M.single_component_fit(spark, sf001).collect()}
    assert np.allclose(got["d"].mean, x.mean(axis=0))
    assert np.allclose(got["d"].cov_values, x.var(axis=0))
    assert np.allclose(got["f"].cov_values, np.cov(x.T, bias=True).ravel())


def test_em_steps_with_a_variance_floor(spark, sf001):
    """Every one of ten steps against NumPy; some components collapse onto profiles that share a value."""
    found = {(r.step, r.component): r for r in M.em_iterations_diagonal(spark, sf001).collect()}
    x = np.stack(list(_profiles_np(duck_views(sf001)).values()))
    start = M._start_model(spark, sf001, "d", 8)
    weights, means, variances, before = start.weights, start.means, start.covs, -math.inf
    for step in range(1, 11):
        with np.errstate(divide="ignore"):
            density = np.stack(
                [np.log(w) - 0.5 * (np.log(2 * np.pi * v) + (x - m) ** 2 / v).sum(axis=1) for w, m, v in zip(weights, means, variances)], axis=1
            )
        total = np.logaddexp.reduce(density, axis=1)
        r = np.exp(density - total[:, None])
        assert math.isfinite(total.sum()) and total.sum() >= before - 1e-9 * abs(before)
        before, weights = total.sum(), r.mean(axis=0)
        means = r.T @ x / r.sum(axis=0)[:, None]
        variances = np.stack([np.maximum(r[:, j] @ (x - means[j]) ** 2 / r[:, j].sum(), 1e-6) for j in range(8)])
        for j in range(8):
            row = found[step, j]
            assert row.log_likelihood == pytest.approx(before, rel=1e-8)
            assert row.weight == pytest.approx(weights[j], rel=1e-6) and np.allclose(row.mean, means[j], rtol=1e-6, atol=1e-9)
            assert np.allclose(row.variance, variances[j], rtol=1e-5, atol=1e-10) and min(row.variance) >= 1e-6
    assert any(1e-6 in row.variance for row in found.values())


def test_model_chunks_cover_all(spark, odd):
    models = M.mixture_models(spark, odd)
    chunks = mx.model_chunks(models, mx.MODEL_KEY, max_bytes=200_000)
    assert len(chunks) > 1
    assert sum(c.count() for c in chunks) == models.count()


@pytest.mark.parametrize(("cov_type", "k"), [("d", 9), ("f", 9), ("f", 1)])
def test_expectation_equals_sums_around_each_component(cov_type, k):
    """Also for components too narrow for sums of plain squares, and exactly for a value that is always zero."""
    draw = np.random.default_rng(3)
    x = draw.gamma(1.0, 2.0, (3000, 7))
    x[:, 2] = 0
    spread = np.where(np.arange(k) % 3 == 1, 1e-9, 0.5)[:, None]
    covs = spread * (np.eye(7) + 0.1 * (cov_type == "f")).ravel() if cov_type == "f" else np.tile(spread, (1, 7))
    mix = gm.PreparedMixture(cov_type, np.full(k, 1 / k), x[:k], covs)
    shares, log_likelihood = gm.posteriors(mix.weighted_log_density(x))
    r, s1, s2 = gm.sufficient_statistics(x, shares, x[:k], full=cov_type == "f")
    s2 = s2[:, np.triu_indices(7)[0], np.triu_indices(7)[1]] if cov_type == "f" else s2
    for found, wanted in zip(gm.expectation(x, mix), (r, s1, s2, log_likelihood.sum()), strict=True):
        np.testing.assert_allclose(found, wanted, rtol=1e-8, atol=1e-8)
    assert not gm.expectation(x, mix)[1][:, 2].any()
