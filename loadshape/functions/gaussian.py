"""Gaussian mixture arithmetic on NumPy blocks.

These helpers run inside Spark tasks on Arrow batches of feature rows; Spark
partitions the rows and aggregates what the helpers return. Everything is in
log space, so far-away points never underflow to a zero likelihood.

A component's covariance is either diagonal (``'d'``: d variances) or full
(``'f'``: a d x d matrix given row by row)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

LOG_2PI = float(np.log(2.0 * np.pi))
BLOCK_VALUES = 1 << 17
LARGEST_ERROR = 1e-9


class PreparedMixture:
    """One mixture ready for scoring: log weights, means and, per component,
    what the log density needs (inverse variances, or the inverse Cholesky
    factor for a full matrix) and the log determinant."""

    def __init__(self, cov_type: str, weights, means, covs):
        self.cov_type = cov_type
        self.weights = np.asarray(weights, dtype=float)
        self.means = np.asarray(means, dtype=float)
        k, d = self.means.shape
        self.k, self.d = k, d
        with np.errstate(divide="ignore"):
            self.log_weights = np.log(self.weights)
        if cov_type == "d":
            var = np.asarray(covs, dtype=float).reshape(k, d)
            with np.errstate(divide="ignore"):
                self.inv_var = 1.0 / var
                self.log_det = np.log(var).sum(axis=1)
            self.zero_var = var == 0
        else:
            mats = np.asarray(covs, dtype=float).reshape(k, d, d)
            chol = np.linalg.cholesky(mats)
            self.inv_chol = np.linalg.inv(chol)
            self.log_det = 2.0 * np.log(np.diagonal(chol, axis1=1, axis2=2)).sum(axis=1)

    @classmethod
    def from_factors(cls, weights: np.ndarray, means: np.ndarray, inv_chol: np.ndarray, log_det: np.ndarray) -> PreparedMixture:
        """A full-covariance mixture whose inverse Cholesky factors are known already."""
        mixture = cls.__new__(cls)
        mixture.cov_type, mixture.weights, mixture.means = "f", weights, means
        mixture.k, mixture.d = means.shape
        mixture.inv_chol, mixture.log_det, mixture.log_weights = inv_chol, log_det, np.log(weights)
        return mixture

    def log_density(self, x: np.ndarray, components: Sequence[int] | None = None) -> np.ndarray:
        """Log normal densities of the rows of ``x``, one column for each component, or for those in ``components``."""
        components = range(self.k) if components is None else components
        out = np.empty((x.shape[0], len(components)))
        for column, j in enumerate(components):
            diff = x - self.means[j]
            if self.cov_type == "d":
                if self.zero_var[j].any():
                    out[:, column] = self._degenerate(diff, j)
                    continue
                maha = (diff * diff * self.inv_var[j]).sum(axis=1)
            else:
                z = diff @ self.inv_chol[j].T
                maha = (z * z).sum(axis=1)
            out[:, column] = -0.5 * (self.d * LOG_2PI + self.log_det[j] + maha)
        return out

    def _degenerate(self, diff: np.ndarray, j: int) -> np.ndarray:
        """Log density of a component with some zero variances, as the limit
        of a vanishing variance: +inf on the component's point in those
        dimensions, -inf anywhere off it."""
        zero = self.zero_var[j]
        on_point = (diff[:, zero] == 0).all(axis=1)
        return np.where(on_point, np.inf, -np.inf)

    def weighted_log_density(self, x: np.ndarray) -> np.ndarray:
        """``n x k`` scores ``ln w_j + ln N(x | mean_j, cov_j)``."""
        return self.log_density(x) + self.log_weights


def log_sum_exp(scores: np.ndarray) -> np.ndarray:
    """Row-wise ``ln sum exp`` without overflow or underflow (+inf when a
    degenerate component puts infinite density on the row)."""
    top = scores.max(axis=1)
    safe = np.where(np.isfinite(top), top, 0.0)
    with np.errstate(divide="ignore", invalid="ignore"):
        out = safe + np.log(np.exp(scores - safe[:, None]).sum(axis=1))
    return np.where(np.isposinf(top), np.inf, out)


def posteriors(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Membership probabilities and the log-likelihood of each row. A row
    with infinite density splits evenly over the components giving it."""
    ll = log_sum_exp(scores)
    with np.errstate(invalid="ignore"):
        post = np.exp(scores - ll[:, None])
    inf_rows = np.isposinf(ll)
    if inf_rows.any():
        hit = np.isposinf(scores[inf_rows])
        post[inf_rows] = hit / hit.sum(axis=1, keepdims=True)
    return post, ll


def labels(scores: np.ndarray) -> np.ndarray:
    """The most probable component; exact ties go to the lowest index."""
    return scores.argmax(axis=1)


def free_parameters(cov_type: str, k: int, d: int) -> int:
    """Free parameters of a k-component mixture in d dimensions: k - 1
    weights, k d means and the covariance values."""
    cov = {
        "d": k * d,
        "f": k * d * (d + 1) // 2,
        "tied": d * (d + 1) // 2,
        "tied_diagonal": d,
        "spherical": k,
    }[cov_type]
    return (k - 1) + k * d + cov


def sufficient_statistics(x: np.ndarray, resp: np.ndarray, centers: np.ndarray, full: bool):
    """Per component: sum of responsibilities, sum of ``r (x - c)`` and sum of
    ``r (x - c)^2`` (diagonal) or of ``r (x - c)(x - c)^T`` (full), taken
    around ``centers`` (the current means) to keep the sums well conditioned."""
    k = resp.shape[1]
    r_sum = resp.sum(axis=0)
    s1 = np.empty((k, x.shape[1]))
    s2 = []
    for j in range(k):
        diff = x - centers[j]
        rj = resp[:, j][:, None]
        s1[j] = (rj * diff).sum(axis=0)
        if full:
            s2.append((diff * rj).T @ diff)
        else:
            s2.append((rj * diff * diff).sum(axis=0))
    return r_sum, s1, np.asarray(s2)


def expectation(x: np.ndarray, mix: PreparedMixture, centers: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """``sufficient_statistics`` of all rows around ``centers`` (the means of ``mix`` unless given), and the
    log-likelihood. Of the symmetric products of a full mixture only the upper triangle is returned.

    Densities and sums are matrix products over the squares and products of the rows' values, which are
    worked out once for all components. Values that are always zero keep a mean of exactly zero. Where a component is so
    narrow and so far from zero that rounding could exceed ``LARGEST_ERROR``, densities come from its factor, whose
    rounding errors are not squared, and sums are taken around its own center over the rows that have a share in it. The
    narrowest are measured around their own centers throughout. So is every component of a full mixture with few
    components for its width, where that takes less time."""
    d, full = mix.d, mix.cov_type != "d"
    centers = mix.means if centers is None else centers
    a, b = np.triu_indices(d) if full else (np.arange(d), np.arange(d))
    wide, factored = np.zeros(mix.k, dtype=bool), np.zeros(mix.k, dtype=bool)
    if not full or 4 * mix.k >= d:
        with np.errstate(invalid="ignore", over="ignore"):
            precision = np.swapaxes(mix.inv_chol, 1, 2) @ mix.inv_chol if full else None
            squares = precision[:, a, b] * np.where(a == b, 1.0, 2.0) if full else mix.inv_var
            linear = (precision @ mix.means[:, :, None])[:, :, 0] if full else mix.inv_var * mix.means
            farthest = np.maximum(np.abs(mix.means), np.abs(centers))
            wide = np.finfo(float).eps * (np.abs(squares) * farthest[:, a] * farthest[:, b]).sum(axis=1) <= LARGEST_ERROR
            half_squares = 0.5 * squares
            constant = mix.log_weights - 0.5 * (d * LOG_2PI + mix.log_det + (mix.means * linear).sum(axis=1))
            if full:
                factored = ~wide & (np.finfo(float).eps * (np.abs(mix.inv_chol) @ farthest[:, :, None]).sum(axis=(1, 2)) <= LARGEST_ERROR)
    narrow, own = np.flatnonzero(~wide), np.flatnonzero(~wide & ~factored)
    wide, factored = np.flatnonzero(wide), np.flatnonzero(factored)
    if len(factored):
        factors = mix.inv_chol[factored].reshape(-1, d)
        origins = (mix.inv_chol[factored] @ mix.means[factored][:, :, None]).reshape(-1, 1)
        factored_constant = mix.log_weights[factored] - 0.5 * (d * LOG_2PI + mix.log_det[factored])
    r_sum, s1, s2, total = np.zeros(mix.k), np.zeros((mix.k, d)), np.zeros((mix.k, len(a))), 0.0
    block = max(BLOCK_VALUES // (len(a) + mix.k), 64) if len(wide) + len(factored) else max(len(x), 1)
    for first in range(0, len(x), block):
        rows = x[first : first + block]
        scores = np.empty((mix.k, len(rows)))
        values = np.ascontiguousarray(rows.T)
        if len(wide):
            products = np.concatenate([values[i] * values[i:] for i in range(d)]) if full else values * values
            scores[wide] = linear[wide] @ values - half_squares[wide] @ products + constant[wide, None]
        if len(factored):
            z = factors @ values
            z -= origins
            z *= z
            scores[factored] = factored_constant[:, None] - 0.5 * z.reshape(len(factored), d, -1).sum(axis=1)
        if len(own):
            scores[own] = (mix.log_density(rows, own) + mix.log_weights[own]).T
        top = scores.max(axis=0)
        if np.isfinite(top).all():
            scores -= top
            shares = np.exp(scores, out=scores)
            sums = shares.sum(axis=0)
            shares /= sums
            total += float((top + np.log(sums)).sum())
        else:
            shares, log_likelihood = posteriors(scores.T)
            shares = shares.T
            total += float(log_likelihood.sum())
        r_sum += shares.sum(axis=1)
        if len(wide):
            s1[wide] += shares[wide] @ values.T
            s2[wide] += shares[wide] @ products.T
        for j in narrow:
            members = np.flatnonzero(shares[j])
            if not len(members):
                continue
            diff = rows[members] - centers[j]
            weighted = diff * shares[j, members, None]
            s1[j] += weighted.sum(axis=0)
            s2[j] += (weighted.T @ diff)[a, b] if full else (weighted * diff).sum(axis=0)
    c, r = centers[wide], r_sum[wide, None]
    s2[wide] += r * c[:, a] * c[:, b] - c[:, a] * s1[wide][:, b] - s1[wide][:, a] * c[:, b]
    s1[wide] -= r * c
    return r_sum, s1, s2, total
