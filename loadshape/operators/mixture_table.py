"""EM for a full-covariance mixture too large for one process to hold comfortably.

The parameters live in a table with one row per component: weight, mean, covariance,
and the factor and determinant that densities need. Feature rows are dealt to parts of bounded
size. In every step each part meets a copy of the table and sums its statistics per
component; then the tasks that add up a component's sums also update and factor it. The
driver reads one number per component and step, never a mean or a covariance.

The mixture grows from a single component. The widest components are split in two until
there are as many as asked for, and the steps in between settle each size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadshape.functions import gaussian as gm
from loadshape.operators import mixture as mx
from loadshape.operators.mixture_fit import DEFAULT_REG, FITTED, TOO_FEW_ROWS, split_components
from loadshape.session import materialize, ship_package

PART_BYTES = 32 << 20
PARAMETERS = "component int, weight double, mean array<double>, cov array<double>, factor array<double>, log_det double, log_likelihood double"
SUMS = "component int, r double, s1 array<double>, s2 array<double>, center array<double>, log_likelihood double"
FIT = (
    "cov_type string, k int, component int, weight double, mean array<double>, cov array<double>, n bigint, "
    "log_likelihood double, n_params bigint, bic double, iterations int, converged boolean, status string"
)


def doubling_sizes(k: int) -> list[int]:
    """1, 2, 4, ... and ``k``: splitting can at most double a mixture."""
    return [1 << step for step in range((k - 1).bit_length())] + [k]


def parameter_row(component: int, weight: float, mean: np.ndarray, cov: np.ndarray, log_likelihood: float) -> tuple:
    """A component with its factor, which is null where the covariance is singular."""
    d = len(mean)
    try:
        one = gm.PreparedMixture("f", [1.0], mean[None], cov.reshape(1, d * d))
        factor, log_det = one.inv_chol[0].ravel(), float(one.log_det[0])
    except np.linalg.LinAlgError:
        factor, log_det = None, None
    return component, weight, mean, cov.ravel(), factor, log_det, log_likelihood


def parameter_frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[field.split()[0] for field in PARAMETERS.split(", ")])


def part_statistics(rows: pd.DataFrame, components: pd.DataFrame) -> pd.DataFrame:
    """Sums of one part of the rows for every component, and the share of the part's
    log-likelihood that falls to each."""
    columns = [field.split()[0] for field in SUMS.split(", ")]
    if rows.empty:
        return pd.DataFrame([], columns=columns)
    x, means = np.stack(rows["x"].to_numpy()), np.stack(components["mean"].to_numpy())
    d = means.shape[1]
    factors = np.stack(components["factor"].to_numpy()).reshape(-1, d, d)
    mixture = gm.PreparedMixture.from_factors(components["weight"].to_numpy(), means, factors, components["log_det"].to_numpy())
    shares, log_likelihood = gm.posteriors(mixture.weighted_log_density(x))
    r, s1, s2 = gm.sufficient_statistics(x, shares, means, full=True)
    upper = np.triu_indices(d)
    parts = (components["component"], r, list(s1), list(s2[:, upper[0], upper[1]]), list(means), log_likelihood @ shares)
    return pd.DataFrame(dict(zip(columns, parts, strict=True)))


def updated_components(batches: Iterator[pd.DataFrame], n: int, reg: float) -> Iterator[pd.DataFrame]:
    """New parameters from sums that arrive in order of their component, one component at a time."""

    def updated(component: int, r: float, s1: np.ndarray, s2: np.ndarray, center: np.ndarray, log_likelihood: float) -> pd.DataFrame:
        d, shift = len(center), s1 / r
        cov = np.zeros((d, d))
        cov[np.triu_indices(d)] = s2 / r
        cov = cov + np.triu(cov, 1).T - np.outer(shift, shift) + reg * np.eye(d)
        return parameter_frame([parameter_row(component, r / n, center + shift, cov, log_likelihood)])

    current = None
    for batch in batches:
        for component, r, s1, s2, center, log_likelihood in batch.itertuples(index=False):
            if current and current[0] == component:
                current = (component, current[1] + r, current[2] + s1, current[3] + s2, center, current[5] + log_likelihood)
                continue
            if current and current[1] > 0:
                yield updated(*current)
            current = (component, r, s1, s2, center, log_likelihood)
    if current and current[1] > 0:
        yield updated(*current)


def em_table_step(parts: DataFrame, parameters: DataFrame, n: int, n_parts: int, reg: float = DEFAULT_REG) -> DataFrame:
    """One EM step over ``parts`` (columns ``part`` and ``x``). ``log_likelihood`` summed over
    the result is that of the old parameters. A component that no row belongs to any more is left out."""
    copies = parameters.drop("cov", "log_likelihood").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))))
    sums = parts.groupBy("part").cogroup(copies.groupBy("part")).applyInPandas(part_statistics, SUMS)
    by_component = sums.repartition("component").sortWithinPartitions("component")
    return by_component.mapInPandas(lambda batches: updated_components(batches, n, reg), PARAMETERS)


def split_widest(parameters: DataFrame, k: int) -> DataFrame:
    """``parameters`` with ``k`` components, at most twice as many as before."""

    def spreads(batches):
        for batch in batches:
            widest = [w * np.linalg.eigvalsh(np.reshape(c, (len(m), -1)))[-1] for w, m, c in zip(batch["weight"], batch["mean"], batch["cov"], strict=True)]
            yield pd.DataFrame({"component": batch["component"], "spread": widest})

    found = parameters.mapInPandas(spreads, "component int, spread double").collect()
    widest = sorted(found, key=lambda row: (-row["spread"], row["component"]))[: k - len(found)]
    next_number = 1 + max(row["component"] for row in found)
    half_of = {row["component"]: next_number + place for place, row in enumerate(widest)}

    def split(batches):
        for batch in batches:
            for row in batch.itertuples(index=False):
                numbers = [row.component, half_of[row.component]] if row.component in half_of else [row.component]
                one = mx.Mixture({}, "f", np.array([row.weight]), row.mean[None], row.cov[None])
                halves = split_components(one, len(numbers))
                yield parameter_frame([parameter_row(number, *half, None) for number, *half in zip(numbers, halves.weights, halves.means, halves.covs, strict=True)])

    return parameters.mapInPandas(split, PARAMETERS)


def fit_in_tasks(
    df: DataFrame, feature_col: str, k: int, folder: str, max_iter: int = 100, tol: float = 1e-4, reg: float = DEFAULT_REG, part_bytes: int = PART_BYTES
) -> DataFrame:
    """A full-covariance mixture of ``k`` components over all rows of ``df``, one result row per
    component in the order of their means, with the columns of other fits.

    Every step's parameters are written under ``folder``, so a lost executor costs one step.
    Rows without features are left out. If there are fewer rows than components, or a covariance
    becomes singular, the result is one row without component whose ``status`` tells the reason."""
    spark = df.sparkSession
    ship_package(spark)
    rows = df.where(F.col(feature_col).isNotNull()).select(F.col(feature_col).alias("x"))
    n, d = rows.agg(F.count("x"), F.max(F.size("x"))).first()
    if n < k:
        return _without_model(spark, k, n, 0, TOO_FEW_ROWS)
    n_parts = max(-(-n * d * 8 // part_bytes), min(spark.sparkContext.defaultParallelism, -(-n // 250)))
    dealt = rows.withColumn("part", F.pmod(F.monotonically_increasing_id(), F.lit(n_parts)).cast("int"))
    parts = materialize(dealt, f"{folder}/rows").repartition(n_parts, "part").persist()
    try:
        return _grown(parts, k, n, d, n_parts, folder, max_iter, tol, reg)
    finally:
        parts.unpersist()


def _grown(parts: DataFrame, k: int, n: int, d: int, n_parts: int, folder: str, max_iter: int, tol: float, reg: float) -> DataFrame:
    spark = parts.sparkSession
    identity = F.transform(F.sequence(F.lit(0), F.lit(d * d - 1)), lambda i: (i % (d + 1) == 0).cast("double"))
    start = [F.lit(0).alias("component"), F.lit(1.0).alias("weight"), F.array_repeat(F.lit(0.0), d).alias("mean"), identity.alias("cov")]
    parameters = spark.range(1).select(*start, identity.alias("factor"), F.lit(0.0).alias("log_det"), F.lit(None).cast("double").alias("log_likelihood"))
    steps = 0
    for size in doubling_sizes(k):
        if size > 1:
            parameters = materialize(split_widest(parameters, size), f"{folder}/split_{size}")
        last, converged = None, False
        for _ in range(max_iter):
            steps += 1
            new = materialize(em_table_step(parts, parameters, n, n_parts, reg), f"{folder}/step_{steps}")
            log_likelihood, singular = new.agg(F.sum("log_likelihood"), F.count_if(F.col("factor").isNull())).first()
            converged = last is not None and abs(log_likelihood - last) <= tol * abs(last)
            if converged:
                break
            if singular:
                return _without_model(spark, k, n, steps, "singular covariance")
            parameters, last = new, log_likelihood
    if not converged:
        log_likelihood = em_table_step(parts, parameters, n, n_parts, reg).agg(F.sum("log_likelihood")).first()[0]

    n_params = gm.free_parameters("f", k, d)
    places = parameters.select("component", (F.row_number().over(Window.orderBy("mean", "component")) - 1).alias("place"))
    fit = {
        "cov_type": F.lit("f"), "k": F.lit(k), "component": F.col("place"), "weight": F.col("weight"), "mean": F.col("mean"), "cov": F.col("cov"),
        "n": F.lit(n), "log_likelihood": F.lit(log_likelihood), "n_params": F.lit(n_params), "bic": F.lit(n_params * float(np.log(n)) - 2 * log_likelihood),
        "iterations": F.lit(steps), "converged": F.lit(converged), "status": F.lit(FITTED),
    }
    return parameters.join(F.broadcast(places), "component").select([value.alias(name) for name, value in fit.items()]).to(_schema(spark))


def _schema(spark):
    return spark.createDataFrame([], FIT).schema


def _without_model(spark, k: int, n: int, steps: int, status: str) -> DataFrame:
    return spark.createDataFrame([("f", k, None, None, None, None, n, None, None, None, steps, False, status)], FIT)
