"""Fit day types anew, and keep the numbers of the stored ones."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshape.operators import mixture as mx
from loadshape.operators import mixture_fit as fit
from loadshape.plans.mixtures import LEAST_VARIANCE, _start_model
from loadshape.plans.profiles import materialized_profiles
from loadshape.session import new_work_dir
from loadshape.sources import model_store

LEAST_GAIN = 5e-4
ROW = ["customer_id", "day"]


def refitted(profiles: DataFrame, stored: mx.Mixture, seed: int) -> tuple[mx.Mixture, float]:
    """The likelier of two diagonal mixtures fitted to ``profiles``, and its log-likelihood.

    One starts from ``stored``, one from seeds drawn over all profiles; both advance in the
    same passes until a step gains less than ``LEAST_GAIN`` for each profile."""
    keyed = profiles.select("profile", F.xxhash64(*ROW, F.lit(seed)).alias("_h")).persist()
    try:
        seeds = fit.seed_means(keyed, "profile", [], stored.k, seed)
        spread = np.tile(np.maximum(stored.weights @ (stored.covs + (stored.means - stored.weights @ stored.means) ** 2), LEAST_VARIANCE), (stored.k, 1))
        starts = [replace(stored, covs=np.maximum(stored.covs, LEAST_VARIANCE), prepared=None)]
        if seeds:
            starts.append(mx.Mixture(dict(stored.key), "d", np.full(stored.k, 1 / stored.k), seeds[()], spread))
        return max(settled(keyed, starts), key=lambda found: found[1])
    finally:
        keyed.unpersist()


def settled(profiles: DataFrame, starts: list[mx.Mixture]) -> list[tuple[mx.Mixture, float]]:
    """Where EM steps lead from each of ``starts``, with log-likelihoods.

    Tasks also go steps ahead on their own rows, until that gains no more than plain steps do."""
    running, n = dict(enumerate(starts)), profiles.count()
    before: dict[int, tuple[mx.Mixture, float]] = {}
    plain: dict[int, mx.Mixture] = {}
    hopeful, done, turn = set(running), {}, 0
    while running:
        ahead = [("d", 1, n) if i in hopeful else None for i in running]
        steps = fit.step_and_ahead(profiles, "profile", list(running.values()), {}, ahead, LEAST_VARIANCE, fit.DEFAULT_TOL, turn)
        turn += 1
        for (i, mix), (step, farther) in zip(list(running.items()), steps, strict=True):
            small = i in before and step.log_likelihood - before[i][1] <= LEAST_GAIN * step.n
            next_plain = plain.pop(i, None)
            if small and next_plain:
                hopeful.discard(i)
                if step.log_likelihood <= before[i][1]:
                    running[i] = next_plain
                    continue
            elif small:
                done[i] = before[i]
                del running[i]
                continue
            before[i] = mix, step.log_likelihood
            running[i] = replace(step.mixture, covs=np.maximum(step.mixture.covs, LEAST_VARIANCE), prepared=None)
            if i in hopeful and farther:
                plain[i], running[i] = running[i], farther
    return list(done.values())


def numbered_like(mix: mx.Mixture, stored: mx.Mixture) -> tuple[mx.Mixture, np.ndarray]:
    """``mix`` with its components in the places of the nearest ``stored`` ones, and their distances.

    Every stored component gets one; the sum of distances between means is the least possible."""
    distances = np.sqrt(((stored.means[:, None] - mix.means[None]) ** 2).sum(axis=2))
    order = fit.least_distance_matching(distances)
    return mx.Mixture(dict(mix.key), mix.cov_type, mix.weights[order], mix.means[order], mix.covs[order]), distances[np.arange(mix.k), order]


def refit_report(profiles: DataFrame, stored: mx.Mixture, seed: int) -> DataFrame:
    """One row per component of the new model: parameters, distance to the stored one, and how many profiles keep their label."""
    found, log_likelihood = refitted(profiles, stored, seed)
    new, distances = numbered_like(found, stored)
    both = [replace(m, key={"model": i}, prepared=None) for i, m in enumerate((new, stored))]
    labels = mx.score_rows(profiles.select(*ROW, "profile"), both, ROW, "profile", ["model"], emit="label")
    of_model = lambda i: F.max(F.when(F.col("model") == i, F.col("cluster")))
    days = labels.groupBy(*ROW).agg(of_model(0).alias("component"), of_model(1).alias("stored"))
    counts = days.groupBy("component").agg(F.count(F.lit(1)).alias("n_days"), F.count_if(F.col("component") == F.col("stored")).alias("n_kept"))
    rows = [(j, float(new.weights[j]), new.means[j].tolist(), new.covs[j].tolist(), float(distances[j]), float(log_likelihood)) for j in range(new.k)]
    schema = "component int, weight double, mean array<double>, variance array<double>, distance double, log_likelihood double"
    return (
        profiles.sparkSession.createDataFrame(rows, schema)
        .join(counts, "component", "left")
        .fillna(0, ["n_days", "n_kept"])
        .select("component", "weight", "mean", "variance", "distance", "n_days", "n_kept", "log_likelihood")
    )


def refit_day_types(spark: SparkSession, data_dir: str, k: int = 8, seed: int = 42) -> DataFrame:
    """Fit ``k`` diagonal day types to all current profiles under the numbers of the stored model of that size.

    The new model is saved beside the report in the form of the model table."""
    work = new_work_dir(spark, "refit_day_types")
    profiles = materialized_profiles(spark, data_dir, "refit_day_types")
    report = refit_report(profiles, _start_model(spark, data_dir, "d", k), seed)
    report.write.parquet(f"{work}/report")
    report = spark.read.parquet(f"{work}/report")
    absent = [F.lit(None).cast(kind).alias(name) for name, kind in (("pct", "int"), ("cov2", "string"), ("k2", "int"))]
    models = report.select(F.lit(1).alias("level"), F.lit("d").alias("cov1"), F.lit(k).alias("k1"), *absent, "component", "weight", "mean", F.col("variance").alias("cov"))
    model_store.save_models(models, f"{work}/models")
    return report
