"""Mixture jobs: the model store, day labels, model BIC, segment scoring and
single EM steps from stored start models."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadshape.operators import mixture as mx
from loadshape.plans.profiles import materialized_profiles, profiles_from_export, published_profiles
from loadshape.plans.stage import read_share_vectors
from loadshape.session import materialize, new_work_dir
from loadshape.sources import model_store, sinks
from loadshape.sources.published import PublishedStore
from loadshape.sources.tables import MIXTURE_MODELS, read_table

LEVEL1_KEY = ["cov1", "k1"]
LEVEL2_KEY = ["cov1", "k1", "pct", "cov2", "k2"]
FAMILY = ["cov1", "k1", "pct", "cov2"]
ENTROPY_FLOOR = 1e-6

# Reference SQL (DuckDB): models with at least two components whose first
# level size is not one of the excluded sizes.
ELIGIBLE_MODELS_SQL = """
SELECT level, cov1, k1, pct, cov2, k2, component, weight, mean, cov FROM mixture_models
WHERE (CASE WHEN level = 1 THEN k1 ELSE k2 END) >= 2 AND k1 NOT IN (239, 296)
"""

# Reference SQL (DuckDB): the model table as stored.
MODEL_STORE_SQL = "SELECT level, cov1, k1, pct, cov2, k2, component, weight, mean, cov FROM mixture_models"


def mixture_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MIXTURE_MODELS)


def eligible_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored models the scoring jobs use."""
    return mx.eligible_models(mixture_models(spark, data_dir)).select(*mx.MODEL_COLUMNS)


def model_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model table to a store partitioned by model key and load it
    back whole; loading one key reads only that key's folder."""
    store = f"{new_work_dir(spark, 'model_store')}/models"
    model_store.save_models(mixture_models(spark, data_dir), store)
    return model_store.load_models(spark, store)


def _level1(spark: SparkSession, data_dir: str, eligible: bool = True) -> DataFrame:
    models = mixture_models(spark, data_dir).filter(F.col("level") == 1)
    return mx.eligible_models(models) if eligible else models


def _level2(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.eligible_models(mixture_models(spark, data_dir).filter(F.col("level") == 2))


def label_profiles(profiles: DataFrame, level1_models: DataFrame) -> DataFrame:
    """The most probable day type of every profile under every given model."""
    return mx.score_in_chunks(
        profiles,
        level1_models,
        LEVEL1_KEY,
        "cov1",
        lambda rows, ms: mx.score_rows(rows, ms, ["customer_id", "day"], "profile", LEVEL1_KEY, emit="label"),
    ).select("cov1", "k1", "customer_id", "day", "cluster")


def label_days(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Day labels of every profile under every usable day-type model, published in
    ``store`` as ``day_labels``, one folder per model. Profiles come from the same
    store if they are there."""
    published = PublishedStore(spark, store or new_work_dir(spark, "day_labels"))
    labels = label_profiles(published_profiles(spark, data_dir, store), _level1(spark, data_dir))
    return published.replace({"day_labels": labels}, {"day_labels": LEVEL1_KEY}).read("day_labels")


def bic_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood and BIC of every stored day-type model (all sizes) over
    all daily profiles."""
    profiles = profiles_from_export(spark, data_dir)
    models = _level1(spark, data_dir, eligible=False)
    parts = mx.score_in_chunks(
        profiles, models, LEVEL1_KEY, "cov1", lambda rows, ms: mx.score_rows(rows, ms, [], "profile", LEVEL1_KEY, emit="loglik")
    )
    dims = models.groupBy(*LEVEL1_KEY).agg(F.max(F.size("mean")).alias("d"))
    sums = parts.groupBy(*LEVEL1_KEY).agg(F.sum("n").alias("n"), F.sum("log_likelihood").alias("log_likelihood"))
    out = sums.join(F.broadcast(dims), LEVEL1_KEY)
    return _with_bic(out, F.col("k1"), F.col("cov1")).select("cov1", "k1", "n", "log_likelihood", "n_params", "bic")


def _with_bic(df: DataFrame, k: F.Column, cov_type: F.Column) -> DataFrame:
    d = F.col("d")
    cov_params = F.when(cov_type == "d", k * d).otherwise(k * d * (d + 1) / 2)
    n_params = ((k - 1) + k * d + cov_params).cast("bigint")
    return df.withColumn("n_params", n_params).withColumn(
        "bic", F.lit(-2.0) * F.col("log_likelihood") + F.col("n_params") * F.log(F.col("n").cast("double"))
    )


def segment_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved share vectors of the model's width, one per customer and
    (cov1, k1, pct); when a customer has several, the highest line wins."""
    shares = read_share_vectors(spark, data_dir).filter(F.col("width") == F.col("k1"))
    return shares.groupBy("cov1", "k1", "pct", "customer_id").agg(
        F.max_by("features", F.struct("line_no", "path")).alias("features")
    )


def _segment_scores(spark: SparkSession, data_dir: str, emit: str) -> DataFrame:
    features = segment_feature_vectors(spark, data_dir)
    models = _level2(spark, data_dir)
    match = {"cov1": "cov1", "k1": "k1", "pct": "pct"}
    return mx.score_in_chunks(
        features,
        models,
        LEVEL2_KEY,
        "cov2",
        lambda rows, ms: mx.score_rows(rows, ms, ["customer_id"], "features", LEVEL2_KEY, match=match, emit=emit),
    )


def row_entropy(posterior: F.Column, floor: float = ENTROPY_FLOOR) -> F.Column:
    """Base-10 entropy of one posterior over its components above ``floor``."""
    return F.aggregate(
        F.filter(posterior, lambda p: p > floor), F.lit(0.0), lambda acc, p: acc - p * F.log10(p)
    )


def _stored_segment_scores(spark: SparkSession, data_dir: str, work: str) -> tuple[DataFrame, DataFrame]:
    """Posteriors of every customer and model, and one row per model with entropy, ``n`` and log-likelihood."""
    sinks.write_partitioned(
        _segment_scores(spark, data_dir, "posterior"), f"{work}/posteriors", LEVEL2_KEY)
    schema = "customer_id string, posterior array<double>, log_likelihood double, cov1 string, k1 int, pct int, cov2 string, k2 int"
    scored = sinks.read_partitioned(spark, f"{work}/posteriors", schema)
    per_model = scored.groupBy(*LEVEL2_KEY).agg(
        (F.sum(row_entropy(F.col("posterior"))) / (F.count(F.lit(1)) * F.col("k2"))).alias("entropy"),
        F.count(F.lit(1)).alias("n"),
        F.sum("log_likelihood").alias("log_likelihood"),
    )
    return scored, materialize(per_model, f"{work}/per_model")


def score_segment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posteriors and log-likelihood of every customer's share vector under
    every usable segment model, with each model's posterior entropy
    (summed row entropies over customers x k2). Posteriors are written per
    model key and the entropies as one zero-padded text line per model."""
    work = new_work_dir(spark, "segment_scores")
    scored, per_model = _stored_segment_scores(spark, data_dir, work)
    entropy = per_model.select(*LEVEL2_KEY, "entropy")
    entropy_lines = entropy.select(
        F.format_string("%03d,%04d,%s,%04d,%.6f", "pct", "k1", "cov2", "k2", "entropy").alias("value")
    )
    entropy_lines.coalesce(1).write.mode("overwrite").text(f"{work}/entropy")
    out = scored.join(F.broadcast(entropy), LEVEL2_KEY)
    return out.select(*LEVEL2_KEY, "customer_id", "posterior", "log_likelihood", "entropy")


def classify_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most probable segment of every customer under every usable segment
    model, written per model key."""
    work = new_work_dir(spark, "customer_labels")
    labels = _segment_scores(spark, data_dir, "label").withColumnRenamed("cluster", "segment")
    sinks.write_partitioned(labels, f"{work}/labels", LEVEL2_KEY)
    schema = "customer_id string, segment int, cov1 string, k1 int, pct int, cov2 string, k2 int"
    return sinks.read_partitioned(spark, f"{work}/labels", schema).select(*LEVEL2_KEY, "customer_id", "segment")


def segment_model_bic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood and BIC of every usable segment model over the share
    vectors of its (cov1, k1, pct)."""
    parts = _segment_scores(spark, data_dir, "loglik")
    sums = parts.groupBy(*LEVEL2_KEY).agg(F.sum("n").alias("n"), F.sum("log_likelihood").alias("log_likelihood"))
    out = sums.withColumn("d", F.col("k1"))
    return _with_bic(out, F.col("k2"), F.col("cov2")).select(*LEVEL2_KEY, "n", "log_likelihood", "n_params", "bic")


def segment_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """BIC and posterior entropy of every segment model side by side, ranked
    within each family (cov1, k1, pct, cov2); ties go to the smaller k2.
    Ranking is information only."""
    _, per_model = _stored_segment_scores(spark, data_dir, new_work_dir(spark, "model_comparison"))
    both = _with_bic(per_model.withColumn("d", F.col("k1")), F.col("k2"), F.col("cov2"))
    fam = Window.partitionBy(*FAMILY)
    return both.select(
        *LEVEL2_KEY,
        "bic",
        "entropy",
        F.row_number().over(fam.orderBy("bic", "k2")).cast("int").alias("bic_rank"),
        F.row_number().over(fam.orderBy("entropy", "k2")).cast("int").alias("entropy_rank"),
    )


# --- Exact fits and EM steps ------------------------------------------------------

HOURS = 24


def single_component_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact one-component fit of all daily profiles: the mean, and the
    population variances ('d') or the population covariance matrix ('f'),
    in one aggregation pass with no floor or ridge."""
    profiles = profiles_from_export(spark, data_dir)
    x = [F.col("profile")[i] for i in range(HOURS)]
    aggs = [F.avg(x[i]).alias(f"m{i}") for i in range(HOURS)]
    aggs += [F.covar_pop(x[i], x[j]).alias(f"c{i}_{j}") for i in range(HOURS) for j in range(i, HOURS)]
    row = profiles.agg(*aggs)
    mean = F.array(*[F.col(f"m{i}") for i in range(HOURS)])
    full = F.array(*[F.col(f"c{min(i, j)}_{max(i, j)}") for i in range(HOURS) for j in range(HOURS)])
    diag = F.array(*[F.col(f"c{i}_{i}") for i in range(HOURS)])
    one = row.select(mean.alias("mean"), diag.alias("d"), full.alias("f"))
    return one.select(
        F.explode(
            F.array(
                F.struct(F.lit("d").alias("cov"), F.col("d").alias("cov_values")),
                F.struct(F.lit("f").alias("cov"), F.col("f").alias("cov_values")),
            )
        ).alias("s"),
        "mean",
    ).select(
        F.col("s.cov").alias("cov"),
        F.lit(0).alias("component"),
        F.lit(1.0).alias("weight"),
        "mean",
        F.col("s.cov_values").alias("cov_values"),
    )


def _start_model(spark: SparkSession, data_dir: str, cov1: str, k1: int) -> mx.Mixture:
    models = mixture_models(spark, data_dir).filter(
        (F.col("level") == 1) & (F.col("cov1") == cov1) & (F.col("k1") == k1)
    )
    found = mx.collect_mixtures(models, LEVEL1_KEY, "cov1")
    if not found:
        raise ValueError(f"no stored level-1 model with cov1={cov1!r} and k1={k1}")
    return found[0]


def em_step_from_store(spark: SparkSession, data_dir: str, cov1: str, k1: int) -> DataFrame:
    profiles = materialized_profiles(spark, data_dir, f"em_step_{cov1}")
    start = _start_model(spark, data_dir, cov1, k1)
    (res,) = mx.em_step(profiles, "profile", [start], exact=True)
    cov_name = "variance" if cov1 == "d" else "covariance"
    rows = [
        (j, float(res.mixture.weights[j]), res.mixture.means[j].tolist(), np.ravel(res.mixture.covs[j]).tolist(), float(res.log_likelihood))
        for j in range(res.mixture.k)
    ]
    schema = f"component int, weight double, mean array<double>, {cov_name} array<double>, start_log_likelihood double"
    return spark.createDataFrame(rows, schema)


def em_step_diagonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """One EM step of the stored diagonal model with four components over all
    daily profiles; no variance floor."""
    return em_step_from_store(spark, data_dir, "d", 4)


def em_step_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """One EM step of the stored full-covariance model with four components."""
    return em_step_from_store(spark, data_dir, "f", 4)


LEAST_VARIANCE = 1e-6


def em_iterations_diagonal(spark: SparkSession, data_dir: str, k1: int = 8, steps: int = 10) -> DataFrame:
    """``steps`` EM steps of the stored diagonal model with ``k1`` components, tracing
    the log-likelihood of the data before each step.

    Variances below ``LEAST_VARIANCE`` are raised to it after every step. Without
    that, a component collapses onto profiles that share a value."""
    profiles = materialized_profiles(spark, data_dir, "em_iterations")
    mix = _start_model(spark, data_dir, "d", k1)
    rows = []
    for step in range(1, steps + 1):
        (res,) = mx.em_step(profiles, "profile", [mix], exact=True)
        mix = replace(res.mixture, covs=np.maximum(res.mixture.covs, LEAST_VARIANCE), prepared=None)
        for j in range(mix.k):
            rows.append(
                (step, j, float(mix.weights[j]), mix.means[j].tolist(), np.ravel(mix.covs[j]).tolist(), float(res.log_likelihood))
            )
    schema = "step int, component int, weight double, mean array<double>, variance array<double>, log_likelihood double"
    return spark.createDataFrame(rows, schema)
