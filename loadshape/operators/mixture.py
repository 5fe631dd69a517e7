"""Scoring and fitting Gaussian mixtures over feature rows with Spark.

Feature rows stay partitioned where they are. Model parameters, whose size
depends on the number of components and dimensions but never on the number
of rows, are checked against a byte limit and broadcast; beyond the limit the
models are processed in chunks that each fit under it. A ``mapInPandas``
kernel scores each Arrow batch of rows against the models in NumPy.

- Scoring (labels, posteriors, log-likelihoods) returns one row per feature
  row and model, or per-batch partial sums that Spark adds up per model.
- An EM step emits each task's sufficient statistics as one row per model and
  component. They are added up by component in tasks, so only model-sized results reach
  the driver, which applies the M-step and broadcasts the next parameters.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.functions import gaussian as gm
from loadshape.session import materialize, new_work_dir, ship_package

MODEL_KEY = ["level", "cov1", "k1", "pct", "cov2", "k2"]
MODEL_COLUMNS = MODEL_KEY + ["component", "weight", "mean", "cov"]
EXCLUDED_K1 = (239, 296)
DEFAULT_MAX_BROADCAST_BYTES = 256 << 20


def model_size() -> F.Column:
    """The model's own number of components: k1 at level 1, k2 at level 2."""
    return F.when(F.col("level") == 1, F.col("k1")).otherwise(F.col("k2"))


def eligible_models(models: DataFrame, min_k: int = 2, excluded_k1=EXCLUDED_K1) -> DataFrame:
    """Models the scoring jobs use: at least ``min_k`` components and a
    first-level size not in ``excluded_k1`` (at either level)."""
    cond = model_size() >= min_k
    if excluded_k1:
        cond = cond & ~F.col("k1").isin(*excluded_k1)
    return models.filter(cond)


@dataclass
class Mixture:
    """A mixture's key, covariance type and parameters (components in order)."""

    key: dict
    cov_type: str
    weights: np.ndarray
    means: np.ndarray
    covs: np.ndarray
    prepared: gm.PreparedMixture | None = field(default=None, repr=False)

    @property
    def k(self) -> int:
        return len(self.weights)

    @property
    def d(self) -> int:
        return self.means.shape[1]

    def prepare(self) -> Mixture:
        if self.prepared is None:
            self.prepared = gm.PreparedMixture(self.cov_type, self.weights, self.means, self.covs)
        return self


def model_bytes(models: DataFrame) -> int:
    """Bytes of model parameters, computed by Spark before anything is collected."""
    total = models.agg(F.sum((F.size("mean") + F.size("cov") + F.lit(1)) * F.lit(8))).first()[0]
    return int(total or 0)


def collect_mixtures(
    models: DataFrame, key_cols: list[str], cov_col: str, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES, size: int | None = None
) -> list[Mixture]:
    """Collect model parameters (one row per component) into mixtures.

    Refuses to collect more than ``max_bytes`` (``size`` when the caller
    already measured it); callers go through ``model_chunks`` when the models
    may be larger."""
    size = model_bytes(models) if size is None else size
    if size > max_bytes:
        raise ValueError(f"model parameters take {size} bytes, above the broadcast limit of {max_bytes}")
    rows = models.select(*key_cols, F.col(cov_col).alias("_cov_type"), "component", "weight", "mean", "cov").collect()
    groups: dict[tuple, list] = {}
    for r in rows:
        groups.setdefault(tuple(r[c] for c in key_cols), []).append(r)
    out = []
    for key, comps in sorted(groups.items(), key=lambda kv: tuple("" if v is None else str(v).zfill(8) for v in kv[0])):
        comps.sort(key=lambda r: r["component"])
        out.append(
            Mixture(
                key=dict(zip(key_cols, key)),
                cov_type=comps[0]["_cov_type"],
                weights=np.array([c["weight"] for c in comps], dtype=float),
                means=np.array([c["mean"] for c in comps], dtype=float),
                covs=np.array([c["cov"] for c in comps], dtype=float),
            )
        )
    return out


def model_chunks(models: DataFrame, key_cols: list[str], max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> list[DataFrame]:
    """Split the model table into chunks of whole models, each at most
    ``max_bytes`` of parameters (one model larger than that is its own chunk
    and is refused by ``collect_mixtures``). Only the per-model sizes (one
    row per model) are collected to plan the chunks."""
    sizes = (
        models.groupBy(*key_cols)
        .agg(F.sum((F.size("mean") + F.size("cov") + F.lit(1)) * F.lit(8)).alias("bytes"))
        .collect()
    )
    chunks: list[list] = []
    current: list = []
    used = 0
    for r in sizes:
        if current and used + r["bytes"] > max_bytes:
            chunks.append(current)
            current, used = [], 0
        current.append(tuple(r[c] for c in key_cols))
        used += r["bytes"]
    if current:
        chunks.append(current)
    spark = models.sparkSession
    out = []
    for keys in chunks:
        key_df = spark.createDataFrame(keys, models.select(*key_cols).schema)
        out.append(models.join(F.broadcast(key_df), [models[c].eqNullSafe(key_df[c]) for c in key_cols], "left_semi"))
    return out


def _stack(values) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=float) for v in values]) if len(values) else np.empty((0, 0))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """The arrays of a column, all equally long, as the rows of a matrix."""
    widths = pc.unique(pc.list_value_length(vectors))
    if len(widths) != 1 or not widths[0].is_valid:
        raise ValueError(f"feature vectors must all have the same width, found {widths.to_pylist()}")
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False).reshape(len(vectors), widths[0].as_py())


def _require_width(x: np.ndarray, m: Mixture) -> None:
    if x.shape[1] != m.d:
        raise ValueError(f"model {m.key} has {m.d} dimensions, the rows have {x.shape[1]}")


def _group_rows(pdf: pd.DataFrame, match: dict[str, str]):
    """Split a batch by the columns that select its models."""
    if not match:
        yield (), pdf
        return
    cols = list(match)
    for key, sub in pdf.groupby(cols, sort=False, dropna=False):
        yield (key if isinstance(key, tuple) else (key,)), sub


def _by_match(mixtures: list[Mixture], match: dict[str, str]) -> dict[tuple, list[Mixture]]:
    table: dict[tuple, list[Mixture]] = {}
    for m in mixtures:
        table.setdefault(tuple(m.key[k] for k in match.values()), []).append(m)
    return table


def score_rows(
    df: DataFrame,
    mixtures: list[Mixture],
    id_cols: list[str],
    feature_col: str,
    out_key_cols: list[str],
    match: dict[str, str] | None = None,
    emit: str = "label",
) -> DataFrame:
    """Score every row of ``df`` under every mixture whose key matches it.

    ``match`` maps row columns to key fields a row must equal (for example
    share vectors of one (cov1, k1, pct) meet only that family's segment
    models). ``emit``:

    - ``"label"``: one row per row and model with ``cluster``;
    - ``"posterior"``: ``posterior`` and ``log_likelihood`` per row and model;
    - ``"loglik"``: per batch and model, the partial ``n`` and
      ``log_likelihood`` sums (add them up per model).
    """
    match = match or {}
    spark = df.sparkSession
    ship_package(spark)
    for m in mixtures:
        m.prepare()
    bc = spark.sparkContext.broadcast(mixtures)
    key_fields = [f"{c} {'string' if c in ('cov1', 'cov2', 'cov') else 'int'}" for c in out_key_cols]
    id_fields = [f"{c} {df.schema[c].dataType.simpleString()}" for c in id_cols]
    if emit == "label":
        fields = id_fields + key_fields + ["cluster int"]
    elif emit == "posterior":
        fields = id_fields + key_fields + ["posterior array<double>", "log_likelihood double"]
    else:
        fields = key_fields + ["n bigint", "log_likelihood double"]
    schema = ", ".join(fields)
    needed = list(dict.fromkeys(id_cols + list(match) + [feature_col]))

    def kernel(batches):
        table = _by_match(bc.value, match)
        for pdf in batches:
            parts = []
            for mkey, sub in _group_rows(pdf, match):
                models = table.get(tuple(mkey), [])
                if not models or sub.empty:
                    continue
                x = _stack(sub[feature_col].values)
                for m in models:
                    _require_width(x, m)
                    scores = m.prepared.weighted_log_density(x)
                    keyvals = {c: m.key.get(c) for c in out_key_cols}
                    if emit == "loglik":
                        parts.append(pd.DataFrame([{**keyvals, "n": len(x), "log_likelihood": float(gm.log_sum_exp(scores).sum())}]))
                        continue
                    out = sub[id_cols].reset_index(drop=True).copy()
                    for c, v in keyvals.items():
                        out[c] = v
                    if emit == "label":
                        out["cluster"] = gm.labels(scores).astype("int32")
                    else:
                        post, ll = gm.posteriors(scores)
                        out["posterior"] = list(post)
                        out["log_likelihood"] = ll
                    parts.append(out)
            if parts:
                yield pd.concat(parts, ignore_index=True)

    return df.select(*needed).mapInPandas(kernel, schema)


def score_in_chunks(
    rows: DataFrame, models: DataFrame, key_cols: list[str], cov_col: str, score, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES
) -> DataFrame:
    """Run ``score(rows, mixtures)`` for chunks of the model table that each fit the
    broadcast limit, and union the results. Where there are several chunks, ``rows`` are
    stored first, so that each chunk reads them and none works them out again."""
    size = model_bytes(models)
    if size <= max_bytes:
        return score(rows, collect_mixtures(models, key_cols, cov_col, max_bytes, size))
    rows = materialize(rows, new_work_dir(rows.sparkSession, "scored_rows"))
    parts = [score(rows, collect_mixtures(c, key_cols, cov_col, max_bytes)) for c in model_chunks(models, key_cols, max_bytes)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- Expectation maximisation -------------------------------------------------


STATISTICS = "model_id int, component int, sums array<double>"


def statistics_batch(found: dict[int, list]) -> pa.RecordBatch:
    """Statistics by model id as a batch in the columns of ``STATISTICS``: a row for each component
    with its r, s1 and s2 side by side, and row -1 with the log-likelihood and the row count."""
    ids, components, sums, ends = [], [], [], [0]
    for model_id, (r, s1, s2, log_likelihood, n) in found.items():
        own = np.column_stack([r, s1, s2])
        ids.append(np.full(len(own) + 1, model_id))
        components.append(np.arange(-1, len(own)))
        sums += [np.array([log_likelihood, n], dtype=float), own.ravel()]
        ends += [ends[-1] + 2 + own.shape[1] * j for j in range(len(own) + 1)]
    flat = np.concatenate(sums) if sums else np.empty(0)
    columns = [pa.array(np.concatenate(part) if part else [], pa.int32()) for part in (ids, components)]
    arrays = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
    return pa.RecordBatch.from_arrays([*columns, arrays], names=["model_id", "component", "sums"])


def added_up(batches: Iterable[pa.RecordBatch]) -> dict[tuple[int, int], np.ndarray]:
    """The sums of every model and component over all ``batches``."""
    total: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        values = batch.column("sums")
        flat, ends = values.flatten().to_numpy(), np.cumsum(pc.list_value_length(values).to_numpy())
        for *key, end, start in zip(batch.column("model_id").to_pylist(), batch.column("component").to_pylist(), ends, [0, *ends[:-1]], strict=True):
            own = flat[start:end]
            total[tuple(key)] = total[tuple(key)] + own if tuple(key) in total else own
    return total


def em_statistics(
    df: DataFrame,
    feature_col: str,
    mixtures: list[Mixture],
    match: dict[str, str] | None = None,
    centers: list[np.ndarray] | None = None,
) -> DataFrame:
    """One E-step pass: per model (by position in ``mixtures``) and component,
    the sums of responsibilities, ``r (x - c)`` and ``r (x - c)^2`` (or outer
    products for full covariance) around centers ``c`` (the current means
    unless ``centers`` is given), plus each model's log-likelihood and row
    count under the current parameters. Every task has rows of its own, in the columns of ``STATISTICS``."""
    match = match or {}
    ship_package(df.sparkSession)
    for m in mixtures:
        m.prepare()
    bc = df.sparkSession.sparkContext.broadcast((mixtures, centers))
    needed = list(dict.fromkeys(list(match) + [feature_col]))

    def kernel(batches):
        ms, cs = bc.value
        table: dict[tuple, list[int]] = {}
        for i, m in enumerate(ms):
            table.setdefault(tuple(m.key[k] for k in match.values()), []).append(i)
        sums: dict[int, list] = {}
        for batch in batches:
            keys = pd.DataFrame({c: batch.column(c).to_pandas() for c in match}, index=range(batch.num_rows))
            for mkey, sub in _group_rows(keys, match):
                ids = table.get(tuple(mkey), [])
                if not ids or not len(sub):
                    continue
                vectors = batch.column(feature_col)
                x = _matrix(vectors.take(pa.array(sub.index)) if match else vectors)
                for mid in ids:
                    _require_width(x, ms[mid])
                    own = [*gm.expectation(x, ms[mid].prepared, None if cs is None else cs[mid]), len(x)]
                    sums[mid] = [a + b for a, b in zip(sums[mid], own)] if mid in sums else own
        yield statistics_batch(sums)

    return df.select(*needed).mapInArrow(kernel, STATISTICS)


@dataclass
class StepResult:
    mixture: Mixture
    log_likelihood: float
    n: int
    resp_sums: np.ndarray


def whole_matrices(upper: np.ndarray, d: int) -> np.ndarray:
    """Symmetric matrices, row by row, from their upper triangles."""
    a, b = np.triu_indices(d)
    matrices = np.zeros((len(upper), d, d))
    matrices[:, a, b] = upper
    matrices[:, b, a] = upper
    return matrices.reshape(len(upper), d * d)


def collect_statistics(stats: DataFrame, mixtures: list[Mixture]) -> dict[int, dict]:
    """Add up the tasks' statistics, and gather the sums (model-sized, never row-sized) into arrays per model."""

    def add(batches):
        total = added_up(batches)
        if total:
            ids, components = zip(*total, strict=True)
            yield pa.RecordBatch.from_pydict({"model_id": pa.array(ids, pa.int32()), "component": pa.array(components, pa.int32()), "sums": list(total.values())})

    found = added_up(stats.repartition("model_id", "component").mapInArrow(add, STATISTICS).toArrow().to_batches())
    shaped: dict[int, dict] = {}
    for mid in {model_id for model_id, _ in found}:
        mix = mixtures[mid]
        log_likelihood, n = found[mid, -1]
        sums = np.stack([found[mid, j] for j in range(mix.k)])
        s2 = sums[:, 1 + mix.d :]
        s2 = whole_matrices(s2, mix.d) if mix.cov_type != "d" else s2
        shaped[mid] = {"r": sums[:, 0], "s1": sums[:, 1 : 1 + mix.d], "s2": s2, "ll": float(log_likelihood), "n": int(round(n))}
    return shaped


def m_step(
    mix: Mixture, st: dict, constraint: str | None = None, reg: float = 0.0, centers: np.ndarray | None = None
) -> Mixture:
    """New weights, means and covariances from summed statistics.

    A component with zero total responsibility keeps its mean and covariance
    with weight 0. ``constraint`` pools covariances: ``tied`` (one full
    matrix), ``tied_diagonal`` (one diagonal) or ``spherical`` (one variance
    per component). ``reg`` is added to every variance (0 for an exact step)."""
    k, d = mix.k, mix.d
    n = st["n"]
    r, s1, s2 = st["r"], st["s1"], st["s2"]
    weights = r / n if n else np.zeros(k)
    means = mix.means.copy()
    full = mix.cov_type != "d"
    covs = mix.covs.copy()
    scatter = np.zeros((k, d, d)) if full else np.zeros((k, d))
    base = mix.means if centers is None else centers
    for j in range(k):
        if r[j] <= 0:
            continue
        delta = s1[j] / r[j]
        means[j] = base[j] + delta
        if full:
            scatter[j] = s2[j].reshape(d, d) - r[j] * np.outer(delta, delta)
            covs[j] = (scatter[j] / r[j]).ravel()
        else:
            scatter[j] = s2[j] - r[j] * delta * delta
            covs[j] = scatter[j] / r[j]
    live = r > 0
    if constraint == "tied" and live.any():
        pooled = scatter[live].sum(axis=0) / r[live].sum()
        covs[:] = pooled.ravel()
    elif constraint == "tied_diagonal" and live.any():
        diag = scatter[live].sum(axis=0) / r[live].sum()
        covs[:] = diag
    elif constraint == "spherical":
        for j in range(k):
            if live[j]:
                covs[j] = np.full(d, covs[j].mean())
    if reg:
        if full:
            c = covs.reshape(k, d, d)
            c[:, np.arange(d), np.arange(d)] += reg
            covs = c.reshape(k, d * d)
        else:
            covs = covs + reg
    return Mixture(key=dict(mix.key), cov_type=mix.cov_type, weights=weights, means=means, covs=covs)


def em_step(
    df: DataFrame, feature_col: str, mixtures: list[Mixture], match=None, constraint=None, reg=0.0, exact: bool = False
) -> list[StepResult]:
    """One EM step of every mixture over the rows of ``df``. Returns the new
    parameters and each model's log-likelihood under the old ones.

    The one-pass update sums squares around the old means; when a component
    collapses onto a few rows the new variance can cancel to nothing. With
    ``exact`` a second pass (same responsibilities) sums the squares around
    the new means, which is the textbook update to the last bit."""
    stats = collect_statistics(em_statistics(df, feature_col, mixtures, match), mixtures)
    if exact:
        first = {mid: m_step(mix, stats[mid]) for mid, mix in enumerate(mixtures) if mid in stats}
        centers = [first[mid].means if mid in first else mix.means for mid, mix in enumerate(mixtures)]
        second = collect_statistics(em_statistics(df, feature_col, mixtures, match, centers), mixtures)
    out = []
    for mid, mix in enumerate(mixtures):
        st = stats.get(mid)
        if st is None:
            out.append(StepResult(mix, 0.0, 0, np.zeros(mix.k)))
            continue
        if exact:
            new = m_step(mix, second[mid], constraint, reg, centers=centers[mid])
        else:
            new = m_step(mix, st, constraint, reg)
        out.append(StepResult(new, st["ll"], st["n"], st["r"]))
    return out
