"""Quality classifier on subword embeddings.

Words, pairs of neighbouring words and character n-grams hash into a table of
learnt vectors. A document is the average of its vectors, and a softmax layer
turns that into class probabilities. Training is plain stochastic gradient
descent in NumPy on a bounded sample of labelled documents. Because average
and last layer are linear, scoring needs one learnt number per hash bucket,
not the vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshape.llm.labelled import fit_on_sample
from loadshape.llm.textblocks import IS_SPACE, mixed, span_codes, text_blocks, word_spans
from loadshape.session import ship_package

BUCKET_BITS = 17
NGRAMS = (2, 3, 4)
AGAIN = np.uint64(0x5851F42D4C957F2D)


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(buckets, bounds)`` for each kind of feature of a block of texts.

    Word pairs get a code of their own when the second word repeats the first.
    Character n-grams may begin or end with a space, which marks the edge of a
    word, but never run across one."""
    shift = np.uint64(64 - BUCKET_BITS)
    starts, ends, bounds = word_spans(data, offsets)
    words = span_codes(data, starts, ends)
    yield (words >> shift).astype(np.int64), bounds
    pairs = mixed(words[:-1] * np.uint64(3) + words[1:])
    pairs[words[:-1] == words[1:]] = AGAIN
    inside = np.ones(len(pairs), dtype=bool)
    edges = bounds[(bounds > 0) & (bounds < len(words))] - 1
    inside[edges] = False
    places = np.flatnonzero(inside)
    yield (pairs[places] >> shift).astype(np.int64), np.searchsorted(places, bounds)
    space = IS_SPACE[data]
    text_end = np.repeat(offsets[1:], np.diff(offsets))
    letters = np.where(space, np.uint64(32), data.astype(np.uint64))
    for n in NGRAMS:
        if len(data) < n:
            continue
        count = len(data) - n + 1
        codes, whole = np.full(count, n, dtype=np.uint64), np.arange(n, len(data) + 1) <= text_end[:count]
        for i in range(n):
            codes = (codes << np.uint64(8)) | letters[i : i + count]
            if 0 < i < n - 1:
                whole &= ~space[i : i + count]
        places = np.flatnonzero(whole)
        yield (codes[places] * np.uint64(0x9E3779B97F4A7C15) >> shift).astype(np.int64), np.searchsorted(places, offsets)


def _sparse_rows(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per text its distinct buckets, and the share of its features in each."""
    rows = []
    for _, _, data, offsets in text_blocks(pa.array(texts, pa.string())):
        parts = list(features(data, offsets))
        for i in range(len(offsets) - 1):
            own = np.concatenate([buckets[bounds[i] : bounds[i + 1]] for buckets, bounds in parts])
            buckets, counts = np.unique(own, return_counts=True)
            rows.append((buckets, (counts / max(len(own), 1)).astype(np.float32)))
    return rows


def train(sample: list[tuple[str, int]], width: int = 8, epochs: int = 12, rate: float = 8.0, seed: int = 7) -> tuple[np.ndarray, float]:
    """Fit vectors and softmax layer; return what each bucket adds to the log-odds of class 1, and the bias."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / width, 1 / width, (1 << BUCKET_BITS, width)).astype(np.float32)
    layer, bias = rng.normal(0, 0.1, (width, 2)).astype(np.float32), np.zeros(2, dtype=np.float32)
    rows, wanted = _sparse_rows([text for text, _ in sample]), np.eye(2, dtype=np.float32)[[label for _, label in sample]]
    steps = epochs * max(len(rows), 1)
    for step in range(epochs * len(rows)):
        if step % len(rows) == 0:
            order = rng.permutation(len(rows))
        i = order[step % len(rows)]
        buckets, shares = rows[i]
        pace = np.float32(rate * (1 - step / steps))
        document = shares @ vectors[buckets]
        odds = document @ layer + bias
        chances = np.exp(odds - odds.max())
        error = chances / chances.sum() - wanted[i]
        vectors[buckets] -= pace * np.outer(shares, layer @ error)
        layer -= np.float32(0.02) * pace * np.outer(document, error)
        bias -= np.float32(0.002) * pace * error
    return vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0])


def scores(texts: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    """The probability of class 1 for every text; empty and null texts get the bias alone."""
    parts = [np.zeros(0)]
    for _, _, data, offsets in text_blocks(texts):
        sums, counts = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
        for buckets, bounds in features(data, offsets):
            sums += np.diff(np.concatenate([[0.0], np.cumsum(weights[buckets], dtype=np.float64)])[bounds])
            counts += np.diff(bounds)
        parts.append(1 / (1 + np.exp(-(sums / np.maximum(counts, 1) + bias))))
    return np.concatenate(parts)


def fit_quality(documents: DataFrame, labels: DataFrame, most: int = 2500) -> tuple[np.ndarray, float]:
    """Train on up to ``most`` labelled documents of each class."""
    return fit_on_sample(documents, labels, "quality", most, train)


def quality_score(text: str, weights: np.ndarray, bias: float) -> Column:
    """The quality of a text column, 0 to 1."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(scores(texts, weights, bias))

    return score(F.col(text))


def scored_quality(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from ``threshold`` on) of every row."""
    ship_package(documents.sparkSession)
    scored = documents.select("doc_id", quality_score("text", *fit_quality(documents, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
