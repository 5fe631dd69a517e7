"""Labelled rows for fitting and testing classifiers."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """A fifth of the documents, by ``doc_id``, that no classifier learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fit_on_sample(
    documents: DataFrame, labels: DataFrame, label: str, most: int, fit: Callable[[list[tuple[str, int]]], Any]
) -> Any:
    """What ``fit`` makes of up to ``most`` texts of each label value.

    The rows with the smallest hashes of ``doc_id`` are taken, never held-out
    ones, so the sample is random, the same on every run, and bounded whatever
    the number of labels. An id with several labels has the largest one. ``fit``
    gets distinct ``(text, label)`` pairs in a fixed order and runs in a task;
    only its result reaches the driver."""
    known = labels.where(F.col("doc_id").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max(label).alias("_label"))
    chosen = [known.where(F.col("_label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for value in (0, 1)]
    sample = (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
        .groupBy("text")
        .agg(F.max("_label").cast("int").alias("label"))
        .orderBy(F.xxhash64("text"), "text")
        .limit(2 * most)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = [pair for batch in batches for pair in zip(*(x.to_pylist() for x in batch.columns), strict=True)]
        yield pa.record_batch({"model": pa.array([pickle.dumps(fit(pairs))], pa.binary())})

    fitted = sample.coalesce(1).mapInArrow(run, "model binary").first()
    return pickle.loads(fitted[0]) if fitted else fit([])
