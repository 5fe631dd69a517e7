"""From raw documents to packed training sequences.

Each stage works on all that the one before has kept, and is stored as Parquet
before the next begins. ``run`` applies all stages to the ``documents`` table
of a data folder and returns the packing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadshape.llm.exact_dedup import without_copies
from loadshape.llm.mixing import mixed_documents
from loadshape.llm.near_dedup import without_near_copies
from loadshape.llm.queries import packed_pieces
from loadshape.llm.toxicity import without_toxic
from loadshape.session import materialize, new_work_dir
from loadshape.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity lexicon, learnt from the folder's labels, does not reject."""
    return without_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of near copies."""
    return without_near_copies(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for them."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their place in sequences of 1024 tokens."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
