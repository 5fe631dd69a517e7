"""Mix sources to target weights.

Sources get word budgets by weight. Inside each source the documents stand in
a reproducible random order, prefix sums of their word counts say where each
one lies, and the mix takes whole passes over the source while the budget
allows and then cuts at exactly the words that remain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadshape.llm.rowkeys import TEXT_KEY, chosen_rows, keyed
from loadshape.llm.running_totals import each_copy, running_totals

WORD = r"[^\x20\x09-\x0D]+"


def source_budgets(sizes: DataFrame, weights: Sequence[float], most_epochs: int) -> DataFrame:
    """``source``, ``source_size`` and its ``target`` from one row per source with its size.

    Sources by code point, null last, take the weights in turn and share all
    words by them. No target exceeds ``most_epochs`` times its source; what a
    source cannot take is shared among the others by weight. With sources
    ordered by how soon they fill up, the level at which the rest is shared
    follows from running sums, so no loop is needed."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.array(*[F.lit(float(w)) for w in weights])
    all_rows = Window.orderBy("_fills_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    return (
        sizes.withColumn("_weight", F.get(weight, (turn % len(weights)).cast("int")))
        .withColumn("_most", (F.col("source_size") * most_epochs).cast("double"))
        .withColumn("_fills_at", F.col("_most") / F.col("_weight"))
        .withColumn("_left", F.sum("source_size").over(everything) - F.sum("_most").over(all_rows) + F.col("_most"))
        .withColumn("_sharing", F.sum("_weight").over(all_rows.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_level", F.col("_left") / F.col("_sharing"))
        .withColumn("_level", F.min(F.when(F.col("_level") <= F.col("_fills_at"), F.struct("_fills_at", "_level"))).over(everything)["_level"])
        .select("source", "source_size", F.least(F.col("_most"), F.col("_level") * F.col("_weight")).alias("target"))
    )


def mix_sources(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most_epochs: int = 3, seed: int = 0
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns one row per document: ``doc_id``, ``source``, ``size`` (words; null
    text has none), ``source_size``, ``target`` and ``taken``. The words taken
    from a source add up to its target, rounded. One document per source may
    be cut; all others are taken a whole number of times. Documents without
    words take nothing. Equal documents are told apart only by their place in
    the order. The result is the same on every run."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = keyed(documents.select("doc_id", "source", "text")).select("doc_id", "source", TEXT_KEY, size.alias("size"))
    totals = running_totals(sized, F.col("size"), by="source", seed=seed)
    budgets = source_budgets(
        totals.groupBy("source").agg(F.sum(F.col("size") * F.col("_copies")).alias("source_size")), weights, most_epochs
    ).withColumnRenamed("source", "_source")
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - passes * F.col("source_size") - F.col("_before")
    return (
        each_copy(totals)
        .join(budgets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("taken", passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest)))
        .select("doc_id", "source", "size", "source_size", "target", "taken", TEXT_KEY)
    )


def mixed_documents(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most_epochs: int = 3) -> DataFrame:
    """The mix itself: every document as often as the mix takes it.

    A document that the budget cuts comes once more if at least half of it
    fits, so a source misses its target by half a document at most."""
    times = F.when(F.col("size") > 0, F.floor((2 * F.col("taken") + F.col("size")) / (2 * F.col("size")))).otherwise(0)
    chosen = (
        mix_sources(documents, weights, most_epochs)
        .groupBy("doc_id", TEXT_KEY)
        .agg(F.count(F.lit(1)).alias("copies"), F.sum(times).cast("int").alias("_times"))
        .where("_times > 0")
    )
    rows = chosen_rows(documents, chosen)
    return rows.select("_row", F.explode(F.sequence(F.lit(1), F.col("_times")))).select("_row.*")
