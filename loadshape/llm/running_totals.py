"""Prefix sums over a reproducible random order, without sorting any group in one task.

Rows get a hash as their random key. The leading bits of the key cut every
group into slices; a window sums inside each slice, and a table with one row
per slice supplies what lies before it. Identical rows are carried as one row
with a count, so a row repeated any number of times stays one row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_BITS = 12


def running_totals(rows: DataFrame, weight: Column, by: str | None = None, seed: int = 0) -> DataFrame:
    """One row per distinct row of ``rows``, with four more columns.

    ``_copies`` counts the identical rows, ``_weight`` is the value of one of
    them, ``_before`` sums the weights of all rows ahead of the first copy in
    the random order of its group, and ``_total`` sums the whole group. ``by``
    names the grouping column (null is a group of its own); without it all
    rows are one group. Every table gives the same order on every run."""
    columns = rows.columns
    group = F.col(by) if by else F.lit(0)
    distinct = (
        rows.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("_weight", weight.cast("long"))
        .withColumn("_key", F.xxhash64(F.lit(seed), *columns))
        .withColumn("_slice", F.shiftrightunsigned("_key", 64 - SLICE_BITS))
        .withColumn("_group", group)
    )
    slices = distinct.groupBy("_group", "_slice").agg(F.sum(F.col("_weight") * F.col("_copies")).alias("_in_slice"))
    whole = Window.partitionBy("_group")
    slices = slices.select(
        F.col("_group").alias("_of"),
        F.col("_slice").alias("_at"),
        (F.sum("_in_slice").over(whole.orderBy("_slice")) - F.col("_in_slice")).alias("_ahead"),
        F.sum("_in_slice").over(whole).alias("_total"),
    )
    inside = Window.partitionBy("_group", "_slice").orderBy("_key", *columns)
    own = F.col("_weight") * F.col("_copies")
    return (
        distinct.withColumn("_within", F.sum(own).over(inside.rowsBetween(Window.unboundedPreceding, 0)) - own)
        .join(slices, F.col("_group").eqNullSafe(F.col("_of")) & (F.col("_slice") == F.col("_at")))
        .withColumn("_before", F.col("_ahead") + F.col("_within"))
        .select(*columns, "_copies", "_weight", "_before", "_total")
    )


def each_copy(totals: DataFrame) -> DataFrame:
    """Give every copy its own row again, with ``_copy`` from 0 and its own ``_before``."""
    return totals.withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1))).withColumn(
        "_before", F.col("_before") + F.col("_copy") * F.col("_weight")
    )
