"""Reproducible global shuffle into shards.

Every row gets a global row number, and a keyed Feistel permutation of those
numbers gives its place in the shuffled corpus. Shard and slot follow from the
place by division, so any reader can compute where row ``r`` went, and no row
is sorted into place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshape.llm.running_totals import each_copy, running_totals

ROUND_KEYS = (11, 23, 37, 53, 71, 97, 113, 131)
LONGEST_WALK = 64


def permuted(row: Column, rows: Column, seed: int = 0) -> Column:
    """The place of ``row`` (0 to ``rows`` - 1) under a permutation of that range.

    The Feistel network works on pairs (left, right) from a rectangle that is
    barely larger than the range. A place beyond the range is permuted again
    until it falls inside. The rectangle exceeds the range by less than
    2 * sqrt(rows) + 2 places, so 64 further steps end every walk: in small
    ranges there are fewer places outside, in larger ones the chance of a
    longer walk is below 1e-70."""
    high = F.ceil(F.sqrt(rows.cast("double"))).cast("long")
    wide = F.ceil(rows / high).cast("long")
    keys = F.array(*[F.lit(seed * 1000 + k).cast("long") for k in ROUND_KEYS])

    def network(x: Column) -> Column:
        pair = F.struct(
            F.floor(x / wide).cast("long").alias("left"),
            (x % wide).alias("right"),
            high.alias("size"),
            wide.alias("other"),
        )
        return F.aggregate(
            keys,
            pair,
            lambda p, k: F.struct(
                p["right"].alias("left"),
                ((p["left"] + F.pmod(F.xxhash64(p["right"], k), p["size"])) % p["size"]).alias("right"),
                p["other"].alias("size"),
                p["size"].alias("other"),
            ),
            lambda p: p["left"] * p["other"] + p["right"],
        )

    steps = F.sequence(F.lit(1), F.lit(LONGEST_WALK))
    return F.aggregate(steps, network(row), lambda x, _: F.when(x < rows, x).otherwise(network(x)))


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``row_number``, ``shard`` (0 to ``shards`` - 1) and ``slot``.

    Shard sizes differ by one row at most, and the slots of a shard run from 0
    without gaps. The row number depends on the row's own values and on the
    table, never on partitioning: pass the columns that identify a row, not
    long texts. Identical rows take neighbouring row numbers; null values are
    values like any other; an empty table gives an
    empty result. Columns of ``rows`` with the names of new ones are replaced."""
    rows = rows.drop("row_number", "shard", "slot")
    columns = rows.columns
    numbered = each_copy(running_totals(rows, F.lit(1), seed=seed))
    place = permuted(F.col("_before"), F.col("_total"), seed)
    return numbered.withColumn("_place", place).select(
        *columns,
        F.col("_before").alias("row_number"),
        (F.col("_place") % shards).cast("int").alias("shard"),
        F.floor(F.col("_place") / shards).cast("long").alias("slot"),
    )
