"""Consecutive positions in a global order without moving all rows into one
task.

The rows are range-partitioned on the order and sorted within partitions;
each partition's row count (one small row per partition) gives its offset,
and a row's position is its partition's offset plus its rank within the
partition. Only the per-partition counts reach the driver. The sorted rows
are cached so both passes see the same partitioning."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_positions(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order`` (which must be a total order)."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    counts = sorted((r["_pid"], r["_n"]) for r in ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect())
    rows, running = [], 0
    for pid, n in counts:
        rows.append((pid, running))
        running += n
    offsets = df.sparkSession.createDataFrame(rows, "_pid int, _off bigint")
    within = F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
    out = ranged.join(F.broadcast(offsets), "_pid").withColumn(name, (F.col("_off") + within).cast("bigint"))
    return out.drop("_pid", "_off")
