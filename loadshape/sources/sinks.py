"""Partitioned Parquet stores the jobs write.

- ``write_by_customer``: a hash bucket of the customer id as the partition, rows
  sorted by id inside each file, so one customer is read by pruning to one
  bucket folder and skipping row groups by their min/max statistics.
- ``write_by_day``: one ``day_key=yyyyMMdd`` folder per day.
- ``write_partitioned``: a result keyed by parameter columns; ``replace_keys``
  swaps in only the partitions present in the data (dynamic overwrite).

Rows are rebalanced by key before a write, so adaptive execution gives a hot key
(one meter, one day, one model) several tasks and files. A small result with many
folders costs time for each folder, not each byte, so it is spread over all cores too."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadshape.functions import calendar as cal

DEFAULT_CUSTOMER_BUCKETS = 64
LEAST_TASK_BYTES = "16k"


@contextmanager
def spread_over_cores(spark: SparkSession) -> Iterator[None]:
    """Let adaptive execution keep a task for every core, however few bytes each gets."""
    setting = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(setting)
    spark.conf.set(setting, LEAST_TASK_BYTES)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def customer_bucket(customer_id: F.Column, buckets: int = DEFAULT_CUSTOMER_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(customer_id), F.lit(buckets)).cast("int")


def write_by_customer(df: DataFrame, path: str, buckets: int = DEFAULT_CUSTOMER_BUCKETS) -> None:
    """Overwrite ``path`` with ``df`` partitioned by ``customer_bucket``."""
    out = df.withColumn("customer_bucket", customer_bucket(F.col("customer_id"), buckets))
    write_partitioned(out, path, ["customer_bucket"], sort_by=["customer_id"])


def read_customer(spark: SparkSession, path: str, customer_id: str, buckets: int = DEFAULT_CUSTOMER_BUCKETS) -> DataFrame:
    """One customer's rows from a ``write_by_customer`` store: the bucket filter
    prunes folders, the id filter is pushed to the Parquet reader."""
    df = spark.read.parquet(path)
    bucket = customer_bucket(F.lit(customer_id), buckets)
    return df.filter((F.col("customer_bucket") == bucket) & (F.col("customer_id") == customer_id)).drop("customer_bucket")


def write_by_day(
    df: DataFrame,
    path: str,
    replace_keys: bool = False,
) -> None:
    """Write ``df`` under one ``day_key=yyyyMMdd`` folder per day. With
    ``replace_keys`` only the days present in ``df`` are replaced."""
    out = df.withColumn("day_key", cal.day_key(F.col("day")))
    write_partitioned(out, path, ["day_key"], replace_keys=replace_keys)


def write_partitioned(
    df: DataFrame,
    path: str,
    keys: list[str],
    replace_keys: bool = False,
    fmt: str = "parquet",
    sort_by: list[str] | None = None,
) -> None:
    """Write ``df`` partitioned by ``keys``.

    Rows are first clustered by their key folder, so a folder gets a few
    files instead of one per task. Adaptive execution splits a folder that
    holds many rows over several tasks. ``sort_by`` orders rows inside each file (a day-ordered
    series). ``replace_keys=False`` replaces the whole store (a rerun never
    appends); ``replace_keys=True`` replaces only the key folders present in
    ``df`` and leaves the others untouched."""
    out = df.hint("rebalance", *[F.col(k) for k in keys])
    if sort_by:
        out = out.sortWithinPartitions(*keys, *sort_by)
    writer = out.write.mode("overwrite").partitionBy(*keys).format(fmt)
    if replace_keys:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    with spread_over_cores(df.sparkSession):
        writer.save(path)


def flatten_arrays_for_csv(df: DataFrame) -> DataFrame:
    """CSV has no arrays: write each array column as ``[v0, v1, ...]`` text."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "array":
            cols.append(F.concat(F.lit("["), F.array_join(F.col(f.name).cast("array<string>"), ", "), F.lit("]")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv_report(df: DataFrame, path: str, order_by: str) -> None:
    """One ordered CSV file with a header, for a report small enough to read by
    eye (one row per model, never per reading)."""
    flatten_arrays_for_csv(df).orderBy(order_by).coalesce(1).write.mode("overwrite").option("header", "true").csv(path)


def read_partitioned(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a partitioned store with an explicit schema, so key folders keep
    their text ('001' stays '001'); a store not yet written reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
