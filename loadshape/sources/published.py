"""Result stores that later jobs find, and that readers never see half-written.

A store is a folder. Every table lies in folders of its own under ``data``, and no such
folder ever changes once written. ``_published`` lists which folders make up each version
of the store. A version appears when its list does, which is one small file, so all
tables of a job change at the same moment. A rerun publishes new content in place of the
old; a job that breaks off leaves the store as it was.

A keyed table may have several layers: the rows of a later layer replace those with the same
key, or remove them. A small change so costs a small write. After ``MOST_LAYERS`` layers the
next change writes the table anew as one."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadshape.sources import sinks

MANIFEST = "version bigint, writer string, table string, part string, folder string, schema string, bucket_by string, buckets int"
GONE = "_gone"
MOST_LAYERS = 8


class Part(NamedTuple):
    """A written folder, its schema, which a folder without rows does not tell, and its buckets."""

    folder: str
    schema: str
    bucket_by: str | None = None
    buckets: int | None = None

    def table(self) -> str:
        return f"loadshape_{self.folder}"


def _matching(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys``, null being equal to null; the columns are those of ``left``.

    Both sides are shuffled. Stored rows take far less room in files than in memory, so by the size
    of its files Spark would send a large table whole through the driver."""
    named = right.select(*(F.col(k).alias(f"_{k}_of_right") for k in keys)).hint("merge")
    return left.join(named, reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}_of_right")) for k in keys)), how)


def differences(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What makes ``new`` of ``old``: rows that are new or changed, and keys that are gone."""
    columns = new.columns
    removed = _matching(old, new, keys, "left_anti")
    kept = [F.col(c) if c in keys else F.lit(None).cast(new.schema[c].dataType).alias(c) for c in columns]
    return _matching(new, old, columns, "left_anti").distinct().withColumn(GONE, F.lit(False)).unionByName(removed.select(*kept, F.lit(True).alias(GONE)))


class Snapshot:
    """One version of a store. It stays readable whatever is published later."""

    def __init__(self, spark: SparkSession, path: str, version: int, tables: Mapping[str, Mapping[str, Part]]):
        self.spark, self.path, self.version, self.tables = spark, path, version, tables

    def parts(self, table: str) -> dict[str, Part]:
        """The parts of a table; none for a table that was never published."""
        return dict(self.tables.get(table, {}))

    def open(self, part: Part) -> DataFrame:
        """The rows of one folder, partition columns in their own types.

        Spark knows buckets from its catalog only, so a folder with buckets is entered there
        once for each catalog, as an external table."""
        schema = StructType.fromJson(json.loads(part.schema))
        if part.buckets:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
            clusters = f"CLUSTERED BY (`{part.bucket_by}`) SORTED BY (`{part.bucket_by}`) INTO {part.buckets} BUCKETS"
            location = f"{self.path}/data/{part.folder}".replace("'", "\\'")
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {part.table()} ({columns}) USING parquet {clusters} LOCATION '{location}'")
            return self.spark.table(part.table())
        return self.spark.read.schema(schema).parquet(f"{self.path}/data/{part.folder}").select(*(f"`{name}`" for name in schema.names))

    def including(self, tables: Mapping[str, Mapping[str, Part]]) -> Snapshot:
        """The same version with written but unpublished parts in ``tables``."""
        return Snapshot(self.spark, self.path, self.version, {**self.tables, **tables})

    def layers(self, table: str) -> list[DataFrame]:
        parts = self.parts(table)
        return [self.open(parts[number]) for number in sorted(parts, key=int)]

    def read(self, table: str, keys: Sequence[str] = (), where: str | F.Column = "true") -> DataFrame:
        """The rows of ``table`` that meet ``where``. ``keys`` name the key of a table with layers.

        Only the keys of later layers are compared with the first. ``where`` may use key columns only."""
        first, *later = [layer.where(where) for layer in self.layers(table)]
        if later:
            stacked = reduce(DataFrame.unionByName, (layer.withColumn("_layer", F.lit(i)) for i, layer in enumerate(later)))
            newest = stacked.groupBy(*keys).agg(F.max_by(F.struct(*(c for c in first.columns if c not in keys)), "_layer").alias("_row"))
            changes = newest.select(*keys, "_row.*")
            first = _matching(first, changes, keys, "left_anti").unionByName(changes)
        return first.where(~F.col(GONE)).drop(GONE) if GONE in first.columns else first


class PublishedStore:
    """The tables under ``path``. One job at a time may publish; any number may read."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def snapshot(self) -> Snapshot:
        """The version published last; an unused path has version 0 and no tables."""
        listed = sinks.read_partitioned(self.spark, f"{self.path}/_published", MANIFEST)
        last = listed.groupBy("version", "writer").agg(F.collect_list(F.struct("table", "part", *Part._fields)).alias("parts"))
        row = last.orderBy(F.desc("version"), F.desc("writer")).first()
        tables: dict[str, dict[str, Part]] = {}
        for table, number, *part in row["parts"] if row else []:
            tables.setdefault(table, {})[number] = Part(*part)
        return Snapshot(self.spark, self.path, row["version"] if row else 0, tables)

    def write(self, df: DataFrame, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> Part:
        """Write a folder that no version lists yet, in sub-folders by ``partition_by``, each file sorted."""
        folder = uuid.uuid4().hex
        if partition_by:
            sinks.write_partitioned(df, f"{self.path}/data/{folder}", list(partition_by), sort_by=list(sort_by))
        else:
            df.write.parquet(f"{self.path}/data/{folder}")
        return Part(folder, df.schema.json())

    def write_buckets(self, df: DataFrame, by: str, buckets: int = sinks.DEFAULT_CUSTOMER_BUCKETS) -> Part:
        """Write a folder in ``buckets`` files by the hash of ``by``, each sorted by it.

        Joins and aggregations on ``by`` then need no shuffle on this side, and a filter
        on one value reads one file."""
        part = Part(uuid.uuid4().hex, df.schema.json(), by, buckets)
        writer = df.repartition(buckets, by).write.bucketBy(buckets, by).sortBy(by)
        writer.option("path", f"{self.path}/data/{part.folder}").saveAsTable(part.table())
        return part

    def publish(self, tables: Mapping[str, Mapping[str, Part]]) -> Snapshot:
        """Make the given parts of ``tables`` current; all other tables stay as they are."""
        before = self.snapshot()
        after = {**before.tables, **tables}
        writer = uuid.uuid4().hex
        rows = [(before.version + 1, writer, name, number, *part) for name, parts in after.items() for number, part in parts.items()]
        self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.path}/_published")
        return Snapshot(self.spark, self.path, before.version + 1, after)

    def replace(self, tables: Mapping[str, DataFrame], partition_by: Mapping[str, Sequence[str]] | None = None) -> Snapshot:
        """Write ``tables`` and publish them together in place of their old content."""
        return self.publish({name: {"0": self.write(df, (partition_by or {}).get(name, ()))} for name, df in tables.items()})

    def change(self, now: Snapshot, table: str, rows: DataFrame, keys: Sequence[str], partition_by: Sequence[str] = ()) -> dict[str, Part]:
        """The parts of ``table`` once ``rows`` replace those of ``now`` with the same key; pass them to ``publish``.

        Rows with ``_gone`` set only remove. The first call makes the table."""
        parts = now.parts(table)
        parts[str(len(parts))] = self.write(rows, partition_by)
        if len(parts) <= MOST_LAYERS:
            return parts
        whole = now.including({table: parts}).read(table, keys)
        return {"0": self.write(whole.withColumn(GONE, F.lit(False)), partition_by)}
