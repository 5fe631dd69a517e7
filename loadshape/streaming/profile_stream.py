"""Keep profiles, hourly sums, day labels and segment curves current as
reading shards arrive, with Structured Streaming.

The stream reads export files as they land (one file per trigger, oldest
first). Each micro-batch is merged by ``foreachBatch``:

1. its invalid lines go to the quarantine store, under the batch id;
2. its valid readings are stored under (day, batch id);
3. every day the batch touches is recomputed from all stored readings of
   that day, and the day's folders of the maintained tables are replaced.

Every write replaces folders keyed by the batch id or by the day, so when
Spark re-runs a micro-batch after a failure (same id, same files) it
rewrites identical folders: no line is lost or counted twice. Lateness never
drops a line: a late reading lands in its own day, which is recomputed. The
only state is the stores themselves; nothing grows in memory with the number
of customer-days.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshape.operators import mixture as mx
from loadshape.operators import profiles as pf
from loadshape.operators import readings as rd
from loadshape.operators import segments as seg
from loadshape.plans import incremental as inc
from loadshape.sources import sinks

RAW_SCHEMA = (
    "customer_id string, reading_datetime string, calendar_key string, event_key string, general_supply_kwh string, "
    "controlled_load_kwh string, gross_generation_kwh string, net_generation_kwh string, other_kwh string, "
    "shard string, line_no bigint"
)
HOURLY_SCHEMA = "customer_id string, day date, hour int, kwh decimal(28,6), n_readings bigint, day_key string"
LABEL_SCHEMA = "customer_id string, day date, cluster int, day_key string"
CURVE_SCHEMA = (
    "cov1 string, k1 int, pct int, cov2 string, k2 int, segment int, day date, dow int, n_customers bigint, "
    "profile array<double>, day_key string"
)


class StreamOutputs:
    """Which tables the stream maintains, and what they need."""

    def __init__(self, hourly: bool = False, label_model: list[mx.Mixture] | None = None, members: DataFrame | None = None):
        self.hourly = hourly
        self.label_model = label_model
        self.members = members


def merge_batch(batch: DataFrame, batch_id: int, root: str, outputs: StreamOutputs) -> None:
    """Merge one micro-batch of export lines into the stores under ``root``."""
    spark = batch.sparkSession
    tag = str(batch_id)
    lines = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects = rd.reading_rejects(lines).withColumn("batch", F.lit(tag))
        sinks.write_partitioned(rejects, f"{root}/rejects", ["batch"], replace_keys=True)
        days = inc.stage_readings(lines, root, F.lit(tag), [tag])
    finally:
        lines.unpersist()
    if not days:
        return
    inc.refresh_profiles(spark, root, days)
    touched = inc.stored_profiles(spark, root, days)
    if outputs.hourly:
        readings = inc.stored_readings(spark, root).filter(F.col("day_key").isin(days))
        sinks.write_by_day(pf.hourly_consumption(readings), f"{root}/hourly", replace_keys=True)
    if outputs.label_model:
        labels = mx.score_rows(touched, outputs.label_model, ["customer_id", "day"], "profile", [], emit="label")
        sinks.write_by_day(labels, f"{root}/labels", replace_keys=True)
    if outputs.members is not None:
        members = outputs.members.join(touched.select("customer_id", "day", "profile"), "customer_id")
        sinks.write_by_day(seg.segment_curves(members), f"{root}/curves", replace_keys=True)


def run_stream(
    spark: SparkSession,
    source_dir: str,
    root: str,
    outputs: StreamOutputs,
    stop_after_batches: int | None = None,
    files_per_batch: int | None = None,
) -> bool:
    """Process every file now in ``source_dir`` and stop.

    Progress is checkpointed under ``root/_checkpoint``; a later call resumes
    after the last committed batch. All files make one micro-batch unless
    ``files_per_batch`` limits it. ``stop_after_batches`` breaks off in the batch
    after that many, as a crash would. Returns True when the stream finished
    and False after a planned stop; any other failure is raised."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir)
    seen = {"n": 0, "stopped": False}

    def sink(batch: DataFrame, batch_id: int) -> None:
        if stop_after_batches is not None and seen["n"] >= stop_after_batches:
            seen["stopped"] = True
            raise RuntimeError("planned stop of the stream")
        merge_batch(batch, batch_id, root, outputs)
        seen["n"] += 1

    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
        return True
    except StreamingQueryException:
        if not seen["stopped"]:
            raise
        return False


def start_stream(spark: SparkSession, source_dir: str, root: str, outputs: StreamOutputs, interval: str = "1 minute"):
    """Keep the stores current indefinitely: a micro-batch every ``interval``
    over the files that arrived since the last one. Returns the running
    ``StreamingQuery``; stopping and restarting it resumes from the
    checkpoint under ``root/_checkpoint``."""
    stream = spark.readStream.schema(RAW_SCHEMA).parquet(source_dir)
    return (
        stream.writeStream.foreachBatch(lambda batch, batch_id: merge_batch(batch, batch_id, root, outputs))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(processingTime=interval)
        .start()
    )


def stream_profiles(spark: SparkSession, root: str) -> DataFrame:
    return inc.stored_profiles(spark, root)


def stream_hourly(spark: SparkSession, root: str) -> DataFrame:
    return sinks.read_partitioned(spark, f"{root}/hourly", HOURLY_SCHEMA).select(
        "customer_id", "day", "hour", F.col("kwh").cast(rd.KWH_TYPE).alias("kwh"), "n_readings"
    )


def stream_labels(spark: SparkSession, root: str) -> DataFrame:
    return sinks.read_partitioned(spark, f"{root}/labels", LABEL_SCHEMA).select("customer_id", "day", "cluster")


def stream_curves(spark: SparkSession, root: str) -> DataFrame:
    return sinks.read_partitioned(spark, f"{root}/curves", CURVE_SCHEMA).drop("day_key")


def stream_rejects(spark: SparkSession, root: str) -> DataFrame:
    schema = "shard string, line_no bigint, customer_id string, reading_datetime string, general_supply_kwh string, reason string, batch string"
    return sinks.read_partitioned(spark, f"{root}/rejects", schema).select(*rd.REJECT_COLUMNS)


def label_model(models: DataFrame, cov1: str = "d", k1: int = 8) -> list[mx.Mixture]:
    """The stored day-type model that labels streamed days."""
    chosen = models.filter((F.col("level") == 1) & (F.col("cov1") == cov1) & (F.col("k1") == k1))
    found = mx.collect_mixtures(chosen, ["cov1", "k1"], "cov1")
    if not found:
        raise ValueError(f"no stored level-1 model with cov1={cov1!r} and k1={k1}")
    return found


def shortlisted_members(labels: DataFrame, shortlist: DataFrame) -> DataFrame:
    """Distinct (model key, customer, segment) of the shortlisted models."""
    return seg.shortlisted_labels(labels, shortlist).select(*seg.SEGMENT_MODEL, "customer_id", "segment").distinct()

