"""Restartable and incremental ingestion converge to the one-shot results."""

import pytest
from compare import assert_same, duck_views
from pyspark.errors import StreamingQueryException
from loadshape.plans import ingest, profiles
from loadshape.sources import sinks
from loadshape.streaming import profile_stream as ps


def test_shard_range(spark, odd):
    assert_same(ingest.ingest_shard_range(spark, odd), duck_views(odd), ingest.SHARD_RANGE_SQL)


def export_lines(spark, rows):
    """Made-up export lines: (shard, line number, customer, time, kWh)."""
    raw = spark.createDataFrame(rows, "shard string, line_no long, customer_id string, reading_datetime string, general_supply_kwh string")
    return raw.unionByName(spark.createDataFrame([], ps.RAW_SCHEMA), allowMissingColumns=True).select(
        *[c.split()[0] for c in ps.RAW_SCHEMA.split(", ")]
    )


def test_reload_without_valid_lines_leaves_none(spark, tmp_path):
    store = str(tmp_path / "readings")
    good = [(shard, n, "10000001", "2012-05-01 10:30:00", "0.5") for shard in ("001", "002") for n in (1, 2)]
    ingest.ingest_shards(export_lines(spark, good), store)
    ingest.ingest_shards(export_lines(spark, [("002", 1, "10000001", "never", "0.5")]), store, 2, 2)
    assert {r.shard for r in ingest.read_store(spark, store).collect()} == {"001"}


def test_hot_customer_gets_several_files(spark, tmp_path):
    rows = spark.range(400_000).selectExpr("'8000001' AS customer_id", "id", "uuid() AS note")
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(setting, "1m")
    try:
        sinks.write_by_customer(rows, str(tmp_path / "store"))
    finally:
        spark.conf.unset(setting)
    assert len(list((tmp_path / "store").glob("customer_bucket=*/*.parquet"))) > 1


def test_stream_takes_all_files_at_once_and_raises_failures(spark, tmp_path, monkeypatch):
    source, batches = str(tmp_path / "files"), []
    for n in range(3):
        export_lines(spark, [("001", n + 1, "10000001", f"2012-05-0{n + 1} 10:30:00", "0.5")]).coalesce(1).write.mode("append").parquet(source)
    monkeypatch.setattr(ps, "merge_batch", lambda batch, *_: batches.append(batch.count()))
    assert ps.run_stream(spark, source, str(tmp_path / "whole"), ps.StreamOutputs())
    assert batches == [3]

    def broken(*_):
        raise ValueError("disk full")

    monkeypatch.setattr(ps, "merge_batch", broken)
    with pytest.raises(StreamingQueryException):
        ps.run_stream(spark, source, str(tmp_path / "broken"), ps.StreamOutputs())
