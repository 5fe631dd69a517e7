"""Ingestion jobs: raw export lines to validated, bucketed hourly readings.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the named
tables, writes its stores under a fresh folder in the shared checkpoint folder
and returns the written result read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshape.operators import profiles as pf
from loadshape.operators import readings as rd
from loadshape.session import new_work_dir
from loadshape.sources import interval_export as ix
from loadshape.sources import sinks
from loadshape.sources.tables import INTERVAL_READINGS, read_table

# Reference SQL (DuckDB) for the validated readings; the same rules as
# classify_readings, written independently.
INGESTED_READINGS_SQL = r"""
WITH p AS (
  SELECT shard, line_no, customer_id, reading_datetime AS dt,
         regexp_replace(general_supply_kwh, '^\s+|\s+$', '', 'g') AS kt
  FROM interval_readings
), q AS (
  SELECT *,
    CASE WHEN regexp_matches(split_part(dt, ' ', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN try_strptime(split_part(dt, ' ', 1), '%Y-%m-%d')::DATE END AS d,
    TRY_CAST(regexp_extract(substr(dt, strpos(dt, ' ') + 1), '^([0-9]{2}):([0-9]{2})', 1) AS INT) AS hh,
    TRY_CAST(regexp_extract(substr(dt, strpos(dt, ' ') + 1), '^([0-9]{2}):([0-9]{2})', 2) AS INT) AS mm,
    CASE WHEN kt IS NULL OR kt = '' THEN 0::DECIMAL(18,6)
         WHEN regexp_matches(kt, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(kt AS DECIMAL(18,6)) END AS kwh
  FROM p
  WHERE dt IS NOT NULL AND strpos(dt, ' ') > 0
), v AS (
  SELECT *, hh + CASE WHEN mm = 30 THEN 1 ELSE 0 END AS h FROM q
  WHERE d IS NOT NULL AND hh IS NOT NULL AND mm IS NOT NULL AND hh <= 23 AND mm <= 59 AND kwh IS NOT NULL
)
SELECT shard, line_no, customer_id,
       CAST(CASE WHEN h = 24 THEN d + INTERVAL 1 DAY ELSE d END AS DATE) AS day,
       CAST(h % 24 AS INT) AS hour, kwh
FROM v
"""

# Reference SQL (DuckDB) for the quarantine table.
READING_REJECTS_SQL = r"""
WITH p AS (
  SELECT shard, line_no, customer_id, reading_datetime, general_supply_kwh,
         reading_datetime AS dt, regexp_replace(general_supply_kwh, '^\s+|\s+$', '', 'g') AS kt
  FROM interval_readings
), q AS (
  SELECT *,
    dt IS NULL OR strpos(dt, ' ') = 0 AS no_time,
    CASE WHEN regexp_matches(split_part(dt, ' ', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN try_strptime(split_part(dt, ' ', 1), '%Y-%m-%d') END AS d,
    TRY_CAST(regexp_extract(substr(dt, strpos(dt, ' ') + 1), '^([0-9]{2}):([0-9]{2})', 1) AS INT) AS hh,
    TRY_CAST(regexp_extract(substr(dt, strpos(dt, ' ') + 1), '^([0-9]{2}):([0-9]{2})', 2) AS INT) AS mm,
    kt IS NULL OR kt = '' OR (regexp_matches(kt, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') AND TRY_CAST(kt AS DECIMAL(18,6)) IS NOT NULL) AS kwh_ok
  FROM p
), r AS (
  SELECT *, CASE
    WHEN no_time THEN 'no_time'
    WHEN d IS NULL OR hh IS NULL OR mm IS NULL OR hh > 23 OR mm > 59 THEN 'bad_time'
    WHEN NOT kwh_ok THEN 'bad_kwh' END AS reason
  FROM q
)
SELECT shard, line_no, customer_id, reading_datetime, general_supply_kwh, reason FROM r WHERE reason IS NOT NULL
"""

# Reference SQL (DuckDB) for the export lines without the header.
INTERVAL_ROWS_SQL = """
SELECT customer_id, reading_datetime, calendar_key, event_key, general_supply_kwh, controlled_load_kwh,
       gross_generation_kwh, net_generation_kwh, other_kwh, shard, line_no
FROM interval_readings
WHERE NOT (customer_id = 'CUSTOMER_ID' AND reading_datetime = 'READING_DATETIME') IS TRUE
"""


READINGS_STORE_SCHEMA = "line_no bigint, customer_id string, day date, hour int, kwh decimal(18,6), shard string"
REJECTS_STORE_SCHEMA = (
    "line_no bigint, customer_id string, reading_datetime string, general_supply_kwh string, reason string, shard string"
)


# Reference SQL (DuckDB): the validated readings of shard 2 alone.
SHARD_RANGE_SQL = "SELECT * FROM (" + INGESTED_READINGS_SQL + ") WHERE TRY_CAST(trim(shard) AS INT) BETWEEN 2 AND 2"


# Reference SQL (DuckDB): lines per shard kept and rejected, by reason.
READING_QUALITY_SQL = (
    "WITH r AS (" + READING_REJECTS_SQL + "), v AS (" + INGESTED_READINGS_SQL + """)
SELECT shard, 'valid' AS outcome, count(*) AS n_lines FROM v GROUP BY shard
UNION ALL
SELECT shard, reason AS outcome, count(*) AS n_lines FROM r GROUP BY shard, reason
"""
)


def raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INTERVAL_READINGS)


def read_interval_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export lines, header dropped, fields as stored."""
    return ix.read_interval_rows(raw_export(spark, data_dir))


def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, bucketed readings of the whole export, without writing."""
    return rd.ingest_readings(raw_export(spark, data_dir))


INGEST_STORE_SCHEMA = (
    "shard string, line_no bigint, customer_id string, day date, hour int, kwh decimal(18,6), "
    "reading_datetime string, general_supply_kwh string, reason string, kind string, customer_bucket int"
)


def store_lines(raw: DataFrame, store: str) -> DataFrame:
    """Validate every export line in one pass and store the outcome: valid
    lines as bucketed readings, invalid ones with their raw fields and reason.

    The store is partitioned by ``kind`` ('reading' or 'reject') and customer
    bucket, so the quarantine and one customer's readings are each read by
    pruning folders. An earlier store is replaced. Returns the stored readings."""
    classified = rd.classify_readings(raw)
    valid = F.col("reason").isNull()
    both = classified.select(
        "shard",
        "line_no",
        "customer_id",
        F.col("_day").alias("day"),
        F.col("_hour").cast("int").alias("hour"),
        F.col("_kwh").alias("kwh"),
        F.when(~valid, F.col("reading_datetime")).alias("reading_datetime"),
        F.when(~valid, F.col("general_supply_kwh")).alias("general_supply_kwh"),
        "reason",
        F.when(valid, F.lit("reading")).otherwise(F.lit("reject")).alias("kind"),
        sinks.customer_bucket(F.col("customer_id")).alias("customer_bucket"),
    )
    sinks.write_partitioned(both, store, ["kind", "customer_bucket"])
    return stored_lines(raw.sparkSession, store, "reading").select(*rd.INGESTED_COLUMNS)


def stored_lines(spark: SparkSession, store: str, kind: str) -> DataFrame:
    return sinks.read_partitioned(spark, store, INGEST_STORE_SCHEMA).filter(F.col("kind") == kind)


def ingest_interval_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, bucketed readings of the whole export, stored beside its rejects."""
    return store_lines(raw_export(spark, data_dir), f"{new_work_dir(spark, 'ingest')}/lines")


def reading_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table of rejected export lines and return it."""
    work = new_work_dir(spark, "rejects")
    sinks.write_partitioned(rd.reading_rejects(raw_export(spark, data_dir)), f"{work}/rejects", ["shard"])
    return sinks.read_partitioned(spark, f"{work}/rejects", REJECTS_STORE_SCHEMA).select(*rd.REJECT_COLUMNS)


def ingest_shards(raw: DataFrame, store: str, first: int = -1, last: int = -1) -> None:
    """Ingest the shards numbered ``first`` to ``last`` (negative = open) into a
    store partitioned by shard, replacing earlier output of those shards only.

    Each selected shard also gets a row without a line number, so its folder is
    replaced even if none of its lines is valid; ``read_store`` leaves it out."""
    selected = ix.select_shards(raw, first, last)
    readings = rd.ingest_readings(selected).unionByName(selected.select("shard").distinct(), allowMissingColumns=True)
    sinks.write_partitioned(readings, store, ["shard"], replace_keys=True)


def ingest_shard_range(spark: SparkSession, data_dir: str, first: int = 2, last: int = 2) -> DataFrame:
    """Ingest only the shards in ``[first, last]`` and return their readings."""
    work = new_work_dir(spark, "shard_range")
    store = f"{work}/readings"
    ingest_shards(raw_export(spark, data_dir), store, first, last)
    return read_store(spark, store)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """Read a shard-partitioned readings store; shard folders keep their text."""
    stored = sinks.read_partitioned(spark, store, READINGS_STORE_SCHEMA)
    return stored.where("line_no is not null").select(*rd.INGESTED_COLUMNS)


def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per shard that ingestion keeps ('valid') or rejects, by reason:
    the data-quality summary of an export, from one classification pass."""
    classified = rd.classify_readings(raw_export(spark, data_dir))
    outcome = F.coalesce(F.col("reason"), F.lit("valid"))
    return classified.groupBy("shard", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n_lines"))


# Reference SQL (DuckDB): hourly sums and line counts of the validated readings.
HOURLY_CONSUMPTION_SQL = (
    "SELECT customer_id, day, hour, CAST(sum(kwh) AS DECIMAL(28,6)) AS kwh, count(*) AS n_readings FROM ("
    + INGESTED_READINGS_SQL
    + ") GROUP BY ALL"
)


def hourly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """kWh and number of valid lines per customer, day and hour bucket."""
    return pf.hourly_consumption(valid_readings(spark, data_dir))
