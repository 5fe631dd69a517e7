"""Profile jobs: raw export to daily load profiles, their stores, ordering and
the training matrix."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshape.functions import calendar as cal
from loadshape.operators import profiles as pf
from loadshape.operators import readings as rd
from loadshape.plans.ingest import INGESTED_READINGS_SQL, raw_export, store_lines
from loadshape.session import materialize, new_work_dir
from loadshape.sources import interval_export as ix
from loadshape.sources import sinks
from loadshape.sources import stage_files as sf
from loadshape.sources.published import PublishedStore
from loadshape.sources.tables import STAGE_LINES, read_table

# Reference SQL (DuckDB) for daily profiles: the validated readings of
# INGESTED_READINGS_SQL summed per customer, day and hour into 24 values.
DAILY_PROFILES_SQL = (
    "WITH ingested AS ("
    + INGESTED_READINGS_SQL
    + """)
SELECT customer_id, day,
       CAST(year(day) AS INT) AS year, CAST(month(day) AS INT) AS month,
       CAST(day(day) AS INT) AS day_of_month, CAST(isodow(day) AS INT) AS dow,
       ["""
    + ", ".join(f"CAST(COALESCE(SUM(kwh) FILTER (WHERE hour = {h}), 0) AS DOUBLE)" for h in range(24))
    + """] AS profile
FROM ingested GROUP BY customer_id, day
"""
)

# Reference SQL (DuckDB): each customer's profile days numbered by date.
ORDERED_PROFILES_SQL = (
    "WITH p AS ("
    + DAILY_PROFILES_SQL
    + """)
SELECT customer_id, day, row_number() OVER (PARTITION BY customer_id ORDER BY day) AS position FROM p
"""
)


# Reference SQL (DuckDB): per-customer load summary over the daily profiles.
LOAD_SUMMARY_SQL = (
    "WITH p AS ("
    + DAILY_PROFILES_SQL
    + """), h AS (
  SELECT customer_id, count(*) AS n_days,
         [""" + ", ".join(f"sum(profile[{h + 1}])" for h in range(24)) + """] AS t
  FROM p GROUP BY customer_id
)
SELECT customer_id, n_days, list_sum(t) AS total_kwh, list_sum(t) / n_days AS mean_daily_kwh,
       CAST(list_position(t, list_max(t)) - 1 AS INT) AS peak_hour,
       CASE WHEN list_max(t) > 0 THEN (list_sum(t) / 24) / list_max(t) END AS load_factor
FROM h
"""
)


def profiles_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily profiles of the whole export, as a lazy plan (no writes)."""
    return pf.daily_profiles(rd.ingest_readings(raw_export(spark, data_dir)))


def materialized_profiles(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Daily profiles written once to the job's work folder and read back, for
    jobs that scan them several times (fits, sweeps)."""
    return materialize(profiles_from_export(spark, data_dir), f"{new_work_dir(spark, job)}/profiles")


BY_DAY, BY_CUSTOMER = "profiles_by_day", "profiles_by_customer"


def build_daily_profiles(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The flagship job: raw export in, daily profiles out.

    Profiles are published in ``store`` twice: under one ``day_key=yyyyMMdd`` folder
    per day, and in buckets by customer, so that one customer is read alone and joins by
    customer need no shuffle. A rerun replaces both at once. The export is read and aggregated once; the profiles (1/48 of the
    readings or less) are kept on executors, spilling to disk, while both layouts are
    written."""
    published = PublishedStore(spark, store or new_work_dir(spark, "daily_profiles"))
    profiles = profiles_from_export(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        by_day = published.write(profiles.withColumn("day_key", cal.day_key(F.col("day"))), ["day_key"])
        by_customer = published.write_buckets(profiles, "customer_id")
    finally:
        profiles.unpersist()
    return published.publish({BY_DAY: {"0": by_day}, BY_CUSTOMER: {"0": by_customer}}).read(BY_CUSTOMER).select(*pf.PROFILE_COLUMNS)


def published_profiles(spark: SparkSession, data_dir: str, store: str | None) -> DataFrame:
    """The daily profiles that ``build_daily_profiles`` left in ``store``; without any, those of the export."""
    now = store and PublishedStore(spark, store).snapshot()
    return now.read(BY_CUSTOMER).select(*pf.PROFILE_COLUMNS) if now and now.parts(BY_CUSTOMER) else profiles_from_export(spark, data_dir)


def profiles_from_csv(spark: SparkSession, export: str, store: str) -> DataFrame:
    """Daily profiles of a raw export that lies in CSV files under ``export``.

    ``store`` gets the readings and the rejected lines (``lines``), each with its
    file, as ``shard``, and line number, and the profiles by customer bucket
    (``profiles``). A rerun replaces both."""
    lines = ix.number_csv_lines(spark, export, f"{new_work_dir(spark, 'csv_export')}/fields")
    readings = store_lines(lines.withColumnRenamed("file", "shard"), f"{store}/lines")
    sinks.write_by_customer(pf.daily_profiles(readings), f"{store}/profiles")
    return spark.read.parquet(f"{store}/profiles").select(*pf.PROFILE_COLUMNS)


def ordered_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's profiles numbered by day."""
    return pf.ordered_profiles(profiles_from_export(spark, data_dir))


def stage_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.read_stage_profiles(read_table(spark, data_dir, STAGE_LINES))


def assemble_training_matrix(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """UNION ALL of daily profiles ('readings') and saved profile stage files
    ('stage') as 24-value training rows, published in ``store`` as ``training_matrix``;
    a rerun replaces them and never doubles rows."""
    matrix = pf.merge_profile_sets(readings=published_profiles(spark, data_dir, store), stage=stage_profiles(spark, data_dir))
    published = PublishedStore(spark, store or new_work_dir(spark, "training_matrix"))
    return published.replace({"training_matrix": matrix}).read("training_matrix")


def feature_matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of vectors and their smallest and largest width, per share file
    and for all daily profiles together ('profiles')."""
    shares = sf.read_share_vectors(read_table(spark, data_dir, STAGE_LINES))
    per_file = pf.matrix_shape(shares, key="path")
    profiles = pf.matrix_shape(profiles_from_export(spark, data_dir), column="profile")
    return per_file.select("path", "n", "min_dim", "max_dim").unionByName(
        profiles.select(F.lit("profiles").alias("path"), "n", "min_dim", "max_dim")
    )


def customer_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days, total and mean daily kWh, peak hour and load factor per customer."""
    return pf.load_summary(profiles_from_export(spark, data_dir))
