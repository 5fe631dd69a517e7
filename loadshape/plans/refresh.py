"""Keep profiles, day labels, share vectors and segments up to date as readings arrive.

One store holds all four. New shards change some customer-days; only these are labelled
again, and only their customers get new share vectors and segments. Everything is
published at once, so readers see all results of the same readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshape.plans import late_readings as late
from loadshape.plans.end_to_end import FAMILY, likeliest_segments, needed_day_types, needed_features
from loadshape.plans.ingest import raw_export
from loadshape.plans.mixtures import LEVEL1_KEY, LEVEL2_KEY, _level1, _level2, label_profiles
from loadshape.session import new_work_dir
from loadshape.sources.published import Part, PublishedStore, Snapshot, differences

LABELS, FEATURES, SEGMENTS = "day_labels", "segment_features", "customer_segments"
KEYS = {
    LABELS: [*LEVEL1_KEY, "customer_id", "day"],
    FEATURES: [*FAMILY, "customer_id"],
    SEGMENTS: [*LEVEL2_KEY, "customer_id"],
}
MOVED_SCHEMA = "cov1 string, k1 int, pct int, cov2 string, k2 int, customer_id string, old_segment int, segment int"
COLUMNS = {LABELS: "cluster", FEATURES: "features", SEGMENTS: "segment"}


def _touching(rows: DataFrame, touched: DataFrame) -> DataFrame:
    """The rows of the customers, or customer-days, in ``touched``."""
    named = touched.select(*(F.col(c).alias(f"_{c}") for c in touched.columns)).hint("merge")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in touched.columns]
    return rows.join(named, same, "left_semi")


def _revised(store: PublishedStore, now: Snapshot, table: str, rows: DataFrame, touched: DataFrame) -> dict[str, Part]:
    """The parts of ``table`` once ``rows`` are all it holds of ``touched``; only what differs is written."""
    keys, rows = KEYS[table], rows.select(*KEYS[table], COLUMNS[table])
    old = _touching(now.read(table, keys), touched) if now.parts(table) else rows.limit(0)
    return store.change(now, table, differences(old, rows, keys), keys)


def refresh(raw: DataFrame, store: PublishedStore, shards: Sequence[str], day_types: DataFrame, segment_models: DataFrame, stage: str) -> Snapshot:
    """Merge ``shards`` into all tables of ``store`` and publish them together.

    The models stay the same from call to call. ``stage`` takes intermediate results."""
    now = store.snapshot()
    parts, changed = late.written_merge(raw, store, now, shards, stage)
    customers, days = changed.select("customer_id").distinct(), changed.select(*late.CUSTOMER_DAY)
    months = [r["month"] for r in changed.select("month").distinct().collect()]
    profiles = _touching(late.current_profiles(now.including(parts), F.col("month").isin(months)), days)
    parts[LABELS] = _revised(store, now, LABELS, label_profiles(profiles, day_types), days)
    labels = _touching(now.including(parts).read(LABELS, KEYS[LABELS]), customers)
    parts[FEATURES] = _revised(store, now, FEATURES, needed_features(labels, segment_models), customers)
    features = _touching(now.including(parts).read(FEATURES, KEYS[FEATURES]), customers)
    parts[SEGMENTS] = _revised(store, now, SEGMENTS, likeliest_segments(features, segment_models), customers)
    return store.publish(parts)


def moved_customers(before: Snapshot, after: Snapshot) -> DataFrame:
    """Customers whose segment differs between two versions, with the old one, null if there was none."""
    keys = KEYS[SEGMENTS]
    new = after.read(SEGMENTS, keys)
    old = before.read(SEGMENTS, keys) if before.parts(SEGMENTS) else new.limit(0)
    old = old.select(*(F.col(c).alias(f"_{c}") for c in keys), F.col("segment").alias("old_segment")).hint("merge")
    return (
        new.join(old, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys], "left")
        .where(~F.col("segment").eqNullSafe(F.col("old_segment")))
        .select(*keys, "old_segment", "segment")
    )


def refresh_customer_segments(spark: SparkSession, data_dir: str, s: str = "001", store: str | None = None) -> DataFrame:
    """Customers who change segment, or get their first, when the shards after ``s`` join those up to it."""
    work, raw = new_work_dir(spark, "refresh"), raw_export(spark, data_dir)
    published, segment_models = PublishedStore(spark, store or f"{work}/store"), _level2(spark, data_dir)
    day_types = needed_day_types(_level1(spark, data_dir), segment_models)
    versions = [published.snapshot()]
    for i, shards in enumerate(late.split_at(raw, s)):
        versions.append(refresh(raw, published, shards, day_types, segment_models, f"{work}/differences/{i}") if shards else versions[-1])
    return moved_customers(*versions[1:]) if versions[2].version else spark.createDataFrame([], MOVED_SCHEMA)
