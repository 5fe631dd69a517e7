"""Segment members and segment load curves.

A segment's daily curve is the per-hour mean over the members who have a
profile that day. The aggregation is keyed by (model, segment, day); Spark
combines partial sums and counts before the shuffle, so a segment holding a
large share of all customers still ships one small row per task and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.functions import calendar as cal

SEGMENT_MODEL = ["cov1", "k1", "pct", "cov2", "k2"]
HOURS = 24

# Segmentations chosen for forecasting by default, as (k1, pct, cov2, k2) of
# diagonal day-type models (cov1 'd').
DEFAULT_SHORTLIST = [
    ("d", 122, 70, "d", 2),
    ("d", 122, 70, "d", 4),
    ("d", 122, 80, "d", 2),
    ("d", 122, 80, "d", 4),
    ("d", 154, 75, "d", 4),
    ("d", 154, 90, "d", 2),
    ("d", 192, 75, "d", 2),
    ("d", 192, 75, "d", 4),
    ("d", 192, 90, "d", 4),
    ("d", 122, 80, "f", 2),
    ("d", 154, 80, "f", 2),
    ("d", 192, 75, "f", 2),
]


def shortlist_frame(spark, shortlist=DEFAULT_SHORTLIST) -> DataFrame:
    return spark.createDataFrame(list(shortlist), "cov1 string, k1 int, pct int, cov2 string, k2 int")


def shortlisted_labels(labels: DataFrame, shortlist: DataFrame) -> DataFrame:
    """Stored labels of the shortlisted models, unchanged (repeats stay). The
    shortlist is a handful of keys and is broadcast."""
    return labels.join(F.broadcast(shortlist), SEGMENT_MODEL, "left_semi")


def segment_members(labels: DataFrame, shortlist: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every profile of every labelled member, with the member's segment
    under each shortlisted model."""
    members = shortlisted_labels(labels, shortlist).select(*SEGMENT_MODEL, "customer_id", "segment").distinct()
    return members.join(profiles.select("customer_id", "day", "profile"), "customer_id").select(
        *SEGMENT_MODEL, "segment", "customer_id", "day", "profile"
    )


def segment_curves(members: DataFrame) -> DataFrame:
    """Per model, segment and day: the members with a profile that day and
    the per-hour mean of their profiles."""
    aggs = [F.avg(F.col("profile")[h]).alias(f"h{h:02d}") for h in range(HOURS)]
    g = members.groupBy(*SEGMENT_MODEL, "segment", "day").agg(F.count(F.lit(1)).alias("n_customers"), *aggs)
    return g.select(
        *SEGMENT_MODEL,
        "segment",
        "day",
        cal.iso_weekday(F.col("day")).alias("dow"),
        "n_customers",
        F.array(*[F.col(f"h{h:02d}") for h in range(HOURS)]).alias("profile"),
    )
