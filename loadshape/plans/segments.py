"""Segment jobs: shortlisted labels, members, segment series and the entropy
reports used to choose segmentations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadshape.operators import segments as seg
from loadshape.operators import selection as sel
from loadshape.plans.profiles import DAILY_PROFILES_SQL, published_profiles
from loadshape.plans.stage import STAGE_ENTROPY_SQL, read_stage_entropy
from loadshape.session import new_work_dir
from loadshape.sources import sinks
from loadshape.sources.published import PublishedStore
from loadshape.sources.tables import CUSTOMER_SEGMENTS, read_table

_SHORTLIST_VALUES = ", ".join(f"('{c1}', {k1}, {p}, '{c2}', {k2})" for c1, k1, p, c2, k2 in seg.DEFAULT_SHORTLIST)

# Reference SQL (DuckDB): stored labels of the default shortlist.
SHORTLISTED_LABELS_SQL = f"""
SELECT customer_id, cov1, k1, pct, cov2, k2, segment FROM customer_segments
WHERE (cov1, k1, pct, cov2, k2) IN (SELECT * FROM (VALUES {_SHORTLIST_VALUES}))
"""

# Reference SQL (DuckDB): largest k2 and lowest entropy per group.
ENTROPY_EXTREMES_SQL = f"""
SELECT pct, k1, cov2, max(k2) AS max_k2, min(entropy) AS min_entropy FROM ({STAGE_ENTROPY_SQL}) GROUP BY ALL
"""

# Reference SQL (DuckDB): the entropy report with flags and positions.
ENTROPY_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY pct, k1, cov2, k2, path, line_no) AS position, pct, k1,
       CASE WHEN cov2 = 'f' THEN 'Completa' ELSE 'Diagonal' END AS cov_type, k2,
       printf('%.6f', round(entropy, 6)) AS entropy_text,
       CAST(k2 = max(k2) OVER g AS INT) AS is_max_k, CAST(entropy = min(entropy) OVER g AS INT) AS is_min_entropy
FROM ({STAGE_ENTROPY_SQL}) WINDOW g AS (PARTITION BY pct, k1, cov2)
"""


# Reference SQL (DuckDB): profiles of shortlisted members with their segment.
SEGMENT_MEMBERS_SQL = (
    "WITH p AS (" + DAILY_PROFILES_SQL + f"""),
m AS (SELECT DISTINCT cov1, k1, pct, cov2, k2, customer_id, segment FROM customer_segments
      WHERE (cov1, k1, pct, cov2, k2) IN (SELECT * FROM (VALUES {_SHORTLIST_VALUES})))
SELECT m.cov1, m.k1, m.pct, m.cov2, m.k2, m.segment, m.customer_id, p.day, p.profile
FROM m JOIN p ON p.customer_id = m.customer_id
"""
)

# Reference SQL (DuckDB): mean daily curve per shortlisted segment and day.
SEGMENT_SERIES_SQL = (
    "WITH s AS (" + SEGMENT_MEMBERS_SQL + """)
SELECT cov1, k1, pct, cov2, k2, segment, day, CAST(isodow(day) AS INT) AS dow, count(*) AS n_customers,
       [""" + ", ".join(f"avg(profile[{h + 1}])" for h in range(24)) + """] AS profile
FROM s GROUP BY cov1, k1, pct, cov2, k2, segment, day
"""
)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CUSTOMER_SEGMENTS)


def shortlisted_labels(spark: SparkSession, data_dir: str, shortlist=seg.DEFAULT_SHORTLIST) -> DataFrame:
    """Stored customer labels of the shortlisted segment models."""
    labels = customer_segments(spark, data_dir)
    return seg.shortlisted_labels(labels, seg.shortlist_frame(spark, shortlist)).select(
        "customer_id", "cov1", "k1", "pct", "cov2", "k2", "segment"
    )


def segment_members(spark: SparkSession, data_dir: str, shortlist=seg.DEFAULT_SHORTLIST, store: str | None = None) -> DataFrame:
    """Every daily profile, published in ``store`` or new, attached to its customer's shortlisted segments."""
    return seg.segment_members(
        customer_segments(spark, data_dir), seg.shortlist_frame(spark, shortlist), published_profiles(spark, data_dir, store)
    )


SERIES_COLUMNS = ["cov1", "k1", "pct", "cov2", "k2", "segment", "day", "dow", "n_customers", "profile"]


def segment_series_datasets(spark: SparkSession, data_dir: str, shortlist=seg.DEFAULT_SHORTLIST, store: str | None = None) -> DataFrame:
    """Mean daily load curve of every shortlisted segment, published in ``store`` as
    ``segment_series``: one day-ordered series per model and segment."""
    published = PublishedStore(spark, store or new_work_dir(spark, "segment_series"))
    curves = seg.segment_curves(segment_members(spark, data_dir, shortlist, store))
    series = published.write(curves, [*seg.SEGMENT_MODEL, "segment"], ["day"])
    return published.publish({"segment_series": {"0": series}}).read("segment_series").select(*SERIES_COLUMNS)


def entropy_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sel.entropy_extremes(read_stage_entropy(spark, data_dir))


def entropy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entropy report, also written as one ordered CSV with a header."""
    report = sel.entropy_report(read_stage_entropy(spark, data_dir))
    work = new_work_dir(spark, "entropy_report")
    sinks.write_csv_report(report, f"{work}/report", "position")
    return spark.read.schema(
        "position bigint, pct int, k1 int, cov_type string, k2 int, entropy_text string, is_max_k int, is_min_entropy int"
    ).option("header", "true").csv(f"{work}/report")
