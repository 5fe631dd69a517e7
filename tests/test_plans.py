"""Plan shape of the main jobs: no row-at-a-time Python UDF, no exchange into
a single partition (a window or sort without a key), and the raw scan reads
only the columns it needs."""

import contextlib
import io

import pytest
from compare import assert_same, duck_views
from loadshape.operators import readings as rd
from loadshape.plans import profiles, segments
from loadshape.plans.ingest import raw_export
from loadshape.sources.published import PublishedStore


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_raw_scan_is_pruned(spark, sf0001):
    plan = plan_of(rd.ingest_readings(raw_export(spark, sf0001)))
    # Scan metadata is abbreviated in plan text, so check the leading columns
    # and that no unused field is read.
    assert "ReadSchema: struct<customer_id:string,reading_datetime:string,general_supply_kwh:string" in plan
    for unused in ("event_key", "calendar_key", "controlled_load_kwh", "other_kwh"):
        assert unused not in plan


def test_bucketed_profiles_are_joined_without_a_shuffle(spark, sf0001, tmp_path):
    """Also from a catalog that does not know the table yet."""
    store, threshold = str(tmp_path / "store"), "spark.sql.autoBroadcastJoinThreshold"
    profiles.build_daily_profiles(spark, sf0001, store)
    spark.sql(f"DROP TABLE {PublishedStore(spark, store).snapshot().parts(profiles.BY_CUSTOMER)['0'].table()}")
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        members = segments.segment_members(spark, sf0001, store=store)
        lines = plan_of(members).splitlines()
    finally:
        spark.conf.set(threshold, before)
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "profile:array" in line)
    above, at = [], depth(lines[scan])
    for line in reversed(lines[:scan]):
        if depth(line) < at:
            at = depth(line)
            above.append(line)
    join = next(i for i, line in enumerate(above) if "Join" in line)
    assert not any("Exchange" in line for line in above[:join])
    assert_same(members, duck_views(sf0001), segments.SEGMENT_MEMBERS_SQL)
