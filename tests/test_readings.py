"""Ingestion and daily profiles against independent DuckDB queries, plus
hand-built lines that pin down the bucket and validation rules."""

import datetime as dt
from decimal import Decimal

from compare import assert_same, duck_views

from loadshape.operators import profiles as pf
from loadshape.operators import readings as rd
from loadshape.plans import ingest, profiles

RAW_SCHEMA = (
    "customer_id string, reading_datetime string, calendar_key string, event_key string, general_supply_kwh string, "
    "controlled_load_kwh string, gross_generation_kwh string, net_generation_kwh string, other_kwh string, "
    "shard string, line_no bigint"
)


def raw_rows(spark, rows):
    full = []
    for i, (cid, ts, kwh) in enumerate(rows):
        full.append((cid, ts, "1", "0", kwh, "0", "0", "0", "0", "001", i))
    return spark.createDataFrame(full, RAW_SCHEMA)


def test_bucket_and_rollover(spark):
    raw = raw_rows(
        spark,
        [
            ("1001", "2012-02-28 00:00:00", ".1"),
            ("1001", "2012-02-28 00:30:00", ".2"),
            ("1001", "2012-02-28 01:00:00", "0.3"),
            ("1001", "2012-02-28 01:45:00", "0.05"),
            ("1001", "2012-02-28 23:30:00", "0.4"),
            ("1001", "2012-02-29 00:00:00", "0.6"),
            ("1002", "2013-02-28 23:30:00", "1.5"),
            ("1002", "2013-12-31 23:30:00", "2"),
            ("1002", "2013-12-31 23:30:00", "2"),
            ("1003", "2013-01-06 10:00:00", ""),
            ("1003", "2013-01-06 11:00:00", None),
            ("1003", "2013-01-07", "7"),
        ],
    )
    got = {(r.customer_id, r.day): (r.dow, r.profile) for r in pf.daily_profiles(rd.ingest_readings(raw)).collect()}
    assert set(got) == {
        ("1001", dt.date(2012, 2, 28)),
        ("1001", dt.date(2012, 2, 29)),
        ("1002", dt.date(2013, 3, 1)),
        ("1002", dt.date(2014, 1, 1)),
        ("1003", dt.date(2013, 1, 6)),
    }
    dow, p = got[("1001", dt.date(2012, 2, 28))]
    assert dow == 2 and p[0] == 0.1 and p[1] == 0.55 and sum(p) == 0.65
    assert got[("1001", dt.date(2012, 2, 29))][1][0] == 1.0
    assert got[("1002", dt.date(2013, 3, 1))][1][0] == 1.5
    dow, p = got[("1002", dt.date(2014, 1, 1))]
    assert dow == 3 and p[0] == 4.0
    dow, p = got[("1003", dt.date(2013, 1, 6))]
    assert dow == 7 and sum(p) == 0


def test_reject_reasons(spark):
    raw = raw_rows(
        spark,
        [
            ("CUSTOMER_ID", "READING_DATETIME", "GENERAL_SUPPLY_KWH"),
            ("1", None, "1"),
            ("1", "", "1"),
            ("1", "2013-01-07", "1"),
            ("1", "2013-02-30 10:00", "1"),
            ("1", "2013-02-03 24:00", "1"),
            ("1", "2013-02-03 10:60", "1"),
            ("1", "2013-02-03 1:00", "1"),
            ("1", "2013-02-03 10:00", "1.2.3"),
            ("1", "2013-02-03 10:00", "n/a"),
            ("1", "2013-02-03 10:00", "-"),
            ("1", "2013-02-03 10:00", "  .5 "),
            ("1", "2013-02-03 10:00:59 extra", "5."),
            (" 1", "2013-02-03 10:30", "+1"),
        ],
    )
    reasons = sorted((r.line_no, r.reason) for r in rd.reading_rejects(raw).collect())
    assert reasons == [
        (0, "no_time"), (1, "no_time"), (2, "no_time"), (3, "no_time"),
        (4, "bad_time"), (5, "bad_time"), (6, "bad_time"), (7, "bad_time"),
        (8, "bad_kwh"), (9, "bad_kwh"), (10, "bad_kwh"),
    ]
    ok = {r.line_no: r for r in rd.ingest_readings(raw).collect()}
    assert set(ok) == {11, 12, 13}
    assert ok[11].kwh == Decimal("0.5") and ok[11].hour == 10
    assert ok[12].kwh == Decimal("5") and ok[12].hour == 10
    assert ok[13].customer_id == " 1" and ok[13].hour == 11


def test_ingest_matches_sql(spark, sf001):
    con = duck_views(sf001)
    assert_same(ingest.ingest_interval_readings(spark, sf001), con, ingest.INGESTED_READINGS_SQL)
    assert_same(ingest.reading_rejects(spark, sf001), con, ingest.READING_REJECTS_SQL)
    assert_same(ingest.read_interval_rows(spark, sf001), con, ingest.INTERVAL_ROWS_SQL)


def test_lines_covered_once(spark, odd):
    raw = ingest.raw_export(spark, odd)
    ok = rd.ingest_readings(raw).select("shard", "line_no")
    bad = rd.reading_rejects(raw).select("shard", "line_no")
    both = ok.unionByName(bad)
    assert both.count() == raw.count() == both.distinct().count()


def test_profiles_match_sql(spark, odd):
    con = duck_views(odd)
    got = profiles.build_daily_profiles(spark, odd)
    assert_same(got, con, profiles.DAILY_PROFILES_SQL)
    assert_same(profiles.ordered_profiles(spark, odd), con, profiles.ORDERED_PROFILES_SQL)


def test_kwh_conserved(spark, sf001):
    readings = ingest.valid_readings(spark, sf001)
    total = readings.agg({"kwh": "sum"}).first()[0]
    prof = profiles.profiles_from_export(spark, sf001)
    s = prof.selectExpr("aggregate(profile, cast(0 as decimal(38,6)), (a, x) -> a + cast(x as decimal(38,6))) t").agg({"t": "sum"}).first()[0]
    assert s == total


def test_quality_report_and_load_summary(spark, odd):
    con = duck_views(odd)
    assert_same(ingest.reading_quality_report(spark, odd), con, ingest.READING_QUALITY_SQL)
    assert_same(profiles.customer_load_summary(spark, odd), con, profiles.LOAD_SUMMARY_SQL)
