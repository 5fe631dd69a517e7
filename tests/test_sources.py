"""Round trips of the sources and sinks: the CSV export reader, the
customer-bucketed store, the day-keyed store and CSV reports."""

import contextlib
import datetime as dt
import io

from compare import assert_same, duck_views

from loadshape.operators import profiles as pf
from loadshape.plans import ingest
from loadshape.plans.profiles import DAILY_PROFILES_SQL
from loadshape.sources import sinks

# A made-up export shard for the test: a header, a short line and a re-sent line.
EXPORT = """CUSTOMER_ID,READING_DATETIME,CALENDAR_KEY,EVENT_KEY,GENERAL_SUPPLY_KWH,CONTROLLED_LOAD_KWH,GROSS_GENERATION_KWH,NET_GENERATION_KWH,OTHER_KWH
1001,2012-02-28 00:00:00,1,0,.1,9,0,0,0
1001,2012-02-28 00:30:00,2,0,.2,0,0,0,0
1003,2013-01-06 11:00:00
1002,2013-12-31 23:30:00,8,0,2,0,0,0,0
1002,2013-12-31 23:30:00,8,0,2,0,0,0,0
"""


def test_customer_store_round_trip(spark, odd, tmp_path):
    readings = ingest.valid_readings(spark, odd)
    store = str(tmp_path / "by_customer")
    sinks.write_by_customer(readings, store)
    one = readings.select("customer_id").where("customer_id like ' %'").first() or readings.select("customer_id").first()
    cid = one.customer_id
    got = sinks.read_customer(spark, store, cid)
    assert got.count() == readings.filter(readings.customer_id == cid).count()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        got.explain()
    plan = out.getvalue()
    assert "PartitionFilters: [isnotnull(customer_bucket" in plan and "PushedFilters" in plan


def test_day_store_round_trip(spark, odd, tmp_path):
    con = duck_views(odd)
    store = str(tmp_path / "by_day")
    sinks.write_by_day(pf.daily_profiles(ingest.valid_readings(spark, odd)), store)
    back = spark.read.parquet(store).select(*pf.PROFILE_COLUMNS)
    assert_same(back, con, DAILY_PROFILES_SQL)
    keys = {r.day_key for r in spark.read.parquet(store).select("day_key").distinct().collect()}
    assert all(len(str(k)) == 8 for k in keys)


def test_hourly_consumption(spark, odd):
    assert_same(ingest.hourly_consumption(spark, odd), duck_views(odd), ingest.HOURLY_CONSUMPTION_SQL)


def test_csv_report_flattens_arrays(spark, tmp_path):
    df = spark.createDataFrame([(2, [1.0, 2.5]), (1, [0.5])], "position bigint, v array<double>")
    path = str(tmp_path / "report")
    sinks.write_csv_report(df, path, "position")
    lines = [r.value for r in spark.read.text(path).collect()]
    assert lines == ["position,v", '1,[0.5]', '2,"[1.0, 2.5]"']


def test_stage_lines_from_files(spark, tmp_path):
    from loadshape.sources import stage_files as sf

    # Stage files made up for the test, in two layouts.
    (tmp_path / "labels" / "000").mkdir(parents=True)
    (tmp_path / "labels" / "000" / "d-0004.csv").write_text("1001,3\n1001,3\r\n1002,0\n")
    (tmp_path / "entropy").mkdir()
    (tmp_path / "entropy" / "entropy.csv").write_text("075,0154,d,0004,0.012300\n")
    lines = sf.stage_lines_from_files(spark, str(tmp_path))
    got = sorted((r.path, r.line_no, r.line) for r in lines.collect())
    assert got == [
        ("entropy/entropy.csv", 1, "075,0154,d,0004,0.012300"),
        ("labels/000/d-0004.csv", 1, "1001,3"),
        ("labels/000/d-0004.csv", 2, "1001,3\r"),
        ("labels/000/d-0004.csv", 3, "1002,0"),
    ]
    labels = sf.read_stage_labels(lines).collect()
    assert sorted((r.customer_id, r.cluster) for r in labels) == [("1001", 3), ("1001", 3), ("1002", 0)]
