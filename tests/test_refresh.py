"""Stored segments follow arriving shards, as if all had come at once."""

from loadshape.plans import end_to_end, ingest, refresh
from loadshape.plans.mixtures import label_days
from loadshape.plans.profiles import build_daily_profiles, published_profiles
from loadshape.sources.published import PublishedStore, differences


def test_moved_customers_are_those_of_two_full_runs(spark, sf0001, tmp_path):
    found = {tuple(r) for r in refresh.refresh_customer_segments(spark, sf0001, "001", str(tmp_path / "store")).collect()}
    now = PublishedStore(spark, str(tmp_path / "store")).snapshot()
    stored = {tuple(r) for r in now.read(refresh.SEGMENTS, refresh.KEYS[refresh.SEGMENTS]).collect()}
    placed = lambda folder: {tuple(r)[:7] for r in end_to_end.place_customers_in_segments(spark, folder).collect()}
    assert stored == placed(sf0001)
    early = tmp_path / "early"
    ingest.raw_export(spark, sf0001).where("shard <= '001'").write.parquet(str(early / "interval_readings.parquet"))
    spark.read.parquet(f"{sf0001}/mixture_models.parquet").write.parquet(str(early / "mixture_models.parquet"))
    before = {row[:6]: row[6] for row in placed(str(early))}
    assert found == {(*row[:6], before.get(row[:6]), row[6]) for row in stored if before.get(row[:6]) != row[6]}
    assert any(row[6] is None for row in found) and any(row[6] is not None for row in found)


def test_jobs_find_what_earlier_jobs_published(spark, sf0001, tmp_path):
    store = str(tmp_path / "store")
    first = build_daily_profiles(spark, sf0001, store)
    build_daily_profiles(spark, sf0001, store)
    assert published_profiles(spark, sf0001, store).count() == first.count()
    few = PublishedStore(spark, store)
    few.replace({"profiles_by_customer": first.where("day_of_month = 1")})
    assert {r.day.day for r in label_days(spark, sf0001, store).select("day").distinct().collect()} == {1}
    assert set(few.snapshot().tables) == {"profiles_by_day", "profiles_by_customer", "day_labels"}


def test_stored_rows_are_not_broadcast(spark, tmp_path):
    """Files of a few kilobytes can hold tables too large for the driver."""
    spark.range(1000).selectExpr("id % 50 as customer_id", "id as day", "id % 3 as cluster").write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    changed = rows.where("day < 990").withColumn("cluster", rows.cluster * 2)
    revised = differences(rows, changed, ["customer_id", "day"])
    touching = refresh._touching(rows, changed.select("customer_id", "day"))
    for found in (revised, touching):
        assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert revised.where("_gone").count() == 10 and revised.where("not _gone").count() == 660 and touching.count() == 990
