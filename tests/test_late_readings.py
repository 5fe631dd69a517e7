"""Published stores, and profiles that late and corrected shards revise row by row."""

import pytest
from compare import assert_same, canonical_rows, duck_views
from pyspark.sql import functions as F
from test_incremental import export_lines

from loadshape.operators import profiles as pf
from loadshape.operators import readings as rd
from loadshape.plans import late_readings as late
from loadshape.plans import profiles
from loadshape.sources import published
from loadshape.sources.published import PublishedStore


def line(shard, number, customer, day, kwh="0.5", hour=10):
    """A made-up export line."""
    return shard, number, customer, f"2012-{day} {hour:02d}:00:00", kwh


def stored(now):
    return canonical_rows([tuple(r) for r in late.current_profiles(now).collect()])


def computed(raw):
    return canonical_rows([tuple(r) for r in pf.daily_profiles(rd.ingest_readings(raw)).collect()])


def test_late_lines_change_their_own_rows_only(spark, tmp_path):
    store, work = PublishedStore(spark, str(tmp_path / "store")), iter(range(99))
    merge = lambda rows, shards: late.merge_shards(export_lines(spark, rows), store, shards, str(tmp_path / f"work{next(work)}"))
    first = [line("001", n, str(n % 5), f"03-{n % 7 + 1:02d}") for n in range(200)] + [line("001", 999, None, "03-01")]
    merge(first, ["001"])
    assert stored(store.snapshot()) == computed(export_lines(spark, first))
    second = [line("002", 1, "3", "03-02", "0.25"), line("002", 2, "9", "04-01"), line("002", 3, None, "03-01"), line("002", 4, "3", "03-02", "junk")]
    now, changed = merge(second, ["002"])
    rows = {(r.customer_id, str(r.day)) for r in changed.collect()}
    assert rows == {("3", "2012-03-02"), ("9", "2012-04-01"), (None, "2012-03-01")}
    assert now.layers(late.PROFILES)[-1].count() == 3
    assert stored(now) == computed(export_lines(spark, first + second))
    now, changed = merge(second, ["002"])
    assert changed.count() == 0 and stored(now) == computed(export_lines(spark, first + second))


def test_a_corrected_shard_leaves_no_old_readings(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(published, "MOST_LAYERS", 2)
    store, work = PublishedStore(spark, str(tmp_path / "store")), iter(range(99))
    merge = lambda rows, shards: late.merge_shards(export_lines(spark, rows), store, shards, str(tmp_path / f"work{next(work)}"))
    both = [line("001", 1, "1", "03-01"), line("001", 2, "1", "03-02"), line("002", 1, "1", "03-02"), line("002", 2, "2", "03-03")]
    merge(both, ["001", "002"])
    corrected = [line("002", 1, "1", "03-04")]
    for turn in range(3):
        again = corrected if turn % 2 == 0 else [x for x in both if x[0] == "002"]
        now, _ = merge(again, ["002"])
        assert stored(now) == computed(export_lines(spark, both[:2] + again))
    assert len(now.layers(late.PROFILES)) <= published.MOST_LAYERS
    now, _ = merge([("002", 1, "1", "never", "1")], ["002"])
    assert stored(now) == computed(export_lines(spark, both[:2]))


def test_upserted_profiles_equal_those_of_the_whole_export(spark, odd, tmp_path):
    for s in ("001", "000"):
        found = late.upsert_late_readings(spark, odd, s, str(tmp_path / "store"))
        assert_same(found, duck_views(odd), profiles.DAILY_PROFILES_SQL)


def test_readers_keep_the_version_they_opened(spark, tmp_path):
    store = PublishedStore(spark, str(tmp_path / "store"))
    assert store.snapshot().version == 0 and not store.snapshot().parts("a")
    numbers = lambda n: spark.range(n).withColumn("part", F.col("id") % 2)
    before = store.replace({"a": numbers(5), "b": numbers(2)}, {"a": ["part"]})
    store.write(numbers(9))
    assert store.snapshot().version == 1 and store.snapshot().read("a").count() == 5

    def broken():
        yield from {"a": numbers(7)}.items()
        raise ValueError("lost")

    with pytest.raises(ValueError, match="lost"):
        store.publish({name: {"0": store.write(df)} for name, df in broken()})
    assert store.snapshot().read("a").count() == 5
    after = store.replace({"a": numbers(3)})
    assert (before.read("a").count(), after.read("a").count(), store.snapshot().read("b").count()) == (5, 3, 2)
