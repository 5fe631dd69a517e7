"""Daily profiles kept current while readings still arrive.

The store holds, for every shard, its sums per customer, day and hour, and the profiles over
all shards. Sums can be added and taken away exactly. So a shard that arrives, or comes
again corrected, changes the profiles by the difference to what it held before, and only
customer-days with a difference are written. Both tables are published at once."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshape.operators import profiles as pf
from loadshape.operators import readings as rd
from loadshape.plans.ingest import raw_export
from loadshape.session import materialize, new_work_dir
from loadshape.sources import interval_export as ix
from loadshape.sources.published import GONE, Part, PublishedStore, Snapshot

SHARD_SUMS, PROFILES = "shard_sums", "profile_sums"
CUSTOMER_DAY = ["customer_id", "day"]
HOUR_SUMS = [f"h{h:02d}" for h in range(pf.HOURS)]
SUMS = ["n_readings", *HOUR_SUMS]
PROFILE_KEY = ["month", *CUSTOMER_DAY]


def shard_sums(lines: DataFrame) -> DataFrame:
    """Valid lines and micro-kWh per hour for every shard, customer and day."""
    return rd.ingest_readings(lines).groupBy("shard", *CUSTOMER_DAY).agg(F.count(F.lit(1)).alias("n_readings"), *pf.hourly_sums())


def stored_sums(now: Snapshot, shards: Sequence[str]) -> DataFrame | None:
    """What the store holds of ``shards``; each was written with others that may have been replaced since."""
    parts, held = now.parts(SHARD_SUMS), {}
    for shard in shards:
        if shard in parts:
            held.setdefault(parts[shard], []).append(shard)
    rows = [now.open(part).where(F.col("shard").isin(labels)) for part, labels in held.items()]
    return reduce(DataFrame.unionByName, rows) if rows else None


def month_number(day: F.Column) -> F.Column:
    return (F.year(day) * 100 + F.month(day)).cast("int")


def written_merge(
    raw: DataFrame, store: PublishedStore, now: Snapshot, shards: Sequence[str], stage: str
) -> tuple[dict[str, dict[str, Part]], DataFrame]:
    """Write what ``merge_shards`` publishes: the parts of both tables, and the customer-days that change."""
    written = store.write(shard_sums(raw.where(F.col("shard").isin(list(shards)))))
    arrived = now.open(written)
    held = stored_sums(now, shards)
    moves = arrived if held is None else arrived.unionByName(held.select("shard", *CUSTOMER_DAY, *((-F.col(c)).alias(c) for c in SUMS)))
    differences = moves.groupBy(*CUSTOMER_DAY).agg(*(F.sum(c).alias(c) for c in SUMS)).where(F.greatest(*(F.abs(c) for c in SUMS)) > 0)
    differences = materialize(differences.withColumn("month", month_number(F.col("day"))), stage)
    changed = differences
    if now.parts(PROFILES):
        months = [r["month"] for r in differences.select("month").distinct().collect()]
        old = now.read(PROFILES, PROFILE_KEY, F.col("month").isin(months)).select(*(F.col(c).alias(f"_{c}") for c in [*PROFILE_KEY, *SUMS]))
        same = F.col("month").eqNullSafe(F.col("_month")) & F.col("customer_id").eqNullSafe(F.col("_customer_id")) & (F.col("day") == F.col("_day"))
        changed = differences.join(old.hint("merge"), same, "left").select(*PROFILE_KEY, *((F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in SUMS))
    parts = store.change(now, PROFILES, changed.withColumn(GONE, F.col("n_readings") == 0), PROFILE_KEY, ["month"])
    shard_parts = now.parts(SHARD_SUMS) | dict.fromkeys(shards, written)
    return {PROFILES: parts, SHARD_SUMS: shard_parts}, differences.select("month", *CUSTOMER_DAY)


def merge_shards(raw: DataFrame, store: PublishedStore, shards: Sequence[str], stage: str) -> tuple[Snapshot, DataFrame]:
    """Merge all lines of ``shards`` in ``raw`` into the profiles of ``store``.

    A shard that the store knows is replaced, with every day it no longer holds. Returns the new
    version and the customer-days that changed; ``stage`` takes the differences. Merging the same
    lines again changes none."""
    parts, changed = written_merge(raw, store, store.snapshot(), shards, stage)
    return store.publish(parts), changed.select(*CUSTOMER_DAY)


def current_profiles(now: Snapshot, where: str | F.Column = "true") -> DataFrame:
    """The daily profiles of a version of the store; ``where`` may use customer, day and month."""
    sums = now.read(PROFILES, PROFILE_KEY, where)
    return pf.add_calendar(sums.select(*CUSTOMER_DAY, pf.profile_array().alias("profile")))


def split_at(raw: DataFrame, s: str) -> tuple[list[str], list[str]]:
    """Shard labels up to and including shard ``s``, and later ones (one row per shard is collected)."""
    number = ix.shard_number(F.col("shard"))
    found = raw.select("shard", (number <= ix.shard_number(F.lit(s))).alias("early")).distinct().collect()
    return sorted(r["shard"] for r in found if r["early"]), sorted(r["shard"] for r in found if not r["early"])


def upsert_late_readings(spark: SparkSession, data_dir: str, s: str = "001", store: str | None = None) -> DataFrame:
    """Build the profile store over the shards up to ``s``, then merge all later shards.

    Late lines revise the old days they belong to. The store ends up equal to the
    profiles of the whole export; rows without a late line are not written again."""
    work = new_work_dir(spark, "late_readings")
    published, raw = PublishedStore(spark, store or f"{work}/store"), raw_export(spark, data_dir)
    for i, shards in enumerate(split_at(raw, s)):
        if shards:
            merge_shards(raw, published, shards, f"{work}/differences/{i}")
    return current_profiles(published.snapshot())
