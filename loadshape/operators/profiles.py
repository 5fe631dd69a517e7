"""Daily load profiles: 24 hourly kWh sums per customer and day.

The profile is built with one keyed aggregation. Spark plans it as a partial
hash aggregate before the shuffle and a final one after it, so each task ships
at most one row per customer-day it saw; a meter that holds a large share of
all readings still contributes only one small row per day to the exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadshape.functions import calendar as cal

HOURS = 24
PROFILE_COLUMNS = ["customer_id", "day", "year", "month", "day_of_month", "dow", "profile"]
HOURLY_KWH_TYPE = "decimal(28,6)"


def hourly_consumption(readings: DataFrame) -> DataFrame:
    """kWh summed per customer, day and hour bucket, with the number of lines;
    re-sent duplicates add up and count."""
    return readings.groupBy("customer_id", "day", "hour").agg(
        F.sum("kwh").cast(HOURLY_KWH_TYPE).alias("kwh"), F.count(F.lit(1)).alias("n_readings")
    )


MICRO = 1_000_000


def hourly_sums(kwh: str = "kwh", hour: str = "hour") -> list:
    """24 exact sums, one per hour, in integer micro-kWh (kWh carries six
    decimals); an hour without readings is 0. Integer sums are the cheapest
    exact aggregate and convert to the same doubles as decimal sums."""
    micro = (F.col(kwh) * F.lit(MICRO)).cast("long")
    return [F.coalesce(F.sum(F.when(F.col(hour) == h, micro)), F.lit(0)).alias(f"h{h:02d}") for h in range(HOURS)]


def profile_array(prefix: str = "h") -> F.Column:
    return F.array(*[F.col(f"{prefix}{h:02d}").cast("double") / F.lit(float(MICRO)) for h in range(HOURS)])


def daily_profiles(readings: DataFrame) -> DataFrame:
    """One 24-value profile per customer and day having at least one reading.

    Sums are exact (integer micro-kWh) and become doubles last, so the sum
    over all profiles equals the kWh of all readings. A day whose readings are all 0
    still has a row; a day without readings has none."""
    sums = readings.groupBy("customer_id", "day").agg(*hourly_sums())
    return add_calendar(sums.select("customer_id", "day", profile_array().alias("profile")))


def add_calendar(df: DataFrame, day: str = "day") -> DataFrame:
    """Year, month, day of month and ISO weekday of ``day``, in profile column order."""
    rest = [c for c in df.columns if c not in ("customer_id", day)]
    lead = ["customer_id"] if "customer_id" in df.columns else []
    return df.select(*lead, F.col(day), *cal.calendar_columns(F.col(day)), *rest)


def ordered_profiles(profiles: DataFrame) -> DataFrame:
    """Number each customer's profiles by day ascending, from 1 and without
    gaps. The window partition of one customer holds at most one row per
    calendar day, so it stays small however many customers there are."""
    w = Window.partitionBy("customer_id").orderBy("day")
    return profiles.select("customer_id", "day", F.row_number().over(w).cast("bigint").alias("position"))


def merge_profile_sets(**sets: DataFrame) -> DataFrame:
    """UNION ALL of labelled profile sets as training rows; nothing is
    de-duplicated, so a customer-day present in two sets gives two rows."""
    parts = [
        df.select(
            F.lit(label).alias("source"),
            "customer_id",
            "day",
            F.col("dow").cast("int").alias("dow"),
            F.col("profile").alias("features"),
        )
        for label, df in sets.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def matrix_shape(features: DataFrame, key: str | None = None, column: str = "features") -> DataFrame:
    """Count vectors and their smallest and largest width, per ``key`` or overall."""
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.min(F.size(column)).cast("int").alias("min_dim"),
        F.max(F.size(column)).cast("int").alias("max_dim"),
    ]
    return features.groupBy(key).agg(*aggs) if key else features.agg(*aggs)


def load_summary(profiles: DataFrame) -> DataFrame:
    """Per customer: days with a profile, total and mean daily kWh, the hour
    of the highest total consumption (lowest hour on a tie) and the load
    factor of the mean day (mean hourly kWh over its peak hourly kWh; null
    for a customer who used nothing)."""
    sums = [F.sum(F.col("profile")[h]).alias(f"t{h:02d}") for h in range(HOURS)]
    g = profiles.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_days"), *sums)
    hours = F.array(*[F.col(f"t{h:02d}") for h in range(HOURS)])
    total = F.aggregate(hours, F.lit(0.0), lambda a, x: a + x)
    peak = F.array_max(hours)
    return g.select(
        "customer_id",
        "n_days",
        total.alias("total_kwh"),
        (total / F.col("n_days")).alias("mean_daily_kwh"),
        (F.array_position(hours, peak) - 1).cast("int").alias("peak_hour"),
        F.when(peak > 0, (total / HOURS) / peak).alias("load_factor"),
    )
