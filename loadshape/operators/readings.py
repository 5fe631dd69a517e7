"""Validation and hour bucketing of raw interval readings.

One pass classifies every export line: it is either a valid reading, turned
into ``(customer_id, day, hour, kwh)``, or a reject with the reason of the
first test it fails. Both outputs come from the same expression, so together
they cover every line exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.functions import calendar as cal
from loadshape.functions import text as tx

KWH_TYPE = "decimal(18,6)"

# Date, one space, hours 00-23 and minutes 00-59; anything after is ignored.
READING_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]"

REASON_NO_TIME = "no_time"
REASON_BAD_TIME = "bad_time"
REASON_BAD_KWH = "bad_kwh"

INGESTED_COLUMNS = ["shard", "line_no", "customer_id", "day", "hour", "kwh"]
REJECT_COLUMNS = ["shard", "line_no", "customer_id", "reading_datetime", "general_supply_kwh", "reason"]


def classify_readings(raw: DataFrame) -> DataFrame:
    """Add the parsed reading and a ``reason`` (null for a valid line).

    Rules, in order:

    - ``no_time``: the date-time is null or has no space (header, bare dates,
      empty times);
    - ``bad_time``: the text before the first space is not a real yyyy-MM-dd
      date, or the text after it does not start with HH:mm (hour 0-23,
      minute 0-59); anything after the minutes is ignored;
    - ``bad_kwh``: general supply, trimmed, is neither null, empty nor a
      decimal number. Null or empty means 0 kWh, '.5' means 0.5.
    """
    dt = F.col("reading_datetime")
    space = F.instr(dt, " ")
    # A real yyyy-MM-dd date, one space, then HH:mm (hour 0-23, minute 0-59);
    # the layout is fixed, so hour and minute sit at known offsets.
    layout_ok = dt.rlike(READING_TIME_PATTERN)
    day = F.when(layout_ok, F.substring(dt, 1, 10).try_cast("date"))
    hour = F.substring(dt, 12, 2).try_cast("int")
    minute = F.substring(dt, 15, 2).try_cast("int")

    kwh_text = tx.strip_ws(F.col("general_supply_kwh"))
    kwh_empty = kwh_text.isNull() | (kwh_text == "")
    kwh = F.when(kwh_empty, F.lit(0).cast(KWH_TYPE)).when(tx.is_decimal(kwh_text), kwh_text.try_cast(KWH_TYPE))

    no_time = dt.isNull() | (space == 0)
    bad_time = day.isNull()
    reason = (
        F.when(no_time, F.lit(REASON_NO_TIME))
        .when(bad_time, F.lit(REASON_BAD_TIME))
        .when(kwh.isNull(), F.lit(REASON_BAD_KWH))
    )
    h = cal.bucket_hour_offset(hour, minute)
    return raw.select(
        "*",
        reason.alias("reason"),
        cal.bucket_day(day, h).alias("_day"),
        cal.bucket_hour(h).alias("_hour"),
        kwh.alias("_kwh"),
    )


def valid_readings(classified: DataFrame) -> DataFrame:
    """Bucketed hourly readings, one row per valid line; re-sent duplicates stay
    separate rows. ``customer_id`` is kept exactly as stored, blanks included."""
    return classified.filter(F.col("reason").isNull()).select(
        "shard",
        "line_no",
        "customer_id",
        F.col("_day").alias("day"),
        F.col("_hour").cast("int").alias("hour"),
        F.col("_kwh").alias("kwh"),
    )


def rejected_readings(classified: DataFrame) -> DataFrame:
    """The quarantine table: every line ingestion does not keep, fields as
    stored, with the reason of the first failed test."""
    return classified.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def ingest_readings(raw: DataFrame) -> DataFrame:
    return valid_readings(classify_readings(raw))


def reading_rejects(raw: DataFrame) -> DataFrame:
    return rejected_readings(classify_readings(raw))
