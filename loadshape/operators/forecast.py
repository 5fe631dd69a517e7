"""Forecast preparation and scoring over daily segment series.

A series has one row per day, so every window here is partitioned by series
and holds at most one row per calendar day; the work grows with the number
of series, never with a single unbounded group.

Examples follow the day-after-next setup: the example for target day ``D``
with history ``p`` reads days ``D-p-1 .. D-2`` (day ``D-1`` is skipped) and
predicts ``D``; the weekday and month inputs are those of ``D``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOURS = 24
SERIES = "series_id"
MAPE_FLOOR = 0.1
TRAIN_SHARE = 0.8
LEAST_DEVIATION = 1e-9
SCORING_HOLDBACK = 2

# Forecaster families and the layer widths of their topologies, as the sweep
# runs them; convolutional trials need at least three history days.
FORECAST_TOPOLOGIES = {
    "dense": ["512-1024", "1024-2048", "512-512", "256-512", "1024-512"],
    "conv": ["1024-512-256", "2048-1024-512", "512-512-512", "1024-1024-1024", "512-258-128", "256-512-1024"],
    "lstm": ["512-256", "1024-512", "512-512", "256-128", "256-512"],
}
MIN_HISTORY = {"conv": 3}
HISTORY_LENGTHS = list(range(1, 16))


def day_number(day: Column) -> Column:
    return F.datediff(day, F.lit("1970-01-01").cast("date"))


def latest_per_day(series: DataFrame) -> DataFrame:
    """One row per series and day; a day written twice keeps its highest line."""
    best = series.groupBy(SERIES, "day").agg(F.max_by(F.struct("line_no", "profile"), "line_no").alias("b"))
    return best.select(SERIES, "day", F.col("b.line_no").alias("line_no"), F.col("b.profile").alias("profile"))


def date_gaps(series: DataFrame) -> DataFrame:
    """Neighbouring distinct days more than one day apart, and a ``(day, day,
    0)`` row for each day written more than once."""
    days = series.groupBy(SERIES, "day").agg(F.count(F.lit(1)).alias("copies"))
    w = Window.partitionBy(SERIES).orderBy("day")
    with_prev = days.withColumn("prev_day", F.lag("day").over(w))
    gaps = with_prev.filter(F.datediff("day", "prev_day") > 1).select(
        SERIES, "prev_day", "day", F.datediff("day", "prev_day").alias("gap_days")
    )
    repeats = days.filter(F.col("copies") > 1).select(SERIES, F.col("day").alias("prev_day"), "day", F.lit(0).alias("gap_days"))
    return gaps.unionByName(repeats)


def require_consecutive_days(series: DataFrame) -> None:
    """Fail the job if any series has a break (or a day written twice); the
    error names the first break found. Runs one Spark job over the series."""
    gaps = date_gaps(series)
    message = F.format_string("series %s is not consecutive: %s to %s", SERIES, F.col("prev_day").cast("string"), F.col("day").cast("string"))
    gaps.select(F.raise_error(message).alias("failed")).limit(1).collect()


def hourly_stats(series: DataFrame) -> DataFrame:
    """Per series and hour: the mean and the population deviation. Partial sums leave
    a constant hour with a deviation of about 1e-17, so one below ``LEAST_DEVIATION``
    counts as 1, and the mean of such an hour is its own value: it scales to 0."""
    aggs = []
    for h in range(HOURS):
        x = F.col("profile")[h]
        aggs += [F.avg(x).alias(f"m{h}"), F.stddev_pop(x).alias(f"s{h}"), F.min(x).alias(f"lo{h}")]
    g = series.groupBy(SERIES).agg(*aggs)
    constant = [F.col(f"s{h}") < LEAST_DEVIATION for h in range(HOURS)]
    return g.select(
        SERIES,
        F.array(*[F.when(constant[h], F.col(f"lo{h}")).otherwise(F.col(f"m{h}")) for h in range(HOURS)]).alias("mean"),
        F.array(*[F.when(constant[h], F.lit(1.0)).otherwise(F.col(f"s{h}")) for h in range(HOURS)]).alias("sd"),
    )


def standardize(series: DataFrame, stats: DataFrame, value: str = "profile", out: str = "scaled") -> DataFrame:
    """``(x - mean_h) / sd_h`` per hour with the series' own statistics."""
    joined = series.join(stats, SERIES)
    scaled = F.zip_with(F.zip_with(value, "mean", lambda x, m: x - m), "sd", lambda d, s: d / s)
    return joined.withColumn(out, scaled).drop("mean", "sd")


def unstandardize(scaled: DataFrame, stats: DataFrame, value: str = "scaled", out: str = "profile") -> DataFrame:
    """``z * sd_h + mean_h`` per hour, back to kWh."""
    joined = scaled.join(stats, SERIES)
    back = F.zip_with(F.zip_with(value, "sd", lambda z, s: z * s), "mean", lambda v, m: v + m)
    return joined.withColumn(out, back).drop("mean", "sd")


def calendar_one_hot(series: DataFrame) -> DataFrame:
    """One-hot weekday and month vectors whose widths span the series' own
    range (``max - min + 1``); no level is dropped."""
    w = Window.partitionBy(SERIES)
    month = F.month("day")
    lo_d, hi_d = F.min("dow").over(w), F.max("dow").over(w)
    lo_m, hi_m = F.min(month).over(w), F.max(month).over(w)
    return series.select(
        SERIES,
        "line_no",
        "day",
        F.transform(F.sequence(lo_d, hi_d), lambda v: (v == F.col("dow")).cast("int")).alias("dow_vec"),
        F.transform(F.sequence(lo_m, hi_m), lambda v: (v == month).cast("int")).alias("month_vec"),
    )


def supervised_examples(series: DataFrame, p: int) -> DataFrame:
    """Examples with ``p`` history days: x is the history flattened to
    ``p x 24`` values in day order, y the target day's profile."""
    days = latest_per_day(series).withColumn("dn", day_number(F.col("day")))
    frame = Window.partitionBy(SERIES).orderBy("dn").rangeBetween(-(p + 1), -2)
    hist = days.withColumn("hist", F.collect_list("profile").over(frame))
    ex = hist.filter(F.size("hist") == p)
    return ex.select(
        SERIES,
        F.col("day").alias("target_day"),
        F.flatten("hist").alias("x"),
        F.col("profile").alias("y"),
        (F.weekday("day") + 1).alias("dow"),
        F.month("day").alias("month"),
    )


def scaled_training_sets(series: DataFrame, keys: list[str], p: int) -> tuple[DataFrame, DataFrame]:
    """Scaled examples for training forecasters, and the statistics that map predictions back.

    ``series`` has one row per ``keys`` and ``day``. Mean and deviation of each hour
    come from the days up to the last training target, so test days leave the
    training rows as they are; a deviation below 1e-9 counts as 1. One-hot weekday
    and month vectors span the range of all days of the series. Series too short
    for a training example have no rows."""
    whole = Window.partitionBy(*keys)
    history = whole.orderBy("_dn").rangeBetween(-(p + 1), -2)

    def one_hot(value: Column) -> Column:
        return F.transform(F.sequence(F.min(value).over(whole), F.max(value).over(whole)), lambda v: (v == value).cast("int"))

    days = series.select(*keys, "day", "profile").withColumn("_dn", day_number(F.col("day")))
    days = days.select(
        *keys,
        F.col("day").alias("target_day"),
        "profile",
        F.collect_list("profile").over(history).alias("_history"),
        one_hot(F.weekday("day") + 1).alias("dow_vec"),
        one_hot(F.month("day")).alias("month_vec"),
    )
    examples = chronological_split(days.where(F.size("_history") == p), keys)
    trained = examples.where("is_train").groupBy(*keys).agg(F.max("target_day").alias("_last"))
    seen = series.join(trained, keys).where(F.col("day") <= F.col("_last"))
    stats = seen.groupBy(*keys).agg(
        F.array(*[F.avg(F.col("profile")[h]) for h in range(HOURS)]).alias("mean"),
        F.array(*[F.stddev_pop(F.col("profile")[h]) for h in range(HOURS)]).alias("sd"),
    )
    stats = stats.withColumn("sd", F.transform("sd", lambda s: F.when(s < LEAST_DEVIATION, 1.0).otherwise(s)))

    def scaled(profile: Column) -> Column:
        return F.zip_with(F.zip_with(profile, "mean", lambda v, m: v - m), "sd", lambda v, s: v / s)

    sets = examples.join(stats, keys).select(
        *keys,
        "target_day",
        "is_train",
        F.flatten(F.transform("_history", scaled)).alias("x"),
        scaled(F.col("profile")).alias("y"),
        "dow_vec",
        "month_vec",
    )
    return sets, stats


def chronological_split(examples: DataFrame, keys: list[str] | None = None, train_share: float = TRAIN_SHARE) -> DataFrame:
    """The first ``floor(train_share * m)`` of a series' m examples (in target
    order) train, the rest test. Never random."""
    keys = keys or [SERIES]
    w = Window.partitionBy(*keys)
    pos = F.row_number().over(w.orderBy("target_day"))
    m = F.count(F.lit(1)).over(w)
    return examples.withColumn("is_train", pos <= F.floor(F.lit(train_share) * m))


def trial_grid(series_ids: DataFrame, lengths=HISTORY_LENGTHS, topologies=FORECAST_TOPOLOGIES, min_history=MIN_HISTORY) -> DataFrame:
    """Every series with every valid (family, history length, topology). The
    grid is a literal array exploded per series row, not a join."""
    trials = [
        F.struct(F.lit(fam).alias("family"), F.lit(p).alias("p"), F.lit(top).alias("topology"))
        for fam, tops in topologies.items()
        for p in lengths
        if p >= min_history.get(fam, 1)
        for top in tops
    ]
    return series_ids.select(SERIES, F.explode(F.array(*trials)).alias("t")).select(SERIES, "t.family", "t.p", "t.topology")


def persistence_examples(series: DataFrame, lengths=HISTORY_LENGTHS) -> DataFrame:
    """Targets with their persistence forecast (the last input day, D-2) for
    every history length ``p`` the data allows.

    The example for ``(D, p)`` exists when D has a row and days ``D-p-1 ..
    D-2`` all do, that is when the run of consecutive days ending at ``D-2``
    is at least ``p`` long. Runs come from one window (day number minus row
    number is constant along a run), so all lengths cost one self-join."""
    days = latest_per_day(series).withColumn("dn", day_number(F.col("day")))
    w = Window.partitionBy(SERIES).orderBy("dn")
    island = F.col("dn") - F.row_number().over(w)
    runs = days.withColumn("island", island).withColumn(
        "run", F.row_number().over(Window.partitionBy(SERIES, "island").orderBy("dn"))
    )
    last = runs.select(SERIES, (F.col("dn") + 2).alias("dn"), F.col("profile").alias("y_hat"), "run")
    targets = days.select(SERIES, "dn", F.col("day").alias("target_day"), F.col("profile").alias("y")).join(last, [SERIES, "dn"])
    max_p = max(lengths)
    return targets.select(
        SERIES,
        F.explode(F.sequence(F.lit(1), F.least(F.col("run"), F.lit(max_p)))).alias("p"),
        "target_day",
        "y",
        "y_hat",
    ).filter(F.col("p").isin(*lengths))


def weekday_and_persistence_forecasts(series: DataFrame, keys: list[str], weeks: int) -> DataFrame:
    """Two forecasts for every day ``D`` of a series with one row per day.

    ``seasonal`` is the per-hour mean of the same weekday in the ``weeks`` weeks
    before, ``persistence`` the profile of ``D - 2``. A day is a target if all
    the days both methods need have rows."""
    past = Window.partitionBy(*keys).orderBy("dn").rangeBetween(-7 * weeks, -2)
    days = series.withColumn("dn", day_number(F.col("day"))).withColumn("past", F.collect_list(F.struct("dn", "profile")).over(past))
    same_weekday = F.filter("past", lambda x: (F.col("dn") - x["dn"]) % 7 == 0)
    latest = F.filter("past", lambda x: F.col("dn") - x["dn"] == 2)
    targets = days.select(*keys, "day", "profile", same_weekday.alias("same"), latest.alias("latest"))
    targets = targets.where((F.size("same") == weeks) & (F.size("latest") == 1))
    zeros = F.array_repeat(F.lit(0.0), HOURS)
    total = F.aggregate("same", zeros, lambda acc, x: F.zip_with(acc, x["profile"], lambda a, b: a + b))
    forecasts = F.array(
        F.struct(F.lit("seasonal").alias("method"), F.transform(total, lambda v: v / weeks).alias("y_hat")),
        F.struct(F.lit("persistence").alias("method"), F.col("latest")[0]["profile"].alias("y_hat")),
    )
    return targets.select(*keys, F.col("day").alias("target_day"), F.col("profile").alias("y"), F.explode(forecasts).alias("f")).select(
        *keys, "f.method", "target_day", "y", "f.y_hat"
    )


def day_errors(y: Column, y_hat: Column) -> list[Column]:
    """Per day: squared error, absolute error and floored absolute percentage
    error, each averaged over the 24 hours."""
    diff = F.zip_with(y, y_hat, lambda a, b: a - b)
    sq = F.aggregate(diff, F.lit(0.0), lambda acc, d: acc + d * d) / HOURS
    ab = F.aggregate(diff, F.lit(0.0), lambda acc, d: acc + F.abs(d)) / HOURS
    ape = F.aggregate(
        F.zip_with(y, diff, lambda a, d: F.abs(d) / F.greatest(F.abs(a), F.lit(MAPE_FLOOR))), F.lit(0.0), lambda acc, v: acc + v
    ) / HOURS
    return [sq.alias("se"), ab.alias("ae"), ape.alias("ape")]


def scored_days(examples: DataFrame, keys: list[str]) -> DataFrame:
    """Test examples except the last ``SCORING_HOLDBACK`` of each series."""
    split = chronological_split(examples, keys)
    test = split.filter(~F.col("is_train"))
    back = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("target_day").desc()))
    return test.withColumn("_back", back).withColumn("is_scored", F.col("_back") > SCORING_HOLDBACK).drop("_back")


def forecast_errors(predictions: DataFrame, keys: list[str], suffix: str = "1") -> DataFrame:
    """Set 1: scored days' actual vs predicted, averaged over scored days."""
    scored = scored_days(predictions, keys).filter("is_scored")
    per_day = scored.select(*keys, *day_errors(F.col("y"), F.col("y_hat")))
    return per_day.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg("se").alias(f"mse{suffix}"),
        F.avg("ae").alias(f"mae{suffix}"),
        (F.avg("ape") * 100).alias(f"mape{suffix}"),
    )


def shifted_forecast_errors(predictions: DataFrame, keys: list[str], shift: int = 2, suffix: str = "2") -> DataFrame:
    """Set 2: each scored day ``D`` against the prediction for ``D + shift``,
    when that target is also a test example. It measures how closely a model
    copies its latest input; never rank models by it."""
    marked = scored_days(predictions, keys)
    scored = marked.filter("is_scored").select(*keys, "target_day", "y")
    later = marked.filter(~F.col("is_train")).select(
        *keys, F.date_sub("target_day", shift).alias("target_day"), F.col("y_hat").alias("y_hat_later")
    )
    pairs = scored.join(later, [*keys, "target_day"])
    per_day = pairs.select(*keys, *day_errors(F.col("y"), F.col("y_hat_later")))
    return per_day.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg("se").alias(f"mse{suffix}"),
        F.avg("ae").alias(f"mae{suffix}"),
        (F.avg("ape") * 100).alias(f"mape{suffix}"),
    )
