"""Forecast preparation and baseline scoring jobs over saved segment series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshape.operators import forecast as fc
from loadshape.operators import linear_forecast as lf
from loadshape.operators.segments import SEGMENT_MODEL
from loadshape.plans.segments import segment_series_datasets
from loadshape.plans.stage import STAGE_SERIES_SQL, read_stage_series
from loadshape.session import materialize, new_work_dir
from loadshape.sources.published import PublishedStore

DEFAULT_HISTORY = 3

# Reference SQL (DuckDB): breaks between neighbouring days of a series, and
# one row per day written more than once.
SERIES_DATE_GAPS_SQL = f"""
WITH d AS (SELECT series_id, day, count(*) AS copies FROM ({STAGE_SERIES_SQL}) GROUP BY ALL),
l AS (SELECT series_id, lag(day) OVER (PARTITION BY series_id ORDER BY day) AS prev_day, day FROM d)
SELECT series_id, prev_day, day, CAST(day - prev_day AS INT) AS gap_days FROM l WHERE day - prev_day > 1
UNION ALL
SELECT series_id, day AS prev_day, day, 0 AS gap_days FROM d WHERE copies > 1
"""

# Reference SQL (DuckDB): one-hot weekday and month over each series' range.
CALENDAR_ONE_HOT_SQL = f"""
WITH s AS (SELECT *, month(day) AS m FROM ({STAGE_SERIES_SQL})),
r AS (SELECT *, min(dow) OVER w AS lo_d, max(dow) OVER w AS hi_d, min(m) OVER w AS lo_m, max(m) OVER w AS hi_m
      FROM s WINDOW w AS (PARTITION BY series_id))
SELECT series_id, line_no, day,
       [CAST(v = dow AS INT) for v in range(lo_d, hi_d + 1)] AS dow_vec,
       [CAST(v = m AS INT) for v in range(lo_m, hi_m + 1)] AS month_vec
FROM r
"""

# Reference SQL (DuckDB): forecast examples with three history days.
FORECAST_EXAMPLES_SQL = f"""
WITH s AS (SELECT series_id, day, arg_max(profile, line_no) AS profile FROM ({STAGE_SERIES_SQL}) GROUP BY ALL)
SELECT t.series_id, t.day AS target_day,
       flatten([a.profile, b.profile, c.profile]) AS x, t.profile AS y,
       CAST(isodow(t.day) AS INT) AS dow, CAST(month(t.day) AS INT) AS month
FROM s t
JOIN s a ON a.series_id = t.series_id AND a.day = t.day - INTERVAL 4 DAY
JOIN s b ON b.series_id = t.series_id AND b.day = t.day - INTERVAL 3 DAY
JOIN s c ON c.series_id = t.series_id AND c.day = t.day - INTERVAL 2 DAY
"""

# Reference SQL (DuckDB): the chronological 80/20 split of those examples.
TRAIN_TEST_SPLIT_SQL = f"""
SELECT series_id, target_day,
       row_number() OVER (PARTITION BY series_id ORDER BY target_day)
         <= floor(0.8 * count(*) OVER (PARTITION BY series_id)) AS is_train
FROM ({FORECAST_EXAMPLES_SQL})
"""


# Reference SQL (DuckDB): z-scored hours with each series' own mean and
# population deviation (1 where an hour is constant).
STANDARDIZED_SERIES_SQL = (
    f"WITH s AS ({STAGE_SERIES_SQL}), st AS (SELECT series_id, ["
    + ", ".join(f"avg(profile[{h}])" for h in range(1, 25))
    + "] AS m, ["
    + ", ".join(f"CASE WHEN stddev_pop(profile[{h}]) < 1e-9 THEN 1.0 ELSE stddev_pop(profile[{h}]) END" for h in range(1, 25))
    + """] AS sd FROM s GROUP BY series_id)
SELECT s.series_id, s.line_no, s.day, [(s.profile[h] - st.m[h]) / st.sd[h] for h in range(1, 25)] AS scaled
FROM s JOIN st USING (series_id)
"""
)

# Reference SQL (DuckDB): persistence errors on the scored test days (p = 3).
_SCORED_SQL = f"""
WITH e AS ({FORECAST_EXAMPLES_SQL}),
s AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY target_day) AS rn,
             count(*) OVER (PARTITION BY series_id) AS m FROM e),
t AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY target_day DESC) AS back
      FROM s WHERE rn > floor(0.8 * m))
"""

FORECAST_ERRORS_SQL = _SCORED_SQL + """
, d AS (SELECT series_id,
          list_avg([(y[h] - x[48 + h]) ^ 2 for h in range(1, 25)]) AS se,
          list_avg([abs(y[h] - x[48 + h]) for h in range(1, 25)]) AS ae,
          list_avg([abs(y[h] - x[48 + h]) / greatest(abs(y[h]), 0.1) for h in range(1, 25)]) AS ape
        FROM t WHERE back > 2)
SELECT series_id, count(*) AS n_scored, avg(se) AS mse1, avg(ae) AS mae1, 100 * avg(ape) AS mape1
FROM d GROUP BY series_id
"""

SHIFTED_FORECAST_ERRORS_SQL = _SCORED_SQL + """
, d AS (SELECT a.series_id,
          list_avg([(a.y[h] - b.x[48 + h]) ^ 2 for h in range(1, 25)]) AS se,
          list_avg([abs(a.y[h] - b.x[48 + h]) for h in range(1, 25)]) AS ae,
          list_avg([abs(a.y[h] - b.x[48 + h]) / greatest(abs(a.y[h]), 0.1) for h in range(1, 25)]) AS ape
        FROM t a JOIN t b ON b.series_id = a.series_id AND b.target_day = a.target_day + INTERVAL 2 DAY
        WHERE a.back > 2)
SELECT series_id, count(*) AS n_scored, avg(se) AS mse2, avg(ae) AS mae2, 100 * avg(ape) AS mape2
FROM d GROUP BY series_id
"""


def series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stage_series(spark, data_dir)


def series_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaks in saved segment series before forecasting."""
    return fc.date_gaps(series(spark, data_dir))


def standardized_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scored hours of every saved series; the per-series statistics are
    written beside the result for mapping predictions back."""
    s = series(spark, data_dir)
    stats = fc.hourly_stats(s)
    work = new_work_dir(spark, "series_stats")
    stats.write.mode("overwrite").parquet(f"{work}/stats")
    stored = spark.read.parquet(f"{work}/stats")
    return fc.standardize(s, stored).select("series_id", "line_no", "day", "scaled")


def unstandardize_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled rows mapped back to kWh with their series' statistics."""
    s = series(spark, data_dir)
    stats = fc.hourly_stats(s)
    scaled = fc.standardize(s, stats).select("series_id", "line_no", "day", "scaled")
    return fc.unstandardize(scaled, stats).select("series_id", "line_no", "day", "profile")


def calendar_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.calendar_one_hot(series(spark, data_dir))


def forecast_examples(spark: SparkSession, data_dir: str, p: int = DEFAULT_HISTORY) -> DataFrame:
    """Supervised examples with ``p`` history days predicting the day after next."""
    return fc.supervised_examples(series(spark, data_dir), p)


def train_test_split(spark: SparkSession, data_dir: str, p: int = DEFAULT_HISTORY) -> DataFrame:
    return fc.chronological_split(forecast_examples(spark, data_dir, p)).select("series_id", "target_day", "is_train")


def forecast_trial_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series with every valid forecaster family, history and topology."""
    ids = series(spark, data_dir).select("series_id").distinct()
    return fc.trial_grid(ids)


def persistence_predictions(spark: SparkSession, data_dir: str, p: int | None = DEFAULT_HISTORY) -> DataFrame:
    """Persistence forecasts (the last input day) for every example; all
    history lengths when ``p`` is None."""
    lengths = fc.HISTORY_LENGTHS if p is None else [p]
    return fc.persistence_examples(series(spark, data_dir), lengths)


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set 1 errors of the persistence stand-in with three history days."""
    preds = persistence_predictions(spark, data_dir).drop("p")
    return fc.forecast_errors(preds, ["series_id"]).select("series_id", "n_scored", "mse1", "mae1", "mape1")


def shifted_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set 2 errors of the persistence stand-in with three history days."""
    preds = persistence_predictions(spark, data_dir).drop("p")
    return fc.shifted_forecast_errors(preds, ["series_id"]).select("series_id", "n_scored", "mse2", "mae2", "mape2")


def persistence_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both error sets of the persistence baseline for every series and
    history length 1-15, written in the sweep's report shape."""
    preds = persistence_predictions(spark, data_dir, None)
    keys = ["series_id", "p"]
    set1 = fc.forecast_errors(preds, keys).drop("n_scored")
    set2 = fc.shifted_forecast_errors(preds, keys).drop("n_scored")
    report = set1.join(set2, keys, "left").select(
        "series_id", F.col("p").cast("int").alias("p"), "mse1", "mae1", "mape1", "mse2", "mae2", "mape2"
    )
    work = new_work_dir(spark, "persistence_report")
    report.write.mode("overwrite").parquet(f"{work}/report")
    return spark.read.parquet(f"{work}/report")


def seasonal_forecast_report(spark: SparkSession, data_dir: str, weeks: int = 4) -> DataFrame:
    """Both error sets of a same-weekday forecast for every shortlisted segment,
    beside those of persistence on the same days."""
    curves = segment_series_datasets(spark, data_dir)
    series_key = [*SEGMENT_MODEL, "segment"]
    keys = [*series_key, "method"]
    predictions = fc.weekday_and_persistence_forecasts(curves.select(*series_key, "day", "profile"), series_key, weeks)
    predictions = materialize(predictions, f"{new_work_dir(spark, 'seasonal_report')}/predictions")
    later = fc.shifted_forecast_errors(predictions, keys).drop("n_scored")
    return fc.forecast_errors(predictions, keys).join(later, keys, "left").select(
        *keys, "n_scored", "mse1", "mae1", "mape1", "mse2", "mae2", "mape2"
    )


def forecast_training_sets(spark: SparkSession, data_dir: str, p: int = 15) -> DataFrame:
    """Scaled, split examples with ``p`` history days for every shortlisted segment.

    The hourly means and deviations are stored as ``stats`` beside the examples, to
    map predictions back to kWh."""
    work = new_work_dir(spark, "training_sets")
    keys = [*SEGMENT_MODEL, "segment"]
    sets, stats = fc.scaled_training_sets(segment_series_datasets(spark, data_dir), keys, p)
    stats.write.mode("overwrite").parquet(f"{work}/stats")
    return materialize(sets, f"{work}/examples")


ERRORS = ["mse1", "mae1", "mape1", "mse2", "mae2", "mape2"]


def linear_forecast_report(spark: SparkSession, data_dir: str, penalty: float = lf.DEFAULT_PENALTY, store: str | None = None) -> DataFrame:
    """Both error sets of a linear forecaster for every shortlisted segment and history
    length, beside the error of persistence on the same days.

    The fitted weights are published in ``store`` as ``linear_forecasters``, the report as
    ``linear_forecast_report``."""
    keys = [*SEGMENT_MODEL, "segment"]
    published = PublishedStore(spark, store or new_work_dir(spark, "linear_forecasts"))
    fitted = lf.linear_forecasts(segment_series_datasets(spark, data_dir), keys, penalty=penalty)
    now = published.replace({"linear_forecasters": fitted})
    days = now.read("linear_forecasters").select(*keys, "p", F.explode("days").alias("d")).select(*keys, "p", "d.*")
    by = [*keys, "p"]
    persistence = fc.forecast_errors(days.withColumn("y_hat", F.col("latest")), by).select(*by, F.col("mse1").alias("persistence_mse1"))
    later = fc.shifted_forecast_errors(days, by).drop("n_scored")
    report = fc.forecast_errors(days, by).join(later, by, "left").join(persistence, by)
    return published.replace({"linear_forecast_report": report.select(*by, "n_scored", *ERRORS, "persistence_mse1")}).read("linear_forecast_report")


def rolling_load_forecasts(spark: SparkSession, data_dir: str, p: int = 7, penalty: float = lf.DEFAULT_PENALTY) -> DataFrame:
    """A linear forecast for every day of every shortlisted segment from what was known two
    days before, up to two days past the last reading, with its errors where the day is known."""
    keys = [*SEGMENT_MODEL, "segment"]
    found = lf.rolling_linear_forecasts(segment_series_datasets(spark, data_dir), keys, p, penalty)
    found = materialize(found, f"{new_work_dir(spark, 'rolling_forecasts')}/forecasts")
    squared, absolute, relative = fc.day_errors(F.col("actual"), F.col("forecast"))
    return found.select("*", squared.alias("mse"), absolute.alias("mae"), (relative * 100).alias("mape"))
