"""Linear forecasts against regressions solved afresh, on made-up series."""

import datetime as dt

import numpy as np
import pytest

from loadshape.operators import forecast as fc
from loadshape.operators import linear_forecast as lf
from loadshape.plans import forecasting

SCHEMA = "name string, day date, profile array<double>"
START = dt.date(2012, 3, 1)


def weekly_series(days=150, gaps=(40, 41, 90), scale=1.0, seed=5):
    """Workdays differ from weekends; hour 0 is constant, and some days are missing."""
    draw = np.random.default_rng(seed)
    shape = np.sin(np.arange(24) / 4) + 2
    rows = {}
    for n in range(days):
        day = START + dt.timedelta(days=n)
        profile = shape * (1.0 if day.weekday() < 5 else 2.5) + draw.normal(0, 0.1, 24)
        profile[0] = 0.3
        if n not in gaps:
            rows[day] = scale * profile
    return rows


def frame(spark, **series):
    return spark.createDataFrame([(name, day, x.tolist()) for name, rows in series.items() for day, x in rows.items()], SCHEMA)


def ridge(z, y, penalty):
    """Intercept unpenalised, weights shrunk: solved as one least-squares problem with extra rows."""
    width = z.shape[1]
    top = np.hstack([np.ones((len(z), 1)), z])
    bottom = np.hstack([np.zeros((width, 1)), np.sqrt(penalty) * np.eye(width)])
    return np.linalg.lstsq(np.vstack([top, bottom]), np.vstack([y, np.zeros((width, y.shape[1]))]), rcond=None)[0]


@pytest.mark.parametrize("p", [1, 4])
def test_forecasts_equal_a_regression_on_the_training_sets(spark, p):
    series = frame(spark, a=weekly_series(), short=weekly_series(p + 2, ()))
    fitted = lf.linear_forecasts(series, ["name"], [p]).collect()
    assert [r.name for r in fitted] == ["a"] and fitted[0].p == p
    sets, stats = fc.scaled_training_sets(series, ["name"], p)
    sets = sets.where("name = 'a'").orderBy("target_day").collect()
    mean, sd = (np.array(x) for x in stats.where("name = 'a'").select("mean", "sd").first())
    z = np.array([[*r.x, *r.dow_vec, *r.month_vec] for r in sets])
    train = np.array([r.is_train for r in sets])
    solution = ridge(z[train], np.array([r.y for r in sets])[train], 100.0)
    wanted = np.hstack([np.ones((len(z), 1)), z]) @ solution * sd + mean
    assert [d.target_day for d in fitted[0].days] == [r.target_day for r in sets]
    assert np.allclose([d.y_hat for d in fitted[0].days], wanted, atol=1e-8)
    last, rows = fitted[0].days[-1], weekly_series()
    history = np.concatenate([rows[last.target_day - dt.timedelta(days=n)] for n in range(p + 1, 1, -1)])
    calendar = np.concatenate([np.eye(7)[last.target_day.weekday()], np.eye(12)[last.target_day.month - 1]])
    assert np.allclose(np.array(fitted[0].intercept) + np.concatenate([history, calendar]) @ np.array(fitted[0].weights), last.y_hat)


def test_a_weekly_pattern_is_learnt(spark):
    days = lf.linear_forecasts(frame(spark, a=weekly_series(), b=weekly_series(scale=2.0)), ["name"], [7])
    days = days.selectExpr("name", "inline(days)")
    linear = {r.name: r.mse1 for r in fc.forecast_errors(days, ["name"]).collect()}
    persistence = {r.name: r.mse1 for r in fc.forecast_errors(days.withColumn("y_hat", days.latest), ["name"]).collect()}
    assert linear["a"] < 0.2 * persistence["a"] and linear["b"] == pytest.approx(4 * linear["a"])


def test_rolling_forecasts_use_earlier_days_only(spark):
    p, rows = 3, weekly_series(60, (20, 33))
    found = {r.target_day: r for r in lf.rolling_linear_forecasts(frame(spark, a=rows), ["name"], p).collect()}
    back = lambda day, n: day - dt.timedelta(days=n)
    complete = lambda day: all(back(day, n) in rows for n in range(2, p + 2))
    inputs = lambda day, m, s: np.concatenate([*((rows[back(day, n)] - m) / s for n in range(p + 1, 1, -1)), np.eye(7)[day.weekday()], np.eye(12)[day.month - 1]])
    wanted = {}
    for n in range(64):
        day = START + dt.timedelta(days=n)
        known = [d for d in rows if d <= back(day, 2)]
        examples = [d for d in known if complete(d)]
        if not complete(day) or not examples:
            continue
        mean, sd = np.mean([rows[d] for d in known], axis=0), np.std([rows[d] for d in known], axis=0)
        sd = np.where(sd < 1e-9, 1.0, sd)
        solution = ridge(np.array([inputs(d, mean, sd) for d in examples]), np.array([(rows[d] - mean) / sd for d in examples]), 100.0)
        wanted[day] = len(examples), np.concatenate([[1.0], inputs(day, mean, sd)]) @ solution * sd + mean
    assert set(found) == set(wanted) and max(wanted) == max(rows) + dt.timedelta(days=2)
    for day, (n_train, forecast) in wanted.items():
        assert found[day].n_train == n_train and np.allclose(found[day].forecast, forecast, atol=1e-8)
        assert found[day].actual == (rows[day].tolist() if day in rows else None)


def test_reports_over_segments(spark, sf0001):
    report = forecasting.linear_forecast_report(spark, sf0001).collect()
    baseline = forecasting.seasonal_forecast_report(spark, sf0001)
    assert report and len({tuple(r)[:7] for r in report}) == len(report) and {r.p for r in report} == set(range(1, 16))
    assert all(r.n_scored > 0 and r.mse1 >= 0 and r.persistence_mse1 >= 0 for r in report) and baseline.count()
    rolling = forecasting.rolling_load_forecasts(spark, sf0001)
    assert rolling.where("actual is null and mse is null").count() and rolling.where("(actual is null) != (mape is null)").count() == 0
