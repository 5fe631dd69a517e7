"""Forecast preparation and persistence scoring on hand-built series, and
the saved-series jobs against independent DuckDB queries."""

import datetime as dt

import numpy as np
import pytest
from compare import assert_same, duck_views

from loadshape.operators import forecast as fc
from loadshape.operators import segments as seg
from loadshape.plans import forecasting as FC
from loadshape.plans import segments as SG

SERIES_SCHEMA = "series_id string, line_no bigint, day date, dow int, profile array<double>"


def linear_series(spark, n_days=20, skip=()):
    start = dt.date(2012, 1, 1)
    rows = []
    for d in range(1, n_days + 1):
        if d in skip:
            continue
        day = start + dt.timedelta(days=d - 1)
        rows.append(("s/1", d, day, day.isoweekday(), [float(d)] * 24))
    return spark.createDataFrame(rows, SERIES_SCHEMA)


def test_examples_and_split(spark):
    s = linear_series(spark)
    ex = fc.supervised_examples(s, 3).orderBy("target_day").collect()
    assert len(ex) == 16
    assert ex[0].target_day == dt.date(2012, 1, 5) and ex[0].x[:24] == [1.0] * 24 and ex[0].x[48:] == [3.0] * 24
    assert ex[-1].target_day == dt.date(2012, 1, 20)
    split = fc.chronological_split(fc.supervised_examples(s, 3)).collect()
    assert sum(r.is_train for r in split) == 12


def test_constant_hours_scale_to_zero(spark):
    start = dt.date(2012, 1, 1)
    rows = [("s/1", d, start + dt.timedelta(days=d), 1, [0.1 * h if h else float(d) for h in range(24)]) for d in range(1000)]
    series = spark.createDataFrame(rows, SERIES_SCHEMA).repartition(7)
    scaled = np.array([r.scaled for r in fc.standardize(series, fc.hourly_stats(series)).collect()])
    assert (scaled[:, 1:] == 0).all() and scaled[:, 0].std() == pytest.approx(1)


def test_persistence_errors(spark):
    preds = fc.persistence_examples(linear_series(spark), [3]).drop("p")
    e1 = fc.forecast_errors(preds, ["series_id"]).first()
    assert e1.n_scored == 2
    assert e1.mse1 == pytest.approx(4.0) and e1.mae1 == pytest.approx(2.0)
    assert e1.mape1 == pytest.approx(11.437908, abs=1e-6)
    e2 = fc.shifted_forecast_errors(preds, ["series_id"]).first()
    assert (e2.mse2, e2.mae2, e2.mape2) == (0.0, 0.0, 0.0)


def test_persistence_matches_window_examples(spark):
    s = linear_series(spark, 30, skip=(9, 17))
    for p in (1, 3, 5):
        a = {r.target_day for r in fc.supervised_examples(s, p).collect()}
        b = {r.target_day for r in fc.persistence_examples(s, [p]).collect()}
        assert a == b


def test_mape_floor(spark):
    row = spark.createDataFrame([([1.0, 0.0], [1.5, 0.05])], "y array<double>, y_hat array<double>")
    errs = row.select(*fc.day_errors(row.y, row.y_hat)).first()
    assert errs.se * 24 == pytest.approx(0.25 + 0.0025)


def test_scaling_and_round_trip(spark):
    rows = [("a", i, dt.date(2012, 3, i), 1, [float(i)] + [5.0] * 23) for i in (1, 2, 3)]
    s = spark.createDataFrame(rows, SERIES_SCHEMA)
    stats = fc.hourly_stats(s)
    st = stats.first()
    assert st.mean[0] == pytest.approx(2.0) and st.sd[0] == pytest.approx(0.816497, abs=1e-6) and st.sd[1] == 1.0
    scaled = fc.standardize(s, stats)
    assert all(r.scaled[1] == 0.0 for r in scaled.collect())
    back = {r.line_no: r.profile for r in fc.unstandardize(scaled.select("series_id", "line_no", "day", "scaled"), stats).collect()}
    for r in s.collect():
        assert back[r.line_no] == pytest.approx(r.profile)


def test_one_hot_widths(spark):
    rows = [("a", 1, dt.date(2012, 12, 30), 7, [0.0] * 24), ("a", 2, dt.date(2013, 1, 2), 3, [0.0] * 24)]
    out = {r.line_no: r for r in fc.calendar_one_hot(spark.createDataFrame(rows, SERIES_SCHEMA)).collect()}
    assert len(out[1].month_vec) == 12 and out[1].month_vec[-1] == 1 and out[2].month_vec[0] == 1
    assert len(out[1].dow_vec) == 5


def test_gaps(spark):
    rows = [("a", i, dt.date(2012, 1, d), 1, [0.0] * 24) for i, d in enumerate([1, 2, 4, 4])]
    gaps = sorted((r.prev_day.day, r.day.day, r.gap_days) for r in fc.date_gaps(spark.createDataFrame(rows, SERIES_SCHEMA)).collect())
    assert gaps == [(2, 4, 2), (4, 4, 0)]


def test_trial_grid_size(spark):
    ids = spark.createDataFrame([("a",)], "series_id string")
    assert fc.trial_grid(ids).count() == 228


def test_segment_curve_mean_over_present_members(spark):
    labels = spark.createDataFrame(
        [("A", "d", 1, 5, "d", 2, 0), ("B", "d", 1, 5, "d", 2, 0)],
        "customer_id string, cov1 string, k1 int, pct int, cov2 string, k2 int, segment int",
    )
    prof = spark.createDataFrame(
        [("A", dt.date(2012, 1, 1), [1.0] * 24), ("B", dt.date(2012, 1, 1), [3.0] * 24),
         ("C", dt.date(2012, 1, 1), [100.0] * 24), ("A", dt.date(2012, 1, 2), [5.0] * 24)],
        "customer_id string, day date, profile array<double>",
    )
    short = seg.shortlist_frame(spark, [("d", 1, 5, "d", 2)])
    curves = {r.day.day: (r.n_customers, r.profile[0]) for r in seg.segment_curves(seg.segment_members(labels, short, prof)).collect()}
    assert curves == {1: (2, 2.0), 2: (1, 5.0)}


EXACT = [
    (SG.shortlisted_labels, SG.SHORTLISTED_LABELS_SQL),
    (SG.entropy_extremes, SG.ENTROPY_EXTREMES_SQL),
    (SG.entropy_report, SG.ENTROPY_REPORT_SQL),
    (FC.series_date_gaps, FC.SERIES_DATE_GAPS_SQL),
    (FC.calendar_one_hot, FC.CALENDAR_ONE_HOT_SQL),
    (FC.forecast_examples, FC.FORECAST_EXAMPLES_SQL),
    (FC.train_test_split, FC.TRAIN_TEST_SPLIT_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_jobs_match_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), duck_views(odd), sql)


def test_strict_gap_check(spark):
    fc.require_consecutive_days(linear_series(spark))
    with pytest.raises(Exception, match="not consecutive"):
        fc.require_consecutive_days(linear_series(spark, skip=(7,)))


FLOAT_SQL = [
    (SG.segment_members, SG.SEGMENT_MEMBERS_SQL),
    (SG.segment_series_datasets, SG.SEGMENT_SERIES_SQL),
    (FC.standardized_series, FC.STANDARDIZED_SERIES_SQL),
    (FC.forecast_errors, FC.FORECAST_ERRORS_SQL),
    (FC.shifted_forecast_errors, FC.SHIFTED_FORECAST_ERRORS_SQL),
]


@pytest.mark.parametrize("job,sql", FLOAT_SQL, ids=[j.__name__ for j, _ in FLOAT_SQL])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_float_jobs_match_sql(spark, job, sql, folder):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, d), duck_views(d), sql, digits=9)


def test_same_weekday_forecast(spark):
    """A series that repeats every week is forecast without error; persistence copies D - 2."""
    start = dt.date(2012, 1, 1)
    rows = [("s/1", start + dt.timedelta(days=i), [float(i % 7)] * 24) for i in range(60) if i != 40]
    days = spark.createDataFrame(rows, "series_id string, day date, profile array<double>")
    predictions = fc.weekday_and_persistence_forecasts(days, ["series_id"], 4).cache()
    needed = lambda i: [i, i - 2, i - 7, i - 14, i - 21, i - 28]
    wanted = {start + dt.timedelta(days=i) for i in range(60) if min(needed(i)) >= 0 and 40 not in needed(i)}
    assert {r.target_day for r in predictions.collect()} == wanted
    errors = {r.method: r for r in fc.forecast_errors(predictions, ["series_id", "method"]).collect()}
    assert errors["seasonal"].mse1 == 0 and errors["persistence"].mse1 > 0
    copied = {r.method: r.mse2 for r in fc.shifted_forecast_errors(predictions, ["series_id", "method"]).collect()}
    assert copied["persistence"] == 0 and copied["seasonal"] > 0


def test_seasonal_report_has_both_methods(spark, sf0001):
    rows = FC.seasonal_forecast_report(spark, sf0001).collect()
    methods = {}
    for r in rows:
        methods.setdefault((r.cov1, r.k1, r.pct, r.cov2, r.k2, r.segment), []).append(r.method)
        assert r.method != "persistence" or not r.mse2
    assert rows and all(sorted(m) == ["persistence", "seasonal"] for m in methods.values())


def brute_force_sets(days: dict, p: int) -> dict:
    """``{target: (is_train, x, y)}`` of one series ``{day: profile}``."""
    back = lambda d, i: d - dt.timedelta(days=i)
    targets = [d for d in sorted(days) if all(back(d, i) in days for i in range(2, p + 2))]
    trained = targets[: int(0.8 * len(targets))]
    if not trained:
        return {}
    seen = np.array([days[d] for d in days if d <= trained[-1]])
    mean, sd = seen.mean(axis=0), seen.std(axis=0)
    scaled = {d: (np.array(v) - mean) / np.where(sd < 1e-9, 1, sd) for d, v in days.items()}
    return {d: (d in trained, np.concatenate([scaled[back(d, i)] for i in range(p + 1, 1, -1)]), scaled[d]) for d in targets}


def test_training_sets_scale_on_training_days(spark):
    rng, start = np.random.default_rng(3), dt.date(2012, 2, 20)
    series = {
        name: {start + dt.timedelta(days=i): [1.5, *rng.random(23).tolist()] for i in range(n) if i != gap}
        for name, n, gap in (("a", 40, 17), ("b", 30, 5), ("short", 5, 99))
    }
    rows = [(name, day, profile) for name, days in series.items() for day, profile in days.items()]
    sets, _ = fc.scaled_training_sets(spark.createDataFrame(rows, "name string, day date, profile array<double>"), ["name"], 3)
    got = {(r.name, r.target_day): r for r in sets.collect()}
    expected = {(name, day): v for name, days in series.items() for day, v in brute_force_sets(days, 3).items()}
    assert set(got) == set(expected) and "short" not in {name for name, _ in got}
    for key, (is_train, x, y) in expected.items():
        assert got[key].is_train == is_train and np.allclose(got[key].x, x) and np.allclose(got[key].y, y)
        assert got[key].dow_vec.index(1) == key[1].weekday() and len(got[key].month_vec) == 2
        assert got[key].month_vec.index(1) == key[1].month - 2
