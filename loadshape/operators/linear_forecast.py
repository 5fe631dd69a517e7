"""Linear load forecasts: ridge regression of a day's profile on earlier days and the calendar.

The forecast for day ``D`` reads the profiles of days ``D-p-1`` to ``D-2`` and the weekday
and month of ``D``. A regression follows from sums over examples alone. So one pass over
a series, adding each day as it becomes known, gives a model for every day that has
seen nothing later. A series has one row per day and is fitted within one task; series
and history lengths spread over the cluster."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.operators import forecast as fc
from loadshape.session import ship_package

DEFAULT_PENALTY = 100.0
AHEAD = 2


class RidgeSums:
    """Sums over examples of inputs ``z`` and outputs ``y``, and the regression they give."""

    def __init__(self, inputs: int, outputs: int):
        self.n, self.z, self.y = 0, np.zeros(inputs), np.zeros(outputs)
        self.zz, self.zy = np.zeros((inputs, inputs)), np.zeros((inputs, outputs))

    def add(self, z: np.ndarray, y: np.ndarray) -> None:
        self.n += len(z)
        self.z += z.sum(axis=0)
        self.y += y.sum(axis=0)
        self.zz += z.T @ z
        self.zy += z.T @ y

    def solve(self, z_scale: np.ndarray, y_scale: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
        """Intercept and weights with the least squared error plus ``penalty`` times the squared
        weights, both measured in units of the scales; the result is in the units of ``z`` and ``y``."""
        spread = (self.zz - np.outer(self.z, self.z) / self.n) / np.outer(z_scale, z_scale)
        shared = (self.zy - np.outer(self.z, self.y) / self.n) / np.outer(z_scale, y_scale)
        weights = np.linalg.solve(spread + penalty * np.eye(len(spread)), shared) * y_scale / z_scale[:, None]
        return (self.y - self.z @ weights) / self.n, weights


class DaySeries:
    """One series on a grid of days that ends two days after its last row."""

    def __init__(self, rows: pd.DataFrame):
        numbers = pd.to_datetime(rows["day"]).to_numpy().astype("datetime64[D]").astype(np.int64)
        self.first = int(numbers.min())
        self.days = np.arange(self.first, numbers.max() + AHEAD + 1)
        self.known = np.zeros(len(self.days), dtype=bool)
        self.known[numbers - self.first] = True
        self.values = np.zeros((len(self.days), fc.HOURS))
        self.values[numbers - self.first] = np.stack(rows["profile"].to_numpy())
        dates = self.days.astype("datetime64[D]")
        self.weekday = (self.days + 3) % 7
        self.month = dates.astype("datetime64[M]").astype(np.int64) % 12

    def targets(self, p: int) -> np.ndarray:
        """Places of the days whose ``p`` history days all have rows."""
        seen = np.concatenate([[0], np.cumsum(self.known)])
        places = np.arange(p + 1, len(self.days))
        return places[seen[places - 1] - seen[places - 1 - p] == p]

    def inputs(self, places: np.ndarray, p: int, base: np.ndarray) -> np.ndarray:
        """History less ``base`` in day order, then weekday and month with a place for every value."""
        history = self.values[places[:, None] + np.arange(-p - 1, -1)] - base
        return np.hstack([history.reshape(len(places), p * fc.HOURS), np.eye(7)[self.weekday[places]], np.eye(12)[self.month[places]]])

    def deviation(self, until: int) -> np.ndarray:
        """Population deviation of every hour over the days before place ``until``; that of a constant hour counts as 1."""
        spread = self.values[:until][self.known[:until]].std(axis=0)
        return np.where(spread < fc.LEAST_DEVIATION, 1.0, spread)

    def dates(self, places: np.ndarray) -> list:
        return self.days[places].astype("datetime64[D]").tolist()


def _scales(deviation: np.ndarray, p: int) -> np.ndarray:
    return np.concatenate([np.tile(deviation, p), np.ones(19)])


def split_forecasts(series: DaySeries, p: int, penalty: float) -> dict | None:
    """Train on the first 80% of the examples and forecast all; none if there is nothing to train on."""
    places = series.targets(p)
    places = places[series.known[places]]
    trained = places[: int(np.floor(fc.TRAIN_SHARE * len(places)))]
    if not len(trained):
        return None
    base, deviation = series.values[0], series.deviation(trained[-1] + 1)
    z, sums = series.inputs(places, p, base), RidgeSums(p * fc.HOURS + 19, fc.HOURS)
    sums.add(z[: len(trained)], series.values[trained] - base)
    intercept, weights = sums.solve(_scales(deviation, p), deviation, penalty)
    forecasts = z @ weights + intercept + base
    days = zip(series.dates(places), series.values[places].tolist(), forecasts.tolist(), series.values[places - 2].tolist(), strict=True)
    return {
        "intercept": (intercept + base - np.tile(base, p) @ weights[: p * fc.HOURS]).tolist(),
        "weights": weights.tolist(),
        "days": [dict(zip(("target_day", "y", "y_hat", "latest"), day, strict=True)) for day in days],
    }


def rolling_forecasts(series: DaySeries, p: int, penalty: float) -> Iterator[tuple]:
    """For every day with a full history: examples known two days before, and the forecast they give."""
    places, base = series.targets(p), series.values[0]
    z, sums, added = series.inputs(places, p, base), RidgeSums(p * fc.HOURS + 19, fc.HOURS), 0
    for i, place in enumerate(places):
        while places[added] <= place - AHEAD:
            if series.known[places[added]]:
                sums.add(z[added : added + 1], series.values[places[added]][None] - base)
            added += 1
        if sums.n:
            deviation = series.deviation(place - AHEAD + 1)
            intercept, weights = sums.solve(_scales(deviation, p), deviation, penalty)
            actual = series.values[place].tolist() if series.known[place] else None
            yield series.dates(places[i : i + 1])[0], sums.n, (z[i] @ weights + intercept + base).tolist(), actual


def _by_series(series: DataFrame, keys: Sequence[str], fields: str, fitted) -> DataFrame:
    """Apply ``fitted`` (series rows to a list of result rows) to every group of ``keys``."""
    ship_package(series.sparkSession)
    names = [field.split()[0] for field in fields.split(", ")]

    def each(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame(fitted(key, DaySeries(rows)), columns=names)
        for place, (name, value) in enumerate(zip(keys, key, strict=True)):
            found.insert(place, name, value)
        return found

    kinds = ", ".join(f"`{k}` {series.schema[k].dataType.simpleString()}" for k in keys)
    return series.groupBy(*keys).applyInPandas(each, f"{kinds}, {fields}")


FITTED = "intercept array<double>, weights array<array<double>>, days array<struct<target_day:date,y:array<double>,y_hat:array<double>,latest:array<double>>>"


def linear_forecasts(series: DataFrame, keys: Sequence[str], lengths: Sequence[int] = tuple(fc.HISTORY_LENGTHS), penalty: float = DEFAULT_PENALTY) -> DataFrame:
    """One fitted model for each series (``keys``, ``day``, ``profile``) and history length ``p``.

    ``intercept`` and ``weights`` take kWh of the history days in order, then weekday and month
    one-hot, and give kWh. ``days`` holds every example with its forecast ``y_hat`` and the latest
    day known, ``latest``. The first 80% of the examples trained the model. Series too short to
    train have no row."""

    def fitted(key: tuple, rows: DaySeries) -> list[tuple]:
        found = split_forecasts(rows, int(key[-1]), penalty)
        return [tuple(found.values())] if found else []

    lengths = F.array(*(F.lit(p) for p in lengths))
    return _by_series(series.select(*keys, "day", "profile", F.explode(lengths).alias("p")), [*keys, "p"], FITTED, fitted)


def rolling_linear_forecasts(series: DataFrame, keys: Sequence[str], p: int = 7, penalty: float = DEFAULT_PENALTY) -> DataFrame:
    """``target_day``, ``n_train``, ``forecast`` and ``actual`` for every day whose history is complete, up to two days ahead.

    A forecast rests on the rows up to two days before its day, later ones never change it."""
    fields = "target_day date, n_train bigint, forecast array<double>, actual array<double>"
    return _by_series(series.select(*keys, "day", "profile"), keys, fields, lambda _, rows: list(rolling_forecasts(rows, p, penalty)))
