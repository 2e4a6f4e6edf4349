"""Hourly temperature forecast per city from its weather history.

The temperature of an hour is modelled as

* a level, with a yearly and a daily cycle of two harmonics each and their
  products, so that the daily cycle may change over the year;
* a linear trend;
* the departure from these on the city's last day, which fades at the rate
  at which such departures have faded in its record.

All are fitted from sums per city and day.  Spark takes these sums in one scan
with a partial step before the shuffle; one small system of equations per city
is then solved in Python.  Each coefficient is pulled towards zero as if a fixed
amount of evidence spoke for it, so a short record has little trend and a flat
year, and both grow steadily with its length."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import join_lookup
from skyledger.session import cut_lineage

DEFAULT_HORIZON_HOURS = 168
HARMONICS = 2

# Standard deviations expected before any reading is seen: of the coefficients of
# the yearly and daily cycle and their products in °C, of the trend in °C a year,
# and of the weather around them, which keeps its state for some hours.
YEARLY_C = 10.0
DAILY_C = 5.0
PRODUCT_C = 1.0
TREND_C_PER_YEAR = 0.05
WEATHER_C = 4.0
WEATHER_HOURS = 48

# Days without persistence that the record is taken to start with.
STEADY_DAYS = 30

_DAYS_PER_YEAR = 365.25
_N_CYCLE = 1 + 2 * HARMONICS
_PAIRS = [(i, j) for i in range(_N_CYCLE) for j in range(i, _N_CYCLE)]

_MODEL_SCHEMA = (
    "city string, coefficients array<double>, trend double, middle double, "
    "last_time timestamp_ntz, last_anomaly double, carried double"
)


def _day_number(time: Column) -> Column:
    """Days since 2000-01-01, independent of the session time zone."""
    return F.datediff(F.to_date(time), F.lit("2000-01-01").cast("date"))


def _cycle(turns: Column) -> list[Column]:
    """1 and the harmonics of a cycle at that many full turns."""
    waves = [f(turns * (2 * math.pi * k)) for k in range(1, HARMONICS + 1) for f in (F.cos, F.sin)]
    return [F.lit(1.0), *waves]


def _yearly(days: np.ndarray) -> np.ndarray:
    """:func:`_cycle` of the year, for numbers of days."""
    turns = 2 * np.pi * days / _DAYS_PER_YEAR
    return np.stack([np.ones(len(days))] + [f(turns * k) for k in range(1, HARMONICS + 1) for f in (np.cos, np.sin)], 1)


def _fit_city(sums: pd.DataFrame) -> pd.DataFrame:
    """The model of one city from its daily sums."""
    days = sums["day"].to_numpy(np.float64)
    products = np.zeros((len(days), _N_CYCLE, _N_CYCLE))
    for i, j in _PAIRS:
        products[:, i, j] = products[:, j, i] = sums[f"d{i}{j}"]
    readings = sums[[f"y{i}" for i in range(_N_CYCLE)]].to_numpy()
    hours = products[:, 0, 0]
    middle = float((days * hours).sum() / hours.sum())
    yearly = np.column_stack([_yearly(days), (days - middle) / _DAYS_PER_YEAR])
    # Every product of a yearly and a daily term, and the trend without a daily cycle.
    used = np.array([i * _N_CYCLE + j for i in range(_N_CYCLE) for j in range(_N_CYCLE)] + [_N_CYCLE**2])
    gram = np.einsum("di,dj,dkl->ikjl", yearly, yearly, products, optimize=True).reshape(yearly.shape[1] * _N_CYCLE, -1)
    target = (yearly.T @ readings).ravel()
    spread = np.full((_N_CYCLE, _N_CYCLE), PRODUCT_C)
    spread[:, 0], spread[0, :], spread[0, 0] = YEARLY_C, DAILY_C, np.inf
    evidence = WEATHER_C**2 * WEATHER_HOURS / np.append(spread.ravel(), TREND_C_PER_YEAR) ** 2
    found = np.linalg.solve(gram[np.ix_(used, used)] + np.diag(evidence), target[used])
    full = np.zeros((yearly.shape[1], _N_CYCLE))
    full.ravel()[used] = found
    departures = (readings[:, 0] - np.einsum("di,ik,dk->d", yearly, full, products[:, 0])) / hours
    order = np.argsort(days)
    days, departures = days[order], departures[order]
    next_day = np.flatnonzero(np.diff(days) == 1)
    together = (departures[next_day] * departures[next_day + 1]).sum()
    alone = (departures[next_day] ** 2).sum() + STEADY_DAYS * WEATHER_C**2
    return pd.DataFrame(
        {
            "city": [sums["city"].iloc[0]],
            "coefficients": [found[:-1]],
            "trend": [found[-1]],
            "middle": [middle],
            "last_time": [sums["last_time"].max()],
            "last_anomaly": [departures[-1]],
            "carried": [min(max(together / alone, 0.0), 1.0)],
        }
    )


def fit_temperature_model(history: DataFrame) -> DataFrame:
    """One row per city with a reading: the ``coefficients`` of the cycles, the
    ``trend`` in °C a year around day ``middle``, the ``last_time`` of a reading,
    the mean departure of that day (``last_anomaly``) and the share of it that
    is ``carried`` over to the next day.

    Hours stored more than once count as often; their order does not matter."""
    time, reading = F.col("time"), F.col("temperature_2m_C")
    daily = _cycle(F.hour(time) / 24)
    sums = (
        history.where(time.isNotNull() & reading.isNotNull())
        .groupBy("city", _day_number(time).alias("day"))
        .agg(
            *[F.sum(daily[i] * daily[j]).alias(f"d{i}{j}") for i, j in _PAIRS],
            *[F.sum(reading * wave).alias(f"y{i}") for i, wave in enumerate(daily)],
            F.max(time).alias("last_time"),
        )
    )
    return sums.groupBy("city").applyInPandas(_fit_city, _MODEL_SCHEMA)


def predict_temperature(model: DataFrame, hours: DataFrame) -> DataFrame:
    """Model temperatures for the ``(city, time)`` rows of ``hours``.

    Adds ``lead_hours`` (hours after the city's last reading),
    ``baseline_temperature_2m_C`` (cycles and trend) and
    ``forecast_temperature_2m_C`` (with the fading last departure); all are NULL
    for a city the model has not seen."""
    time, day = F.col("time"), _day_number(F.col("time"))
    terms = [a * b for a in _cycle(day / _DAYS_PER_YEAR) for b in _cycle(F.hour(time) / 24)]
    baseline = sum((F.get("coefficients", F.lit(i)) * term for i, term in enumerate(terms)), F.lit(0.0))
    baseline = baseline + F.col("trend") * (day - F.col("middle")) / _DAYS_PER_YEAR
    lead = F.datediff(F.to_date(time), F.to_date("last_time")) * 24 + F.hour(time) - F.hour("last_time")
    kept = F.pow("carried", F.greatest(lead, F.lit(0)) / 24)
    return (
        join_lookup(hours, model, ["city"], "left")
        .withColumns({"lead_hours": lead, "baseline_temperature_2m_C": baseline})
        .withColumn("forecast_temperature_2m_C", F.col("baseline_temperature_2m_C") + F.col("last_anomaly") * kept)
        .select(*hours.columns, "lead_hours", "baseline_temperature_2m_C", "forecast_temperature_2m_C")
    )


def forecast_temperature(history: DataFrame, horizon_hours: int = DEFAULT_HORIZON_HOURS) -> DataFrame:
    """Hourly temperature forecasts for the ``horizon_hours`` after each city's
    last reading; the columns are those of :func:`predict_temperature`."""
    model = cut_lineage(fit_temperature_model(history))
    hours = model.select("city", "last_time", F.explode(F.sequence(F.lit(1), F.lit(horizon_hours))).alias("step"))
    times = hours.select("city", (F.col("last_time") + F.make_dt_interval(hours=F.col("step"))).alias("time"))
    return predict_temperature(model, times)


def forecast_backtest(history: DataFrame, holdout_hours: int = DEFAULT_HORIZON_HOURS) -> DataFrame:
    """Forecast skill per city on its most recent ``holdout_hours``.

    Each city's history is cut ``holdout_hours`` before its last reading; the
    model is fitted on the part before the cut and its forecasts are compared
    with the readings after it (hours stored twice are averaged first).
    Reports the mean absolute error, root mean square error and bias of the
    forecast, and the mean absolute error of the baseline without
    persistence, for comparison; all are NULL for a city without readings
    before the cut."""
    t = F.col("time")
    readings = history.where(t.isNotNull() & F.col("temperature_2m_C").isNotNull())
    cuts = cut_lineage(
        readings.groupBy("city").agg(
            (F.max("time") - F.make_dt_interval(hours=F.lit(holdout_hours))).alias("cut")
        )
    )
    marked = join_lookup(readings, cuts, ["city"])
    actual = (
        marked.where(t > F.col("cut"))
        .groupBy("city", "time")
        .agg(F.avg("temperature_2m_C").alias("actual"))
    )
    model = cut_lineage(fit_temperature_model(marked.where(t <= F.col("cut"))))
    scored = predict_temperature(model, actual)
    error = F.col("forecast_temperature_2m_C") - F.col("actual")
    return scored.groupBy("city").agg(
        F.count(F.lit(1)).alias("evaluated_hours"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(F.col("baseline_temperature_2m_C") - F.col("actual"))).alias("baseline_mae"),
    )
