"""Temperature forecast: held-out accuracy on a made-up hourly series with a
known season, daily cycle and trend, and the fitted model against numpy."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from skyledger.operators.forecast import fit_temperature_model, forecast_temperature

HOURS = 6 * 365 * 24


def _series(spark):
    # Made-up history for two cities: season, daily cycle, a trend per city
    # and a bounded deterministic wobble standing in for weather.
    hours = spark.range(HOURS).withColumn("time", F.expr("TIMESTAMP_NTZ'2015-01-01 00:00:00' + make_dt_interval(0, CAST(id AS INT))"))
    doy = F.dayofyear("time")
    hod = F.hour("time")
    years = F.col("id") / F.lit(24 * 365.25)
    wobble = F.sin(F.col("id") * 0.37) * 1.5
    parts = []
    for city, base, trend in (("AAA", 10.0, 0.3), ("BBB", 4.0, -0.1)):
        temp = (
            F.lit(base)
            + F.lit(trend) * years
            + 10 * F.cos(2 * math.pi * (doy - 200) / 365.0)
            + 4 * F.sin(2 * math.pi * (hod - 9) / 24.0)
            + wobble
        )
        parts.append(hours.select(F.lit(city).alias("city"), "time", temp.alias("temperature_2m_C"), "id"))
    return parts[0].unionByName(parts[1])


def test_held_out_week_is_close(spark):
    series = _series(spark)
    cut = HOURS - 168
    history = series.where(F.col("id") < cut).drop("id")
    truth = series.where(F.col("id") >= cut).select("city", "time", F.col("temperature_2m_C").alias("actual"))
    predicted = forecast_temperature(history).join(truth, ["city", "time"])
    assert predicted.count() == 2 * 168
    flat = history.groupBy("city").agg(F.avg("temperature_2m_C").alias("flat"))
    errors = predicted.join(flat, "city").select(
        F.avg(F.abs(F.col("forecast_temperature_2m_C") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.col("flat") - F.col("actual"))).alias("flat"),
    ).first()
    assert errors.model < 2.5
    assert errors.model < errors.flat


def design(times, middle):
    """Every term of the model at some hours, and the evidence against each."""
    days = (times.dt.normalize() - pd.Timestamp("2000-01-01")).dt.days.to_numpy()

    def cycle(turns):
        angles = 2 * np.pi * turns
        return np.column_stack([np.ones(len(turns)), np.cos(angles), np.sin(angles), np.cos(2 * angles), np.sin(2 * angles)])

    yearly, daily = cycle(days / 365.25), cycle(times.dt.hour.to_numpy() / 24)
    terms = [yearly[:, i] * daily[:, j] for i in range(5) for j in range(5)]
    spread = [np.inf if i == j == 0 else 10.0 if j == 0 else 5.0 if i == 0 else 1.0 for i in range(5) for j in range(5)]
    return np.column_stack([*terms, (days - middle) / 365.25]), 16 * 48 / np.array([*spread, 0.05]) ** 2


def test_model_equals_a_regression_on_every_hour(spark):
    series = _series(spark).drop("id").where("hour(time) % 5 != 3")
    fitted = {r.city: r for r in fit_temperature_model(series).collect()}
    for city, frame in series.toPandas().groupby("city"):
        terms, evidence = design(frame.time, fitted[city].middle)
        expected = np.linalg.solve(terms.T @ terms + np.diag(evidence), terms.T @ frame.temperature_2m_C)
        assert np.allclose([*fitted[city].coefficients, fitted[city].trend], expected, atol=1e-7)
    assert 0 < fitted["AAA"].trend < 0.3 and -0.1 < fitted["BBB"].trend < 0


def test_trend_grows_steadily_with_the_record(spark):
    series = _series(spark).drop("id").where("city = 'AAA'")
    trends = []
    for days in (1, 20, 200, 700, 1400, 2100):
        part = series.where(F.col("time") < F.lit("2015-01-01").cast("timestamp_ntz") + F.make_dt_interval(days=F.lit(days)))
        trends.append(fit_temperature_model(part).first().trend)
    assert abs(trends[0]) < 1e-3
    assert all(abs(b - a) < 0.1 for a, b in zip(trends, trends[1:])) and 0.05 < trends[-1] < 0.3


def test_last_hour_stored_twice_has_one_forecast(spark):
    # Made-up repeats of the last hour with another value, in both orders.
    series = _series(spark).drop("id").where("city = 'BBB' AND time < TIMESTAMP_NTZ'2016-01-01'")
    last = series.agg(F.max("time")).first()[0]
    low, high = (spark.createDataFrame([("BBB", last, v)], "city string, time timestamp_ntz, temperature_2m_C double") for v in (-20.0, 25.0))
    parts = [low.unionByName(series).unionByName(high), high.unionByName(series).unionByName(low)]
    one, other = (fit_temperature_model(p.coalesce(1)).first() for p in parts)
    assert math.isclose(one.last_anomaly, other.last_anomaly, abs_tol=1e-9)


def test_departures_fade_as_they_did_in_the_record(spark):
    # Made-up weather that keeps 0.8 of its departure from one day to the next.
    draw, departure, rows = np.random.default_rng(1), 0.0, []
    for day in range(1500):
        departure = 0.8 * departure + draw.normal() * 3
        rows += [("AAA", pd.Timestamp("2015-01-01") + pd.Timedelta(days=day, hours=h), 10 + departure) for h in (0, 8, 16)]
    steady = [("BBB", time, 10 + float(draw.normal())) for _, time, _ in rows]
    history = spark.createDataFrame(pd.DataFrame(rows + steady, columns=["city", "time", "temperature_2m_C"]))
    history = history.withColumn("time", F.col("time").cast("timestamp_ntz"))
    carried = {r.city: r.carried for r in fit_temperature_model(history).collect()}
    assert 0.7 < carried["AAA"] < 0.85 and carried["BBB"] < 0.1
    week = {(r.city, r.lead_hours): r for r in forecast_temperature(history).collect()}
    gaps = [week["AAA", h].forecast_temperature_2m_C - week["AAA", h].baseline_temperature_2m_C for h in (24, 48)]
    assert math.isclose(gaps[1] / gaps[0], carried["AAA"], rel_tol=1e-6)


def test_backtest_scores_the_held_out_week(spark):
    from skyledger.operators.forecast import forecast_backtest

    scores = {r.city: r for r in forecast_backtest(_series(spark).drop("id")).collect()}
    assert set(scores) == {"AAA", "BBB"}
    for row in scores.values():
        assert row.evaluated_hours == 168
        assert row.mae < 2.5 and row.rmse >= row.mae
