"""Spells, calendar-day extremes and breaks against plain loops in Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from skyledger.operators import climate, homogeneity
from skyledger.plans import history


@pytest.fixture(params=["sf001", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def facts(data_dir):
    columns = ["city", "time", "temperature_2m_C", "precipitation_mm"]
    return pd.read_parquet(f"{data_dir}/hourly_weather.parquet", columns=columns).dropna(subset="time")


def plain_spells(facts):
    hours = facts.groupby(["city", "time"], as_index=False).max()
    days = defaultdict(dict)
    for (city, day), part in hours.groupby(["city", hours.time.dt.date]):
        rain = part.precipitation_mm.dropna()
        days[city][day] = (part.temperature_2m_C.max(), round(rain.sum(), 2) if len(rain) else None)
    found = set()
    for city, values in days.items():
        for kind in ("heat", "dry"):
            run = []
            for day in [*sorted(values), None]:
                high, rain = values.get(day, (None, None))
                fits = day and (high >= 30 if kind == "heat" else rain is not None and rain < 1)
                if run and (not fits or day != run[-1] + dt.timedelta(days=1)):
                    if len(run) >= 3:
                        highs, rains = zip(*[values[d] for d in run])
                        highs, rains = [h for h in highs if h == h], [r for r in rains if r is not None]
                        total = round(sum(rains), 2) if rains else None
                        found.add((city, kind, run[0], run[-1], len(run), max(highs, default=None), total))
                    run = []
                if fits:
                    run.append(day)
    return found


def test_spells_equal_a_loop_over_days(spark, data_dir, facts):
    got = history.heat_waves_and_dry_spells(spark, data_dir).collect()
    expected = plain_spells(facts)
    assert len(got) == len(expected) > 5
    assert {tuple(r) for r in got} == expected


def test_spell_across_the_end_of_a_year(spark):
    hours = pd.date_range("2019-12-30 12:00", "2020-01-03 12:00", freq="D")
    rows = [("AAA", time.to_pydatetime(), 31.0 + i, 0.3 * i) for i, time in enumerate(hours)]
    rows += [("AAA", dt.datetime(2020, 2, 1 + i), 35.0, None) for i in range(2)]
    table = spark.createDataFrame(rows * 2, "city string, time timestamp_ntz, temperature_2m_C double, precipitation_mm double")
    got = sorted(tuple(r)[1:] for r in climate.heat_waves_and_dry_spells(table).collect())
    first, last = dt.date(2019, 12, 30), dt.date(2020, 1, 3)
    assert got == [("dry", first, last - dt.timedelta(days=1), 4, 34.0, 1.8), ("heat", first, last, 5, 35.0, 3.0)]


def test_calendar_days(spark, data_dir, facts):
    facts = facts.dropna(subset="temperature_2m_C")
    groups = dict(list(facts.groupby(["city", facts.time.dt.month, facts.time.dt.day])))
    got = history.calendar_day_extremes(spark, data_dir).collect()
    assert len(got) == len(groups)
    for row in got:
        part = groups[row.city, row.month, row.day]
        values, years = part.temperature_2m_C.to_numpy(), part.time.dt.year.to_numpy()
        assert (row.hours, row.record_low_c, row.record_high_c) == (len(values), values.min(), values.max())
        assert row.record_low_year == years[values == values.min()].min()
        assert row.record_high_year == years[values == values.max()].min()
        assert row.record_low_c <= row.p10_c <= row.median_c <= row.p90_c <= row.record_high_c
        for q, value in ((0.1, row.p10_c), (0.5, row.median_c), (0.9, row.p90_c)):
            assert (values < value).sum() <= (q + 0.01) * len(values) + 1
            assert (values <= value).sum() >= (q - 0.01) * len(values) - 1


def months_of(shift, years=30, seed=2):
    """Made-up monthly readings of four cities that share their weather; the
    first city's station moves in January of the 15th year."""
    draw, rows = np.random.default_rng(seed), []
    for year in range(years):
        for month in range(1, 13):
            weather = draw.normal() * 3 - 10 * np.cos(month / 2)
            for i, city in enumerate(("AAA", "BBB", "CCC", "DDD")):
                value = weather + i + draw.normal() * 0.2 + (shift if i == 0 and year >= 15 else 0)
                rows.append((city, dt.datetime(1990 + year, month, 3), float(value)))
    return rows


def test_moved_station_is_found_and_dated(spark):
    schema = "city string, time timestamp_ntz, temperature_2m_C double"
    moved = homogeneity.homogeneous_periods(spark.createDataFrame(months_of(3.0), schema)).collect()
    parts = sorted((r.first_month, r.last_month, r.months) for r in moved if r.city == "AAA")
    assert parts == [("1990-01", "2004-12", 180), ("2005-01", "2019-12", 180)]
    means = [r.mean_difference_c for r in sorted(moved) if r.city == "AAA"]
    assert abs(means[1] - means[0] - 3) < 0.1
    clean = homogeneity.homogeneous_periods(spark.createDataFrame(months_of(0.0), schema)).collect()
    assert sorted((r.city, r.months) for r in clean) == [(c, 360) for c in ("AAA", "BBB", "CCC", "DDD")]
    alone = spark.createDataFrame([r for r in months_of(3.0) if r[0] == "AAA"], schema)
    assert homogeneity.homogeneous_periods(alone).collect() == []


def test_differences_and_statistics(spark, data_dir, facts):
    facts = facts.dropna(subset="temperature_2m_C")
    monthly = facts.groupby(["city", facts.time.dt.year.rename("year"), facts.time.dt.month.rename("month")]).temperature_2m_C.mean()
    anomaly = (monthly - monthly.groupby(["city", "month"]).transform("mean")).reset_index(name="a")
    expected = {}
    for row in anomaly.itertuples():
        others = anomaly[(anomaly.year == row.year) & (anomaly.month == row.month) & (anomaly.city != row.city)].a
        if len(others):
            expected[row.city, row.year, row.month] = row.a - others.mean()
    got = {(r.city, r.year, r.month): r.difference for r in history.homogeneity.monthly_differences(history.hourly(spark, data_dir)).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)
    assert history.homogeneous_periods(spark, data_dir).agg({"months": "sum"}).first()[0] == len(expected)


def test_statistic_by_its_definition():
    values = np.array([1.0, 2.0, 1.5, 6.0, 7.0])
    scaled = (values - values.mean()) / values.std(ddof=1)
    expected = [k * scaled[:k].mean() ** 2 + (5 - k) * scaled[k:].mean() ** 2 for k in range(1, 5)]
    assert np.allclose(homogeneity.shift_statistics(values), expected)
    assert homogeneity.unbroken_parts(np.array([5.0])) == [(0, 1, 0.0)]
    assert homogeneity.unbroken_parts(np.full(9, 0.1)) == [(0, 9, 0.0)]
