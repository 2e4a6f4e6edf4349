"""Hand-worked cases for the summary tables and reports, on small made-up
hourly rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyledger.functions import compass_sector
from skyledger.operators import marts, reports
from skyledger.schemas import FACT_COLUMNS, FACT_SCHEMA


def hours(spark, rows):
    """Fact rows from dicts of a few columns; the rest are NULL."""
    full = [tuple(r.get(c) for c in FACT_COLUMNS) for r in rows]
    return spark.createDataFrame(full, FACT_SCHEMA)


def at(y, m, d, h=0):
    return dt.datetime(y, m, d, h)


def test_precipitation_counts_each_day_once_per_stored_hour(spark):
    full_day = [{"city": "AAA", "time": at(2020, 5, 1, h), "precipitation_mm": 0.5} for h in range(24)]
    partial = [
        {"city": "BBB", "time": at(2020, 5, 1, 0), "precipitation_mm": 1.0},
        {"city": "BBB", "time": at(2020, 5, 1, 1), "precipitation_mm": 2.0},
        {"city": "BBB", "time": at(2020, 5, 1, 2), "precipitation_mm": None},
    ]
    got = {r.city: r.total_precipitation_mm for r in marts.yearly_cloud_precip(hours(spark, full_day + partial)).collect()}
    assert got == {"AAA": 288.0, "BBB": 9.0}
    plain = {r.city: r.total_precipitation_mm for r in marts.yearly_rainfall_plain(hours(spark, full_day + partial)).collect()}
    assert plain == {"AAA": 12.0, "BBB": 3.0}


def test_cloudy_days_round_up_and_exactly_half_is_clear(spark):
    cloudy = [{"city": "AAA", "time": at(2020, 1, 1 + h // 24, h % 24), "cloud_cover_percent": 51} for h in range(25)]
    clear = [
        {"city": "BBB", "time": at(2020, 1, 1, 0), "cloud_cover_percent": 50},
        {"city": "BBB", "time": at(2020, 1, 1, 1), "cloud_cover_percent": None},
    ]
    got = {r.city: r.cloudy_days for r in marts.yearly_cloud_precip(hours(spark, cloudy + clear)).collect()}
    assert got == {"AAA": 2, "BBB": 0}


def _wind_days(spark, values):
    rows = []
    for city, day, speed in values:
        rows.append({"city": city, "time": dt.datetime.combine(day, dt.time(12)), "wind_speed_10m_kmh": speed})
    return marts.daily_wind(hours(spark, rows))


def test_windiest_winter_days_take_the_first_city_only(spark):
    wind = _wind_days(
        spark,
        [("BG", dt.date(2020, 1, d), s) for d, s in [(1, 10.0), (2, 9.0), (3, 8.0), (4, 7.0)]]
        + [("NS", dt.date(2020, 1, 1), 99.0)],
    )
    got = [(r.city, r.avg_wind_speed_10m_kmh, r.rank_windiest_days) for r in reports.windiest_winter_days(wind).collect()]
    assert got == [("BG", 10.0, 1), ("BG", 9.0, 2), ("BG", 8.0, 3)]
    overall = [(r.city, r.rank_windiest_days) for r in reports.windiest_winter_days_global(wind).collect()]
    assert overall == [("NS", 1), ("BG", 2), ("BG", 3)]


def test_peak_wind_hours_keep_ties(spark):
    rows = [{"city": "AAA", "time": at(2020, 1, 1, h), "wind_speed_100m_kmh": s} for h, s in enumerate([90.0, 80.0, 70.0, 70.0, 60.0])]
    got = sorted(r.wind_speed_100m_kmh for r in reports.peak_wind_hours(hours(spark, rows)).collect())
    assert got == [70.0, 70.0, 80.0, 90.0]


def test_snowfall_reports_sum_the_whole_year_unless_asked(spark):
    rows = [
        {"city": "AAA", "time": at(2020, 1, 10), "snowfall_cm": 1.0},
        {"city": "AAA", "time": at(2020, 4, 10), "snowfall_cm": 2.0},
        {"city": "BBB", "time": at(2020, 4, 10), "snowfall_cm": 5.0},
    ]
    facts = hours(spark, rows)
    by_year = {(r.city, r.year): r.total_snowfall for r in reports.snowfall_by_city_year(facts).collect()}
    assert by_year == {("AAA", 2020): 3.0}
    ranked = [(r.city, r.snowfall_rank, r.total_snowfall) for r in reports.snowfall_rank(facts).collect()]
    assert ranked == [("BBB", 1, 5.0), ("AAA", 2, 3.0)]
    winter_only = {r.city: r.total_snowfall for r in reports.snowfall_by_city_year(facts, winter_months_only=True).collect()}
    assert winter_only == {"AAA": 1.0}
    stored_winter = marts.winter_summary(facts)
    joined = {(r.city, r.year): r.total_snowfall for r in reports.snowfall_by_city_year(facts, winter=stored_winter).collect()}
    assert joined == by_year


def test_cloud_cover_sorted_clearest_first_from_2000(spark):
    rows = [
        {"city": "A", "time": at(2000, 6, 1), "cloud_cover_percent": 80},
        {"city": "B", "time": at(2000, 6, 1), "cloud_cover_percent": 20},
        {"city": "B", "time": at(1999, 6, 1), "cloud_cover_percent": 100},
    ]
    got = [(r.city, r.avg_cloud_cover_percent) for r in reports.cloud_cover_by_city(hours(spark, rows)).collect()]
    assert got == [("B", 20.0), ("A", 80.0)]
    ranks = {r.city: r.cloud_cover_rank for r in reports.cloud_cover_rank(hours(spark, rows)).collect()}
    assert ranks == {"A": 1, "B": 2}


def test_hottest_months_break_ties_by_city_year_month(spark):
    rows = [{"city": c, "time": at(2020, m, 1), "temperature_2m_C": 30.0} for c in ("B", "A") for m in (1, 2, 3)]
    got = [(r.city, r.year, r.month) for r in reports.hottest_months(hours(spark, rows)).collect()]
    assert got == [("A", 2020, 1), ("A", 2020, 2), ("A", 2020, 3), ("B", 2020, 1), ("B", 2020, 2)]


def test_winter_is_december_to_february_of_the_same_year(spark):
    rows = [{"city": "A", "time": t, "temperature_2m_C": 1.0} for t in (at(2019, 12, 31), at(2020, 1, 1), at(2020, 3, 1), at(2020, 12, 1))]
    rows.append({"city": "A", "time": None, "temperature_2m_C": 1.0})
    got = sorted(
        ((r.year, r.winter) for r in marts.winter_summary(hours(spark, rows)).collect()),
        key=lambda k: (k[0] is not None, k),
    )
    assert got == [(None, 0), (2019, 1), (2020, 0), (2020, 1)]


def test_compass_sector_bounds(spark):
    values = [0.0, 22.4, 22.5, 337.4, 337.5, 360.0, -1.0, 361.0, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r.s for r in df.select(compass_sector(F.col("d")).alias("s")).collect()]
    assert got == ["N", "N", "NE", "NW", "N", "N", "Unknown", "Unknown", "Unknown", "Unknown"]


def test_wettest_year_keeps_ties(spark):
    rows = [{"city": "A", "time": at(y, 5, 1), "precipitation_mm": 1.0} for y in (2019, 2020)]
    got = sorted(r.year for r in reports.wettest_year(marts.yearly_cloud_precip(hours(spark, rows))).collect())
    assert got == [2019, 2020]


def test_sunshine_counts_from_1980(spark):
    rows = [
        {"city": "A", "time": at(1979, 12, 31, 23), "sunshine_duration_s": 3600.0},
        {"city": "A", "time": at(1980, 1, 1, 0), "sunshine_duration_s": 7200.0},
    ]
    got = [(r.city, r.total_sunshine_hours) for r in reports.sunniest_cities(hours(spark, rows)).collect()]
    assert got == [("A", 2.0)]


@pytest.mark.parametrize("since,expected", [(None, {1979, 1980, None}), ("1980-01-01 00:00:00", {1980})])
def test_yearly_average_keeps_every_year_by_default(spark, since, expected):
    rows = [{"city": "A", "time": t, "temperature_2m_C": 1.0} for t in (at(1979, 6, 1), at(1980, 6, 1), None)]
    got = {r.year for r in reports.yearly_avg_temp(hours(spark, rows), since=since).collect()}
    assert got == expected


def _readings(spark):
    """Made-up hours of two cities: city, time, snow (cm), 100 m wind, sun (s)."""
    rows = [
        ("AAA", at(2001, 1, 5), 1.0, 30.0, 3600.0),
        ("AAA", at(2001, 7, 5), 4.0, 50.0, 3600.0),
        ("AAA", at(2001, 7, 6), None, 50.0, None),
        ("AAA", at(2002, 7, 5), 9.0, 10.0, 0.0),
        ("BBB", at(2001, 2, 5), 2.0, 70.0, 1800.0),
        ("BBB", at(2001, 12, 5), 3.0, None, 0.0),
        ("BBB", at(1979, 1, 1), 0.5, 60.0, 3600.0),
    ]
    names = ("city", "time", "snowfall_cm", "wind_speed_100m_kmh", "sunshine_duration_s")
    return hours(spark, [dict(zip(names, r)) for r in rows])


def test_peak_wind_hours_keep_ties_within_a_city(spark):
    got = {(r.city, r.time.date().isoformat()) for r in reports.peak_wind_hours(_readings(spark), top=1).collect()}
    assert got == {("AAA", "2001-07-05"), ("AAA", "2001-07-06"), ("BBB", "2001-02-05")}


def test_whole_year_snowfall_needs_winter_data(spark):
    got = {(r.city, r.year, r.total_snowfall) for r in reports.snowfall_by_city_year(_readings(spark)).collect()}
    assert got == {("AAA", 2001, 5.0), ("BBB", 2001, 5.0), ("BBB", 1979, 0.5)}


def test_wettest_year_keeps_ties(spark):
    rows = [("AAA", 2001, 1, 5.0), ("AAA", 2002, 1, 5.0), ("AAA", 2003, 1, 4.0), ("BBB", 2001, 1, None), ("BBB", 2002, 1, 0.0)]
    season = spark.createDataFrame(rows, "city string, year int, cloudy_days int, total_precipitation_mm double")
    assert {tuple(r)[:2] for r in reports.wettest_year(season).collect()} == {("AAA", 2001), ("AAA", 2002), ("BBB", 2002)}


def test_sunniest_cities_count_hours_since_1980(spark):
    rows = [r.asDict() for r in reports.sunniest_cities(_readings(spark)).collect()]
    assert [r["city"] for r in sorted(rows, key=lambda r: r["city"])] == ["AAA", "BBB"]
    assert sorted(v for r in rows for v in r.values() if isinstance(v, float)) == [0.5, 2.0]
