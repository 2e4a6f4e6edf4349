"""Reports, indices and data checks on a few made-up rows, with results worked
out by hand."""

from __future__ import annotations

from skyledger.operators import climate, marts, quality, reports
from tests.test_edge_cases import at, hours


def rows_of(frame, *columns):
    return sorted(tuple(r[c] for c in columns) for r in frame.collect())


def test_wind_by_sector(spark):
    winds = [("AAA", 10, 4.0), ("AAA", 350, 6.0), ("BBB", 360, 8.0), ("BBB", 90, None), ("BBB", 999, 5.0), ("BBB", None, 7.0)]
    facts = hours(spark, [{"city": c, "time": at(2020, 1, 1), "wind_direction_10m": d, "wind_speed_10m_kmh": s} for c, d, s in winds])
    means = {r.wind_direction_cardinal: r.average_wind_speed for r in marts.wind_by_direction(facts).collect()}
    assert means == {"N": 6.0, "E": None, "Unknown": 6.0}
    rose = {(r.city, r.wind_direction_cardinal): (r.hours, r.average_wind_speed) for r in marts.wind_rose_by_city(facts).collect()}
    assert rose == {("AAA", "N"): (2, 5.0), ("BBB", "N"): (1, 8.0), ("BBB", "E"): (1, None), ("BBB", "Unknown"): (2, 6.0)}


def test_cloudy_days_share_ranks(spark):
    summary = [("AAA", 2020, 9, 1.0), ("BBB", 2020, 9, 2.0), ("CCC", 2020, 3, 3.0), ("AAA", 2021, 1, 4.0)]
    frame = spark.createDataFrame(summary, "city string, year int, cloudy_days bigint, total_precipitation_mm double")
    found = rows_of(reports.cloudy_days_rank(frame), "year", "city", "rank_cloudy_days")
    assert found == [(2020, "AAA", 1), (2020, "BBB", 1), (2020, "CCC", 3), (2021, "AAA", 1)]


def test_yearly_temperature_and_radiation_in_order(spark):
    values = [("BBB", at(2020, 1, 1), 1.0, 10.0), ("BBB", at(2020, 7, 1), 4.0, None), ("AAA", at(2021, 1, 1), None, 5.0), ("AAA", None, 9.0, 9.0)]
    facts = hours(spark, [dict(zip(("city", "time", "temperature_2m_C", "shortwave_radiation"), v)) for v in values])
    found = [tuple(r) for r in reports.yearly_temp_radiation(facts).collect()]
    assert found == [(None, "AAA", 9.0, 9.0), (2021, "AAA", None, 5.0), (2020, "BBB", 2.5, 10.0)]


def test_windiest_days_keep_ties(spark):
    speeds = {"2020-01-01": 9.0, "2020-01-02": 8.0, "2020-02-03": 7.0, "2020-12-04": 7.0, "2020-12-05": 6.0, "2020-06-06": 99.0}
    wind = spark.createDataFrame(
        [("AAA", day, speed, 100 - speed) for day, speed in speeds.items()],
        "city string, day string, avg_wind_speed_10m_kmh double, avg_wind_speed_100m_kmh double",
    )
    winter = rows_of(reports.windiest_winter_days_per_city(wind), "rank_windiest_days", "day")
    assert winter == [(1, "2020-01-01"), (2, "2020-01-02"), (3, "2020-02-03"), (3, "2020-12-04")]
    peaks = rows_of(reports.peak_wind_days(wind), "wind_rank", "day")
    assert peaks == [(1, "2020-12-05"), (2, "2020-02-03"), (2, "2020-12-04")]


def test_warmest_months_by_their_mean(spark):
    values = [(1, 5.0), (1, 7.0), (2, 9.0), (3, 6.0), (4, None), (5, 1.0), (6, 2.0), (7, 3.0)]
    facts = hours(spark, [{"city": "AAA", "time": at(2020, m, 1), "temperature_2m_C": t} for m, t in values])
    found = [(r.month, r.avg_monthly_temp) for r in reports.warmest_months_by_mean(facts).collect()]
    assert found == [(2, 9.0), (1, 6.0), (3, 6.0), (7, 3.0), (6, 2.0)]


def test_climate_indices(spark):
    readings = [
        (at(2020, 1, 1, 3), -5.0, 0.0),  # frost and ice day, dry
        (at(2020, 1, 2, 3), -1.0, 0.4),
        (at(2020, 1, 2, 14), 2.0, 0.4),  # frost day, dry with 0.8 mm
        (at(2020, 1, 3, 3), 0.0, 6.0),
        (at(2020, 1, 3, 3), 0.0, 6.0),  # stored twice: 6 mm, no heavy rain
        (at(2020, 7, 1, 3), 20.5, 4.0),
        (at(2020, 7, 1, 14), 25.5, 6.0),  # summer day, tropical night, heavy rain
        (at(2020, 7, 2, 3), 20.0, None),  # neither dry nor wet
        (at(2021, 1, 1, 3), None, 0.0),
    ]
    facts = hours(spark, [{"city": "AAA", "time": t, "temperature_2m_C": c, "precipitation_mm": mm} for t, c, mm in readings])
    found = {r.year: tuple(r)[2:] for r in climate.yearly_climate_indices(facts).collect()}
    assert found == {2020: (2, 1, 1, 1, 1, 2), 2021: (0, 0, 0, 0, 0, 1)}


def test_trend_is_undisturbed_by_missing_months(spark):
    # July is ten degrees warmer, is missing in the first year, and warms alike: half a degree in two years.
    values = [(2000, 1, 0.0), (2002, 1, 0.5), (2002, 7, 10.5), (2004, 7, 11.0), (2004, 3, 99.0)]
    facts = hours(spark, [{"city": "AAA", "time": at(y, m, 1), "temperature_2m_C": t} for y, m, t in values])
    [row] = climate.temperature_trend(facts).collect()
    assert (row.months, row.first_year, row.last_year, round(row.trend_c_per_decade, 9)) == (5, 2000, 2004, 2.5)


def test_hours_stored_more_than_once(spark):
    stored = [("AAA", 0, 1.0), ("AAA", 0, 1.0), ("AAA", 1, 1.0), ("AAA", 1, None), ("AAA", 1, None), ("AAA", 2, 1.0)]
    facts = hours(spark, [{"city": c, "time": at(2020, 1, 1, h), "snowfall_cm": s} for c, h, s in stored] + [{"city": "AAA"}] * 2)
    found = rows_of(quality.hourly_duplicates(facts), "time", "row_count", "versions")
    assert found == [(at(2020, 1, 1, 0), 2, 1), (at(2020, 1, 1, 1), 3, 2)]


def test_readings_in_several_messages(spark):
    names = [("Ša", "2024-01-01 10:00")] * 3 + [("Ša ", "2024-01-01 10:00"), (None, "2024-01-01 10:00"), (None, "2024-01-01 10:00")]
    frame = spark.createDataFrame(names, "location_name string, last_updated string")
    assert [tuple(r) for r in quality.repeated_readings(frame).collect()] == [("Ša", "2024-01-01 10:00", 3)]
