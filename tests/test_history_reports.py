"""Summary tables and reports over the hourly fact table, each compared with
a SQL statement run by DuckDB over the same Parquet files."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
import pytest

from skyledger.operators import climate, marts, reports
from skyledger.plans import history
from tests.compare import assert_same_rows, duckdb_result

# (job, SQL statement of the same result, whether the row order is part of the result)
CASES = [
    (history.winter_summary, marts.WINTER_SUMMARY_SQL, False),
    (history.daily_wind, marts.DAILY_WIND_SQL, False),
    (history.yearly_cloud_precip, marts.YEARLY_CLOUD_PRECIP_SQL, False),
    (history.yearly_rainfall_plain, marts.YEARLY_RAINFALL_PLAIN_SQL, False),
    (history.compass_direction, marts.COMPASS_DIRECTION_SQL, False),
    (history.wind_by_direction, marts.WIND_BY_DIRECTION_SQL, False),
    (history.wind_rose_by_city, marts.WIND_ROSE_BY_CITY_SQL, False),
    (history.yearly_avg_temp_since_1980, reports.YEARLY_AVG_TEMP_SINCE_1980_SQL, False),
    (history.windiest_winter_days, reports.WINDIEST_WINTER_DAYS_SQL, True),
    (history.windiest_winter_days_per_city, reports.WINDIEST_WINTER_DAYS_PER_CITY_SQL, False),
    (history.windiest_winter_days_global, reports.WINDIEST_WINTER_DAYS_GLOBAL_SQL, True),
    (history.cloudy_days_rank, reports.CLOUDY_DAYS_RANK_SQL, False),
    (history.peak_wind_days, reports.PEAK_WIND_DAYS_SQL, False),
    (history.yearly_temp_radiation, reports.YEARLY_TEMP_RADIATION_SQL, True),
    (history.winter_snowfall_by_city_year, reports.WINTER_SNOWFALL_BY_CITY_YEAR_SQL, False),
    (history.cloud_cover_by_city, reports.CLOUD_COVER_BY_CITY_SQL, True),
    (history.cloud_cover_rank, reports.CLOUD_COVER_RANK_SQL, False),
    (history.hottest_months, reports.HOTTEST_MONTHS_SQL, True),
    (history.warmest_months_by_mean, reports.WARMEST_MONTHS_BY_MEAN_SQL, True),
    (history.yearly_climate_indices, climate.YEARLY_CLIMATE_INDICES_SQL, False),
    (history.temperature_trend, climate.TEMPERATURE_TREND_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, ordered, folder, sf001, odd_dir):
    data_dir = sf001 if folder == "sf0.01" else odd_dir
    actual = job(spark, data_dir).toPandas()
    expected = duckdb_result(data_dir, sql)
    assert_same_rows(actual, expected, ordered=ordered)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_summaries_from_rollup_equal_direct_transforms(spark, folder, sf001, odd_dir):
    from skyledger.sources.tables import read_table

    facts = read_table(spark, sf001 if folder == "sf0.01" else odd_dir, "hourly_weather")
    derived = marts.summaries_from_rollup(marts.daily_rollup(facts))
    direct = {
        "winter": marts.winter_summary(facts),
        "wind": marts.daily_wind(facts),
        "cloudy_season": marts.yearly_cloud_precip(facts),
    }
    for name, expected in direct.items():
        assert_same_rows(derived[name].toPandas(), expected.toPandas())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_yearly_means_and_snow_ranks_by_plain_loops(spark, folder, sf001, odd_dir):
    data_dir = sf001 if folder == "sf0.01" else odd_dir
    columns = ["city", "time", "temperature_2m_C", "snowfall_cm"]
    temperatures, snow = defaultdict(list), defaultdict(lambda: defaultdict(list))
    for row in pd.read_parquet(f"{data_dir}/hourly_weather.parquet", columns=columns).itertuples(index=False):
        year = None if pd.isna(row.time) else row.time.year
        temperatures[row.city, year] += [row[2]] * (row[2] == row[2])
        if year and row.time.month in (12, 1, 2):
            snow[year][row.city] += [row[3]] * (row[3] == row[3])
    got = {(r.city, r.year): r.avg_temp_yearly for r in history.yearly_avg_temp(spark, data_dir).collect()}
    assert got.keys() == temperatures.keys()
    for key, values in temperatures.items():
        assert got[key] == (pytest.approx(sum(values) / len(values)) if values else None)
    ranked = history.winter_snowfall_rank(spark, data_dir).collect()
    assert [(r.year, r.snowfall_rank, r.city) for r in ranked] == sorted((r.year, r.snowfall_rank, r.city) for r in ranked)
    assert len(ranked) == sum(map(len, snow.values()))
    for row in ranked:
        assert row.total_snowfall == (pytest.approx(sum(snow[row.year][row.city])) if snow[row.year][row.city] else None)
        more = [r for r in ranked if r.year == row.year and (r.total_snowfall or -1) > (row.total_snowfall or -1)]
        assert row.snowfall_rank == 1 + len(more)
