"""Batch jobs over the hourly weather history.

Every job takes a session and the folder holding the input tables and
returns a ``DataFrame``; nothing is collected to the driver.  Reports read
the fact table ``hourly_weather`` and derive any summary table they need
from it inside the same plan, so Catalyst prunes the scan to the few columns
each report touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import climate, forecast, homogeneity, marts, reports
from skyledger.plans.storage import CLOUDY_SEASON_TABLE, WIND_TABLE, WINTER_TABLE, Warehouse
from skyledger.sources.tables import HOURLY_WEATHER, read_table


def hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly fact table of ``data_dir``."""
    return read_table(spark, data_dir, HOURLY_WEATHER)


# Summary tables: each job replaces its whole stored table and returns it.


def _replace_summary(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    warehouse = Warehouse.for_run(spark, name)
    warehouse.overwrite(rows, name)
    return warehouse.read(name)


def winter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winter summary: mean temperature, apparent temperature, snow depth and
    snowfall per city, year and winter flag; replaces the ``winter`` table."""
    return _replace_summary(spark, WINTER_TABLE, marts.winter_summary(hourly(spark, data_dir)))


def daily_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind summary: daily means of 10 m gusts, 100 m and 10 m wind speed;
    replaces the ``wind`` table."""
    return _replace_summary(spark, WIND_TABLE, marts.daily_wind(hourly(spark, data_dir)))


def yearly_cloud_precip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cloud and rain summary: cloudy days and the weighted precipitation
    total; replaces the ``cloudy_season`` table."""
    return _replace_summary(
        spark, CLOUDY_SEASON_TABLE, marts.yearly_cloud_precip(hourly(spark, data_dir))
    )


def yearly_rainfall_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """True yearly precipitation per city (plain sum of the hours)."""
    return marts.yearly_rainfall_plain(hourly(spark, data_dir))


def compass_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hourly row labelled with its 10 m wind compass sector."""
    return marts.compass_direction(hourly(spark, data_dir))


def wind_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 10 m wind speed per compass sector over all cities."""
    return marts.wind_by_direction(hourly(spark, data_dir))


def wind_rose_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours and mean 10 m wind speed per city and compass sector."""
    return marts.wind_rose_by_city(hourly(spark, data_dir))


# Reports


def yearly_avg_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 2 m temperature per city and calendar year, all years."""
    return reports.yearly_avg_temp(hourly(spark, data_dir))


def yearly_avg_temp_since_1980(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 2 m temperature per city and year, hours from 1980 on."""
    return reports.yearly_avg_temp(hourly(spark, data_dir), since=reports.SINCE_1980)


def windiest_winter_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """First three rows of the winter wind ranking sorted by city, then rank."""
    return reports.windiest_winter_days(marts.daily_wind(hourly(spark, data_dir)))


def windiest_winter_days_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's three windiest winter days, ties kept."""
    return reports.windiest_winter_days_per_city(marts.daily_wind(hourly(spark, data_dir)))


def windiest_winter_days_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three windiest winter city-days overall."""
    return reports.windiest_winter_days_global(marts.daily_wind(hourly(spark, data_dir)))


def cloudy_days_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-years with the city's rank by cloudy days within the year."""
    return reports.cloudy_days_rank(marts.yearly_cloud_precip(hourly(spark, data_dir)))


def peak_wind_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours whose 100 m wind speed ranks third or better within their city."""
    return reports.peak_wind_hours(hourly(spark, data_dir))


def peak_wind_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's three days with the highest daily mean 100 m wind."""
    return reports.peak_wind_days(marts.daily_wind(hourly(spark, data_dir)))


def wettest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's year with the highest precipitation total, ties kept."""
    return reports.wettest_year(marts.yearly_cloud_precip(hourly(spark, data_dir)))


def yearly_temp_radiation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature and shortwave radiation per city and year, sorted."""
    return reports.yearly_temp_radiation(hourly(spark, data_dir))


def snowfall_by_city_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-year snowfall of the city-years that have winter-month data."""
    return reports.snowfall_by_city_year(hourly(spark, data_dir))


def winter_snowfall_by_city_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winter-month snowfall per city and year."""
    return reports.snowfall_by_city_year(hourly(spark, data_dir), winter_months_only=True)


def snowfall_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities ranked by whole-year snowfall within each year."""
    return reports.snowfall_rank(hourly(spark, data_dir))


def winter_snowfall_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities ranked by winter-month snowfall within each year."""
    return reports.snowfall_rank(hourly(spark, data_dir), winter_months_only=True)


def cloud_cover_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cloud cover per city from 2000 on, clearest first."""
    return reports.cloud_cover_by_city(hourly(spark, data_dir))


def cloud_cover_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities ranked by mean cloud cover from 2000 on, cloudiest first."""
    return reports.cloud_cover_rank(hourly(spark, data_dir))


def sunniest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three sunniest cities from 1980 on, in hours of sunshine."""
    return reports.sunniest_cities(hourly(spark, data_dir))


def hottest_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five city-months with the hottest single hour."""
    return reports.hottest_months(hourly(spark, data_dir))


def warmest_months_by_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five city-months with the highest mean temperature."""
    return reports.warmest_months_by_mean(hourly(spark, data_dir))


def yearly_climate_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frost, ice, summer and heavy-rain days, tropical nights and the longest
    dry spell per city and year."""
    return climate.yearly_climate_indices(hourly(spark, data_dir))


def temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-term warming or cooling per city in degrees per decade."""
    return climate.temperature_trend(hourly(spark, data_dir))


def heat_waves_and_dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every heat wave and dry spell of each city, with dates and severity."""
    return climate.heat_waves_and_dry_spells(hourly(spark, data_dir))


def calendar_day_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature records and percentiles per city and day of the year."""
    return climate.calendar_day_extremes(hourly(spark, data_dir))


def homogeneous_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods of each city's record without a break against other cities."""
    return homogeneity.homogeneous_periods(hourly(spark, data_dir))


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly temperature forecast for the week after each city's last reading."""
    return forecast.forecast_temperature(hourly(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast error per city on the last week of its history."""
    return forecast.forecast_backtest(hourly(spark, data_dir))
