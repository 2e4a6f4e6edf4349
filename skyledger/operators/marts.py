"""The three summary tables over the hourly fact table, and wind-direction views.

Each function maps the fact table to a summary ``DataFrame``; storing it is
left to :mod:`skyledger.plans.history`.  All grouping is hash aggregation with
a map-side partial step, so only one partial row per group and task crosses
the shuffle, however skewed the cities are.

The ``*_SQL`` constants state the same results in plain SQL over a view named
``hourly_weather``; the tests compare each function with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import compass_sector, day_label, winter_flag

HOURS_PER_DAY = 24


def winter_summary(data: DataFrame) -> DataFrame:
    """Mean temperature, apparent temperature, snow depth and snowfall per city,
    calendar year and winter flag.

    A winter is January, February and December of the same calendar year, so
    a December belongs to the winter that started the year.  Both the winter
    (1) and the non-winter (0) rows are produced; NULL times form a group with
    NULL year and flag 0."""
    time = F.col("time")
    return data.groupBy(
        "city", F.year(time).alias("year"), winter_flag(time).alias("winter")
    ).agg(
        F.avg("temperature_2m_C").alias("avg_temperature"),
        F.avg("apparent_temperature_C").alias("avg_apparent_temperature"),
        F.avg("snow_depth_m").alias("avg_snow_depth"),
        F.avg("snowfall_cm").alias("avg_snowfall"),
    )


WINTER_SUMMARY_SQL = """
SELECT city, CAST(year(time) AS INTEGER) AS year,
       CASE WHEN month(time) IN (12, 1, 2) THEN 1 ELSE 0 END AS winter,
       avg(temperature_2m_C) AS avg_temperature,
       avg(apparent_temperature_C) AS avg_apparent_temperature,
       avg(snow_depth_m) AS avg_snow_depth,
       avg(snowfall_cm) AS avg_snowfall
FROM hourly_weather
GROUP BY 1, 2, 3
"""


def daily_wind(data: DataFrame) -> DataFrame:
    """Daily mean of 10 m gusts, 100 m wind speed and 10 m wind speed per city.

    ``day`` is the ``yyyy-MM-dd`` text of the hour; NULL times form one NULL
    day per city.  Wind direction plays no part."""
    return data.groupBy("city", day_label(F.col("time")).alias("day")).agg(
        F.avg("wind_gusts_10m_kmh").alias("avg_wind_gusts_10m_kmh"),
        F.avg("wind_speed_100m_kmh").alias("avg_wind_speed_100m_kmh"),
        F.avg("wind_speed_10m_kmh").alias("avg_wind_speed_10m_kmh"),
    )


DAILY_WIND_SQL = """
SELECT city, strftime(time, '%Y-%m-%d') AS day,
       avg(wind_gusts_10m_kmh) AS avg_wind_gusts_10m_kmh,
       avg(wind_speed_100m_kmh) AS avg_wind_speed_100m_kmh,
       avg(wind_speed_10m_kmh) AS avg_wind_speed_10m_kmh
FROM hourly_weather
GROUP BY 1, 2
"""


def _daily_cloud_and_rain(data: DataFrame) -> DataFrame:
    """Per city and day: hours stored, the day's precipitation total and the
    number of cloudy hours (cover above 50 %; exactly 50 or NULL is not)."""
    time = F.col("time")
    return data.groupBy("city", F.year(time).alias("year"), F.to_date(time).alias("day")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("precipitation_mm").alias("day_total"),
        F.count_if(F.col("cloud_cover_percent") > 50).alias("cloudy_hours"),
    )


def _cloudy_days(cloudy_hours_sum):
    return F.ceil(cloudy_hours_sum / F.lit(HOURS_PER_DAY)).alias("cloudy_days")


def yearly_cloud_precip(data: DataFrame) -> DataFrame:
    """Cloudy days and the weighted precipitation total per city and year.

    ``cloudy_days`` is the number of cloudy hours divided by 24, rounded up.

    Warning: ``total_precipitation_mm`` is not the rainfall.  Every hourly row
    of a day contributes that day's whole total, so each day counts
    (rows stored that day) x (day total): about 24 times the true rainfall on
    complete days.  Rows with NULL precipitation still count towards a day's
    rows.  The figure is kept because the summary table has always held it;
    :func:`yearly_rainfall_plain` gives the true yearly sum.

    Written as two aggregations (per day, then per year) instead of a window
    over every hourly row: the result is the same and no row-level sort or
    shuffle of the fact table is needed."""
    daily = _daily_cloud_and_rain(data)
    return daily.groupBy("city", "year").agg(
        _cloudy_days(F.sum("cloudy_hours")),
        F.round(F.sum(F.col("hours") * F.col("day_total")), 2).alias("total_precipitation_mm"),
    )


YEARLY_CLOUD_PRECIP_SQL = """
SELECT city, year,
       CAST(ceil(sum(CASE WHEN cloud_cover_percent > 50 THEN 1 ELSE 0 END) / 24) AS BIGINT)
           AS cloudy_days,
       round(sum(day_total), 2) AS total_precipitation_mm
FROM (
    SELECT city, CAST(year(time) AS INTEGER) AS year, cloud_cover_percent,
           sum(precipitation_mm) OVER (
               PARTITION BY city, year(time), strftime(time, '%Y-%m-%d')) AS day_total
    FROM hourly_weather
) AS hourly
GROUP BY city, year
"""


def yearly_rainfall_plain(data: DataFrame) -> DataFrame:
    """True yearly precipitation per city: the plain sum of the hourly values,
    rounded to 2 decimals, next to the same ``cloudy_days`` as
    :func:`yearly_cloud_precip`."""
    daily = _daily_cloud_and_rain(data)
    return daily.groupBy("city", "year").agg(
        _cloudy_days(F.sum("cloudy_hours")),
        F.round(F.sum("day_total"), 2).alias("total_precipitation_mm"),
    )


YEARLY_RAINFALL_PLAIN_SQL = """
SELECT city, CAST(year(time) AS INTEGER) AS year,
       CAST(ceil(sum(CASE WHEN cloud_cover_percent > 50 THEN 1 ELSE 0 END) / 24) AS BIGINT)
           AS cloudy_days,
       round(sum(precipitation_mm), 2) AS total_precipitation_mm
FROM hourly_weather
GROUP BY 1, 2
"""


def compass_direction(data: DataFrame) -> DataFrame:
    """Every hourly row with the compass sector of its 10 m wind direction."""
    return data.select(
        "city",
        "time",
        "wind_direction_10m",
        compass_sector(F.col("wind_direction_10m")).alias("cardinal_direction"),
    )


_SECTOR_SQL = """CASE
        WHEN wind_direction_10m IS NULL OR wind_direction_10m < 0 OR wind_direction_10m > 360
            THEN 'Unknown'
        WHEN wind_direction_10m >= 337.5 OR wind_direction_10m < 22.5 THEN 'N'
        WHEN wind_direction_10m < 67.5 THEN 'NE'
        WHEN wind_direction_10m < 112.5 THEN 'E'
        WHEN wind_direction_10m < 157.5 THEN 'SE'
        WHEN wind_direction_10m < 202.5 THEN 'S'
        WHEN wind_direction_10m < 247.5 THEN 'SW'
        WHEN wind_direction_10m < 292.5 THEN 'W'
        ELSE 'NW' END"""

COMPASS_DIRECTION_SQL = f"""
SELECT city, time, wind_direction_10m, {_SECTOR_SQL} AS cardinal_direction
FROM hourly_weather
"""


def wind_by_direction(data: DataFrame) -> DataFrame:
    """Mean 10 m wind speed per compass sector over all cities and hours.

    At most nine groups, so after the map-side partial aggregation the shuffle
    carries a handful of rows per task."""
    sector = compass_sector(F.col("wind_direction_10m")).alias("wind_direction_cardinal")
    return data.groupBy(sector).agg(F.avg("wind_speed_10m_kmh").alias("average_wind_speed"))


WIND_BY_DIRECTION_SQL = f"""
SELECT {_SECTOR_SQL} AS wind_direction_cardinal, avg(wind_speed_10m_kmh) AS average_wind_speed
FROM hourly_weather
GROUP BY 1
"""


def wind_rose_by_city(data: DataFrame) -> DataFrame:
    """Per city wind rose: hours and mean 10 m wind speed in each sector."""
    sector = compass_sector(F.col("wind_direction_10m")).alias("wind_direction_cardinal")
    return data.groupBy("city", sector).agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("wind_speed_10m_kmh").alias("average_wind_speed"),
    )


WIND_ROSE_BY_CITY_SQL = f"""
SELECT city, {_SECTOR_SQL} AS wind_direction_cardinal,
       count(*) AS hours, avg(wind_speed_10m_kmh) AS average_wind_speed
FROM hourly_weather
GROUP BY 1, 2
"""


# Measures the three summary tables average or sum, rolled up per city and day.
_ROLLUP_MEASURES = (
    "temperature_2m_C",
    "apparent_temperature_C",
    "snow_depth_m",
    "snowfall_cm",
    "wind_gusts_10m_kmh",
    "wind_speed_100m_kmh",
    "wind_speed_10m_kmh",
    "precipitation_mm",
)


def daily_rollup(data: DataFrame) -> DataFrame:
    """Per city and day: stored hours, cloudy hours, and the sum and count of
    every measure the summary tables need.

    The year, winter flag and day label are functions of the day, so all
    three summary tables can be rebuilt from this rollup, which is about 24
    times smaller than the hourly facts, with one scan of the facts."""
    sums = []
    for m in _ROLLUP_MEASURES:
        sums += [F.sum(m).alias(f"sum_{m}"), F.count(m).alias(f"n_{m}")]
    return data.groupBy("city", F.to_date(F.col("time")).alias("day")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if(F.col("cloud_cover_percent") > 50).alias("cloudy_hours"),
        *sums,
    )


def _mean(measure: str):
    total, n = F.sum(f"sum_{measure}"), F.sum(f"n_{measure}")
    return F.when(n > 0, total / n)


def summaries_from_rollup(daily: DataFrame) -> dict[str, DataFrame]:
    """The winter, wind and cloud-and-rain summary tables from :func:`daily_rollup`,
    keyed by table name; each equals its direct transform over the facts."""
    day = F.col("day")
    winter = daily.groupBy(
        "city", F.year(day).alias("year"), winter_flag(day).alias("winter")
    ).agg(
        _mean("temperature_2m_C").alias("avg_temperature"),
        _mean("apparent_temperature_C").alias("avg_apparent_temperature"),
        _mean("snow_depth_m").alias("avg_snow_depth"),
        _mean("snowfall_cm").alias("avg_snowfall"),
    )
    wind = daily.select(
        "city",
        day_label(day).alias("day"),
        *[
            F.when(F.col(f"n_{m}") > 0, F.col(f"sum_{m}") / F.col(f"n_{m}")).alias(f"avg_{m}")
            for m in ("wind_gusts_10m_kmh", "wind_speed_100m_kmh", "wind_speed_10m_kmh")
        ],
    )
    cloudy = daily.groupBy("city", F.year(day).alias("year")).agg(
        _cloudy_days(F.sum("cloudy_hours")),
        F.round(F.sum(F.col("hours") * F.col("sum_precipitation_mm")), 2).alias("total_precipitation_mm"),
    )
    return {"winter": winter, "wind": wind, "cloudy_season": cloudy}
