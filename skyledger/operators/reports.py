"""Climate ranking and trend reports over the fact table and summary tables.

Each report is a function of DataFrames.  Several reports compute something
other than their name suggests; the default keeps the established result and
a keyword argument, or a sibling function, gives what the name intends.  The
differences are stated in each docstring.

Top-k reports rank with ``RANK`` and keep ties; Spark plans those as a
partial ``WindowGroupLimit`` before the shuffle, so a hot city contributes
only its leading rows to the exchange.  Global top-k with ``LIMIT`` becomes
``TakeOrderedAndProject`` (a per-task heap, no full sort).

The ``*_SQL`` constants state the same results in plain SQL over a view named
``hourly_weather``; the tests compare each report with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import (
    at_or_after,
    competition_rank,
    is_winter_month,
    keep_top_ranked,
    winter_flag,
)
from skyledger.operators.marts import (
    DAILY_WIND_SQL,
    YEARLY_CLOUD_PRECIP_SQL,
)

SINCE_1980 = "1980-01-01 00:00:00"
SINCE_2000 = "2000-01-01 00:00:00"
SECONDS_PER_HOUR = 3600.0


def _year(data: DataFrame):
    return F.year(F.col("time")).alias("year")


def yearly_avg_temp(data: DataFrame, since: str | None = None) -> DataFrame:
    """Mean 2 m temperature per city and calendar year.

    No year is excluded by default.  ``since`` (a zone-less wall time such as
    ``'1980-01-01 00:00:00'``) keeps only hours at or after it, which drops
    NULL times too; the bound is pushed down to the Parquet scan."""
    rows = data if since is None else data.where(at_or_after(F.col("time"), since))
    return rows.groupBy("city", _year(rows)).agg(
        F.avg("temperature_2m_C").alias("avg_temp_yearly")
    )


YEARLY_AVG_TEMP_SINCE_1980_SQL = """
SELECT city, CAST(year(time) AS INTEGER) AS year, avg(temperature_2m_C) AS avg_temp_yearly
FROM hourly_weather
WHERE time >= TIMESTAMP '1980-01-01 00:00:00'
GROUP BY 1, 2
"""


def _winter_days(wind: DataFrame) -> DataFrame:
    return wind.where(is_winter_month(F.month(F.to_date(F.col("day")))))


def windiest_winter_days(wind: DataFrame, top: int = 3) -> DataFrame:
    """Winter days ranked by mean 10 m wind within each city, sorted by city,
    rank and day, first ``top`` rows in total.

    Because the sort starts with the city, the result normally holds only the
    first city (in code order) that has winter days, not the windiest days
    overall; :func:`windiest_winter_days_global` and
    :func:`windiest_winter_days_per_city` give those.  Only rows ranked
    ``top`` or better can reach the first ``top`` rows, so the ranking is cut
    there before the final sort."""
    ranked = keep_top_ranked(
        _winter_days(wind), "avg_wind_speed_10m_kmh", top, ["city"], "rank_windiest_days"
    )
    return (
        ranked.select("city", "day", "avg_wind_speed_10m_kmh", "rank_windiest_days")
        .orderBy("city", "rank_windiest_days", "day")
        .limit(top)
    )


WINDIEST_WINTER_DAYS_SQL = f"""
WITH wind AS ({DAILY_WIND_SQL})
SELECT city, day, avg_wind_speed_10m_kmh,
       CAST(RANK() OVER (PARTITION BY city ORDER BY avg_wind_speed_10m_kmh DESC NULLS LAST)
            AS INTEGER) AS rank_windiest_days
FROM wind
WHERE month(CAST(day AS DATE)) IN (12, 1, 2)
ORDER BY city NULLS FIRST, rank_windiest_days, day NULLS FIRST
LIMIT 3
"""


def windiest_winter_days_per_city(wind: DataFrame, top: int = 3) -> DataFrame:
    """Each city's ``top`` windiest winter days by daily mean 10 m wind, ties kept."""
    ranked = keep_top_ranked(
        _winter_days(wind), "avg_wind_speed_10m_kmh", top, ["city"], "rank_windiest_days"
    )
    return ranked.select("city", "day", "avg_wind_speed_10m_kmh", "rank_windiest_days")


WINDIEST_WINTER_DAYS_PER_CITY_SQL = f"""
WITH wind AS ({DAILY_WIND_SQL}),
ranked AS (
    SELECT city, day, avg_wind_speed_10m_kmh,
           CAST(RANK() OVER (PARTITION BY city ORDER BY avg_wind_speed_10m_kmh DESC NULLS LAST)
                AS INTEGER) AS rank_windiest_days
    FROM wind
    WHERE month(CAST(day AS DATE)) IN (12, 1, 2)
)
SELECT * FROM ranked WHERE rank_windiest_days <= 3
"""


def windiest_winter_days_global(wind: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` windiest winter city-days overall; ``rank_windiest_days`` is
    the position 1 to ``top`` after ordering by wind, city and day."""
    order = [F.col("avg_wind_speed_10m_kmh").desc(), F.col("city").asc(), F.col("day").asc()]
    leaders = (
        _winter_days(wind)
        .where(F.col("avg_wind_speed_10m_kmh").isNotNull())
        .orderBy(*order)
        .limit(top)
    )
    # The window runs over at most ``top`` rows.
    return leaders.select(
        "city",
        "day",
        "avg_wind_speed_10m_kmh",
        F.row_number().over(Window.orderBy(*order)).alias("rank_windiest_days"),
    )


WINDIEST_WINTER_DAYS_GLOBAL_SQL = f"""
WITH wind AS ({DAILY_WIND_SQL})
SELECT city, day, avg_wind_speed_10m_kmh,
       CAST(row_number() OVER (ORDER BY avg_wind_speed_10m_kmh DESC, city, day) AS INTEGER)
           AS rank_windiest_days
FROM wind
WHERE month(CAST(day AS DATE)) IN (12, 1, 2) AND avg_wind_speed_10m_kmh IS NOT NULL
ORDER BY avg_wind_speed_10m_kmh DESC, city, day
LIMIT 3
"""


def cloudy_days_rank(cloudy_season: DataFrame) -> DataFrame:
    """Each city-year of the cloud and rain summary with the city's rank by
    cloudy days among all cities of that year, most first.

    ``total_precipitation_mm`` is the summary's weighted total, not an average."""
    return cloudy_season.select(
        "city",
        "year",
        "cloudy_days",
        "total_precipitation_mm",
        competition_rank("cloudy_days", ["year"]).alias("rank_cloudy_days"),
    )


CLOUDY_DAYS_RANK_SQL = f"""
WITH cloudy_season AS ({YEARLY_CLOUD_PRECIP_SQL})
SELECT city, year, cloudy_days, total_precipitation_mm,
       CAST(RANK() OVER (PARTITION BY year ORDER BY cloudy_days DESC NULLS LAST) AS INTEGER)
           AS rank_cloudy_days
FROM cloudy_season
"""


def peak_wind_hours(data: DataFrame, top: int = 3) -> DataFrame:
    """Hourly rows whose 100 m wind speed ranks ``top`` or better in their city.

    Hours are ranked, not days, so one stormy day can fill every place, and
    ties can give more than ``top`` rows; :func:`peak_wind_days` ranks days."""
    rows = data.select("city", "time", "wind_speed_100m_kmh")
    return keep_top_ranked(rows, "wind_speed_100m_kmh", top, ["city"], "wind_rank").drop(
        "wind_rank"
    )


def peak_wind_days(wind: DataFrame, top: int = 3) -> DataFrame:
    """Each city's ``top`` days by daily mean 100 m wind speed, ties kept."""
    rows = wind.select("city", "day", "avg_wind_speed_100m_kmh")
    return keep_top_ranked(rows, "avg_wind_speed_100m_kmh", top, ["city"], "wind_rank")


PEAK_WIND_DAYS_SQL = f"""
WITH wind AS ({DAILY_WIND_SQL})
SELECT * FROM (
    SELECT city, day, avg_wind_speed_100m_kmh,
           CAST(RANK() OVER (PARTITION BY city ORDER BY avg_wind_speed_100m_kmh DESC NULLS LAST)
                AS INTEGER) AS wind_rank
    FROM wind
) AS ranked WHERE wind_rank <= 3
"""


def wettest_year(cloudy_season: DataFrame) -> DataFrame:
    """Each city's year with the highest precipitation total, ties kept.

    A city whose totals are all NULL gives all its years."""
    ranked = keep_top_ranked(
        cloudy_season.select("city", "year", "total_precipitation_mm"),
        "total_precipitation_mm",
        1,
        ["city"],
        "rank_precipitation",
    )
    return ranked.drop("rank_precipitation")


def yearly_temp_radiation(data: DataFrame) -> DataFrame:
    """Mean temperature and mean shortwave radiation per city and year, sorted
    by city and year (NULL year first)."""
    agg = data.groupBy("city", _year(data)).agg(
        F.avg("temperature_2m_C").alias("avg_temperature"),
        F.avg("shortwave_radiation").alias("avg_shortwave_radiation"),
    )
    return agg.select("year", "city", "avg_temperature", "avg_shortwave_radiation").orderBy(
        F.col("city").asc_nulls_first(), F.col("year").asc_nulls_first()
    )


YEARLY_TEMP_RADIATION_SQL = """
SELECT CAST(year(time) AS INTEGER) AS year, city,
       avg(temperature_2m_C) AS avg_temperature,
       avg(shortwave_radiation) AS avg_shortwave_radiation
FROM hourly_weather
GROUP BY city, year(time)
ORDER BY city NULLS FIRST, year NULLS FIRST
"""


def snowfall_by_city_year(
    data: DataFrame, winter: DataFrame | None = None, winter_months_only: bool = False
) -> DataFrame:
    """Snowfall per city and year, for city-years that have winter-month data.

    By default the total covers the whole year, all months included, not only
    the winter; ``winter_months_only=True`` sums December, January and
    February only.

    Without ``winter`` the winter check is folded into the same aggregation (a
    city-year qualifies when one of its hours falls in a winter month), which
    needs one scan and one shuffle.  Given the stored winter summary, the
    facts are aggregated per city-year first and then joined to its
    ``winter = 1`` rows, so both join sides hold one row per city-year."""
    time = F.col("time")
    rows = data.where(is_winter_month(F.month(time))) if winter_months_only else data
    per_year = rows.groupBy("city", F.year(time).alias("year")).agg(
        F.sum("snowfall_cm").alias("total_snowfall"),
        F.max(winter_flag(time)).alias("has_winter"),
    )
    if winter is None:
        qualified = per_year.where((F.col("has_winter") == 1) & F.col("year").isNotNull())
    else:
        winter_years = winter.where(F.col("winter") == 1).select("city", "year").distinct()
        qualified = per_year.join(winter_years, ["city", "year"], "inner")
    return qualified.select(
        "city", "year", F.lit(1).alias("winter"), "total_snowfall"
    )


WINTER_SNOWFALL_BY_CITY_YEAR_SQL = """
SELECT city, CAST(year(time) AS INTEGER) AS year, 1 AS winter,
       sum(snowfall_cm) AS total_snowfall
FROM hourly_weather
WHERE month(time) IN (12, 1, 2)
GROUP BY 1, 2
"""


def snowfall_rank(data: DataFrame, winter_months_only: bool = False) -> DataFrame:
    """Cities ranked by snowfall within each year, most first, sorted by year
    (NULL first) and rank.

    By default the snowfall of the whole year counts; with
    ``winter_months_only=True`` only December, January and February count and
    only city-years with a winter-month row appear."""
    time = F.col("time")
    rows = data.where(F.col("city").isNotNull())
    if winter_months_only:
        rows = rows.where(is_winter_month(F.month(time)))
    per_year = rows.groupBy("city", F.year(time).alias("year")).agg(
        F.sum("snowfall_cm").alias("total_snowfall")
    )
    ranked = per_year.withColumn("snowfall_rank", competition_rank("total_snowfall", ["year"]))
    return ranked.select("city", "year", "snowfall_rank", "total_snowfall").orderBy(
        F.col("year").asc_nulls_first(), "snowfall_rank", "city"
    )


def _mean_cloud_cover(data: DataFrame, since: str) -> DataFrame:
    return (
        data.where(at_or_after(F.col("time"), since))
        .groupBy("city")
        .agg(F.avg("cloud_cover_percent").alias("avg_cloud_cover_percent"))
    )


def cloud_cover_by_city(data: DataFrame, since: str = SINCE_2000) -> DataFrame:
    """Mean cloud cover per city from ``since`` on, clearest city first (NULL
    first).  No rank is output; :func:`cloud_cover_rank` ranks cloudiest first."""
    return _mean_cloud_cover(data, since).orderBy(
        F.col("avg_cloud_cover_percent").asc_nulls_first(), "city"
    )


CLOUD_COVER_BY_CITY_SQL = """
SELECT city, avg(cloud_cover_percent) AS avg_cloud_cover_percent
FROM hourly_weather
WHERE time >= TIMESTAMP '2000-01-01 00:00:00'
GROUP BY city
ORDER BY avg_cloud_cover_percent NULLS FIRST, city
"""


def cloud_cover_rank(data: DataFrame, since: str = SINCE_2000) -> DataFrame:
    """Cities ranked by mean cloud cover from ``since`` on, cloudiest first.

    One row per city is ranked in a single task; the input is already
    aggregated to the number of cities."""
    means = _mean_cloud_cover(data, since)
    return means.withColumn("cloud_cover_rank", competition_rank("avg_cloud_cover_percent"))


CLOUD_COVER_RANK_SQL = """
SELECT city, avg(cloud_cover_percent) AS avg_cloud_cover_percent,
       CAST(RANK() OVER (ORDER BY avg(cloud_cover_percent) DESC NULLS LAST) AS INTEGER)
           AS cloud_cover_rank
FROM hourly_weather
WHERE time >= TIMESTAMP '2000-01-01 00:00:00'
GROUP BY city
"""


def sunniest_cities(data: DataFrame, since: str = SINCE_1980, top: int = 3) -> DataFrame:
    """Cities ranked ``top`` or better by total sunshine from ``since`` on, in hours."""
    totals = (
        data.where(at_or_after(F.col("time"), since))
        .groupBy("city")
        .agg(F.sum("sunshine_duration_s").alias("sunshine_s"))
    )
    leaders = keep_top_ranked(totals, "sunshine_s", top, rank_name="sunshine_rank")
    return leaders.select(
        "city", (F.col("sunshine_s") / F.lit(SECONDS_PER_HOUR)).alias("total_sunshine_hours")
    )


def _monthly(data: DataFrame, measure):
    time = F.col("time")
    return data.groupBy(
        "city", F.year(time).alias("year"), F.month(time).alias("month")
    ).agg(measure)


def hottest_months(data: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` city-months with the highest hourly maximum temperature.

    The measure is the hottest single hour, not a monthly mean
    (:func:`warmest_months_by_mean`).  Ties are broken by city, year and month."""
    monthly = _monthly(data, F.max("temperature_2m_C").alias("max_monthly_temp"))
    return (
        monthly.where(F.col("max_monthly_temp").isNotNull())
        .orderBy(
            F.col("max_monthly_temp").desc(),
            F.col("city").asc_nulls_first(),
            F.col("year").asc_nulls_first(),
            F.col("month").asc_nulls_first(),
        )
        .limit(top)
    )


HOTTEST_MONTHS_SQL = """
SELECT city, CAST(year(time) AS INTEGER) AS year, CAST(month(time) AS INTEGER) AS month,
       max(temperature_2m_C) AS max_monthly_temp
FROM hourly_weather
GROUP BY 1, 2, 3
HAVING max(temperature_2m_C) IS NOT NULL
ORDER BY max_monthly_temp DESC, city NULLS FIRST, year NULLS FIRST, month NULLS FIRST
LIMIT 5
"""


def warmest_months_by_mean(data: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` city-months with the highest mean 2 m temperature."""
    monthly = _monthly(
        data.where(F.col("time").isNotNull()), F.avg("temperature_2m_C").alias("avg_monthly_temp")
    )
    return (
        monthly.where(F.col("avg_monthly_temp").isNotNull())
        .orderBy(F.col("avg_monthly_temp").desc(), "city", "year", "month")
        .limit(top)
    )


WARMEST_MONTHS_BY_MEAN_SQL = """
SELECT city, CAST(year(time) AS INTEGER) AS year, CAST(month(time) AS INTEGER) AS month,
       avg(temperature_2m_C) AS avg_monthly_temp
FROM hourly_weather
WHERE time IS NOT NULL
GROUP BY 1, 2, 3
HAVING avg(temperature_2m_C) IS NOT NULL
ORDER BY avg_monthly_temp DESC, city, year, month
LIMIT 5
"""
