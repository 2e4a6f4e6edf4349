"""Climate statistics per city: yearly indices, spells, extremes and the trend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Daily thresholds: °C for the temperature indices, mm for rainfall.
FREEZING_C = 0
SUMMER_DAY_C = 25
TROPICAL_NIGHT_C = 20
HEAVY_RAIN_MM = 10
WET_DAY_MM = 1
HOT_DAY_C = 30

# Days a heat wave or dry spell lasts at least.
SPELL_DAYS = 3

# Percentiles are right to within this share of a calendar day's readings.
RANK_ERROR = 0.001


def _longest_run(days: Column) -> Column:
    """Length of the longest run of consecutive numbers in an ascending array."""

    def step(state: Column, day: Column) -> Column:
        run = F.when(day == state["last"] + 1, state["run"] + 1).otherwise(F.lit(1))
        return F.struct(day.alias("last"), run.alias("run"), F.greatest(state["best"], run).alias("best"))

    start = F.struct(F.lit(-1).alias("last"), F.lit(0).alias("run"), F.lit(0).alias("best"))
    return F.aggregate(days, start, step, lambda state: state["best"])


def daily_extremes(data: DataFrame) -> DataFrame:
    """Lowest (``low``) and highest temperature (``high``) and rainfall
    (``rain``) of each ``city`` and ``day``; an hour stored more than once counts
    once for rainfall, with its highest value.

    Rows are shuffled by city and day once; the hour and day aggregations both
    use that partitioning."""
    hours = (
        data.where(F.col("time").isNotNull())
        .select("city", F.to_date("time").alias("day"), "time", "temperature_2m_C", "precipitation_mm")
        .repartition("city", "day")
        .groupBy("city", "day", "time")
        .agg(
            F.min("temperature_2m_C").alias("low"),
            F.max("temperature_2m_C").alias("high"),
            F.max("precipitation_mm").alias("rain"),
        )
    )
    return hours.groupBy("city", "day").agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.round(F.sum("rain"), 2).alias("rain")
    )


def yearly_climate_indices(data: DataFrame) -> DataFrame:
    """Frost, ice, summer and heavy-rain days, tropical nights and the longest
    dry spell per city and calendar year.

    A day is whatever hours a city has of one date.  Hours stored more than
    once count once for rainfall, with their highest value, so a file ingested
    twice changes nothing.  A day without any value of a measure counts for none
    of its indices and ends a dry spell, as does a missing date.  A year's dry
    days are at most 366 numbers."""
    days = daily_extremes(data)
    low, high, rain = F.col("low"), F.col("high"), F.col("rain")
    dry_days = F.sort_array(F.collect_list(F.when(rain < WET_DAY_MM, F.dayofyear("day"))))
    return days.groupBy("city", F.year("day").alias("year")).agg(
        F.count_if(low < FREEZING_C).alias("frost_days"),
        F.count_if(high < FREEZING_C).alias("ice_days"),
        F.count_if(high > SUMMER_DAY_C).alias("summer_days"),
        F.count_if(low > TROPICAL_NIGHT_C).alias("tropical_nights"),
        F.count_if(rain >= HEAVY_RAIN_MM).alias("heavy_rain_days"),
        _longest_run(dry_days).cast("bigint").alias("longest_dry_spell"),
    )


YEARLY_CLIMATE_INDICES_SQL = """
WITH hours AS (
    SELECT city, time, min(temperature_2m_C) AS low, max(temperature_2m_C) AS high, max(precipitation_mm) AS rain
    FROM hourly_weather WHERE time IS NOT NULL GROUP BY city, time
),
days AS (
    SELECT city, CAST(time AS DATE) AS day, min(low) AS low, max(high) AS high, round(sum(rain), 2) AS rain
    FROM hours GROUP BY 1, 2
),
dry AS (
    SELECT city, year(day) AS year,
           day - CAST(row_number() OVER (PARTITION BY city, year(day) ORDER BY day) AS INTEGER) AS spell
    FROM days WHERE rain < 1
),
spells AS (SELECT city, year, spell, count(*) AS n FROM dry GROUP BY ALL),
longest AS (SELECT city, year, max(n) AS n FROM spells GROUP BY ALL)
SELECT d.city, CAST(year(d.day) AS INTEGER) AS year,
       count(*) FILTER (low < 0) AS frost_days, count(*) FILTER (high < 0) AS ice_days,
       count(*) FILTER (high > 25) AS summer_days, count(*) FILTER (low > 20) AS tropical_nights,
       count(*) FILTER (rain >= 10) AS heavy_rain_days, coalesce(any_value(l.n), 0) AS longest_dry_spell
FROM days AS d LEFT JOIN longest AS l ON l.city = d.city AND l.year = year(d.day)
GROUP BY 1, 2
"""


def heat_waves_and_dry_spells(data: DataFrame) -> DataFrame:
    """Every longest possible run of at least ``SPELL_DAYS`` dates of a city that
    are all hot (``heat``) or all dry (``dry``), across the ends of years.

    A date without readings, or without any value of the measure, ends a run.
    ``max_temperature_c`` and ``rainfall_mm`` are the highest temperature and the
    rain of the whole run.  The days of a city, one row each, are put in order
    once for each kind."""
    days = daily_extremes(data)
    kinds = F.array(
        F.when(F.col("high") >= HOT_DAY_C, F.lit("heat")), F.when(F.col("rain") < WET_DAY_MM, F.lit("dry"))
    )
    marked = days.withColumn("kind", F.explode(F.array_compact(kinds)))
    # Consecutive dates less their place in the order give the same date.
    place = F.row_number().over(Window.partitionBy("city", "kind").orderBy("day"))
    runs = marked.withColumn("run", F.date_sub("day", place)).groupBy("city", "kind", "run")
    return (
        runs.agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("days"),
            F.max("high").alias("max_temperature_c"),
            F.round(F.sum("rain"), 2).alias("rainfall_mm"),
        )
        .where(F.col("days") >= SPELL_DAYS)
        .drop("run")
    )


def calendar_day_extremes(data: DataFrame) -> DataFrame:
    """Temperature records and percentiles per city and day of the year, over all
    years and hours; repeated rows count every time.

    Percentiles come from sketches that are merged over partitions, so a city of
    any size sends one sketch per task and calendar day."""
    time, reading = F.col("time"), F.col("temperature_2m_C")
    low = F.min(F.struct(reading.alias("value"), F.year(time).alias("year")))
    high = F.min(F.struct((-reading).alias("value"), F.year(time).alias("year")))
    return (
        data.where(time.isNotNull() & reading.isNotNull())
        .groupBy("city", F.month(time).alias("month"), F.day(time).alias("day"))
        .agg(
            F.count("*").alias("hours"),
            low.alias("low"),
            high.alias("high"),
            F.percentile_approx(reading, [0.1, 0.5, 0.9], round(1 / RANK_ERROR)).alias("percentiles"),
        )
        .select(
            "city",
            "month",
            "day",
            "hours",
            F.col("low.value").alias("record_low_c"),
            F.col("low.year").alias("record_low_year"),
            *[F.get("percentiles", F.lit(i)).alias(name) for i, name in enumerate(("p10_c", "median_c", "p90_c"))],
            (-F.col("high.value")).alias("record_high_c"),
            F.col("high.year").alias("record_high_year"),
        )
    )


def temperature_trend(data: DataFrame) -> DataFrame:
    """Warming or cooling per city in °C per decade.

    The slope is fitted to monthly means, each taken as a deviation from the
    average of its own calendar month, so months that the record lacks do not
    bend it.  NULL when no calendar month has two years.  Cities without any
    usable month stay, with 0 months."""
    monthly = data.groupBy("city", F.year("time").alias("year"), F.month("time").alias("month")).agg(
        F.avg("temperature_2m_C").alias("mean")
    )
    # Months without a mean, and rows without a time, count as no value at all.
    mean = F.when(F.col("year").isNotNull(), F.col("mean"))
    year = F.when(F.col("mean").isNotNull(), F.col("year"))
    calendar_months = monthly.groupBy("city", "month").agg(
        F.count(mean).alias("n"),
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
        F.covar_pop(year.cast("double"), mean).alias("covariance"),
        F.var_pop(year).alias("variance"),
    )
    shared = F.sum(F.col("n") * F.col("covariance"))
    spread = F.sum(F.col("n") * F.col("variance"))
    return calendar_months.groupBy("city").agg(
        F.sum("n").alias("months"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        F.when(spread > 0, 10 * shared / spread).alias("trend_c_per_decade"),
    )


TEMPERATURE_TREND_SQL = """
WITH monthly AS (
    SELECT city, year(time) AS year, month(time) AS month, avg(temperature_2m_C) AS mean
    FROM hourly_weather WHERE time IS NOT NULL GROUP BY ALL HAVING count(temperature_2m_C) > 0
),
deviations AS (
    SELECT city, year, year - avg(year) OVER same_month AS dy, mean - avg(mean) OVER same_month AS dt
    FROM monthly WINDOW same_month AS (PARTITION BY city, month)
)
SELECT c.city, count(d.year) AS months, CAST(min(d.year) AS INTEGER) AS first_year,
       CAST(max(d.year) AS INTEGER) AS last_year,
       CASE WHEN sum(dy * dy) > 0 THEN 10 * sum(dy * dt) / sum(dy * dy) END AS trend_c_per_decade
FROM (SELECT DISTINCT city FROM hourly_weather) AS c LEFT JOIN deviations AS d ON d.city = c.city
GROUP BY c.city
"""
