"""Data checks: repeated hours in the fact table, and live readings delivered
more than once.

Both exist because neither input enforces a key: an export ingested twice
duplicates every hour, and the live topic carries a reading once per poll.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import join_lookup
from skyledger.schemas import FACT_COLUMNS
from skyledger.session import cut_lineage
from skyledger.sources.messages import DECODED_OBSERVATIONS_SQL


def hourly_duplicates(data: DataFrame) -> DataFrame:
    """City-hours stored more than once, with how many rows and how many
    distinct versions (all 43 columns compared, NULL equal to NULL) they have.
    ``versions = 1`` means exact repeats; more means conflicting values.

    Repeated hours are found first from the two key columns alone and stored;
    only rows of those hours (picked with a semi-join, broadcast when the key
    list is small enough) go through the wide aggregation over all columns.
    Both aggregations combine map-side, so even an hour stored in a third of
    all rows, as copies or as conflicting versions, never lands whole in one
    task."""
    key = ["city", "time"]
    others = [c for c in FACT_COLUMNS if c not in key]
    timed = data.where(F.col("time").isNotNull())
    repeated_keys = cut_lineage(
        timed.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(*key)
    )
    repeated = join_lookup(timed, repeated_keys, key, how="left_semi")
    versions = repeated.groupBy(*key, *others).agg(F.count(F.lit(1)).alias("copies"))
    return versions.groupBy(*key).agg(
        F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("versions")
    )


HOURLY_DUPLICATES_SQL = f"""
SELECT city, time, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS versions
FROM (
    SELECT {", ".join(FACT_COLUMNS)}, count(*) AS copies
    FROM hourly_weather
    WHERE time IS NOT NULL
    GROUP BY ALL
) AS distinct_rows
GROUP BY city, time
HAVING sum(copies) > 1
"""


def repeated_readings(observations: DataFrame) -> DataFrame:
    """Live readings (location and ``last_updated``, exact text) that arrive in
    more than one message; the window sums count each of those messages."""
    key = ["location_name", "last_updated"]
    return (
        observations.where(F.col("location_name").isNotNull() & F.col("last_updated").isNotNull())
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("messages"))
        .where(F.col("messages") > 1)
    )


REPEATED_READINGS_SQL = f"""
SELECT location_name, last_updated, count(*) AS messages
FROM ({DECODED_OBSERVATIONS_SQL}) AS decoded
WHERE location_name IS NOT NULL AND last_updated IS NOT NULL
GROUP BY 1, 2
HAVING count(*) > 1
"""


def hourly_coverage(data: DataFrame) -> DataFrame:
    """How complete each city-year of the fact table is.

    Per city and year: stored rows, distinct hours, days with data, complete
    days (all 24 hours present), rows beyond the first copy of an hour, and
    the expected hours of the calendar year that are missing.  Incomplete
    days and repeated hours are what make the weighted precipitation total of
    the cloud and rain summary drift from 24 times the rainfall.

    The hours present on a day are kept as a 24-bit mask (``bit_or`` of
    ``1 << hour``), which combines map-side like a sum, so the shuffle carries
    one partial row per city-day and task rather than every city-hour.  Fact
    times are the starts of hours."""
    time = F.col("time")
    per_day = data.groupBy("city", F.to_date(time).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.bit_or(F.expr("shiftleft(1, hour(time))")).alias("mask"),
    )
    hours = F.coalesce(F.bit_count("mask"), F.lit(0)).cast("bigint")
    per_year = per_day.groupBy("city", F.year("day").alias("year")).agg(
        F.sum("rows").alias("stored_rows"),
        F.sum(hours).alias("distinct_hours"),
        F.count("day").alias("days"),
        F.count_if(hours == 24).alias("complete_days"),
    )
    year_start = F.make_date(F.col("year"), F.lit(1), F.lit(1))
    days_in_year = F.datediff(F.add_months(year_start, 12), year_start)
    return per_year.select(
        "city",
        "year",
        "stored_rows",
        "distinct_hours",
        "days",
        "complete_days",
        # Rows without a time repeat no hour.
        F.when(F.col("year").isNull(), F.lit(0).cast("bigint"))
        .otherwise(F.col("stored_rows") - F.col("distinct_hours"))
        .alias("repeated_rows"),
        (days_in_year * 24 - F.col("distinct_hours")).cast("bigint").alias("missing_hours"),
    )


HOURLY_COVERAGE_SQL = """
WITH per_hour AS (
    SELECT city, time, count(*) AS copies FROM hourly_weather GROUP BY city, time
),
per_day AS (
    SELECT city, CAST(year(time) AS INTEGER) AS year, CAST(time AS DATE) AS day,
           sum(copies) AS rows, count(time) AS hours
    FROM per_hour GROUP BY 1, 2, 3
)
SELECT city, year,
       CAST(sum(rows) AS BIGINT) AS stored_rows,
       CAST(sum(hours) AS BIGINT) AS distinct_hours,
       count(day) AS days,
       count_if(hours = 24) AS complete_days,
       CAST(CASE WHEN year IS NULL THEN 0 ELSE sum(rows) - sum(hours) END AS BIGINT) AS repeated_rows,
       CAST((make_date(year + 1, 1, 1) - make_date(year, 1, 1)) * 24 - sum(hours) AS BIGINT)
           AS missing_hours
FROM per_day
GROUP BY city, year
"""
