"""Sliding-window aggregates of live observations, and the quarantine list.

Windows are one hour long and start every 15 minutes on the epoch grid, so
each timed reading falls in four windows ``[start, start + 1 h)``.  The
event time is ``last_updated`` read as UTC wall time; readings without a
usable event time join no window.  In a stream a watermark trails the
latest event time seen in earlier micro-batches; a reading still updates
those of its windows that end after the watermark and is dropped from the
ones already closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import event_time
from skyledger.schemas import OBSERVATION_COLUMNS
from skyledger.sources.messages import (
    DECODED_OBSERVATIONS_SQL,
    RECORD_ID_COLUMNS,
    all_fields_null,
)

WINDOW_LENGTH = "1 hour"
WINDOW_SLIDE = "15 minutes"
WATERMARK_DELAY = "10 minutes"

KEY_COLUMNS = ("location_name", "window_start", "window_end")
MEASURE_COLUMNS = ("avg_temp_c", "max_wind_kph", "total_precip_mm")


def timed_readings(observations: DataFrame, watermark: str | None = None) -> DataFrame:
    """Readings with a parsed ``event_time``, untimed ones left out, with an
    optional watermark on the event time."""
    timed = observations.select(
        "location_name",
        event_time(F.col("last_updated")).alias("event_time"),
        "temp_c",
        "wind_kph",
        "precip_mm",
    ).where(F.col("event_time").isNotNull())
    return timed.withWatermark("event_time", watermark) if watermark else timed


def sliding_window_summary(
    observations: DataFrame,
    watermark: str | None = None,
    length: str = WINDOW_LENGTH,
    slide: str = WINDOW_SLIDE,
    with_readings: bool = False,
) -> DataFrame:
    """Mean temperature, maximum wind speed (not gusts) and total
    precipitation per location and sliding window, in one aggregation.

    Location names group as exact text, NULL included.  A reading polled
    several times counts every time.  Works on batch and streaming input;
    pass ``watermark`` for a stream.  ``with_readings`` adds the number of
    readings each window holds."""
    timed = timed_readings(observations, watermark)
    window = F.window("event_time", length, slide)
    extra = [F.count(F.lit(1)).alias("readings")] if with_readings else []
    return timed.groupBy("location_name", window.alias("window")).agg(
        F.avg("temp_c").alias("avg_temp_c"),
        F.max("wind_kph").alias("max_wind_kph"),
        F.sum("precip_mm").alias("total_precip_mm"),
        *extra,
    ).select(
        "location_name",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *MEASURE_COLUMNS,
        *(["readings"] if with_readings else []),
    )


def quarantine(decoded: DataFrame) -> DataFrame:
    """Records that cannot feed the window tables, by ``topic``, ``partition``
    and ``offset``: ``'empty'`` when every field decoded to NULL (not JSON,
    truncated, empty or ``{}``), else ``'no_event_time'`` when
    ``last_updated`` is NULL or not a ``yyyy-MM-dd HH:mm`` time.

    ``decoded`` is :func:`decode_observations` output that kept the record id
    columns."""
    reason = F.when(all_fields_null(), F.lit("empty")).when(
        event_time(F.col("last_updated")).isNull(), F.lit("no_event_time")
    )
    return decoded.select(*RECORD_ID_COLUMNS, reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def latest_revisions(revisions: dict[str, DataFrame]) -> DataFrame:
    """Keep the latest revision of each location-window across the window tables.

    ``revisions`` maps each measure column to its table, with columns
    ``location_name, window_start, window_end, <measure>, batch_id``.  The
    tables are stacked and grouped once: per measure the revision with the
    greatest ``batch_id`` wins, and ``batch_id`` is the greatest over all."""
    stacked = None
    kinds = {m: t.schema[m].dataType.simpleString() for m, t in revisions.items()}
    for measure, table in revisions.items():
        part = table.select(
            *KEY_COLUMNS,
            "batch_id",
            *[
                (F.struct("batch_id", F.col(m).alias("value")) if m == measure else F.lit(None).cast(
                    f"struct<batch_id:bigint,value:{kinds[m]}>"
                )).alias(m)
                for m in revisions
            ],
        )
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.groupBy("location_name", "window_start").agg(
        F.max("window_end").alias("window_end"),
        *[F.max(m).getField("value").alias(m) for m in revisions],
        F.max("batch_id").alias("batch_id"),
    )


def revision_rows(revisions: dict[str, DataFrame]) -> DataFrame:
    """Every revision of every location-window, the measures of one
    micro-batch side by side."""
    stacked = None
    kinds = {m: t.schema[m].dataType.simpleString() for m, t in revisions.items()}
    for measure, table in revisions.items():
        part = table.select(
            *KEY_COLUMNS,
            "batch_id",
            *[(F.col(m) if m == measure else F.lit(None).cast(kinds[m])).alias(m) for m in revisions],
        )
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.groupBy(*KEY_COLUMNS, "batch_id").agg(
        *[F.first(m, ignorenulls=True).alias(m) for m in revisions]
    )


# Event time in plain SQL: the exact ``yyyy-MM-dd HH:mm`` shape, read as UTC.
_EVENT_TIME_SQL = (
    "CASE WHEN regexp_full_match(last_updated, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}') "
    "THEN try_strptime(last_updated, '%Y-%m-%d %H:%M') END"
)

# The windows in plain SQL over ``observation_messages``: each timed reading
# joins the four 15-minute-aligned starts in the hour up to it.
SLIDING_WINDOW_SUMMARY_SQL = f"""
WITH timed AS (
    SELECT location_name, temp_c, wind_kph, precip_mm, {_EVENT_TIME_SQL} AS t
    FROM ({DECODED_OBSERVATIONS_SQL}) AS decoded
),
windowed AS (
    SELECT location_name, temp_c, wind_kph, precip_mm,
           time_bucket(INTERVAL 15 MINUTE, t) - INTERVAL 0 MINUTE AS window_start
    FROM timed WHERE t IS NOT NULL
    UNION ALL
    SELECT location_name, temp_c, wind_kph, precip_mm,
           time_bucket(INTERVAL 15 MINUTE, t) - INTERVAL 15 MINUTE AS window_start
    FROM timed WHERE t IS NOT NULL
    UNION ALL
    SELECT location_name, temp_c, wind_kph, precip_mm,
           time_bucket(INTERVAL 15 MINUTE, t) - INTERVAL 30 MINUTE AS window_start
    FROM timed WHERE t IS NOT NULL
    UNION ALL
    SELECT location_name, temp_c, wind_kph, precip_mm,
           time_bucket(INTERVAL 15 MINUTE, t) - INTERVAL 45 MINUTE AS window_start
    FROM timed WHERE t IS NOT NULL
)
SELECT location_name, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       avg(temp_c) AS avg_temp_c, max(wind_kph) AS max_wind_kph,
       sum(precip_mm) AS total_precip_mm
FROM windowed
GROUP BY location_name, window_start
"""

UNPARSED_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset",
       CASE WHEN {" AND ".join(f"{c} IS NULL" for c in OBSERVATION_COLUMNS)} THEN 'empty'
            ELSE 'no_event_time' END AS reason
FROM ({DECODED_OBSERVATIONS_SQL}) AS decoded
WHERE ({" AND ".join(f"{c} IS NULL" for c in OBSERVATION_COLUMNS)})
   OR ({_EVENT_TIME_SQL.replace("last_updated", "decoded.last_updated")}) IS NULL
"""

SLIDING_AVG_TEMP_SQL = f"""
SELECT location_name, avg_temp_c, window_start, window_end
FROM ({SLIDING_WINDOW_SUMMARY_SQL}) AS summary
"""

SLIDING_MAX_WIND_SQL = f"""
SELECT location_name, max_wind_kph, window_start, window_end
FROM ({SLIDING_WINDOW_SUMMARY_SQL}) AS summary
"""

SLIDING_TOTAL_PRECIP_SQL = f"""
SELECT location_name, total_precip_mm, window_start, window_end
FROM ({SLIDING_WINDOW_SUMMARY_SQL}) AS summary
"""

# Latest revisions after the whole archive was read in one micro-batch: each
# window has one revision, written by batch 0.
LATEST_WINDOW_REVISION_SQL = f"""
SELECT location_name, window_start, window_end, avg_temp_c, max_wind_kph, total_precip_mm,
       CAST(0 AS BIGINT) AS batch_id
FROM ({SLIDING_WINDOW_SUMMARY_SQL}) AS summary
"""
