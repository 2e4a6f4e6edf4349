"""Window measures that late and repeated readings cannot falsify.

The window tables of :mod:`skyledger.streaming.consumer` count a reading as often
as it was delivered and forget it once its windows are closed.  Here every
reading is stored, once per micro-batch, by the day of its event time.  A
micro-batch computes anew just the windows that its readings fall in, from the
stored readings of those days, and appends a revision of each.  So nothing is
kept in the stream's state, however late a reading may come, and readings from
behind the watermark are also listed in a table of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions import event_time
from skyledger.operators.windows import WATERMARK_DELAY, WINDOW_LENGTH, WINDOW_SLIDE
from skyledger.plans.storage import Warehouse
from skyledger.sources.messages import decode_observations
from skyledger.streaming.consumer import BATCH_PARTITIONING, start_stream, tag_batch

READINGS_LOG = "readings_log"
LATE_READINGS = "late_readings"
CORRECTED_WINDOWS = "corrected_windows"

_MEASURES = ("temp_c", "wind_kph", "precip_mm")
_READING = "location_name string, event_time timestamp, temp_c double, wind_kph double, precip_mm double"
_LOG_SCHEMA = f"{_READING}, batch_id bigint, day date"
WINDOW_COLUMNS = (
    "location_name",
    "window_start",
    "window_end",
    "readings",
    "avg_temp_c",
    "max_wind_kph",
    "total_precip_mm",
)


def single_readings(rows: DataFrame) -> DataFrame:
    """One row per location and event time, each measure its highest value."""
    return rows.groupBy("location_name", "event_time").agg(*[F.max(m).alias(m) for m in _MEASURES])


def _in_windows(readings: DataFrame) -> DataFrame:
    return readings.withColumn("window", F.window("event_time", WINDOW_LENGTH, WINDOW_SLIDE))


def _write_batch(warehouse: Warehouse, observations: DataFrame, batch_id: int) -> None:
    new = single_readings(
        observations.withColumn("event_time", event_time(F.col("last_updated"))).where(F.col("event_time").isNotNull())
    )
    logged = tag_batch(new, batch_id).withColumn("day", F.to_date("event_time"))
    warehouse.replace_partitions(logged, READINGS_LOG, ("batch_id", "day"))
    # A batch that runs again after a failure must not see later ones.
    log = warehouse.read(READINGS_LOG, _LOG_SCHEMA).where(F.col("batch_id") <= batch_id)
    new, earlier = log.where(F.col("batch_id") == batch_id), log.where(F.col("batch_id") < batch_id)
    latest = earlier.agg(F.max("event_time")).first()[0]
    if latest is not None:
        behind = F.col("event_time") < F.lit(latest) - F.expr(f"INTERVAL {WATERMARK_DELAY}")
        warehouse.replace_partitions(new.where(behind).drop("day"), LATE_READINGS, BATCH_PARTITIONING)
    changed = _in_windows(new).select(F.col("location_name").alias("_location"), F.col("window").alias("_window")).distinct()
    # Windows reach from one day into the next; only these days' folders are read.
    bounds = changed.select(F.explode(F.array("_window.start", "_window.end")).alias("at"))
    days = bounds.select(F.to_date("at").alias("day")).distinct()
    # Copies of one reading share their day, so they meet before the windows.
    readings = _in_windows(single_readings(log.join(F.broadcast(days), "day", "left_semi")))
    same = F.col("location_name").eqNullSafe(F.col("_location")) & (F.col("window") == F.col("_window"))
    revised = readings.join(changed, same, "left_semi").groupBy("location_name", "window").agg(
        F.count("*").alias("readings"),
        F.avg("temp_c").alias("avg_temp_c"),
        F.max("wind_kph").alias("max_wind_kph"),
        F.sum("precip_mm").alias("total_precip_mm"),
    )
    revised = revised.withColumns({"window_start": F.col("window.start"), "window_end": F.col("window.end")})
    warehouse.replace_partitions(tag_batch(revised.select(*WINDOW_COLUMNS), batch_id), CORRECTED_WINDOWS, BATCH_PARTITIONING)


def start_corrected_windows(records: DataFrame, warehouse: Warehouse, trigger: str | None = None) -> StreamingQuery:
    """Follow a stream of topic records and append revisions of their windows.

    Readings with equal location (NULL included) and event time are one reading.
    Readings without a usable event time take no part."""
    observations = decode_observations(records).select("location_name", "last_updated", *_MEASURES)
    return start_stream(observations, CORRECTED_WINDOWS, warehouse, _write_batch, trigger, "append")


def read_corrected_windows(warehouse: Warehouse) -> DataFrame:
    """The last revision of every location and window."""
    rest = [name for name in WINDOW_COLUMNS if name not in ("location_name", "window_start")]
    last = F.max(F.struct("batch_id", *rest)).alias("last")
    revisions = warehouse.read(CORRECTED_WINDOWS).withColumn("batch_id", F.col("batch_id").cast("bigint"))
    return revisions.groupBy("location_name", "window_start").agg(last).select("*", "last.*").select(*WINDOW_COLUMNS)
