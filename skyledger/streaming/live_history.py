"""The live stream as part of the hourly history.

Every reading of a known city is stored once per micro-batch, by day.  The hours
of the days that a micro-batch touches are computed anew from the stored
readings, so late readings correct their hour, and repeated ones change nothing.
Hours that the history lacks become fact rows in folders of their own: a release
names the latest of them beside the folders of the history, and its summary
tables are brought up to date in the same step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions import event_time
from skyledger.operators import marts
from skyledger.operators.joins import join_lookup
from skyledger.plans.ingest import FACT_PARTITIONING
from skyledger.plans.releases import Releases, StoredTable
from skyledger.plans.storage import FACT_TABLE, Warehouse
from skyledger.plans.summary_updates import DAILY_SUMS_TABLE, summarise_days
from skyledger.schemas import FACT_SCHEMA
from skyledger.session import cut_lineage
from skyledger.sources.messages import decode_observations
from skyledger.streaming.anomalies import NAME_COLLATION, cities_by_place
from skyledger.streaming.consumer import start_stream, tag_batch

READINGS_LOG = "city_readings_log"

# Tables of a release that hold the folders with live hours alone.
LIVE_FACTS = "live_data"
LIVE_SUMS = "live_daily_sums"

_LIVE_FIELDS = ("temp_c", "feelslike_c", "wind_kph", "gust_kph", "precip_mm", "cloud")
_LOG_SCHEMA = ", ".join(
    ["city string, last_updated string", *[f"{f} double" for f in _LIVE_FIELDS], "batch_id bigint, day date"]
)
LIVE_MEASURES = {
    "temperature_2m_C": F.avg,
    "apparent_temperature_C": F.avg,
    "wind_speed_10m_kmh": F.avg,
    "wind_gusts_10m_kmh": F.max,
    "precipitation_mm": F.sum,
    "cloud_cover_percent": lambda cover: F.round(F.avg(cover)),
}


def single_readings(rows: DataFrame) -> DataFrame:
    """One row per city and ``last_updated``, each measure its highest value."""
    return rows.groupBy("city", "last_updated").agg(*[F.max(f).alias(f) for f in _LIVE_FIELDS])


def hours_of(readings: DataFrame) -> DataFrame:
    """Fact rows of the hours that readings fall in, as their clocks showed them."""
    hour = F.concat(F.substring("last_updated", 1, 13), F.lit(":00")).cast("timestamp_ntz")
    hours = readings.groupBy("city", hour.alias("time")).agg(
        *[how(field).alias(name) for field, (name, how) in zip(_LIVE_FIELDS, LIVE_MEASURES.items())]
    )
    known = set(hours.columns)
    return hours.select(
        *[(F.col(f.name) if f.name in known else F.lit(None)).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA]
    )


def _without(whole: StoredTable, part: StoredTable | None) -> StoredTable:
    gone = part.folders if part else ()
    return StoredTable(whole.schema, tuple(f for f in whole.folders if f not in gone))


def _add_days(releases: Releases, log: DataFrame, days: DataFrame) -> None:
    """Replace the live hours of ``days`` by those of the logged readings."""
    before = releases.latest().tables
    history = _without(before[FACT_TABLE], before.get(LIVE_FACTS))
    hours = hours_of(single_readings(log.join(F.broadcast(days), "day", "left_semi")))
    # Only the key columns of the history are read, of the days in question.
    known = releases.read_stored(FACT_TABLE, history).select("city", "time")
    known = known.join(F.broadcast(days), F.to_date("time") == F.col("day"), "left_semi").distinct()
    live = hours.join(known, ["city", "time"], "left_anti").select(hours.columns)
    old_days = None
    if LIVE_FACTS in before:
        old = releases.read_stored(FACT_TABLE, before[LIVE_FACTS])
        same_day = F.to_date("time") == F.col("day")
        live = live.unionByName(old.join(F.broadcast(days), same_day, "left_anti"))
        old_days = old.join(F.broadcast(days), same_day, "left_semi").select("city", F.to_date("time").alias("day"))
    facts = releases.write(live, FACT_TABLE, FACT_PARTITIONING)
    stored = releases.read_stored(FACT_TABLE, facts)
    sums = releases.write(marts.daily_rollup(stored), DAILY_SUMS_TABLE)
    touched = stored.select("city", F.to_date("time").alias("day")).join(F.broadcast(days), "day", "left_semi")
    touched = touched.select("city", "day")
    touched = (touched.unionByName(old_days) if old_days is not None else touched).distinct()
    all_sums = _without(before[DAILY_SUMS_TABLE], before.get(LIVE_SUMS)) + sums
    written, _ = summarise_days(releases, all_sums, touched)
    releases.publish(
        {FACT_TABLE: history + facts, LIVE_FACTS: facts, DAILY_SUMS_TABLE: all_sums, LIVE_SUMS: sums, **written}
    )


def start_live_history(
    records: DataFrame, city_sources: DataFrame, releases: Releases, trigger: str | None = None
) -> StreamingQuery:
    """Carry a stream of topic records into the history that ``releases`` keeps."""
    places = cut_lineage(cities_by_place(city_sources)).withColumn("place", F.collate("place", NAME_COLLATION))
    observations = decode_observations(records).where(event_time(F.col("last_updated")).isNotNull())
    located = join_lookup(
        observations.withColumn("place", F.collate(F.trim("location_name"), NAME_COLLATION)), places, ["place"]
    )

    def write(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
        new = single_readings(batch.select("city", "last_updated", *[F.col(f).cast("double") for f in _LIVE_FIELDS]))
        dated = tag_batch(new, batch_id).withColumn("day", F.substring("last_updated", 1, 10).cast("date"))
        warehouse.replace_partitions(dated, READINGS_LOG, ("batch_id", "day"))
        log = warehouse.read(READINGS_LOG, _LOG_SCHEMA).where(F.col("batch_id") <= batch_id)
        days = cut_lineage(log.where(F.col("batch_id") == batch_id).select("day").distinct())
        if not days.isEmpty():
            _add_days(releases, log, days)

    return start_stream(located, "live_history", releases.warehouse, write, trigger, "append")


def read_live_hours(releases: Releases) -> DataFrame:
    """The hours that the live stream has added to the history."""
    stored = releases.latest().tables.get(LIVE_FACTS)
    facts = releases.read_stored(FACT_TABLE, stored) if stored else releases.read(FACT_TABLE).limit(0)
    return facts.select("city", "time", *LIVE_MEASURES)
