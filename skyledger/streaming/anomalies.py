"""Live readings compared with their city's history, as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions import event_time
from skyledger.operators.joins import join_lookup
from skyledger.plans.storage import Warehouse
from skyledger.session import cut_lineage
from skyledger.sources.messages import decode_observations
from skyledger.streaming.consumer import BATCH_PARTITIONING, start_stream, tag_batch

ANOMALY_TABLE = "temperature_anomaly"
ANOMALY_COLUMNS = ("location_name", "last_updated", "temp_c", "city", "normal_temp_c", "anomaly_c")

# Names are compared without regard to case and accents.
NAME_COLLATION = "UNICODE_CI_AI"


def cities_by_place(city_sources: DataFrame) -> DataFrame:
    """``place -> city`` from export file names such as ``Vadelra.csv`` or
    ``Vadelra_012.csv``; the first code where a place has several."""
    place = F.regexp_replace("file_name", r"(_[0-9]+)?\.csv$", "")
    named = city_sources.groupBy(F.collate(place, NAME_COLLATION).alias("place")).agg(F.min("city").alias("city"))
    return named.select(F.collate("place", "UTF8_BINARY").alias("place"), "city")


def hourly_normals(facts: DataFrame) -> DataFrame:
    """Mean temperature per city, calendar month and hour of day, over all years."""
    return (
        facts.where(F.col("time").isNotNull())
        .groupBy("city", F.month("time").alias("month"), F.hour("time").alias("hour"))
        .agg(F.avg("temperature_2m_C").alias("normal_temp_c"))
    )


def with_anomaly(observations: DataFrame, places: DataFrame, normals: DataFrame) -> DataFrame:
    """Each timed reading of a named location with its city, the normal
    temperature of that month and hour, and the difference.

    Works on batch and streaming ``observations``."""
    updated = F.col("last_updated")
    readings = observations.where(F.col("location_name").isNotNull() & event_time(updated).isNotNull()).select(
        "location_name",
        "last_updated",
        "temp_c",
        F.collate(F.trim("location_name"), NAME_COLLATION).alias("place"),
        F.substring(updated, 6, 2).cast("int").alias("month"),
        F.substring(updated, 12, 2).cast("int").alias("hour"),
    )
    places = places.withColumn("place", F.collate("place", NAME_COLLATION))
    located = join_lookup(readings, places, ["place"], "left")
    compared = join_lookup(located, normals, ["city", "month", "hour"], "left")
    return compared.withColumn("anomaly_c", F.col("temp_c") - F.col("normal_temp_c")).select(*ANOMALY_COLUMNS)


def start_anomaly_table(
    records: DataFrame, facts: DataFrame, city_sources: DataFrame, warehouse: Warehouse, trigger: str | None = None
) -> StreamingQuery:
    """Append every micro-batch's compared readings to the anomaly table.

    The history is summed up once, when the query starts."""
    places, normals = cut_lineage(cities_by_place(city_sources)), cut_lineage(hourly_normals(facts))

    def write(target: Warehouse, batch: DataFrame, batch_id: int) -> None:
        target.replace_partitions(tag_batch(batch, batch_id), ANOMALY_TABLE, BATCH_PARTITIONING)

    compared = with_anomaly(decode_observations(records), places, normals)
    return start_stream(compared, "temperature_anomaly", warehouse, write, trigger, "append")
