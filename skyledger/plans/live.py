"""Jobs over the live observation topic, read from a Parquet archive of it.

The archive ``observation_messages`` holds the topic's records with the
broker's columns.  Stream jobs run the consumer of
:mod:`skyledger.streaming.consumer` over it into a fresh warehouse in the
shared folder (processing what is available, then stopping) and return what
the consumer stored; batch jobs decode the same records directly.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import windows
from skyledger.operators.quality import repeated_readings as find_repeated_readings
from skyledger.plans.ingest import table_counts
from skyledger.plans.releases import Releases
from skyledger.plans.storage import Warehouse
from skyledger.plans.summary_updates import build_history
from skyledger.schemas import OBSERVATION_COLUMNS, PROCESSED_COLUMNS
from skyledger.session import cut_lineage
from skyledger.sources.messages import (
    archived_records,
    decode_observations,
    encode_observations as encode_messages,
    trim_observations as trim,
)
from skyledger.sources.tables import CITY_SOURCES, HOURLY_WEATHER, OBSERVATION_MESSAGES, read_table, table_path
from skyledger.streaming import anomalies, compaction, consumer, corrections, live_history, repair
from skyledger.streaming.replay import replay_archive, replay_in_time_order

# Offset slices a replay is cut into; the late-data report cuts finer so
# that more readings arrive after the watermark has moved past them.
REPLAY_SLICES = 4
LATE_DATA_SLICES = 8
# Trigger of the consumer run; the command-line consumer uses one minute.
LIVE_TRIGGER = "1 second"
OUTBOX_TABLE = "outbox"
# Each slice of the live history run updates the summary tables.
HISTORY_SLICES = 2
# Records from this moment on are replayed by default.
REPLAY_START = datetime(2024, 4, 1, tzinfo=timezone.utc)


def _archive(data_dir: str) -> str:
    return table_path(data_dir, OBSERVATION_MESSAGES)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OBSERVATION_MESSAGES)


def consume_archive(
    spark: SparkSession,
    archive: str,
    warehouse: Warehouse,
    flat=True,
    windowed=True,
    with_readings=False,
):
    """Run the consumer over everything in ``archive`` and stop."""
    queries = []
    if flat:
        queries.append(consumer.start_flat_tables(archived_records(spark, archive), warehouse, None))
    if windowed:
        queries.append(
            consumer.start_window_tables(
                archived_records(spark, archive),
                warehouse,
                None,
                state_partitions=spark.sparkContext.defaultParallelism,
                with_readings=with_readings,
            )
        )
    consumer.run_until_done(queries)


def replay_in_slices(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse,
    flat=True,
    windowed=True,
    with_readings=False,
    slices=None,
):
    """Replay the archive in offset slices, one trigger and restart per slice."""
    landing = warehouse.path("_landing")
    replay_archive(
        spark,
        _records(spark, data_dir),
        landing,
        slices or REPLAY_SLICES,
        lambda path: consume_archive(spark, path, warehouse, flat, windowed, with_readings),
    )


def _stream_flat(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.for_run(spark, "live")
    consume_archive(spark, _archive(data_dir), warehouse, flat=True, windowed=False)
    return warehouse


def _stream_windows(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.for_run(spark, "windows")
    consume_archive(spark, _archive(data_dir), warehouse, flat=False, windowed=True)
    return warehouse


def parse_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic from its earliest record, decode every payload and
    append the 33 flattened fields to the raw table; returns the raw table."""
    return _stream_flat(spark, data_dir).read(consumer.RAW_TABLE).select(*OBSERVATION_COLUMNS)


def trim_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed table the same stream writes: raw rows without the
    condition icon and code."""
    return _stream_flat(spark, data_dir).read(consumer.PROCESSED_TABLE).select(*PROCESSED_COLUMNS)


def unparsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine list the stream writes next to the flat tables."""
    return (
        _stream_flat(spark, data_dir)
        .read(consumer.UNPARSED_TABLE)
        .select("topic", "partition", "offset", "reason")
    )


def _latest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return consumer.read_latest_windows(_stream_windows(spark, data_dir))


def sliding_avg_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per location and sliding window, from the stream."""
    return consumer.read_latest_measure(_stream_windows(spark, data_dir), "avg_temp_c")


def sliding_max_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum wind speed per location and sliding window, from the stream."""
    return consumer.read_latest_measure(_stream_windows(spark, data_dir), "max_wind_kph")


def sliding_total_precip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total precipitation per location and sliding window, from the stream."""
    return consumer.read_latest_measure(_stream_windows(spark, data_dir), "total_precip_mm")


def sliding_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three window measures per location and window from one stream read."""
    return _latest_windows(spark, data_dir).drop("batch_id")


def latest_window_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest stored revision of each location-window, with its batch id."""
    return _latest_windows(spark, data_dir)


def window_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every revision the window tables receive when the topic is replayed in
    offset slices, one trigger per slice."""
    warehouse = Warehouse.for_run(spark, "revisions")
    replay_in_slices(spark, data_dir, warehouse, flat=False)
    return consumer.read_all_revisions(warehouse)


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window results of a sliced replay next to the results over every reading.

    Readings that arrive after the watermark has passed some of their windows
    are dropped from those windows only and still counted in the open ones.
    One row per location-window holding a timed reading: the streamed
    measures and reading count (NULL and 0 when every reading of the window
    arrived late), the same over all readings, the readings the window lost
    to lateness, and whether it lost any."""
    warehouse = Warehouse.for_run(spark, "late")
    replay_in_slices(
        spark, data_dir, warehouse, flat=False, with_readings=True, slices=LATE_DATA_SLICES
    )
    streamed = consumer.read_latest_windows(warehouse, with_readings=True)
    complete = windows.sliding_window_summary(
        trim(decode_observations(_records(spark, data_dir))), with_readings=True
    )
    measures = [*windows.MEASURE_COLUMNS, "readings"]

    def side(df, prefix, other):
        return df.select(
            "location_name",
            "window_start",
            "window_end",
            *[F.col(m).cast("double").alias(f"{prefix}_{m}") for m in measures],
            *[F.lit(None).cast("double").alias(f"{other}_{m}") for m in measures],
        )

    merged = (
        side(streamed, "streamed", "all_rows")
        .unionByName(side(complete, "all_rows", "streamed"))
        .groupBy("location_name", "window_start")
        .agg(
            F.max("window_end").alias("window_end"),
            *[F.max(f"{p}_{m}").alias(f"{p}_{m}") for p in ("streamed", "all_rows") for m in measures],
        )
    )
    streamed_readings = F.coalesce(F.col("streamed_readings"), F.lit(0.0)).cast("bigint")
    all_readings = F.col("all_rows_readings").cast("bigint")
    return merged.select(
        "location_name",
        "window_start",
        "window_end",
        *[f"streamed_{m}" for m in windows.MEASURE_COLUMNS],
        streamed_readings.alias("streamed_readings"),
        *[f"all_rows_{m}" for m in windows.MEASURE_COLUMNS],
        all_readings.alias("all_readings"),
        (all_readings - streamed_readings).alias("late_readings"),
        (all_readings > streamed_readings).alias("changed_by_late_data"),
    )


def stream_restart_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop and restart the flat-table stream after every offset slice, then
    return the raw table: every record exactly once."""
    warehouse = Warehouse.for_run(spark, "restart")
    replay_in_slices(spark, data_dir, warehouse, windowed=False)
    return warehouse.read(consumer.RAW_TABLE).select(*OBSERVATION_COLUMNS)


def live_stream_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer (flat tables and the three window tables together, on a
    processing-time trigger) until everything in the topic has been processed,
    then stop it; report the rows stored per table."""
    warehouse = Warehouse.for_run(spark, "consumer")
    queries = consumer.start_consumer(
        archived_records(spark, _archive(data_dir)),
        warehouse,
        trigger=LIVE_TRIGGER,
        state_partitions=spark.sparkContext.defaultParallelism,
    )
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    tables = [consumer.RAW_TABLE, consumer.PROCESSED_TABLE, consumer.UNPARSED_TABLE]
    return table_counts(warehouse, tables + list(consumer.WINDOW_TABLES.values()))


def window_backfill_into(warehouse: Warehouse, processed: DataFrame) -> None:
    """Rebuild the three window tables in one batch from processed observations,
    replacing their contents: every reading counts (no watermark) and each
    window gets one revision, tagged batch 0."""
    # Computed once and stored; each table write then reads the stored summary.
    summary = cut_lineage(windows.sliding_window_summary(processed))
    for measure, table in consumer.WINDOW_TABLES.items():
        rows = summary.select("location_name", measure, "window_start", "window_end")
        warehouse.overwrite(rows.withColumn("batch_id", F.lit(0).cast("bigint")), table, ("batch_id",))


def window_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the window tables from all processed observations at once and
    return what they hold."""
    warehouse = Warehouse.for_run(spark, "backfill")
    window_backfill_into(warehouse, trim(decode_observations(_records(spark, data_dir))))
    return consumer.read_latest_windows(warehouse).drop("batch_id")


def repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live readings delivered in more than one message."""
    return find_repeated_readings(decode_observations(_records(spark, data_dir)))


def encode_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn decoded observations back into UUID-keyed JSON messages, write them
    for a message sink and return what was written."""
    warehouse = Warehouse.for_run(spark, "outbox")
    messages = encode_messages(decode_observations(_records(spark, data_dir)))
    warehouse.overwrite(messages, OUTBOX_TABLE)
    return warehouse.read(OUTBOX_TABLE)


def live_temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every timed live reading next to what its city's history has for that
    month and hour; returns the table the stream appends to."""
    warehouse = Warehouse.for_run(spark, "anomaly")
    query = anomalies.start_anomaly_table(
        archived_records(spark, _archive(data_dir)),
        read_table(spark, data_dir, HOURLY_WEATHER),
        read_table(spark, data_dir, CITY_SOURCES),
        warehouse,
    )
    consumer.run_until_done([query])
    return warehouse.read(anomalies.ANOMALY_TABLE).select(*anomalies.ANOMALY_COLUMNS)


def corrected_live_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window measures in which each reading counts once, however often and
    however late it was delivered; the topic arrives in several micro-batches."""
    warehouse = Warehouse.for_run(spark, "corrected")
    replay_archive(
        spark,
        _records(spark, data_dir),
        warehouse.path("_landing"),
        REPLAY_SLICES,
        lambda path: consumer.run_until_done(
            [corrections.start_corrected_windows(archived_records(spark, path), warehouse)]
        ),
    )
    return corrections.read_corrected_windows(warehouse)


def live_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry the topic into the stored hourly history and its summary tables;
    returns the hours that the fact table gains."""
    releases = Releases(Warehouse.for_run(spark, "live-history"))
    build_history(releases, read_table(spark, data_dir, HOURLY_WEATHER))
    sources = read_table(spark, data_dir, CITY_SOURCES)
    replay_archive(
        spark,
        _records(spark, data_dir),
        releases.warehouse.path("_landing"),
        HISTORY_SLICES,
        lambda path: consumer.run_until_done(
            [live_history.start_live_history(archived_records(spark, path), sources, releases)]
        ),
    )
    return live_history.read_live_hours(releases)


def replay_from_time(spark: SparkSession, data_dir: str, start: datetime = REPLAY_START) -> DataFrame:
    """Store the topic's observations, then read the topic again from the first
    record at or after ``start`` of each partition, as after a consumer fault;
    returns the repaired table."""
    warehouse = Warehouse.for_run(spark, "repair")
    archive = _archive(data_dir)
    consumer.run_until_done([repair.start_records_table(archived_records(spark, archive), warehouse)])
    offsets = repair.starting_offsets(_records(spark, data_dir), start)
    consumer.run_until_done([repair.start_replay(archived_records(spark, archive), offsets, warehouse)])
    return repair.read_records(warehouse).select(
        "topic", "partition", "offset", "replayed", "location_name", "last_updated", "temp_c"
    )


def compact_live_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer over the topic in several micro-batches, compact its
    tables, and return the windows with their revisions before and after."""
    warehouse = Warehouse.for_run(spark, "compact")
    replay_in_time_order(
        _records(spark, data_dir),
        warehouse.path("_landing"),
        REPLAY_SLICES,
        lambda path: consume_archive(spark, path, warehouse),
    )
    key, table = ["location_name", "window_start"], consumer.WINDOW_TABLES["avg_temp_c"]

    def revisions(name: str) -> DataFrame:
        counts = warehouse.read(table).groupBy(*key).agg(F.count(F.lit(1)).alias(name))
        return counts.toDF("_location", "_start", name)

    before = cut_lineage(revisions("revisions_before"))
    compaction.compact_live_tables(warehouse)
    windows_after = consumer.read_latest_windows(warehouse).drop("batch_id")
    for counts in (before, revisions("revisions_after")):
        same = F.col("location_name").eqNullSafe(F.col("_location")) & (F.col("window_start") == F.col("_start"))
        windows_after = windows_after.join(counts, same).drop("_location", "_start")
    return windows_after
