"""The live consumer: topic records into flat tables and window revision tables.

Two streaming queries share the source:

* the flat query decodes each micro-batch once and writes the raw
  observations (33 fields), the processed observations (31 fields) and the
  quarantine list of records that cannot feed the windows;
* the window query keeps one stateful aggregation holding all three window
  measures and appends each micro-batch's changed windows (update mode) to
  the three window tables.

Every table is partitioned by ``batch_id`` and each micro-batch replaces
only its own partition (dynamic partition overwrite).  ``foreachBatch`` is
at-least-once: after a failure between writing and committing, Spark replays
the batch with the same id, and the replay overwrites what it wrote before
instead of doubling it.  Source offsets and aggregation state live in the
checkpoint, so a restart resumes after the last committed batch.  The number
of state partitions (``spark.sql.shuffle.partitions``) is fixed when a
checkpoint is first created; size it for the expected open windows.

Run ``python -m skyledger.streaming.consumer --help`` for the command line.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.windows import (
    MEASURE_COLUMNS,
    WATERMARK_DELAY,
    latest_revisions,
    quarantine,
    revision_rows,
    sliding_window_summary,
)
from skyledger.plans.storage import Warehouse
from skyledger.schemas import OBSERVATION_COLUMNS, OBSERVATION_LEAVES, PROCESSED_COLUMNS
from skyledger.sources.messages import (
    RECORD_ID_COLUMNS,
    decode_observations,
    trim_observations,
)

RAW_TABLE = "raw"
PROCESSED_TABLE = "processed"
UNPARSED_TABLE = "unparsed"

# Window table of each measure.
WINDOW_TABLES = {
    "avg_temp_c": "avg_temp",
    "max_wind_kph": "max_wind",
    "total_precip_mm": "total_prec",
}

# Optional table of how many readings each window revision holds.
READINGS_TABLE = "window_readings"

FLAT_QUERY = "flat_tables"
WINDOW_QUERY = "window_tables"
DEFAULT_TRIGGER = "1 minute"
BATCH_PARTITIONING = ("batch_id",)


def live_schemas() -> dict[str, str]:
    """The schema of every table the consumer writes.  A table without rows has
    no file to read one from, such as the quarantine list of a clean topic."""
    flat = {name: f"{name} {kind.simpleString()}" for _, name, kind in OBSERVATION_LEAVES}
    fields = {
        RAW_TABLE: [flat[name] for name in OBSERVATION_COLUMNS],
        PROCESSED_TABLE: [flat[name] for name in PROCESSED_COLUMNS],
        UNPARSED_TABLE: ["topic string", "partition int", "offset bigint", "reason string"],
    }
    for measure, table in WINDOW_TABLES.items():
        fields[table] = ["location_name string", f"{measure} double", "window_start timestamp", "window_end timestamp"]
    return {table: ", ".join([*columns, "batch_id bigint"]) for table, columns in fields.items()}


def tag_batch(df: DataFrame, batch_id: int) -> DataFrame:
    """Rows marked with the micro-batch that writes them."""
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def write_flat_batch(warehouse: Warehouse, decoded: DataFrame, batch_id: int) -> None:
    """Write one decoded micro-batch to the raw, processed and quarantine tables."""
    decoded.persist()
    try:
        raw = decoded.select(*OBSERVATION_COLUMNS)
        warehouse.replace_partitions(tag_batch(raw, batch_id), RAW_TABLE, BATCH_PARTITIONING)
        processed = trim_observations(raw)
        warehouse.replace_partitions(tag_batch(processed, batch_id), PROCESSED_TABLE, BATCH_PARTITIONING)
        warehouse.replace_partitions(
            tag_batch(quarantine(decoded), batch_id), UNPARSED_TABLE, BATCH_PARTITIONING
        )
    finally:
        decoded.unpersist()


def write_window_batch(warehouse: Warehouse, changed: DataFrame, batch_id: int) -> None:
    """Append one micro-batch's changed windows to the three window tables
    (and to the readings table when the counts are computed)."""
    changed.persist()
    tables = dict(WINDOW_TABLES)
    if "readings" in changed.columns:
        tables["readings"] = READINGS_TABLE
    try:
        for measure, table in tables.items():
            revision = changed.select("location_name", measure, "window_start", "window_end")
            warehouse.replace_partitions(tag_batch(revision, batch_id), table, BATCH_PARTITIONING)
    finally:
        changed.unpersist()


def start_stream(stream: DataFrame, name: str, warehouse: Warehouse, write, trigger, mode: str):
    """Start ``write(warehouse, batch, batch_id)`` for every micro-batch."""
    writer = (
        stream.writeStream.queryName(f"{name}_{warehouse.root.rsplit('/', 1)[-1]}")
        .outputMode(mode)
        .option("checkpointLocation", warehouse.checkpoint_path(name))
        .foreachBatch(lambda batch, batch_id: write(warehouse, batch, batch_id))
    )
    if trigger is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def start_flat_tables(
    records: DataFrame, warehouse: Warehouse, trigger: str | None = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Start the flat-table query over a stream of topic records.

    ``trigger=None`` processes what is available now and stops."""
    decoded = decode_observations(records, keep=RECORD_ID_COLUMNS)
    return start_stream(decoded, FLAT_QUERY, warehouse, write_flat_batch, trigger, "append")


def start_window_tables(
    records: DataFrame,
    warehouse: Warehouse,
    trigger: str | None = DEFAULT_TRIGGER,
    watermark: str = WATERMARK_DELAY,
    state_partitions: int | None = None,
    with_readings: bool = False,
) -> StreamingQuery:
    """Start the sliding-window query over a stream of topic records.

    ``state_partitions`` fixes how many partitions hold the window state when
    the checkpoint is first created (later restarts keep that number); by
    default the session's shuffle partition count is used.  ``with_readings``
    also keeps each window's reading count in its own table."""
    observations = trim_observations(decode_observations(records))
    windows = sliding_window_summary(observations, watermark=watermark, with_readings=with_readings)
    spark = records.sparkSession
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    if state_partitions:
        spark.conf.set(key, str(state_partitions))
    try:
        return start_stream(windows, WINDOW_QUERY, warehouse, write_window_batch, trigger, "update")
    finally:
        spark.conf.set(key, previous)


def start_consumer(
    records: DataFrame,
    warehouse: Warehouse,
    trigger: str | None = DEFAULT_TRIGGER,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Start the flat-table and window queries together on one source."""
    return [
        start_flat_tables(records, warehouse, trigger),
        start_window_tables(records, warehouse, trigger, state_partitions=state_partitions),
    ]


def run_until_done(queries: list[StreamingQuery]) -> None:
    """Wait for every query; re-raise the first failure."""
    for query in queries:
        query.awaitTermination()


def window_revision_tables(warehouse: Warehouse, with_readings: bool = False) -> dict[str, DataFrame]:
    """The stored window tables, by measure column."""
    tables = dict(WINDOW_TABLES)
    if with_readings:
        tables["readings"] = READINGS_TABLE
    return {
        measure: warehouse.read(table).withColumn("batch_id", F.col("batch_id").cast("bigint"))
        for measure, table in tables.items()
    }


def read_latest_windows(warehouse: Warehouse, with_readings: bool = False) -> DataFrame:
    """The latest revision of every location-window, the three measures joined."""
    latest = latest_revisions(window_revision_tables(warehouse, with_readings))
    return latest.select(
        "location_name",
        "window_start",
        "window_end",
        *MEASURE_COLUMNS,
        *(["readings"] if with_readings else []),
        "batch_id",
    )


def read_latest_measure(warehouse: Warehouse, measure: str) -> DataFrame:
    """The latest revisions of one measure, from its own table alone."""
    table = warehouse.read(WINDOW_TABLES[measure]).withColumn("batch_id", F.col("batch_id").cast("bigint"))
    return latest_revisions({measure: table}).select("location_name", measure, "window_start", "window_end")


def read_all_revisions(warehouse: Warehouse) -> DataFrame:
    """Every stored revision row, the three measures of a micro-batch side by side."""
    rows = revision_rows(window_revision_tables(warehouse))
    return rows.select("location_name", "window_start", "window_end", *MEASURE_COLUMNS, "batch_id")


def main(argv: list[str] | None = None) -> None:
    """Run the consumer until it is stopped, or once over what has arrived."""
    from skyledger.session import LIVE_CONF, build_session
    from skyledger.sources.messages import archived_records, broker_records

    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--warehouse", required=True, help="folder of the output tables")
    parser.add_argument("--archive", help="Parquet topic archive to follow")
    parser.add_argument("--bootstrap-servers", help="Kafka brokers, host:port,...")
    parser.add_argument("--topic", default="raw")
    parser.add_argument("--trigger", default=DEFAULT_TRIGGER)
    parser.add_argument("--state-partitions", type=int, help="partitions of the window state")
    parser.add_argument(
        "--available-now",
        action="store_true",
        help="process what has arrived, then exit (for scheduled runs)",
    )
    args = parser.parse_args(argv)
    spark = build_session("skyledger-live", **LIVE_CONF)
    if args.archive:
        records = archived_records(spark, args.archive)
    else:
        records = broker_records(spark, args.bootstrap_servers, args.topic)
    trigger = None if args.available_now else args.trigger
    queries = start_consumer(records, Warehouse(spark, args.warehouse), trigger, args.state_partitions)
    if args.available_now:
        run_until_done(queries)
        return
    spark.streams.awaitAnyTermination()
    for query in queries:
        query.stop()


if __name__ == "__main__":
    main()


__all__ = [
    "PROCESSED_TABLE",
    "RAW_TABLE",
    "UNPARSED_TABLE",
    "WINDOW_TABLES",
    "read_all_revisions",
    "read_latest_measure",
    "read_latest_windows",
    "run_until_done",
    "start_consumer",
    "start_flat_tables",
    "start_stream",
    "start_window_tables",
    "tag_batch",
    "write_flat_batch",
    "write_window_batch",
]
