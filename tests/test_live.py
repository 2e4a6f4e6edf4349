"""Live observations: decoding, the stream consumer, windows and late data.

Stream jobs are compared with SQL run by DuckDB over the same archive; the
encoder is checked by an exact round trip, and watermark behaviour and crash
recovery on small streams the tests build."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from skyledger.operators import windows
from skyledger.operators.quality import REPEATED_READINGS_SQL
from skyledger.plans import live
from skyledger.plans.storage import Warehouse
from skyledger.schemas import OBSERVATION_COLUMNS, RECORD_SCHEMA
from skyledger.session import LIVE_CONF
from skyledger.sources import messages
from skyledger.sources.tables import read_table
from skyledger.streaming import consumer
from skyledger.streaming.replay import replay_archive
from tests.compare import assert_same_rows, duckdb_result, rows_of

CASES = [
    (live.parse_observations, messages.PARSE_OBSERVATIONS_SQL, None),
    (live.trim_observations, messages.TRIM_OBSERVATIONS_SQL, None),
    (live.stream_restart_replay, messages.PARSE_OBSERVATIONS_SQL, None),
    (live.unparsed_messages, windows.UNPARSED_MESSAGES_SQL, None),
    (live.repeated_readings, REPEATED_READINGS_SQL, None),
    (live.sliding_window_summary, windows.SLIDING_WINDOW_SUMMARY_SQL, None),
    (live.window_backfill, windows.SLIDING_WINDOW_SUMMARY_SQL, None),
    (live.latest_window_revision, windows.LATEST_WINDOW_REVISION_SQL, None),
    (
        live.sliding_avg_temp,
        windows.SLIDING_WINDOW_SUMMARY_SQL,
        ["location_name", "avg_temp_c", "window_start", "window_end"],
    ),
    (
        live.sliding_max_wind,
        windows.SLIDING_WINDOW_SUMMARY_SQL,
        ["location_name", "max_wind_kph", "window_start", "window_end"],
    ),
    (
        live.sliding_total_precip,
        windows.SLIDING_WINDOW_SUMMARY_SQL,
        ["location_name", "total_precip_mm", "window_start", "window_end"],
    ),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, columns, folder, sf001, odd_dir):
    data_dir = sf001 if folder == "sf0.01" else odd_dir
    actual = job(spark, data_dir)
    expected = duckdb_result(data_dir, sql)
    if columns is not None:
        actual, expected = actual.select(*columns), expected[columns]
    assert_same_rows(actual.toPandas(), expected)


def test_latest_revision_of_single_batch_is_batch_zero(spark, sf0001):
    ids = live.latest_window_revision(spark, sf0001).select("batch_id").distinct().collect()
    assert [r.batch_id for r in ids] == [0]


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def test_encode_then_decode_is_identity(spark, odd_dir):
    observations = messages.decode_observations(read_table(spark, odd_dir, "observation_messages"))
    encoded = messages.encode_observations(observations)
    keys = encoded.select("key").collect()
    assert all(len(k.key) == 36 and k.key.count("-") == 4 for k in keys)
    assert len({k.key for k in keys}) == len(keys)
    decoded = messages.decode_observations(encoded.select(F.col("value").cast("binary").alias("value")))
    kept = observations.where(~messages.all_fields_null())
    assert sorted(rows_of(decoded.toPandas()), key=_key) == sorted(rows_of(kept.toPandas()), key=_key)


def _record(offset, location, last_updated, precip=0.5):
    # Made-up observation for the test, not a real reading.
    payload = {
        "location": {"name": location},
        "current": {"last_updated": last_updated, "temp_c": 1.0, "wind_kph": 2.0, "precip_mm": precip},
    }
    return (
        f"k{offset}".encode(),
        json.dumps(payload).encode(),
        "weather_raw",
        0,
        offset,
        dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
        0,
    )


@pytest.mark.parametrize("state_store", ["default", "rocksdb"])
def test_late_rows_reach_only_open_windows(spark, state_store):
    """One location, one slice per micro-batch: the 11:20 reading arrives after
    the watermark passed 11:50 and updates only the windows starting at 11:00
    and 11:15; the 09:00 reading is too late for all of its windows."""
    batches = [["2024-01-16 10:00"], ["2024-01-16 12:00"], ["2024-01-16 12:01"], ["2024-01-16 11:20", "2024-01-16 09:00"]]
    rows, offset = [], 0
    for batch in batches:
        for stamp in batch:
            rows.append(_record(offset, "Vadelra", stamp))
            offset += 1
    records = spark.createDataFrame(rows, RECORD_SCHEMA)
    warehouse = Warehouse.for_run(spark, "test")
    landing = warehouse.path("_landing")
    bounds = iter([(0, 1), (1, 2), (2, 3), (3, 5)])

    def run(path):
        queries = [consumer.start_window_tables(messages.archived_records(spark, path), warehouse, None)]
        consumer.run_until_done(queries)

    key = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(key)
    if state_store == "rocksdb":
        spark.conf.set(key, LIVE_CONF[key])
    try:
        for low, high in bounds:
            part = records.where((F.col("offset") >= low) & (F.col("offset") < high))
            part.write.mode("append").parquet(landing)
            run(landing)
    finally:
        spark.conf.set(key, previous)
    revisions = consumer.read_all_revisions(warehouse)
    final = revisions.agg(F.max("batch_id")).first()[0]
    last = revisions.where(F.col("batch_id") == final).orderBy("window_start").collect()
    starts = [(r.window_start.strftime("%H:%M"), r.total_precip_mm) for r in last]
    assert starts == [("11:00", 0.5), ("11:15", 1.5)]


def test_replayed_batch_replaces_its_own_output(spark, sf0001):
    """A batch written but not committed (its commit marker lost) is replayed
    under the same id on restart and overwrites its earlier output."""
    warehouse = Warehouse.for_run(spark, "test")
    records = read_table(spark, sf0001, "observation_messages")

    def run(path):
        consumer.run_until_done([consumer.start_flat_tables(messages.archived_records(spark, path), warehouse, None)])

    replay_archive(spark, records, warehouse.path("_landing"), 3, run)
    folder = warehouse.checkpoint_path(consumer.FLAT_QUERY) + "/commits"
    last = max(int(os.path.basename(p)) for p in glob.glob(folder + "/[0-9]*"))
    # The test's own checkpoint: drop the last commit marker and its checksum,
    # as if the run had stopped after writing the batch but before recording it.
    for path in (f"{folder}/{last}", f"{folder}/.{last}.crc"):
        if os.path.exists(path):
            os.remove(path)
    run(warehouse.path("_landing"))
    stored = warehouse.read(consumer.RAW_TABLE).select(*OBSERVATION_COLUMNS)
    expected = messages.decode_observations(records)
    assert sorted(rows_of(stored.toPandas()), key=_key) == sorted(rows_of(expected.toPandas()), key=_key)


def test_window_revisions_end_in_latest_state(spark, sf0001):
    revisions = live.window_revisions(spark, sf0001)
    assert revisions.select("batch_id").distinct().count() > 1
    latest = (
        revisions.groupBy("location_name", "window_start")
        .agg(F.max("batch_id").alias("batch_id"))
        .count()
    )
    assert latest == revisions.select("location_name", "window_start").distinct().count()


def test_stream_late_data_counts_lost_readings(spark, sf001):
    result = live.stream_late_data(spark, sf001).toPandas()
    complete = duckdb_result(sf001, windows.SLIDING_WINDOW_SUMMARY_SQL)
    assert len(result) == len(complete)
    assert (result.late_readings >= 0).all()
    assert (result.changed_by_late_data == (result.late_readings > 0)).all()
    # Windows that lost nothing match the all-readings result.
    kept = result[~result.changed_by_late_data]
    for m in windows.MEASURE_COLUMNS:
        a, b = kept[f"streamed_{m}"], kept[f"all_rows_{m}"]
        both_null = a.isna() & b.isna()
        assert (both_null | ((a - b).abs() <= 1e-9 * (1 + b.abs()))).all()
    # Readings that arrive hours late miss windows the watermark has closed.
    assert result.late_readings.sum() > 0


def test_live_stream_run_counts(spark, sf0001):
    counts = {r.table_name: r.row_count for r in live.live_stream_run(spark, sf0001).collect()}
    n = read_table(spark, sf0001, "observation_messages").count()
    assert counts["raw"] == counts["processed"] == n
    assert counts["avg_temp"] == counts["max_wind"] == counts["total_prec"]


def test_archive_folder_with_trailing_slash(spark, sf0001):
    warehouse = Warehouse.for_run(spark, "test")
    folder = warehouse.path("archive")
    records = read_table(spark, sf0001, "observation_messages")
    records.write.parquet(folder)
    query = (
        messages.archived_records(spark, folder + "/")
        .writeStream.format("memory")
        .queryName("archive_folder_check")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert spark.table("archive_folder_check").count() == records.count()


def test_consumer_command_line_once(spark, sf0001, scratch):
    import subprocess
    import sys
    import tempfile

    root = tempfile.mkdtemp(prefix="live-", dir=scratch)
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = f"{sf0001}/observation_messages.parquet"
    done = subprocess.run(
        [sys.executable, "-m", "skyledger.streaming.consumer", "--warehouse", root,
         "--archive", archive, "--available-now"],
        cwd=repo, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    stored = Warehouse(spark, root)
    assert stored.read(consumer.RAW_TABLE).count() == read_table(spark, sf0001, "observation_messages").count()
    assert stored.read("avg_temp").count() > 0
