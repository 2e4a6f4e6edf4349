"""Reports, catalog tables, compaction and anomalies over stored tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyledger.plans import live, stored_reports
from skyledger.plans.ingest import grow_history
from skyledger.plans.storage import Warehouse
from skyledger.sources.messages import decode_observations
from skyledger.sources.tables import read_table
from skyledger.streaming import anomalies, compaction, consumer
from tests.compare import assert_same_rows


def test_stored_tables_answer_reports_and_sql(spark, odd_dir):
    warehouse = Warehouse.for_run(spark, "test")
    grow_history(warehouse, odd_dir)
    # Another session would open the same folder knowing nothing of its tables.
    found = stored_reports.stored_reports(Warehouse(spark, warehouse.root))
    top = "rank() OVER (PARTITION BY city ORDER BY total_precipitation_mm DESC NULLS LAST) = 1"
    warehouse.register_tables(stored_reports.STORED_TABLES, "climate_test")
    stored = spark.sql(f"SELECT city, year, total_precipitation_mm, {top} AS wettest FROM climate_test.cloudy_season")
    assert_same_rows(found["wettest_year"].toPandas(), stored.where("wettest").drop("wettest").toPandas())
    assert spark.sql("SELECT count(*) FROM climate_test.data").first()[0] == warehouse.row_count("data") > 0


def test_batch_run_reports_every_measure(spark, odd_dir):
    rows = stored_reports.report_batch_run(spark, odd_dir).cache()
    assert rows.columns == ["report", "city", "period", "measure", "value"]
    assert rows.select("report").distinct().count() == 11
    sizes = {r.report: r.n for r in rows.groupBy("report").agg(F.max(F.length("period")).alias("n")).collect()}
    assert (sizes["peak_wind_hours"], sizes["windiest_winter_days"], sizes["hottest_months"]) == (16, 10, 7)
    assert sizes["wettest_year"] == 4 and sizes["sunniest_cities"] is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_compaction_keeps_what_readers_see(spark, folder, sf0001, odd_dir):
    data_dir = sf0001 if folder == "sf0.001" else odd_dir
    rows = live.compact_live_tables(spark, data_dir).cache()
    windows = rows.drop("revisions_before", "revisions_after")
    assert_same_rows(windows.toPandas(), live.window_backfill(spark, data_dir).toPandas())
    assert rows.where("revisions_after != 1 OR revisions_before < 1").isEmpty()
    assert not rows.where("revisions_before > 1").isEmpty()


def test_consumer_goes_on_after_compaction(spark, sf0001):
    warehouse = Warehouse.for_run(spark, "test")
    records = read_table(spark, sf0001, "observation_messages")
    landing = warehouse.path("_landing")
    for part in ("offset % 2 = 0", "offset % 2 = 1"):
        records.where(part).write.mode("append").parquet(landing)
        live.consume_archive(spark, landing, warehouse)
        before = {t: warehouse.row_count(t) for t in ("raw", "processed", "unparsed")}
        latest = consumer.read_latest_windows(warehouse).drop("batch_id").toPandas()
        for _ in range(2):
            compaction.compact_live_tables(warehouse)
            assert {t: warehouse.row_count(t) for t in before} == before
            assert warehouse.read("raw").select("batch_id").distinct().count() == 1
            assert_same_rows(consumer.read_latest_windows(warehouse).drop("batch_id").toPandas(), latest)
    assert warehouse.row_count("raw") == records.count()


def test_compaction_of_a_clean_topic_in_a_new_process(spark, sf0001):
    """Nothing is in quarantine, and the tables are known by their folder alone."""
    warehouse = Warehouse.for_run(spark, "test")
    records = read_table(spark, sf0001, "observation_messages")
    timed = decode_observations(records, ("partition", "offset")).where("last_updated LIKE '2024-__-__ __:__'")
    landing = warehouse.path("_landing")
    records.join(timed.select("partition", "offset"), ["partition", "offset"]).select(records.columns).write.parquet(landing)
    live.consume_archive(spark, landing, warehouse)
    n_rows = warehouse.row_count("raw")
    compaction.compact_live_tables(Warehouse(spark, warehouse.root))
    raw = Warehouse(spark, warehouse.root).read("raw")
    assert raw.count() == n_rows > 0 and {r.batch_id for r in raw.collect()} == {compaction.COMPACTED_BATCH}


def test_readings_meet_their_citys_normals(spark):
    # Towns, codes and temperatures are made up for the test.
    sources = spark.createDataFrame(
        [("Žadra_001.csv", "ZAD"), ("Žadra_002.csv", "ZAA"), ("Orlo.csv", "ORL")], "file_name string, city string"
    )
    hours = [("ZAA", dt.datetime(y, 1, 5, 14), t) for y, t in ((2001, 1.0), (2002, 3.0), (2002, None))]
    facts = spark.createDataFrame(hours + [("ZAA", None, 9.0)], "city string, time timestamp_ntz, temperature_2m_C double")
    readings = [
        (" zadra ", "2024-01-31 14:15", 5.0),
        ("Žadra", "2024-01-31 15:15", 5.0),
        ("ORLO", "2024-01-31 14:15", None),
        ("Nowhere", "2024-01-31 14:15", 1.0),
        ("Orlo", "31.01.2024 14:15", 1.0),
        (None, "2024-01-31 14:15", 1.0),
    ]
    frame = spark.createDataFrame(readings, "location_name string, last_updated string, temp_c double")
    found = anomalies.with_anomaly(frame, anomalies.cities_by_place(sources), anomalies.hourly_normals(facts))
    got = {(r.location_name, r.last_updated[11:13]): tuple(r)[3:] for r in found.collect()}
    assert got == {
        (" zadra ", "14"): ("ZAA", 2.0, 3.0),
        ("Žadra", "15"): ("ZAA", None, None),
        ("ORLO", "14"): ("ORL", None, None),
        ("Nowhere", "14"): (None, None, None),
    }


def test_anomaly_stream_keeps_every_timed_reading(spark, sf0001):
    rows = live.live_temperature_anomaly(spark, sf0001).cache()
    timed = live.trim_observations(spark, sf0001).where(
        r"location_name IS NOT NULL AND last_updated RLIKE '^\\d{4}-\\d\\d-\\d\\d \\d\\d:\\d\\d$'"
    )
    assert rows.count() == timed.count()
    assert not rows.where("city IS NOT NULL").isEmpty()
