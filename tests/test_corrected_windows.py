"""Window measures that count every reading once, whatever its delivery."""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta, timezone

import duckdb
import pytest

from skyledger.plans import live
from skyledger.plans.storage import Warehouse
from skyledger.sources.messages import DECODED_OBSERVATIONS_SQL, archived_records
from skyledger.streaming import consumer, corrections


def run(spark, warehouse, landing, messages):
    """Deliver messages (location, minute, temperature, rain) as one micro-batch."""
    start, rows = datetime(2024, 5, 1, 23, 0), []
    for place, minute, temp, rain in messages:
        at = (start + timedelta(minutes=minute)).strftime("%Y-%m-%d %H:%M")
        value = {"location": {"name": place}, "current": {"last_updated": at, "temp_c": temp, "precip_mm": rain}}
        rows.append((None, json.dumps(value).encode(), "t", 0, len(rows), None, 0))
    schema = archived_records(spark, str(landing)).schema
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(landing))
    consumer.run_until_done([corrections.start_corrected_windows(archived_records(spark, str(landing)), warehouse)])


def test_late_and_repeated_readings(spark, tmp_path):
    warehouse, landing = Warehouse.for_run(spark, "test"), tmp_path / "landing"
    landing.mkdir()
    run(spark, warehouse, landing, [("A", 30, 10.0, 1.0), ("A", 30, 10.0, 1.0), (None, 30, None, None)])
    run(spark, warehouse, landing, [("A", 600, 20.0, 0.0), ("A", 30, 10.0, 1.0)])
    run(spark, warehouse, landing, [("A", 45, 14.0, 0.5), ("A", 65, 30.0, None)])  # ten hours late
    found = {(r.location_name, r.window_start): r for r in corrections.read_corrected_windows(warehouse).collect()}
    at = datetime(2024, 5, 1, 23, 15, tzinfo=timezone.utc).astimezone().replace(tzinfo=None)
    row = found["A", at]
    assert (row.readings, row.avg_temp_c, row.total_precip_mm) == (3, 18.0, 1.5)
    assert row.window_end - row.window_start == timedelta(hours=1)
    assert found[None, at].readings == 1 and found[None, at].avg_temp_c is None
    late = warehouse.read(corrections.LATE_READINGS).collect()
    assert sorted((r.batch_id, r.temp_c) for r in late) == [(2, 14.0), (2, 30.0)]
    assert len({r.batch_id for r in warehouse.read(corrections.CORRECTED_WINDOWS).collect()}) == 3


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_replay_equals_a_count_over_all_readings(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW observation_messages AS SELECT * FROM '{data_dir}/observation_messages.parquet'")
    expected = con.execute(f"""
        WITH readings AS (
            SELECT location_name, try_strptime(last_updated, '%Y-%m-%d %H:%M') AS t,
                   max(temp_c) AS temp, max(wind_kph) AS wind, max(precip_mm) AS rain
            FROM ({DECODED_OBSERVATIONS_SQL}) WHERE regexp_full_match(last_updated, '\\d{{4}}-\\d\\d-\\d\\d \\d\\d:\\d\\d')
            GROUP BY 1, 2
        )
        SELECT location_name, time_bucket(INTERVAL 15 MINUTE, t) - INTERVAL 15 MINUTE * step AS start,
               count(*), avg(temp), max(wind), sum(rain)
        FROM readings, range(4) AS steps(step) WHERE t IS NOT NULL GROUP BY 1, 2
    """).fetchall()
    rows = live.corrected_live_windows(spark, data_dir).selectExpr(
        "location_name", "CAST(window_start AS timestamp_ntz)", "readings", "avg_temp_c", "max_wind_kph", "total_precip_mm"
    ).collect()
    assert len(rows) == len(expected)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in rows}
    for place, start, *values in expected:
        for a, b in zip(got[place, start], values):
            assert (a is None) == (b is None) and (a is None or math.isclose(a, b, abs_tol=1e-9)), (place, start)
