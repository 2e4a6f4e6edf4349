"""Stored observations repaired by reading the topic again."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest

from skyledger.plans import live
from skyledger.plans.storage import Warehouse
from skyledger.sources.messages import archived_records, decode_observations
from skyledger.sources.tables import read_table
from skyledger.streaming import consumer, repair

NOON = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)


def record(partition, offset, hour, temp):
    """A made-up topic record; ``temp`` may be text that is no message."""
    value = temp if isinstance(temp, str) else json.dumps({"location": {"name": "A"}, "current": {"temp_c": temp}})
    return None, value.encode(), "t", partition, offset, NOON + timedelta(hours=hour), 0


def deliver(spark, folder, rows):
    schema = archived_records(spark, str(folder)).schema
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(folder))


def stored(warehouse):
    rows = repair.read_records(warehouse).collect()
    found = {(r.partition, r.offset): (r.replayed, r.temp_c) for r in rows}
    assert len(found) == len(rows)
    return found


def test_replay_resumes_and_repeats(spark, tmp_path):
    warehouse, faulty, topic = Warehouse.for_run(spark, "test"), tmp_path / "faulty", tmp_path / "topic"
    faulty.mkdir(), topic.mkdir()
    # Offsets have gaps; offset 7 is older than the start but follows it; partition 1 ends before it.
    hours = {(0, 1): -2, (0, 4): -1, (0, 5): 0, (0, 7): -1, (0, 9): 3, (1, 0): -5, (1, 8): -1, (2, 3): 4}
    deliver(spark, faulty, [record(*place, hour, -99.0) for place, hour in hours.items()])
    consumer.run_until_done([repair.start_records_table(archived_records(spark, str(faulty)), warehouse)])
    offsets = repair.starting_offsets(spark.read.parquet(str(faulty)), NOON)
    assert {tuple(r) for r in offsets.collect()} == {("t", 0, 5), ("t", 2, 3)}

    def replay(number=1):
        consumer.run_until_done([repair.start_replay(archived_records(spark, str(topic)), offsets, warehouse, number)])
        return stored(warehouse)

    deliver(spark, topic, [record(0, offset, 0, float(offset)) for offset in (1, 4, 5)] + [record(1, 8, 0, 8.0)])
    expected = {place: (False, -99.0) for place in hours} | {(0, 5): (True, 5.0)}
    assert replay() == expected
    deliver(spark, topic, [record(0, 7, 0, 7.0), record(0, 9, 0, "no message"), record(2, 3, 0, 3.0)])
    expected |= {(0, 7): (True, 7.0), (0, 9): (True, None), (2, 3): (True, 3.0)}
    assert replay() == expected
    assert replay() == expected
    assert replay(2) == expected


def test_no_record_after_the_start(spark, sf0001):
    rows = live.replay_from_time(spark, sf0001, datetime(2100, 1, 1, tzinfo=timezone.utc))
    assert rows.where("replayed").isEmpty()
    assert rows.count() == read_table(spark, sf0001, "observation_messages").count()


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_equal_to_decoding_every_record(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    records = read_table(spark, data_dir, "observation_messages")
    kept = ("topic", "partition", "offset")
    firsts = {}
    for r in records.select(*kept, "timestamp").collect():
        if r.timestamp.astimezone(timezone.utc) >= live.REPLAY_START:
            firsts[r.topic, r.partition] = min(r.offset, firsts.get((r.topic, r.partition), r.offset))
    expected = {
        (*r[:3], r.offset >= firsts.get((r.topic, r.partition), r.offset + 1), r.location_name, r.last_updated, r.temp_c)
        for r in decode_observations(records, kept).collect()
    }
    rows = [tuple(r) for r in live.replay_from_time(spark, data_dir).collect()]
    assert len(rows) == len(expected) and set(rows) == expected
