"""Damaged or oddly typed messages, and CSV exports that share a file name."""

from __future__ import annotations

import json

from skyledger.operators.forecast import forecast_backtest
from skyledger.plans.storage import Warehouse
from skyledger.schemas import FACT_COLUMNS, FACT_SCHEMA
from skyledger.sources.csv_exports import parse_exports, read_export_files
from skyledger.sources.messages import decode_observations

# A made-up payload with one field of each JSON type.
PAYLOAD = {"location": {"name": "Ša", "lat": 1.5}, "current": {"temp_c": 2.5, "condition": {"text": "Sun", "code": 7}}}


def decoded(spark, payloads):
    rows = [(i, bytearray(p.encode())) for i, p in enumerate(payloads)]
    frame = spark.createDataFrame(rows, "offset bigint, value binary")
    return [r.asDict() for r in sorted(decode_observations(frame, keep=("offset",)).collect())]


def test_payload_cut_anywhere_is_all_null(spark):
    text = json.dumps(PAYLOAD, ensure_ascii=False)
    for row in decoded(spark, [text[:n] for n in range(len(text))]):
        assert all(v is None for k, v in row.items() if k != "offset"), row


def test_text_after_the_object_is_all_null(spark):
    text = json.dumps(PAYLOAD)
    for row in decoded(spark, [text + tail for tail in (" x", "}", "]", ",{}", "],[", text, ",{}],{}")]):
        assert all(v is None for k, v in row.items() if k != "offset"), row
    assert decoded(spark, [f" {text}\n"])[0]["temp_c"] == 2.5


def test_number_beyond_its_type_and_repeated_field(spark):
    texts = ['{"location":{"lat":-3e400,"name":"x"}}', '{"location":{"name":"x","name":"y"}}']
    assert [(r["lat"], r["location_name"]) for r in decoded(spark, texts)] == [(None, "x"), (None, "y")]


def test_field_of_another_type_is_null_alone(spark):
    texts = []
    for value in ("5", '{"a":1}', "true", "null"):
        texts.append('{"location":{"name":%s,"lat":1.5},"current":{"temp_c":2.5}}' % value)
    for value in ('"NaN"', '"Infinity"', '"2.5"', "[1]"):
        texts.append('{"location":{"name":"x","lat":%s},"current":{"temp_c":2.5}}' % value)
    for i, row in enumerate(decoded(spark, texts)):
        filled = {v for k, v in row.items() if k != "offset" and v is not None}
        assert filled == ({1.5, 2.5} if i < 4 else {"x", 2.5}), texts[i]


def test_only_plain_decimals_are_numbers(spark):
    texts = ["378.", "-.5", "+2", " 7 ", "1.5d", "2f", "0x1p3", "NaN", "Infinity", "1.2.3", "-", ""]
    lines = [("a.csv", 1, "time,temperature_2m (°C),is_day ()")]
    lines += [("a.csv", i + 2, f"2024-01-01T{i:02d}:00,{text},{text}") for i, text in enumerate(texts)]
    frame = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    cities = spark.createDataFrame([("a.csv", "AAA")], "file_name string, city string")
    rows = parse_exports(frame, cities).orderBy("time").collect()
    assert [r.temperature_2m_C for r in rows] == [378.0, -0.5, 2.0, 7.0] + [None] * 8
    assert [r.is_day for r in rows][2:] == [2, 7] + [None] * 8


def test_exports_of_one_name_in_two_folders(spark, tmp_path):
    for year in ("2023", "2024"):
        (tmp_path / year).mkdir()
        header = "time,temperature_2m (°C)\n"
        lines = header + f"{year}-01-01T00:00,1.5\n" + header + f"{year}-01-01T01:00,2.5\n"
        (tmp_path / year / "a b.csv").write_text(lines)
    cities = spark.createDataFrame([("a b.csv", "AAA")], "file_name string, city string")
    lines = read_export_files(spark, [f"{tmp_path}/2023", f"{tmp_path}/2024"])
    rows = parse_exports(lines, cities).select("time", "city", "temperature_2m_C").collect()
    assert len(rows) == 4 and {r.city for r in rows} == {"AAA"}


def test_overwrite_replaces_all_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for part in (1, 2):
            warehouse.overwrite(spark.range(2).selectExpr("id", f"{part} AS part"), "t", ("part",))
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r.part for r in warehouse.read("t").collect()] == [2, 2]
    warehouse.replace_partitions(spark.range(0).selectExpr("id", "1 AS part"), "none", ("part",))
    assert warehouse.read("none").count() == 0


def test_backtest_keeps_a_city_with_a_short_record(spark):
    import datetime as dt

    rows = [("AAA", dt.datetime(2020, 1, 1) + dt.timedelta(hours=h), 5.0) for h in range(72)]
    full = [tuple({"city": c, "time": t, "temperature_2m_C": v}.get(n) for n in FACT_COLUMNS) for c, t, v in rows]
    [row] = forecast_backtest(spark.createDataFrame(full, FACT_SCHEMA)).collect()
    assert row.city == "AAA" and row.mae is None
