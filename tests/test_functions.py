"""Column functions against plain-Python statements of the same rules, on
generated values (one Spark job per generated batch)."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.functions import compass_sector, event_time, parse_hour_text, winter_flag

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def python_sector(d):
    if d is None or math.isnan(d) or d < 0 or d > 360:
        return "Unknown"
    if d >= 337.5 or d < 22.5:
        return "N"
    for name, low, high in (
        ("NE", 22.5, 67.5), ("E", 67.5, 112.5), ("SE", 112.5, 157.5), ("S", 157.5, 202.5),
        ("SW", 202.5, 247.5), ("W", 247.5, 292.5), ("NW", 292.5, 337.5),
    ):
        if low <= d < high:
            return name
    return "Unknown"


bearings = st.one_of(
    st.none(),
    st.floats(min_value=-50, max_value=1000),
    st.just(float("nan")),
    st.sampled_from([0.0, 22.5, 67.5, 112.5, 157.5, 202.5, 247.5, 292.5, 337.5, 360.0, 22.499999]),
)


@SETTINGS
@given(st.lists(bearings, min_size=1, max_size=60))
def test_compass_sector_matches_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, d double")
    got = [r.s for r in df.orderBy("i").select(compass_sector(F.col("d")).alias("s")).collect()]
    assert got == [python_sector(v) for v in values]


def _stamp(sep):
    digits = st.integers(0, 99).map(lambda n: f"{n:02d}")
    return st.one_of(
        st.builds(
            lambda y, m, d, h, mi: f"{y:04d}-{m}-{d}{sep}{h}:{mi}",
            st.integers(1900, 2100), digits, digits, digits, digits,
        ),
        st.text(alphabet="0123456789-: T.", max_size=18),
    )


def _python_parse(text, sep):
    if text is None or not re.fullmatch(rf"\d{{4}}-\d{{2}}-\d{{2}}{sep}\d{{2}}:\d{{2}}", text):
        return None
    try:
        return dt.datetime.strptime(text, f"%Y-%m-%d{sep}%H:%M")
    except ValueError:
        return None


@SETTINGS
@given(st.lists(st.one_of(st.none(), _stamp("T")), min_size=1, max_size=40))
def test_hour_stamp_parse_is_strict(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = [r.t for r in df.orderBy("i").select(parse_hour_text(F.col("s")).alias("t")).collect()]
    assert got == [_python_parse(t, "T") for t in texts]


@SETTINGS
@given(st.lists(st.one_of(st.none(), _stamp(" ")), min_size=1, max_size=40))
def test_event_time_reads_utc_wall_time(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    rows = df.orderBy("i").select(F.unix_seconds(event_time(F.col("s"))).alias("t")).collect()
    expected = []
    for t in texts:
        parsed = _python_parse(t, " ")
        expected.append(None if parsed is None else int(parsed.replace(tzinfo=dt.timezone.utc).timestamp()))
    assert [r.t for r in rows] == expected


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1950, 1, 1), max_value=dt.datetime(2060, 1, 1))), min_size=1, max_size=40))
def test_winter_flag_is_december_to_february(spark, times):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, t timestamp_ntz")
    got = [r.w for r in df.orderBy("i").select(winter_flag(F.col("t")).alias("w")).collect()]
    assert got == [1 if t is not None and t.month in (12, 1, 2) else 0 for t in times]
