"""Physical plan properties the jobs rely on at scale: pruned scans, pushed
time bounds, no Python evaluation, partial top-k before the shuffle, and a
map-side combine before every shuffle of the repeated-hours check."""

from __future__ import annotations

import re

import pytest

from skyledger.plans import history, ingest, live


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scanned_columns(plan: str) -> list[list[str]]:
    """Columns each Parquet scan of the plan reads."""
    scans = re.findall(r"FileScan parquet [^\[]*\[([^\]]*)\]", plan)
    return [sorted(c.split("#")[0] for c in scan.split(",")) for scan in scans]


BATCH_JOBS = [
    getattr(history, name)
    for name in (
        "yearly_rainfall_plain",
        "compass_direction", "wind_by_direction", "wind_rose_by_city", "yearly_avg_temp",
        "yearly_avg_temp_since_1980", "windiest_winter_days", "windiest_winter_days_per_city",
        "windiest_winter_days_global", "cloudy_days_rank", "peak_wind_hours", "peak_wind_days",
        "wettest_year", "yearly_temp_radiation", "snowfall_by_city_year",
        "winter_snowfall_by_city_year", "snowfall_rank", "winter_snowfall_rank",
        "cloud_cover_by_city", "cloud_cover_rank", "sunniest_cities", "hottest_months",
        "warmest_months_by_mean",
    )
] + [ingest.hourly_duplicates, ingest.hourly_coverage, ingest.csv_header_audit, live.repeated_readings]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_evaluation(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not re.search(r"EvalPython|PythonUDF|FlatMapGroupsInPandas|MapInPandas", plan)


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(history.yearly_avg_temp(spark, sf0001))
    assert _scanned_columns(plan) == [["city", "temperature_2m_C", "time"]]


@pytest.mark.parametrize(
    "job,bound",
    [
        (history.yearly_avg_temp_since_1980, "1980-01-01T00:00"),
        (history.sunniest_cities, "1980-01-01T00:00"),
        (history.cloud_cover_by_city, "2000-01-01T00:00"),
        (history.cloud_cover_rank, "2000-01-01T00:00"),
    ],
)
def test_time_bound_pushed_to_parquet(spark, sf0001, job, bound):
    plan = _plan(job(spark, sf0001))
    assert f"GreaterThanOrEqual(time,{bound})" in plan


@pytest.mark.parametrize(
    "job",
    [history.peak_wind_hours, history.peak_wind_days, history.windiest_winter_days,
     history.windiest_winter_days_per_city, history.sunniest_cities, history.wettest_year],
)
def test_top_k_limited_before_shuffle(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_repeated_hours_combine_before_each_shuffle(spark, sf0001):
    plan = _plan(ingest.hourly_duplicates(spark, sf0001))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2
    assert len(re.findall(r"partial_count|partial_sum", plan)) >= 2
    assert "Window" not in plan


def test_top_months_avoid_full_sort(spark, sf0001):
    for job in (history.hottest_months, history.warmest_months_by_mean):
        df = job(spark, sf0001)
        df.collect()
        assert "TakeOrderedAndProject" in _plan(df)


def test_forecast_reads_history_once(spark, sf0001):
    df = history.temperature_forecast(spark, sf0001)
    df.collect()
    assert "hourly_weather" not in _plan(df)


@pytest.mark.parametrize("build", ["winter_summary", "daily_wind", "yearly_cloud_precip"])
def test_summary_transforms_prune_and_stay_in_jvm(spark, sf0001, build):
    from skyledger.operators import marts
    from skyledger.sources.tables import read_table

    plan = _plan(getattr(marts, build)(read_table(spark, sf0001, "hourly_weather")))
    assert not re.search(r"EvalPython|PythonUDF", plan)
    (columns,) = _scanned_columns(plan)
    assert len(columns) <= 6


def test_window_summary_parses_each_payload_once(spark, sf0001):
    from skyledger.operators.windows import sliding_window_summary
    from skyledger.sources.messages import decode_observations
    from skyledger.sources.tables import read_table

    records = read_table(spark, sf0001, "observation_messages")
    plan = _plan(sliding_window_summary(decode_observations(records)))
    assert plan.count("from_json(") == 1


def test_coverage_never_shuffles_by_hour(spark, sf0001):
    plan = _plan(ingest.hourly_coverage(spark, sf0001))
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert keys and not any("time#" in k for k in keys)
