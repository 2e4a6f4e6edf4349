"""Results do not depend on row order or partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyledger.operators import marts, quality, reports
from skyledger.sources.messages import decode_observations, trim_observations
from skyledger.operators.windows import sliding_window_summary
from skyledger.sources.tables import read_table
from tests.compare import assert_same_rows

TRANSFORMS = [
    marts.winter_summary,
    marts.daily_wind,
    marts.yearly_cloud_precip,
    marts.wind_rose_by_city,
    reports.peak_wind_hours,
    reports.snowfall_rank,
    reports.hottest_months,
    reports.sunniest_cities,
    quality.hourly_duplicates,
    quality.hourly_coverage,
]


@pytest.mark.parametrize("transform", TRANSFORMS, ids=[t.__name__ for t in TRANSFORMS])
@pytest.mark.parametrize("seed,parts", [(1, 1), (7, 13)])
def test_hourly_results_ignore_row_order(spark, odd_dir, transform, seed, parts):
    facts = read_table(spark, odd_dir, "hourly_weather")
    shuffled = facts.withColumn("_k", F.rand(seed)).repartition(parts).sortWithinPartitions("_k").drop("_k")
    ordered = transform in (reports.snowfall_rank, reports.hottest_months)
    assert_same_rows(transform(shuffled).toPandas(), transform(facts).toPandas(), ordered=ordered)


@pytest.mark.parametrize("seed,parts", [(3, 1), (5, 11)])
def test_windows_ignore_record_order(spark, odd_dir, seed, parts):
    records = read_table(spark, odd_dir, "observation_messages")
    shuffled = records.withColumn("_k", F.rand(seed)).repartition(parts).sortWithinPartitions("_k").drop("_k")

    def windows(df):
        return sliding_window_summary(trim_observations(decode_observations(df))).toPandas()

    assert_same_rows(windows(shuffled), windows(records))
