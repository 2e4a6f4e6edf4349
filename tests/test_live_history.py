"""Live readings carried into the hourly history, against plain loops."""

from __future__ import annotations

import math
from collections import defaultdict
from statistics import mean

import pytest

from skyledger.operators import marts
from skyledger.plans import live, summary_updates
from skyledger.plans.releases import Releases
from skyledger.plans.storage import Warehouse
from skyledger.sources.messages import archived_records, decode_observations
from skyledger.sources.tables import read_table
from skyledger.streaming import consumer, live_history
from skyledger.streaming.anomalies import cities_by_place, hourly_normals, with_anomaly

FIELDS = ("temp_c", "feelslike_c", "wind_kph", "gust_kph", "precip_mm", "cloud")


def plain_hours(spark, data_dir):
    observations = decode_observations(read_table(spark, data_dir, "observation_messages"))
    facts = read_table(spark, data_dir, "hourly_weather")
    places = cities_by_place(read_table(spark, data_dir, "city_sources"))
    # The anomaly job's own lookup tells which place belongs to which city.
    city_of = {r.location_name: r.city for r in with_anomaly(observations, places, hourly_normals(facts)).collect()}
    known = {(r.city, r.time) for r in facts.select("city", "time").collect()}
    readings = defaultdict(lambda: [None] * 6)
    for row in observations.where("try_to_timestamp(last_updated, 'yyyy-MM-dd HH:mm') IS NOT NULL").collect():
        if city_of.get(row.location_name):
            best = readings[city_of[row.location_name], row.last_updated]
            for i, field in enumerate(FIELDS):
                if row[field] is not None:
                    best[i] = row[field] if best[i] is None else max(best[i], row[field])
    hours = defaultdict(list)
    for (city, updated), values in readings.items():
        hours[city, updated[:13]].append(values)
    return {k: [[v for v in column if v is not None] for column in zip(*rows)] for k, rows in hours.items()}, known


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_hours_and_summaries(spark, request, folder, monkeypatch):
    data_dir, made = request.getfixturevalue(folder), []
    monkeypatch.setattr(live, "build_history", lambda r, facts: (made.append(r), summary_updates.build_history(r, facts)))
    rows = live.live_to_history(spark, data_dir).collect()
    hours, known = plain_hours(spark, data_dir)
    how = (mean, mean, mean, max, sum, lambda values: math.floor(mean(values) + 0.5))
    expected = {k: [f(v) if v else None for f, v in zip(how, columns)] for k, columns in hours.items()}
    expected = {k: v for k, v in expected.items() if not any(c == k[0] and t and f"{t:%Y-%m-%d %H}" == k[1] for c, t in known)}
    assert len(rows) == len(expected) > 0
    for row in rows:
        for got, value in zip(row[2:], expected[row.city, f"{row.time:%Y-%m-%d %H}"]):
            assert (got is None) == (value is None) and (got is None or math.isclose(got, value, abs_tol=1e-9))
    [releases] = made
    grown = releases.read("data")
    assert grown.count() == read_table(spark, data_dir, "hourly_weather").count() + len(rows)
    fresh = {(r.city, r.day): r[2:] for r in marts.daily_wind(grown).collect()}
    stored = {(r.city, r.day): r[2:] for r in releases.read("wind").collect()}
    assert fresh.keys() == stored.keys() and releases.read("wind").count() == len(stored)
    for key, values in fresh.items():
        assert all((a is None and b is None) or math.isclose(a, b) for a, b in zip(values, stored[key]))


def test_second_run_changes_nothing(spark, sf0001):
    releases = Releases(Warehouse.for_run(spark, "test"))
    summary_updates.build_history(releases, read_table(spark, sf0001, "hourly_weather"))
    results = []
    for _ in range(2):
        # Another warehouse folder stands for a consumer that starts from the first message again.
        records = archived_records(spark, f"{sf0001}/observation_messages.parquet")
        again = Releases(releases.warehouse)
        again.warehouse.checkpoint_path = lambda name, n=len(results): f"{releases.warehouse.root}/_checkpoints/{name}-{n}"
        consumer.run_until_done([live_history.start_live_history(records, read_table(spark, sf0001, "city_sources"), again)])
        results.append(sorted(map(tuple, releases.read("cloudy_season").collect())) + sorted(map(tuple, live_history.read_live_hours(releases).collect()), key=str))
    assert results[0] == results[1]
