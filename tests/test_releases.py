"""Versioned tables, and summary tables updated by what an ingest adds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from skyledger.operators import marts
from skyledger.plans import summary_updates as updates
from skyledger.plans.ingest import parsed_exports
from skyledger.plans.releases import Releases
from skyledger.plans.storage import FACT_TABLE, Warehouse
from skyledger.sources.tables import read_table

DIRECT = {"winter": marts.winter_summary, "wind": marts.daily_wind, "cloudy_season": marts.yearly_cloud_precip}


@pytest.fixture
def releases(spark):
    return Releases(Warehouse.for_run(spark, "test"))


def rows_by_key(frame, keys):
    found = {tuple(row[k] for k in keys): {c: row[c] for c in frame.columns if c not in keys} for row in frame.collect()}
    assert len(found) == frame.count()
    return found


def assert_close(measure, a, b):
    # Rain totals are rounded to two places, where the order of a sum may show.
    tolerance = 0.0101 if measure == "total_precipitation_mm" else 1e-9
    assert (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance)), (a, b)


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_update_equals_a_full_refresh(spark, releases, request, folder):
    data_dir = request.getfixturevalue(folder)
    history, exports = read_table(spark, data_dir, "hourly_weather"), parsed_exports(spark, data_dir)
    updates.build_history(releases, history)
    changes = updates.append_history(releases, exports).collect()
    grown = history.unionByName(exports)
    assert releases.read(FACT_TABLE).count() == grown.count()
    reported = {}
    for row in changes:
        reported.setdefault(row.table_name, {})[row.city, row.year, row.winter, row.day, row.measure] = row
    assert sum(map(len, reported.values())) == len(changes)
    for name, keys in updates.SUMMARY_KEYS.items():
        expected, found = (rows_by_key(f, keys) for f in (DIRECT[name](grown), releases.read(name)))
        old, touched = rows_by_key(DIRECT[name](history), keys), rows_by_key(DIRECT[name](exports), keys)
        assert set(found) == set(expected)
        for key, values in expected.items():
            for measure, value in values.items():
                assert_close(measure, found[key][measure], value)
                at = dict(zip(keys, key))
                row = reported[name].pop((at["city"], at.get("year"), at.get("winter"), at.get("day"), measure), None)
                assert (row is None) == (key not in touched)
                if row:
                    assert_close(measure, row.new_value, value)
                    assert_close(measure, row.old_value, old.get(key, {}).get(measure))
        assert not reported[name]


def test_failure_before_publishing_changes_nothing(spark, releases, sf0001, monkeypatch):
    history = read_table(spark, sf0001, "hourly_weather").limit(200)
    updates.build_history(releases, history)

    def fail(tables):
        raise OSError("made up for the test: the disk is full")

    with monkeypatch.context() as patched:
        patched.setattr(releases, "publish", fail)
        with pytest.raises(OSError):
            updates.append_history(releases, history)
    assert releases.latest().version == 1
    assert releases.read(FACT_TABLE).count() == 200
    updates.append_history(releases, history)
    assert releases.read(FACT_TABLE).count() == 400
    assert releases.read(FACT_TABLE, version=1).count() == 200
    means = [releases.read("winter", version=v).agg(F.sum("avg_temperature")).first()[0] for v in (1, 2)]
    assert math.isclose(*means)


def test_tables_of_different_releases(spark, releases):
    assert releases.latest().version == 0 and releases.all() == []
    numbers = releases.write(spark.range(3), "numbers")
    names = releases.write(spark.createDataFrame([], "name string, `odd name` int"), "names", ("name",))
    releases.publish({"numbers": numbers, "names": names})
    releases.publish({"numbers": numbers + releases.write(spark.range(2), "numbers")})
    assert [r.version for r in releases.all()] == [1, 2]
    assert sorted(r.id for r in releases.read("numbers").collect()) == [0, 0, 1, 1, 2]
    assert releases.read("numbers", version=1).count() == 3
    assert releases.read("names").collect() == [] and releases.read("names").columns == ["name", "odd name"]
