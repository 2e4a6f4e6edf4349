"""Summary tables kept up to date without summing up the whole history again.

Next to the fact table, a release holds sums per city and day.  New rows add
their own sums as a further part; sums of several parts simply add up.  Only
summary rows with new hours are computed anew, from the sums of their city and
year, and the facts, sums and summaries of an update are published together."""

from __future__ import annotations

import argparse
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import day_label, winter_flag
from skyledger.operators import marts
from skyledger.plans.ingest import FACT_PARTITIONING, parsed_exports
from skyledger.plans.releases import Releases, StoredTable
from skyledger.plans.storage import CLOUDY_SEASON_TABLE, FACT_TABLE, WIND_TABLE, WINTER_TABLE, Warehouse
from skyledger.session import cut_lineage
from skyledger.sources.tables import HOURLY_WEATHER, read_table

DAILY_SUMS_TABLE = "daily_sums"

SUMMARY_KEYS = {
    WINTER_TABLE: ("city", "year", "winter"),
    WIND_TABLE: ("city", "day"),
    CLOUDY_SEASON_TABLE: ("city", "year"),
}


def _matching(rows: DataFrame, keys: DataFrame, on: tuple[str, ...], how: str) -> DataFrame:
    """``rows`` with (``left_semi``) or without (``left_anti``) a match; NULLs match."""
    keys = keys.select(*[F.col(name).alias(f"_{name}") for name in on]).distinct()
    return rows.join(keys, reduce(lambda a, b: a & b, [F.col(n).eqNullSafe(F.col(f"_{n}")) for n in on]), how)


def build_history(releases: Releases, facts: DataFrame) -> None:
    """Store ``facts`` with its daily sums and summary tables as a new release."""
    stored = releases.write(facts, FACT_TABLE, FACT_PARTITIONING)
    sums = releases.write(marts.daily_rollup(releases.read_stored(FACT_TABLE, stored)), DAILY_SUMS_TABLE)
    summaries = marts.summaries_from_rollup(releases.read_stored(DAILY_SUMS_TABLE, sums))
    written = {name: releases.write(summaries[name], name) for name in SUMMARY_KEYS}
    releases.publish({FACT_TABLE: stored, DAILY_SUMS_TABLE: sums, **written})


def append_history(releases: Releases, rows: DataFrame) -> DataFrame:
    """Add fact ``rows`` and bring the summary tables up to date, in one release.

    Running it again adds the rows again; after a failure nothing has been
    added.  Returns the summary rows that have new hours, one row per measure,
    with their values before (NULL for a new row) and after."""
    before = releases.latest().tables
    added = releases.write(rows, FACT_TABLE, FACT_PARTITIONING)
    added_sums = releases.write(marts.daily_rollup(releases.read_stored(FACT_TABLE, added)), DAILY_SUMS_TABLE)
    days = releases.read_stored(DAILY_SUMS_TABLE, added_sums).select("city", "day")
    sums = before[DAILY_SUMS_TABLE] + added_sums
    written, changes = summarise_days(releases, sums, days)
    releases.publish({FACT_TABLE: before[FACT_TABLE] + added, DAILY_SUMS_TABLE: sums, **written})
    return changes


def summarise_days(releases: Releases, sums: StoredTable, days: DataFrame) -> tuple[dict[str, StoredTable], DataFrame]:
    """Compute anew the summary rows that the given ``city`` and ``day`` belong
    to, from the daily ``sums``, and keep all others.

    Returns the three tables, stored but not yet published, and the old and new
    values of the rows.  A row whose last hours are gone leaves its table."""
    before = releases.latest().tables
    days = days.select(
        "city",
        F.year("day").alias("year"),
        winter_flag(F.col("day")).alias("winter"),
        day_label(F.col("day")).alias("day"),
    )
    parts = releases.read_stored(DAILY_SUMS_TABLE, sums).withColumn("year", F.year("day"))
    affected = _matching(parts, days, ("city", "year"), "left_semi")
    totals = [F.sum(name).alias(name) for name in parts.columns if name not in ("city", "day", "year")]
    # Several parts may hold hours of one day; the yearly rain total needs whole days.
    summaries = marts.summaries_from_rollup(cut_lineage(affected.groupBy("city", "day").agg(*totals)))
    written, changes = {}, []
    for name, keys in SUMMARY_KEYS.items():
        old = releases.read_stored(name, before[name])
        new = cut_lineage(_matching(summaries[name], days, keys, "left_semi"))
        kept = _matching(old, days, keys, "left_anti")
        written[name] = releases.write(kept.unionByName(new.select(old.columns)), name)
        changes.append(_changes(name, _matching(old, days, keys, "left_semi"), new))
    return written, cut_lineage(reduce(DataFrame.unionByName, changes))


def _changes(table: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """Old and new value of every measure of the rows of ``new``."""
    keys = SUMMARY_KEYS[table]
    measures = [name for name in new.columns if name not in keys]

    def values(rows: DataFrame, name: str, other: str) -> DataFrame:
        rows = rows.select(*keys, *[F.col(m).cast("double").alias(m) for m in measures])
        return rows.unpivot(list(keys), measures, "measure", name).withColumn(other, F.lit(None).cast("double"))

    both = values(new, "new_value", "old_value").unionByName(values(old, "old_value", "new_value"))
    grouped = both.groupBy(*keys, "measure").agg(F.max("old_value").alias("old_value"), F.max("new_value").alias("new_value"))
    missing = {"year": "int", "winter": "int", "day": "string"}
    return grouped.select(
        F.lit(table).alias("table_name"),
        "city",
        *[F.col(n) if n in keys else F.lit(None).cast(kind).alias(n) for n, kind in missing.items()],
        "measure",
        "old_value",
        "new_value",
    )


def incremental_summary_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the CSV exports to the history of ``hourly_weather`` and update its
    summary tables; returns old and new values of the summary rows concerned."""
    releases = Releases(Warehouse.for_run(spark, "releases"))
    build_history(releases, read_table(spark, data_dir, HOURLY_WEATHER))
    return append_history(releases, parsed_exports(spark, data_dir))


def main(argv: list[str] | None = None) -> None:
    """Add CSV export files to a versioned history and update its summary tables."""
    from skyledger.schemas import FACT_SCHEMA
    from skyledger.session import build_session
    from skyledger.sources.csv_exports import parse_exports, read_export_files

    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--warehouse", required=True, help="folder of the versioned tables; made if there is none")
    parser.add_argument("--exports", required=True, nargs="+", help="CSV export files or folders")
    parser.add_argument("--city-sources", required=True, help="Parquet table file_name -> city")
    args = parser.parse_args(argv)
    spark = build_session("skyledger-update")
    releases = Releases(Warehouse(spark, args.warehouse))
    if not releases.latest().tables:
        build_history(releases, spark.createDataFrame([], FACT_SCHEMA))
    rows = parse_exports(read_export_files(spark, args.exports), spark.read.parquet(args.city_sources))
    changes = append_history(releases, rows)
    print(f"Release {releases.latest().version}")
    changes.groupBy("table_name").agg(F.count_distinct("city", F.struct("year", "winter", "day")).alias("rows")).show()


if __name__ == "__main__":
    main()
