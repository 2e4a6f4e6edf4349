"""Batch storage jobs: CSV ingest, city replacement and the summary refresh.

The fact table ``data`` is stored partitioned by city.  Appending an ingest
adds files; replacing a city rewrites only that city's partition in one
write (dynamic partition overwrite), so other cities are untouched and a
rerun with the same exports leaves the table as it was.  The summary tables
are rebuilt in full and overwritten.

The ``(spark, data_dir)`` jobs run against a fresh warehouse in the shared
folder, seeded from the input tables where the job starts from an existing
fact table; the ``*_into`` functions do the work against any warehouse.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import marts
from skyledger.operators.quality import hourly_coverage as find_hourly_coverage
from skyledger.operators.quality import hourly_duplicates as find_hourly_duplicates
from skyledger.plans.storage import (
    CLOUDY_SEASON_TABLE,
    FACT_TABLE,
    WIND_TABLE,
    WINTER_TABLE,
    Warehouse,
)
from skyledger.schemas import FACT_SCHEMA
from skyledger.session import cut_lineage
from skyledger.sources.csv_exports import audit_exports, parse_exports
from skyledger.sources.tables import CITY_SOURCES, HOURLY_CSV_LINES, HOURLY_WEATHER, read_table

FACT_PARTITIONING = ("city",)

# Summary tables and the transform that rebuilds each from the fact table.
SUMMARY_TABLES = (
    (WINTER_TABLE, marts.winter_summary),
    (WIND_TABLE, marts.daily_wind),
    (CLOUDY_SEASON_TABLE, marts.yearly_cloud_precip),
)


def read_facts(warehouse: Warehouse) -> DataFrame:
    """The stored fact table, columns in fact-table order."""
    return warehouse.read(FACT_TABLE, schema=FACT_SCHEMA)


def parsed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows parsed from the CSV exports of ``data_dir``."""
    return parse_exports(
        read_table(spark, data_dir, HOURLY_CSV_LINES), read_table(spark, data_dir, CITY_SOURCES)
    )


def append_exports_into(warehouse: Warehouse, rows: DataFrame) -> None:
    """Append parsed export rows to the fact table; a second run appends them again."""
    warehouse.append(rows, FACT_TABLE, FACT_PARTITIONING)


def replace_cities_into(warehouse: Warehouse, rows: DataFrame) -> None:
    """Replace the fact rows of every city that ``rows`` covers with ``rows``.

    One write with dynamic partition overwrite: only the partitions of
    cities present in ``rows`` are swapped, so cities without parsed rows keep
    their data, repeats included, and rerunning it changes nothing."""
    warehouse.replace_partitions(rows, FACT_TABLE, FACT_PARTITIONING)


def refresh_marts_into(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Rebuild and overwrite the three summary tables from ``facts`` and
    report ``(table_name, row_count)`` read back from what was stored.

    The facts are scanned once into a per-city-day rollup, stored, and the
    three tables are built from it."""
    daily = cut_lineage(marts.daily_rollup(facts))
    summaries = marts.summaries_from_rollup(daily)
    for name, _ in SUMMARY_TABLES:
        warehouse.overwrite(summaries[name], name)
    return table_counts(warehouse, [name for name, _ in SUMMARY_TABLES])


REFRESH_MARTS_SQL = f"""
SELECT 'winter' AS table_name, count(*) AS row_count FROM ({marts.WINTER_SUMMARY_SQL}) AS w
UNION ALL
SELECT 'wind', count(*) FROM ({marts.DAILY_WIND_SQL}) AS d
UNION ALL
SELECT 'cloudy_season', count(*) FROM ({marts.YEARLY_CLOUD_PRECIP_SQL}) AS c
"""


def table_counts(warehouse: Warehouse, names: list[str]) -> DataFrame:
    """``(table_name, row_count)`` for stored tables, counted by Spark."""
    counts = [
        warehouse.read(name)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in names
    ]
    return reduce(DataFrame.unionByName, counts)


def ingest_hourly_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every CSV export, tag it with its city, drop evapotranspiration and
    append the rows to the fact table; returns the rows stored."""
    warehouse = Warehouse.for_run(spark, "ingest")
    append_exports_into(warehouse, parsed_exports(spark, data_dir))
    return read_facts(warehouse)


def ingest_replace_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-ingest the CSV exports so that each city they cover has its fact rows
    replaced, starting from the stored ``hourly_weather``; returns the fact
    table afterwards."""
    warehouse = Warehouse.for_run(spark, "replace")
    warehouse.overwrite(read_table(spark, data_dir, HOURLY_WEATHER), FACT_TABLE, FACT_PARTITIONING)
    replace_cities_into(warehouse, parsed_exports(spark, data_dir))
    return read_facts(warehouse)


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the winter, wind and cloud-and-rain summary tables from
    ``hourly_weather`` and report the rows written to each."""
    warehouse = Warehouse.for_run(spark, "marts")
    return refresh_marts_into(warehouse, read_table(spark, data_dir, HOURLY_WEATHER))


def grow_history(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Store ``hourly_weather`` as the fact table, append all CSV exports and
    rebuild the summary tables.  Returns the rows stored per table."""
    spark = warehouse.spark
    warehouse.overwrite(read_table(spark, data_dir, HOURLY_WEATHER), FACT_TABLE, FACT_PARTITIONING)
    append_exports_into(warehouse, parsed_exports(spark, data_dir))
    marts_written = refresh_marts_into(warehouse, read_facts(warehouse))
    return table_counts(warehouse, [FACT_TABLE]).unionByName(marts_written)


def history_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch run end to end: append all CSV exports to the fact table
    (which starts as ``hourly_weather``), then rebuild the three summary
    tables from the grown table.  Returns the rows stored per table."""
    return grow_history(Warehouse.for_run(spark, "history"), data_dir)


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every CSV export before ingest: city mapping, missing and unknown
    headers, and damaged lines."""
    return audit_exports(
        read_table(spark, data_dir, HOURLY_CSV_LINES), read_table(spark, data_dir, CITY_SOURCES)
    )


def hourly_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-hours stored more than once in ``hourly_weather``."""
    return find_hourly_duplicates(read_table(spark, data_dir, HOURLY_WEATHER))


def hourly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored, distinct, missing and repeated hours per city and year."""
    return find_hourly_coverage(read_table(spark, data_dir, HOURLY_WEATHER))


def run_batch_into(
    warehouse: Warehouse, lines: DataFrame, city_sources: DataFrame, replace_cities: bool = False
) -> DataFrame:
    """The batch run against an existing warehouse: ingest CSV export lines
    into its fact table (appending, or replacing the cities they cover), then
    rebuild the three summary tables.  Returns rows stored per table."""
    rows = parse_exports(lines, city_sources)
    if replace_cities:
        replace_cities_into(warehouse, rows)
    else:
        append_exports_into(warehouse, rows)
    written = refresh_marts_into(warehouse, read_facts(warehouse))
    return table_counts(warehouse, [FACT_TABLE]).unionByName(written)


def main(argv: list[str] | None = None) -> None:
    """Ingest CSV export files into a warehouse and refresh its summary tables."""
    import argparse

    from skyledger.session import build_session
    from skyledger.sources.csv_exports import read_export_files

    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--warehouse", required=True, help="folder of the fact and summary tables")
    parser.add_argument("--exports", required=True, nargs="+", help="CSV export files or folders")
    parser.add_argument("--city-sources", required=True, help="Parquet table file_name -> city")
    parser.add_argument("--replace-cities", action="store_true")
    args = parser.parse_args(argv)
    spark = build_session("skyledger-batch")
    result = run_batch_into(
        Warehouse(spark, args.warehouse),
        read_export_files(spark, args.exports),
        spark.read.parquet(args.city_sources),
        args.replace_cities,
    )
    result.show(truncate=False)


if __name__ == "__main__":
    main()
