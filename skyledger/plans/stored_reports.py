"""Reports over the tables that the batch run keeps in a warehouse.

``python -m skyledger.plans.stored_reports --warehouse DIR --report NAME``
prints one of them."""

from __future__ import annotations

import argparse
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import reports
from skyledger.plans.ingest import FACT_PARTITIONING, grow_history, read_facts
from skyledger.plans.storage import CLOUDY_SEASON_TABLE, FACT_TABLE, WIND_TABLE, WINTER_TABLE, Warehouse

STORED_TABLES = {FACT_TABLE: FACT_PARTITIONING, WINTER_TABLE: (), WIND_TABLE: (), CLOUDY_SEASON_TABLE: ()}

# Columns that say what a report row is about; all others are measures.
PLACE_AND_TIME = ("city", "year", "month", "day", "time", "winter")


def stored_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Every report, by name, from the stored fact and summary tables."""
    facts, wind = read_facts(warehouse), warehouse.read(WIND_TABLE)
    cloudy_season = warehouse.read(CLOUDY_SEASON_TABLE)
    return {
        "yearly_avg_temp": reports.yearly_avg_temp(facts),
        "windiest_winter_days": reports.windiest_winter_days(wind),
        "cloudy_days_rank": reports.cloudy_days_rank(cloudy_season),
        "peak_wind_hours": reports.peak_wind_hours(facts),
        "wettest_year": reports.wettest_year(cloudy_season),
        "yearly_temp_radiation": reports.yearly_temp_radiation(facts),
        "snowfall_by_city_year": reports.snowfall_by_city_year(facts, warehouse.read(WINTER_TABLE)),
        "snowfall_rank": reports.snowfall_rank(facts),
        "cloud_cover_by_city": reports.cloud_cover_by_city(facts),
        "sunniest_cities": reports.sunniest_cities(facts),
        "hottest_months": reports.hottest_months(facts),
    }


def _period(columns: list[str]) -> Column:
    """The hour, day, month or year of a report row as text."""
    if "time" in columns:
        return F.date_format("time", "yyyy-MM-dd HH:mm")
    if "day" in columns:
        return F.col("day").cast("string")
    if "year" not in columns:
        return F.lit(None).cast("string")
    year = F.lpad(F.col("year").cast("string"), 4, "0")
    return F.concat(year, F.lit("-"), F.lpad(F.col("month").cast("string"), 2, "0")) if "month" in columns else year


def as_measures(name: str, report: DataFrame) -> DataFrame:
    """One row per report row and measure: ``report, city, period, measure, value``."""
    measures = [
        F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
        for c in report.columns
        if c not in PLACE_AND_TIME
    ]
    return report.select(
        F.lit(name).alias("report"), "city", _period(report.columns).alias("period"), F.inline(F.array(*measures))
    )


def report_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch side: ingest the CSV exports into the stored fact table,
    rebuild the summary tables, then answer every report from what is stored.

    The four tables stay stored and can be queried by name in the session."""
    warehouse = Warehouse.for_run(spark, "reports")
    grow_history(warehouse, data_dir)
    warehouse.register_views(list(STORED_TABLES))
    return reduce(DataFrame.unionByName, [as_measures(n, r) for n, r in stored_reports(warehouse).items()])


def main(argv: list[str] | None = None) -> None:
    """Print a report over the tables of a warehouse."""
    from skyledger.session import build_session

    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--warehouse", required=True, help="folder of the fact and summary tables")
    parser.add_argument("--report", required=True)
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    found = stored_reports(Warehouse(build_session("skyledger-report"), args.warehouse))
    if args.report not in found:
        parser.error(f"unknown report; choose from {', '.join(sorted(found))}")
    found[args.report].show(args.show, truncate=False)


if __name__ == "__main__":
    main()
