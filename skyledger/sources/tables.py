"""Reading the stored input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:

* ``hourly_weather``       the hourly fact table (city, hour, 41 measures)
* ``hourly_csv_lines``     raw CSV exports, one row per text line
* ``city_sources``         which city code each CSV export belongs to
* ``observation_messages`` archived records of the live observation topic
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HOURLY_WEATHER = "hourly_weather"
HOURLY_CSV_LINES = "hourly_csv_lines"
CITY_SOURCES = "city_sources"
OBSERVATION_MESSAGES = "observation_messages"


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of ``folder``; columns are pruned and filters pushed
    down by Catalyst as the caller's plan needs."""
    return spark.read.parquet(table_path(folder, name))
