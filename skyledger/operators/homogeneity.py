"""Breaks in a city's temperature record, found by comparison with other cities.

Weather and climate move neighbouring records together; a moved station or a new
instrument moves one alone.  So the differences between a city's monthly means
and those of the others are tested for a shift, and a record that has one is cut
there and both parts are tested again (the standard normal homogeneity test)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import join_lookup
from skyledger.session import cut_lineage

# A record breaks where the test statistic is higher.
BREAK_STATISTIC = 10.0

# Differences that spread less are equal but for rounding.
EQUAL_C = 1e-9


def monthly_differences(data: DataFrame) -> DataFrame:
    """Per ``city``, ``year`` and ``month``: how much warmer the month was than
    usual there, less the same of all other cities that have the month."""
    time, reading = F.col("time"), F.col("temperature_2m_C")
    monthly = cut_lineage(
        data.where(time.isNotNull() & reading.isNotNull())
        .groupBy("city", F.year(time).alias("year"), F.month(time).alias("month"))
        .agg(F.avg(reading).alias("mean"))
    )
    usual = monthly.groupBy("city", "month").agg(F.avg("mean").alias("usual"))
    anomalies = cut_lineage(
        join_lookup(monthly, usual, ["city", "month"]).select(
            "city", "year", "month", (F.col("mean") - F.col("usual")).alias("anomaly")
        )
    )
    everywhere = anomalies.groupBy("year", "month").agg(F.sum("anomaly").alias("total"), F.count("*").alias("cities"))
    others = (F.col("total") - F.col("anomaly")) / (F.col("cities") - 1)
    return join_lookup(anomalies, everywhere.where("cities > 1"), ["year", "month"]).select(
        "city", "year", "month", (F.col("anomaly") - others).alias("difference")
    )


def shift_statistics(differences: np.ndarray) -> np.ndarray:
    """How strongly the values up to each place but the last differ from the rest."""
    n, spread = len(differences), differences.std(ddof=1) if len(differences) > 1 else 0.0
    if spread <= EQUAL_C:
        return np.zeros(max(n - 1, 0))
    sums = np.cumsum((differences - differences.mean()) / spread)[:-1]
    before = np.arange(1, n)
    return sums**2 / before + sums**2 / (n - before)


def unbroken_parts(differences: np.ndarray) -> list[tuple[int, int, float]]:
    """Start, end and highest statistic of each part that has no further break."""
    parts, open_parts = [], [(0, len(differences))]
    while open_parts:
        start, end = open_parts.pop()
        statistics = shift_statistics(differences[start:end])
        highest = float(statistics.max(initial=0.0))
        if highest > BREAK_STATISTIC:
            # Of equal ones the earliest, also if rounding tells them apart.
            cut = start + 1 + int(np.flatnonzero(statistics >= highest * (1 - 1e-12))[0])
            open_parts += [(cut, end), (start, cut)]
        else:
            parts.append((start, end, highest))
    return parts


def _parts_of_city(months: pd.DataFrame) -> pd.DataFrame:
    months = months.sort_values(["year", "month"])
    names = [f"{y:04d}-{m:02d}" for y, m in zip(months["year"], months["month"])]
    differences = months["difference"].to_numpy()
    rows = [
        (months["city"].iloc[0], names[s], names[e - 1], e - s, float(differences[s:e].mean()), highest)
        for s, e, highest in unbroken_parts(differences)
    ]
    columns = ["city", "first_month", "last_month", "months", "mean_difference_c", "statistic"]
    return pd.DataFrame(rows, columns=columns)


def homogeneous_periods(data: DataFrame) -> DataFrame:
    """The unbroken periods of every city's record: first and last month, number
    of months, mean difference from the other cities and the highest statistic.

    A city's months, one row each, are tested in one task."""
    return monthly_differences(data).groupBy("city").applyInPandas(
        _parts_of_city,
        "city string, first_month string, last_month string, months bigint, mean_difference_c double, statistic double",
    )
