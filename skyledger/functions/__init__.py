"""Column expressions shared by the batch and live jobs.

Every helper returns a :class:`pyspark.sql.Column` built from built-in Spark
functions, so it stays inside whole-stage code generation.
"""

from skyledger.functions.calendar import (
    at_or_after,
    day_label,
    event_time,
    is_winter_month,
    parse_hour_text,
    winter_flag,
)
from skyledger.functions.compass import COMPASS_SECTORS, compass_sector

__all__ = [
    "COMPASS_SECTORS",
    "at_or_after",
    "compass_sector",
    "day_label",
    "event_time",
    "is_winter_month",
    "parse_hour_text",
    "winter_flag",
]
