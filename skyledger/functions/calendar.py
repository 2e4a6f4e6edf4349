"""Calendar expressions: years, days, the winter flag and time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Months that make up a winter; December joins the January and February of
# its own calendar year.
WINTER_MONTHS = (12, 1, 2)

# Shapes accepted for the CSV hour stamp and for the live event time.
_HOUR_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$"
_EVENT_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$"


def day_label(time: Column) -> Column:
    """The calendar day of a timestamp as ``yyyy-MM-dd`` text (NULL stays NULL)."""
    return F.date_format(time, "yyyy-MM-dd")


def is_winter_month(month: Column) -> Column:
    """True for December, January and February; NULL for a NULL month."""
    return month.isin(*WINTER_MONTHS)


def winter_flag(time: Column) -> Column:
    """1 when ``time`` falls in December, January or February, else 0.

    A NULL time gives 0, so its rows land in the non-winter group."""
    return F.when(is_winter_month(F.month(time)), F.lit(1)).otherwise(F.lit(0))


def at_or_after(time: Column, wall_time: str) -> Column:
    """``time >= wall_time`` for a zone-less bound such as ``'2000-01-01 00:00:00'``.

    The bound is a constant of the column's own type, so Parquet receives it as
    a pushed filter (a ``year(time) >= n`` test would not be pushed)."""
    return time >= F.lit(wall_time).cast("timestamp_ntz")


def parse_hour_text(text: Column) -> Column:
    """Parse a CSV hour stamp like ``1990-01-01T00:00`` into a zone-less timestamp.

    Anything not of exactly that shape, or naming an impossible date, gives
    NULL.  The result does not depend on the session time zone."""
    return F.when(text.rlike(_HOUR_TEXT), text.try_cast("timestamp_ntz"))


def event_time(text: Column) -> Column:
    """Event time of a live reading: ``yyyy-MM-dd HH:mm`` wall time read as UTC.

    Returns a zoned ``timestamp`` (watermarks need one).  NULL, other formats
    such as ``16.01.2024 14:15``, or impossible dates give NULL, and such rows
    join no window."""
    shaped = F.when(text.rlike(_EVENT_TEXT), F.concat(text, F.lit("Z")))
    return F.try_to_timestamp(shaped, F.lit("yyyy-MM-dd HH:mmX"))
