"""Compass sector of a wind bearing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_SECTOR = "Unknown"

# The eight 45-degree sectors with their lower and upper bounds in degrees,
# lower bound included.  North wraps around: [337.5, 360] and [0, 22.5).
COMPASS_SECTORS: tuple[tuple[str, float, float], ...] = (
    ("N", 337.5, 22.5),
    ("NE", 22.5, 67.5),
    ("E", 67.5, 112.5),
    ("SE", 112.5, 157.5),
    ("S", 157.5, 202.5),
    ("SW", 202.5, 247.5),
    ("W", 247.5, 292.5),
    ("NW", 292.5, 337.5),
)


def compass_sector(bearing: Column) -> Column:
    """Label a bearing in degrees with its compass sector.

    Bearings outside [0, 360], NaN and NULL are ``'Unknown'``.  The sector
    bounds are compared directly rather than through ``floor((d + 22.5) / 45)``,
    which can push a value just under a bound into the next sector."""
    d = bearing.cast("double")
    north, *others = COMPASS_SECTORS
    label = F.when(
        d.isNull() | F.isnan(d) | (d < 0) | (d > 360), F.lit(UNKNOWN_SECTOR)
    ).when((d >= north[1]) | (d < north[2]), F.lit(north[0]))
    for name, low, high in others:
        label = label.when((d >= low) & (d < high), F.lit(name))
    return label.otherwise(F.lit(UNKNOWN_SECTOR))
