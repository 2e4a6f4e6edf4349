"""Joins whose small side is broadcast only after its size has been checked."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a per-file or per-city lookup may have and still be broadcast; a few
# hundred bytes each keeps the broadcast well under 100 MB.
DEFAULT_BROADCAST_ROWS = 200_000


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``facts`` to a lookup table keyed by ``on``.

    The lookup is counted first; up to ``max_broadcast_rows`` rows it is
    broadcast, so the large side is never shuffled.  Beyond that bound the
    join is left to the planner (a shuffled join, with adaptive execution
    splitting skewed keys)."""
    if lookup.count() <= max_broadcast_rows:
        lookup = F.broadcast(lookup)
    return facts.join(lookup, list(on), how)
