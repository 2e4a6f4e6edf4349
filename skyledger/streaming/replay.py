"""Replay an archived topic through a consumer, slice by slice in offset order.

Each slice is an offset range appended to a landing folder, after which the
consumer runs one trigger over what has arrived; the consumer stops after
every slice and restarts from its checkpoint for the next, as after a
redeploy.  The slices take contiguous offset ranges of every partition, as a
broker source with a per-trigger offset budget would.  Used to rebuild the
tables after an outage, to watch late data meet the watermark, and to check
that restarts neither lose nor double records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import event_time
from skyledger.session import cut_lineage
from skyledger.sources.messages import decode_observations


def offset_slices(records: DataFrame, slices: int) -> list[tuple[int, int]]:
    """``slices`` contiguous half-open offset ranges covering every record.

    Only the minimum and maximum offset reach the driver."""
    bounds = records.agg(F.min("offset").alias("low"), F.max("offset").alias("high")).first()
    if bounds is None or bounds["low"] is None:
        return []
    low, high = bounds["low"], bounds["high"] + 1
    step = max(1, -(-(high - low) // slices))
    return [(start, min(start + step, high)) for start in range(low, high, step)]


def replay_archive(
    spark: SparkSession,
    records: DataFrame,
    landing: str,
    slices: int,
    run_trigger: Callable[[str], None],
) -> int:
    """Land ``records`` in ``slices`` offset slices under ``landing`` and call
    ``run_trigger(landing)`` after each one; returns the slices replayed.

    The offset bound of each slice is pushed down to the Parquet scan, so a
    slice reads only the row groups it needs."""
    ranges = offset_slices(records, slices)
    for start, stop in ranges:
        part = records.where((F.col("offset") >= start) & (F.col("offset") < stop))
        part.write.mode("append").parquet(landing)
        run_trigger(landing)
    return len(ranges)


def replay_in_time_order(
    records: DataFrame, landing: str, slices: int, run_trigger: Callable[[str], None]
) -> None:
    """Like :func:`replay_archive`, in up to ``slices`` slices of event time, so
    that no reading arrives after the watermark has passed it.

    Slices are cut between two readings of one location less than half an hour
    apart, where windows are still changing.  Records without an event time
    come with the first slice."""
    seconds = F.unix_timestamp(event_time(F.col("last_updated"))).alias("_seconds")
    decoded = decode_observations(records, keep=tuple(records.columns))
    timed = cut_lineage(decoded.select(*records.columns, seconds, F.col("location_name").alias("_location")))
    busy = timed.groupBy("_location", F.floor(F.col("_seconds") / 1800)).agg(
        F.min("_seconds").alias("first"), F.max("_seconds").alias("last")
    )
    shares = [i / slices for i in range(1, slices)]
    cuts = busy.where("first < last").agg(F.percentile_approx("last", shares)).first()[0]
    passed = [F.when(F.col("_seconds") >= cut, 1).otherwise(0) for cut in sorted(set(cuts or ()))]
    number = sum(passed, F.lit(0))
    for i in range(len(passed) + 1):
        timed.where(number == i).select(*records.columns).write.mode("append").parquet(landing)
        run_trigger(landing)
