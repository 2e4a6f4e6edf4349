"""Repair of the stored observations after a consumer fault.

The observations of a topic are stored with their record's topic, partition and
offset.  If the consumer went wrong at some moment, the records from then on are
read again: a replay is a stream over the topic that starts at a given offset of
each partition and appends new versions to a table of its own.  A stored row is
hidden as soon as the table has a newer version of its record, so each
micro-batch swaps its rows in one write, and rows before the starting offsets are
neither rewritten nor compared.

Replays are numbered.  Starting one again under its number resumes it; the
versions of a later one win over those of all before it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.joins import join_lookup
from skyledger.plans.storage import Warehouse
from skyledger.schemas import OBSERVATION_LEAVES
from skyledger.sources.messages import RECORD_ID_COLUMNS, decode_observations
from skyledger.streaming.consumer import BATCH_PARTITIONING, start_stream, tag_batch

RECORDS_TABLE = "observation_records"
REPLAYED_TABLE = "replayed_records"
STARTS_TABLE = "replay_starts"

_PLACE = ["topic", "partition"]
_RECORD_FIELDS = ", ".join(
    ["topic string", "partition int", "offset bigint"]
    + [f"{name} {kind.simpleString()}" for _, name, kind in OBSERVATION_LEAVES]
)
_RECORDS_SCHEMA = f"{_RECORD_FIELDS}, batch_id bigint"
_REPLAYED_SCHEMA = f"{_RECORD_FIELDS}, replay int, batch_id bigint"
_STARTS_SCHEMA = "topic string, partition int, first_offset bigint, replay int"


def start_records_table(records: DataFrame, warehouse: Warehouse, trigger: str | None = None) -> StreamingQuery:
    """Append the observation of every topic record, with the record's place."""

    def write(target: Warehouse, batch: DataFrame, batch_id: int) -> None:
        target.replace_partitions(tag_batch(batch, batch_id), RECORDS_TABLE, BATCH_PARTITIONING)

    return start_stream(decode_observations(records, RECORD_ID_COLUMNS), RECORDS_TABLE, warehouse, write, trigger, "append")


def starting_offsets(records: DataFrame, start: datetime) -> DataFrame:
    """Per topic and partition, the lowest offset of a record with a timestamp at
    or after ``start``, as ``first_offset``; partitions without one are left out."""
    return (
        records.where(F.col("timestamp") >= F.lit(start)).groupBy(*_PLACE).agg(F.min("offset").alias("first_offset"))
    )


def start_replay(
    records: DataFrame, offsets: DataFrame, warehouse: Warehouse, replay: int = 1, trigger: str | None = None
) -> StreamingQuery:
    """Read a stream of topic records again from ``offsets`` (the columns of
    :func:`starting_offsets`) on, every record whatever its timestamp.

    New records do not change the offsets of a start time, so a replay that was
    stopped resumes with the same ones."""
    columns = [*_PLACE, "first_offset"]
    warehouse.replace_partitions(offsets.select(*columns, F.lit(replay).alias("replay")), STARTS_TABLE, ("replay",))
    kept = warehouse.read(STARTS_TABLE, _STARTS_SCHEMA).where(F.col("replay") == replay).select(*columns)
    least = kept.agg(F.min("first_offset")).first()[0]
    # The lowest start reaches the archive's scan; the join holds each partition to its own.
    wanted = records.where(F.col("offset") >= F.lit(least).cast("bigint"))
    wanted = join_lookup(wanted, kept, _PLACE).where("offset >= first_offset").drop("first_offset")

    def write(target: Warehouse, batch: DataFrame, batch_id: int) -> None:
        rows = tag_batch(batch.withColumn("replay", F.lit(replay)), batch_id)
        target.replace_partitions(rows, REPLAYED_TABLE, ("replay", *BATCH_PARTITIONING))

    decoded = decode_observations(wanted, RECORD_ID_COLUMNS)
    return start_stream(decoded, f"replay_{replay}", warehouse, write, trigger, "append")


def read_records(warehouse: Warehouse) -> DataFrame:
    """The newest version of every stored record, and whether it was ``replayed``."""
    stored = warehouse.read(RECORDS_TABLE, _RECORDS_SCHEMA).drop("batch_id").withColumn("replayed", F.lit(False))
    replayed = warehouse.read(REPLAYED_TABLE, _REPLAYED_SCHEMA).drop("batch_id")
    starts = warehouse.read(STARTS_TABLE, _STARTS_SCHEMA).groupBy(*_PLACE).agg(F.min("first_offset").alias("first_offset"))
    placed = join_lookup(stored, starts, _PLACE, "left")
    doubtful = F.coalesce(F.col("offset") >= F.col("first_offset"), F.lit(False))
    fields = [c for c in replayed.columns if c not in (*RECORD_ID_COLUMNS, "replay")]
    newest = (
        replayed.groupBy(*RECORD_ID_COLUMNS)
        .agg(F.max_by(F.struct(*fields), "replay").alias("newest"))
        .select(*RECORD_ID_COLUMNS, "newest.*", F.lit(True).alias("replayed"))
    )
    return (
        placed.where(~doubtful)
        .unionByName(placed.where(doubtful).join(replayed, list(RECORD_ID_COLUMNS), "left_anti"))
        .drop("first_offset")
        .unionByName(newest)
    )
