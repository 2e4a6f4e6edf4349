"""Compaction of the live tables, so that the consumer can run for months.

The consumer adds one partition per micro-batch to every table.  Compaction
moves all committed micro-batches into one partition: window tables keep the
last revision of each window, flat tables keep every row.  Run it while the
consumer is stopped::

    python -m skyledger.streaming.compaction --warehouse DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.plans.storage import Warehouse
from skyledger.session import cut_lineage
from skyledger.streaming.consumer import (
    BATCH_PARTITIONING,
    FLAT_QUERY,
    PROCESSED_TABLE,
    RAW_TABLE,
    UNPARSED_TABLE,
    WINDOW_QUERY,
    WINDOW_TABLES,
    live_schemas,
)

# Partition of the compacted rows.  Micro-batches count from 0, so none ever
# replaces it, and any later revision of a window wins over it.
COMPACTED_BATCH = -1


def last_committed_batch(warehouse: Warehouse, query_name: str) -> int:
    """The last micro-batch that a query's checkpoint has committed, or -1.

    A later one may have written its rows, but runs again after a restart."""
    commits = warehouse.spark.read.text(f"{warehouse.checkpoint_path(query_name)}/commits")
    number = F.regexp_extract(F.col("_metadata.file_name"), r"^(\d+)$", 1).try_cast("bigint")
    return commits.agg(F.coalesce(F.max(number), F.lit(-1))).first()[0]


def last_revisions(revisions: DataFrame) -> DataFrame:
    """The revision with the greatest ``batch_id`` of every location-window."""
    key = ["location_name", "window_start"]
    rest = [c for c in revisions.columns if c not in (*key, "batch_id")]
    last = F.max(F.struct("batch_id", *rest)).alias("last")
    return revisions.groupBy(*key).agg(last).select(*key, "last.*").select(*revisions.columns)


def _compact(warehouse: Warehouse, table: str, committed: int, keep) -> None:
    rows = warehouse.read(table, live_schemas()[table])
    batch = F.col("batch_id")
    if rows.where((batch > COMPACTED_BATCH) & (batch <= committed)).isEmpty():
        return
    merged = keep(rows.where(batch <= committed)).withColumn("batch_id", F.lit(COMPACTED_BATCH).cast("bigint"))
    # Stored before the table is replaced: a table cannot be read while it is
    # overwritten, and the copy outlives a write that fails half way.
    copy = cut_lineage(merged.unionByName(rows.where(batch > committed)))
    warehouse.overwrite(copy, table, BATCH_PARTITIONING)


def compact_live_tables(warehouse: Warehouse) -> None:
    """Merge the committed micro-batches of all live tables.

    Readers see the same rows before and after; a second run finds nothing to
    do.  Micro-batches not yet committed keep their partition, so a consumer
    restarted from its checkpoint replaces them as always."""
    committed = last_committed_batch(warehouse, WINDOW_QUERY)
    for table in WINDOW_TABLES.values():
        _compact(warehouse, table, committed, last_revisions)
    committed = last_committed_batch(warehouse, FLAT_QUERY)
    for table in (RAW_TABLE, PROCESSED_TABLE, UNPARSED_TABLE):
        _compact(warehouse, table, committed, lambda rows: rows)


def main(argv: list[str] | None = None) -> None:
    """Compact the live tables of a warehouse whose consumer is stopped."""
    from skyledger.session import build_session

    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--warehouse", required=True, help="folder of the live tables")
    args = parser.parse_args(argv)
    compact_live_tables(Warehouse(build_session("skyledger-compact"), args.warehouse))


if __name__ == "__main__":
    main()
