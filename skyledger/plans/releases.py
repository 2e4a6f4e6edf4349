"""Versions of tables that belong together, each published in one step.

A table is one or more folders that never change once they are written.  A
release names the folders of every table.  It is published by one small file
that Spark's commit moves into place, so a reader finds the release before it or
the whole new one, whatever fails on the way.  Folders that no release names are
left from a failed run and are never read."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.plans.storage import Warehouse

_RELEASES = "_releases"
_RELEASE_SCHEMA = "version bigint, id string, tables map<string,struct<schema:string,folders:array<string>>>"


@dataclass(frozen=True)
class StoredTable:
    """The schema of a table and its folders, by name."""

    schema: StructType
    folders: tuple[str, ...]

    def __add__(self, added: StoredTable) -> StoredTable:
        """Both tables' rows as one table, without copying any."""
        return StoredTable(self.schema, self.folders + added.folders)


@dataclass(frozen=True)
class Release:
    version: int
    tables: dict[str, StoredTable] = field(default_factory=dict)


class Releases:
    """Releases of the tables under a warehouse folder; one writer at a time."""

    def __init__(self, warehouse: Warehouse):
        self.spark: SparkSession = warehouse.spark
        self.warehouse = warehouse

    def write(self, df: DataFrame, table: str, partition_by: tuple[str, ...] = ()) -> StoredTable:
        """Store rows for ``table`` that no reader sees until they are published."""
        folder = f"part={uuid.uuid4().hex}"
        self.warehouse.overwrite(df, f"{table}/{folder}", partition_by)
        return StoredTable(df.schema, (folder,))

    def read_stored(self, table: str, stored: StoredTable) -> DataFrame:
        """The rows of ``stored``, also before they are published."""
        base = self.warehouse.path(table)
        reader = self.spark.read.schema(stored.schema).option("basePath", base)
        rows = reader.parquet(*[f"{base}/{folder}" for folder in stored.folders])
        return rows.select(*[F.col(f.name).cast(f.dataType) for f in stored.schema])

    def all(self) -> list[Release]:
        """Every published release, oldest first; one row each."""
        try:
            rows = self.spark.read.schema(_RELEASE_SCHEMA).json(self.warehouse.path(_RELEASES)).orderBy("version", "id").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return [
            Release(
                row.version,
                {n: StoredTable(StructType.fromDDL(t.schema), tuple(t.folders)) for n, t in row.tables.items()},
            )
            for row in rows
        ]

    def latest(self) -> Release:
        """The last published release; version 0 without tables if there is none."""
        return (self.all() or [Release(0)])[-1]

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """A table as the latest or an earlier release has it."""
        release = self.latest() if version is None else next(r for r in self.all() if r.version == version)
        return self.read_stored(table, release.tables[table])

    def publish(self, tables: dict[str, StoredTable]) -> Release:
        """Make ``tables`` the current ones; those not named stay as they are."""
        last = self.latest()
        release = Release(last.version + 1, {**last.tables, **tables})
        described = {
            name: (", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in t.schema), list(t.folders))
            for name, t in release.tables.items()
        }
        row = self.spark.createDataFrame([(release.version, uuid.uuid4().hex, described)], _RELEASE_SCHEMA)
        row.coalesce(1).write.mode("append").json(self.warehouse.path(_RELEASES))
        return release
