"""Named tables kept as Parquet datasets under one root folder.

The batch half keeps the fact table ``data`` (partitioned by city, so one
city's rows can be replaced in a single write) and the summary tables
``winter``, ``wind`` and ``cloudy_season``.  The live half keeps ``raw``,
``processed``, ``unparsed`` and the window revision tables, all partitioned
by the micro-batch that wrote them so a replayed batch replaces its own
output instead of adding to it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.session import shared_root

FACT_TABLE = "data"
WINTER_TABLE = "winter"
WIND_TABLE = "wind"
CLOUDY_SEASON_TABLE = "cloudy_season"


def _grouped(df: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
    """Rows of one partition brought together before they are written, so a
    task writes few files; adaptive execution splits large partitions."""
    return df.hint("rebalance", *partition_by) if partition_by else df


class Warehouse:
    """A folder of named Parquet tables.

    Writes go through Spark's file commit protocol: a failed or retried task,
    or a lost executor, leaves no partial files, and a write of a partitioned
    table can replace just the partitions it carries.  Plain Parquet has no
    transactions, so a whole overwrite job that fails can leave its table
    incomplete until the job is rerun; every write here is safe to rerun."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Schemas of the tables written here: a table that has had no rows yet
        # has no files to read a schema from.
        self.schemas: dict[str, StructType] = {}

    @classmethod
    def for_run(cls, spark: SparkSession, label: str = "run") -> Warehouse:
        """A new, empty warehouse in the cluster's shared folder, for one run."""
        return cls(spark, f"{shared_root(spark)}/skyledger-{label}-{uuid.uuid4().hex[:12]}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint_path(self, query_name: str) -> str:
        """Checkpoint folder of a streaming query writing into this warehouse."""
        return f"{self.root}/_checkpoints/{query_name}"

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table; with ``schema`` the partition columns keep its types.

        A table written by this object is read with the schema it was written
        with, and has no rows if only empty frames were written."""
        schema = schema or self.schemas.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def overwrite(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> None:
        """Replace the whole table with ``df``, also in sessions that replace
        single partitions by default."""
        self.schemas[name] = df.schema
        writer = _grouped(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def append(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> None:
        """Add the rows of ``df``; running it twice adds them twice."""
        self.schemas.setdefault(name, df.schema)
        writer = _grouped(df, partition_by).write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def replace_partitions(self, df: DataFrame, name: str, partition_by: tuple[str, ...]) -> None:
        """Replace exactly the partitions that ``df`` has rows for, in one write.

        Other partitions stay as they are.  Rewriting the same rows again
        leaves the table unchanged, which makes the write idempotent."""
        self.schemas[name] = df.schema
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.path(name))
        )

    def register_views(self, names: list[str]) -> None:
        """Expose stored tables as temporary views of the session, so they can
        be queried by name with ``spark.sql``."""
        for name in names:
            self.read(name).createOrReplaceTempView(name)

    def register_tables(self, partitioning: dict[str, tuple[str, ...]], database: str) -> None:
        """Add stored tables to the session's catalog under ``database``, so that
        every session sharing that catalog can query them by name.

        ``partitioning`` gives the partition columns of each table.  The files
        stay where they are; a table that is already registered is kept, and
        its new partitions are found."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        for name, columns in partitioning.items():
            # The reader's field order and nullability are those of the files.
            fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.read(name).schema)
            by = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in columns)})" if columns else ""
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({fields}) USING parquet {by} "
                f"LOCATION '{self.path(name)}'"
            )
            if columns:
                self.spark.catalog.recoverPartitions(f"`{database}`.`{name}`")

    def row_count(self, name: str) -> int:
        """Number of rows stored in a table (answered from Parquet footers)."""
        return self.read(name).count()
