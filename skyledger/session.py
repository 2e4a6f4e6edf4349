"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution (runtime coalescing
# and skew splitting), UTC for the live event times, no web UI.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


# Extra settings for the live consumer.  Window state lives in RocksDB on
# local disk with changelog checkpoints, instead of executor memory, so the
# number of open location-windows is not limited by heap.  Both must be set
# before a query first starts with a new checkpoint.
LIVE_CONF: dict[str, str] = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "skyledger", master: str | None = None, **conf: str) -> SparkSession:
    """A session with ``RECOMMENDED_CONF`` plus ``conf``; on a cluster leave
    ``master`` unset and let ``spark-submit`` decide."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables and stream checkpoints a job creates.

    This is the cluster's ``spark.checkpoint.dir`` when set, otherwise the
    catalog's ``spark.sql.warehouse.dir``.  Both must name storage every
    executor sees (HDFS, an object store, a shared mount) on a cluster; the
    warehouse default is a folder on the local disk, so it is refused there."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        require_shared(root, spark.sparkContext.master)
    return root.rstrip("/")


def require_shared(folder: str, master: str) -> None:
    """Raise if ``folder`` is on a machine's own disk while executors run on
    other machines (any master but ``local`` and ``local[...]``)."""
    on_one_machine = master == "local" or master.startswith("local[")
    if not on_one_machine and folder.startswith(("file:", "/")):
        raise ValueError(
            f"{folder} is a local folder that executors under {master} do not share; "
            "set spark.checkpoint.dir to shared storage"
        )


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and continue from the stored result.

    Used for intermediate results that feed several branches of a plan, so the
    large input behind them is scanned once.  The result is a Parquet table
    under :func:`shared_root`: later readers take only the columns they use,
    and it survives the loss of an executor."""
    spark = df.sparkSession
    path = f"{shared_root(spark)}/skyledger-lineage/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
