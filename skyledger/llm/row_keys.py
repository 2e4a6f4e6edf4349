"""Keys that tell every row of a table of documents from every other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import cut_lineage


def with_row_keys(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, str]:
    """``docs`` and the name of a column of distinct integers in the order of the ids.

    This is ``doc_id`` itself if no id is repeated or NULL.  Otherwise a column
    is added: rows with equal ids follow each other in an order given by their
    texts, and rows without an id come last."""
    ids = docs.select(F.col(doc_id).alias("id")).groupBy("id").agg(F.count("*").alias("n"))
    if ids.filter("n > 1 OR id IS NULL").isEmpty():
        return docs, doc_id
    # Stored first, so that each row keeps its number however often it is read.
    stored = cut_lineage(docs.withColumn("_stored_at", F.monotonically_increasing_id()))
    ordered = stored.select("_stored_at", F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash")).orderBy(
        F.col("id").asc_nulls_last(), "hash", "_stored_at"
    )
    keys = cut_lineage(ordered.select("_stored_at", F.monotonically_increasing_id().alias("_row_key")))
    return stored.join(keys, "_stored_at").drop("_stored_at"), "_row_key"
