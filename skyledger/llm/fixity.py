"""Web archives (WARC) and a fixity audit of their replicas with hash trees.

Every record is hashed once per replica.  The hashes of the records in each
range of offsets, in order, are hashed again, and so on up to one root per
archive.  An audit compares the roots and follows only branches that differ, so
what it reads beyond the roots grows with the damage, not with the archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skyledger.session import cut_lineage

# Bytes of an archive under one lowest node of the tree, and children a node has.
LEAF_BYTES = 1 << 18
FAN_OUT = 16


def warc_records(pages: DataFrame, archive: Column, date: str, page_id: str = "page_id") -> DataFrame:
    """Pages as records of WARC files: ``archive``, ``offset`` in it, ``record``.

    ``pages`` has ``page_id``, ``url`` and ``html``; NULL counts as empty text.
    ``archive`` names the file of each page, whose records are in the order of
    their ids, and ``date`` (like ``2024-01-31T00:00:00Z``) is the capture date
    of all.  The records of a file, joined in order of offset, are the file."""
    body = F.coalesce("html", F.lit("")).cast("binary")
    name = F.md5(F.concat_ws(" ", F.col(page_id).cast("string"), "url").cast("binary"))
    uuid = F.concat_ws("-", *[F.substring(name, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"),
        uuid,
        F.lit(">\r\nWARC-Target-URI: "),
        F.coalesce("url", F.lit("")),
        F.lit(f"\r\nWARC-Date: {date}\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"),
    )
    before = Window.partitionBy("archive").orderBy("_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    return (
        pages.select(
            archive.cast("string").alias("archive"),
            F.col(page_id).alias("_id"),
            F.concat(header.cast("binary"), body, F.lit("\r\n\r\n").cast("binary")).alias("record"),
        )
        .withColumn("offset", F.coalesce(F.sum(F.octet_length("record").cast("bigint")).over(before), F.lit(0)))
        .select("archive", "offset", "record")
    )


def hash_tree(records: DataFrame, levels: int, leaf_bytes: int = LEAF_BYTES, fan_out: int = FAN_OUT) -> DataFrame:
    """The hash tree of each archive: ``archive``, ``level``, ``place``, ``hash``.

    Level 0 has the records, placed by offset.  A node of level 1 covers
    ``leaf_bytes`` of offsets and one of each higher level ``fan_out`` nodes of
    the level below, up to ``levels``.  Records repeated at one offset with the
    same bytes count once; a NULL archive is an archive of its own."""
    nodes = records.select(
        "archive", F.lit(0).alias("level"), F.col("offset").alias("place"), F.sha2("record", 256).alias("hash")
    ).distinct()
    nodes = cut_lineage(nodes)
    tree = nodes
    for level in range(1, levels + 1):
        place = F.floor(F.col("place") / (leaf_bytes if level == 1 else fan_out)).cast("bigint")
        children = F.array_sort(F.collect_list(F.struct("place", "hash")))
        content = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c.place.cast("string"), c.hash)), ",")
        nodes = nodes.groupBy("archive", place.alias("place")).agg(F.sha2(content.cast("binary"), 256).alias("hash"))
        nodes = cut_lineage(nodes.select("archive", F.lit(level).alias("level"), "place", "hash"))
        tree = tree.union(nodes)
    return tree


def tree_levels(largest_offset: int, leaf_bytes: int = LEAF_BYTES, fan_out: int = FAN_OUT) -> int:
    """Levels that bring every archive up to ``largest_offset`` under one root."""
    levels, covered = 1, leaf_bytes
    while covered <= largest_offset:
        levels, covered = levels + 1, covered * fan_out
    return levels


def audit_replicas(
    ours: DataFrame, theirs: DataFrame, leaf_bytes: int = LEAF_BYTES, fan_out: int = FAN_OUT
) -> DataFrame:
    """Records in which two replicas of the same archives differ.

    Both have ``archive``, ``offset`` and ``record``.  Returns ``archive``,
    ``offset``, the SHA-256 of the record in each replica (``ours``, ``theirs``)
    and ``finding``: ``changed``, or ``missing`` from or ``added`` in theirs.
    Equal replicas give no rows."""
    offsets = ours.select("offset").union(theirs.select("offset"))
    levels = tree_levels(offsets.agg(F.max("offset")).first()[0] or 0, leaf_bytes, fan_out)
    a, b = (hash_tree(records, levels, leaf_bytes, fan_out) for records in (ours, theirs))
    suspects = None
    for level in range(levels, -1, -1):
        sides = []
        for tree, name in ((a, "ours"), (b, "theirs")):
            nodes = tree.filter(F.col("level") == level).select("archive", "place", F.col("hash").alias(name))
            if suspects is not None:
                parent = F.floor(nodes.place / (fan_out if level else leaf_bytes)).cast("bigint")
                above = suspects.select(F.col("archive").alias("_archive"), F.col("place").alias("_place"))
                nodes = nodes.join(
                    above, nodes.archive.eqNullSafe(above._archive) & (parent == above._place), "left_semi"
                )
            sides.append(nodes)
        suspects = _differences(*sides, places_only=level > 0)
        if level:
            suspects = cut_lineage(suspects)
    finding = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "added").otherwise("changed")
    return suspects.select("archive", F.col("place").alias("offset"), "ours", "theirs", finding.alias("finding"))


def _differences(ours: DataFrame, theirs: DataFrame, places_only: bool) -> DataFrame:
    """Places whose hashes differ or that only one side has.

    Several different records may claim one offset in a damaged replica, so
    their hashes are compared as a set."""
    both = ours.select("archive", "place", "ours", F.lit(None).cast("string").alias("theirs")).union(
        theirs.select("archive", "place", F.lit(None).cast("string"), "theirs")
    )
    grouped = both.groupBy("archive", "place").agg(
        *[F.array_join(F.array_sort(F.collect_set(side)), ",").alias(side) for side in ("ours", "theirs")]
    )
    grouped = grouped.filter("ours != theirs")
    if places_only:
        return grouped.select("archive", "place")
    return grouped.select("archive", "place", *[F.nullif(F.col(s), F.lit("")).alias(s) for s in ("ours", "theirs")])
