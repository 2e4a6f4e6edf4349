"""Near-duplicate documents by SimHash, linked with BK-trees.

A document's 64-bit fingerprint takes the majority of each bit over the hashes
of its word shingles, so similar texts get fingerprints that differ in few
bits.  Two fingerprints within ``max_bits`` bits agree on at least two of
``max_bits + 2`` bit blocks; each pair of blocks deals the fingerprints into
shards, and one BK-tree per shard finds the links inside it."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skyledger.llm.components import connected_components
from skyledger.session import cut_lineage
from skyledger.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

# Fingerprints in one BK-tree at most; larger shards are dealt into parts and
# every two parts share a tree.
TREE_FINGERPRINTS = 8192


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text over its shingles of lower-cased words.

    Words are separated by ASCII white space and only A-Z is lower-cased.  A
    text with fewer words than a shingle is one shingle; a text without words
    has fingerprint zero."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(0, len(words) - shingle_words)
    digest = xxhash.xxh64_intdigest
    hashes = [
        digest(joined[start:end], HASH_SEED)
        for start, end in zip(starts[: last + 1].tolist(), ends[-last - 1 :].tolist())
    ]
    votes = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 15):
        part = np.array(hashes[first : first + (1 << 15)], "<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(votes * 2 > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


class BKTree:
    """Fingerprints in a tree: a node's children are keyed by their Hamming
    distance to it."""

    def __init__(self, fingerprints: np.ndarray):
        self.fingerprints = fingerprints
        self.nodes: list[tuple[int, dict[int, int]]] = []
        waiting = [(np.arange(len(fingerprints)), -1, 0)] if len(fingerprints) else []
        while waiting:
            members, parent, distance = waiting.pop()
            node = len(self.nodes)
            pivot, rest = int(members[0]), members[1:]
            self.nodes.append((pivot, {}))
            if parent >= 0:
                self.nodes[parent][1][distance] = node
            if len(rest):
                distances = np.bitwise_count(fingerprints[rest] ^ fingerprints[pivot])
                for value in np.unique(distances).tolist():
                    waiting.append((rest[distances == value], node, value))

    def neighbours(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each stored fingerprint's position with the positions of the queries
        within ``radius`` of it.

        All queries walk the tree together; at each node a query follows only
        the edges that differ from its own distance by at most ``radius``."""
        waiting = [(0, np.arange(len(queries)))] if self.nodes else []
        while waiting:
            node, walking = waiting.pop()
            pivot, children = self.nodes[node]
            distances = np.bitwise_count(queries[walking] ^ self.fingerprints[pivot]).astype(np.int64)
            found = walking[distances <= radius]
            if len(found):
                yield pivot, found
            for edge, child in children.items():
                onward = walking[np.abs(distances - edge) <= radius]
                if len(onward):
                    waiting.append((child, onward))


def _group_roots(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the first one it is linked to, directly or not."""
    if len(fingerprints) == 2:
        near = np.bitwise_count(fingerprints[0] ^ fingerprints[1]) <= radius
        return np.array([0, 0 if near else 1])
    roots = np.arange(len(fingerprints))
    for pivot, found in BKTree(fingerprints).neighbours(fingerprints, radius):
        joined = roots[found]
        least = joined.min()
        if (joined != least).any():
            roots[np.isin(roots, joined)] = least
            if not roots.any():
                break
    return roots


def _shard_keys(fingerprint: Column, max_bits: int) -> Column:
    """One key for every two of ``max_bits + 2`` blocks of the 64 bits."""
    n_blocks = max_bits + 2
    bounds = [64 * i // n_blocks for i in range(n_blocks + 1)]
    blocks = [
        F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        for low, high in zip(bounds, bounds[1:])
    ]
    return F.array(
        *[
            F.struct(F.lit(number).alias("pair"), blocks[i].alias("first"), blocks[j].alias("second"))
            for number, (i, j) in enumerate(combinations(range(n_blocks), 2))
        ]
    )


def fingerprint_links(
    fingerprints: DataFrame, max_bits: int = MAX_BITS, tree_fingerprints: int = TREE_FINGERPRINTS
) -> DataFrame:
    """Links (``a``, ``b``) that join all nodes within ``max_bits`` bits.

    ``fingerprints`` holds distinct values: ``fingerprint`` and ``node``, both
    bigint.  Within a shard every node is linked to the first node of its
    group, so a group of any size gives fewer links than it has nodes."""
    shard = Window.partitionBy("shard")
    parts = F.ceil(F.col("size") * 2 / F.lit(tree_fingerprints)).cast("int")
    part = F.pmod(F.xxhash64("fingerprint"), F.when(F.col("parts") > 2, F.col("parts")).otherwise(1))
    other = F.sequence(F.lit(0), F.greatest(F.col("parts") - 1, F.lit(0)))
    sharded = (
        fingerprints.select("fingerprint", "node", F.explode(_shard_keys(F.col("fingerprint"), max_bits)).alias("shard"))
        .withColumn("size", F.count("*").over(shard))
        .filter("size > 1")
        .withColumn("parts", parts)
        .withColumn("part", part.cast("int"))
        # A shard that fits one tree is a single tree; otherwise each part
        # meets every other part in a tree of their own.
        .withColumn(
            "tree",
            F.explode(
                F.when(F.col("parts") <= 2, F.array(F.struct(F.lit(0).alias("low"), F.lit(0).alias("high")))).otherwise(
                    F.transform(
                        F.filter(other, lambda o: o != F.col("part")),
                        lambda o: F.struct(
                            F.least(o, F.col("part")).alias("low"), F.greatest(o, F.col("part")).alias("high")
                        ),
                    )
                )
            ),
        )
        .select(F.xxhash64("shard", "tree").alias("tree"), "fingerprint", "node")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trees, values, nodes in _whole_trees(batches):
            begins = np.flatnonzero(np.concatenate(([True], trees[1:] != trees[:-1])))
            a, b = [], []
            for low, high in zip(begins.tolist(), [*begins[1:].tolist(), len(trees)]):
                roots = _group_roots(values[low:high], max_bits)
                moved = np.flatnonzero(roots != np.arange(high - low))
                a.append(nodes[low:high][moved])
                b.append(nodes[low:high][roots[moved]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"]
            )

    return sharded.repartition("tree").sortWithinPartitions("tree").mapInArrow(link, "a bigint, b bigint")


def _whole_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sorted rows (tree, fingerprint, node) in chunks that never cut a tree."""
    kept = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        rows[1] = rows[1].view(np.uint64)
        if kept is not None:
            rows = [np.concatenate(pair) for pair in zip(kept, rows)]
        cut = int(np.searchsorted(rows[0], rows[0][-1]))
        if cut:
            yield tuple(column[:cut] for column in rows)
        kept = [column[cut:] for column in rows]
    if kept is not None:
        yield tuple(kept)


def near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Group documents whose fingerprints are linked by ``max_bits`` bits or less.

    Returns (``doc_id``, ``fingerprint``, ``component_id``) for every row of
    ``docs``: the fingerprint as bigint and the smallest id among all documents
    that can be reached over links, the document's own included.  NULL, empty
    and blank texts have fingerprint zero and are linked like any other.  Ids are
    integers and may be repeated.  Rows without an id are linked too, and have a
    NULL component only if no row they reach has an id.  Other columns are ignored."""

    @F.arrow_udf("bigint")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            hashes = [simhash(value.as_py() or b"", shingle_words) for value in batch.cast(pa.binary())]
            yield pa.array(np.array(hashes, np.uint64).view(np.int64))

    hashed = cut_lineage(
        docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), fingerprint(text).alias("fingerprint"))
    )
    distinct = cut_lineage(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    # Links are between fingerprints, so rows without an id are linked like any other.
    links = fingerprint_links(distinct.select("fingerprint", F.col("fingerprint").alias("node")), max_bits)
    components = cut_lineage(
        distinct.join(connected_components(links), F.col("fingerprint") == F.col("vertex"), "left").select(
            "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
        )
    )
    smallest = cut_lineage(components.groupBy("component").agg(F.min("least").alias("component_id")))
    labels = components.join(smallest, "component").select("fingerprint", "component_id")
    return hashed.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
