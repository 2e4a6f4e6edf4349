"""How often tokens of two vocabularies meet, corpus-wide, and per document.

Documents are encoded once, in chunks.  A chunk's records of pair and document
are split by the token of side ``a`` into runs: sorted pairs, each with its
number of documents, compressed.  The runs of a part are merged through a heap,
a bounded number at a time, until one is left.  It lists the pairs of each ``a``
together, so one pass finds the highest count of each.  The totals then flow
past the runs again, which sends every chunk the counts of its own pairs.

Only runs travel between tasks to be merged: a pair that every document holds is
one entry of each chunk."""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from skyledger.llm.alignment import align, default_vocabulary_files, group_texts, read_vocabularies, tokenizer_pair
from skyledger.session import cut_lineage
from skyledger.sources.tables import read_table

# Bytes of text per chunk; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 22

# Parts that the tokens of side a are dealt to, and runs merged at once.
PARTS = 512
FAN_IN = 256

_ID_BITS = 24
_PART_SHIFT = np.uint64(2 * _ID_BITS)

_COMPRESSOR = zstandard.ZstdCompressor(level=1)
_DECOMPRESSOR = zstandard.ZstdDecompressor()


def pack(*columns: np.ndarray) -> bytes:
    """Unsigned integers of equally long columns, compressed; bytes of the same
    weight stand together."""
    table = np.array(columns, "<u8").reshape(-1, 1)
    return _COMPRESSOR.compress(np.ascontiguousarray(table.view(np.uint8).T))


def unpack(packed: bytes, n_columns: int) -> np.ndarray:
    data = np.frombuffer(_DECOMPRESSOR.decompress(packed), np.uint8)
    return np.ascontiguousarray(data.reshape(8, -1).T).view("<u8").reshape(n_columns, -1)


def _steps(values: np.ndarray) -> np.ndarray:
    """Rising values as the steps between them, which compress well."""
    return np.diff(values, prepend=np.uint64(0))


def _pair_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Pairs as numbers that sort by part, then ``a``, then ``b``."""
    a = a.astype(np.uint64)
    return (a % np.uint64(PARTS)) << _PART_SHIFT | a << np.uint64(_ID_BITS) | b.astype(np.uint64)


def merge_runs(runs: Iterable[bytes]) -> bytes:
    """One run for several: a heap yields their pairs in order, and the numbers
    of documents of equal ones are added."""
    streams = []
    for run in runs:
        steps, counts = unpack(run, 2)
        streams.append(zip(np.cumsum(steps).tolist(), counts.tolist()))
    pairs, totals, last = [], [], None
    for pair, count in heapq.merge(*streams):
        if pair == last:
            totals[-1] += count
        else:
            pairs.append(pair)
            totals.append(count)
            last = pair
    return pack(_steps(np.array(pairs, np.uint64)), np.array(totals, np.uint64))


def with_best(run: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a merged run, and twice their counts, plus one where no pair of
    the same ``a`` has a higher one."""
    steps, counts = unpack(run, 2)
    pairs = np.cumsum(steps)
    first = np.flatnonzero(np.diff(pairs >> np.uint64(_ID_BITS), prepend=np.uint64(2**64 - 1)) != 0)
    highest = np.repeat(np.maximum.reduceat(counts, first), np.diff(np.append(first, len(pairs))))
    return pairs, counts * np.uint64(2) + (counts == highest)


def _encoded(docs: DataFrame, files: tuple[str, str], group_text: bool, chunk_bytes: int) -> DataFrame:
    """Documents with the places of their pairs in their chunk's list, and the
    runs that make up this list, in one table (a run has a ``part``)."""
    vocabularies = docs.sparkSession.sparkContext.broadcast(read_vocabularies(files))
    names = ["chunk", "part", "id", "n_a", "n_b", "n_groups", "n_links", "groups", "data"]

    def chunk_rows(chunk: int, ids: list, texts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(*vocabularies.value)
        n_a, n_b = (np.array([len(text[side]) for text in texts], np.int64) for side in (0, 1))
        of_a, of_b = np.concatenate(([0], np.cumsum(n_a))), np.concatenate(([0], np.cumsum(n_b)))
        ids_a, ids_b = (np.concatenate([text[side] for text in texts]) for side in (0, 1))
        found = align(pair.a.sizes[ids_a], pair.b.sizes[ids_b])
        keys = _pair_keys(ids_a[found.link_a], ids_b[found.link_b])
        of_link = np.searchsorted(found.link_a, of_a)
        n_groups = np.diff(np.searchsorted(np.flatnonzero(found.last_a), of_a))
        groups = group_texts(pair, ids_a, ids_b, found, of_a, of_b)
        if not group_text:
            groups = [g and hashlib.sha256(g.encode()).hexdigest() for g in groups]
        listed = np.unique(keys)
        holders, data = np.zeros(len(listed), np.uint64), []
        for start, end in zip(of_link, of_link[1:]):
            own, times = np.unique(keys[start:end], return_counts=True)
            places = np.searchsorted(listed, own).astype(np.uint64)
            holders[places] += np.uint64(1)
            data.append(pack(_steps(places), times.astype(np.uint64)) if len(own) else None)
        columns = [ids, n_a, n_b, n_groups, np.diff(of_link), groups, data]
        yield rows(chunk, [None] * len(ids), columns)
        first = np.flatnonzero(np.diff(listed >> _PART_SHIFT, prepend=np.uint64(2**64 - 1)) != 0)
        if len(first):
            parts = (listed[first] >> _PART_SHIFT).astype(np.int32)
            runs = [pack(_steps(p), n) for p, n in zip(np.split(listed, first[1:]), np.split(holders, first[1:]))]
            yield rows(chunk, parts, [[None] * len(parts)] * 6 + [runs])

    def rows(chunk: int, parts, columns: list) -> pa.RecordBatch:
        kinds = [pa.int32(), id_kind, *[pa.int64()] * 4, pa.string(), pa.binary()]
        arrays = [pa.array(np.full(len(parts), chunk, np.int64))]
        return pa.RecordBatch.from_arrays(arrays + [pa.array(c, k) for c, k in zip([parts, *columns], kinds)], names)

    id_type = docs.schema["id"].dataType
    id_kind = to_arrow_type(id_type)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(*vocabularies.value)
        chunk, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py()
                ids.append(doc_id.as_py())
                texts.append(pair.encode(text))
                size += len(text or "") + 1
                if size >= chunk_bytes:
                    yield from chunk_rows(chunk, ids, texts)
                    chunk, ids, texts, size = chunk + 1, [], [], 0
        if ids:
            yield from chunk_rows(chunk, ids, texts)

    kinds = ["bigint", "int", id_type.simpleString(), *["bigint"] * 4, "string", "binary"]
    return cut_lineage(docs.mapInArrow(encode, ", ".join(f"{name} {kind}" for name, kind in zip(names, kinds))))


def _group(n_groups: int) -> Column:
    return F.pmod(F.xxhash64("chunk"), F.lit(n_groups)).alias("chunk")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _batch(schema: dict[str, pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, schema.values())], list(schema))


_RUN = {"part": pa.int32(), "chunk": pa.int64(), "data": pa.binary()}


def _merged(runs: DataFrame, n_chunks: int, fan_in: int) -> DataFrame:
    """One run per part, with the pairs of all chunks."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, gathered = None, []
        for part, chunk, run in _rows(batches):
            if (part, chunk) != key and gathered:
                yield _batch(_RUN, [(*key, merge_runs(gathered))])
                gathered = []
            key = part, chunk
            gathered.append(run)
        if gathered:
            yield _batch(_RUN, [(*key, merge_runs(gathered))])

    while True:
        n_chunks = math.ceil(n_chunks / fan_in)
        grouped = runs.select("part", _group(n_chunks), "data").repartition("part", "chunk")
        runs = grouped.sortWithinPartitions("part", "chunk").mapInArrow(merge, "part int, chunk bigint, data binary")
        if n_chunks <= 1:
            return runs


def _counts_of_runs(runs: DataFrame, totals: DataFrame, n_chunks: int, fan_in: int) -> DataFrame:
    """For each run, the counts of its pairs as :func:`with_best` gives them.

    The totals of a part go once to each group of about ``fan_in`` chunks."""
    n_groups = math.ceil(n_chunks / fan_in)
    copies = totals.select("part", F.explode(F.expr(f"sequence(0L, {n_groups - 1}L)")).alias("group"), "data")
    both = copies.withColumn("chunk", F.lit(None).cast("bigint")).unionByName(
        runs.select("part", _group(n_groups).alias("group"), "data", "chunk")
    )

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for part, _, data, chunk in _rows(batches):
            if chunk is None:
                pairs, counts = with_best(data)
            else:
                own = np.cumsum(unpack(data, 2)[0])
                found.append((part, chunk, pack(counts[np.searchsorted(pairs, own)])))
            if len(found) >= 256:
                yield _batch(_RUN, found)
                found = []
        yield _batch(_RUN, found)

    dealt = both.repartition("part", "group").sortWithinPartitions("part", "group", F.col("chunk").asc_nulls_first())
    return dealt.mapInArrow(look_up, "part int, chunk bigint, data binary")


def link_tokens(
    docs: DataFrame,
    files: tuple[str, str],
    doc_id: str = "doc_id",
    text: str = "text",
    group_text: bool = True,
    chunk_bytes: int = CHUNK_BYTES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Align the tokens of two vocabularies in every text and count the links.

    ``files`` names a byte-level BPE vocabulary (side a) and a sentencepiece
    model (side b).  Tokens are linked if their bytes overlap.  Returns one row
    per document: ``doc_id``; ``n_a``, ``n_b``, ``n_groups``, ``n_links``;
    ``n_best``, the links whose pair of ids no other pair of the same a exceeds
    in documents that hold it; ``count_sum``, the sum of these document counts
    over the links; and ``groups``, as :func:`alignment.group_texts` writes them,
    or their SHA-256 if not ``group_text``, since the texts are twice as long as
    the documents.

    NULL and empty texts, and texts that a side does not encode byte by byte,
    have no tokens: zeros and empty ``groups``.  Ids may be of any type, repeated
    or NULL; every row is a document of its own.  Other columns are left out."""
    encoded = _encoded(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), files, group_text, chunk_bytes)
    runs = encoded.filter("part IS NOT NULL").select("part", "chunk", "data")
    n_chunks = max(1, encoded.select("chunk").distinct().count())
    totals = cut_lineage(_merged(runs, n_chunks, fan_in).select("part", "data"))
    counts = _counts_of_runs(runs, totals, n_chunks, fan_in)
    rows = encoded.filter("part IS NULL").unionByName(counts, allowMissingColumns=True)

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, parts, counts, best = None, [], None, None
        for batch in batches:
            sums = []
            documents = batch.filter(batch.column("part").is_null())
            for part, at, data in zip(batch.column("part").to_pylist(), batch.column("chunk").to_pylist(), batch.column("data")):
                if at != chunk:
                    chunk, parts, counts = at, [], None
                if part is not None:
                    parts.append(unpack(data.as_py(), 1)[0])
                    continue
                if counts is None and parts:
                    both = np.concatenate(parts)
                    counts, best, parts = both >> np.uint64(1), both & np.uint64(1), []
                if data.is_valid:
                    steps, times = unpack(data.as_py(), 2)
                    places = np.cumsum(steps).astype(np.int64)
                    sums.append((int((times * best[places]).sum()), int((times * counts[places]).sum())))
                else:
                    sums.append((0, 0))
            n_best, count_sum = zip(*sums) if sums else ((), ())
            kept = [documents.column(name) for name in ("id", "n_a", "n_b", "n_groups", "n_links")]
            added = [pa.array(n_best, pa.int64()), pa.array(count_sum, pa.int64()), documents.column("groups")]
            yield pa.RecordBatch.from_arrays(kept + added, names)

    names = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    kinds = [docs.schema[doc_id].dataType.simpleString(), *["bigint"] * 6, "string"]
    ordered = rows.repartition("chunk").sortWithinPartitions("chunk", F.col("part").asc_nulls_last())
    return ordered.mapInArrow(sum_up, ", ".join(f"{n} {k}" for n, k in zip(names, kinds))).withColumnRenamed("id", doc_id)


def document_token_links(spark: SparkSession, data_dir: str, files: tuple[str, str] | None = None) -> DataFrame:
    """Aligned tokens and link counts of every document, with a digest of the groups."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    linked = link_tokens(docs, files or default_vocabulary_files(), group_text=False)
    return linked.select(F.col("doc_id").cast("bigint"), *linked.columns[1:-1], F.col("groups").alias("groups_sha256"))
