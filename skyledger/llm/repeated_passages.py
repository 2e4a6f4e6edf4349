"""Passages of 50 bytes or more that an earlier document also holds.

Each 50-byte string is assigned to one of its own 16-byte grams, the one with
the smallest hash, so equal strings always meet under the same gram.  The
strings of one gram form a passage.  A passage whose hash an earlier document
also has is covered whole, without comparing its bytes; so copies, however many,
cost one row each.  What is left are grams with different text around them.
Their strings are indexed by a run-length Burrows-Wheeler transform: in suffix
order, neighbours with the same string and the same byte before it form a run,
and each run keeps its smallest document.  A gram with too many passages for one
index has its strings spread by their own hashes instead."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skyledger.llm.row_keys import with_row_keys
from skyledger.llm.texts import TextBlock, small_batches, text_blocks
from skyledger.llm.words import RangeHashes, mixed, run_ends, run_starts
from skyledger.session import cut_lineage
from skyledger.sources.tables import read_table

MATCH_BYTES = 50
GRAM_BYTES = 16

# Bytes of passages that are indexed at once, at most.  Half may be left from
# other grams, so a gram with more than half is not indexed.
INDEX_BYTES = 1 << 21

# Grams are looked at in so many shares, one after the other, so that only one
# share's passages are on disk at a time.  Each share reads the documents anew.
GRAM_SHARES = 2

_CODES = np.random.default_rng(11).integers(1, 2**63, 256).astype(np.uint64)
# Low bits of a hash, enough for any place in a block.
_PLACES = np.uint64((1 << 30) - 1)


def anchors(block: TextBlock, share: int = 0, shares: int = 1) -> tuple[np.ndarray, ...]:
    """The passages of each text: text number, hashes of the gram and of the
    whole passage, and the first start and the number of its 50-byte strings.
    Only those whose gram belongs to this one of so many shares."""
    n_starts = len(block.data) - MATCH_BYTES + 1
    if n_starts <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    ranges = RangeHashes(_CODES[block.data])
    hashes = mixed(ranges.of_length(GRAM_BYTES))
    # The place in the low bits breaks ties and tells where the smallest is.
    least = hashes & ~_PLACES
    least |= np.arange(len(hashes), dtype=np.uint64)
    window, size = MATCH_BYTES - GRAM_BYTES + 1, 1
    while 2 * size <= window:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    least = np.minimum(least[:n_starts], least[window - size :][:n_starts])
    # A passage ends where the gram changes or the text has no further string.
    ends = block.offsets[1:]
    last = np.maximum(ends - MATCH_BYTES + 1, block.offsets[:-1])
    cuts = np.unique(np.concatenate((np.flatnonzero(least[1:] != least[:-1]) + 1, block.offsets, last, [n_starts])))
    cuts = cuts[cuts <= n_starts]
    begins, count = cuts[:-1], np.diff(cuts)
    text = np.searchsorted(block.offsets, begins, side="right") - 1
    gram = hashes[(least[begins] & _PLACES).astype(np.int64)]
    # The leading bits are small, as the smallest hash was chosen by them.
    chosen = (begins + MATCH_BYTES <= ends[text]) & ((gram & _PLACES) % np.uint64(shares) == share)
    begins, count, text, gram = begins[chosen], count[chosen], text[chosen], gram[chosen]
    passage = mixed(ranges.of(begins, begins + count + MATCH_BYTES - 1)).view(np.int64)
    return text, gram.view(np.int64), passage, begins - block.offsets[text], count


def settle_copies(
    documents: np.ndarray, gram: np.ndarray, passage: np.ndarray, at: np.ndarray, count: np.ndarray
) -> list[np.ndarray]:
    """Rows (gram, passage, document, at, count, covered) of consecutive passages.

    A passage that a smaller document among these also has is covered; covered
    passages whose strings follow each other become one row, under a gram of their
    own, so that a passage found everywhere does not gather in one place."""
    order = np.lexsort((documents, passage, gram))
    same = (np.diff(gram[order]) == 0) & (np.diff(passage[order]) == 0)
    leaders = np.flatnonzero(np.concatenate(([True], ~same))[: len(order)])
    smallest = np.repeat(documents[order][leaders], np.diff(np.append(leaders, len(order))))
    covered = np.zeros(len(order), bool)
    covered[order] = documents[order] > smallest
    joined = covered[1:] & covered[:-1] & (np.diff(documents) == 0) & (at[1:] == at[:-1] + count[:-1])
    first = np.flatnonzero(np.concatenate(([True], ~joined))[: len(order)])
    total = np.add.reduceat(count, first) if len(first) else count
    covered, documents, at = covered[first], documents[first], at[first]
    own = mixed((documents * 1_000_003 + at).astype(np.uint64)).view(np.int64)
    return [np.where(covered, own, gram[first]), passage[first], documents, at, total, covered]


def smallest_documents(text: np.ndarray, sizes: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """For each 50-byte string of each passage, the smallest document whose passage
    holds that string.  Passages of these ``sizes`` follow each other in ``text``."""
    counts, begins = sizes - MATCH_BYTES + 1, np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sizes)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = begins[owner] + within
    strings = np.lib.stride_tricks.sliding_window_view(text, MATCH_BYTES)[starts]
    order = np.argsort(np.ascontiguousarray(strings).view(f"S{MATCH_BYTES}").ravel(), kind="stable")
    ordered = strings[order]
    before = np.where(within > 0, text[starts - 1].astype(np.int64), -1)[order]
    new_string = np.concatenate(([True], (ordered[1:] != ordered[:-1]).any(axis=1)))
    runs = np.flatnonzero(new_string | np.concatenate(([True], before[1:] != before[:-1])))
    sampled = np.minimum.reduceat(documents[owner][order], runs)
    string_runs = np.flatnonzero(new_string[runs])
    smallest = np.minimum.reduceat(sampled, string_runs)
    result = np.empty(len(owner), np.int64)
    result[order] = smallest[np.cumsum(new_string) - 1]
    return result


def _passages(docs: DataFrame) -> DataFrame:
    """The bytes of the listed places, as (``gram``, ``doc_id``, ``at``, ``passage``)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 64):
            first = 0
            for block in text_blocks(batch.column(1)):
                lists = batch.column(2).slice(first, block.n_texts)
                text = np.repeat(np.arange(block.n_texts), pc.list_value_length(lists).to_numpy())
                gram, at, n = (pc.struct_field(lists.flatten(), name).to_numpy() for name in ("gram", "at", "n"))
                sizes = n.astype(np.int64) + MATCH_BYTES - 1
                ends = np.cumsum(sizes)
                places = np.repeat(block.offsets[text] + at - (ends - sizes), sizes) + np.arange(sizes.sum())
                offsets = np.concatenate(([0], ends)).astype(np.int32)
                passage = pa.Array.from_buffers(
                    pa.binary(), len(n), [None, pa.py_buffer(offsets), pa.py_buffer(block.data[places])]
                )
                ids = batch.column(0).to_numpy()[first : first + block.n_texts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram), pa.array(ids[text]), pa.array(at), passage], ["gram", "doc_id", "at", "passage"]
                )
                first += block.n_texts

    return docs.mapInArrow(cut, "gram bigint, doc_id bigint, at int, passage binary")


def _strings(docs: DataFrame) -> DataFrame:
    """Each 50-byte string of the listed places, as (``gram``, ``hash``, ``doc_id``, ``at``)."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            doc_id, text, grams = (c[0].as_py() for c in batch.columns)
            ranges = RangeHashes(_CODES[np.frombuffer(text.encode(), np.uint8)])
            for first in range(0, len(grams), 4096):
                part = grams[first : first + 4096]
                at = np.concatenate([np.arange(g["at"], g["at"] + g["n"]) for g in part])
                gram = np.repeat([g["gram"] for g in part], [g["n"] for g in part])
                hashes = mixed(ranges.of(at, at + MATCH_BYTES)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram), pa.array(hashes), pa.array(np.full(len(at), doc_id)), pa.array(at.astype(np.int32))],
                    ["gram", "hash", "doc_id", "at"],
                )

    return docs.mapInArrow(split, "gram bigint, hash bigint, doc_id bigint, at int")


def _covered_strings(docs: DataFrame) -> DataFrame:
    """Of the listed places, the 50-byte strings that an earlier document also has."""
    strings = _stored(_strings(docs))
    least = strings.groupBy("gram", "hash").agg(F.min("doc_id").alias("least"))
    return (
        strings.join(least, ["gram", "hash"])
        .filter("least < doc_id")
        .select("doc_id", F.col("at").alias("start"), (F.col("at") + MATCH_BYTES).alias("end"))
    )


def _covered_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of passages sorted by gram, the ranges that an earlier document also has."""

    def compared(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts)
        doc_ids, at = rows["doc_id"].to_numpy(), rows["at"].to_numpy()
        block = next(text_blocks(rows["passage"], 1 << 40))
        lengths = np.diff(block.offsets)
        sizes = lengths - MATCH_BYTES + 1
        owner = np.repeat(np.arange(len(sizes)), sizes)
        earlier = smallest_documents(block.data, lengths, doc_ids) < doc_ids[owner]
        begins = np.zeros(len(earlier) + 1, bool)
        begins[np.cumsum(sizes)] = begins[0] = True
        first, end = run_starts(earlier, begins), run_ends(earlier, begins)
        owner, shift = owner[first], at - (np.cumsum(sizes) - sizes)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(doc_ids[owner]),
                pa.array((first + shift[owner]).astype(np.int32)),
                pa.array((end + shift[owner] + MATCH_BYTES - 1).astype(np.int32)),
            ],
            ["doc_id", "start", "end"],
        )

    # Passages are compared once they fill half an index, where the next gram begins.
    parts, size, last = [], 0, None
    for batch in batches:
        if not len(batch):
            continue
        gram = batch["gram"].to_numpy()
        ends = size + np.cumsum(pc.binary_length(batch["passage"]).to_numpy().astype(np.int64))
        new_gram = np.flatnonzero(gram[1:] != gram[:-1]) + 1
        if last is not None and gram[0] != last:
            new_gram = np.concatenate(([0], new_gram))
        before = np.concatenate(([size], ends[:-1]))[new_gram]
        first = done = 0
        while (i := int(np.searchsorted(before, done + INDEX_BYTES // 2))) < len(before):
            cut = int(new_gram[i])
            yield compared([*parts, batch.slice(first, cut - first)])
            parts, first, done = [], cut, int(before[i])
        parts.append(batch.slice(first))
        size, last = int(ends[-1]) - done, gram[-1]
    if parts:
        yield compared(parts)


def _stored(df: DataFrame) -> DataFrame:
    """:func:`cut_lineage`, after which the shuffle files behind ``df`` are deleted
    at once instead of when Spark next notices that nothing refers to them."""
    conf, name = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        return cut_lineage(df)
    finally:
        conf.set(name, before)


def _met_passages(docs: DataFrame, share: int) -> DataFrame:
    """Of one share of the grams, the passages that an earlier document has too
    (``covered``) and those of grams with different text around them; ``spread``
    tells the grams with too many passages for one index."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, first = batch.column(0).to_numpy(), 0
            for block in text_blocks(batch.column(1)):
                number, *rest = anchors(block, share, GRAM_SHARES)
                columns = settle_copies(ids[first : first + block.n_texts][number], *rest)
                kinds = (np.int64, np.int64, np.int64, np.int32, np.int32, bool)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c.astype(kind)) for c, kind in zip(columns, kinds)],
                    ["gram", "hash", "doc_id", "at", "n", "covered"],
                )
                first += block.n_texts

    same_gram, same_passage = Window.partitionBy("gram"), Window.partitionBy("gram", "hash")
    places = docs.mapInArrow(choose, "gram bigint, hash bigint, doc_id bigint, at int, n int, covered boolean")
    return (
        places.withColumns(
            {
                "covered": F.col("covered") | (F.col("doc_id") > F.min("doc_id").over(same_passage)),
                "differ": (F.min("hash").over(same_gram) < F.max("hash").over(same_gram))
                & (F.min("doc_id").over(same_gram) < F.max("doc_id").over(same_gram)),
                "spread": F.sum(F.when(~F.col("covered"), F.col("n") + MATCH_BYTES - 1)).over(same_gram)
                > INDEX_BYTES // 2,
            }
        )
        .filter("covered OR differ")
        .select("gram", "doc_id", "at", "n", "covered", "spread")
    )


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Byte ranges of each document that an earlier one also holds.

    Returns (``doc_id``, ``spans``): for each document that has any, the ranges
    (``start``, ``end``, end exclusive, ascending, possibly overlapping) covered
    by 50-byte strings that also start in a document with a smaller id.
    Documents are judged on the input; matches never cross documents.  NULL and
    shorter texts have none.  Ids are distinct integers."""
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))

    found = [_stored(_met_passages(docs, share)) for share in range(GRAM_SHARES)]
    met = reduce(DataFrame.unionByName, found)
    place = F.struct("gram", "at", "n", "spread")
    # Dealt before they are grouped: lists of single rows would take more room.
    shared = _stored(
        met.repartition("doc_id").groupBy("doc_id").agg(
            F.collect_list(F.when(~F.col("covered"), place)).alias("open"),
            F.collect_list(
                F.when(F.col("covered"), F.struct(F.col("at").alias("start"), (F.expr("at + n") + MATCH_BYTES - 1).alias("end")))
            ).alias("spans"),
        )
    )

    def listed(wanted: Callable[[Column], Column]) -> DataFrame:
        return shared.select("doc_id", F.filter("open", wanted).alias("open")).filter(F.size("open") > 0)

    parts = (
        _passages(docs.join(listed(lambda p: ~p.spread), "doc_id"))
        .repartition("gram")
        .sortWithinPartitions("gram")
        .mapInArrow(_covered_parts, "doc_id bigint, start int, end int")
    )
    spread = listed(lambda p: p.spread)
    if not spread.isEmpty():
        parts = parts.unionByName(_covered_strings(docs.join(spread, "doc_id")))
    parts = _stored(parts)
    whole = shared.select("doc_id", F.inline("spans"))
    return (
        whole.unionByName(parts)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def drop_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``kept`` (the bytes of each text outside its repeated passages) and
    ``n_spans`` (maximal runs removed); existing columns are replaced.  Ids may be
    repeated or NULL: each row is a document of its own, and those without an id
    come last."""
    added = [name for name in ("kept", "n_spans") if name not in docs.columns]
    columns = docs.columns + added
    docs, key = with_row_keys(docs, doc_id, text)
    found = repeated_passages(docs, key, text).toDF("_repeated_in", "_repeated")

    @F.arrow_udf("struct<kept:binary,n_spans:int>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, counts = [], []
        for value, ranges in zip(texts, spans):
            data, parts, at, n = (value.as_py() or "").encode(), [], 0, 0
            for span in ranges.as_py() or ():
                if span["start"] > at or not n:
                    parts.append(data[at : span["start"]])
                    n += 1
                at = max(at, span["end"])
            kept.append(b"".join([*parts, data[at:]]))
            counts.append(n)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(counts, pa.int32())], ["kept", "n_spans"])

    joined = docs.join(found, F.col(key) == F.col("_repeated_in"), "left")
    joined = joined.withColumn("_cut", cut.asNondeterministic()(text, "_repeated"))
    return joined.withColumns({"kept": F.col("_cut.kept"), "n_spans": F.col("_cut.n_spans")}).select(columns)


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and runs removed from every document, with a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return drop_passages(docs).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.col("n_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
