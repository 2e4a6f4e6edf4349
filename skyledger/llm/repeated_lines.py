"""Repeated and nearly repeated lines across documents.

Exact copies are found by a hash of the line, however short it is.  Two lines are near copies if one word inserted, deleted or replaced turns one
into the other.  They are found with a deletion neighbourhood: every line emits
a hash of itself without each one of its words, and near copies are exactly the
lines that meet under such a hash.

Lines within one edit share their first or their last half, so only lines that
share a half with a different line emit neighbours; for all others the lines'
own hashes settle the matter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skyledger.llm.row_keys import with_row_keys
from skyledger.llm.texts import small_batches, text_blocks
from skyledger.llm.words import RangeHashes, mixed, split_words, unspaced_characters
from skyledger.session import cut_lineage
from skyledger.sources.tables import read_table

# Shorter lines have exact copies only: one word in five is the most that a near
# copy may change.  In scripts without blanks each character counts as a word.
MIN_WORDS = 5

_NEWLINE = ord("\n")
_IN_WORD = ~np.isin(np.arange(256), list(b" \t\n\r\v\f"))


class _Lines:
    """The lines of a block of texts that have words; ``long`` marks those of at
    least ``min_words`` words."""

    def __init__(self, block, min_words: int):
        self.words = split_words(block, _IN_WORD, single=unspaced_characters(block.data))
        newlines = np.zeros(len(block.data) + 1, np.int64)
        np.cumsum(block.data == _NEWLINE, out=newlines[1:])
        text = np.repeat(np.arange(block.n_texts), np.diff(self.words.of_text))
        line = newlines[self.words.starts]
        changes = (np.diff(line) != 0) | (np.diff(text) != 0)
        starts = np.flatnonzero(np.concatenate(([len(line) > 0], changes))[: len(line)])
        ends = np.concatenate((starts[1:], [len(line)]))[: len(starts)]
        self.starts, self.ends, self.long = starts, ends, ends - starts >= min_words
        self.text = text[self.starts]
        self.number = line[self.starts] - newlines[block.offsets[:-1]][self.text]
        self.ranges = RangeHashes(self.words.hashes)

    def hashes(self) -> np.ndarray:
        return mixed(self.ranges.of(self.starts, self.ends))

    def halves(self) -> np.ndarray:
        """Four keys for each long line: its halves, cut as the shorter and as
        the longer one of a pair that differs by one word."""
        starts, ends = self.starts[self.long], self.ends[self.long]
        size, keys = ends - starts, []
        for shorter in (size, size - 1):
            half = shorter // 2
            for part, (start, end) in enumerate(
                ((starts, starts + half), (ends - (shorter - half), ends))
            ):
                code = (2 * shorter + part).astype(np.uint64)
                keys.append(mixed(self.ranges.of(start, end) + mixed(code + np.uint64(1))))
        return np.column_stack(keys)

    def neighbours(self, line: int) -> np.ndarray:
        """Hashes of one line without each of its words in turn."""
        left_out = np.arange(self.starts[line], self.ends[line])
        starts, ends = np.full(len(left_out), self.starts[line]), np.full(len(left_out), self.ends[line])
        return mixed(self.ranges.without(starts, ends, left_out))


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64).ravel())


def _line_keys(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc_id``, ``line`` number, ``hash`` and ``halves`` of each line; short
    lines have no halves."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, first = batch.column(0).to_numpy(), 0
            for block in text_blocks(batch.column(1)):
                found = _Lines(block, min_words)
                of_line = np.concatenate(([0], 4 * np.cumsum(found.long))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[first : first + block.n_texts][found.text]),
                        pa.array(found.number.astype(np.int32)),
                        _signed(found.hashes()),
                        pa.ListArray.from_arrays(pa.array(of_line), _signed(found.halves())),
                    ],
                    ["doc_id", "line", "hash", "halves"],
                )
                first += block.n_texts

    return docs.mapInArrow(lines, "doc_id bigint, line int, hash bigint, halves array<bigint>")


def _neighbourhoods(chosen: DataFrame, min_words: int) -> DataFrame:
    """The chosen lines (``doc_id``, ``text``, array ``lines``) with their own
    ``hash``, their ``content`` and the hashes of their ``neighbours``."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows, first = [], 0
            ids, wanted = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            for block in text_blocks(batch.column(1)):
                found = _Lines(block, min_words)
                hashes = found.hashes().view(np.int64)
                numbers = {key: i for i, key in enumerate(zip(found.text.tolist(), found.number.tolist()))}
                for text in range(block.n_texts):
                    for number in wanted[first + text]:
                        i = numbers[text, number]
                        content = found.words.joined(found.starts[i], found.ends[i] - found.starts[i])
                        near = found.neighbours(i).view(np.int64).tolist()
                        rows.append((ids[first + text], number, int(hashes[i]), content.decode(), near))
                first += block.n_texts
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                ["doc_id", "line", "hash", "content", "neighbours"],
            )

    return chosen.select("doc_id", "text", "lines").mapInArrow(
        emit, "doc_id bigint, line int, hash bigint, content string, neighbours array<bigint>"
    )


def _within_one_edit(a: str, b: str) -> bool:
    """Whether one word inserted, deleted or replaced turns ``a`` into ``b``."""
    x, y = a.split(" "), b.split(" ")
    longer, shorter = max(len(x), len(y)), min(len(x), len(y))
    same = 0
    while same < shorter and x[same] == y[same]:
        same += 1
    rest = longer - same - 1
    return longer - shorter <= 1 and (rest <= 0 or x[len(x) - rest :] == y[len(y) - rest :])


def _verified(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([_within_one_edit(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.bool_())


def _without_lines(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Each text without its lines numbered in ``removed``."""
    kept = []
    for text, numbers in zip(texts, removed):
        gone = set(numbers.as_py() or ())
        if gone:
            lines = text.as_py().split("\n")
            kept.append("\n".join(line for i, line in enumerate(lines) if i not in gone))
        else:
            kept.append(text.as_py())
    return pa.array(kept, pa.string())


def _earlier_near_copies(candidates: DataFrame) -> DataFrame:
    """For each candidate line with an earlier line one edit away: its ``hash``
    and the place of the earliest such line (``near``)."""
    place = F.struct("doc_id", "line", "hash")
    lines = candidates.select("hash", place.alias("place"), "neighbours")
    keys = lines.select("hash", "place", F.posexplode("neighbours").alias("gap", "key")).union(
        # A whole line meets the longer lines that contain it but for one word.
        lines.select("hash", "place", F.lit(-1), "hash")
    )
    # Lines that meet with the same gap differ in that one word.  Lines with
    # different gaps may be two edits apart and are no pair.
    same_key, same_gap = Window.partitionBy("key"), Window.partitionBy("key", "gap")
    whole = F.min(F.when(F.col("gap") == -1, F.col("place"))).over(same_key)
    nearest = F.when(F.col("gap") == -1, F.min("place").over(same_key)).otherwise(
        F.least(F.min("place").over(same_gap), whole)
    )
    pairs = (
        keys.withColumn("near", nearest)
        .filter(F.col("near") < F.col("place"))
        .groupBy("hash")
        .agg(F.min("near").alias("near"))
    )
    content = candidates.select("hash", "content")
    return (
        pairs.join(content, "hash")
        .join(content.toDF("other", "other_content"), F.col("near.hash") == F.col("other"))
        .filter(F.arrow_udf(_verified, "boolean")("content", "other_content"))
        .select("hash", F.struct("near.doc_id", "near.line").alias("near"))
    )


def repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """Lines that repeat an earlier line exactly or but for one word.

    Returns (``doc_id``, ``lines``): for each document that has any, the
    ascending 0-based numbers of its repeated lines.  Order is by document id,
    then line number, and lines are judged on the input: a line counts as
    earlier even if it repeats another one itself.  Words are separated by
    ASCII white space, which is otherwise ignored, and each character of a
    script without blanks is a word.  Lines of fewer than ``min_words`` words
    repeat exactly or not at all; blank lines never count.  NULL and empty texts
    have no lines.  Ids are distinct integers."""
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    lines = cut_lineage(_line_keys(docs, min_words))
    place = F.struct("doc_id", "line")
    distinct = cut_lineage(
        lines.groupBy("hash").agg(
            F.min(place).alias("first"), F.first("halves").alias("halves"), F.count("*").alias("copies")
        )
    )
    halves = distinct.select("first", F.explode(F.array_distinct("halves")).alias("half"))
    shared = (
        halves.groupBy("half")
        .agg(F.count("*").alias("n"), F.min("first").alias("least"))
        .filter("n > 1")
        .select("half")
    )
    chosen = (
        halves.join(shared, "half", "left_semi")
        .select("first.doc_id", "first.line")
        .groupBy("doc_id")
        .agg(F.collect_set("line").alias("lines"))
    )
    candidates = cut_lineage(_neighbourhoods(docs.join(chosen, "doc_id"), min_words))
    near = _earlier_near_copies(candidates)
    earliest = cut_lineage(
        distinct.join(near, "hash", "left")
        .filter("copies > 1 OR near IS NOT NULL")
        .select("hash", F.least("first", "near").alias("earliest"))
    )
    return (
        lines.select("doc_id", "line", "hash")
        .join(earliest, "hash")
        .filter(F.col("earliest") < place)
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set("line")).alias("lines"))
    )


def drop_repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """``docs`` with the lines found by :func:`repeated_lines` cut from ``text``.

    Every document stays, with an empty text if all its lines are repeated.
    Adds ``removed_lines``, their number (an existing column is replaced).  Ids
    may be repeated or NULL: each row is a document of its own, and those without
    an id come last."""
    columns = docs.columns + [name for name in ("removed_lines",) if name not in docs.columns]
    docs, key = with_row_keys(docs, doc_id, text)
    found = repeated_lines(docs, key, text, min_words).toDF("_repeated_in", "_repeated")
    kept = F.arrow_udf(_without_lines, "string")
    return (
        docs.join(found, F.col(key) == F.col("_repeated_in"), "left")
        .withColumns(
            {
                text: kept(text, "_repeated"),
                "removed_lines": F.coalesce(F.size("_repeated"), F.lit(0)),
            }
        )
        .select(columns)
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without its repeated lines, and how many went."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "removed_lines", "text")
