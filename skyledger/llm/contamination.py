"""Benchmark leaks in documents, found by winnowing.

Both sides are reduced to fingerprints: of the word 5-grams inside every window
of ten words, the one with the smallest hash.  A document window can equal a
benchmark window only if both chose the same fingerprint, so looking up the
documents' fingerprints among the benchmark's finds every shared window.  Each
hit is then extended to its whole window and compared word by word, and
neighbouring windows join to longer spans."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.texts import TextBlock, text_blocks
from skyledger.llm.words import Words, mixed, run_ends, run_starts, split_words
from skyledger.sources.tables import read_table

# Consecutive words that count as a leak; an item with fewer words is one
# window of all its words.
WINDOW_WORDS = 10

# Words hashed together inside a window.
GRAM_WORDS = 5

# Benchmark text searched in one pass over the documents.  Its windows take
# about 40 MB in each worker; a larger benchmark takes more passes.
PASS_CHARS = 1_000_000

RESULT_TYPE = "struct<n_words:bigint,spans:array<struct<start:int,end:int>>,item_ids:array<string>>"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
# Digits, letters and every byte of a character beyond ASCII.
_IN_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_GRAM_STEP = np.uint64(0xD1342543DE82EF95)


def leak_words(block: TextBlock) -> Words:
    """Lower-case A-Z and take the runs of digits, letters and non-ASCII
    characters of each text as its words."""
    return split_words(block, _IN_WORD, _LOWER)


def window_fingerprints(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and fingerprint of every window of ``length`` words that lies
    within one text: the smallest hash among the window's word n-grams."""
    gram = min(GRAM_WORDS, length)
    n_windows = len(words.hashes) - length + 1
    if n_windows <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    n_grams = len(words.hashes) - gram + 1
    hashes = words.hashes[:n_grams].copy()
    for k in range(1, gram):
        hashes = hashes * _GRAM_STEP + words.hashes[k : k + n_grams]
    hashes = mixed(hashes)
    smallest = hashes[:n_windows].copy()
    for k in range(1, length - gram + 1):
        np.minimum(smallest, hashes[k : k + n_windows], out=smallest)
    text_end = np.repeat(words.of_text[1:], np.diff(words.of_text))
    first = np.flatnonzero(text_end[:n_windows] - np.arange(n_windows) >= length)
    return first, smallest[first]


@dataclass(frozen=True)
class BenchmarkIndex:
    """Fingerprints of a benchmark's windows by window length, and the exact
    windows with the items that hold them."""

    fingerprints: dict[int, np.ndarray]
    windows: dict[bytes, tuple[str | None, ...]]

    @staticmethod
    def build(items: list[tuple[str | None, str]]) -> BenchmarkIndex:
        found: dict[int, set[int]] = {}
        windows: dict[bytes, set[str | None]] = {}
        for item_id, text in items:
            block = next(text_blocks(pa.array([text], pa.string())))
            words = leak_words(block)
            length = min(WINDOW_WORDS, len(words.hashes))
            if not length:
                continue
            first, fingerprints = window_fingerprints(words, length)
            found.setdefault(length, set()).update(fingerprints.tolist())
            for start in first.tolist():
                windows.setdefault(words.joined(start, length), set()).add(item_id)
        return BenchmarkIndex(
            {length: np.array(sorted(values), np.uint64) for length, values in sorted(found.items())},
            {window: tuple(ids) for window, ids in windows.items()},
        )

    def search(self, block: TextBlock) -> tuple[np.ndarray, list[list[dict]], list[list[str]]]:
        """Number of words, hit spans and items found, for each text."""
        words = leak_words(block)
        covered = np.zeros(len(words.hashes) + 1, np.int64)
        items: list[set] = [set() for _ in range(block.n_texts)]
        for length, known in self.fingerprints.items():
            first, fingerprints = window_fingerprints(words, length)
            # A small table of the leading bits settles most lookups.
            leading = np.zeros(1 << 20, bool)
            leading[known >> np.uint64(44)] = True
            maybe = np.flatnonzero(leading[fingerprints >> np.uint64(44)])
            hits = first[maybe[np.isin(fingerprints[maybe], known)]]
            texts = np.searchsorted(words.of_text, hits, side="right") - 1
            for start, text in zip(hits.tolist(), texts.tolist()):
                ids = self.windows.get(words.joined(start, length))
                if ids is not None:
                    covered[start] += 1
                    covered[start + length] -= 1
                    items[text].update(ids)
        hit = np.cumsum(covered[:-1]) > 0
        spans: list[list[dict]] = [[] for _ in range(block.n_texts)]
        if hit.any():
            # Spans never run on into the next text.
            begins = np.zeros(len(hit) + 1, bool)
            begins[words.of_text] = True
            starts, ends = run_starts(hit, begins), run_ends(hit, begins)
            texts = np.searchsorted(words.of_text, starts, side="right") - 1
            for start, end, text in zip(starts.tolist(), ends.tolist(), texts.tolist()):
                base = int(words.of_text[text])
                spans[text].append({"start": start - base, "end": end - base})
        found = [sorted(i for i in ids if i is not None) if ids else [] for ids in items]
        return np.diff(words.of_text), spans, found


_INDEXES: dict[int, BenchmarkIndex] = {}


def _index(items) -> BenchmarkIndex:
    """The index of a broadcast pass, built once per worker process."""
    key = items.value[0]
    if key not in _INDEXES:
        _INDEXES.clear()
        _INDEXES[key] = BenchmarkIndex.build(items.value[1])
    return _INDEXES[key]


def mark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    output: str = "leaks",
    item_id: str = "item_id",
    item_text: str = "text",
    pass_chars: int = PASS_CHARS,
) -> DataFrame:
    """Add ``output``, what each document shares with the benchmark: its number
    of words, the spans of words inside shared windows (merged, ascending, end
    exclusive) and the ids of the items found, as sorted text.

    NULL and wordless texts share nothing, and neither do items without words.
    Items with a NULL id count for the spans but are not listed; items with
    equal ids count once.  An existing column named ``output`` is replaced.

    The benchmark is searched in passes of at most about ``pass_chars``
    characters, each broadcast; documents are never shuffled."""
    items = benchmark.select(
        F.col(item_id).cast("string").alias("id"), F.coalesce(item_text, F.lit("")).alias("text")
    )
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_passes = max(1, math.ceil(total / pass_chars))
    share = F.pmod(F.xxhash64("id", "text"), F.lit(n_passes))
    results: list[Column] = []
    for number in range(n_passes):
        rows = [(row.id, row.text) for row in items.filter(share == number).collect()]
        results.append(_search_pass(docs.sparkSession, rows)(text))
    if n_passes == 1:
        return docs.withColumn(output, results[0])
    names = [f"{output}_pass_{number}" for number in range(n_passes)]
    return (
        docs.withColumns(dict(zip(names, results)))
        .withColumn(
            output,
            F.struct(
                F.col(names[0]).n_words.alias("n_words"),
                _merged_spans(F.array_sort(F.flatten(F.array(*[F.col(n).spans for n in names])))).alias("spans"),
                F.array_sort(
                    F.array_distinct(F.flatten(F.array(*[F.col(n).item_ids for n in names])))
                ).alias("item_ids"),
            ),
        )
        .drop(*names)
    )


def _search_pass(spark: SparkSession, rows: list[tuple[str | None, str]]):
    items = spark.sparkContext.broadcast((hash(tuple(rows)), rows))

    @F.arrow_udf(RESULT_TYPE)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _index(items)
        for batch in batches:
            counts, spans, ids = [np.zeros(0, np.int64)], [], []
            for block in text_blocks(batch):
                n_words, block_spans, block_ids = index.search(block)
                counts.append(n_words)
                spans += block_spans
                ids += block_ids
            span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
            yield pa.StructArray.from_arrays(
                [
                    pa.array(np.concatenate(counts), pa.int64()),
                    pa.array(spans, pa.list_(span)),
                    pa.array(ids, pa.list_(pa.string())),
                ],
                ["n_words", "spans", "item_ids"],
            )

    return search.asNondeterministic()


def _merged_spans(spans: Column) -> Column:
    """Ascending spans with those that touch or overlap joined."""
    empty = F.array().cast("array<struct<start:int,end:int>>")

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last.start.alias("start"), F.greatest(last.end, span.end).alias("end"))
        return F.when(
            (F.size(done) > 0) & (F.get(done, F.size(done) - 1).end >= span.start),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)),
        ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, empty, add)


def n_hit_words(leaks: Column) -> Column:
    """Words of a document that lie inside shared windows."""
    return F.aggregate(
        leaks.spans, F.lit(0).cast("bigint"), lambda n, span: n + span.end - span.start
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document shares with the benchmark: words, words hit, items
    found and a digest of their ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    leaks = F.col("leaks")
    return (
        mark_leaks(docs, read_table(spark, data_dir, "benchmark"))
        .withColumn("n_hit", n_hit_words(leaks))
        .select(
            "doc_id",
            leaks.n_words.alias("n_words"),
            "n_hit",
            F.size(leaks.item_ids).cast("bigint").alias("n_items"),
            F.sha2(F.concat_ws(",", leaks.item_ids).cast("binary"), 256).alias("items_sha256"),
            (F.col("n_hit") > 0).alias("contaminated"),
        )
    )
