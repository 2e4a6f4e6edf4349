"""Document fingerprints by one-permutation MinHash, as SQL expressions only.

Each shingle of five words is hashed once.  The leading bits of the hash choose
one of 128 bins, and a bin keeps its smallest hash.  An empty bin borrows from
another one: every bin has its own random order of all bins and takes the first
that is not empty, so texts with equal shingles always borrow alike.  The low
eight bits of each bin are stored; two unequal values agree in them once in 256
cases, which the similarity estimate corrects for."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skyledger.llm.row_keys import with_row_keys
from skyledger.sources.tables import read_table

SHINGLE_WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
STORED_BITS = 8

# Documents are put in order in ranges of about this many, and in this many
# ranges at most.
RANGE_ROWS = 500
MAX_RANGES = 10_000


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS)


def _shingle_hashes(words: Column) -> Column:
    """A hash for every ``SHINGLE_WORDS`` consecutive words; fewer words are one
    shingle, and so is a text without words."""
    return _let(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda codes: F.when(F.size(codes) <= SHINGLE_WORDS, F.array(F.xxhash64(codes))).otherwise(
            F.transform(
                F.sequence(F.lit(0), F.greatest(F.size(codes) - SHINGLE_WORDS, F.lit(0))),
                lambda i: F.xxhash64(*[F.get(codes, i + k) for k in range(SHINGLE_WORDS)]),
            )
        ),
    )


def _bin_minima(hashes: Column) -> Column:
    """The smallest hash of each bin that has any, in bin order."""
    return _let(
        F.sort_array(hashes),
        lambda ordered: F.filter(
            ordered, lambda value, i: (i == 0) | (_bin(value) != _bin(F.get(ordered, i - 1)))
        ),
    )


def _densified(minima: Column) -> Column:
    """``minima`` with a borrowed value for every empty bin, in bin order."""
    own_bits = F.lit((1 << (64 - BIN_BITS)) - 1)

    def borrowed(empty: Column) -> Column:
        order = F.transform(
            minima, lambda value: F.struct(F.xxhash64(empty, _bin(value)).alias("rank"), value.alias("value"))
        )
        # Hashed again with the bin, so that bins which borrow one value do not
        # all agree by chance together.
        value = F.xxhash64(empty, F.array_min(order).value)
        return F.shiftleft(empty.cast("bigint"), 64 - BIN_BITS).bitwiseOR(value.bitwiseAND(own_bits))

    empty_bins = F.array_except(
        F.sequence(F.lit(0), F.lit(BINS - 1)), F.transform(minima, lambda value: _bin(value).cast("int"))
    )
    return F.when(F.size(minima) == BINS, minima).otherwise(
        F.sort_array(F.concat(minima, F.transform(empty_bins, borrowed)))
    )


def minhash_fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text: two hexadecimal digits for each bin.

    Words are separated by ASCII white space.  NULL counts as the empty text;
    equal texts have equal fingerprints."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")
    stored = F.lit((1 << STORED_BITS) - 1)
    return _let(
        _bin_minima(_shingle_hashes(words)),
        lambda minima: F.array_join(
            F.transform(_densified(minima), lambda value: F.lpad(F.hex(value.bitwiseAND(stored)), 2, "0")), ""
        ),
    )


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles (Jaccard) of two fingerprints, 0 to 1."""
    equal = F.aggregate(
        F.sequence(F.lit(0), F.lit(BINS - 1)),
        F.lit(0),
        lambda n, i: n + (F.substring(a, 2 * i + 1, F.lit(2)) == F.substring(b, 2 * i + 1, F.lit(2))).cast("int"),
    )
    by_chance = 1 / (1 << STORED_BITS)
    return F.greatest(F.lit(0.0), (equal / F.lit(BINS) - by_chance) / (1 - by_chance))


def _place_among(value: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are at most ``value``, by halving."""
    if not bounds:
        return F.lit(0)
    # One constant of the plan, however many bounds there are.
    known = F.from_json(F.lit(str(bounds)), "array<bigint>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(
        steps, F.lit(0), lambda n, step: F.when(F.get(known, n + step - 1) <= value, n + step).otherwise(n)
    )


def with_next(docs: DataFrame, order: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` for each of ``columns``: its value in the row with
    the next larger ``order``, an integer column without repeats; the last row
    takes the first row's.

    Rows are dealt into ranges of ``order`` and sorted there; the first row of
    each range is also sent to the range before it.  The ranges' bounds are
    approximate quantiles, so ids may lie as unevenly as they like."""
    rows = docs.count()
    ranges = max(1, min(MAX_RANGES, rows // RANGE_ROWS))
    shares = [i / ranges for i in range(1, ranges)]
    bounds = docs.agg(F.percentile_approx(order, shares, 10 * ranges)).first()[0] if shares else []
    own = _place_among(F.col(order), sorted(set(bounds or ())))
    everything = Window.orderBy("_range")
    # One row per range, at most MAX_RANGES.
    firsts = docs.groupBy(own.alias("_range")).agg(F.min(order).alias("_first"))
    last = F.max("_range").over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    before = F.coalesce(F.lag("_range").over(everything), last)
    firsts = firsts.select("_first", before.alias("_before"))
    here, there = (
        F.struct(place.alias("range"), F.lit(sent).alias("sent"))
        for place, sent in ((own, False), (F.col("_before"), True))
    )
    in_range = Window.partitionBy("_place.range").orderBy("_place.sent", order)
    return (
        docs.join(F.broadcast(firsts), F.col(order) == F.col("_first"), "left")
        .withColumn("_place", F.explode(F.when(F.col("_first").isNull(), F.array(here)).otherwise(F.array(here, there))))
        .withColumns({f"next_{column}": F.lead(column).over(in_range) for column in columns})
        .filter(~F.col("_place.sent"))
        .drop("_first", "_before", "_place")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited form of it, whose last quarter
    is replaced by the start of the next document, and compare the document
    with both that form and the next document.

    Documents with equal ids follow each other in an order given by their texts,
    and those without an id come last."""
    text = F.coalesce("text", F.lit(""))
    docs, key = with_row_keys(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    docs = docs.select(
        "doc_id", F.col(key).alias("place"), text.alias("text"), minhash_fingerprint(F.col("text")).alias("fingerprint")
    )
    n_chars, n_replaced = F.length("text"), F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - n_replaced), F.substring("next_text", F.lit(1), n_replaced))
    rows = with_next(docs, "place", ["text", "fingerprint"]).select(
        "doc_id",
        n_chars.cast("bigint").alias("n_chars"),
        edited.alias("edited"),
        "fingerprint",
        "next_fingerprint",
    )
    return rows.withColumn("edited_fingerprint", minhash_fingerprint(F.col("edited"))).select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
