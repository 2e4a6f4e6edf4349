"""Text quality by a regularised quadratic discriminant.

Each document becomes a short vector of transformed statistics.  Training sums
the vectors and their products per class with Spark, over every labelled row;
the class covariances are shrunk towards the pooled variances, and a score is
the difference of the two Gaussian log densities, from Cholesky factors that
are computed once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.texts import TextBlock, small_batches, sums_per_text, text_blocks
from skyledger.sources.tables import read_table

# Scores from here on count as good quality.
THRESHOLD = 0.3

# Weight of the pooled variances in each class covariance.
SHRINKAGE = 0.05

FEATURES = (
    "log_size",
    "letters_and_digits",
    "capitals",
    "white_space",
    "lines",
    "sentence_marks",
    "symbols",
    "log_word_length",
    "short_words",
    "capital_words",
    "clinging_symbols",
    "lone_symbols",
    "repeated_words",
)

# Shares count as if this much other text came before the document, so a few
# unusual characters in a very short text do not decide its score.
DAMPING_BYTES = 30
DAMPING_WORDS = 6

_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_ALPHANUMERIC = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_SPACE = np.isin(_BYTES, list(b" \t\n\r\v\f"))
_MARK = np.isin(_BYTES, list(b".,;:!?'\"()-"))
_SYMBOL = ~(_ALPHANUMERIC | _SPACE | _MARK)
_CODES = np.random.default_rng(3).integers(1, 1 << 40, 256)


def text_features(block: TextBlock) -> np.ndarray:
    """One row of ``FEATURES`` for each text, from counts over its whole text.

    An empty text has zeros throughout.  Square roots spread small shares."""
    data, offsets = block.data, block.offsets
    space, symbol, capital = _SPACE[data], _SYMBOL[data], _CAPITAL[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    before = np.concatenate(([True], space[:-1])) if len(data) else space
    word_start = ~space & (before | begins[:-1])
    after = np.concatenate((space[1:], [True])) if len(data) else space
    word_end = ~space & (after | begins[1:])
    starts, ends = np.flatnonzero(word_start), np.flatnonzero(word_end)
    short = np.zeros(len(data), bool)
    short[starts[ends - starts < 3]] = True
    running = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_CODES[data], out=running[1:])
    word_codes = running[ends + 1] - running[starts]
    repeated = np.zeros(len(data), bool)
    repeated[starts[1:][word_codes[1:] == word_codes[:-1]]] = True

    def total(flags: np.ndarray) -> np.ndarray:
        return sums_per_text(flags, offsets).astype(np.float64)

    size, words = np.diff(offsets).astype(np.float64), total(word_start)
    shares = [
        total(_ALPHANUMERIC[data]),
        total(capital),
        total(space),
        total(data == 10),
        total(_MARK[data]),
        total(symbol),
    ]
    per_word = [
        total(short),
        total(capital & word_start),
        total(symbol & word_end & ~word_start),
        total(symbol & word_end & word_start),
        total(repeated),
    ]
    return np.column_stack(
        [np.log1p(size)]
        + [np.sqrt(count / (size + DAMPING_BYTES)) for count in shares]
        + [np.log1p((size - shares[2]) / (words + 1))]
        + [np.sqrt(count / (words + DAMPING_WORDS)) for count in per_word]
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by a checksum of the id, kept from training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


@dataclass(frozen=True)
class QualityModel:
    """Class means, lower Cholesky factors of the class covariances, and the
    constant part of each log density, prior included; class 1 is good."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    @staticmethod
    def fit(
        counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float = SHRINKAGE
    ) -> QualityModel:
        """From each class's number of rows, summed vectors and summed outer
        products.  A class without rows takes the pooled moments and the weight
        of half a row."""
        width = sums.shape[1]
        everything = max(counts.sum(), 1.0)
        pooled_mean = sums.sum(axis=0) / everything
        pooled = products.sum(axis=0) / everything - np.outer(pooled_mean, pooled_mean)
        target = np.diag(np.maximum(np.diag(pooled), 1e-6))
        means, factors, constants = [], [], []
        for count, total, product in zip(counts, sums, products):
            mean = total / count if count else pooled_mean
            spread = product / count - np.outer(mean, mean) if count > 1 else target
            # The target also counts as one row per dimension, so a class with
            # few rows leans on it more.
            weight = shrinkage + (1 - shrinkage) * width / (width + count)
            factor = np.linalg.cholesky((1 - weight) * spread + weight * target)
            means.append(mean)
            factors.append(factor)
            constants.append(np.log(max(count, 0.5)) - np.log(np.diag(factor)).sum())
        return QualityModel(np.array(means), np.array(factors), np.array(constants))

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of ``vectors``."""
        densities = []
        for mean, factor, constant in zip(self.means, self.factors, self.constants):
            distance = np.linalg.solve(factor, (vectors - mean).T)
            densities.append(constant - 0.5 * (distance**2).sum(axis=0))
        return 1 / (1 + np.exp(np.clip(densities[0] - densities[1], -700, 700)))


def fit_quality(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality"
) -> QualityModel:
    """Learn from the documents that ``labels`` marks 0 or 1, all of them but
    the held-out fifth.  Rows with another or no label are ignored."""

    @F.arrow_udf("array<double>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in small_batches(batches):
            rows = np.concatenate([text_features(block) for block in text_blocks(batch)])
            yield pa.array(list(rows), pa.list_(pa.float64()))

    marked = labels.filter(F.col(label).isin(0, 1) & ~held_out(doc_id)).select(doc_id, F.col(label).alias("label"))
    vectors = docs.select(doc_id, features.asNondeterministic()(text).alias("v"))
    width = len(FEATURES)
    pairs = [(i, j) for i in range(width) for j in range(i + 1)]
    moments = (
        marked.join(vectors, doc_id)
        .groupBy("label")
        .agg(
            F.count("*").cast("double").alias("n"),
            F.array(*[F.sum(F.col("v")[i]) for i in range(width)]).alias("sums"),
            F.array(*[F.sum(F.col("v")[i] * F.col("v")[j]) for i, j in pairs]).alias("products"),
        )
        .collect()
    )
    counts, sums, products = np.zeros(2), np.zeros((2, width)), np.zeros((2, width, width))
    for row in moments:
        counts[row.label], sums[row.label] = row.n, row.sums
        for (i, j), value in zip(pairs, row.products):
            products[row.label, i, j] = products[row.label, j, i] = value
    return QualityModel.fit(counts, sums, products)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", output: str = "score") -> DataFrame:
    """Add ``output``: the probability that a text is of good quality, judged
    from the text alone.  NULL counts as the empty text, which gets a score
    like any other; an existing column named ``output`` is replaced."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in small_batches(batches):
            scores = [model.scores(text_features(block)) for block in text_blocks(batch)]
            yield pa.array(np.concatenate(scores))

    return docs.withColumn(output, score.asNondeterministic()(text))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, with the held-out fifth marked."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
