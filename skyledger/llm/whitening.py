"""Whitened embeddings: uncorrelated components of equal variance.

Entries are scaled to whole numbers first, so sums over any number of rows are
exact and do not depend on their order.  The covariance of the distinct vectors
is summed by Spark; its eigenvectors are found in single precision and then
corrected in extended precision by the matrix iteration of Ogita and Aishima."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.session import cut_lineage
from skyledger.sources.tables import read_table

STEPS_PER_UNIT = 64
N_COMPONENTS = 16

# Scaled entries from here on count as not finite.
ENTRY_BOUND = 1 << 40

# Components with less than this share of the total variance are rounding errors.
LEAST_SHARE = 1e-12

MAX_CORRECTIONS = 20


def corrected_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and unit eigenvectors (columns) of a symmetric matrix.

    Each step multiplies matrices in ``longdouble`` and squares the error.
    Eigenvalues too close to be told apart in a step form a cluster; the matrix
    restricted to a cluster, less the cluster's mean, is solved on its own."""
    matrix = matrix.astype(np.longdouble)
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.longdouble)
    unit, size = np.eye(len(matrix), dtype=np.longdouble), np.sqrt((matrix**2).sum())
    for _ in range(MAX_CORRECTIONS):
        skew = unit - vectors.T @ vectors
        rotated = vectors.T @ matrix @ vectors
        values = np.diag(rotated) / (1 - np.diag(skew))
        rest = rotated - np.diag(values)
        told_apart = 2 * (np.sqrt((rest**2).sum()) + size * np.sqrt((skew**2).sum()))
        gaps = values[None, :] - values[:, None]
        close = np.abs(gaps) <= told_apart
        change = np.where(close, skew / 2, (rotated + values[None, :] * skew) / np.where(close, 1, gaps))
        vectors = vectors + vectors @ change
        order = np.argsort(values)
        clusters = np.split(order, np.flatnonzero(np.diff(values[order]) > told_apart) + 1)
        for cluster in (c for c in clusters if len(c) > 1):
            part = vectors[:, cluster]
            inner = part.T @ (matrix - values[cluster].mean() * unit) @ part
            vectors[:, cluster] = part @ np.linalg.eigh(inner.astype(np.float64))[1]
        left = np.abs(np.where(close, rest, 0)).max(initial=0) / (size or 1)
        if max(left, np.abs(change).max(initial=0)) < 1e-12:
            break
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order]
    return values[order], vectors / np.sqrt((vectors**2).sum(axis=0))


def scaled_vectors(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Number and whole-number entries of each usable vector of a list column."""
    starts = np.concatenate(([0], np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))))
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    scaled = np.floor(STEPS_PER_UNIT * entries)
    with np.errstate(invalid="ignore"):
        bad = np.concatenate(([0], np.cumsum(~(np.abs(scaled) < ENTRY_BOUND))))
    usable = (bad[starts[1:]] == bad[starts[:-1]]) & (np.diff(starts) > 0)
    for i in np.flatnonzero(usable):
        yield int(i), scaled[starts[i] : starts[i + 1]].astype(np.int64)


def _packed(vector: np.ndarray) -> bytes:
    """Entries in the fewest bytes that hold them all."""
    top = max(int(vector.max()), -int(vector.min()) - 1)
    return vector.astype(next(f"<i{n}" for n in (1, 2, 4, 8) if top < 1 << (8 * n - 1))).tobytes()


def _distinct_vectors(table: DataFrame, vector: str) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(v), _packed(v)) for _, v in scaled_vectors(batch.column(0))]
            sizes, packed = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(sizes, pa.int32()), pa.array(packed, pa.binary())], ["size", "packed"])

    lists = table.select(F.col(vector).cast("array<double>"))
    return cut_lineage(lists.mapInArrow(pack, "size int, packed binary").distinct())


def _sums(rows: DataFrame, size: int, terms: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``terms`` (any array, flattened) of all packed vectors of one size."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            packed = [v.as_py() for v in batch.column(0)]
            if packed:
                vectors = np.array([np.frombuffer(v, f"<i{len(v) // size}") for v in packed], np.int64)
                added = terms(vectors).ravel()
                total = added if total is None else total + added
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    parts = rows.mapInArrow(partial, f"place bigint, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([row.value for row in parts.orderBy("place").collect()])


@dataclass(frozen=True)
class Whitening:
    """What turns vectors into components.

    The mean of the ``n`` distinct vectors is ``centre + rest / n`` in whole
    numbers; the columns of ``components`` are divided by the standard deviation."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """``n`` times the distance of each entry from its mean, exactly."""
        return self.n * (vectors - self.centre) - self.rest

    def components_of(self, vectors: np.ndarray) -> np.ndarray:
        return (self.deviations(vectors) / self.n) @ self.components


def fit_whitening(table: DataFrame, vector: str = "embedding", n_components: int = N_COMPONENTS) -> Whitening:
    """Fit on every distinct vector of ``table``, each counted once.

    Vectors that are NULL or empty, hold a NULL or non-finite entry, or have
    another length than most distinct vectors (of equally frequent lengths, than
    the longest) take no part.  There may be fewer components than asked for:
    those without variance are left out, so one vector alone has none."""
    distinct = _distinct_vectors(table, vector)
    sizes = distinct.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        none = np.zeros(0)
        return Whitening(0, none, none, np.zeros((0, 0)), none, 0.0)
    size, n = sizes
    rows = distinct.filter(F.col("size") == size).select("packed")
    sums = _sums(rows, size, lambda v: v.sum(axis=0), "bigint")
    centre = np.round(sums / n).astype(np.int64)
    rest = sums - n * centre

    def products(vectors: np.ndarray) -> np.ndarray:
        # Products and sums of whole numbers: exact as long as they stay under 2**53.
        centred = (vectors - centre).astype(np.float64)
        return centred.T @ centred

    shift = rest.astype(np.longdouble) / n
    covariance = _sums(rows, size, products, "double").reshape(size, size).astype(np.longdouble) / n
    covariance = covariance - np.outer(shift, shift)
    values, vectors = corrected_eigenvectors(covariance)
    total = np.trace(covariance)
    kept = (values[:n_components] > LEAST_SHARE * total) & (total > 0)
    values, vectors = values[:n_components][kept], vectors[:, :n_components][:, kept]
    fitted = Whitening(
        n, centre, rest, (vectors / np.sqrt(values)).astype(np.float64), (values / total).astype(np.float64), 0.0
    )
    if not len(values):
        return fitted

    def whitened_products(vectors: np.ndarray) -> np.ndarray:
        parts = fitted.components_of(vectors)
        return parts.T @ parts

    found = _sums(rows, size, whitened_products, "double").reshape(len(values), -1) / n
    error = float(np.abs(found - np.eye(len(values))).max())
    return Whitening(n, centre, rest, fitted.components, fitted.explained, error)


def whiten(table: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """Add ``whitened`` (one value per component) and ``deviation`` (the squared
    distance from the mean, times ``n`` squared; NULL beyond 64 bits).

    Rows whose vector could take no part in a fit, by its entries or its length,
    have NULL in both.  Existing columns of these names are replaced."""

    @F.arrow_udf("struct<whitened:array<double>,deviation:bigint>")
    def apply(column: pa.Array) -> pa.Array:
        found = [(i, v) for i, v in scaled_vectors(column) if len(v) == len(model.centre)]
        result = [None] * len(column)
        if found:
            vectors = np.array([v for _, v in found])
            deviations = model.deviations(vectors)
            fits = (deviations.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            squared = (deviations**2).sum(axis=1)
            for (i, _), parts, total, exact in zip(found, model.components_of(vectors).tolist(), squared.tolist(), fits):
                result[i] = {"whitened": parts, "deviation": total if exact else None}
        return pa.array(result, pa.struct([("whitened", pa.list_(pa.float64())), ("deviation", pa.int64())]))

    added = [name for name in ("whitened", "deviation") if name not in table.columns]
    found = table.withColumn("_whitening", apply.asNondeterministic()(F.col(vector).cast("array<double>")))
    found = found.withColumns({name: F.col(f"_whitening.{name}") for name in ("whitened", "deviation")})
    return found.select(table.columns + added)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading components of every usable embedding, one row each."""
    table = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(table)
    shares = F.array(*[F.lit(float(share)) for share in model.explained]).cast("array<double>")
    return (
        whiten(table, model)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(model.n).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, F.col("place")).alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )
