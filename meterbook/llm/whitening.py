"""Whitening of embeddings: their principal components, scaled to unit variance.

Vectors become whole numbers first, so that sums over all of them are exact and
do not depend on their order. The scatter matrix around the mean is factored by
Cholesky's method with pivoting. One-sided Jacobi rotations then make the columns
of the triangular factor orthogonal: their squared lengths are the eigenvalues
and their directions the components. The scatter matrix is never squared again,
so small components keep their digits.

Only the matrix, whose size is the square of a vector's width, comes to Spark's
driver. Repeated vectors count once in the fit.

Defined cases: a vector that is null or holds a null or non-finite entry takes no
part; a shorter vector counts as filled up with zeros; directions without any
variance have no component, so there can be fewer than asked for, and no rows at
all when all vectors are equal; an exact deviation beyond 64 bits is null; an empty table
gives an empty result; columns besides ``vec_id`` and ``embedding`` are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.llm import texts

SCALE = 256
COMPONENTS = 4


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and ``x``, the entries of each usable vector as floor(scale * entry)."""
    entries = F.col("embedding").cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return embeddings.where(usable).select(F.col("vec_id").cast("long"), F.transform(entries, lambda c: F.floor(c * scale)).alias("x"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of equal width as rows."""
    return column.flatten().to_numpy().reshape(len(column), width)


def exact_products(centred: np.ndarray) -> np.ndarray:
    """Sum of the outer products of whole-numbered rows, without rounding or overflow."""
    largest = float(np.abs(centred.astype(np.float64)).max(initial=0))
    if largest**2 * len(centred) < 2**53:
        rows = centred.astype(np.float64)
        return (rows.T @ rows).astype(np.int64)
    rows = centred.astype(object)
    return rows.T @ rows


def cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with as many columns as the rank of the matrix, which is L times its transpose.

    Each step takes the largest remaining diagonal entry; a row order makes L triangular.
    """
    rest, columns = matrix.copy(), []
    least = len(matrix) * np.finfo(float).eps * matrix.diagonal().max(initial=0)
    while len(columns) < len(matrix):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= least:
            break
        columns.append(rest[:, pivot] / np.sqrt(rest[pivot, pivot]))
        rest -= np.outer(columns[-1], columns[-1])
        rest[pivot, :] = rest[:, pivot] = 0
    return np.array(columns).T.reshape(len(matrix), len(columns))


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The factor after rotations of its columns that leave them orthogonal, the longest first."""
    own = factor.T.copy()  # rows are faster to rotate
    least = max(factor.shape, default=0) * np.finfo(float).eps
    turned = True
    while turned:
        turned = False
        for i in range(len(own) - 1):
            for j in range(i + 1, len(own)):
                a, b, c = own[i] @ own[i], own[j] @ own[j], own[i] @ own[j]
                if abs(c) > least * np.sqrt(a * b):
                    turned = True
                    slope = (b - a) / (2 * c)
                    t = (1.0 if slope >= 0 else -1.0) / (abs(slope) + np.hypot(1, slope))
                    cos = 1 / np.hypot(1, t)
                    own[i], own[j] = cos * (own[i] - t * own[j]), cos * (own[j] + t * own[i])
    return own[np.argsort(-(own**2).sum(1), kind="stable")].T


@dataclass
class Whitening:
    """Mean, components and variances of ``n`` distinct whole-numbered vectors."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def from_mean(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums of each row, exactly."""
        if self.n * (float(np.abs(x.astype(np.float64)).max(initial=0)) + 1) + max(map(abs, self.sums), default=0) < 2**62:
            return x * self.n - np.array(self.sums, np.int64)
        return x.astype(object) * self.n - np.array(self.sums, object)

    def deviations(self, distances: np.ndarray) -> list[int | None]:
        """Squared lengths of exact distances."""
        if len(self.sums) * float(np.abs(distances.astype(np.float64)).max(initial=0)) ** 2 < 2**62:
            return (distances**2).sum(1).tolist()
        return [int(d) if d < 2**63 else None for d in (distances.astype(object) ** 2).sum(1)]

    def whitened(self, distances: np.ndarray) -> np.ndarray:
        return distances.astype(np.float64) / self.n @ self.components / np.sqrt(self.variances)


def _totals(vectors: DataFrame, width: int, add: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Exact totals over all vectors of the whole numbers that ``add`` gives for some of them.

    Each task sends one row for each number.
    """
    schema = pa.schema([("place", pa.int64()), ("total", pa.decimal128(38, 0))])

    def run(batches):
        total = 0
        for batch in batches:
            total = total + add(_matrix(batch.column("x"), width)).astype(object)
        if isinstance(total, np.ndarray):
            yield texts.arrow_rows({"place": np.arange(len(total)), "total": [Decimal(int(t)) for t in total]}, schema)

    rows = vectors.select("x").mapInArrow(run, "place long, total decimal(38,0)").groupBy("place").agg(F.sum("total").alias("total"))
    return [int(r.total) for r in sorted(rows.collect())]


def fit(distinct: DataFrame, width: int, components: int = COMPONENTS) -> Whitening:
    """Principal components of distinct whole-numbered vectors ``x`` of one width, by falling variance."""
    counted = _totals(distinct, width, lambda x: np.append(x.sum(0, dtype=object), len(x)))
    *sums, n = counted or [0] * (width + 1)
    # Whole numbers next to the mean keep the products small and exact.
    centre = [round(s / n) for s in sums] if n else sums
    upper = np.triu_indices(width)
    near = np.array(centre, np.int64)
    products = _totals(distinct, width, lambda x: exact_products(x - near)[upper])
    off = [s - n * c for s, c in zip(sums, centre)]
    covariance = np.zeros((width, width))
    for i, j, total in zip(*upper, products):
        covariance[i, j] = covariance[j, i] = (n * total - off[i] * off[j]) / (n * n)
    columns = orthogonal_columns(cholesky(covariance))[:, :components]
    variances = (columns**2).sum(0)
    return Whitening(n, sums, columns / np.sqrt(variances), variances, variances / covariance.trace() if n else variances)


def identity_error(distinct: DataFrame, width: int, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    k = len(model.variances)

    def run(batches):
        for batch in batches:
            values = model.whitened(model.from_mean(_matrix(batch.column("x"), width)))
            yield pa.RecordBatch.from_arrays([pa.array(list(values), pa.list_(pa.float64()))], ["w"])

    whitened = distinct.select("x").mapInArrow(run, "w array<double>")
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    found = whitened.agg(*[F.covar_pop(F.col("w")[i], F.col("w")[j]) for i, j in pairs]).first() if pairs else []
    return max((abs(value - (i == j)) for (i, j), value in zip(pairs, found)), default=0.0)


def whiten(embeddings: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Each usable vector's whitened value on each component, one row for each of the two.

    ``explained`` is the component's share of all variance, ``n`` the number of
    distinct vectors, ``deviation`` the squared distance of n times the vector
    from the sum of them, and ``identity_error`` how far the covariance of the
    whitened vectors is from the identity.
    """
    vectors = texts.keep_table(whole_vectors(embeddings, scale), "whole-vectors")
    width = vectors.agg(F.max(F.size("x"))).first()[0] or 0
    short = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))
    vectors = vectors.withColumn("x", F.when(F.size("x") < width, F.concat("x", short)).otherwise(F.col("x")))
    distinct = texts.keep_table(vectors.select("x").distinct(), "distinct-vectors")
    model = fit(distinct, width, components)
    error, k = identity_error(distinct, width, model), len(model.variances)
    schema = pa.schema(
        [("vec_id", pa.int64()), ("component", pa.int32()), ("n", pa.int64()), ("deviation", pa.int64()), *((c, pa.float64()) for c in ("whitened", "explained", "identity_error"))]
    )

    def run(batches):
        for batch in batches:
            distances = model.from_mean(_matrix(batch.column("x"), width))
            rows = len(distances)
            columns = {
                "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(rows), k))),
                "component": np.tile(np.arange(1, k + 1), rows),
                "n": np.full(rows * k, model.n),
                "deviation": [d for d in model.deviations(distances) for _ in range(k)],
                "whitened": model.whitened(distances).ravel(),
                "explained": np.tile(model.explained, rows),
                "identity_error": np.full(rows * k, error),
            }
            yield texts.arrow_rows(columns, schema)

    return vectors.mapInArrow(run, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The four strongest components of every vector of the ``embeddings`` table."""
    return whiten(texts.read_table(spark, root, "embeddings"))
