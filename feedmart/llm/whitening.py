"""Whitening of embeddings: uncorrelated components of unit variance.

Entries are rounded down to a grid of integers, so sums and products are exact: each
task adds up its own rows, Spark adds up the tasks, and the driver receives one sum per
pair of dimensions, however many rows there are. Products are taken of entries less the
rounded mean, and what the rounding left out is subtracted afterwards.

The eigenvectors of the covariance are first computed in float32. Iterations of matrix
products in extended precision (Ogita and Aishima) then correct them, squaring the error
each time. Eigenvalues too close to be told apart by this correction are solved as a
small problem of their own.

Defined cases: rows whose vector is null, empty or holds null or non-finite entries take
no part, nor do vectors of another length than the commonest (of several, the longest);
rows that repeat an id count each; components without any variance are left out, so a
table of equal vectors, or an empty one, gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.llm.arrow_text import stage

SCALE = 1024
OFFSET = 100_000
COMPONENTS = 8
NO_VARIANCE = 1e-15
EXACT_IN_DOUBLE = 2**53


@dataclass(frozen=True)
class Whitening:
    """Sums over the ``n`` fitted vectors, and eigenvectors (as columns) by falling eigenvalue."""

    n: int
    sums: list[int]
    eigenvalues: np.ndarray
    vectors: np.ndarray
    trace: float


def refine(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One correction of approximate eigenvectors ``x`` of ``a``: eigenvalues, better vectors, and the size of the step."""
    rest = np.eye(len(a), dtype=a.dtype) - x.T @ x
    inner = x.T @ a @ x
    value = np.diag(inner) / (1 - np.diag(rest))
    off = np.abs(inner - np.diag(value)).sum(axis=1).max()
    close = 2 * (off + np.abs(a).sum(axis=1).max() * np.abs(rest).sum(axis=1).max())
    gap = value[None, :] - value[:, None]
    apart = np.abs(gap) > close
    step = np.where(apart, (inner + value[None, :] * rest) / np.where(apart, gap, 1), rest / 2)
    x = x + x @ step
    order = np.argsort(value, kind="stable")
    for cluster in np.split(order, np.flatnonzero(np.diff(value[order]) > close) + 1):
        if len(cluster) > 1:
            x[:, cluster] = _solve_cluster(a, x[:, cluster])
    return value, x, float(np.abs(step).max())


def _orthonormal(x: np.ndarray) -> np.ndarray:
    """Nearly orthonormal columns made so in full precision (one Newton-Schulz step)."""
    return x @ (3 * np.eye(x.shape[1], dtype=x.dtype) - x.T @ x) / 2


def _solve_cluster(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Turn vectors of nearly equal eigenvalues within their subspace, where only the small differences count."""
    small = x.T @ a @ x
    small = small - np.eye(len(small), dtype=a.dtype) * np.trace(small) / len(small)
    size = np.abs(small).max()
    if size == 0:
        return x
    turn = np.linalg.eigh(((small + small.T) / (2 * size)).astype(np.float64))[1].astype(a.dtype)
    return x @ _orthonormal(turn)


def eigenvectors(covariance: np.ndarray, steps: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors of a symmetric matrix in extended precision."""
    size = np.abs(covariance).max()
    a = (covariance / (size if size > 0 else 1)).astype(np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    last = np.inf
    for _ in range(steps):
        value, x, step = refine(a, x)
        if step < 1e-17 or (step < 1e-12 and step >= last):
            break
        last = step
    x = _orthonormal(x)
    value = ((a @ x) * x).sum(axis=0)
    order = np.argsort(-value, kind="stable")
    return value[order] * size, x[:, order]


def _grid(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    values = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
    return np.floor(SCALE * values).astype(np.int64) + OFFSET


def _products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` as exact integers."""
    if int(np.abs(x).max(initial=0)) ** 2 * len(x) < EXACT_IN_DOUBLE:
        return (x.T.astype(np.float64) @ x.astype(np.float64)).astype(np.int64).astype(object)
    return x.T.astype(object) @ x.astype(object)


def _totals(vectors: DataFrame, dims: int, add: Callable[[np.ndarray], np.ndarray]) -> list[list[int]]:
    """The sum over all rows of ``add(rows)``, a matrix with ``dims`` columns; added up in each task first."""

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((add(_grid(batch, dims)) for batch in batches if batch.num_rows), 0)
        if np.ndim(total):
            cells = pa.array([[Decimal(int(v)) for v in row] for row in total], pa.list_(pa.decimal128(38, 0)))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), cells], names=["i", "cells"])

    parts = vectors.mapInArrow(partial, "i int, cells array<decimal(38,0)>")
    sums = parts.groupBy("i").agg(*[F.sum(F.col("cells")[j]).alias(f"c{j}") for j in range(dims)]).orderBy("i")
    return [[int(v) for v in row[1:]] for row in sums.collect()]


def usable(vectors: DataFrame, column: str) -> tuple[DataFrame, int]:
    """The rows that take part, their vectors as ``vector``, and the vectors' length (0 without any rows)."""
    bad = lambda e: e.isNull() | F.isnan(e) | (F.abs(e) == float("inf"))
    vector = F.col(column).cast("array<double>")
    rows = vectors.withColumn("vector", vector).where((F.size("vector") > 0) & ~F.exists("vector", bad))
    length = rows.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    return rows.where(F.size("vector") == length["dims"]) if length else rows, length["dims"] if length else 0


def fit_whitening(rows: DataFrame, dims: int) -> Whitening:
    """Whitening fitted to all rows that ``usable`` returned."""
    vectors = rows.select("vector")
    (n, *_), sums = _totals(vectors, dims, lambda x: np.stack([np.full(dims, len(x)), x.sum(axis=0)]).astype(object))
    middle = np.array([s // n for s in sums])
    products = _totals(vectors, dims, lambda x: _products(x - middle))
    left = [s - n * int(m) for s, m in zip(sums, middle)]
    exact = [[n * p - a * b for p, b in zip(row, left)] for row, a in zip(products, left)]
    covariance = np.array(exact, object).astype(np.longdouble) / np.longdouble(n) ** 2
    values, x = eigenvectors(covariance)
    trace = np.trace(covariance)
    some = values > NO_VARIANCE * trace
    return Whitening(n, sums, values[some].astype(np.float64), x[:, some].astype(np.float64), float(trace))


def whiten(rows: DataFrame, model: Whitening, components: int = COMPONENTS) -> DataFrame:
    """``rows`` with ``whitened``, one value per component, and ``deviation``, the exact squared distance from the mean times n squared."""
    n, sums, dims = model.n, np.array(model.sums), len(model.sums)
    turn = model.vectors[:, :components] / np.sqrt(model.eigenvalues[:components])

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            from_mean = n * _grid(batch, dims) - sums
            fits = int(np.abs(from_mean).max(initial=0)) ** 2 * dims < 2**63
            squares = (from_mean if fits else from_mean.astype(object)) ** 2
            deviation = pa.array([Decimal(int(v)) for v in squares.sum(axis=1)], pa.decimal128(38, 0))
            whitened = pa.array(list((from_mean / n) @ turn), pa.list_(pa.float64()))
            kept = [batch[name] for name in batch.schema.names if name != "vector"]
            names = [name for name in batch.schema.names if name != "vector"]
            yield pa.RecordBatch.from_arrays([*kept, deviation, whitened], names=[*names, "deviation", "whitened"])

    own = rows.drop("deviation", "whitened")
    added = [T.StructField("deviation", T.DecimalType(38, 0)), T.StructField("whitened", T.ArrayType(T.DoubleType()))]
    return own.mapInArrow(apply, T.StructType([f for f in own.schema.fields if f.name != "vector"] + added))


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest entry by which the covariance of column ``whitened`` differs from the identity, measured over all rows."""
    value = [F.col("whitened")[i] for i in range(components)]
    means = whitened.agg(*[F.avg(v) for v in value]).first()
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    product: Callable[[int, int], Column] = lambda i, j: (value[i] - means[i]) * (value[j] - means[j])
    found = whitened.agg(*[F.avg(product(i, j)) for i, j in pairs]).first()
    return max(abs(v - (i == j)) for v, (i, j) in zip(found, pairs))


def whitening_report(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding's first whitened components, with how much each explains and how well the whitening fits."""
    rows, dims = usable(spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding"), "embedding")
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit_whitening(rows, dims) if dims else None
    if model is None or not len(model.eigenvalues):
        return spark.createDataFrame([], columns)
    whitened = stage(whiten(rows.drop("embedding"), model), "whitened")
    components = min(COMPONENTS, len(model.eigenvalues))
    error = identity_error(whitened, components)
    explained = F.array(*[F.lit(float(e / model.trace)) for e in model.eigenvalues[:components]])
    each = whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "value"))
    return each.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.expr("try_cast(deviation AS long)").alias("deviation"),
        F.col("value").alias("whitened"),
        explained[F.col("at")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
