"""Whitening embeddings: uncorrelated components of unit variance, the most telling first.

The scatter of integer vectors is summed exactly, whatever their number and however far they
lie from zero. Its characteristic polynomial is computed modulo one prime per task; from there
on the model is a matrix as wide as a vector (see :mod:`dqaudit.llm.eigen`). A last pass
projects the vectors and measures how close the covariance of the result is to the identity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqaudit.llm.eigen import combine, largest_roots, null_vectors, polynomial_modulo, primes_for
from dqaudit.sources.storage import new_run_dir, store

_LIMB = 1 << 60


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The exact sum of products x.T @ y, as Python integers."""
    largest = max(int(np.abs(x).max(initial=0)), 1) * max(int(np.abs(y).max(initial=0)), 1)
    rows = 2**53 // largest  # as many keep double precision exact
    if rows < 1:
        return x.astype(object).T.dot(y.astype(object))
    parts = [(x[i : i + rows].T.astype(float) @ y[i : i + rows].astype(float)).astype(np.int64).astype(object) for i in range(0, len(x), rows)]
    return sum(parts)


def _exact_sums(rows: DataFrame, centre: np.ndarray, squares: bool) -> np.ndarray:
    """Sums over all rows of 1, the components less ``centre``, and their products with each other if wanted."""
    width = len(centre) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            x = np.column_stack([np.ones(len(batch), np.int64), _vectors(batch.column(0)) - centre])
            total = total + _products(x if squares else x[:, :1], x)
        if not isinstance(total, int):
            flat = total.ravel().tolist()
            limbs = [[t // _LIMB for t in flat], [t % _LIMB for t in flat]]
            yield pa.record_batch([pa.array(range(len(flat)), pa.int32()), *(pa.array(x, pa.int64()) for x in limbs)], names=["place", "high", "low"])

    # One row for each entry of a matrix as wide as a vector, however many rows there are.
    sums = rows.select("v").mapInArrow(run, "place int, high long, low long").groupBy("place")
    exact = lambda c: F.sum(F.col(c).cast("decimal(20,0)")).alias(c)
    found = np.zeros(width * (width if squares else 1), object)
    for r in sums.agg(exact("high"), exact("low")).collect():
        found[r.place] = int(r.high) * _LIMB + int(r.low)
    return found.reshape(-1, width)


@dataclass
class Model:
    """What the fit found: the vectors' number and exact sums, and the whitening projection."""

    count: int
    centre: np.ndarray  # integers next to the means
    sums: np.ndarray  # of the components less the centre
    projection: np.ndarray
    explained: list[float]

    def project(self, x: np.ndarray) -> np.ndarray:
        means = np.array([s / self.count for s in self.sums.tolist()])
        return ((x - self.centre) - means) @ self.projection

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The exact sum of (n * x - sum)^2 over the components; None beyond 64 bits."""
        x, sums = x - self.centre, self.sums
        largest = self.count * int(np.abs(x).max(initial=0)) + max(map(abs, sums.tolist()))
        kind = np.int64 if len(sums) * largest**2 < 2**63 else object
        apart = self.count * x.astype(kind) - sums.astype(kind)
        return [d if d < 2**63 else None for d in (apart * apart).sum(1).tolist()]


def fit(rows: DataFrame, components: int) -> Model | None:
    """The whitening of integer vectors ``v`` of one length; None if there are none."""
    spark = rows.sparkSession
    if (head := rows.select("v").first()) is None:
        return None
    width = len(head.v)
    first = np.array(head.v, np.int64)
    count, *sums = _exact_sums(rows, first, squares=False)[0].tolist()
    centre = first + np.array([round(s / count) for s in sums], np.int64)
    moments = _exact_sums(rows, centre, squares=True)
    sums = moments[0, 1:]
    scatter = count * moments[1:, 1:] - np.outer(sums, sums)  # count**2 times the covariance
    trace = int(np.trace(scatter))
    primes = spark.createDataFrame([(p,) for p in primes_for(width, trace)], "prime long").repartition(spark.sparkContext.defaultParallelism)

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(scatter, p) for p in batch.column(0).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["prime", "polynomial"])

    polynomial = combine({r.prime: r.polynomial for r in primes.mapInArrow(residues, "prime long, polynomial array<long>").collect()})
    values = largest_roots(polynomial, components)
    deviation = np.array([float(v) ** 0.5 / count for v in values])
    vectors = null_vectors(scatter, values) if values else np.zeros((width, 0))
    return Model(count, centre, sums, vectors / deviation, [float(v / trace) for v in values])


def identity_error(rows: DataFrame, model: Model) -> float:
    """The largest entry of the whitened vectors' covariance less the identity, in size."""
    width = len(model.explained)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            w = np.column_stack([np.ones(len(batch)), model.project(_vectors(batch.column(0)))])
            total += w.T @ w
        yield pa.record_batch([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["place", "total"])

    sums = rows.select("v").mapInArrow(run, "place int, total double").groupBy("place").agg(F.sum("total").alias("total"))
    moments = np.zeros((width + 1) ** 2)
    for r in sums.collect():
        moments[r.place] = r.total / model.count
    moments = moments.reshape(width + 1, -1)
    # The projection has centred the vectors; the means are what rounding left.
    return float(np.abs(moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) - np.eye(width)).max(initial=0))


def whiten(vectors: DataFrame, v: Column, components: int = 32) -> DataFrame:
    """Project integer vectors on their principal components, each scaled to unit variance.

    Takes ``vec_id`` and ``v``, an expression for an array of integers; rows where it is NULL
    or empty or holds a NULL take no part, nor do vectors of another length than most. Rows
    with the same ``vec_id`` all count. Components without any variance are left out, so a
    table whose vectors are all equal gives no rows.

    Returns one row for each vector and component: ``vec_id``, ``component`` from 1,
    ``n`` vectors, ``deviation`` (the exact sum of (n * x - sum)^2 over a vector's components,
    NULL beyond 64 bits), ``whitened``, ``explained`` (the component's share of the variance)
    and ``identity_error``.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "whitening")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), v.cast("array<long>").alias("v"))
    rows = store(rows.filter((F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull())), f"{folder}/rows")
    usual = rows.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    rows = rows.filter(F.size("v") == (usual.width if usual else 0))
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit(rows, components)
    if model is None or not model.explained:
        return spark.createDataFrame([], schema)
    error, width = identity_error(rows, model), len(model.explained)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, size = _vectors(batch.column(1)), len(batch) * width
            deviations = pa.array(model.deviations(x), pa.int64()).take(pa.array(np.repeat(np.arange(len(batch)), width)))
            yield pa.record_batch(
                [
                    pa.array(np.repeat(batch.column(0).to_numpy(zero_copy_only=False), width), pa.int64()),
                    pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(batch))),
                    pa.array(np.full(size, model.count, np.int64)),
                    deviations,
                    pa.array(model.project(x).ravel()),
                    pa.array(np.tile(model.explained, len(batch))),
                    pa.array(np.full(size, error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(run, schema)
