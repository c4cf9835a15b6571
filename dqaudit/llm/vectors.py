"""Embeddings as integer vectors in blocks, and blocks of queries that meet all of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqaudit.llm.exchange import BROADCAST_BYTES

#: Queries and vectors in a block.
QUERIES, VECTORS = 512, 8192


def is_sound(embedding: Column) -> Column:
    """Whether a vector has components, none of them NULL, NaN or infinite."""
    return (F.size(embedding) > 0) & F.forall(embedding.cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def scaled(embedding: Column, scale: int) -> Column:
    """Each component as floor(scale * x)."""
    return F.transform(embedding.cast("array<double>"), lambda x: F.floor(x * scale))


def one_per_id(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row for each ``vec_id``: of several, the one whose ``columns`` sort first."""
    first = rows.groupBy("vec_id").agg(F.min(F.struct(*columns)).alias("row"))
    return first.select("vec_id", *(F.col(f"row.{c}").alias(c) for c in columns))


def pack_blocks(rows: DataFrame, size: int, prefix: str = "") -> DataFrame:
    """Rows side by side in blocks: ``dims`` and each column as one packed array of 64-bit integers.

    Takes ``vec_id``, the vector ``v`` and further columns of integers or of lists of one
    length. A block holds vectors of one length, by ascending ``vec_id``.
    """
    columns = ["vec_id", "v", *(c for c in rows.columns if c not in ("vec_id", "v"))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for width in np.unique(dims).tolist():
                own = np.flatnonzero(dims == width)
                own = own[np.argsort(ids[own], kind="stable")]
                for first in range(0, len(own), size):
                    part = batch.take(pa.array(own[first : first + size]))
                    flat = [c.flatten() if pa.types.is_list(c.type) else c for c in part.columns]
                    packed = [pa.array([c.to_numpy(zero_copy_only=False).astype("<i8").tobytes()], pa.binary()) for c in flat]
                    yield pa.record_batch([pa.array([width], pa.int32()), *packed], names=["dims", *columns])

    blocks = rows.select(*columns).mapInArrow(run, ", ".join(["dims int", *(f"{c} binary" for c in columns)]))
    return blocks.select(*(F.col(c).alias(prefix + c) for c in blocks.columns))


def meet(blocks: DataFrame, queries: DataFrame, prefix: str = "q_") -> DataFrame:
    """Every block of vectors beside every stored block of queries with as many dimensions.

    Queries that measure small are broadcast. More of them are laid out with the vectors on a
    grid: a cell holds about one broadcast's worth of queries and a share of the vectors.
    """
    size = queries.agg(F.sum(sum(F.octet_length(c).cast("long") for c in queries.columns if c != f"{prefix}dims"))).first()[0] or 0
    same = F.col("dims") == F.col(f"{prefix}dims")
    if size <= BROADCAST_BYTES:
        return blocks.join(F.broadcast(queries), same)
    rows, columns = -(-size // BROADCAST_BYTES), max(8, int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = blocks.withColumn("column", F.pmod(F.xxhash64("vec_id"), F.lit(columns)).cast("int")).withColumn("row", spread(rows))
    right = queries.withColumn("q_row", F.pmod(F.xxhash64(f"{prefix}vec_id"), F.lit(rows)).cast("int")).withColumn("q_column", spread(columns))
    return left.join(right, same & (F.col("row") == F.col("q_row")) & (F.col("column") == F.col("q_column"))).drop("row", "column", "q_row", "q_column")


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores of each row; ties go to the smaller column."""
    least = np.iinfo(scores.dtype).min
    own = np.where(allowed, scores, least)
    if k < own.shape[1]:
        cutoff = np.partition(own, -k, axis=1)[:, -k]
        allowed = allowed & (own >= cutoff[:, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]
