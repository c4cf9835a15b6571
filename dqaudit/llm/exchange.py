"""Moving packed records between tasks, and joins that look at a table's size first.

Operators whose unit of work is a position or a hash would send hundreds of millions of
tiny rows through the shuffle. They pack the records of one batch that go to the same
bucket into one binary value instead; Spark still partitions, shuffles and retries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest table that is sent to every executor; a larger one is joined by a shuffle.
BROADCAST_BYTES = 48 << 20


def by_bucket(bucket: np.ndarray, records: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """The records of each bucket as one binary value."""
    order = np.argsort(bucket, kind="stable")
    bucket, records = bucket[order], records[order]
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    for first, last in zip([0, *cuts], [*cuts, len(bucket)]):
        if last > first:
            yield int(bucket[first]), records[first:last].tobytes()


def unpack(column: pa.ChunkedArray | pa.Array, dtype: np.dtype) -> np.ndarray:
    """All records in a column of packed values."""
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), dtype)


def bucket_count(df: DataFrame) -> int:
    """Buckets for a table of this many partitions: each then holds a share of the work
    that stays about the same when the input grows, since the partitions grow with it."""
    return max(64, 2 * df.rdd.getNumPartitions(), 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def join_small(big: DataFrame, small: DataFrame, key: str | list[str], how: str, payload: str | Column | None = None) -> DataFrame:
    """Join a stored table that is usually small: broadcast if it measures under
    ``BROADCAST_BYTES``, otherwise by a shuffle. The result is the same."""
    size = F.lit(24) + (F.coalesce(F.octet_length(payload), F.lit(0)) if payload is not None else F.lit(0))
    measured = small.agg(F.sum(size.cast("long"))).first()[0] or 0
    return big.join(F.broadcast(small) if measured <= BROADCAST_BYTES else small, key, how)
