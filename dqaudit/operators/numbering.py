"""Gap-free record numbers 1..N in a global order, without a single-partition sort.

A window ``row_number() OVER (ORDER BY ...)`` moves every row to one task. Instead
the rows are range-partitioned and sorted (``orderBy``), each row records its
partition and position (``monotonically_increasing_id``), and the sorted rows are
stored. Counting rows per partition then gives each partition's starting offset;
that table has one row per partition, so broadcasting it is bounded by the
partition count, not by the data.

Storing before counting matters: range bounds come from a sample and may differ
between two evaluations of the same plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dqaudit.sources.storage import store

_POSITION_BITS = 33  # monotonically_increasing_id keeps the position in the low 33 bits


def number_rows(df: DataFrame, order: list[Column], work_path: str, id_column: str = "prod_id",
                start: Column | int = 1, leading: Sequence[Column] = ()) -> DataFrame:
    """``df`` with ``id_column`` = start, start+1, ... in ``order``; ``order`` must be total.

    ``leading`` values, if given, must sort as ``order`` begins. They are computed once for each
    row, while an expression in ``order`` is evaluated again in every comparison.
    ``work_path`` receives the sorted rows; the result reads from there.
    """
    columns = df.columns
    first = {f"_order{i}": value for i, value in enumerate(leading)}
    ordered = df.withColumns(first).orderBy(*[F.col(c).asc_nulls_first() for c in first], *order).select(*columns)
    staged = store(ordered.withColumn("_seq", F.monotonically_increasing_id()), work_path)
    part = F.shiftright(F.col("_seq"), _POSITION_BITS)
    counts = staged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition of the sorted data: a bounded table, safe to order globally.
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset"),
    )
    position = F.col("_seq").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    first = start if isinstance(start, Column) else F.lit(start)
    return staged.join(F.broadcast(offsets), part == F.col("_part")).select(
        (first + F.col("_offset") + position).cast("long").alias(id_column), *columns
    )
