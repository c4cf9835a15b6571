"""Rows that share a ``doc_id``, as when a document is delivered twice.

A row with the same text as another of its ``doc_id`` is the same document and is judged like
it. Of different texts under one ``doc_id``, the one with the smallest hash is compared with
other documents; the rest are left as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqaudit.llm.exchange import join_small
from dqaudit.sources.storage import store


def repeated_ids(docs: DataFrame, folder: str) -> DataFrame | None:
    """The ids of more than one row; None if there aren't any. Only ids are read and counted."""
    found = store(docs.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL").select("doc_id"), f"{folder}/repeated-ids")
    return None if found.isEmpty() else found


def compared(docs: DataFrame, repeated: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The rows to compare, and those that another text under their ``doc_id`` stands in for."""
    if repeated is None:
        return docs, docs.limit(0)
    digest = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    first = join_small(docs, repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(digest).alias("__first"), F.lit(True).alias("__again"))
    known = docs.join(first, "doc_id", "left")
    counts = F.col("__again").isNull() | F.col("__first").eqNullSafe(digest)
    return known.filter(counts).select(*docs.columns), known.filter(~counts).select(*docs.columns)
