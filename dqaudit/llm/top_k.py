"""Exact top-k inner products with one safe cutoff per query, in three phases.

1. Every task meets a block of queries with a block of vectors, scores them in single
   precision and sends each query's best ``k`` scores, less their largest possible
   rounding error. The k-th best of all those is a cutoff: at least ``k`` vectors reach it.
2. The cutoffs go back to the tasks, which keep the entries that may reach them.
3. The scores of these few are resolved exactly in integers; of each block, at most ``k``
   entries per query travel to the final ranking, however many vectors tie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dqaudit.llm.vectors import QUERIES, VECTORS, is_sound, meet, one_per_id, pack_blocks, scaled
from dqaudit.sources.storage import new_run_dir, store

_SCALE = 1024


def _search(k: int, resolve: bool):
    """Phase 1 (score lists) or, with cutoffs known, phases 2 and 3 (exact entries)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = np.frombuffer(row["q_vec_id"], np.int64), np.frombuffer(row["vec_id"], np.int64)
                queries = np.frombuffer(row["q_v"], np.int64).reshape(len(query_ids), -1)
                vectors = np.frombuffer(row["v"], np.int64).reshape(len(ids), -1)
                a, b = queries.astype(np.float32), vectors.astype(np.float32)
                scores = a @ b.T
                # Rounding of a sum of products in single precision, at most.
                slack = (queries.shape[1] + 3) * 2.0**-23 * np.sqrt((a.astype(float) ** 2).sum(1)) * np.sqrt((b.astype(float) ** 2).sum(1).max())
                scores[query_ids[:, None] == ids[None, :]] = -np.inf
                if not resolve:
                    best = -np.partition(-scores, min(k, len(ids)) - 1, axis=1)[:, :k]
                    q, i = np.nonzero(np.isfinite(best))
                    found = [query_ids[q], np.zeros(len(q), np.int64), np.floor(best[q, i] - slack[q]).astype(np.int64)]
                else:
                    cutoff = np.frombuffer(row["q_cutoff"], np.int64)
                    q, i = np.nonzero((scores >= (cutoff - slack - 1)[:, None]) & np.isfinite(scores))
                    exact = np.concatenate([np.einsum("ij,ij->i", queries[q[n : n + 65536]], vectors[i[n : n + 65536]]) for n in range(0, len(q), 65536)] or [np.zeros(0, np.int64)])
                    order = np.lexsort((ids[i], -exact, q))
                    order = order[np.arange(len(q)) - np.searchsorted(q[order], q[order]) < k]
                    found = [query_ids[q[order]], ids[i[order]], exact[order]]
                yield pa.record_batch([pa.array(x, pa.int64()) for x in found], names=["query_id", "vec_id", "score"])

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each query.

    Takes ``vec_id`` and ``embedding``; ``is_query`` selects the queries by ``vec_id``.
    Components count as floor(1024 x). All vectors but the query's own are candidates;
    ties go to the smaller ``vec_id``. Vectors that are NULL or empty, or hold a NULL or
    non-finite component, take no part; vectors of another length than the query's are not
    compared with it. Of several rows with one ``vec_id``, the one whose components sort
    first counts. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    folder = new_run_dir(vectors.sparkSession, "top-k")
    found = vectors.filter(is_sound(F.col("embedding")) & F.col("vec_id").isNotNull())
    found = found.select(F.col("vec_id").cast("long").alias("vec_id"), scaled(F.col("embedding"), _SCALE).alias("v"))
    found = store(one_per_id(found, ["v"]), f"{folder}/vectors")
    queries = store(found.filter(is_query), f"{folder}/queries")
    count = queries.count()
    blocks = pack_blocks(found, VECTORS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def best(cutoffs: DataFrame, resolve: bool) -> DataFrame:
        own = pack_blocks(cutoffs.repartition(max(1, -(-count // QUERIES))), QUERIES, "q_")
        met = meet(blocks, store(own, f"{folder}/blocks-{int(resolve)}"))
        lists = met.mapInArrow(_search(k, resolve), "query_id long, vec_id long, score long")
        return lists.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    lists = best(queries.withColumn("cutoff", F.lit(0).cast("long")), False)
    # With fewer than k candidates in all, every one of them is wanted.
    cutoffs = lists.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))
    cutoffs = queries.join(cutoffs, "vec_id", "left").select("vec_id", "v", F.coalesce("cutoff", F.lit(-(1 << 62))).alias("cutoff"))
    return best(cutoffs, True).select("query_id", "rank", "vec_id", "score")
