"""Hard negatives: vectors of another class that score nearly as high as a true match.

Scores are exact integer inner products, computed at the speed of single precision: the
component matrices are reduced modulo small primes, so that no sum of products leaves the
range where single precision is exact; the residues of a score under a few primes give back
the signed score by the Chinese remainder theorem.

Each block of anchors meets each block of vectors twice: once for the best rows of the
anchor's own class, then, with their scores known, for the best rows of other classes whose
score lies in the window below each of them. Of every meeting, only as many rows travel as
the result can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dqaudit.llm.vectors import QUERIES, VECTORS, best, is_sound, meet, one_per_id, pack_blocks, scaled
from dqaudit.sources.storage import new_run_dir, store

#: Components whose products are summed before they are reduced again.
CHUNK = 64
#: Largest squared length of a scaled vector; the score of two such vectors is within reach of the primes.
MAX_SQUARE = 4.8e17


def _primes(count: int) -> list[int]:
    """The largest primes whose halved residues have products that ``CHUNK`` of fit 24 bits."""
    limit = 2 * int((2**24 // CHUNK) ** 0.5)
    found = [n for n in range(limit, 2, -1) if all(n % d for d in range(2, int(n**0.5) + 1))]
    return found[:count]


PRIMES = _primes(6)


def _residues(x: np.ndarray, prime: int) -> np.ndarray:
    """Residues of least size, in single precision."""
    return ((x + prime // 2) % prime - prime // 2).astype(np.float32)


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of the rows of two integer matrices."""
    length = lambda x: np.sqrt((x.astype(float) ** 2).sum(1).max(initial=0))
    bound = 1.001 * length(a) * length(b) + 1
    total, modulus = np.zeros((len(a), len(b)), np.int64), 1
    for prime in PRIMES:
        residue = np.zeros(total.shape, np.float32)
        left, right = _residues(a, prime), _residues(b, prime)
        for i in range(0, a.shape[1], CHUNK):
            residue = np.remainder(residue + np.remainder(left[:, i : i + CHUNK] @ right[:, i : i + CHUNK].T, prime), prime)
        # The next mixed-radix digit: what the score has of the primes so far.
        digit = (residue.astype(np.int64) - total) % prime * pow(modulus, -1, prime) % prime
        total += modulus * digit
        modulus *= prime
        if modulus > 2 * bound:
            break
    return np.where(total > modulus // 2, total - modulus, total)


def _unpacked(row: dict) -> tuple[np.ndarray, ...]:
    ints = {name: np.frombuffer(x, "<i8") for name, x in row.items() if isinstance(x, bytes)}
    anchors, vectors = ints["q_vec_id"], ints["vec_id"]
    scores = exact_scores(ints["q_v"].reshape(len(anchors), -1), ints["v"].reshape(len(vectors), -1))
    return anchors, vectors, scores, ints["q_label"][:, None] == ints["label"][None, :], ints


def _positives(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                anchors, vectors, scores, same, _ = _unpacked(row)
                a, v = best(scores, same & (anchors[:, None] != vectors[None, :]), k)
                yield pa.record_batch([pa.array(x, pa.int64()) for x in (anchors[a], vectors[v], scores[a, v])], names=["anchor_id", "positive_id", "positive_score"])

    return run


def _negatives(k: int, low: int, high: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                anchors, vectors, scores, same, ints = _unpacked(row)
                ids, tops = (ints[c].reshape(len(anchors), -1) for c in ("q_positive_ids", "q_positive_scores"))
                # Percentages of the positive score, rounded into the window and free of overflow.
                whole, rest = np.divmod(tops, 100)
                floor, ceiling = low * whole - (-low * rest) // 100, high * whole + high * rest // 100
                for i in range(ids.shape[1]):
                    inside = ~same & (scores >= floor[:, i, None]) & (scores <= ceiling[:, i, None])
                    a, v = best(scores, inside, k)
                    found = [anchors[a], ids[a, i], vectors[v], tops[a, i], scores[a, v]]
                    yield pa.record_batch([pa.array(x, pa.int64()) for x in found], names=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    return run


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """Hard negatives for each anchor and each of its best positives.

    Takes ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` selects the anchors by
    ``vec_id``. Components count as floor(scale * x). An anchor's positives are the
    ``positives`` other rows of its label with the highest scores. Its negatives for one of
    them are the first ``negatives`` rows of other labels whose score is from ``low`` to
    ``high`` per cent of the positive's. Higher scores come first, ties by smaller ``vec_id``.

    Rows with a NULL label, and vectors that are NULL or empty or hold a NULL or non-finite
    component, take no part, nor do vectors so long (``MAX_SQUARE``) that scores could leave
    the range of a 64-bit integer. Vectors of different lengths aren't compared. Of several
    rows with one ``vec_id``, the first by label and components counts. Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id`` and both scores.
    """
    folder = new_run_dir(vectors.sparkSession, "hard-negatives")
    rows = vectors.filter(is_sound(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), scaled(F.col("embedding"), scale).alias("v"))
    rows = rows.filter(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x) < MAX_SQUARE)
    rows = store(one_per_id(rows, ["label", "v"]), f"{folder}/rows")
    blocks = pack_blocks(rows, VECTORS)
    anchors = rows.filter(is_anchor)

    def asked(queries: DataFrame, name: str) -> DataFrame:
        return store(pack_blocks(queries.repartition(max(1, -(-queries.count() // QUERIES))), QUERIES, "q_"), f"{folder}/{name}")

    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = meet(blocks, asked(anchors, "anchors")).mapInArrow(_positives(positives), "anchor_id long, positive_id long, positive_score long")
    found = found.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= positives)
    matched = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("p"))
    # No score lies between the ends of the window below -1, which fills up short lists.
    full = lambda c: F.concat(F.col(f"p.{c}"), F.array_repeat(F.lit(-1).cast("long"), F.lit(positives) - F.size("p"))).alias(f"{c}s")
    matched = store(anchors.join(matched, "vec_id").select("vec_id", "label", "v", full("positive_id"), full("positive_score")), f"{folder}/matched")
    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    last = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    mined = meet(blocks, asked(matched, "matched-blocks")).mapInArrow(_negatives(negatives, low, high), schema)
    mined = mined.withColumn("rank", F.row_number().over(last)).filter(F.col("rank") <= negatives)
    return mined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
