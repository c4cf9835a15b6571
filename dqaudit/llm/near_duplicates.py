"""Groups of near-identical documents by MinHash signatures and a multi-index Hamming join.

Two documents are linked when the Jaccard similarity of their word-shingle sets reaches a
threshold; a group is everything connected by links.

1. Documents with equal sets are one *text* from here on, so copies cost one comparison.
2. A signature holds some parts of ``WIDTH`` MinHash values. Two signatures that differ in
   at most one value less than twice the parts differ in at most one value of some part
   (pigeonhole).
   Each part is therefore looked up ``WIDTH`` times, with each of its values left out, and
   every pair within that signature distance meets under some key. The number of parts
   follows from the threshold: a pair right at it is missed with a chance of at most ``MISSED``.
3. Texts that meet, directly or through others, form a candidate cluster. Clusters are
   confirmed on full sets, a block of texts against another at a time, and only a spanning
   forest of the links leaves a pair of blocks. First one block meets all others. What that
   leaves unconnected then meets the whole cluster; texts of one group needn't meet again.

A key shared by very many texts reaches its bucket once per batch. A large cluster is spread
over its pairs of blocks, whose number grows in step with it as long as most of its texts
are near copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqaudit.llm.bytescan import mix, text_bytes
from dqaudit.llm.exchange import bucket_count, by_bucket, join_small, unpack
from dqaudit.llm.identity import compared, repeated_ids
from dqaudit.llm.shingles import shingle_sets, signature
from dqaudit.operators.components import components
from dqaudit.sources.storage import new_run_dir, store

#: Values in a part of a signature, and the largest chance to miss a pair.
WIDTH, MISSED = 6, 1e-5
#: Texts in one block of a cluster.
BLOCK = 384

_MEMBER = np.dtype([("key", "<u8"), ("doc", "<i8")])
_COLUMNS = 4096


def parts_for(percent: int) -> int:
    """Parts that a signature needs so that pairs of this similarity meet."""
    same = percent / 100
    meets = same**WIDTH + WIDTH * (1 - same) * same ** (WIDTH - 1)
    return math.ceil(math.log(MISSED) / math.log1p(-meets)) if meets < 1 else 1


def _sketch(parts: int):
    """Set size, a digest of the set and the signature of every text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for own in shingle_sets(*text_bytes(batch.column(1))):
                sizes.append(len(own))
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                signatures.append(signature(own, parts * WIDTH).tobytes() if len(own) else None)
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
                names=["doc_id", "n_shingles", "set_digest", "signature"],
            )

    return scan


def _meet(members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest document of each key, and a link to it from each other holder of the key."""
    members = members[np.lexsort((members["doc"], members["key"]))]
    first = np.ones(len(members), bool)
    first[1:] = members["key"][1:] != members["key"][:-1]
    hub = members["doc"][first][np.cumsum(first) - 1] if len(members) else members["doc"]
    return members[first], np.unique(np.stack([members["doc"][~first], hub[~first]], 1), axis=0)


def _meetings(links: np.ndarray, rows: list[tuple[int, bytes]] = ()) -> pa.Table:
    n = len(links)
    return pa.table(
        {
            "bucket": pa.array([*[None] * n, *[r[0] for r in rows]], pa.int32()),
            "packed": pa.array([*[None] * n, *[r[1] for r in rows]], pa.binary()),
            "a": pa.array([*links[:, 0].tolist(), *[None] * len(rows)], pa.int64()),
            "b": pa.array([*links[:, 1].tolist(), *[None] * len(rows)], pa.int64()),
        }
    )


def _look_up(buckets: int, parts: int):
    """Every text under a key for each value of its signature; texts of one batch that share a key are linked at once."""
    factors, salts = np.random.default_rng(23).integers(1, 1 << 63, (2, parts, WIDTH), dtype=np.uint64)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, parts, WIDTH) * factors
            keys = mix(values.sum(2, dtype=np.uint64)[:, :, None] - values + salts)
            members = np.empty(keys.size, _MEMBER)
            members["key"], members["doc"] = keys.ravel(), np.repeat(ids, parts * WIDTH)
            first, links = _meet(members)
            yield from _meetings(links, list(by_bucket(first["key"] % np.uint64(buckets), first))).to_batches()

    return scan


def _meet_in_bucket(group: pa.Table) -> pa.Table:
    return _meetings(_meet(unpack(group.column("packed"), _MEMBER))[1]).select(["a", "b"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [own.tobytes() for own in shingle_sets(*text_bytes(batch.column(1)))]
        columns = [batch.column(0), *(batch.column(i) for i in range(2, batch.num_columns)), pa.array(sets, pa.binary())]
        yield pa.record_batch(columns, names=["doc_id", "cluster", "block", "open", "blocks", "hashes"])


def _confirm(percent: int):
    """A spanning forest of the links among the texts of one pair of blocks."""

    def links(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in group.column("hashes").to_pylist()]
        size = np.array([len(x) for x in sets])
        n = len(sets)
        values, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row, shared = np.repeat(np.arange(n), size), seen[column] > 1
        row, column = row[shared], (np.cumsum(seen > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((n, n), np.float64)
        for first in range(0, int((seen > 1).sum()), _COLUMNS):
            a, b = np.searchsorted(column, [first, first + _COLUMNS])
            holds = np.zeros((n, min(_COLUMNS, int(column[b - 1]) + 1 - first)), np.float32)
            holds[row[a:b], column[a:b] - first] = 1
            common += holds @ holds.T
        linked = 100 * common >= percent * (size[:, None] + size[None, :] - common)
        np.fill_diagonal(linked, True)
        label = np.arange(n)
        while True:
            lower = np.where(linked, label[None, :], n).min(1)
            if (lower == label).all():
                break
            label = lower
        real = label != np.arange(n)
        return pa.table({"a": pa.array(ids[real], pa.int64()), "b": pa.array(ids[label[real]], pa.int64())})

    return links


def _compare(docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links within each ``cluster`` of ``members``: its first ``open`` blocks meet all its ``blocks``."""
    sets = join_small(docs, members, "doc_id", "inner").select("doc_id", "text", "cluster", "block", "open", "blocks")
    sets = sets.mapInArrow(_sets, "doc_id long, cluster long, block int, open int, blocks int, hashes binary")
    met = F.when(F.col("block") < F.col("open"), F.col("blocks")).otherwise(F.col("open"))
    pairs = sets.withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
    pairs = pairs.select("doc_id", "hashes", "cluster", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    return pairs.groupBy("cluster", "i", "j").applyInArrow(_confirm(percent), "a long, b long")


def _unconnected(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Clusters that fall into several ``groups``, with the texts outside the largest one in open blocks."""
    grouped = members.select("doc_id", "cluster").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    grouped = grouped.withColumn("group", F.coalesce("component", "doc_id"))
    sizes = grouped.groupBy("cluster", "group").agg(F.count("*").alias("n")).groupBy("cluster")
    sizes = sizes.agg(F.max(F.struct("n", "group")).alias("main"), F.sum("n").alias("n")).filter("n > main.n")
    open_, closed = (F.ceil(n / BLOCK).cast("int") for n in (F.col("n") - F.col("main.n"), F.col("main.n")))
    spread = grouped.join(sizes.select("cluster", F.col("main.group").alias("main"), open_.alias("open"), closed.alias("closed")), "cluster")
    place = lambda blocks: F.pmod(F.xxhash64("doc_id"), F.col(blocks)).cast("int")
    block = F.when(F.col("group") == F.col("main"), F.col("open") + place("closed")).otherwise(place("open"))
    return spread.select("doc_id", "cluster", block.alias("block"), "open", (F.col("open") + F.col("closed")).alias("blocks"))


def near_duplicate_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets are at least ``percent`` per cent similar.

    Takes ``doc_id`` and ``text``; further columns are not looked at. Returns per document
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` it is connected
    to, itself included. A text that is NULL, empty or without words has no shingles and
    stands alone. Rows without a ``doc_id`` are left out. Rows with the same ``doc_id`` and
    text get the same answer; of different texts under one ``doc_id`` only one is compared,
    and the others stand alone.
    """
    spark = docs.sparkSession
    folder, buckets, parts = new_run_dir(spark, "near-duplicates"), bucket_count(docs), parts_for(percent)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id IS NOT NULL")
    docs, others = compared(docs, repeated_ids(docs, folder))
    sketch = "doc_id long, n_shingles long, set_digest binary, signature binary"
    sketches = store(docs.mapInArrow(_sketch(parts), sketch), f"{folder}/sketches")
    texts = sketches.filter("n_shingles > 0").groupBy("set_digest").agg(F.min(F.struct("doc_id", "signature")).alias("t"))
    texts = store(texts.select("set_digest", "t.doc_id", "t.signature"), f"{folder}/texts")
    keyed = texts.select("doc_id", "signature").mapInArrow(_look_up(buckets, parts), "bucket int, packed binary, a long, b long")
    keyed = store(keyed, f"{folder}/keys")
    met = keyed.filter("packed IS NOT NULL").groupBy("bucket").applyInArrow(_meet_in_bucket, "a long, b long")
    clusters = components(met.union(keyed.filter("a IS NOT NULL").select("a", "b")))
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = clusters.join(sizes, "component").select(F.col("id").alias("doc_id"), F.col("component").alias("cluster"), "blocks")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int").alias("block")
    members = store(members.select("doc_id", "cluster", block, F.lit(1).alias("open"), "blocks"), f"{folder}/clusters")
    linked = store(_compare(docs, members, percent), f"{folder}/links")
    large = members.filter("blocks > 1")
    if not large.isEmpty():
        rest = store(_unconnected(large, components(linked)), f"{folder}/rest")
        linked = linked.union(store(_compare(docs, rest, percent), f"{folder}/more-links"))
    groups = components(linked).withColumnRenamed("id", "doc_id")
    named = store(texts.select("set_digest", "doc_id").join(groups, "doc_id", "left").select("set_digest", F.coalesce("component", "doc_id").alias("component")), f"{folder}/groups")
    found = join_small(sketches.select("doc_id", "n_shingles", "set_digest"), named, "set_digest", "left", "set_digest")
    found = found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    return found.unionByName(others.mapInArrow(_sketch(parts), sketch).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows without those that are near duplicates of a smaller ``doc_id``; all columns stay.

    Of rows with the same ``doc_id`` and text, one stays. Different texts under one
    ``doc_id`` are no copies: one of them is compared, and the others stay.
    """
    folder = new_run_dir(docs.sparkSession, "surplus")
    repeated = repeated_ids(docs, folder)
    rows, others = compared(docs, repeated)
    groups = near_duplicate_groups(rows, percent)
    surplus = store(groups.filter("doc_id <> component_id").select("doc_id").distinct(), f"{folder}/surplus")
    kept = join_small(rows, surplus, "doc_id", "left_anti").select(*docs.columns)
    if repeated is None:
        return kept
    kept = kept.unionByName(others).withColumn("__text", F.xxhash64("text"))
    once = join_small(kept, repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "__text"])
    return join_small(kept, repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)
