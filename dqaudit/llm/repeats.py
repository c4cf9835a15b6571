"""Exact removal of long passages that already occurred earlier in the corpus.

A byte goes when some string of ``LENGTH`` bytes that covers it also starts earlier: in a
document with a smaller ``doc_id``, or earlier in the same document. Matches are judged on
the delivered texts and never run across documents.

The search is a blockwise suffix comparison in which only a cover sample of the positions
travels. A sampled position is where the smallest hash of ``GRAM`` bytes lies within some
string of ``LENGTH`` bytes, so equal strings hold their sample at the same place, as a
difference cover ensures by position, but with about one position in thirty instead of
one in eight. Consecutive strings that share a sample form a *run*:

1. runs are sorted one bucket of samples at a time; a run whose whole text occurred before
   is a repeat, and one that shares its sample with a different text is left open;
2. the open runs' strings are sorted in buckets of their own, which settles the rest;
3. the repeats of each document are joined into spans and cut out.

Memory is bounded by a bucket. A sample or string that is very common reaches its bucket
once for each batch of texts, not once for each occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dqaudit.llm.bytescan import SubstringHash, text_bytes
from dqaudit.llm.exchange import bucket_count, by_bucket, join_small, unpack
from dqaudit.llm.identity import compared, repeated_ids
from dqaudit.sources.storage import new_run_dir, store

LENGTH = 100
GRAM = 36
_REACH = LENGTH - GRAM + 1  # places a sample can take within a string
_STEP = 1 << 20

_PLACE = [("doc", "<i8"), ("start", "<u4"), ("count", "u1")]
_RUN = np.dtype([("sample", "<u8"), ("text", "<u8"), *_PLACE])
_STRING = np.dtype([("text", "<u8"), ("check", "<u4"), *_PLACE[:2]])
_SPOT = np.dtype(_PLACE)

_REPEAT, _OPEN = 1, 2


def _runs(doc_ids: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The runs of all texts of a batch, in blocks of string starts."""
    for base in range(0, max(0, len(data) - LENGTH + 1), _STEP):
        part = data[base : base + _STEP + LENGTH - 1]
        count = len(part) - LENGTH + 1
        hashes = SubstringHash(part)
        grams = hashes.windows(GRAM)
        # The place in the low bits makes the leftmost of equal hashes the smallest.
        least = (grams & ~np.uint64((1 << 21) - 1)) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while width * 2 <= _REACH:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = _REACH - width
        least = np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
        place = (least[:count] & np.uint64((1 << 21) - 1)).astype(np.int64)
        for end in offsets[np.searchsorted(offsets, base, "right") : np.searchsorted(offsets, base + count + LENGTH)]:
            place[max(0, end - base - LENGTH + 1) : max(0, end - base)] = -1
        start = np.flatnonzero(np.diff(place, prepend=-2))
        length = np.diff(start, append=count)
        real = place[start] >= 0
        start, length = start[real], length[real]
        out = np.empty(len(start), _RUN)
        out["sample"] = grams[place[start]]
        out["text"] = hashes(start, start + length + LENGTH - 1)
        doc = np.searchsorted(offsets, start + base, "right") - 1
        out["doc"], out["start"], out["count"] = doc_ids[doc], start + base - offsets[doc], length
        yield out


def _settle(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort runs by sample and text: later copies of a text; the first of each text whose
    sample has several texts; the first of each text whose sample has no other."""
    runs = _places(runs[np.lexsort((runs["start"], runs["doc"], runs["text"], runs["sample"]))])
    new_sample = np.ones(len(runs), bool)
    new_sample[1:] = runs["sample"][1:] != runs["sample"][:-1]
    first = new_sample.copy()
    first[1:] |= runs["text"][1:] != runs["text"][:-1]
    group = np.cumsum(new_sample) - 1
    several = np.bincount(group, first)[group] > 1 if len(runs) else first
    return runs[~first], runs[first & several], runs[first & ~several]


def _places(found: np.ndarray) -> np.ndarray:
    """Sorted runs or strings without repeated ones: a document delivered twice is one place."""
    return found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found


def _spots(runs: np.ndarray) -> np.ndarray:
    out = np.empty(len(runs), _SPOT)
    for name in _SPOT.names:
        out[name] = runs[name]
    return out


def _table(rows: list[tuple], *types: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["kind", "bucket", "packed"])


_PACKED = "kind int, bucket int, packed binary"
_TYPES = (pa.int32(), pa.int32(), pa.binary())


def _by_document(kind: int, spots: np.ndarray, buckets: int) -> list[tuple]:
    """Spots are few beside runs and strings, so an eighth of the buckets holds them."""
    return [(kind, b, x) for b, x in by_bucket(spots["doc"] % max(8, buckets // 8), spots)]


def _sample(buckets: int):
    """Runs of each batch, packed by the bucket of their sample; what the batch itself settles goes along as it is."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            data, offsets = text_bytes(batch.column(1))
            if len(found := list(_runs(ids, data, offsets))) == 0:
                continue
            again, open_, single = _settle(np.concatenate(found))
            # One marker tells the bucket that the sample has further texts here.
            marks = open_[np.unique(open_["sample"], return_index=True)[1]]
            marks["text"], marks["count"] = 0, 0
            runs = np.concatenate([single, marks])
            rows = [(0, b, x) for b, x in by_bucket(runs["sample"] % np.uint64(buckets), runs)]
            rows += _by_document(_REPEAT, _spots(again), buckets) + _by_document(_OPEN, _spots(open_), buckets)
            yield _table(rows, *_TYPES)

    return scan


def _compare_runs(buckets: int):
    def settle(group: pa.Table) -> pa.Table:
        kinds = group.column("kind").to_numpy()
        runs = unpack(group.column("packed").filter(pa.array(kinds == 0)), _RUN)
        again, open_, _ = _settle(runs)
        rows = _by_document(_REPEAT, _spots(again[again["count"] > 0]), buckets)
        rows += _by_document(_OPEN, _spots(open_[open_["count"] > 0]), buckets)
        done = group.filter(pa.array(kinds != 0))
        return pa.Table.from_batches([_table(rows, *_TYPES), *done.cast(pa.schema(list(zip(["kind", "bucket", "packed"], _TYPES)))).to_batches()])

    return settle


def _of_documents(group: pa.Table) -> pa.Table:
    """One row per document: its spans (start and end of each removed run of bytes) and its open runs."""
    kinds = group.column("kind").to_numpy()
    packed = group.column("packed")
    repeats = unpack(packed.filter(pa.array(kinds == _REPEAT)), _SPOT)
    open_ = unpack(packed.filter(pa.array(kinds == _OPEN)), _SPOT)
    repeats, open_ = np.sort(repeats, order=["doc", "start"]), np.sort(open_, order=["doc", "start"])
    docs = np.union1d(repeats["doc"], open_["doc"])
    cut_r, cut_o = (np.searchsorted(x["doc"], [docs, docs + 1]) for x in (repeats, open_))
    spans, opens = [], []
    for i in range(len(docs)):
        r = repeats[cut_r[0][i] : cut_r[1][i]]
        spans.append(_join_spans(r["start"], r["start"].astype(np.int64) + r["count"] + LENGTH - 1).tobytes())
        opens.append(open_[cut_o[0][i] : cut_o[1][i]].tobytes())
    return pa.table({"doc_id": pa.array(docs, pa.int64()), "spans": pa.array(spans, pa.binary()), "open": pa.array(opens, pa.binary())})


def _join_spans(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Overlapping and touching spans, sorted by start, as one: an array of (start, end)."""
    if not len(start):
        return np.zeros((0, 2), np.int64)
    reach = np.maximum.accumulate(end)
    first = np.flatnonzero(np.concatenate([[True], start[1:] > reach[:-1]]))
    return np.stack([start[first], reach[np.append(first[1:], len(start)) - 1]], 1).astype(np.int64)


def _strings(buckets: int):
    """The strings of open runs, packed by bucket; a copy within the batch is a repeat at once."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            data, offsets = text_bytes(batch.column(1))
            found = []
            for i, packed in enumerate(batch.column(2).to_pylist()):
                runs = np.frombuffer(packed, _SPOT)
                count = runs["count"].astype(np.int64)
                start = np.repeat(runs["start"] - np.cumsum(count) + count, count) + np.arange(count.sum())
                text = data[offsets[i] : offsets[i + 1]]
                for first in range(0, len(start), _STEP):
                    own = start[first : first + _STEP].astype(np.int64)
                    low = int(own[0])
                    hashes = SubstringHash(text[low : int(own[-1]) + LENGTH])
                    out = np.empty(len(own), _STRING)
                    out["text"] = hashes(own - low, own - low + LENGTH)
                    out["check"] = hashes(own - low, own - low + LENGTH // 2) >> np.uint64(32)
                    out["doc"], out["start"] = ids[i], own
                    found.append(out)
            if found:
                first, again = _first_strings(np.concatenate(found))
                rows = [(0, b, x) for b, x in by_bucket(first["text"] % np.uint64(buckets), first)]
                yield _table(rows + _by_document(_REPEAT, again, buckets), *_TYPES)

    return scan


def _first_strings(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first occurrence of each string, and the places of all others."""
    strings = _places(strings[np.lexsort((strings["start"], strings["doc"], strings["check"], strings["text"]))])
    first = np.ones(len(strings), bool)
    first[1:] = (strings["text"][1:] != strings["text"][:-1]) | (strings["check"][1:] != strings["check"][:-1])
    again = np.empty(int((~first).sum()), _SPOT)
    again["doc"], again["start"], again["count"] = strings["doc"][~first], strings["start"][~first], 1
    return strings[first], again


def _compare_strings(buckets: int):
    def settle(group: pa.Table) -> pa.Table:
        kinds = group.column("kind").to_numpy()
        _, again = _first_strings(unpack(group.column("packed").filter(pa.array(kinds == 0)), _STRING))
        done = group.filter(pa.array(kinds != 0))
        return pa.Table.from_batches([_table(_by_document(_REPEAT, again, buckets), *_TYPES), *done.cast(pa.schema(list(zip(["kind", "bucket", "packed"], _TYPES)))).to_batches()])

    return settle


def repeated_spans(docs: DataFrame) -> DataFrame:
    """The bytes of each document that repeat earlier text.

    Takes ``doc_id`` and ``text``; NULL and texts under ``LENGTH`` bytes have no repeats.
    Returns ``doc_id`` and ``spans``, pairs of little-endian 64-bit start and end offsets,
    for the documents that have any. Further columns of ``docs`` are not looked at. Rows
    without a ``doc_id`` have no place in the order and take no part; rows that share one
    must hold the same text.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter((F.octet_length("text") >= LENGTH) & F.col("doc_id").isNotNull())
    folder, buckets = new_run_dir(spark, "repeats"), bucket_count(docs)
    per_document = "doc_id long, spans binary, open binary"
    runs = texts.mapInArrow(_sample(buckets), _PACKED).groupBy("bucket").applyInArrow(_compare_runs(buckets), _PACKED)
    settled = store(runs.groupBy("bucket").applyInArrow(_of_documents, per_document), f"{folder}/runs")
    open_ = settled.filter(F.octet_length("open") > 0).select("doc_id", "open")
    strings = join_small(texts, open_, "doc_id", "inner", "open").select("doc_id", "text", "open")
    strings = strings.mapInArrow(_strings(buckets), _PACKED).groupBy("bucket").applyInArrow(_compare_strings(buckets), _PACKED)
    late = strings.groupBy("bucket").applyInArrow(_of_documents, per_document)
    both = settled.select("doc_id", "spans").unionByName(late.select("doc_id", "spans")).filter(F.octet_length("spans") > 0)
    both = both.groupBy("doc_id").agg(F.collect_list("spans").alias("parts"))
    return store(both.mapInArrow(_union_spans, "doc_id long, spans binary"), f"{folder}/spans")


def _union_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for parts in batch.column(1).to_pylist():
            spans = np.frombuffer(b"".join(parts), np.int64).reshape(-1, 2)
            spans = spans[np.argsort(spans[:, 0])]
            out.append(_join_spans(spans[:, 0], spans[:, 1]).tobytes())
        yield pa.record_batch([batch.column(0), pa.array(out, pa.binary())], names=["doc_id", "spans"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, count = [], [], []
        for text, spans in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()):
            spans = np.frombuffer(spans, np.int64).reshape(-1, 2)
            edges = [0, *spans.ravel().tolist(), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append(len(text) - len(kept[-1]))
            count.append(len(spans))
        yield pa.record_batch(
            [batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(count, pa.int64())],
            names=["doc_id", "kept", "n_removed", "n_spans"],
        )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document with its repeated bytes cut out.

    Returns ``doc_id``, ``kept`` (the remaining bytes; a cut can fall within a character),
    ``n_removed`` and ``n_spans``. A NULL or empty text keeps nothing and loses nothing.
    Rows with the same ``doc_id`` and text are one document and lose the same bytes. Of
    different texts under one ``doc_id`` only one is compared; the others stay whole.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts, others = compared(texts, repeated_ids(texts, new_run_dir(docs.sparkSession, "repeats")))
    joined = join_small(texts, repeated_spans(texts), "doc_id", "left", "spans").select("doc_id", "text", "spans")
    joined = joined.unionByName(others.withColumn("spans", F.lit(None).cast("binary")))
    cut = joined.filter("spans IS NOT NULL").select("doc_id", "text", "spans")
    whole = joined.filter("spans IS NULL").select(
        "doc_id", F.encode("text", "UTF-8").alias("kept"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans")
    )
    return whole.unionByName(cut.mapInArrow(_cut, "doc_id long, kept binary, n_removed long, n_spans long"))


@F.arrow_udf(StringType())
def _keep_text(text: pa.Array, spans: pa.Array) -> pa.Array:
    kept = []
    for data, own in zip(text.cast(pa.binary()).to_pylist(), spans.to_pylist()):
        edges = [0, *np.frombuffer(own, np.int64).tolist(), len(data)]
        kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])).decode(errors="ignore"))
    return pa.array(kept, pa.string())


def drop_repeats(docs: DataFrame) -> DataFrame:
    """The rows with repeated bytes cut out of ``text``; all other columns stay as they are.

    A character that a cut leaves incomplete goes with it. NULL and unique texts don't change.
    Rows that share a ``doc_id`` are treated as by :func:`remove_repeats`.
    """
    rows, others = compared(docs, repeated_ids(docs, new_run_dir(docs.sparkSession, "repeats")))
    spans = repeated_spans(rows).withColumnRenamed("spans", "__spans")
    joined = join_small(rows, spans, "doc_id", "left", "__spans").select(*docs.columns, "__spans")
    joined = joined.unionByName(others.withColumn("__spans", F.lit(None).cast("binary")))
    cut = joined.filter("__spans IS NOT NULL").withColumn("text", _keep_text("text", "__spans"))
    return joined.filter("__spans IS NULL").unionByName(cut).drop("__spans")
