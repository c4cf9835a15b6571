"""Token ids as binary files of 64-bit words.

Documents are written in the order of ``doc_id``. Ids are packed word by word (Simple-8b):
the top four bits of a word select how many ids share the other sixty, from sixty ids of one
bit down to two of thirty. An id that is wider still escapes into a word of its own.

A file is a row of *segments*, each of whole documents and closed by the eight characters
``SIMPLE8B``, so everything in it lies on word boundaries. In unsigned little-endian words:

====================  =============================================================
part, first           number of the part in document order; ids of the part before it
documents, blocks     how many of each follow
document ids          one word each, signed
document lengths      ids of each document
block lengths         words of each block of 65,536 ids (the last may hold fewer)
blocks                packed ids
====================  =============================================================

Block lengths give each block's offset, so a reader can decode any block by itself, and all
words of a block that have the same selector are decoded together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dqaudit.llm.tokens import byte_encoder, tokenizer_dir

END_TOKEN = 2
MARK = "SIMPLE8B"
BLOCK = 1 << 16
#: Ids from which a segment is closed, and segments in a file.
SEGMENT, SEGMENTS = 1 << 19, 16
#: Bits of an id and how many such ids share a word, by selector.
WIDTHS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
COUNTS = np.array([60 // bits for bits in WIDTHS])
_SELECTOR = {count: selector for selector, count in enumerate(COUNTS.tolist())}


def pack(ids: np.ndarray) -> np.ndarray:
    """Ids below 2**60 as 64-bit words."""
    count, widest = len(ids), int(ids.max(initial=0)).bit_length()
    # The last selector whose width holds an id; over a window, the least of them.
    small = np.concatenate([ids, np.zeros(60, ids.dtype)]).astype(np.uint32 if widest <= 32 else np.uint64)
    fits = np.full(len(small), sum(bits >= widest for bits in WIDTHS) - 1, np.uint8)
    for bits in WIDTHS:
        if bits < widest:
            fits += small < small.dtype.type(1 << bits)
    ids = small.astype(np.uint64)
    step, reach = np.ones(count, np.uint8), 1
    for selector, size in enumerate(COUNTS.tolist()[1:], 1):
        fits = np.minimum(fits[: len(fits) - size + reach], fits[size - reach :])
        reach = size
        np.putmask(step, fits[:count] >= selector, size)
    steps, at, starts = step.tobytes(), 0, []
    while at < count:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    words, sizes = np.zeros(len(starts), np.uint64), step[starts]
    for size in np.unique(sizes).tolist():
        own, selector = np.flatnonzero(sizes == size), _SELECTOR[size]
        word = np.full(len(own), selector << 60, np.uint64)
        for i in range(size):
            word |= ids[starts[own] + i] << np.uint64(i * WIDTHS[selector])
        words[own] = word
    return words


def unpack(words: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` ids in packed words."""
    selectors = (words >> np.uint64(60)).astype(np.intp)
    sizes = COUNTS[selectors]
    starts = np.cumsum(sizes) - sizes
    ids = np.zeros(count + 60, np.uint64)
    for selector in np.unique(selectors).tolist():
        own = selectors == selector
        start, word, bits = starts[own], words[own], WIDTHS[selector]
        for i in range(COUNTS[selector]):
            ids[start + i] = (word >> np.uint64(i * bits)) & np.uint64((1 << bits) - 1)
    return ids[:count]


def write_segment(part: int, first: int, doc_ids: list[int], lengths: list[int], ids: np.ndarray) -> bytes:
    """One segment without its closing mark."""
    blocks = [pack(ids[i : i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    head = np.array([part, first, len(doc_ids), len(blocks), *doc_ids, *lengths, *map(len, blocks)], "<i8")
    return b"".join([head.tobytes(), *(b.astype("<u8").tobytes() for b in blocks)])


def read_segments(data: bytes, decode: bool = True) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray | None]]:
    """The segments of a file: part, ids of the part before it, document ids, lengths and ids."""
    words, at = np.frombuffer(data, "<u8"), 0
    while at < len(words):
        part, first, docs, blocks = words[at : at + 4].tolist()
        doc_ids, lengths = words[at + 4 : at + 4 + 2 * docs].astype(np.int64).reshape(2, docs)
        at += 4 + 2 * docs
        ends = at + blocks + np.cumsum(words[at : at + blocks]).astype(np.int64)
        starts, at = np.concatenate([[at + blocks], ends]), int(ends[-1]) + 1
        ids = None
        if decode:
            total = int(lengths.sum())
            ids = np.concatenate([unpack(words[starts[i] : ends[i]], min(BLOCK, total - i * BLOCK)).astype("<u4") for i in range(blocks)])
        yield part, first, doc_ids, lengths, ids


def _encode(path: str, end_token: int):
    end = np.array([end_token], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = byte_encoder(path), TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        texts: list[bytes] = []
        waiting = 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            return pa.record_batch([pa.array([write_segment(part, first, doc_ids, [len(t) // 4 for t in texts], ids)], pa.binary())], names=["segment"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                texts.append(encoder.encode(text.as_py() or "") + end)
                waiting += len(texts[-1]) // 4
                if waiting >= SEGMENT:
                    yield close()
                    first, doc_ids, texts, waiting = first + waiting, [], [], 0
        if doc_ids:
            yield close()

    return run


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str | None = None, end_token: int = END_TOKEN) -> None:
    """Encode documents and write their ids to new files in ``folder``, in order of ``doc_id``.

    Takes ``doc_id`` and ``text``; a NULL or empty text is one end token, and further columns
    are not looked at. Rows with the same ``doc_id`` all stay, next to each other; rows
    without one have no place in the order and are left out. ``tokenizer_file`` defaults to
    the byte-level vocabulary in TOKENIZER_DIR.
    """
    path = tokenizer_file or f"{tokenizer_dir()}/byte_bpe_50k.json"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id IS NOT NULL")
    # The row's own number lets the rows of one doc_id spread over several parts.
    ordered = rows.withColumn("row", F.monotonically_increasing_id()).orderBy("doc_id", "row").select("doc_id", "text")
    segments = ordered.mapInArrow(_encode(path, end_token), "segment binary").select(F.col("segment").cast("string"))
    segments.write.mode("errorifexists").option("lineSep", MARK).option("maxRecordsPerFile", SEGMENTS).text(folder)


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(s[0], int(s[3].sum())) for data in batch.column(0) for s in read_segments(data.as_buffer(), decode=False)]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)], names=["part", "ids"])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["part", "doc_id", "place", "n_tokens", "ids"]
    for batch in batches:
        for data in batch.column(0):
            for part, first, doc_ids, lengths, ids in read_segments(data.as_buffer()):
                ends = np.cumsum(lengths)
                texts = [ids[a:b].tobytes() for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                numbers = [np.full(len(doc_ids), part, np.int64), doc_ids, first + ends - lengths, lengths]
                yield pa.record_batch([*(pa.array(n, pa.int64()) for n in numbers), pa.array(texts, pa.binary())], names=names)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in token files: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    files = spark.read.format("binaryFile").load(folder).select("content")
    # One row per part: few enough to number in one task and to send to all.
    parts = files.mapInArrow(_lengths, "part long, ids long").groupBy("part").agg(F.sum("ids").alias("total"))
    before = F.broadcast(parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before")))
    found = files.mapInArrow(_read, "part long, doc_id long, place long, n_tokens long, ids binary")
    return found.join(before, "part").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids")
