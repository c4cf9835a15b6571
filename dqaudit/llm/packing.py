"""Packing tokenized documents into training sequences of one length.

Documents are tokenized, closed with an end token and cut into full windows; what is left
of each is packed by multiway differencing (Karmarkar-Karp): every piece starts as a
partial partition of its own, and the two partitions with the largest imbalance are merged
again and again, the fullest window of one with the emptiest of the other. That gives
windows of nearly equal length. A window over the capacity passes its surplus on to those
with room, and a further window is opened when none has any.

Each task packs its own documents, a bounded number of windows at a time, so nothing is
shuffled and memory doesn't grow with the input.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqaudit.llm.tokens import tokenizer_dir, word_encoder

CAPACITY = 4096
END_TOKEN = 2
#: Windows that are balanced against each other.
GROUP = 256


def balance(sizes: list[int], windows: int) -> list[list[int]]:
    """Divide items into ``windows`` sets of nearly equal total; returns the items of each set."""
    # A partition: its imbalance, a tie-breaker and its sets that hold items, fullest first.
    heap = [(-size, i, [(size, (i, None, None))]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        # a's fullest sets meet those of b that are empty, its next ones b's emptiest.
        alone = windows - len(b)
        met = [(x[0] + y[0], (None, x[1], y[1])) for x, y in zip(a[alone:], reversed(b))]
        both = a[:alone] + b[: len(b) - len(met)] + met
        both.sort(key=lambda x: -x[0])
        least = both[-1][0] if len(both) == windows else 0
        heapq.heappush(heap, (least - both[0][0], i, both))
    found = []
    for _, node in heap[0][2] if heap else []:
        items, todo = [], [node]
        while todo:
            item, left, right = todo.pop()
            if item is None:
                todo += [left, right]
            else:
                items.append(item)
        found.append(items)
    return found


def fill(pieces: list[tuple[int, int, int]], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Pack pieces (document, start, length) into windows of at most ``capacity``."""
    total = sum(p[2] for p in pieces)
    if not total:
        return []
    windows = [[pieces[i] for i in items] for items in balance([p[2] for p in pieces], -(-total // capacity))]
    surplus, room = [], []
    for window in windows:
        free = capacity - sum(p[2] for p in window)
        while free < 0:
            doc, start, length = window.pop()
            keep = max(0, length + free)
            if keep:
                window.append((doc, start, keep))
            surplus.append((doc, start + keep, length - keep))
            free += length - keep
        if free:
            room.append([free, window])
    room.sort(key=lambda x: x[0])
    for doc, start, length in surplus:
        while length:
            if not room:
                room.append([capacity, []])
                windows.append(room[0][1])
            part = min(length, room[-1][0])
            room[-1][1].append((doc, start, part))
            room[-1][0] -= part
            start, length = start + part, length - part
            if not room[-1][0]:
                room.pop()
    return windows


def _pack(path: str, capacity: int, end_token: int):
    end = np.array([end_token], "<u4").tobytes()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        # As in Spark's own row ids, the partition makes a task's numbers its own.
        sequence = TaskContext.get().partitionId() << 33
        # Document, its ids from some place on, that place, and how many it has in all.
        docs: list[tuple[int, bytes, int, int]] = []
        left: list[tuple[int, int, int]] = []
        waiting = 0

        def emit(windows: list[list[tuple[int, int, int]]]) -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for window in windows:
                offset = 0
                for doc, start, length in window:
                    doc_id, ids, first, total = docs[doc]
                    rows.append((doc_id, start, length, ids[4 * (start - first) : 4 * (start - first + length)], total, sequence, offset))
                    offset += length
                sequence += 1
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.encode(text or "") + end
                total = len(ids) // 4
                full = total - total % capacity
                docs.append((doc_id, ids, 0, total))
                for first in range(0, full, GROUP * capacity):
                    last = min(full, first + GROUP * capacity)
                    yield emit([[(len(docs) - 1, start, capacity)] for start in range(first, last, capacity)])
                # Only what is left of a document waits for its window.
                docs[-1] = (doc_id, ids[4 * full :], full, total)
                if total > full:
                    left.append((len(docs) - 1, full, total - full))
                    waiting += total - full
                if waiting >= GROUP * capacity:
                    yield emit(fill(left, capacity))
                    docs, left, waiting = [], [], 0
        if left:
            yield emit(fill(left, capacity))

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY, end_token: int = END_TOKEN) -> DataFrame:
    """Tokenize documents and lay them out in sequences of at most ``capacity`` tokens.

    Takes ``doc_id`` and ``text``; a NULL or empty text is one end token. Further columns
    are not looked at. ``tokenizer_file`` defaults to the word vocabulary in TOKENIZER_DIR.
    Returns one row per piece: ``doc_id``, ``start`` (tokens of its document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``
    and ``offset`` within the sequence.
    """
    path = tokenizer_file or f"{tokenizer_dir()}/word_bpe_49k.json"
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_pack(path, capacity, end_token), schema)
