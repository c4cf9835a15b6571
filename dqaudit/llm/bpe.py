"""Byte-level BPE encoding and decoding as a tree reduction over halves of a text.

Encoded pieces of a text form a monoid: a text is halved down to short leaves, the leaves
are encoded, and neighbours are joined on the way up. A cut may fall inside a word, so a
join re-encodes a window around the cut and keeps the tokens outside. The window grows
until both its ends lie where white space follows something else: no match of the split
pattern reaches across such a place, so the tokens beyond it can't change.

Decoding joins the bytes of the halves in the same tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqaudit.llm.tokens import byte_encoding, tokenizer_dir

#: Characters in a leaf, and the first reach of a join's window to either side.
LEAF, REACH = 16_384, 64
_SETTLED = regex.compile(r"(?<=\S)(?=\s)")


def _joined(encoding, text: str, first: int, cut: int, last: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The ids of text[first:last] from those of its parts before and after ``cut``."""
    reach = REACH
    while True:
        low, high = max(first, cut - reach), min(last, cut + reach)
        # One character more on each side, so that an end of the window itself can be settled.
        start = next((m.start() for m in _SETTLED.finditer(text, max(first, low - 1), cut)), None)
        end = next((m.start() for m in _SETTLED.finditer(text, cut, min(last, high + 1)) if m.start() > cut), None)
        start = first if start is None and low == first else start
        end = last if end is None and high == last else end
        if start is not None and end is not None:
            break
        reach *= 2
    spare, size = len(left), len(text[start:cut].encode())
    while size > 0:
        spare -= 1
        size -= len(encoding.decode_single_token_bytes(int(left[spare])))
    skip, size = 0, len(text[cut:end].encode())
    while size > 0:
        size -= len(encoding.decode_single_token_bytes(int(right[skip])))
        skip += 1
    return np.concatenate([left[:spare], np.array(encoding.encode_ordinary(text[start:end]), np.uint32), right[skip:]])


def encode(encoding, text: str, leaf: int = LEAF) -> np.ndarray:
    """The ids of a text, equal to those of encoding it in one go."""

    def part(first: int, last: int) -> np.ndarray:
        if last - first <= leaf:
            return np.array(encoding.encode_ordinary(text[first:last]), np.uint32)
        cut = (first + last) // 2
        return _joined(encoding, text, first, cut, last, part(first, cut), part(cut, last))

    return part(0, len(text))


def decode(encoding, ids: np.ndarray, leaf: int = LEAF) -> bytes:
    """The bytes that ids stand for."""
    if len(ids) <= leaf:
        return encoding.decode_bytes(ids.tolist())
    half = len(ids) // 2
    return decode(encoding, ids[:half], leaf) + decode(encoding, ids[half:], leaf)


def _encode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(path)
        for batch in batches:
            ids = [encode(encoding, t or "").astype("<u4").tobytes() for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return run


def _decode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(path)
        for batch in batches:
            texts = [decode(encoding, np.frombuffer(x or b"", "<u4")) for x in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.binary())], names=["doc_id", "ids", "decoded"])

    return run


def _rank_file(rank_file: str | None) -> str:
    return rank_file or f"{tokenizer_dir()}/byte_bpe_50k.tiktoken"


def encode_documents(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit) of every text; NULL and empty texts have none.

    Takes ``doc_id`` and ``text`` and doesn't look at further columns. ``rank_file``
    defaults to the byte-level vocabulary in TOKENIZER_DIR.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(_encode(_rank_file(rank_file)), "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """The result of :func:`encode_documents` with ``decoded``, the bytes the ids stand for."""
    return encoded.select("doc_id", "ids").mapInArrow(_decode(_rank_file(rank_file)), "doc_id long, ids binary, decoded binary")


def digest_documents(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Encode every text, decode it again and keep only digests, to compare or audit encodings.

    Takes and treats ``docs`` as :func:`encode_documents` does. Returns ``n_tokens`` and the
    SHA-256 of the ids in decimal, joined by spaces, and of the decoded bytes. A task holds the
    ids of one text at a time.
    """
    path = _rank_file(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, spelled = byte_encoding(path), [f" {i}" for i in range(1 << 16)]
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = encode(encoding, text.as_py() or "")
                line = hashlib.sha256()
                for first in range(0, len(ids), LEAF):
                    part = "".join([spelled[i] if i < 1 << 16 else f" {i}" for i in ids[first : first + LEAF].tolist()])
                    line.update((part if first else part[1:]).encode())
                rows.append((len(ids), line.hexdigest(), hashlib.sha256(decode(encoding, ids)).hexdigest()))
            columns = list(zip(*rows)) or [()] * 3
            yield pa.record_batch([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string())))], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
