"""Secrets in texts: known shapes, and credential values that are hard to guess.

Known shapes are assignments to a credential name, cloud access keys and long hexadecimal
strings. Beyond them, a value that follows a credential word is a secret when guessing it
would take long. The guess cost is that of the cheapest division of the value into common
words, dates, repeats, keyboard walks and brute-force stretches, found by dynamic
programming; placeholders such as ``changeme`` or ``12345678`` are cheap and stay.

So do the ordinary words of the corpus: a word costs its rank by the number of documents that
hold it. What follows a credential word doesn't count there, or every leaked password would
make itself an ordinary word.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections.abc import Callable, Container, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqaudit.llm.exchange import join_small
from dqaudit.sources.storage import new_run_dir, store

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: A credential word, perhaps a linking word, a separator, and the value.
_CONTEXT = re.compile(
    r"""\b(?:password|passwd|passphrase|pwd|secret|token|api[ _-]?key|access[ _-]?key|private[ _-]?key|credentials?|bearer|auth)\b["']?"""
    r"""(?:\s{0,3}[:=]\s{0,3}|\s+(?:is|was|ist|est|es)\s+|\s+(?=\S*\d))["'`]?([^\s"'`<>]{8,})""",
    re.I | re.A,
)
#: Frequent parts of passwords and placeholders, commonest first.
COMMON = "password admin login welcome master secret token example changeme default user test qwerty letmein dragon monkey shadow sunshine princess football baseball superman your here none null value string insert placeholder xxxx root guest key pass word the and love".split()
_RANK = {word: i + 2 for i, word in enumerate(COMMON)}
_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
_NEXT = {pair for row in _ROWS for line in (row, row[::-1]) for pair in zip(line, line[1:])}
#: Repeats and keyboard walks: whether a character continues one, and what one costs besides its length.
_RUNS = ((lambda a, b: a == b, 1.5), (lambda a, b: (a, b) in _NEXT, 2.0))
_DATE = re.compile(r"(?:19|20)\d\d[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d|(?:19|20)\d\d")
#: Decimal logarithm of the guesses from which a value counts as a secret.
HARD = 10.0
#: An ordinary word occurs in one in so many documents, and in two at least.
ONE_IN = 100_000
#: Letters in the longest word.
LONGEST = 64


def guess_cost(value: str, rank_of: Callable[[str], int | None] = _RANK.get) -> float:
    """Decimal logarithm of the guesses that the cheapest segmentation of ``value`` takes.

    ``rank_of`` gives the rank of a lower-case word, or None if the part isn't one.

    A long value is left as soon as no continuation can cost less than ``HARD``; the result
    is then a lower bound that is at least ``HARD``.
    """
    value = value.replace("\u0130", "I")  # the only letter that gets longer in lower case
    lower = value.lower()
    letters = sum((any(c.islower() for c in value) * 26, any(c.isupper() for c in value) * 26, any(c.isdigit() for c in value) * 10, any(not c.isalnum() for c in value) * 33))
    brute = math.log10(max(10, letters))
    best = [0.0] + [math.inf] * len(value)
    look = 64

    def reach(end: int, cost: float) -> None:
        best[end] = min(best[end], cost)

    for i in range(len(value)):
        so_far = best[i]
        reach(i + 1, so_far + brute)
        for end in range(i + 3, min(i + LONGEST, len(value)) + 1):
            if not lower[end - 3 : end].isalpha():
                break
            if rank := rank_of(lower[i:end]):
                reach(end, so_far + math.log10(rank * (1 + (value[i:end] != lower[i:end]))))
        if date := _DATE.match(value, i):
            reach(date.end(), so_far + math.log10(36_500 if date.end() - i > 4 else 120))
        for same, cost in _RUNS:
            if i == 0 or not same(lower[i - 1], lower[i]):
                end = i + 1
                while end < len(lower) and same(lower[end - 1], lower[end]):
                    end += 1
                    if end - i >= 3:
                        reach(end, so_far + cost + math.log10(end - i))
        if i == look:
            if min(best[i + 1 :]) >= HARD:
                return min(best[i + 1 :])
            look *= 2
    return best[-1]


def find_secrets(text: str, ordinary: Container[str] = ()) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Spans (kind, start, end) of known shapes, and of further values that are hard to guess.

    Values in ``ordinary`` are known to be easy.
    """
    base = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    base += [("access", *m.span()) for m in _ACCESS.finditer(text)] if "AKIA" in text else []
    base += [("hex", *m.span()) for m in _HEX.finditer(text)]
    base.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    further, taken = [], _merged(base)
    for m in _CONTEXT.finditer(text):
        start, end = m.span(1)
        end = start + len(m[1].rstrip(".,;:!?)"))
        before = bisect_left(taken, (end,)) - 1  # the last known span that begins before the value ends
        if (before < 0 or taken[before][1] <= start) and text[start:end] not in ordinary and guess_cost(text[start:end]) >= HARD:
            further.append(("guess", start, end))
    return base, further


def _merged(spans: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def redact(text: str, mark: str = "[SECRET]", ordinary: Container[str] = ()) -> str:
    """The text with every secret replaced by ``mark``."""
    out, last = [], 0
    for start, end in _merged(sum(find_secrets(text, ordinary), [])):
        out += [text[last:start], mark]
        last = end
    return "".join([*out, text[last:]])


def _spell(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _parts(value: str) -> list[str]:
    """The parts of a value to look up; none if it is hard to guess whichever of them are words."""
    parts = set()

    def commonest(part: str) -> int:
        parts.add(part)
        return 2

    return sorted(parts) if guess_cost(value, commonest) < HARD else []


def _undecided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The values of each text that are secrets unless they consist of ordinary words."""
    for batch in batches:
        rows = []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            values = {text[start:end] for _, start, end in find_secrets(text or "")[1]}
            rows += [(key, value, parts) for value in values if (parts := _parts(value))]
        columns = list(zip(*rows)) or [()] * 3
        types = (pa.int64(), pa.string(), pa.list_(pa.string()))
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["text_hash", "value", "parts"])


def _easy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        easy = []
        for value, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ranks = {w["word"]: min(w["rank"], _RANK.get(w["word"], w["rank"])) for w in words}
            if guess_cost(value, (_RANK | ranks).get) < HARD:
                easy.append(value)
        yield pa.record_batch([pa.array(easy, pa.string())], names=["value"])


def _with_ordinary(docs: DataFrame) -> DataFrame:
    """Each row as a struct, with those of its credential values that are ordinary words, joined by spaces."""
    folder = new_run_dir(docs.sparkSession, "secrets")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash"))
    seen = store(docs.select(F.xxhash64("text").alias("text_hash"), "text").mapInArrow(_undecided, "text_hash long, value string, parts array<string>"), f"{folder}/values")
    if seen.isEmpty():
        return rows.select("row", F.lit("").alias("ordinary"))
    prose = F.regexp_replace("text", f"(?i){_CONTEXT.pattern}", " ")
    words = docs.select(F.explode(F.array_distinct(F.split(F.lower(prose), r"[^\p{L}]+"))).alias("word")).filter(F.length("word").between(3, LONGEST))
    least = max(2, docs.count() / ONE_IN)
    words = store(words.groupBy("word").agg(F.count("*").alias("docs")).filter(F.col("docs") >= least), f"{folder}/words")
    # A word's rank follows from its number of documents, which takes few different values.
    sizes = words.groupBy("docs").agg(F.count("*").alias("n")).orderBy(F.desc("docs")).collect()
    ranks = docs.sparkSession.createDataFrame([(r.docs, 1 + n) for r, n in zip(sizes, accumulate(r.n for r in sizes))], "docs long, rank long")
    parts = seen.select("value", F.explode("parts").alias("word")).distinct()
    known = join_small(words, parts, "word", "inner", "value").join(F.broadcast(ranks), "docs")
    easy = known.groupBy("value").agg(F.collect_list(F.struct("word", "rank")).alias("words")).mapInArrow(_easy, "value string")
    held = seen.select("text_hash", "value").distinct().join(easy, "value").groupBy("text_hash")
    held = store(held.agg(F.array_join(F.collect_list("value"), " ").alias("ordinary")), f"{folder}/ordinary")
    return join_small(rows, held, "text_hash", "left", "ordinary").select("row", F.coalesce("ordinary", F.lit("")).alias("ordinary"))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, docs = [], pa.RecordBatch.from_struct_array(batch.column(0))
        for text, ordinary in zip(docs.column(1).to_pylist(), batch.column(1).to_pylist()):
            base, further = find_secrets(text or "", ordinary.split(" "))
            both = sorted(base + further, key=lambda s: (s[1], (*KINDS, "guess").index(s[0])))
            rows.append((*(sum(s[0] == k for s in base) for k in KINDS), hashlib.sha256(_spell(base).encode()).hexdigest(), _spell(both)))
        columns = list(zip(*rows)) or [()] * 5
        types = [pa.int64()] * 3 + [pa.string()] * 2
        yield pa.record_batch([docs.column(0), *(pa.array(c, t) for c, t in zip(columns, types))], names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Where each text holds secrets, in code points.

    Takes ``doc_id`` and ``text`` and doesn't look at further columns. Returns counts of the
    known shapes, a digest of their spans, and ``spans``, all spans as kind:start:end joined
    by commas, sorted by start. A NULL or empty text has none.
    """
    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return _with_ordinary(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")).mapInArrow(_scan, schema)


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The rows with every secret in ``text`` replaced by ``mark``; all columns stay, NULL texts too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ordinary = pa.RecordBatch.from_struct_array(batch.column(0)), batch.column(1).to_pylist()
            at = rows.schema.get_field_index("text")
            texts = [t and redact(t, mark, o.split(" ")) for t, o in zip(rows.column(at).to_pylist(), ordinary)]
            yield rows.set_column(at, rows.schema.field(at), pa.array(texts, rows.schema.field(at).type))

    return _with_ordinary(docs).mapInArrow(run, docs.schema)
