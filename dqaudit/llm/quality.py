"""Quality rules as a ledger: every rule is evaluated once and leaves one failure bit.

:func:`measure` reads each text once and stores what the rules look at. :func:`ledger`
turns the measurements into a bitmask, bit i set when rule i fails. A policy is a versioned
mask over the same bits, so changing one or asking what a rule costs needs no second look
at the texts: :func:`ablation` answers from bit counts alone.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dqaudit.llm.bytescan import SPACE, SubstringHash, blocks, mix, text_bytes, words

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_WINDOW = 3

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")

#: Rules by bit: name and the condition under which a text fails.
RULES = (
    ("too_few_words", "n_words < 50"),
    ("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "10 * n_symbols > 3 * n_words"),
    ("duplicate_lines", "100 * n_dup_lines > 30 * n_lines"),
    ("word_length", "n_words > 0 AND (word_chars < 2 * n_words OR word_chars > 20 * n_words)"),
    ("shouting", "2 * n_capitals > word_chars"),
)

#: Policies by version: the rules that reject a document.
POLICIES = {
    1: ("too_few_words", "repeated_phrases"),
    2: ("too_few_words", "repeated_phrases", "symbols", "duplicate_lines", "word_length", "shouting"),
}


def policy_mask(version: int) -> int:
    """The bits of a policy's rules."""
    return sum(1 << i for i, (name, _) in enumerate(RULES) if name in POLICIES[version])


def _repeats(hashes: np.ndarray) -> np.ndarray:
    """Which elements occur at least twice."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    found = np.zeros(len(hashes), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found


def _counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The measurements of each text, one row per text in the order of MEASURES."""
    out = np.zeros((len(offsets) - 1, len(MEASURES)), np.int64)
    total = lambda mask: np.concatenate([[0], np.cumsum(mask)])
    for first, last in blocks(offsets):
        bounds = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        start, end, of_text = words(part, bounds)
        own = out[first:last]
        own[:, 0] = np.diff(of_text)
        # Code points: every byte but UTF-8 continuation bytes.
        own[:, 1] = np.diff(total(~SPACE[part] & ((part & 0xC0) != 0x80))[bounds])
        own[:, 2] = np.diff(total(_SYMBOL[part])[bounds])
        own[:, 6] = np.diff(total(_CAPITAL[part])[bounds])
        hashes = SubstringHash(part)
        text = np.repeat(np.arange(last - first), np.diff(of_text))
        salt = mix(np.arange(1, last - first + 1, dtype=np.uint64))
        # Lines that hold a word; a line equal to an earlier one of its text is a duplicate.
        breaks = np.union1d(np.flatnonzero(part == 10) + 1, bounds[:-1])
        breaks = breaks[breaks < len(part)]
        if not len(breaks) or not len(start):
            continue
        stops = np.append(breaks[1:], len(part))
        stops = stops - (part[stops - 1] == 10)
        filled = np.searchsorted(start, stops) > np.searchsorted(start, breaks)
        line = np.searchsorted(bounds, breaks[filled], "right") - 1
        key = hashes(breaks[filled], stops[filled]) ^ salt[line]
        _, earliest = np.unique(key, return_index=True)
        own[:, 5] = np.bincount(line, minlength=last - first)
        own[:, 3] = own[:, 5] - np.bincount(line[earliest], minlength=last - first)
        # Words in windows of three words that the text holds twice or more.
        count = len(start) - _WINDOW + 1
        if count > 0:
            word = hashes(start, end)
            windows = mix(word[:count] * np.uint64(3) + word[1 : count + 1] * np.uint64(0x9E3779B97F4A7C15) + word[2:] * np.uint64(0xC2B2AE3D27D4EB4F)) ^ salt[text[:count]]
            inside = np.flatnonzero(text[:count] == text[2:])
            repeated = inside[_repeats(windows[inside])]
            covered = np.zeros(len(start), bool)
            for i in range(_WINDOW):
                covered[repeated + i] = True
            own[:, 4] = np.bincount(text[covered], minlength=last - first)
    return out


@F.arrow_udf(StructType([StructField(m, LongType()) for m in MEASURES]))
def _measures(text: pa.Array) -> pa.Array:
    counts = _counts(*text_bytes(text))
    return pa.StructArray.from_arrays([pa.array(c) for c in counts.T.copy()], names=list(MEASURES))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the MEASURES of every text. A NULL or empty text measures 0 throughout.

    Takes ``doc_id`` and ``text`` and doesn't look at further columns.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), _measures("text").alias("m")).select("doc_id", "m.*")


def keep_good(docs: DataFrame, version: int) -> DataFrame:
    """The rows whose text passes a policy, with all their columns as they were."""
    rules = [F.expr(re.sub(r"\b(n_\w+|word_chars)\b", r"__measures.\1", rule)) for name, rule in RULES if name in POLICIES[version]]
    measured = docs.withColumn("__measures", _measures("text"))
    for fails in rules:
        measured = measured.filter(~fails)
    return measured.drop("__measures")


def ledger(measured: DataFrame) -> DataFrame:
    """The measurements with ``failures``, the bitmask of failed rules."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, (_, rule) in enumerate(RULES)]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return measured.withColumn("failures", mask)


def passes(version: int):
    """Whether a ledger row passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(version))) == 0


def ablation(entries: DataFrame, version: int) -> DataFrame:
    """Per rule of a policy: documents that fail it, and documents that only it rejects."""
    masked = entries.groupBy(F.col("failures").bitwiseAND(F.lit(policy_mask(version))).alias("mask")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(n).alias("rule"), F.lit(1 << i).alias("bit")) for i, (n, _) in enumerate(RULES) if n in POLICIES[version])))
    spread = masked.select("mask", "n", rules.alias("r")).select("mask", "n", "r.rule", "r.bit")
    return spread.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(F.col("mask").bitwiseAND(F.col("bit")) != 0, F.col("n"))), F.lit(0)).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("mask") == F.col("bit"), F.col("n"))), F.lit(0)).alias("rejected_alone"),
    )
