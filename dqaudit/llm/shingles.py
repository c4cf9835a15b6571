"""Word-shingle sets of texts and their MinHash signatures, a batch at a time.

Words are runs of anything but ASCII white space, with A-Z in lower case. A text's set
holds its distinct runs of ``SHINGLE`` words; a text with fewer words has one element, all
its words; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

from dqaudit.llm.bytescan import LOWER, SubstringHash, blocks, mix, words

SHINGLE = 5
_ODD = np.random.default_rng(11).integers(0, 1 << 63, 512, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct shingles."""
    for first, last in blocks(offsets):
        part = LOWER[data[offsets[first] : offsets[last]]]
        start, end, of_text = words(part, offsets[first : last + 1] - offsets[first])
        word = SubstringHash(part)(start, end)
        count = max(0, len(word) - SHINGLE + 1)
        runs = np.zeros(count, np.uint64)
        for i in range(SHINGLE):
            runs += word[i : i + count] * _ODD[i]
        runs = mix(runs)
        for a, b in zip(of_text[:-1].tolist(), of_text[1:].tolist()):
            if b - a >= SHINGLE:
                own = np.sort(runs[a : b - SHINGLE + 1])
                yield own[np.concatenate([[True], own[1:] != own[:-1]])]
            else:
                yield mix(np.array([(word[a:b] * _ODD[8 * (b - a) : 8 * (b - a) + b - a]).sum()], np.uint64)) if b > a else runs[:0]


@cache
def _factors(size: int) -> np.ndarray:
    return np.random.default_rng(29).integers(0, 1 << 63, (size, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(hashes: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash values of 16 bits each; two sets agree in a value with a chance equal to their Jaccard similarity."""
    least = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    factors = _factors(size)
    for first in range(0, len(hashes), 4096):
        np.minimum(least, (factors * hashes[None, first : first + 4096]).min(1), out=least)
    return (mix(least) & np.uint64(0xFFFF)).astype(np.uint16)
