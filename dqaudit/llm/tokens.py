"""Encoders over public tokenizer files, loaded once per worker process."""

from __future__ import annotations

import base64
import functools
import os
import re
import struct
from collections.abc import Callable

import numpy as np
import regex

#: Split pattern of the byte-level vocabularies.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BYTE_PATTERN = regex.compile(BYTE_PATTERN)
#: Where a space begins a part of a text that is encoded alike whatever stands before it.
_SPACED = re.compile(r" (?=\S)")
#: Split pattern of the lower-case word vocabulary.
_WORD_PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Words in one generation of an encoder's memory; it holds two, some 150 MB at most.
_REMEMBERED = 300_000


def tokenizer_dir(folder: str | None = None) -> str:
    """The folder of tokenizer files: ``folder``, or else the environment's TOKENIZER_DIR."""
    return folder or os.environ["TOKENIZER_DIR"]


class _Memory(dict):
    """The packed ids of each word; a new word is encoded when it is looked up."""

    def __init__(self, encode: Callable[[str], bytes], before: dict[str, bytes]):
        self._encode, self._before = encode, before

    def __missing__(self, word: str) -> bytes:
        found = self[word] = self._before.get(word) or self._encode(word)
        return found

    def next_generation(self) -> _Memory:
        """This memory, or one that has only this to fall back on if it is full."""
        return self if len(self) <= _REMEMBERED else _Memory(self._encode, dict(self))


class _Encoder:
    """What both encoders share: the tokenizer, its model, and ids remembered by word.

    :meth:`encode` returns packed little-endian unsigned 32-bit ids.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # How byte-level models spell the characters U+0000 to U+012F.
        self._spelling = {i: "".join(x for x, _ in level.pre_tokenize_str(chr(i))) for i in range(0x130)}
        self._words = _Memory(self._word, {})
        self._parts = _Memory(self._part, {})

    def _word(self, word: str) -> bytes:
        raise NotImplementedError

    def _part(self, part: str) -> bytes:
        ids = [t.id for t in self._model.tokenize(part if part.isalpha() and part.isascii() else part.translate(self._spelling))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _tidy(self) -> None:
        self._words, self._parts = self._words.next_generation(), self._parts.next_generation()


class WordEncoder(_Encoder):
    """A lower-case word-level BPE that drops white space, as ``tokenizers`` runs it.

    No token reaches across white space, so a text's ids are those of its words one after
    the other, and each distinct word is encoded once.
    """

    def _word(self, word: str) -> bytes:
        # Beyond U+012F, or where a special token may be written out, the tokenizer's own
        # normalization decides; below, it only turns capitals into small letters.
        if max(word, default="") < "İ" and "<|" not in word:
            letters = word.rstrip(",.")
            if letters.isalpha():  # most words, without the pattern
                return self._parts[letters.lower()] + (self._parts[word[len(letters) :]] if len(letters) < len(word) else b"")
            return b"".join([self._parts[p] for p in _WORD_PATTERN.findall(word.lower())])
        return self._whole(word)

    def encode(self, text: str) -> bytes:
        self._tidy()
        return b"".join(map(self._words.__getitem__, text.replace("\n", " ").split(" ")))


class ByteEncoder(_Encoder):
    """A byte-level BPE with the usual split pattern, as ``tokenizers`` runs it.

    A space before anything but white space starts a new match of the split pattern, so a
    text's ids are those of the parts between such spaces, and each distinct part is encoded
    once. Special tokens written out in a text are ordinary text.
    """

    def __init__(self, path: str):
        super().__init__(path)
        self._tokenizer.encode_special_tokens = True

    def _word(self, word: str) -> bytes:
        """The ids of a space and a part that begins with something else."""
        if not word or word[0].isspace():
            raise KeyError(word)
        letters = word.rstrip(".")
        if len(word) - len(letters) < 2 and letters.isalpha() and max(letters) < "İ":
            return self._parts[" " + letters] + (self._parts["."] if len(letters) < len(word) else b"")
        return self._any(" " + word)

    def _any(self, text: str) -> bytes:
        # Letters, digits and white space are the same to all pattern libraries up to U+012F.
        if max(text, default="") < "İ" and text.replace("\n", "").isprintable():
            return b"".join([self._parts[p] for p in _BYTE_PATTERN.findall(text)])
        return self._whole(text)

    def encode(self, text: str) -> bytes:
        self._tidy()
        first, *words = text.split(" ")
        try:
            return self._any(first) + b"".join(map(self._words.__getitem__, words))
        except KeyError:  # white space after a space
            first, *words = _SPACED.split(text)
            return self._any(first) + b"".join(map(self._words.__getitem__, words))


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


@functools.lru_cache(maxsize=2)
def byte_encoder(path: str) -> ByteEncoder:
    return ByteEncoder(path)


@functools.lru_cache(maxsize=2)
def byte_encoding(path: str):
    """The ``tiktoken`` encoding of a rank file, without special tokens."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={})
