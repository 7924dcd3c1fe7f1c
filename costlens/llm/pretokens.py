"""Cached byte-pair encoding: each distinct pre-token is encoded once.

Byte-level BPE never merges across pre-tokens (the words, numbers, punctuation
and spaces that its split pattern finds), so a text's ids are its pre-tokens'
ids in order. Words repeat, so a lookup per pre-token replaces most of the
encoding work and gives the same ids.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from functools import lru_cache

import regex
from tokenizers import Tokenizer

# The split pattern of byte-level BPE vocabularies.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The same split, twice as fast, for texts without any of UNCOMMON: on the
# remaining characters (Latin letters, digits, punctuation, spaces) the classes
# of the standard library agree with those above.
COMMON_SPLIT = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
)
UNCOMMON = re.compile("[^\t\n\r -~\xa0-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f]")

# Characters outside these long-settled blocks may be classed differently by
# `regex` and by the tokenizer library, which follow different Unicode
# versions. Texts that hold one are split by the library itself.
UNSETTLED = regex.compile(
    r"[^\x00-\u052f\u1e00-\u206f\u20a0-\u20bf\u2100-\u2bff\u3000-\u9fff\uac00-\ud7a3"
    r"\ufe00-\ufe0f\uff00-\uffef\U0001f300-\U0001f64f]"
)

TOKENIZER_NAME = "byte_bpe_50k.json"

# Pre-tokens that one worker remembers, about 60 MB. Frequent ones come early,
# so a full cache keeps what it has.
CACHE_ENTRIES = 300_000
# Longer pre-tokens are rare and are not worth remembering.
CACHE_CHARS = 64


def tokenizer_file(path: str | None = None) -> str:
    """`path`, or the default vocabulary in the folder `TOKENIZER_DIR` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


class PretokenEncoder:
    """Splits texts into pre-tokens and encodes single pre-tokens.

    Special strings inside a text are single tokens, as the library's default has
    it, or with `special` false plain text like any other. Vocabularies that are not plain byte-level BPE are never split: their texts
    come out whole, which keeps every count and id the library's own.
    """

    def __init__(self, path: str | None = None, special: bool = True):
        path = tokenizer_file(path)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec.get("pre_tokenizer") or {}
        added = spec.get("added_tokens") or []
        self.splits = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and not spec.get("normalizer")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)
        )
        # Nothing around a special string merges with it.
        self.special = (
            regex.compile("(" + "|".join(regex.escape(t["content"]) for t in added) + ")")
            if added and special
            else None
        )

    def ids(self, piece: str) -> list[int]:
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def split(self, text: str) -> list[str]:
        """Pieces of `text` whose ids, put together, are the ids of `text`."""
        if not self.splits:
            return [text] if text else []
        if self.special is None or not self.special.search(text):
            return self._words(text)
        pieces = []
        for i, part in enumerate(self.special.split(text)):
            pieces += [part] if i % 2 else self._words(part)
        return pieces

    def _words(self, text: str) -> list[str]:
        if not UNCOMMON.search(text):
            return COMMON_SPLIT.findall(text)
        if not UNSETTLED.search(text):
            return SPLIT.findall(text)
        spans = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return [text[a:b] for _, (a, b) in spans]


class PretokenCache(dict):
    """What `encode` gives for each pre-token, remembered up to a bound."""

    def __init__(self, encode, max_entries: int = CACHE_ENTRIES):
        super().__init__()
        self.encode, self.max_entries = encode, max_entries

    def __missing__(self, piece: str):
        value = self.encode(piece)
        if len(piece) <= CACHE_CHARS and len(self) < self.max_entries:
            self[piece] = value
        return value


# Python workers outlive their tasks, and so do these.


@lru_cache(maxsize=2)
def worker_encoder(path: str) -> PretokenEncoder:
    return PretokenEncoder(path)


@lru_cache(maxsize=2)
def worker_ids(path: str) -> PretokenCache:
    """Pre-token to its ids, as little-endian unsigned 32-bit numbers."""
    encoder = worker_encoder(path)
    return PretokenCache(lambda piece: little_endian(encoder.ids(piece)))


@lru_cache(maxsize=2)
def worker_lengths(path: str) -> PretokenCache:
    """Pre-token to its number of ids."""
    encoder = worker_encoder(path)
    return PretokenCache(lambda piece: len(encoder.ids(piece)))


def little_endian(ids: list[int]) -> bytes:
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()
