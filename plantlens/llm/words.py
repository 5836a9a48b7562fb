"""Words of many texts at once, as positions and 64-bit hashes in NumPy arrays.

A batch's texts lie in one byte buffer. Words are found and hashed over that buffer, so
Python runs per batch and not per word. A word's hash is a polynomial of random numbers
drawn for its bytes; hashes of word runs are built from those of their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from plantlens.workers import ship_by_value

ship_by_value(__name__)

BASE = 0x9E3779B97F4A7C15
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
ASCII_PUNCTUATION = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over their whole range (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (null: none) and where each text starts, with the end as last entry."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


class Words:
    """Words of a batch of texts: ``start`` and ``end`` (bytes), ``text`` (its row) and ``hash`` of each.

    ``raw`` holds the bytes with A-Z in lower case; ``first`` is each text's first word, with
    the number of words as last entry.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        raw, offsets = text_bytes(texts)
        self.raw = np.frombuffer(raw.tobytes().translate(LOWER), np.uint8)
        inside = np.ones(256, bool)
        inside[list(separators)] = False
        word = np.concatenate([[False], inside[self.raw], [False]])
        edge = word[1:] != word[:-1]
        cut = offsets[1:-1]
        joined = np.unique(cut[(word[cut] & word[cut + 1])])
        starts = np.flatnonzero(edge & word[1:])
        ends = np.flatnonzero(edge & word[:-1])
        if len(joined):
            starts, ends = np.sort(np.concatenate([starts, joined])), np.sort(np.concatenate([ends, joined]))
        self.start, self.end = starts, ends
        self.first = np.searchsorted(starts, offsets)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.hash = self.hashes()

    def hashes(self) -> np.ndarray:
        """Sum of a random number per byte times a power of its position, moved to the word's start."""
        letters = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
        terms = letters[self.raw] * powers(BASE, len(self.raw))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        back = powers(pow(BASE, -1, 1 << 64), len(self.raw))[self.start]
        return mixed((total[self.end] - total[self.start]) * back ^ (self.end - self.start).astype(np.uint64))

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` words within one text."""
        if len(self.hash) < n:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        size = len(self.hash) - n + 1
        first = np.flatnonzero(self.text[:size] == self.text[n - 1:])
        return first, run_hashes(self.hash, n)[first]


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` neighbouring word hashes."""
    size = len(words) - n + 1
    total = np.zeros(size, np.uint64)
    for i, power in enumerate(powers(BASE, n)):
        total += words[i:i + size] * power
    return mixed(total)
