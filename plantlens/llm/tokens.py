"""Byte-level BPE encoding of whole texts, one dictionary look-up per word.

A byte-level BPE splits a text before it merges, and a single space always opens a new
piece when a visible character follows. So a text's ids are the ids of its
space-separated words in order, and each distinct word needs encoding only once.
"""

from __future__ import annotations

import os
import re
import string
from array import array

import numpy as np
from tokenizers import Tokenizer

from plantlens.workers import ship_by_value

ship_by_value(__name__)

END_ID = 0
WORD_START = re.compile(r" (?=\S)")
LOOSE_SPACE = re.compile(r" (?!\S)")
MARKS = string.punctuation.replace("'", "")
PIECE = re.compile(rf"[{re.escape(MARKS)}]+|\n|[^{re.escape(MARKS)}\n]+")
END = ""  # no word is empty


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's path; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    """The tokenizer's JSON text, which travels with the task so that executors need no file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[int, str]:
    """The letters by which a byte-level vocabulary spells bytes: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordIds(dict):
    """Word to row number; an unknown word is encoded when it is first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.tokenize, self.letters = tokenizer, tokenizer.model.tokenize, byte_letters()
        self.ids, self.starts = array("I"), array("q", [0])
        self.pieces: dict[str, list[int]] = {}

    def __missing__(self, word) -> int:
        if isinstance(word, tuple):
            self.ids.extend(self.tokenizer.encode(word[0], add_special_tokens=False).ids)
        elif word.isalpha():
            self.ids.extend([token.id for token in self.tokenize("\u0120" + word)] if word.isascii() else self.of_piece(" " + word))
        elif word == END:
            self.ids.append(END_ID)
        else:
            self.ids.extend(self.of_pieces(word))
        self.starts.append(len(self.ids))
        self[word] = row = len(self.starts) - 2
        return row

    def of_piece(self, piece: str) -> list[int]:
        """Letters with a space before them, or marks, are not split further, so the merges apply directly."""
        if piece.isascii():
            spelled = piece.replace(" ", "\u0120").replace("\n", "\u010a")
        else:
            spelled = piece.encode().decode("latin-1").translate(self.letters)
        return [token.id for token in self.tokenize(spelled)]

    def of_pieces(self, word: str) -> list[int]:
        """Words with marks and single line ends; anything else goes through the tokenizer whole."""
        first, *rest = PIECE.findall(word)
        if "\n\n" in word or word[-1] == "\n" or not all(x.isalpha() or x[0] in MARKS or x == "\n" for x in (first, *rest)):
            return self.tokenizer.encode(" " + word, add_special_tokens=False).ids
        known = self.get(first)
        ids = self.of_piece(" " + first) if known is None else self.ids[self.starts[known]:self.starts[known + 1]].tolist()
        for piece in rest:
            if piece not in self.pieces:
                self.pieces[piece] = self.of_piece(piece)
            ids += self.pieces[piece]
        return ids


def split_words(text: str) -> list[str]:
    """Cut ``text`` at each space before a visible character; if all spaces are such, the plain split is much faster."""
    return WORD_START.split(text) if LOOSE_SPACE.search(text) else text.split(" ")


class TextEncoder:
    """Encodes lists of texts; keeps the ids of at most about ``max_words`` words between calls.

    Strings of special tokens inside a text are ordinary text.
    """

    def __init__(self, definition: str, max_words: int = 300_000):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.max_words, self.words = max_words, WordIds(self.tokenizer)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text followed by the end id, and where each text starts (one more entry: the end)."""
        if len(self.words) > self.max_words:
            self.words = WordIds(self.tokenizer)
        rows, counts = array("q"), []
        for text in texts:
            first, *rest = split_words(text or "")
            before = len(rows)
            if first:
                rows.append(self.words[(first,)])
            rows.extend(map(self.words.__getitem__, rest))
            rows.append(self.words[END])
            counts.append(len(rows) - before)
        index = np.array(rows, dtype=np.int64)
        flat, starts = np.array(self.words.ids, dtype=np.uint32), np.array(self.words.starts)
        lengths = starts[index + 1] - starts[index]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = flat[np.repeat(starts[index] - ends[:-1], lengths) + np.arange(ends[-1])]
        return ids, ends[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
