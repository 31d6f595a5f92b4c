"""Tokenise a batch of texts into flat arrays of characters and words."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np

from tagrhythm.llm.arrays import (
    blocks,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
)

# Character classes: separator, part of a word, single-character word.
_BETWEEN, _WITHIN, _ALONE = 0, 1, 2


def folded(character: str) -> int:
    return ord(character.lower()[0])


def is_word_character(character: str) -> bool:
    return unicodedata.category(character)[0] in "LMN"


def between_spaces(character: str) -> int:
    """Classify a character for whitespace tokenisation."""
    return _BETWEEN if character.isspace() else _WITHIN


def letters_and_digits(character: str) -> int:
    """Classify a character for alphanumeric tokenisation. East Asian scripts lack spaces, so each character is a word."""
    if not is_word_character(character):
        return _BETWEEN
    return _ALONE if unicodedata.east_asian_width(character) == "W" else _WITHIN


class Characters:
    """The concatenated code points of several texts, each newline-terminated. Text ``i`` starts at ``bounds[i]``."""

    def __init__(self, texts: Sequence[str]):
        self.codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
        self.bounds = lengths_to_offsets([len(text) + 1 for text in texts])
        seen = np.zeros(self.codes.max(initial=0) + 1, bool)
        for block in blocks(len(self.codes)):
            seen[self.codes[block].astype(np.intp)] = True
        self._alphabet = np.flatnonzero(seen)

    def mapped(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map every character through ``func``, calling it only once per distinct character."""
        lookup = np.zeros(self._alphabet.max(initial=0) + 1, dtype)
        values = np.empty(len(self.codes), dtype)
        lookup[self._alphabet] = [func(chr(code)) for code in self._alphabet.tolist()]
        for block in blocks(len(self.codes)):
            lookup.take(self.codes[block], out=values[block], mode="clip")
        return values


class Words:
    """The words of several texts, hashed case-insensitively. The words of text ``i`` start at ``bounds[i]``.

    ``starts`` and ``ends`` are offsets into ``characters``.
    """

    def __init__(
        self, texts: Sequence[str], classify: Callable[[str], int] = letters_and_digits
    ):
        self.characters = Characters(texts)
        char_classes = self.characters.mapped(classify, np.uint8)
        continues_word = np.zeros(len(char_classes) + 1, bool)
        continues_word[1:-1] = (char_classes[1:] == _WITHIN) & (
            char_classes[:-1] == _WITHIN
        )
        self.starts = np.flatnonzero((char_classes != _BETWEEN) & ~continues_word[:-1])
        self.ends = np.flatnonzero((char_classes != _BETWEEN) & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.characters.bounds)
        lowercase_codes = self.characters.mapped(
            lambda character: folded(character) + 1, np.uint32
        )
        self.hashes = rolling_hashes(lowercase_codes, self.starts, self.ends)

    def ngrams(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncated at the end of its text."""
        starts = np.arange(len(self.hashes))
        ends = np.repeat(self.bounds[1:], np.diff(self.bounds))
        return rolling_hashes(
            self.hashes, starts, np.minimum(starts + n, ends, out=ends)
        )

    def windows(
        self, n: int, short_texts: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every ``n``-word sliding window within a text, and each text's window offsets.

        With ``short_texts``, a text with at least one but fewer than ``n`` words counts as one window.
        """
        n_words = np.diff(self.bounds)
        n_windows = np.maximum(n_words - n + 1, (n_words > 0) & short_texts)
        return concat_ranges(self.bounds[:-1], n_windows), lengths_to_offsets(n_windows)

    def span(self, text_index: int, first: int, last: int) -> tuple[int, int]:
        """Return the start and end code point offsets of words ``first`` through ``last`` within a text."""
        word_offset = self.bounds[text_index]
        char_offset = self.characters.bounds[text_index]
        return int(self.starts[word_offset + first] - char_offset), int(
            self.ends[word_offset + last] - char_offset
        )
