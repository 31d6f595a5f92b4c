"""Normalize leetspeak, inserted spaces and repeated letters with a noisy channel model.

Each input character can be kept, replaced with a lookalike letter, or deleted. These candidates
form a lattice. The Viterbi algorithm finds the path that minimizes the channel cost plus the cost
of the restored text under a character n-gram model of the corpus. All costs are in nats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tagrhythm.llm.arrays import (
    blocks,
    lengths_to_offsets,
    offsets_to_group_ids,
    run_bounds,
    to_lists,
)
from tagrhythm.llm.corpus import count_cells
from tagrhythm.llm.words import Characters, folded, is_word_character

# Maps each digit or special character to the letters it commonly replaces.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "li",
    "+": "t",
    "(": "c",
    "€": "e",
}

_LOOKALIKE_COST = 3.0
# Deletion costs for a repeated character in a run of two, and in a longer run.
_DOUBLE_COST, _STRETCH_COST = 6.0, 1.0
# Deletion costs for punctuation within a word, and for one of several separators between single characters.
_SIGN_COST, _SPACING_COST = 4.0, 0.5
# Deletion cost for any other space. Only tried if the following symbols would then average at most _FLUENT_COST.
_SPLIT_COST, _FLUENT_COST = 6.0, 3.0

# Model vocabulary: word boundary, a to z, one symbol for all digits, and four buckets for other letters.
_EDGE = 0
_DIGIT = 27
_OTHER_LETTERS = 28
_N_SYMBOLS = 32
_ORDER = 4
_N_STATES = _N_SYMBOLS ** (_ORDER - 1)

# Longer segments are decoded in chunks of about this many characters, which overlap by three letters.
_LATTICE_LENGTH = 128
_LATTICE_BATCH_SIZE = 2_048
# Three letters that each differ from the previous character are unambiguous, so all paths converge to one state there.
_UNAMBIGUOUS_PATTERN = re.compile(
    r"(.)(?!\1)([^\W\d_])(?!\2)([^\W\d_])(?!\3)[^\W\d_]", re.IGNORECASE | re.DOTALL
)
_AMBIGUOUS_PATTERN = re.compile(
    r"(.)\1|[\W\d_].|[" + re.escape("".join(LOOKALIKES)) + "]", re.IGNORECASE
)
_LETTER = re.compile(r"[^\W\d_]")


def _char_to_symbol(character: str) -> int:
    code = folded(character)
    if ord("a") <= code <= ord("z"):
        return code - ord("a") + 1
    if not is_word_character(character):
        return _EDGE
    return (
        _DIGIT
        if character.isnumeric()
        else _OTHER_LETTERS + code % (_N_SYMBOLS - _OTHER_LETTERS)
    )


def _ngrams(texts: Sequence[str]) -> np.ndarray:
    """Return an integer-encoded n-gram for each word character and word end, using context from that word only."""
    symbols = np.pad(
        Characters(texts).mapped(_char_to_symbol, np.uint8),
        (_ORDER - 1, 0),
        constant_values=_EDGE,
    )
    ngrams = symbols[_ORDER - 1 :].astype(np.int32)
    for block in blocks(len(ngrams)):
        in_word = True
        for lag in range(1, _ORDER):
            lagged = symbols[_ORDER - 1 - lag :][block]
            in_word = in_word & (lagged != _EDGE)
            ngrams[block] += lagged * in_word * np.int32(_N_SYMBOLS**lag)
    return ngrams[ngrams != _EDGE]


def _build_lattice(characters: Characters) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the costs, code points and symbols of four candidates per character: keep, two substitutions, delete."""
    codes = characters.codes
    segment_ids = offsets_to_group_ids(characters.bounds)

    def neighbour(values: np.ndarray, offset: int) -> np.ndarray:
        return np.roll(values, -offset) * (np.roll(segment_ids, -offset) == segment_ids)

    costs = np.full((len(codes), 4), np.inf)
    candidates = np.full((len(codes), 4), -1)
    costs[:, 0], candidates[:, 0] = 0, codes
    for choice in (0, 1):
        letters = characters.mapped(
            lambda char: ord(LOOKALIKES.get(char, "").ljust(2, "\0")[choice]), np.uint8
        )
        costs[letters > 0, choice + 1], candidates[:, choice + 1] = (
            _LOOKALIKE_COST,
            letters,
        )
    symbols = np.maximum(candidates - ord("a") + 1, _EDGE)
    symbols[:, 0] = characters.mapped(_char_to_symbol, np.uint8)

    in_word = symbols[:, 0] != _EDGE
    is_space = characters.mapped(str.isspace, bool)
    lower = characters.mapped(folded, int)
    is_repeat = lower == neighbour(lower, -1)
    is_separator = (
        ~in_word
        & (codes != ord("\n"))
        & ~neighbour(in_word, -2)
        & ~neighbour(in_word, 2)
    )
    conditions, deletion_costs = zip(
        (
            is_separator & (neighbour(is_separator, -2) | neighbour(is_separator, 2)),
            _SPACING_COST,
        ),
        (codes == ord(" "), _SPLIT_COST),
        (is_space, np.inf),
        (
            is_repeat & (neighbour(is_repeat, -1) | neighbour(is_repeat, 1)),
            _STRETCH_COST,
        ),
        (~in_word, _SIGN_COST),
        (is_repeat, _DOUBLE_COST),
    )
    costs[:, 3] = np.select(conditions, deletion_costs, np.inf)
    return costs, candidates, symbols


def _split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on spaces, except around consecutive single characters. Return the segments and per-text offsets."""
    token_lists = pc.split_pattern(texts, " ")
    tokens = token_lists.flatten()
    bounds = lengths_to_offsets(token_lists.value_lengths().to_numpy())
    is_single_char = pc.utf8_length(tokens).to_numpy() == 1
    text_ids = offsets_to_group_ids(bounds)
    pairs = np.flatnonzero(
        is_single_char[:-1] & is_single_char[1:] & (text_ids[:-1] == text_ids[1:])
    )
    is_start = np.ones(len(tokens) + 1, bool)
    is_start[pairs[:, None] + np.arange(3)] = False
    is_start[bounds] = True
    starts = np.flatnonzero(is_start)
    return pc.binary_join(to_lists(tokens, starts), " "), np.searchsorted(
        starts, bounds
    )


def _parts(segment: str) -> Iterator[str]:
    """Split a segment where all paths converge, so decoding the chunks separately still gives the best overall path."""
    start = 0
    while match := _UNAMBIGUOUS_PATTERN.search(segment, start + _LATTICE_LENGTH):
        yield segment[start : match.end()]
        start = match.end() - (_ORDER - 1)
    yield segment[start:]


@dataclass(frozen=True)
class Deobfuscator:
    """Noisy channel decoder backed by a character 4-gram model.

    ``costs[state, symbol]`` is the negative log probability of a symbol given the previous three.
    The table has a fixed size of 4 MB.
    """

    costs: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> Deobfuscator:
        """Count character n-grams across all documents and smooth the counts with Witten-Bell interpolation."""
        counts = count_cells(docs, _ngrams, _N_SYMBOLS**_ORDER).reshape(
            [_N_SYMBOLS] * _ORDER
        )
        probs = np.full(_N_SYMBOLS, 1 / _N_SYMBOLS)
        for n_marginalized in reversed(range(_ORDER)):
            ngram_counts = counts.sum(axis=tuple(range(n_marginalized)))
            n_distinct = np.maximum((ngram_counts > 0).sum(axis=-1, keepdims=True), 1)
            probs = (ngram_counts + n_distinct * probs) / (
                ngram_counts.sum(axis=-1, keepdims=True) + n_distinct
            )
        return cls(-np.log(probs).astype(np.float32).reshape(_N_STATES, _N_SYMBOLS))

    def decode(self, segments: Sequence[str]) -> list[str]:
        """Return the Viterbi decoding of each segment. All lattices advance together, one character at a time."""
        characters = Characters(segments)
        costs, candidates, symbols = _build_lattice(characters)
        is_last = np.zeros(len(costs), bool)
        is_last[characters.bounds[1:] - 1] = True

        positions = characters.bounds[:-1]
        paths = np.arange(len(segments))
        states = np.zeros(len(segments), int)
        path_costs = np.zeros(len(segments))
        backpointers = []
        while len(positions):
            parents, choices = np.nonzero(np.isfinite(costs[positions]))
            positions, states, symbol = (
                positions[parents],
                states[parents],
                symbols[positions[parents], choices],
            )
            is_epsilon = (candidates[positions, choices] < 0) | (
                (symbol == _EDGE) & (states == _EDGE)
            )
            path_costs = (
                path_costs[parents]
                + costs[positions, choices]
                + np.where(is_epsilon, 0, self.costs[states, symbol])
            )
            states = np.where(
                is_epsilon,
                states,
                (states * _N_SYMBOLS + symbol) % _N_STATES * (symbol != _EDGE),
            )
            nodes = positions * _N_STATES + states
            order = np.lexsort((path_costs, nodes))
            best = order[run_bounds(nodes[order])[:-1]]
            backpointers.append((positions[best], choices[best], paths[parents[best]]))
            paths = np.flatnonzero(~is_last[positions[best]])
            positions = positions[best[paths]] + 1
            states = states[best[paths]]
            path_costs = path_costs[best[paths]]

        restored = np.empty(len(costs), int)
        paths = np.zeros(0, int)
        for positions, choices, parents in reversed(backpointers):
            paths = np.concatenate([paths, np.flatnonzero(is_last[positions])])
            restored[positions[paths]] = candidates[positions[paths], choices[paths]]
            paths = parents[paths]
        text = restored[restored >= 0].astype("<u4").tobytes().decode("utf-32-le")
        return [
            text[start : end - 1]
            for start, end in pairwise(
                lengths_to_offsets(restored >= 0)[characters.bounds].tolist()
            )
        ]

    def _plain_forms(self, segments: pa.Array) -> list[str]:
        """Decode ambiguous segments that contain a letter, and return the others unchanged."""
        results = segments.to_pylist()
        chunks = [
            (index, chunk)
            for index, segment in enumerate(results)
            if _AMBIGUOUS_PATTERN.search(segment) and _LETTER.search(segment)
            for chunk in (
                _parts(segment) if len(segment) > _LATTICE_LENGTH else (segment,)
            )
        ]
        decoded = [
            text
            for batch in batched((chunk for _, chunk in chunks), _LATTICE_BATCH_SIZE)
            for text in self.decode(batch)
        ]
        for start, end in pairwise(
            run_bounds(np.array([index for index, _ in chunks])).tolist()
        ):
            results[chunks[start][0]] = decoded[start] + "".join(
                [text[_ORDER - 1 :] for text in decoded[start + 1 : end]]
            )
        return results

    def _may_be_split(
        self, dictionary: Sequence[str], indices: np.ndarray
    ) -> np.ndarray:
        """Flag adjacent segments that score better as one word. Segments are given as ``indices`` into ``dictionary``."""
        characters = Characters(dictionary)
        offsets = np.arange(_ORDER - 1)[:, None]
        symbols = np.pad(
            characters.mapped(_char_to_symbol, np.uint8),
            (0, _ORDER),
            constant_values=_EDGE,
        )
        # Read inwards from both ends of each segment, stopping at the first word boundary.
        prefixes, suffixes = (
            (affixes := symbols[positions].astype(np.int32))
            * np.logical_and.accumulate(affixes != _EDGE)
            for positions in (
                characters.bounds[:-1] + offsets,
                characters.bounds[1:] - 2 - offsets,
            )
        )

        def compute_cost(states: np.ndarray, next_symbols: np.ndarray) -> np.ndarray:
            total = np.zeros(len(states), np.float32)
            for symbol in next_symbols:
                total += self.costs.take(ngrams := states * _N_SYMBOLS + symbol) * (
                    symbol != _EDGE
                )
                states = ngrams & (_N_STATES - 1)
            return total

        states = (suffixes * _N_SYMBOLS**offsets).sum(axis=0)
        left = indices[:-1]
        right = indices[1:]
        end_costs = np.where(states == _EDGE, -np.inf, self.costs[states, _EDGE])
        start_costs = np.where(
            prefixes[0] == _EDGE, -np.inf, compute_cost(np.zeros_like(states), prefixes)
        )
        merged_costs = compute_cost(states[left], prefixes[:, right])
        max_costs = _FLUENT_COST * np.count_nonzero(prefixes, axis=0)
        return (merged_costs + _SPLIT_COST < end_costs[left] + start_costs[right]) & (
            merged_costs <= max_costs[right]
        )

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely deobfuscated form of each text.

        Each distinct segment is decoded once. Adjacent segments that then look like a split word are merged and decoded again.
        """
        segments, bounds = _split_segments(texts)
        encoded = segments.dictionary_encode()
        decoded = self._plain_forms(encoded.dictionary)
        indices = encoded.indices.to_numpy().astype(np.intp)
        is_start = np.ones(len(segments) + 1, bool)
        is_start[1:-1] = ~self._may_be_split(decoded, indices)
        is_start[bounds] = True
        starts = np.flatnonzero(is_start)
        indices = indices[starts[:-1]]
        merged_groups = np.flatnonzero(np.diff(starts) > 1)
        indices[merged_groups] = len(decoded) + np.arange(len(merged_groups))
        decoded += self._plain_forms(
            pc.binary_join(to_lists(segments, starts).take(merged_groups), " ")
        )
        restored = pa.array(decoded, pa.string()).take(indices)
        return pc.binary_join(to_lists(restored, np.searchsorted(starts, bounds)), " ")
