"""Collinear chaining of exact matches between two texts, with a gap penalty."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from math import inf
from typing import NamedTuple


class Match(NamedTuple):
    """An exact match of ``length`` words, starting at ``here`` in the left text and ``there`` in the right."""

    here: int
    there: int
    length: int


class _MaxFenwickTree:
    """A Fenwick tree supporting point increases and prefix-maximum queries in logarithmic time."""

    def __init__(self, size: int):
        self._nodes = [(-inf, -1)] * (size + 1)

    def raise_to(self, index: int, value: tuple[float, int]) -> None:
        while index < len(self._nodes) and self._nodes[index] < value:
            self._nodes[index] = value
            index += index & -index

    def up_to(self, index: int) -> tuple[float, int]:
        prefix_max = self._nodes[0]
        while index:
            prefix_max = max(prefix_max, self._nodes[index])
            index &= index - 1
        return prefix_max


def merge_matches(matches: Iterable[tuple[int, int, int]]) -> list[Match]:
    """Merge overlapping or adjacent matches on the same diagonal and return them sorted."""
    merged: list[list[int]] = []
    for diagonal, start, end in sorted(
        (right - left, left, left + length) for left, right, length in matches
    ):
        if merged and merged[-1][0] == diagonal and start <= merged[-1][2]:
            merged[-1][2] = max(merged[-1][2], end)
        else:
            merged.append([diagonal, start, end])
    return sorted(
        Match(start, start + diagonal, end - start) for diagonal, start, end in merged
    )


def chain_scores(
    matches: list[Match], gap_cost: float
) -> tuple[list[float], list[int]]:
    """Return the best score of a chain ending at each of the sorted matches, and its predecessor's index (or -1).

    A chain's score is its matched word count minus ``gap_cost`` per word skipped in either text. The cost is
    linear, so the best predecessor is found by a prefix-maximum query over the matches that have already ended.
    """
    right_ends = sorted({right_start + length for _, right_start, length in matches})
    pending = sorted(
        range(len(matches)),
        key=lambda index: -matches[index].here - matches[index].length,
    )
    tree = _MaxFenwickTree(len(right_ends))
    scores = []
    predecessors = []
    for left_start, right_start, length in matches:
        while (candidate := matches[pending[-1]]).here + candidate.length <= left_start:
            index = pending.pop()
            value = scores[index] + gap_cost * (
                candidate.here + candidate.there + 2 * candidate.length
            )
            tree.raise_to(
                bisect_right(right_ends, candidate.there + candidate.length),
                (value, index),
            )
        value, index = tree.up_to(bisect_right(right_ends, right_start))
        gain = value - gap_cost * (left_start + right_start)
        scores.append(length + max(gain, 0))
        predecessors.append(index if gain > 0 else -1)
    return scores, predecessors


def extract_chains(
    matches: list[Match], gap_cost: float, max_gap: int
) -> Iterator[list[Match]]:
    """Partition the sorted matches into chains, highest score first. A gap over ``max_gap`` words ends a chain."""
    scores, predecessors = chain_scores(matches, gap_cost)
    unassigned = set(range(len(matches)))
    for index in sorted(unassigned, key=lambda index: -scores[index]):
        chain: list[Match] = []
        while index in unassigned:
            match = matches[index]
            if (
                chain
                and max(chain[-1].here - match.here, chain[-1].there - match.there)
                - match.length
                > max_gap
            ):
                break
            chain.append(match)
            unassigned.remove(index)
            index = predecessors[index]
        if chain:
            yield chain[::-1]
