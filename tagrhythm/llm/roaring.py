"""A compressed set of offsets with rank and select, in the style of Roaring bitmaps (Lemire et al., 2016).

Offsets that differ only in their low 16 bits share a *container*, stored as a sorted array, a bitmap or a
run-length encoding, whichever is smallest. All methods are vectorized: they take and return arrays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

from tagrhythm.llm.arrays import lengths_to_offsets, run_bounds

CONTAINER_SPAN = 2**16

_WORD_BITS = 64


def _popcount_below(words: np.ndarray, n_bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(
        words & ((np.uint64(1) << n_bits.astype(np.uint64)) - np.uint64(1))
    ).astype(np.int64)


class ArrayContainer:
    """Sparse container: a sorted array with two bytes per member."""

    def __init__(self, mask: np.ndarray):
        self._members = np.flatnonzero(mask).astype(np.uint16)

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._members, offsets)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self._members[ranks].astype(np.int64)


class BitmapContainer:
    """Dense container: one bit per offset, plus the cumulative popcount before each 64-bit word."""

    def __init__(self, mask: np.ndarray):
        self._words = np.packbits(
            np.pad(mask, (0, CONTAINER_SPAN - len(mask))), bitorder="little"
        ).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))[:-1].astype(
            np.uint16
        )

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        word_idx, bits = np.divmod(offsets, _WORD_BITS)
        return self._before[word_idx] + _popcount_below(self._words[word_idx], bits)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word_idx = np.searchsorted(self._before, ranks, "right") - 1
        words = self._words[word_idx]
        local_ranks = ranks - self._before[word_idx]
        bits = np.zeros(len(ranks), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            bits += step * (_popcount_below(words, bits + step) <= local_ranks)
        return word_idx * _WORD_BITS + bits


class RunContainer:
    """Run-length encoded container: the start of each run and the number of members before it."""

    def __init__(self, mask: np.ndarray):
        edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        cumsum = lengths_to_offsets(edges[1::2] - edges[::2])
        self._starts = edges[::2].astype(np.uint16)
        self._before = cumsum[:-1].astype(np.uint16)
        self._size = cumsum[-1]

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        run_idx = np.maximum(np.searchsorted(self._starts, offsets, "right") - 1, 0)
        cumsum = np.append(self._before, self._size)
        return (cumsum[run_idx] + offsets - self._starts[run_idx]).clip(
            cumsum[run_idx], cumsum[run_idx + 1]
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run_idx = np.searchsorted(self._before, ranks, "right") - 1
        return ranks - self._before[run_idx] + self._starts[run_idx]


Container = ArrayContainer | BitmapContainer | RunContainer


def _smallest_container(mask: np.ndarray, n_members: int) -> Container:
    n_runs = np.count_nonzero(mask[1:] > mask[:-1]) + int(mask[0])
    sizes = {
        ArrayContainer: 2 * n_members,
        BitmapContainer: CONTAINER_SPAN // 8,
        RunContainer: 4 * n_runs,
    }
    return min(sizes, key=sizes.get)(mask)


def _iter_group_indices(group_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(group_ids, kind="stable")
    return (
        (group_ids[order[start]], order[start:end])
        for start, end in pairwise(run_bounds(group_ids[order]))
    )


class BoundarySet:
    """A compressed set of non-negative offsets.

    Attributes:
        containers: One container per non-empty span of offsets, in ascending order.
    """

    def __init__(self, spans: Iterable[np.ndarray]):
        """Build the set from ``spans``: consecutive membership masks of ``CONTAINER_SPAN`` offsets each."""
        self.containers: list[Container] = []
        origins, sizes = [], []
        for span_idx, mask in enumerate(spans):
            if n_members := np.count_nonzero(mask):
                self.containers.append(_smallest_container(mask, n_members))
                origins.append(span_idx * CONTAINER_SPAN)
                sizes.append(n_members)
        self._origins = np.array(origins, np.int64)
        self._before = lengths_to_offsets(sizes)

    def __len__(self) -> int:
        return int(self._before[-1])

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        """Return the number of members less than each offset."""
        low_bits = offsets % CONTAINER_SPAN
        container_ids = np.searchsorted(self._origins, offsets - low_bits)
        ranks = self._before[container_ids]
        matched = np.flatnonzero(np.isin(offsets - low_bits, self._origins))
        for container_id, idx in _iter_group_indices(container_ids[matched]):
            ranks[matched[idx]] += self.containers[container_id].rank(
                low_bits[matched[idx]]
            )
        return ranks

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the member at each zero-based rank, using the cumulative sizes to locate its container."""
        if len(ranks) and not 0 <= ranks.min() <= ranks.max() < len(self):
            raise IndexError(f"a rank lies outside the {len(self)} members")
        members = np.zeros(len(ranks), np.int64)
        for i, indices in _iter_group_indices(
            np.searchsorted(self._before, ranks, "right") - 1
        ):
            members[indices] = self._origins[i] + self.containers[i].select(
                ranks[indices] - self._before[i]
            )
        return members
