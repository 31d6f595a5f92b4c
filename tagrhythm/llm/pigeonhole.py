"""Find all pairs of 64-bit values within a given Hamming distance using the generalised pigeonhole principle.

Split the bits into ``m`` parts and assign each part a threshold of at least -1. If the thresholds sum
to ``distance - m + 1``, two values within ``distance`` are within the threshold of at least
one part (Qin et al., 2018). Thresholds are allocated per value, so a value can skip parts where it falls
in a hot bucket. Cardinality estimates only guide the allocation: inaccurate estimates never cause missed pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, collect_list, size

from tagrhythm.llm.arrays import mix64
from tagrhythm.llm.corpus import ColumnBatch, map_batches, sum_cell_counts
from tagrhythm.llm.steps import salted_join, store

BITS = 64

# Histogram size for each part. Wider parts are XOR-folded to fit.
_CELL_BITS = 16
_CELLS = 2**_CELL_BITS
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 16
# Buckets are stored in slices of about this many values.
_SLICE_VALUES = 512


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )


def _node_values(batch: pa.RecordBatch) -> np.ndarray:
    return batch["node"].to_numpy().view(np.uint64)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, n_flipped) for n_flipped in range(radius + 1))


def _cells(values: np.ndarray, parts: list[list[int]]) -> np.ndarray:
    """Return each value's histogram cell per part. Flipping a bit of the value flips a fixed bit of the cell index."""
    cells = np.zeros((len(parts), len(values)), np.uint64)
    for row, part in zip(cells, parts):
        for position, bit in enumerate(part):
            row ^= (values >> bit & 1) << (position % _CELL_BITS)
    return cells.view(np.int64)


def choose_part_count(n_values: int, distance: int) -> int:
    """Return the lowest-cost part count for uniformly distributed values. Larger inputs favour fewer, wider parts."""

    def estimate_cost(n_parts: int) -> float:
        width = BITS // n_parts
        radii = [
            len(part_units) - 1
            for part_units in np.array_split(range(distance + 1), n_parts)
        ]
        return sum(_hamming_ball_size(width, radius) for radius in radii) * (
            _PROBE_COST + n_values / 2**width
        )

    return min(range(1, distance + 2), key=estimate_cost)


def group_bits(
    cooccurrence: np.ndarray, n_values: int, n_parts: int
) -> list[list[int]]:
    """Greedily group correlated bits into parts, given the ``cooccurrence`` counts of set bits.

    This concentrates skew in a few parts, which threshold allocation can skip, and keeps the others selective.
    """
    means = np.diag(cooccurrence) / max(n_values, 1)
    stddevs = np.sqrt(means * (1 - means))
    covariance = cooccurrence / max(n_values, 1) - np.outer(means, means)
    correlation = np.abs(covariance) / np.maximum(np.outer(stddevs, stddevs), 1e-12)
    np.fill_diagonal(correlation, 0)
    unassigned, parts = list(range(BITS)), []
    for width in map(len, np.array_split(unassigned, n_parts)):
        part = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(part) < width:
            part.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, part)].sum(axis=1).argmax()
                )
            )
        parts.append(sorted(part))
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds ``[part, value]`` with full recall, using dynamic programming over the parts.

    ``costs[part, units, value]`` is the cost of the threshold ``units - 1``, for thresholds from -1 to
    the distance. Units must sum to ``distance + 1`` across the parts.
    """
    n_parts, n_choices, n_values = costs.shape
    min_costs, backpointers = costs[0], []
    for part_costs in costs[1:]:
        options = [
            part_costs[: units + 1] + min_costs[units::-1] for units in range(n_choices)
        ]
        backpointers.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])
    units = np.zeros((n_parts, n_values), np.int64)
    units[0] = n_choices - 1
    for part in range(n_parts - 1, 0, -1):
        units[part] = backpointers[part - 1][units[0], np.arange(n_values)]
        units[0] -= units[part]
    return units - 1


@dataclass(frozen=True)
class Partitioning:
    """A bit partitioning. ``candidates[part, radius, cell]`` estimates the number of values within that radius."""

    parts: list[list[int]]
    candidates: np.ndarray

    @classmethod
    def measure(
        cls, nodes_df: DataFrame, distance: int, n_parts: int | None
    ) -> Partitioning:
        """Build the partitioning and its estimates in two passes over the data, each with a fixed-size result."""

        def count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            for batch in batches:
                bits = _unpack_bits(_node_values(batch)).astype(np.float64)
                yield {
                    "cell": np.arange(BITS**2 + 1),
                    "n": np.append(bits.T @ bits, len(bits)).astype(np.int64),
                }

        def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            for batch in batches:
                cells = (
                    _cells(_node_values(batch), parts)
                    + np.arange(len(parts))[:, None] * _CELLS
                )
                yield dict(zip(("cell", "n"), np.unique(cells, return_counts=True)))

        sums = sum_cell_counts(
            map_batches(nodes_df, count_bit_pairs, "cell long, n long"), BITS**2 + 1
        )
        n_values = int(sums[-1])
        parts = group_bits(
            sums[:-1].reshape(BITS, BITS),
            n_values,
            n_parts or choose_part_count(n_values, distance),
        )
        counts = sum_cell_counts(
            map_batches(nodes_df, count_cells, "cell long, n long"), len(parts) * _CELLS
        )
        estimates = [
            cls._near(row, len(part), distance)
            for row, part in zip(counts.reshape(-1, _CELLS), parts)
        ]
        return cls(parts, np.stack(estimates))

    @staticmethod
    def _near(counts: np.ndarray, width: int, distance: int) -> np.ndarray:
        counts_by_distance = np.zeros((distance + 1, _CELLS), np.float32)
        # In an XOR-folded part, only a cell's count above the mean is likely to come from a single value.
        counts_by_distance[0] = (
            counts
            if width <= _CELL_BITS
            else np.maximum(counts - counts.mean(), 0) + counts.sum() / 2.0**width
        )
        for position in range(width):
            counts_by_distance[1:] += counts_by_distance[
                :-1, np.arange(_CELLS) ^ (1 << position % _CELL_BITS)
            ]
        return counts_by_distance.cumsum(axis=0)

    def _buckets(self, values: np.ndarray, part: int) -> np.ndarray:
        return mix64(
            mix64(values & sum(1 << bit for bit in self.parts[part])) + part
        ).view(np.int64)

    def entries(self, values: np.ndarray) -> Iterator[ColumnBatch]:
        """Yield index entries with each value's bucket and bucket slice for every part."""
        for part, cells in enumerate(_cells(values, self.parts)):
            n_slices = (self.candidates[part, 0, cells] // _SLICE_VALUES).astype(
                np.uint64
            ) + 1
            slice_ids = (mix64(values) % n_slices).view(np.int64)
            yield {
                "node": values.view(np.int64),
                "bucket": self._buckets(values, part),
                "slice": slice_ids,
            }

    def thresholds(self, values: np.ndarray) -> np.ndarray:
        n_radii = self.candidates.shape[1]
        costs = np.zeros((len(self.parts), n_radii + 1, len(values)))
        for part, cells in enumerate(_cells(values, self.parts)):
            n_probes = np.array(
                [
                    _hamming_ball_size(len(self.parts[part]), radius)
                    for radius in range(n_radii)
                ],
                float,
            )
            costs[part, 1:] = (
                self.candidates[part][:, cells] + _PROBE_COST * n_probes[:, None]
            )
        return allocate_thresholds(costs)

    def probes(self, values: np.ndarray) -> Iterator[ColumnBatch]:
        """Yield a probe for every bucket within each value's thresholds."""
        for part, thresholds in enumerate(self.thresholds(values)):
            for radius in range(thresholds.max(initial=-1) + 1):
                query_values = values[thresholds >= radius]
                for flipped_bits in combinations(self.parts[part], radius):
                    probe_values = query_values ^ sum(1 << bit for bit in flipped_bits)
                    yield {
                        "node": query_values.view(np.int64),
                        "bucket": self._buckets(probe_values, part),
                    }


def find_hamming_edges(
    nodes_df: DataFrame, distance: int, n_parts: int | None = None
) -> DataFrame:
    """Return all pairs within Hamming ``distance``, as rows of a ``node`` and its smaller-valued ``neighbours``.

    ``nodes_df`` must be materialized, with distinct longs in ``node``. By default, the row count determines ``n_parts``.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1}")
    nodes_df = nodes_df.select("node")
    partitioning = Partitioning.measure(nodes_df, distance, n_parts)

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        return (
            entries
            for batch in batches
            for entries in partitioning.entries(_node_values(batch))
        )

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        return (
            probes
            for batch in batches
            for probes in partitioning.probes(_node_values(batch))
        )

    by_slice = map_batches(
        nodes_df, generate_entries, "node long, bucket long, slice long"
    ).groupBy("bucket", "slice")
    index_df = store(
        by_slice.agg(collect_list("node").alias("members")).drop("slice"), "buckets"
    )
    bucket_sizes_df = index_df.groupBy("bucket").agg(F.sum(size("members")).alias("n"))
    candidates_df = salted_join(
        map_batches(nodes_df, generate_probes, "node long, bucket long"),
        index_df,
        ["bucket"],
        ["node"],
        counts=bucket_sizes_df,
    )
    node = col("node")
    neighbours = F.filter(
        "members",
        lambda other: (other < node) & (bit_count(other.bitwiseXOR(node)) <= distance),
    )
    return candidates_df.select("node", neighbours.alias("neighbours")).where(
        size("neighbours") > 0
    )
