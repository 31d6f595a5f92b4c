"""Vectorised array helpers: ragged ranges, rolling hashes and minimizers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_BASE = 0x9E3779B97F4A7C15
_MIXERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_HALF = np.uint64(2**32 - 1)

# Memory-intensive operations process this many characters at a time, regardless of text length.
BLOCK = 2**16


def blocks(length: int) -> Iterator[slice]:
    return (
        slice(start, min(start + BLOCK, length)) for start in range(0, length, BLOCK)
    )


def slice_in_block(positions: np.ndarray, block: slice) -> slice:
    """Return the slice of the sorted ``positions`` that falls within ``block``."""
    return slice(*np.searchsorted(positions, [block.start, block.stop]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert group lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > max_ends[:-1]
    return starts[is_boundary[:-1]], max_ends[is_boundary[1:]]


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list array."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of ``texts`` and each text's offsets. The input must not contain nulls."""
    return from_binary(texts, np.dtype(np.uint8))


def from_binary(array: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy ``dtype`` view of ``array`` and each element's offsets. The input must not contain nulls."""
    if not len(array):
        return np.zeros(0, dtype), lengths_to_offsets([])
    large_array = array.cast(pa.large_binary())
    _, offsets_buffer, data = large_array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_array.offset : large_array.offset + len(large_array) + 1
    ]
    return (
        np.frombuffer((data or b"")[offsets[0] : offsets[-1]], dtype),
        (offsets - offsets[0]) // dtype.itemsize,
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Convert contiguous ``values`` to a binary array with one element per group."""
    byte_offsets = (offsets * values[:1].nbytes).astype(np.int32)
    return pa.BinaryArray.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (byte_offsets, values))],
    )


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return data & 0xC0 != 0x80


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit values. The mapping is collision-free."""
    values = values ^ (values >> 30)
    for factor, shift in zip(_MIXERS, (27, 31)):
        values *= factor
        values ^= values >> shift
    return values


def rolling_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each span of unsigned ``values`` using prefix sums.

    Both ``starts`` and ``ends`` must be sorted.
    """
    size = min(len(values) + 1, BLOCK)
    powers, inverses = (
        np.cumprod(np.full(size, pow(_BASE, sign, 2**64), np.uint64))
        for sign in (1, -1)
    )
    prefix_sums, span_sums, shifts = (
        np.zeros(length, np.uint64) for length in (size + 1, len(starts), len(starts))
    )
    for block in blocks(len(values) + 1):
        chunk = values[block]
        start_slice = slice_in_block(starts, block)
        end_slice = slice_in_block(ends, block)
        prefix_sums[0] = prefix_sums[-1]
        np.multiply(chunk, powers[: len(chunk)], out=prefix_sums[1 : len(chunk) + 1])
        np.cumsum(prefix_sums, out=prefix_sums)
        span_sums[start_slice] = -prefix_sums[starts[start_slice] - block.start]
        span_sums[end_slice] += prefix_sums[ends[end_slice] - block.start]
        shifts[start_slice] = inverses[starts[start_slice] - block.start] * pow(
            _BASE, 1 - block.start, 2**64
        )
        powers *= pow(_BASE, size, 2**64)
    return mix64(np.multiply(span_sums, shifts, out=span_sums))


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in the window of ``width`` hashes starting at each position.

    Ties resolve to the leftmost index. The result depends only on the window's content, so identical spans of
    text select the same minimizers.
    """
    minima = (hashes & ~_LOW_HALF) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & _LOW_HALF).view(np.int64)
