"""Align sequences of word hashes by dynamic programming (DP), vectorised over each row of the DP table."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

# Stop extending an alignment once its score drops more than this below its best.
_X_DROP = 12
# Limit on the total number of DP table cells in a batch of alignments.
_MAX_BATCH_CELLS = 2**23
# Match and mismatch scores relative to an all-gap alignment, so gaps contribute zero.
_EQUAL_GAIN = MATCH - 2 * GAP
_UNEQUAL_GAIN = MISMATCH - 2 * GAP


def _next_row(
    row: np.ndarray,
    matches: np.ndarray,
    gap_costs: np.ndarray,
    scale: int,
    floor: np.ndarray | None = None,
):
    """Compute the next DP row. ``gap_costs`` is cumulative, so horizontal gaps reduce to a running maximum."""
    new_row = row + GAP * scale
    np.maximum(
        new_row[1:],
        row[:-1] + np.where(matches, MATCH * scale, MISMATCH * scale),
        out=new_row[1:],
    )
    if floor is not None:
        np.maximum(new_row, floor, out=new_row)
    return np.maximum.accumulate(new_row - gap_costs) + gap_costs


def smith_waterman(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and half-open span in ``passage``, using linear memory.

    Each cell encodes its alignment as ``score * scale + start_column``.
    """
    scale = len(passage) + 1
    columns = np.arange(scale)
    row = columns
    best = columns.copy()
    gap_costs = GAP * scale * columns
    for word in query:
        row = _next_row(row, passage == word, gap_costs, scale, floor=columns)
        np.maximum(best, row, out=best)
    end = int((best // scale).argmax())
    return *divmod(int(best[end]), scale), end


def _fill_score_tables(
    left: np.ndarray, right: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Build DP tables where ``[i, j, pair]`` is the best gain for ``left[:i, pair]`` against ``right[:j, pair]``."""
    gain_type = np.min_scalar_type(_EQUAL_GAIN * min(len(left), len(right))).type
    tables = np.zeros((len(left) + 1, len(right) + 1, left.shape[1]), gain_type)
    left_mask, right_mask = (
        np.arange(len(words))[:, None] < length
        for words, length in zip((left, right), lengths)
    )
    for prev_row, row, words, is_valid in zip(tables, tables[1:], left, left_mask):
        gains = ((right == words) & right_mask & is_valid) * gain_type(
            _EQUAL_GAIN - _UNEQUAL_GAIN
        ) + gain_type(_UNEQUAL_GAIN)
        np.maximum(prev_row[1:], prev_row[:-1] + gains, out=row[1:])
        for step in (2**power for power in range(len(right).bit_length())):
            row[step:] = np.maximum(row[step:], row[:-step])
    return tables


def _best_ends(tables: np.ndarray) -> np.ndarray:
    """Return the first highest-scoring cell of each table, stopping at the X-drop cutoff."""
    gap_costs = (GAP * np.arange(tables.shape[1], dtype=np.int16))[:, None]
    pairs = np.arange(tables.shape[2])
    best = np.zeros(tables.shape[2], int)
    ends = np.zeros((2, len(pairs)), int)
    for i in range(1, len(tables)):
        scores = tables[i][:, pairs] + (gap_costs + GAP * i)
        row_max = scores.max(axis=0)
        ends[0, pairs[row_max > best]], ends[1, pairs[row_max > best]] = i, scores[
            :, row_max > best
        ].argmax(axis=0)
        if not (is_active := row_max >= best - _X_DROP).any():
            break
        pairs = pairs[is_active]
        best = np.maximum(best, row_max)[is_active]
    return ends


def _trace_back(
    tables: np.ndarray, left: np.ndarray, right: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Trace back from ``ends`` and return the pair index and both positions of every matched word."""
    cells = np.vstack([np.arange(tables.shape[2]), ends])
    matches = [np.zeros((3, 0), int)]
    while (cells := cells[:, cells[1:].all(axis=0)]).size:
        pairs, i, j = cells
        is_match = left[i - 1, pairs] == right[j - 1, pairs]
        scores = tables[i, j, pairs]
        move_diagonal = scores == tables[i - 1, j - 1, pairs] + np.where(
            is_match, _EQUAL_GAIN, _UNEQUAL_GAIN
        )
        move_up = scores == tables[i - 1, j, pairs]
        cells[1:] -= [move_diagonal | move_up, move_diagonal | ~move_up]
        matches.append(cells[:, move_diagonal & is_match])
    return np.hstack(matches)


def anchored_matches(
    sequences: Sequence[np.ndarray],
    starts: np.ndarray,
    lengths: np.ndarray,
    step: int,
    is_global: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Align segment pairs anchored at their starts; return the pair index and both positions of every matched word.

    Args:
        sequences: The two word sequences that contain the segments.
        starts, lengths: Start position and word count of each segment, indexed by ``[side, pair]``.
        step: 1 to align forwards, -1 to align backwards.
        is_global: Whether to align both segments end to end instead of stopping at the highest score.
    """
    matches = [np.zeros((3, 0), int)]
    size_buckets = np.where(
        lengths.all(axis=0), (np.frexp(lengths.max(axis=0))[1] + 1) // 2 * 2, 0
    ).astype(int)
    for bits in np.unique(size_buckets[size_buckets > 0]):
        bucket = np.flatnonzero(size_buckets == bits)
        for batch in np.array_split(
            bucket, min(len(bucket) * 4**bits // _MAX_BATCH_CELLS + 1, len(bucket))
        ):
            left, right = (
                sequence.take(
                    start + step * np.arange(length.max())[:, None], mode="clip"
                )
                for sequence, start, length in zip(
                    sequences, starts[:, batch], lengths[:, batch]
                )
            )
            tables = _fill_score_tables(left, right, lengths[:, batch])
            cells = _trace_back(
                tables,
                left,
                right,
                lengths[:, batch] if is_global else _best_ends(tables),
            )
            matches.append(
                np.vstack(
                    [batch[cells[0]], starts[:, batch[cells[0]]] + step * cells[1:]]
                )
            )
    pairs, *positions = np.hstack(matches)
    return pairs, np.stack(positions)
