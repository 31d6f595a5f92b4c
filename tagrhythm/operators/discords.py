"""Find discords, the most anomalous subsequences of a tag's history, using its matrix profile."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode

from tagrhythm.functions.clock import (
    HOUR_S,
    period_number,
    second_of_day,
    wall_to_timestamp,
)
from tagrhythm.functions.numeric import TOLERANCE
from tagrhythm.operators.grouped import Columns, Record, summarise_groups
from tagrhythm.schemas import SPAN_COLUMNS

SUBSEQUENCE_HOURS = 24

# Number of distance matrix cells held in memory at once.
_BLOCK_CELLS = 2**20
# Conservative bound on the rounding error of a matrix-product squared distance, relative to the two squared norms.
_ROUNDING_TOLERANCE = 1e-13

_DISCORD_TYPE = pa.struct(
    {"start_s": pa.int64(), "nearest_s": pa.int64(), "novelty": pa.float64()}
)
_DISCORDS_SCHEMA = pa.schema({"picks": pa.list_(_DISCORD_TYPE)})


def _rms_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(((left - right) ** 2).mean(axis=-1))


def _nearest_neighbour_distances(
    subsequences: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return each subsequence's distance to its nearest non-overlapping neighbour, or 0 if there is none.

    A matrix product gives a lower bound on every distance, so exact distances are computed only for candidates.
    """
    length = subsequences.shape[1]
    centred = subsequences - np.median(subsequences)
    norms = (centred**2).sum(axis=1) * (1 - _ROUNDING_TOLERANCE)
    ones = np.ones(len(starts))
    left = np.column_stack([-2 * centred, norms, ones])
    right = np.column_stack([centred, ones, norms]).T
    exclusion_zones = np.searchsorted(starts, [starts - length + 1, starts + length]).T
    distances = np.zeros(len(starts))
    block_rows = max(_BLOCK_CELLS // len(starts), 1)
    for offset in range(0, len(starts), block_rows):
        for row, lower_bounds in enumerate(
            left[offset : offset + block_rows] @ right, offset
        ):
            lower_bounds[slice(*exclusion_zones[row])] = np.inf
            if lower_bounds[candidate_idx := lower_bounds.argmin()] < np.inf:
                distances[row] = _rms_distances(
                    subsequences[row], subsequences[candidate_idx]
                )
            if distances[row] >= TOLERANCE:
                candidates = subsequences[lower_bounds <= length * distances[row] ** 2]
                distances[row] = _rms_distances(subsequences[row], candidates).min(
                    initial=distances[row]
                )
    return distances


def pick_discords(
    hours: np.ndarray, means: np.ndarray, k: int, length: int
) -> Iterator[tuple[int, int, float]]:
    """Yield (start hour, nearest neighbour's start hour, novelty) for up to ``k`` discords. ``hours`` must be ascending."""
    start_indices = np.flatnonzero(
        np.searchsorted(hours, hours + length) - np.arange(len(hours)) == length
    )
    if not len(start_indices):
        return
    starts = hours[start_indices]
    subsequences = means[start_indices[:, None] + np.arange(length)]
    scores = _nearest_neighbour_distances(subsequences, starts)
    is_candidate = scores >= TOLERANCE
    for _ in range(k):
        if not is_candidate.any():
            return
        max_score = scores[is_candidate].max()
        idx = (
            is_candidate & ((scores == max_score) | (max_score - scores < TOLERANCE))
        ).argmax()
        is_disjoint = np.abs(starts - starts[idx]) >= length
        distances = _rms_distances(subsequences[idx], subsequences[is_disjoint])
        yield starts[idx], starts[is_disjoint][
            (distances - distances.min() < TOLERANCE).argmax()
        ], scores[idx]
        is_candidate &= is_disjoint


def find_discords(
    readings: DataFrame, windows: DataFrame, k: int = 3, length: int = SUBSEQUENCE_HOURS
) -> DataFrame:
    """Return the top ``k`` discords for each row of ``windows`` (a ``tag_id`` and a span of whole days).

    A subsequence is ``length`` consecutive hours that all have readings. Its ``novelty`` is the RMS distance
    between its hourly means and those of its nearest non-overlapping neighbour, which starts at ``nearest_ts``.
    Discords never overlap, ties go to the earliest, and subsequences with a novelty of 0 are excluded.

    Readings are aggregated hourly before the join to ``windows``, so the span length bounds a task's input
    even for the highest-volume tag. Jobs that share a tag and a span are searched only once.
    """

    def find_group_discords(group: Columns) -> Record:
        hours, hour_indices = np.unique(group["hour"], return_inverse=True)
        with np.errstate(over="ignore", invalid="ignore"):
            means = np.bincount(hour_indices, group["total"]) / np.bincount(
                hour_indices, group["n"]
            )
            discords = list(pick_discords(hours, means, k, length))
        return {
            "picks": [
                (start * HOUR_S, nearest * HOUR_S, novelty)
                for start, nearest, novelty in discords
            ]
        }

    wall_s = col("wall_s")
    keys = ["tag_id", *SPAN_COLUMNS]
    # A span may include the midnight at its end, so aggregate that second separately from the rest of its hour.
    by_hour = readings.groupBy(
        "tag_id",
        period_number(wall_s, HOUR_S).alias("hour"),
        second_of_day(wall_s) == 0,
    )
    sums = by_hour.agg(
        F.min(wall_s).alias("wall_s"),
        count("*").alias("n"),
        F.sum("value").alias("total"),
    )
    span_sums = (
        windows.select(keys)
        .distinct()
        .join(sums, "tag_id")
        .where(wall_s.between(*map(col, SPAN_COLUMNS)))
    )
    span_discords = summarise_groups(
        span_sums.select(*keys, "hour", "n", "total"),
        keys,
        find_group_discords,
        _DISCORDS_SCHEMA,
    )
    exploded = windows.join(span_discords, keys).select(
        *windows.columns, posexplode("picks").alias("number", "pick")
    )
    timestamps = (
        wall_to_timestamp(col(f"pick.{name}_s")).alias(f"{name}_ts")
        for name in ("start", "nearest")
    )
    return exploded.select(
        *windows.columns,
        (col("number") + 1).alias("position"),
        *timestamps,
        "pick.novelty",
    )
