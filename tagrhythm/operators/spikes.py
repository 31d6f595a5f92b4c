"""Detect isolated spikes and error codes in readings using a rolling median (a Hampel filter)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tagrhythm.functions.clock import WEEK_S, period_number
from tagrhythm.functions.numeric import exceeds
from tagrhythm.operators.grouped import iter_chunks
from tagrhythm.sources.scratch import materialize

HALF_WINDOW = 12
SPIKE_THRESHOLD_FACTOR = 10.0

FLAGGED_SCHEMA = "tag_id bigint, epoch_s bigint, value double, median double, spread double, is_spike boolean"

# Rolling windows are sorted in blocks of roughly this many values.
_BLOCK_VALUES = 2**17


def _masked_medians(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(np.where(mask, values, np.inf))
    sizes = mask.sum(axis=1)
    rows = np.arange(len(values))
    return (
        sorted_values[rows, (sizes - 1) // 2] / 2 + sorted_values[rows, sizes // 2] / 2
    )


def _append_rolling_stats(
    table: pa.Table, keys: Sequence[str], half_window: int
) -> pa.Table:
    is_start = np.zeros(table.num_rows, bool)
    for key in keys:
        for key_array in (
            table[key].fill_null(0).to_numpy(),
            table[key].is_null().to_numpy(),
        ):
            is_start[1:] |= key_array[1:] != key_array[:-1]
    bounds = np.r_[0, np.flatnonzero(is_start), table.num_rows]
    group = is_start.cumsum()
    idx = np.arange(table.num_rows)
    n_before = idx - bounds[group]
    n_after = bounds[group + 1] - 1 - idx
    offsets = np.arange(-half_window, half_window + 1)
    windows = sliding_window_view(
        np.pad(table["value"].to_numpy(), half_window), len(offsets)
    )
    (median, spread), block_rows = (
        np.empty((2, table.num_rows)),
        _BLOCK_VALUES // len(offsets) + 1,
    )
    for start in range(0, table.num_rows, block_rows):
        block = slice(start, start + block_rows)
        in_group = (offsets >= -n_before[block, None]) & (
            offsets <= n_after[block, None]
        )
        median[block] = _masked_medians(windows[block], in_group)
        spread[block] = _masked_medians(
            np.abs(windows[block] - median[block, None]), in_group
        )
    stats = {
        "median": median,
        "spread": spread,
        "depth": np.minimum(n_before, n_after).clip(max=2 * half_window) + 1,
    }
    return pa.table([*table.columns, *stats.values()], [*table.column_names, *stats])


def _with_median_and_spread(
    readings: DataFrame, keys: Sequence[str], half_window: int
) -> DataFrame:
    """Add the rolling ``median`` and median absolute deviation (``spread``), grouped by ``keys``.

    ``depth`` is a row's 1-based position from the nearest group boundary, capped at ``2 * half_window + 1``.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Buffer each chunk's trailing rows, plus their lookback rows, until the next chunk completes their windows.
        buffered, start = [], 0
        for chunk in iter_chunks(batches):
            table = pa.concat_tables([*buffered, chunk])
            end = max(table.num_rows - 2 * half_window, start)
            yield from _append_rolling_stats(table, keys, half_window).slice(
                start, end - start
            ).to_batches()
            start = min(end, 2 * half_window)
            buffered = [table.slice(end - start)] if half_window else []
        for table in buffered:
            yield from _append_rolling_stats(table, keys, half_window).slice(
                start
            ).to_batches()

    schema = StructType(
        [
            *readings.schema,
            *StructType.fromDDL("median double, spread double, depth bigint"),
        ]
    )
    return (
        readings.repartition(*keys)
        .sortWithinPartitions(*keys, "epoch_s")
        .mapInArrow(process_partition, schema)
    )


def flag_spikes(
    readings: DataFrame,
    half_window: int = HALF_WINDOW,
    factor: float = SPIKE_THRESHOLD_FACTOR,
) -> DataFrame:
    """Flag spikes in ``readings``, returning rows with ``FLAGGED_SCHEMA``.

    The input must have one finite value per tag and timestamp. Each window covers a reading and ``half_window``
    readings on either side, regardless of time gaps. ``median`` is the window's median and ``spread`` its median
    absolute deviation. A reading is a spike if it differs from the median by more than ``factor * spread``.

    Readings are partitioned by tag and week, so no task sorts a tag's full history. Only rows near week boundaries
    are reshuffled and recomputed, which is ``4 * half_window`` rows per week regardless of the sampling rate.
    """
    if half_window < 0 or factor < 0:
        raise ValueError("neither the reach nor the factor can be negative")
    with_week = readings.select(
        "tag_id",
        "epoch_s",
        "value",
        period_number(col("epoch_s"), WEEK_S).alias("week"),
    )
    stats = materialize(
        _with_median_and_spread(with_week, ["tag_id", "week"], half_window).drop(
            "week"
        ),
        "weeks",
    )

    depth = col("depth")
    boundary_df = stats.where(depth <= 2 * half_window).select(
        "tag_id", "epoch_s", "value", (depth <= half_window).alias("is_rim")
    )
    boundary_stats = materialize(
        _with_median_and_spread(boundary_df, ["tag_id"], half_window)
        .where("is_rim")
        .drop("is_rim"),
        "rims",
    )
    is_spike = exceeds(F.abs(col("value") - col("median")), factor * col("spread"))
    return (
        stats.where(depth > half_window)
        .unionByName(boundary_stats)
        .drop("depth")
        .withColumn("is_spike", is_spike)
    )
