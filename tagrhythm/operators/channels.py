"""Determine from the catalog alone how readings are grouped and which series are equivalent.

* A *channel* is a (tag, metric) pair that has readings on one device in one job.
* A *feed* is all the data from one device. It is shared across jobs, so it is aligned once.
* A *signal* is a group of series guaranteed to have identical rows, so it is modelled once.

The window functions here run over the catalog rows of one device, never over its readings.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    when,
    zeroifnull,
)

from tagrhythm.config import Settings
from tagrhythm.functions.clock import DAY_S
from tagrhythm.operators.lookup import Lookup, size_aggregates
from tagrhythm.schemas import JOB_KEYS, SERIES_KEYS, SIGNAL_KEYS, SPAN_COLUMNS
from tagrhythm.sources.scratch import MAX_BUCKETS, materialize_with_metrics

# Device columns that a job needs to look up the device's frames and load rate.
DEVICE_COLUMNS = ("feed_id", "n_shards", *SPAN_COLUMNS, "load_no")
GATE_COLUMNS = ("n_pairs", "n_absent")
_METRIC_LISTS = ("metric_nos", "target_nos")

# Spark's whole-stage codegen supports aggregations of up to 100 fields, and each metric uses two.
MAX_PIVOT_WIDTH = 40

# Bounds on aligned cells per task. The actual number depends on the available cores.
_MIN_TASK_CELLS = 50_000
_MAX_TASK_CELLS = 4_000_000
# Per-task memory limit for the pivot, assuming the worst case of one frame per reading.
_MAX_PIVOT_BYTES = 512 * 2**20
# During the pivot, a frame holds a key plus a sum and a count for every metric of the widest feed.
_FRAME_BYTES, _METRIC_BYTES = 80, 16
# Shards are hash-partitioned, so the load is balanced only if each task gets several.
_SHARDS_PER_TASK = 16
# Add the period to the frame join keys once the overall time range is this many times the longest span.
_MIN_PERIODS = 8


def _max_distinct_timestamps() -> Column:
    """Return an upper bound on the number of distinct timestamps in a channel."""
    return least("n_readings", col("last_wall_s") - col("first_wall_s") + 1).cast(
        "double"
    )


def assign_feed_ids(channels: DataFrame, feed_keys: Sequence[str]) -> DataFrame:
    """Add ``channel_id``, ``feed_id``, an estimate of the feed's size, and ``metric_no``.

    ``metric_no`` is a surrogate key for the metric name within a feed and has the same sort order.
    """
    feed_window = Window.partitionBy(*feed_keys)
    # Each partition is totally ordered, so the generated ids are deterministic across task retries.
    ordered = channels.repartition(*feed_keys).sortWithinPartitions(
        *feed_keys, "metric", *JOB_KEYS, "tag_id"
    )
    return ordered.withColumn("channel_id", monotonically_increasing_id()).withColumns(
        {
            "metric_no": dense_rank().over(feed_window.orderBy("metric")),
            "feed_id": F.min("channel_id").over(feed_window),
            "feed_frames": F.max(_max_distinct_timestamps()).over(feed_window),
            "feed_channels": count("*").over(feed_window),
        }
    )


def with_device_metadata(
    channels: DataFrame, feed_keys: Sequence[str], settings: Settings
) -> DataFrame:
    """Add to each channel the per-job device metadata used for alignment, masking and the row count check.

    The span is widened to cover the whole device. ``load_no`` is the load metric's ``metric_no``, if
    it has readings. ``n_pairs`` counts the device's channels, and ``n_absent`` counts the mask targets
    missing from a device that has a load metric.
    """
    device_window = Window.partitionBy(*feed_keys, *JOB_KEYS)
    metric = col("metric")
    load_no = F.max(when(metric == settings.load_metric, col("metric_no"))).over(
        device_window
    )
    n_absent = sum(
        (
            F.min((metric != name).cast("int")).over(device_window)
            for name in settings.mask_targets
        ),
        lit(0),
    )
    return channels.withColumns(
        {
            "first_wall_s": F.min("first_wall_s").over(device_window),
            "last_wall_s": F.max("last_wall_s").over(device_window),
            "load_no": load_no,
            "is_target": metric.isin(*settings.mask_targets),
            "n_pairs": count("*").over(device_window),
            "n_absent": when(load_no.isNull(), 0).otherwise(n_absent),
        }
    )


def assign_signal_ids(channels: DataFrame, feed_keys: Sequence[str]) -> DataFrame:
    """Add ``signal_id`` and the lists of metric numbers and mask-target numbers for the channel's tag.

    Tags of the same metric get the same averaged values, and jobs that cover the same span of a feed
    read the same frames. A signal is therefore identified by a feed, a span and a set of metrics.
    """
    series_window = Window.partitionBy(*feed_keys, *JOB_KEYS, "tag_id")
    with_metric_lists = channels.withColumns(
        {
            "metric_nos": sort_array(collect_list("metric_no").over(series_window)),
            "target_nos": collect_list(when(col("is_target"), col("metric_no"))).over(
                series_window
            ),
        }
    )
    return with_metric_lists.withColumn(
        "signal_id",
        F.min("channel_id").over(
            Window.partitionBy(*feed_keys, *SPAN_COLUMNS, "metric_nos")
        ),
    )


def _choose_task_count(
    spark: SparkSession, n_cells: float, max_frames: float, n_metrics: int
) -> int:
    n_cores = spark.sparkContext.defaultParallelism
    pivot_bytes = max_frames * (
        _FRAME_BYTES + _METRIC_BYTES * min(n_metrics, MAX_PIVOT_WIDTH)
    )
    full_wave_tasks = n_cores * math.ceil(
        max(n_cells / _MAX_TASK_CELLS, pivot_bytes / _MAX_PIVOT_BYTES) / n_cores
    )
    return min(full_wave_tasks, math.ceil(n_cells / _MIN_TASK_CELLS), MAX_BUCKETS)


@dataclass(frozen=True)
class ChannelIndex:
    """The materialized channels of a list of jobs, with their size statistics.

    Attributes:
        channels: One row per channel. ``n_shards`` is the shard count of its feed.
        series: One row per series, with its ``signal_id``.
        signals: One row per signal. Signal-level tables derive from this one and keep its columns.
        n_metrics: The highest metric number of any feed.
        n_tasks: The number of tasks to partition the frames across.
        period_s: The range-join bin size (the longest span). Set only if a frame falls outside most spans.
        busy_above: The hot-tag threshold (cells per task). Set only if some tag has more readings than that.
    """

    channels: Lookup
    series: Lookup
    signals: Lookup
    n_metrics: int
    n_tasks: int
    period_s: int | None
    busy_above: int | None

    @classmethod
    def build(
        cls, channels: DataFrame, feed_keys: Sequence[str], settings: Settings
    ) -> ChannelIndex:
        """Index the result of ``distinct_tag_metrics``. Channels with the same ``feed_keys`` share their frames."""
        enriched = with_device_metadata(
            assign_feed_ids(channels, feed_keys), feed_keys, settings
        )
        with_signal_ids = assign_signal_ids(enriched, feed_keys)
        is_first_in_signal = col("channel_id") == col("signal_id")
        max_span_s = F.max(col("last_wall_s") - col("first_wall_s")) + 1
        table, stats = materialize_with_metrics(
            with_signal_ids,
            "channels",
            when(
                F.max("last_wall_s") - F.min("first_wall_s")
                >= _MIN_PERIODS * max_span_s,
                max_span_s,
            ),
            coalesce(F.max("metric_no"), lit(1)),
            coalesce(F.sum("feed_frames"), lit(1.0)),
            zeroifnull(F.sum(_max_distinct_timestamps())),
            zeroifnull(F.sum(when(is_first_in_signal, array_size("metric_nos")))),
            zeroifnull(F.max("n_readings")),
            *size_aggregates(with_signal_ids.select("metric")),
        )
        (
            period_s,
            n_metrics,
            n_cells,
            max_frames,
            n_signal_metrics,
            max_readings,
            n_channels,
            name_bytes,
        ) = stats

        n_tasks = _choose_task_count(table.sparkSession, n_cells, max_frames, n_metrics)
        cells_per_task = max(math.ceil(n_cells / n_tasks), _MIN_TASK_CELLS)
        feed_fraction = col("feed_frames") * col("feed_channels") / n_cells
        n_shards = ceil(
            least(
                feed_fraction * (n_tasks * _SHARDS_PER_TASK), "feed_frames", lit(DAY_S)
            )
        )
        table = table.withColumn("n_shards", n_shards.cast("int")).drop(
            "feed_frames", "feed_channels"
        )
        series = table.where(col("metric_no") == col("metric_nos")[0]).select(
            *SIGNAL_KEYS, *SERIES_KEYS
        )
        signals = table.where(is_first_in_signal).select(
            *SIGNAL_KEYS, *DEVICE_COLUMNS, *GATE_COLUMNS, *_METRIC_LISTS
        )
        return cls(
            channels=Lookup(
                table.drop("channel_id", *_METRIC_LISTS), n_channels, name_bytes
            ),
            series=Lookup(series, n_channels),
            # The row bound counts each signal once per metric, so it still holds after the explode in ``of_signals``.
            signals=Lookup(signals, n_signal_metrics),
            n_metrics=n_metrics,
            n_tasks=n_tasks,
            period_s=period_s,
            busy_above=cells_per_task if max_readings > cells_per_task else None,
        )

    def of_signals(self, signals: Lookup) -> Lookup:
        """Explode ``signals`` into one channel per metric, keeping the signal's columns."""
        is_target = array_contains("target_nos", col("metric_no"))
        return signals.narrowed(
            lambda df: df.withColumn("metric_no", explode("metric_nos"))
            .withColumn("is_target", is_target)
            .drop(*_METRIC_LISTS)
        )

    def of_series(self, signals: Lookup) -> Lookup:
        """Return the channels of every series that belongs to one of ``signals``, with the signal's columns."""
        series_channels = self.channels.select(
            *SIGNAL_KEYS, *SERIES_KEYS, "metric", "metric_no", "is_target"
        )
        return series_channels.joined(
            signals.table.drop(*_METRIC_LISTS), SIGNAL_KEYS, signals.extra_bytes
        )
