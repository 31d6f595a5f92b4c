"""Align each device's metrics to common timestamps and mask values that are meaningless at low load.

A *frame* holds one device's measurements at one timestamp. Frames don't depend on the job, so they are
built once and shared by overlapping jobs. Joining them to the channels produces aligned *cells*.

High-volume feeds are split into *shards* by time of day. Nearly all feeds are small enough to stay unsharded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from tagrhythm.config import Settings
from tagrhythm.functions.clock import period_number, second_of_day
from tagrhythm.functions.numeric import exceeds
from tagrhythm.operators.channels import DEVICE_COLUMNS, MAX_PIVOT_WIDTH, ChannelIndex
from tagrhythm.operators.lookup import Lookup
from tagrhythm.operators.pruning import build_key_prefilter
from tagrhythm.operators.readings import scan_readings
from tagrhythm.schemas import DEVICE_KEYS, SHARD_KEYS, SPAN_COLUMNS
from tagrhythm.sources.scratch import materialize_with_metrics

_FRAME_KEYS = (*SHARD_KEYS, "wall_s")


def _partition_by_shard(
    readings: DataFrame, requests: Lookup, index: ChannelIndex
) -> DataFrame:
    """Repartition the requested readings by shard over ``index.n_tasks``. Each ``value`` sums ``n`` readings."""
    shard_no = pmod(F.hash(second_of_day(col("wall_s"))), "n_shards")
    requested = scan_readings(readings, requests).withColumn("shard_no", shard_no)
    cell_keys = [*_FRAME_KEYS, "metric_no"]
    if index.busy_above is None:
        return (
            requested.select(*cell_keys, "value")
            .repartition(index.n_tasks, *SHARD_KEYS)
            .withColumn("n", lit(1))
        )
    # Sharding cannot split readings that share a timestamp, so pre-aggregate hot tags to avoid skew.
    is_hot = col("n_readings") > index.busy_above
    hot_df = (
        requested.where(is_hot)
        .groupBy(*cell_keys)
        .agg(F.sum("value").alias("value"), count("*").alias("n"))
    )
    regular_df = requested.where(~is_hot).select(*cell_keys, "value", lit(1).alias("n"))
    return hot_df.unionByName(regular_df).repartition(index.n_tasks, *SHARD_KEYS)


def _dense_frames(sharded: DataFrame, n_metrics: int) -> DataFrame:
    def build_sum_exprs(column: str) -> list[str]:
        return [
            f"sum(if(metric_no = {metric_no}, {column}, 0))"
            for metric_no in range(1, n_metrics + 1)
        ]

    means = ", ".join(
        f"try_divide({total}, {n})"
        for total, n in zip(build_sum_exprs("value"), build_sum_exprs("n"))
    )
    counts = ", ".join(build_sum_exprs("n"))
    means, counts = (
        expr(f"slice(array({exprs}), 1, max(metric_no))") for exprs in (means, counts)
    )
    return sharded.groupBy(*_FRAME_KEYS).agg(
        means.alias("means"), counts.alias("counts")
    )


def _sparse_frames(sharded: DataFrame) -> DataFrame:
    cells = collect_list(struct("metric_no", "value", "n_readings"))
    means, counts = (
        map_from_arrays(cells["metric_no"], cells[name])
        for name in ("value", "n_readings")
    )
    agg_exprs = (F.sum("value") / F.sum("n")).alias("value"), F.sum("n").alias(
        "n_readings"
    )
    averaged = sharded.groupBy(*_FRAME_KEYS, "metric_no").agg(*agg_exprs)
    return averaged.groupBy(*_FRAME_KEYS).agg(
        means.alias("means"), counts.alias("counts")
    )


def build_frames(
    readings: DataFrame, requests: Lookup, index: ChannelIndex
) -> DataFrame:
    """Build one row per feed and ``wall_s``, with ``means`` and ``counts`` indexed by ``metric_no``.

    ``requests`` maps readings to the feeds and metrics of ``index`` and provides each tag's ``n_readings``.
    Readings are partitioned by shard before the pivot, so the number of frames per task is bounded
    regardless of fleet size. Feeds with up to ``MAX_PIVOT_WIDTH`` metrics are pivoted in one aggregation.
    Only the tags of wider feeds need a separate scan and shuffle.
    """
    if index.n_metrics <= MAX_PIVOT_WIDTH:
        return _dense_frames(
            _partition_by_shard(readings, requests, index), index.n_metrics
        )

    width = F.max("metric_no").over(Window.partitionBy("feed_id"))
    is_wide = col("width") > MAX_PIVOT_WIDTH
    agg_exprs = coalesce(F.max(when(~is_wide, col("width"))), lit(1)), count_if(is_wide)
    table, (n_narrow_metrics, n_wide) = materialize_with_metrics(
        requests.table.withColumn("width", width), "widths", *agg_exprs
    )
    narrow = Lookup(table.where(~is_wide), requests.max_rows)
    wide = Lookup(table.where(is_wide), n_wide)
    dense = _dense_frames(
        _partition_by_shard(readings, narrow, index), n_narrow_metrics
    )
    sparse = _sparse_frames(
        _partition_by_shard(
            readings.where(build_key_prefilter(wide.table, "tag_id", n_wide)),
            wide,
            index,
        )
    )
    metric_nos = sequence(lit(1), array_size("means"))
    map_columns = {
        name: map_from_arrays(metric_nos, name) for name in ("means", "counts")
    }
    return dense.withColumns(map_columns).unionByName(sparse)


def join_frames_in_span(
    frames: DataFrame, lookup: Lookup, period_s: int | None = None
) -> DataFrame:
    """Range-join each row of ``lookup`` to the frames of its feed that fall within its time span.

    If given, ``period_s`` bins the join by period to reduce candidate pairs. No span may be longer than it.
    """
    join_keys = ["feed_id"]
    if period_s:
        periods = explode(
            sequence(*(period_number(col(bound), period_s) for bound in SPAN_COLUMNS))
        )
        lookup = Lookup(
            lookup.table.withColumn("period", periods),
            2 * lookup.max_rows,
            lookup.extra_bytes,
        )
        frames = frames.withColumn("period", period_number(col("wall_s"), period_s))
        join_keys = [*join_keys, "period"]
    joined = lookup.attach(frames, join_keys, col("shard_no"), col("n_shards")).drop(
        "period"
    )
    return joined.where("wall_s >= first_wall_s AND wall_s <= last_wall_s")


def _metric_value(metric_no: Column, fill_value: float) -> Column:
    """Return a metric's value in a frame, ``fill_value`` if it has no reading, or null if the device lacks the metric."""
    return when(
        metric_no.isNotNull(),
        coalesce(try_element_at("means", metric_no), lit(fill_value)),
    )


def align_metrics(
    frames: DataFrame, channels: Lookup, fill_value: float, period_s: int | None = None
) -> DataFrame:
    """Return one cell per channel and device timestamp, with its ``value`` and the device's ``load_rate``.

    Only observed timestamps are used. A metric with no reading at such a timestamp gets ``fill_value``.
    If ``frames`` has a ``counts`` column, each cell also gets ``n_readings``.
    """
    metric_no = col("metric_no")
    load_no = col("load_no")
    cell_columns = {
        "value": _metric_value(metric_no, fill_value),
        "is_filled": try_element_at("means", metric_no).isNull(),
        "load_rate": _metric_value(load_no, fill_value),
        "load_is_filled": try_element_at("means", load_no).isNull(),
    }
    if "counts" in frames.columns:
        cell_columns["n_readings"] = zeroifnull(try_element_at("counts", metric_no))
    return (
        join_frames_in_span(frames, channels, period_s)
        .withColumns(cell_columns)
        .drop("means", "counts")
    )


def mask_value_at_low_load(value: Column, load_rate: Column, min_load: float) -> Column:
    """Return ``value``, or null if ``load_rate`` is below ``min_load``. A null load rate never masks the value."""
    return when(~exceeds(min_load, load_rate), value)


def mask_low_load(cells: DataFrame, min_load: float) -> DataFrame:
    """Null out ``value`` and set ``is_masked`` for mask-target cells whose ``load_rate`` is below ``min_load``."""
    flagged = cells.withColumn(
        "is_masked", col("is_target") & exceeds(min_load, col("load_rate"))
    )
    return flagged.withColumn("value", expr("if(is_masked, NULL, value)"))


def check_device_row_counts(devices: DataFrame, more_than: int) -> DataFrame:
    """Add the row count ``gate_rows`` and whether it ``passed`` the threshold. Filled, masked and absent cells count."""
    row_count = col("n_timestamps") * (col("n_pairs") + col("n_absent"))
    return devices.withColumns(
        {"gate_rows": row_count, "passed": row_count > more_than}
    )


def check_signal_row_counts(signals: DataFrame, more_than: int) -> DataFrame:
    """Apply ``check_device_row_counts`` to each signal's device. ``signals`` must already have ``n_cells``."""
    return check_device_row_counts(
        signals.withColumn("n_timestamps", col("n_cells") / array_size("metric_nos")),
        more_than,
    )


def pivot_metrics(
    frames: DataFrame, channels: Lookup, metrics: Mapping[str, str], settings: Settings
) -> DataFrame:
    """Return one row per job, device and ``wall_s``, with an aligned and masked column for each of ``metrics``.

    Frames are already in wide format, so only the channel list is pivoted.
    """
    metric_no_exprs = [
        F.max(when(col("metric") == metric, col("metric_no"))).alias(column)
        for column, metric in metrics.items()
    ]
    devices = channels.narrowed(
        lambda df: df.groupBy(*DEVICE_KEYS, *DEVICE_COLUMNS).agg(*metric_no_exprs)
    )
    load_rate = _metric_value(col("load_no"), settings.fill)
    value_columns = {
        column: _metric_value(col(column), settings.fill) for column in metrics
    }
    for column, metric in metrics.items():
        if metric in settings.mask_targets:
            value_columns[column] = mask_value_at_low_load(
                value_columns[column], load_rate, settings.min_load
            )
    return (
        join_frames_in_span(frames, devices)
        .withColumns(value_columns)
        .select(*DEVICE_KEYS, "wall_s", *value_columns)
    )


def melt_metrics(wide_df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot a wide table into ``column_name, value`` rows, keeping null values."""
    return wide_df.unpivot(list(id_columns), None, "column_name", "value")
