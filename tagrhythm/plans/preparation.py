"""Build aligned and masked observations from the job list, the catalog and raw readings."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, collect_set, count

from tagrhythm.config import DEFAULTS, Settings
from tagrhythm.functions.clock import epoch_to_wall, floor_to, wall_to_timestamp
from tagrhythm.functions.indicators import calendar_columns
from tagrhythm.operators import alignment
from tagrhythm.operators.catalog import metric_catalog, tags_for_buildings
from tagrhythm.operators.channels import DEVICE_COLUMNS, GATE_COLUMNS, ChannelIndex
from tagrhythm.operators.jobs import job_windows
from tagrhythm.operators.lookup import Lookup, size_aggregates
from tagrhythm.operators.pruning import build_key_prefilter
from tagrhythm.operators.readings import (
    distinct_tag_metrics,
    requested_days,
    scan_readings,
    usable_readings,
    with_wall_time,
)
from tagrhythm.operators.split import seeded_random_key, filter_splittable_series
from tagrhythm.schemas import (
    DEVICE_KEYS,
    JOB_KEYS,
    SERIES_KEYS,
    SHARD_KEYS,
    SIGNAL_KEYS,
)
from tagrhythm.sources.inputs import Inputs
from tagrhythm.sources.scratch import materialize_bucketed, materialize_with_metrics


def with_timestamp(df: DataFrame) -> DataFrame:
    """Replace ``wall_s`` with the local timestamp ``ts``, preserving column order."""
    return df.withColumn("wall_s", wall_to_timestamp(col("wall_s"))).withColumnRenamed(
        "wall_s", "ts"
    )


def series_rows(cells: DataFrame, *columns: str | Column) -> DataFrame:
    """Project cells to the output schema: the series key, ``metric``, ``ts`` and then ``columns``."""
    return with_timestamp(cells.select(*SERIES_KEYS, "metric", "wall_s", *columns))


class Preparation:
    """Data preparation steps for a list of jobs. Shared intermediate results are materialized on first use.

    Args:
        inputs: The input tables.
        settings: The business rules.
        jobs: The job windows to prepare. Defaults to those of ``inputs.curve_jobs``; see ``operators.jobs``.
    """

    def __init__(
        self,
        inputs: Inputs,
        settings: Settings = DEFAULTS,
        jobs: DataFrame | None = None,
    ) -> None:
        self.inputs = inputs
        self.settings = settings
        self.jobs = (
            job_windows(inputs.curve_jobs, settings.zone) if jobs is None else jobs
        )
        self._cutoff = ["known_by_s"] if "known_by_s" in self.jobs.columns else []

    @cached_property
    def job_tags(self) -> DataFrame:
        """The analysed tags of each job, with their devices and metrics."""
        inputs = self.inputs
        catalog = metric_catalog(
            inputs.device_tags, inputs.sensor_tags, self.settings.tag_type
        )
        jobs = self.jobs.select(*JOB_KEYS, "start_s", "end_s", *self._cutoff)
        return tags_for_buildings(catalog, inputs.building_hierarchy, jobs)

    @cached_property
    def _requests_and_span(self) -> tuple[Lookup, Column]:
        start, end = (
            epoch_to_wall(col(bound), self.settings.zone)
            for bound in ("start_s", "end_s")
        )
        last = end if self.settings.end_inclusive else end - 1
        requests = self.job_tags.withColumns(
            {"first_wall_s": start, "last_wall_s": last}
        )
        bounds = F.min("start_s"), F.max("end_s") + self.settings.grid_s
        table, (start_s, end_s, *size_stats) = materialize_with_metrics(
            requests, "requests", *bounds, *size_aggregates(requests)
        )
        return Lookup(table, *size_stats), col("epoch_s").between(start_s, end_s)

    @property
    def requests(self) -> Lookup:
        """``job_tags`` with the requested local time range of each row."""
        return self._requests_and_span[0]

    def _requested_days(self, readings: DataFrame) -> DataFrame:
        return requested_days(
            readings, self.requests.table, self.settings.end_inclusive
        )

    @cached_property
    def _all_readings(self) -> DataFrame:
        """Readings of the requested tags in the jobs' overall time range. Literal filters enable predicate pushdown."""
        (requests, in_span), grid_s = self._requests_and_span, self.settings.grid_s
        readings = self.inputs.readings.where(
            in_span & build_key_prefilter(requests.table, "tag_id", requests.max_rows)
        )
        if grid_s > 1:
            readings = readings.withColumn("epoch_s", floor_to(col("epoch_s"), grid_s))
        return with_wall_time(readings, self.settings.zone)

    @cached_property
    def readings(self) -> DataFrame:
        """The finite readings that any job may need, with ``wall_s``."""
        return usable_readings(self._all_readings)

    def jobs_with_late_readings(self) -> DataFrame:
        """Return the jobs with any reading, finite or not, that arrived after their window closed."""
        late_days = self._requested_days(self._all_readings).where(
            "last_received_s >= end_s"
        )
        return self.jobs.join(late_days.select(*JOB_KEYS).distinct(), list(JOB_KEYS))

    @cached_property
    def index(self) -> ChannelIndex:
        """The channels, series and signals that have readings."""
        # Jobs that match on these columns share the same readings wherever their windows overlap.
        feed_keys = ["customer_id", "device_id", *self._cutoff]
        channels = distinct_tag_metrics(
            self._requested_days(self.readings), [*feed_keys, *JOB_KEYS]
        )
        return ChannelIndex.build(channels, feed_keys, self.settings)

    def _channels_of_devices_with(self, metrics: Collection[str]) -> Lookup:
        """Return all channels of the devices that have readings for all ``metrics`` in a job."""
        channels = self.index.channels
        matching_channels = channels.table.where(col("metric").isin(*metrics))
        device_metrics = matching_channels.groupBy(*DEVICE_KEYS).agg(
            collect_set("metric").alias("has")
        )
        return channels.joined(
            device_metrics.where(array_size("has") == len(metrics)).drop("has"),
            DEVICE_KEYS,
        )

    def job_readings(self, channels: Lookup | None = None) -> DataFrame:
        """Return one row per finite reading and matching channel in ``channels`` (all channels by default)."""
        return scan_readings(self.readings, channels or self.requests)

    def _frames(self, channels: Lookup) -> DataFrame:
        """Build frames for a set of devices, given all their channels. Other readings are dropped before any shuffle."""
        bounds = F.min("first_wall_s").alias("first_wall_s"), F.max(
            "last_wall_s"
        ).alias("last_wall_s")
        max_readings = F.max("n_readings").alias("n_readings")
        source_keys = "tag_id", "feed_id", "n_shards", "metric_no", *self._cutoff
        requests = channels.narrowed(
            lambda df: df.groupBy(*source_keys).agg(*bounds, max_readings)
        )
        return alignment.build_frames(self.readings, requests, self.index)

    def aligned(self, metric: str | None = None) -> DataFrame:
        """Return each device's aligned cells for all metrics or one ``metric``, deduplicated across tags that share it."""
        channels = (
            self.index.channels
            if metric is None
            else self._channels_of_devices_with([metric])
        )
        selected_channels = (
            channels if metric is None else channels.where(col("metric") == metric)
        )
        distinct_metrics = selected_channels.distinct(
            *DEVICE_KEYS, *DEVICE_COLUMNS, "metric", "metric_no", "is_target"
        )
        return alignment.align_metrics(
            self._frames(channels),
            distinct_metrics,
            self.settings.fill,
            self.index.period_s,
        )

    def masked(self, channels: Lookup | None = None) -> DataFrame:
        """Return the cells of ``channels`` (all channels by default) with low-load masking applied."""
        frames = self._frames(self.index.channels)
        selected_channels = channels or self.index.channels
        cells = alignment.align_metrics(
            frames, selected_channels, self.settings.fill, self.index.period_s
        )
        return alignment.mask_low_load(cells, self.settings.min_load)

    def wide(
        self, metrics: Mapping[str, str], only_complete: bool = False
    ) -> DataFrame:
        """Pivot to one row per job, device and ``wall_s``; ``metrics`` maps output column names to metrics.

        ``only_complete`` excludes devices that lack any of these metrics.
        """
        channels = (
            self._channels_of_devices_with(metrics.values())
            if only_complete
            else self.index.channels
        )
        return alignment.pivot_metrics(
            self._frames(channels), channels, metrics, self.settings
        )

    def device_gate(self) -> DataFrame:
        """Return the aligned table size per job and device, and whether it is large enough to model."""
        channels = self.index.channels
        devices = channels.distinct(*DEVICE_KEYS, *DEVICE_COLUMNS, *GATE_COLUMNS)
        frames = alignment.join_frames_in_span(
            self._frames(channels), devices, self.index.period_s
        )
        frame_counts = frames.groupBy(*DEVICE_KEYS, *GATE_COLUMNS).count()
        device_sizes = frame_counts.select(
            *DEVICE_KEYS, col("count").alias("n_timestamps"), *GATE_COLUMNS
        )
        return alignment.check_device_row_counts(
            device_sizes, self.settings.min_device_rows
        )

    def _store_frames(self, **derived_cols: Column) -> DataFrame:
        """Materialize the frames, the only large modelling input, bucketed by shard so later joins do not reshuffle them."""
        frames = (
            self._frames(self.index.channels)
            .drop("counts")
            .repartition(self.index.n_tasks, *SHARD_KEYS)
        )
        enriched_frames = frames.withColumns(
            calendar_columns(col("wall_s")) | derived_cols
        )
        return materialize_bucketed(
            enriched_frames, "frames", SHARD_KEYS, self.index.n_tasks
        )

    @cached_property
    def _frames_with_lots(self) -> DataFrame:
        return self._store_frames(lot=seeded_random_key(self.settings.seed))

    def _masked_cells(
        self, frames: DataFrame, signals: Lookup, by_series: bool = False
    ) -> DataFrame:
        channels = (
            self.index.of_series(signals)
            if by_series
            else self.index.of_signals(signals)
        )
        cells = alignment.align_metrics(
            frames, channels, self.settings.fill, self.index.period_s
        )
        return alignment.mask_low_load(cells, self.settings.min_load)

    def observations(self, signals: Lookup, by_series: bool = False) -> DataFrame:
        """Return the cells of ``signals`` from the materialized frames, after masking, with calendar and signal columns.

        ``by_series`` repeats them for each series of the signal, and adds the series key and ``metric``.
        """
        return self._masked_cells(self._frames_with_lots, signals, by_series)

    def gated_rows(self, by_series: bool = False) -> DataFrame:
        """Return the unmasked observations of signals that pass both row count checks, for steps that need no test set."""
        frames = self._store_frames()
        signals = self.index.signals
        count_aggs = count("*").alias("n_cells"), count("value").alias("n_rows")
        signal_sizes = filter_splittable_series(
            self._masked_cells(frames, signals).groupBy(*SIGNAL_KEYS).agg(*count_aggs)
        )
        eligible_signals = signals.joined(
            signal_sizes.drop("n_rows"), SIGNAL_KEYS
        ).narrowed(
            lambda df: alignment.check_signal_row_counts(
                df, self.settings.min_device_rows
            ).where("passed")
        )
        return self._masked_cells(frames, eligible_signals, by_series).where(
            "NOT is_masked"
        )

    def restore_tag_ids(
        self, results: DataFrame, salt: Column | None = None
    ) -> DataFrame:
        """Join each signal's results to all of its series. Pass a ``salt`` if a signal can have many result rows."""
        if salt is None:
            joined = results.join(self.index.series.table, list(SIGNAL_KEYS))
        else:
            joined = self.index.series.attach(results, SIGNAL_KEYS, salt)
        return joined.select(
            *SERIES_KEYS, *(name for name in results.columns if name not in SIGNAL_KEYS)
        )
