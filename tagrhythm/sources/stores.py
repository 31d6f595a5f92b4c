"""Tables that the batch jobs persist under an output directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tagrhythm.operators.curves import (
    ALL_CURVES,
    CURVE_COLUMNS,
    DAILY_COLUMNS,
    DOCUMENT_FIELDS,
    DAILY_WEEKDAY_SENTINEL,
    WEEKLY_COLUMNS,
)
from tagrhythm.operators.spikes import FLAGGED_SCHEMA
from tagrhythm.operators.tables import union_batches
from tagrhythm.schemas import INPUT_SCHEMAS, JOB_KEYS, SERIES_SCHEMA
from tagrhythm.sources.files import SharedPath
from tagrhythm.sources.partitioned import (
    PartitionedTable,
    Partitioning,
    partition_by_day,
    partition_by_hash,
    partition_by_month,
    partition_by_period,
)
from tagrhythm.sources.payloads import DECODED_SCHEMA, QUARANTINE_SCHEMA

_PUBLISHED_JOB_KEYS = ("BuildingId", "TriggerTime")
_CURVE_SORT_COLUMNS = ("BuildingId", "DeviceId", "TagId", "WeekDay", "Time")
_READING_KEYS = ("tag_id", "epoch_s", "received_s")
# The default bucket count of a new store scales with the session's shuffle partition count.
_PARTITIONS_PER_BUCKET, _MIN_BUCKETS = 16, 2


def _to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


class Store:
    """The tables in one output directory. Each table is a subdirectory created on its first write.

    Large tables are partitioned by date or period, then hash-bucketed by building or tag. New keys are
    appended, and replacing one building or tag rewrites only its bucket.

    Args:
        numbered_runs: Whether the curve tables have a ``Run`` column identifying the run that wrote each row.
        n_buckets: Bucket count for a new store. The default is proportional to the session's shuffle
            partition count. It is persisted on the first write and fixed from then on. Reads never modify a store.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        numbered_runs: bool = False,
        n_buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self._folder = output_dir
        self._run_column = {"Run": "int"} if numbered_runs else {}
        self._wanted_buckets = n_buckets
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._new_buckets = n_buckets or max(
            n_partitions // _PARTITIONS_PER_BUCKET, _MIN_BUCKETS
        )
        self._recorded: int | None = None
        # Tables in the same store are written concurrently.
        self._recording = Lock()

    @property
    def n_buckets(self) -> int:
        """The persisted bucket count or, for a new store, the count that the first write will persist."""
        return self._recorded_buckets(self._wanted_buckets) or self._new_buckets

    def record_buckets(self, n_buckets: int) -> int:
        """Persist the bucket count for later readers and writers. Raise if a different count is already persisted."""
        with self._recording:
            if not self._recorded_buckets(n_buckets):
                SharedPath(self.spark, f"{self._folder}/_buckets-{n_buckets}").touch()
                self._recorded = n_buckets
        return n_buckets

    def _recorded_buckets(self, expected: int | None) -> int | None:
        for marker in (
            ()
            if self._recorded
            else SharedPath(self.spark, f"{self._folder}/_buckets-*").matches()
        ):
            self._recorded = int(marker.rpartition("-")[2])
        if self._recorded and expected not in (None, self._recorded):
            raise ValueError(
                f"the store in {self._folder} has {self._recorded} buckets, not {expected}"
            )
        return self._recorded

    def _table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        partitioning: Partitioning,
        **options,
    ) -> PartitionedTable:
        if "bucket" in partitioning:
            options["before_write"] = partial(self.record_buckets, self.n_buckets)
        return PartitionedTable(
            self.spark, f"{self._folder}/{name}", schema, keys, partitioning, **options
        )

    def _by_job(self, building_col: str, date_col: str) -> Partitioning:
        return {
            **partition_by_day(date_col),
            **partition_by_hash(building_col, self.n_buckets),
        }

    def _by_time_and_tag(self) -> Partitioning:
        return {
            **partition_by_period("epoch_s"),
            **partition_by_hash("tag_id", self.n_buckets),
        }

    def curves(self, curve_type: str) -> PartitionedTable:
        """Return the daily or weekly risk curve table, sorted by building so that lookups can skip Parquet pages."""
        schema = _to_ddl(CURVE_COLUMNS[curve_type] | self._run_column)
        sort_columns = [
            name for name in _CURVE_SORT_COLUMNS if name in CURVE_COLUMNS[curve_type]
        ]
        return self._table(
            f"{curve_type}_curves",
            schema,
            _PUBLISHED_JOB_KEYS,
            self._by_job(*_PUBLISHED_JOB_KEYS),
            sorted_by=sort_columns,
        )

    def both_curves(self, **values: object) -> DataFrame:
        """Union both curve tables, optionally filtered by column ``values``. Daily rows have ``WeekDay`` -1."""
        curves_df = union_batches(
            *(
                self.curves(curve_type)
                .find(**values)
                .withColumn("Curve", lit(curve_type))
                for curve_type in ALL_CURVES
            )
        )
        return curves_df.fillna({"WeekDay": DAILY_WEEKDAY_SENTINEL}).select(
            "Curve", *WEEKLY_COLUMNS, *self._run_column
        )

    def documents(
        self, curve_type: str, compression: str | None = None
    ) -> PartitionedTable:
        """Return the table of daily or weekly curve documents, stored as JSON Lines."""
        schema = _to_ddl(DOCUMENT_FIELDS[curve_type])
        partitioning = self._by_job(*_PUBLISHED_JOB_KEYS)
        return self._table(
            f"{curve_type}_documents",
            schema,
            _PUBLISHED_JOB_KEYS,
            partitioning,
            format="json",
            compression=compression,
        )

    @property
    def current_curves(self) -> PartitionedTable:
        """The latest daily curves for each building."""
        partitioning = partition_by_hash("BuildingId", self.n_buckets)
        return self._table(
            "current_daily_curves", _to_ddl(DAILY_COLUMNS), ["BuildingId"], partitioning
        )

    @property
    def regular_tags(self) -> PartitionedTable:
        """The regular tags for each job."""
        schema = f"{SERIES_SCHEMA}, r2_train double, r2_test double"
        return self._table("regular_tags", schema, JOB_KEYS, self._by_job(*JOB_KEYS))

    @property
    def job_status(self) -> PartitionedTable:
        """Jobs that have completed at least once. ``is_finished`` is false while their results are being replaced."""
        schema = f"{INPUT_SCHEMAS['curve_jobs']}, is_finished boolean"
        return self._table(
            "job_status", schema, JOB_KEYS, partition_by_month("trigger_date")
        )

    def finished_jobs(self, jobs_df: DataFrame | None = None) -> DataFrame:
        """Return jobs whose results are fully written, reading only the month partitions of ``jobs_df`` if given."""
        return self.job_status.read(jobs_df).where("is_finished")

    @property
    def rejected_entries(self) -> PartitionedTable:
        """Job list entries that were not run, with the rejection reason."""
        schema = f"{INPUT_SCHEMAS['curve_jobs']}, reason string"
        return self._table(
            "rejected_entries",
            schema,
            [*JOB_KEYS, "job_id"],
            partition_by_month("trigger_date"),
        )

    @property
    def models(self) -> PartitionedTable:
        """The calendar model and the two reading thresholds of each regular series."""
        schema = f"{SERIES_SCHEMA}, intercept double, weights array<double>, threshold1 double, threshold2 double"
        return self._table("models", schema, JOB_KEYS, self._by_job(*JOB_KEYS))

    @property
    def robust_models(self) -> PartitionedTable:
        """The calendar model of each series, fitted by robust regression."""
        schema = f"{SERIES_SCHEMA}, intercept double, weights array<double>"
        return self._table("robust_models", schema, JOB_KEYS, self._by_job(*JOB_KEYS))

    @property
    def fetched_readings(self) -> PartitionedTable:
        """Readings decoded from successfully parsed payloads."""
        return self._table(
            "fetched_readings",
            DECODED_SCHEMA,
            ["payload_id"],
            partition_by_period("fetched_s"),
        )

    @property
    def quarantine(self) -> PartitionedTable:
        """Payloads that failed to parse."""
        return self._table(
            "quarantine",
            QUARANTINE_SCHEMA,
            ["payload_id"],
            partition_by_period("fetched_s"),
        )

    @property
    def history(self) -> PartitionedTable:
        """One value per tag and timestamp, with the ``action`` taken by the last merge that included that key."""
        schema = "tag_id bigint, epoch_s bigint, value double, arrived_s bigint, action string"
        return self._table(
            "history", schema, ["tag_id", "epoch_s"], self._by_time_and_tag()
        )

    @property
    def gap_free_history(self) -> PartitionedTable:
        """Measured or imputed values for each regular series at 15-minute intervals."""
        schema = f"{SERIES_SCHEMA}, ts timestamp_ntz, n_readings bigint, expected double, value double"
        return self._table(
            "gap_free_history", schema, JOB_KEYS, self._by_job(*JOB_KEYS)
        )

    @property
    def clean_readings(self) -> PartitionedTable:
        """Each tag's history with spikes removed."""
        partitioning = partition_by_hash("tag_id", self.n_buckets)
        return self._table(
            "clean_readings",
            FLAGGED_SCHEMA,
            ["tag_id"],
            partitioning,
            sorted_by=["tag_id", "epoch_s"],
        )

    @property
    def spikes(self) -> PartitionedTable:
        """All readings ever quarantined as spikes. ``is_spike`` holds the current classification."""
        return self._table(
            "spikes",
            FLAGGED_SCHEMA,
            ["tag_id", "epoch_s"],
            partition_by_hash("tag_id", self.n_buckets),
        )

    @property
    def archive(self) -> PartitionedTable:
        """Raw readings, including duplicates, partitioned and sorted for lookups by tag and time."""
        return self._table(
            "archive",
            INPUT_SCHEMAS["readings"],
            _READING_KEYS,
            self._by_time_and_tag(),
            sorted_by=_READING_KEYS,
        )

    @property
    def undated_readings(self) -> PartitionedTable:
        """Readings with an out-of-range timestamp."""
        return self._table(
            "undated_readings",
            INPUT_SCHEMAS["readings"],
            _READING_KEYS,
            partition_by_hash("tag_id", self.n_buckets),
        )
