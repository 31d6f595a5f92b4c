"""A partitioned, file-based result table that supports upserts by key.

A row's keys determine its partition. Writes and lookups access only the matching partitions, so their cost is
independent of the number of dates in the table. Only a full scan lists the whole table, and Spark does that listing.
"""

from __future__ import annotations

import logging
import secrets
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    lit,
    pmod,
    trunc,
    xxhash64,
)
from pyspark.sql.types import StructType

from tagrhythm.functions.clock import WEEK_S, period_number
from tagrhythm.operators.tables import select_series, multiset_difference, union_batches
from tagrhythm.sources.files import OwnedFolder, SharedPath, list_completed_folders
from tagrhythm.sources.scratch import materialize_with_metrics, scratch_scope

log = logging.getLogger(__name__)

PERIOD_S = 4 * WEEK_S
# Period numbers wrap around at this limit, so that bad timestamps cannot create unbounded partitions.
MAX_PERIODS = 4_096

# Maximum number of sibling partitions to check individually. Above this, listing the parent once is cheaper.
_MAX_PROBES = 16
# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Hadoop's committer commits all completed task output under this attempt ID, even if another write produced it.
_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"


class PartitionLevel(NamedTuple):
    """A partition ``value`` derived from ``column``. Its cardinality must be bounded by the calendar or a modulus."""

    column: str
    value: Column


# Partition levels by name, in nesting order. Each becomes a ``<name>=<value>`` folder.
Partitioning = Mapping[str, PartitionLevel]


def partition_by_day(column: str) -> Partitioning:
    return {"day": PartitionLevel(column, col(column))}


def partition_by_month(column: str) -> Partitioning:
    return {"month": PartitionLevel(column, trunc(column, "month"))}


def partition_by_period(column: str, period_s: int = PERIOD_S) -> Partitioning:
    return {
        "period": PartitionLevel(
            column, pmod(period_number(col(column), period_s), lit(MAX_PERIODS))
        )
    }


def partition_by_hash(column: str, n_buckets: int) -> Partitioning:
    return {"bucket": PartitionLevel(column, pmod(xxhash64(column), lit(n_buckets)))}


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer table that rewrites only the partitions in which existing keys are updated.

    Attributes:
        schema: The table schema as a DDL string.
        keys: Upsert key columns. Incoming rows replace all existing rows with the same key. Matching is null-safe.
        partitioning: Must assign rows with equal keys to the same partition.
        sorted_by: Sort order within files, which lets a filter on these columns skip most pages.
        compression: Codec for new files, overriding Spark's default for the format. Reads accept any codec.
        before_write: Hook called before each write. It can abort the write by raising an exception.
        expected_keys: Keys of the incoming rows, if known in advance; see ``expecting``.
    """

    spark: SparkSession
    location: str
    schema: str
    keys: Sequence[str]
    partitioning: Partitioning
    format: str = "parquet"
    sorted_by: Sequence[str] = ()
    before_write: Callable[[], object] | None = None
    compression: str | None = None
    expected_keys: DataFrame | None = None

    def expecting(self, keys_df: DataFrame) -> PartitionedTable:
        """Return a copy of this table configured to write rows with exactly the keys in ``keys_df``.

        This avoids materializing the rows to find their partitions. They may be computed twice instead, so they
        must be deterministic and must not be read from this table.
        """
        return replace(self, expected_keys=self._typed(keys_df))

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally pruned to the partitions that the rows of ``near`` map to.

        Levels whose column is missing from ``near`` are not pruned: a building alone selects its bucket for all dates.
        A table that was never written reads as empty, and one whose last write was interrupted is still complete.
        """
        if not SharedPath(self.spark, self.location).exists():
            return self._load([])
        known_levels = [
            name
            for name, level in self.partitioning.items()
            if near is not None and level.column in near.columns
        ]
        partitions = (
            self._partitions_of(self._typed(near), known_levels)
            if known_levels
            else None
        )
        existing_df = self._load(
            [""] if partitions is None else self._existing(partitions)
        )
        pending_dfs = []
        for journal in self._pending_journals():
            journal_df = self.spark.read.schema(self.schema).parquet(journal)
            existing_df = existing_df.where(
                ~self._is_in(self._partitions_of(journal_df))
            )
            pending_dfs.append(
                journal_df
                if partitions is None
                else journal_df.where(self._is_in(partitions, known_levels))
            )
        return union_batches(existing_df, *pending_dfs)

    def find(self, **values: object) -> DataFrame:
        """Return the rows matching ``values``, e.g. ``find(BuildingId="7")``, using partition pruning."""
        if not values:
            return self.read()
        lookup_df = self._typed(
            self.spark.range(1).select(
                *(lit(value).alias(name) for name, value in values.items())
            )
        )
        return select_series(self.read(lookup_df), **lookup_df.first().asDict())

    def replace(self, df: DataFrame) -> None:
        """Upsert ``df``, replacing existing rows with matching keys and keeping the rest.

        Columns that are not in the table schema are dropped.
        """

        def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return self._join_keys(existing_df, updates_df, "left_anti").unionByName(
                updates_df
            )

        self.merge(df.select(*self._columns()), upsert)

    def add(self, df: DataFrame) -> None:
        """Idempotently append the rows missing from the table (a multiset difference), without rewriting files."""
        with scratch_scope():
            df, target_partitions = self._arrive(df.select(*self._columns()))
            self._write(
                (
                    multiset_difference(df, self._load(target_partitions))
                    if target_partitions
                    else df
                ),
                "append",
            )

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        skip_key_check: bool = False,
    ) -> None:
        """Write ``combine(existing_df, df)``, which must handle keys independently and keep those not in ``df``.

        With ``skip_key_check``, all partitions that ``df`` maps to are rewritten, avoiding a join to find matching keys.
        """
        with scratch_scope():
            df, target_partitions = self._arrive(df)
            if to_rewrite := (
                target_partitions
                if skip_key_check or not target_partitions
                else self._holding_keys_of(df, target_partitions)
            ):
                # Partition overwrite isn't atomic. Write the new contents to a journal first, so that
                # unchanged rows are not lost if the job crashes during the overwrite.
                journal = OwnedFolder(self.spark, f"{self.location}/_journal", "merge")
                journal.fill(
                    combine(self._load(to_rewrite), df.where(self._is_in(to_rewrite)))
                )
                self._apply(journal.location)
                journal.remove()
                df = df.where(~self._is_in(to_rewrite))
            self._write(combine(self._load([]).limit(0), df), "append")

    def _arrive(self, df: DataFrame) -> tuple[DataFrame, set[str]]:
        """Return the rows to write and their existing partitions, materializing the rows if needed to find those."""
        if self.before_write:
            self.before_write()
        if not SharedPath(self.spark, self.location).exists():
            return self._typed(df), set()
        for journal in self._pending_journals():
            self._apply(journal)
            log.warning(
                "finished an interrupted write; its journal %s is no longer needed",
                journal,
            )
        if self.expected_keys is not None:
            return self._typed(df), self._existing(
                self._partitions_of(self.expected_keys)
            )
        df, (partitions,) = materialize_with_metrics(
            self._typed(df), "changes", collect_set(self._partition())
        )
        return df, self._existing(partitions)

    def _holding_keys_of(self, df: DataFrame, partitions: set[str]) -> set[str]:
        existing_keys_df = (
            self._load(partitions)
            .select(self._partition().alias("partition"), *self.keys)
            .distinct()
        )
        matched_df = self._join_keys(existing_keys_df, df, "left_semi")
        return {
            partition
            for (partition,) in matched_df.select("partition").distinct().collect()
        }

    def _join_keys(
        self, existing_df: DataFrame, updates_df: DataFrame, how: str
    ) -> DataFrame:
        source_df = updates_df if self.expected_keys is None else self.expected_keys
        keys_df = source_df.select(
            *(col(key).alias(f"_{key}") for key in self.keys)
        ).distinct()
        return existing_df.join(
            keys_df, [col(key).eqNullSafe(col(f"_{key}")) for key in self.keys], how
        )

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _typed(self, df: DataFrame) -> DataFrame:
        """Cast partition source columns to the table's types, since a value's hash bucket depends on its type."""
        source_columns = {level.column for level in self.partitioning.values()} & set(
            df.columns
        )
        schema = StructType.fromDDL(self.schema)
        return df.withColumns(
            {name: col(name).cast(schema[name].dataType) for name in source_columns}
        )

    def _partition(self, known_levels: Sequence[str] | None = None) -> Column:
        """Build a row's relative partition path. If ``known_levels`` is given, other levels use a ``*`` wildcard."""
        segments = []
        for name, level in self.partitioning.items():
            value = coalesce(level.value.cast("string"), lit(_NULL_PARTITION))
            segments.append(
                concat(
                    lit(f"{name}="),
                    value if known_levels is None or name in known_levels else lit("*"),
                )
            )
        return concat_ws("/", *segments)

    def _partitions_of(
        self, df: DataFrame, known_levels: Sequence[str] | None = None
    ) -> set[str]:
        return {
            partition
            for (partition,) in df.select(self._partition(known_levels))
            .distinct()
            .collect()
        }

    def _is_in(
        self, partitions: set[str], known_levels: Sequence[str] | None = None
    ) -> Column:
        return self._partition(known_levels).isin(partitions)

    def _existing(self, partitions: Iterable[str]) -> set[str]:
        """Return the ``partitions`` that exist, listing a folder only for wildcards or many sibling partitions."""
        by_prefix, existing = defaultdict(set), set()
        for partition in partitions:
            by_prefix[partition.rpartition("=")[0]].add(partition)
        for prefix, requested in by_prefix.items():
            for pattern in (
                requested if len(requested) <= _MAX_PROBES else [f"{prefix}=*"]
            ):
                for folder in SharedPath(
                    self.spark, f"{self.location}/{pattern}"
                ).matches():
                    if (
                        pattern in requested
                        or f"{prefix}={folder.rpartition('=')[2]}" in requested
                    ):
                        existing.add(
                            "/".join(folder.split("/")[-len(self.partitioning) :])
                        )
        return existing

    def _load(self, partitions: Iterable[str]) -> DataFrame:
        paths = [f"{self.location}/{partition}" for partition in sorted(partitions)]
        return (
            self.spark.read.schema(self.schema)
            .format(self.format)
            .load(paths, recursiveFileLookup=True)
        )

    def _pending_journals(self) -> list[str]:
        journals = list_completed_folders(self.spark, f"{self.location}/_journal")
        return [
            journal
            for journal in journals
            if not SharedPath(self.spark, f"{journal}/_APPLIED").exists()
        ]

    def _apply(self, journal: str) -> None:
        self._write(self.spark.read.schema(self.schema).parquet(journal), "overwrite")
        SharedPath(self.spark, f"{journal}/_APPLIED").touch()

    def _write(self, df: DataFrame, mode: str) -> None:
        levels = {name: level.value for name, level in self.partitioning.items()}
        # Rebalance to limit the file count of small partitions and split large ones across tasks.
        rebalanced_df = (
            df.select(*self._columns()).withColumns(levels).hint("rebalance", *levels)
        )
        writer = (
            rebalanced_df.sortWithinPartitions(*levels, *self.sorted_by)
            .write.partitionBy(*levels)
            .format(self.format)
        )
        # A unique attempt ID avoids committing leftover task output from a killed write, which would duplicate rows.
        writer = writer.option(_ATTEMPT_ID_KEY, secrets.randbelow(2**31))
        if self.compression:
            writer = writer.option("compression", self.compression)
        writer.mode(mode).option("partitionOverwriteMode", "dynamic").save(
            self.location
        )
