"""Join a per-tag or per-series lookup table to a much larger table whose join keys may be skewed.

The lookup table grows with the fleet, so it is broadcast only when a known upper bound on its size is within
the session's ``spark.sql.autoBroadcastJoinThreshold``. Otherwise the join is salted to spread each key over
several partitions, which adaptive query execution splits further if needed. If the bound shows that each
lookup partition fits in task memory, a shuffle hash join is used to avoid sorting the large side.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tagrhythm.functions.clock import WEEK_S, period_number
from tagrhythm.sources.scratch import materialize

DEFAULT_SALTS = 16

# Per-task size limit for a join's hash table, which cannot spill to disk.
_MAX_HASHED_BYTES = 64 * 2**20
_WORD_BYTES = 8
_ROW_HEADER_BYTES = 16
_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


def week_salt() -> Column:
    """Return a salt based on the week of ``wall_s``. Adjacent rows stay together, so they still pre-aggregate."""
    return pmod(period_number(col("wall_s"), WEEK_S), lit(DEFAULT_SALTS)).cast("int")


def hash_salt(*columns: Column | str, n_salts: Column | int = DEFAULT_SALTS) -> Column:
    """Return a salt based on a hash of ``columns``, which is deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(n_salts)).cast("int")


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, or a negative value if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * _UNITS[unit]


def _variable_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return coalesce(octet_length(field.name), lit(0)) + _WORD_BYTES
    return (
        coalesce(array_size(field.name), lit(0)) * _WORD_BYTES + 2 * _ROW_HEADER_BYTES
    )


def size_aggregates(df: DataFrame) -> tuple[Column, Column]:
    """Return aggregate expressions for a table's ``max_rows`` and ``extra_bytes``."""
    sizes = [
        _variable_bytes(f)
        for f in df.schema
        if isinstance(f.dataType, (StringType, ArrayType))
    ]
    return count("*"), zeroifnull(avg(sum(sizes, lit(0))))


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, with its size statistics.

    Attributes:
        table: The lookup table to join.
        max_rows: An upper bound on the row count. If None, the table is never broadcast.
        extra_bytes: Bytes in strings, arrays and structs per row, averaged over ``max_rows``.
    """

    table: DataFrame
    max_rows: int | None = None
    extra_bytes: float = 0

    @classmethod
    def measured(cls, df: DataFrame) -> Lookup:
        """Create a lookup from a stored or materialized table, measuring its size with one aggregation."""
        return cls(df, *df.agg(*size_aggregates(df)).first())

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> Lookup:
        """Apply a filter, projection or aggregation, all of which preserve the size bound."""
        return replace(self, table=transform(self.table))

    def select(self, *columns: str) -> Lookup:
        return self.narrowed(lambda df: df.select(*columns))

    def distinct(self, *columns: str) -> Lookup:
        return self.narrowed(lambda df: df.select(*columns).distinct())

    def where(self, condition: Column) -> Lookup:
        return self.narrowed(lambda df: df.where(condition))

    def joined(
        self, other: DataFrame, keys: Sequence[str], extra_bytes: float = 0
    ) -> Lookup:
        """Inner join to a table that is unique on ``keys``, adding its ``extra_bytes`` to the size estimate."""
        return Lookup(
            self.table.join(other, list(keys)),
            self.max_rows,
            self.extra_bytes + extra_bytes,
        )

    def stored(self, label: str) -> Lookup:
        """Eagerly materialize the table so downstream reads don't recompute it."""
        return self.narrowed(lambda df: materialize(df, label))

    def _max_bytes(self) -> float:
        if self.max_rows is None:
            return math.inf
        fields = self.table.schema.fields
        row_bytes = _ROW_HEADER_BYTES + _WORD_BYTES * len(fields)
        if any(
            isinstance(field.dataType, (StringType, ArrayType, StructType))
            for field in fields
        ):
            row_bytes += self.extra_bytes
        return self.max_rows * row_bytes

    def fits_broadcast(self) -> bool:
        """Return whether the table's size bound is within the broadcast threshold."""
        return self._max_bytes() <= broadcast_limit(self.table.sparkSession)

    def _shuffled_join(self, n_salts: Column | int) -> str:
        # With per-key salt counts, only the few hot keys are replicated.
        n_copies = n_salts if isinstance(n_salts, int) else 1
        n_partitions = int(
            self.table.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            "shuffle_hash"
            if self._max_bytes() * n_copies <= _MAX_HASHED_BYTES * n_partitions
            else "merge"
        )

    def attach(
        self,
        facts: DataFrame,
        keys: Sequence[str],
        salt: Column,
        n_salts: Column | int = DEFAULT_SALTS,
    ) -> DataFrame:
        """Inner join to ``facts`` on ``keys``. Each fact row's ``salt`` must be in ``[0, n_salts)`` for its key."""
        if self.fits_broadcast():
            return facts.join(broadcast(self.table), list(keys))
        replicated = self.table.withColumn(
            "_salt", explode(sequence(lit(0), lit(n_salts - 1)))
        )
        # Spark estimates the replicated table from the compressed size of one copy and would auto-broadcast it.
        replicated = replicated.hint(self._shuffled_join(n_salts))
        return (
            facts.withColumn("_salt", salt)
            .join(replicated, [*keys, "_salt"])
            .drop("_salt")
        )
