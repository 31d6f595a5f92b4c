"""Filter raw readings, join them to requests and deduplicate them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    lit,
    spark_partition_id,
)

from tagrhythm.functions.clock import (
    DAY_S,
    MAX_EPOCH_S,
    epoch_to_wall,
    floor_to,
    second_of_day,
)
from tagrhythm.functions.numeric import is_finite
from tagrhythm.operators.lookup import Lookup, hash_salt
from tagrhythm.operators.pruning import (
    build_key_prefilter,
    salts_by_load,
    salts_by_sample,
)
from tagrhythm.operators.tables import top_rows


def usable_readings(readings: DataFrame) -> DataFrame:
    """Drop null, NaN and infinite values. All finite values are kept, including outliers."""
    return readings.where(is_finite(col("value")))


def _has_valid_timestamp() -> Column:
    return col("epoch_s").between(-MAX_EPOCH_S, MAX_EPOCH_S)


def invalid_timestamp_readings(readings: DataFrame) -> DataFrame:
    """Return rows with out-of-range timestamps, e.g. ones sent in microseconds. File statistics make this fast."""
    return readings.where(~_has_valid_timestamp())


def with_wall_time(readings: DataFrame, timezone: str) -> DataFrame:
    """Add ``wall_s``. This drops the ``invalid_timestamp_readings``, so a job without a window must report them."""
    valid = readings.where(_has_valid_timestamp())
    # The result is never null. Making it non-nullable stops Spark from repeating the conversion for a null check.
    return valid.withColumn(
        "wall_s", coalesce(epoch_to_wall(col("epoch_s"), timezone), lit(0))
    )


def attach_metadata(
    readings: DataFrame, tag_lookup: Lookup, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Join each reading to all matching rows of ``tag_lookup`` on ``tag_id`` and ``extra_keys``.

    If the join needs a shuffle, readings are first prefiltered to the lookup's tags, and hot tags are salted.
    Nearly all tags need only one salt. Salt counts come from the ``n_readings`` column of ``tag_lookup`` if
    present, and otherwise from a sample of the readings.
    """
    join_keys = ["tag_id", *extra_keys]
    if tag_lookup.fits_broadcast():
        return tag_lookup.attach(readings, join_keys, lit(0))
    if tag_lookup.max_rows is not None:
        readings = readings.where(
            build_key_prefilter(tag_lookup.table, "tag_id", tag_lookup.max_rows)
        )
    if "n_readings" in tag_lookup.table.columns:
        n_salts = salts_by_load(tag_lookup.table, "tag_id", "n_readings")
    else:
        n_salts = salts_by_sample(readings, "tag_id")
    # The partition id spreads even exact duplicates across salts, and is stable across task retries.
    return tag_lookup.attach(
        readings,
        join_keys,
        hash_salt("epoch_s", spark_partition_id(), n_salts=n_salts),
        n_salts,
    )


def _is_requested(requests: DataFrame) -> Column:
    in_range = col("wall_s").between(col("first_wall_s"), col("last_wall_s"))
    if "known_by_s" in requests.columns:
        return in_range & (col("received_s") < col("known_by_s"))
    return in_range


def scan_readings(readings: DataFrame, requests: Lookup) -> DataFrame:
    """Join readings to all matching requests in a single scan.

    A request specifies a ``tag_id`` and the inclusive range ``first_wall_s`` to ``last_wall_s``. If it has
    a ``known_by_s`` column, only readings received before that cutoff match.
    """
    return attach_metadata(readings, requests).where(_is_requested(requests.table))


def requested_days(
    readings: DataFrame, requests: DataFrame, end_inclusive: bool = False
) -> DataFrame:
    """Join each request to summary statistics for every day on which it has readings.

    Requests must cover whole local days, so that readings can be aggregated by day before the join.
    With ``end_inclusive`` they also cover the next midnight, which is aggregated separately from the rest of its day.
    """
    wall_s = col("wall_s")
    period_keys = [floor_to(wall_s, DAY_S).alias("day_s")]
    if end_inclusive:
        period_keys.append((second_of_day(wall_s) == 0).alias("at_midnight"))
    daily_stats = readings.groupBy("tag_id", *period_keys).agg(
        F.min("wall_s").alias("wall_s"),
        F.max("wall_s").alias("latest_wall_s"),
        F.min("received_s").alias("received_s"),
        F.max("received_s").alias("last_received_s"),
        count("*").alias("n_readings"),
    )
    return requests.join(daily_stats, "tag_id").where(_is_requested(requests))


def distinct_tag_metrics(daily_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the output of ``requested_days`` to a time range and ``n_readings`` per ``keys``, tag and metric."""
    return daily_stats.groupBy(*keys, "tag_id", "metric").agg(
        F.min("wall_s").alias("first_wall_s"),
        F.max("latest_wall_s").alias("last_wall_s"),
        F.sum("n_readings").alias("n_readings"),
    )


def mean_readings(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean ``value`` and ``n_readings`` per ``keys``, including duplicates."""
    return readings.groupBy(*keys).agg(
        avg("value").alias("value"), count("*").alias("n_readings")
    )


def latest_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate by tag and timestamp, keeping the latest ``received_s`` and breaking ties by highest value."""
    return top_rows(
        readings, ["tag_id", "epoch_s"], [desc("received_s"), desc("value")], 1
    ).drop("position")
