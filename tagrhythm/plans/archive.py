"""An archive of raw readings that can be queried by tag and time range without a full scan."""

from __future__ import annotations

import datetime
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    format_string,
    lit,
    sequence,
    trunc,
    year,
)

from tagrhythm.functions.clock import date_to_epoch, wall_to_date
from tagrhythm.functions.numeric import finite_or_null
from tagrhythm.operators.readings import with_wall_time
from tagrhythm.sources.partitioned import MAX_PERIODS, PERIOD_S
from tagrhythm.sources.stores import Store


def archive(readings: DataFrame, store: Store, zone: str) -> None:
    """Archive rows unchanged, quarantining those dated before 1970 or after the local year 9999.

    Each row is stored with the highest duplicate count seen in any one batch. Archiving is therefore idempotent,
    and a correction is kept alongside the original row, even if both have the same arrival time.
    """
    end_s = date_to_epoch(date_add(lit(datetime.date.max), 1), zone)
    in_range = (col("epoch_s") >= 0) & (col("epoch_s") < end_s)
    store.archive.add(readings.where(in_range))
    store.undated_readings.add(readings.where(~in_range))


def read_archived_readings(
    store: Store, tag_ids: Collection[int], from_s: int, to_s: int
) -> DataFrame:
    """Read the archived readings for ``tag_ids`` in ``[from_s, to_s)``, scanning only the matching partitions."""
    tags = store.spark.createDataFrame(
        pa.table({"tag_id": pa.array(tag_ids, pa.int64())})
    )
    first_period = max(from_s, 0) // PERIOD_S
    last_period = max(from_s, to_s - 1, 0) // PERIOD_S
    periods = sequence(
        lit(first_period).cast("bigint"),
        lit(min(last_period, first_period + MAX_PERIODS)),
    )
    tag_periods = tags.withColumn("period", explode(periods)).withColumn(
        "epoch_s", col("period") * PERIOD_S
    )
    in_range = (col("epoch_s") >= from_s) & (col("epoch_s") < to_s)
    return store.archive.read(near=tag_periods).where(
        col("tag_id").isin(*tag_ids) & in_range
    )


def summarise_archive(store: Store, zone: str) -> DataFrame:
    """Summarise the archive per tag and local ``month``. Quarantined rows have the month ``undated``."""

    def aggregate_by_month(df: DataFrame, month: Column) -> DataFrame:
        finite_value = finite_or_null(col("value"))
        return df.groupBy("tag_id", month.alias("month")).agg(
            count("*").alias("n_rows"),
            F.min("epoch_s").alias("first_s"),
            F.max("epoch_s").alias("last_s"),
            count(finite_value).alias("n_finite"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
        )

    monthly = aggregate_by_month(
        with_wall_time(store.archive.read(), zone),
        trunc(wall_to_date(col("wall_s")), "month"),
    )
    formatted = monthly.withColumn(
        "month", format_string("%04d-%02d", year("month"), F.month("month"))
    )
    return formatted.unionByName(
        aggregate_by_month(store.undated_readings.read(), lit("undated"))
    )
