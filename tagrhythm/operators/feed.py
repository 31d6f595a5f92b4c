"""Summaries of the raw feed, independent of the catalog and the job list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    lag,
    lit,
    pmod,
    sequence,
    struct,
    trunc,
    when,
    xxhash64,
    year,
)

from tagrhythm.functions.clock import (
    DAY_S,
    HOUR_S,
    QUARTER_HOUR_S,
    epoch_to_local,
    floor_to,
    is_later_by,
    wall_to_date,
    wall_to_timestamp,
)
from tagrhythm.functions.numeric import finite_or_null, is_finite
from tagrhythm.operators.readings import with_wall_time
from tagrhythm.operators.tables import top_rows
from tagrhythm.sources.scratch import materialize

# HyperLogLog sketches with 2^14 registers estimate distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14


def resample(readings: DataFrame, step_s: int) -> DataFrame:
    """Compute the count, mean, min and max value per tag and slot of ``step_s`` seconds."""
    return readings.groupBy(
        "tag_id", floor_to(col("epoch_s"), step_s).alias("slot_s")
    ).agg(
        count("*").alias("n_readings"),
        avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def wall_clock_means(readings: DataFrame, timezone: str) -> DataFrame:
    """Average values per tag and local time. ``n_instants`` is 2 if both occurrences of a DST-repeated time have data."""
    return (
        with_wall_time(readings, timezone)
        .groupBy("tag_id", epoch_to_local(col("epoch_s"), timezone).alias("ts"))
        .agg(
            avg("value").alias("value"),
            count("*").alias("n_readings"),
            when(F.min("epoch_s") == F.max("epoch_s"), 1)
            .otherwise(2)
            .alias("n_instants"),
        )
    )


def profile_feed(
    readings: DataFrame, grid_s: int = QUARTER_HOUR_S, late_after_s: int = HOUR_S
) -> DataFrame:
    """Count missing values, duplicates, conflicts, off-grid timestamps and late arrivals per tag."""
    value = col("value")
    timestamp_stats = readings.groupBy("tag_id", "epoch_s").agg(
        count("*").alias("n_rows"),
        count_if(value.isNull()).alias("n_null"),
        count_if(~is_finite(value)).alias("n_not_finite"),
        count_if(is_later_by(col("received_s"), col("epoch_s"), late_after_s)).alias(
            "n_late"
        ),
        (F.min(finite_or_null(value)) != F.max(finite_or_null(value))).alias(
            "conflicting"
        ),
    )
    is_off_grid = pmod("epoch_s", lit(grid_s)) != 0
    return timestamp_stats.groupBy("tag_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_null").alias("n_null"),
        F.sum("n_not_finite").alias("n_not_finite"),
        (F.sum("n_rows") - count("*")).alias("n_repeats"),
        count_if("conflicting").alias("n_conflicts"),
        F.sum(when(is_off_grid, col("n_rows")).otherwise(0)).alias("n_off_grid"),
        F.sum("n_late").alias("n_late"),
        F.min("epoch_s").alias("first_s"),
        F.max("epoch_s").alias("last_s"),
    )


def _constant_value_runs(readings: DataFrame, max_gap_s: int) -> DataFrame:
    """Find constant-value runs per tag and day, with the day's min and max value. Conflicting readings end a run."""
    day_keys = ["tag_id", "day_s"]
    timestamp_stats = readings.groupBy("tag_id", "wall_s").agg(
        count("*").alias("n_readings"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    value = when(col("low") == col("high"), col("low"))
    ordered_window = Window.partitionBy(*day_keys).orderBy("wall_s")
    day_window = Window.partitionBy(*day_keys)
    continues_run = (value == lag(value).over(ordered_window)) & (
        col("wall_s") - lag("wall_s").over(ordered_window) <= max_gap_s
    )
    runs = (
        timestamp_stats.withColumn("day_s", floor_to(col("wall_s"), DAY_S))
        .withColumn("opens", ~coalesce(continues_run, lit(False)))
        .withColumn("piece", count_if("opens").over(ordered_window))
        .groupBy(*day_keys, "piece", "low", "high")
        .agg(
            F.min("wall_s").alias("first_s"),
            F.max("wall_s").alias("last_s"),
            F.sum("n_readings").alias("n_readings"),
        )
    )
    daily_range = {
        "low": F.min("low").over(day_window),
        "high": F.max("high").over(day_window),
    }
    boundary_flags = {
        "opens_day": col("piece") == 1,
        "closes_day": col("piece") == F.max("piece").over(day_window),
    }
    return runs.withColumn("value", value).withColumns(daily_range | boundary_flags)


def frozen_days(
    readings: DataFrame,
    timezone: str,
    min_span_s: int = 12 * HOUR_S,
    min_readings: int = 12,
    max_gap_s: int = 3 * HOUR_S,
) -> DataFrame:
    """Return one row per local date of each constant-value run, excluding tags that never vary.

    A run must last at least ``min_span_s``, have at least ``min_readings`` and contain no gap over ``max_gap_s``.
    Runs may cross midnight: they are detected per day, and only those at day boundaries are then merged.
    """
    ordered_window = Window.partitionBy("tag_id").orderBy("first_s")
    tag_window = Window.partitionBy("tag_id")
    meets_min_span = col("last_s") - col("first_s") >= min_span_s
    previous_run = lag(when(col("closes_day"), struct("value", "last_s"))).over(
        ordered_window
    )
    within_max_gap = col("first_s") - previous_run["last_s"] <= max_gap_s
    continues_run = (
        col("opens_day") & (previous_run["value"] == col("value")) & within_max_gap
    )
    runs = (
        _constant_value_runs(with_wall_time(readings, timezone), max_gap_s)
        .where(col("opens_day") | col("closes_day") | meets_min_span)
        .withColumn(
            "varies", F.min("low").over(tag_window) < F.max("high").over(tag_window)
        )
        .withColumn("opens", ~coalesce(continues_run, lit(False)))
        .withColumn("run", count_if("opens").over(ordered_window))
        .where("varies")
        .groupBy("tag_id", "run", col("value").alias("frozen_value"))
        .agg(
            F.min("first_s").alias("first_s"),
            F.max("last_s").alias("last_s"),
            F.sum("n_readings").alias("n_readings"),
        )
        .where(meets_min_span & (col("n_readings") >= min_readings))
    )
    dates = explode(
        sequence(wall_to_date(col("first_s")), wall_to_date(col("last_s")))
    ).alias("local_date")
    bounds = (
        wall_to_timestamp(col(f"{prefix}_s")).alias(f"{prefix}_ts")
        for prefix in ("first", "last")
    )
    return runs.select("tag_id", dates, *bounds, "n_readings", "frozen_value")


def _approx_distinct(column: Column) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(column, _SKETCH_BITS))


def daily_coverage(readings: DataFrame, timezone: str) -> DataFrame:
    """Compute the exact reading count and approximate distinct tags and (tag, quarter hour) pairs per local date."""
    tag_slot = xxhash64("tag_id", floor_to(col("epoch_s"), QUARTER_HOUR_S))
    return (
        with_wall_time(readings, timezone)
        .groupBy(wall_to_date(col("wall_s")).alias("local_date"))
        .agg(
            count("*").alias("n_readings"),
            _approx_distinct(col("tag_id")).alias("n_tags"),
            _approx_distinct(tag_slot).alias("n_slots"),
        )
    )


def find_high_volume_tags(
    readings: DataFrame, timezone: str, min_percent: int = 2
) -> DataFrame:
    """Return the tags that account for at least ``min_percent`` of a local month's rows.

    Each task pre-aggregates to one count per tag and month, which costs no more than a sketch, so
    ``est_rows`` is exact. Only the top tags that could reach the threshold are joined to the monthly totals.
    """
    month = trunc(wall_to_date(col("wall_s")), "month").alias("month")
    counts = (
        with_wall_time(readings, timezone)
        .groupBy(month, "tag_id")
        .agg(count("*").alias("est_rows"))
    )
    counts = materialize(counts, "counts")
    totals = counts.groupBy("month").agg(F.sum("est_rows").alias("month_rows"))
    month_label = format_string("%04d-%02d", year("month"), F.month("month"))
    return (
        top_rows(counts, ["month"], [desc("est_rows"), "tag_id"], 100 // min_percent)
        .join(totals, "month")
        .where(col("est_rows") * 100 >= col("month_rows") * min_percent)
        .select(month_label.alias("month"), "tag_id", "est_rows", "month_rows")
    )
