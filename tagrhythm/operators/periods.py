"""Gaps-and-islands operators: runs of flagged rows, reporting sessions and the gaps between them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_first,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from tagrhythm.functions.clock import (
    DAY_S,
    floor_to,
    is_later_by,
    period_number,
    time_slot,
    wall_to_timestamp,
)
from tagrhythm.operators.curves import is_high_risk


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    condition: Column,
    aggregations: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Find each series' maximal runs of consecutive rows that satisfy ``condition``, in ``wall_s`` order.

    Runs are detected per day, so no task sorts a whole series. Only the first and last segment
    of each day can continue across midnight, so only those are merged across days.

    Args:
        aggregations: Columns to compute per run in addition to ``first_s``, ``last_s`` and ``n_rows``. Each
            maps to an aggregate function that can be reapplied to its partial results, such as ``sum`` or ``max``.
    """
    day_keys = [*keys, "day_s"]
    wall_s = col("wall_s")
    flagged = df.select(
        *keys,
        *aggregations,
        wall_s,
        condition.alias("inside"),
        floor_to(wall_s, DAY_S).alias("day_s"),
    )
    aggregations = {"first_s": F.min, "last_s": F.max, "n_rows": F.sum, **aggregations}
    running_window = (
        Window.partitionBy(*day_keys)
        .orderBy(wall_s)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # The run id is the timestamp of the latest preceding row that fails the condition.
    segments = (
        flagged.withColumn(
            "run", F.max(when(~col("inside"), wall_s)).over(running_window)
        )
        .withColumns({"first_s": wall_s, "last_s": wall_s, "n_rows": lit(1)})
        .groupBy(*day_keys, "run")
        .agg(
            *(
                agg_fn(when(col("inside"), col(name))).alias(name)
                for name, agg_fn in aggregations.items()
            )
        )
    )
    interior_run_id = when(
        col("run") < F.max("run").over(Window.partitionBy(*day_keys)), col("run")
    )
    cross_day_window = Window.partitionBy(*keys, "enclosed").orderBy(
        "day_s", asc_nulls_first("run")
    )
    return (
        segments.withColumn("enclosed", interior_run_id)
        .where("enclosed IS NULL OR n_rows > 0")
        .withColumn("run", F.max("run").over(cross_day_window))
        .where("n_rows > 0")
        .groupBy(*keys, "enclosed", "run")
        .agg(*(agg_fn(col(name)).alias(name) for name, agg_fn in aggregations.items()))
        .drop("enclosed", "run")
    )


def low_value_runs(cells: DataFrame, keys: Sequence[str], is_low: Column) -> DataFrame:
    """Find runs of aligned cells that satisfy ``is_low``, with their mean value and count of filled cells."""
    with_fill_count = cells.withColumn("n_filled", col("is_filled").cast("int"))
    return find_runs(
        with_fill_count, keys, is_low, {"n_filled": F.sum, "value": F.sum}
    ).select(
        *keys,
        wall_to_timestamp(col("first_s")).alias("first_ts"),
        wall_to_timestamp(col("last_s")).alias("last_ts"),
        col("n_rows").alias("n_timestamps"),
        "n_filled",
        (col("value") / col("n_rows")).alias("mean_value"),
    )


def high_risk_runs(weekly_slots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find runs of slots with risk index 2. A run may cross midnight, but doesn't wrap from Sunday to Monday."""
    with_week_offset = weekly_slots.withColumn(
        "wall_s", col("weekday") * DAY_S + col("second")
    )
    first_s = col("first_s")
    last_s = col("last_s")
    return find_runs(
        with_week_offset, keys, is_high_risk(), {"residual": F.max}
    ).select(
        *keys,
        period_number(first_s, DAY_S).cast("int").alias("first_weekday"),
        time_slot(first_s).alias("first_time"),
        period_number(last_s, DAY_S).cast("int").alias("last_weekday"),
        time_slot(last_s).alias("last_time"),
        col("n_rows").alias("n_slots"),
        col("residual").alias("max_residual"),
    )


def build_partial_sessions(readings: DataFrame, max_gap_s: int) -> DataFrame:
    """Aggregate readings to ``first_s, last_s, n_readings`` per tag, in time buckets too short to contain a gap."""
    buckets = readings.groupBy(
        "tag_id", floor_to(col("epoch_s"), max_gap_s).alias("period_s")
    )
    bounds = F.min("epoch_s").alias("first_s"), F.max("epoch_s").alias("last_s")
    return buckets.agg(*bounds, count("*").alias("n_readings")).drop("period_s")


def merge_sessions(sessions: DataFrame, max_gap_s: int) -> DataFrame:
    """Merge each tag's sessions that overlap or are at most ``max_gap_s`` apart.

    ``build_partial_sessions`` emits one row per time bucket, so the time span bounds the row count per tag.
    """
    tag_window = Window.partitionBy("tag_id").orderBy("first_s")
    max_previous_end_s = F.max("last_s").over(
        tag_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "opens", is_later_by(col("first_s"), max_previous_end_s, max_gap_s)
        )
        .withColumn("session", count_if("opens").over(tag_window))
        .groupBy("tag_id", "session")
        .agg(
            F.min("first_s").alias("first_s"),
            F.max("last_s").alias("last_s"),
            F.sum("n_readings").alias("n_readings"),
        )
        .drop("session")
    )


def gaps_in_windows(
    readings: DataFrame, windows: DataFrame, max_gap_s: int
) -> DataFrame:
    """Find reporting gaps longer than ``max_gap_s`` within each ``tag_id, start_s, end_s`` of ``windows``.

    Gaps are computed once per tag, unbounded before its first and after its last reading, and
    then clipped to each of its windows.
    """
    tag_window = Window.partitionBy("tag_id").orderBy("first_s")
    sessions = build_partial_sessions(readings, max_gap_s).withColumns(
        {
            "previous_s": lag("last_s").over(tag_window),
            "next_s": lead("first_s").over(tag_window),
        }
    )
    gap_before = struct(col("previous_s").alias("from_s"), col("first_s").alias("to_s"))
    gap_after = struct(col("last_s").alias("from_s"), col("next_s").alias("to_s"))
    has_gap_after = isnull("next_s") | is_later_by(
        col("next_s"), col("last_s"), max_gap_s
    )
    gaps = array_compact(
        array(when(isnull("previous_s"), gap_before), when(has_gap_after, gap_after))
    )
    gap_from_s = greatest("from_s", "start_s")
    gap_to_s = least("to_s", "end_s")
    return (
        windows.join(sessions.select("tag_id", inline(gaps)), "tag_id", "left")
        .withColumns(
            {
                "gap_from_s": gap_from_s,
                "gap_to_s": gap_to_s,
                "gap_seconds": gap_to_s - gap_from_s,
            }
        )
        .where(col("gap_seconds") > max_gap_s)
        .drop("from_s", "to_s")
    )
