"""Find time ranges covered only by failed requests, using a sweep line over the interval endpoints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    stack,
    zeroifnull,
)

from tagrhythm.functions.clock import WEEK_S, period_number
from tagrhythm.sources.scratch import materialize


def _with_running_sums(points: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add per-tag running sums ``<name>_so_far`` over ``at_s``, partitioning by week so no task sorts a whole hot tag."""
    with_week = points.withColumn("week", period_number(col("at_s"), WEEK_S))
    prior_weeks = (
        Window.partitionBy("tag_id")
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = with_week.groupBy("tag_id", "week").agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    offsets = totals.select(
        "tag_id",
        "week",
        *(F.sum(name).over(prior_weeks).alias(f"{name}_so_far") for name in columns),
    )
    week_window = Window.partitionBy("tag_id", "week").orderBy("at_s")
    running_sums = {
        f"{name}_so_far": zeroifnull(f"{name}_so_far") + F.sum(name).over(week_window)
        for name in columns
    }
    return (
        with_week.join(offsets, ["tag_id", "week"])
        .withColumns(running_sums)
        .drop("week")
    )


def find_backfill_ranges(requests: DataFrame) -> DataFrame:
    """Return each tag's maximal time ranges, in seconds, covered by a ``failed`` request but by no successful one.

    Requests have ``tag_id``, ``from_s``, ``to_s`` (exclusive) and ``fetched_s``; empty intervals are ignored. Each
    range includes the number of overlapping failures (``n_failures``) and their latest fetch time (``last_failed_s``).
    """
    requests = materialize(requests.where("to_s > from_s"), "requests")
    endpoint_expr = stack(lit(2), "from_s", lit(1), "to_s", lit(-1)).alias(
        "at_s", "step"
    )
    endpoints = requests.select("tag_id", "failed", endpoint_expr)
    conditions = {"asking": col("failed"), "answering": ~col("failed")}
    points = endpoints.groupBy("tag_id", "at_s").agg(
        *(
            F.sum(col("step") * condition.cast("int")).alias(name)
            for name, condition in conditions.items()
        )
    )
    is_gap = expr("asking_so_far > 0 AND answering_so_far = 0")
    was_gap = expr("asking_so_far > asking AND answering_so_far = answering")
    flags = {
        "is_owed": is_gap,
        "is_edge": is_gap != was_gap,
        "opened": (is_gap & ~was_gap).cast("int"),
    }
    flagged = (
        _with_running_sums(points, list(conditions))
        .withColumns(flags)
        .select("tag_id", "at_s", *flags)
    )
    numbered = materialize(_with_running_sums(flagged, ["opened"]), "points")

    # Ranges are numbered sequentially per tag, so the numbers at a failure's endpoints identify the ranges it overlaps.
    range_no = col("opened_so_far")
    boundaries = numbered.where("is_edge").groupBy("tag_id", range_no.alias("number"))
    ranges = boundaries.agg(F.min("at_s").alias("from_s"), F.max("at_s").alias("to_s"))
    first_range_no = range_no + (~col("is_owed")).cast("int")
    start_lookup = numbered.select(
        "tag_id", col("at_s").alias("from_s"), first_range_no.alias("first")
    )
    end_lookup = numbered.select(
        "tag_id", col("at_s").alias("to_s"), (range_no - col("opened")).alias("last")
    )
    failed_by_interval = requests.where("failed").groupBy("tag_id", "from_s", "to_s")
    failure_stats = (
        failed_by_interval.agg(
            count("*").alias("n"), F.max("fetched_s").alias("fetched_s")
        )
        .join(start_lookup, ["tag_id", "from_s"])
        .join(end_lookup, ["tag_id", "to_s"])
        .where("first <= last")
        .withColumn("number", explode(sequence("first", "last")))
        .groupBy("tag_id", "number")
        .agg(F.sum("n").alias("n_failures"), F.max("fetched_s").alias("last_failed_s"))
    )
    return ranges.join(failure_stats, ["tag_id", "number"]).drop("number")
