"""Change point detection: find the date of a tag's strongest level shift from hourly aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    least,
    sqrt,
    struct,
    try_divide,
    var_pop,
)

from tagrhythm.functions.clock import (
    HOUR_S,
    floor_to,
    hour_of_day,
    is_workday,
    wall_to_date,
    weekday,
)
from tagrhythm.functions.numeric import TOLERANCE, snap_to_zero
from tagrhythm.schemas import SPAN_COLUMNS

_WINDOW_KEYS = ("tag_id", *SPAN_COLUMNS)


def _daily_deviations(readings: DataFrame, windows: DataFrame) -> DataFrame:
    """Aggregate, per window and date, the deviations from the window's mean for the same hour and day type."""
    wall_s = col("wall_s")
    n = col("n")
    mean = col("mean")
    # Group the first second of each hour separately, since it may be a window's inclusive end.
    hourly = readings.groupBy(
        "tag_id", least(wall_s, floor_to(wall_s, HOUR_S) + 1).alias("wall_s")
    ).agg(
        count("*").alias("n"),
        avg("value").alias("mean"),
        var_pop("value").alias("variance"),
    )
    by_slot = Window.partitionBy(
        *_WINDOW_KEYS, is_workday(weekday(wall_s)), hour_of_day(wall_s)
    )
    deviation = col("deviation")
    return (
        hourly.join(windows, "tag_id")
        .where(wall_s.between(*map(col, SPAN_COLUMNS)))
        .repartition(*_WINDOW_KEYS)
        .withColumn("mean", mean - F.min(mean).over(by_slot))
        .withColumn(
            "deviation",
            snap_to_zero(mean - F.sum(n * mean).over(by_slot) / F.sum(n).over(by_slot)),
        )
        .groupBy(*_WINDOW_KEYS, wall_to_date(wall_s).alias("shift_date"))
        .agg(
            F.sum(n).alias("n"),
            F.sum(n * deviation).alias("total"),
            F.sum(n * (snap_to_zero(sqrt("variance")) ** 2 + deviation**2)).alias(
                "squares"
            ),
        )
    )


def detect_level_shifts(readings: DataFrame, windows: DataFrame) -> DataFrame:
    """Add the best change point, ``shift_date``, to each row of ``windows`` (a ``tag_id`` and a time range).

    ``shift`` is the change in mean deviation from the ``n_before`` earlier readings to the ``n_after`` remaining
    ones, and ``share`` is the fraction of the total sum of squares it explains. Ties go to the earliest date.
    Windows with a single date or no deviation are dropped.
    """
    all_dates = Window.partitionBy(*_WINDOW_KEYS)
    prior_dates = all_dates.orderBy("shift_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    n_before = F.sum("n").over(prior_dates)
    total_before = F.sum("total").over(prior_dates)
    n_after = F.sum("n").over(all_dates) - n_before
    total_after = F.sum("total").over(all_dates) - total_before
    shift = snap_to_zero(total_after / n_after - total_before / n_before)
    share = try_divide(
        shift**2 * n_before * n_after / (n_before + n_after),
        F.sum("squares").over(all_dates),
    )
    metrics = {
        "n_before": n_before,
        "n_after": n_after,
        "shift": shift,
        "share": snap_to_zero(share),
    }
    best_shifts = (
        _daily_deviations(readings, windows.select(*_WINDOW_KEYS).distinct())
        .withColumns(metrics)
        .withColumn("highest", F.max("share").over(all_dates))
        .where(col("highest") - col("share") <= TOLERANCE)
        .groupBy(*_WINDOW_KEYS)
        .agg(F.min(struct("shift_date", *metrics)).alias("best"))
    )
    return windows.join(best_shifts.select(*_WINDOW_KEYS, "best.*"), list(_WINDOW_KEYS))
