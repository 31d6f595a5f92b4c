"""Aggregate fitted series into daily and weekly profiles, and assign each slot a risk index from its residual.

Both curves share one schema. A slot is identified by ``weekday`` and ``second`` of the day. The daily
curve uses ``DAILY_WEEKDAY_SENTINEL`` as its weekday.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
)

from tagrhythm.functions.clock import second_of_day, time_slot
from tagrhythm.functions.numeric import abs_residual, exceeds, risk_index, snap_to_zero
from tagrhythm.operators.lookup import Lookup, hash_salt
from tagrhythm.operators.tables import top_rows
from tagrhythm.schemas import DEVICE_KEYS

DAILY, WEEKLY = "daily", "weekly"
ALL_CURVES = (DAILY, WEEKLY)
DAILY_WEEKDAY_SENTINEL = -1

THRESHOLD_COLUMNS = ("threshold1", "threshold2")
LEAD_THRESHOLD_COLUMNS = ("lead_threshold1", "lead_threshold2")

# Output columns, in order. Downstream consumers depend on the "Threhold" spelling.
WEEKLY_COLUMNS = {
    "TagId": "bigint",
    "WeekDay": "int",
    "Time": "string",
    "Value": "double",
    "FittedValue": "double",
    "ResidualValue": "double",
    "Threhold1": "double",
    "Threhold2": "double",
    "RiskIndex": "int",
    "FittedGoodness": "double",
    "TriggerTime": "string",
    "BuildingId": "string",
    "DeviceId": "bigint",
}
DAILY_COLUMNS = {
    name: dtype for name, dtype in WEEKLY_COLUMNS.items() if name != "WeekDay"
}
CURVE_COLUMNS = {DAILY: DAILY_COLUMNS, WEEKLY: WEEKLY_COLUMNS}
DOCUMENT_FIELDS = {
    curve: {name: dtype for name, dtype in columns.items() if name != "DeviceId"}
    for curve, columns in CURVE_COLUMNS.items()
}


def slot_salt() -> Column:
    """Return a join salt that distributes the slots of a long curve across partitions."""
    return hash_salt("second")


def slot_profiles(
    predictions: DataFrame, keys: Sequence[str], curves: Sequence[str]
) -> DataFrame:
    """Average ``value`` and ``fitted`` per series and slot of the requested curves. Times are never bucketed."""
    weekday = col("weekday") if WEEKLY in curves else lit(DAILY_WEEKDAY_SENTINEL)
    sums = predictions.groupBy(
        *keys, weekday.alias("weekday"), second_of_day(col("wall_s")).alias("second")
    ).agg(
        count("*").alias("n_rows"),
        F.sum("value").alias("value"),
        F.sum("fitted").alias("fitted"),
    )
    if WEEKLY in curves and DAILY in curves:
        exploded = sums.withColumn(
            "weekday", explode(array("weekday", lit(DAILY_WEEKDAY_SENTINEL)))
        )
        totals = (F.sum(name).alias(name) for name in ("n_rows", "value", "fitted"))
        sums = exploded.groupBy(*keys, "weekday", "second").agg(*totals)
    return sums.withColumns(
        {name: snap_to_zero(col(name) / col("n_rows")) for name in ("value", "fitted")}
    ).drop("n_rows")


def with_slot_residual(profiles: DataFrame) -> DataFrame:
    """Add ``is_daily`` and ``residual``, the absolute difference of the two means (not the mean absolute error)."""
    residual = abs_residual(col("value"), col("fitted"))
    return profiles.withColumns(
        {"is_daily": col("weekday") == DAILY_WEEKDAY_SENTINEL, "residual": residual}
    )


def _percentile(sorted_col: str, quantile: float) -> Column:
    position = f"(size({sorted_col}) - 1) * {quantile}D"
    lower, upper = (
        f"get({sorted_col}, int({round_fn}({position})))"
        for round_fn in ("floor", "ceil")
    )
    return expr(f"{lower} + ({upper} - {lower}) * ({position} % 1)")


def residual_thresholds(
    slots: DataFrame, keys: Sequence[str], quantiles: Sequence[float]
) -> DataFrame:
    """Compute two exact, linearly interpolated percentiles of the slot residuals per series and curve.

    Only the residuals are shuffled, not the full slot rows. The collected list is bounded: a curve has
    at most one slot per second of the week, so it stays under 5 MB regardless of history length.
    """
    sorted_residuals = slots.groupBy(*keys, "is_daily").agg(
        sort_array(collect_list("residual")).alias("ordered")
    )
    thresholds = {
        name: snap_to_zero(_percentile("ordered", quantile))
        for name, quantile in zip(THRESHOLD_COLUMNS, quantiles)
    }
    return sorted_residuals.withColumns(thresholds).drop("ordered")


def attach_training_r2(
    thresholds: DataFrame, scores: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each series' training R-squared onto its curves."""
    return thresholds.join(scores.select(*keys, "r2_train"), list(keys))


def first_tag_thresholds(thresholds: DataFrame) -> DataFrame:
    """Add ``LEAD_THRESHOLD_COLUMNS``: for each curve, the thresholds of the lowest tag ID on the same device."""
    device_window = Window.partitionBy(*DEVICE_KEYS, "is_daily")
    lead_thresholds = (
        min_by(name, "tag_id").over(device_window) for name in THRESHOLD_COLUMNS
    )
    return thresholds.withColumns(dict(zip(LEAD_THRESHOLD_COLUMNS, lead_thresholds)))


def attach_thresholds(
    slots: DataFrame, thresholds: Lookup, keys: Sequence[str]
) -> DataFrame:
    """Join each curve's ``thresholds`` onto its slots."""
    return thresholds.attach(slots, [*keys, "is_daily"], slot_salt())


def with_risk_index(
    df: DataFrame, threshold_cols: Sequence[str] = THRESHOLD_COLUMNS
) -> DataFrame:
    """Add ``risk_index`` by comparing each row's ``residual`` with two threshold columns."""
    return df.withColumn(
        "risk_index", risk_index(col("residual"), *map(col, threshold_cols))
    )


def is_high_risk() -> Column:
    """Return whether a row's ``risk_index`` shows that its residual meets or exceeds both thresholds."""
    return col("risk_index") == 2


def exceeds_upper_threshold() -> Column:
    """Return whether the residual is strictly above the upper threshold. An exact fit only equals the threshold."""
    return exceeds(col("residual"), col("threshold2"))


def curve_name() -> Column:
    """Return the row's curve name, ``daily`` or ``weekly``."""
    return when(col("is_daily"), DAILY).otherwise(WEEKLY)


def output_job_columns() -> dict[str, Column]:
    """Return the job key columns with the names and types used in the curve tables."""
    return {
        "TriggerTime": col("trigger_date").cast("string"),
        "BuildingId": col("building_id").cast("string"),
    }


def format_curves(curves: DataFrame) -> DataFrame:
    """Convert curves to the output schema: ``Curve`` followed by ``WEEKLY_COLUMNS``."""
    output_cols = {
        "Curve": curve_name(),
        "TagId": col("tag_id"),
        "WeekDay": col("weekday"),
        "Time": time_slot(col("second")),
        "Value": col("value"),
        "FittedValue": col("fitted"),
        "ResidualValue": col("residual"),
        "Threhold1": col("threshold1"),
        "Threhold2": col("threshold2"),
        "RiskIndex": col("risk_index"),
        "FittedGoodness": col("r2_train"),
        **output_job_columns(),
        "DeviceId": col("device_id"),
    }
    return curves.select(*(column.alias(name) for name, column in output_cols.items()))


def select_curve(formatted: DataFrame, curve: str) -> DataFrame:
    """Filter to one curve type and select its output columns."""
    return formatted.where(col("Curve") == curve).select(*CURVE_COLUMNS[curve])


def preview_curves(formatted: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows of each device's curves, ordered by tag and slot, with their ``Position``."""
    partition_cols = ["Curve", "BuildingId", "TriggerTime", "DeviceId"]
    return top_rows(
        formatted, partition_cols, ["TagId", "WeekDay", "Time"], n
    ).withColumnRenamed("position", "Position")


def to_documents(formatted: DataFrame) -> DataFrame:
    """Add a ``document`` column with each row serialized as flat JSON."""
    daily_json, weekly_json = (
        to_json(struct(*DOCUMENT_FIELDS[curve])) for curve in ALL_CURVES
    )
    return formatted.withColumn(
        "document", when(col("Curve") == DAILY, daily_json).otherwise(weekly_json)
    )
