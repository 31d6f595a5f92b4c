"""End-user reports on the risk curves: what to inspect, when, and what has changed.

Curves are aggregated per signal first, so only the aggregates fan out to the series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from tagrhythm.functions.clock import (
    hour_of_day,
    second_of_day,
    time_slot,
    wall_to_date,
)
from tagrhythm.functions.numeric import exceeds, snap_to_zero
from tagrhythm.operators.curves import (
    ALL_CURVES,
    DAILY,
    THRESHOLD_COLUMNS,
    WEEKLY,
    curve_name,
    exceeds_upper_threshold,
    is_high_risk,
    slot_salt,
)
from tagrhythm.operators.jobs import with_adjacent_jobs
from tagrhythm.operators.lookup import Lookup, hash_salt
from tagrhythm.operators.periods import high_risk_runs
from tagrhythm.operators.significance import with_significance
from tagrhythm.operators.tables import top_rows
from tagrhythm.plans.analysis import Analysis
from tagrhythm.schemas import (
    DEVICE_KEYS,
    JOB_KEYS,
    SERIES_KEYS,
    SHARD_KEYS,
    SIGNAL_KEYS,
)
from tagrhythm.sources.scratch import materialize

_BANDS = ("n_low", "n_medium", "n_high")
# Round scores to this many decimals before ranking so that tags with equal curves tie.
_RANKING_DECIMALS = 6


def _summarise_curves(analysis: Analysis, curve_types: Sequence[str]) -> DataFrame:
    """Return the thresholds, mean absolute ``level`` and slot counts by risk band for each regular series and curve."""
    summaries = (
        analysis.slots(curve_types)
        .groupBy(*SIGNAL_KEYS, "is_daily", "r2_train", *THRESHOLD_COLUMNS)
        .agg(
            avg(F.abs("value")).alias("level"),
            count("*").alias("n_slots"),
            *(
                count_if(col("risk_index") == index).alias(band)
                for index, band in enumerate(_BANDS)
            ),
        )
    )
    return summaries.join(analysis.prepared.index.series.table, list(SIGNAL_KEYS))


def threshold_summary(analysis: Analysis) -> DataFrame:
    """Return the daily and weekly thresholds per regular series, with the number of slots in each risk band."""
    return _summarise_curves(analysis, ALL_CURVES).select(
        *SERIES_KEYS, curve_name().alias("curve"), *THRESHOLD_COLUMNS, *_BANDS
    )


def rollup_weekly_risk(analysis: Analysis) -> DataFrame:
    """Aggregate each job's weekly risk at building, device and tag level."""
    grouping_sets = [list(JOB_KEYS), list(DEVICE_KEYS), [*JOB_KEYS, "tag_id"]]
    totals = (
        _summarise_curves(analysis, [WEEKLY])
        .groupingSets(grouping_sets, *SERIES_KEYS)
        .agg(
            count("*").alias("n_series"),
            *(F.sum(name).alias(name) for name in ("n_slots", "n_medium", "n_high")),
            avg("r2_train").alias("mean_goodness"),
        )
    )
    level = (
        when(isnotnull("tag_id"), "tag")
        .when(isnotnull("device_id"), "device")
        .otherwise("building")
    )
    member_id = coalesce("tag_id", "device_id", "building_id")
    return totals.select(
        *JOB_KEYS,
        level.alias("level"),
        member_id.alias("member_id"),
        *totals.columns[len(SERIES_KEYS) :],
    )


def riskiest_series(analysis: Analysis, k: int) -> DataFrame:
    """Return each job's top ``k`` series by ``score``: the upper daily threshold divided by the curve's level."""
    summaries = _summarise_curves(analysis, [DAILY]).where(col("level") > 0)
    scored = summaries.withColumn("score", try_divide("threshold2", "level"))
    order_by = [F.round("score", _RANKING_DECIMALS).desc(), "tag_id", "device_id"]
    return top_rows(scored, JOB_KEYS, order_by, k).select(
        *JOB_KEYS, "position", "device_id", "tag_id", "score", *SIGNAL_KEYS
    )


def _risk_by_date(analysis: Analysis, models: Lookup, is_high: Column) -> DataFrame:
    """Aggregate per-reading risk by signal and local date, counting the rows that satisfy ``is_high``."""
    return (
        analysis.reading_risks(models)
        .groupBy(*SIGNAL_KEYS, wall_to_date(col("wall_s")).alias("local_date"))
        .agg(
            count("*").alias("n_rows"),
            count_if(is_high).alias("n_high"),
            snap_to_zero(avg("value")).alias("mean_value"),
            snap_to_zero(avg("fitted")).alias("mean_fitted"),
            F.max("residual").alias("max_residual"),
        )
    )


def riskiest_history(analysis: Analysis) -> DataFrame:
    """Return the daily actual and fitted values of each job's riskiest series."""
    top_series = materialize(
        riskiest_series(analysis, 1).select(*SERIES_KEYS, *SIGNAL_KEYS), "riskiest"
    )
    models = analysis.models.narrowed(
        lambda df: df.join(top_series, list(SIGNAL_KEYS), "left_semi")
    )
    return top_series.join(
        _risk_by_date(analysis, models, is_high_risk()), list(SIGNAL_KEYS)
    ).drop(*SIGNAL_KEYS)


def anomalous_days(analysis: Analysis, rate_denominator: int = 3) -> DataFrame:
    """Return dates when over ``1 / rate_denominator`` of a device's rows exceed the upper threshold (10% is typical)."""
    daily_risk = analysis.prepared.restore_tag_ids(
        _risk_by_date(analysis, analysis.regular_models, exceeds_upper_threshold())
    )
    aggregates = (
        count("*").alias("n_series"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_high").alias("n_high"),
    )
    return (
        daily_risk.groupBy(*DEVICE_KEYS, "local_date")
        .agg(*aggregates)
        .where(col("n_high") * rate_denominator > col("n_rows"))
    )


def high_risk_periods(analysis: Analysis) -> DataFrame:
    """Return the runs of consecutive high-risk slots in each series' weekly curve."""
    runs = high_risk_runs(analysis.slots([WEEKLY]), SIGNAL_KEYS)
    return analysis.prepared.restore_tag_ids(runs, hash_salt("first_time"))


def confirmed_slots(
    analysis: Analysis, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Run a sign test of actual against fitted values per daily slot, and report whether its risk is ``confirmed``.

    The risk index flags a quarter of any curve. A flagged slot is confirmed if its q-value, computed across all
    slots of its job, is at most ``false_discovery_rate``, which roughly bounds the share of false discoveries.
    """
    value = col("value")
    fitted = col("fitted")
    second = second_of_day(col("wall_s")).alias("second")
    sign_aggs = count_if(exceeds(value, fitted)).alias("n_above"), count_if(
        exceeds(fitted, value)
    ).alias("n_below")
    sign_counts = (
        analysis.predictions(analysis.regular_models)
        .groupBy(*SIGNAL_KEYS, *SHARD_KEYS, second)
        .agg(*sign_aggs)
        .drop(*SHARD_KEYS)
    )
    slots = (
        analysis.slots([DAILY])
        .select(*SIGNAL_KEYS, "second", "risk_index")
        .join(sign_counts, [*SIGNAL_KEYS, "second"])
    )
    series_slots = materialize(
        analysis.prepared.restore_tag_ids(slots, slot_salt()), "sides"
    )
    is_confirmed = (col("risk_index") > 0) & ~exceeds(
        col("q_value"), false_discovery_rate
    )
    return with_significance(series_slots, JOB_KEYS, slot_salt()).select(
        *SERIES_KEYS,
        time_slot(col("second")).alias("slot"),
        "risk_index",
        "n_above",
        "n_below",
        *(snap_to_zero(col(name)).alias(name) for name in ("p_value", "q_value")),
        is_confirmed.alias("confirmed"),
    )


def heatmap(analysis: Analysis) -> DataFrame:
    """Count the reporting and high-risk series per job and hour of the week."""
    hour_keys = ["weekday", "hour"]
    slots = analysis.slots([WEEKLY]).withColumn("hour", hour_of_day(col("second")))
    hourly_risk = slots.groupBy(*SIGNAL_KEYS, *hour_keys).agg(
        bool_or(is_high_risk()).alias("is_high")
    )
    return (
        analysis.prepared.restore_tag_ids(hourly_risk, hash_salt(*hour_keys))
        .groupBy(*DEVICE_KEYS, *hour_keys)
        .agg(count("*").alias("on_device"), count_if("is_high").alias("high_on_device"))
        .groupBy(*JOB_KEYS, *hour_keys)
        .agg(
            F.sum("on_device").alias("n_series"),
            F.sum("high_on_device").alias("n_high_series"),
            count_if(col("high_on_device") > 0).alias("n_high_devices"),
        )
        .withColumn("high_share", col("n_high_series") / col("n_series"))
    )


def _signals_to_compare(analysis: Analysis) -> DataFrame:
    """Return the current and previous signals per series for jobs with a predecessor; ``is_new`` marks the current one."""

    def build_comparison(later_col: str, earlier_col: str, is_new: bool) -> Column:
        return struct(
            col(later_col).alias("later"),
            col(earlier_col).alias("earlier"),
            lit(is_new).alias("is_new"),
        )

    comparisons = array(
        build_comparison("trigger_date", "previous_date", True),
        build_comparison("next_date", "trigger_date", False),
    )
    return (
        analysis.prepared.index.series.table.join(
            with_adjacent_jobs(analysis.prepared.jobs), list(JOB_KEYS)
        )
        .select(*SIGNAL_KEYS, "building_id", "device_id", "tag_id", inline(comparisons))
        .dropna(subset=["later", "earlier"])
        .withColumnsRenamed({"later": "trigger_date", "earlier": "previous_date"})
    )


def _old_and_new(column: str) -> tuple[Column, Column]:
    is_new = col("is_new")
    return F.max(when(~is_new, col(column))), F.max(when(is_new, col(column)))


def risk_changes(analysis: Analysis) -> DataFrame:
    """Return the daily slots whose risk index changed since the building's previous job; -1 marks a missing slot."""
    comparisons = Lookup.measured(
        materialize(_signals_to_compare(analysis), "comparisons")
    )
    models = analysis.regular_models.narrowed(
        lambda df: df.join(comparisons.table, list(SIGNAL_KEYS), "left_semi")
    )
    old_index, new_index = (
        coalesce(index, lit(-1)) for index in _old_and_new("risk_index")
    )
    return (
        comparisons.attach(analysis.slots([DAILY], models), SIGNAL_KEYS, slot_salt())
        .groupBy(*SERIES_KEYS, "second", "previous_date")
        .agg(old_index.alias("old_index"), new_index.alias("new_index"))
        .where(col("old_index") != col("new_index"))
        .select(
            *SERIES_KEYS,
            time_slot(col("second")).alias("slot"),
            "previous_date",
            "old_index",
            "new_index",
        )
    )


def regularity_changes(analysis: Analysis) -> DataFrame:
    """Return the series that ``gained``, ``kept`` or ``lost`` regularity since the building's previous job."""
    old_r2, new_r2 = _old_and_new("r2_train")
    was_regular, is_regular = (
        exceeds(r2, analysis.settings.min_r2) for r2 in (old_r2, new_r2)
    )
    status = (
        when(was_regular & is_regular, "kept")
        .when(is_regular, "gained")
        .when(was_regular, "lost")
    )
    return (
        _signals_to_compare(analysis)
        .join(analysis.models.table, list(SIGNAL_KEYS))
        .groupBy(*SERIES_KEYS, "previous_date")
        .agg(status.alias("status"), old_r2.alias("old_r2"), new_r2.alias("new_r2"))
        .where(isnotnull("status"))
    )
