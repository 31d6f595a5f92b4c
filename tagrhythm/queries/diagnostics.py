"""Diagnostic queries that explain the job's results: catalog issues, gaps, imputation and excluded series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagrhythm.config import DEFAULTS, Settings
from tagrhythm.functions.clock import HOUR_S
from tagrhythm.functions.numeric import exceeds
from tagrhythm.operators import discords, recognition
from tagrhythm.operators.catalog import audit_catalog, listed_metrics
from tagrhythm.operators.periods import gaps_in_windows, low_value_runs
from tagrhythm.operators.shifts import detect_level_shifts
from tagrhythm.plans import diagnostics
from tagrhythm.queries.common import (
    analyse,
    analysed_readings,
    prepare,
    find_id_with_most_tags,
)
from tagrhythm.schemas import DEVICE_KEYS, JOB_KEYS, SPAN_COLUMNS
from tagrhythm.sources.inputs import read_table


def catalog_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each catalog row with any issue that excludes it from the job or distorts the results."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("device_tags", "sensor_tags", "building_hierarchy")
    )
    return audit_catalog(*tables, settings.tag_type)


def tag_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report why each analysed tag did or did not get a curve; likely overfits are ``regular_unconfirmed``."""
    return diagnostics.tag_outcomes(analyse(spark, data_dir, settings))


def job_run_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the status and coverage counts for each entry in the job list."""
    return diagnostics.run_summary(analyse(spark, data_dir, settings))


def reading_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find gaps longer than an hour in each tag's finite readings within a job's window."""
    prepared = prepare(spark, data_dir, settings)
    windows = prepared.job_tags.select(
        *JOB_KEYS, "tag_id", "start_s", "end_s"
    ).distinct()
    gaps = gaps_in_windows(prepared.readings, windows, HOUR_S)
    return gaps.select(*JOB_KEYS, "tag_id", "gap_from_s", "gap_to_s", "gap_seconds")


def fill_and_mask_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the imputed, averaged and masked cells in each metric's model input."""
    return diagnostics.fill_and_mask_counts(prepare(spark, data_dir, settings))


def low_load_periods(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each device's low-load periods, during which its power quality metrics are masked."""
    load = prepare(spark, data_dir, settings).aligned(settings.load_metric)
    runs = low_value_runs(load, DEVICE_KEYS, exceeds(settings.min_load, col("value")))
    return runs.withColumnRenamed("mean_value", "mean_load")


def merged_tag_deviation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """For tags averaged into one metric, such as phases, compute each tag's deviation from the average."""
    return diagnostics.merged_tag_deviation(prepare(spark, data_dir, settings))


def zero_fill_effect(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether zero-filling gaps changes each series' regularity status."""
    return diagnostics.zero_fill_effect(analyse(spark, data_dir, settings))


def device_drilldown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Trace each timestamp of the device with the most tags from readings through imputation and masking to risk index."""
    prepared = prepare(spark, data_dir, settings)
    return diagnostics.drill_down(
        prepared.inputs,
        find_id_with_most_tags(prepared, "device_id"),
        settings=settings,
    )


def level_shifts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the date of the strongest sustained level shift per job and tag, e.g. from a sensor replacement."""
    prepared = prepare(spark, data_dir, settings)
    shifts = detect_level_shifts(
        prepared.readings,
        prepared.requests.table.select(*JOB_KEYS, "tag_id", *SPAN_COLUMNS).distinct(),
    )
    return shifts.select(
        *JOB_KEYS, "tag_id", "shift_date", "n_before", "n_after", "shift", "share"
    )


def unusual_stretches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the top three discords per job and tag, regular or not: the 24-hour subsequences least like any of its others."""
    prepared = prepare(spark, data_dir, settings)
    windows = prepared.requests.table.select(
        *JOB_KEYS, "tag_id", *SPAN_COLUMNS
    ).distinct()
    return discords.find_discords(prepared.readings, windows).drop(*SPAN_COLUMNS)


def suggest_tag_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Infer each analysed tag's metric from its readings and list it beside the catalog's, to help fix mislabelled tags."""
    tag_features = recognition.extract_tag_features(
        analysed_readings(spark, data_dir, settings), settings.zone
    )
    return recognition.suggest_metrics(
        tag_features, listed_metrics(read_table(spark, data_dir, "device_tags"))
    )
