"""Queries for each data preparation step, from the job list to the model input rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from tagrhythm.config import DEFAULTS, TRANSFORMER_METRICS, Settings
from tagrhythm.functions.clock import calendar_parts, time_slot, weekday_parts
from tagrhythm.functions.indicators import indicator_name, one_hot_calendar
from tagrhythm.functions.names import normalize_metric_name, strip_name_codes
from tagrhythm.operators import jobs
from tagrhythm.operators.alignment import melt_metrics
from tagrhythm.plans.preparation import series_rows, with_timestamp
from tagrhythm.queries.common import analyse, prepare, create_scratch_store
from tagrhythm.schemas import DEVICE_KEYS, SERIES_KEYS
from tagrhythm.sources.inputs import read_table

log = logging.getLogger(__name__)


def job_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the accepted jobs with their windows in epoch seconds, and report rejected entries."""
    entries = read_table(spark, data_dir, "curve_jobs")
    rejected_table = create_scratch_store(spark).rejected_entries
    rejected_table.replace(jobs.rejected_entries(entries))
    for reason, count in rejected_table.read().groupBy("reason").count().collect():
        log.warning(
            "%d job entries are %s; they are listed in %s",
            count,
            reason,
            rejected_table.location,
        )
    return jobs.job_windows(entries, settings.zone)


def metric_names(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each distinct tag name with its code-stripped form and normalized metric name."""
    name = col("tag_name")
    names = read_table(spark, data_dir, "device_tags").select(name).dropna().distinct()
    return names.withColumns(
        {"stripped": strip_name_codes(name), "metric": normalize_metric_name(name)}
    )


def job_tags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the analysed tags of each job's customer, with their devices and metrics."""
    return prepare(spark, data_dir, settings).job_tags.select(
        *SERIES_KEYS, "metric", "customer_id"
    )


def job_readings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each job's valid readings with device, metric and local time, without deduplicating."""
    return series_rows(prepare(spark, data_dir, settings).job_readings(), "value")


def aligned_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Align each device's metrics to all of its timestamps, averaging duplicates and filling gaps."""
    aligned_df = prepare(spark, data_dir, settings).aligned()
    return with_timestamp(
        aligned_df.select(*DEVICE_KEYS, "metric", "wall_s", "value", "n_readings")
    )


def masked_observations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each tag's aligned values, with power-quality metrics masked under light load."""
    return series_rows(prepare(spark, data_dir, settings).masked(), "value")


def device_gate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check which devices have enough data to be modelled."""
    return prepare(spark, data_dir, settings).device_gate()


def device_metrics_wide(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot to one row per device and timestamp, with an aligned and masked column per transformer metric."""
    return with_timestamp(prepare(spark, data_dir, settings).wide(TRANSFORMER_METRICS))


def device_metrics_long(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Unpivot the wide device table to long format, preserving nulls."""
    return melt_metrics(
        device_metrics_wide(spark, data_dir, settings), [*DEVICE_KEYS, "ts"]
    )


def model_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the complete rows of each modelled series, with a reproducible train/test split."""
    return series_rows(
        analyse(spark, data_dir, settings).rows(by_series=True), "value", "is_train"
    )


def calendar_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each model row's label, calendar features and ``active`` indicator names."""
    df = prepare(spark, data_dir, settings).gated_rows(by_series=True)
    wall_s = col("wall_s")
    active = concat_ws(",", *map(indicator_name, one_hot_calendar()))
    features = {"label": col("value")} | calendar_parts(wall_s) | weekday_parts(wall_s)
    features |= {"slot": time_slot(wall_s), "active": active}
    return series_rows(df, *(feature.alias(name) for name, feature in features.items()))
