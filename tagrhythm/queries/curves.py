"""Risk curves and per-reading risk of the regular tags."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tagrhythm.config import DEFAULTS, Settings
from tagrhythm.functions.clock import QUARTER_HOUR_S
from tagrhythm.operators.curves import DAILY, THRESHOLD_COLUMNS, WEEKLY, preview_curves
from tagrhythm.operators.quantiles import approx_quantiles
from tagrhythm.plans.preparation import series_rows
from tagrhythm.queries.common import analyse
from tagrhythm.schemas import SIGNAL_KEYS


def daily_risk_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each regular series' daily curve: actual and fitted means, residual, thresholds and risk index."""
    return analyse(spark, data_dir, settings).risk_curve(DAILY)


def weekly_risk_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each regular series' weekly curve, with risk thresholds computed over the whole week."""
    return analyse(spark, data_dir, settings).risk_curve(WEEKLY)


def first_tag_risk_curves(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily and weekly curves, applying the thresholds of each device's lowest regular tag id to all its tags."""
    return analyse(
        spark, data_dir, replace(settings, threshold_scope="first_tag")
    ).risk_curves()


def quarter_hour_risk_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily curves on a fixed 15-minute grid, which aligns high-frequency or unsynchronised sensors."""
    return daily_risk_curve(spark, data_dir, replace(settings, grid_s=QUARTER_HOUR_S))


def curve_preview(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first five rows of each device's daily and weekly curves, for spot-checking a run."""
    return preview_curves(analyse(spark, data_dir, settings).risk_curves())


def reading_risk_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the residual and risk index at every timestamp of each regular series, without aggregating into slots."""
    analysis = analyse(spark, data_dir, settings)
    risks = analysis.reading_risks(analysis.regular_models, by_series=True)
    return series_rows(
        risks, "value", "fitted", "residual", *THRESHOLD_COLUMNS, "risk_index"
    )


def approx_reading_thresholds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Approximate the thresholds of ``reading_risk_index`` in a single pass, with a rank error of at most 0.1%."""
    analysis = analyse(spark, data_dir, settings)
    predictions = analysis.predictions(analysis.regular_models)
    probabilities = dict(zip(THRESHOLD_COLUMNS, settings.quantiles))
    return analysis.prepared.restore_tag_ids(
        approx_quantiles(predictions, SIGNAL_KEYS, "residual", probabilities)
    )
