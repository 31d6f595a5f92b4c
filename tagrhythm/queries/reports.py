"""End-user reports derived from the risk curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagrhythm.config import DEFAULTS, Settings
from tagrhythm.plans import interplay, reports
from tagrhythm.queries.common import analyse
from tagrhythm.schemas import SIGNAL_KEYS


def risk_thresholds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each curve's two thresholds and its slot count per risk band."""
    return reports.threshold_summary(analyse(spark, data_dir, settings))


def risk_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up weekly risk by tag, device and building."""
    return reports.rollup_weekly_risk(analyse(spark, data_dir, settings))


def riskiest_tags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each job's top five series by relative deviation of their typical day from the model."""
    return reports.riskiest_series(analyse(spark, data_dir, settings), 5).drop(
        *SIGNAL_KEYS
    )


def riskiest_tag_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the daily actual and fitted values of each job's riskiest series."""
    return reports.riskiest_history(analyse(spark, data_dir, settings))


def anomalous_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find dates on which more than a third of a device's rows exceeded their thresholds."""
    return reports.anomalous_days(analyse(spark, data_dir, settings))


def high_risk_periods(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge adjacent high-risk slots of each typical week into periods to inspect."""
    return reports.high_risk_periods(analyse(spark, data_dir, settings))


def confirmed_risk_slots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test whether each daily slot deviates consistently from the model or its risk index could be due to chance."""
    return reports.confirmed_slots(analyse(spark, data_dir, settings))


def building_risk_heatmap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return an hour-of-week heatmap showing when many of a building's tags are at high risk simultaneously."""
    return reports.heatmap(analyse(spark, data_dir, settings))


def risk_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the daily slots whose risk index changed since the building's previous trigger date."""
    return reports.risk_changes(analyse(spark, data_dir, settings))


def regularity_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the tags that became, remained or stopped being regular since the previous trigger date."""
    return reports.regularity_changes(analyse(spark, data_dir, settings))


def tags_straying_together(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each regular series, return the top three series on the job's other devices by error correlation."""
    return interplay.top_error_correlations(analyse(spark, data_dir, settings))


def device_joint_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a multivariate anomaly score per timestamp from the errors of each device's regular series."""
    return interplay.joint_risk(analyse(spark, data_dir, settings))
