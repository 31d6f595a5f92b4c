"""Polynomial expansion and feature selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagrhythm.config import DEFAULTS, Settings
from tagrhythm.operators.features import select_best_indicators
from tagrhythm.plans import transformers
from tagrhythm.plans.preparation import with_timestamp
from tagrhythm.queries.common import prepare
from tagrhythm.schemas import DEVICE_KEYS, SIGNAL_KEYS


def best_calendar_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the top five calendar indicators for each series by univariate feature selection."""
    prepared = prepare(spark, data_dir, settings)
    return prepared.restore_tag_ids(
        select_best_indicators(prepared.gated_rows(), SIGNAL_KEYS)
    )


def polynomial_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Expand load rate and ambient temperature into polynomial terms up to degree 5, labelled with winding temperature."""
    thermal_df = transformers.thermal_rows(prepare(spark, data_dir, settings))
    terms = (term.alias(name) for name, term in transformers.thermal_terms().items())
    return with_timestamp(
        thermal_df.select(
            *DEVICE_KEYS, "wall_s", col(transformers.LABEL).alias("label"), *terms
        )
    )


def best_polynomial_terms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the top five polynomial terms for each transformer's winding temperature by univariate feature selection."""
    return transformers.select_best_terms(
        transformers.thermal_rows(prepare(spark, data_dir, settings))
    )


def polynomial_temperature_fit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each transformer's winding temperature fit on its best polynomial terms with a linear baseline."""
    return transformers.compare_fits(prepare(spark, data_dir, settings))
