"""Polynomial regression of a power transformer's winding temperature on load and ambient temperature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, count, get, sort_array, zeroifnull

from tagrhythm.config import TRANSFORMER_METRICS
from tagrhythm.functions.numeric import snap_to_zero
from tagrhythm.operators.features import (
    assemble_features,
    linear_fit,
    polynomial_terms,
    select_k_best,
)
from tagrhythm.operators.lookup import Lookup, week_salt
from tagrhythm.operators.tables import drop_incomplete
from tagrhythm.plans.preparation import Preparation
from tagrhythm.schemas import DEVICE_KEYS
from tagrhythm.sources.scratch import materialize

LABEL = "winding_temp"
PREDICTORS = ("load_rate", "ambient_temp")
DEGREE = 5
N_TERMS = 5


def thermal_terms() -> dict[str, Column]:
    """Return the polynomial terms of load rate and ambient temperature."""
    return polynomial_terms(PREDICTORS, DEGREE)


def thermal_rows(prepared: Preparation) -> DataFrame:
    """Return the complete aligned rows of devices that measure the label and both predictors."""
    metrics = {name: TRANSFORMER_METRICS[name] for name in (*PREDICTORS, LABEL)}
    return drop_incomplete(prepared.wide(metrics, only_complete=True))


def _assemble_thermal_features(df: DataFrame) -> DataFrame:
    return assemble_features(df, df.columns, LABEL, list(thermal_terms().values()))


def select_best_terms(df: DataFrame) -> DataFrame:
    """Select each device's best polynomial terms by univariate feature selection."""
    return select_k_best(_assemble_thermal_features(df), DEVICE_KEYS, N_TERMS)


def compare_fits(prepared: Preparation) -> DataFrame:
    """Compare the R² of a fit on the selected terms with a linear baseline, for each device with enough rows."""
    thermal_df = materialize(thermal_rows(prepared), "thermal")
    best_terms = (
        select_best_terms(thermal_df)
        .groupBy(*DEVICE_KEYS)
        .agg(sort_array(collect_list("term")).alias("terms"))
    )
    with_terms = Lookup.measured(materialize(best_terms, "terms")).attach(
        thermal_df, DEVICE_KEYS, week_salt()
    )
    # Devices with fewer than N_TERMS terms are padded with constant columns, which the fit ignores.
    selected_features = [
        zeroifnull(get("features", get("terms", i))) for i in range(N_TERMS)
    ]
    feature_sets = {
        "r2_polynomial": selected_features,
        "r2_linear": [col(predictor) for predictor in PREDICTORS],
    }
    scores = (
        snap_to_zero(linear_fit(terms, col("label"))["r2"]).alias(name)
        for name, terms in feature_sets.items()
    )
    device_scores = (
        _assemble_thermal_features(with_terms)
        .groupBy(*DEVICE_KEYS)
        .agg(count("*").alias("n_rows"), *scores)
    )
    return device_scores.where(col("n_rows") > prepared.settings.min_device_rows)
