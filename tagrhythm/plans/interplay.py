"""Multivariate analysis of regular series' errors: correlation across devices and joint risk within a device."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, size, sort_array, struct

from tagrhythm.functions.numeric import snap_to_zero
from tagrhythm.operators import covariance, curves, quantiles
from tagrhythm.operators.lookup import Lookup, week_salt
from tagrhythm.operators.partners import find_top_correlated
from tagrhythm.plans.analysis import Analysis
from tagrhythm.plans.preparation import with_timestamp
from tagrhythm.schemas import DEVICE_KEYS, SIGNAL_KEYS
from tagrhythm.sources.scratch import materialize


def _regular_series(analysis: Analysis) -> Lookup:
    return analysis.prepared.index.series.joined(
        analysis.regular_models.table.select(*SIGNAL_KEYS), SIGNAL_KEYS
    )


def top_error_correlations(
    analysis: Analysis, k: int = 3, more_than: int = 100
) -> DataFrame:
    """For each regular series, return the top ``k`` other tags on its job's other devices by absolute error correlation.

    Each pair is compared on the timestamps at which both were measured; their count must exceed ``more_than``.
    """
    return find_top_correlated(
        analysis.errors(by_series=True),
        _regular_series(analysis),
        "error",
        k,
        more_than,
    )


def joint_risk(analysis: Analysis, more_than: int = 100) -> DataFrame:
    """Compute the Mahalanobis ``distance`` of the regular series' errors and its ``risk_index`` per device and timestamp.

    Only timestamps at which all of a device's regular series were measured are used. Their count must exceed
    ``more_than``, and the device needs at least two series with non-constant errors.
    """

    def join_device_stats(
        device_stats: DataFrame, df: DataFrame, label: str
    ) -> DataFrame:
        return Lookup.measured(materialize(device_stats, label)).attach(
            df, DEVICE_KEYS, week_salt()
        )

    series_counts = _regular_series(analysis).narrowed(
        lambda df: df.groupBy(*DEVICE_KEYS).count().where("count > 1")
    )
    error_vector = sort_array(collect_list(struct("tag_id", "error")))["error"]
    errors = series_counts.attach(
        analysis.errors(by_series=True), DEVICE_KEYS, week_salt()
    )
    grouped_errors = errors.groupBy(*DEVICE_KEYS, "wall_s", "count").agg(
        error_vector.alias("vector")
    )
    vectors = materialize(
        grouped_errors.where(size("vector") == col("count")).drop("count"), "errors"
    )

    whitening = covariance.fit_whitening(vectors, DEVICE_KEYS).where(
        (col("n_rows") > more_than) & (col("n_varying") > 1)
    )
    distance_cols = col("n_varying").alias("n_series"), snap_to_zero(
        covariance.mahalanobis_length()
    ).alias("residual")
    distances = materialize(
        join_device_stats(whitening, vectors, "shapes").select(
            *DEVICE_KEYS, "wall_s", *distance_cols
        ),
        "distances",
    )

    probabilities = dict(zip(curves.THRESHOLD_COLUMNS, analysis.settings.quantiles))
    with_bounds = join_device_stats(
        quantiles.find_quantile_bounds(
            distances, DEVICE_KEYS, "residual", probabilities
        ),
        distances,
        "brackets",
    )
    with_thresholds = join_device_stats(
        quantiles.exact_quantiles(with_bounds, DEVICE_KEYS, "residual", probabilities),
        distances,
        "thresholds",
    )
    risks = curves.with_risk_index(with_thresholds).withColumnRenamed(
        "residual", "distance"
    )
    return with_timestamp(
        risks.select(*DEVICE_KEYS, "wall_s", "n_series", "distance", "risk_index")
    )
