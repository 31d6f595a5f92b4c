"""Check quantiles, sketches, clusters and fits that have no SQL equivalent against brute-force results."""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row

from tagrhythm.operators import quantiles
from tagrhythm.queries import feed
from tagrhythm.schemas import DEVICE_KEYS, SERIES_KEYS
from tagrhythm.sources.scratch import materialize
from tests.compare import SqlResults, run_queries
from tests.fleet import (
    HOUR,
    Fleet,
    frame,
    fit_least_squares,
    make_edge_case_fleet,
    generate_office_load,
)

QUERIES_WITHOUT_SQL = [
    "device_joint_risk",
    "polynomial_temperature_fit",
    "cluster_daily_shapes",
    "approx_reading_thresholds",
    "approx_metric_quantiles",
    "approx_daily_coverage",
]


@pytest.fixture(scope="module", params=["odd", "typical"])
def folder(request, spark, tmp_path_factory, tiny_data_dir):
    return (
        make_edge_case_fleet().write(tmp_path_factory.mktemp("odd"))
        if request.param == "odd"
        else tiny_data_dir
    )


@pytest.fixture(scope="module")
def exact(folder):
    results = SqlResults(folder)
    return lambda name: results[name].to_pandas()


@pytest.fixture(scope="module")
def result(spark, folder):
    results = run_queries(spark, folder, QUERIES_WITHOUT_SQL)
    return lambda name: results[name].result()


def match_results_to_groups(
    result_table, reference_df: pd.DataFrame, keys
) -> list[tuple]:
    """Pair each result row with its group in ``reference_df``, asserting that both sides have the same keys."""
    groups = dict(iter(reference_df.groupby(list(keys))))
    result_rows = [Row(**row) for row in result_table.to_pylist()]
    assert result_rows and sorted(
        tuple(row[key] for key in keys) for row in result_rows
    ) == sorted(groups)
    return [(row, groups[tuple(row[key] for key in keys)]) for row in result_rows]


def assert_near_quantile(estimate: float, values: pd.Series, quantile: float) -> None:
    sorted_values, n = np.sort(values), len(values)
    lower_rank = math.floor((quantile - 0.002) * n) - 1
    upper_rank = math.ceil((quantile + 0.002) * n)
    assert (
        sorted_values[max(lower_rank, 0)] - 1e-8
        <= estimate
        <= sorted_values[min(upper_rank, n - 1)] + 1e-8
    )


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(0)
    groups = [
        [5.0],
        [1.0, 2.0],
        [3.0] * 900,
        rng.integers(4, size=2_001),
        rng.standard_cauchy(60_000),
    ]
    probabilities = {
        "least": 0.0,
        "third_quartile": 0.75,
        "ninth_decile": 0.9,
        "greatest": 1.0,
    }
    df = frame(
        spark,
        [(g, float(x)) for g, xs in enumerate(groups) for x in xs],
        "g int, x double",
    ).repartition(5)
    bounds = materialize(
        quantiles.find_quantile_bounds(df, ["g"], "x", probabilities), "brackets"
    )
    actual = (
        quantiles.exact_quantiles(df.join(bounds, "g"), ["g"], "x", probabilities)
        .orderBy("g")
        .drop("g")
        .collect()
    )
    np.testing.assert_allclose(
        actual,
        [np.quantile(xs, list(probabilities.values())) for xs in groups],
        rtol=1e-12,
    )


def test_approx_reading_thresholds(result, exact):
    for row, readings in match_results_to_groups(
        result("approx_reading_thresholds"), exact("reading_risk_index"), SERIES_KEYS
    ):
        assert row.n_rows == len(readings)
        assert_near_quantile(row.threshold1, readings.residual, 0.75)
        assert_near_quantile(row.threshold2, readings.residual, 0.9)


def test_approx_metric_quantiles(result, exact):
    df = exact("usable_readings").merge(
        exact("analysed_catalog")[["tag_id", "metric"]].drop_duplicates()
    )
    ranges = result("approx_metric_quantiles")
    for row, readings in match_results_to_groups(
        ranges, df.assign(hour=df.ts.dt.hour), ["metric", "hour"]
    ):
        assert row.n_readings == len(readings)
        for name, quantile in feed.NORMAL_RANGE_QUANTILES.items():
            assert_near_quantile(row[name], readings.value, quantile)


def test_approx_daily_coverage(result, exact):
    df = exact("usable_readings")
    coverage = result("approx_daily_coverage")
    for row, readings in match_results_to_groups(
        coverage, df.assign(local_date=df.ts.dt.date), ["local_date"]
    ):
        assert row.n_readings == len(readings)
        assert row.n_tags == pytest.approx(readings.tag_id.nunique(), rel=0.03)
        assert row.n_slots == pytest.approx(
            len(readings[["tag_id", "slot_s"]].drop_duplicates()), rel=0.03
        )


def test_joint_risk_is_mahalanobis_distance_of_device_errors(result, exact):
    actual_by_device = dict(
        iter(
            result("device_joint_risk")
            .to_pandas()
            .sort_values("ts")
            .groupby(list(DEVICE_KEYS))
        )
    )
    assert actual_by_device
    for device, device_df in exact("series_errors").groupby(list(DEVICE_KEYS)):
        errors = (
            device_df.pivot(index="ts", columns="tag_id", values="miss")
            .dropna()
            .sort_index()
        )
        errors = errors.loc[:, errors.std(ddof=0) > 1e-8]
        if len(errors) > 100 and errors.shape[1] > 1:
            z_scores = ((errors - errors.mean()) / errors.std(ddof=0)).to_numpy()
            distances = np.sqrt(
                (
                    z_scores
                    @ np.linalg.pinv(errors.corr(), 1e-10, hermitian=True)
                    * z_scores
                ).sum(axis=1)
            )
            actual = actual_by_device.pop(device)
            assert actual.ts.tolist() == errors.index.tolist() and set(
                actual.n_series
            ) == {errors.shape[1]}
            assert actual.distance.to_numpy() == pytest.approx(distances, abs=1e-6)
            assert (
                actual.risk_index.tolist()
                == (np.quantile(distances, [[0.75], [0.9]]) - distances < 1e-8)
                .sum(0)
                .tolist()
            )
    assert not actual_by_device


def test_temperature_fit_r2_matches_least_squares(result, exact):
    df = (
        exact("polynomial_features")
        .groupby(list(DEVICE_KEYS))
        .filter(lambda device_df: len(device_df) > 100)
    )
    best_terms = (
        exact("best_polynomial_terms").groupby(list(DEVICE_KEYS)).term.agg(list)
    )
    for row, device_df in match_results_to_groups(
        result("polynomial_temperature_fit"), df, DEVICE_KEYS
    ):
        for r2, terms in (
            (row.r2_polynomial, best_terms[row[: len(DEVICE_KEYS)]]),
            (row.r2_linear, [1, 2]),
        ):
            x = device_df[[f"p{term}" for term in terms]].to_numpy()
            y = device_df.label.to_numpy()
            x = x / x.std(axis=0)
            intercept, weights = fit_least_squares(x, y)
            assert r2 == pytest.approx(
                1 - (y - intercept - x @ weights).var() / y.var(), abs=1e-6
            )


def test_daily_shapes_are_assigned_to_nearest_centroid(result, exact):
    df = exact("usable_readings")
    means = df.pivot_table("value", "tag_id", df.ts.dt.hour).dropna()
    means = means[means.std(axis=1, ddof=0) > 1e-8]
    shapes = means.sub(means.mean(axis=1), axis=0).div(
        means.std(axis=1, ddof=0), axis=0
    )
    actual = result("cluster_daily_shapes").to_pandas().set_index("tag_id").sort_index()
    assert list(actual.index) == list(shapes.index)
    assert set(actual.cluster) == set(range(min(feed.N_SHAPE_CLUSTERS, len(shapes))))
    centroids = shapes.groupby(actual.cluster).mean().to_numpy()
    distances = np.linalg.norm(shapes.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(actual.distance, distances.min(axis=1), atol=1e-6)


def test_shape_clustering_is_invariant_to_scale_and_offset(spark, tmp_path):
    profile = generate_office_load(24, step=HOUR)
    series = [
        profile,
        [3 * value + 100 for value in profile],
        profile[12:] + profile[:12],
        [7.0] * 24,
        profile[:23],
    ]
    fleet = Fleet()
    for tag_id, values in enumerate(series):
        fleet.report(tag_id, values, step=HOUR)
    clusters = dict(
        feed.cluster_daily_shapes(spark, fleet.write(tmp_path))
        .select("tag_id", "cluster")
        .collect()
    )
    assert set(clusters) == {0, 1, 2} and clusters[0] == clusters[1] != clusters[2]
