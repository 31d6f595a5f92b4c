"""Check the linear models against NumPy fits on dense design matrices."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from tagrhythm.functions.indicators import INDICATORS, MAX_ACTIVE_INDICATORS
from tagrhythm.operators import features, regression, robust
from tagrhythm.operators.lookup import Lookup
from tagrhythm.operators.moments import WEEKEND_INDEX, Moments, total
from tagrhythm.operators.robust import DELTA_PER_RMS, fit_robust_models
from tests.fleet import (
    DAY,
    HOUR,
    build_design_matrix,
    frame,
    fit_least_squares,
    make_time_series_df,
    collect_sorted_tuples,
    to_wall_seconds,
)

KEYS = ["series"]
START = to_wall_seconds("2023-02-01")


def random_series(
    seed: int, n_rows: int, span_s: int, step_s: int, level: float = 50.0
):
    rng = np.random.default_rng(seed)
    times = START + rng.integers(span_s // step_s, size=n_rows) * step_s
    return times, level + 10 * np.sin(times * 2 * np.pi / DAY) + rng.normal(size=n_rows)


SERIES = {
    1: random_series(1, 3_000, 430 * DAY, 900),
    2: random_series(2, 2_000, 430 * DAY, 1),
    3: random_series(3, 40, 3 * DAY, 900),
    4: random_series(4, 2, DAY, HOUR),
    5: random_series(5, 500, 20 * DAY, 900, level=1e9),
}


def rows_of(spark, series):
    rows = [
        (key, int(t), float(v))
        for key, (times, values) in series.items()
        for t, v in zip(times, values)
    ]
    return make_time_series_df(spark, rows)


def dense_weights(model) -> np.ndarray:
    return np.array([weight or 0.0 for weight in model.weights])


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_linear_fit_matches_minimum_norm_least_squares(spark, n_partitions):
    models = regression.fit_linear_by_group(
        rows_of(spark, SERIES).repartition(n_partitions), KEYS
    ).collect()
    assert sorted(model.series for model in models) == list(SERIES)
    for model in models:
        times, values = SERIES[model.series]
        intercept, weights = fit_least_squares(build_design_matrix(times), values)
        errors = values - intercept - build_design_matrix(times) @ weights
        assert dense_weights(model) == pytest.approx(weights, abs=1e-6)
        assert (model.n_train, model.intercept) == (
            len(values),
            pytest.approx(intercept, rel=1e-9),
        )
        assert model.r2_train == pytest.approx(
            1 - errors.var() / values.var(), abs=1e-7
        )


def test_cycle_share_is_incremental_r2_over_shorter_cycles(spark):
    prefixes_by_cycle = {
        "daily": ("hour", "minute"),
        "weekly": ("weekday", "workday"),
        "monthly": ["day"],
        "yearly": ["month"],
    }
    single_row_series = {6: ([START], [1.0])}
    shares = {
        row.series: row
        for row in regression.cycle_shares(
            rows_of(spark, SERIES | single_row_series), KEYS
        ).collect()
    }
    assert set(shares[6][1:]) == {None} and shares[1].daily > 0.9
    for key, (times, values) in SERIES.items():
        prefixes, cumulative_r2 = (), 0
        for cycle, cycle_prefixes in prefixes_by_cycle.items():
            prefixes, cumulative_r2 = (
                *prefixes,
                *cycle_prefixes,
            ), cumulative_r2 + shares[key][cycle]
            x = build_design_matrix(times)[
                :, [name.startswith(prefixes) for name in INDICATORS]
            ]
            intercept, weights = fit_least_squares(x, values)
            expected_r2 = 1 - (values - intercept - x @ weights).var() / values.var()
            assert cumulative_r2 == pytest.approx(expected_r2, abs=1e-6)


def test_workday_pattern_has_only_weekly_seasonality_and_constant_has_none(spark):
    times = to_wall_seconds("2024-01-01") + HOUR * np.arange(28 * 24)
    series = {
        1: (times, np.where(np.arange(28 * 24) // 24 % 7 < 5, 50, 10)),
        2: (times, np.full(28 * 24, 7)),
    }
    shares = collect_sorted_tuples(
        regression.cycle_shares(rows_of(spark, series), KEYS),
        *KEYS,
        "daily",
        "weekly",
        "monthly",
        "yearly",
    )
    assert shares == [pytest.approx((1, 0, 1, 0, 0)), (2, 0, 0, 0, 0)]


def test_unseen_category_does_not_contribute_to_prediction(spark):
    train_df = make_time_series_df(
        spark, [(1, START, 10.0)] * 3 + [(1, START + HOUR, 20.0)]
    )
    models = regression.fit_linear_by_group(train_df, KEYS)
    terms = dict(
        collect_sorted_tuples(regression.model_terms(models, KEYS), "term", "weight")
    )
    constant_terms = dict.fromkeys(
        ["workday", "month_2", "day_1", "minute_0", "weekday_2"], 0
    )
    assert terms == pytest.approx(
        {"intercept": 15, "hour_0": -5, "hour_1": 5} | constant_terms
    )
    unseen_df = make_time_series_df(
        spark, [(1, START + 2 * HOUR, 0.0), (2, START, 0.0)]
    )
    assert collect_sorted_tuples(
        regression.predict_by_group(unseen_df, Lookup(models), KEYS), "fitted"
    ) == [(pytest.approx(15),)]


def test_select_regular_keeps_constant_series_and_drops_single_row_series(spark):
    df = make_time_series_df(
        spark,
        [
            (1, START, 7.0),
            (2, START, 0.1),
            (2, START + HOUR, 0.1),
            (2, START + DAY, 0.1),
        ],
    )
    models = regression.fit_linear_by_group(df, KEYS)
    assert collect_sorted_tuples(models, "series", "r2_train") == [(1, None), (2, 1)]
    assert collect_sorted_tuples(regression.select_regular(models, 0.5), "series") == [
        (2,)
    ]


def test_select_regular_excludes_r2_at_threshold(spark):
    scores = frame(spark, [(0.5,), (0.5 + 1e-10,), (0.51,), (None,)], "r2_train double")
    assert collect_sorted_tuples(regression.select_regular(scores, 0.5)) == [(0.51,)]


def test_r2_score_is_not_squared_correlation(spark):
    groups = {
        "offset": [(1, 2), (2, 3), (3, 4)],
        "exact": [(5, 5)] * 2,
        "missed": [(5, 5), (5, 6)],
        "lone": [(1, 1)],
    }
    df = frame(
        spark,
        [(name, *pair) for name, pairs in groups.items() for pair in pairs],
        "g string, y int, f int",
    )
    scores = df.groupBy("g").agg(regression.r2_score(col("y"), col("f")))
    assert dict(collect_sorted_tuples(scores)) == {
        "offset": -0.5,
        "exact": 1,
        "missed": 0,
        "lone": None,
    }


@settings(deadline=None, max_examples=50, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 400 * DAY), st.floats(-1e6, 1e6), st.integers(0, 3)),
        min_size=1,
        max_size=40,
    )
)
def test_merged_moments_are_independent_of_partitioning(rows):
    times, values, partition_ids = map(np.array, zip(*rows))
    active_indices = np.array(
        [
            [WEEKEND_INDEX, *np.flatnonzero(row)][-MAX_ACTIVE_INDICATORS:]
            for row in build_design_matrix(times)
        ]
    ).T
    expected_moments = Moments.of(active_indices, values)
    partials = (
        Moments.of(active_indices[:, partition_ids == i], values[partition_ids == i])
        for i in set(partition_ids)
    )
    merged = total(Moments.from_record(partial.as_record()) for partial in partials)
    for name, expected in vars(expected_moments).items():
        np.testing.assert_allclose(
            getattr(merged, name), expected, rtol=1e-9, atol=1e-6, err_msg=name
        )


def huber_loss(errors: np.ndarray, delta: float) -> float:
    return np.where(
        np.abs(errors) <= delta, errors**2 / 2, delta * (np.abs(errors) - delta / 2)
    ).mean()


def minimize_huber_loss(x: np.ndarray, errors: np.ndarray, delta: float) -> float:
    """Return the minimum Huber loss using iteratively reweighted least squares, which is slow but reliable."""
    x = np.column_stack([np.ones(len(x)), x[:, x.any(axis=0)]])
    for _ in range(100):
        sqrt_weights = np.sqrt(delta / np.maximum(np.abs(errors), delta))
        errors = (
            errors
            - x
            @ np.linalg.lstsq(
                x * sqrt_weights[:, None], errors * sqrt_weights, rcond=1e-9
            )[0]
        )
    return huber_loss(errors, delta)


@pytest.mark.parametrize(
    "max_rows_in_task", [1_000, 100], ids=["in one task", "across tasks"]
)
def test_robust_fit_minimizes_huber_loss(spark, max_rows_in_task):
    series = {
        1: random_series(1, 400, 9 * DAY, 900),
        2: random_series(2, 90, DAY, HOUR),
    }
    for _, values in series.values():
        values[::23] = 999.0
    series[3] = series[1][0], np.full(400, 630.0)
    df = rows_of(spark, series)
    models = Lookup(regression.fit_linear_by_group(df, KEYS), len(series)).stored(
        "models"
    )
    predictions = regression.predict_by_group(df, models, KEYS)
    robust_df = fit_robust_models(predictions, models.table, KEYS, max_rows_in_task)
    robust_models = {model.series: model for model in robust_df.collect()}

    assert (
        robust_models[3].delta,
        robust_models[3].start_loss,
        robust_models[3].final_loss,
    ) == (0, 0, 0)
    for key in (1, 2):
        model, x, values = (
            robust_models[key],
            build_design_matrix(series[key][0]),
            series[key][1],
        )
        intercept, weights = fit_least_squares(x, values)
        ols_errors = values - intercept - x @ weights
        assert model.delta == pytest.approx(
            DELTA_PER_RMS * np.sqrt(np.mean(ols_errors**2))
        )
        assert model.start_loss == pytest.approx(huber_loss(ols_errors, model.delta))
        assert model.final_loss == pytest.approx(
            minimize_huber_loss(x, ols_errors, model.delta), rel=1e-7
        )
        robust_errors = values - model.intercept - x @ dense_weights(model)
        assert huber_loss(robust_errors, model.delta) == pytest.approx(model.final_loss)


def test_robust_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(robust, "_MAX_STEPS", 1)
    df = rows_of(spark, {1: SERIES[1]}).coalesce(1)
    models = regression.fit_linear_by_group(df, KEYS)
    with pytest.raises(PythonException, match="has not converged"):
        fit_robust_models(
            regression.predict_by_group(df, Lookup(models), KEYS), models, KEYS
        ).collect()


def test_polynomial_terms_are_ordered_by_degree_and_include_constant(spark):
    terms = frame(spark, [(2, 3)], "x double, y double").select(
        *features.polynomial_terms(["x", "y"]).values()
    )
    assert list(terms.first()) == [
        1,
        2,
        3,
        4,
        6,
        9,
        8,
        12,
        18,
        27,
        16,
        24,
        36,
        54,
        81,
        32,
        48,
        72,
        108,
        162,
        243,
    ]


def test_select_k_best_preserves_order_and_prefers_later_feature_on_tie(spark):
    rng = np.random.default_rng(0)
    label = rng.normal(size=200)
    weak, strong = (label + noise * rng.normal(size=200) for noise in (2.0, 0.1))
    columns = np.column_stack(
        [label, np.ones(200), weak, 3 * weak, rng.normal(size=200), strong]
    )
    df = frame(
        spark,
        columns.tolist(),
        "y double, a double, b double, c double, d double, e double",
    )
    assembled = features.assemble_features(
        df.withColumn("g", lit(1)), ["g"], "y", list(map(col, "abcde"))
    )
    expected = [
        pytest.approx(np.corrcoef(feature, label)[0, 1] ** 2)
        for feature in (weak, strong)
    ]
    assert collect_sorted_tuples(features.select_k_best(assembled, ["g"], 2)) == [
        (1, 2, 1, expected[0]),
        (1, 4, 2, expected[1]),
    ]


def test_linear_fit_handles_scaled_constant_and_collinear_features(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 2))
    y = 4 + x @ [2, -1] + rng.normal(size=300)
    intercept, weights = fit_least_squares(x, y)
    df = frame(spark, np.column_stack([x, y]).tolist(), "a double, b double, y double")
    terms = [col("a") * 1e12, col("b"), col("b") * 2, lit(5.0)]
    (fit,) = df.agg(features.linear_fit(terms, col("y"))).first()
    assert fit.r2 == pytest.approx(1 - (y - intercept - x @ weights).var() / y.var())
    assert (fit.intercept, fit.weights[0] * 1e12, fit.weights[3]) == pytest.approx(
        (intercept, weights[0], 0)
    )
