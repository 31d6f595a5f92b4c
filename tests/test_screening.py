"""Test spike detection, discords, sign tests, correlations and metric suggestions against examples and NumPy."""

from __future__ import annotations

import datetime
import math
import tracemalloc

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col

from tagrhythm.operators import discords, partners
from tagrhythm.operators.lookup import Lookup, hash_salt
from tagrhythm.operators.recognition import extract_tag_features, suggest_metrics
from tagrhythm.operators.significance import sign_test, with_significance
from tagrhythm.operators.spikes import flag_spikes
from tagrhythm.plans import cleaning
from tagrhythm.queries.diagnostics import suggest_tag_metrics
from tagrhythm.schemas import INPUT_SCHEMAS, SERIES_KEYS, SERIES_SCHEMA
from tagrhythm.sources.stores import Store
from tests.compare import SqlResults, disable_broadcast_joins
from tests.fleet import DAY, HOUR, frame, generate_office_load, collect_sorted_tuples


def readings(spark, rows):
    return frame(spark, rows, INPUT_SCHEMAS["readings"])


@pytest.mark.parametrize("reach", [0, 3, 12])
def test_rolling_windows_span_dense_sparse_and_empty_weeks(spark, reach):
    rng = np.random.default_rng(reach)
    steps = np.repeat(
        rng.choice([600, 5 * HOUR, DAY, 20 * DAY], 30), rng.integers(1, 70, 30)
    )
    times = np.cumsum(steps) - 400 * DAY
    values = rng.standard_cauchy(len(steps)).round()
    flagged_df = flag_spikes(
        readings(spark, [(1, *point, 0) for point in zip(times, values)]), reach
    )
    expected = []
    for i, value in enumerate(values):
        window = values[max(i - reach, 0) : i + reach + 1]
        median = np.median(window)
        spread = np.median(np.abs(window - np.median(window)))
        expected.append(
            (1, times[i], value, median, spread, abs(value - median) > 10 * spread)
        )
    assert collect_sorted_tuples(flagged_df) == expected


def test_spike_flags_for_multi_chunk_week_are_computed_once(spark):
    values = np.arange(300_000) ** 2 % 1_009
    flagged_df = flag_spikes(
        spark.range(len(values)).selectExpr(
            "1L tag_id", "id epoch_s", "double(id * id % 1009) value"
        )
    )
    assert "Exchange" not in flagged_df._jdf.queryExecution().executedPlan().toString()
    windows = np.lib.stride_tricks.sliding_window_view(values, 25)
    median = np.median(windows, axis=1)
    interior_rows = flagged_df.toArrow().sort_by("epoch_s")[12:-12]
    np.testing.assert_array_equal(interior_rows["median"], median)
    np.testing.assert_array_equal(
        interior_rows["spread"], np.median(np.abs(windows - median[:, None]), axis=1)
    )


def test_spike_is_quarantined_until_corrected(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    rows = [(1, time, value, 9) for time, value in enumerate([1.0, 2, 99, 3, 4])]
    cleaning.despike(
        readings(spark, [*rows, *rows, (1, 2, 5.0, 9), (1, 3, math.nan, 10)]), store
    )
    assert (
        collect_sorted_tuples(store.spikes.read()) == [(1, 2, 99, 3, 1, True)]
        and store.clean_readings.read().count() == 4
    )
    cleaning.despike(
        readings(spark, [*rows, (1, 2, 2.5, 10), (1, 4, -999.0, 10)]), store
    )
    flagged_rows = collect_sorted_tuples(
        cleaning.read_flagged_readings(store), "epoch_s", "value", "is_spike"
    )
    assert flagged_rows == [
        (0, 1, False),
        (1, 2, False),
        (2, 2.5, False),
        (3, 3, False),
        (4, -999, True),
    ]


def find_discords_brute_force(hours, means):
    mean_by_hour = dict(zip(hours, means))
    starts = np.array(
        [
            hour
            for hour in hours
            if all(hour + step in mean_by_hour for step in range(24))
        ]
    )
    windows = np.array(
        [[mean_by_hour[start + step] for step in range(24)] for start in starts]
    )
    distances = np.sqrt(((windows[:, None] - windows) ** 2).mean(axis=2)).round(9)
    distances[np.abs(starts[:, None] - starts) < 24] = np.inf
    nn_distances, selected = distances.min(axis=1), []
    for row in np.argsort(-nn_distances, kind="stable"):
        if 0 < nn_distances[row] < np.inf and all(
            abs(starts[row] - discord[0]) >= 24 for discord in selected
        ):
            selected.append(
                (
                    starts[row],
                    starts[distances[row].argmin()],
                    pytest.approx(nn_distances[row], abs=1e-8),
                )
            )
    return selected[:3]


@pytest.mark.parametrize(
    "series",
    [
        lambda rng: rng.normal(size=400),
        lambda rng: rng.integers(0, 2, 400) * 0.1,
        lambda rng: 1e7 * (np.arange(400) > 150) + rng.integers(0, 3, 400) / 1_024,
        lambda rng: np.where(np.arange(400) == 200, 9_999.0, 630.0),
        lambda rng: np.full(400, 630.1),
    ],
)
def test_discords_match_brute_force_search(series):
    hours = np.delete(np.arange(-100, 303), [30, 40, 330])
    means = series(np.random.default_rng(0))
    assert list(
        discords.pick_discords(hours, means, 3, 24)
    ) == find_discords_brute_force(hours, means)
    assert list(discords.pick_discords(np.arange(47), means[:47], 3, 24)) == []


def test_discord_search_over_one_year_uses_bounded_memory():
    tracemalloc.start()
    try:
        assert (
            len(
                list(
                    discords.pick_discords(
                        np.arange(8_760), np.sin(np.arange(8_760) ** 1.5), 3, 24
                    )
                )
            )
            == 3
        )
        assert tracemalloc.get_traced_memory()[1] < 64 * 2**20
    finally:
        tracemalloc.stop()


def test_sign_test_is_exact_for_large_samples(spark):
    cases = [
        (0, 0),
        (1, 0),
        (8, 0),
        (9, 4),
        (10, 4),
        (30, 9),
        (2_000, 950),
        (2_000, 0),
        (5_000, 2_400),
    ]
    actual = (
        frame(spark, cases, "n bigint, k bigint")
        .select(sign_test(col("n"), col("k")))
        .collect()
    )
    expected = [
        min(1, 2 * sum(math.comb(n, successes) for successes in range(k + 1)) / 2**n)
        for n, k in cases
    ]
    assert [p for (p,) in actual] == pytest.approx(
        expected, rel=1e-9, abs=0
    ) and actual[2][0] == 0.0078125


def test_q_values_match_benjamini_hochberg_per_family(spark):
    rng = np.random.default_rng(0)
    rows = zip(
        rng.integers(0, 2, 500), rng.integers(0, 14, 500), rng.integers(0, 5, 500)
    )
    counts_df = frame(spark, rows, "family bigint, n_above bigint, n_below bigint")
    with disable_broadcast_joins(spark):
        significance_df = with_significance(counts_df, ["family"], hash_salt("n_above"))
        actual = np.array(
            collect_sorted_tuples(significance_df, "family", "p_value", "q_value")
        )
    for _, p, q in (actual[actual[:, 0] == family].T for family in (0, 1)):
        assert q == pytest.approx(
            np.minimum.accumulate((p * len(p) / np.arange(1, len(p) + 1))[::-1])[::-1]
        )
    assert len(actual) == 500 and (actual[:, 1] <= actual[:, 2]).all()


@pytest.mark.parametrize("panel_series", [4, 128])
def test_top_correlations_match_brute_force_for_any_tile_count(spark, panel_series):
    rng = np.random.default_rng(0)
    times = np.append(np.arange(150) * 2 * DAY, np.arange(1, 5_000))
    values = rng.normal(size=(14, 3)) @ rng.normal(size=(3, len(times))) + rng.normal(
        size=(14, len(times))
    )
    values[rng.random(values.shape) < 0.3] = np.nan
    values[[5, 9]], values[3], values[12, 100:] = values[0], 7.0, np.nan
    keys = [(i // 2 - 3, 5 - i % 11) for i in range(14)]
    expected = []
    for key, series_values in zip(keys, values):
        candidates = []
        for other_key, other_values in zip(keys, values):
            x, y = np.array([series_values, other_values])[
                :, np.isfinite(series_values + other_values)
            ]
            if (
                key[0] != other_key[0]
                and key[1] != other_key[1]
                and len(x) > 100
                and min(x.std(), y.std()) > 0
            ):
                candidates.append(
                    (
                        -round(abs(r := np.corrcoef(x, y)[0, 1]), 6),
                        *other_key[::-1],
                        len(x),
                        r,
                    )
                )
        top_ranked = enumerate(sorted(candidates)[:3], 1)
        expected += [
            (*key, rank, device, tag, n, pytest.approx(r))
            for rank, (_, tag, device, n, r) in top_ranked
        ]
    job = 1, datetime.date(2024, 1, 1)
    rows = [
        (*job, *key, t, v)
        for key, series in zip(keys, values)
        for t, v in zip(times, series)
        if np.isfinite(v)
    ]
    errors_df = frame(spark, rows, f"{SERIES_SCHEMA}, wall_s bigint, error double")
    series_lookup = Lookup.measured(errors_df.select(*SERIES_KEYS).distinct())
    actual_df = partners.find_top_correlated(
        errors_df, series_lookup, "error", 3, 100, panel_series
    )
    assert collect_sorted_tuples(actual_df, *actual_df.columns[2:]) == sorted(expected)


def test_metric_suggestions_outperform_nearest_median_baseline(spark, data_dir):
    sql_results = SqlResults(data_dir)
    assert sql_results["metric_names"].num_rows
    tags = sql_results.run("""
        SELECT tag_id, median(value) AS median, (
            SELECT if(count(DISTINCT metric) = 1, min(metric), NULL)
            FROM device_tags JOIN metric_names USING (tag_name) WHERE metric <> '' AND tag_id = readings.tag_id
        ) AS listed_metric
        FROM readings JOIN sensor_tags USING (tag_id) WHERE tag_type = 2 AND isfinite(value) GROUP BY tag_id ORDER BY 1
        """)
    suggestions = suggest_tag_metrics(spark, data_dir).toArrow().sort_by("tag_id")
    assert all(
        suggestions[name].equals(tags[name]) for name in ("tag_id", "listed_metric")
    )
    assert (
        0 < pc.min(suggestions["confidence"]).as_py()
        and pc.max(suggestions["confidence"]).as_py() <= 1
    )
    labeled = (
        suggestions.append_column("median", tags["median"]).drop_null().to_pandas()
    )
    medians, folds, labels = (
        labeled[name].to_numpy() for name in ("median", "fold", "listed_metric")
    )
    nearest = np.where(
        folds[:, None] == folds, np.inf, np.abs(medians[:, None] - medians)
    ).argmin(axis=1)
    is_misclassified = labeled["suggested_metric"] != labels
    assert is_misclassified.sum() <= 0.75 * (labels[nearest] != labels).sum()
    assert (
        labeled["confidence"][is_misclassified].mean()
        < labeled["confidence"][~is_misclassified].mean()
    )


def test_held_out_fold_labels_do_not_leak_into_suggestions(spark):
    loads = {
        tag: np.array(generate_office_load(30, tag)) * 10 ** (tag % 2)
        for tag in range(-10, 10)
    }
    rows = [
        (tag, step * HOUR, value, 0)
        for tag, load in loads.items()
        for step, value in enumerate(load)
    ]
    features_df = extract_tag_features(
        readings(spark, [*rows, (10, 2**62, 1e308, 0), (10, 0, -1e308, 0)]), "UTC"
    )

    def get_suggestions(labels: dict[int, str]) -> dict[int, tuple]:
        labels_df = frame(
            spark, list(labels.items()), "tag_id bigint, listed_metric string"
        )
        with disable_broadcast_joins(spark):
            return {
                row.tag_id: row[3:]
                for row in suggest_metrics(features_df, labels_df)
                .where("fold = 0")
                .collect()
            }

    labels = {tag: "功率" if tag % 2 else "温度" for tag in range(-10, 10)}
    baseline = get_suggestions(labels)
    assert [baseline[tag][0] for tag in (-10, -5, 0, 5)] == [
        "温度",
        "功率",
        "温度",
        "功率",
    ] and 0 <= baseline[10][1] <= 1
    assert get_suggestions(labels | {-10: "功率", 0: "湿度", 10: "湿度"}) == baseline
    assert set(get_suggestions({0: "温度"}).values()) == {(None, None)}
