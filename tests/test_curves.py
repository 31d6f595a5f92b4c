"""Tests for slot means, risk thresholds and bands, and runs of consecutive slots or readings."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit

from tagrhythm.operators import curves, periods
from tagrhythm.operators.lookup import Lookup
from tagrhythm.schemas import DEVICE_KEYS, SERIES_KEYS
from tests.fleet import (
    DAY,
    HOUR,
    frame,
    make_time_series_df,
    collect_sorted_tuples,
    to_wall_seconds,
)

MONDAY = to_wall_seconds("2024-01-01")


def compute_risk_bands(
    spark, residuals_by_tag, threshold_columns=curves.THRESHOLD_COLUMNS
):
    rows = [
        (tag, second, r)
        for tag, residuals in residuals_by_tag.items()
        for second, r in enumerate(residuals)
    ]
    constants = dict.fromkeys(DEVICE_KEYS, lit(1)) | {"is_daily": lit(True)}
    slots = frame(
        spark, rows, "tag_id bigint, second int, residual double"
    ).withColumns(constants)
    thresholds = curves.first_tag_thresholds(
        curves.residual_thresholds(slots, SERIES_KEYS, (0.75, 0.9))
    )
    return curves.with_risk_index(
        curves.attach_thresholds(slots, Lookup(thresholds), SERIES_KEYS),
        threshold_columns,
    )


def test_slot_residual_is_absolute_difference_of_means(spark):
    df = make_time_series_df(
        spark,
        [
            (1, MONDAY + 7, 10.0),
            (1, MONDAY + DAY + 7, 20.0),
            (1, MONDAY + 8 * DAY + 7, 15.0),
        ],
    )
    profiles = curves.slot_profiles(
        df.withColumn("fitted", 30 - col("value")), ["series"], curves.ALL_CURVES
    )
    assert collect_sorted_tuples(
        curves.with_slot_residual(profiles),
        "weekday",
        "second",
        "value",
        "fitted",
        "residual",
    ) == [
        (curves.DAILY_WEEKDAY_SENTINEL, 7, 15, 15, 0),
        (0, 7, 10, 20, 10),
        (1, 7, 17.5, 12.5, 5),
    ]


def test_thresholds_are_interpolated(spark):
    slots = compute_risk_bands(spark, {1: [1, 2, 3, 4, 10]})
    assert collect_sorted_tuples(
        slots.select(*curves.THRESHOLD_COLUMNS).distinct()
    ) == [(4, pytest.approx(7.6))]
    assert [
        index for _, index in collect_sorted_tuples(slots, "second", "risk_index")
    ] == [0, 0, 0, 1, 2]


def test_risk_bands_are_computed_per_curve(spark):
    slots = compute_risk_bands(spark, {96: range(96), 672: range(672), 5: [3] * 5})
    counts = Counter(collect_sorted_tuples(slots, "tag_id", "risk_index"))
    band_counts = {tag: [counts[tag, index] for index in range(3)] for tag, _ in counts}
    assert band_counts == {96: [72, 14, 10], 672: [504, 100, 68], 5: [0, 0, 5]}


def test_first_tag_thresholds_can_apply_to_all_device_tags(spark):
    slots = compute_risk_bands(
        spark,
        {1: [1, 2, 3, 4, 10], 2: [10, 20, 30, 40, 100]},
        curves.LEAD_THRESHOLD_COLUMNS,
    )
    actual = collect_sorted_tuples(
        slots, "tag_id", "second", "threshold1", "risk_index"
    )
    assert [row[2:] for row in actual] == [
        (4, 0),
        (4, 0),
        (4, 0),
        (4, 1),
        (4, 2),
        *[(40, 2)] * 5,
    ]


def test_high_risk_runs_cross_midnight_but_not_week_boundary(spark):
    slots = [
        (0, 0, 2),
        (0, 900, 1),
        (2, 23 * HOUR, 2),
        (3, HOUR, 2),
        (4, 0, 0),
        (6, DAY - 1, 2),
    ]
    constants = {"series": lit(1), "residual": lit(1.0)}
    weekly_df = frame(
        spark, slots, "weekday int, second int, risk_index int"
    ).withColumns(constants)
    runs = periods.high_risk_runs(weekly_df, ["series"])
    assert collect_sorted_tuples(
        runs, "first_weekday", "first_time", "last_weekday", "last_time", "n_slots"
    ) == [
        (0, "00:00:00", 0, "00:00:00", 1),
        (2, "23:00:00", 3, "01:00:00", 2),
        (6, "23:59:59", 6, "23:59:59", 1),
    ]


def test_low_value_runs_computed_per_day_match_sequential_scan(spark):
    rng, rows, expected = random.Random(3), [], []
    for series, low_fraction in enumerate([0.0, 0.3, 0.8, 0.97, 1.0]):
        readings = [
            (time, rng.random() < low_fraction)
            for time in sorted(rng.sample(range(0, 40 * DAY, HOUR), 150))
        ]
        rows += [
            (series, time, 0.0 if is_low else 50.0, False) for time, is_low in readings
        ]
        runs = (
            list(run)
            for is_low, run in groupby(readings, lambda reading: reading[1])
            if is_low
        )
        expected += [(series, run[0][0], run[-1][0], len(run)) for run in runs]
    readings = frame(
        spark, rows, "series int, wall_s bigint, value double, is_filled boolean"
    )
    runs = periods.low_value_runs(readings, ["series"], col("value") < 15)
    actual = collect_sorted_tuples(
        runs, "series", "first_ts", "last_ts", "n_timestamps"
    )
    assert [
        (series, to_wall_seconds(str(first)), to_wall_seconds(str(last)), n)
        for series, first, last, n in actual
    ] == expected
