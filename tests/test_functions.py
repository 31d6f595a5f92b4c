"""Tests for column expressions: name normalization, time handling and numeric comparisons."""

from __future__ import annotations

import datetime
import math
import random
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col, concat_ws, lit, struct

from tagrhythm.config import Settings
from tagrhythm.functions import clock, numeric
from tagrhythm.functions.indicators import (
    INDICATORS,
    calendar_columns,
    indicator_name,
    one_hot_calendar,
)
from tagrhythm.functions.names import normalize_metric_name, strip_name_codes
from tests.fleet import frame, to_wall_seconds

METRICS = {
    "1#负载率(%)": "负载率",
    "电流谐波（A）": "电流谐波",
    "A相温度": "相温度",
    "b相温度": "相温度",
    "Voltage_1": "",
    "温度（柜内），上": "温度 柜内  上",
    "　电压\t ": "电压",
    '"电压"': '"电压"',
    "电\\压！": "电压",
    "A-电-压": "电压",
    "１号𠮷": "１号𠮷",
    "电" + " " * 3_000 + "压": "电" + " " * 3_000 + "压",
}


def evaluate_expression(spark, values, data_type, expression):
    df = frame(spark, list(enumerate(values)), f"place int, x {data_type}")
    return [
        result
        for _, result in sorted(df.select("place", expression(col("x"))).collect())
    ]


def test_normalizes_tag_names_to_metric_names(spark):
    assert evaluate_expression(spark, METRICS, "string", normalize_metric_name) == list(
        METRICS.values()
    )


def test_normalize_metric_name_is_idempotent(spark):
    assert evaluate_expression(
        spark, METRICS.values(), "string", normalize_metric_name
    ) == list(METRICS.values())


def test_strips_printable_ascii_except_space_and_double_quote(spark):
    printable = "".join(map(chr, range(0x20, 0x7F)))
    assert evaluate_expression(
        spark, [printable, None], "string", strip_name_codes
    ) == [' "', None]


def test_date_to_epoch_uses_local_midnight(spark):
    dates = [datetime.date(2024, 1, 1), datetime.date(1969, 12, 31)]
    assert evaluate_expression(
        spark, dates, "date", lambda x: clock.date_to_epoch(x, "Asia/Shanghai")
    ) == [1704038400, -115200]


@pytest.mark.parametrize("zone", ["Asia/Shanghai", "Europe/Berlin", "Asia/Kathmandu"])
def test_local_time_matches_python_datetime(spark, zone):
    rng = random.Random(1)
    dst_boundary_times = [
        transition + offset
        for transition in (1698541200, 1711846800, 1710054000)
        for offset in (-1, 0, 3599)
    ]
    times = [
        0,
        -1,
        *dst_boundary_times,
        *(rng.randrange(-(10**8), 2 * 10**9) for _ in range(200)),
    ]

    def build_local_time_struct(epoch_s):
        wall_s = clock.epoch_to_wall(epoch_s, zone)
        parts = clock.calendar_parts(wall_s) | clock.weekday_parts(wall_s)
        return struct(
            clock.epoch_to_local(epoch_s, zone),
            clock.wall_to_text(wall_s),
            *parts.values(),
        )

    for epoch_s, actual in zip(
        times, evaluate_expression(spark, times, "bigint", build_local_time_struct)
    ):
        t = datetime.datetime.fromtimestamp(epoch_s, ZoneInfo(zone)).replace(
            tzinfo=None
        )
        assert tuple(actual) == (
            t,
            str(t),
            t.year,
            t.month,
            t.day,
            t.hour,
            t.minute,
            t.weekday(),
            t.weekday() < 5,
        )


def test_floor_to_handles_negative_timestamps(spark):
    assert evaluate_expression(
        spark, [-1, 0, 899, 900], "bigint", lambda x: clock.floor_to(x, 900)
    ) == [-900, 0, 0, 900]


def test_extreme_timestamps_do_not_overflow(spark):
    times = [-(2**63), -1, 900, 2**63 - 1]
    actual = evaluate_expression(
        spark,
        times,
        "bigint",
        lambda x: struct(clock.period_number(x, 900), clock.floor_to(x, 900)),
    )
    assert [tuple(row) for row in actual] == [
        (t // 900, t // 900 * 900 if t > -(2**63) else None) for t in times
    ]


def test_one_hot_calendar_keeps_all_categories(spark):
    times = [
        (to_wall_seconds("2024-01-01 00:00:00"),),
        (to_wall_seconds("2024-01-06 09:15:30"),),
        (to_wall_seconds("2024-12-31 23:59:59"),),
    ]
    df = frame(spark, times, "wall_s bigint").withColumns(
        calendar_columns(col("wall_s"))
    )
    active_indicators = df.orderBy("wall_s").select(
        concat_ws(",", *map(indicator_name, one_hot_calendar()))
    )
    assert [names for (names,) in active_indicators.collect()] == [
        "workday,month_1,day_1,hour_0,minute_0,weekday_0",
        "month_1,day_6,hour_9,minute_15,weekday_5",
        "workday,month_12,day_31,hour_23,minute_59,weekday_1",
    ]
    assert len(INDICATORS) == 1 + 12 + 31 + 24 + 60 + 7


def test_risk_thresholds_are_inclusive_within_float_tolerance(spark):
    residuals = [3.9, 4 - 1e-10, 4.0, 7.5, 7.6, 100.0]
    bands = evaluate_expression(
        spark, residuals, "double", lambda x: numeric.risk_index(x, lit(4.0), lit(7.6))
    )
    assert bands == [0, 1, 1, 1, 2, 2]


def test_non_finite_values_become_null(spark):
    values = [None, math.nan, math.inf, -math.inf, -999.0]
    assert evaluate_expression(spark, values, "double", numeric.finite_or_null) == [
        None,
        None,
        None,
        None,
        -999.0,
    ]


@pytest.mark.parametrize(
    "wrong",
    [
        {"grid_s": 0},
        {"test_percent": 0},
        {"quantiles": (0.9, 0.75)},
        {"threshold_scope": "all"},
        {"zone": "Atlantis"},
    ],
)
def test_invalid_settings_raise_value_error(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**wrong)
