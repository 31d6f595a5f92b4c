"""Test reports on small synthetic fleets against hand-calculated expected values."""

from __future__ import annotations

import datetime
import math

import pytest

from tagrhythm.operators.coverage import find_backfill_ranges
from tagrhythm.plans.diagnostics import drill_down
from tagrhythm.sources.inputs import read_inputs
from tests.compare import run_queries
from tests.fleet import DAY, HOUR, Fleet, to_epoch_seconds, frame, collect_sorted_tuples

STEADY, SHIFTED, ONE_ODD_DAY, SILENT, SMALL = range(1, 6)
LOAD, HARMONICS, PHASE_A, PHASE_B, STUCK, SWITCH, SPARSE, SWAPPED, FLAWED, AUTUMN = (
    range(11, 21)
)
FEED_REPORTS = [
    "frozen_days",
    "level_shifts",
    "catalog_audit",
    "reading_gaps",
    "reading_quality",
    "fill_and_mask_counts",
    "merged_tag_deviation",
    "zero_fill_effect",
    "approx_chatty_tags",
    "quarter_hour_means",
    "daylight_saving_means",
    "device_metrics_long",
]


def round_if_float(value):
    if isinstance(value, datetime.date):
        return str(value)
    return round(value, 6) if isinstance(value, float) else value


def make_result_selector(results):
    def select_rows(query_name: str, columns: str, **filters) -> list[tuple]:
        """Return ``columns`` from the query rows matching ``filters`` as sorted tuples, with dates as strings."""
        rows = [
            {key: round_if_float(value) for key, value in row.items()}
            for row in results[query_name].result().to_pylist()
        ]
        return sorted(
            tuple(row[key] for key in columns.split())
            for row in rows
            if filters.items() <= row.items()
        )

    return select_rows


@pytest.fixture(scope="module")
def feed_dir(tmp_path_factory):
    fleet = Fleet().job(trigger="2024-01-05")
    fleet.tag(LOAD, "负载率").report(LOAD, [50.0, 10.0, ...]).tag(
        HARMONICS, "电流谐波"
    ).report(HARMONICS, [1.0, 2.0, 3.0])
    fleet.tag(PHASE_A, "A相电流").report(PHASE_A, [10.0, 10.0]).tag(
        PHASE_B, "B相电流"
    ).report(PHASE_B, [14.0])
    flatline_values = [1.0, *[5.0] * 46, 2.0]
    fleet.tag(STUCK, "温度", 2).report(STUCK, flatline_values, step=HOUR)
    fleet.tag(SWITCH, "开关", 2, tag_type=3).report(SWITCH, flatline_values, step=HOUR)
    fleet.tag(SPARSE, "温度", 3).report(SPARSE, [5.0, 5.0, 6.0], step=12 * HOUR)
    fleet.tag(SWAPPED, "温度", 4).report(
        SWAPPED, [1.0, 1.0, 5.0, 5.0], "2024-01-01 12:00", DAY
    )
    fleet.tag(21, "容量", 5).report(21, [8.0] * 120, step=30).tag(22, "电压", 5).report(
        22, [8.0] * 60, step=60
    )
    fleet.report(FLAWED, [1.0, None, math.nan]).report(
        FLAWED, [3.0, 8.0], step=7, delay=2 * HOUR
    )
    fleet.report(AUTUMN, [1.0, 3.0], "2023-10-29 08:30", HOUR)
    fleet.device_tags += [
        (1, 1, None, LOAD),
        (1, 1, "温度", 404),
        (77, 9, "开关", SWITCH),
    ]
    return fleet.write(tmp_path_factory.mktemp("feed"))


@pytest.fixture(scope="module")
def feed(spark, feed_dir):
    return make_result_selector(run_queries(spark, feed_dir, FEED_REPORTS))


def test_flatline_detection_spans_midnight_and_ignores_switches_and_sparse_sensors(
    feed,
):
    expected_run = ("2024-01-01 01:00:00", "2024-01-02 22:00:00", 46, 5)
    assert feed(
        "frozen_days", "tag_id local_date first_ts last_ts n_readings frozen_value"
    ) == [
        (STUCK, "2024-01-01", *expected_run),
        (STUCK, "2024-01-02", *expected_run),
    ]


def test_detects_level_shift_after_sensor_replacement(feed):
    shifts = feed(
        "level_shifts", "shift_date n_before n_after shift share", tag_id=SWAPPED
    )
    assert shifts == [("2024-01-03", 2, 2, 4, 1)]


def test_reports_catalog_and_feed_data_quality_issues(feed):
    findings = {
        finding: tag_id
        for finding, tag_id in feed("catalog_audit", "finding tag_id")
        if finding != "ok"
    }
    assert findings == {"incomplete": LOAD, "unknown_tag": 404, "other_type": SWITCH}
    count_columns = "n_rows n_null n_not_finite n_repeats n_conflicts n_off_grid n_late"
    assert feed("reading_quality", count_columns, tag_id=FLAWED) == [
        (5, 1, 1, 1, 1, 1, 2)
    ]
    assert feed("reading_gaps", "gap_seconds", tag_id=SPARSE) == [
        (12 * HOUR,),
        (12 * HOUR,),
        (3 * DAY,),
    ]
    high_volume_tags = feed("approx_chatty_tags", "tag_id est_rows", month="2024-01")
    assert high_volume_tags == [(STUCK, 48), (SWITCH, 48), (21, 120), (22, 60)]


def test_averages_quarter_hours_and_repeated_dst_hour(feed):
    assert feed(
        "quarter_hour_means", "slot_s n_readings mean_value", tag_id=FLAWED
    ) == [(to_epoch_seconds("2024-01-01"), 3, 4)]
    assert feed("daylight_saving_means", "ts value n_instants", tag_id=AUTUMN) == [
        ("2023-10-29 02:30:00", 2, 2)
    ]


def test_reports_effects_of_filling_masking_and_averaging(feed):
    count_columns = "metric n_cells n_filled n_averaged n_masked n_masked_by_gap"
    assert feed("fill_and_mask_counts", count_columns, device_id=1) == [
        ("电流谐波", 3, 0, 0, 2, 1),
        ("相电流", 3, 1, 1, 0, 0),
        ("负载率", 3, 1, 0, 0, 0),
    ]
    assert feed("merged_tag_deviation", "tag_id mean_deviation max_deviation") == [
        (PHASE_A, 1, 2),
        (PHASE_B, 2, 2),
    ]
    cells = dict(
        feed(
            "device_metrics_long",
            "column_name value",
            device_id=1,
            ts="2024-01-01 00:15:00",
        )
    )
    assert len(cells) == 6 and {
        name: value for name, value in cells.items() if value is not None
    } == {"load_rate": 10}
    ((r2_filled, r2_measured),) = feed(
        "zero_fill_effect", "r2_filled r2_measured", tag_id=22
    )
    assert r2_filled < 0.5 and r2_measured == 1


def test_single_tag_drill_down_applies_device_load_mask(spark, feed_dir):
    actual_df = drill_down(read_inputs(spark, feed_dir), 1, HARMONICS)
    assert collect_sorted_tuples(
        actual_df, "own_value", "value", "origin", "risk_index"
    ) == [
        (1.0, 1.0, "measured", None),
        (2.0, None, "masked", None),
        (3.0, None, "masked", None),
    ]


def test_successful_request_splits_backfill_range(spark):
    requests = [
        (1, 0, 10, 5, True),
        (1, 10, 30, 6, True),
        (1, 15, 20, 1, False),
        (1, 40, 40, 9, True),
    ]
    backfill_df = find_backfill_ranges(
        frame(
            spark,
            requests,
            "tag_id long, from_s long, to_s long, fetched_s long, failed boolean",
        )
    )
    assert collect_sorted_tuples(backfill_df) == [(1, 0, 15, 2, 6), (1, 20, 30, 1, 6)]
