"""Hand-computed test cases for jobs, alignment, low-load masking, row-count gates and the train/test split."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from tagrhythm.config import TRANSFORMER_METRICS, Settings
from tagrhythm.operators import jobs, split
from tagrhythm.operators.alignment import MAX_PIVOT_WIDTH
from tagrhythm.operators.tables import (
    cast_columns,
    drop_incomplete,
    select_series,
    union_batches,
)
from tagrhythm.plans.analysis import Analysis
from tagrhythm.plans.preparation import Preparation, series_rows
from tests.fleet import DAY, Fleet, frame, collect_sorted_tuples

TRANSFORMER, WITHOUT_LOAD = 1, 2
STANDALONE_TAGS = {
    10: ("温度", 100),
    11: ("温度", 101),
    12: ("负载率", 25),
    13: ("负载率", 26),
}
# Maps a tag's row count after masking to its expected number of test rows.
TEST_ROWS = {2: 1, 3: 1, 10: 3, 101: 31}


def values_by_tag(df) -> dict[int, list]:
    tag_values = defaultdict(list)
    for tag_id, _, value in collect_sorted_tuples(df, "tag_id", "wall_s", "value"):
        tag_values[tag_id].append(value)
    return tag_values


@pytest.fixture(scope="module")
def prepared(spark, tmp_path_factory):
    fleet = Fleet().job()
    fleet.tag(1, "1#负载率(%)").report(1, [20.0, 10.0, ..., 15.0, None])
    fleet.tag(2, "电流谐波（A）").report(2, [5.0, 6.0, 7.0, math.nan])
    fleet.tag(3, "A相温度").report(3, [30.0, 32.0]).tag(4, "B相温度").report(
        4, [40.0]
    ).tag(5, "C相温度")
    fleet.tag(6, "电流谐波", WITHOUT_LOAD).report(6, [1.0, 2.0]).report(6, [3.0]).tag(
        7, "负载率", WITHOUT_LOAD
    )
    for tag_id, (name, n_readings) in STANDALONE_TAGS.items():
        fleet.tag(tag_id, name, device=tag_id).report(tag_id, [50.0] * n_readings)
    for n_rows in (1, *TEST_ROWS):
        device = 1_000 + n_rows
        fleet.tag(-device, "负载率", device).report(
            -device, [50.0] * n_rows + [0.0] * 30
        )
        fleet.tag(device, "电流谐波", device).report(device, [1.0] * (n_rows + 30))
    return Preparation(fleet.inputs(spark, tmp_path_factory.mktemp("fleet")))


@pytest.fixture(scope="module")
def masked(prepared):
    return values_by_tag(prepared.masked())


@pytest.fixture(scope="module")
def model_rows(prepared):
    return series_rows(Analysis(prepared).rows(by_series=True), "is_train").toPandas()


def test_gaps_are_filled_only_where_another_metric_has_a_reading(masked):
    assert masked[1] == [20, 10, 0, 15]


def test_values_are_masked_when_load_is_missing_or_strictly_below_threshold(masked):
    assert masked[2] == [5, None, None, 0]


def test_phases_are_averaged_and_those_without_readings_are_dropped(masked):
    assert masked[3] == masked[4] == [35, 32, 0, 0]
    assert 5 not in masked


def test_device_without_load_readings_is_not_masked(masked):
    assert masked[6] == [2, 2]


def test_missing_metric_is_null_in_wide_table(prepared):
    wide_df = select_series(prepared.wide(TRANSFORMER_METRICS), device_id=TRANSFORMER)
    actual = [
        row[1:]
        for row in collect_sorted_tuples(
            wide_df, "wall_s", "load_rate", "harmonics", "imbalance"
        )
    ]
    assert actual == [(20, 5, None), (10, None, None), (0, None, None), (15, 0, None)]


def test_device_gate_row_count_includes_missing_mask_targets(prepared):
    gates = {
        device: gate_result
        for device, *gate_result in collect_sorted_tuples(
            prepared.device_gate(), "device_id", "gate_rows", "passed"
        )
    }
    assert gates[TRANSFORMER] == [4 * (4 + 2), False]
    assert [gates[device] for device in STANDALONE_TAGS] == [
        [100, False],
        [101, True],
        [100, False],
        [104, True],
    ]


def test_only_series_that_pass_both_gates_are_modelled(model_rows):
    assert {tag for tag in model_rows.tag_id if tag > 0} == {
        11,
        13,
        *(1_000 + n_rows for n_rows in TEST_ROWS),
    }


@pytest.mark.parametrize("n_rows", TEST_ROWS)
def test_rows_with_lowest_hashes_form_the_test_set(model_rows, n_rows):
    df = model_rows[model_rows.tag_id == 1_000 + n_rows]
    sorted_by_hash = sorted(
        zip(df.ts, df.is_train),
        key=lambda row: hashlib.md5(f"42|{row[0]}".encode()).hexdigest(),
    )
    n_test = TEST_ROWS[n_rows]
    assert [is_train for _, is_train in sorted_by_hash] == [False] * n_test + [True] * (
        n_rows - n_test
    )


@pytest.mark.parametrize(
    ("end_inclusive", "expected"), [(False, [2, 3]), (True, [2, 3, 4])]
)
def test_window_end_is_included_only_when_end_inclusive(
    spark, tmp_path, end_inclusive, expected
):
    fleet = (
        Fleet()
        .job("2024-01-02", "2024-01-04")
        .job("2024-01-01", "2024-01-09", building=2)
        .tag(1, "温度")
    )
    fleet.report(1, [1.0, 2.0, 3.0, 4.0], step=DAY).report(
        1, [5.0], "2024-01-04 00:00:01"
    )
    prepared = Preparation(
        fleet.inputs(spark, tmp_path), Settings(end_inclusive=end_inclusive)
    )
    assert values_by_tag(select_series(prepared.job_readings(), building_id=1)) == {
        1: expected
    }


def test_supports_device_with_more_metrics_than_max_pivot_width(spark, tmp_path):
    fleet, n_tags = Fleet().job(), MAX_PIVOT_WIDTH + 2
    for tag_id in range(n_tags):
        fleet.tag(tag_id, chr(ord("一") + tag_id)).report(
            tag_id, [...] * tag_id + [tag_id + 1.0]
        )
    prepared = Preparation(fleet.inputs(spark, tmp_path), Settings(fill=-1.0))
    expected = {
        tag: [tag + 1 if slot == tag else -1 for slot in range(n_tags)]
        for tag in range(n_tags)
    }
    assert values_by_tag(prepared.masked()) == expected
    assert (
        values_by_tag(prepared.observations(prepared.index.signals, by_series=True))
        == expected
    )


def test_signals_are_deduplicated_across_customer_buildings_and_metric_phases(
    spark, tmp_path
):
    fleet = Fleet().job().job(building=2).job("2024-01-02", building=3)
    fleet.tag(1, "A相电流").tag(2, "B相电流").report(1, [1.0] * 200).report(
        2, [2.0] * 200
    )
    index = Preparation(fleet.inputs(spark, tmp_path)).index
    assert (index.series.table.count(), index.signals.table.count()) == (6, 2)


def test_keeps_latest_valid_job_per_building_and_date(spark, tmp_path):
    fleet = (
        Fleet()
        .job("2024-01-01")
        .job("2024-01-05")
        .job("2024-02-01")
        .job("2024-03-01", building=2)
    )
    entries = fleet.inputs(spark, tmp_path).curve_jobs
    assert collect_sorted_tuples(
        jobs.job_windows(entries, "UTC"), "job_id", "start_s", "end_s"
    ) == [(2, 1704412800, 1706745600)]
    rejected = collect_sorted_tuples(jobs.rejected_entries(entries), "job_id", "reason")
    assert rejected == [(1, "superseded"), (3, "invalid"), (4, "invalid")]


def test_invalid_casts_become_null_and_are_dropped_as_incomplete(spark):
    df = frame(
        spark,
        [("1", "1.5"), ("x", "2"), ("3", "NaN"), ("4", "")],
        "tag_id string, value string",
    )
    typed_df = cast_columns(df, {"tag_id": "bigint", "value": "double"})
    assert collect_sorted_tuples(typed_df) == [
        (None, 2),
        (1, 1.5),
        (3, None),
        (4, None),
    ]
    assert collect_sorted_tuples(drop_incomplete(typed_df)) == [(1, 1.5)]


def test_union_batches_matches_columns_by_name_and_keeps_duplicates(spark):
    first_df = frame(spark, [(1, 2), (1, 2)], "a int, b int")
    second_df = frame(spark, [(3, 1)], "c int, a int")
    assert collect_sorted_tuples(union_batches(first_df, second_df)) == [
        (1, None, 3),
        (1, 2, None),
        (1, 2, None),
    ]


def test_split_breaks_hash_prefix_ties_by_full_hash(spark):
    df = (
        spark.range(10)
        .toDF("wall_s")
        .withColumns(dict.fromkeys(("key", "lot", "metric_no"), lit(1)))
    )
    order = split.shuffled_order(42)
    cutoffs = split.find_split_cutoffs(
        df.withColumns({"cut_bucket": order.bucket, "cut_rank": lit(3)}), ["key"], order
    )
    test_df = split.split_train_test(df.join(cutoffs, "key"), order).where(
        "NOT is_train"
    )
    sorted_by_hash = sorted(
        range(10),
        key=lambda s: hashlib.md5(f"42|1970-01-01 00:00:0{s}".encode()).hexdigest(),
    )
    assert collect_sorted_tuples(test_df, "wall_s") == [
        (second,) for second in sorted(sorted_by_hash[:3])
    ]
