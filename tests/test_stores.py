"""Test stored tables: overwrite by key, crash recovery, and the jobs that populate them."""

from __future__ import annotations

import datetime
import gzip
import json
import math
import os
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tagrhythm.operators import tables
from tagrhythm.operators.curves import (
    ALL_CURVES,
    DAILY,
    DAILY_COLUMNS,
    WEEKLY,
    WEEKLY_COLUMNS,
)
from tagrhythm.operators.jobs import job_windows
from tagrhythm.plans import archive
from tagrhythm.schemas import INPUT_SCHEMAS
from tagrhythm.sources.files import SharedPath
from tagrhythm.sources.partitioned import PartitionedTable
from tagrhythm.sources.stores import Store
from tests.fleet import DAY, Fleet, frame, generate_office_load, collect_sorted_tuples

JANUARY, FEBRUARY = "2024-01-01", "2024-02-01"


class SimulatedCrash(Exception):
    """Raised to simulate an application crash partway through an operation."""


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def make_curves_df(spark, *rows):
    """Build a DataFrame with a single-slot curve for each ``(BuildingId, TriggerTime, TagId)``."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in WEEKLY_COLUMNS.items())
    slots = [
        (tag, 0, "00:00:00", 1.0, 1.0, 0.0, 0.0, 0.0, 2, 1.0, date, building, 1)
        for building, date, tag in rows
    ]
    return frame(spark, slots, schema)


def read_stored_keys(table) -> list[tuple]:
    return collect_sorted_tuples(table.read(), "BuildingId", "TriggerTime", "TagId")


def test_replace_overwrites_only_matching_buildings_and_dates(spark, store):
    table = store.curves(DAILY)
    assert read_stored_keys(table) == []
    table.replace(
        make_curves_df(
            spark,
            ("1", JANUARY, 10),
            ("1", FEBRUARY, 10),
            ("1", FEBRUARY, 11),
            ("2", FEBRUARY, 20),
        )
    )
    table.replace(make_curves_df(spark, ("1", FEBRUARY, 12)))
    table.replace(make_curves_df(spark))
    assert read_stored_keys(table) == [
        ("1", JANUARY, 10),
        ("1", FEBRUARY, 12),
        ("2", FEBRUARY, 20),
    ]
    assert table.read().dtypes == list(DAILY_COLUMNS.items())


def list_data_files(table) -> set[Path]:
    return set(Path(table.location).glob("*=*/**/*.parquet"))


def test_replace_rewrites_one_bucket_for_existing_building_and_appends_new_building(
    spark, tmp_path
):
    table = Store(spark, str(tmp_path), n_buckets=8).curves(DAILY)
    table.replace(
        make_curves_df(spark, *((str(building), FEBRUARY, 1) for building in range(40)))
    )
    initial_files = list_data_files(table)
    Store(spark, str(tmp_path)).curves(DAILY).replace(
        make_curves_df(spark, ("7", FEBRUARY, 2))
    )
    updated_files = list_data_files(table)
    assert (
        len(initial_files) == 8
        and len(initial_files - updated_files) == 1
        and not list(Path(table.location).glob("_journal/*"))
    )
    table.replace(make_curves_df(spark, ("40", FEBRUARY, 1)))
    assert list_data_files(table) > updated_files
    assert read_stored_keys(table) == sorted(
        (str(building), FEBRUARY, 1 + (building == 7)) for building in range(41)
    )
    with pytest.raises(ValueError, match="has 8 buckets"):
        Store(spark, str(tmp_path), n_buckets=9).curves(DAILY)


def add_old_date_partitions(table, n_dates: int) -> list[Path]:
    """Create extra date partitions with atime reset to the Unix epoch, so any later listing is detectable."""
    date_dirs = [
        Path(table.location, f"day={datetime.date(2020, 1, 1) + datetime.timedelta(n)}")
        for n in range(n_dates)
    ]
    folders = [
        folder
        for date_dir in date_dirs
        for folder in (date_dir / "bucket=0", date_dir / "bucket=1", date_dir)
    ]
    for folder in folders:
        folder.mkdir(parents=True, exist_ok=True)
        os.utime(folder, (0, folder.stat().st_mtime))
    return folders


def any_folder_listed(folders: list[Path]) -> bool:
    return any(folder.stat().st_atime for folder in folders)


@pytest.fixture
def lookups(monkeypatch):
    """Record the pattern and match count of every file system glob."""
    calls, original_matches = [], SharedPath.matches

    def record_matches(path):
        calls.append((path.location, len(matched_paths := original_matches(path))))
        return matched_paths

    monkeypatch.setattr(SharedPath, "matches", record_matches)
    return calls


@pytest.mark.parametrize("kind", ALL_CURVES)
def test_single_building_lookup_count_is_independent_of_partition_count(
    spark, store, lookups, kind
):
    table, lookups_per_run = store.curves(kind), []
    table.replace(
        make_curves_df(
            spark,
            *(
                (str(building), day, 0)
                for building in range(6)
                for day in (JANUARY, FEBRUARY)
            ),
        )
    )
    for tag, n_extra_dates in ((1, 0), (2, 998)):
        extra_partitions = add_old_date_partitions(table, n_extra_dates)
        lookups.clear()
        table.replace(make_curves_df(spark, ("3", FEBRUARY, tag)))
        actual_df = table.find(BuildingId=3, TriggerTime=FEBRUARY)
        assert (
            collect_sorted_tuples(actual_df, "TagId") == [(tag,)]
            and len(actual_df.inputFiles()) == 1
        )
        lookups_per_run.append(list(lookups))
    assert (
        lookups_per_run[0] == lookups_per_run[1]
        and len(lookups_per_run[0]) == 4
        and not any_folder_listed(extra_partitions)
    )


def test_full_date_replace_lists_once_and_partial_key_prunes_partitions(
    spark, tmp_path, lookups
):
    table = Store(spark, str(tmp_path), n_buckets=20).curves(WEEKLY)
    buildings = list(map(str, range(200)))
    table.replace(
        make_curves_df(
            spark,
            *(
                (building, day, 0)
                for building in buildings
                for day in (JANUARY, FEBRUARY)
            ),
        )
    )
    lookups.clear()
    table.replace(
        make_curves_df(spark, *((building, FEBRUARY, 1) for building in buildings))
    )
    assert [(Path(pattern).name, n) for pattern, n in lookups] == [
        ("_SUCCESS", 0),
        ("bucket=*", 20),
    ]
    building_df = table.find(BuildingId=7)
    day_df = table.find(TriggerTime=datetime.date(2024, 1, 1))
    assert (
        collect_sorted_tuples(building_df, "TriggerTime", "TagId")
        == [(JANUARY, 0), (FEBRUARY, 1)]
        and day_df.count() == 200
    )
    assert (
        len(building_df.inputFiles()),
        len(day_df.inputFiles()),
        len(table.find(TagId=1).inputFiles()),
    ) == (2, 20, 40)
    assert table.find(TriggerTime="1999-01-01").count() == 0


def test_crash_during_partition_overwrite_preserves_other_buildings(
    spark, tmp_path, monkeypatch
):
    table = Store(spark, str(tmp_path), n_buckets=1).curves(DAILY)
    table.replace(make_curves_df(spark, ("1", FEBRUARY, 10), ("2", FEBRUARY, 20)))

    def clear_partition_and_crash(*_):
        for file in list_data_files(table):
            file.unlink()
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedTable, "_write", clear_partition_and_crash)
        table.replace(make_curves_df(spark, ("1", FEBRUARY, 11)))
    assert read_stored_keys(table) == [("1", FEBRUARY, 11), ("2", FEBRUARY, 20)]
    assert collect_sorted_tuples(table.find(BuildingId=2), "TagId") == [(20,)]
    table.replace(make_curves_df(spark, ("1", FEBRUARY, 12)))
    table.replace(make_curves_df(spark, ("3", JANUARY, 30)))
    assert read_stored_keys(table) == [
        ("1", FEBRUARY, 12),
        ("2", FEBRUARY, 20),
        ("3", JANUARY, 30),
    ]


@pytest.mark.parametrize("kind", ALL_CURVES)
def test_append_does_not_commit_task_output_from_killed_append(spark, store, kind):
    table = store.curves(kind)
    curves_df = make_curves_df(spark, ("1", FEBRUARY, 10), ("2", FEBRUARY, 20))
    # Hadoop's output committer stages completed task files at this path until the job commits.
    replace(
        table, location=f"{table.location}/_temporary/0/task_202402010000_0001_m_000000"
    ).replace(curves_df)
    assert read_stored_keys(table) == []
    table.replace(curves_df)
    assert read_stored_keys(table) == [("1", FEBRUARY, 10), ("2", FEBRUARY, 20)]


@pytest.mark.parametrize("kind", ALL_CURVES)
def test_replace_matches_null_keys(spark, store, kind):
    table = store.curves(kind)
    keys = [(None, FEBRUARY), ("1", None), (None, None)]
    table.replace(
        make_curves_df(spark, ("1", FEBRUARY, 0), *((*key, 1) for key in keys))
    )
    table.replace(make_curves_df(spark, *((*key, 2) for key in keys)))
    assert collect_sorted_tuples(table.read(), "TagId") == [(0,), (2,), (2,), (2,)]


def test_reader_creates_no_files_and_uses_first_writer_bucket_count(
    spark, tmp_path, store
):
    assert (
        store.both_curves(BuildingId=7).count() == 0
        and not (tmp_path / "store").exists()
    )
    stale_table = store.curves(DAILY)
    curves_df = make_curves_df(spark, *((str(n), FEBRUARY, n) for n in range(10)))
    Store(spark, str(tmp_path / "store"), n_buckets=7).curves(DAILY).replace(curves_df)
    assert store.n_buckets == 7 and collect_sorted_tuples(
        store.both_curves(BuildingId=7), "TagId"
    ) == [(7,)]
    with pytest.raises(ValueError, match="has 7 buckets"):
        stale_table.replace(curves_df)


def test_data_file_is_sorted_by_building_and_tag(spark, tmp_path):
    table = Store(spark, str(tmp_path), n_buckets=1).curves(WEEKLY)
    table.replace(
        make_curves_df(spark, *((str(tag % 5), FEBRUARY, -tag) for tag in range(20)))
    )
    table.replace(make_curves_df(spark, ("2", FEBRUARY, 1)))
    (file,) = list_data_files(table)
    stored_keys = [
        (row["BuildingId"], row["TagId"])
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert stored_keys == sorted(stored_keys) and len(stored_keys) == 17


def test_archive_preserves_all_rows_and_prunes_files_on_read(spark, store):
    max_epoch_s = 253_402_271_999
    dated = [
        (tag, day * DAY, float(day), 0) for tag in range(8) for day in range(0, 100, 10)
    ]
    dated += [dated[0], (1, 5, None, 0), (1, max_epoch_s, math.inf, 0)]
    undated = [(1, -1, 1.0, 0), (1, max_epoch_s + 1, 2.0, 0)]
    for _ in range(2):
        archive.archive(
            frame(spark, dated + undated, INPUT_SCHEMAS["readings"]),
            store,
            "Asia/Shanghai",
        )
    assert (
        collect_sorted_tuples(store.archive.read()),
        collect_sorted_tuples(store.undated_readings.read()),
    ) == (sorted(dated), undated)
    assert collect_sorted_tuples(
        archive.summarise_archive(store, "Asia/Shanghai").where("month > '2'")
    ) == [
        (1, "9999-12", 1, max_epoch_s, max_epoch_s, 0, None, None),
        (1, "undated", 2, -1, max_epoch_s + 1, 2, 1.0, 2.0),
    ]
    archived_df = archive.read_archived_readings(store, [3], 30 * DAY, 50 * DAY)
    assert (
        collect_sorted_tuples(archived_df, "tag_id", "value") == [(3, 30.0), (3, 40.0)]
        and len(archived_df.inputFiles()) == 1
    )


def test_archive_is_append_only_across_batches(spark, store, monkeypatch):
    monkeypatch.setattr(tables, "_PORTION_ROWS", 2)
    batches = [
        [1.0, 1.0, 0.0, math.nan, None],
        [2.0, 1.0, -0.0, math.nan, *[None] * 6],
        [1.0],
    ]
    seen_files = set()
    for values in batches:
        archive.archive(
            frame(
                spark, [(1, 5, value, 9) for value in values], INPUT_SCHEMAS["readings"]
            ),
            store,
            "UTC",
        )
        assert seen_files <= (seen_files := list_data_files(store.archive))
    stored_values = sorted(
        repr(value) for (value,) in store.archive.read().select("value").collect()
    )
    assert stored_values == ["-0.0", "0.0", "1.0", "1.0", "2.0", *["None"] * 6, "nan"]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    fleet = (
        Fleet()
        .job()
        .job(building=2, customer=2)
        .job(building=3, customer=3)
        .job(FEBRUARY, building=4)
    )
    fleet.job(building=5, customer=2)
    for tag_id, (device, customer) in enumerate([(1, 1), (2, 1), (3, 2)]):
        fleet.tag(tag_id, "温度", device, customer).report(
            tag_id, generate_office_load(200, tag_id)
        )
    return fleet.inputs(spark, tmp_path_factory.mktemp("fleet"))
