"""Scalability tests for large fleets: physical plan structure and handling of data skew from a hot tag."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, dayofmonth, lit, spark_partition_id
from tagrhythm.operators.jobs import shift_windows_forward
from tagrhythm.operators.lookup import Lookup, broadcast_limit, hash_salt
from tagrhythm.operators.pruning import build_key_prefilter, salts_by_load
from tagrhythm.plans.analysis import Analysis
from tagrhythm.plans.diagnostics import drill_down
from tagrhythm.plans.preparation import Preparation
from tagrhythm.session import run_concurrently
from tagrhythm.sources.files import SharedPath
from tagrhythm.sources.inputs import read_inputs
from tagrhythm.sources.scratch import materialize, create_scratch_folder, scratch_scope
from tests.compare import session_setting, disable_broadcast_joins
from tests.fleet import (
    Fleet,
    to_epoch_seconds,
    generate_office_load,
    collect_sorted_tuples,
)

HOT_KEY = 0


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_columns(df) -> list[set[str]]:
    """Return the input columns of each shuffle. Re-plans the query, as an executed plan lists each shuffle twice."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df.select("*")._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a skewed dataset: one tag has nearly all readings, and a third of those are duplicates of one row."""
    fleet = Fleet().job().job("2024-01-10", building=2)
    fleet.tag(HOT_KEY, "负载率").report(
        HOT_KEY, generate_office_load(60_000, step=37), step=37
    )
    fleet.readings += [fleet.readings[500]] * 30_000
    fleet.tag(1, "电流谐波").report(1, generate_office_load(2_000)).tag(
        2, "温度", device=2
    ).report(2, generate_office_load(500))
    return fleet.write(tmp_path_factory.mktemp("fleet"))


@pytest.fixture(scope="module")
def analysis(spark, folder):
    with disable_broadcast_joins(spark):
        yield Analysis(Preparation(read_inputs(spark, folder)))


@pytest.fixture(scope="module", autouse=True)
def steps(analysis):
    """Capture the risk curves and each intermediate DataFrame before it is materialized, keyed by label."""
    captured = {}

    def record_and_materialize(df, label):
        captured[label] = df
        return materialize(df, label)

    with pytest.MonkeyPatch.context() as patch:
        for module in ("sources.scratch", "operators.lookup", "plans.analysis"):
            patch.setattr(f"tagrhythm.{module}.materialize", record_and_materialize)
        captured["curves"] = analysis.risk_curves()
    return captured


def test_only_hot_device_is_sharded(analysis):
    shard_counts = dict(
        analysis.prepared.index.channels.table.select("device_id", "n_shards").collect()
    )
    assert shard_counts[1] > 8 and shard_counts[2] == 1


def test_hot_series_is_balanced_across_partitions(analysis):
    df = analysis.rows(by_series=True).where(col("tag_id") == HOT_KEY)
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    assert len(sizes) == analysis.prepared.index.n_tasks and max(sizes) < 2 * sum(
        sizes
    ) / len(sizes)


def test_materialized_frames_are_not_shuffled_with_broadcast_disabled(steps):
    assert list(steps) == [
        "requests",
        "channels",
        "splits",
        "models",
        "slots",
        "thresholds",
        "curves",
    ]
    shuffles = [
        columns
        for step in list(steps)[2:]
        for columns in get_shuffle_columns(steps[step])
    ]
    assert not any("wall_s" in columns for columns in shuffles)
    assert sum("second" in columns for columns in shuffles) == 1


def test_plans_avoid_row_udfs_cross_joins_single_partitions_and_broadcasts(steps):
    for df in steps.values():
        assert not re.search(
            "BatchEvalPython|CartesianProduct|NestedLoop|SinglePartition|Broadcast",
            get_physical_plan(df),
        )


def test_scan_pushes_down_time_filter_and_prunes_columns(spark, analysis):
    with session_setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        scan = get_physical_plan(
            analysis.prepared.readings.select("tag_id", "wall_s", "value")
        )
    assert f"GreaterThanOrEqual(epoch_s,{to_epoch_seconds('2024-01-01')})" in scan
    assert "ReadSchema: struct<tag_id:bigint,epoch_s:bigint,value:double>" in scan


def get_readings_scans(df) -> list[str]:
    with session_setting(df.sparkSession, "spark.sql.maxMetadataStringLength", "1000"):
        return [
            line
            for line in get_physical_plan(df).splitlines()
            if "/readings.parquet" in line
        ]


def test_job_readings_use_single_scan_with_tag_filter_pushdown(analysis):
    (scan,) = get_readings_scans(analysis.prepared.job_readings())
    assert "In(tag_id, [0,1,2])" in scan


def test_drill_down_scans_only_tags_of_requested_device(analysis):
    scans = get_readings_scans(drill_down(analysis.prepared.inputs, device_id=2))
    assert scans and all("EqualTo(tag_id,2)" in scan for scan in scans)


def test_large_key_set_is_prefiltered_without_shuffle(spark):
    filtered_df = spark.range(100_000).where(
        build_key_prefilter(spark.range(0, 100_000, 20), "id", 5_000)
    )
    keys = {key for (key,) in filtered_df.collect()}
    assert (
        keys >= set(range(0, 100_000, 20))
        and len(keys) < 7_500
        and "Exchange" not in get_physical_plan(filtered_df)
    )


def test_only_hot_tag_gets_multiple_salts(analysis):
    channels = analysis.prepared.index.channels.table
    salt_counts = dict(
        channels.select(
            "tag_id", salts_by_load(channels, "tag_id", "n_readings")
        ).collect()
    )
    assert salt_counts == {HOT_KEY: 16, 1: 1, 2: 1}


def test_feature_rows_skip_train_test_split(analysis):
    df = analysis.prepared.gated_rows()
    assert (
        "lot" not in df.columns
        and "Window" not in get_physical_plan(df)
        and df.count() == analysis.rows().count()
    )


def test_join_key_includes_period_for_daily_jobs(spark, tmp_path):
    fleet = (
        Fleet()
        .tag(1, "温度")
        .report(1, [float(hour) for hour in range(24 * 20)], step=3_600)
    )
    for day in range(2, 20):
        fleet.job(trigger=f"2024-01-{day:02d}")
    inputs = fleet.inputs(spark, tmp_path)
    masked_df = Preparation(
        inputs, jobs=shift_windows_forward(Preparation(inputs).jobs, 1, "Asia/Shanghai")
    ).masked()
    assert re.search(r"Join \[feed_id#\w+, period#", get_physical_plan(masked_df))
    assert collect_sorted_tuples(masked_df, "value", dayofmonth("trigger_date")) == [
        (h, h // 24 + 1) for h in range(24, 24 * 19)
    ]


def test_lookup_is_broadcast_only_when_known_size_is_within_threshold(spark):
    fact_df = spark.range(10)
    lookup_df = spark.range(3).withColumn("name", lit("x" * 1_000))

    def is_broadcast(lookup: Lookup) -> bool:
        return "BroadcastHashJoin" in get_physical_plan(
            lookup.attach(fact_df, ["id"], hash_salt("id"))
        )

    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "2k"):
        assert broadcast_limit(spark) == 2_048
        assert is_broadcast(Lookup.measured(lookup_df).select("id"))
        assert not is_broadcast(Lookup.measured(lookup_df))
        assert not is_broadcast(Lookup(lookup_df.select("id")))


def test_intermediate_tables_are_stored_in_checkpoint_dir_and_not_in_catalog(
    spark, analysis
):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = (
        materialize(spark.range(3), "numbers").inputFiles()
        + analysis.rows().inputFiles()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)
    assert spark.catalog.listTables() == []


def test_scratch_scope_removes_only_folders_created_within_it(spark):
    existing_folder = create_scratch_folder(spark, "earlier")
    with scratch_scope():
        scoped_folders = [
            create_scratch_folder(spark, "here"),
            *run_concurrently(spark, [lambda: create_scratch_folder(spark, "thread")]),
        ]
    assert [
        SharedPath(spark, folder).exists()
        for folder in (existing_folder, *scoped_folders)
    ] == [True, False, False]


def test_sort_merge_join_is_used_only_when_lookup_may_be_too_large_to_hash(spark):
    def plan_has_sort(max_rows: int | None) -> bool:
        return "Sort" in get_physical_plan(
            Lookup(spark.range(3), max_rows).attach(
                spark.range(10), ["id"], hash_salt("id")
            )
        )

    with disable_broadcast_joins(spark):
        assert [plan_has_sort(max_rows) for max_rows in (3, 10**10, None)] == [
            False,
            True,
            True,
        ]


def test_pivot_runs_after_last_shuffle_and_task_count_scales_with_readings(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("tagrhythm.operators.channels._MIN_TASK_CELLS", 1_000)
    monkeypatch.setattr("tagrhythm.operators.channels._MAX_TASK_CELLS", 20_000)
    prepared = Preparation(read_inputs(spark, folder))
    masked_df = prepared.masked()
    assert all(
        len(columns) <= 6
        for columns in get_shuffle_columns(masked_df)
        if "wall_s" in columns
    )
    assert not any("means" in columns for columns in get_shuffle_columns(masked_df))
    assert (
        masked_df.rdd.getNumPartitions() == prepared.index.n_tasks > 8
        and prepared.index.busy_above <= 20_000
    )
    assert collect_sorted_tuples(
        masked_df.where("n_readings > 1"), "tag_id", "n_readings"
    ) == [(HOT_KEY, 30_001)]
