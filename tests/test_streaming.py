"""Test streaming jobs with late, duplicate and replayed input. Each batch restarts the job from its checkpoint."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow.parquet as pq
import pytest

from tagrhythm.operators.moments import preaggregate_hot_tags
from tagrhythm.schemas import INPUT_SCHEMAS
from tagrhythm.streaming.analysis import LowLoadMask, ModelRefresh
from tests.fleet import (
    DAY,
    HOUR,
    make_arrow_table,
    build_design_matrix,
    frame,
    fit_least_squares,
    generate_office_load,
    collect_sorted_tuples,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to the landing directory and runs a new job instance until it catches up."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_batch(job_cls, rows, *job_args):
        pq.write_table(
            make_arrow_table(rows, INPUT_SCHEMAS[job_cls.source]),
            landing_dir / f"{uuid.uuid4().hex}.parquet",
        )
        job = job_cls(spark, str(tmp_path / "job"), *job_args)
        job.catch_up(str(landing_dir))
        return job

    return run_batch


def delete_last_commit(tmp_path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    assert (commit_dirs := list(tmp_path.glob("job/checkpoint/*/commits")))
    for commit_dir in commit_dirs:
        last_commit = max(commit_dir.glob("[0-9]*"), key=lambda file: int(file.name))
        last_commit.unlink()
        (commit_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_late_load_reading_unmasks_value(spark, deliver):
    channels = [(1, 10, "负载率"), (1, 11, "电流谐波"), (2, 11, "电流谐波")]
    catalog_df = frame(
        spark, channels, "device_id bigint, tag_id bigint, metric string"
    )
    unmasked_row = (2, "电流谐波", 0, None, 4.0)
    assert collect_sorted_tuples(
        deliver(LowLoadMask, [(11, 0, 4.0, 5)], catalog_df).result()
    ) == [(1, "电流谐波", 0, 0, None), unmasked_row]
    job = deliver(LowLoadMask, [(10, 0, 15.0, 90 * DAY)], catalog_df)
    assert collect_sorted_tuples(job.result()) == [
        (1, "电流谐波", 0, 15, 4.0),
        unmasked_row,
    ]


def test_model_refresh_matches_batch_fit_and_quarantines_invalid_timestamps(
    spark, deliver, tmp_path, caplog
):
    microsecond_row = (1, 1_700_000_000_000_000, 9.0, 0)
    rows = [
        (1, step * 900, value, 0)
        for step, value in enumerate(generate_office_load(700))
    ]
    deliver(ModelRefresh, [*rows[:600], (2, 0, 5.0, 0), microsecond_row])
    deliver(ModelRefresh, rows[600:650])
    delete_last_commit(tmp_path)
    job = deliver(ModelRefresh, rows[650:])
    _, times, values, _ = np.array(rows).T
    intercept, _ = fit_least_squares(build_design_matrix(times + 8 * HOUR), values)
    assert collect_sorted_tuples(job.result(), "tag_id", "n_readings", "intercept") == [
        (1, 700, pytest.approx(intercept))
    ]
    assert (
        collect_sorted_tuples(job.undatable.read()) == [microsecond_row]
        and "1 readings cannot be dated" in caplog.text
    )


def test_hot_tag_is_preaggregated_to_one_row_per_task(spark):
    readings_df = spark.range(0, 10_000, 1, 2).selectExpr(
        "if(id % 1000 = 0, 2L, 1L) tag_id", "id wall_s", "1D value"
    )
    assert collect_sorted_tuples(
        preaggregate_hot_tags(readings_df).groupBy("tag_id").count()
    ) == [(1, 2), (2, 10)]


def has_state(tmp_path) -> bool:
    """Return whether any of the job's queries uses Spark's state store."""
    return any(tmp_path.glob("job/checkpoint/*/state/*"))


def test_load_mask_replay_is_idempotent_without_state_store(spark, deliver, tmp_path):
    catalog_df = frame(
        spark,
        [(1, 10, "负载率"), (1, 11, "电流谐波")],
        "device_id bigint, tag_id bigint, metric string",
    )
    deliver(LowLoadMask, [(10, 0, 10.0, 5), (11, 0, 4.0, 5)], catalog_df)
    delete_last_commit(tmp_path)
    job = deliver(LowLoadMask, [(10, 0, 22.0, DAY), (11, 0, 8.0, DAY)], catalog_df)
    assert collect_sorted_tuples(job.result()) == [
        (1, "电流谐波", 0, 16, 6.0)
    ] and not has_state(tmp_path)
