"""Check that per-task pivot memory stays bounded regardless of fleet size or metrics per device."""

from __future__ import annotations

import datetime

import pytest

from tagrhythm.config import DEFAULTS
from tagrhythm.operators.channels import MAX_PIVOT_WIDTH, ChannelIndex
from tagrhythm.schemas import SERIES_SCHEMA
from tests.fleet import DAY, frame

CHANNEL_SCHEMA = f"{SERIES_SCHEMA}, metric string, first_wall_s bigint, last_wall_s bigint, n_readings bigint"
N_READINGS = 1_000_000


@pytest.mark.parametrize("n_devices", [300, 3_000])
def test_pivot_memory_per_task_stays_within_512_mib_with_one_wide_device(
    spark, n_devices
):
    metrics = [(device, 0) for device in range(n_devices)] + [
        (0, metric_no) for metric_no in range(1, MAX_PIVOT_WIDTH)
    ]
    channels = [
        (
            1,
            datetime.date(2024, 1, 1),
            device,
            tag,
            f"metric {metric_no}",
            0,
            365 * DAY,
            N_READINGS,
        )
        for tag, (device, metric_no) in enumerate(metrics)
    ]
    index = ChannelIndex.build(
        frame(spark, channels, CHANNEL_SCHEMA), ["device_id"], DEFAULTS
    )
    n_sums_and_counts = n_devices * N_READINGS * 2 * MAX_PIVOT_WIDTH
    assert 8 * n_sums_and_counts / index.n_tasks <= 2**29
