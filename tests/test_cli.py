"""Test the CLI end to end, from input directories to stored results."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tagrhythm.cli import main
from tagrhythm.sources.stores import Store
from tests.fleet import Fleet, generate_office_load, collect_sorted_tuples


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    fleet = (
        Fleet()
        .job(trigger="2024-01-04")
        .tag(1, "温度")
        .report(1, [*generate_office_load(3 * 96), 500.0])
    )
    fleet.reading_payloads.append((1, 1, 0, 10, 20, '[{"TagId":1,"Time":5,"Value":2}]'))
    return fleet.write(tmp_path_factory.mktemp("fleet"))


def test_publish_export_and_preview(spark, data, tmp_path, capsys):
    store_args = ["--store", str(tmp_path)]
    main(
        [
            "publish",
            "--data",
            data,
            *store_args,
            "--job",
            "1:2024-01-01:2024-01-03",
            "--zone",
            "UTC",
        ]
    )
    main(["export", *store_args])
    main(["preview", *store_args, "--building", "1"])
    curves_df = Store(spark, str(tmp_path)).current_curves.read()
    assert collect_sorted_tuples(
        curves_df.groupBy("BuildingId", "TriggerTime").count()
    ) == [("1", "2024-01-03", 96)]
    assert capsys.readouterr().out.count("2024-01-03") == 10


def test_saved_models_score_new_readings_and_raise_alerts(data, tmp_path):
    path_args = ["--data", data, "--store", str(tmp_path / "store")]
    stream_args = [
        "--history",
        f"{data}/readings.parquet",
        "--landing",
        str(tmp_path / "landing"),
    ]
    main(["fit", *path_args])
    main(["score", *path_args, "--output", str(tmp_path / "scores")])
    main(
        [
            "stream",
            "risk_alerts",
            *path_args,
            *stream_args,
            "--output",
            str(tmp_path / "alerts"),
        ]
    )
    assert pq.read_table(tmp_path / "scores")["risk_index"].to_pylist() == [2]
    assert pq.read_table(tmp_path / "alerts")["residual"].to_pylist() == [
        pytest.approx(495, abs=3)
    ]


def test_despike_writes_quarantined_readings(data, tmp_path):
    main(
        [
            "despike",
            "--data",
            data,
            "--store",
            str(tmp_path),
            "--factor",
            "50",
            "--output",
            str(tmp_path / "found"),
        ]
    )
    assert pq.read_table(tmp_path / "found")["value"].to_pylist() == [500]


@pytest.mark.parametrize(
    "wrong", [["--job", "1:2024-01-01"], ["--zone", "Atlantis"], ["--grid-s", "0"]]
)
def test_invalid_arguments_exit_with_usage_message(wrong, capsys):
    with pytest.raises(SystemExit):
        main(["publish", "--data", "in", "--store", "out", *wrong])
    assert "usage:" in capsys.readouterr().err
