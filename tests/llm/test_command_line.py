"""Test that the CLI writes an operator's full result and never overwrites an existing directory."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tagrhythm.llm.__main__ import main


def test_writes_result_and_fails_if_output_exists(spark, tiny_data_dir, tmp_path):
    args = ["chat", "--data", tiny_data_dir, "--out", str(tmp_path / "formatted")]
    main(args)
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)
    expected_conv_ids = (
        pq.read_table(f"{tiny_data_dir}/conversations.parquet")["conv_id"]
        .unique()
        .to_pylist()
    )
    assert sorted(
        pq.read_table(tmp_path / "formatted")["conv_id"].to_pylist()
    ) == sorted(expected_conv_ids)


def test_prints_rows_when_output_dir_is_omitted(spark, tiny_data_dir, capsys):
    main(["minhash", "--data", tiny_data_dir])
    assert "component_id" in capsys.readouterr().out
