"""Test that model fitting skips per-row Arrow batch size checks and restores the session config."""

from __future__ import annotations

import pytest

from tagrhythm.plans.analysis import Analysis
from tagrhythm.plans.preparation import Preparation
from tagrhythm.session import batches_by_rows
from tagrhythm.sources.scratch import materialize
from tests.compare import session_setting
from tests.fleet import Fleet, generate_office_load

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def untuned(spark):
    original_limit = spark.conf.get(MAX_BATCH_BYTES_KEY)
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    yield spark
    spark.conf.set(MAX_BATCH_BYTES_KEY, original_limit)


def test_default_byte_limit_is_overridden_only_during_fit(
    untuned, tmp_path, monkeypatch
):
    limits = {}

    def spy_materialize(df, label):
        limits[label] = untuned.conf.get(MAX_BATCH_BYTES_KEY, None)
        return materialize(df, label)

    monkeypatch.setattr("tagrhythm.operators.lookup.materialize", spy_materialize)
    fleet = Fleet().job().tag(1, "温度").report(1, generate_office_load(200))
    assert (
        Analysis(Preparation(fleet.inputs(untuned, tmp_path))).models.table.count() == 1
    )
    assert (
        limits == {"splits": None, "models": str(2**31 - 1)}
        and untuned.conf.get(MAX_BATCH_BYTES_KEY, None) is None
    )


def test_byte_limit_is_unset_after_error(untuned):
    with pytest.raises(ValueError), batches_by_rows(untuned):
        raise ValueError
    assert untuned.conf.get(MAX_BATCH_BYTES_KEY, None) is None


def test_explicit_byte_limit_is_preserved(spark):
    with session_setting(spark, MAX_BATCH_BYTES_KEY, "1m"):
        with batches_by_rows(spark):
            assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "1m"
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "1m"
