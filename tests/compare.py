"""Run Spark queries and their DuckDB reference SQL, and compare results ignoring row order and rounding error."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tagrhythm.config import DEFAULTS
from tagrhythm.queries import all_queries, common, sql
from tagrhythm.schemas import INPUT_SCHEMAS


class SqlResults:
    """Results of the reference SQL for one data directory. Shared steps are computed once."""

    def __init__(self, data_dir: str) -> None:
        self._connection = duckdb.connect()
        for name in INPUT_SCHEMAS:
            self._connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )

    def __getitem__(self, name: str) -> pa.Table:
        for step, step_sql in sql.resolve_steps(name).items():
            self._connection.execute(
                f"CREATE TABLE IF NOT EXISTS {step} AS\n{step_sql}"
            )
        return self.run(f"FROM {name}")

    def run(self, statement: str) -> pa.Table:
        return pa.table(self._connection.sql(statement))


def run_queries(spark, data_dir: str, names: list[str]) -> dict[str, Future[pa.Table]]:
    """Run the named queries concurrently with shared models, since Spark is mostly idle on tables this small."""
    queries = all_queries()
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        for step in ("read_inputs", "Preparation", "Analysis"):
            patch.setattr(common, step, cache(getattr(common, step)))
        assert common.analyse(spark, data_dir, DEFAULTS).models
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), queries[name]
            )
            for name in names
        }


@contextmanager
def session_setting(spark, key: str, value: str):
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def disable_broadcast_joins(spark):
    """Temporarily treat every lookup table as too large to broadcast, simulating a very large fleet."""
    return session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1")


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-7
) -> None:
    """Assert that columns, types and rows match, using ``tolerance`` as both ``rtol`` and ``atol`` for floats."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for field, actual_col, expected_col in zip(
        actual.schema, _sort_table(actual).columns, _sort_table(expected).columns
    ):
        np.testing.assert_array_equal(
            actual_col.is_null(),
            expected_col.is_null(),
            err_msg=f"nulls of {field.name}",
        )
        actual_col = actual_col.drop_null().to_numpy()
        expected_col = expected_col.drop_null().to_numpy()
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                tolerance,
                tolerance,
                equal_nan=False,
                err_msg=field.name,
            )
        else:
            np.testing.assert_array_equal(actual_col, expected_col, err_msg=field.name)
