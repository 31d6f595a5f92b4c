"""Read the input tables with their declared schemas."""

from __future__ import annotations

import datetime
from collections.abc import Iterable
from dataclasses import dataclass, fields

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagrhythm.schemas import INPUT_SCHEMAS


@dataclass(frozen=True)
class Inputs:
    """The job list, the three catalog tables and the readings, from any source."""

    curve_jobs: DataFrame
    building_hierarchy: DataFrame
    sensor_tags: DataFrame
    device_tags: DataFrame
    readings: DataFrame


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_inputs(spark: SparkSession, data_dir: str, **overrides: DataFrame) -> Inputs:
    """Read each input table from ``data_dir`` unless it is supplied in ``overrides``."""
    missing = (field.name for field in fields(Inputs) if field.name not in overrides)
    return Inputs(
        **overrides, **{name: read_table(spark, data_dir, name) for name in missing}
    )


def create_jobs_df(
    spark: SparkSession, entries: Iterable[tuple[int, datetime.date, datetime.date]]
) -> DataFrame:
    """Create a job list from ``(building_id, start_date, trigger_date)`` entries, with sequential job IDs."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS["curve_jobs"]))
    rows = [
        dict(zip(schema.names, (job_id, *entry)))
        for job_id, entry in enumerate(entries, start=1)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))
