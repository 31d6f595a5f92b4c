"""Intermediate tables in the cluster's shared checkpoint folder.

A result used by several steps is written once as Parquet. Unlike a cache, it survives executor
loss without recomputation, and each consumer scans only the columns that it needs.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tagrhythm.sources.files import OwnedFolder

# Spark's default bucket limit. A cluster may configure a higher one.
MAX_BUCKETS = 100_000

_scoped_folders: ContextVar[list[OwnedFolder]] = ContextVar("made_in_scope")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is deleted when the enclosing ``scratch_scope`` or the application exits."""
    folder = OwnedFolder(spark, get_scratch_root(spark), f"tagrhythm-{label}")
    folder.remove_at_exit()
    _scoped_folders.get([]).append(folder)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this context on exit. Use for jobs that persist all their results."""
    folders: list[OwnedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch folder and read it back, truncating its lineage."""
    spark = df.sparkSession
    location = create_scratch_folder(spark, label)
    df.write.mode("append").parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def materialize_with_metrics(
    df: DataFrame, label: str, *metrics: Column
) -> tuple[DataFrame, list]:
    """Materialize ``df`` and also return the values of the aggregate ``metrics`` observed during the write."""
    observation = Observation()
    named_metrics = {f"measure_{index}": metric for index, metric in enumerate(metrics)}
    result_df = materialize(
        df.observe(
            observation, *(metric.alias(name) for name, metric in named_metrics.items())
        ),
        label,
    )
    values = observation.get
    return result_df, [values[name] for name in named_metrics]


def materialize_bucketed(
    df: DataFrame, label: str, keys: Sequence[str], n_buckets: int
) -> DataFrame:
    """Materialize ``df`` as a bucketed table, so that later joins and aggregations on ``keys`` avoid a shuffle.

    Call ``repartition(n_buckets, *keys)`` on the input first, so that each bucket is a single file.
    """
    spark = df.sparkSession
    # Spark stores bucketing metadata only in a catalog. The entry is needed only until the scan is planned.
    table_name = f"spark_catalog.default.tagrhythm_{label}_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(n_buckets, *keys).sortBy(*keys)
    writer.saveAsTable(
        table_name, format="parquet", path=create_scratch_folder(spark, label)
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
