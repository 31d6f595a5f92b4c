"""Helpers for a Spark session tuned for this library. Any other session also works."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# These must be set before the session starts.
_STARTUP_CONF = {
    # One analysis generates about 180 classes. A larger codegen cache lets reruns reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Batch jobs don't need the Spark UI; the event log has the same information.
    "spark.ui.enabled": "false",
}

# Defaults, applied unless the caller or the cluster has set them.
_RUNTIME_CONF = {
    # Optimize skewed joins even if that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lookup tables are broadcast only when their measured size is below this threshold.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Readings and moments are compute-heavy for their size, so split even small inputs into multiple partitions.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Limit Arrow batches by row count only. Checking the byte size after each row triples the cost of a fit.
    _ARROW_BATCH_BYTES: str(2**31 - 1),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4096",
    # Streaming aggregates are never evicted, so keep state on disk and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("tagrhythm").config(
        map=_STARTUP_CONF | dict(options or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _RUNTIME_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def batches_by_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches by row count only, unless a byte limit is set. Row size must be bounded."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is not None:
        yield
        return
    spark.conf.set(_ARROW_BATCH_BYTES, _RUNTIME_CONF[_ARROW_BATCH_BYTES])
    try:
        yield
    finally:
        spark.conf.unset(_ARROW_BATCH_BYTES)


def run_concurrently[T](
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to use otherwise idle cores."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
