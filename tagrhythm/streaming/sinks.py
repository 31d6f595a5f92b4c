"""Exactly-once streaming sinks: an append-only Parquet sink and idempotent ``foreachBatch`` writers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tagrhythm.sources.files import SharedPath
from tagrhythm.sources.partitioned import PartitionedTable
from tagrhythm.sources.scratch import scratch_scope

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table backed by Spark's Parquet file sink, whose metadata log excludes files of failed or replayed batches."""

    spark: SparkSession
    location: str
    schema: str

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        output_df = stream.select(*StructType.fromDDL(self.schema).names)
        return output_df.writeStream.format("parquet").option("path", self.location)

    def read(self) -> DataFrame:
        """Read all committed batches. The result is empty before the first commit."""
        exists = SharedPath(self.spark, self.location).exists()
        return self.spark.read.schema(self.schema).parquet(*[self.location] * exists)


def foreach_batch_writer(
    stream: DataFrame, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch and its batch ID to ``write_batch``.

    ``write_batch`` must be idempotent, because a restart may replay the last batch with the same rows and ID.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streams run with AQE disabled, but the writes need it to split large partitions.
        batch_conf = batch_df.sparkSession.conf
        previous_aqe = batch_conf.get(_AQE_ENABLED_KEY)
        batch_conf.set(_AQE_ENABLED_KEY, stream.sparkSession.conf.get(_AQE_ENABLED_KEY))
        try:
            with scratch_scope():
                write_batch(batch_df, batch_id)
        finally:
            batch_conf.set(_AQE_ENABLED_KEY, previous_aqe)

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def upsert_writer(
    changes: DataFrame, upsert: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Build a writer that passes the new and updated rows of each micro-batch to ``upsert``.

    ``upsert`` must be idempotent. Upserting an aggregation's running totals by key qualifies, since
    Spark's state store rolls back with the batch.
    """
    return foreach_batch_writer(changes, lambda batch_df, _: upsert(batch_df))


def batch_summary_writer(
    stream: DataFrame,
    summarise: Callable[[DataFrame], DataFrame],
    table: PartitionedTable,
) -> DataStreamWriter:
    """Build a writer that stores each micro-batch's summary keyed by ``batch``, so a replay overwrites its own rows."""

    def write_summary(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(summarise(batch_df).withColumn("batch", lit(batch_id)))

    return foreach_batch_writer(stream, write_summary)
