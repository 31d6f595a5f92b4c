"""Two-phase aggregation with NumPy: partial aggregation within each task, then a final reduce per group."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

Columns = dict[str, np.ndarray]
Record = dict[str, object]

# These limits bound Python worker memory regardless of partition or group size.
_CHUNK_ROWS = 250_000
_BATCH_RECORDS = 1_000


def _result_schema(
    df: DataFrame, keys: Sequence[str], agg_schema: pa.Schema
) -> StructType:
    return StructType(
        [*(df.schema[key] for key in keys), *from_arrow_schema(agg_schema)]
    )


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine a task's record batches into Arrow tables of bounded size."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= _CHUNK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.Table.from_batches(buffer)


def _column_values(column: pa.Array) -> list:
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    values = column.values.to_numpy(zero_copy_only=False)
    return [values[start:end] for start, end in pairwise(column.offsets.to_numpy())]


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    for batch in batches:
        names = batch.column_names
        for values in zip(*map(_column_values, batch.columns)):
            yield dict(zip(names, values))


def _to_record_batches(
    records: Iterable[Record], schema: pa.Schema, batch_size: int = _BATCH_RECORDS
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(batch, schema)
        for batch in batched(records, batch_size)
    )


def summarise_in_tasks(
    df: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[Columns], Record],
    agg_schema: pa.Schema,
) -> DataFrame:
    """Partially aggregate without a shuffle, producing one ``agg_schema`` row per group in each bounded chunk.

    Correct for any row order, but most efficient when rows are clustered by ``keys``.
    """
    value_cols = [name for name in df.columns if name not in keys]
    schema = _result_schema(df, keys, agg_schema)
    arrow_schema = to_arrow_schema(schema)

    def summarise_chunk(chunk: pa.Table) -> Iterator[Record]:
        columns = {name: chunk[name].to_numpy() for name in value_cols}
        indexed_keys = chunk.select(list(keys)).append_column(
            "row", pa.array(np.arange(chunk.num_rows))
        )
        groups = indexed_keys.group_by(list(keys), use_threads=False).aggregate(
            [("row", "list")]
        )
        for group in _iter_records(groups.to_batches()):
            row_indices = group.pop("row_list")
            yield group | agg_fn(
                {name: column[row_indices] for name, column in columns.items()}
            )

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield from _to_record_batches(summarise_chunk(chunk), arrow_schema)

    return df.mapInArrow(summarise_partition, schema)


def summarise_groups(
    df: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[Columns], Record],
    agg_schema: pa.Schema,
) -> DataFrame:
    """Aggregate each whole group in memory to one ``agg_schema`` row. The caller must bound the group size."""

    def summarise_group(key: tuple, group: pa.Table) -> pa.Table:
        summary = agg_fn({name: group[name].to_numpy() for name in group.column_names})
        return pa.Table.from_pylist(
            [summary | {name: value.as_py() for name, value in zip(keys, key)}],
            arrow_schema,
        )

    schema = _result_schema(df, keys, agg_schema)
    arrow_schema = to_arrow_schema(schema)
    return df.groupBy(*keys).applyInArrow(summarise_group, schema)


def reduce_groups(
    summaries: DataFrame,
    keys: Sequence[str],
    reduce_fn: Callable[[Iterator[Record]], Record],
    agg_schema: pa.Schema,
    order_by: Sequence[str] = (),
    batch_size: int = _BATCH_RECORDS,
) -> DataFrame:
    """Shuffle by ``keys``, sort by ``order_by`` and stream each group through ``reduce_fn`` to get one ``agg_schema`` row.

    Most groups have a single summary, so many groups share an Arrow batch. ``applyInArrow`` would
    open a stream per group, which costs more than the computation itself.
    """
    schema = _result_schema(summaries, keys, agg_schema)
    arrow_schema = to_arrow_schema(schema)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            _iter_records(batches), lambda record: {key: record[key] for key in keys}
        )
        return _to_record_batches(
            (key | reduce_fn(group) for key, group in groups), arrow_schema, batch_size
        )

    return (
        summaries.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(reduce_partition, schema)
    )
