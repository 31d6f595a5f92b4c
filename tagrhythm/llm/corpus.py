"""Document keys, and helpers for processing document text with NumPy in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ColumnBatch = Mapping[str, object]

# Composite key that identifies a document even if ids are null or duplicated: its id, and a hash of its id and text.
KEY = ("doc", "variant")
KEY_SCHEMA = "doc long, variant long"

# Approximate text bytes per NumPy chunk, sized to keep arrays in the CPU cache. A longer text is processed whole.
CHUNK_BYTES = 2**19

_NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def valid_utf8_text(name: str = "text") -> Column:
    """Return the text with invalid UTF-8 bytes converted to the replacement character."""
    return make_valid_utf8(text_or_empty(name))


def key_columns() -> list[Column]:
    """Return the column expressions for ``KEY``. Documents with a null id sort last."""
    doc_id = col("doc_id").cast("long")
    return [
        coalesce(doc_id, lit(_NULL_ID_SENTINEL)).alias("doc"),
        xxhash64(doc_id, text_or_empty()).alias("variant"),
    ]


def key_to_doc_id(doc: Column) -> Column:
    """Recover the nullable ``doc_id`` from the first key column."""
    return when(doc != _NULL_ID_SENTINEL, doc)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(*key_columns(), valid_utf8_text().alias("text"))


def nest_row(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest the input in a ``row`` struct and add ``columns``, avoiding name collisions with intermediate columns."""
    return docs.select(F.struct("*").alias("row"), *columns)


def unnest_row(nested: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and add ``results``, replacing columns of the same name."""
    # Compute the results first, or their column references could resolve to the caller's columns of the same name.
    computed = nested.select(
        "row",
        F.struct(*(column.alias(name) for name, column in results.items())).alias(
            "new"
        ),
    )
    pending = {name.lower(): computed["new"][name].alias(name) for name in results}
    names = computed.schema["row"].dataType.names
    row_columns = [
        pending.pop(name.lower(), computed["row"][name].alias(name)) for name in names
    ]
    return computed.select(*row_columns, *pending.values())


def unnest_with_fields(nested: DataFrame, struct: Column) -> DataFrame:
    """Flatten the ``row`` struct and add the fields of ``struct`` as columns."""
    computed = nested.select("row", struct.alias("result"))
    return unnest_row(
        computed,
        {
            name: col("result")[name]
            for name in computed.schema["result"].dataType.names
        },
    )


def text_chunks(
    batch: pa.RecordBatch, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into contiguous slices with about ``chunk_bytes`` bytes of ``text`` each."""
    end_offsets = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
    chunk_starts = np.flatnonzero(np.diff(end_offsets // chunk_bytes, prepend=-1))
    return (
        batch.slice(start, end - start)
        for start, end in pairwise([*chunk_starts, batch.num_rows])
    )


def apply_text_udf(
    func: Callable[[pa.RecordBatch], ColumnBatch],
    ddl: str,
    *columns: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of ``columns``, which must include ``text``. Return one ``ddl`` struct per row."""
    struct = StructType.fromDDL(ddl)
    schema = to_arrow_schema(struct)

    def compute_batch(rows: pa.Array) -> pa.Array:
        chunks = text_chunks(pa.RecordBatch.from_struct_array(rows), chunk_bytes)
        results = [
            pa.RecordBatch.from_pydict(func(chunk), schema).to_struct_array()
            for chunk in chunks
        ]
        return pa.chunked_array(results, pa.struct(schema)).combine_chunks()

    # Mark the UDF nondeterministic so that Catalyst doesn't duplicate the call in each filter on its result.
    return arrow_udf(compute_batch, struct).asNondeterministic()(F.struct(*columns))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It yields any number of rows in columnar form."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.RecordBatch.from_pydict(columns, schema) for columns in func(batches)
        )
        # Spark reuses the worker, and memory retained by Arrow's pool is unavailable to NumPy in the next task.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, ddl)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], ColumnBatch],
    ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of ``df``, which must have a ``text`` column, to any number of rows."""
    return map_batches(
        df,
        lambda batches: (
            func(chunk)
            for batch in batches
            for chunk in text_chunks(batch, chunk_bytes)
        ),
        ddl,
    )


def keys_at(chunk: pa.RecordBatch, row_indices: np.ndarray) -> dict[str, np.ndarray]:
    return {name: chunk[name].to_numpy()[row_indices] for name in KEY}


def count_cells(
    docs: DataFrame, bucketize: Callable[[list[str]], np.ndarray], n_buckets: int
) -> np.ndarray:
    """Build a histogram of the bucket indices from ``bucketize`` over all texts. Tasks emit only partial counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for chunk in text_chunks(batch, CHUNK_BYTES):
                np.add.at(counts, bucketize(chunk["text"].to_pylist()), 1)
        yield {"cell": np.flatnonzero(counts), "n": counts[counts > 0]}

    return sum_cell_counts(
        map_batches(
            docs.select(valid_utf8_text().alias("text")),
            count_partition,
            "cell long, n long",
        ),
        n_buckets,
    )


def sum_cell_counts(counts: DataFrame, n_buckets: int) -> np.ndarray:
    """Sum ``n`` by ``cell`` and collect the totals into a dense array."""
    sums = counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(n_buckets, np.int64)
    totals[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return totals
