"""General-purpose DataFrame operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnan,
    least,
    lit,
    row_number,
    sequence,
    when,
)
from pyspark.sql.types import DataType

# Duplicates of a row are generated in chunks of this size, so the work can be distributed across tasks.
_PORTION_ROWS = 2**16


def select_series(df: DataFrame, **key_values: object) -> DataFrame:
    """Filter to one building, device or tag, as in ``select_series(curves, TagId=7)``."""
    for name, value in key_values.items():
        df = df.where(col(name) == lit(value))
    return df


def cast_columns(df: DataFrame, types: Mapping[str, DataType | str]) -> DataFrame:
    """Cast the named columns. Failed casts and NaN values become null."""
    cast_df = df.withColumns(
        {name: col(name).try_cast(dtype) for name, dtype in types.items()}
    )
    float_cols = [
        name
        for name, dtype in cast_df.dtypes
        if name in types and dtype in ("float", "double")
    ]
    return cast_df.withColumns(
        {name: when(~isnan(name), col(name)) for name in float_cols}
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (all columns by default)."""
    return df.dropna(how="any", subset=columns)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def multiset_difference(df: DataFrame, other: DataFrame) -> DataFrame:
    """Subtract ``other`` from ``df``, removing one occurrence of a row for each occurrence in ``other``.

    Unlike ``exceptAll``, this distinguishes -0.0 from 0.0 and spreads heavily duplicated rows across tasks.
    """
    dtypes = dict(df.dtypes)
    key_cols = [
        col(name).cast("string" if dtype == "double" else dtype).alias(name)
        for name, dtype in dtypes.items()
    ]
    combined = df.select(*key_cols, lit(1).alias("_n")).unionByName(
        other.select(*key_cols, lit(-1).alias("_n"))
    )
    counts = combined.groupBy(*dtypes).agg(F.sum("_n").alias("_n")).where("_n > 0")
    chunks = counts.withColumn(
        "_n", explode(sequence("_n", lit(1), lit(-_PORTION_ROWS)))
    )
    copy_index = explode(sequence(lit(1), least("_n", lit(_PORTION_ROWS))))
    replicated = chunks.repartition(*chunks.columns).withColumn("_n", copy_index)
    return replicated.select(*(col(name).cast(dtype) for name, dtype in dtypes.items()))


def top_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their 1-based ``position``.

    Spark applies the limit in each task before the shuffle, so group size doesn't matter.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).where(col("position") <= k)
