"""Exact and approximate per-series quantiles over all readings, in bounded memory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    lit,
    percentile_approx,
    raise_error,
    when,
)

# The sketch's rank error is at most 1 / ACCURACY of the row count.
ACCURACY = 1_000


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[Column | str],
    column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute the exact ``n_rows`` and an estimate of each named quantile per group, in a single pass."""
    sketch = percentile_approx(column, list(quantiles.values()), ACCURACY)
    stats = df.groupBy(*keys).agg(
        count(column).alias("n_rows"), sketch.alias("estimates")
    )
    return stats.withColumns(
        {name: col("estimates")[i] for i, name in enumerate(quantiles)}
    ).drop("estimates")


def _value_at(rank: Column) -> Column:
    """Return an aggregate that selects the value at the zero-based ``rank`` from a group's ordered buckets."""
    first = col("before")
    last = col("before") + col("size") - 1
    return F.max(
        when(~rank.between(first, last), None)
        .when((rank == first) | (col("low") == col("high")), col("low"))
        .when(rank == last, col("high"))
        .otherwise(raise_error("a quantile lies outside the error bound of its sketch"))
    )


def _interpolated(quantile: float) -> Column:
    rank = (col("n_rows") - 1) * quantile
    lower = _value_at(floor(rank))
    upper = _value_at(ceil(rank))
    return lower + (upper - lower) * F.max(rank - floor(rank))


def find_quantile_bounds(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``n_rows`` and tight, guaranteed lower and upper bounds for each named quantile per group."""
    margin = 2 / ACCURACY
    bounds = {f"{name}_from": max(q - margin, 0.0) for name, q in quantiles.items()}
    bounds |= {f"{name}_to": min(q + margin, 1.0) for name, q in quantiles.items()}
    return approx_quantiles(df, keys, column, bounds)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute each named quantile per group with linear interpolation. The column must not contain nulls.

    Spark's ``percentile`` holds all of a group's values in one task. To avoid that, each input row must carry its
    group's result from ``find_quantile_bounds``. Only distinct values within the bounds are kept. Each range
    outside them is aggregated into a bucket with its count, minimum and maximum, which is enough to compute ranks.
    """
    value = col(column)
    in_bounds = lit(False)
    for name in quantiles:
        in_bounds |= value.between(col(f"{name}_from"), col(f"{name}_to"))
    n_bounds_below = sum((value > col(f"{name}_to")).cast("int") for name in quantiles)
    buckets = df.groupBy(
        *keys,
        "n_rows",
        n_bounds_below.alias("stretch"),
        when(in_bounds, value).alias("kept"),
    ).agg(
        count("*").alias("size"), F.min(value).alias("low"), F.max(value).alias("high")
    )
    n_preceding = F.sum("size").over(Window.partitionBy(*keys).orderBy("low")) - col(
        "size"
    )
    quantile_columns = (_interpolated(q).alias(name) for name, q in quantiles.items())
    return (
        buckets.withColumn("before", n_preceding).groupBy(*keys).agg(*quantile_columns)
    )
