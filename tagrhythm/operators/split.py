"""Train/test split that holds out an exact fraction of each series without a full sort.

The test set is the first rows of a series in a given order. A histogram over coarse buckets of that
order locates the bucket containing the last test row. Only that bucket is ranked; all other rows are
assigned by their bucket alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    conv,
    count,
    lit,
    md5,
    row_number,
    shiftright,
    struct,
    substring,
    when,
)

from tagrhythm.functions.clock import DAY_S, period_number, wall_to_text

# Number of hex digits of the digest used for the random key: the most that fit in a signed long.
_RANDOM_KEY_DIGITS = 15
_BUCKET_BITS = 6
# Upper bound on the per-row size of a cutoff's tiebreaker.
TIEBREAKER_BYTES = 64


@dataclass(frozen=True)
class RowOrder:
    """A sort order on the integer ``key``, with ``tie`` as tiebreaker. ``bucket`` is non-decreasing in ``key``."""

    key: Column
    tie: Column
    bucket: Column


def _digest(seed: int) -> Column:
    return md5(concat(lit(f"{seed}|"), wall_to_text(col("wall_s"))))


def seeded_random_key(seed: int) -> Column:
    """Return a deterministic pseudorandom key: the first 60 bits of the MD5 of the seed and ``wall_s``."""
    return conv(substring(_digest(seed), 1, _RANDOM_KEY_DIGITS), 16, 10).cast("bigint")


def shuffled_order(seed: int) -> RowOrder:
    """Order rows by digest, using the precomputed random key in ``lot``. The full digest only breaks ties."""
    tiebreaker = struct(_digest(seed).alias("digest"), "metric_no")
    return RowOrder(
        col("lot"), tiebreaker, shiftright("lot", 4 * _RANDOM_KEY_DIGITS - _BUCKET_BITS)
    )


def newest_first() -> RowOrder:
    """Order rows by descending time, which holds out the most recent rows of each series."""
    return RowOrder(
        -col("wall_s"), -col("metric_no"), -period_number(col("wall_s"), DAY_S)
    )


def filter_splittable_series(counts: DataFrame, more_than: int = 1) -> DataFrame:
    """Keep series whose ``n_rows`` is large enough for non-empty training and test sets."""
    return counts.where(col("n_rows") > more_than)


def find_split_buckets(
    df: DataFrame, keys: Sequence[str], order: RowOrder, test_percent: int
) -> DataFrame:
    """Find the ``cut_bucket`` containing each series' last test row, and that row's ``cut_rank`` in the bucket.

    Only rows with a non-null ``value`` are split, and a series needs at least two. ``n_cells`` counts all its rows.
    """
    running_window = Window.partitionBy(*keys).orderBy("cut_bucket")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = df.groupBy(*keys, order.bucket.alias("cut_bucket")).agg(
        count("*").alias("n_cells"), count("value").alias("in_bucket")
    )
    counts = histogram.withColumns(
        {
            "n_cells": F.sum("n_cells").over(full_window),
            "n_rows": F.sum("in_bucket").over(full_window),
            "before": F.sum("in_bucket").over(running_window) - col("in_bucket"),
        }
    )
    n_test = call_function("div", col("n_rows") * test_percent + 99, lit(100))
    return (
        filter_splittable_series(counts)
        .withColumn("cut_rank", n_test - col("before"))
        .where(col("cut_rank").between(1, col("in_bucket")))
        .select(*keys, "n_cells", "cut_bucket", "cut_rank")
    )


def find_split_cutoffs(
    df: DataFrame, keys: Sequence[str], order: RowOrder
) -> DataFrame:
    """Find the ``cut_key`` and ``cut_tie`` of each series' last test row.

    ``df`` must contain complete rows joined with their series' ``cut_bucket`` and ``cut_rank``.
    """
    # An equality predicate would become a join key and force a shuffle of the bucketed rows.
    in_cutoff_bucket = order.bucket.between(col("cut_bucket"), col("cut_bucket"))
    return (
        df.where(in_cutoff_bucket)
        .select(
            *keys, "cut_rank", order.key.alias("cut_key"), order.tie.alias("cut_tie")
        )
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy(*keys).orderBy("cut_key", "cut_tie")),
        )
        .where("rank = cut_rank")
        .drop("rank", "cut_rank")
    )


def split_train_test(df: DataFrame, order: RowOrder) -> DataFrame:
    """Add ``is_train`` by comparing each row with its cutoff, then drop the cutoff columns."""
    cut_key = col("cut_key")
    is_train = when(order.key == cut_key, order.tie > col("cut_tie")).otherwise(
        order.key > cut_key
    )
    return df.withColumn("is_train", is_train).drop("cut_key", "cut_tie")
