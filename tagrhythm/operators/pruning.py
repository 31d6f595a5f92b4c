"""Key filters and salt counts, built from a small table as bounded-size expressions for scanning a large one."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    expr,
    get,
    getbit,
    greatest,
    lit,
    log2,
    pmod,
    shiftright,
    split,
    when,
    xxhash64,
)

from tagrhythm.sources.scratch import materialize, scratch_scope

# Use an IN list for up to this many keys, so Parquet can skip row groups and pages that contain none of them.
MAX_LISTED_KEYS = 1_000
# Larger key sets are hashed into a bitmap with one 64-bit word per key, capped at 2 MB.
_MAX_BITMAP_WORDS = 2**18
# Target rows per salt: an average partition split across this many salts, but at least this many rows.
_SALTS_PER_PARTITION, _MIN_SALT_ROWS = 4, 10_000
# Sample one row in this many. A key that fills a salt then appears about 100 times, with roughly 10% error.
_SAMPLING_PERIOD = 100


def _in_list_predicate(key: str, values: Iterable[int]) -> Column:
    return expr(
        f"{key} IN ({', '.join(f'{value}L' for value in sorted(values)) or 'NULL'})"
    )


def build_key_prefilter(keys_df: DataFrame, key: str, max_keys: int) -> Column:
    """Build a filter for the integer ``key`` values in ``keys_df`` (at most ``max_keys``), with few false positives."""
    if max_keys <= MAX_LISTED_KEYS:
        return _in_list_predicate(
            key, {value for (value,) in keys_df.select(key).collect()}
        )

    n_words = min(max_keys, _MAX_BITMAP_WORDS)
    key_hash = xxhash64(key)
    word = pmod(shiftright(key_hash, 6), lit(n_words)).cast("int")
    bit = key_hash.bitwiseAND(63).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit)
    nonzero_words = (
        keys_df.groupBy(word.alias("word")).agg(bit_or(mask).alias("bits")).toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    bitmap = split(lit(",".join(map(str, words.tolist()))), ",").cast("array<bigint>")
    return getbit(get(bitmap, word), bit) == 1


def salts_by_load(df: DataFrame, key: str, load_col: str) -> Column:
    """Return the salt count per ``key`` from its row count in ``load_col``: a power of two for hot keys, otherwise 1.

    A hot key fills at least a fixed fraction of a partition, so the partition count bounds the number of hot keys.
    """
    loads = df.groupBy(key).agg(F.max(load_col).alias("load"))
    n_buckets = _SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_salt = greatest(
        loads.agg(F.sum("load")).scalar() / n_buckets, lit(_MIN_SALT_ROWS)
    )
    hot_keys = loads.withColumn("level", ceil(log2(col("load") / rows_per_salt))).where(
        "level > 0"
    )
    n_salts = lit(1)
    for exponent, keys in hot_keys.groupBy("level").agg(collect_list(key)).collect():
        n_salts = when(_in_list_predicate(key, keys), 2**exponent).otherwise(n_salts)
    return n_salts


def salts_by_sample(facts: DataFrame, key: str) -> Column:
    """Estimate ``salts_by_load`` from a sample when row counts are unknown. Costs a scan and shuffles 1% of one column.

    The salt count does not affect join results, so an unrepresentative sample can only hurt performance.
    """
    sample = facts.select(key).sample(1 / _SAMPLING_PERIOD, seed=0)
    with scratch_scope():
        loads = materialize(
            sample.groupBy(key).agg((count("*") * _SAMPLING_PERIOD).alias("load")),
            "loads",
        )
        return salts_by_load(loads, key, "load")
