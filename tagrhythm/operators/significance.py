"""Exact sign tests with multiple testing correction (Benjamini and Hochberg, 1995)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    least,
    lit,
    log2,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tagrhythm.operators.lookup import Lookup
from tagrhythm.sources.scratch import materialize


def sign_test(n_trials: Column, n_minority: Column) -> Column:
    """Return the two-sided p-value ``2 * P(X <= n_minority)`` for ``X ~ Binomial(n_trials, 0.5)``, capped at 1.

    To avoid overflow, the latest binomial term is tracked in log space and the sum as a multiple of that term.
    """

    def add_term(acc: Column, k: Column) -> Column:
        ratio = try_divide(k, n_trials - k + 1)
        log_term = acc["log_term"] - zeroifnull(log2(ratio))
        multiple = 1 + acc["multiple"] * ratio
        return struct(log_term.alias("log_term"), multiple.alias("multiple"))

    initial = struct(
        (-n_trials).cast("double").alias("log_term"), lit(0.0).alias("multiple")
    )
    successes = sequence(lit(0), n_minority)
    tail_prob = aggregate(
        successes,
        initial,
        add_term,
        lambda acc: F.pow(2.0, acc["log_term"]) * acc["multiple"],
    )
    return when(2 * n_minority + 1 >= n_trials, 1.0).otherwise(2 * tail_prob)


def with_significance(
    counts: DataFrame, family_keys: Sequence[str], salt: Column
) -> DataFrame:
    """Add the sign test's ``p_value`` and ``q_value`` to materialized rows with ``n_above`` and ``n_below``.

    The q-value is the minimum false discovery rate at which a row is significant among rows with the same
    ``family_keys``. Rows with equal counts are tested and ranked together, so no task sorts an entire family.
    """
    test_cols = {
        "n_tosses": col("n_above") + col("n_below"),
        "n_fewer": least("n_above", "n_below"),
    }
    df = counts.withColumns(test_cols)
    keys = [*family_keys, *test_cols]
    by_family = Window.partitionBy(*family_keys)
    # A range frame gives tied p-values their maximum rank, which determines the q-value for all of them.
    correction_factor = F.sum("count").over(by_family) / F.sum("count").over(
        by_family.orderBy("p_value")
    )
    tests = (
        df.groupBy(keys)
        .count()
        .withColumn("p_value", sign_test(col("n_tosses"), col("n_fewer")))
        .withColumn("q_value", col("p_value") * correction_factor)
        .withColumn(
            "q_value", F.min("q_value").over(by_family.orderBy(desc("p_value")))
        )
    )
    return (
        Lookup.measured(materialize(tests.drop("count"), "tests"))
        .attach(df, keys, salt)
        .drop(*test_cols)
    )
