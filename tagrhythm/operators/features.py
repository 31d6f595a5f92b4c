"""Per-group feature expansion, univariate feature selection and least-squares regression on numeric columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    covar_pop,
    desc,
    greatest,
    inline,
    lit,
    pandas_udf,
    posexplode_outer,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from tagrhythm.functions.indicators import indicator_name
from tagrhythm.functions.numeric import TOLERANCE, is_finite, snap_to_zero
from tagrhythm.operators.grouped import Record
from tagrhythm.operators.moments import Moments, partial_moments, reduce_moments
from tagrhythm.operators.tables import top_rows

# Round scores to this many decimals before ranking, so floating-point noise doesn't break ties.
_RANKING_DECIMALS = 9
# Eigenvalues of the correlation matrix below this fraction of the largest are treated as zero.
_COLLINEARITY_TOLERANCE = 1e-10

_INDICATOR_SCORES_SCHEMA = pa.schema(
    {"term": pa.list_(pa.int32()), "r_squared": pa.list_(pa.float64())}
)


def polynomial_terms(features: Sequence[str], degree: int = 5) -> dict[str, Column]:
    """Return all monomials of ``features`` up to ``degree``, named ``p0`` (the constant), ``p1`` and so on.

    Terms are ordered by ascending degree, then by descending power of the earlier features: 1, x, y, xx, xy, yy...
    """
    monomials = (
        factors
        for d in range(degree + 1)
        for factors in combinations_with_replacement(features, d)
    )
    return {
        f"p{i}": math.prod(map(col, factors), start=lit(1.0))
        for i, factors in enumerate(monomials)
    }


def assemble_features(
    df: DataFrame, keep_cols: Sequence[str], label_col: str, features: Sequence[Column]
) -> DataFrame:
    """Select ``keep_cols``, a ``label`` column and a ``features`` array."""
    return df.select(
        *keep_cols, col(label_col).alias("label"), array(*features).alias("features")
    )


def _varies(column: Column) -> Column:
    """Return an aggregate that checks whether the column's range exceeds ``TOLERANCE`` relative to its magnitude."""
    min_value = F.min(column)
    max_value = F.max(column)
    return max_value - min_value > TOLERANCE * greatest(
        F.abs(min_value), F.abs(max_value)
    )


def _select_top_terms(scores: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    order_by = [F.round("r_squared", _RANKING_DECIMALS).desc(), desc("term")]
    position = row_number().over(Window.partitionBy(*keys).orderBy("term"))
    top_terms = top_rows(scores.where(is_finite(col("r_squared"))), keys, order_by, k)
    return top_terms.select(
        *keys,
        "term",
        position.alias("position"),
        snap_to_zero(col("r_squared")).alias("r_squared"),
    )


def select_k_best(assembled: DataFrame, keys: Sequence[str], k: int = 5) -> DataFrame:
    """Select the ``k`` ``features`` in each group that are the best univariate predictors of ``label``.

    Features are ranked by ``r_squared`` (squared correlation), which gives the same order as the univariate
    F statistic; ties go to the later feature. ``term`` is the feature index, and ``position`` numbers the
    selected features in their original order. Constant features and groups with a constant label are dropped.
    """
    feature, label = col("feature"), col("label")
    correlation = try_divide(
        covar_pop(feature, label), stddev_pop(feature) * stddev_pop(label)
    )
    # An inner explode would make Spark add a filter that computes all features a second time.
    scores = (
        assembled.select(
            *keys, "label", posexplode_outer("features").alias("term", "feature")
        )
        .groupBy(*keys, "term")
        .agg(
            when(_varies(feature) & _varies(label), F.pow(correlation, 2)).alias(
                "r_squared"
            )
        )
    )
    return _select_top_terms(scores, keys, k)


def _indicator_scores(moments: Moments) -> Record:
    terms = (
        moments.varying
        if moments.high - moments.low > TOLERANCE
        else moments.varying[:0]
    )
    counts = moments.level_counts[terms]
    sum_squares = counts * (moments.n_rows - counts) / moments.n_rows
    return {
        "term": terms.astype(np.int32),
        "r_squared": moments.level_sums[terms] ** 2 / sum_squares / moments.squares,
    }


def select_best_indicators(df: DataFrame, keys: Sequence[str], k: int = 5) -> DataFrame:
    """Select calendar indicators as ``select_k_best`` would, using their moments instead of 135 dense columns."""
    scores = reduce_moments(
        partial_moments(df, keys), keys, _indicator_scores, _INDICATOR_SCORES_SCHEMA
    )
    top_terms = _select_top_terms(
        scores.select(*keys, inline(arrays_zip("term", "r_squared"))), keys, k
    )
    return top_terms.select(
        *keys, indicator_name(col("term")).alias("feature"), "position", "r_squared"
    )


def _solve_standardised(
    means: np.ndarray, covariances: np.ndarray, varies: np.ndarray
) -> tuple:
    """Regress the last column on the others, given the upper triangle of their covariance matrix."""
    cov = np.zeros((len(means), len(means)))
    cov[np.triu_indices(len(means))] = covariances
    cov += np.triu(cov, 1).T
    if not np.isfinite(cov).all():
        return None, None, None
    active = np.flatnonzero(varies[:-1])
    scale = np.sqrt(cov.diagonal()[active])
    correlations = cov[np.ix_(active, active)] / np.outer(scale, scale)
    weights = np.zeros(len(means) - 1)
    weights[active] = (
        np.linalg.pinv(correlations, _COLLINEARITY_TOLERANCE, hermitian=True)
        @ (cov[active, -1] / scale)
        / scale
    )
    r2 = np.clip(weights @ cov[:-1, -1] / cov[-1, -1], 0.0, 1.0) if varies[-1] else 1.0
    return means[-1] - weights @ means[:-1], weights, r2


def linear_fit(features: Sequence[Column], label: Column) -> Column:
    """Return an aggregate with the ``intercept``, ``weights`` and ``r2`` of a least-squares fit to a group's complete rows.

    Spark computes the covariances, and only the small linear solve runs in Python. Constant features and
    nearly collinear directions are ignored, and the fit is invariant to feature scale.
    """

    @pandas_udf("intercept double, weights array<double>, r2 double")
    def solve(
        means: pd.Series, covariances: pd.Series, varies: pd.Series
    ) -> pd.DataFrame:
        fits = list(map(_solve_standardised, means, covariances, varies))
        return pd.DataFrame(fits, columns=["intercept", "weights", "r2"])

    columns = [*features, label]
    covariances = (
        covar_pop(*pair) for pair in combinations_with_replacement(columns, 2)
    )
    return solve(
        array(*map(avg, columns)), array(*covariances), array(*map(_varies, columns))
    )
