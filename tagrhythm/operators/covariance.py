"""Estimate the covariance of several series by merging per-task scatter matrices."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, lit, sequence, size, sqrt, transform

from tagrhythm.functions.numeric import TOLERANCE
from tagrhythm.operators.grouped import (
    Columns,
    Record,
    reduce_groups,
    summarise_in_tasks,
)

# Components with an eigenvalue below this fraction of the largest carry no independent information.
_MIN_EIGENVALUE = 1e-10

_VECTOR_TYPE = pa.list_(pa.float64())
_SCATTER_SCHEMA = pa.schema(
    {"n_rows": pa.int64(), "centre": _VECTOR_TYPE, "scatter": _VECTOR_TYPE}
)
_WHITENING_SCHEMA = pa.schema(
    {
        "n_rows": pa.int64(),
        "n_varying": pa.int32(),
        "centre": _VECTOR_TYPE,
        "axes": _VECTOR_TYPE,
    }
)


def _compute_scatter(group: Columns) -> Record:
    vectors = np.stack(group["vector"])
    deviations = vectors - vectors.mean(axis=0)
    return {
        "n_rows": len(vectors),
        "centre": vectors.mean(axis=0),
        "scatter": (deviations.T @ deviations).ravel(),
    }


def _compute_whitening(parts: Iterable[Record]) -> Record:
    n_rows, mean, scatter = 0, 0.0, 0.0
    for part in parts:
        delta = part["centre"] - mean
        weight = part["n_rows"] / (n_rows + part["n_rows"])
        scatter = (
            scatter
            + part["scatter"].reshape(len(delta), -1)
            + np.outer(delta, delta) * n_rows * weight
        )
        n_rows = n_rows + part["n_rows"]
        mean = mean + delta * weight
    stddevs = np.sqrt(scatter.diagonal() / n_rows)
    is_varying = (stddevs > TOLERANCE) & np.isfinite(stddevs)
    scale = 1 / stddevs[is_varying]
    eigenvalues, eigenvectors = np.linalg.eigh(
        scatter[is_varying][:, is_varying] / n_rows * np.outer(scale, scale)
    )
    is_retained = eigenvalues >= _MIN_EIGENVALUE * eigenvalues.max(initial=0)
    axes = np.zeros((is_retained.sum(), len(mean)))
    axes[:, is_varying] = (
        eigenvectors[:, is_retained] / np.sqrt(eigenvalues[is_retained])
    ).T * scale
    return {
        "n_rows": n_rows,
        "n_varying": is_varying.sum(),
        "centre": mean,
        "axes": axes.ravel(),
    }


def fit_whitening(vectors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean (``centre``) and whitening matrix (``axes``) for each group of equal-length ``vector``s.

    Also returns ``n_rows`` and ``n_varying``, the number of non-constant dimensions. Constant ones are ignored.
    """
    partial_stats = summarise_in_tasks(
        vectors.select(*keys, "vector"), keys, _compute_scatter, _SCATTER_SCHEMA
    )
    return reduce_groups(partial_stats, keys, _compute_whitening, _WHITENING_SCHEMA)


def mahalanobis_length() -> Column:
    """Return the Mahalanobis distance of a row's ``vector``, using its group's columns from ``fit_whitening``."""
    dim = size("vector")

    def add_squared_projection(acc: Column, offset: Column) -> Column:
        terms = transform(
            "vector",
            lambda value, i: (value - col("centre")[i]) * col("axes")[offset + i],
        )
        return acc + aggregate(terms, lit(0.0), lambda total, term: total + term) ** 2

    return sqrt(
        aggregate(
            sequence(lit(0), size("axes") - 1, dim), lit(0.0), add_squared_projection
        )
    )
