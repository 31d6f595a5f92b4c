"""Comparisons that are robust to floating-point error.

Sums depend on the order in which partitions are merged. Treating anything under ``TOLERANCE`` as
zero keeps threshold checks and risk levels deterministic across runs and clusters.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

TOLERANCE = 1e-8


def is_finite(value: Column) -> Column:
    """Check whether ``value`` is finite, propagating nulls. NaN fails because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def snap_to_zero(value: Column) -> Column:
    """Replace values whose magnitude is below the tolerance with zero."""
    return when(F.abs(value) < TOLERANCE, 0.0).otherwise(value)


def exceeds(value: Column | float, threshold: Column | float) -> Column:
    """Check whether ``value`` exceeds ``threshold`` by more than the tolerance; false if either is null."""
    return coalesce(lit(value) - threshold > TOLERANCE, lit(False))


def is_at_least(value: Column, threshold: Column) -> Column:
    """Check whether ``value`` is at least ``threshold``, within the tolerance."""
    return threshold - value < TOLERANCE


def abs_residual(actual: Column, fitted: Column) -> Column:
    """Return the absolute residual, or zero if it is below the tolerance."""
    return snap_to_zero(F.abs(actual - fitted))


def risk_index(residual: Column, low: Column, high: Column) -> Column:
    """Count the thresholds that the residual meets or exceeds: 0, 1 or 2."""
    return is_at_least(residual, low).cast("int") + is_at_least(residual, high).cast(
        "int"
    )
