"""Fit, apply and score a linear calendar model per series."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    posexplode,
    try_divide,
    var_pop,
    when,
)

from tagrhythm.functions.indicators import (
    CYCLES,
    INDICATORS,
    calendar_prediction,
    indicator_name,
)
from tagrhythm.functions.numeric import TOLERANCE, exceeds, finite_or_null, snap_to_zero
from tagrhythm.operators.grouped import Record
from tagrhythm.operators.lookup import Lookup, week_salt
from tagrhythm.operators.moments import Moments, partial_moments, reduce_moments

MODEL_FIELDS = pa.schema(
    {
        "n_train": pa.int64(),
        "r2_train": pa.float64(),
        "intercept": pa.float64(),
        "weights": pa.list_(pa.float64()),
    }
)

# Size of one model's weights in a row, including the array header.
WEIGHTS_BYTES = 8 * len(INDICATORS) + 32

# Eigenvalues below this per-row threshold are rounding noise from exactly collinear indicators.
_NOISE_PER_ROW = 1e-12


def solve_ridges(
    moments: Moments, penalties: Iterable[float], excluded: Sequence[int] = ()
) -> Iterator[tuple[float, np.ndarray]]:
    """Yield the fitted intercept and weights for each ridge penalty, omitting the ``excluded`` indicators.

    No reference level is dropped, so many solutions fit equally well but differ on combinations unseen
    in training. The minimum-norm solution is used; the intercept is not included in the norm.
    """
    varying = np.setdiff1d(moments.varying, excluded, assume_unique=True)
    eigenvalues, eigenvectors = np.linalg.eigh(moments.scatter(varying))
    nonzero = eigenvalues > _NOISE_PER_ROW * moments.n_rows
    basis = eigenvectors[:, nonzero]
    for penalty in penalties:
        weights = np.zeros(len(INDICATORS))
        weights[varying] = basis @ (
            basis.T @ moments.level_sums[varying] / (eigenvalues[nonzero] + penalty)
        )
        yield moments.mean - moments.level_counts[varying] @ weights[
            varying
        ] / moments.n_rows, weights


def solve(moments: Moments, excluded: Sequence[int] = ()) -> tuple[float, np.ndarray]:
    """Return the intercept and minimum-norm least-squares weights, with no ridge penalty."""
    return next(solve_ridges(moments, [0.0], excluded))


def _snap_to_zero(values: np.ndarray | float) -> np.ndarray:
    return np.where(np.abs(values) < TOLERANCE, 0.0, values)


def _training_score(moments: Moments, weights: np.ndarray) -> float | None:
    if moments.n_rows < 2:
        return None
    if moments.high - moments.low < TOLERANCE:
        return 1.0
    r2 = weights @ moments.level_sums[: len(INDICATORS)] / moments.squares
    return float(_snap_to_zero(np.clip(r2, 0.0, 1.0))) if np.isfinite(r2) else None


def least_squares_model(moments: Moments) -> Record:
    """Fit a model from ``moments`` and return a ``MODEL_FIELDS`` record. Levels unseen in training get null weights."""
    intercept, weights = solve(moments)
    seen = moments.level_counts > 0
    return {
        "n_train": int(moments.n_rows),
        "r2_train": _training_score(moments, weights),
        "intercept": float(_snap_to_zero(intercept)),
        "weights": [
            weight if is_seen else None
            for weight, is_seen in zip(_snap_to_zero(weights).tolist(), seen)
        ],
    }


def fit_linear_by_group(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Regress ``value`` on the indicators of the ``CALENDAR`` columns for each series, using all input rows."""
    return reduce_moments(
        partial_moments(df, keys), keys, least_squares_model, MODEL_FIELDS
    )


def _cycle_shares(moments: Moments) -> Record:
    cycles = list(CYCLES.values())
    exclusions = (list(chain(*cycles[n_used:])) for n_used in range(1, len(cycles) + 1))
    scores = [
        _training_score(moments, solve(moments, excluded)[1]) for excluded in exclusions
    ]
    if None in scores:
        return dict.fromkeys(["r2_train", *CYCLES])
    # The baseline is the intercept-only model, which already fits a constant series exactly.
    gains = np.diff(scores, prepend=_training_score(moments, np.zeros(len(INDICATORS))))
    return {"r2_train": scores[-1], **dict(zip(CYCLES, _snap_to_zero(gains).tolist()))}


def cycle_shares(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each series' ``r2_train`` and the incremental R-squared of each of the ``CYCLES``, shortest first.

    In a short window, longer and shorter cycles can be confounded, so shared variance is attributed to the shorter.
    """
    schema = pa.schema(dict.fromkeys(["r2_train", *CYCLES], pa.float64()))
    return reduce_moments(partial_moments(df, keys), keys, _cycle_shares, schema)


def with_prediction(df: DataFrame, output_col: str) -> DataFrame:
    """Replace each row's ``intercept`` and ``weights`` with the prediction for its calendar columns."""
    predicted = df.withColumn(
        output_col, calendar_prediction(col("intercept"), col("weights"))
    )
    return predicted.withColumn(output_col, snap_to_zero(col(output_col))).drop(
        "intercept", "weights"
    )


def predict_by_group(df: DataFrame, models: Lookup, keys: Sequence[str]) -> DataFrame:
    """Add ``fitted`` and the model's other columns to the rows of series that have a model."""
    return with_prediction(models.attach(df, keys, week_salt()), "fitted")


def model_terms(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each model into ``term, weight`` rows for the intercept and each level seen in training."""
    coefficients = concat(array("intercept"), "weights")
    terms = models.select(*keys, posexplode(coefficients).alias("place", "weight"))
    term_name = when(col("place") == 0, "intercept").otherwise(
        indicator_name(col("place") - 1)
    )
    return terms.where(col("weight").isNotNull()).select(
        *keys, term_name.alias("term"), "weight"
    )


def r2_score(actual: Column, fitted: Column) -> Column:
    """Return the aggregate ``1 - SSE/SST``, which can be negative and is null for fewer than two rows.

    If the actual values are constant, the score is 1 for an exact fit and 0 otherwise.
    """
    squared_error = F.sum(F.pow(snap_to_zero(actual - fitted), 2))
    unexplained = try_divide(squared_error, var_pop(actual) * count(actual))
    is_constant = F.max(actual) - F.min(actual) < TOLERANCE
    score = when(is_constant, (squared_error == 0).cast("double")).otherwise(
        snap_to_zero(1 - unexplained)
    )
    return when(count(actual) > 1, finite_or_null(score))


def select_regular(scores: DataFrame, min_r2: float) -> DataFrame:
    """Keep series whose calendar model scores above ``min_r2``. Only the training score is considered."""
    return scores.where(exceeds(col("r2_train"), min_r2))
