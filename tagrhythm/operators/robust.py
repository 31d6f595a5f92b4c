"""Huber regression on the calendar indicators, which reduces the influence of spikes and zero-filled values.

The least-squares model is refined with damped Newton steps, each a weighted least-squares problem
solved from its moments. A series within the row limit runs all its iterations in a single task.
A longer one runs the same iterations as Spark jobs over its distributed rows.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, transform

from tagrhythm.functions.indicators import CALENDAR, INDICATORS
from tagrhythm.functions.numeric import TOLERANCE
from tagrhythm.operators.grouped import (
    Columns,
    Record,
    reduce_groups,
    summarise_groups,
    summarise_in_tasks,
)
from tagrhythm.operators.lookup import Lookup
from tagrhythm.operators.moments import (
    MOMENT_FIELDS,
    Moments,
    packed_positions,
    total,
    unpack_positions,
)
from tagrhythm.operators.regression import WEIGHTS_BYTES, predict_by_group, solve
from tagrhythm.operators.tables import union_batches
from tagrhythm.sources.scratch import materialize

log = logging.getLogger(__name__)

# Huber's tuning constant: the loss is linear for errors beyond this multiple of the RMS error.
DELTA_PER_RMS = 1.345
MAX_ROWS_IN_TASK = 200_000

# The loss has zero curvature at outliers. Giving them this fraction of their IRLS weight keeps each step finite.
_DAMPING = 0.01
# The search has converged when a step's expected gain is below this fraction of the loss.
_MIN_GAIN = 1e-11
# Raise an error if the search has not converged after this many steps. It typically takes dozens.
_MAX_STEPS = 10_000

# Per-series optimiser state. A correction vector holds the intercept update followed by the weight updates.
# ``best`` is the best correction so far, ``trial`` the next candidate, and ``gain`` its expected loss reduction.
_SEARCH_STATE_SCHEMA = pa.schema(
    {
        "delta": pa.float64(),
        "start_loss": pa.float64(),
        "final_loss": pa.float64(),
        "steps": pa.int32(),
        "done": pa.bool_(),
        "gain": pa.float64(),
        "best": pa.list_(pa.float64()),
        "trial": pa.list_(pa.float64()),
    }
)
_EVALUATION_SCHEMA = pa.schema(
    [*MOMENT_FIELDS, ("loss", pa.float64()), ("n_errors", pa.int64())]
)


def _init_search(mse: float) -> Record:
    delta = DELTA_PER_RMS * np.sqrt(mse)
    skip_fit = not TOLERANCE <= delta < np.inf
    zeros = np.zeros(1 + len(INDICATORS))
    losses = {"start_loss": 0.0, "final_loss": 0.0, "gain": 0.0}
    return losses | {
        "delta": 0.0 if skip_fit else delta,
        "steps": 0,
        "done": skip_fit,
        "best": zeros,
        "trial": zeros,
    }


def _evaluate_loss(
    positions: np.ndarray, errors: np.ndarray, delta: float
) -> tuple[float, Moments]:
    """Return the total Huber loss of ``errors`` and the least-squares moments for the next Newton step."""
    gradient = np.clip(errors, -delta, delta)
    curvature = np.where(
        gradient == errors, 1.0, _DAMPING * delta / np.maximum(np.abs(errors), delta)
    )
    return gradient @ (errors - gradient / 2), Moments.of(
        positions, gradient / curvature, curvature
    )


def _advance_search(
    state: Record, loss: float, moments: Moments, n_errors: int
) -> Record:
    """Accept the trial and compute the next step if it reduced the loss; otherwise halve the step size."""
    mean_loss = loss / n_errors
    is_first = state["steps"] == 0
    if is_first or mean_loss < state["final_loss"]:
        intercept, weights = solve(moments)
        state = state | {
            "start_loss": mean_loss if is_first else state["start_loss"],
            "final_loss": mean_loss,
            "gain": (
                moments.n_rows * moments.mean**2
                + weights @ moments.level_sums[: len(weights)]
            )
            / 2
            / n_errors,
            "best": state["trial"],
            "trial": state["trial"] + np.append(intercept, weights),
        }
    else:
        state = state | {
            "trial": (state["best"] + state["trial"]) / 2,
            "gain": state["gain"] / 2,
        }
    done = not state["gain"] > _MIN_GAIN * state["final_loss"]
    if not done and state["steps"] + 1 >= _MAX_STEPS:
        raise ArithmeticError(
            f"a robust fit has not converged after {_MAX_STEPS} steps"
        )
    return state | {"steps": state["steps"] + 1, "done": done}


def _search_in_task(series: Columns) -> Record:
    positions = unpack_positions(series["positions"])
    errors = series["error"]
    state = _init_search(np.mean(errors**2))
    while not state["done"]:
        intercept = state["trial"][0]
        weights = np.append(state["trial"][1:], 0.0)
        residuals = errors - intercept - weights[positions].sum(axis=0)
        state = _advance_search(
            state, *_evaluate_loss(positions, residuals, state["delta"]), len(errors)
        )
    return state


def _evaluate_part(part: Columns) -> Record:
    loss, moments = _evaluate_loss(
        unpack_positions(part["positions"]), part["error"], part["delta"][0]
    )
    return moments.as_record() | {"loss": loss, "n_errors": len(part["error"])}


def _advance_from_parts(parts: Iterable[Record]) -> Record:
    parts = list(parts)
    loss, n_errors = (
        sum(part[name] for part in parts) for name in ("loss", "n_errors")
    )
    return _advance_search(
        parts[0], loss, total(map(Moments.from_record, parts)), n_errors
    )


def _search_across_tasks(errors: DataFrame, keys: Sequence[str]) -> DataFrame:
    errors = materialize(errors, "errors")
    mse_df = errors.groupBy(*keys).agg(avg(F.pow("error", 2)).alias("mean_square"))
    states = reduce_groups(
        mse_df,
        keys,
        lambda rows: _init_search(next(rows)["mean_square"]),
        _SEARCH_STATE_SCHEMA,
    )
    converged = []
    while True:
        states = materialize(states, "searches")
        converged.append(states.where("done"))
        active = states.where("NOT done")
        n_active = active.count()
        if not n_active:
            return union_batches(*converged)
        log.info("robust fit: step %d for %d long series", len(converged), n_active)
        trial = col("trial")[0].alias("intercept"), F.slice(
            "trial", 2, len(INDICATORS)
        ).alias("weights")
        fitted = predict_by_group(
            errors,
            Lookup(active.select(*keys, "delta", *trial), n_active, WEIGHTS_BYTES),
            keys,
        )
        residuals = fitted.select(
            *keys,
            packed_positions(),
            "delta",
            (col("error") - col("fitted")).alias("error"),
        )
        parts = summarise_in_tasks(residuals, keys, _evaluate_part, _EVALUATION_SCHEMA)
        states = reduce_groups(
            parts.join(active, list(keys)),
            keys,
            _advance_from_parts,
            _SEARCH_STATE_SCHEMA,
        )


def fit_robust_models(
    predictions: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    max_rows_in_task: int = MAX_ROWS_IN_TASK,
) -> DataFrame:
    """Refit least-squares ``models`` to minimise the mean Huber loss of their ``predictions``.

    Returns one row per series with the new ``intercept`` and ``weights``, the Huber ``delta``, the
    ``start_loss`` and ``final_loss``, and the number of ``steps`` taken.
    """
    errors = predictions.withColumn("error", col("value") - col("fitted"))
    is_short = col("n_train") <= max_rows_in_task
    short_series = errors.where(is_short).select(*keys, packed_positions(), "error")
    states = summarise_groups(short_series, keys, _search_in_task, _SEARCH_STATE_SCHEMA)
    if not models.where(~is_short).isEmpty():
        long_series = errors.where(~is_short).select(
            *keys, "wall_s", *CALENDAR, "error"
        )
        states = states.unionByName(_search_across_tasks(long_series, keys))
    intercept = col("intercept") + col("best")[0]
    weights = transform(
        "weights", lambda weight, index: weight + col("best")[index + 1]
    )
    return models.join(states, list(keys)).select(
        *keys,
        "delta",
        "start_loss",
        "final_loss",
        "steps",
        intercept.alias("intercept"),
        weights.alias("weights"),
    )
