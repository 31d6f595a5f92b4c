"""Shared classifier utilities: bounded sampling of labelled documents and an L-BFGS optimiser."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tagrhythm.llm.corpus import key_columns, valid_utf8_text


def labelled_sample(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to ``max_examples`` ids by hash and return their documents' key, ``text`` and boolean ``label``.

    ``labels`` has ``doc_id`` and ``label``. Rows with nulls are dropped, and conflicting labels resolve to 1.
    """
    valid = labels.select(
        "doc_id", (col("label").cast("int") > 0).alias("label")
    ).dropna()
    matched = (
        valid.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled = matched.orderBy(xxhash64("doc_id")).limit(max_examples)
    texts = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    return texts.select(*key_columns(), valid_utf8_text().alias("text"), "label")


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Run L-BFGS on a non-negative loss and its gradient until the relative improvement falls below ``tolerance``."""
    point, history = initial_point, deque(maxlen=20)
    loss, gradient = objective(point)
    while True:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            direction = (
                direction
                * (history[-1][0] @ history[-1][1])
                / (history[-1][1] @ history[-1][1])
            )
        else:
            direction = direction / max(np.linalg.norm(gradient), 1)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_diff @ direction / (step @ grad_diff)
            )

        while (trial := objective(point + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        if direction @ (trial[1] - gradient) > 1e-12:
            history.append((direction, trial[1] - gradient))
        point, improvement, (loss, gradient) = point + direction, loss - trial[0], trial
        if not improvement > tolerance * max(loss, 1):
            return point
