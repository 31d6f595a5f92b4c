"""Mergeable sufficient statistics for the calendar regression.

A least-squares fit needs only the co-occurrence count of each indicator pair and the sum of the
values for each indicator. Each task pre-aggregates its rows into these moments before the shuffle,
so the solver receives a few small rows regardless of series length. Counting the pairs with
NumPy avoids exploding each row into 21 rows in Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, shiftleft

from tagrhythm.functions.indicators import (
    INDICATORS,
    MAX_ACTIVE_INDICATORS,
    calendar_columns,
    one_hot_calendar,
)
from tagrhythm.operators.grouped import (
    Columns,
    Record,
    iter_chunks,
    reduce_groups,
    summarise_in_tasks,
)

# An extra index represents "not a workday", so that every row has the same number of active
# positions. It is never used as a model term.
WEEKEND_INDEX = len(INDICATORS)
DESIGN_WIDTH = WEEKEND_INDEX + 1

MOMENT_FIELDS = pa.schema(
    {
        "n_rows": pa.float64(),
        "mean": pa.float64(),
        "squares": pa.float64(),
        "low": pa.float64(),
        "high": pa.float64(),
        "level_sums": pa.list_(pa.float64()),
        "pair_cells": pa.list_(pa.int16()),
        "pair_counts": pa.list_(pa.float64()),
    }
)

_FIRST, _SECOND = np.triu_indices(MAX_ACTIVE_INDICATORS)
# At or above this row count, the moments are smaller than the raw rows.
_HOT_TAG_ROWS = 512


def packed_positions() -> Column:
    """Pack a row's six indicator positions into one bigint, one per byte, for transfer to Arrow."""
    workday, *others = one_hot_calendar()
    positions = [coalesce(workday, lit(WEEKEND_INDEX)), *others]
    shifted = (
        shiftleft(position.cast("bigint"), 8 * byte)
        for byte, position in enumerate(positions)
    )
    return reduce(lambda left, right: left.bitwiseOR(right), shifted).alias("positions")


def unpack_positions(packed: np.ndarray) -> np.ndarray:
    """Unpack the output of ``packed_positions`` into an array of shape ``(MAX_ACTIVE_INDICATORS, rows)``."""
    return (
        packed.astype("<i8", copy=False)
        .view(np.uint8)
        .reshape(-1, 8)
        .T[:MAX_ACTIVE_INDICATORS]
        .astype(np.int16, order="C")
    )


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for a set of optionally weighted rows.

    Attributes:
        n_rows: Row count, or total weight if the rows are weighted.
        mean, low, high: Mean, minimum and maximum value.
        squares: Sum of squared deviations from the mean.
        level_sums: Per indicator, the sum of deviations from the mean over rows where it is 1.
        pairs: Upper triangle of the indicator co-occurrence matrix.
    """

    n_rows: float
    mean: float
    squares: float
    low: float
    high: float
    level_sums: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(
        cls,
        positions: np.ndarray,
        values: np.ndarray,
        weights: np.ndarray | None = None,
    ) -> Moments:
        """Compute moments from values and their unpacked indicator positions."""
        mean = np.average(values, weights=weights)
        deviations = values - mean
        weighted = deviations if weights is None else weights * deviations
        cells = (positions[_FIRST] * DESIGN_WIDTH + positions[_SECOND]).ravel()
        pairs = np.bincount(
            cells,
            None if weights is None else np.tile(weights, len(_FIRST)),
            DESIGN_WIDTH * DESIGN_WIDTH,
        )
        return cls(
            n_rows=float(len(values) if weights is None else weights.sum()),
            mean=mean,
            squares=weighted @ deviations,
            low=values.min(),
            high=values.max(),
            level_sums=np.bincount(
                positions.ravel(),
                np.tile(weighted, MAX_ACTIVE_INDICATORS),
                DESIGN_WIDTH,
            ),
            pairs=pairs.reshape(DESIGN_WIDTH, DESIGN_WIDTH).astype(float),
        )

    @classmethod
    def from_record(cls, record: Record) -> Moments:
        """Deserialize a record produced by ``as_record``."""
        pairs = np.zeros(DESIGN_WIDTH * DESIGN_WIDTH)
        pairs[record["pair_cells"]] = record["pair_counts"]
        return cls(
            *(record[name] for name in MOMENT_FIELDS.names[:-2]),
            pairs.reshape(DESIGN_WIDTH, DESIGN_WIDTH),
        )

    def as_record(self) -> Record:
        """Serialize to a ``MOMENT_FIELDS`` record. Pair counts are stored sparsely because most are zero."""
        record = dict(vars(self))
        pairs = record.pop("pairs").ravel()
        cells = np.flatnonzero(pairs > 0)
        return record | {
            "pair_cells": cells.astype(np.int16),
            "pair_counts": pairs[cells],
        }

    @classmethod
    def from_bytes(cls, packed: bytes) -> Moments:
        """Deserialize bytes produced by ``as_bytes``."""
        scalars, level_sums, pairs = np.split(
            np.frombuffer(packed, "<f8"), [5, 5 + DESIGN_WIDTH]
        )
        cells, counts = pairs.reshape(2, -1)
        return cls.from_record(
            dict(
                zip(
                    MOMENT_FIELDS.names,
                    [*scalars, level_sums, cells.astype(int), counts],
                )
            )
        )

    def as_bytes(self) -> bytes:
        """Serialize the values of ``as_record`` as a flat array of doubles."""
        return np.hstack(list(self.as_record().values()), dtype="<f8").tobytes()

    def __add__(self, other: Moments) -> Moments:
        n_rows = self.n_rows + other.n_rows
        delta = other.mean - self.mean
        self_shift = -delta * other.n_rows / n_rows
        other_shift = delta * self.n_rows / n_rows
        correction = self.level_counts * self_shift + other.level_counts * other_shift
        return Moments(
            n_rows=n_rows,
            mean=self.mean - self_shift,
            squares=self.squares + other.squares + delta * other_shift * other.n_rows,
            low=min(self.low, other.low),
            high=max(self.high, other.high),
            level_sums=self.level_sums + other.level_sums + correction,
            pairs=self.pairs + other.pairs,
        )

    @property
    def level_counts(self) -> np.ndarray:
        return self.pairs.diagonal()

    @property
    def varying(self) -> np.ndarray:
        """Positions of the non-constant indicators."""
        counts = self.level_counts[:WEEKEND_INDEX]
        return np.flatnonzero((counts > 0) & (counts < self.n_rows))

    def scatter(self, levels: np.ndarray) -> np.ndarray:
        """Return the scatter matrix ``X'X`` of the selected indicator columns after centring."""
        counts = self.level_counts[levels]
        upper = self.pairs[levels][:, levels]
        return (
            np.maximum(upper, upper.T) * self.n_rows - np.outer(counts, counts)
        ) / self.n_rows


def total(partials: Iterable[Moments]) -> Moments:
    """Merge partial moments into a single ``Moments``."""
    return reduce(Moments.__add__, partials)


def partial_moments(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute moments of ``wall_s`` and ``value`` per series and task, without a shuffle."""

    def compute_moments(group: Columns) -> Record:
        return Moments.of(
            unpack_positions(group["positions"]), group["value"]
        ).as_record()

    return summarise_in_tasks(
        df.select(*keys, packed_positions(), "value"),
        keys,
        compute_moments,
        MOMENT_FIELDS,
    )


def preaggregate_hot_tags(readings: DataFrame) -> DataFrame:
    """Pre-aggregate each hot tag into ``moments`` within each task, before interleaved readings are shuffled by tag.

    Other readings remain individual rows of ``positions`` and ``value``. This is stateless, so it supports streaming.
    """

    def preaggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            tags, positions, values = (
                chunk[name].to_numpy() for name in ("tag_id", "positions", "value")
            )
            unique_tags, counts = np.unique(tags, return_counts=True)
            yield from chunk.filter(
                np.isin(tags, unique_tags[counts < _HOT_TAG_ROWS])
            ).to_batches()
            for tag in unique_tags[counts >= _HOT_TAG_ROWS]:
                moments = Moments.of(
                    unpack_positions(positions[tags == tag]), values[tags == tag]
                )
                row = {
                    "tag_id": tag,
                    "positions": 0,
                    "value": 0.0,
                    "moments": moments.as_bytes(),
                }
                yield pa.RecordBatch.from_pylist([row], chunk.schema)

    with_calendar = readings.withColumns(calendar_columns(col("wall_s")))
    encoded = with_calendar.select(
        "tag_id", packed_positions(), "value", lit(None).cast("binary").alias("moments")
    )
    return encoded.mapInArrow(preaggregate, encoded.schema)


def moments_from_preaggregated(pdf: pd.DataFrame) -> Iterator[Moments]:
    """Yield partial moments for both the aggregated and the raw rows from ``preaggregate_hot_tags``."""
    yield from map(Moments.from_bytes, pdf["moments"].dropna())
    if len(raw_rows := pdf[pdf["moments"].isna()]):
        yield Moments.of(
            unpack_positions(raw_rows["positions"].to_numpy()),
            raw_rows["value"].to_numpy(),
        )


def reduce_moments(
    partials: DataFrame,
    keys: Sequence[str],
    finalize: Callable[[Moments], Record],
    schema: pa.Schema,
) -> DataFrame:
    """Merge the partial moments of each series and apply ``finalize`` to produce one row matching ``schema``."""

    def merge_and_finalize(records: Iterable[Record]) -> Record:
        return finalize(total(map(Moments.from_record, records)))

    return reduce_groups(partials, keys, merge_and_finalize, schema)
