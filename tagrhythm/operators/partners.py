"""Top-k correlation search among the series of each job.

A job's series are split into *panels* of bounded size, and each pair of panels forms a *tile* of the correlation
matrix. Tasks aggregate a tile per season using matrix products and emit only the top k matches per series. Task
memory and the output rows per series and tile are therefore independent of job size and history length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sequence,
    struct,
)

from tagrhythm.functions.clock import DAY_S, period_number, second_of_day
from tagrhythm.functions.numeric import TOLERANCE, snap_to_zero
from tagrhythm.operators.grouped import Record, reduce_groups
from tagrhythm.operators.lookup import Lookup, hash_salt
from tagrhythm.operators.tables import top_rows
from tagrhythm.schemas import JOB_KEYS, SERIES_KEYS

PANEL_SERIES = 128

_SEASON_DAYS = 91
_TIMESTAMPS_PER_BATCH = 4_096
_TILES_PER_BATCH = 16
# A variance below this fraction of the mean square is treated as rounding noise.
_NOISE_TOLERANCE = 1e-13
# Round correlations to this many decimals for ranking, so that floating-point error does not break ties.
_RANKING_DECIMALS = 6

_SERIES_ID_COLUMNS = ("device_id", "tag_id")
_TILE_KEYS = (*JOB_KEYS, "left", "right")
_TILE_SUMS_SCHEMA = pa.schema(
    {"ids": pa.list_(pa.int64()), "sums": pa.list_(pa.float64())}
)
_PARTNER_COLUMNS = (
    *_SERIES_ID_COLUMNS,
    "other_device_id",
    "other_tag_id",
    "n_common",
    "closeness",
)
_PARTNERS_SCHEMA = pa.schema(
    dict.fromkeys(_PARTNER_COLUMNS, pa.list_(pa.int64()))
    | {"correlation": pa.list_(pa.float64())}
)


def _build_panel_matrices(
    day_rows: Sequence[Record], seconds: np.ndarray, width: int
) -> np.ndarray:
    """Build the value matrix and presence mask for a panel's series at the given seconds of a day."""
    matrices = np.zeros((2, width, len(seconds)))
    for row in day_rows:
        in_range = (row["seconds"] >= seconds[0]) & (row["seconds"] <= seconds[-1])
        indices = np.searchsorted(seconds, row["seconds"][in_range])
        matrices[0, row["seat"], indices], matrices[1, row["seat"], indices] = (
            row["values"][in_range],
            1,
        )
    return matrices


def _compute_season_sums(records: Iterator[Record]) -> Record:
    """Compute the count, sums, sums of squares and sum of products over each series pair's shared timestamps."""
    ids = sums = None
    for _, group in groupby(records, lambda record: record["day"]):
        day_rows = list(group)
        if sums is None:
            width = day_rows[0]["width"]
            ids = np.zeros((2, len(_SERIES_ID_COLUMNS), width), np.int64)
            sums = np.zeros((6, width, width))
        panels = [
            [row for row in day_rows if row["panel"] == row[side]]
            for side in ("left", "right")
        ]
        for series_ids, panel in zip(ids, panels):
            series_ids[:, [row["seat"] for row in panel]] = [
                [row[name] for row in panel] for name in _SERIES_ID_COLUMNS
            ]
        seconds = np.unique(np.concatenate([row["seconds"] for row in day_rows]))
        for batch in np.split(
            seconds, range(_TIMESTAMPS_PER_BATCH, len(seconds), _TIMESTAMPS_PER_BATCH)
        ):
            (x, has_x), (y, has_y) = (
                _build_panel_matrices(panel, batch, width) for panel in panels
            )
            factors = (
                (has_x, has_y),
                (x, has_y),
                (has_x, y),
                (x**2, has_y),
                (has_x, y**2),
                (x, y),
            )
            sums += [left @ right.T for left, right in factors]
    return {"ids": ids.ravel(), "sums": sums.ravel()}


def _top_correlations_in_tile(
    seasons: Iterator[Record], k: int, more_than: int
) -> Record:
    ids = sums = 0
    for season in seasons:
        # A series has ids of 0 in seasons where it is absent, so bitwise OR merges them.
        ids = ids | season["ids"]
        sums = sums + season["sums"]
    left, right = ids.reshape(2, len(_SERIES_ID_COLUMNS), -1)
    n, *totals = sums.reshape(6, left.shape[1], -1)
    with np.errstate(all="ignore"):
        means, squares, products = np.split(totals / n, [2, 4])
        variances = squares - means**2
        correlations = (products[0] - means.prod(axis=0)) / np.sqrt(variances).prod(
            axis=0
        )
        both_vary = (
            variances > np.maximum(TOLERANCE**2, _NOISE_TOLERANCE * squares)
        ).all(axis=0)
    eligible = (
        both_vary & (n > more_than) & (left[:, :, None] != right[:, None]).all(axis=0)
    )
    scores = np.where(
        eligible, np.abs(correlations) * 10**_RANKING_DECIMALS + 0.5, -1
    ).astype(np.int64)

    stats, results = [n.astype(np.int64), scores, correlations], []
    for row_ids, col_ids in [(left, right), (right, left)][
        : 1 + (season["left"] != season["right"])
    ]:
        top_k = np.lexsort(
            [*np.broadcast_to(col_ids[:, None], (2, *n.shape)), -stats[1]]
        )[:, :k]
        rows, ranks = np.nonzero(np.take_along_axis(stats[1], top_k, axis=1) >= 0)
        results.append(
            [
                *row_ids[:, rows],
                *col_ids[:, top_k[rows, ranks]],
                *(s[rows, top_k[rows, ranks]] for s in stats),
            ]
        )
        stats = [stat.T for stat in stats]
    return dict(zip(_PARTNERS_SCHEMA.names, map(np.concatenate, zip(*results))))


def find_top_correlated(
    df: DataFrame,
    series: Lookup,
    value_col: str,
    k: int,
    more_than: int,
    panel_series: int = PANEL_SERIES,
) -> DataFrame:
    """Return each series' top ``k`` matches by absolute ``correlation``, among other tags on other devices in its job.

    Each pair is compared over its ``n_common`` shared timestamps. That count must exceed ``more_than``, and neither
    series may be constant over them. Ties are broken by ascending ``other_tag_id``, then ``other_device_id``.

    Args:
        df: At most one ``value_col`` value per series and ``wall_s``.
        series: One row per series.
    """
    job_window = Window.partitionBy(*JOB_KEYS)
    index = row_number().over(job_window.orderBy(*_SERIES_ID_COLUMNS)) - 1
    n_series = count("*").over(job_window)
    panel_columns = {
        "panel": floor(index / panel_series),
        "seat": index % panel_series,
        "last_panel": floor((n_series - 1) / panel_series),
        "width": least(n_series, lit(panel_series)),
    }
    panel_lookup = series.narrowed(
        lambda table: table.select(*SERIES_KEYS).withColumns(panel_columns)
    )
    points = collect_list(
        struct(second_of_day(col("wall_s")).alias("second"), value_col)
    )
    by_day = df.groupBy(*SERIES_KEYS, period_number(col("wall_s"), DAY_S).alias("day"))
    daily_series = by_day.agg(
        points["second"].alias("seconds"), points[value_col].alias("values")
    )
    tiles = (
        panel_lookup.attach(daily_series, SERIES_KEYS, hash_salt("day"))
        .withColumn("other", explode(sequence(lit(0), "last_panel")))
        .withColumns(
            {"left": least("panel", "other"), "right": greatest("panel", "other")}
        )
        .withColumn("season", period_number(col("day"), _SEASON_DAYS))
        .drop("other", "last_panel")
    )
    seasons = reduce_groups(
        tiles,
        [*_TILE_KEYS, "season"],
        _compute_season_sums,
        _TILE_SUMS_SCHEMA,
        ["day"],
        _TILES_PER_BATCH,
    )
    tile_top_k = reduce_groups(
        seasons,
        _TILE_KEYS,
        partial(_top_correlations_in_tile, k=k, more_than=more_than),
        _PARTNERS_SCHEMA,
    )
    candidates = tile_top_k.select(
        *JOB_KEYS, inline(arrays_zip(*_PARTNERS_SCHEMA.names))
    )
    top_k = top_rows(
        candidates,
        SERIES_KEYS,
        [desc("closeness"), "other_tag_id", "other_device_id"],
        k,
    )
    correlation = snap_to_zero(col("correlation")).alias("correlation")
    return top_k.select(
        *SERIES_KEYS,
        "position",
        "other_device_id",
        "other_tag_id",
        "n_common",
        correlation,
    )
