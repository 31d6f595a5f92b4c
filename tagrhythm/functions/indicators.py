"""One-hot calendar features and the linear model that uses them.

All series share one fixed layout of 135 indicators, of which at most six are active at a time. Each
row is therefore encoded sparsely as six indices into that layout, never as a dense vector.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, get, lit, split, when, zeroifnull

from tagrhythm.functions.clock import calendar_parts, is_workday, weekday

_LEVELS = {
    "month": range(1, 13),
    "day": range(1, 32),
    "hour": range(24),
    "minute": range(60),
    "weekday": range(7),
}

CALENDAR = tuple(_LEVELS)
INDICATORS = (
    "workday",
    *(f"{part}_{level}" for part, levels in _LEVELS.items() for level in levels),
)
WORKDAY = INDICATORS.index("workday")
MAX_ACTIVE_INDICATORS = 1 + len(_LEVELS)

_OFFSETS = {
    part: INDICATORS.index(f"{part}_{levels[0]}") - levels[0]
    for part, levels in _LEVELS.items()
}

# Seasonal cycles from shortest to longest, each mapped to the indices of its indicators.
_CYCLE_PARTS = {
    "daily": ("hour", "minute"),
    "weekly": ("workday", "weekday"),
    "monthly": "day",
    "yearly": "month",
}
CYCLES = {
    cycle: [
        position for position, name in enumerate(INDICATORS) if name.startswith(parts)
    ]
    for cycle, parts in _CYCLE_PARTS.items()
}


def calendar_columns(wall_s: Column) -> dict[str, Column]:
    """Derive the ``CALENDAR`` columns from a local time. Encoding and prediction require these columns."""
    parts = calendar_parts(wall_s) | {"weekday": weekday(wall_s)}
    return {part: parts[part] for part in CALENDAR}


def one_hot_calendar() -> list[Column]:
    """Return the indices of a row's active ``INDICATORS`` in ascending order. The first is null on weekends."""
    level_indices = (expr(f"{part} + {offset}") for part, offset in _OFFSETS.items())
    return [when(is_workday(col("weekday")), WORKDAY), *level_indices]


def indicator_name(position: Column) -> Column:
    """Return the name of the indicator at ``position``, such as ``hour_9``."""
    return get(split(lit(",".join(INDICATORS)), ","), position)


def calendar_prediction(intercept: Column, weights: Column) -> Column:
    """Compute a calendar model's prediction for a row. Unseen levels have null weights and contribute 0."""
    return sum(
        (zeroifnull(get(weights, position)) for position in one_hot_calendar()),
        intercept,
    )
