"""Time arithmetic that is independent of the system and session time zones.

Local time is represented as *wall-clock seconds*: seconds since 1970-01-01 00:00:00 local time.
The time zone is applied once, then hours, weekdays and slots are derived with integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat_ws,
    date_from_unix_date,
    dayofmonth,
    expr,
    from_utc_timestamp,
    get,
    lit,
    month,
    pmod,
    split,
    timestamp_seconds,
    to_utc_timestamp,
    try_subtract,
    unix_date,
    unix_seconds,
    year,
)

MINUTE_S = 60
QUARTER_HOUR_S = 900
HOUR_S = 3_600
DAY_S = 86_400
WEEK_S = 7 * DAY_S

# Spark's timestamp range extends slightly beyond this on either side of the epoch.
MAX_EPOCH_S = 9_000_000_000_000

_TWO_DIGITS = ",".join(f"{number:02d}" for number in range(60))


def floor_to(seconds: Column, step: int) -> Column:
    """Round down to a multiple of ``step``, including before 1970. Return null on long overflow."""
    return try_subtract(seconds, pmod(seconds, lit(step)))


def period_number(seconds: Column, step: int) -> Column:
    """Return the index of the ``step``-second period containing ``seconds``, counted from 1970."""
    return call_function("div", seconds, lit(step)) - (seconds % step < 0).cast(
        "bigint"
    )


def is_later_by(later_s: Column, earlier_s: Column, seconds: int) -> Column:
    """Check whether ``later_s`` is more than ``seconds`` after ``earlier_s``, without overflowing on extreme values."""
    return coalesce(try_subtract(later_s, lit(seconds)) > earlier_s, lit(False))


def date_to_wall(date: Column) -> Column:
    """Return midnight at the start of ``date`` in wall-clock seconds."""
    return unix_date(date).cast("bigint") * DAY_S


def date_to_epoch(date: Column, zone: str) -> Column:
    """Return local midnight at the start of ``date`` in epoch seconds."""
    return unix_seconds(to_utc_timestamp(timestamp_seconds(date_to_wall(date)), zone))


def epoch_to_wall(epoch_s: Column, zone: str) -> Column:
    """Convert epoch seconds to wall-clock seconds in ``zone``."""
    return unix_seconds(from_utc_timestamp(timestamp_seconds(epoch_s), zone))


def wall_to_timestamp(wall_s: Column) -> Column:
    """Convert wall-clock seconds to a ``timestamp_ntz``."""
    return expr("timestamp_ntz'1970-01-01 00:00:00'") + wall_s.cast("interval second")


def epoch_to_local(epoch_s: Column, zone: str) -> Column:
    """Convert epoch seconds to a local ``timestamp_ntz`` in ``zone``."""
    return wall_to_timestamp(epoch_to_wall(epoch_s, zone))


def wall_to_date(wall_s: Column) -> Column:
    """Convert wall-clock seconds to a local date."""
    return date_from_unix_date(period_number(wall_s, DAY_S).cast("int"))


def second_of_day(wall_s: Column) -> Column:
    """Return the seconds since local midnight."""
    return pmod(wall_s, lit(DAY_S)).cast("int")


def hour_of_day(wall_s: Column) -> Column:
    """Return the local hour, 0 to 23."""
    return (second_of_day(wall_s) / HOUR_S).cast("int")


def minute_of_hour(wall_s: Column) -> Column:
    """Return the local minute, 0 to 59."""
    return (pmod(wall_s, lit(HOUR_S)) / MINUTE_S).cast("int")


def weekday(wall_s: Column) -> Column:
    """Return the weekday, Monday (0) to Sunday (6). The offset accounts for 1970-01-01 being a Thursday."""
    return (pmod(wall_s + 3 * DAY_S, lit(WEEK_S)) / DAY_S).cast("int")


def calendar_parts(wall_s: Column) -> dict[str, Column]:
    """Extract the year, month, day of the month, hour and minute."""
    date = wall_to_date(wall_s)
    return {
        "year": year(date),
        "month": month(date),
        "day": dayofmonth(date),
        "hour": hour_of_day(wall_s),
        "minute": minute_of_hour(wall_s),
    }


def is_workday(day_of_week: Column) -> Column:
    """Check whether the day is Monday to Friday, ignoring holidays."""
    return day_of_week < 5


def weekday_parts(wall_s: Column) -> dict[str, Column]:
    """Extract the weekday and a 0/1 workday flag."""
    day_of_week = weekday(wall_s)
    return {"weekday": day_of_week, "workday": is_workday(day_of_week).cast("int")}


def time_slot(wall_s: Column) -> Column:
    """Format the time of day as ``HH:mm:ss``. An array lookup is much faster than formatting a timestamp."""
    digits = split(lit(_TWO_DIGITS), ",")
    parts = (
        hour_of_day(wall_s),
        minute_of_hour(wall_s),
        pmod(wall_s, lit(MINUTE_S)).cast("int"),
    )
    return concat_ws(":", *(get(digits, part) for part in parts))


def wall_to_text(wall_s: Column) -> Column:
    """Format wall-clock seconds as ``yyyy-MM-dd HH:mm:ss``."""
    return concat_ws(" ", wall_to_date(wall_s).cast("string"), time_slot(wall_s))
