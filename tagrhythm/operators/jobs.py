"""Operations on the job list, which defines the analysis windows for each building."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    explode,
    lag,
    lead,
    lit,
    max_by,
    month,
    sequence,
    trunc,
    when,
    year,
)

from tagrhythm.functions.clock import date_to_epoch
from tagrhythm.schemas import JOB_KEYS


def _is_valid() -> Column:
    return col("start_date") < col("trigger_date")


def _latest_valid_entries(entries: DataFrame) -> DataFrame:
    latest_aggs = F.max("job_id").alias("job_id"), max_by("start_date", "job_id").alias(
        "start_date"
    )
    return entries.where(_is_valid()).groupBy(*JOB_KEYS).agg(*latest_aggs)


def job_windows(entries: DataFrame, timezone: str) -> DataFrame:
    """Return the latest valid entry per building and trigger date, with its window ``[start_s, end_s)``."""
    bounds = {"start_s": "start_date", "end_s": "trigger_date"}
    return _latest_valid_entries(entries).withColumns(
        {
            name: date_to_epoch(col(date_col), timezone)
            for name, date_col in bounds.items()
        }
    )


def rejected_entries(entries: DataFrame) -> DataFrame:
    """Return entries that won't run, with a ``reason``: ``invalid`` dates, or ``superseded`` by a later entry."""
    rejected = entries.join(_latest_valid_entries(entries), "job_id", "left_anti")
    return rejected.withColumn(
        "reason", when(_is_valid(), "superseded").otherwise("invalid")
    )


def with_adjacent_jobs(jobs: DataFrame) -> DataFrame:
    """Add ``previous_date``, ``next_date`` and ``next_end_s`` from the same building's adjacent jobs."""
    building_window = Window.partitionBy("building_id").orderBy("trigger_date")
    return jobs.withColumns(
        {
            "previous_date": lag("trigger_date").over(building_window),
            "next_date": lead("trigger_date").over(building_window),
            "next_end_s": lead("end_s").over(building_window),
        }
    )


def as_of_trigger(jobs: DataFrame) -> DataFrame:
    """Add a ``known_by_s`` cutoff that limits each job to readings received by the end of its window."""
    return jobs.withColumn("known_by_s", col("end_s"))


def shift_windows_forward(jobs: DataFrame, days: int, timezone: str) -> DataFrame:
    """Replace each job's window with one that starts on the trigger date and lasts ``days`` days."""
    end_s = date_to_epoch(date_add("trigger_date", days), timezone)
    return jobs.select(*JOB_KEYS, col("end_s").alias("start_s"), end_s.alias("end_s"))


def monthly_entries(entries: DataFrame) -> DataFrame:
    """Generate one job entry for each month start in the window of each building's latest job."""
    latest_jobs = (
        _latest_valid_entries(entries)
        .groupBy("building_id")
        .agg(
            max_by("job_id", "trigger_date").alias("job_id"),
            max_by("start_date", "trigger_date").alias("start_date"),
            F.max("trigger_date").alias("last_date"),
        )
    )
    n_months = (
        (year("last_date") - year("start_date")) * 12
        + month("last_date")
        - month("start_date")
    )
    months = latest_jobs.where(n_months > 0).withColumn(
        "month", explode(sequence(lit(1), n_months))
    )
    trigger_date = add_months(trunc("start_date", "month"), col("month"))
    return months.select(
        "job_id", "building_id", "start_date", trigger_date.alias("trigger_date")
    )
