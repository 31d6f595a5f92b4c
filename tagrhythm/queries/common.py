"""Shared setup helpers for queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, desc

from tagrhythm.config import Settings
from tagrhythm.operators.catalog import filter_tag_type, metric_catalog
from tagrhythm.operators.lookup import Lookup
from tagrhythm.operators.readings import attach_metadata, usable_readings
from tagrhythm.plans.analysis import Analysis
from tagrhythm.plans.preparation import Preparation
from tagrhythm.sources.inputs import read_inputs, read_table
from tagrhythm.sources.scratch import create_scratch_folder
from tagrhythm.sources.stores import Store


def prepare(spark: SparkSession, data_dir: str, settings: Settings) -> Preparation:
    return Preparation(read_inputs(spark, data_dir), settings)


def analyse(spark: SparkSession, data_dir: str, settings: Settings) -> Analysis:
    return Analysis(prepare(spark, data_dir, settings))


def analysed_catalog(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    tables = (
        read_table(spark, data_dir, name) for name in ("device_tags", "sensor_tags")
    )
    return metric_catalog(*tables, settings.tag_type)


def analysed_readings(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Return the finite readings of all tags of the analysed type, whether or not a job requests them."""
    tags = filter_tag_type(
        read_table(spark, data_dir, "sensor_tags"), settings.tag_type
    ).select("tag_id")
    return attach_metadata(
        usable_readings(read_table(spark, data_dir, "readings")), Lookup.measured(tags)
    )


def find_id_with_most_tags(prepared: Preparation, id_col: str) -> int | None:
    """Return the ``building_id`` or ``device_id`` with the most analysed tags, breaking ties by lowest id."""
    tag_counts = prepared.job_tags.groupBy(id_col).agg(
        count_distinct("tag_id").alias("n_tags")
    )
    top_row = tag_counts.orderBy(desc("n_tags"), id_col).first()
    return None if top_row is None else top_row[id_col]


def create_scratch_store(spark: SparkSession, numbered_runs: bool = False) -> Store:
    return Store(spark, create_scratch_folder(spark, "store"), numbered_runs)
