"""Catalog operators that map a building to its customer's devices, tags and metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnull, lit, nullif, when

from tagrhythm.functions.names import normalize_metric_name
from tagrhythm.operators.tables import drop_incomplete

CATALOG_COLUMNS = ("customer_id", "device_id", "tag_name", "tag_id")


def filter_tag_type(sensor_tags: DataFrame, tag_type: int) -> DataFrame:
    """Return the registered tags of the given type."""
    return sensor_tags.where(col("tag_type") == tag_type)


def join_tag_catalog(device_tags: DataFrame, sensor_tags: DataFrame) -> DataFrame:
    """Return the ``device_tags`` rows whose tag exists in ``sensor_tags``, without cleaning or deduplication."""
    return device_tags.join(sensor_tags, "tag_id", "left_semi").select(*CATALOG_COLUMNS)


def metric_catalog(
    device_tags: DataFrame, sensor_tags: DataFrame, tag_type: int
) -> DataFrame:
    """Return distinct ``customer_id, device_id, tag_id, metric`` from the complete rows for tags of ``tag_type``."""
    matched_tags = join_tag_catalog(
        drop_incomplete(device_tags), filter_tag_type(sensor_tags, tag_type)
    )
    metric = normalize_metric_name(col("tag_name")).alias("metric")
    return matched_tags.select("customer_id", "device_id", "tag_id", metric).distinct()


def listed_metrics(device_tags: DataFrame) -> DataFrame:
    """Return ``listed_metric`` for each tag whose names all map to one metric. Code-only names are ignored."""
    metric = nullif(normalize_metric_name(col("tag_name")), lit(""))
    tag_metrics = device_tags.select("tag_id", metric.alias("metric")).dropna()
    bounds = tag_metrics.groupBy("tag_id").agg(
        F.min("metric").alias("listed_metric"), F.max("metric").alias("last")
    )
    return bounds.where("listed_metric = last").drop("last")


def tags_for_buildings(
    catalog: DataFrame, hierarchy: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Join each job to all catalog rows of its building's customer, since devices belong to customers."""
    return jobs.join(hierarchy, "building_id").join(catalog, "customer_id")


def listed_catalog(
    entries: DataFrame,
    building_hierarchy: DataFrame,
    sensor_tags: DataFrame,
    device_tags: DataFrame,
    tag_type: int,
) -> DataFrame:
    """Return the raw catalog rows of ``tag_type`` for each building in ``entries``, including duplicates and nulls."""
    matched_tags = join_tag_catalog(device_tags, filter_tag_type(sensor_tags, tag_type))
    buildings = entries.select("building_id").distinct()
    return tags_for_buildings(matched_tags, building_hierarchy, buildings).select(
        "building_id", *CATALOG_COLUMNS
    )


def _find_conflicting_keys(
    df: DataFrame, keys: Sequence[str], column: str, flag_column: str
) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg((F.min(column) != F.max(column)).alias(flag_column))
        .where(flag_column)
    )


def audit_catalog(
    device_tags: DataFrame, sensor_tags: DataFrame, hierarchy: DataFrame, tag_type: int
) -> DataFrame:
    """Return each distinct catalog row with its count (``copies``) and the first applicable ``finding``."""
    metric = normalize_metric_name(col("tag_name"))
    row_counts = device_tags.groupBy(*CATALOG_COLUMNS).agg(count("*").alias("copies"))
    complete_tags = drop_incomplete(device_tags).withColumn("metric", metric)
    building_owners = hierarchy.select(
        "customer_id", lit(True).alias("housed")
    ).distinct()
    tag_device_keys = ["tag_id", "device_id"]
    finding = (
        when(greatest(*(isnull(name) for name in CATALOG_COLUMNS)), "incomplete")
        .when(isnull("registered"), "unknown_tag")
        .when(~col("tag_type").eqNullSafe(tag_type), "other_type")
        .when(isnull("housed"), "no_building")
        .when(metric == "", "empty_metric")
        .when(col("several_metrics"), "several_metrics")
        .when(col("several_devices"), "several_devices")
        .otherwise("ok")
    )
    return (
        row_counts.join(
            sensor_tags.withColumn("registered", lit(True)), "tag_id", "left"
        )
        .join(
            _find_conflicting_keys(
                complete_tags, ["tag_id"], "device_id", "several_devices"
            ),
            "tag_id",
            "left",
        )
        .join(
            _find_conflicting_keys(
                complete_tags, tag_device_keys, "metric", "several_metrics"
            ),
            tag_device_keys,
            "left",
        )
        .join(building_owners, "customer_id", "left")
        .select(*CATALOG_COLUMNS, "copies", finding.alias("finding"))
    )
