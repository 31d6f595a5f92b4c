"""Fleet-wide summaries of all readings, independent of jobs.

Queries that need local time exclude and report readings with out-of-range timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagrhythm.config import DEFAULTS, Settings
from tagrhythm.functions.clock import QUARTER_HOUR_S, hour_of_day
from tagrhythm.operators import feed
from tagrhythm.operators.catalog import filter_tag_type
from tagrhythm.operators.lookup import Lookup
from tagrhythm.operators.quantiles import approx_quantiles
from tagrhythm.operators.readings import (
    attach_metadata,
    usable_readings,
    with_wall_time,
)
from tagrhythm.operators.shapes import cluster_shapes, daily_shapes
from tagrhythm.plans import archive, cleaning, ingestion
from tagrhythm.queries.common import (
    analysed_catalog,
    analysed_readings,
    create_scratch_store,
)
from tagrhythm.sources.inputs import read_table
from tagrhythm.sources.scratch import materialize

BERLIN_SETTINGS = Settings(zone="Europe/Berlin")
NORMAL_RANGE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
N_SHAPE_CLUSTERS = 6


def _load_checked_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = read_table(spark, data_dir, "readings")
    ingestion.report_undatable(readings, create_scratch_store(spark))
    return readings


def _load_finite_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_readings(_load_checked_readings(spark, data_dir))


def quarter_hour_means(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resample each tag to the 15-minute grid used by the curves, omitting empty slots."""
    return feed.resample(
        usable_readings(read_table(spark, data_dir, "readings")), QUARTER_HOUR_S
    )


def daylight_saving_means(
    spark: SparkSession, data_dir: str, settings: Settings = BERLIN_SETTINGS
) -> DataFrame:
    """Average readings by wall-clock time, merging the repeated hour when daylight saving time ends."""
    return feed.wall_clock_means(_load_finite_readings(spark, data_dir), settings.zone)


def reading_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile each tag for missing values, duplicates, conflicts, off-grid timestamps and late arrivals."""
    return feed.profile_feed(read_table(spark, data_dir, "readings"))


def frozen_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find days on which an analysed sensor flatlined. A constant value fits any calendar model."""
    tag_ids = filter_tag_type(
        read_table(spark, data_dir, "sensor_tags"), settings.tag_type
    ).select("tag_id")
    return feed.frozen_days(
        attach_metadata(
            _load_finite_readings(spark, data_dir), Lookup.measured(tag_ids)
        ),
        settings.zone,
    )


def approx_daily_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the number of reporting tags and their coverage of 15-minute slots per day."""
    return feed.daily_coverage(_load_finite_readings(spark, data_dir), settings.zone)


def approx_chatty_tags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each month's high-volume tags, which inflate the aligned row count of their devices."""
    return feed.find_high_volume_tags(
        _load_checked_readings(spark, data_dir), settings.zone
    )


def approx_metric_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each metric's fleet-wide normal range for every hour of the day."""
    metrics = (
        analysed_catalog(spark, data_dir, settings)
        .select("tag_id", "metric")
        .distinct()
    )
    readings = with_wall_time(_load_finite_readings(spark, data_dir), settings.zone)
    enriched_df = attach_metadata(
        readings, Lookup.measured(materialize(metrics, "metrics"))
    )
    quantiles_df = approx_quantiles(
        enriched_df,
        ["metric", hour_of_day(col("wall_s")).alias("hour")],
        "value",
        NORMAL_RANGE_QUANTILES,
    )
    return quantiles_df.withColumnRenamed("n_rows", "n_readings")


def cluster_daily_shapes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster tags by their typical daily profile, such as office hours, evening use or night shift."""
    shapes = daily_shapes(
        with_wall_time(_load_finite_readings(spark, data_dir), settings.zone)
    )
    return cluster_shapes(shapes, N_SHAPE_CLUSTERS, settings.seed)


def archive_readings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Archive all readings for fast lookup by tag and time range, and return a summary per tag and month."""
    store = create_scratch_store(spark)
    archive.archive(read_table(spark, data_dir, "readings"), store, settings.zone)
    return archive.summarise_archive(store, settings.zone)


def despike_readings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store the analysed tags' valid readings, quarantine their spikes and error codes, and return both."""
    store = create_scratch_store(spark)
    cleaning.despike(analysed_readings(spark, data_dir, settings), store)
    return cleaning.read_flagged_readings(store)
