"""Test that non-broadcast joins of readings to tags use one salt for low-volume tags and many for hot tags."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tagrhythm.operators.lookup import Lookup
from tagrhythm.operators.pruning import salts_by_sample
from tagrhythm.operators.readings import attach_metadata
from tagrhythm.queries import sql
from tests.compare import session_setting, disable_broadcast_joins
from tests.fleet import HOUR, Fleet, generate_office_load, collect_sorted_tuples

BUSY, QUIET, STUCK, UNLISTED = range(4)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    fleet = Fleet().job(trigger="2024-01-05")
    fleet.tag(BUSY, "负载率", device=3).report(
        BUSY, generate_office_load(60_000, step=12), step=12
    )
    fleet.tag(QUIET, "电流谐波").report(QUIET, generate_office_load(800, 1))
    fleet.tag(STUCK, "温度", device=2).report(STUCK, [1.0] * 30 + [2.0], step=HOUR)
    return fleet.write(tmp_path_factory.mktemp("fleet"))


@pytest.fixture
def salts(monkeypatch):
    """Record the salt count per lookup tag for each salted join on tag_id."""
    salt_counts, original_attach = [], Lookup.attach

    def spy_attach(lookup, facts, keys, salt, *n_salts):
        if keys[0] == "tag_id" and not lookup.fits_broadcast():
            salt_counts.append(dict(lookup.table.select("tag_id", *n_salts).collect()))
        return original_attach(lookup, facts, keys, salt, *n_salts)

    monkeypatch.setattr(Lookup, "attach", spy_attach)
    return salt_counts


def test_salt_count_scales_with_tag_frequency_and_shuffle_partitions(spark):
    tag_id = (
        when(col("id") % 3 == 0, -1)
        .when(col("id") % 30 == 1, -2)
        .otherwise(col("id") % 5_000)
    )
    readings_df = spark.range(3_000_000).select(tag_id.alias("tag_id"))
    for n_partitions, expected in ((2, [(-1, 4)]), (1_000, [(-2, 16), (-1, 128)])):
        with session_setting(spark, "spark.sql.shuffle.partitions", str(n_partitions)):
            n_salts = salts_by_sample(readings_df, "tag_id")
        assert (
            collect_sorted_tuples(
                spark.range(-2, 5_000).toDF("tag_id").where(n_salts > 1),
                "tag_id",
                n_salts,
            )
            == expected
        )


def test_distributes_duplicate_rows_and_filters_unmatched_hot_tag_before_shuffle(spark):
    tag_id = when(col("id") % 2 == 0, BUSY).otherwise(UNLISTED).cast("bigint")
    readings_df = spark.range(0, 400_000, 1, 32).select(
        tag_id.alias("tag_id"), lit(5).alias("epoch_s")
    )
    tag_lookup = Lookup.measured(spark.range(UNLISTED).toDF("tag_id"))
    with disable_broadcast_joins(spark), session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        joined_df = attach_metadata(readings_df, tag_lookup)
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        pre_shuffle_plan = (
            joined_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("Exchange")[1]
        )
    assert (
        sum(partition_sizes) == 200_000
        and max(partition_sizes) < 200_000 / 2
        and "Filter" in pre_shuffle_plan
    )
