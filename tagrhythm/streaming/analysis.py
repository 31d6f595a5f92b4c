"""Streaming analysis jobs: low-load masking, alerting and model refitting."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tagrhythm.config import DEFAULTS, Settings
from tagrhythm.functions.indicators import WORKDAY
from tagrhythm.functions.numeric import exceeds
from tagrhythm.operators.alignment import mask_value_at_low_load
from tagrhythm.operators.lookup import Lookup
from tagrhythm.operators.moments import (
    Moments,
    preaggregate_hot_tags,
    moments_from_preaggregated,
    total,
)
from tagrhythm.operators.pruning import build_key_prefilter
from tagrhythm.operators.readings import (
    attach_metadata,
    usable_readings,
    with_wall_time,
)
from tagrhythm.operators.regression import MODEL_FIELDS, least_squares_model
from tagrhythm.plans.monitoring import ModelsInForce, raise_alerts
from tagrhythm.schemas import SERIES_KEYS, SERIES_SCHEMA
from tagrhythm.sources.partitioned import PartitionedTable, partition_by_period
from tagrhythm.sources.scratch import materialize
from tagrhythm.streaming.base import CalendarStreamJob, Outputs, StreamJob
from tagrhythm.streaming.sinks import batch_summary_writer, upsert_writer


class LowLoadMask(StreamJob):
    """Aligns power-quality readings with their device's load rate and masks them at low load.

    Each micro-batch writes a count and a sum per tag and timestamp, labelled with device and metric. The
    result combines these partial aggregates, so a late-arriving load reading updates the target metrics
    received before it.

    Args:
        catalog: Device tags and metrics, from ``operators.catalog.metric_catalog``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        catalog: DataFrame,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, output_dir, settings)
        is_monitored = col("metric").isin(settings.load_metric, *settings.mask_targets)
        monitored_tags = catalog.where(is_monitored).select(
            "device_id", "tag_id", "metric"
        )
        load_flags = monitored_tags.groupBy("device_id").agg(
            bool_or(col("metric") == settings.load_metric).alias("has_load")
        )
        self._channels = Lookup.measured(
            materialize(
                monitored_tags.distinct().join(load_flags, "device_id"), "channels"
            )
        )

    @property
    def sums(self) -> PartitionedTable:
        schema = "device_id long, epoch_s long, tag_id long, metric string, has_load boolean, n long, sum double"
        return self._summaries("sums", schema, "device_id")

    def outputs(self, stream: DataFrame) -> Outputs:
        def aggregate_batch(batch_df: DataFrame) -> DataFrame:
            sums_df = batch_df.groupBy("tag_id", "epoch_s").agg(
                count("*").alias("n"), F.sum("value").alias("sum")
            )
            return attach_metadata(materialize(sums_df, "sums"), self._channels)

        monitored_readings = usable_readings(stream).where(
            build_key_prefilter(self._channels.table, "tag_id", self._channels.max_rows)
        )
        return {
            "sums": batch_summary_writer(monitored_readings, aggregate_batch, self.sums)
        }

    def result(self) -> DataFrame:
        def average_metric(metric: str) -> Column:
            return try_divide(
                *(
                    F.sum(when(col("metric") == metric, col(name)))
                    for name in ("sum", "n")
                )
            )

        settings = self.settings
        load_rate = when(
            bool_or("has_load"),
            coalesce(average_metric(settings.load_metric), lit(settings.fill)),
        )
        targets = (
            struct(lit(name).alias("metric"), average_metric(name).alias("mean"))
            for name in settings.mask_targets
        )
        masked_value = mask_value_at_low_load(
            col("mean"), col("load_rate"), settings.min_load
        )
        return (
            self.sums.read()
            .groupBy("device_id", "epoch_s")
            .agg(load_rate.alias("load_rate"), array(*targets).alias("targets"))
            .select("*", inline("targets"))
            .where(isnotnull("mean"))
            .select(
                "device_id",
                "metric",
                "epoch_s",
                "load_rate",
                masked_value.alias("value"),
            )
        )


class RiskAlerts(CalendarStreamJob):
    """Records readings that deviate from their tag's current model by at least the upper threshold.

    The upsert keeps the largest residual per series and timestamp regardless of arrival order, so the job
    needs no state besides its output table.

    Args:
        models: The saved models and their validity periods, from ``plans.monitoring.models_in_force``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        models: ModelsInForce,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, output_dir, settings)
        self._models = models

    @property
    def alerts(self) -> PartitionedTable:
        schema = f"{SERIES_SCHEMA}, epoch_s bigint, expected double, residual double, threshold2 double"
        partitioning = {
            **partition_by_period("epoch_s", self.partition_s),
            **self._by_hash("building_id"),
        }
        return self._keyed("alerts", schema, [*SERIES_KEYS, "epoch_s"], partitioning)

    def outputs(self, stream: DataFrame) -> Outputs:
        def merge_by_max(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            aggregations = (
                F.max(name).alias(name)
                for name in ("expected", "residual", "threshold2")
            )
            return (
                existing_df.unionByName(new_df)
                .groupBy(*SERIES_KEYS, "epoch_s")
                .agg(*aggregations)
            )

        def upsert(batch_df: DataFrame) -> None:
            self.alerts.merge(
                raise_alerts(batch_df, self._models, self.settings.zone), merge_by_max
            )

        return super().outputs(stream) | {"alerts": upsert_writer(stream, upsert)}

    def result(self) -> DataFrame:
        return self.alerts.read()


def _refit(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    moments = total(
        partial_moments
        for pdf in arrivals
        for partial_moments in moments_from_preaggregated(pdf)
    )
    if state.exists:
        moments = Moments.from_bytes(*state.get) + moments
    state.update((moments.as_bytes(),))
    yield pd.DataFrame([{"tag_id": key[0], **least_squares_model(moments)}])


class ModelRefresh(CalendarStreamJob):
    """Incrementally maintains one calendar model per tag, equivalent to a fit on all its readings so far.

    The state of each tag is a fixed-size set of moments. Each micro-batch updates the moments of the tags
    it contains and refits their models, so no reading is processed twice.
    """

    @property
    def models(self) -> PartitionedTable:
        schema = f"tag_id bigint, {from_arrow_schema(MODEL_FIELDS).toDDL()}"
        return self._keyed("models", schema, ["tag_id"], self._by_hash("tag_id"))

    def outputs(self, stream: DataFrame) -> Outputs:
        grouped_by_tag = preaggregate_hot_tags(
            with_wall_time(usable_readings(stream), self.settings.zone)
        ).groupBy("tag_id")
        table = self.models
        updated_models = grouped_by_tag.applyInPandasWithState(
            _refit,
            table.schema,
            "moments binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
        return super().outputs(stream) | {
            "models": upsert_writer(updated_models, table.replace)
        }

    def result(self) -> DataFrame:
        return (
            self.models.read()
            .where(col("n_train") > 1)
            .select(
                "tag_id",
                col("n_train").alias("n_readings"),
                "intercept",
                zeroifnull(col("weights")[WORKDAY]).alias("workday_weight"),
                col("r2_train").alias("r2"),
                exceeds(col("r2_train"), self.settings.min_r2).alias("is_regular"),
            )
        )
