"""Operational diagnostics: what the job excluded, imputed or averaged, and why."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    when,
    zeroifnull,
)

from tagrhythm.config import DEFAULTS, Settings
from tagrhythm.functions.numeric import abs_residual, exceeds
from tagrhythm.operators.alignment import check_signal_row_counts, mask_low_load
from tagrhythm.operators.curves import THRESHOLD_COLUMNS, with_risk_index
from tagrhythm.operators.jobs import rejected_entries
from tagrhythm.operators.readings import mean_readings
from tagrhythm.operators.regression import fit_linear_by_group, with_prediction
from tagrhythm.operators.split import shuffled_order, split_train_test
from tagrhythm.operators.tables import select_series
from tagrhythm.plans.analysis import Analysis
from tagrhythm.plans.preparation import Preparation, series_rows
from tagrhythm.schemas import DEVICE_KEYS, JOB_KEYS, SERIES_KEYS, SIGNAL_KEYS
from tagrhythm.sources.inputs import Inputs


def tag_outcomes(analysis: Analysis) -> DataFrame:
    """Return the outcome of each analysed series: its exclusion reason or its regularity status."""
    prepared = analysis.prepared
    min_r2 = analysis.settings.min_r2
    cell_counts = (
        prepared.observations(prepared.index.signals)
        .groupBy(*SIGNAL_KEYS)
        .agg(count("*").alias("n_cells"))
    )
    size_checks = check_signal_row_counts(
        prepared.index.signals.joined(cell_counts, SIGNAL_KEYS).table,
        analysis.settings.min_device_rows,
    )
    signals = size_checks.join(
        analysis.scores(analysis.models), list(SIGNAL_KEYS), "left"
    )
    outcome = (
        when(isnull("passed"), "no_readings")
        .when(~col("passed"), "small_device")
        .when(isnull("n_train"), "too_few_rows")
        .when(~exceeds(col("r2_train"), min_r2), "irregular")
        .when(~exceeds(col("r2_test"), min_r2), "regular_unconfirmed")
        .otherwise("regular")
    )
    all_series = prepared.job_tags.select(*SERIES_KEYS).distinct()
    series_scores = all_series.join(
        prepared.restore_tag_ids(signals), list(SERIES_KEYS), "left"
    )
    return series_scores.select(
        *SERIES_KEYS, outcome.alias("outcome"), "r2_train", "r2_test"
    )


def run_summary(analysis: Analysis) -> DataFrame:
    """Return the status and coverage counts for each entry in the job list."""
    prepared = analysis.prepared
    catalog_counts = (
        prepared.job_tags.groupBy(*DEVICE_KEYS)
        .agg(count_distinct("tag_id").alias("on_device"))
        .groupBy(*JOB_KEYS)
        .agg(count("*").alias("n_devices"), F.sum("on_device").alias("n_tags"))
    )
    model_counts = (
        prepared.index.channels.table.groupBy(*SERIES_KEYS, *SIGNAL_KEYS)
        .agg(F.sum("n_readings").alias("of_series"))
        .join(analysis.models.table, list(SIGNAL_KEYS), "left")
        .groupBy(*JOB_KEYS)
        .agg(
            F.sum("of_series").alias("n_readings"),
            count("n_train").alias("n_fitted"),
            count_if(exceeds(col("r2_train"), analysis.settings.min_r2)).alias(
                "n_regular"
            ),
        )
    )
    count_cols = ["n_devices", "n_tags", "n_readings", "n_fitted", "n_regular"]
    job_counts = (
        prepared.jobs.join(catalog_counts, list(JOB_KEYS))
        .join(model_counts, list(JOB_KEYS), "left")
        .select("job_id", *count_cols)
    )
    status = (
        when(col("n_tags") == 0, "no_tags")
        .when(col("n_readings") == 0, "no_readings")
        .when(col("n_regular") == 0, "no_regular_tags")
        .otherwise("ok")
    )
    entries = prepared.inputs.curve_jobs
    return (
        entries.join(
            rejected_entries(entries).select("job_id", "reason"), "job_id", "left"
        )
        .join(job_counts, "job_id", "left")
        .fillna(0, count_cols)
        .select(
            "job_id", *JOB_KEYS, coalesce("reason", status).alias("status"), *count_cols
        )
    )


def fill_and_mask_counts(prepared: Preparation) -> DataFrame:
    """Count the imputed, averaged and masked aligned cells per job, device and metric."""
    is_masked = col("is_masked")
    return (
        mask_low_load(prepared.aligned(), prepared.settings.min_load)
        .groupBy(*DEVICE_KEYS, "metric")
        .agg(
            count("*").alias("n_cells"),
            count_if("is_filled").alias("n_filled"),
            count_if(col("n_readings") > 1).alias("n_averaged"),
            count_if(is_masked).alias("n_masked"),
            count_if(is_masked & col("load_is_filled")).alias("n_masked_by_gap"),
        )
    )


def merged_tag_deviation(prepared: Preparation) -> DataFrame:
    """For tags that share a metric, compute each tag's deviation from the average that replaces its readings."""
    metric_keys = [*DEVICE_KEYS, "metric_no"]
    n_tags = count("*").over(Window.partitionBy(*metric_keys))
    merged_channels = prepared.index.channels.narrowed(
        lambda df: df.withColumn("n_tags", n_tags).where("n_tags > 1")
    )
    tag_means = mean_readings(
        prepared.job_readings(merged_channels), [*metric_keys, "wall_s", "tag_id"]
    )
    cell_window = Window.partitionBy(*metric_keys, "wall_s")
    shared_mean = F.sum(col("value") * col("n_readings")).over(cell_window) / F.sum(
        "n_readings"
    ).over(cell_window)
    aggregates = {
        "n_timestamps": count("*"),
        "mean_deviation": avg("deviation"),
        "max_deviation": F.max("deviation"),
    }
    return (
        tag_means.withColumn("shared_mean", shared_mean)
        .withColumn("deviation", abs_residual(col("value"), col("shared_mean")))
        .groupBy(*metric_keys, "tag_id")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .join(merged_channels.table, [*metric_keys, "tag_id"])
        .select(*SERIES_KEYS, "metric", "n_tags", *aggregates)
    )


def zero_fill_effect(analysis: Analysis) -> DataFrame:
    """Compare each series' training R² with and without imputed rows; ``flips`` marks a change in regularity."""
    refitted = fit_linear_by_group(
        analysis.rows().where("is_train AND NOT is_filled"), SIGNAL_KEYS
    )
    refit_scores = refitted.select(
        *SIGNAL_KEYS, col("n_train").alias("n_refit"), col("r2_train").alias("r2_refit")
    )
    n_measured = zeroifnull("n_refit")
    n_filled = col("n_train") - n_measured
    r2_filled = col("r2_train")
    r2_measured = when(n_filled == 0, r2_filled).otherwise(col("r2_refit"))
    min_r2 = analysis.settings.min_r2
    effects = analysis.models.table.join(
        refit_scores, list(SIGNAL_KEYS), "left"
    ).select(
        *SIGNAL_KEYS,
        n_filled.alias("n_filled"),
        n_measured.alias("n_measured"),
        r2_filled.alias("r2_filled"),
        r2_measured.alias("r2_measured"),
        (exceeds(r2_filled, min_r2) != exceeds(r2_measured, min_r2)).alias("flips"),
    )
    return analysis.prepared.restore_tag_ids(effects)


def drill_down(
    inputs: Inputs,
    device_id: int | None,
    tag_id: int | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Trace each timestamp of one device, or of one of its tags, from raw readings to risk index.

    Only that device's tags are read. All of them contribute to alignment, masking and the row count check, even if
    ``tag_id`` is given. Columns from stages that a row did not reach, such as fitting or thresholding, are null.
    """
    device_tags = select_series(inputs.device_tags, device_id=device_id)
    prepared = Preparation(replace(inputs, device_tags=device_tags), settings)
    analysis = Analysis(prepared)
    signals = prepared.index.signals.table
    thresholds = analysis.with_reading_thresholds(analysis.regular_models).table.select(
        *SIGNAL_KEYS, *THRESHOLD_COLUMNS
    )

    def extend_to_all_signals(models: DataFrame) -> DataFrame:
        unmodelled = signals.join(models, list(SIGNAL_KEYS), "left_anti")
        return models.join(thresholds, list(SIGNAL_KEYS), "left").unionByName(
            unmodelled, allowMissingColumns=True
        )

    tag_filter = {} if tag_id is None else {"tag_id": tag_id}
    cell_keys = [*SERIES_KEYS, "metric", "wall_s"]
    cells = select_series(
        prepared.observations(
            analysis.models.narrowed(extend_to_all_signals), by_series=True
        ),
        **tag_filter,
    )
    predictions = with_prediction(
        split_train_test(cells, shuffled_order(settings.seed)), "fitted"
    )
    trace_cols = {
        name: when(~col("is_masked"), col(name)) for name in ("is_train", "fitted")
    } | {
        "origin": when(col("is_masked"), "masked")
        .when(col("is_filled"), "filled")
        .otherwise("measured"),
        "residual": when(
            isnotnull("threshold1"), abs_residual(col("value"), col("fitted"))
        ),
    }
    tag_means = mean_readings(
        select_series(prepared.job_readings(), **tag_filter), cell_keys
    )
    tag_means = tag_means.select(
        *cell_keys, col("n_readings").alias("n_own"), col("value").alias("own_value")
    )
    rows = (
        with_risk_index(predictions.withColumns(trace_cols))
        .join(tag_means, cell_keys, "left")
        .fillna({"n_own": 0})
    )
    return series_rows(
        rows,
        "n_own",
        "own_value",
        "value",
        "origin",
        "is_train",
        "fitted",
        "residual",
        "risk_index",
    )
