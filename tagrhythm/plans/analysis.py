"""Fit models, select regular tags and build risk curves from prepared observations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tagrhythm.functions.clock import wall_to_timestamp
from tagrhythm.functions.numeric import abs_residual, snap_to_zero
from tagrhythm.operators import curves, quantiles, regression, split
from tagrhythm.operators.alignment import check_signal_row_counts
from tagrhythm.operators.lookup import Lookup
from tagrhythm.plans.preparation import Preparation
from tagrhythm.schemas import SERIES_KEYS, SHARD_KEYS, SIGNAL_KEYS
from tagrhythm.session import batches_by_rows
from tagrhythm.sources.scratch import materialize


class Analysis:
    """Lazily fitted, cached models for a list of jobs, and the results derived from them.

    Each step scans the stored frames and adds per-signal statistics to a small lookup table, which the
    next step joins back to the frames: first ``splits``, then ``models``, then thresholds.
    Results are keyed by ``signal_id`` unless documented otherwise or ``by_series`` is set.

    Args:
        prepared: The data to model.
        order: Sort order whose first rows form the test set. Defaults to the seeded random order.
    """

    def __init__(
        self, prepared: Preparation, order: split.RowOrder | None = None
    ) -> None:
        self.prepared = prepared
        self.settings = prepared.settings
        self._order = order or split.shuffled_order(self.settings.seed)

    def _complete_rows(self, signals: Lookup, by_series: bool = False) -> DataFrame:
        return self.prepared.observations(signals, by_series).where("NOT is_masked")

    @cached_property
    def splits(self) -> Lookup:
        """The signals that pass both row count checks, each with its train/test cutoff."""
        signals = self.prepared.index.signals
        settings = self.settings
        buckets = split.find_split_buckets(
            self.prepared.observations(signals),
            SIGNAL_KEYS,
            self._order,
            settings.test_percent,
        )
        valid_signals = signals.joined(buckets, SIGNAL_KEYS).narrowed(
            lambda df: check_signal_row_counts(df, settings.min_device_rows).where(
                "passed"
            )
        )
        cutoffs = split.find_split_cutoffs(
            self._complete_rows(valid_signals), SIGNAL_KEYS, self._order
        )
        return signals.joined(cutoffs, SIGNAL_KEYS, split.TIEBREAKER_BYTES).stored(
            "splits"
        )

    def rows(self, signals: Lookup | None = None, by_series: bool = False) -> DataFrame:
        """Return the complete rows of ``signals`` (default: all of ``splits``) with an ``is_train`` flag."""
        return split.split_train_test(
            self._complete_rows(signals or self.splits, by_series), self._order
        )

    @cached_property
    def models(self) -> Lookup:
        """One calendar model per signal, with ``n_train`` and ``r2_train``."""
        fitted = regression.fit_linear_by_group(
            self.rows().where("is_train"), SIGNAL_KEYS
        )
        with batches_by_rows(fitted.sparkSession):
            return self.splits.joined(
                fitted, SIGNAL_KEYS, regression.WEIGHTS_BYTES
            ).stored("models")

    @cached_property
    def regular_models(self) -> Lookup:
        """The models whose training R-squared passes the ``min_r2`` threshold."""
        return self.models.narrowed(
            lambda models: regression.select_regular(models, self.settings.min_r2)
        )

    def predictions(self, models: Lookup, by_series: bool = False) -> DataFrame:
        """Return training and test rows with ``fitted`` and ``residual``, only for the signals in ``models``."""
        fitted = regression.with_prediction(self.rows(models, by_series), "fitted")
        return fitted.withColumn("residual", abs_residual(col("value"), col("fitted")))

    def errors(self, by_series: bool = False) -> DataFrame:
        """Return the mean prediction ``error`` per regular signal and ``wall_s``, excluding filled values."""
        observed = self.predictions(self.regular_models, by_series).where(
            "NOT is_filled"
        )
        by_timestamp = observed.groupBy(
            *(SERIES_KEYS if by_series else SIGNAL_KEYS), *SHARD_KEYS, "wall_s"
        )
        return by_timestamp.agg(avg(col("value") - col("fitted")).alias("error")).drop(
            *SHARD_KEYS
        )

    def scores(self, models: Lookup) -> DataFrame:
        """Return the row counts and R-squared of ``models`` on the training and test sets."""
        test_scores = (
            self.predictions(models)
            .where("NOT is_train")
            .groupBy(*SIGNAL_KEYS, "n_train", "r2_train")
            .agg(
                count("*").alias("n_test"),
                wall_to_timestamp(F.min("wall_s")).alias("first_test_ts"),
                regression.r2_score(col("value"), col("fitted")).alias("r2_test"),
            )
        )
        return test_scores.select(
            *SIGNAL_KEYS, "n_train", "n_test", "first_test_ts", "r2_train", "r2_test"
        )

    def regular_tags(self) -> DataFrame:
        """Return ``r2_train`` and ``r2_test`` for each regular series, keyed by series."""
        scores = self.scores(self.regular_models)
        return self.prepared.restore_tag_ids(scores).select(
            *SERIES_KEYS, "r2_train", "r2_test"
        )

    def with_reading_thresholds(self, models: Lookup) -> Lookup:
        """Add two thresholds to each model, computed as exact percentiles of all its row-level residuals."""
        probabilities = dict(zip(curves.THRESHOLD_COLUMNS, self.settings.quantiles))
        bounds = quantiles.find_quantile_bounds(
            self.predictions(models), SIGNAL_KEYS, "residual", probabilities
        )
        # Sketches depend on merge order, so materialize the bounds to keep them consistent across tasks and retries.
        with_bounds = models.joined(bounds, SIGNAL_KEYS).stored("brackets")
        percentiles = quantiles.exact_quantiles(
            self.predictions(with_bounds), SIGNAL_KEYS, "residual", probabilities
        )
        thresholds = percentiles.withColumns(
            {name: snap_to_zero(col(name)) for name in probabilities}
        )
        return models.joined(thresholds, SIGNAL_KEYS).stored("thresholds")

    def reading_risks(self, models: Lookup, by_series: bool = False) -> DataFrame:
        """Return ``predictions`` with each signal's thresholds and a ``risk_index``."""
        return curves.with_risk_index(
            self.predictions(self.with_reading_thresholds(models), by_series)
        )

    def _slots_and_thresholds(
        self, kinds: Sequence[str], models: Lookup
    ) -> tuple[DataFrame, DataFrame]:
        # A slot never spans shards, so including the shard in the grouping keys lets Spark skip the shuffle.
        profiles = curves.slot_profiles(
            self.predictions(models), [*SIGNAL_KEYS, *SHARD_KEYS], kinds
        ).drop(*SHARD_KEYS)
        slots = curves.with_slot_residual(materialize(profiles, "slots"))
        thresholds = curves.residual_thresholds(
            slots, SIGNAL_KEYS, self.settings.quantiles
        )
        return slots, curves.attach_training_r2(thresholds, models.table, SIGNAL_KEYS)

    def slots(self, kinds: Sequence[str], models: Lookup | None = None) -> DataFrame:
        """Return the requested curves of ``models`` (default: regular models), risk-scored by per-curve thresholds."""
        slots, thresholds = self._slots_and_thresholds(
            kinds, models or self.regular_models
        )
        by_curve = Lookup(thresholds, len(kinds) * self.models.max_rows)
        return curves.with_risk_index(
            curves.attach_thresholds(slots, by_curve, SIGNAL_KEYS)
        )

    def risk_curves(self, kinds: Sequence[str] = curves.ALL_CURVES) -> DataFrame:
        """Return the requested curves of each regular series in the output schema, with ``Curve`` as first column.

        The result is a join of two materialized tables, so reading it repeatedly is cheap.
        """
        series = self.prepared.index.series
        slots, thresholds = self._slots_and_thresholds(kinds, self.regular_models)
        by_series = series.table.join(thresholds, list(SIGNAL_KEYS))
        threshold_cols = curves.THRESHOLD_COLUMNS
        if self.settings.threshold_scope == "first_tag":
            by_series = curves.first_tag_thresholds(by_series)
            threshold_cols = curves.LEAD_THRESHOLD_COLUMNS
        by_curve = Lookup(by_series, len(kinds) * series.max_rows).stored("thresholds")
        return curves.format_curves(
            curves.with_risk_index(
                curves.attach_thresholds(slots, by_curve, SIGNAL_KEYS), threshold_cols
            )
        )

    def risk_curve(self, kind: str) -> DataFrame:
        """Return the daily or weekly curve of each regular series in that curve's output schema."""
        return curves.select_curve(self.risk_curves([kind]), kind)
