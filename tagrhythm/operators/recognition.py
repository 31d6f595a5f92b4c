"""Predict a tag's metric from its readings alone, using a heavy-tailed naive Bayes classifier.

Both tag features and per-metric models are computed as aggregates, so no step collects all readings of a
tag or all tags of a metric, and every tag and metric is included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asinh,
    avg,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    min_by,
    pmod,
    rint,
    sequence,
    struct,
    tanh,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tagrhythm.functions.clock import MAX_EPOCH_S, epoch_to_wall, hour_of_day
from tagrhythm.operators.lookup import Lookup, hash_salt
from tagrhythm.sources.scratch import materialize

N_FOLDS = 5

_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
_DECIMALS = {"in_ones": 0, "in_tenths": 1, "in_hundredths": 2}
_FEATURES = (
    *_QUANTILES,
    *_DECIMALS,
    "range",
    "middle_range",
    "relative_range",
    "day_swing",
)
# Histogram bins have a relative width of about 1 / _BINS_PER_UNIT.
_BINS_PER_UNIT = 2_000
# Values are clipped to this magnitude to keep their differences finite.
_MAX_MAGNITUDE = 1e100
# Each metric's prior variance is this fraction of the variance across all tags, weighted as one example.
_PRIOR_VARIANCE = 0.03
# For the Student's t likelihoods, whose heavy tails limit the penalty for a single outlying feature.
_DEGREES_OF_FREEDOM = 4
# The features are correlated, so log scores are divided by this before conversion to probabilities.
_TEMPERATURE = 3


def _signed_log(value: Column) -> Column:
    """Apply a log-like transform that is also defined for zero and negative values."""
    return asinh(100 * value)


def extract_tag_features(readings: DataFrame, timezone: str) -> DataFrame:
    """Compute level, spread, resolution and day-night difference features per tag from finite ``readings``.

    Quantiles come from a histogram, so they are robust to spikes and independent of row order.
    """
    value = greatest(least("value", lit(_MAX_MAGNITUDE)), lit(-_MAX_MAGNITUDE))
    epoch_s = when(col("epoch_s").between(-MAX_EPOCH_S, MAX_EPOCH_S), col("epoch_s"))
    hour = hour_of_day(epoch_to_wall(epoch_s, timezone))
    conditions = {
        "all": lit(True),
        "day": col("hour").between(9, 16),
        "night": ~col("hour").between(5, 21),
    }
    conditions |= {
        name: F.abs(value * 10**n - rint(value * 10**n)) < 1e-6
        for name, n in _DECIMALS.items()
    }
    counts = (count_if(condition).alias(name) for name, condition in conditions.items())
    by_bin = readings.withColumn("hour", hour).groupBy(
        "tag_id", floor(_signed_log(value) * _BINS_PER_UNIT)
    )
    bins = by_bin.agg(F.min(value).alias("low"), *counts)
    tag_window = Window.partitionBy("tag_id")
    cdf_columns = {
        f"{name}_share": try_divide(
            F.sum(name).over(tag_window.orderBy("low")), F.sum(name).over(tag_window)
        )
        for name in ("all", "day", "night")
    }

    def quantile(subset: str, q: float) -> Column:
        return F.min(when(col(f"{subset}_share") >= q, col("low")))

    quantiles = {name: quantile("all", q) for name, q in _QUANTILES.items()}
    spread = quantiles["p95"] - quantiles["p05"]
    scale = greatest(F.abs(quantiles["p25"]), F.abs(quantiles["p75"]))
    features = {
        **{name: _signed_log(estimate) for name, estimate in quantiles.items()},
        **{name: F.sum(name) / F.sum("all") for name in _DECIMALS},
        "range": _signed_log(spread),
        "middle_range": _signed_log(quantiles["p75"] - quantiles["p25"]),
        "relative_range": log(spread / (scale + 1e-9) + 1e-3),
        "day_swing": tanh(
            zeroifnull(
                (quantile("day", 0.5) - quantile("night", 0.5)) / (spread + 1e-9)
            )
        ),
    }
    return (
        bins.withColumns(cdf_columns)
        .groupBy("tag_id")
        .agg(*(features[name].alias(name) for name in _FEATURES))
    )


def _models(tags: DataFrame, n_folds: int) -> DataFrame:
    """Fit a model for each ``fold`` and ``metric`` on the labelled tags of the other folds."""
    other_folds = explode(array_remove(sequence(lit(0), lit(n_folds - 1)), col("fold")))
    examples = tags.where(isnotnull("listed_metric")).withColumn("fold", other_folds)
    fold_stats = examples.groupBy("fold").agg(
        *((var_pop(name) + 1e-6).alias(f"{name}_overall") for name in _FEATURES)
    )
    metric_stats = examples.groupBy("fold", col("listed_metric").alias("metric")).agg(
        count("*").alias("n"),
        *(avg(name).alias(f"{name}_mean") for name in _FEATURES),
        *(var_pop(name).alias(f"{name}_variance") for name in _FEATURES),
    )
    n = col("n")
    variances = {
        f"{name}_variance": (
            n * col(f"{name}_variance") + _PRIOR_VARIANCE * col(f"{name}_overall")
        )
        / (n + 1)
        for name in _FEATURES
    }
    # Safe to broadcast: there is only one row per fold.
    return (
        metric_stats.join(broadcast(fold_stats), "fold")
        .withColumns(variances)
        .drop(*fold_stats.columns[1:])
    )


def suggest_metrics(
    features: DataFrame, labels: DataFrame, n_folds: int = N_FOLDS
) -> DataFrame:
    """Return ``listed_metric`` (if any), ``suggested_metric`` and ``confidence`` per tag from ``extract_tag_features``.

    A tag's ``fold`` is its id modulo ``n_folds``, and its prediction is trained on the labelled tags of the other
    folds. This prevents label leakage, so a confident prediction that differs from the label suggests mislabelling.
    Ties go to the metric that sorts first. Without training examples, the suggestion and confidence are null.
    """
    fold = pmod("tag_id", lit(n_folds)).cast("int")
    tags = materialize(
        features.join(labels, "tag_id", "left").withColumn("fold", fold), "described"
    )
    models = Lookup.measured(materialize(_models(tags, n_folds), "metrics"))

    log_weight = log("n")
    for name in _FEATURES:
        variance = col(f"{name}_variance")
        scaled_sq_error = (
            (col(name) - col(f"{name}_mean")) ** 2 / variance / _DEGREES_OF_FREEDOM
        )
        log_weight -= (
            log(variance) + (_DEGREES_OF_FREEDOM + 1) * log1p(scaled_sq_error)
        ) / 2
    n_salts = int(tags.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = models.attach(
        tags, ["fold"], hash_salt("tag_id", n_salts=n_salts), n_salts
    )
    # Round away floating-point differences from the means' summation order, so that equivalent metrics tie.
    scored = candidates.withColumn(
        "weight", exp(rint(log_weight * 1e6) / 1e6 / _TEMPERATURE)
    )
    suggestions = scored.groupBy("tag_id").agg(
        min_by("metric", struct(-col("weight"), "metric")).alias("suggested_metric"),
        zeroifnull(try_divide(F.max("weight"), F.sum("weight"))).alias("confidence"),
    )
    return tags.select("tag_id", "fold", "listed_metric").join(
        suggestions, "tag_id", "left"
    )
