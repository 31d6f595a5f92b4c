"""Identify a document's language by the character model with the lowest cross-entropy, or reject it as unknown."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    col,
    count,
    get,
    greatest,
    lit,
    log2,
    percentile_approx,
    pmod,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tagrhythm.llm.corpus import unnest_row, nest_row, valid_utf8_text
from tagrhythm.llm.kneser_ney import MAX_BROADCAST_CELLS, LanguageModels, count_ngrams
from tagrhythm.llm.steps import store
from tagrhythm.sources.scratch import scratch_scope

UNDETERMINED = "und"

# One in this many texts is held out and scored by models trained without it, to calibrate the final models.
_CALIBRATION_PERIOD = 10
_TEMPERATURES = (1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0, 128.0)
# Below about this many symbols, sampling noise affects a text's cross-entropy more than its topic does.
_DAMPING_SYMBOLS = 200
# Baseline entropy and allowed excess, in bits per symbol, for when there is no calibration data.
_PRIOR_ENTROPY, _PRIOR_EXCESS = 8.0, 2.0


def _with_best_language(models: LanguageModels, df: DataFrame) -> DataFrame:
    """Add the index of the ``best`` language and the ``entropy`` under its model, in bits per symbol."""
    min_bits = array_min("bits")
    best = (array_position("bits", min_bits) - 1).cast("int")
    return models.with_bits(df).withColumns(
        {"best": best, "entropy": try_divide(min_bits, col("n_symbols"))}
    )


def _log2_posterior(lang_index: Column, temperature: float) -> Column:
    min_bits = get("bits", col("best"))
    total = aggregate(
        "bits",
        lit(0.0),
        lambda acc, bits: acc + F.pow(2.0, (min_bits - bits) / temperature),
    )
    return (min_bits - get("bits", lang_index)) / temperature - log2(total)


def _lookup_by_best_language(values: list, element_type: str = "double") -> Column:
    return get(lit(values).cast(f"array<{element_type}>"), col("best"))


def _excess_entropy(baseline_entropies: list[float]) -> Column:
    """Return the entropy in excess of the best language's baseline, damped for short texts."""
    damping = sqrt(col("n_symbols") / (col("n_symbols") + _DAMPING_SYMBOLS))
    return (col("entropy") - _lookup_by_best_language(baseline_entropies)) * damping


@dataclass(frozen=True)
class LanguageIdentifier:
    """Calibrated language models, with a baseline entropy per language and a shared limit on excess entropy."""

    models: LanguageModels
    temperature: float
    usual_entropies: list[float]
    max_excess: float

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the columns below, breaking ties by ascending language name. Each text must fit in a task's memory.

        - ``nearest_lang``: the language with the lowest ``cross_entropy``, in bits per symbol. It is ``und``
          if the text is null or has no letters, or if no language was trained.
        - ``confidence``: that language's posterior probability among the trained languages, halved for each bit
          per symbol above the rejection threshold, and 0 for ``und``.
        - ``accepted_lang``: the same language, or ``und`` if the text's excess entropy is above that threshold.
        """
        scored = _with_best_language(
            self.models, nest_row(docs, valid_utf8_text().alias("text"))
        )
        is_scorable = col("text").rlike(r"\p{L}") & col("entropy").isNotNull()
        penalty = greatest(
            _excess_entropy(self.usual_entropies) - self.max_excess, lit(0.0)
        )
        confidence = F.pow(
            2.0, _log2_posterior(col("best"), self.temperature) - penalty
        )
        nearest = _lookup_by_best_language(self.models.languages, "string")
        results = {
            "nearest_lang": when(is_scorable, nearest).otherwise(UNDETERMINED),
            "cross_entropy": when(is_scorable, col("entropy")),
            "confidence": when(is_scorable, confidence).otherwise(0.0),
            "accepted_lang": when(is_scorable & (penalty == 0), nearest).otherwise(
                UNDETERMINED
            ),
        }
        return unnest_row(scored, results)


def _calibrate(
    models: LanguageModels, holdout: DataFrame, rejection_rate: float
) -> tuple[float, dict, float]:
    """Return the maximum-likelihood temperature, baseline entropies by language name, and the maximum excess entropy.

    Excess entropies are pooled across languages, so those with few texts get an equally reliable threshold.
    """
    label = array_position(lit(models.languages).cast("array<string>"), col("lang")) - 1
    predictions = _with_best_language(
        models, holdout.withColumn("truth", label.cast("int")).where(col("truth") >= 0)
    )
    scored = store(
        predictions.drop("text").where(col("entropy").isNotNull()), "calibration"
    )
    logliks = scored.agg(
        *(zeroifnull(F.sum(_log2_posterior(col("truth"), t))) for t in _TEMPERATURES)
    ).first()

    correct = scored.where(col("best") == col("truth"))
    baselines = dict(
        correct.groupBy("lang").agg(percentile_approx("entropy", 0.5)).collect()
    )
    excess = _excess_entropy(
        [baselines.get(lang, _PRIOR_ENTROPY) for lang in models.languages]
    )
    # Smooth the threshold with the prior, weighted as one text, so a small sample cannot make it too strict.
    total = (
        zeroifnull(percentile_approx(excess, 1 - rejection_rate)) * count("*")
        + _PRIOR_EXCESS
    )
    return (
        _TEMPERATURES[logliks.index(max(logliks))],
        baselines,
        correct.agg(total / (count("*") + 1)).first()[0],
    )


def fit_languages(
    docs: DataFrame,
    rejection_rate: float = 0.01,
    max_broadcast_cells: int = MAX_BROADCAST_CELLS,
) -> LanguageIdentifier:
    """Train a language identifier on the full ``text`` of all documents whose ``lang`` is not null.

    Args:
        rejection_rate: The fraction of genuine texts that may be rejected. A language with no holdout texts
            uses the highest baseline entropy of the other languages.
        max_broadcast_cells: The maximum number of model values a task holds. It does not affect the result.
    """
    is_holdout = pmod(xxhash64(valid_utf8_text()), lit(_CALIBRATION_PERIOD)) == 0
    texts = docs.select(
        col("lang").cast("string"),
        is_holdout.alias("is_aside"),
        valid_utf8_text().alias("text"),
    ).dropna()
    counts = store(count_ngrams(texts), "counts")
    models = LanguageModels(counts, max_broadcast_cells)
    with scratch_scope():
        calibration_models = LanguageModels(
            counts.where(~col("is_aside")), max_broadcast_cells
        )
        temperature, baselines, max_excess = _calibrate(
            calibration_models, texts.where("is_aside"), rejection_rate
        )
    default = max(baselines.values(), default=_PRIOR_ENTROPY)
    return LanguageIdentifier(
        models,
        temperature,
        [baselines.get(lang, default) for lang in models.languages],
        max_excess,
    )
