"""Score documents for toxicity after deobfuscating spellings intended to evade filters."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tagrhythm.llm.arrays import (
    from_lists,
    mix64,
    offsets_to_group_ids,
    run_bounds,
    to_lists,
)
from tagrhythm.llm.corpus import (
    KEY,
    ColumnBatch,
    nest_row,
    map_texts,
    apply_text_udf,
    valid_utf8_text,
    unnest_with_fields,
)
from tagrhythm.llm.deobfuscation import Deobfuscator
from tagrhythm.llm.learning import labelled_sample, minimise, sigmoid
from tagrhythm.llm.steps import store
from tagrhythm.llm.words import Words, folded
from tagrhythm.sources.scratch import scratch_scope

MAX_EXAMPLES = 20_000

# Word prefixes of these lengths are features alongside the whole word, so that inflected forms share weights.
_STEM_LENGTHS = range(3, 9)
_WEIGHT_PENALTY = 1.0
# Larger chunks reduce repeated decoding of the same segments.
_CHUNK_BYTES = 2**21


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashed features of each text's distinct words, their document indices, and log word counts."""
    words = Words(texts.to_pylist())
    doc_idx = offsets_to_group_ids(words.bounds)
    doc_word_keys = words.hashes + doc_idx.view(np.uint64)
    order = np.argsort(doc_word_keys)
    distinct = np.sort(order[run_bounds(doc_word_keys[order])[:-1]])
    starts, lengths, doc_idx = (
        words.starts[distinct],
        (words.ends - words.starts)[distinct],
        doc_idx[distinct],
    )
    features = [~words.hashes[distinct]]
    feature_docs = [doc_idx]
    letters, stems = words.characters.mapped(folded, np.uint32), np.zeros(
        len(distinct), np.uint64
    )
    for length in range(1, _STEM_LENGTHS.stop):
        starts, doc_idx, lengths, stems = (
            values[lengths >= length] for values in (starts, doc_idx, lengths, stems)
        )
        stems = mix64(stems + letters[starts + length - 1])
        if length in _STEM_LENGTHS:
            features.append(stems)
            feature_docs.append(doc_idx)
    return (
        np.concatenate(features).view(np.int64),
        np.concatenate(feature_docs),
        np.log1p(np.diff(words.bounds)),
    )


def _match_markers(texts: pa.Array, markers: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each match's document index, marker index and strength, sorted by document, plus log word counts."""
    features, doc_idx, log_sizes = _extract_features(texts)
    bloom_filter = np.zeros(32 << len(markers).bit_length(), bool)
    bloom_filter[markers & (len(bloom_filter) - 1)] = True
    candidates = np.flatnonzero(bloom_filter[features & (len(bloom_filter) - 1)])
    marker_idx = np.searchsorted(markers[:-1], features[candidates])
    is_marker = markers[marker_idx] == features[candidates]
    packed_keys, n_words = np.unique(
        (doc_idx[candidates] << 32 | marker_idx)[is_marker], return_counts=True
    )
    return packed_keys >> 32, packed_keys & (2**32 - 1), np.log2(1 + n_words), log_sizes


def _count_features(chunk: pa.RecordBatch) -> ColumnBatch:
    features, doc_idx, _ = _extract_features(chunk["text"])
    distinct, n_total = np.unique(features, return_counts=True)
    toxic, n_in_toxic = np.unique(
        features[chunk["label"].to_numpy(zero_copy_only=False)[doc_idx]],
        return_counts=True,
    )
    n_toxic = np.zeros_like(n_total)
    n_toxic[np.searchsorted(distinct, toxic)] = n_in_toxic
    return {"feature": distinct, "n_toxic": n_toxic, "n": n_total}


def _select_markers(examples: DataFrame) -> np.ndarray:
    """Select recurring features overrepresented in toxic documents. The result size is bounded by the examples."""
    length = F.length("text")
    toxic_chars, total_chars = examples.agg(
        F.sum(length * col("label").cast("long")), F.sum(length)
    ).first()
    base_rate = ((toxic_chars or 0) + 1) / ((total_chars or 0) + 2)
    partials = map_texts(
        examples, _count_features, "feature long, n_toxic long, n long", _CHUNK_BYTES
    )
    counts = partials.groupBy("feature").agg(
        F.sum("n").alias("n"), (F.sum("n_toxic") / F.sum("n")).alias("share")
    )
    toxic_features = counts.where((col("n") > 1) & (col("share") > base_rate**0.5))
    return np.sort(toxic_features.select("feature").toArrow()["feature"].to_numpy())


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on deobfuscated text. Marker weights are non-negative, so benign words cannot mask abuse."""

    deobfuscator: Deobfuscator
    markers: np.ndarray
    weights: np.ndarray
    size_weight: float
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``restored_text`` and its ``toxicity`` score from 0 to 1. Null and empty texts match no markers.

        Each text must fit in task memory, needing about 20 times its size for prose. A span without three
        consecutive distinct letters is decoded as a single lattice, using about 500 bytes per character.
        """

        def score_batch(chunk: pa.RecordBatch) -> ColumnBatch:
            restored = self.deobfuscator.restore(chunk["text"])
            doc_idx, marker_idx, strengths, log_sizes = _match_markers(
                restored, self.markers
            )
            marker_scores = np.bincount(
                doc_idx, self.weights[marker_idx] * strengths, len(chunk)
            )
            log_odds = marker_scores + self.size_weight * log_sizes + self.intercept
            return {"restored_text": restored, "toxicity": sigmoid(log_odds)}

        results = apply_text_udf(
            score_batch,
            "restored_text string, toxicity double",
            "text",
            chunk_bytes=_CHUNK_BYTES,
        )
        return unnest_with_fields(
            nest_row(docs, valid_utf8_text().alias("text")), results
        )


def _fit_weights(
    examples: pa.RecordBatch, n_markers: int
) -> tuple[np.ndarray, float, float]:
    """Fit the model. Marker weights are squared parameters, so they are non-negative and L2 makes them sparse."""
    (markers, offsets), (strengths, _) = from_lists(examples["markers"]), from_lists(
        examples["strengths"]
    )
    doc_idx = offsets_to_group_ids(offsets)
    labels = examples["label"].to_numpy(zero_copy_only=False)
    dense = np.stack([examples["size"].to_numpy(), np.ones(len(labels))])
    penalties = np.append(
        np.full(n_markers, _WEIGHT_PENALTY), [len(labels) / 100 + 1, 0.01]
    )

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        sqrt_w = parameters[:n_markers]
        log_odds = (
            np.bincount(doc_idx, sqrt_w[markers] ** 2 * strengths, len(labels))
            + parameters[n_markers:] @ dense
        )
        errors = sigmoid(log_odds) - labels
        gradient = np.append(
            2 * sqrt_w * np.bincount(markers, errors[doc_idx] * strengths, n_markers),
            dense @ errors,
        )
        loss = (np.logaddexp(0, log_odds) - labels * log_odds).sum()
        return loss + penalties @ parameters**2, gradient + 2 * penalties * parameters

    fitted = minimise(objective, np.append(np.full(n_markers, 0.3), [0, -2]))
    return fitted[:n_markers] ** 2, *fitted[n_markers:]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit the deobfuscator on all ``docs`` and the classifier on ``labels`` (``doc_id``, and ``label`` 1 for toxic).

    Args:
        max_examples: Maximum number of labelled documents to train on. With no examples, every text scores 0.5.
    """
    deobfuscator = Deobfuscator.fit(docs)

    def deobfuscate(chunk: pa.RecordBatch) -> ColumnBatch:
        return {name: chunk[name] for name in (*KEY, "label")} | {
            "text": deobfuscator.restore(chunk["text"])
        }

    def featurize(chunk: pa.RecordBatch) -> ColumnBatch:
        doc_idx, marker_idx, strengths, log_sizes = _match_markers(
            chunk["text"], markers
        )
        offsets = np.searchsorted(doc_idx, np.arange(len(chunk) + 1))
        list_cols = {
            "markers": to_lists(marker_idx, offsets),
            "strengths": to_lists(strengths, offsets),
        }
        return {
            "variant": chunk["variant"],
            "label": chunk["label"],
            "size": log_sizes,
        } | list_cols

    with scratch_scope():
        sample = labelled_sample(docs, labels, max_examples)
        examples = store(
            map_texts(
                sample, deobfuscate, sample.schema.toNullable().toDDL(), _CHUNK_BYTES
            ),
            "examples",
        )
        markers = _select_markers(examples)
        schema = "variant long, label boolean, size double, markers array<long>, strengths array<double>"
        feature_table = (
            map_texts(examples, featurize, schema)
            .orderBy("variant")
            .limit(max_examples)
            .toArrow()
        )
    columns = {
        name: feature_table[name].combine_chunks()
        for name in feature_table.column_names
    }
    return ToxicityModel(
        deobfuscator, markers, *_fit_weights(pa.record_batch(columns), len(markers))
    )
