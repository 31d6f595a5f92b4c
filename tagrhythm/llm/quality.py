"""Score document quality with a conditional random field that labels each line good or bad, given its neighbours."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tagrhythm.llm.arrays import (
    blocks,
    from_lists,
    offsets_to_group_ids,
    run_bounds,
    to_lists,
)
from tagrhythm.llm.corpus import (
    ColumnBatch,
    nest_row,
    map_texts,
    apply_text_udf,
    valid_utf8_text,
    unnest_with_fields,
)
from tagrhythm.llm.crf import LinearChainCRF
from tagrhythm.llm.learning import labelled_sample
from tagrhythm.llm.words import Words, between_spaces, is_word_character

MAX_EXAMPLES = 8_000
MAX_LINES = 120_000

_CHAR_CLASSES = _SPACE, _LOWER, _UPPER, _DIGIT, _STOP, _PAUSE, _SIGN = range(7)
_N_FEATURES = len(_CHAR_CLASSES) + 9
# Training documents are concatenated into chains of this many lines, so that chains contain label transitions.
_CHAIN_LINES = 64
# Features stop depending on line length beyond this many words, so unwrapped prose scores like wrapped prose.
_WINDOW_WORDS = 32


def _classify_char(character: str) -> int:
    if is_word_character(character):
        return (
            _DIGIT
            if character.isnumeric()
            else _UPPER if character.isupper() else _LOWER
        )
    if character.isspace():
        return _SPACE
    return (
        _STOP
        if character in ".?。？"
        else _PAUSE if character in ",;:'\"-()，、；：" else _SIGN
    )


def _is_repeat(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that duplicate an earlier hash in the same group."""
    index_bits = len(hashes).bit_length()
    sorted_keys = np.sort(
        (hashes + group_ids.view(np.uint64)) << index_bits
        | np.arange(len(hashes), dtype=np.uint64)
    )
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[sorted_keys[1:] & (2**index_bits - 1)] = (
        np.diff(sorted_keys >> index_bits) == 0
    )
    return is_duplicate


@dataclass(frozen=True)
class _Lines:
    """Features and lengths of the non-blank lines in a batch of texts. Lines of text ``i`` start at ``bounds[i]``."""

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> _Lines:
        words = Words(texts, between_spaces)
        char_classes = words.characters.mapped(_classify_char, np.uint8)
        line_ids = np.searchsorted(
            np.flatnonzero(words.characters.codes == ord("\n")), words.starts
        )
        line_offsets = run_bounds(line_ids)
        first_word_idx = line_offsets[:-1]
        n_words = np.diff(line_offsets)
        starts = words.starts[first_word_idx]
        ends = words.ends[line_offsets[1:] - 1]
        char_bounds = np.stack([starts, ends], axis=1).ravel()
        lengths = ends - starts

        repeats_previous = np.zeros(len(words.hashes), bool)
        repeats_previous[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
            np.diff(line_ids) == 0
        )
        positions = np.arange(len(repeats_previous))
        window_ids = (
            positions - (positions - np.repeat(first_word_idx, n_words)) % _WINDOW_WORDS
        )
        repeat_masks = (
            repeats_previous,
            _is_repeat(words.hashes, window_ids),
            _is_repeat(words.ngrams(3), offsets_to_group_ids(words.bounds)),
        )

        def generate_features() -> Iterator[np.ndarray]:
            # The square root spreads out small fractions, where prose and low-quality text differ most.
            for char_class in _CHAR_CLASSES:
                yield np.sqrt(
                    np.add.reduceat(
                        char_classes == char_class, char_bounds, dtype=np.int32
                    )[::2]
                    / lengths
                )
            for mask in repeat_masks:
                yield np.add.reduceat(mask, first_word_idx, dtype=np.int32) / n_words
            yield np.log(np.minimum(n_words, _WINDOW_WORDS))
            yield np.log(lengths / n_words)
            yield np.log(np.maximum.reduceat(words.ends - words.starts, first_word_idx))
            yield char_classes[starts] == _UPPER
            yield char_classes[ends - 1] == _STOP
            yield np.ones(len(lengths))

        features = np.empty((len(lengths), _N_FEATURES), np.float32)
        for column, values in zip(features.T, generate_features(), strict=True):
            column[:] = values
        return cls(features, lengths, np.searchsorted(first_word_idx, words.bounds))


def _with_neighbours(
    features: np.ndarray, doc_offsets: np.ndarray, rows: slice = slice(None)
) -> np.ndarray:
    """Concatenate the features of ``rows`` with those of the previous and next lines, zero-padded at document bounds."""
    line_idx = np.arange(*rows.indices(len(features)))
    context = np.zeros((len(line_idx), 3, _N_FEATURES))
    has_prev = ~np.isin(line_idx, doc_offsets)
    has_next = ~np.isin(line_idx + 1, doc_offsets)
    context[:, 0] = features[rows]
    context[has_prev, 1], context[has_next, 2] = (
        features[line_idx[has_prev] - 1],
        features[line_idx[has_next] + 1],
    )
    return context.reshape(len(line_idx), 3 * _N_FEATURES)


@dataclass(frozen=True)
class QualityModel:
    """A linear-chain CRF over line features, standardized by subtracting ``centre`` and dividing by ``scale``."""

    centre: np.ndarray
    scale: np.ndarray
    chain: LinearChainCRF

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``line_quality`` (probability that each non-blank line is good) and ``quality`` (length-weighted mean).

        Null, empty or blank text has no scored lines and gets a quality of 0.
        """

        def score_batch(chunk: pa.RecordBatch) -> ColumnBatch:
            lines = _Lines.of(chunk["text"].to_pylist())
            features = (lines.features - self.centre) / self.scale
            emissions = np.empty(len(lines.lengths))
            for block in blocks(len(features)):
                emissions[block] = (
                    _with_neighbours(features, lines.bounds, block) @ self.chain.weights
                )
            line_probs = self.chain.marginals_given(emissions, lines.bounds)
            doc_idx = offsets_to_group_ids(lines.bounds)
            weighted_sums = np.bincount(doc_idx, line_probs * lines.lengths, len(chunk))
            total_lengths = np.bincount(doc_idx, lines.lengths, len(chunk))
            return {
                "line_quality": to_lists(line_probs, lines.bounds),
                "quality": weighted_sums / np.maximum(total_lengths, 1),
            }

        scores = apply_text_udf(
            score_batch, "line_quality array<double>, quality double", "text"
        )
        return unnest_with_fields(
            nest_row(docs, valid_utf8_text().alias("text")), scores
        )


def _extract_line_features(chunk: pa.RecordBatch) -> ColumnBatch:
    lines = _Lines.of(chunk["text"].to_pylist())
    doc_idx = offsets_to_group_ids(lines.bounds)
    return {
        "variant": chunk["variant"].take(doc_idx),
        "label": chunk["label"].take(doc_idx),
        "line": np.arange(len(doc_idx)) - lines.bounds[doc_idx],
        "features": to_lists(
            lines.features.ravel(), np.arange(len(doc_idx) + 1) * _N_FEATURES
        ),
    }


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_lines: int = MAX_LINES,
) -> QualityModel:
    """Fit a quality model on ``labels`` (``doc_id``, and ``label`` 1 for good). Lines inherit their document's label.

    The training sample is capped at ``max_examples`` labelled documents and ``max_lines`` lines. If it
    is empty, the model predicts a probability of 0.5 for every line.
    """
    schema = "variant long, label boolean, line long, features array<float>"
    lines_df = map_texts(
        labelled_sample(docs, labels, max_examples), _extract_line_features, schema
    )
    sample = lines_df.orderBy("variant", "line").limit(max_lines).toArrow()
    features = from_lists(sample["features"].combine_chunks())[0].reshape(
        -1, _N_FEATURES
    )

    # The last feature is constant. It serves as the intercept and indicates whether a neighbouring line exists.
    centre = np.zeros(_N_FEATURES, np.float32)
    scale = np.ones(_N_FEATURES, np.float32)
    if len(features):
        centre[:-1], scale[:-1] = features[:, :-1].mean(axis=0), np.maximum(
            features[:, :-1].std(axis=0), 0.1
        )
    inputs = _with_neighbours(
        (features - centre) / scale, run_bounds(sample["variant"].to_numpy())
    )
    chain_offsets = np.append(np.arange(0, len(features), _CHAIN_LINES), len(features))
    return QualityModel(
        centre,
        scale,
        LinearChainCRF.fit(
            inputs, sample["label"].to_numpy().astype(int), chain_offsets
        ),
    )
