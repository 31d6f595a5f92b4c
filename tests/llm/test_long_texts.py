"""Test that processing long texts in blocks preserves results and keeps memory usage per character low."""

from __future__ import annotations

import multiprocessing
import tracemalloc
from concurrent.futures import ProcessPoolExecutor

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tagrhythm.llm import (
    arrays,
    crf,
    decontamination,
    deobfuscation,
    exact_repeats,
    kneser_ney,
    quality,
    simhash,
)
from tagrhythm.llm.minhash import MinHashConfig
from tagrhythm.llm.queries import default_tokenizer_file
from tagrhythm.llm.tokens import encode_texts
from tagrhythm.llm.words import Words
from tests.llm.samples import make_edge_case_documents, generate_text


def line_features(texts):
    lines = quality._Lines.of(texts)
    blocks = arrays.blocks(len(lines.features))
    return np.concatenate(
        [
            quality._with_neighbours(lines.features, lines.bounds, block)
            for block in blocks
        ]
    )


def anchors(texts):
    return np.stack(
        exact_repeats._Windows(frozenset([400])).anchors(
            [text.encode() for text in texts], 400
        )
    )


def ngram_sums(texts):
    batches = kneser_ney.ngrams(texts)
    return np.sum(
        [
            [text_ngrams.sum() for text_ngrams in np.split(ngrams, bounds[1:-1])]
            for ngrams, bounds in batches
        ],
        axis=0,
    )


def simhashes(texts):
    return [
        simhash._compute_fingerprint(text.encode(), simhash.SHINGLE_WORDS)
        for text in texts
    ]


def seed_places(texts):
    words = Words(texts)
    bloom_filter = decontamination._BloomFilter(np.full(1_000, 2**20 - 1))
    return np.concatenate(
        [
            bloom_filter.passing(decontamination._skipgram_hashes(words, pattern))
            for pattern in decontamination._SEED_PATTERNS
        ]
    )


def make_ten_megabyte_text():
    return "\n".join(generate_text(seed, 12) for seed in range(1_000)) * 140


def peak_of_tokenizing():
    """Return peak Python plus Arrow memory in bytes per character. Arrow's peak cannot be reset within a process."""
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    text = make_ten_megabyte_text()
    tracemalloc.start()
    encode_texts(tokenizer, pa.array([text]))
    return (
        tracemalloc.get_traced_memory()[1] + pa.default_memory_pool().max_memory()
    ) / len(text)


STEPS = [
    MinHashConfig().buckets,
    deobfuscation._ngrams,
    line_features,
    anchors,
    ngram_sums,
    simhashes,
    seed_places,
]


@pytest.mark.parametrize("step", STEPS)
def test_results_are_independent_of_block_size(step, monkeypatch):
    texts = [
        *(text or "" for _, text in make_edge_case_documents()),
        generate_text(1, 300).replace(" ", "\n"),
    ]
    monkeypatch.setattr(arrays, "BLOCK", 10**6)
    expected = step(texts)
    monkeypatch.setattr(arrays, "BLOCK", 97)
    monkeypatch.setattr(kneser_ney, "_NGRAMS_AT_ONCE", 97)
    monkeypatch.setattr(simhash, "_SHINGLES_AT_ONCE", 97)
    assert np.array_equal(step(texts), expected)


@pytest.mark.parametrize("step", STEPS)
def test_step_peak_memory_is_under_25x_text_size(step):
    text = make_ten_megabyte_text()
    tracemalloc.start()
    try:
        step([text])
        assert tracemalloc.get_traced_memory()[1] < 25 * len(text)
    finally:
        tracemalloc.stop()


def test_tokenization_peak_memory_is_under_25x_text_size():
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        assert pool.submit(peak_of_tokenizing).result() < 25


@pytest.mark.parametrize("block", [1, 7, 50, 51])
def test_rolling_hashes_are_equal_iff_windows_are_equal(block, monkeypatch):
    monkeypatch.setattr(arrays, "BLOCK", block)
    values = np.random.default_rng(0).integers(1, 3, 50, np.uint32)
    starts = np.arange(47)
    hashes = arrays.rolling_hashes(values, starts, starts + 4).tolist()
    windows = [values[start : start + 4].tobytes() for start in starts]
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


@pytest.mark.parametrize("stickiness", [0.0, 1.0, 30.0])
def test_crf_marginals_are_independent_of_sweep_spacing(stickiness, monkeypatch):
    model = crf.LinearChainCRF(np.ones(1), stickiness * np.eye(2))
    features = np.random.default_rng(0).normal(size=(900, 1))
    bounds = np.array([0, 0, 14, 15, 900])
    single_sweep_marginals = model.marginals(features, bounds)
    monkeypatch.setattr(crf, "_SWEEP_SPACING", 7)
    assert np.array_equal(model.marginals(features, bounds), single_sweep_marginals)
