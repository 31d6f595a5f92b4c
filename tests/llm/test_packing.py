"""Test sequence packing: token IDs against the tokenizer, and sequence counts against their lower bound."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tagrhythm.llm.genetic import Island
from tagrhythm.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    pack_documents,
    pack_items,
)
from tagrhythm.llm.queries import default_tokenizer_file, packed_pieces
from tagrhythm.llm.tokens import encode_texts
from tests.llm.samples import (
    as_on_a_cluster,
    documents,
    make_edge_case_documents,
    generate_text,
)

FRAGMENTS = [
    *"aB.,!%'sΣİé́  \x1c\x85 \n\t7漢\0",
    "'re",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "word",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_token_ids_match_tokenizer(tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_texts(tokenizer, pa.array(texts)).to_pylist() == expected


def test_token_ids_match_tokenizer_for_all_latin_letters(tokenizer):
    texts = [
        f"{letter} x{letter}{letter}. {letter}y,"
        for letter in map(chr, range(1, 0x300))
    ]
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert encode_texts(tokenizer, pa.array(texts)).to_pylist() == expected


def validate_and_count_sequences(placements, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    end_offsets = defaultdict(int)
    for piece in sorted(placements, key=lambda piece: piece["offset"]):
        assert piece["offset"] == end_offsets[piece["sequence_id"]]
        end_offsets[piece["sequence_id"]] += piece["length"]
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def test_evolution_outperforms_best_fit_decreasing_on_adversarial_input():
    rng = np.random.default_rng(0)
    first_lengths = rng.integers(38, 49, 40)
    second_lengths = rng.integers(25, 27, 40)
    island = Island(
        np.concatenate(
            [first_lengths, second_lengths, 100 - first_lengths - second_lengths]
        ),
        100,
        rng,
    )
    initial_population = island.founders(4)
    best = island.evolve(initial_population, 4, 400)[0]
    assert 40 <= island.cost(best)[0] <= island.cost(initial_population[0])[0] - 3
    assert (
        best.min() == 0
        and 0 < island.loads(best).min()
        and island.loads(best).max() <= 100
    )


def optimal_sequence_count(lengths, capacity):
    """Return the exact optimum using bitmask DP, tracking the minimum (sequence count, last load) per subset."""
    best = [(1, 0)]
    for subset in range(1, 2 ** len(lengths)):
        predecessors = (
            (*best[subset ^ 1 << i], length)
            for i, length in enumerate(lengths)
            if subset >> i & 1
        )
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for n, load, size in predecessors
            )
        )
    return best[-1][0]


@pytest.mark.parametrize("seed", range(12))
def test_small_cases_reach_the_exact_optimum(seed):
    rng = np.random.default_rng(seed)
    island = Island(lengths := rng.integers(18, 60, 12), 100, rng)
    assert island.cost(island.evolve(island.founders(4), 4, 200)[0])[
        0
    ] == optimal_sequence_count(lengths.tolist(), 100)


def test_sharded_packing_is_near_optimal_and_independent_of_partitioning(spark):
    lengths = np.random.default_rng(1).integers(1, 101, 900)
    items_df = spark.createDataFrame(
        pa.table({"item": range(900), "length": lengths, "tie": range(900)})
    ).coalesce(2)
    config = EvolutionConfig(shard_items=200, n_epochs=2)
    placements = (
        pack_items(items_df, 200, config)
        .join(items_df, "item")
        .orderBy("item")
        .collect()
    )
    with as_on_a_cluster(spark):
        assert (
            pack_items(items_df, 200, config)
            .join(items_df, "item")
            .orderBy("item")
            .collect()
            == placements
        )
    assert (
        len(placements) == 900
        and validate_and_count_sequences(placements, 200)
        <= math.ceil(lengths.sum() / 200) + 1
    )


def test_every_token_of_edge_case_rows_is_packed_once(spark):
    rows = [
        *enumerate(
            [" ".join(["a"] * n) for n in (62, 63, 64, 127)] + [generate_text(1, 90)]
        ),
        *make_edge_case_documents(),
    ]
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, start // 64, start, *ids[start : start + 64])
            for start in range(0, len(ids), 64)
        )
    packed_df = pack_documents(
        documents(spark, rows), default_tokenizer_file(), max_tokens=64
    )
    placements = packed_df.collect()
    assert (
        Counter((row.doc_id, row.piece, row.start, *row.ids) for row in placements)
        == expected
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(placements, 64)
    for row in placements:
        assert (
            sequences[row.sequence_id][row.offset : row.offset + row.length] == row.ids
        )
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())


def test_packing_is_near_optimal_on_sample_documents(spark, data_dir):
    placements = packed_pieces(spark, data_dir).collect()
    assert (
        validate_and_count_sequences(placements, 2048)
        <= math.ceil(sum(row.length for row in placements) / 2048) + 1
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(documents(spark, []), default_tokenizer_file()).collect() == []
    )
