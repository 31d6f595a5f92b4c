"""Test removal of short near-duplicate passages against an all-pairs reference. All texts and edits are synthetic."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from tagrhythm.llm import fuzzy_repeats, steps
from tagrhythm.llm.alignment import anchored_matches
from tagrhythm.llm.arrays import mix64
from tagrhythm.llm.fuzzy_repeats import remove_fuzzy_repeats
from tagrhythm.llm.occurrences import POSITION_BITS, RowKind, find_repeats, map_blocks
from tagrhythm.llm.passages import PassageConfig, similar_spans
from tests.llm.samples import (
    as_on_a_cluster,
    documents,
    replace_every_nth_word,
    collect_in_input_order,
    generate_text,
)


def reference_alignment(left, right, is_global=True):
    """Align with Needleman-Wunsch, returning an index pair per column, or None for a mismatch or gap."""
    scores = [[-j for j in range(len(right) + 1)]]
    for i, left_word in enumerate(left):
        row = [-i - 1]
        for j, right_word in enumerate(right):
            row.append(
                max(
                    scores[i][j] + (2 if left_word == right_word else -1),
                    scores[i][j + 1] - 1,
                    row[j] - 1,
                )
            )
        if not is_global and max(row) < max(map(max, scores)) - 12:
            break
        scores.append(row)
    i, j = (
        (len(left), len(right))
        if is_global
        else divmod(int(np.argmax(scores)), len(right) + 1)
    )
    columns = []
    while i and j:
        is_match = left[i - 1] == right[j - 1]
        from_diagonal = scores[i][j] == scores[i - 1][j - 1] + (2 if is_match else -1)
        from_above = scores[i][j] == scores[i - 1][j] - 1
        i, j = i - (from_diagonal or from_above), j - (from_diagonal or not from_above)
        columns.append((i, j) if from_diagonal and is_match else None)
    return columns[::-1]


def reference_kept_words(texts):
    """Return the words kept after fully aligning each text with every earlier one, without seeding or chaining."""
    tokenized_texts = [text.split() for text in texts]
    kept_words = []
    for doc_index, words in enumerate(tokenized_texts):
        removed_positions = set()
        for source in (
            source
            for source in tokenized_texts[:doc_index]
            if (Counter(words) & Counter(source)).total() >= 40
        ):
            matches = [
                (column, pair[0])
                for column, pair in enumerate(reference_alignment(words, source))
                if pair
            ]
            for first, (first_column, first_position) in enumerate(matches):
                last = next(
                    (
                        n
                        for n, (_, position) in enumerate(matches)
                        if position >= first_position + 49
                    ),
                    None,
                )
                if (
                    last
                    and (last - first + 1) / (matches[last][0] - first_column + 1)
                    >= 0.8
                ):
                    removed_positions.update(
                        range(first_position, matches[last][1] + 1)
                    )
        kept_words.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return kept_words


def collect_kept_words(spark, texts):
    rows = list(enumerate(texts))
    with as_on_a_cluster(spark):
        return [
            row["kept_text"].split()
            for row in collect_in_input_order(
                remove_fuzzy_repeats(documents(spark, rows)), rows
            )
        ]


def add_unique_context(passages):
    return [f"a{n} b{n} {passage} y{n} z{n}" for n, passage in enumerate(passages)]


def replace_words_at(text, positions):
    return " ".join(
        f"{word}0" if position in positions else word
        for position, word in enumerate(text.split())
    )


def delete_and_insert_words(text, interval, rng):
    """Delete one word and insert another per `interval` words, leaving both ends of the text unchanged."""
    words = text.split()
    for start in range(4, len(words) - interval - 3, interval):
        del words[start + rng.randrange(interval)]
        words.insert(start + rng.randrange(interval), f"new{start}")
    return " ".join(words)


def test_removes_short_passages_that_meet_identity_threshold(spark):
    rng, passages = random.Random(0), []
    for n_words in (50, 55, 60, 80, 100):
        for interval in (5, 6, 7, 8, 10):
            periodic_edit_source, random_edit_source = (
                generate_text(len(passages) + n, n_words) for n in range(2)
            )
            positions = rng.sample(range(4, n_words - 4), n_words // interval)
            passages += [
                periodic_edit_source,
                replace_every_nth_word(periodic_edit_source, interval, len(passages)),
                random_edit_source,
                replace_words_at(random_edit_source, positions),
            ]
    for interval in (6, 7, 9, 10, 12):
        for seed in range(600 + 10 * interval, 604 + 10 * interval):
            passages += [
                generate_text(seed, 60),
                delete_and_insert_words(
                    generate_text(seed, 60), interval, random.Random(seed)
                ),
            ]
    # Ten edits placed to leave the fewest matching seeds, then a case with one edit over the limit.
    passages += [
        generate_text(500, 50),
        replace_words_at(generate_text(500, 50), range(3, 40, 4)),
    ]
    passages += [
        generate_text(501, 50),
        replace_words_at(generate_text(501, 50), range(3, 44, 4)),
    ]
    passages += [
        generate_text(502, 64),
        " ".join(
            word for n, word in enumerate(generate_text(502, 64).split()) if n % 5 != 4
        ),
    ]
    kept_words = collect_kept_words(spark, add_unique_context(passages))
    assert kept_words == reference_kept_words(add_unique_context(passages))
    assert [len(words) for words in kept_words[-6:]] == [54, 4, 54, 54, 68, 4]


@pytest.mark.parametrize("in_parts", [False, True])
def test_finds_source_passage_despite_earlier_partial_matches(
    spark, monkeypatch, in_parts
):
    if in_parts:
        monkeypatch.setattr(fuzzy_repeats, "_PART_ROWS", 8)
    passages = []
    for seed in range(6):
        source = generate_text(seed, 55)
        fragments = [
            " ".join(source.split()[start : start + 49])
            for start in ((0, 6, 3, 3, 3) if seed % 2 else (3,))
        ]
        passages += [
            *fragments,
            *[source] * 20,
            replace_every_nth_word(source, 5, seed),
        ]
    # Also interleave the copies with fragments and with texts that share only their prefix and suffix.
    source = generate_text(6, 58).split()
    for seed in range(12):
        copy = replace_words_at(
            " ".join(source), random.Random(seed).sample(range(4, 54), 9 * (seed > 0))
        )
        partial_matches = (
            [*source[:15], generate_text(seed + 50, 28), *source[-15:]],
            source[:49],
            source[9:],
        )
        passages += [*map(" ".join, partial_matches), copy]
    kept_words = collect_kept_words(spark, add_unique_context(passages))
    assert kept_words == reference_kept_words(add_unique_context(passages))
    assert sum(len(words) == 4 for words in kept_words) == 6 * 20 + 9


def test_removes_repeated_word_run_only_if_earlier_run_meets_min_length(spark):
    kept_words = collect_kept_words(
        spark, add_unique_context(["la " * n for n in (10, 45, 55, 49, 50, 300)])
    )
    assert [words.count("la") for words in kept_words] == [10, 45, 55, 49, 0, 0]


@pytest.mark.parametrize("to_the_end", [False, True])
def test_batched_alignment_matches_reference(to_the_end):
    rng = np.random.default_rng(0)
    for n_symbols, step in ((1, 1), (3, -1), (12, 1), (40, -1)):
        words, lengths = rng.integers(n_symbols, size=(2, 400)), rng.choice(
            [0, 1, 5, 30, 62, 70], (2, 40)
        )
        origins = rng.integers(100, 300, (2, 40))
        expected = []
        for pair in range(40):
            positions = [
                origins[side, pair] + step * np.arange(lengths[side, pair])
                for side in (0, 1)
            ]
            columns = reference_alignment(
                words[0, positions[0]].tolist(),
                words[1, positions[1]].tolist(),
                to_the_end,
            )
            expected += [
                (pair, positions[0][i], positions[1][j])
                for i, j in filter(None, columns)
            ]
        pairs, positions = anchored_matches(words, origins, lengths, step, to_the_end)
        assert sorted(zip(pairs, *positions)) == sorted(expected)


@pytest.mark.parametrize("nearest", [False, True])
def test_matches_occurrences_with_one_hot_key_representative_per_chunk(spark, nearest):
    rng = np.random.default_rng(0)
    positions = (np.arange(60)[:, None] * 100 << POSITION_BITS | np.arange(50)).ravel()
    keys = rng.integers(1, 2_000, len(positions)) * (rng.random(len(positions)) > 1 / 3)
    split_indices = 50 * np.array([5, 11, 21, 31, 41, 52])
    chunks = np.hsplit(
        np.stack([mix64(keys.view(np.uint64)).view(np.int64), positions]), split_indices
    )
    chunks_df = spark.createDataFrame(
        pa.table({"chunk": [chunk.tolist() for chunk in chunks]})
    )

    def extract_occurrences(batch):
        return (
            (np.array(keys).view(np.uint64), np.array(positions))
            for keys, positions in batch["chunk"].to_pylist()
        )

    repeats_df = find_repeats(
        chunks_df, extract_occurrences, len(keys), nearest, n_passes=2
    )
    matches = dict(
        map_blocks(
            [repeats_df],
            lambda block: dict(zip("ab", block.repeats())),
            "a long, b long",
        ).collect()
    )
    doc_indices = positions >> POSITION_BITS
    assert sorted(matches) == [
        position
        for position, key in zip(positions, keys)
        if len(set(doc_indices[keys == key])) > 1
    ]
    for position, key, doc_index in zip(positions, keys, doc_indices):
        if len(
            earlier_positions := positions[(keys == key) & (doc_indices < doc_index)]
        ):
            assert matches[position] == earlier_positions[-1 if nearest else 0]
        else:
            assert matches.get(position, position) >> POSITION_BITS >= doc_index
    n_answers = (
        repeats_df.where(col("kind") == int(RowKind.ANSWER))
        .agg(F.sum(length("packed") / 16))
        .first()[0]
    )
    assert n_answers <= len(matches) - (keys == 0).sum() + len(chunks)


def test_intermediate_rows_scale_linearly_for_shared_40_word_phrase(spark, monkeypatch):
    original_write, row_counts = steps._write, []

    def write_and_count_rows(df, location):
        written_df = original_write(df, location)
        row_counts[-1][location.split("-")[-2]] += written_df.count()
        return written_df

    monkeypatch.setattr(steps, "_write", write_and_count_rows)
    for n_docs in (500, 2_000):
        row_counts.append(Counter())
        rows = [
            (
                n,
                f"{generate_text(n, 30)} {generate_text(-1, 40, 'xyz')} {generate_text(n + 5_000, 30)}",
            )
            for n in range(n_docs)
        ]
        remove_fuzzy_repeats(documents(spark, rows))
        assert (
            n_docs <= row_counts[-1]["chains"] <= 2 * n_docs
            and row_counts[-1]["shared_windows"] == 0
        )
    assert (
        row_counts[1].total() < 4.1 * row_counts[0].total()
        and row_counts[1]["repeated_spans"] == 0
    )


def test_million_word_alignment_peak_memory_is_under_30x_text_size():
    words = np.random.default_rng(0).integers(2**32, size=10**6, dtype=np.uint32)
    bounds = np.array([[[0], [0]], [[10**6], [10**6]]])
    match = np.array([[9], [9], [10**6 - 20]])
    tracemalloc.start()
    try:
        spans = similar_spans(
            (words, words), bounds, match, np.arange(2), PassageConfig()
        )
        assert (
            np.ravel(spans).tolist() == [0, 0, 10**6]
            and tracemalloc.get_traced_memory()[1] < 30 * 6 * 10**6
        )
    finally:
        tracemalloc.stop()
