"""Test alignment and chaining against textbook recurrences, plus fuzzy deduplication and decontamination."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagrhythm.llm.alignment import (
    GAP,
    MATCH,
    MISMATCH,
    anchored_matches,
    smith_waterman,
)
from tagrhythm.llm.chaining import Match, chain_scores, extract_chains, merge_matches
from tagrhythm.llm.decontamination import drop_contaminated, find_contamination
from tagrhythm.llm.fuzzy_repeats import remove_fuzzy_repeats
from tagrhythm.llm.words import Words
from tests.llm.samples import (
    as_on_a_cluster,
    documents,
    replace_every_nth_word,
    collect_in_input_order,
    make_edge_case_documents,
    generate_text,
)

WORDS = st.lists(st.integers(0, 3), max_size=12)


def local_alignment_score(left, right):
    scores = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, left_word in enumerate(left):
        for j, right_word in enumerate(right):
            diagonal = scores[i, j] + (MATCH if left_word == right_word else MISMATCH)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    return scores.max()


@settings(deadline=None)
@given(WORDS, WORDS)
def test_smith_waterman_returns_optimal_score_and_span(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == local_alignment_score(item, passage)
        == local_alignment_score(item, passage[start:end])
    )


def test_anchored_alignment_tolerates_edits_and_stops_at_max_score():
    words = (
        np.array([1, 2, 9, 3, 4, 10, 11, 12, 5]),
        np.array([1, 2, 3, 4, 20, 21, 22, 5]),
    )
    matched_pairs = {}
    for align_to_end in (False, True):
        _, positions = anchored_matches(
            words, np.zeros((2, 1), int), np.array([[9], [8]]), 1, align_to_end
        )
        matched_pairs[align_to_end] = sorted(zip(*positions))
    assert matched_pairs[False] == [(0, 0), (1, 1), (3, 2), (4, 3)]
    assert matched_pairs[True] == [(0, 0), (1, 1), (3, 2), (4, 3), (8, 7)]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 40), st.integers(0, 40), st.integers(1, 6)),
        max_size=15,
    )
)
def test_chain_scores_match_brute_force(raw_matches):
    matches, expected = merge_matches(raw_matches), []
    for left_start, right_start, length in matches:
        predecessor_scores = [
            score - 0.25 * (left_start - i - n + right_start - j - n)
            for (i, j, n), score in zip(matches, expected)
            if i + n <= left_start and j + n <= right_start
        ]
        expected.append(length + max([0, *predecessor_scores]))
    assert chain_scores(matches, 0.25)[0] == pytest.approx(expected)
    assert (
        sorted(match for chain in extract_chains(matches, 0.25, 10) for match in chain)
        == matches
    )


def test_chain_skips_out_of_order_matches():
    matches = [Match(0, 0, 5), Match(6, 90, 5), Match(12, 11, 5), Match(20, 20, 5)]
    assert list(extract_chains(matches, 0.1, 50)) == [
        [matches[0], *matches[2:]],
        [matches[1]],
    ]


def test_removes_near_duplicate_passages_except_in_first_document(spark):
    def embed_passage(seed: int, passage: str) -> str:
        return f"{generate_text(seed, 30)} a{seed} [{passage}] z{seed} {generate_text(seed + 500, 30)}"

    source = generate_text(1, 900).split()
    exact, short, long = (
        " ".join(source[start:end]) for start, end in ((10, 60), (100, 149), (200, 500))
    )
    shifted = " ".join(
        [*source[600:640], "an", "insertion", *source[640:680], *source[683:720]]
    )
    passages = [
        exact,
        short,
        replace_every_nth_word(long, 15),
        replace_every_nth_word(long, 3),
        shifted.upper(),
        *[exact] * 300,
    ]
    texts = [
        " ".join(source),
        *(embed_passage(seed, passage) for seed, passage in enumerate(passages, 10)),
    ]
    rows = [
        *enumerate(texts),
        (500, texts[0]),
        *make_edge_case_documents(),
        (None, long),
    ]
    with as_on_a_cluster(spark):
        actual = collect_in_input_order(
            remove_fuzzy_repeats(documents(spark, rows)), rows
        )
    has_repeats = [bool(row["repeats"]) for row in actual]
    assert has_repeats == [
        False,
        True,
        False,
        True,
        False,
        *[True] * 302,
        *[False] * len(make_edge_case_documents()),
        True,
    ]
    for row in actual[1 : len(texts)]:
        if row["repeats"]:
            assert row["kept_text"] == embed_passage(row["place"] + 9, "")
    assert [
        (repeat["n_words"], repeat["source_id"]) for repeat in actual[1]["repeats"]
    ] == [(50, 0)]
    assert actual[len(texts)]["kept_text"] == ""
    assert all(
        len(row["kept_text"]) + row["n_removed"] == len(row["text"] or "")
        for row in actual
    )


def test_removes_entire_duplicate_of_periodic_text(spark):
    rows = [(1, "la " * 300), (2, "la " * 300)]
    original, duplicate = collect_in_input_order(
        remove_fuzzy_repeats(documents(spark, rows)), rows
    )
    assert (original["n_removed"], duplicate["kept_text"]) == (0, " ")


def make_benchmark_df(spark, items):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            items, pa.schema({"item_id": pa.int64(), "text": pa.string()})
        )
    )


def test_flags_verbatim_edited_and_partial_copies_only(spark):
    first_item = generate_text(1, 40)
    second_item = generate_text(2, 60)
    words = second_item.split()
    copies = [
        first_item.upper().replace(" ", ", "),
        replace_every_nth_word(first_item, 4),
        " ".join([*words[:20], "some", "more", *words[20:40], *words[44:]]),
        " ".join(words[10:25]),
        f"{first_item} {generate_text(3, 500)} {second_item}",
    ]
    near_misses = [" ".join(words[:8]), " ".join(reversed(words))]
    texts = [
        f"{generate_text(seed, 200)} [{passage}] {generate_text(seed + 500, 50)}"
        for seed, passage in enumerate([*copies, *near_misses], 10)
    ]
    rows = [
        *enumerate(texts),
        *make_edge_case_documents(),
        *((doc_id, first_item) for doc_id in range(2_000, 2_300)),
        (None, first_item),
    ]
    items = [
        (7, first_item),
        (9, first_item),
        (8, second_item),
        (1, None),
        (2, ""),
        (3, "one"),
        (None, generate_text(4, 30)),
    ]
    benchmark_df = make_benchmark_df(
        spark, [{"item_id": item_id, "text": text} for item_id, text in items]
    )
    with as_on_a_cluster(spark):
        actual = collect_in_input_order(
            find_contamination(documents(spark, rows), benchmark_df), rows
        )
    expected = [
        [7],
        [7],
        [8],
        [8],
        [7, 8],
        [],
        [],
        *[[]] * len(make_edge_case_documents()),
        *[[7]] * 301,
    ]
    assert [
        sorted(leak["item_id"] for leak in row["leaks"]) for row in actual
    ] == expected
    assert [row["contaminated"] for row in actual] == list(map(bool, expected))
    (leak,) = actual[0]["leaks"]
    assert (leak["similarity"], texts[0][leak["start"] : leak["end"]]) == (1, copies[0])
    clean_rows = (
        drop_contaminated(documents(spark, rows), benchmark_df)
        .select("place")
        .collect()
    )
    assert sorted(row.place for row in clean_rows) == [
        index for index, leaks in enumerate(expected) if not leaks
    ]


def test_detects_common_word_item_from_excerpts_or_without_rarest_word(spark):
    # The benchmark item and its modified copies are synthetic.
    common_words = generate_text(1, 40).split()
    words = [*common_words[:5], "zyzzyva", *common_words[5:]]
    excerpts = [
        " ".join(words[start : start + 13]) for start in range(6, len(words) - 12)
    ]
    copies = [" ".join(words).replace("zyzzyva", "other"), *excerpts]
    rows = list(enumerate([" ".join(common_words[::-1] * 3_000), *copies]))
    benchmark_df = make_benchmark_df(spark, [{"item_id": 1, "text": " ".join(words)}])
    actual = collect_in_input_order(
        find_contamination(documents(spark, rows), benchmark_df), rows
    )
    assert [row["contaminated"] for row in actual] == [False, *[True] * len(copies)]


def test_ignores_common_phrases_but_flags_verbatim_short_items(spark):
    # The questions and the surrounding texts are synthetic.
    items = [
        "What is the capital of France?",
        "Who wrote the little book?",
        "zyzzyva quokka",
        "the",
    ]
    texts = [
        "I never knew what is the best way to bake bread at home.",
        "Lima is the capital of Peru, and what is the capital of Chile?",
        "Who wrote the little book? And what is the capital of France?",
        "A zyzzyva quokka is neither a quokka nor a zyzzyva.",
    ]
    benchmark_df = make_benchmark_df(
        spark,
        [{"item_id": item_id, "text": text} for item_id, text in enumerate(items)],
    )
    rows = [*enumerate(texts)]
    actual = collect_in_input_order(
        find_contamination(documents(spark, rows), benchmark_df), rows
    )
    assert [[leak["item_id"] for leak in row["leaks"]] for row in actual] == [
        [],
        [],
        [0, 1],
        [2],
    ]


# Synthetic word-level edit patterns.
EDITS = {
    "every third replaced": lambda i, word, rng: f"x{i}" if i % 3 == 2 else word,
    "every third deleted": lambda i, word, rng: "" if i % 3 == 2 else word,
    "inserted after every second": lambda i, word, rng: (
        f"{word} x{i}" if i % 2 else word
    ),
    "every second replaced": lambda i, word, rng: f"x{i}" if i % 2 else word,
    "three in ten at random": lambda i, word, rng: rng.choice(
        [word] * 7 + ["", f"x{i}", f"{word} x{i}"]
    ),
}


def test_seeded_search_precision_and_recall_against_all_pairs_alignment(
    spark, data_dir
):
    rng, items = (
        random.Random(0),
        pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist()[:20],
    )
    indexed_words = [list(enumerate(item.split())) for item in items]
    edited_texts = [
        " ".join(apply_edit(*word, rng) for word in words)
        for apply_edit in EDITS.values()
        for words in indexed_words
    ]
    rows = [
        *enumerate(
            [
                *edited_texts,
                *pq.read_table(f"{data_dir}/documents.parquet")["text"].to_pylist()[
                    :100
                ],
            ]
        )
    ]
    benchmark_df = make_benchmark_df(
        spark,
        [{"item_id": item_id, "text": text} for item_id, text in enumerate(items)],
    )
    actual = collect_in_input_order(
        find_contamination(documents(spark, rows), benchmark_df), rows
    )
    actual = {
        (row["doc_id"], leak["item_id"]) for row in actual for leak in row["leaks"]
    }
    texts, items = (
        [Words([text]).hashes for text in corpus]
        for corpus in ([text for _, text in rows], items)
    )
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if smith_waterman(item, text)[0] >= min(len(item), 26)
    }
    assert actual <= expected and len(expected) > 70
    for edit_index in range(len(EDITS)):
        expected_for_edit = {
            pair for pair in expected if pair[0] // len(items) == edit_index
        }
        assert len(expected_for_edit & actual) >= 0.9 * len(expected_for_edit)


def test_handles_empty_documents_or_benchmark(spark):
    assert remove_fuzzy_repeats(documents(spark, [])).collect() == []
    assert (
        find_contamination(
            documents(spark, []),
            make_benchmark_df(spark, [{"item_id": 1, "text": "a b c"}]),
        ).collect()
        == []
    )
    assert (
        not find_contamination(
            documents(spark, [(1, "a b c")]), make_benchmark_df(spark, [])
        )
        .first()
        .contaminated
    )
