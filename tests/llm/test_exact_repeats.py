"""Test the suffix array and exact repeat removal against brute-force suffix sorting and substring counting."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import batched

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tagrhythm.llm import exact_repeats
from tagrhythm.llm.exact_repeats import remove_exact_repeats
from tagrhythm.llm.queries import exact_repeat_removal
from tagrhythm.llm.suffix_array import suffix_ranks
from tests.llm.samples import (
    as_on_a_cluster,
    documents,
    collect_in_input_order,
    make_edge_case_documents,
    generate_text,
)


def remove_repeats_brute_force(texts, min_length):
    """Yield the removed byte spans and the remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[start : start + min_length])
        for data in encoded_texts
        for start in range(len(data) - min_length + 1)
    )
    for data in encoded_texts:
        removed_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if window_counts[hash(data[start : start + min_length])] > 1:
                removed_mask[start : start + min_length] = b"\1" * min_length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        yield [match.span() for match in re.finditer(b"\1+", removed_mask)], kept_bytes


def assert_matches_brute_force(spark, rows, min_length, shorter_length):
    actual = collect_in_input_order(
        remove_exact_repeats(
            documents(spark, rows), min_length, {"shorter_spans": shorter_length}
        ),
        rows,
    )
    texts = [text for _, text in rows]
    for row, (spans, kept_bytes), (shorter_spans, _) in zip(
        actual,
        remove_repeats_brute_force(texts, min_length),
        remove_repeats_brute_force(texts, shorter_length),
    ):
        assert [(span["start"], span["end"]) for span in row["removed_spans"]] == spans
        assert [
            (span["start"], span["end"]) for span in row["shorter_spans"]
        ] == shorter_spans
        assert (row["kept_bytes"], row["n_removed"]) == (
            kept_bytes,
            sum(end - start for start, end in spans),
        )
    return actual


def test_suffixes_are_fully_sorted(spark):
    rng = random.Random(1)
    sequences = [
        "mississippi",
        "a" * 20,
        "ab" * 9,
        "b",
        *("".join(rng.choices("ab", k=n)) for n in range(2, 27)),
    ]
    symbol_rows = [
        {"sequence": s, "position": p, "symbol": c}
        for s, sequence in enumerate(sequences)
        for p, c in enumerate(sequence)
    ]
    with as_on_a_cluster(spark):
        ranks = (
            suffix_ranks(spark.createDataFrame(pa.Table.from_pylist(symbol_rows)), 27)
            .orderBy("rank")
            .collect()
        )
    assert [row.rank for row in ranks] == list(range(len(symbol_rows)))
    suffixes = [sequences[row.sequence][row.position :] for row in ranks]
    assert suffixes == sorted(suffixes)


def test_removes_dense_short_repeats_across_overlapping_regions(spark, monkeypatch):
    monkeypatch.setattr(exact_repeats, "_REGION_WINDOWS", 50)
    rng = random.Random(2)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randint(0, 400))))
        for doc_id in range(60)
    ]
    periodic_segments = (
        "".join(rng.choices("abcd", k=rng.randint(1, 5))) * rng.choice([1, 1, 4, 9, 25])
        for _ in range(200)
    )
    rows += [(None, "".join(segments)) for segments in batched(periodic_segments, 10)]
    with as_on_a_cluster(spark):
        actual = assert_matches_brute_force(spark, rows, 18, 14)
    assert (
        0.1
        < sum(row["n_removed"] for row in actual) / sum(len(text) for _, text in rows)
        < 0.9
    )


def test_handles_boundary_lengths_overlaps_and_edge_case_rows(spark):
    rng = random.Random(3)
    source = generate_text(1, 600)
    excerpts = [
        source[start : start + rng.randint(395, 430)]
        for start in rng.choices(range(1_500), k=40)
    ]
    at_threshold = generate_text(2, 99)[:400]
    below_threshold = generate_text(3, 99)[:399]
    shared_prefix = generate_text(4, 99)[:420]
    pairs = [
        f"<{at_threshold}>",
        f"({at_threshold})",
        f"<{below_threshold}>",
        f"({below_threshold})",
        f"<{shared_prefix}é!",
        f"({shared_prefix}è!",
    ]
    texts = [
        *pairs,
        "z" * 400,
        "y" * 401,
        *(
            generate_text(n, 70) + excerpt + generate_text(-n, 9)
            for n, excerpt in enumerate(excerpts, 10)
        ),
    ]
    long_text = generate_text(5, 5_000)
    texts += [long_text, f"{long_text[777:]} and more", "very long " * 100_000]
    actual = assert_matches_brute_force(
        spark, [*enumerate(texts), *make_edge_case_documents()], 400, 250
    )
    assert [row["n_removed"] for row in actual[:8]] == [
        400,
        400,
        0,
        0,
        421,
        421,
        0,
        401,
    ]
    assert (actual[4]["kept_bytes"], actual[4]["kept_text"]) == (b"<\xa9!", "<!")


def test_query_matches_brute_force_on_sample_data(spark, tiny_data_dir):
    table = pq.read_table(f"{tiny_data_dir}/documents.parquet").to_pydict()
    reference_results = [
        remove_repeats_brute_force(table["text"], min_length)
        for min_length in (400, 250)
    ]
    expected = {
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        + (len(shorter_spans), len(text.encode()) - len(shorter_kept_bytes))
        for doc_id, text, (spans, kept_bytes), (
            shorter_spans,
            shorter_kept_bytes,
        ) in zip(table["doc_id"], table["text"], *reference_results)
    }
    assert (
        set(map(tuple, exact_repeat_removal(spark, tiny_data_dir).collect()))
        == expected
    )


def test_handles_empty_input_and_rejects_invalid_length(spark):
    assert remove_exact_repeats(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        remove_exact_repeats(documents(spark, []), 1)
