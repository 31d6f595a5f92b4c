"""Test MinHash and SimHash grouping against brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from tagrhythm.llm import minhash
from tagrhythm.llm.minhash import estimate_jaccard, minhash_groups, with_fingerprints
from tagrhythm.llm.pigeonhole import (
    allocate_thresholds,
    choose_part_count,
    group_bits,
    find_hamming_edges,
)
from tagrhythm.llm.simhash import drop_near_duplicates, simhash_groups
from tests.llm.samples import (
    as_on_a_cluster,
    components,
    documents,
    replace_every_nth_word,
    collect_in_input_order,
    min_doc_id,
    make_edge_case_documents,
    generate_text,
)


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def jaccard(left, right):
    return len(left & right) / len(left | right)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[start : start + 3]).encode(), 42)
        for start in starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def test_minhash_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(minhash, "_TILE_SHINGLES", 600)
    words = generate_text(1, 700).split()
    overlapping_texts = [
        " ".join(words[start : start + 200])
        for start in random.Random(3).sample(range(0, 500, 10), 30)
    ]
    base = generate_text(2, 300)
    # These two match each other but not the base text, which is the pivot of their buckets.
    similar_pair = [
        replace_every_nth_word(base, 34),
        replace_every_nth_word(base, 34) + " more",
    ]
    rows = [
        *enumerate(
            [
                base,
                base.upper(),
                replace_every_nth_word(base, 100),
                replace_every_nth_word(base, 9),
                *similar_pair,
                *overlapping_texts,
            ]
        ),
        *make_edge_case_documents(),
    ]
    shingles = [shingle_set(text) for _, text in rows]
    groups = components(
        len(rows), lambda i, j: jaccard(shingles[i], shingles[j]) >= 0.8
    )
    with as_on_a_cluster(spark):
        actual = collect_in_input_order(minhash_groups(documents(spark, rows)), rows)
    assert groups[0] == {0, 1, 2} and groups[4] == {4, 5}
    assert [(row["component_id"], row["component_size"]) for row in actual] == [
        (min_doc_id(rows, group), len(group)) for group in groups
    ]


def test_finds_near_duplicates_in_templated_texts_without_tiling(spark, monkeypatch):
    monkeypatch.setattr(minhash, "_TILE_SHINGLES", 2_000)
    members_to_verify = minhash._members_to_verify
    tilings = []

    def spy_members_to_verify(*args):
        members_df = members_to_verify(*args)
        tilings.extend(members_df.select("n_rows").collect())
        return members_df

    monkeypatch.setattr(minhash, "_members_to_verify", spy_members_to_verify)
    templated_texts = [
        f"{generate_text(0, 170)} {generate_text(seed, 30)}" for seed in range(1, 301)
    ]
    rows = [
        *enumerate(
            [*templated_texts, *(f"{text} more" for text in templated_texts[::30])]
        )
    ]
    assert 0.7 < jaccard(*map(shingle_set, templated_texts[:2])) < 0.8
    actual = collect_in_input_order(minhash_groups(documents(spark, rows)), rows)
    assert [row["component_id"] for row in actual] == [*range(300), *range(0, 300, 30)]
    assert len(tilings) < 30 and all(row.n_rows == 1 for row in tilings)


def test_large_buckets_preserve_all_edges_between_groups(spark, monkeypatch):
    monkeypatch.setattr(minhash, "_TILE_SHINGLES", 1_000)
    rng = random.Random(0)
    comparisons = []
    roots = {}
    expected = set()
    similarities = set()
    for pivot in range(0, 1_200, 100):
        pivot_shingles, shingles = set(range(44)), {}
        for node in range(pivot + 1, pivot + 31):
            unique_shingles = range(
                1_000 * node, 1_000 * node + rng.randint(pivot // 300, 12)
            )
            shingles[node] = {
                *rng.sample(range(40), rng.randint(38, 40)),
                *range(50, 50 + rng.randint(0, 3)),
                *unique_shingles,
            }
            roots[node] = (
                roots[node - 1] if node > pivot + 1 and rng.random() < 0.2 else node
            )
            metrics = {
                "jaccard": 0.0,
                "size": len(shingles[node]),
                "difference": sorted(shingles[node] ^ pivot_shingles),
            }
            comparisons.append({"node": node, "pivot": pivot} | metrics)
        for a, b in itertools.combinations(shingles, 2):
            if (
                roots[a] != roots[b]
                and (similarity := jaccard(shingles[a], shingles[b])) >= 0.8
            ):
                expected.add((roots[a], roots[b]))
                similarities.add(similarity)
    tables = pa.Table.from_pylist(comparisons), pa.table(
        {"node": list(roots), "root": list(roots.values())}
    )
    with as_on_a_cluster(spark):
        edges = minhash._find_remaining_edges(
            *(spark.createDataFrame(table).coalesce(2) for table in tables), 0.8
        ).collect()
    assert 0.8 in similarities
    assert {
        (min(a, b), max(a, b)) for a, neighbours in edges for b in neighbours if a != b
    } == expected


def test_fingerprints_estimate_similarity(spark):
    base = generate_text(4, 2_000)
    rows = [
        *enumerate(
            [
                base,
                replace_every_nth_word(base, 50),
                replace_every_nth_word(base, 12),
                generate_text(5, 2_000),
            ]
        ),
        *make_edge_case_documents(),
    ]
    columns = {"fingerprint": "text", "base_print": "base"}
    docs_df = documents(spark, rows).withColumns(
        {"base": lit(base), "fingerprint": lit(7)}
    )
    fingerprints_df = with_fingerprints(docs_df, columns)
    actual = collect_in_input_order(
        fingerprints_df.withColumn(
            "near", estimate_jaccard(col("fingerprint"), col("base_print"))
        ),
        rows,
    )
    for row in actual:
        assert row["near"] == pytest.approx(
            jaccard(shingle_set(base), shingle_set(row["text"])), abs=0.12
        )
    assert actual[0]["near"] == 1
    assert {
        row["fingerprint"] for row in actual if not (row["text"] or "").strip()
    } == {"f" * 1024}


def make_simhash_rows():
    base = generate_text(6, 1_500)
    variants = (
        replace_every_nth_word(base, 100 + 9 * seed, seed) for seed in range(25)
    )
    return [*enumerate([base, base.upper(), *variants]), *make_edge_case_documents()]


def test_simhash_groups_match_brute_force_and_dedup_keeps_one_row_per_group(spark):
    rows = make_simhash_rows()
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = components(
        len(rows), lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3
    )
    assert len({fingerprints[member] for member in groups[0]}) > 3
    actual = collect_in_input_order(simhash_groups(documents(spark, rows)), rows)
    assert [
        (row["fingerprint"], row["component_id"], row["component_size"])
        for row in actual
    ] == [
        (f"{bits:016x}", min_doc_id(rows, group), len(group))
        for bits, group in zip(fingerprints, groups)
    ]
    deduplicated = (
        drop_near_duplicates(documents(spark, rows)).select("place", "doc_id").collect()
    )
    assert len(deduplicated) == len(set(groups))
    assert {groups[row.place]: row.doc_id for row in deduplicated} == {
        group: min_doc_id(rows, group) for group in groups
    }


@pytest.mark.parametrize("n_parts", [2, 4])
def test_hamming_edges_match_brute_force_on_skewed_values(spark, n_parts):
    rng = np.random.default_rng(n_parts)
    centres = rng.integers(-(2**63), 2**63, 3) & ~0xFFFFF
    flips = (1 << rng.integers(0, 64, (1_500, 4))) * (rng.random((1_500, 4)) < 0.7)
    values = np.unique(
        rng.choice(centres, 1_500, p=[0.9, 0.05, 0.05])
        ^ np.bitwise_xor.reduce(flips, axis=1)
    )
    within_threshold = np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= 3
    with as_on_a_cluster(spark):
        edges = find_hamming_edges(
            spark.createDataFrame(pa.table({"node": values})).coalesce(2), 3, n_parts
        ).collect()
    expected = {
        (values[i], values[j])
        for i, j in zip(*np.nonzero(np.tril(within_threshold, -1)))
    }
    assert {
        (node, neighbour) for node, neighbours in edges for neighbour in neighbours
    } == expected


def test_thresholds_minimise_cost_with_full_recall():
    costs = np.random.default_rng(0).exponential(size=(3, 5, 50)).cumsum(axis=1)
    valid_allocations = [
        allocation
        for allocation in itertools.product(range(5), repeat=3)
        if sum(allocation) == 4
    ]
    for i, thresholds in enumerate(allocate_thresholds(costs).T):
        assert tuple(thresholds + 1) == min(
            valid_allocations,
            key=lambda allocation: costs[range(3), allocation, i].sum(),
        )


def test_correlated_bits_are_grouped_and_larger_inputs_use_fewer_parts():
    bits = np.random.default_rng(1).integers(0, 2, (2_000, 64))
    bits[:, 1::4] = bits[:, [1]]
    parts = group_bits(bits.T @ bits, 2_000, 4)
    assert list(range(1, 64, 4)) in parts and sorted(itertools.chain(*parts)) == list(
        range(64)
    )
    assert [choose_part_count(n, 3) for n in (10**5, 10**10)] == [4, 2]


@pytest.mark.parametrize(
    "operator",
    [minhash_groups, with_fingerprints, simhash_groups, drop_near_duplicates],
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []
