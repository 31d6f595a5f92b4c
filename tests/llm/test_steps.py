"""Test the shared pipeline steps against plain Python reference implementations."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id, when

from tagrhythm.llm.arrays import merge_spans, window_minima
from tagrhythm.llm.components import (
    pairs_to_adjacency,
    connected_components,
    to_star_edges,
)
from tagrhythm.llm.steps import GlobalRanking, salted_join
from tagrhythm.llm.words import Words
from tests.llm.samples import as_on_a_cluster, components


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 9))
def test_window_minima_returns_index_of_first_minimum(values, width):
    expected = [
        start + int(np.argmin(values[start : start + width]))
        for start in range(len(values))
    ]
    assert window_minima(np.array(values, np.uint64) << 32, width).tolist() == expected


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 5)), max_size=10))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    merged_starts, merged_ends = merge_spans(starts, starts + lengths)
    covered = {pos for start, length in spans for pos in range(start, start + length)}
    assert [
        pos
        for start, end in zip(merged_starts, merged_ends)
        for pos in range(start, end)
    ] == sorted(covered)
    assert (merged_starts[1:] > merged_ends[:-1]).all()


def test_words_ignore_case_and_punctuation_and_track_offsets():
    words = Words(["Héllo, wörld!", "", "漢字 (HÉLLO)"])
    assert words.bounds.tolist() == [0, 2, 2, 5]
    assert words.hashes[0] == words.hashes[4] and len(set(words.hashes)) == 4
    assert words.span(2, 1, 2) == (1, 9)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1, max_size=25)
)
def test_star_edges_preserve_connected_components(edges):
    groups = components(20, lambda i, j: (i, j) in edges or (j, i) in edges)
    assert dict(zip(*to_star_edges(*np.array(edges).T))) == {
        i: min(group) for i, group in enumerate(groups) if i != min(group)
    }


def test_components_span_partitions(spark):
    path = random.Random(1).sample(range(-40, 0), 40)
    edges = [
        *zip(path, path[1:]),
        *((700, leaf) for leaf in range(100, 700)),
        (5, 5),
        (7, 8),
        (8, 7),
    ]
    pairs_df = spark.createDataFrame(
        pa.table(dict(zip(("node", "root"), zip(*edges))))
    ).repartition(3, "root")
    with as_on_a_cluster(spark):
        actual = connected_components(pairs_to_adjacency(pairs_df)).collect()
    expected = (
        dict.fromkeys(range(-39, 0), -40) | dict.fromkeys(range(101, 701), 100) | {8: 7}
    )
    assert sorted(actual) == sorted(expected.items())


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    facts_df = spark.range(3_000).withColumn(
        "key", when(col("id") < 2_000, 0).otherwise(col("id"))
    )
    lookup_df = spark.range(2_500).select(
        col("id").alias("key"), (col("id") + 1).alias("value")
    )
    with as_on_a_cluster(spark):
        joined = (
            salted_join(facts_df, lookup_df, ["key"], ["id"], "left")
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert sorted(row.id for row in joined) == list(range(3_000))
    assert all(
        row.value == (row.key + 1 if row.key < 2_500 else None) for row in joined
    )
    assert len({row.task for row in joined if row.key == 0}) > 1


def test_global_ranking_handles_key_spanning_range_partitions(spark):
    keys = [3] * 200 + random.Random(2).choices(range(8), k=100)
    table = pa.table(
        {"key": keys, "id": range(300), "marked": [i % 3 == 0 for i in range(300)]}
    )
    with as_on_a_cluster(spark):
        ranking = GlobalRanking(spark.createDataFrame(table), ["key"])
        actual = sorted(ranking.rows.collect(), key=lambda row: row.rows_before)
    expected_order = sorted(range(300), key=keys.__getitem__)
    assert [row.rows_before for row in actual] == list(range(300))
    assert [(row.id, row.keys_before) for row in actual] == [
        (i, keys[i]) for i in expected_order
    ]
    assert [row.marked_before for row in actual] == [
        sum(i % 3 == 0 for i in expected_order[:n]) for n in range(300)
    ]
    assert (ranking.n_rows, ranking.n_keys, ranking.n_marked) == (300, 8, 100)
