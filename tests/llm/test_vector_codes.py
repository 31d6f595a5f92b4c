"""Test the GNAT index and product quantisation codes against brute-force search with exact Python integers."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, reverse

from tagrhythm.llm.gnat import Gnat
from tagrhythm.llm.queries import embedding_codes
from tagrhythm.llm.vector_codes import (
    Codebooks,
    QuantisationConfig,
    fit_codebooks,
    load_or_fit_codebooks,
)
from tests.llm.samples import CONFLICTING_COLUMNS, as_on_a_cluster

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)
POINTS = st.lists(st.tuples(*[st.integers(-3, 3)] * 3), min_size=1, max_size=40)


def make_embeddings_table(rows) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def nearest(entries, queries):
    squared_distances = ((queries[:, None] - entries) ** 2).sum(axis=2)
    return squared_distances.argmin(axis=1), squared_distances.min(axis=1)


def reference_embedding_codes(table: pa.Table, dtype: type, n_entries: int = 256):
    rows = [
        row
        for row in table.sort_by("vec_id").to_pylist()
        if row["embedding"] is not None
    ]
    rows = [
        row
        for row in rows
        if all(x is not None and math.isfinite(x) for x in row["embedding"])
    ]
    scaled_vectors = np.array(
        [[math.floor(1024 * x) for x in row["embedding"]] for row in rows], dtype
    )
    codebooks, assignments = [], []
    for subvectors in np.split(scaled_vectors, 4, axis=1):
        centroids = subvectors[:n_entries].copy()
        for _ in range(4):
            cluster_ids, _ = nearest(centroids, subvectors)
            for cluster_id in set(cluster_ids):
                centroids[cluster_id] = subvectors[cluster_ids == cluster_id].sum(
                    axis=0
                ) // int((cluster_ids == cluster_id).sum())
        codebooks += centroids.ravel().tolist()
        assignments.append(nearest(centroids, subvectors))
    codes = zip(*(cluster_ids.tolist() for cluster_ids, _ in assignments))
    errors = sum(s for _, s in assignments).tolist()
    error_by_label = Counter()
    digest = hashlib.sha256(",".join(map(str, codebooks)).encode()).hexdigest()
    for row, error in zip(rows, errors):
        error_by_label[row["label"]] += error
    return {
        (
            row["vec_id"],
            bytes(code).hex(),
            *(n if n < 2**63 else None for n in (error, error_by_label[row["label"]])),
            digest,
        )
        for row, code, error in zip(rows, codes, errors)
    }


def collect_embedding_codes(spark, input_dir) -> set[tuple]:
    return set(map(tuple, embedding_codes(spark, str(input_dir)).collect()))


@settings(deadline=None)
@given(
    POINTS,
    POINTS,
    st.sampled_from([0, 2**19, 2**40, 2**70, 10**200]),
    st.integers(2, 5),
)
def test_nearest_neighbour_search_handles_ties_at_any_magnitude(
    entries, queries, offset, degree
):
    entries, queries = (
        np.array(points, object) + offset for points in (entries, queries)
    )
    actual = Gnat(entries, degree).nearest(queries)
    expected = nearest(entries, queries)
    assert [values.tolist() for values in actual] == [
        values.tolist() for values in expected
    ]


def test_search_prunes_subtrees():
    rng = np.random.default_rng(0)
    centres = rng.integers(-5_000, 5_000, (16, 8))
    entries, queries = (
        centres[rng.integers(16, size=n)] + rng.integers(-50, 50, (n, 8))
        for n in (256, 1_000)
    )
    tree = Gnat(entries)
    rows, _, n_distance_evals = tree.contenders(queries.astype(float))
    assert n_distance_evals < 0.15 * 256 * 1_000 and len(rows) < 1_010
    assert np.array_equal(tree.nearest(queries), nearest(entries, queries))


def test_query_matches_reference_on_sample_tables(spark, data_dir):
    assert collect_embedding_codes(spark, data_dir) == reference_embedding_codes(
        pq.read_table(f"{data_dir}/embeddings.parquet"), np.int64
    )


@pytest.mark.parametrize("n_rows", [3, 420])
def test_handles_edge_case_vectors_and_skewed_labels_across_small_files(
    spark, tmp_path, n_rows
):
    rng = np.random.default_rng(1)
    vectors = [
        *(rng.integers(-4, 4, (n_rows, 8)) / 1_000).tolist(),
        *[[0.25] * 8] * (n_rows // 2),
    ]
    vectors += [
        None,
        [None] * 8,
        [math.nan] * 8,
        [1.0] * 7 + [-math.inf],
        [-3e38] * 8,
        [1e5] * 8,
    ]
    labels = [None if i % 10 else i for i in range(len(vectors) - 2)] + [-1, -2]
    table = make_embeddings_table(
        zip(rng.permutation(len(vectors)).tolist(), vectors, labels)
    )
    (tmp_path / "embeddings.parquet").mkdir()
    for part in range(3):
        pq.write_table(
            table.take(np.arange(part, len(table), 3)),
            tmp_path / f"embeddings.parquet/{part}.parquet",
        )
    with as_on_a_cluster(spark):
        assert collect_embedding_codes(spark, tmp_path) == reference_embedding_codes(
            table, object
        )


def test_encode_reports_reconstruction_error_and_preserves_rows_and_columns(spark):
    vectors = [*np.random.default_rng(2).normal(size=(50, 7)).tolist(), [1.0], []]
    rows = [
        *((i % 40, vector, 0) for i, vector in enumerate(vectors)),
        *[(None, [0.5] * 7, None)] * 2,
    ]
    extra_columns = dict.fromkeys((*CONFLICTING_COLUMNS, "vector", "code"), lit("own"))
    embeddings_df = (
        spark.createDataFrame(make_embeddings_table(rows))
        .coalesce(2)
        .withColumns(extra_columns)
    )
    codebooks = fit_codebooks(
        embeddings_df, QuantisationConfig(n_parts=2, n_entries=8, n_rounds=2, scale=64)
    )
    actual = (
        codebooks.encode(embeddings_df)
        .withColumn("decoded", codebooks.decode(col("code")))
        .collect()
    )
    assert len(actual) == len(rows) and all(
        row[name] == "own"
        for row in actual
        for name in (*CONFLICTING_COLUMNS, "vector")
    )
    for row in actual:
        scaled_vector = np.floor(
            64 * np.pad(row.embedding, (0, 8 - len(row.embedding)))
        )
        assert (
            len(row.code) == 2
            and ((scaled_vector - 64 * np.array(row.decoded)) ** 2).sum() == row.error
        )
    assert (
        embeddings_df.select(codebooks.decode(lit(None).cast("binary"))).first()[0]
        is None
    )


def test_later_batches_reuse_codebooks_from_first_valid_batch(spark, tmp_path):
    path = str(tmp_path / "codebooks")
    config = QuantisationConfig(n_parts=2, n_entries=2, n_rounds=0)
    batches = (
        [(1, None, 0)],
        [(2, [1.0, -2.0], 0), (3, [2.0**100, 4.0], 0)],
        [(0, [1.5, 3.0], 0)],
    )
    invalid_df, first_df, later_df = (
        spark.createDataFrame(make_embeddings_table(rows)).coalesce(1)
        for rows in batches
    )
    _, fitted, loaded = (
        load_or_fit_codebooks(df, path, config)
        for df in (invalid_df, first_df, later_df)
    )
    assert (
        loaded.entries.tolist()
        == fitted.entries.tolist()
        == [[[1024], [2**110]], [[-2048], [4096]]]
    )
    actual = (
        loaded.encode(later_df)
        .select("code", "error", loaded.decode(col("code")))
        .first()
    )
    assert tuple(actual) == (bytes([0, 1]), 512**2 + 1024**2, [1.0, 4.0])
    with pytest.raises(ValueError, match="were learned for"):
        load_or_fit_codebooks(later_df, path)
    # Simulate corruption of the saved codebooks.
    spark.read.parquet(path).withColumn(
        "components", reverse("components")
    ).write.parquet(f"{path}-damaged")
    with pytest.raises(ValueError, match="are damaged"):
        Codebooks.load(spark, f"{path}-damaged")


def test_handles_no_valid_vectors_and_rejects_invalid_config(spark, tmp_path):
    pq.write_table(
        make_embeddings_table([(1, None, 1)]), tmp_path / "embeddings.parquet"
    )
    assert collect_embedding_codes(spark, tmp_path) == set()
    assert (
        fit_codebooks(spark.createDataFrame(make_embeddings_table([]))).entries.size
        == 0
    )
    with pytest.raises(ValueError):
        QuantisationConfig(n_entries=257)
