"""Test that each corpus pipeline stage processes the output of the previous stage."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tagrhythm.llm.queries import default_tokenizer_file, read_table
from tagrhythm.llm.steps import store
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    generate_text,
)

ITEM = generate_text(1, 40)
SHARED = generate_text(2, 100)
LONG_ITEM = generate_text(3, 55)
SHORT_SHARED = generate_text(4, 51)


def generate_low_quality_text(seed: int) -> str:
    return "!!! ".join(generate_text(seed, 60).upper().split())


def write_tables(directory, rows):
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    n_chars = pa.array([len(text or "") for _, text in rows], pa.int64())
    extra_columns = dict.fromkeys(
        (*CONFLICTING_COLUMNS, "quality", "n_removed", "kept_text"), ids
    )
    tables = {
        "documents": pa.table(
            {"doc_id": ids, "text": texts, "n_chars": n_chars} | extra_columns
        ),
        "labels": pa.table(
            {"doc_id": range(100, 160), "quality": [i % 2 for i in range(60)]}
        ),
        "benchmark": pa.table({"item_id": [1, 2], "text": [ITEM, LONG_ITEM]}),
    }
    for name, table in tables.items():
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


@pytest.fixture
def corpus(tmp_path):
    texts = [
        generate_text(10, 200),
        generate_low_quality_text(11),
        generate_text(12, 3_000),
        generate_text(12, 3_000) + " more",
        f"{generate_text(13, 50)} <{SHARED}> {generate_text(14, 50)}",
        f"{generate_text(15, 50)} ({SHARED}) {generate_text(16, 50)}",
        SHARED,
        f"{generate_text(17, 80)} {ITEM} {generate_text(18, 80)}",
        *(
            f"{generate_text(seed, 50)} {LONG_ITEM} {generate_text(-seed - 1, 50)}"
            for seed in (20, 22)
        ),
        f"{generate_text(24, 50)} <{SHORT_SHARED}> {generate_text(25, 50)}",
        f"{generate_text(26, 50)} ({SHORT_SHARED}) {generate_text(27, 50)}",
    ]
    labelled_rows = [
        (
            n,
            (
                generate_text(n, 20 * n % 700 + 50)
                if n % 2
                else generate_low_quality_text(n)
            ),
        )
        for n in range(100, 160)
    ]
    return write_tables(
        tmp_path, [*enumerate(texts), *labelled_rows, *make_edge_case_documents()]
    )


def test_each_stage_drops_expected_documents(spark, corpus):
    docs_df, ids_by_stage = read_table(spark, corpus, "documents"), []
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, corpus), "stage")
        assert docs_df.dtypes == input_dtypes
        ids_by_stage.append(
            sorted(row.doc_id for row in docs_df.where("doc_id < 100").collect())
        )
    cumulative_dropped_ids = [{1}, {1, 3}, {1, 3, 6}, {1, 3, 6, 7, 8, 9}]
    assert ids_by_stage == [
        sorted(set(range(12)) - dropped_ids) for dropped_ids in cumulative_dropped_ids
    ]
    rows = docs_df.collect()
    assert len(SHORT_SHARED) < 400 and not any(SHORT_SHARED in row.text for row in rows)
    assert all(
        row.n_chars == len(row.text) and row.quality == row.kept_text == row.doc_id
        for row in rows
    )
    assert [
        sum(row.doc_id == doc_id for row in rows)
        for doc_id in (1000, 1001, 1020, 1021, None)
    ] == [0, 0, 1, 2, 1]

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus)
    expected_encoding = Tokenizer.from_file(default_tokenizer_file()).encode(
        f"{generate_text(13, 50)} <> {generate_text(14, 50)}"
    )
    assert packed_df.where("doc_id = 4").first().ids == [*expected_encoding.ids, 0]
    assert {row.doc_id for row in packed_df.collect()} == {row.doc_id for row in rows}


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, tmp_path):
    input_dir = write_tables(tmp_path, make_edge_case_documents())
    docs_df = read_table(spark, input_dir, "documents")
    blank_rows = [(1001, ""), (1002, " \t\n "), (None, None)]
    deduplicated, span_deduplicated, decontaminated, packed = (
        stage(spark, docs_df, input_dir).collect()
        for _, stage in corpus_pipeline.STAGES[1:]
    )

    def count_missing_rows(rows) -> Counter:
        return Counter(make_edge_case_documents()) - Counter(
            (row.doc_id, row.text) for row in rows
        )

    assert count_missing_rows(deduplicated) == Counter(
        [*blank_rows, (1020, generate_text(902, 120))]
    )
    assert count_missing_rows(span_deduplicated) == {
        (1007, "a" * 1_000): 1,
        (1020, generate_text(902, 120)): 2,
    } and not count_missing_rows(decontaminated)
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        doc_id for doc_id, _ in make_edge_case_documents()
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).collect() == []
