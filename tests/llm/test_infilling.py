"""Test BoundarySet against a sorted array, and fill-in-the-middle output against string slicing and SQL references."""

from __future__ import annotations

import hashlib
import re
import tracemalloc

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tagrhythm.llm.infilling import InfillingConfig, fill_in_middle, unit_boundaries
from tagrhythm.llm.queries import INFILLING_DIGESTS_SQL, infilling_digests
from tagrhythm.llm.roaring import (
    CONTAINER_SPAN,
    ArrayContainer,
    BitmapContainer,
    BoundarySet,
    RunContainer,
)
from tests.compare import assert_same_table
from tests.llm.samples import (
    documents,
    collect_in_input_order,
    make_edge_case_documents,
    generate_text,
)

UNIT_PATTERNS = {
    "code_point": r"(?s).",
    "word": r"(?a)\S+\s*|\s+",
    "line": r"[^\n]*\n|[^\n]+",
}


def test_rank_and_select_match_sorted_array_for_all_container_types():
    rng = np.random.default_rng(0)
    masks = [
        rng.random(CONTAINER_SPAN) < density
        for density in (0, 0.01, 0.5, 0, 0, 1, 0.999, 0.9)
    ]
    masks += [np.repeat(rng.random(256) < 0.5, 256), rng.random(30_000) < 0.5]
    members = np.flatnonzero(np.concatenate(masks))
    boundaries = BoundarySet(masks)
    array = ArrayContainer
    bitmap = BitmapContainer
    run = RunContainer
    assert list(map(type, boundaries.containers)) == [
        array,
        bitmap,
        run,
        run,
        bitmap,
        run,
        bitmap,
    ]
    ranks = rng.permutation(len(members))
    offsets = rng.permutation(11 * CONTAINER_SPAN)
    assert len(boundaries) == len(members) and np.array_equal(
        boundaries.select(ranks), members[ranks]
    )
    assert np.array_equal(boundaries.rank(offsets), np.searchsorted(members, offsets))


def test_empty_set_rank_is_zero_and_select_raises():
    assert BoundarySet([]).rank(np.array([0, 70_000])).tolist() == [0, 0]
    with pytest.raises(IndexError):
        BoundarySet([]).select(np.array([0]))


def test_unit_boundaries_peak_memory_is_under_one_third_of_text_size():
    data = np.frombuffer(generate_text(1, 10_000, "aé漢𝒳").encode() * 80, np.uint8)
    tracemalloc.start()
    try:
        unit_boundaries(data, np.array([0, len(data)]), "code_point")
        assert tracemalloc.get_traced_memory()[1] < len(data) / 3
    finally:
        tracemalloc.stop()


def reference_infilling(doc_id, text, config):
    text, digest = text or "", hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    )
    random_values = np.frombuffer(digest.digest(), ">u4").tolist()
    units = re.findall(UNIT_PATTERNS[config.unit], text)
    if (
        not text
        or any(marker in text for marker in config.markers.values())
        or random_values[2] % 100 >= config.percent
    ):
        return len(units), "plain", None, None, text
    start, end = sorted(value % (len(units) + 1) for value in random_values[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    form = "psm"
    parts = [config.prefix + prefix, config.suffix + suffix]
    if random_values[3] % 100 < config.spm_percent:
        form, parts = "spm", parts[::-1]
    return (
        len(units),
        form,
        len(prefix),
        len(middle),
        "".join([*parts, config.middle, middle]),
    )


@pytest.mark.parametrize(
    "infilling",
    [
        InfillingConfig(),
        InfillingConfig(7, 100, 50, "word"),
        InfillingConfig(unit="line", prefix="«pre»", middle="«mid»"),
    ],
)
def test_output_matches_reference_and_round_trips(spark, infilling):
    # The texts containing complete and partial markers are synthetic test input.
    texts = [
        *["a <S> b", "<<P", "S>é<M", "𝒳", " \n"] * 12,
        *(generate_text(n, n, "aé漢𝒳<>\n") for n in range(60)),
    ]
    texts += [generate_text(1, 30_000, "aé漢𝒳\n"), "x" * CONTAINER_SPAN, "", ""]
    rows = [*enumerate(texts, -20), *make_edge_case_documents()]
    result_df = fill_in_middle(
        documents(spark, rows).withColumns({"form": lit(0), "cuts": lit(0)}), infilling
    )
    actual = collect_in_input_order(
        result_df.withColumn("restored", infilling.restore(col("output"), col("form"))),
        rows,
    )
    column_names = ("n_units", "form", "prefix_chars", "middle_chars", "output")
    assert [tuple(row[name] for name in column_names) for row in actual] == [
        reference_infilling(*row, infilling) for row in rows
    ]
    assert [row["restored"] for row in actual] == [text or "" for _, text in rows]
    assert {row["form"] for row in actual} == {"plain", "psm", "spm"}
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        assert_same_table(
            infilling_digests(spark, data_dir).toArrow(),
            pa.table(connection.sql(INFILLING_DIGESTS_SQL)),
        )


def test_handles_empty_input_and_null_text_and_rejects_invalid_config(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []
    assert (
        fill_in_middle(documents(spark, [(1, None)]), InfillingConfig(unit="word"))
        .first()
        .output
        == ""
    )
    for settings in (
        {"unit": "page"},
        {"prefix": "<S>"},
        {"prefix": "##"},
        {"middle": ""},
    ):
        with pytest.raises(ValueError):
            InfillingConfig(**settings)
