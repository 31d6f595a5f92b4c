"""Small synthetic corpora for testing the text operators."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "variant",
    "node",
    "spans",
    "n",
    "result",
    "bits",
    "chains",
    "item",
    "salt",
    "label",
    "a.b",
)


def generate_text(seed: int, n_words: int, alphabet: str = "aeioubdfgklmnprst") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def replace_every_nth_word(text: str, n: int, seed: int = 0) -> str:
    """Replace every ``n``-th word with a unique placeholder token."""
    words = text.split()
    for index in range(n // 2, len(words), n):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def make_edge_case_documents(first_id: int = 1000) -> list[Document]:
    """Build documents covering nulls, blanks, very long text, duplicate rows, duplicate IDs and unusual characters."""
    texts = [
        None,
        "",
        " \t\n ",
        "12 34 !?",
        "one",
        generate_text(901, 40_000),
        "Ünï 𝒳y 漢字かな\x00 é́ " * 3,
        "a" * 1_000,
    ]
    duplicate_row = (first_id + 20, generate_text(902, 120))
    duplicate_id_rows = [
        (first_id + 21, generate_text(903, 120)),
        (first_id + 21, generate_text(904, 120)),
    ]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *duplicate_id_rows,
        (None, generate_text(905, 120)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    """Build a documents DataFrame with the row index in ``place`` and in each of the ``CONFLICTING_COLUMNS``."""
    row_indices = pa.array(range(len(rows)), pa.int64())
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    document_columns = {"doc_id": ids, "text": texts}
    return spark.createDataFrame(
        pa.table(
            document_columns
            | dict.fromkeys(("place", *CONFLICTING_COLUMNS), row_indices)
        )
    ).coalesce(2)


def labels(
    spark: SparkSession, rows: Sequence[tuple[int | None, int | None]]
) -> DataFrame:
    columns = {
        name: pa.array([row[i] for row in rows], pa.int64())
        for i, name in enumerate(("doc_id", "label"))
    }
    return spark.createDataFrame(pa.table(columns))


def collect_in_input_order(
    result_df: DataFrame, input_rows: Sequence[Document]
) -> list[dict]:
    """Collect results in input order, asserting that each input row appears once with its columns unchanged."""
    result_rows = sorted(result_df.toArrow().to_pylist(), key=lambda row: row["place"])
    assert [(row["doc_id"], row["text"]) for row in result_rows] == list(input_rows)
    assert all(
        row[name] == row["place"] for row in result_rows for name in CONFLICTING_COLUMNS
    )
    return result_rows


def components(n: int, has_edge: Callable[[int, int], bool]) -> list[frozenset[int]]:
    """Return the connected component of each node, computed by brute force over all pairs."""
    component_by_node = [frozenset([i]) for i in range(n)]
    for i in range(n):
        for j in range(i):
            if j not in component_by_node[i] and has_edge(i, j):
                merged = component_by_node[i] | component_by_node[j]
                for node in merged:
                    component_by_node[node] = merged
    return component_by_node


def min_doc_id(rows: Sequence[Document], row_indices: Iterable[int]) -> int | None:
    return min(
        (rows[index][0] for index in row_indices if rows[index][0] is not None),
        default=None,
    )


@contextmanager
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Simulate a cluster by keeping small data in multiple shuffle partitions and disabling automatic broadcasts."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
    }
    previous_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            spark.conf.set(key, value)
