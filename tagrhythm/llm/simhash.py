"""Detect near-duplicate documents with SimHash, by the Hamming distance between their 64-bit fingerprints."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, lpad, struct

from tagrhythm.llm.components import connected_components, name_components, with_roots
from tagrhythm.llm.corpus import (
    KEY,
    ColumnBatch,
    unnest_row,
    nest_row,
    key_to_doc_id,
    key_columns,
    apply_text_udf,
    text_or_empty,
)
from tagrhythm.llm.pigeonhole import BITS, find_hamming_edges
from tagrhythm.llm.steps import salted_join, store, stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_SHINGLES_AT_ONCE = 2**15


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's SimHash as a long: the bits set in over half of the XXH64 hashes of its word shingles.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words``
    words is treated as a single shingle, and a text with no words hashes to zero.
    """

    def fingerprint_batch(chunk: pa.RecordBatch) -> ColumnBatch:
        return {
            "bits": [
                _compute_fingerprint(doc_text, shingle_words)
                for doc_text in chunk["text"].to_pylist()
            ]
        }

    return apply_text_udf(
        fingerprint_batch, "bits long", text.cast("binary").alias("text")
    )["bits"]


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    return store(
        docs.select(
            *key_columns(), simhash(text_or_empty(), shingle_words).alias("node")
        ),
        "fingerprints",
    )


@stored
def _groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    fingerprints = _fingerprint_documents(docs, shingle_words)
    agg_exprs = [
        count("*").alias("n"),
        F.min(key_to_doc_id(col("doc"))).alias("first_id"),
    ]
    nodes = store(fingerprints.groupBy("node").agg(*agg_exprs), "distinct")
    components = name_components(
        nodes, connected_components(find_hamming_edges(nodes, max_distance))
    )
    return salted_join(
        fingerprints.distinct(), components.drop("n"), ["node"], KEY, counts=nodes
    )


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Adds ``fingerprint`` (16 hex digits), ``component_id`` (the component's minimum ``doc_id``, null only if all
    are null) and ``component_size``. Null, empty and blank texts have fingerprint zero and are clustered
    like any other. Fingerprints are deduplicated before the search, so each is searched only once.
    """
    joined = nest_row(docs, *key_columns()).join(
        _groups(docs, shingle_words, max_distance), list(KEY)
    )
    component_cols = {name: col(name) for name in ("component_id", "component_size")}
    return unnest_row(
        joined, {"fingerprint": lpad(lower(F.hex("node")), 16, "0")} | component_cols
    )


@stored
def _representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = _fingerprint_documents(docs, shingle_words)
    nodes = store(
        fingerprints.groupBy("node").agg(F.min(struct(*KEY)).alias("first")), "distinct"
    )
    nodes_with_roots = with_roots(
        nodes, "node", connected_components(find_hamming_edges(nodes, max_distance))
    )
    return (
        nodes_with_roots.groupBy("root")
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``simhash_groups`` component: one with the minimum ``doc_id``, nulls last."""
    representatives = _representatives(docs, shingle_words, max_distance)
    matched_docs = nest_row(docs, *key_columns()).join(
        representatives, list(KEY), "left_semi"
    )
    return unnest_row(matched_docs.dropDuplicates(list(KEY)), {})
