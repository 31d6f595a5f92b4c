"""MinHash fingerprints and near-duplicate clustering with locality-sensitive hashing (LSH).

Texts whose signatures match in a band share a bucket. The pairs within a bucket are never materialized:

1. Each member is verified against the bucket's *pivot*, which connects a cluster of near-duplicates in linear time.
2. If a pivot's members still span several components, those outside the largest are verified against
   all members, tile by tile, so no edge within a bucket is missed.
3. If that takes more than one row of tiles, an exact filter first prunes members with too many
   unique shingles, such as texts generated from the same template.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    inline,
    least,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tagrhythm.llm.arrays import (
    from_lists,
    mix64,
    offsets_to_group_ids,
    concat_ranges,
    rolling_hashes,
    to_lists,
)
from tagrhythm.llm.components import (
    pairs_to_adjacency,
    connected_components,
    name_components,
    with_roots,
)
from tagrhythm.llm.corpus import (
    KEY,
    ColumnBatch,
    unnest_row,
    nest_row,
    key_to_doc_id,
    key_columns,
    select_keyed_texts,
    map_batches,
    map_texts,
    apply_text_udf,
    valid_utf8_text,
    unnest_with_fields,
)
from tagrhythm.llm.steps import salted_join, store, stored
from tagrhythm.llm.words import Words, between_spaces

# Approximate number of shingles per side of a tile. Each text adds a fixed overhead, however few shingles it has.
_TILE_SHINGLES = 2**18
_TEXT_SHINGLES = 128
# Bounds are relaxed by this fraction of a text's size, so rounding never prunes a pair exactly at the threshold.
_ROUNDING = 1e-9


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash and LSH parameters. With the defaults, the false negative rate at similarity 0.8 is 1 in 20,000.

    Attributes:
        shingle_words: Number of words per shingle. Words are split on whitespace, and case is ignored.
        n_permutations: Number of values per signature.
        band_rows: Number of values per band.
    """

    shingle_words: int = 5
    n_permutations: int = 128
    band_rows: int = 5

    def shingles(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes and per-text offsets. A text with too few words forms a single shingle."""
        words = Words(texts, between_spaces)
        starts, offsets = words.windows(self.shingle_words, short_texts=True)
        return words.ngrams(self.shingle_words)[starts], offsets

    def signatures(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's minimum shingle hash per permutation; all bits are set for a text without words.

        The permutations are from the strongly universal family ``(a * x + b) mod 2^64 div 2^32`` on 32-bit ``x``.
        """
        shingles, offsets = self.shingles(texts)
        keys = shingles >> 32
        has_words = np.diff(offsets) > 0
        starts = offsets[:-1][has_words]
        permuted = np.empty_like(keys)
        min_hashes = np.full((self.n_permutations, len(texts)), 2**64 - 1, np.uint64)
        coefficients = mix64(
            np.arange(1, 2 * self.n_permutations + 1, dtype=np.uint64)
        ).reshape(-1, 2)
        for row, (a, b) in zip(min_hashes, coefficients):
            np.add(np.multiply(keys, a, out=permuted), b, out=permuted)
            row[has_words] = np.minimum.reduceat(permuted, starts)
        return np.ascontiguousarray(min_hashes.T >> 32)

    def buckets(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's LSH buckets: a hash of each signature band combined with the band index."""
        bands = np.arange(self.n_permutations // self.band_rows)
        starts = np.ravel(
            np.arange(len(texts))[:, None] * self.n_permutations
            + bands * self.band_rows
        )
        hashes = rolling_hashes(
            self.signatures(texts).ravel(), starts, starts + self.band_rows
        )
        return hashes.view(np.int64).reshape(len(texts), len(bands)) ^ bands


def _distinct_texts(
    chunk: pa.RecordBatch, column_names: Sequence[str]
) -> tuple[list[str], np.ndarray]:
    """Dictionary-encode the given columns, returning the distinct texts and each column's indices into them."""
    encoded = pa.concat_arrays(
        [chunk[name] for name in column_names]
    ).dictionary_encode()
    return encoded.dictionary.to_pylist(), encoded.indices.to_numpy().reshape(
        len(column_names), -1
    )


def with_fingerprints(
    docs: DataFrame,
    columns: Mapping[str, str] | None = None,
    minhash: MinHashConfig = MinHashConfig(),
) -> DataFrame:
    """Add a ``fingerprint``: the text's signature as eight hex digits per value. Identical texts get the same one.

    Args:
        columns: Maps output column names to the text columns to fingerprint, overriding the default.
    """
    columns = columns or {"fingerprint": "text"}
    inputs = ["text", *(f"text_{i}" for i in range(1, len(columns)))]
    outputs = list(columns)

    def compute(chunk: pa.RecordBatch) -> ColumnBatch:
        texts, column_indices = _distinct_texts(chunk, inputs)
        fingerprints = pa.array(
            [
                signature.tobytes().hex()
                for signature in minhash.signatures(texts).astype(">u4")
            ]
        )
        return {
            output: fingerprints.take(indices)
            for output, indices in zip(outputs, column_indices)
        }

    nested = nest_row(
        docs,
        *(
            valid_utf8_text(source).alias(name)
            for source, name in zip(columns.values(), inputs)
        ),
    )
    return unnest_with_fields(
        nested,
        apply_text_udf(
            compute, ", ".join(f"`{name}` string" for name in outputs), *inputs
        ),
    )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts as the fraction of matching values in their fingerprints."""
    values = [
        regexp_extract_all(fingerprint, lit(".{8}"), 0) for fingerprint in (left, right)
    ]
    return size(array_remove(zip_with(*values, lambda a, b: a == b), False)) / (
        length(left) / 8
    )


def _jaccard(total_size: np.ndarray, n_differing: np.ndarray) -> np.ndarray:
    """Compute Jaccard similarity from the summed set sizes and symmetric difference size. Two empty sets score 1."""
    return np.where(
        n_differing == 0,
        1.0,
        (total_size - n_differing) / np.maximum(total_size + n_differing, 1),
    )


def _find_pivots(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``pivots`` of its shared buckets. A bucket's pivot is its earliest text."""
    bands = nodes.select("node", "doc", explode("buckets").alias("bucket"))
    buckets = bands.groupBy("bucket").agg(
        min_by("node", "doc").alias("pivot"), count("*").alias("n")
    )
    shared = store(buckets.where(col("n") > 1), "buckets")
    pairs = salted_join(
        bands.drop("doc"), shared.drop("n"), ["bucket"], ["node"], counts=shared
    )
    return (
        pairs.where(col("node") != col("pivot"))
        .groupBy("node")
        .agg(collect_set("pivot").alias("pivots"))
    )


@stored
def _candidates(docs: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Map keys to one ``node`` per distinct text. A node's first key also gets its row count ``n`` and ``pivots``."""

    def compute_buckets(chunk: pa.RecordBatch) -> ColumnBatch:
        buckets = minhash.buckets(chunk["text"].to_pylist())
        return {
            "buckets": to_lists(
                buckets.ravel(), np.arange(len(buckets) + 1) * buckets.shape[1]
            )
        }

    buckets = apply_text_udf(compute_buckets, "buckets array<long>", "text")[
        "buckets"
    ].alias("buckets")
    hashed = store(
        select_keyed_texts(docs).select(
            *KEY, unhex(sha2("text", 256)).alias("digest"), buckets
        ),
        "bands",
    )
    deduped = hashed.groupBy("digest").agg(
        F.min(struct(*KEY, "buckets")).alias("first"), count("*").alias("n")
    )
    nodes = store(
        deduped.select(
            "digest", "n", "first.*", monotonically_increasing_id().alias("node")
        ),
        "distinct",
    )

    node_info = nodes.select("digest", "node", "n", col("variant").alias("first"))
    node_info = node_info.join(_find_pivots(nodes), "node", "left")
    keys = salted_join(
        hashed.select(*KEY, "digest").distinct(),
        node_info,
        ["digest"],
        KEY,
        counts=nodes,
    )
    is_first = col("variant") == col("first")
    return keys.select(
        *KEY,
        "node",
        *(when(is_first, col(name)).alias(name) for name in ("n", "pivots")),
    )


@stored
def _compare_with_pivots(
    docs: DataFrame, nodes: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Compute each node-pivot pair's exact ``jaccard``, node ``size`` and symmetric ``difference`` of shingles."""

    def compare(chunk: pa.RecordBatch) -> ColumnBatch:
        texts, (node_idx, pivot_idx) = _distinct_texts(chunk, ["text", "pivot_text"])
        shingles, offsets = minhash.shingles(texts)
        sets = [
            np.unique(text_shingles)
            for text_shingles in np.split(shingles.view(np.int64), offsets[1:-1])
        ]
        differences = [
            np.setxor1d(sets[a], sets[b], assume_unique=True)
            for a, b in zip(node_idx, pivot_idx)
        ]
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        jaccard = _jaccard(
            sizes[node_idx] + sizes[pivot_idx],
            np.array([len(diff) for diff in differences]),
        )
        metrics = {
            "jaccard": jaccard,
            "size": sizes[node_idx],
            "difference": differences,
        }
        return {name: chunk[name] for name in ("node", "pivot")} | metrics

    pairs = nodes.select("node", explode("pivots").alias("pivot"))
    paired_nodes = pairs.select(
        explode(array("node", "pivot")).alias("node")
    ).distinct()
    keys = nodes.join(paired_nodes, "node", "left_semi").select("node", *KEY)
    texts = store(
        select_keyed_texts(docs)
        .join(keys, list(KEY))
        .dropDuplicates(list(KEY))
        .drop(*KEY),
        "candidates",
    )
    pivot_texts = texts.select(
        col("node").alias("pivot"), col("text").alias("pivot_text")
    )
    counts = pairs.groupBy("pivot").agg(count("*").alias("n"))
    text_pairs = salted_join(
        pairs.join(texts, "node"), pivot_texts, ["pivot"], ["node"], counts=counts
    )
    return map_texts(
        text_pairs,
        compare,
        "node long, pivot long, jaccard double, size long, difference array<long>",
    )


def _verify_tile_edges(
    probes: pa.StructArray, members: pa.StructArray, threshold: float
) -> ColumnBatch:
    """Verify each probe against all members. Two texts differ exactly where their differences from the pivot do."""
    nodes, roots, sizes = (
        members.field(name).to_numpy() for name in ("node", "root", "size")
    )
    shingles, offsets = from_lists(members.field("difference"))
    order = np.argsort(shingles)
    shingles = shingles[order]
    member_ids = offsets_to_group_ids(offsets)[order]
    lengths = np.diff(offsets)
    neighbours = []
    for probe in probes:
        probe_diff = probe["difference"].values.to_numpy()
        starts = np.searchsorted(shingles, probe_diff)
        matches = member_ids[
            concat_ranges(
                starts, np.searchsorted(shingles, probe_diff, "right") - starts
            )
        ]
        n_differing = (
            lengths + len(probe_diff) - 2 * np.bincount(matches, minlength=len(nodes))
        )
        is_similar = _jaccard(sizes + probe["size"].as_py(), n_differing) >= threshold
        neighbours.append(np.unique(roots[is_similar]))
    return {"node": probes.field("root"), "neighbours": neighbours}


@stored
def _possible_ends(members: DataFrame, threshold: float) -> DataFrame:
    """Keep members that may match another component of their pivot. Each such edge has an ``is_open`` endpoint.

    Two texts match if they differ in at most ``(1 - threshold) / (1 + threshold)`` of their summed sizes. A member's
    *excess* is how far its difference from the pivot exceeds that fraction of its own size. Two members thus match
    if and only if their differences overlap by at least their mean excess, and only shingles shared across components
    can overlap. The endpoint with the smaller excess has at least as many shared shingles as its excess: it is *open*.
    """
    exploded = members.select(
        "pivot", "node", "root", explode("difference").alias("shingle")
    )
    is_shared = (F.min("root") != F.max("root")).alias("is_shared")
    shingle_stats = exploded.groupBy("pivot", "shingle").agg(
        is_shared, count("*").alias("n")
    )
    shared = store(shingle_stats.where("is_shared").drop("is_shared"), "shared")
    matched = salted_join(
        exploded.drop("root"),
        shared.drop("n"),
        ["pivot", "shingle"],
        ["node"],
        counts=shared,
    )
    counts = matched.groupBy("pivot", "node").agg(count("*").alias("n_shared"))

    excess = size("difference") - ((1 - threshold) / (1 + threshold) + _ROUNDING) * col(
        "size"
    )
    n_shared = zeroifnull("n_shared")
    # "reach" is an upper bound on the excess of any member that this one can match.
    bounds = {
        "excess": excess,
        "is_open": n_shared >= excess,
        "reach": 2 * n_shared - excess,
    }
    with_bounds = store(
        members.join(counts, ["pivot", "node"], "left").withColumns(bounds), "rated"
    )
    max_reach = F.max(when(col("is_open"), col("reach"))).alias("furthest")
    pivots = with_bounds.groupBy("pivot").agg(max_reach, count("*").alias("n"))
    joined = salted_join(
        with_bounds, pivots.drop("n"), ["pivot"], ["node"], counts=pivots
    )
    return joined.where(col("excess") <= col("furthest")).select(members.columns)


@stored
def _tilings(members: DataFrame) -> DataFrame:
    """Compute the tile grid dimensions for each pivot whose ``n`` members may have more edges.

    The columns hold all members. The rows hold the *probes*, which include an endpoint of every such edge: the members
    outside the ``largest`` component, or the open members if their load is lower, in which case ``largest`` is null.
    """
    load = size("difference") + _TEXT_SHINGLES
    loads = [
        F.sum(load).alias("load"),
        F.sum(load * col("is_open").cast("int")).alias("open_load"),
    ]
    components = members.groupBy("pivot", "root").agg(*loads, count("*").alias("n"))
    outside_load = F.sum("load") - F.max("load")
    open_load = F.sum("open_load")
    pivots = components.groupBy("pivot").agg(
        when(outside_load <= open_load, max_by("root", "load")).alias("largest"),
        F.sum("n").alias("n"),
        ceil(F.sum("load") / _TILE_SHINGLES).alias("n_columns"),
        ceil(least(outside_load, open_load) / _TILE_SHINGLES).alias("n_rows"),
    )
    return pivots.where(col("n_rows") > 0)


def _members_to_verify(
    compared: DataFrame, roots: DataFrame, threshold: float
) -> DataFrame:
    """Return the members that may match another component, each with its ``root`` and its pivot's tile plan."""

    def join_tile_plans(df: DataFrame, plans: DataFrame) -> DataFrame:
        return salted_join(df, plans.drop("n"), ["pivot"], ["node"], counts=plans)

    members = with_roots(compared.drop("jaccard"), "node", roots).withColumn(
        "is_open", lit(True)
    )
    plans = _tilings(members)
    is_oversized = col("n_rows") > 1
    planned = join_tile_plans(members, plans.where(~is_oversized))
    if plans.where(is_oversized).isEmpty():
        return planned
    oversized = store(
        join_tile_plans(members, plans.where(is_oversized)).select(members.columns),
        "crowded",
    )
    endpoints = _possible_ends(oversized, threshold)
    return planned.unionByName(join_tile_plans(endpoints, _tilings(endpoints)))


def _find_remaining_edges(
    compared: DataFrame, roots: DataFrame, threshold: float
) -> DataFrame:
    """Find edges between members that share a pivot but are not yet in the same component."""
    candidates = _members_to_verify(compared, roots, threshold)

    def assign_tiles(is_probe: bool) -> Column:
        hash_dim, replicate_dim = (
            ("n_rows", "n_columns") if is_probe else ("n_columns", "n_rows")
        )
        hash_index = pmod(xxhash64("node"), col(hash_dim))

        def make_tile(replica_index: Column) -> Column:
            row, column = (
                (hash_index, replica_index) if is_probe else (replica_index, hash_index)
            )
            return struct(
                (row * col("n_columns") + column).alias("tile"),
                lit(is_probe).alias("is_stray"),
            )

        return transform(sequence(lit(0), col(replicate_dim) - 1), make_tile)

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            for probes, members in zip(batch["strays"], batch["members"]):
                yield _verify_tile_edges(probes.values, members.values, threshold)

    is_probe_row = coalesce(col("root") != col("largest"), col("is_open"))
    tiles = when(
        is_probe_row, concat(assign_tiles(False), assign_tiles(True))
    ).otherwise(assign_tiles(False))
    exploded = candidates.select(
        "pivot",
        struct("node", "root", "size", "difference").alias("text"),
        inline(tiles),
    )
    by_tile = exploded.groupBy("pivot", "tile").agg(
        collect_list(when(col("is_stray"), col("text"))).alias("strays"),
        collect_list(when(~col("is_stray"), col("text"))).alias("members"),
    )
    return map_batches(
        by_tile.select("strays", "members"),
        verify_tiles,
        "node long, neighbours array<long>",
    )


@stored
def _groups(docs: DataFrame, threshold: float, minhash: MinHashConfig) -> DataFrame:
    keys = _candidates(docs, minhash)
    nodes = keys.where(col("n").isNotNull()).withColumn(
        "first_id", key_to_doc_id(col("doc"))
    )
    compared = _compare_with_pivots(docs, nodes, minhash)
    roots = connected_components(
        pairs_to_adjacency(compared.where(col("jaccard") >= threshold), "node", "pivot")
    )
    roots = connected_components(
        pairs_to_adjacency(roots).union(
            store(_find_remaining_edges(compared, roots, threshold), "links")
        )
    )
    components = name_components(nodes, roots).drop("n")
    return salted_join(
        keys.select(*KEY, "node"), components, ["node"], KEY, counts=nodes
    )


def minhash_groups(
    docs: DataFrame, threshold: float = 0.8, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster documents connected, directly or transitively, by a Jaccard similarity of at least ``threshold``.

    Adds ``component_id`` (the component's minimum ``doc_id``, null only if it has none) and ``component_size``.
    Every edge is verified on the full shingle sets. Texts without words form one component. Identical texts
    are deduplicated before the search. A text and its pivot must fit in a task's memory together.
    """
    joined = nest_row(docs, *key_columns()).join(
        _groups(docs, threshold, minhash), list(KEY)
    )
    return unnest_row(
        joined, {name: col(name) for name in ("component_id", "component_size")}
    )
