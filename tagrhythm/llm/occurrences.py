"""Join each occurrence of a key to one earlier occurrence, in a corpus with one key per word.

A word's *location* packs its document number and its position in that document. Consecutively numbered documents
form a *block* of bounded size, and a task processes one block at a time.

Most keys occur once, so they are shuffled in packed buckets rather than as individual rows. A task emits only one
*representative* per key and chunk of text, and the other occurrences are resolved from that one's result.
This avoids skew: even a hot key that makes up a third of the corpus is never collected in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from enum import IntEnum
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from tagrhythm.llm.arrays import lengths_to_offsets, from_binary, run_bounds, to_binary
from tagrhythm.llm.corpus import ColumnBatch, map_batches
from tagrhythm.llm.steps import n_partitions, store, rebatch_by_key
from tagrhythm.operators.tables import union_batches

# Yields the unsigned keys and ascending locations of each chunk. A chunk is a contiguous range within one block.
KeyExtractor = Callable[[pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray]]]

POSITION_BITS = 26
POSITION_MASK = 2**POSITION_BITS - 1
# A block spans BLOCK_NUMBERS document numbers, and a document takes one number per NUMBER_WORDS words.
BLOCK_NUMBERS, NUMBER_WORDS = 2**10, 2**10
BLOCK_BITS = POSITION_BITS + 10

PAIR_DTYPE = np.dtype(("<i8", 2))
PAIR_SCHEMA = "start long, kind long, packed binary"

# Approximate number of representatives a task sorts at a time.
_BUCKET_KEYS = 2**20
_REPRESENTATIVE_DTYPE = np.dtype(
    [("key", "<u4"), ("number", "<u2"), ("position", "<u4")]
)


class RowKind(IntEnum):
    """Payload type of ``packed``: representatives, or (location, value) pairs for the block containing ``start``."""

    DELEGATE = 0
    # Pairs a location with an earlier one in its chunk, or the bitwise complement of its representative's location.
    LINK = 1
    # Pairs a representative with an earlier one, or with itself if it is the first of several.
    ANSWER = 2
    # Pairs a location with the identifier of its key.
    NAMED = 3


def _sorted_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a stable argsort of unsigned keys by their upper 36 or more bits, and the offsets of equal runs."""
    index_bits = len(keys).bit_length()
    packed = np.sort(
        keys >> index_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
    )
    return (packed & (2**index_bits - 1)).view(np.int64), run_bounds(
        packed >> index_bits
    )


def pair_rows(kind: RowKind, locations: np.ndarray, values: np.ndarray) -> ColumnBatch:
    """Pack pairs into ``PAIR_SCHEMA`` rows, one per run of locations in the same block."""
    offsets = run_bounds(locations >> BLOCK_BITS)
    packed = to_binary(np.column_stack([locations, values]), offsets)
    return {
        "start": locations[offsets[:-1]],
        "kind": np.full(len(packed), int(kind)),
        "packed": packed,
    }


def _emit_representatives(
    keys: np.ndarray, locations: np.ndarray, n_buckets: int, nearest: bool
) -> Iterator[ColumnBatch]:
    (order, runs), start = _sorted_runs(keys), locations[0]
    rep_idx = order[runs[1:] - 1 if nearest else runs[:-1]]
    sizes = np.diff(runs)
    rep_keys = keys[rep_idx]
    rep_locs = locations[rep_idx]
    entries = np.empty(len(rep_idx), _REPRESENTATIVE_DTYPE)
    entries["key"], entries["position"] = rep_keys, rep_locs & POSITION_MASK
    entries["number"] = (rep_locs >> POSITION_BITS) & (BLOCK_NUMBERS - 1)
    buckets = ((rep_keys >> 32) * n_buckets >> 32).view(np.int64)
    shuffle_keys = buckets[(offsets := run_bounds(buckets))[:-1]]
    metadata = {
        "start": np.full(len(shuffle_keys), start),
        "kind": np.full(len(shuffle_keys), int(RowKind.DELEGATE)),
    }
    yield metadata | {"route": shuffle_keys, "packed": to_binary(entries, offsets)}

    repeated = sizes > 1
    sources = locations[order[np.repeat(repeated, sizes)]]
    targets = ~np.repeat(rep_locs[repeated], sizes[repeated])
    if nearest:
        key_starts = lengths_to_offsets(sizes[repeated])
        boundaries = np.union1d(key_starts, run_bounds(sources >> POSITION_BITS))
        has_previous = np.repeat(
            ~np.isin(boundaries[:-1], key_starts), np.diff(boundaries)
        )
        targets[has_previous] = np.repeat(
            sources[boundaries[:-1] - 1], np.diff(boundaries)
        )[has_previous]
    links = pair_rows(RowKind.LINK, sources, targets)
    yield links | {"route": ~links["start"]}


def _resolve_bucket(bucket: pa.RecordBatch, nearest: bool) -> ColumnBatch:
    if bucket["kind"][0].as_py() == RowKind.LINK:
        return {name: bucket[name] for name in bucket.schema.names}
    entries, offsets = from_binary(bucket["packed"], _REPRESENTATIVE_DTYPE)
    order, runs = _sorted_runs(entries["key"].astype(np.uint64) << 32)
    sizes = np.diff(runs)
    order = order[np.repeat(sizes > 1, sizes)]
    runs = lengths_to_offsets(sizes[sizes > 1])
    run_starts = np.repeat(runs[:-1], np.diff(runs))
    matches = np.full(len(entries), -1)
    matches[order] = order[
        np.maximum(run_starts, np.arange(len(order)) - 1) if nearest else run_starts
    ]
    locations = np.repeat(
        bucket["start"].to_numpy() >> BLOCK_BITS << BLOCK_BITS, np.diff(offsets)
    )
    locations |= (
        entries["number"].astype(np.int64) << POSITION_BITS | entries["position"]
    )
    return pair_rows(
        RowKind.ANSWER, locations[matches >= 0], locations[matches[matches >= 0]]
    )


def _iter_groups(
    batches: Iterator[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, key_col):
        yield from (
            batch.slice(start, end - start)
            for start, end in pairwise(run_bounds(batch[key_col].to_numpy()))
        )


def find_repeats(
    df: DataFrame,
    key_fn: KeyExtractor,
    n_keys: int,
    nearest: bool = False,
    n_passes: int = 1,
) -> DataFrame:
    """Find all occurrences of keys shared across documents, as materialized rows for ``Block.repeats`` to decode.

    Key collisions are possible, but only add false positives.

    Args:
        n_keys: The approximate total number of keys that ``key_fn`` yields.
        nearest: Whether to pair an occurrence with the last one in an earlier document, rather than the very first.
        n_passes: The number of sequential shuffles to split the keys across. More passes use less disk.
    """
    n_buckets = max(n_keys // n_passes // _BUCKET_KEYS + 1, n_partitions(df))

    def run_pass(pass_index: int) -> DataFrame:
        def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            for keys, locations in (
                chunk for batch in batches for chunk in key_fn(batch)
            ):
                if len(
                    selected := np.flatnonzero(
                        (keys >> 32).astype(np.uint8) % n_passes == pass_index
                    )
                ):
                    yield from _emit_representatives(
                        keys[selected], locations[selected], n_buckets, nearest
                    )

        def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            return (
                _resolve_bucket(bucket, nearest)
                for bucket in _iter_groups(batches, "route")
            )

        shuffled = map_batches(df, emit, f"route long, {PAIR_SCHEMA}").repartition(
            "route"
        )
        return store(
            map_batches(
                shuffled.sortWithinPartitions("route", "start"), resolve, PAIR_SCHEMA
            ),
            "repeats",
        )

    return reduce(DataFrame.unionByName, map(run_pass, range(n_passes)))


class Block:
    """The ``rows`` from several tables whose ``start`` falls in the same block."""

    def __init__(self, rows: pa.RecordBatch):
        self.rows = rows

    def pairs(self, kind: RowKind) -> np.ndarray:
        return from_binary(
            self.rows["packed"].filter(pc.equal(self.rows["kind"], int(kind))),
            PAIR_DTYPE,
        )[0].T

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the ascending locations whose key also occurs in another document, each with its matching location.

        If no earlier document has the key, the match is the first occurrence or, if ``nearest``, any later one.
        """

        def sort_and_deduplicate(pairs: np.ndarray) -> np.ndarray:
            order, runs = _sorted_runs((pairs[0] << (64 - BLOCK_BITS)).view(np.uint64))
            return pairs[:, order[runs[:-1]]]

        (locations, targets), resolved = self.pairs(RowKind.LINK), sort_and_deduplicate(
            self.pairs(RowKind.ANSWER)
        )
        runs = run_bounds(targets)
        run_targets = targets[runs[:-1]]
        sizes = np.diff(runs)
        matches = np.where(run_targets < 0, ~run_targets, run_targets)
        reps, rep_matches = np.pad(resolved, ((0, 0), (0, 1)), constant_values=-1)[
            :, resolved[0].searchsorted(matches)
        ]
        is_resolved = (run_targets < 0) & (reps == matches)
        # A key's links are sorted, so they cross into another document only if the first or last one does.
        endpoints = locations[np.stack([runs[:-1], runs[1:] - 1])]
        is_shared = is_resolved | (
            endpoints >> POSITION_BITS != matches >> POSITION_BITS
        ).any(axis=0)
        links = np.stack(
            [locations, np.repeat(np.where(is_resolved, rep_matches, matches), sizes)]
        )
        return tuple(
            sort_and_deduplicate(
                np.hstack([links[:, np.repeat(is_shared, sizes)], resolved])
            )
        )


def map_blocks(
    tables: Iterable[DataFrame], func: Callable[[Block], ColumnBatch], schema: str
) -> DataFrame:
    """Cogroup ``tables`` by block and apply ``func`` to each block, producing any number of rows."""
    df = union_batches(*tables).withColumn("block", shiftright("start", BLOCK_BITS))
    ordered = df.repartition("block").sortWithinPartitions("block")
    return map_batches(
        ordered,
        lambda batches: (func(Block(rows)) for rows in _iter_groups(batches, "block")),
        schema,
    )
