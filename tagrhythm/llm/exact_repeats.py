"""Exact substring deduplication: use a suffix array to remove all occurrences of long repeated strings.

A *window* is a substring of ``min_bytes`` within one text. Its *anchor* (minimizer) is the position with the
smallest hash in its first four fifths, so equal windows have anchors at equal offsets. This keeps the suffix array small:

1. Duplicates can only occur near an anchor whose following bytes are duplicated. Only these candidate *regions*
   are kept, with at most two copies of each. Likewise, a long periodic run is compressed until it contains
   each of its windows only twice. A *fold* records the offset and size of the omitted bytes.
2. The suffixes that start at anchors are sorted by ``suffix_ranks``. An anchor's symbol includes at least the
   bytes that determine the next anchor, so symbol order matches byte order.
3. Adjacent suffixes are compared byte by byte, forwards and backwards, to find the repeats.
4. A duplicate window can only be missed if a third suffix sorts between the two and differs before the anchor.
   The few windows next to such a mismatch are matched against each other, so the result is exact.

A single suffix array supports several window lengths, all of which use the anchors of the shortest.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    is_valid_utf8,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tagrhythm.llm.arrays import (
    blocks,
    lengths_to_offsets,
    merge_spans,
    mix64,
    concat_ranges,
    run_bounds,
    to_lists,
    window_minima,
)
from tagrhythm.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    ColumnBatch,
    unnest_row,
    nest_row,
    key_columns,
    keys_at,
    map_batches,
    map_texts,
    apply_text_udf,
    text_or_empty,
)
from tagrhythm.llm.steps import salted_join, store, stored
from tagrhythm.llm.suffix_array import suffix_ranks

MIN_BYTES = 400
# Fifty four-letter words, each followed by a space. Words in prose are longer, so a 50-word passage has more bytes.
PASSAGE_BYTES = 250

# Maximum number of windows per region, regardless of document or repeat length.
_REGION_WINDOWS = 2**13
# Number of consecutive suffixes per comparison block.
_BLOCK_SUFFIXES = 1024
# Number of consecutive symbols guaranteed to span a window.
_DEPTH = 9

_SPAN_COLUMNS = ("length", "start", "end")
_REPEATS_SCHEMA = pa.schema(
    {
        "sequence": pa.int64(),
        **dict.fromkeys(_SPAN_COLUMNS, pa.int32()),
        "digest": pa.binary(),
    }
)
_RUNS_SCHEMA = "array<struct<start: int, end: int>>"


def _merge_ranges_by_anchor(
    anchors: np.ndarray, first_positions: np.ndarray, last_positions: np.ndarray
) -> np.ndarray:
    """Merge consecutive inclusive position ranges that share an anchor."""
    bounds = run_bounds(anchors)
    return np.stack(
        [
            anchors[bounds[:-1]],
            first_positions[bounds[:-1]],
            last_positions[bounds[1:] - 1],
        ]
    )


@dataclass(frozen=True)
class _Windows:
    """Window ``lengths`` in bytes, and the anchor selection derived from them."""

    lengths: frozenset[int]

    @property
    def shortest(self) -> int:
        return min(self.lengths)

    @property
    def longest(self) -> int:
        return max(self.lengths)

    @property
    def reach(self) -> int:
        """Number of leading positions in a window that are searched for its anchor."""
        return 4 * self.shortest // 5

    @property
    def gram(self) -> int:
        """Number of bytes hashed at each position."""
        return min(8, self.shortest - self.reach)

    @property
    def seed(self) -> int:
        """Number of bytes, starting at the anchor, that every window is guaranteed to contain."""
        return self.shortest - self.reach + 1

    def symbol_lengths(self, gaps: np.ndarray) -> np.ndarray:
        """Return each anchor's symbol length, given the gap to the next anchor.

        Where anchors are dense, as in periodic text, a symbol covers a whole window.
        """
        lookahead = self.reach + self.gram
        return np.where(
            gaps * (_DEPTH - 1) + lookahead < self.longest, self.longest, lookahead
        )

    def anchors(self, texts: Sequence[bytes], room: int) -> tuple[np.ndarray, ...]:
        """Find the anchors of all positions with at least ``room`` bytes remaining.

        Returns each anchor's text index and offset, and the first and last positions that map to it.
        """
        bounds = lengths_to_offsets([len(text) for text in texts])
        ngrams = np.ndarray(bounds[-1], "<u8", b"".join([*texts, bytes(8)]), strides=1)
        anchor_ranges = [np.zeros((3, 0), np.int64)]
        for block in blocks(len(ngrams)):
            starts, ends = (
                offsets.clip(block.start, block.stop)
                for offsets in (bounds[:-1], bounds[1:] - room + 1)
            )
            positions = concat_ranges(
                starts - block.start, np.maximum(ends - starts, 0)
            )
            hashes = mix64(
                ngrams[block.start : block.stop + self.reach]
                & (2 ** (8 * self.gram) - 1)
            )
            anchor_ranges.append(
                _merge_ranges_by_anchor(
                    window_minima(hashes, self.reach)[positions], positions, positions
                )
                + block.start
            )
        anchors, first_positions, last_positions = _merge_ranges_by_anchor(
            *np.concatenate(anchor_ranges, axis=1)
        )
        rows = np.searchsorted(bounds, anchors, "right") - 1
        return (
            rows,
            anchors - bounds[rows],
            first_positions - bounds[rows],
            last_positions - bounds[rows],
        )


def _keyed_bytes(docs: DataFrame) -> DataFrame:
    return docs.select(*key_columns(), text_or_empty().cast("binary").alias("text"))


def _join_spans(docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join spans to documents with a sort-merge join.

    The spans grow with the corpus, but without the hint Spark would broadcast them based on their much smaller stored size.
    """
    return docs.join(spans.hint("merge"), list(KEY), how)


def _collect_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    return spans.groupBy(*keys).agg(collect_set(struct(*_SPAN_COLUMNS)).alias("spans"))


def _merge_window_spans(spans: pa.ListScalar, length: int) -> list[tuple[int, int]]:
    """Merge the spans for the given window length into maximal runs."""
    if not spans.is_valid:
        return []
    lengths, starts, ends = (field.to_numpy() for field in spans.values.flatten())
    starts, ends = merge_spans(starts[lengths == length], ends[lengths == length])
    return list(zip(starts.tolist(), ends.tolist()))


def _filter_duplicated(
    df: DataFrame, name: str, salt_columns: Sequence[str]
) -> DataFrame:
    """Keep rows whose value in column ``name`` occurs more than once, then drop that column."""
    counts = store(
        df.groupBy(name).agg(count("*").alias("n")).where(col("n") > 1), "shared"
    )
    return salted_join(
        df, counts.select(name), [name], salt_columns, "left_semi", counts=counts
    ).drop(name)


@stored
def _suspect_spans(docs: DataFrame, windows: _Windows) -> DataFrame:
    """Return the spans covered by the shortest windows of each anchor whose seed occurs more than once."""
    seed_bytes = windows.seed

    def hash_seeds(batch: pa.RecordBatch) -> ColumnBatch:
        texts = batch["text"].to_pylist()
        rows, offsets, first_positions, last_positions = windows.anchors(
            texts, windows.shortest
        )
        seeds = (
            texts[row][offset : offset + seed_bytes]
            for row, offset in zip(rows.tolist(), offsets.tolist())
        )
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, seeds), np.uint64).view(
            np.int64
        )
        return keys_at(batch, rows) | {
            "seed": hashes,
            "start": first_positions,
            "end": last_positions + windows.shortest,
        }

    seeds = store(
        map_texts(
            _keyed_bytes(docs),
            hash_seeds,
            f"{KEY_SCHEMA}, seed long, start int, end int",
        ),
        "seeds",
    )
    return _collect_spans(
        _filter_duplicated(seeds, "seed", [*KEY, "start"]).withColumn(
            "length", lit(windows.shortest)
        ),
        KEY,
    )


def _compress_periodic_runs(
    text: bytes, length: int
) -> tuple[bytes, list[tuple[int, int]]]:
    """Shorten periodic runs to one window of ``length`` plus two periods.

    Returns the compressed text and its folds, as (offset in the compressed text, bytes omitted) pairs.
    """
    probe_size = length // 2
    parts = []
    folds = []
    output_size = 0
    copy_start = 0
    prev_end = 0
    for start in range(0, len(text) - probe_size, probe_size):
        if (
            start >= prev_end
            and (
                end := text.find(
                    text[start : start + probe_size], start + 1, start + length * 3 // 4
                )
            )
            > 0
        ):
            pattern = text[start:end]
            while start - len(pattern) >= prev_end and text.startswith(
                pattern, start - len(pattern)
            ):
                start -= len(pattern)
            while text.startswith(pattern, end):
                end += len(pattern)
            prev_end = end
            n_omitted = ((end - start - length) // len(pattern) - 2) * len(pattern)
            if n_omitted > 0:
                parts.append(text[copy_start:start])
                output_size = output_size + start - copy_start
                copy_start = start + n_omitted
                folds.append((output_size, n_omitted))
    return b"".join([*parts, text[copy_start:]]), folds


def _extract_regions(
    text: bytes, windows: _Windows
) -> Iterator[tuple[int, bytes, list[tuple[int, int]]]]:
    """Split ``text`` into regions, yielding the original offset, compressed bytes and folds of each."""
    compressed, folds = _compress_periodic_runs(text, windows.longest)
    cumulative_omitted = [0, *accumulate(size for _, size in folds)]
    for start in range(0, len(compressed) - windows.shortest + 1, _REGION_WINDOWS):
        end = start + _REGION_WINDOWS + windows.longest - 1
        lo, hi = bisect_left(folds, (start,)), bisect_left(folds, (end,))
        yield start + cumulative_omitted[lo], compressed[start:end], [
            (offset - start, size) for offset, size in folds[lo:hi]
        ]


def _to_document_offset(place: Column) -> Column:
    """Convert a position in a compressed region to a byte offset in its document."""
    preceding_folds = F.filter("folds", lambda fold: fold["at"] < place)
    return aggregate(
        preceding_folds, col("offset") + place, lambda acc, fold: acc + fold["size"]
    )


@stored
def _regions(docs: DataFrame, windows: _Windows) -> DataFrame:
    """Return the document regions that may contain repeats.

    Each occurrence of a repeated window starts within the first ``_REGION_WINDOWS`` positions of exactly one region.
    """

    def extract_batch_regions(batch: pa.RecordBatch) -> ColumnBatch:
        records = [
            (row, start + offset, region, folds)
            for row, (text, spans) in enumerate(
                zip(batch["text"].to_pylist(), batch["spans"])
            )
            for start, end in _merge_window_spans(spans, windows.shortest)
            for offset, region, folds in _extract_regions(text[start:end], windows)
        ]
        rows, *columns = map(list, zip(*records))
        return keys_at(batch, rows) | dict(zip(("offset", "text", "folds"), columns))

    candidate_docs = _join_spans(
        _keyed_bytes(docs), _suspect_spans(docs, windows), "inner"
    )
    schema = f"{KEY_SCHEMA}, offset int, text binary, folds array<struct<at: int, size: int>>"
    return map_texts(candidate_docs, extract_batch_regions, schema).withColumn(
        "digest", unhex(sha2("text", 256))
    )


@stored
def _sequences(regions: DataFrame, windows: _Windows) -> DataFrame:
    """Return each distinct region with its ``anchors`` and occurrence count ``n``, plus a second ``copy`` if ``n > 1``."""

    def compute_anchors(batch: pa.RecordBatch) -> ColumnBatch:
        rows, offsets, first_positions, last_positions = windows.anchors(
            batch["text"].to_pylist(), windows.reach + windows.gram - 1
        )
        fields = (
            offsets,
            first_positions,
            last_positions,
            windows.symbol_lengths(np.diff(offsets, append=0)),
        )
        anchors = pa.StructArray.from_arrays(
            [field.astype(np.int32) for field in fields], field_names
        )
        return {
            "anchors": to_lists(
                anchors, np.searchsorted(rows, np.arange(len(batch) + 1))
            )
        }

    field_names = ["offset", "first", "last", "symbol_length"]
    distinct_regions = regions.groupBy("digest").agg(
        F.first("text").alias("text"), count("*").alias("n")
    )
    udf_result = apply_text_udf(
        compute_anchors,
        f"anchors array<struct<{', '.join(f'{name}: int' for name in field_names)}>>",
        "text",
    )
    copy_number = explode(F.sequence(lit(1), least("n", lit(2)))).alias("copy")
    with_anchors = distinct_regions.withColumn("anchors", udf_result["anchors"]).select(
        "*", copy_number
    )
    return with_anchors.withColumn("sequence", monotonically_increasing_id())


def _sorted_suffixes(sequences: DataFrame, windows: _Windows) -> DataFrame:
    """Build the suffix array in blocks that overlap by one suffix, including the bytes around each suffix's anchor."""
    offset = col("anchor.offset")
    anchors = sequences.select(
        "sequence", "text", posexplode("anchors").alias("position", "anchor")
    )
    symbol = substring("text", offset + 1, col("anchor.symbol_length"))
    ranks = suffix_ranks(anchors.withColumn("symbol", symbol), _DEPTH)
    ranks_by_position = sort_array(collect_list(struct("position", "rank")))["rank"]
    ranked = sequences.join(
        ranks.groupBy("sequence").agg(ranks_by_position.alias("rank")), "sequence"
    )
    suffixes = ranked.withColumnRenamed("anchors", "anchor")
    suffixes = suffixes.select("sequence", "text", inline(arrays_zip("anchor", "rank")))

    start = greatest(offset - windows.reach, lit(0))
    block_ids = array_distinct(
        array(*(expr(f"(rank + {step}) div {_BLOCK_SUFFIXES}") for step in (0, 1)))
    )
    return suffixes.select(
        "sequence",
        "rank",
        "anchor.*",
        substring("text", start + 1, offset - start).alias("before"),
        substring("text", offset + 1, windows.longest).alias("after"),
        explode(block_ids).alias("block"),
    )


def _common_prefix_lengths(strings: Sequence[bytes], width: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each adjacent pair. Strings must be at most ``width`` bytes."""
    lengths = np.array([len(string) for string in strings])
    byte_matrix = (
        np.array(strings, f"S{width + 1}").view(np.uint8).reshape(len(strings), -1)
    )
    is_mismatch = byte_matrix[1:] != byte_matrix[:-1]
    is_mismatch[:, -1] = True
    return np.minimum(is_mismatch.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))


class _SuffixBlock:
    """A block of the suffix array, with the forward and backward match lengths between adjacent suffixes."""

    def __init__(self, block: pa.Table, windows: _Windows):
        suffixes = block.sort_by("rank")
        self._reach = windows.reach
        self._anchors = [
            suffixes[name].to_numpy()
            for name in ("sequence", "offset", "first", "last")
        ]
        self._before = suffixes["before"].to_pylist()
        self._after = suffixes["after"].to_pylist()
        self._forwards = _common_prefix_lengths(self._after, windows.longest)
        self._backwards = _common_prefix_lengths(
            [context[::-1] for context in self._before], windows.reach
        )
        # Where regions overlap, two suffixes may refer to the same position. Force a mismatch on both sides to avoid self-matches.
        in_overlap = suffixes["offset"].to_numpy() >= _REGION_WINDOWS
        self._backwards[in_overlap[:-1] | in_overlap[1:]] = -1

    def _digests(
        self, rows: np.ndarray, lookbacks: np.ndarray, length: int
    ) -> list[bytes]:
        contexts = {
            row: self._before[row].rjust(self._reach) + self._after[row]
            for row in np.unique(rows).tolist()
        }
        windows = zip(rows.tolist(), (self._reach - lookbacks).tolist())
        return [
            xxhash.xxh3_128_digest(contexts[row][start : start + length])
            for row, start in windows
        ]

    def repeats(self, length: int) -> Iterator[pa.Table]:
        """Yield the spans of repeated windows, then the windows that may have a duplicate in another block, with a ``digest``."""
        (sequence, offset, first, last), forward_lcp, backward_lcp = (
            self._anchors,
            self._forwards,
            self._backwards,
        )
        pairs = np.flatnonzero(
            (backward_lcp >= 0) & (backward_lcp + forward_lcp >= length)
        )
        spans = [
            (
                rows,
                offset[rows] - backward_lcp[pairs],
                offset[rows] + forward_lcp[pairs],
            )
            for rows in (pairs, pairs + 1)
        ]

        # Hash the windows next to a mismatch: those that end within the match of two adjacent suffixes but start before it.
        min_lookbacks = np.pad(
            np.maximum(backward_lcp + 1, length - forward_lcp),
            1,
            constant_values=length,
        )
        max_starts = np.minimum(
            last, offset - np.minimum(min_lookbacks[:-1], min_lookbacks[1:])
        )
        counts = np.maximum(np.minimum(max_starts + 1, _REGION_WINDOWS) - first, 0)
        starts, rows = concat_ranges(first, counts), np.repeat(
            np.arange(len(counts)), counts
        )
        digests = pa.array(
            self._digests(rows, offset[rows] - starts, length), pa.binary()
        )
        digest_ids = digests.dictionary_encode().indices.to_numpy()
        is_duplicate = np.bincount(digest_ids)[digest_ids] > 1
        spans.append(
            (rows[is_duplicate], starts[is_duplicate], starts[is_duplicate] + length)
        )

        # Duplicates match from anchor to end, so a cross-block match must share that prefix with the block's first or last suffix.
        prefix_groups = lengths_to_offsets(forward_lcp <= length - self._reach)
        cross_block = np.flatnonzero(
            np.isin(prefix_groups[rows], prefix_groups[[0, -1]])
        )
        cross_block = cross_block[
            np.unique(digest_ids[cross_block], return_index=True)[1]
        ]
        candidates = (
            sequence[rows[cross_block]],
            starts[cross_block],
            starts[cross_block] + length,
            digests.take(cross_block),
        )

        unique_sequences, sequence_indices = np.unique(sequence, return_inverse=True)
        rows, *bounds = np.concatenate(spans, axis=1)
        starts, ends = merge_spans(
            *(sequence_indices[rows] << 32 | bound for bound in bounds)
        )
        confirmed = (
            unique_sequences[starts >> 32],
            starts % 2**32,
            ends % 2**32,
            pa.nulls(len(starts), pa.binary()),
        )
        for sequence_ids, *rest in (confirmed, candidates):
            yield pa.table(
                dict(
                    zip(
                        _REPEATS_SCHEMA.names,
                        [sequence_ids, np.full(len(sequence_ids), length), *rest],
                    )
                ),
                schema=_REPEATS_SCHEMA,
            )


def _repeats_in_sequences(sequences: DataFrame, windows: _Windows) -> DataFrame:
    """Return the merged ``spans`` of repeated windows for each distinct region that has any, keyed by ``digest``."""

    def find_block_repeats(block: pa.Table) -> pa.Table:
        suffix_block = _SuffixBlock(block, windows)
        return pa.concat_tables(
            table
            for length in windows.lengths
            for table in suffix_block.repeats(length)
        )

    def merge_region_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            merged = [
                [
                    (n, *run)
                    for n in windows.lengths
                    for run in _merge_window_spans(spans, n)
                ]
                for spans in batch["spans"]
            ]
            yield {"digest": batch["digest"], "spans": merged}

    suffix_blocks = _sorted_suffixes(sequences, windows).groupBy("block")
    block_results = store(
        suffix_blocks.applyInArrow(
            find_block_repeats, from_arrow_schema(_REPEATS_SCHEMA)
        ),
        "compared",
    )
    within_block = block_results.where(col("digest").isNull()).drop("digest")
    cross_block = _filter_duplicated(
        block_results.where(col("digest").isNotNull()).distinct(),
        "digest",
        ["sequence", "start"],
    )
    first_copies = sequences.where("copy = 1").select("sequence", "digest")
    region_spans = _collect_spans(
        within_block.unionByName(cross_block), ["sequence"]
    ).join(first_copies, "sequence")
    return map_batches(
        region_spans,
        merge_region_spans,
        "digest binary, spans array<struct<length: int, start: int, end: int>>",
    )


@stored
def _repeated_spans(docs: DataFrame, windows: _Windows) -> DataFrame:
    regions = _regions(docs, windows)
    sequences = _sequences(regions, windows)
    repeats = _repeats_in_sequences(sequences, windows)
    counts = sequences.where("copy = 1")
    region_repeats = salted_join(
        regions.drop("text"), repeats, ["digest"], [*KEY, "offset"], counts=counts
    )
    spans = region_repeats.select(*KEY, "offset", "folds", inline("spans"))
    return _collect_spans(
        spans.withColumns(
            {name: _to_document_offset(col(name)) for name in ("start", "end")}
        ),
        KEY,
    )


def remove_exact_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    also_report: Mapping[str, int] | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including those that overlap, share a document or appear in duplicate rows.
    Matches never span documents, so shorter texts are unchanged. Each text must fit in a single task. Adds:

    - ``removed_spans``: the maximal removed runs as byte offsets ``start`` and ``end``, totalling ``n_removed`` bytes;
    - ``kept_bytes``: the remaining bytes, which may contain partial UTF-8 characters;
    - ``kept_text``: the remaining text, with partial characters dropped.

    Args:
        also_report: Maps extra column names to minimum lengths. Each column lists the runs that would be
            removed at that length.
    """
    lengths = {"removed_spans": min_bytes, **(also_report or {})}
    if min(lengths.values()) < 2:
        raise ValueError("a repeat must have at least two bytes")

    def remove_spans(batch: pa.RecordBatch) -> ColumnBatch:
        runs_by_column = {
            name: [_merge_window_spans(spans, length) for spans in batch["spans"]]
            for name, length in lengths.items()
        }
        kept_parts = []
        for text, runs in zip(
            batch["text"].to_pylist(), runs_by_column["removed_spans"]
        ):
            bounds = [0, *(bound for run in runs for bound in run), len(text)]
            kept_parts.append(
                [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
            )
        return runs_by_column | {
            "n_removed": [
                sum(end - start for start, end in runs)
                for runs in runs_by_column["removed_spans"]
            ],
            "kept_bytes": [b"".join(parts) for parts in kept_parts],
            "kept_text": [
                "".join(part.decode(errors="ignore") for part in parts)
                for parts in kept_parts
            ],
        }

    spans = _repeated_spans(docs, _Windows(frozenset(lengths.values())))
    schema = (
        "".join(f"{name} {_RUNS_SCHEMA}, " for name in lengths)
        + "n_removed long, kept_bytes binary, kept_text string"
    )
    # Only send texts that may change from the JVM to the Python UDF.
    text = text_or_empty("row.text")
    is_unchanged = isnull("spans") & is_valid_utf8(text)
    udf_result = apply_text_udf(
        remove_spans,
        schema,
        when(is_unchanged, "").otherwise(text).cast("binary").alias("text"),
        "spans",
    )
    output_columns = {name: col("cut")[name] for name in (*lengths, "n_removed")}
    for name, data_type in (("kept_bytes", "binary"), ("kept_text", "string")):
        output_columns[name] = when(is_unchanged, text.cast(data_type)).otherwise(
            col("cut")[name]
        )
    return unnest_row(
        _join_spans(nest_row(docs, *key_columns()), spans, "left").withColumn(
            "cut", udf_result
        ),
        output_columns,
    )
