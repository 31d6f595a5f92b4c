"""Remove passages that are exact or near duplicates of a passage in an earlier document.

Every word k-mer is a *seed*, with k small enough that any duplicate passage contains several matching seeds.
Seeds are joined to earlier occurrences, the matches for each document pair are chained, and each chain is aligned
word by word. The joins never enumerate all pairs of occurrences. Each of the three stages processes only what
the previous stages left unmatched:

1. Match each seed to its first occurrence. This finds nearly every passage.
2. The first occurrence may be in a partial copy of the passage, so also match the most recent earlier occurrence.
3. Both may be in partial copies, so compare each *window* (a passage-length span that starts and ends with a
   shared seed) to earlier windows with the same endpoints, stopping at the first similar one.
   Phrases shorter than a passage contain no windows, so they add no cost here regardless of their frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    explode,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    substring,
    transform,
    when,
    xxhash64,
)

from tagrhythm.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    from_lists,
    merge_spans,
    mix64,
    concat_ranges,
    run_bounds,
    to_binary,
)
from tagrhythm.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    ColumnBatch,
    unnest_row,
    nest_row,
    key_to_doc_id,
    key_columns,
    select_keyed_texts,
    keys_at,
    map_batches,
    map_texts,
    apply_text_udf,
    text_chunks,
    valid_utf8_text,
)
from tagrhythm.llm.occurrences import (
    BLOCK_NUMBERS,
    NUMBER_WORDS,
    PAIR_DTYPE,
    PAIR_SCHEMA,
    POSITION_MASK,
    POSITION_BITS,
    Block,
    RowKind,
    find_repeats,
    map_blocks,
    pair_rows,
)
from tagrhythm.llm.passages import (
    CHAIN_SCHEMA,
    PassageConfig,
    chain_ends,
    chain_seeds,
    similar_spans,
)
from tagrhythm.llm.steps import n_partitions, salted_join, store, stored, rebatch_by_key
from tagrhythm.llm.words import Words
from tagrhythm.operators.pruning import build_key_prefilter

# Word hashes are truncated to this dtype for alignment.
_WORD = np.dtype("<u4")
_SEED_FACTOR = 0x9E3779B97F4A7C15
_ALIGNED_BYTES = 2**21
# Maximum size, in machine words, of the bitmap used to prefilter documents before a join's shuffle.
_BITMAP_WORDS = 2**14
# Target windows per part for one endpoint key (a task holds two parts), and window pairs compared per batch.
_PART_ROWS, _PAIRS_AT_ONCE = 2**14, 2**15
# Size of the bitmap sketch of a window's words.
_SKETCH_BITS = 512

_PASSAGE_SCHEMA = f"{KEY_SCHEMA}, start long, end long, source_doc long"


def _words_between(start: Column, end: Column) -> Column:
    return substring(
        "words", start * _WORD.itemsize + 1, (end - start) * _WORD.itemsize
    )


def _prefilter_texts(texts: DataFrame, doc_numbers: DataFrame) -> DataFrame:
    return texts.where(
        build_key_prefilter(doc_numbers.toDF("number"), "number", _BITMAP_WORDS)
    )


@stored
def _numbered_words(docs: DataFrame) -> DataFrame:
    """Return each distinct document's key, hashed ``words`` and a ``number`` that increases in key order."""
    numbers_per_task = (
        2 ** (63 - POSITION_BITS) // BLOCK_NUMBERS // n_partitions(docs) * BLOCK_NUMBERS
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        base_number = TaskContext.get().partitionId() * numbers_per_task
        n_used = 0
        last_key = None
        for chunk in (chunk for batch in batches for chunk in text_chunks(batch)):
            keys = np.column_stack([chunk[name] for name in KEY])
            rows = np.flatnonzero(
                np.append(
                    keys[0].tolist() != last_key, (keys[1:] != keys[:-1]).any(axis=1)
                )
            )
            words = Words(chunk["text"].take(rows).to_pylist())
            n_words = np.diff(words.bounds)
            local_numbers = n_used + lengths_to_offsets(n_words // NUMBER_WORDS + 1)
            n_used = local_numbers[-1]
            last_key = keys[-1].tolist()
            if (
                n_words.max() > POSITION_MASK - NUMBER_WORDS
                or n_used > numbers_per_task
            ):
                raise OverflowError(
                    "a text has over 67 million words, or the corpus over 100 billion documents"
                )
            encoded = to_binary(words.hashes.astype(_WORD), words.bounds)
            yield keys_at(chunk, rows) | {
                "number": base_number + local_numbers[:-1],
                "n_words": n_words,
                "words": encoded,
            }

    sorted_texts = (
        select_keyed_texts(docs).repartitionByRange(*KEY).sortWithinPartitions(*KEY)
    )
    return map_batches(
        sorted_texts,
        encode_partition,
        f"{KEY_SCHEMA}, number long, n_words long, words binary",
    )


def _first_occurrences(texts: DataFrame, length: int) -> DataFrame:
    def emit_seeds(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        doc_numbers = batch["number"].to_numpy()
        for start, end in pairwise(run_bounds(doc_numbers // BLOCK_NUMBERS)):
            words, bounds = from_binary(batch["words"][start:end], _WORD)
            seeds = np.zeros(len(words), np.uint64)
            counts = np.maximum(np.diff(bounds) - length + 1, 0)
            for offset in range(length):
                seeds *= _SEED_FACTOR
                seeds[: len(words[offset:])] += words[offset:]
            yield mix64(seeds[concat_ranges(bounds[:-1], counts)]), concat_ranges(
                doc_numbers[start:end] << POSITION_BITS, counts
            )

    n_words = texts.agg(F.sum("n_words")).first()[0] or 0
    return find_repeats(
        texts.select("number", "words"), emit_seeds, n_words, n_passes=2
    )


@stored
def _passages_of(
    chains: DataFrame, texts: DataFrame, passages: PassageConfig
) -> DataFrame:
    """Align the words around each chain and return each passage's global ``start`` and ``end`` positions."""

    def align(chunk: pa.RecordBatch) -> ColumnBatch:
        words, bounds = zip(
            *(from_binary(chunk[name], _WORD) for name in ("text", "source_text"))
        )
        (triples, offsets), edges = from_lists(chunk["matches"]), np.stack(
            [[b[:-1], b[1:]] for b in bounds], axis=1
        )
        matches = triples.reshape(-1, 3).T.astype(np.int64)
        offsets = offsets // 3
        origins = edges[0] - np.maximum(matches[:2, offsets[:-1]] - passages.margin, 0)
        matches[:2] += np.repeat(origins, np.diff(offsets), axis=1)
        rows, *span = similar_spans(words, edges, matches, offsets, passages)
        start, end = (
            span
            - origins[0, rows]
            + (chunk["number"].to_numpy()[rows] << POSITION_BITS)
        )
        return keys_at(chunk, rows) | {
            "start": start,
            "end": end,
            "source_doc": chunk["source_doc"].take(rows),
        }

    def slice_context(side: int) -> Column:
        end = (
            element_at("matches", side - 3)
            + element_at("matches", -1)
            + passages.margin
        )
        return _words_between(
            greatest(col("matches")[side] - passages.margin, lit(0)), end
        )

    chains = store(chains, "chains")
    filtered_texts = _prefilter_texts(
        texts, chains.select(explode(array("number", "source")))
    )
    targets = chains.join(filtered_texts, "number").withColumn("text", slice_context(0))
    sources = filtered_texts.selectExpr(
        "number AS source", "doc AS source_doc", "words"
    )
    counts = chains.groupBy("source").agg(count("*").alias("n"))
    joined = salted_join(
        targets.drop("words", "n_words"), sources, ["source"], ["number"], counts=counts
    )
    text_pairs = joined.withColumn("source_text", slice_context(1)).drop("words")
    return map_texts(text_pairs, align, _PASSAGE_SCHEMA, _ALIGNED_BYTES)


def _seeded_passages(
    repeats: DataFrame, texts: DataFrame, passages: PassageConfig
) -> DataFrame:
    chains = map_blocks(
        [repeats], lambda block: chain_seeds(*block.repeats(), passages), CHAIN_SCHEMA
    )
    return _passages_of(chains, texts, passages)


@stored
def _remaining_seeds(
    repeats: DataFrame, found: DataFrame, passages: PassageConfig, *named: DataFrame
) -> DataFrame:
    """Return ``NAMED`` (position, ID) rows for repeated seeds not fully covered by a passage in ``found``.

    A seed's ID comes from ``named`` if given, and is otherwise the position of its first occurrence.
    When a seed crosses a passage boundary, covered seeds within the margin are also kept so that a window can
    span the boundary. These are flagged by taking the bitwise complement of their ID.
    """
    length = passages.seed_words
    margin = passages.margin

    def filter_seeds(block: Block) -> ColumnBatch:
        (positions, seed_ids), (known_positions, known_ids) = (
            block.repeats(),
            block.pairs(RowKind.NAMED),
        )
        if len(known_positions):
            seed_ids = np.maximum(known_ids, ~known_ids)[
                np.searchsorted(known_positions, positions)
            ]
        spans = block.rows.select(["start", "end"]).drop_null()
        edges = np.column_stack(
            merge_spans(spans["start"].to_numpy(), spans["end"].to_numpy())
        ).ravel()
        starts_inside, ends_inside = (
            np.searchsorted(edges, positions + offset, "right") % 2 == 1
            for offset in (0, length - 1)
        )
        crossings = positions[starts_inside != ends_inside]
        is_covered = starts_inside & ends_inside
        mask = ~is_covered | (
            crossings.searchsorted(positions - margin)
            < crossings.searchsorted(positions + margin)
        )
        return pair_rows(
            RowKind.NAMED,
            positions[mask],
            np.where(is_covered, ~seed_ids, seed_ids)[mask],
        )

    return map_blocks(
        [repeats, found.select("start", "end"), *named], filter_seeds, PAIR_SCHEMA
    )


def _count_seeds(seeds: DataFrame) -> int:
    return (seeds.agg(F.sum(F.length("packed"))).first()[0] or 0) // PAIR_DTYPE.itemsize


def _run_length_keys(
    positions: np.ndarray, seed_ids: np.ndarray, passages: PassageConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of consecutive repeats after and before each seed, and a join key for each count.

    Counts are capped at what fits in a minimum-length passage. Two runs of the same word would otherwise match
    at every offset; these keys align them by their ends or their starts.
    """
    seed_ids = np.maximum(seed_ids, ~seed_ids)
    indices = np.arange(len(positions))
    runs = run_bounds(
        mix64(seed_ids.view(np.uint64)) + (positions - indices).view(np.uint64)
    )
    ends, starts = np.repeat([runs[1:] - 1, runs[:-1]], np.diff(runs), axis=1)
    counts = np.minimum(
        [ends - indices, indices - starts], passages.min_words - passages.seed_words
    )
    return counts, mix64(mix64(seed_ids.view(np.uint64)) + counts.view(np.uint64))


def _latest_occurrences(seeds: DataFrame, passages: PassageConfig) -> DataFrame:
    def emit_seeds(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for positions, seed_ids in (
            Block(batch.slice(row, 1)).pairs(RowKind.NAMED) for row in range(len(batch))
        ):
            _, (forward_keys, _) = _run_length_keys(positions, seed_ids, passages)
            yield forward_keys, positions

    return find_repeats(seeds, emit_seeds, _count_seeds(seeds), nearest=True)


def _iter_candidate_windows(
    block: Block, passages: PassageConfig
) -> Iterator[np.ndarray]:
    """Yield batches of (endpoint key, start, end, window ID) for windows with enough seeds to be a passage.

    The window ID is encoded as a global position and distinguishes windows within a document.
    """
    (positions, seed_ids), length = block.pairs(RowKind.NAMED), passages.seed_words
    ((n_after, n_before), keys), indices = _run_length_keys(
        positions, seed_ids, passages
    ), np.arange(len(positions))
    min_last_pos = positions + (passages.min_words - length)
    max_last_pos = positions + (passages.margin - length)
    min_last_idx = np.maximum(
        positions.searchsorted(min_last_pos),
        indices + passages.least_shared(length) - 1,
    )
    # Windows extend only as far as necessary into a run of repeats or an already matched passage.
    is_free_start = (n_after == 0) & (seed_ids >= 0)
    is_free_end = (n_before == 0) & (seed_ids >= 0)
    counts = np.maximum(
        positions.searchsorted(
            np.where(is_free_start, max_last_pos, min_last_pos), "right"
        )
        - min_last_idx,
        0,
    )
    # Windows inside a long run are identical, so keep only enough to cover it.
    in_long_run = np.pad(n_after == passages.min_words - length, 1)
    counts[
        in_long_run[:-2]
        & in_long_run[1:-1]
        & in_long_run[2:]
        & ((positions & POSITION_MASK) % passages.min_words > 0)
    ] = 0
    offsets = lengths_to_offsets(counts)
    for batch in (
        slice(*edges)
        for edges in pairwise(
            run_bounds(offsets[:-1] // (BLOCK_NUMBERS * NUMBER_WORDS))
        )
    ):
        first = np.repeat(indices[batch], counts[batch])
        last = concat_ranges(min_last_idx[batch], counts[batch])
        window_ids = (
            positions[first] & ~POSITION_MASK
            | np.arange(offsets[batch.start], offsets[batch.stop]) & POSITION_MASK
        )
        mask = ((seed_ids[first] >= 0) | (seed_ids[last] >= 0)) & (
            is_free_end[last] | (positions[last] == min_last_pos[first])
        )
        first, last = first[mask], last[mask]
        endpoint_keys = mix64(keys[0, first] * _SEED_FACTOR + keys[1, last]).view(
            np.int64
        )
        yield np.stack(
            [
                endpoint_keys,
                positions[first],
                positions[last] + length,
                window_ids[mask],
            ]
        )


@stored
def _shared_windows(seeds: DataFrame, passages: PassageConfig) -> DataFrame:
    """Return the ``start`` and ``end`` of each window whose endpoint key (``ends``) also occurs in another document."""

    def emit_windows(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for row in range(len(batch)):
            yield from (
                (windows[0].view(np.uint64), windows[3])
                for windows in _iter_candidate_windows(
                    Block(batch.slice(row, 1)), passages
                )
            )

    def select_shared(block: Block) -> ColumnBatch:
        shared_ids, _ = block.repeats()
        selected = [
            windows[:3, np.isin(windows[3], shared_ids)]
            for windows in _iter_candidate_windows(block, passages)
        ]
        return dict(zip(("ends", "start", "end"), np.hstack(selected)))

    n_lengths = passages.margin - passages.min_words + 1
    repeats = find_repeats(
        seeds, emit_windows, n_lengths * _count_seeds(seeds), nearest=True
    )
    return map_blocks(
        [repeats, seeds], select_shared, "ends long, start long, end long"
    )


def _compute_sketches(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    present = np.zeros((len(starts), _SKETCH_BITS), bool)
    present[
        np.repeat(np.arange(len(starts)), lengths),
        words[concat_ranges(starts, lengths)] % _SKETCH_BITS,
    ] = True
    return np.packbits(present, axis=1).view(np.uint64)


def _match_tiles(
    tiles: pa.RecordBatch, passages: PassageConfig
) -> Iterator[ColumnBatch]:
    """Yield windows that align end to end with an earlier window in the same ``tile``.

    Windows must be sorted by position within each tile.
    """
    words, bounds = from_binary(tiles["words"], _WORD)
    tile, start, end, part, other_part = (
        tiles[name].to_numpy() for name in ("tile", "start", "end", "part", "other")
    )
    prefix_sketches = _compute_sketches(
        words, bounds[:-1], np.full(len(tiles), passages.min_words)
    )
    missing_bits = ~_compute_sketches(words, bounds[:-1], np.diff(bounds))
    max_edits = passages.min_words - passages.least_shared(1)
    tile_runs = run_bounds(tile)
    document_runs = np.union1d(tile_runs, run_bounds(start >> POSITION_BITS))
    cursors, doc_starts = (
        np.repeat(runs[:-1], np.diff(runs)) for runs in (tile_runs, document_runs)
    )

    n_candidates = 1
    while len(pending := np.flatnonzero(cursors < doc_starts)):
        counts = np.minimum(
            (doc_starts - cursors)[pending],
            min(n_candidates, _PAIRS_AT_ONCE // len(pending) + 1),
        )
        pairs = np.stack(
            [np.repeat(pending, counts), concat_ranges(cursors[pending], counts)]
        )
        cursors[pending], n_candidates = cursors[pending] + counts, min(
            4 * n_candidates, _PAIRS_AT_ONCE
        )
        # Words missing from the earlier window give a lower bound on the edit distance.
        may_align = (
            np.bitwise_count(prefix_sketches[pairs[0]] & missing_bits[pairs[1]]).sum(
                axis=1
            )
            <= max_edits
        )
        pairs = pairs[:, may_align & (other_part[pairs[0]] == part[pairs[1]])]
        if pairs.size:
            chained, *chains = chain_ends(
                np.stack([bounds[pairs], bounds[pairs + 1]]), passages
            )
            edges = np.stack([bounds[pairs[:, chained]], bounds[pairs[:, chained] + 1]])
            rows, *span = similar_spans((words, words), edges, *chains, passages)
            full_matches = pairs[
                :, chained[rows[(edges[:, 0, rows] == span).all(axis=0)]]
            ]
            target, source = full_matches[:, run_bounds(full_matches[0])[:-1]]
            cursors[target] = doc_starts[target]
            yield keys_at(tiles, target) | {
                "start": start[target],
                "end": end[target],
                "source_doc": tiles["doc"].take(source),
            }


def _window_passages(
    windows: DataFrame, texts: DataFrame, passages: PassageConfig
) -> DataFrame:
    """Find duplicate passages by comparing windows with the same endpoint key.

    To handle skew, the windows of a hot key are split into parts, and each pair of parts forms one *tile*.
    """

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        return (
            matches
            for tiles in rebatch_by_key(batches, "tile")
            for matches in _match_tiles(tiles, passages)
        )

    hot_keys = store(
        windows.groupBy("ends").agg(count("*").alias("n")).where(col("n") > _PART_ROWS),
        "crowded",
    )
    doc_number = shiftright("start", POSITION_BITS)
    offset = col("start").bitwiseAND(POSITION_MASK)
    n_parts = coalesce(ceil(col("n") / _PART_ROWS), lit(1))
    tiled = (
        salted_join(windows, hot_keys, ["ends"], ["start"], "left", counts=hot_keys)
        .withColumn("number", doc_number)
        .join(_prefilter_texts(texts, windows.select(doc_number)), "number")
        .withColumn("words", _words_between(offset, offset + col("end") - col("start")))
        .withColumn("part", pmod(xxhash64("start"), n_parts))
        .withColumn("other", explode(sequence(lit(0), n_parts - 1)))
        .withColumn(
            "tile", xxhash64("ends", least("part", "other"), greatest("part", "other"))
        )
        .select("tile", *KEY, "start", "end", "part", "other", "words")
    )
    sorted_tiles = tiled.repartition("tile").sortWithinPartitions(
        "tile", "start", "end"
    )
    return map_batches(sorted_tiles, match_partition, _PASSAGE_SCHEMA)


@stored
def _repeated_spans(docs: DataFrame, passages: PassageConfig) -> DataFrame:
    texts = _numbered_words(docs)
    first_matches = _first_occurrences(texts, passages.seed_words)
    found = _seeded_passages(first_matches, texts, passages)

    seeds = _remaining_seeds(first_matches, found, passages)
    latest_matches = _latest_occurrences(seeds, passages)
    found = found.unionByName(_seeded_passages(latest_matches, texts, passages))

    windows = _shared_windows(
        _remaining_seeds(latest_matches, found, passages, seeds), passages
    )
    found = found.unionByName(_window_passages(windows, texts, passages))
    span = array(
        "source_doc",
        *(col(name).bitwiseAND(POSITION_MASK) for name in ("start", "end")),
    )
    return found.groupBy(*KEY).agg(flatten(collect_set(span)).alias("spans"))


def _merge_spans_by_source(spans: list[list[int]]) -> list[list[int]]:
    """Merge overlapping spans per source and drop spans fully covered by earlier sources."""
    merged: list[list[int]] = []
    for source, start, end in sorted(spans):
        if merged and merged[-1][2] == source and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end, source])
    covered = bytearray(max(end for _, end, _ in merged))
    result = []
    for start, end, source in merged:
        if covered.find(0, start, end) >= 0:
            covered[start:end] = b"\1" * (end - start)
            result.append([start, end, source])
    return sorted(result)


def _remove_spans(chunk: pa.RecordBatch) -> ColumnBatch:
    texts, (spans, bounds) = chunk["text"].to_pylist(), from_lists(chunk["spans"])
    words, repeats = Words(texts), [[] for _ in texts]
    for row in np.flatnonzero(np.diff(bounds)).tolist():
        segments, cursor = [], 0
        for start_word, end_word, source in _merge_spans_by_source(
            spans[bounds[row] : bounds[row + 1]].reshape(-1, 3).tolist()
        ):
            start, end = words.span(row, start_word, end_word - 1)
            repeats[row].append((start, end, end_word - start_word, source))
            segments.append(texts[row][cursor:start])
            cursor = max(cursor, end)
        texts[row] = "".join([*segments, texts[row][cursor:]])
    n_removed = np.diff(words.characters.bounds) - 1 - list(map(len, texts))
    return {"repeats": repeats, "kept_text": texts, "n_removed": n_removed}


def remove_fuzzy_repeats(
    docs: DataFrame, passages: PassageConfig = PassageConfig()
) -> DataFrame:
    """Remove from each document the passages it shares with a document that has a smaller ``doc_id``.

    A passage is always deduplicated if it has 50 to 62 words in both documents and starts and ends with four
    matching words (other than one word repeated four times). Longer passages are composed of such spans.
    A passage that reaches the minimum length only by including its edited ends is detected if its source is
    the first or the most recent earlier document to contain seven of its seeds.

    The first occurrence is kept, as are repeats within a document. Rows with the same ID and text are treated
    as one document and get the same result. Other rows that share an ID are ordered by text hash, and rows with
    a null ID sort last. Null and short texts have no passages. Each text must fit in a single task, which needs
    up to 30 times the text's size in memory. Adds these columns:

    - ``repeats``: each passage's ``start`` and ``end`` in code points, its ``n_words`` and its ``source_id``
      (the smallest ID among the detected sources);
    - ``kept_text``: the text with those passages removed;
    - ``n_removed``: the number of code points removed.
    """
    joined = nest_row(docs, *key_columns()).join(
        _repeated_spans(docs, passages).hint("merge"), list(KEY), "left"
    )
    text = valid_utf8_text("row.text")
    has_repeats = isnotnull("spans")
    fields = (
        "repeats array<struct<start: long, end: long, n_words: long, source_id: long>>"
    )
    inputs = when(has_repeats, text).otherwise("").alias("text"), "spans"
    deduplicated = joined.withColumn(
        "cut",
        apply_text_udf(
            _remove_spans, f"{fields}, kept_text string, n_removed long", *inputs
        ),
    )
    output_columns = {
        "repeats": transform(
            "cut.repeats",
            lambda repeat: repeat.withField(
                "source_id", key_to_doc_id(repeat["source_id"])
            ),
        ),
        "kept_text": when(has_repeats, col("cut.kept_text")).otherwise(text),
        "n_removed": col("cut.n_removed"),
    }
    return unnest_row(deduplicated, output_columns)
