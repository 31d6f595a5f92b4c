"""Find training documents that contain a benchmark's test items, verbatim or edited.

Rare word trigrams from the items serve as *seeds*. These include skip-grams that skip one word in either or both gaps,
so that some seeds survive evenly spaced edits. The corpus scan emits only passages that contain a seed. These are
joined to the items on the seed, and each candidate pair is scored with Smith-Waterman alignment.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    dense_rank,
    explode,
    log2,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from tagrhythm.llm.alignment import MATCH, smith_waterman
from tagrhythm.llm.arrays import mix64, offsets_to_group_ids, run_bounds, to_lists
from tagrhythm.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    ColumnBatch,
    count_cells,
    unnest_row,
    nest_row,
    key_columns,
    select_keyed_texts,
    keys_at,
    map_batches,
    map_texts,
    text_chunks,
    valid_utf8_text,
)
from tagrhythm.llm.steps import salted_join, store, stored
from tagrhythm.llm.words import Words
from tagrhythm.operators.pruning import build_key_prefilter

# Number of hash buckets for word counts.
_WORD_CELLS = 2**18
# The Bloom filter has one 64-bit cell per seed, up to 32 MB. More seeds only raise the false positive rate.
_BLOOM_SIZE = 2**22
_BLOOM_NUM_HASHES = 5

# Offsets of a seed's words relative to its first word. A one- or two-word item is used whole as its seed.
_SEED_PATTERNS = ((0, 1, 2), (0, 1, 3), (0, 2, 3), (0, 2, 4))
_SHORT_SEED_PATTERNS = {1: (0,), 2: (0, 1)}
_SEED_WORDS = 3
_SEED_FACTOR = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a passage to a benchmark item. Word comparison ignores case and punctuation.

    Attributes:
        rare_bits: Minimum surprisal of a seed, based on corpus word frequencies and how many items share it.
        min_seeds: An item with too few rare seeds falls back to this many of its rarest. Items of up to three
            words have no fallback: unless rare, they are indistinguishable from chance and match nothing.
        min_similarity: Minimum alignment score, as a fraction of the item's self-alignment score. A value of 0.5
            allows a third of the words to be substituted.
        min_bits: Minimum total surprisal of the words that a non-verbatim match shares with the item. This
            excludes common phrases, which can make up half of a short item.
        min_words: An alignment that scores as high as this many matching words is a match for any item.
    """

    rare_bits: float = 28.0
    min_seeds: int = 3
    min_similarity: float = 0.5
    min_bits: float = 64.0
    min_words: int = 13

    @property
    def seed_spacing(self) -> int:
        """Winnowing window size, in trigrams, that puts two non-overlapping seeds in any run of ``min_words`` words."""
        return max(self.min_words // 2 - _SEED_WORDS + 1, 1)


@dataclass(frozen=True)
class _BloomFilter:
    """A Bloom filter of the seeds."""

    cells: np.ndarray

    @staticmethod
    def _probe(hashes: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
        return ((hashes >> 32) * n_cells >> 32).view(np.int64), (
            1 << (hashes & 63)
        ).view(np.int64)

    @classmethod
    def of(cls, seeds: DataFrame, n_seeds: int) -> _BloomFilter:
        n_cells = min(n_seeds + 1, _BLOOM_SIZE)

        def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            for batch in batches:
                hashes = batch["seed"].to_numpy().view(np.uint64)
                for _ in range(_BLOOM_NUM_HASHES):
                    yield dict(zip(("cell", "bits"), cls._probe(hashes, n_cells)))
                    hashes = mix64(hashes)

        probes = map_batches(
            seeds.select("seed"), generate_probes, "cell long, bits long"
        )
        cell_masks = probes.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
        cells = np.zeros(n_cells, np.int64)
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(cells)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of all seeds in ``hashes``, plus a small number of false positives."""
        indices = np.arange(len(hashes))
        for _ in range(_BLOOM_NUM_HASHES):
            cells, bits = self._probe(hashes, len(self.cells))
            is_set = self.cells[cells] & bits != 0
            indices = indices[is_set]
            hashes = mix64(hashes[is_set])
        return indices


def _word_cells(words: Words) -> np.ndarray:
    return (words.hashes & (_WORD_CELLS - 1)).view(np.int64)


def _skipgram_hashes(words: Words, pattern: tuple[int, ...]) -> np.ndarray:
    """Hash the skip-gram with offsets ``pattern`` at each word position. The hash doesn't depend on the gaps."""
    hashes = np.zeros_like(words.hashes)
    for offset in pattern:
        hashes *= _SEED_FACTOR
        hashes[: len(words.hashes[offset:])] += words.hashes[offset:]
    return hashes


@stored
def _rare_seeds(
    items: DataFrame, counts: np.ndarray, matching: MatchConfig
) -> DataFrame:
    """Select each item's rare seeds, plus each window's rarest contiguous trigram if it has at least ``min_words``."""
    # Use add-one smoothing, since a word missing from a small corpus may be very rare.
    word_bits = np.log2((counts.sum() + _WORD_CELLS) / (counts + 1), dtype=np.float32)

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for chunk in (chunk for batch in batches for chunk in text_chunks(batch)):
            words = Words(chunk["text"].to_pylist())
            bits, sizes = word_bits[_word_cells(words)], np.diff(words.bounds)
            for pattern_id, pattern in enumerate(
                [*_SEED_PATTERNS, *_SHORT_SEED_PATTERNS.values()]
            ):
                starts, offsets = words.windows(pattern[-1] + 1)
                is_eligible = np.minimum(
                    sizes[item_rows := offsets_to_group_ids(offsets)], _SEED_WORDS
                ) == len(pattern)
                starts, item_rows = starts[is_eligible], item_rows[is_eligible]
                yield {
                    "item": chunk["item"].take(item_rows),
                    "n_words": sizes[item_rows],
                    "shape": np.full(len(item_rows), pattern_id),
                    "position": starts - words.bounds[item_rows],
                    "seed": _skipgram_hashes(words, pattern)[starts].view(np.int64),
                    "bits": sum(bits[starts + offset] for offset in pattern),
                }

    ddl = "item long, n_words long, shape long, position long, seed long, bits float"
    ngrams = store(map_batches(items, extract_ngrams, ddl), "grams")
    items_per_seed = ngrams.groupBy("seed").agg(count_distinct("item").alias("n"))
    joined = salted_join(
        ngrams, items_per_seed, ["seed"], ["item"], counts=items_per_seed
    )
    rarity = col("bits") - log2("n")
    n_words = col("n_words")
    ranked = joined.withColumn(
        "place",
        dense_rank().over(Window.partitionBy("item").orderBy(rarity.desc(), "seed")),
    )

    window = Window.partitionBy("item", "shape").orderBy("position")
    lookahead = matching.seed_spacing - 1
    is_long_enough = (n_words >= col("position") + lookahead + _SEED_WORDS) & (
        n_words >= matching.min_words
    )
    starts_window = (col("shape") == 0) & is_long_enough
    ranked = ranked.withColumn(
        "best_ahead",
        when(starts_window, F.min("place").over(window.rowsBetween(0, lookahead))),
    )
    ranked = ranked.withColumn(
        "leads",
        F.max("best_ahead").over(window.rowsBetween(-lookahead, 0)) == col("place"),
    )
    is_rarest = (col("place") <= matching.min_seeds) & (n_words > _SEED_WORDS)
    selected = ranked.where((rarity >= matching.rare_bits) | is_rarest | col("leads"))
    return selected.select("seed", "item", "n_words").distinct()


def _find_candidate_passages(
    texts: DataFrame,
    bloom: _BloomFilter,
    patterns: Iterable[tuple[int, ...]],
    reach: int,
) -> DataFrame:
    """Extract one passage per block of ``reach`` words with seed hits, with ``reach`` words of context on each side."""

    def extract_passages(chunk: pa.RecordBatch) -> ColumnBatch:
        texts = chunk["text"].to_pylist()
        words, candidates = Words(texts), []
        for hashes in (_skipgram_hashes(words, pattern) for pattern in patterns):
            candidates.append(
                [indices := bloom.passing(hashes), hashes[indices].view(np.int64)]
            )
        hits, seeds = (candidates := np.hstack(candidates))[
            :, np.argsort(candidates[0])
        ]
        rows = np.searchsorted(words.bounds, hits, "right") - 1
        positions = hits - words.bounds[rows]
        runs = run_bounds(rows << 32 | positions // reach)
        spans = []
        for first, stop in pairwise(runs):
            last_word = min(
                positions[stop - 1] + reach,
                words.bounds[rows[first] + 1] - words.bounds[rows[first]] - 1,
            )
            spans.append(
                (
                    rows[first],
                    *words.span(
                        rows[first], max(positions[first] - reach, 0), last_word
                    ),
                )
            )
        return keys_at(chunk, rows[runs[:-1]]) | {
            "origin": [start for _, start, _ in spans],
            "text": [texts[row][start:end] for row, start, end in spans],
            "seeds": to_lists(seeds, runs),
        }

    passages = map_texts(
        texts,
        extract_passages,
        f"{KEY_SCHEMA}, origin long, text string, seeds array<long>",
    )
    return store(
        passages.withColumn("passage", monotonically_increasing_id()), "passages"
    )


def _align(chunk: pa.RecordBatch, word_bits: np.ndarray) -> ColumnBatch:
    passages = Words(chunk["text"].to_pylist())
    items = Words(chunk["item_text"].to_pylist())
    scores, spans, bits = [], [], []
    pairs = zip(
        np.split(items.hashes, items.bounds[1:-1]),
        np.split(passages.hashes, passages.bounds[1:-1]),
    )
    for row, (item, passage) in enumerate(pairs):
        score, first, stop = smith_waterman(item, passage)
        scores.append(score)
        spans.append(passages.span(row, first, stop - 1))
        bits.append(
            sum(
                float(word_bits[word % _WORD_CELLS])
                for word in set(item) & set(passage[first:stop])
            )
        )
    starts, ends = np.array(spans).T + chunk["origin"].to_numpy()
    metrics = {
        "score": scores,
        "similarity": scores / (MATCH * np.diff(items.bounds)),
        "bits": bits,
    }
    return (
        {name: chunk[name] for name in (*KEY, "item", "item_id")}
        | metrics
        | {"start": starts, "end": ends}
    )


@stored
def _leaks(texts: DataFrame, benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    deduped = benchmark.groupBy(valid_utf8_text().alias("text")).agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    items = store(deduped.withColumn("item", monotonically_increasing_id()), "items")
    word_counts = count_cells(
        texts, lambda chunk_texts: _word_cells(Words(chunk_texts)), _WORD_CELLS
    )
    seeds = _rare_seeds(items, word_counts, matching)
    sizes = collect_set(when(col("n_words") < _SEED_WORDS, col("n_words")))
    n_seeds, max_words, short_sizes = seeds.agg(
        count("*"), F.max("n_words"), sizes
    ).first()
    patterns = [*_SEED_PATTERNS, *map(_SHORT_SEED_PATTERNS.get, short_sizes)]
    passages = _find_candidate_passages(
        texts, _BloomFilter.of(seeds, n_seeds), patterns, reach=2 * (max_words or 1)
    )

    hits = passages.select("passage", explode(array_distinct("seeds")).alias("seed"))
    pairs = store(
        salted_join(hits, seeds, ["seed"], ["passage"])
        .select("passage", "item")
        .distinct(),
        "pairs",
    )
    counts = pairs.groupBy("item").agg(count("*").alias("n"))
    item_texts = items.withColumnRenamed("text", "item_text")
    joined = salted_join(
        pairs.join(passages.drop("seeds"), "passage"),
        item_texts,
        ["item"],
        ["passage"],
        counts=counts,
    )
    # When scoring matches, use minimal smoothing so that a word is only as rare as the corpus shows it to be.
    word_bits = np.log2((word_counts.sum() + 1) / (word_counts + 1), dtype=np.float32)
    ddl = f"{KEY_SCHEMA}, item long, item_id long, score long, similarity double, bits double, start long, end long"
    is_significant = (col("similarity") == 1) | (col("bits") >= matching.min_bits)
    is_long = col("score") >= MATCH * matching.min_words
    is_match = is_long | (
        is_significant & (col("similarity") >= matching.min_similarity)
    )
    matches = map_texts(joined, lambda chunk: _align(chunk, word_bits), ddl).where(
        is_match
    )

    leak = struct("similarity", "item_id", "start", "end")
    sort_key = struct("score", -col("start"), -col("end"))
    best_matches = matches.groupBy(*KEY, "item").agg(
        max_by(leak, sort_key).alias("leak")
    )
    sorted_leaks = sort_array(collect_list(struct(-col("leak.similarity"), "leak")))[
        "leak"
    ]
    return best_matches.groupBy(*KEY).agg(sorted_leaks.alias("leaks"))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag and ``leaks``, the ``benchmark`` items (``item_id``, ``text``) in each document.

    Each leak has the ``similarity``, ``item_id``, and ``start`` and ``end`` code point offsets of the best match,
    with ties broken by earliest position. Leaks are sorted by descending similarity, then ascending id. Items with
    identical text are deduplicated to the minimum id. Null or empty items match nothing, and null or empty documents
    are never flagged. Each text must fit in one task, which needs about 20 times the text's size in memory.
    """
    joined = nest_row(docs, *key_columns()).join(
        _leaks(select_keyed_texts(docs), benchmark, matching), list(KEY), "left"
    )
    return unnest_row(
        joined,
        {"contaminated": col("leaks").isNotNull(), "leaks": coalesce("leaks", array())},
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    originals: DataFrame | None = None,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, leaving the columns unchanged.

    Args:
        originals: The documents before upstream steps edited them. Removing an item's text leaves its answers behind,
            so an edited document is also dropped if an original with the same ``doc_id`` contains an item.
    """
    texts = select_keyed_texts(docs)
    if originals is None:
        contaminated = _leaks(texts, benchmark, matching)
    else:
        original_texts = select_keyed_texts(originals)
        edited = store(
            texts.select(*KEY)
            .distinct()
            .join(original_texts.select(*KEY).distinct(), list(KEY), "anti"),
            "edited",
        )
        edited_filter = build_key_prefilter(edited, "doc", edited.count())
        leaks = _leaks(
            texts.unionByName(original_texts.where(edited_filter)), benchmark, matching
        ).select(*KEY)
        contaminated = leaks.unionByName(
            edited.join(leaks.select("doc").distinct(), "doc")
        )
    return unnest_row(
        nest_row(docs, *key_columns()).join(contaminated, list(KEY), "left_anti"), {}
    )
