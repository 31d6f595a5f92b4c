"""Detect repeated passages by chaining seed matches, aligning the chains and applying length and identity thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from tagrhythm.llm.alignment import anchored_matches
from tagrhythm.llm.arrays import (
    lengths_to_offsets,
    merge_spans,
    mix64,
    offsets_to_group_ids,
    concat_ranges,
    run_bounds,
    to_lists,
)
from tagrhythm.llm.chaining import extract_chains, merge_matches
from tagrhythm.llm.corpus import ColumnBatch
from tagrhythm.llm.occurrences import POSITION_MASK, POSITION_BITS

CHAIN_SCHEMA = "number long, source long, matches array<int>"

# Chain ids are packed above this many position bits, so word positions from different chains don't collide.
_CHAIN_BITS = 32


@dataclass(frozen=True)
class PassageConfig:
    """Matching criteria for repeated passages. Word comparison ignores case and punctuation.

    Attributes:
        min_words: Minimum passage length in words.
        min_identity: Minimum fraction of alignment columns in which the words match.
        gap_cost: Penalty per word between a chain's seeds, where each seed word scores one. A single seed's
            score should cover the gap penalty to the other end of a passage.
    """

    min_words: int = 50
    min_identity: float = 0.8
    gap_cost: float = 0.03

    def least_shared(self, k: int) -> int:
        """Return the minimum number of shared k-mers in a passage. Each edit splits at most one run of matches."""
        lengths = range(self.min_words, self.margin + 1)
        min_matches = [
            next(n for n in range(length + 1) if n / length >= self.min_identity)
            for length in lengths
        ]
        return min(
            n - (k - 1) * (length - n + 1) for n, length in zip(min_matches, lengths)
        )

    @cached_property
    def seed_words(self) -> int:
        """Seed length in words: the longest exact match that every passage is guaranteed to contain."""
        return next(
            k for k in range(1, self.min_words + 1) if self.least_shared(k + 1) < 1
        )

    @property
    def margin(self) -> int:
        """Maximum alignment extension beyond a chain's seeds, equal to the longest window scored for identity."""
        return int(self.min_words / self.min_identity)

    @property
    def max_gap(self) -> int:
        """Maximum gap within a chain: the widest that extensions from both sides can close."""
        return 2 * self.margin


def _chain_groups(
    matches: np.ndarray, group_offsets: np.ndarray, config: PassageConfig
) -> tuple[np.ndarray, ...]:
    """Split each group of ``matches`` into chains. Return the chains' group ids, flattened matches and offsets."""
    triples, group_ids, chains = matches.T.tolist(), [], []
    for group_id, (start, end) in enumerate(pairwise(group_offsets.tolist())):
        chains += extract_chains(
            merge_matches(triples[start:end]), config.gap_cost, config.max_gap
        )
        group_ids += [group_id] * (len(chains) - len(group_ids))
    flat_matches = np.array(
        [value for chain in chains for match in chain for value in match], np.int64
    )
    return (
        np.array(group_ids, np.int64),
        flat_matches.reshape(-1, 3).T,
        lengths_to_offsets(list(map(len, chains))),
    )


def chain_ends(
    span_bounds: np.ndarray, config: PassageConfig
) -> tuple[np.ndarray, ...]:
    """Chain the first and last seed of each span pair. ``span_bounds`` is indexed as ``[start or end, side, pair]``."""
    positions = np.stack(
        [span_bounds[0], span_bounds[1] - config.seed_words], axis=2
    ).reshape(2, -1)
    matches = np.vstack([positions, np.full(positions.shape[1], config.seed_words)])
    return _chain_groups(matches, np.arange(0, positions.shape[1] + 1, 2), config)


def chain_seeds(
    positions: np.ndarray, match_positions: np.ndarray, config: PassageConfig
) -> ColumnBatch:
    """Chain the seeds at ascending ``positions`` where a single earlier document has enough matches for a passage."""
    seed_length = config.seed_words
    earlier_idx = np.flatnonzero(
        match_positions >> POSITION_BITS < positions >> POSITION_BITS
    )
    order = earlier_idx[
        np.argsort(match_positions[earlier_idx] >> POSITION_BITS, kind="stable")
    ]
    query_pos = positions[order]
    source_pos = match_positions[order]
    exceeds_max_gap = np.diff(query_pos, prepend=0) > config.max_gap + seed_length
    group_ids = np.cumsum(
        exceeds_max_gap | (np.diff(source_pos >> POSITION_BITS, prepend=-1) != 0)
    )
    has_enough_seeds = np.bincount(group_ids)[group_ids] >= config.least_shared(
        seed_length
    )
    query_pos = query_pos[has_enough_seeds]
    source_pos = source_pos[has_enough_seeds]
    group_ids = group_ids[has_enough_seeds]

    runs = run_bounds(
        np.cumsum(
            (np.diff(source_pos - query_pos, prepend=0) != 0)
            | (np.abs(np.diff(query_pos, prepend=0)) > seed_length)
        )
    )
    matches = np.stack(
        [
            query_pos[runs[:-1]],
            source_pos[runs[:-1]],
            query_pos[runs[1:] - 1] - query_pos[runs[:-1]] + seed_length,
        ]
    )
    # Periodic text repeats the same match many times. Deduplicate nearby copies, since extending a few covers the rest.
    query_bucket, source_start, match_length = (
        matches // [[config.margin // 2], [1], [1]]
    ).view(np.uint64)
    unique_idx = np.sort(
        np.unique(
            mix64(mix64(query_bucket) + source_start) + match_length, return_index=True
        )[1]
    )
    matches = matches[:, unique_idx]
    group_offsets = run_bounds(group_ids[runs[unique_idx]])
    chain_group_ids, chain_matches, chain_offsets = _chain_groups(
        matches & POSITION_MASK, group_offsets, config
    )
    query_docs, source_docs = (
        matches[:2, group_offsets[chain_group_ids]] >> POSITION_BITS
    )
    return {
        "number": query_docs,
        "source": source_docs,
        "matches": to_lists(
            chain_matches.T.astype(np.int32).ravel(), 3 * chain_offsets
        ),
    }


def _find_aligned_words(
    words: Sequence[np.ndarray],
    span_bounds: np.ndarray,
    matches: np.ndarray,
    chain_offsets: np.ndarray,
    margin: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Align and extend each chain. Return matching query and source positions, with chain ids packed into the former."""
    first_idx = chain_offsets[:-1]
    last_idx = chain_offsets[1:] - 1
    seed_chain_ids = offsets_to_group_ids(chain_offsets)
    inner_idx = np.delete(np.arange(len(seed_chain_ids)), last_idx)
    starts = matches[:2]
    ends = matches[:2] + matches[2]
    segments = (
        (
            first_idx,
            starts[:, first_idx] - 1,
            np.minimum(starts[:, first_idx] - span_bounds[0], margin),
            -1,
            False,
        ),
        (
            inner_idx,
            ends[:, inner_idx],
            starts[:, inner_idx + 1] - ends[:, inner_idx],
            1,
            True,
        ),
        (
            last_idx,
            ends[:, last_idx],
            np.minimum(span_bounds[1] - ends[:, last_idx], margin),
            1,
            False,
        ),
    )
    match_blocks = [np.vstack([seed_chain_ids, matches])]
    for anchor_idx, origins, lengths, step, is_global in segments:
        segment_ids, positions = anchored_matches(
            words, origins, lengths, step, is_global
        )
        match_blocks.append(
            np.vstack(
                [
                    seed_chain_ids[anchor_idx[segment_ids]],
                    positions,
                    np.ones_like(segment_ids),
                ]
            )
        )
    match_blocks = np.hstack(match_blocks)
    chain_ids, query_pos, source_pos, lengths = match_blocks[
        :, np.argsort(match_blocks[0] << _CHAIN_BITS | match_blocks[1])
    ]
    chain_ids = np.repeat(chain_ids << _CHAIN_BITS, lengths)
    query_pos = concat_ranges(query_pos, lengths)
    source_pos = concat_ranges(source_pos, lengths)
    is_match = words[0][query_pos] == words[1][source_pos]
    return (chain_ids | query_pos)[is_match], source_pos[is_match]


def similar_spans(
    words: Sequence[np.ndarray],
    span_bounds: np.ndarray,
    matches: np.ndarray,
    chain_offsets: np.ndarray,
    config: PassageConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Align a batch of chains and return each passage's chain id, start word index and exclusive end word index.

    A passage is a run of words covered by minimum-length alignment windows that meet the identity threshold.

    Args:
        words: Word arrays of the query (later) and source (earlier) texts. All positions index into these.
        span_bounds: Word ranges available to each alignment, indexed as ``[start or end, side, chain]``.
        matches: Query position, source position and length of each seed match, split into chains by ``chain_offsets``.
    """
    query_pos, source_pos = _find_aligned_words(
        words, span_bounds, matches, chain_offsets, config.margin
    )
    alignment_cols = np.cumsum(
        np.maximum(np.diff(query_pos, prepend=0), np.diff(source_pos, prepend=0))
    )
    last_idx = np.searchsorted(query_pos, query_pos + (config.min_words - 1))
    first_idx = np.arange(np.searchsorted(last_idx, len(query_pos)))
    last_idx = last_idx[: len(first_idx)]
    is_similar = (last_idx - first_idx + 1) / (
        alignment_cols[last_idx] - alignment_cols[first_idx] + 1
    ) >= config.min_identity
    starts, ends = merge_spans(
        query_pos[first_idx[is_similar]], query_pos[last_idx[is_similar]] + 1
    )
    return starts >> _CHAIN_BITS, starts % 2**_CHAIN_BITS, ends % 2**_CHAIN_BITS
