"""Interpolated Kneser-Ney character models, one per language, estimated from the full n-gram counts in Spark.

An n-gram is packed into a long as four 16-bit symbols, with the last in the lowest bits. The cost in bits of that
symbol is a sum of *terms*: at each order, one for the context and one for the suffix, each zero if unseen in training.
Frequent terms are broadcast as sorted hash arrays and rare terms are joined, so nothing is pruned.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    log2,
    md5,
    shiftrightunsigned,
    spark_partition_id,
    unhex,
    when,
    zip_with,
)

from tagrhythm.llm.arrays import (
    lengths_to_offsets,
    mix64,
    offsets_to_group_ids,
    to_lists,
)
from tagrhythm.llm.corpus import ColumnBatch, map_texts, apply_text_udf
from tagrhythm.llm.steps import salted_join, store, stored
from tagrhythm.llm.words import Characters, folded

ORDER = 4
# Maximum number of values a task holds in memory: one per language and frequent term.
MAX_BROADCAST_CELLS = 8_000_000

_SYMBOL_BITS = 16
_GAP = ord(" ")
_ALL_GAPS = sum(_GAP << (_SYMBOL_BITS * position) for position in range(ORDER))
# No character uses the surrogate code points, so characters beyond 16 bits are mapped into this range.
_SURROGATES = range(0xD800, 0xE000)
_CHUNK_BYTES = 2**21
_NGRAMS_AT_ONCE = 5 * _CHUNK_BYTES // 4


def _char_to_symbol(character: str) -> int:
    if unicodedata.category(character)[0] not in "LM":
        return _GAP
    code = folded(character)
    return code if code < 2 ** _SYMBOL_BITS else _SURROGATES[code % len(_SURROGATES)]


def _suffix_mask(n: int) -> int:
    return 2 ** (_SYMBOL_BITS * n) - 1


def _padded_symbols(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the letters with a separator after each word, left-padded for the first n-gram, and per-text offsets."""
    characters = Characters(texts)
    symbols = characters.mapped(_char_to_symbol, np.uint16)
    keep_mask = (symbols != _GAP) | np.roll(symbols != _GAP, 1)
    offsets = lengths_to_offsets(
        np.add.reduceat(keep_mask, characters.bounds[:-1], dtype=np.int32)
    )
    return (
        np.concatenate(
            [np.full(ORDER - 1, _GAP), symbols[keep_mask]],
            dtype=">u2",
            casting="unsafe",
        ),
        offsets,
    )


def ngrams(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each symbol, in bounded batches, with the per-text offsets into each batch."""
    padded, offsets = _padded_symbols(texts)
    windows = np.ndarray(offsets[-1], ">u8", padded, strides=padded.itemsize)
    for start in range(0, offsets[-1] + 1, _NGRAMS_AT_ONCE):
        grams = windows[start : start + _NGRAMS_AT_ONCE].astype(np.uint64)
        for suffix_len in range(1, ORDER):
            leading = (
                offsets[:-1][np.diff(offsets) >= suffix_len] + suffix_len - 1 - start
            )
            leading = leading[(leading >= 0) & (leading < len(grams))]
            grams[leading] = grams[leading] & _suffix_mask(
                suffix_len
            ) | _ALL_GAPS & ~_suffix_mask(suffix_len)
        yield grams, (offsets - start).clip(0, len(grams))


def count_ngrams(df: DataFrame) -> DataFrame:
    """Count the occurrences ``n`` of each ``gram`` in ``text``, grouped by all other columns."""
    keys = df.drop("text").schema.toNullable()

    def count_chunk(chunk: pa.RecordBatch) -> ColumnBatch:
        groups = (
            pa.table(chunk)
            .group_by(keys.names, use_threads=False)
            .aggregate([("text", "list")])
        )
        batches = (
            (row, grams)
            for row, texts in enumerate(groups["text_list"])
            for grams, _ in ngrams(texts.as_py())
        )
        rows, partials = zip(
            *(
                (row, np.unique(grams.view(np.int64), return_counts=True))
                for row, grams in batches
            )
        )
        group_ids = np.repeat(rows, [len(grams) for grams, _ in partials])
        counts = dict(zip(("gram", "n"), np.concatenate(partials, axis=1)))
        return {
            name: groups[name].combine_chunks().take(group_ids) for name in keys.names
        } | counts

    partial_counts = map_texts(
        df, count_chunk, f"{keys.toDDL()}, gram long, n long", _CHUNK_BYTES
    )
    return partial_counts.groupBy(*keys.names, "gram").agg(F.sum("n").alias("n"))


def _term_keys(grams: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each ``slot`` with the lookup keys of ``grams``: suffixes for ``order`` and contexts for ``-order``."""
    for order in range(1, ORDER + 1):
        yield order, (suffixes := grams & _suffix_mask(order))
        yield -order, suffixes >> _SYMBOL_BITS


@stored
def _terms(counts: DataFrame) -> DataFrame:
    """Compute each term's ``bits`` and training frequency (``seen``), keyed by ``lang``, ``slot`` and ``key``.

    A context term is the cost of backing off to the next lower order. An n-gram term is the reduction due to its count.
    """
    levels = [
        counts.groupBy("lang", "gram").agg(
            F.sum("n").alias("n"), F.sum("n").alias("seen")
        )
    ]
    for order in range(ORDER - 1, 0, -1):
        # Lower orders use continuation counts: the number of distinct preceding symbols.
        by_suffix = levels[0].groupBy(
            "lang", col("gram").bitwiseAND(_suffix_mask(order)).alias("gram")
        )
        levels.insert(
            0, by_suffix.agg(count("*").alias("n"), F.sum("seen").alias("seen"))
        )
    with_order = (
        level.withColumn("order", lit(order)) for order, level in enumerate(levels, 1)
    )
    grams = store(reduce(DataFrame.unionByName, with_order), "ngrams")

    n1 = count_if(col("n") == 1) + 1
    n2 = count_if(col("n") == 2) + 1
    discounts = grams.groupBy("lang", "order").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    # The alphabet size limits skew: it bounds both the continuations per context and the n-grams per suffix.
    by_context = Window.partitionBy("lang", "order", "context")
    discount = col("discount")
    weights = {
        "own": (col("n") - discount) / F.sum("n").over(by_context),
        "passed": discount * count("*").over(by_context) / F.sum("n").over(by_context),
        "context_seen": when(
            col("gram") == F.min("gram").over(by_context),
            F.sum("seen").over(by_context),
        ),
    }
    with_context = grams.withColumn("context", shiftrightunsigned("gram", _SYMBOL_BITS))
    grams = store(
        with_context.join(broadcast(discounts), ["lang", "order"]).withColumns(weights),
        "shares",
    )

    names = ("lang", "slot", "key", "seen", "bits")
    backoff = col("passed") * col("lower")
    terms = (
        grams.select("lang", -col("order"), "context", "context_seen", -log2("passed"))
        .toDF(*names)
        .dropna()
    )
    level = grams.where("order = 1").withColumn("lower", lit(2.0**-_SYMBOL_BITS))
    for order in range(1, ORDER + 1):
        terms = terms.union(
            level.select(
                "lang", "order", "gram", "seen", -log2(1 + col("own") / backoff)
            )
        )
        if order < ORDER:
            probs = level.select(
                "lang", col("gram").alias("end"), (col("own") + backoff).alias("lower")
            )
            suffix = col("gram").bitwiseAND(_suffix_mask(order))
            level = (
                grams.where(col("order") == order + 1)
                .withColumn("end", suffix)
                .join(probs, ["lang", "end"])
            )
    return terms


@dataclass(frozen=True)
class _HashArray:
    """Lookup table for one slot, sorted by hash, with a column per language. Missing keys map to a final zero row."""

    hashes: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, terms: pa.Table, n_languages: int) -> _HashArray:
        hashes, rows = np.unique(
            mix64(terms["key"].to_numpy().view(np.uint64)), return_inverse=True
        )
        bits = np.zeros((len(hashes) + 1, n_languages), np.float32)
        bits[rows, terms["number"].to_numpy()] = terms["bits"].to_numpy()
        return cls(np.append(hashes, np.uint64(2**64 - 1)), bits)

    def rows_of(self, keys: np.ndarray) -> np.ndarray:
        encoded = pa.array(keys).dictionary_encode()
        positions = np.searchsorted(
            self.hashes, hashes := mix64(encoded.dictionary.to_numpy())
        )
        return np.where(self.hashes[positions] == hashes, positions, -1)[
            encoded.indices.to_numpy()
        ]


def _distinct_ngrams(
    chunk: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for grams, offsets in ngrams(chunk["text"].to_pylist()):
        encoded = pa.array(grams).dictionary_encode()
        yield encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(
            np.intp
        ), offsets


def _missing_terms(
    chunk: pa.RecordBatch, lookups: dict[int, _HashArray]
) -> ColumnBatch:
    """Count the lookup misses for each text ``digest``, ``slot`` and ``key``."""
    missing, names = [], ["row", "slot", "key"]
    for distinct, indices, offsets in _distinct_ngrams(chunk):
        row_ids = offsets_to_group_ids(offsets)
        for slot, keys in _term_keys(distinct):
            positions = np.flatnonzero((lookups[slot].rows_of(keys) < 0)[indices])
            slots = np.full(len(positions), slot, np.int32)
            missing.append(
                pa.table(
                    [
                        row_ids[positions],
                        slots,
                        keys[indices[positions]].view(np.int64),
                    ],
                    names,
                )
            )
    miss_counts = (
        pa.concat_tables(missing)
        .group_by(names, use_threads=False)
        .aggregate([([], "count_all")])
    )
    rows, slots, keys, counts = (
        miss_counts[name].to_numpy() for name in (*names, "count_all")
    )
    return {
        "digest": chunk["digest"].take(rows),
        "slot": slots,
        "key": keys,
        "n_uses": counts,
    }


class LanguageModels:
    """Character models for all ``languages``, backed by a materialized table of terms.

    The most frequent terms are broadcast to the tasks, up to ``max_broadcast_cells``. If any terms remain, an extra
    scan lists those each text may need and a join sums them. The split does not affect the scores.
    """

    def __init__(
        self, counts: DataFrame, max_broadcast_cells: int = MAX_BROADCAST_CELLS
    ):
        """Build the models from ``counts`` (``lang``, ``gram``, ``n``), which may have several rows per n-gram."""
        # Tier each term by its highest frequency in any language, so all languages broadcast the same terms.
        tier = floor(log2(F.max("seen").over(Window.partitionBy("slot", "key"))))
        terms = _terms(counts).withColumn("tier", tier)
        tiers = (
            terms.groupBy("tier")
            .agg(count_distinct("slot", "key"), collect_set("lang"))
            .collect()
        )
        self.languages = sorted({lang for *_, languages in tiers for lang in languages})
        sizes = np.cumsum(
            [
                n_terms * len(self.languages)
                for _, n_terms, _ in sorted(tiers, reverse=True)
            ]
        )
        frequent = [
            tier
            for (tier, *_), size in zip(sorted(tiers, reverse=True), sizes)
            if size <= max_broadcast_cells
        ]

        lang_index = (
            array_position(lit(self.languages).cast("array<string>"), col("lang")) - 1
        )
        columns = (
            "slot",
            "key",
            lang_index.cast("int").alias("number"),
            col("bits").cast("float"),
        )
        self._rare = (
            terms.where(~col("tier").isin(frequent)).select(*columns)
            if len(frequent) < len(tiers)
            else None
        )
        table = terms.where(col("tier").isin(frequent)).select(*columns).toArrow()
        by_slot = {
            slot: table.filter(pc.field("slot") == slot)
            for slot in range(-ORDER, ORDER + 1)
            if slot
        }
        self._arrays = {
            slot: _HashArray.of(slot_terms, len(self.languages))
            for slot, slot_terms in by_slot.items()
        }

    def _resident_sums(self) -> Column:
        lookups = self._arrays
        n_languages = len(self.languages)

        def score_chunk(chunk: pa.RecordBatch) -> ColumnBatch:
            n_symbols = np.zeros(len(chunk))
            sums = np.zeros((len(chunk), n_languages))
            for distinct, indices, offsets in _distinct_ngrams(chunk):
                bits = np.full((len(distinct), n_languages), float(_SYMBOL_BITS))
                non_empty = np.diff(offsets) > 0
                for slot, keys in _term_keys(distinct):
                    bits += lookups[slot].bits[lookups[slot].rows_of(keys)]
                for total, lang_bits in zip(sums.T, bits.T.copy()):
                    total[non_empty] += np.add.reduceat(
                        lang_bits[indices], offsets[:-1][non_empty]
                    )
                n_symbols += np.diff(offsets)
            return {
                "n_symbols": n_symbols,
                "bits": to_lists(sums.ravel(), np.arange(len(chunk) + 1) * n_languages),
            }

        return apply_text_udf(
            score_chunk,
            "n_symbols double, bits array<double>",
            "text",
            chunk_bytes=_CHUNK_BYTES,
        )

    def _rare_sums(self, texts: DataFrame) -> DataFrame:
        """Sum the non-broadcast terms into per-language ``rare_bits`` for each text ``digest``."""
        lookups = self._arrays
        schema = "digest binary, slot int, key long, n_uses long"
        misses = map_texts(
            texts, lambda chunk: _missing_terms(chunk, lookups), schema, _CHUNK_BYTES
        )
        matched = salted_join(
            store(misses.distinct(), "rare-terms"),
            self._rare,
            ["slot", "key"],
            ["digest"],
        )
        bits = col("bits").cast("double") * col("n_uses")
        lang_indices = range(len(self.languages))
        sums = (
            F.sum(when(col("number") == lang_index, bits).otherwise(0.0))
            for lang_index in lang_indices
        )
        return matched.groupBy("digest").agg(array(*sums).alias("rare_bits"))

    def with_bits(self, df: DataFrame) -> DataFrame:
        """Add ``n_symbols``, the length of ``text`` in model symbols, and ``bits``, its total cost per language."""
        bits = col("sums.bits")
        if self._rare is not None:
            df = df.withColumn("digest", unhex(md5("text")))
            rare_sums = self._rare_sums(df.select("digest", "text"))
            df = salted_join(
                df.withColumn("task", spark_partition_id()),
                rare_sums,
                ["digest"],
                ["task"],
                "left",
            )
            bits = coalesce(
                zip_with(bits, "rare_bits", lambda frequent, rare: frequent + rare),
                bits,
            )
        with_sums = df.withColumn("sums", self._resident_sums())
        results = {"n_symbols": col("sums.n_symbols"), "bits": bits}
        return with_sums.withColumns(results).drop(
            "sums", "digest", "task", "rare_bits"
        )
