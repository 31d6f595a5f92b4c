"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tagrhythm.llm.arrays import (
    lengths_to_offsets,
    from_lists,
    offsets_to_group_ids,
    to_lists,
)
from tagrhythm.llm.corpus import ColumnBatch, map_texts, valid_utf8_text

# Used to check whether a tokenizer encodes words and trailing punctuation independently of their context.
_PROBE_TEXT = "It's one, two.\n\n  Three  four\tfive. \r\nsix 78 (nine)!? É, é; 十."
_TRAILING_PUNCTUATION = r"([A-Za-zß-öø-ÿ])([!-/:;?]+)$"
# Larger chunks make deduplicating words more effective.
_CHUNK_BYTES = 2**25
_WORDS_PER_CALL = 512
_TEXTS_PER_CALL = 64
# Unicode normalization never composes two of these, so words made of them can be normalized letter by letter.
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))


def _encode_whole(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    ids = []
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        batch = texts.slice(start, _TEXTS_PER_CALL).to_pylist()
        encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ids += [np.array(encoding.ids, np.int32) for encoding in encodings]
    return pa.array(ids, pa.list_(pa.int32()))


def _encode_any_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    ids = [np.zeros(0, np.int32)]
    counts = [np.zeros(0, int)]
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words.slice(start, _WORDS_PER_CALL).to_pylist()
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, np.int32))
        counts.append(
            np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
        )
    return to_lists(np.concatenate(ids), lengths_to_offsets(np.concatenate(counts)))


def _added_tokens(tokenizer: Tokenizer) -> list[str]:
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def _normalised_letter_map(tokenizer: Tokenizer) -> dict[str, str]:
    """Map each Latin letter to its normalized, pre-tokenized form, omitting letters that split a word."""
    if None in (tokenizer.normalizer, tokenizer.pre_tokenizer) or any(
        map(str.isalpha, _added_tokens(tokenizer))
    ):
        return {}
    char_map = {}
    for letter in _LATIN_LETTERS:
        match tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(f"a{letter}a")
        ):
            case [(piece, _)] if len(piece) > 2 and piece[0] == piece[-1] == "a":
                char_map[letter] = piece[1:-1]
    return char_map


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode words, passing those with only Latin letters directly to the tokenizer's model for a 5x speedup."""
    char_map = _normalised_letter_map(tokenizer)
    tokenize = tokenizer.model.tokenize
    is_latin = pc.and_(
        pc.equal(pc.utf8_ltrim(words, "".join(char_map)), ""), pc.not_equal(words, "")
    )
    pieces = (
        " ".join(words.filter(is_latin).to_numpy(zero_copy_only=False))
        .translate(str.maketrans(char_map))
        .split()
    )
    encoded = pa.array(pieces, pa.string()).dictionary_encode()
    ids = []
    offsets = [0]
    for piece in encoded.dictionary.to_numpy(zero_copy_only=False):
        ids += [token.id for token in tokenize(piece)]
        offsets.append(len(ids))
    latin_ids = to_lists(np.array(ids, np.int32), np.array(offsets)).take(
        encoded.indices
    )
    all_ids = pa.concat_arrays(
        [_encode_any_words(tokenizer, words.filter(pc.invert(is_latin))), latin_ids]
    )
    return all_ids.take(pc.subtract(pc.rank(is_latin, tiebreaker="first"), 1))


def _encode_distinct_parts(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Split on whitespace, ``encode`` each distinct part once, and reassemble each text's token ids."""
    parts = pc.ascii_split_whitespace(texts)
    offsets = lengths_to_offsets(parts.value_lengths().to_numpy())
    parts = parts.flatten().dictionary_encode()
    ids = encode(parts.dictionary).take(parts.indices)
    return to_lists(ids.values, ids.offsets.to_numpy()[offsets])


def _encode_by_words(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    def encode(words: pa.Array) -> pa.ListArray:
        separated = pc.replace_substring_regex(words, _TRAILING_PUNCTUATION, r"\1 \2")
        return _encode_distinct_parts(
            separated, lambda parts: _encode_words(tokenizer, parts)
        )

    return _encode_distinct_parts(texts, encode)


def encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    """Encode texts without adding special tokens. Words are deduplicated first if the tokenizer drops whitespace."""
    probe = pa.array([_PROBE_TEXT, *_added_tokens(tokenizer)])
    can_encode_by_words = _encode_by_words(tokenizer, probe).equals(
        _encode_whole(tokenizer, probe)
    )
    return (_encode_by_words if can_encode_by_words else _encode_whole)(
        tokenizer, texts
    )


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, eos_id: int, with_ids: bool
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split into pieces of ``max_tokens``. The last may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length``, ``ids_crc32`` (checksum of the
    ids as little-endian int32) and, if ``with_ids`` is set, ``ids``. The tokenizer file is read on the driver.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def tokenize_batch(chunk: pa.RecordBatch) -> ColumnBatch:
        ids, offsets = from_lists(encode_texts(tokenizer, chunk["text"]))
        ids, offsets = np.insert(
            ids.astype("<i4", copy=False), offsets[1:], eos_id
        ), offsets + np.arange(len(offsets))
        first_piece_idx = lengths_to_offsets(-(-np.diff(offsets) // max_tokens))
        doc_idx = offsets_to_group_ids(first_piece_idx)
        piece_idx = np.arange(len(doc_idx)) - first_piece_idx[doc_idx]
        piece_offsets = np.append(offsets[doc_idx] + piece_idx * max_tokens, len(ids))
        return {
            "doc_id": chunk["doc_id"].take(doc_idx),
            "piece": piece_idx,
            "start": piece_idx * max_tokens,
            "length": np.diff(piece_offsets),
            "ids_crc32": [
                zlib.crc32(piece) for piece in np.split(ids, piece_offsets[1:-1])
            ],
            "ids": to_lists(ids, piece_offsets),
        }

    schema = (
        "doc_id long, piece int, start long, length long, ids_crc32 long"
        + ", ids array<int>" * with_ids
    )
    return map_texts(
        docs.select(docs["doc_id"].cast("long"), valid_utf8_text().alias("text")),
        tokenize_batch,
        schema,
        _CHUNK_BYTES,
    )
