"""Count the tokens in each text without materializing its full sequence of token ids.

Texts are split at *safe boundaries*, which no token can span, so the counts of the parts sum to the count of the
text. A very long text therefore needs no more tokenizer memory than a short one, and duplicate parts are
encoded once. Parts are tokenized in batches of similar byte size, and only their token counts are kept.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tagrhythm.llm.arrays import (
    blocks,
    lengths_to_offsets,
    run_bounds,
    is_utf8_start_byte,
    utf8_bytes,
)
from tagrhythm.llm.corpus import (
    ColumnBatch,
    nest_row,
    apply_text_udf,
    valid_utf8_text,
    unnest_with_fields,
)

Encoder = Tokenizer | SentencePieceProcessor

BATCH_BYTES = 2**16

# A safe boundary lies between one of these characters, which count as letters in every Unicode version and
# normalization form, and a separator. Each tokenizer is probed to find the separators it actually splits on.
_LETTER_RANGES = (
    *(
        "09",
        "AZ",
        "az",
        "ÀÖ",
        "Øö",
        "øÿ",
        "αω",
        "Ая",
        "את",
        "اغ",
        "في",
        "ぁん",
        "ァン",
        "一龥",
        "가힣",
    ),
    # Armenian, Devanagari, Bengali, Telugu, Kannada, Thai, Georgian and Ethiopic.
    *("աֆ", "अह", "কন", "পর", "కన", "ಕನ", "กฮ", "აჰ", "ሀቆ", "በኆ"),
)
_SEPARATORS = " \n\t,.;。，、"
# Larger chunks make deduplicating parts more effective.
_CHUNK_BYTES = 2**24


def load_encoder(tokenizer_file: str) -> Encoder:
    """Load a Hugging Face ``.json`` or SentencePiece ``.model`` tokenizer, with truncation and padding disabled."""
    if tokenizer_file.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_file)
    if not tokenizer_file.endswith(".json"):
        raise ValueError(f"{tokenizer_file} is neither a .json nor a .model file")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _lengths(encoder: Encoder, texts: list[str]) -> list[int]:
    """Return the token counts for one batch. Single-threaded, since Spark assigns the other cores to other tasks."""
    if isinstance(encoder, SentencePieceProcessor):
        return list(map(len, encoder.encode(texts, num_threads=1)))
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return list(map(len, encoder.encode_batch_fast(texts, add_special_tokens=False)))


def _ids(encoder: Encoder, text: str) -> list[int]:
    if isinstance(encoder, SentencePieceProcessor):
        return encoder.encode(text)
    return encoder.encode(text, add_special_tokens=False).ids


def _is_spanned(separator: str, tokens: list[str]) -> bool:
    return any(map(re.compile(rf"[^\W_]{re.escape(separator)}").search, tokens))


def _sentencepiece_separators(model: SentencePieceProcessor) -> str:
    """Return the separators that are in the model's vocabulary and never follow a letter within a piece."""
    pieces = model.id_to_piece(list(range(model.get_piece_size())))

    def is_safe_separator(separator: str) -> bool:
        normalized = (
            model.normalize(f"a{separator}b").partition("a")[2].partition("b")[0]
        )
        in_vocab = normalized and model.unk_id() not in model.encode(f"a{separator}b")
        return (
            bool(in_vocab)
            and model.normalize("a").endswith("a")
            and not _is_spanned(normalized[0], pieces)
        )

    return "".join(filter(is_safe_separator, _SEPARATORS))


def _pretokenizer_separators(tokenizer: Tokenizer) -> str:
    """Return the separators the pre-tokenizer splits on and no added token contains or strips after a letter."""
    added = list(tokenizer.get_added_tokens_decoder().values())
    if tokenizer.pre_tokenizer is None or any(
        t.single_word or (t.rstrip and t.content[-1].isalnum()) for t in added
    ):
        return ""

    def pretokenize(text: str) -> list[str]:
        normalized = (
            text
            if tokenizer.normalizer is None
            else tokenizer.normalizer.normalize_str(text)
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def is_safe_separator(separator: str) -> bool:
        contexts = product("".join(_LETTER_RANGES), ("", "b", "7", " b", separator))
        ends_word = all(
            pretokenize(letter + separator + rest)[:1] == pretokenize(letter)
            for letter, rest in contexts
        )
        return ends_word and not _is_spanned(
            separator, [token.content for token in added]
        )

    return "".join(filter(is_safe_separator, _SEPARATORS))


@dataclass(frozen=True)
class SafeBoundaries:
    """Rules for splitting a text without changing its tokenization.

    Attributes:
        separators: Characters that never share a token with a preceding letter.
        lead: A dummy prefix letter that gives a part left context, for tokenizers that treat the start of a
            text specially. Its own tokens are not counted.
    """

    separators: str
    lead: str

    @classmethod
    def of(cls, encoder: Encoder) -> SafeBoundaries:
        find = (
            _sentencepiece_separators
            if isinstance(encoder, SentencePieceProcessor)
            else _pretokenizer_separators
        )
        separators = find(encoder)
        ids_match = (
            _ids(encoder, f"a{sep}b") == _ids(encoder, "a") + _ids(encoder, f"{sep}b")
            for sep in separators
        )
        return cls(separators, "" if all(ids_match) else "a")

    def mark(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe boundaries over the byte offsets of UTF-8 ``data``, including the end offset."""
        is_letter, is_separator = np.zeros((2, 2**16), bool)
        for first, last in _LETTER_RANGES:
            is_letter[ord(first) : ord(last) + 1] = True
        is_separator[list(map(ord, self.separators))] = True
        is_boundary = np.zeros(len(data) + 1, bool)
        for block in blocks(len(data)):
            # A character split across blocks is skipped, which at worst misses an optional split point.
            codepoints = np.frombuffer(
                data[block].tobytes().decode(errors="ignore").encode("utf-32-le"), "<u4"
            )
            is_safe = is_letter.take(codepoints[:-1], mode="clip") & is_separator.take(
                codepoints[1:], mode="clip"
            )
            is_boundary[block][
                np.flatnonzero(is_utf8_start_byte(data[block]))[1 : len(codepoints)]
            ] = is_safe
        return is_boundary


def balanced_batches(sizes: np.ndarray, batch_bytes: int) -> Iterator[slice]:
    """Slice parts into batches of similar byte size. A batch exceeds ``batch_bytes`` by at most its last part."""
    starts = lengths_to_offsets(sizes)
    n_batches = starts[-1] // batch_bytes + 1
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_bounds(starts[:-1] * n_batches // (starts[-1] + 1)).tolist()
        )
    )


def _count_part_tokens(
    encoder: Encoder, parts: pa.Array, prefix: str, batch_bytes: int
) -> np.ndarray:
    encoded = parts.dictionary_encode()
    distinct = encoded.dictionary
    lengths = np.zeros(len(encoded.dictionary), np.int32)
    for batch in balanced_batches(pc.binary_length(distinct).to_numpy(), batch_bytes):
        lengths[batch] = _lengths(
            encoder,
            [prefix + part for part in distinct[batch].to_numpy(zero_copy_only=False)],
        )
    return (lengths - len(_ids(encoder, prefix)))[encoded.indices.to_numpy()]


def count_text_tokens(
    encoder: Encoder,
    boundaries: SafeBoundaries,
    texts: pa.Array,
    batch_bytes: int = BATCH_BYTES,
) -> np.ndarray:
    """Return the number of tokens in each text."""
    data, text_offsets = utf8_bytes(texts)
    is_boundary = boundaries.mark(data)
    is_boundary[text_offsets] = True
    part_offsets = np.flatnonzero(is_boundary)
    parts = pa.LargeStringArray.from_buffers(
        len(part_offsets) - 1, pa.py_buffer(part_offsets), pa.py_buffer(data)
    )
    first_part_idx = np.searchsorted(part_offsets, text_offsets)
    is_first_part = np.zeros(len(part_offsets), bool)
    is_first_part[first_part_idx] = True
    lengths = np.zeros(len(parts), np.int32)
    for mask, prefix in (
        (is_first_part[:-1], ""),
        (~is_first_part[:-1], boundaries.lead),
    ):
        lengths[mask] = _count_part_tokens(
            encoder, parts.filter(mask), prefix, batch_bytes
        )
    return np.diff(lengths_to_offsets(lengths)[first_part_idx])


def count_tokens(
    docs: DataFrame, tokenizer_file: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, the UTF-8 length and token count of each text, without a shuffle.

    No special tokens are added, and special-token strings within a text get the tokenizer library's default
    handling. Both counts are 0 for null and empty texts, and duplicate rows are preserved. Each text must fit in
    task memory, needing under 15 times its size; a span with no safe boundary is encoded in one piece.

    Args:
        tokenizer_file: Path to a ``.json`` or ``.model`` file, read on the driver.
        batch_bytes: Approximate bytes of text per tokenizer call. Does not affect the result.
    """
    encoder = load_encoder(tokenizer_file)
    # The broadcast size is bounded by the tokenizer file, and each Python worker loads it once for all its tasks.
    boundaries = SafeBoundaries.of(encoder)
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def count_batch(chunk: pa.RecordBatch) -> ColumnBatch:
        n_tokens = count_text_tokens(
            broadcast_encoder.value, boundaries, chunk["text"], batch_bytes
        )
        return {
            "n_bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
            "n_tokens": n_tokens,
        }

    counts = apply_text_udf(
        count_batch, "n_bytes long, n_tokens long", "text", chunk_bytes=_CHUNK_BYTES
    )
    return unnest_with_fields(nest_row(docs, valid_utf8_text().alias("text")), counts)
