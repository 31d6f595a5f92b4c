"""Test token counts against encoding each full text directly with the tokenizer library."""

from __future__ import annotations

import os
import tracemalloc
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import AddedToken, pre_tokenizers

from tagrhythm.llm import queries, token_counts
from tagrhythm.llm.token_counts import (
    SafeBoundaries,
    balanced_batches,
    count_tokens,
    load_encoder,
    count_text_tokens,
)
from tests.llm.samples import (
    documents,
    collect_in_input_order,
    make_edge_case_documents,
    generate_text,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
# Synthetic fragments that tokenizers treat specially.
FRAGMENTS = [
    *" \n\t\r,.;。，、'!\x00\x1c\x85\xa0　́▁",
    *"aZé7Σя字ぁ가가İ𝒳",
    *"աकऩি़ाর్నಕกำაሀበ",
    *(
        "  ",
        "'s",
        "'ll",
        "the",
        "e.g",
        "3.14",
        "<|endoftext|>",
        "<|startoftext|>",
        "</s>",
        "<|end",
    ),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5
)


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def loaded(name: str):
    encoder = load_encoder(tokenizer_path(name))
    return encoder, SafeBoundaries.of(encoder)


def reference_token_count(name: str, text: str | None) -> int:
    options = {"add_special_tokens": False} if name.endswith(".json") else {}
    return len(loaded(name)[0].encode(text or "", **options))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_chunked_counts_match_full_text_counts(name, texts):
    counts = count_text_tokens(
        *loaded(name), pa.array(["sliced off", *texts])[1:], batch_bytes=16
    )
    assert counts.tolist() == [reference_token_count(name, text) for text in texts]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_splitting_after_supported_letters_preserves_counts(name):
    alphabets = [
        range(ord(first), ord(last) + 1) for first, last in token_counts._LETTER_RANGES
    ]
    letters = [chr(code) for codes in alphabets if len(codes) < 256 for code in codes]
    separators = " \n,."
    texts = [
        "".join(letter + separator for separator in separators) + letter
        for letter in letters
    ]
    assert " " in loaded(name)[1].separators
    assert count_text_tokens(*loaded(name), pa.array(texts)).tolist() == [
        reference_token_count(name, text) for text in texts
    ]


def test_text_is_split_only_at_tokenizer_boundaries():
    encoder = load_encoder(tokenizer_path("byte_bpe_50k.json"))
    text = "see www.example.org, in New York;\nor not"
    encoder.add_tokens([AddedToken("New York"), AddedToken("www.example")])
    for pre_tokenizer, separators in (
        (pre_tokenizers.ByteLevel(add_prefix_space=True), "\n\t,;。，、"),
        (None, ""),
    ):
        encoder.pre_tokenizer = pre_tokenizer
        boundaries = SafeBoundaries.of(encoder)
        assert boundaries.separators == separators
        assert count_text_tokens(encoder, boundaries, pa.array([text])) == [
            len(encoder.encode(text))
        ]


def test_batches_are_balanced_by_byte_size():
    sizes = np.random.default_rng(0).integers(1, 100, 1_000)
    totals = [sizes[batch].sum() for batch in balanced_batches(sizes, 12_000)]
    assert (
        sum(totals) == sizes.sum()
        and max(totals) - min(totals) < 200
        and max(totals) < 12_100
    )


@pytest.mark.parametrize(
    "line",
    [
        generate_text(1, 2_000) + "\n",
        "漢字仮名の文。" * 500,
        "यह एक घर है " * 300,
        "บ้าน ของ " * 300,
    ],
)
def test_long_text_is_tokenized_in_small_batches(line, monkeypatch):
    original_lengths = token_counts._lengths
    batch_sizes = []
    texts = pa.array([line * 500])
    monkeypatch.setattr(
        token_counts,
        "_lengths",
        lambda *args: batch_sizes.append(len("".join(args[1])))
        or original_lengths(*args),
    )
    tokenizer = loaded(TOKENIZER_FILES[0])
    tracemalloc.start()
    try:
        assert count_text_tokens(*tokenizer, texts, batch_bytes=1_000) == [
            500 * reference_token_count(TOKENIZER_FILES[0], line)
        ]
        assert (
            max(batch_sizes) < 1_100
            and tracemalloc.get_traced_memory()[1] < 10 * texts.nbytes
        )
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_tokens_in_edge_case_rows_without_shuffle(spark, name):
    rows = [
        *make_edge_case_documents(),
        (1, "It's <|endoftext|> here, </s> and there."),
    ]
    counts_df = count_tokens(
        documents(spark, rows).withColumn("n_tokens", lit("replaced")),
        tokenizer_path(name),
    )
    actual = [
        (row["n_bytes"], row["n_tokens"])
        for row in collect_in_input_order(counts_df, rows)
    ]
    assert actual == [
        (len((text or "").encode()), reference_token_count(name, text))
        for _, text in rows
    ]
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_query_matches_reference_on_sample_tables(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    lengths = [
        reference_token_count(TOKENIZER_FILES[0], text) for text in table["text"]
    ]
    expected = {
        (i, len(text.encode()), n, n > 2048)
        for i, text, n in zip(table["doc_id"], table["text"], lengths)
    }
    assert (
        set(map(tuple, queries.token_counts(spark, data_dir).collect())) == expected
        and max(lengths) > 2048
    )


def test_handles_empty_input_and_rejects_unknown_tokenizer_format(spark):
    assert (
        count_tokens(documents(spark, []), tokenizer_path(TOKENIZER_FILES[0])).collect()
        == []
    )
    with pytest.raises(ValueError, match="neither"):
        count_tokens(documents(spark, []), "vocabulary.txt")
