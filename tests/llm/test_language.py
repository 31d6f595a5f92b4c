"""Test language identification: agreement with a Kneser-Ney reference, accuracy, and rejection of unknown languages."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col, lit

from tagrhythm.llm.kneser_ney import LanguageModels, count_ngrams
from tagrhythm.llm.language import fit_languages
from tagrhythm.llm.queries import document_languages, read_table
from tests.llm.samples import (
    documents,
    collect_in_input_order,
    make_edge_case_documents,
    generate_text,
)

ALPHABETS = {"soft": "aeioulmnr", "hard": "aktpgrxz", "wide": "漢字仮名文"}


def four_grams(text):
    padded = f"   {text} "
    return [padded[start : start + 4] for start in range(len(padded) - 3)]


def reference_surprisal_bits(training_texts, text):
    counts = {
        4: Counter(
            ngram
            for training_text in training_texts
            for ngram in four_grams(training_text)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def compute_probability(ngram):
        if not ngram:
            return 2**-16
        order_counts = counts[len(ngram)]
        n1, n2 = (list(order_counts.values()).count(n) + 1 for n in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        context_counts = [
            n for other, n in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        lower_order_prob = compute_probability(ngram[1:])
        return (
            (
                max(order_counts[ngram] - discount, 0)
                + discount * len(context_counts) * lower_order_prob
            )
            / sum(context_counts)
            if context_counts
            else lower_order_prob
        )

    return -sum(math.log2(compute_probability(ngram)) for ngram in four_grams(text))


@pytest.mark.parametrize("resident_cells", [10**6, 300])
def test_surprisal_matches_reference_regardless_of_resident_cell_limit(
    spark, resident_cells
):
    training_texts = {
        "one": [generate_text(n, 40, "abcd") for n in range(3)],
        "two": [generate_text(n, 40, "cdeé") for n in range(3)],
    }
    training_table = pa.Table.from_pylist(
        [
            {"lang": lang, "text": text}
            for lang, texts in training_texts.items()
            for text in texts
        ]
    )
    models = LanguageModels(
        count_ngrams(spark.createDataFrame(training_table).coalesce(2)), resident_cells
    )
    eval_table = pa.table(
        {
            "text": [
                *[generate_text(8, 20, "abcd")] * 2,
                "a",
                generate_text(9, 20, "deéz"),
            ]
        }
    )
    for row in models.with_bits(
        spark.createDataFrame(eval_table).coalesce(1)
    ).collect():
        assert row.n_symbols == len(row.text) + 1
        expected = [
            reference_surprisal_bits(training_texts[lang], row.text)
            for lang in models.languages
        ]
        assert row.bits == pytest.approx(expected, rel=1e-5)


def test_query_matches_reference_fitted_on_training_folds(spark, tmp_path):
    alphabets = {"one": "abc", "two": "bcD"}
    langs = [*alphabets] * 12
    texts = [
        f"{generate_text(n, 4, alphabets[lang])}, 7 {generate_text(n + 50, n % 3, 'abcd')}!"
        for n, lang in enumerate(langs)
    ]
    pq.write_table(
        pa.table({"doc_id": range(24), "text": texts, "lang": langs}),
        tmp_path / "documents.parquet",
    )
    normalized_texts = [" ".join(re.findall("[a-z]+", text.lower())) for text in texts]
    training_ids = [n for n in range(24) if zlib.crc32(str(n).encode()) % 3 != 1]
    training_texts = {
        lang: [normalized_texts[n] for n in training_ids if langs[n] == lang]
        for lang in alphabets
    }
    for row, text in zip(
        document_languages(spark, str(tmp_path)).orderBy("doc_id").collect(),
        normalized_texts,
        strict=True,
    ):
        bits, lang = min(
            (reference_surprisal_bits(training_texts[lang], text), lang)
            for lang in alphabets
        )
        assert (row.held_out, row.lang_pred) == (row.doc_id not in training_ids, lang)
        assert row.cross_entropy == pytest.approx(bits / (len(text) + 1), rel=1e-5)


def test_accepts_known_languages_and_rejects_unknown_language(spark):
    training_rows = [
        {"lang": lang, "text": generate_text(n, 40, alphabet)}
        for lang, alphabet in ALPHABETS.items()
        for n in range(400)
    ]
    edge_case_rows = [
        {"lang": None, "text": "qqq www"},
        {"lang": "soft", "text": None},
        {"lang": "mute", "text": "123"},
    ]
    training_df = spark.createDataFrame(
        pa.Table.from_pylist([*training_rows, *training_rows[:5], *edge_case_rows])
    ).coalesce(2)
    identifier = fit_languages(training_df, rejection_rate=0.05)
    texts = [
        generate_text(1_000 + n, 40, alphabet)
        for alphabet in ALPHABETS.values()
        for n in range(20)
    ]
    rows = [
        *enumerate([*texts, generate_text(1, 40, "aeiouwvyqbc")]),
        *make_edge_case_documents(),
    ]
    predictions = collect_in_input_order(
        identifier.identify(documents(spark, rows)), rows
    )
    assert [row["nearest_lang"] for row in predictions[:60]] == [
        lang for lang in ALPHABETS for _ in range(20)
    ]
    assert (
        sum(row["accepted_lang"] == row["nearest_lang"] for row in predictions[:60])
        >= 48
    )
    assert (predictions[60]["nearest_lang"], predictions[60]["accepted_lang"]) == (
        "soft",
        "und",
    )
    for row in predictions:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["nearest_lang"] in ALPHABETS, 0 < row["confidence"] <= 1) == (
            has_letter,
            has_letter,
        )


def test_rejects_unseen_scripts_with_small_training_set_and_breaks_ties_by_name(spark):
    training_rows = [
        {"lang": lang, "text": generate_text(n, 60)}
        for lang in ("second", "first")
        for n in range(30)
    ]
    identifier = fit_languages(
        spark.createDataFrame(pa.Table.from_pylist(training_rows)).coalesce(1)
    )
    rows = [
        *enumerate(
            [
                generate_text(99, 60),
                "Это короткий текст на русском языке.",
                "这是一段用中文写的简短文字。",
            ]
        )
    ]
    known_script_row, *unseen_script_rows = collect_in_input_order(
        identifier.identify(documents(spark, rows)), rows
    )
    assert (known_script_row["accepted_lang"], known_script_row["confidence"]) == (
        "first",
        pytest.approx(0.5),
    )
    assert [
        (row["nearest_lang"], row["accepted_lang"]) for row in unseen_script_rows
    ] == [("first", "und")] * 2
    assert max(row["confidence"] for row in unseen_script_rows) < 0.1


def test_handles_empty_training_set_and_empty_input(spark):
    identifier = fit_languages(documents(spark, []).withColumn("lang", lit("soft")))
    assert identifier.identify(documents(spark, [])).collect() == []
    prediction = identifier.identify(documents(spark, [(1, "some text")])).first()
    assert (
        prediction.nearest_lang,
        prediction.confidence,
        prediction.accepted_lang,
    ) == ("und", 0, "und")


def test_held_out_accuracy_meets_threshold(spark, data_dir):
    held_out_df = document_languages(spark, data_dir).where("held_out")
    joined_df = held_out_df.join(read_table(spark, data_dir, "documents"), "doc_id")
    assert (
        joined_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        >= 0.97
    )
