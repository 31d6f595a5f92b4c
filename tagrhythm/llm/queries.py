"""Predefined queries. Each takes ``(spark, data_dir)`` and applies one operator to full tables in that directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    collect_list,
    concat,
    count,
    crc32,
    get,
    inline,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_sum,
    when,
    zeroifnull,
)

from tagrhythm.llm.chat import (
    TURNS_PER_PART,
    ChatTemplate,
    format_conversations,
    split_longest_conversations,
)
from tagrhythm.llm.corpus import text_or_empty
from tagrhythm.llm.decontamination import find_contamination
from tagrhythm.llm.exact_repeats import PASSAGE_BYTES, remove_exact_repeats
from tagrhythm.llm.fuzzy_repeats import remove_fuzzy_repeats
from tagrhythm.llm.infilling import InfillingConfig, fill_in_middle
from tagrhythm.llm.language import fit_languages
from tagrhythm.llm.minhash import minhash_groups
from tagrhythm.llm.packing import pack_documents
from tagrhythm.llm.quality import fit_quality
from tagrhythm.llm.simhash import simhash_groups
from tagrhythm.llm.steps import salted_join, store
from tagrhythm.llm.token_counts import count_tokens
from tagrhythm.llm.toxicity import fit_toxicity
from tagrhythm.llm.vector_codes import fit_codebooks

# Classification threshold: scores at or above it predict label 1.
MIN_SCORE = 0.3
# Training sequence length in tokens.
MAX_TOKENS = 2048

# DuckDB SQL equivalent of ``infilling_digests``.
INFILLING_DIGESTS_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n,
        [('0x' || substr(sha256('1:' || doc_id), 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
        '<P>' || substr(whole, 1, a) AS p, '<M>' || substr(whole, a + 1, b - a) AS m,
        '<S>' || substr(whole, b + 1) AS s,
        CASE
            WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
            WHEN h[4] % 100 < 20 THEN 'spm'
            ELSE 'psm'
        END AS form
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, a) AS prefix_chars, if(form = 'plain', NULL, b - a) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN p || s || m WHEN 'spm' THEN s || p || m ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(name).alias("label")
    )


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _is_held_out(n_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def _select_predictions(
    scored_df: DataFrame, score: str, held_out: Column
) -> DataFrame:
    predicted = (col(score) >= MIN_SCORE).cast("int")
    output_cols = {"held_out": held_out, "score": col(score), "predicted": predicted}
    return scored_df.select(
        "doc_id", *(column.alias(name) for name, column in output_cols.items())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for a quarter of the documents are held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(4, 2)
    model = fit_toxicity(docs, read_labels(spark, data_dir, "toxic").where(~held_out))
    return _select_predictions(model.score(docs), "toxicity", held_out)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Labels for a fifth of the documents are held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(5, 0)
    model = fit_quality(docs, read_labels(spark, data_dir, "quality").where(~held_out))
    return _select_predictions(model.score(docs), "quality", held_out)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and report whether it is accepted. A third of the documents are held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(3, 1)
    predictions_df = fit_languages(docs.where(~held_out)).identify(docs)
    prediction_cols = [
        col("nearest_lang").alias("lang_pred"),
        col("confidence").alias("score"),
    ]
    return predictions_df.select(
        "doc_id",
        held_out.alias("held_out"),
        *prediction_cols,
        "cross_entropy",
        "accepted_lang",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and report the highest similarity and the match locations."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    max_similarity = zeroifnull(get("leaks", 0)["similarity"])
    return contamination_df.select(
        "doc_id", "contaminated", max_similarity.alias("score"), "leaks"
    )


def exact_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated substrings of at least 400 bytes. Return per-document stats and a digest of the remainder.

    ``n_passages`` and ``n_passage_bytes`` report duplicates at a 250-byte threshold, which covers 50-word passages.
    """
    deduped_df = remove_exact_repeats(
        read_table(spark, data_dir, "documents"),
        also_report={"passages": PASSAGE_BYTES},
    )
    passage_bytes = aggregate(
        "passages",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduped_df.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        size("passages").cast("long").alias("n_passages"),
        passage_bytes.alias("n_passage_bytes"),
    )


def minhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, based on Jaccard similarity."""
    components_df = minhash_groups(read_table(spark, data_dir, "documents"))
    return components_df.select("doc_id", "component_id", "component_size")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    components_df = simhash_groups(read_table(spark, data_dir, "documents"))
    return components_df.select(
        "doc_id", "fingerprint", "component_id", "component_size"
    )


def fuzzy_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that are near-duplicates of text in an earlier document, and report their sources."""
    deduped_df = remove_fuzzy_repeats(read_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id",
        size("repeats").cast("long").alias("n_repeats"),
        "n_removed",
        "repeats",
        "kept_text",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 2,048-token sequences."""
    return pack_documents(
        read_table(spark, data_dir, "documents"),
        default_tokenizer_file(),
        with_ids=False,
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training sequence length."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), default_tokenizer_file()
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > MAX_TOKENS).alias("over_limit"),
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each document for fill-in-the-middle (FIM) training."""
    return fill_in_middle(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split points, with digests of the formatted and restored text."""
    return infilling_examples(spark, data_dir).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(InfillingConfig().restore(col("output"), col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's four-byte code, its quantization error and the total error for its label."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(embeddings_df)
    # Wrap the label in a struct to make the join key null-safe.
    output_cols = (
        "vec_id",
        struct("label").alias("label"),
        lower(F.hex("code")).alias("code"),
        "error",
    )
    codes_df = store(codebooks.encode(embeddings_df).select(*output_cols), "codes")
    total_error = when(count("error") == count("*"), try_sum("error"))
    totals_df = store(
        codes_df.groupBy("label").agg(
            total_error.alias("label_error"), count("*").alias("n")
        ),
        "label-errors",
    )
    joined_df = salted_join(
        codes_df, totals_df.drop("n"), ["label"], ["vec_id"], counts=totals_df
    )
    return joined_df.select(
        "vec_id",
        "code",
        "error",
        "label_error",
        lit(codebooks.digest()).alias("codebooks_sha256"),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with a loss mask, split into parts of up to 1,024 turns."""
    return format_conversations(
        read_table(spark, data_dir, "conversations"), turns_per_part=TURNS_PER_PART
    )


def _round_trip_conversations(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int | None
) -> DataFrame:
    """Format and re-parse each part, returning its turns as ``lines`` and the text under the loss mask as ``loss``."""
    text = col("formatted")
    parsed = struct(
        template.parse(text).alias("turns"),
        array_join(template.masked_texts(text, col("loss_spans")), "").alias("loss"),
    )
    formatted_df = format_conversations(turns, template, turns_per_part=turns_per_part)
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return formatted_df.select("*", inline(array(parsed))).select(
        "conv_id",
        "part",
        array_join(lines, "").alias("lines"),
        "loss",
        size("turns").cast("long").alias("n_turns"),
        (length(text) - len(template.begin)).cast("long").alias("turn_chars"),
        "n_escaped",
    )


def conversation_digests(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format and re-parse conversations, returning counts and digests of the turns and the text under the loss mask.

    The longest conversations are rendered and parsed in parts across tasks. Only the parsed text is
    then aggregated into a single row, because SHA-256 digests of separate parts cannot be merged.
    """
    longest_df, remaining_df = split_longest_conversations(turns, turns_per_part)
    sorted_parts = sort_array(
        collect_list(struct(isnull("part"), "part", "lines", "loss"))
    )
    merged_df = (
        _round_trip_conversations(longest_df, template, turns_per_part)
        .groupBy("conv_id")
        .agg(
            *(
                array_join(sorted_parts[name], "").alias(name)
                for name in ("lines", "loss")
            ),
            *(
                F.sum(name).alias(name)
                for name in ("n_turns", "turn_chars", "n_escaped")
            ),
        )
    )
    return merged_df.unionByName(
        _round_trip_conversations(remaining_df, template, None).drop("part")
    ).select(
        "conv_id",
        "n_turns",
        sha2("lines", 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        (col("turn_chars") + len(template.begin)).alias("formatted_chars"),
        "n_escaped",
    )
