"""Turn raw documents into packed training sequences using five ``tagrhythm.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the
directory containing the ``documents``, ``labels`` and ``benchmark`` tables. All stages but the last preserve their
input columns, regardless of name, and every stage accepts an empty DataFrame. Each stage processes a very long
text in full in a single task, which needs up to about 20 times the text's size in memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from tagrhythm.llm.corpus import unnest_row, nest_row
from tagrhythm.llm.decontamination import drop_contaminated
from tagrhythm.llm.exact_repeats import PASSAGE_BYTES, remove_exact_repeats
from tagrhythm.llm.packing import pack_documents
from tagrhythm.llm.quality import fit_quality
from tagrhythm.llm.queries import (
    MIN_SCORE,
    default_tokenizer_file,
    read_labels,
    read_table,
)
from tagrhythm.llm.simhash import drop_near_duplicates
from tagrhythm.llm.steps import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null, empty and blank texts.

    Very long texts are scored on all lines, the threshold is inclusive, and duplicate rows get the same outcome.
    """
    model = fit_quality(docs, read_labels(spark, sf_dir, "quality"))
    return unnest_row(
        model.score(nest_row(docs, col("text"))).where(col("quality") >= MIN_SCORE), {}
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash cluster; null ids sort last.

    Duplicate rows collapse to one. Null, empty and blank texts form one cluster, and long texts are hashed in full.
    """
    return drop_near_duplicates(docs)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated substring of at least 250 bytes (about 50 words) and recompute ``n_chars``.

    A document is dropped if the removals leave only whitespace, as happens to duplicate rows of that length.
    Documents with nothing removed pass through unchanged, even if their text is null or empty. Duplicates within
    a single very long text are also removed.
    """
    # Blank the nested copy of the text so that only the top-level column carries it.
    row_without_text = col("row").withField("text", lit(""))
    nested_df = nest_row(docs, col("doc_id"), col("text")).withColumn(
        "row", row_without_text
    )
    deduped_df = remove_exact_repeats(nested_df, PASSAGE_BYTES)
    is_unchanged = col("n_removed") == 0
    updates = {"text": when(is_unchanged, col("text")).otherwise(col("kept_text"))}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(is_unchanged, col("row.n_chars")).otherwise(
            length("kept_text")
        )
    return unnest_row(
        deduped_df.where(is_unchanged | col("kept_text").rlike(r"\S")), updates
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, or did before substring deduplication.

    Null and empty texts never match, one match anywhere drops a long text, and duplicate rows are dropped together.
    """
    benchmark_df, originals_df = (
        read_table(spark, sf_dir, name) for name in ("benchmark", "documents")
    )
    return drop_contaminated(docs, benchmark_df, originals=originals_df)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2,048-token sequence.

    Null or empty texts yield only the end token, long texts yield many chunks, and every duplicate row is packed.
    """
    return pack_documents(docs, default_tokenizer_file())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_strings),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written to the checkpoint folder and read by the next stage."""

    @stored
    def run_stage(
        docs: DataFrame, stage: Callable[[SparkSession, DataFrame, str], DataFrame]
    ) -> DataFrame:
        return stage(spark, docs, sf_dir)

    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = run_stage(docs, stage)
    return docs
