"""Predefined queries that run the corpus operators on a folder of ``documents``, ``pages`` and ``benchmark`` tables.

Where an operator returns full texts or token lists, its query returns their SHA-256, which is enough to compare runs.
Vocabulary files are read from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import byte_bpe, language
from tallyhouse.llm.corpus import WHITESPACE, text_or_empty
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.line_dedup import deduplicate_lines_with_stats
from tallyhouse.llm.main_text import extract_main_text
from tallyhouse.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from tallyhouse.llm.quality import evaluate_quality
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tallyhouse.llm.token_counts import count_tokens

TOKENIZER_FILENAME = "word_bpe_49k.json"
BPE_RANKS_FILENAME = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 2048


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts_df = count_tokens(
        read_table(spark, folder), get_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir)
    )
    n_bytes = F.octet_length(text_or_empty()).cast("bigint")
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    return counts_df.select(
        "doc_id", n_bytes.alias("n_bytes"), "n_tokens", over_limit.alias("over_limit")
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and boilerplate counts, and whether it passes the filter."""
    return evaluate_quality(read_table(spark, folder)).drop("removed_lines")


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching item ids."""
    contamination_df = find_contamination(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )
    return contamination_df.select("doc_id", "contaminated", "item_ids", "min_edits")


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded bytes."""
    vocabulary = byte_bpe.Vocabulary(
        get_tokenizer_path(BPE_RANKS_FILENAME, tokenizer_dir)
    )
    return byte_bpe.encode(read_table(spark, folder), vocabulary, decoded=True).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and flag the first document of each group."""
    return find_near_duplicate_groups(
        read_table(spark, folder), SimilarityConfig(shingle_words=4)
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of 100 or more bytes and return per-document counts and a digest of the remainder."""
    deduped_df = remove_repeated_bytes(read_table(spark, folder))
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted_df = extract_main_text(read_table(spark, folder, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate passages of 20 or more words and return per-document counts and a digest of the remaining words."""
    deduped_df = remove_repeated_passages(read_table(spark, folder))
    normalised_text = F.trim(
        F.regexp_replace(
            text_or_empty(), f"[{WHITESPACE}]{{2,}}|[{WHITESPACE.strip(' ')}]", " "
        )
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on a 75% split, and flag predictions whose margin is too low."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    documents = read_table(spark, folder).withColumn("held_out", held_out)
    predictions_df = language.identify_language(
        documents, language.fit_dictionaries(documents.filter("NOT held_out"))
    )
    rejected = (F.col("detected_lang") == language.UNDETERMINED_LANG).alias("rejected")
    prediction_cols = [
        F.col("closest_lang").alias("lang_pred"),
        F.col("margin").alias("score"),
    ]
    return predictions_df.select("doc_id", "held_out", *prediction_cols, rejected)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that match an earlier line in the corpus exactly or within an edit distance of max(2, 5%)."""
    deduped_df = deduplicate_lines_with_stats(read_table(spark, folder))
    return deduped_df.select(
        "doc_id", "n_lines", "n_exact_lines", "n_near_lines", "text"
    )
