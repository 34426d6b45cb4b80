"""Quality filtering: per-document heuristics and per-host boilerplate removal.

Menus, notices and signatures appear as lines shared by many documents from the same host (``source``). Lines are
normalised and hashed, and only the hashes are shuffled. Counts are partially aggregated before each shuffle, so a
host or line that dominates the corpus does not cause data skew.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyhouse.llm import batches
from tallyhouse.llm.arrays import (
    span_coverage_mask,
    hash_pairs,
    segment_ids,
    segment_sums,
    rolling_hashes,
    valid_window_starts,
)
from tallyhouse.llm.corpus import (
    DOC_KEY,
    WHITESPACE,
    select_with_doc_key,
    refresh_n_chars,
    join_document_results,
    remove_lines,
    workspace,
)
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.session import materialize

REPEAT_WINDOW = 8
SYMBOL_CHARS = b"#*$%&|<>"

_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
_LINES_FIELD = "lines: array<struct<number: int, line_hash: bigint, line_words: int>>"
_METRICS_SCHEMA = (
    f"struct<{''.join(f'{name}: bigint, ' for name in _METRIC_COLUMNS)}{_LINES_FIELD}>"
)
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOL_CHARS))
_IS_WORD_CHAR_START = ~np.isin(
    np.arange(256), [*WHITESPACE.encode(), *range(0x80, 0xC0)]
)
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")
_PUNCTUATION = string.punctuation.encode()


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for removing boilerplate lines and filtering out documents.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent``
    of its words are in 8-grams repeated within the document. A line is boilerplate for a host if it appears in more
    than ``max_line_documents`` of the host's documents and in more than ``max_line_share`` of them. A document is also
    dropped if boilerplate removal leaves fewer than ``min_words`` words or less than ``min_left_percent`` of its words.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_line_documents: int = 4
    max_line_share: float = 0.001
    min_left_percent: int = 30


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, quality metrics and filter flags for each input row.

    - ``n_words``, ``word_chars``: number of words (split on ASCII whitespace) and of code points in those words.
    - ``n_symbols``: number of characters that are in ``SYMBOL_CHARS``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line of the text.
    - ``n_repeat_words``: number of words covered by 8-grams that occur more than once in the text.
    - ``base_failed``, ``kept``: whether the document fails the base rules, and whether it passes all rules.
    - ``n_removed_lines``, ``n_removed_words``, ``removed_lines``: boilerplate counts and zero-based line numbers.

    Boilerplate matching ignores case, spacing, ASCII punctuation and digit values. Exact duplicates of a text count
    as one document, so duplication alone does not turn its lines into boilerplate. A null ``source`` is treated as a
    separate host. A null or empty text gets 0 for every metric and fails the base rules.
    """
    return _apply_quality_rules(documents, rules).drop(*DOC_KEY)


def filter_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their original columns and with boilerplate removed."""
    passed_df = (
        _apply_quality_rules(documents, rules)
        .where("kept")
        .select(*DOC_KEY, "removed_lines")
        .distinct()
    )
    cleaned_text = remove_lines(F.col("document.text"), F.col("removed_lines"))
    return refresh_n_chars(
        join_document_results(documents, passed_df, "inner", text=cleaned_text)
    )


def _apply_quality_rules(documents: DataFrame, rules: QualityRules) -> DataFrame:
    host = F.xxhash64(F.col("source").cast("string")).alias("host")
    metrics = batches.make_text_udf(measure_texts, _METRICS_SCHEMA)(
        F.col("text")
    ).alias("measures")
    with workspace(documents.sparkSession, "quality") as store:
        metrics_df = select_with_doc_key(documents, "doc_id", host, metrics).select(
            *DOC_KEY, "doc_id", "host", "measures.*"
        )
        metrics_df = materialize(metrics_df, "measures")
        lines = metrics_df.select("host", "text_hash", F.inline("lines"))
        boilerplate_lines = skew_aware_join(
            lines,
            store(_find_boilerplate_lines(lines, rules)),
            ["host", "line_hash"],
            "semi",
        ).distinct()
        boilerplate_stats = boilerplate_lines.groupBy("host", "text_hash").agg(
            F.count("*").alias("n_removed_lines"),
            F.sum("line_words").alias("n_removed_words"),
            F.sort_array(F.collect_list("number")).alias("removed_lines"),
        )
        boilerplate_stats = materialize(boilerplate_stats, "boilerplate")

    joined_df = skew_aware_join(
        metrics_df, boilerplate_stats, ["host", "text_hash"]
    ).fillna(0, ["n_removed_lines", "n_removed_words"])
    n_words = F.col("n_words")
    n_remaining = F.col("n_words") - F.col("n_removed_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    too_few_remaining = (n_remaining < rules.min_words) | (
        100 * n_remaining < rules.min_left_percent * n_words
    )
    flag_cols = [
        base_failed.alias("base_failed"),
        (~base_failed & ~too_few_remaining).alias("kept"),
    ]
    removed_lines = F.coalesce("removed_lines", F.array()).alias("removed_lines")
    return joined_df.select(
        *DOC_KEY,
        "doc_id",
        *_METRIC_COLUMNS,
        *flag_cols,
        "n_removed_lines",
        "n_removed_words",
        removed_lines,
    )


def _find_boilerplate_lines(lines: DataFrame, rules: QualityRules) -> DataFrame:
    host_doc_counts = lines.groupBy("host").agg(
        F.countDistinct("text_hash").alias("host_documents")
    )
    line_doc_counts = lines.groupBy("host", "line_hash").agg(
        F.countDistinct("text_hash").alias("documents")
    )
    frequent_lines = skew_aware_join(
        line_doc_counts.where(F.col("documents") > rules.max_line_documents),
        host_doc_counts,
        ["host"],
        "inner",
    )
    exceeds_max_share = F.col("documents") > rules.max_line_share * F.col(
        "host_documents"
    )
    return frequent_lines.where(exceeds_max_share).select("host", "line_hash")


def measure_texts(texts: pa.Array) -> pa.Array:
    """Compute each text's quality metrics, plus the line number, hash and word count of each non-blank line."""
    data = batches.flatten_bytes(texts)
    lengths = batches.byte_lengths(texts)
    word_hashes, word_counts = batches.hashed_words(texts)
    window_starts = valid_window_starts(word_counts, REPEAT_WINDOW)
    window_hashes = hash_pairs(
        segment_ids(word_counts)[window_starts].astype(np.uint64),
        rolling_hashes(word_hashes, REPEAT_WINDOW)[window_starts],
    )
    repeat_starts = window_starts[pd.Index(window_hashes).duplicated(keep=False)]

    line_records = []
    line_counts = []
    distinct_counts = []
    for text in batches.to_python_bytes(texts):
        lines = {
            line_number: line
            for line_number, line in enumerate(text.split(b"\n"))
            if line.strip()
        }
        line_records += [
            (line_number, _hash_line(line), len(line.split()))
            for line_number, line in lines.items()
        ]
        line_counts.append(len(lines))
        distinct_counts.append(len(set(lines.values())))
    line_numbers, line_hashes, line_word_counts = (
        np.array(line_records, np.uint64).reshape(-1, 3).view(np.int64).T
    )
    return batches.struct_array(
        n_words=word_counts,
        word_chars=segment_sums(_IS_WORD_CHAR_START[data], lengths),
        n_symbols=segment_sums(_IS_SYMBOL[data], lengths),
        n_dup_lines=np.subtract(line_counts, distinct_counts),
        n_repeat_words=segment_sums(
            span_coverage_mask(
                repeat_starts, repeat_starts + REPEAT_WINDOW, len(word_hashes)
            ),
            word_counts,
        ),
        lines=batches.list_array(
            batches.struct_array(
                number=line_numbers, line_hash=line_hashes, line_words=line_word_counts
            ),
            line_counts,
        ),
    )


def _hash_line(line: bytes) -> int:
    normalised = (
        line.decode(errors="replace")
        .lower()
        .encode()
        .translate(_DIGITS_TO_ZERO, _PUNCTUATION)
    )
    return xxh3_64_intdigest(b" ".join(normalised.split()))
