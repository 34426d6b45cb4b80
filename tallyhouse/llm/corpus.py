"""Shared helpers for corpus-wide operators: document keys, temporary tables, and joining results to documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.session import Materializer, temporary_tables

# Composite key that identifies a document and defines its sort order in the corpus. Both columns are non-null.
DOC_KEY = ["doc_order", "text_hash"]
DOC_KEY_SCHEMA = "doc_order bigint, text_hash bigint"
WHITESPACE = " \t\n\v\f\r"

_MAX_INT64 = (1 << 63) - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_with_doc_key(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the ``DOC_KEY`` columns, followed by ``columns``."""
    doc_order = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_INT64))
    return documents.select(
        doc_order.alias("doc_order"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        *columns,
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def join_sparse(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join ``rows`` to a much smaller ``table`` with unique join keys.

    The table grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting ``rows``.
    """
    return skew_aware_join(rows, table.hint("shuffle_hash"), keys, how)


def join_document_text(keyed_df: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``text`` to each row by joining on ``DOC_KEY``. Documents are deduplicated first to prevent fan-out."""
    return keyed_df.join(
        select_with_doc_key(documents, "text").dropDuplicates(DOC_KEY), DOC_KEY
    )


def join_document_results(
    documents: DataFrame,
    results: DataFrame,
    how: str = "left",
    **output_columns: Column,
) -> DataFrame:
    """Join the documents to ``results`` (at most one row per ``DOC_KEY``) and add or replace ``output_columns``.

    The expressions can reference columns of ``results``, which are null for unmatched documents, and the original
    columns as fields of the ``document`` struct. The struct prevents name collisions between the two sides.
    """
    joined = join_sparse(
        select_with_doc_key(documents, F.struct("*").alias("document")),
        results,
        DOC_KEY,
        how,
    )
    columns = {
        name.lower(): F.col("document")[name].alias(name) for name in documents.columns
    }
    return joined.select(
        *(
            columns | {name: expr.alias(name) for name, expr in output_columns.items()}
        ).values()
    )


def refresh_n_chars(documents: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from ``text``, if the documents have that column."""
    if "n_chars" not in documents.columns:
        return documents
    return documents.withColumn("n_chars", F.length("text").cast("bigint"))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would re-evaluate it per element in array functions."""
    return F.transform(F.array(value), body)[0]


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the given zero-based positions. The text is unchanged if ``line_numbers`` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return F.when(
        F.size(line_numbers) > 0, bind_once(F.split(text, "\n"), join_remaining_lines)
    ).otherwise(text)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame to shared storage until the context exits.

    Losing an executor then only requires recomputing part of one step. A step's shuffle files are never read after
    its table is written, so they are cleaned up immediately and a job only needs local disk for its largest step.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with temporary_tables(spark, purpose) as materializer:
            yield materializer
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
