"""Compression-based language identification.

Each language gets a raw-content zstandard dictionary of lowercased text in that language. A text compresses best with
the dictionary that shares the most substrings with it. Prediction is a single pass without a shuffle.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    to_python_bytes,
    byte_lengths,
    struct_array,
    make_text_udf,
)
from tallyhouse.llm.corpus import workspace
from tallyhouse.operators.frames import top_per_group
from tallyhouse.operators.joins import look_up
from tallyhouse.session import materialize

UNDETERMINED_LANG = "und"

_EXCERPT_BYTES = 512
# With this margin, the probability that too few hashes pass the prefilter is below 1e-25 for any sample size.
_OVERSAMPLE_MARGIN = 100
_COMPRESSION_LEVEL = 5
# Compress block by block, since a long text would soon back-reference itself instead of the dictionary.
_BLOCK_BYTES = 2048
# Incompressible blocks are stored raw and have the same size with every dictionary. Padding ensures they compress.
_BLOCK_PADDING = b" " + bytes(64)
_LETTER_PATTERN = r"\p{L}"


def fit_dictionaries(
    labelled_df: DataFrame,
    dictionary_bytes: int = 128 << 10,
    sample_documents: int = 1000,
    max_languages: int = 512,
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang`` from excerpts of a sample of its distinct texts.

    The sample is the ``sample_documents`` texts with the lowest hashes in each language, so it depends only on the
    texts. Rows with a null language or no letters are ignored. The model is shipped to every task, so more than
    ``max_languages`` labels raise ``ValueError``.
    """
    valid_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    text_hash = F.xxhash64("text")
    num_offsets = F.greatest(F.octet_length("text") - _EXCERPT_BYTES, F.lit(0)) + 1
    excerpt = F.substring(
        F.col("text").cast("binary"),
        F.pmod(text_hash, num_offsets).cast("int") + 1,
        _EXCERPT_BYTES,
    )
    excerpts_df = valid_df.select(
        F.col("lang").cast("string"), text_hash.alias("draw"), excerpt.alias("excerpt")
    )

    sample_df = look_up(
        excerpts_df,
        select_lowest_hashes(excerpts_df, sample_documents),
        ["lang", "draw"],
        "semi",
    ).distinct()
    lang_window = Window.partitionBy("lang").orderBy("draw")
    preceding_bytes = F.sum(F.length("excerpt")).over(lang_window) - F.length("excerpt")
    selected_df = sample_df.withColumn("filled", preceding_bytes).filter(
        F.col("filled") < dictionary_bytes
    )
    sorted_excerpts = F.sort_array(F.collect_list(F.struct("draw", "excerpt")))[
        "excerpt"
    ]
    language_rows = (
        selected_df.groupBy("lang")
        .agg(sorted_excerpts)
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(language_rows) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    return {
        language: _normalize_text(b" ".join(excerpts))[:dictionary_bytes]
        for language, excerpts in language_rows
    }


def select_lowest_hashes(df: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` lowest distinct values of ``draw``, a 64-bit hash, for each ``lang``.

    Hashes are uniformly distributed, so a hash's value closely predicts its rank. Only those with an expected rank up
    to ``2 * sample_size + _OVERSAMPLE_MARGIN`` are ranked, so a language's task gets about that many rows regardless
    of corpus size.
    """
    with workspace(df.sparkSession, "language-draws") as store:
        hashes_df = store(df.select("lang", "draw").distinct())
        with_counts_df = look_up(
            hashes_df,
            store(hashes_df.groupBy("lang").agg(F.count("*").alias("texts"))),
            ["lang"],
            "inner",
        )
        expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("texts")
        candidates_df = with_counts_df.filter(
            expected_rank <= 2 * sample_size + _OVERSAMPLE_MARGIN
        )
        return materialize(
            top_per_group(candidates_df, ["lang"], ["draw"], sample_size).select(
                "lang", "draw"
            ),
            "language-sample",
        )


def identify_language(
    documents: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add language prediction columns, based only on each document's full text.

    - ``closest_lang``: the language with the smallest compressed size. Ties go to the first in ``dictionaries``.
    - ``margin``: the relative size reduction over the runner-up, from 0 to 1. It is 1 if there is no runner-up.
    - ``detected_lang``: the closest language, or ``und`` if the margin is below ``min_margin``.

    A text that is null or has no letters gets ``und`` in both language columns and a margin of 0, as does every text
    if ``dictionaries`` is empty. Rows are classified independently, so ids and duplicates do not affect the result.
    """
    classify_udf = make_text_udf(
        partial(_find_closest_language, dictionaries),
        "struct<language: string, margin: double>",
    )
    prediction = classify_udf(
        F.when(F.col("text").rlike(_LETTER_PATTERN), F.col("text"))
    )
    detected_lang = F.when(
        prediction["margin"] >= min_margin, prediction["language"]
    ).otherwise(UNDETERMINED_LANG)
    return documents.withColumns(
        {
            "closest_lang": prediction["language"],
            "margin": prediction["margin"],
            "detected_lang": detected_lang,
        }
    )


def _find_closest_language(dictionaries: dict[str, bytes], texts: pa.Array) -> pa.Array:
    languages = np.full(len(texts), UNDETERMINED_LANG, object)
    margins = np.zeros(len(texts))
    non_empty = byte_lengths(texts) > 0
    if dictionaries and non_empty.any():
        normalized_texts = list(map(_normalize_text, to_python_bytes(texts)[non_empty]))
        sizes = np.array(
            [
                _compute_compressed_sizes(normalized_texts, dict_content)
                for dict_content in dictionaries.values()
            ]
        )
        languages[non_empty] = np.array(list(dictionaries), object)[
            sizes.argmin(axis=0)
        ]
        sizes.sort(axis=0)
        margins[non_empty] = 1 - sizes[0] / sizes[1] if len(dictionaries) > 1 else 1
    return struct_array(language=languages, margin=margins)


def _normalize_text(text: bytes) -> bytes:
    return b" " + text.decode(errors="ignore").lower().encode()


def _compute_compressed_sizes(texts: list[bytes], dict_content: bytes) -> list[int]:
    dictionary = zstandard.ZstdCompressionDict(
        dict_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
    compress = zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, dict_data=dictionary, write_content_size=False
    ).compress
    return [
        sum(
            len(compress(text[start : start + _BLOCK_BYTES] + _BLOCK_PADDING))
            for start in range(0, len(text), _BLOCK_BYTES)
        )
        for text in texts
    ]
