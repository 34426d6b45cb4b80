"""Find candidate repeated spans in a corpus without shuffling one row per position.

A window's anchor is its minimizer: the minimum hash of its shorter, fixed-length substrings. Identical windows have
the same anchor, and adjacent windows usually do too. Each text is therefore split into runs of windows that share an
anchor. A run whose anchor is unique in the corpus contains no repeated window, so the filter has no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyhouse.llm import batches
from tallyhouse.llm.arrays import (
    run_start_mask,
    hash_pairs,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    rolling_hashes,
    rolling_min,
)
from tallyhouse.llm.corpus import (
    DOC_KEY,
    join_sparse,
    select_with_doc_key,
    join_document_text,
)
from tallyhouse.operators.frames import first_per_group
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.session import Materializer

# Hash windows in blocks that fit in the CPU cache, regardless of text length.
_BLOCK_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)
_SUMMARY_SCHEMA = "struct<digest: binary, length: bigint, anchors: array<bigint>>"

SymbolReader = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class AnchorRuns(NamedTuple):
    """Parallel arrays with each run's ``text`` index, ``start`` offset in the flat symbols, window ``count`` and ``anchor``."""

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray

    def having(self, anchor_lists: pa.Array) -> AnchorRuns:
        """Return the runs whose anchor appears in any of ``anchor_lists``."""
        mask = pd.Index(self.anchor).isin(anchor_lists.flatten().to_numpy())
        return AnchorRuns(*(column[mask] for column in self))


def compute_anchor_runs(
    symbols: np.ndarray, lengths: np.ndarray, window: int, anchor: int
) -> AnchorRuns:
    """Group all windows of ``window`` symbols into runs by their minimizer of ``anchor`` symbols.

    A run has at most ``window - anchor + 1`` windows. If two windows are identical, their anchor has at least two runs.
    """
    max_run_length = window - anchor + 1
    text_starts = lengths_to_offsets(lengths)[:-1]
    run_starts = [np.zeros(1, np.int64)]
    run_anchors = [np.zeros(1, np.uint64)]
    for block_start in range(0, len(symbols) - window + 1, _BLOCK_SIZE):
        block = symbols[block_start : block_start + _BLOCK_SIZE + window - 1].astype(
            np.uint64
        )
        hashes = (
            rolling_hashes(block, anchor) if anchor > 1 else hash_pairs(block, block)
        )
        min_positions = (
            rolling_min(
                hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64),
                max_run_length,
            )
            & _POSITION_MASK
        )
        change_points = np.flatnonzero(run_start_mask(min_positions))
        minimizers = hashes[min_positions[change_points]]
        # In periodic text the minimizer keeps changing position but not value. Two runs per text suffice to detect the repeat.
        is_run_start = run_start_mask(minimizers)
        is_run_start[1:] |= is_run_start[:-1].copy()
        is_run_start |= run_start_mask(
            np.searchsorted(text_starts, block_start + change_points)
        )
        run_starts.append(block_start + change_points[is_run_start])
        run_anchors.append(minimizers[is_run_start])
    run_starts = np.concatenate(run_starts)
    run_anchors = np.concatenate(run_anchors)

    text_stops = text_starts + np.maximum(lengths - window + 1, 0)
    boundaries = np.sort(
        np.concatenate([run_starts, text_starts, text_stops]), kind="stable"
    )
    starts = boundaries[:-1]
    text_ids = np.searchsorted(text_starts, boundaries[:-1], "right") - 1
    counts = np.where(starts < text_stops[text_ids], np.diff(boundaries), 0)
    chunks_per_run = -(-counts // max_run_length)
    run_ids = segment_ids(chunks_per_run)
    chunk_offsets = concat_ranges(0, chunks_per_run) * max_run_length
    anchors = run_anchors[np.searchsorted(run_starts, starts, "right") - 1].view(
        np.int64
    )
    return AnchorRuns(
        text_ids[run_ids],
        starts[run_ids] + chunk_offsets,
        np.minimum(counts[run_ids] - chunk_offsets, max_run_length),
        anchors[run_ids],
    )


def find_repeat_candidates(
    documents_df: DataFrame,
    read_symbols: SymbolReader,
    window: int,
    anchor: int,
    materialize: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return repeat candidates and exact duplicates. ``read_symbols`` maps texts to flat symbols and per-text lengths.

    The first DataFrame has the ``text``, repeated ``anchors`` and ``DOC_KEY`` of the first document of each distinct
    text that has a repeated anchor. The second has the later exact duplicates that are at least one window long:
    their ``DOC_KEY``, their ``length``, and the key of the first occurrence as ``original``.
    """
    summary = batches.make_text_udf(
        partial(_summarise, read_symbols, window, anchor), _SUMMARY_SCHEMA
    )(F.col("text"))
    summaries_df = materialize(
        select_with_doc_key(documents_df, summary.alias("summary")).select(
            *DOC_KEY, "summary.*"
        )
    )
    summaries_df = summaries_df.where(F.col("length") >= window)
    originals_df = summaries_df.groupBy("digest").agg(
        F.min(F.struct(*DOC_KEY)).alias("original")
    )
    duplicates_df = skew_aware_join(
        summaries_df.drop("anchors"), originals_df, ["digest"], "inner"
    )
    duplicates_df = (
        duplicates_df.where(F.struct(*DOC_KEY) != F.col("original"))
        .select(*DOC_KEY, "length", "original")
        .distinct()
    )

    deduplicated_df = materialize(
        first_per_group(summaries_df, ["digest"], DOC_KEY).select(*DOC_KEY, "anchors")
    )
    occurrences_df = deduplicated_df.select(
        *DOC_KEY, F.explode("anchors").alias("anchor")
    )
    repeated_anchors_df = materialize(
        occurrences_df.groupBy("anchor").count().where("count > 1").select("anchor")
    )
    candidates = join_sparse(
        occurrences_df, repeated_anchors_df, ["anchor"], "semi"
    ).groupBy(DOC_KEY)
    candidates = materialize(candidates.agg(F.collect_set("anchor").alias("anchors")))
    return (
        join_document_text(candidates, documents_df).select(
            "text", "anchors", *DOC_KEY
        ),
        duplicates_df,
    )


def _summarise(
    read_symbols: SymbolReader, window: int, anchor: int, texts: pa.Array
) -> pa.Array:
    symbols, lengths = read_symbols(texts)
    runs = compute_anchor_runs(symbols, lengths, window, anchor)
    return batches.struct_array(
        digest=list(map(xxh3_128_digest, batches.to_python_bytes(texts))),
        length=lengths,
        anchors=batches.list_array(
            runs.anchor, np.bincount(runs.text, minlength=len(texts))
        ),
    )
