"""Byte-level substring deduplication using suffix arrays.

A single suffix array over the corpus would be too large. Suffixes that start with the same window share its anchor
(see ``anchors``), so each repeated anchor gets its own small suffix array over the surrounding text segments (the
``stretch`` column). The array is built by deep-shallow sorting and makes equal windows adjacent; all but the earliest
are duplicates.

Two optimisations keep the arrays small. Identical segments are deduplicated before sorting. If an anchor still has
too many segments, such as an anchor inside a common line, its segments are split again using longer anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import batches
from tallyhouse.llm.anchors import (
    AnchorRuns,
    compute_anchor_runs,
    find_repeat_candidates,
)
from tallyhouse.llm.arrays import (
    run_start_mask,
    span_coverage_mask,
    slice_by_weight,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
    valid_window_starts,
)
from tallyhouse.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_document_results,
    workspace,
)
from tallyhouse.llm.suffix_sort import sort_suffixes
from tallyhouse.operators.frames import first_per_group, union_by_name
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.session import materialize

_POSITION_COLUMNS = [*DOC_KEY, "start"]
_SEGMENTS_SCHEMA = (
    f"stretch binary, anchor bigint, {DOC_KEY_SCHEMA}, start bigint, end bigint"
)
_SPANS_SCHEMA = f"{DOC_KEY_SCHEMA}, start bigint, end bigint"
_DEDUP_RESULT_SCHEMA = (
    "struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept_bytes: binary>"
)
# Maximum windows per segment at each level. At the last level, each anchor maps to a single distinct segment.
_RUN_LIMITS = (64, 16, 1)
_SUFFIXES_PER_SORT = 100_000


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = 100, max_segments: int = 1024
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Texts are treated as UTF-8. Matches never cross document boundaries and are all computed on the original input.
    Each row keeps its columns and gains ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept_bytes``, which is binary because a span can split a multi-byte character. A null or empty text gets zero
    counts and empty bytes. ``max_segments`` limits the size of each suffix array and does not affect the result.
    """
    spans = find_repeated_byte_spans(documents, min_bytes, max_segments)
    spans_by_doc = spans.groupBy(DOC_KEY).agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    dedup_result = batches.make_text_udf(_remove_spans, _DEDUP_RESULT_SCHEMA)(
        F.col("document.text"), F.col("spans")
    )
    result_cols = {
        name: dedup_result[name]
        for name in ("n_bytes", "n_removed", "n_spans", "kept_bytes")
    }
    return join_document_results(documents, spans_by_doc, **result_cols)


def find_repeated_byte_spans(
    documents: DataFrame, min_bytes: int = 100, max_segments: int = 1024
) -> DataFrame:
    """Return the bytes to remove as half-open spans from ``start`` to ``end``, keyed by ``DOC_KEY``. Spans may overlap."""
    initial_anchor, *longer_anchors = sorted(
        {max(min_bytes - limit + 1, min_bytes // 3, 1) for limit in _RUN_LIMITS}
    )
    with workspace(documents.sparkSession, "repeated-bytes") as store:
        candidates, exact_duplicates = find_repeat_candidates(
            documents, _read_bytes, min_bytes, initial_anchor, store
        )
        span_dfs = [
            exact_duplicates.select(
                *DOC_KEY, F.lit(0).alias("start"), F.col("length").alias("end")
            )
        ]
        segments = batches.map_texts(
            candidates,
            partial(_segment_texts, min_bytes, initial_anchor),
            _SEGMENTS_SCHEMA,
        )
        segment_dfs = []
        for anchor in [*longer_anchors, None]:
            segments = store(segments)
            distinct_segments = store(
                first_per_group(segments, ["anchor", "stretch"], _POSITION_COLUMNS)
            )
            span_dfs.append(
                segments.select(*_POSITION_COLUMNS, "end").join(
                    distinct_segments, _POSITION_COLUMNS, "anti"
                )
            )
            anchor_counts = distinct_segments.groupBy("anchor").count()
            if (
                anchor is None
                or (
                    skewed_anchors := store(
                        anchor_counts.filter(F.col("count") > max_segments)
                    )
                ).isEmpty()
            ):
                segment_dfs.append(distinct_segments)
                break
            segment_dfs.append(
                skew_aware_join(distinct_segments, skewed_anchors, ["anchor"], "anti")
            )
            skewed_segments = skew_aware_join(
                distinct_segments, skewed_anchors, ["anchor"], "semi"
            ).select("stretch", *_POSITION_COLUMNS)
            segments = batches.map_texts(
                skewed_segments,
                partial(_split_segments, min_bytes, anchor),
                _SEGMENTS_SCHEMA,
            )

        sorted_segments = (
            union_by_name(segment_dfs)
            .drop("end")
            .repartition("anchor")
            .sortWithinPartitions("anchor", *_POSITION_COLUMNS)
        )
        span_dfs.append(
            sorted_segments.mapInArrow(
                lambda segment_batches: _iter_repeated_spans(
                    min_bytes, segment_batches
                ),
                _SPANS_SCHEMA,
            )
        )
        return materialize(union_by_name(span_dfs), "byte-spans")


def _read_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return batches.flatten_bytes(texts), batches.byte_lengths(texts)


def _segment_texts(
    window: int,
    anchor: int,
    texts: pa.Array,
    repeated_anchors: pa.Array,
    *key: pa.Array,
) -> dict:
    runs = compute_anchor_runs(*_read_bytes(texts), window, anchor).having(
        repeated_anchors
    )
    return _build_segments(window, texts, runs, *key, np.zeros(len(texts), np.int64))


def _split_segments(
    window: int, anchor: int, segments: pa.Array, *place: pa.Array
) -> dict:
    runs = compute_anchor_runs(*_read_bytes(segments), window, anchor)
    return _build_segments(window, segments, runs, *place[:-1], place[-1].to_numpy())


def _build_segments(
    window: int,
    texts: pa.Array,
    runs: AnchorRuns,
    doc_orders: pa.Array,
    text_hashes: pa.Array,
    base_offsets: np.ndarray,
) -> dict:
    """Return the bytes and position of each run. ``base_offsets`` gives each text's start offset within its document."""
    data, text_lengths = _read_bytes(texts)
    lengths = runs.count + window - 1
    starts = (
        runs.start + (base_offsets - lengths_to_offsets(text_lengths)[:-1])[runs.text]
    )
    chunks = [
        data[concat_ranges(runs.start[sub_batch], lengths[sub_batch])]
        for sub_batch in slice_by_weight(lengths, batches.SUB_BATCH_BYTES)
    ]
    return {
        "stretch": batches.binary_array(np.concatenate([data[:0], *chunks]), lengths),
        "anchor": runs.anchor,
        "doc_order": doc_orders.take(runs.text),
        "text_hash": text_hashes.take(runs.text),
        "start": starts,
        "end": starts + lengths,
    }


def _iter_repeated_spans(
    window: int, segment_batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans from segments sorted by anchor and position, buffering anchors that cross batch boundaries."""
    pending = []
    for batch in segment_batches:
        batch = pa.concat_batches([*pending, batch])
        group_starts = np.flatnonzero(run_start_mask(batch["anchor"].to_numpy()))
        suffix_counts = np.diff(
            lengths_to_offsets(batches.byte_lengths(batch["stretch"]) - window + 1)[
                group_starts
            ]
        )
        for sub_batch in slice_by_weight(suffix_counts, _SUFFIXES_PER_SORT):
            yield _find_repeated_spans(
                window,
                batch[group_starts[sub_batch.start] : group_starts[sub_batch.stop]],
            )
        pending = [batch[group_starts[-1] :]]
    yield from (_find_repeated_spans(window, batch) for batch in pending)


def _find_repeated_spans(window: int, segments: pa.RecordBatch) -> pa.RecordBatch:
    """Return one span per segment with duplicate windows. Windows in a segment overlap, so the span has no gaps."""
    is_group_start = run_start_mask(segments["anchor"].to_numpy())
    segments = segments.filter(~(is_group_start & np.roll(is_group_start, -1)))
    data, lengths = _read_bytes(segments["stretch"])
    anchors = np.repeat(segments["anchor"].to_numpy(), lengths - window + 1)
    suffixes, is_first_occurrence = sort_suffixes(
        data, valid_window_starts(lengths, window), anchors, window
    )

    duplicate_starts = np.sort(suffixes[~is_first_occurrence])
    offsets = lengths_to_offsets(lengths)
    row_indices = np.searchsorted(offsets, duplicate_starts, "right") - 1
    positions = (
        duplicate_starts
        - offsets[row_indices]
        + segments["start"].to_numpy()[row_indices]
    )
    is_first_in_row = run_start_mask(row_indices)
    doc_keys = segments.select(DOC_KEY).take(row_indices[is_first_in_row])
    return doc_keys.append_column(
        "start", pa.array(positions[is_first_in_row])
    ).append_column("end", pa.array(positions[np.roll(is_first_in_row, -1)] + window))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, lengths = _read_bytes(texts)
    text_starts = lengths_to_offsets(lengths)[:-1]
    base_offsets = text_starts[segment_ids(batches.list_lengths(spans))]
    starts, ends = (
        base_offsets + bound.to_numpy() for bound in spans.flatten().flatten()
    )
    is_removed = span_coverage_mask(starts, ends, len(data))
    is_run_start = run_start_mask(is_removed)
    is_run_start[text_starts[lengths > 0]] = True
    n_removed = segment_sums(is_removed, lengths)
    return batches.struct_array(
        n_bytes=lengths,
        n_removed=n_removed,
        n_spans=segment_sums(is_run_start & is_removed, lengths),
        kept_bytes=batches.binary_array(data[~is_removed], lengths - n_removed),
    )
