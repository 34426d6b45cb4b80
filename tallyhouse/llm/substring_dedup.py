"""Passage-level deduplication using de Bruijn graph compaction.

Each k-mer of words is an edge, and each text is a walk through the graph. Rows are only generated for k-mers whose
anchor occurs more than once (see ``anchors``).

1. Count the visits to each edge and record its source: the position of its first occurrence in the corpus.
2. Join the repeated edges to their predecessors to find paths where walks neither merge nor branch. These
   nonbranching paths are contiguous at their source, so each is compacted to its first edge and length in one step.
3. Each visit to a path's first edge yields one span covering the whole path, regardless of length. The words in
   the span are verified against those at the source before they are removed.
"""

from __future__ import annotations

import re
from functools import partial
from hashlib import sha256
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm import batches
from tallyhouse.llm.anchors import compute_anchor_runs, find_repeat_candidates
from tallyhouse.llm.arrays import (
    span_coverage_mask,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    rolling_hashes,
)
from tallyhouse.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_sparse,
    refresh_n_chars,
    join_document_results,
    join_document_text,
    workspace,
)
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.session import Materializer, materialize

_POSITION_COLUMNS = [*DOC_KEY, "start"]
_VISITS_SCHEMA = f"{DOC_KEY_SCHEMA}, start bigint, edge bigint, previous bigint"
_DIGESTS_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, start bigint, end bigint, edge bigint, digest binary"
)
_DEDUP_RESULT_SCHEMA = "struct<text: binary, n_words: bigint, n_removed: bigint>"
_NO_EDGE = 0
_WORD_AND_SPACE_PATTERN = re.compile(rb"\s*\S+\s*")


def remove_repeated_passages(documents: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and must match exactly. Matches never cross document boundaries and are all
    computed on the original input. Each row keeps its columns, with ``text`` deduplicated, and gains ``n_words`` and
    ``n_removed``. Retained words keep their trailing whitespace. A null text has no words and stays null.
    """
    spans = repeated_passages(documents, min_words)
    spans_by_doc = spans.groupBy(DOC_KEY).agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    dedup_result = batches.make_text_udf(_remove_spans, _DEDUP_RESULT_SCHEMA)(
        F.col("document.text"), F.col("spans")
    )
    deduped_text = F.when(
        F.col("document.text").isNotNull(), dedup_result["text"].cast("string")
    )
    count_cols = {name: dedup_result[name] for name in ("n_words", "n_removed")}
    return refresh_n_chars(
        join_document_results(documents, spans_by_doc, text=deduped_text, **count_cols)
    )


def repeated_passages(documents: DataFrame, min_words: int = 20) -> DataFrame:
    """Return the words to remove as half-open spans from ``start`` to ``end``, keyed by ``DOC_KEY``. Spans may overlap.

    ``source`` holds the document key and start offset of the span's first occurrence. Edges are 64-bit hashes, so a
    collision could cause a duplicate to be missed, but verification prevents it from removing non-duplicate words.
    """
    anchor = max(min_words * 3 // 10, 1)
    with workspace(documents.sparkSession, "repeated-passages") as store:
        candidates, exact_duplicates = find_repeat_candidates(
            documents, batches.hashed_words, min_words, anchor, store
        )
        visits = store(
            batches.map_texts(
                candidates,
                partial(_extract_edge_visits, min_words, anchor),
                _VISITS_SCHEMA,
            )
        )
        paths = store(_find_nonbranching_paths(store(_find_repeated_edges(visits))))
        end = F.col("start") + F.col("edges") + (min_words - 1)
        walks = join_sparse(visits, paths, ["edge"], "inner").select(
            *_POSITION_COLUMNS, end.alias("end"), "edge"
        )
        source = F.col("original").withField("start", F.lit(0).cast("bigint"))
        full_doc_spans = exact_duplicates.select(
            *DOC_KEY,
            F.lit(0).alias("start"),
            F.col("length").alias("end"),
            source.alias("source"),
        )
        return materialize(
            _verify_duplicate_walks(walks, documents, store).unionByName(
                full_doc_spans
            ),
            "passages",
        )


def _find_repeated_edges(visits: DataFrame) -> DataFrame:
    """Return the edges visited more than once, with ``previous`` set only if all visits share the same predecessor."""
    edges = visits.groupBy("edge").agg(
        F.count("*").alias("visits"),
        F.min(F.struct(*_POSITION_COLUMNS)).alias("source"),
        F.when(F.min("previous") == F.max("previous"), F.min("previous")).alias(
            "previous"
        ),
    )
    return edges.filter("visits > 1").select("edge", "visits", "previous", "source.*")


def _find_nonbranching_paths(edges: DataFrame) -> DataFrame:
    """Return the first ``edge`` and length (``edges``) of each maximal path that walks only ever traverse in full."""
    predecessors = edges.select(
        F.col("edge").alias("previous"), F.col("visits").alias("previous_visits")
    )
    joined_df = skew_aware_join(edges, predecessors, ["previous"])
    first_edge = F.when(
        ~F.col("visits").eqNullSafe(F.col("previous_visits")), F.col("edge")
    )
    source_window = (
        Window.partitionBy(*DOC_KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    labelled_edges = joined_df.select(
        *DOC_KEY, F.last(first_edge, ignorenulls=True).over(source_window).alias("edge")
    )
    return (
        labelled_edges.groupBy(*DOC_KEY, "edge")
        .agg(F.count("*").alias("edges"))
        .drop(*DOC_KEY)
    )


def _verify_duplicate_walks(
    walks: DataFrame, documents: DataFrame, store: Materializer
) -> DataFrame:
    """Return the walks whose words match those of an earlier walk along the same path."""
    walks_by_doc = store(
        walks.groupBy(DOC_KEY).agg(
            F.collect_list(F.struct("start", "end", "edge")).alias("walks")
        )
    )
    texts = join_document_text(walks_by_doc, documents).select(
        "text", "walks", *DOC_KEY
    )
    digests = store(batches.map_texts(texts, _compute_walk_digests, _DIGESTS_SCHEMA))
    first_occurrences = digests.groupBy("edge", "digest").agg(
        F.min(F.struct(*_POSITION_COLUMNS)).alias("source")
    )
    spans = skew_aware_join(digests, first_occurrences, ["edge", "digest"], "inner")
    return spans.filter(F.struct(*_POSITION_COLUMNS) != F.col("source")).select(
        *_POSITION_COLUMNS, "end", "source"
    )


def _extract_edge_visits(
    window: int,
    anchor: int,
    texts: pa.Array,
    repeated_anchors: pa.Array,
    doc_orders: pa.Array,
    text_hashes: pa.Array,
) -> dict:
    word_hashes, word_counts = batches.hashed_words(texts)
    runs = compute_anchor_runs(word_hashes, word_counts, window, anchor).having(
        repeated_anchors
    )
    edges = rolling_hashes(word_hashes, window).view(np.int64)
    positions = concat_ranges(runs.start, runs.count)
    row_indices = np.repeat(runs.text, runs.count)
    starts = positions - lengths_to_offsets(word_counts)[row_indices]
    return {
        "doc_order": doc_orders.take(row_indices),
        "text_hash": text_hashes.take(row_indices),
        "start": starts,
        "edge": edges[positions],
        "previous": np.where(starts > 0, edges[positions - 1], _NO_EDGE),
    }


def _compute_walk_digests(
    texts: pa.Array, walks: pa.Array, doc_orders: pa.Array, text_hashes: pa.Array
) -> dict:
    row_indices = segment_ids(batches.list_lengths(walks))
    starts, ends, edges = (field.to_numpy() for field in walks.flatten().flatten())
    words = [text.split() for text in batches.to_python_bytes(texts)]
    return {
        "doc_order": doc_orders.take(row_indices),
        "text_hash": text_hashes.take(row_indices),
        "start": starts,
        "end": ends,
        "edge": edges,
        "digest": [
            sha256(b" ".join(words[row][start:end])).digest()
            for row, start, end in zip(row_indices, starts, ends)
        ],
    }


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    _, word_counts = batches.split_words(texts)
    offsets = lengths_to_offsets(word_counts)
    span_counts = batches.list_lengths(spans)
    starts, ends = (
        offsets[segment_ids(span_counts)] + bound.to_numpy()
        for bound in spans.flatten().flatten()
    )
    keep_mask = ~span_coverage_mask(starts, ends, offsets[-1])
    output_texts = batches.to_python_bytes(texts)
    for row in np.flatnonzero(span_counts):
        words = _WORD_AND_SPACE_PATTERN.findall(output_texts[row])
        output_texts[row] = b"".join(
            compress(words, keep_mask[offsets[row] : offsets[row + 1]].tolist())
        )
    return batches.struct_array(
        text=output_texts,
        n_words=word_counts,
        n_removed=word_counts - np.diff(lengths_to_offsets(keep_mask)[offsets]),
    )
