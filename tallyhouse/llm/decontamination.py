"""Detect benchmark items in documents, including reformatted or lightly reworded copies.

Items are indexed with CGK embeddings (see ``cgk``) at several widths, so each is compared with windows close to its
own length. The index is shipped to the executors, so the documents are scanned once without a shuffle. Windows that
share an LSH key with an item are verified with exact edit distance. A lossless prefilter skips embedding windows that
share too few word bigrams and trigrams with the benchmark to match any item.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import batches
from tallyhouse.llm.arrays import lengths_to_offsets, rolling_hashes
from tallyhouse.llm.cgk import WindowIndex, substring_edit_distance
from tallyhouse.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_with_doc_key,
    join_document_results,
)
from tallyhouse.operators.frames import union_by_name
from tallyhouse.session import materialize

# Window widths, in words. Items longer than the largest width are indexed in segments: if the full item is within
# a given edit ratio, so is at least one of its segments.
_WINDOW_WIDTHS = (1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 20, 25, 30, 35, 40, 50, 60)
_NGRAM_SIZES = (2, 3)
_WINDOWS_PER_BATCH = 8192
_ASCII_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\pL\pM\pN]+"
_UNSPACED_SCRIPTS_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


@dataclass(frozen=True)
class ContaminationConfig:
    """Match settings. An item matches if at most ``max_edit_percent`` of its words are replaced, inserted or deleted.

    Case, punctuation and whitespace are ignored, and in scripts without spaces each character is a word. Items shorter
    than ``min_words`` words are skipped because they occur in clean texts by chance. ``recall`` is the probability of
    detecting a copy with the maximum allowed edits. A benchmark larger than ``bytes_per_pass`` is hash-partitioned into
    parts of about that size, with one scan of the documents per partition, which bounds the index size per task.
    """

    max_edit_percent: int = 20
    min_words: int = 5
    recall: float = 0.99
    bytes_per_pass: int = 2 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add a ``contaminated`` flag, the sorted matching ``item_ids``, and the ``min_edits`` across matches to each row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Items are deduplicated, and null is a valid id.
    Null or empty texts are clean, as are all texts if the benchmark is empty. Clean rows have no ids and null edits.
    """
    matches = _matches(documents, benchmark, config).groupBy(DOC_KEY)
    matches = matches.agg(
        F.sort_array(F.collect_set(F.struct("item_id"))).alias("items"),
        F.min("edits").alias("edits"),
    )
    item_ids = F.coalesce("items.item_id", F.array())
    edits = F.col("edits")
    return join_document_results(
        documents,
        matches,
        contaminated=edits.isNotNull(),
        item_ids=item_ids,
        min_edits=edits,
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving the input columns."""
    return join_document_results(
        documents,
        _matches(documents, benchmark, config).select(DOC_KEY).distinct(),
        "anti",
    )


def _matches(
    documents: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    items = benchmark.select("item_id", "text").filter("text IS NOT NULL").distinct()
    total_bytes = items.select(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    num_passes = total_bytes // config.bytes_per_pass + 1
    schema = f"{DOC_KEY_SCHEMA}, item_id {items.schema['item_id'].dataType.simpleString()}, edits int"
    texts = select_with_doc_key(documents, "text").select("text", *DOC_KEY)
    match_dfs = []
    for pass_index in range(num_passes):
        partition = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_passes)) == pass_index
        ).toArrow()
        index = BenchmarkIndex(
            partition.sort_by([("text", "ascending"), ("item_id", "ascending")]), config
        )
        match_dfs.append(
            materialize(
                batches.map_texts(texts, index.matches, schema), "contamination"
            )
        )
    return union_by_name(match_dfs)


class BenchmarkIndex:
    """Index for fuzzy matching an Arrow table of benchmark items against texts."""

    def __init__(self, items: pa.Table, config: ContaminationConfig):
        self._ids = items["item_id"].combine_chunks()
        self._words, self._lengths = _hash_normalized_words(
            items["text"].cast(pa.large_binary()).combine_chunks()
        )
        self._starts, self._allowed = (
            lengths_to_offsets(self._lengths),
            self._lengths * config.max_edit_percent // 100,
        )

        self._gram_shift = np.uint64(64 - (64 * len(self._words) + 1).bit_length())
        ngram_bitmap = np.zeros(1 << 64 - int(self._gram_shift), bool)
        for size in _NGRAM_SIZES:
            ngram_bitmap[rolling_hashes(self._words, size) >> self._gram_shift] = True
        self._grams = np.packbits(ngram_bitmap, bitorder="little")

        segments_by_width = defaultdict(list)
        for item in np.flatnonzero(self._lengths >= max(config.min_words, 1)):
            length = self._lengths[item]
            bounds = np.linspace(
                0, length, -(-length // _WINDOW_WIDTHS[-1]) + 1
            ).astype(np.int64)
            for offset, size in zip(bounds, np.diff(bounds)):
                segments_by_width[
                    max(width for width in _WINDOW_WIDTHS if width <= size)
                ].append((item, offset, size))
        self._indexes = []
        for width, segments in segments_by_width.items():
            segment_items, offsets, sizes = np.array(segments).T
            sequences = self._words[
                (self._starts[segment_items] + offsets)[:, None] + np.arange(width)
            ]
            max_edits = sizes.max() * config.max_edit_percent // 100
            self._indexes.append(
                (
                    WindowIndex(sequences, max_edits, config.recall),
                    segment_items,
                    offsets,
                )
            )

    def matches(
        self, texts: pa.Array, doc_orders: pa.Array, text_hashes: pa.Array
    ) -> dict:
        """Return the document key, item id and minimum edit distance for each matching (text, item) pair."""
        words, counts = _hash_normalized_words(texts)
        bounds, min_edits = lengths_to_offsets(counts), {}
        for item, start, end in self._candidates(words):
            pattern = self._words[self._starts[item] : self._starts[item + 1]].tolist()
            for row in range(
                np.searchsorted(bounds, start, "right") - 1,
                np.searchsorted(bounds, end),
            ):
                if best := min_edits.get((row, item), self._allowed[item] + 1):
                    span = words[max(start, bounds[row]) : min(end, bounds[row + 1])]
                    edits = substring_edit_distance(pattern, span.tolist())
                    if edits < best:
                        min_edits[row, item] = edits
        rows, items = np.array(list(min_edits), np.int64).reshape(-1, 2).T
        match_columns = {
            "item_id": self._ids.take(items),
            "edits": list(min_edits.values()),
        }
        return {
            "doc_order": doc_orders.take(rows),
            "text_hash": text_hashes.take(rows),
        } | match_columns

    def _candidates(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (item, start, end) for spans of ``words`` that may contain an item. Nearby hits share one span."""
        if not self._indexes:
            return
        padded = np.pad(words, (0, _WINDOW_WIDTHS[-1] + max(_NGRAM_SIZES)))
        hit_prefix_sums = {
            size: lengths_to_offsets(self._knows(rolling_hashes(padded, size)))
            for size in _NGRAM_SIZES
        }
        buckets = set()
        for index, segment_items, offsets in self._indexes:
            positions = np.arange(len(words))
            for size, prefix_sums in hit_prefix_sums.items():
                # A single edit changes at most n of a window's n-grams.
                if (num_ngrams := index.width - size + 1) > size * index.edits:
                    has_enough_hits = (
                        prefix_sums[num_ngrams:] - prefix_sums[:-num_ngrams]
                        >= num_ngrams - size * index.edits
                    )
                    positions = positions[has_enough_hits[positions]]
            for batch_start in range(0, len(positions), _WINDOWS_PER_BATCH):
                starts = positions[batch_start : batch_start + _WINDOWS_PER_BATCH]
                window_indices, segment_indices = index.look_up(
                    padded[starts[:, None] + np.arange(index.width)]
                )
                items = segment_items[segment_indices]
                item_starts = starts[window_indices] - offsets[segment_indices]
                buckets.update(
                    zip(items.tolist(), (item_starts // self._lengths[items]).tolist())
                )
        for item, bucket in buckets:
            length = self._lengths[item]
            max_edits = self._allowed[item]
            yield item, max(bucket * length - max_edits, 0), min(
                (bucket + 2) * length + 2 * max_edits, len(words)
            )

    def _knows(self, ngram_hashes: np.ndarray) -> np.ndarray:
        bit_indices = (ngram_hashes >> self._gram_shift).view(np.int64)
        return self._grams[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8) & 1


def _hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the lowercased alphanumeric words, and the word count of each text."""
    strings = pc.utf8_lower(
        pa.array(batches.to_python_strings(texts), pa.large_string())
    )
    strings = pc.replace_substring_regex(strings, _NON_ASCII_PUNCTUATION_PATTERN, " ")
    strings = pc.replace_substring_regex(strings, _UNSPACED_SCRIPTS_PATTERN, r" \0 ")
    normalized_bytes = _ASCII_PUNCTUATION_TO_SPACE[batches.flatten_bytes(strings)]
    return batches.hashed_words(
        batches.binary_array(normalized_bytes, batches.byte_lengths(strings))
    )
