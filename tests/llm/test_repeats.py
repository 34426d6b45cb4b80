"""Tests for removing repeated bytes and passages, checked against a brute-force sliding window search."""

from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.anchors import compute_anchor_runs
from tallyhouse.llm.arrays import concat_ranges, valid_window_starts
from tallyhouse.llm.substring_dedup import remove_repeated_passages, repeated_passages
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tallyhouse.llm.suffix_sort import sort_suffixes
from tests.llm import corpora
from tests.support import assert_same_rows

PERIODIC_TEXTS = st.lists(
    st.tuples(st.text("abé", min_size=1, max_size=4), st.integers(1, 30)), max_size=6
).map(lambda parts: "".join(pattern * count for pattern, count in parts).encode())


def expected_removal_masks(rows, tokenize, width):
    """Return each row's ID, its remaining symbols, and a mask of the symbols covered by a repeated window."""
    seen, results = set(), {}
    for doc_id, text in corpora.sorted_distinct_documents(rows):
        symbols = tokenize(text)
        mask = [False] * len(symbols)
        for start in range(len(symbols) - width + 1):
            if (window := symbols[start : start + width]) in seen:
                mask[start : start + width] = [True] * width
            seen.add(window)
        results[doc_id, text] = [
            symbol for symbol, is_removed in zip(symbols, mask) if not is_removed
        ], mask
    return [(row[0], *results[row[:2]]) for row in rows]


def expected_bytes(rows, width):
    return [
        (
            doc_id,
            len(mask),
            sum(mask),
            sum(is_removed for is_removed, _ in groupby(mask)),
            bytes(kept_bytes),
        )
        for doc_id, kept_bytes, mask in expected_removal_masks(
            rows, lambda text: (text or "").encode(), width
        )
    ]


@settings(deadline=None)
@given(PERIODIC_TEXTS, st.integers(1, 70))
def test_deep_shallow_sort_produces_suffix_array(text, depth):
    starts = np.arange(max(len(text) - depth + 1, 0))
    suffixes, is_new = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, starts // 90, depth
    )
    expected = sorted(
        (start // 90, text[start : start + depth], start) for start in starts
    )
    assert suffixes.tolist() == [start for *_, start in expected]
    assert is_new.tolist() == [
        i == 0 or entry[:2] != expected[i - 1][:2] for i, entry in enumerate(expected)
    ]


@settings(deadline=None)
@given(
    st.lists(PERIODIC_TEXTS, min_size=1, max_size=5),
    st.integers(1, 10),
    st.integers(0, 30),
)
@example([b"a", b"aaaa"], 1, 2)
def test_anchor_runs_cover_each_window_once_and_detect_all_repeats(
    texts, anchor_width, extra_width
):
    data = b"".join(texts)
    lengths = np.array(list(map(len, texts)))
    width = anchor_width + extra_width
    runs = compute_anchor_runs(
        np.frombuffer(data, np.uint8), lengths, width, anchor_width
    )
    starts = concat_ranges(runs.start, runs.count).tolist()
    assert starts == valid_window_starts(lengths, width).tolist()
    anchor_counts = Counter(runs.anchor)
    anchor_by_window = {}
    for start, anchor in zip(starts, np.repeat(runs.anchor, runs.count)):
        if (window := data[start : start + width]) in anchor_by_window:
            assert anchor_by_window[window] == anchor and anchor_counts[anchor] > 1
        anchor_by_window[window] = anchor


@pytest.mark.parametrize("min_bytes, max_stretches", [(100, 1024), (100, 2), (12, 50)])
def test_removes_repeated_bytes(spark, min_bytes, max_stretches):
    rows = corpora.generate_mixed_corpus()
    documents = corpora.with_conflicting_columns(corpora.documents(spark, rows))
    result = remove_repeated_bytes(documents, min_bytes, max_stretches).collect()
    corpora.assert_extra_columns_preserved(result)
    actual = [
        (row.doc_id, row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept_bytes))
        for row in result
    ]
    assert_same_rows(actual, expected_bytes(rows, min_bytes))


def test_repeated_bytes_query(spark, sample_tables):
    deduped_rows = expected_bytes(corpora.read_rows(sample_tables), 100)
    expected = [(*row[:-1], sha256(row[-1]).hexdigest()) for row in deduped_rows]
    assert_same_rows(queries.repeated_bytes(spark, sample_tables), expected)


@pytest.mark.parametrize("min_words", [20, 2])
def test_removes_repeated_passages(spark, min_words):
    rows = corpora.generate_mixed_corpus()
    documents = corpora.with_conflicting_columns(corpora.documents(spark, rows))
    result = remove_repeated_passages(documents, min_words).collect()
    corpora.assert_extra_columns_preserved(result)
    expected = expected_removal_masks(
        rows, lambda text: tuple(corpora.split_words(text)), min_words
    )
    assert_same_rows(
        [
            (row.doc_id, row.n_words, row.n_removed, corpora.split_words(row.text))
            for row in result
        ],
        [
            (doc_id, len(mask), sum(mask), kept_words)
            for doc_id, kept_words, mask in expected
        ],
    )
    assert sum(row.text is None for row in result) == sum(
        row[1] is None for row in rows
    )


def test_long_passage_is_merged_into_one_span_with_source(spark):
    passage = corpora.TextGenerator(1).words(500)
    spans = repeated_passages(
        corpora.documents(spark, [f"a b c {passage} d", f"e {passage} f g"])
    )
    assert_same_rows(
        spans.select("doc_order", "start", "end", "source.doc_order", "source.start"),
        [(1, 1, 501, 0, 3)],
    )
