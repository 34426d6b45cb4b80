"""Tests for HyperMinHash and near-duplicate grouping, checked against an all-pairs comparison."""

from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm import hyperminhash
from tallyhouse.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm import corpora
from tests.support import assert_same_rows


def expected_groups(rows, shingle_words):
    documents = corpora.sorted_distinct_documents(rows)
    shingle_sets = []
    for _, text in documents:
        words = tuple(word.lower() for word in corpora.split_words(text))
        shingle_sets.append(
            {
                words[i : i + shingle_words]
                for i in range(max(len(words) - shingle_words, 0) + 1)
            }
            - {()}
        )
    labels = list(range(len(shingle_sets)))
    for a, b in combinations(range(len(shingle_sets)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and 100 * n_shared >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    results = {
        document: (len(shingles), documents[label][0])
        for document, shingles, label in zip(documents, shingle_sets, labels)
    }
    return [(row[0], *results[row[:2]], results[row[:2]][1] == row[0]) for row in rows]


def random_sketches(n_shared, n_unique, n_pairs):
    random_integers = np.random.default_rng(0).integers
    hashes = [
        random_integers(1 << 64, size=n_shared + 2 * n_unique, dtype=np.uint64)
        for _ in range(n_pairs)
    ]
    return hyperminhash.sketch([row[n_unique:] for row in hashes]), hyperminhash.sketch(
        [row[:-n_unique] for row in hashes]
    )


@pytest.mark.parametrize("own", [1, 10, 300])
def test_pairs_at_threshold_share_lsh_band_and_pass_jaccard_filter(own):
    left, right = random_sketches(8 * own, own, 1000)
    estimates, filled_registers = hyperminhash.estimate_jaccard(
        left, right, 9 * own, 9 * own
    )
    assert estimates.mean() == pytest.approx(0.8, abs=0.005)
    assert hyperminhash.may_reach_threshold(estimates, filled_registers, 0.8).all()
    band_width = hyperminhash.choose_band_width(0.8)
    assert (
        (
            hyperminhash.compute_band_hashes(left, band_width)
            == hyperminhash.compute_band_hashes(right, band_width)
        )
        .any(axis=1)
        .all()
    )


def test_expected_collisions_matches_observed_mean():
    left, right = random_sketches(0, 600, 6000)
    collisions = (
        ((left == right) & (left != hyperminhash.EMPTY_REGISTER)).sum(axis=1).mean()
    )
    assert collisions == pytest.approx(
        hyperminhash.expected_collisions(600, 600), rel=0.2
    )


def test_groups_near_duplicates_in_mixed_corpus(spark):
    # A Jaccard similarity of 4/5 is exactly at the threshold, and 3/4 is below it.
    edge_cases = [
        "p q r s t u v",
        "p q r s t u v w",
        "h i j k l m",
        "h i j k l m n",
        "One two",
        "one\ttwo",
        "two one",
    ]
    rows = corpora.generate_mixed_corpus() + [
        (5000 + i, text, None, None) for i, text in enumerate(edge_cases)
    ]
    groups = find_near_duplicate_groups(
        corpora.with_conflicting_columns(corpora.documents(spark, rows)),
        SimilarityConfig(4),
    )
    assert_same_rows(groups, expected_groups(rows, 4))


def test_finds_matches_across_blocks_of_large_candidate_group(spark):
    generator = corpora.TextGenerator(2)
    template = generator.words(150)
    chain = [generator.words(150)]
    near_misses = [f"{template} {generator.words(28)}" for _ in range(40)]
    for _ in range(25):
        chain.append(generator.reworded(chain[-1], 2))
    texts = (
        near_misses
        + [f"{text} {generator.words(40)}" for text in near_misses[:15]]
        + chain
    )
    generator.random.shuffle(texts)
    groups = find_near_duplicate_groups(
        corpora.documents(spark, texts), SimilarityConfig(block_documents=5)
    )
    assert_same_rows(groups, expected_groups(list(enumerate(texts)), 5))


def test_keeps_one_row_per_group(spark):
    rows = corpora.generate_mixed_corpus()
    deduped_rows = drop_near_duplicates(
        corpora.with_conflicting_columns(corpora.documents(spark, rows))
    ).collect()
    corpora.assert_extra_columns_preserved(deduped_rows)
    expected = {row for row, group in zip(rows, expected_groups(rows, 5)) if group[-1]}
    assert_same_rows([row[:4] for row in deduped_rows], list(expected))
