"""HyperMinHash sketches of shingle sets (Yu and Weber, "HyperMinHash: MinHash in LogLog Space", 2017).

Hashes are partitioned into buckets. Each bucket's register stores its minimum hash as a compact float: the number of
leading zeros and the next ten bits. A sketch uses a quarter of the space of the full hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    run_start_mask,
    hash_pairs,
    lengths_to_offsets,
    segment_ids,
    rolling_hashes,
)
from tallyhouse.llm.batches import hashed_words

NUM_BUCKETS = 256
MANTISSA_BITS = 10
EMPTY_REGISTER = 0

# Maximum probability that a pair exactly at the threshold shares no LSH band.
_MAX_FALSE_NEGATIVE_RATE = 1e-5
# A pair is verified unless its estimate is this many standard deviations below the threshold.
_MARGIN_STDDEVS = 5
_FRACTION_BITS = 53


def compute_shingle_sets(texts: pa.Array, words_per_shingle: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text shorter than ``words_per_shingle`` yields one shingle, and a text with no words yields none.
    """
    word_hashes, word_counts = hashed_words(texts)
    shingles = rolling_hashes(word_hashes, words_per_shingle)
    shingle_sets = []
    for start, count in zip(
        lengths_to_offsets(word_counts).tolist(), word_counts.tolist()
    ):
        if count >= words_per_shingle:
            doc_shingles = np.sort(
                shingles[start : start + count - words_per_shingle + 1]
            )
        else:
            doc_shingles = rolling_hashes(
                word_hashes[start : start + count], max(count, 1)
            )
            doc_shingles = hash_pairs(doc_shingles, np.uint64(count))
        shingle_sets.append(doc_shingles[run_start_mask(doc_shingles)])
    return shingle_sets


def sketch(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return one row of 16-bit registers per shingle set."""
    hashes = np.concatenate(shingle_sets)
    hashes = hash_pairs(hashes >> np.uint64(32), hashes)
    buckets = (hashes >> np.uint64(56)).astype(np.int64) + NUM_BUCKETS * segment_ids(
        list(map(len, shingle_sets))
    )
    fractions = (hashes & np.uint64((1 << _FRACTION_BITS) - 1) | np.uint64(1)) / (
        1 << _FRACTION_BITS
    )
    min_hashes = np.ones(len(shingle_sets) * NUM_BUCKETS)
    np.minimum.at(min_hashes, buckets, fractions)
    mantissa, exponent = np.frexp(min_hashes)
    # The upper bits store the leading-zero count plus one, which reserves 0 for empty buckets.
    registers = (1 - exponent) << MANTISSA_BITS | (
        (2 * mantissa - 1) * (1 << MANTISSA_BITS)
    ).astype(np.int32)
    return registers.astype(np.uint16).reshape(-1, NUM_BUCKETS)


def choose_band_width(threshold: float) -> int:
    """Return the most registers per band that keep the false negative rate at ``threshold`` within the limit."""
    valid_widths = (
        width
        for width in range(1, NUM_BUCKETS + 1)
        if (1 - threshold**width) ** (NUM_BUCKETS // width) <= _MAX_FALSE_NEGATIVE_RATE
    )
    return max(valid_widths, default=1)


def compute_band_hashes(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Return the LSH band hashes of each sketch.

    Empty buckets would make all small sets look similar, so sketches are densified first. Each empty bucket copies
    the first non-empty register in its own fixed random probe order, which gives it the same match probability as
    any other bucket.
    """
    bucket_ids = np.arange(NUM_BUCKETS, dtype=np.uint64)
    probe_order = np.argsort(
        hash_pairs(hash_pairs(bucket_ids[:, None], bucket_ids), bucket_ids), axis=1
    )
    densified = registers.copy()
    rows, buckets = np.nonzero(registers == EMPTY_REGISTER)
    for attempt in range(NUM_BUCKETS):
        densified[rows, buckets] = fill_values = registers[
            rows, probe_order[buckets, attempt]
        ]
        rows = rows[fill_values == EMPTY_REGISTER]
        buckets = buckets[fill_values == EMPTY_REGISTER]
    num_bands = NUM_BUCKETS // band_width
    hashes = np.tile(bucket_ids[:num_bands], (len(registers), 1))
    for offset in range(band_width):
        hashes = hash_pairs(
            hashes,
            densified[:, offset : num_bands * band_width : band_width].astype(
                np.uint64
            ),
        )
    return hashes


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sketch pair's estimated Jaccard similarity and the number of non-empty buckets it is based on."""
    num_filled = np.count_nonzero(left | right, axis=-1)
    num_matching = num_filled - np.count_nonzero(left ^ right, axis=-1)
    return (
        num_matching - expected_collisions(left_sizes, right_sizes)
    ) / num_filled, num_filled


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets of the given sizes.

    A bucket's minimum hash is approximately exponentially distributed. The mantissa splits each power-of-two range
    into equal bins. The probability that two minima share a bin is summed over those ranges and interpolated from a
    lookup table.
    """
    left_rate = left_sizes / NUM_BUCKETS
    right_rate = right_sizes / NUM_BUCKETS
    collision_factor = np.interp(
        np.log2(left_rate + right_rate), _LOG_RATES, _COLLISION_PROBABILITIES
    )
    return (
        NUM_BUCKETS
        * left_rate
        * right_rate
        / (left_rate + right_rate) ** 2
        * collision_factor
        / (1 << MANTISSA_BITS)
    )


def _compute_collision_probabilities(rates: np.ndarray) -> np.ndarray:
    scaled = rates[:, None] * 0.5 ** np.arange(1, _FRACTION_BITS + 1)
    return (scaled * (np.exp(-scaled) - np.exp(-2 * scaled))).sum(axis=1)


_LOG_RATES = np.arange(-8, 32, 0.25)
_COLLISION_PROBABILITIES = _compute_collision_probabilities(2.0**_LOG_RATES)


def may_reach_threshold(
    estimates: np.ndarray, num_filled: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the pairs whose true similarity could reach ``threshold``, allowing for estimation error."""
    return (
        estimates
        >= threshold
        - _MARGIN_STDDEVS * np.sqrt(threshold * (1 - threshold) / num_filled)
        - 1 / num_filled
    )
