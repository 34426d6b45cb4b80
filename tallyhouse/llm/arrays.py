"""NumPy utilities for ragged arrays, stored as a flat array of values plus the length of each segment."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

# Odd multipliers with well-distributed bits: the golden ratio constant and the two SplitMix64 constants.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each segment."""
    totals = np.zeros(len(lengths), np.int64)
    non_empty = np.flatnonzero(lengths)
    totals[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[non_empty], dtype=np.int64
    )
    return totals


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def forward_fill_runs(values: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    """Forward-fill each run with its first value."""
    return values[is_run_start][np.cumsum(is_run_start) - 1]


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of the positions below ``size`` covered by any half-open span. Spans may overlap."""
    order = np.argsort(starts)
    boundaries = np.concatenate(
        [[0], np.column_stack([starts[order], ends[order]]).ravel(), [size]]
    ).astype(np.int64)
    run_lengths = np.diff(np.maximum.accumulate(boundaries))
    return np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices by weight. A slice may exceed ``limit`` by less than its last item's weight."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(weights)[:-1] // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of unsigned 64-bit values."""
    hashes = left * _GOLDEN + right
    hashes += _FIRST_MIX
    hashes ^= hashes >> np.uint64(31)
    hashes *= _SECOND_MIX
    return hashes


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` symbols."""
    return _rolling_reduce(hash_pairs, symbols, width)


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    return _rolling_reduce(np.minimum, values, width)


def valid_window_starts(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return the start offsets of the windows that do not cross a segment boundary."""
    return concat_ranges(
        lengths_to_offsets(lengths)[:-1], np.maximum(lengths - width + 1, 0)
    )


def _rolling_reduce(combine: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each sliding window by combining pairs of smaller windows, in O(log ``width``) passes."""
    current_width = 1
    while step := min(current_width, width - current_width):
        values = combine(values[:-step], values[step:])
        current_width += step
    return values
