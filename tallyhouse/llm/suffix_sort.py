"""Deep-shallow suffix sorting (Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction
Algorithm", 2004), vectorised so that each iteration processes all unsorted groups at once.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.arrays import run_start_mask

SHALLOW_DEPTH = 24

_KEY_BYTES = 8


def sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort the suffixes in each bucket by their first ``depth`` bytes. No suffix may be shorter than that.

    ``suffixes`` are offsets into ``data``, and those with equal values in ``buckets`` must be contiguous. Returns
    the suffix array and a boolean mask of the suffixes that differ from their predecessor.
    """
    suffix_array = _SuffixArray(suffixes.copy(), run_start_mask(buckets))
    shallow_depth = min(SHALLOW_DEPTH, (depth - 1) // _KEY_BYTES * _KEY_BYTES)
    suffix_array.refine(np.arange(len(suffixes)), data[suffixes], 256)
    if shallow_depth and len(suffixes):
        _multikey_quicksort(suffix_array, data, shallow_depth)
    if len(suffixes):
        _blind_sort(
            suffix_array,
            sliding_window_view(data[shallow_depth:], depth - shallow_depth),
        )
    return suffix_array.suffixes, suffix_array.heads


class _SuffixArray:
    """A partially sorted suffix array, held as ordered groups. ``heads`` marks the first index of each group."""

    def __init__(self, suffixes: np.ndarray, heads: np.ndarray):
        self.suffixes, self.heads = suffixes, heads
        self._random = np.random.default_rng(0)

    def undecided(self, indices: np.ndarray) -> np.ndarray:
        """Return the indices whose group has more than one member. ``indices`` must cover whole groups."""
        heads = self.heads[indices]
        return indices[~(heads & np.roll(heads, -1))]

    def draw(self, indices: np.ndarray) -> np.ndarray:
        """Pick one random pivot per group and return its position in ``indices``, repeated for each member."""
        starts = np.flatnonzero(self.heads[indices])
        sizes = np.diff(starts, append=len(indices))
        return np.repeat(starts + self._random.integers(sizes), sizes)

    def refine(
        self, indices: np.ndarray, labels: np.ndarray, num_labels: int
    ) -> np.ndarray:
        """Partition each group by label, in ascending order. Returns the permutation applied within ``indices``."""
        keys = np.cumsum(self.heads[indices]) * num_labels + labels
        order = np.argsort(keys, kind="stable")
        self.suffixes[indices], self.heads[indices] = self.suffixes[
            indices[order]
        ], run_start_mask(keys[order])
        return order


def _multikey_quicksort(
    suffix_array: _SuffixArray, data: np.ndarray, max_depth: int
) -> None:
    """Three-way partition each group on a pivot's next eight bytes. Only the equal partition advances in depth."""
    words = np.ndarray(len(data) - _KEY_BYTES + 1, ">u8", data, strides=1)
    indices = np.arange(len(suffix_array.suffixes))
    depths = np.zeros(len(suffix_array.suffixes), np.int64)
    while len(indices := suffix_array.undecided(indices[depths[indices] < max_depth])):
        keys = words[suffix_array.suffixes[indices] + depths[indices]].astype(np.uint64)
        pivots = keys[suffix_array.draw(indices)]
        partitions = (keys >= pivots).astype(np.int8) + (keys > pivots)
        depths[
            indices[partitions[suffix_array.refine(indices, partitions, 3)] == 1]
        ] += _KEY_BYTES


def _blind_sort(suffix_array: _SuffixArray, tails: np.ndarray) -> None:
    """Sort each remaining group with a blind trie, whose nodes store only a depth and the branching bytes.

    Each iteration adds one root-to-leaf path. Every member is compared with that leaf only, which gives the depth
    and byte of the first mismatch, so long common prefixes need no extra iterations. In trie order, left branches
    sort by ascending depth and right branches by descending depth. Members on the same branch form a subtrie for
    the next iteration, and those with no mismatch equal the leaf.
    """
    width = tails.shape[1]
    indices = np.arange(len(suffix_array.suffixes))
    while len(indices := suffix_array.undecided(indices)):
        members = tails[suffix_array.suffixes[indices]]
        leaves = suffix_array.draw(indices)
        depths = (members != members[leaves]).argmax(axis=1)
        branch_bytes = members[np.arange(len(indices)), depths].astype(np.int64)
        branch_ranks = np.sign(branch_bytes - members[leaves, depths]) * (
            width - depths
        )
        order = suffix_array.refine(
            indices, (branch_ranks + width) * 256 + branch_bytes, (2 * width + 1) * 256
        )
        indices = indices[branch_ranks[order] != 0]
