"""Vectorized byte pair encoding (BPE) merges over a batch of pre-tokens."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd

from tallyhouse.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    forward_fill_runs,
    segment_sums,
)

_NO_RANK = np.iinfo(np.int32).max
# Sentinel that terminates each sequence and replaces symbols consumed by a merge. It is never part of a mergeable pair.
_GAP_ID = np.iinfo(np.int32).max


class BPEMergeTable:
    """A vocabulary's merge rules, given as ``{(left id, right id): (rank, merged id)}``."""

    def __init__(self, merges: Mapping[tuple[int, int], tuple[int, int]]):
        pairs = np.array(list(merges), np.int64).reshape(-1, 2)
        ranks, merged_ids = np.array(list(merges.values()), np.int32).reshape(-1, 2).T
        self._pairs = pd.Index(pairs[:, 0] << 32 | pairs[:, 1])
        self._ranks = np.append(ranks, np.int32(_NO_RANK))
        self._merged = np.zeros(ranks.max(initial=0) + 1, np.int32)
        self._merged[ranks] = merged_ids

    def merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the concatenated symbols and the new length of each sequence.

        In each pass, every sequence merges the occurrences of its own lowest-ranked pair.
        Sequences with no mergeable pairs are dropped from the working arrays, so later passes are cheaper.
        """
        result = np.insert(
            symbols.astype(np.int32), lengths_to_offsets(lengths)[1:], _GAP_ID
        )
        symbols = result.copy()
        result_indices = np.arange(len(result))
        active_lengths = lengths + 1
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while len(active_lengths):
            starts = lengths_to_offsets(active_lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            target_ranks = np.repeat(min_ranks, active_lengths)
            keep_mask = target_ranks != _NO_RANK
            positions = _select_non_overlapping_pairs(
                np.flatnonzero((ranks == target_ranks) & keep_mask)
            )
            positions, sequence_ids = self._apply(
                symbols,
                ranks,
                positions,
                np.searchsorted(starts, positions, "right") - 1,
            )
            (
                result[result_indices[positions]],
                result[result_indices[positions + 1]],
                keep_mask[positions + 1],
            ) = (symbols[positions], _GAP_ID, False)
            active_lengths = (
                active_lengths
                - np.bincount(sequence_ids, minlength=len(active_lengths))
            )[min_ranks != _NO_RANK]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            result_indices = result_indices[keep_mask]
        is_symbol = result != _GAP_ID
        return result[is_symbol], segment_sums(is_symbol, lengths + 1)

    def _apply(
        self,
        symbols: np.ndarray,
        ranks: np.ndarray,
        positions: np.ndarray,
        sequence_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Update ``symbols`` and ``ranks`` in place, and return the positions and sequence ids of the applied merges.

        A merge can create a higher-priority pair. Later merges in that sequence are then deferred to another pass,
        which matches the result of merging pairs one at a time.
        """
        merged_ids = self._merged[ranks[positions]]
        follows_merge = np.diff(positions, prepend=-3) == 2
        left_ranks = self._rank(
            np.where(follows_merge, merged_ids, symbols[positions - 1]), merged_ids
        )
        right_ranks = self._rank(merged_ids, symbols[positions + 2])
        prior_conflicts = lengths_to_offsets(
            np.minimum(left_ranks, right_ranks) <= ranks[positions]
        )[:-1]
        can_apply = prior_conflicts == forward_fill_runs(
            prior_conflicts, run_start_mask(sequence_ids)
        )
        positions = positions[can_apply]
        symbols[positions], ranks[positions] = (
            merged_ids[can_apply],
            right_ranks[can_apply],
        )
        ranks[positions - 1 - follows_merge[can_apply]] = left_ranks[can_apply]
        return positions, sequence_ids[can_apply]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(left.astype(np.int64) << 32 | right)]


def _select_non_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each run of overlapping pairs, such as ``aaaaa``."""
    return positions[
        (positions - forward_fill_runs(positions, np.diff(positions, prepend=-2) != 1))
        % 2
        == 0
    ]
