"""Approximate edit-distance index for word sequences, based on CGK embeddings and bit-sampling LSH.

The embedding (Chakraborty, Goldenberg and Koucký, STOC 2016) is a random walk over a sequence. Each step emits the
current symbol, and a random bit derived from the step and the symbol decides whether to advance. Walks misaligned by
an edit drift until they resynchronise, so a small edit distance maps to a small Hamming distance. Sampling a few
coordinates of the embedding gives a key on which similar sequences often collide (Zhang and Zhang, "EmbedJoin", 2017).
"""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.arrays import hash_pairs, segment_ids, concat_ranges

_COORDINATES_PER_KEY = 4
_KEYS_PER_WALK = 4
_WALK_COUNTS = (4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192, 256)
_CALIBRATION_TRIALS = 1000
_PADDING_SYMBOL = 0


class CGKEmbeddings:
    """Independent random walks over fixed-width windows, with the coordinates sampled for their LSH keys."""

    def __init__(self, width: int, num_walks: int):
        rng = np.random.default_rng([width, num_walks])
        # On average, a walk advances once every two steps.
        self._steps = 2 * width
        self._coins = rng.integers(
            1 << 64, size=(self._steps, num_walks), dtype=np.uint64
        ) | np.uint64(1)
        # Sample one coordinate from each segment of the walk so that a short shared phrase does not cause a match.
        bounds = np.linspace(0, self._steps, _COORDINATES_PER_KEY + 1).astype(np.int64)
        self._coordinates = rng.integers(
            bounds[:-1], bounds[1:], (num_walks * _KEYS_PER_WALK, _COORDINATES_PER_KEY)
        )

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the symbols emitted by the walks, with shape (steps, windows, walks)."""
        num_windows, width = windows.shape
        symbols = np.pad(
            windows, ((0, 0), (0, self._steps - width)), constant_values=_PADDING_SYMBOL
        ).ravel()
        positions = np.repeat(
            np.arange(num_windows)[:, None] * self._steps, self._coins.shape[1], axis=1
        )
        embeddings = np.empty((self._steps, *positions.shape), np.uint64)
        for step, multipliers in enumerate(self._coins):
            embeddings[step] = symbols[positions]
            positions += (embeddings[step] * multipliers).view(np.int64) < 0
        return embeddings

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of LSH keys per window."""
        embeddings = self.embed(windows)
        table_ids = np.arange(len(self._coordinates))
        keys = np.repeat(table_ids.astype(np.uint64)[:, None], len(windows), axis=1)
        for steps in self._coordinates.T:
            keys = hash_pairs(keys, embeddings[steps, :, table_ids // _KEYS_PER_WALK])
        return keys.T


class WindowIndex:
    """LSH index of fixed-width sequences, matching windows within ``edits`` edits with probability ``recall``.

    The theoretical bounds on the embedding are loose, so the number of walks is calibrated empirically: it is
    increased until copies of the sequences with exactly ``edits`` random edits reach the target recall. Recall is
    higher with fewer edits, and exact copies always match.
    """

    def __init__(self, sequences: np.ndarray, edits: int, recall: float):
        self.width, self.edits = sequences.shape[1], edits
        rng = np.random.default_rng(self.width)
        originals = sequences[rng.integers(len(sequences), size=_CALIBRATION_TRIALS)]
        copies = edited(originals, edits, rng)
        for num_walks in _WALK_COUNTS:
            self._embeddings = CGKEmbeddings(self.width, num_walks)
            if (self._embeddings.keys(originals) == self._embeddings.keys(copies)).any(
                axis=1
            ).mean() >= recall:
                break
        else:
            raise ValueError(
                f"a recall of {recall} is out of reach for {edits} edits in {self.width} words"
            )
        self._lot = max((1 << 20) // (num_walks * self.width), 1)
        keys = self._keys(sequences)
        order = np.argsort(keys, axis=None)
        self._sorted_keys = keys.ravel()[order]
        self._sequences = (order // keys.shape[1]).astype(np.int32)

    def look_up(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (window, sequence) pairs that share an LSH key, as two arrays of row indices."""
        keys = self._keys(windows)
        starts = np.searchsorted(self._sorted_keys, keys.ravel())
        hits = np.flatnonzero(
            self._sorted_keys.take(starts, mode="clip") == keys.ravel()
        )
        counts = (
            np.searchsorted(self._sorted_keys, keys.ravel()[hits], "right")
            - starts[hits]
        )
        rows = hits[segment_ids(counts)] // keys.shape[1]
        pairs = np.unique(
            rows << 32 | self._sequences[concat_ranges(starts[hits], counts)]
        )
        return pairs >> 32, pairs & 0xFFFFFFFF

    def _keys(self, windows: np.ndarray) -> np.ndarray:
        batch_starts = range(0, len(windows), self._lot)
        return np.concatenate(
            [
                self._embeddings.keys(windows[start : start + self._lot])
                for start in batch_starts
            ]
        )


def edited(windows: np.ndarray, edits: int, rng: np.random.Generator) -> np.ndarray:
    """Copy the windows with random substitutions, insertions and deletions, truncated or padded to the same width."""
    (num_windows, width), copies = windows.shape, windows
    for _ in range(edits):
        position = rng.integers(width, size=(num_windows, 1))
        shift = rng.integers(-1, 2, (num_windows, 1))
        source_indices = np.arange(width) + shift * (np.arange(width) >= position)
        source_indices[(np.arange(width) == position) & (shift <= 0)] = width
        new_words = rng.integers(1 << 64, size=(num_windows, 1), dtype=np.uint64)
        copies = np.take_along_axis(
            np.hstack([copies, new_words]), source_indices, axis=1
        )
    return copies


def substring_edit_distance(pattern: list[int], text: list[int]) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text`` (Myers' bit-vector algorithm)."""
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    min_distance = distance
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance
