"""Wu-Manber multi-pattern search (1994) for equal-length patterns, with word IDs as symbols."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_BLOCK_SYMBOLS = 2
_LANE_SYMBOLS = 128
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WuManber:
    """Shift table and hash buckets for matching ``patterns``, a matrix with one distinct pattern per row."""

    def __init__(self, patterns: np.ndarray) -> None:
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(_BLOCK_SYMBOLS, self.length)
        self._bits = max(12, (32 * len(patterns)).bit_length())

        # Shift table: how far a window ending in a given block can advance without missing a match.
        last_start = self.length - self._block
        self._shifts = np.full(
            1 << self._bits, last_start + 1, np.min_scalar_type(last_start + 1)
        )
        for start in range(last_start + 1):
            self._shifts[self._hash(patterns[:, start : start + self._block])] = (
                last_start - start
            )

        buckets = self._bucket(patterns)
        self._by_bucket = np.argsort(buckets)
        self._buckets = buckets[self._by_bucket]

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlapping matches."""
        matches = [np.empty((2, 0), np.int64)]
        if len(symbols) >= self.length:
            windows = sliding_window_view(symbols, self.length)
            starts = self._stops(windows)
            buckets = self._bucket(windows[starts])
            cursors, ends = (
                np.searchsorted(self._buckets, buckets, side)
                for side in ("left", "right")
            )
            while (is_active := cursors < ends).any():
                starts = starts[is_active]
                cursors = cursors[is_active]
                ends = ends[is_active]
                pattern_indices = self._by_bucket[cursors]
                is_match = (windows[starts] == self.patterns[pattern_indices]).all(
                    axis=1
                )
                matches.append(np.stack([starts[is_match], pattern_indices[is_match]]))
                cursors = np.where(is_match, ends, cursors + 1)
        starts, pattern_indices = np.concatenate(matches, axis=1)
        return starts, pattern_indices

    def _stops(self, windows: np.ndarray) -> np.ndarray:
        """Return the indices of candidate (zero-shift) windows. The scan is vectorized with one cursor per lane."""
        cursors = np.arange(0, len(windows), _LANE_SYMBOLS)
        lane_ends = np.minimum(cursors + _LANE_SYMBOLS, len(windows))
        candidates = []
        while cursors.size:
            shifts = self._shifts[self._hash(windows[cursors, -self._block :])]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, lane_ends = (
                cursors[cursors < lane_ends],
                lane_ends[cursors < lane_ends],
            )
        return np.concatenate(candidates)

    def _bucket(self, windows: np.ndarray) -> np.ndarray:
        """Build bucket keys from the suffix and prefix block hashes. The prefix splits buckets of common suffixes."""
        return self._hash(windows[:, -self._block :]) << self._bits | self._hash(
            windows[:, : self._block]
        )

    def _hash(self, blocks: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(blocks), np.uint64)
        for symbols in blocks.T:
            hashes = (hashes + symbols.astype(np.uint64)) * _HASH_MULTIPLIER
        return (hashes >> np.uint64(64 - self._bits)).astype(np.int64)
