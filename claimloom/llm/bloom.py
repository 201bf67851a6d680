"""A log-frequency Bloom filter for approximate counts (Talbot and Osborne, 2007).

A count is quantised to a level equal to its bit length, and the key is inserted once for each level
up to that one. A lookup probes successive levels until the first miss. Levels are therefore never
underestimated, and the probability of overestimating by d decreases exponentially with d.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from claimloom.llm.tallies import assign_buckets
from claimloom.llm.words import mix64

BITS_SET_PER_ENTRY = 5
# Each entry sets one of these bit masks in a single 64-bit cell, so a probe needs only one memory read.
_BIT_NUMBERS = mix64(np.arange(BITS_SET_PER_ENTRY << 16, dtype=np.uint64)) % np.uint64(
    64
)
_BIT_MASKS = np.bitwise_or.reduce(
    np.uint64(1) << _BIT_NUMBERS.reshape(BITS_SET_PER_ENTRY, -1)
)


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A Bloom filter segmented by hash range, with segment ``i`` in ``cells[bounds[i]:bounds[i + 1]]``."""

    cells: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_segment(cls, cells: np.ndarray) -> LogFrequencyFilter:
        """Create a filter from the cells of a single segment."""
        return cls(cells, np.array([0, len(cells)]))

    @classmethod
    def of_counts(
        cls, keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
    ) -> LogFrequencyFilter:
        """Build a single-segment filter sized to fit ``counts``, which must be positive."""
        levels = np.frexp(counts)[1]
        segment = cls.of_segment(
            np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
        )
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            np.bitwise_or.at(segment.cells, *segment._entries(keys, level))
        return segment

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the estimated level of each key, or 0 if the key is not found."""
        levels = np.zeros(len(keys), np.uint8)
        active_indices = np.arange(len(keys))
        for level in range(1, 64):
            cell_indices, masks = self._entries(keys[active_indices], level)
            active_indices = active_indices[self.cells[cell_indices] & masks == masks]
            if not len(active_indices):
                break
            levels[active_indices] = level
        return levels

    def _entries(self, keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        segments = assign_buckets(keys, len(self.bounds) - 1)
        starts = self.bounds[segments]
        hashes = mix64(keys + np.uint64(level))
        offsets = (hashes >> np.uint64(33)).view(np.int64) * (
            self.bounds[1:][segments] - starts
        ) >> 31
        return starts + offsets, _BIT_MASKS[hashes.view(np.int64) & 0xFFFF]


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range: 0, 1, 2.5, 5.5 and so on."""
    midpoints = np.append(0, 1.5 * 2.0 ** np.arange(63) - 0.5)
    return midpoints[levels]
