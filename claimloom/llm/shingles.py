"""Word shingle sets and overlap bounds for Jaccard similarity."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np

from claimloom.llm.words import LOWERCASE_TABLE, TokenizedTexts


@dataclass(frozen=True)
class Similarity:
    """Documents match if their ``shingle_words``-word shingle sets have Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size forms a
    single shingle; a null text or one with no words has no shingles and never matches. The threshold is
    inclusive and evaluated with integer arithmetic. Shingles are compared by their 64-bit hashes.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self._ratio <= 1:
            raise ValueError(
                "a shingle has at least one word, and the threshold lies in (0, 1]"
            )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap that a set of this size needs to match any other set."""
        numerator, denominator = self._ratio.as_integer_ratio()
        return -(-size * numerator // denominator)

    def required_overlap(self, summed_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for two sets to match, given the sum of their sizes."""
        numerator, denominator = self._ratio.as_integer_ratio()
        return -(-summed_sizes * numerator // (numerator + denominator))

    def largest_partner(self, size: np.ndarray, overlap: np.ndarray) -> np.ndarray:
        """Return the maximum size of a candidate set that still matches with this overlap."""
        numerator, denominator = self._ratio.as_integer_ratio()
        return overlap * (numerator + denominator) // numerator - size

    def shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text, in ascending order."""
        words = TokenizedTexts.of(texts, LOWERCASE_TABLE)
        starts = np.flatnonzero(words.starts_window(self.shingle_words))
        hashes = words.window_hashes(starts, self.shingle_words)
        sets = [
            _sorted_unique(hashes[start:end])
            for start, end in pairwise(starts.searchsorted(words.bounds))
        ]
        for width in range(1, self.shingle_words):
            short_rows = np.flatnonzero(words.counts == width)
            for row, text_hash in zip(
                short_rows,
                words.window_hashes(words.bounds[short_rows], width)[:, None],
            ):
                sets[row] = text_hash
        return sets


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
