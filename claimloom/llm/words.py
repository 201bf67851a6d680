"""Word tokenization and hashing, as Spark column expressions and vectorized NumPy operations."""

from __future__ import annotations

import hashlib
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_PATTERN = r"[a-z0-9A-Z\x{80}-\x{10FFFF}]+"

SPACE = ord(" ")
# Byte translation tables that map word delimiters to spaces. Only A-Z are lowercased.
NORMALIZE_WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWERCASE_TABLE = NORMALIZE_WHITESPACE_TABLE.lower()
STRIP_PUNCTUATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in LOWERCASE_TABLE
)

LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def split_words(text: Column, pattern: str = NON_WHITESPACE_PATTERN) -> Column:
    """Split a text into an array of words. Null yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts in flat arrays. Text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``.

    Each word is represented by its 64-bit hash and its byte offset within its text.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[bytes], translation: bytes = NORMALIZE_WHITESPACE_TABLE
    ) -> TokenizedTexts:
        data = b" ".join([b"", *texts, b" " * 8]).translate(translation)
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        in_word = np.frombuffer(data, np.uint8) != SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = edges[::2] + 1
        lengths = edges[1::2] - edges[::2]
        bounds = np.searchsorted(starts, text_starts)
        offsets = starts - np.repeat(text_starts[:-1], np.diff(bounds))
        return cls(_hash_words(data, starts, lengths), offsets, bounds)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return np.arange(len(self.hashes)) - np.repeat(self.bounds[:-1], self.counts)

    def starts_window(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a full window of ``width`` words within their text."""
        tail_counts = np.minimum(self.counts, width - 1)
        run_lengths = np.column_stack([self.counts - tail_counts, tail_counts]).ravel()
        return np.repeat(np.tile([True, False], len(tail_counts)), run_lengths)

    def window_hashes(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return the 64-bit hash of the window of ``width`` words at each of ``starts``."""
        hashes = np.zeros(len(starts), np.uint64)
        for offset, multiplier in enumerate(
            mix64(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
        ):
            hashes += self.hashes[offset:][starts] * multiplier
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def segment_sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive bounds. Empty segments sum to 0."""
    sums = np.add.reduceat(np.append(values, 0), bounds)[:-1]
    return np.where(np.diff(bounds) > 0, sums, 0)


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash words in 8-byte chunks, vectorized across words. The few long words are hashed individually."""
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def update_hash(
        state: np.ndarray, offsets: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        return mix64(
            state
            ^ (chunks[offsets] & _LOW_BYTE_MASKS.take(remaining_bytes, mode="clip"))
        )

    hashes = update_hash(
        lengths.view(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F), starts, lengths
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, LONG_WORD_BYTES, 8):
        hashes[pending] = update_hash(
            hashes[pending], starts[pending] + offset, lengths[pending] - offset
        )
        pending = pending[lengths[pending] > offset + 8]
    for index in pending:
        digest = hashlib.blake2b(
            data[starts[index] : starts[index] + lengths[index]], digest_size=8
        )
        hashes[index] = int.from_bytes(digest.digest(), "little")
    return hashes
