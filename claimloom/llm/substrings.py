"""Remove repeated passages, detected using difference-cover anchors.

A difference cover is a set of residues whose differences yield every residue modulo its period
(Burkhardt and Kärkkäinen, 2003). For any two occurrences of a window, a common shift of less than
one period aligns both with the cover, so only anchors at cover positions are hashed and counted. For
35-word windows, that means 15-word anchors at 5 of every 21 positions. Repeated anchors are extended to
their enclosing windows, which are then counted. Duplicates are never compared pairwise.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from claimloom.functions.columns import get_quoted_columns, quote_identifier
from claimloom.llm.arrays import Columns, build_list_array
from claimloom.llm.blocks import Block, BlockedTable
from claimloom.llm.tallies import KeyCounts
from claimloom.llm.words import TokenizedTexts, segment_sum

# Minimal difference covers, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}
# Shorter anchors would often repeat by chance, wasting work on extending false positives.
MIN_ANCHOR_WORDS = 8
RESULTS_SCHEMA = "n_words long, n_removed long, spans array<struct<start: long, end: long>>, text string"


@dataclass(frozen=True)
class AnchorScheme:
    """Defines anchor positions and length for windows of ``window`` words."""

    window: int

    @property
    def period(self) -> int:
        max_period = max(1, self.window - MIN_ANCHOR_WORDS + 1)
        return max(period for period in DIFFERENCE_COVERS if period <= max_period)

    def anchors(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of the anchors."""
        width = self.window - self.period + 1
        on_cover = np.isin(
            np.arange(words.counts.max()) % self.period, DIFFERENCE_COVERS[self.period]
        )
        starts = np.flatnonzero(
            on_cover[words.positions()] & words.starts_window(width)
        )
        return starts, words.window_hashes(starts, width)

    def extensions(
        self, words: TokenizedTexts, block: Block
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of the windows that contain a repeated anchor."""
        anchor_starts, hashes = self.anchors(words)
        repeated_starts = anchor_starts[block.totals("anchors", hashes) > 1]
        is_candidate = _build_coverage_mask(
            repeated_starts - self.period + 1, self.period, len(words.hashes)
        )
        starts = np.flatnonzero(is_candidate & words.starts_window(self.window))
        return starts, words.window_hashes(starts, self.window)

    def repeated_words(self, words: TokenizedTexts, block: Block) -> np.ndarray:
        """Return a boolean mask of the words covered by a repeated window."""
        starts, hashes = self.extensions(words, block)
        return _build_coverage_mask(
            starts[block.totals("windows", hashes) > 1], self.window, len(words.hashes)
        )


def remove_repeated_passages(
    documents: DataFrame, window: int = 35, *, keep_layout: bool = True
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    Returns one row per row of ``documents`` (doc_id, text; other columns are ignored): doc_id,
    n_words, n_removed, spans (removed word ranges, end-exclusive) and the remaining text. Whitespace
    is preserved unless ``keep_layout`` is false, in which case words are joined by single spaces.

    Words are split on ASCII whitespace and compared verbatim. All occurrences are removed, including
    repeats within a document and duplicate rows, so no tie-breaking is needed. Texts shorter than the
    window are unchanged; null text has no words and stays null. Input is never truncated, and ids
    (including nulls) are passed through. Windows are compared by their 64-bit hashes.
    """
    return _remove_passages(documents.select("doc_id", "text"), window, keep_layout)


def deduplicate_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Deduplicate text as in ``remove_repeated_passages``, preserving all columns of ``documents``.

    Documents with all their words removed are dropped. Documents that had no words are kept.
    """
    df = documents.select(
        "doc_id",
        struct(*get_quoted_columns(documents.drop("text"))).alias("others"),
        "text",
    )
    deduped = _remove_passages(df, window, keep_layout=True).filter(
        "n_removed < n_words OR n_words = 0"
    )
    return deduped.select(
        *(
            name if name == "text" else f"others.{quote_identifier(name)}"
            for name in documents.columns
        )
    )


def _remove_passages(df: DataFrame, window: int, keep_layout: bool) -> DataFrame:
    if window < 1:
        raise ValueError("a window has at least one word")
    scheme = AnchorScheme(window)
    passthrough = df.drop("text").schema

    def process_block(block: Block) -> Columns:
        return {
            name: block.rows[name] for name in passthrough.names
        } | _deduplicate_block(block, scheme, keep_layout)

    return (
        BlockedTable.of(df)
        .counted(
            "anchors",
            lambda block: KeyCounts.of(
                scheme.anchors(TokenizedTexts.of(block.texts()))[1]
            ),
        )
        .counted(
            "windows",
            lambda block: KeyCounts.of(
                scheme.extensions(TokenizedTexts.of(block.texts()), block)[1]
            ),
        )
        .map(
            process_block,
            StructType([*passthrough, *StructType.fromDDL(RESULTS_SCHEMA)]),
        )
    )


def _deduplicate_block(
    block: Block, scheme: AnchorScheme, keep_layout: bool
) -> Columns:
    texts = block.texts()
    words = TokenizedTexts.of(texts)
    is_removed = scheme.repeated_words(words, block)
    removed_counts = segment_sum(is_removed, words.bounds)
    span_bounds = [np.empty(0, np.int64)] * len(texts)
    for row in np.flatnonzero(removed_counts):
        word_slice = slice(words.bounds[row], words.bounds[row + 1])
        span_bounds[row] = np.flatnonzero(
            np.diff(is_removed[word_slice], prepend=False, append=False)
        )
        byte_offsets = np.append(words.offsets[word_slice], len(texts[row]))[
            span_bounds[row]
        ]
        segments = [
            texts[row][start:end] for start, end in pairwise([0, *byte_offsets, None])
        ]
        texts[row] = b"".join(segments[::2])
    if not keep_layout:
        texts = [b" ".join(text.split()) for text in texts]
    flat_bounds = np.concatenate(span_bounds)
    spans = pa.StructArray.from_arrays(
        [flat_bounds[::2], flat_bounds[1::2]], ["start", "end"]
    )
    return {
        "n_words": words.counts,
        "n_removed": removed_counts,
        "spans": build_list_array(spans, np.cumsum([0, *map(len, span_bounds)]) // 2),
        "text": pa.array(
            texts, pa.binary(), mask=block.rows["text"].is_null().to_numpy()
        ).view(pa.string()),
    }


def _build_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking each range [start, start + width). Starts may be negative."""
    covered = np.zeros(width + size, bool)
    covered[starts + width] = True
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        covered[step:] |= covered[:-step]
        covered_width += step
    return covered[width:]
