"""An n-gram language model backed by a log-frequency Bloom filter.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended per text.
N-grams are never pruned, so the filter grows with the training corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, length, lit, pmod, sequence

from claimloom.llm.arrays import Columns, flatten_lists
from claimloom.llm.blocks import Block, BlockedTable
from claimloom.llm.bloom import LogFrequencyFilter, expected_counts
from claimloom.llm.tallies import RESPONSES_SCHEMA, KeyCounts, build_response
from claimloom.llm.words import LOWERCASE_TABLE, TokenizedTexts, mix64, segment_sum
from claimloom.scratch import compute_metrics, materialize

SEGMENTS_SCHEMA = "bucket int, cells binary, tokens long, vocabulary long"
SCORES_SCHEMA = "doc_id long, n_tokens long, score double, perplexity double"
MIN_SEGMENTS = 64
# End-of-text token, also used as the start-of-text token in an n-gram's context.
BOUNDARY_TOKEN = np.uint64(1)

LevelReader = Callable[[Block, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Tokens:
    """Token hashes and in-text positions for a batch of texts, each padded with two boundary tokens."""

    hashes: np.ndarray
    places: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, block: Block) -> Tokens:
        words = TokenizedTexts.of(block.texts(), LOWERCASE_TABLE)
        hashes = np.insert(
            words.hashes, np.repeat(words.bounds, 2)[1:-1], BOUNDARY_TOKEN
        )
        offsets = words.bounds + 2 * np.arange(len(words.bounds))
        return cls(
            hashes,
            np.arange(len(hashes)) - np.repeat(offsets[:-1], np.diff(offsets)),
            offsets,
        )

    def ngrams(self, order: int) -> np.ndarray:
        """Return the key of the n-gram ending at each token, in row n - 1 for each n up to ``order``.

        Unigram keys are even and higher-order keys are odd. N-grams that would start before their
        text get the sentinel key 1.
        """
        keys = np.empty((order, len(self.hashes)), np.uint64)
        keys[0] = mix64(self.hashes) & ~np.uint64(1)
        for context_length in range(1, order):
            keys[context_length] = mix64(
                np.roll(keys[context_length - 1], 1) + self.hashes
            ) | np.uint64(1)
            keys[context_length, self.places < context_length] = 1
        return keys

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text, excluding its start token."""
        return segment_sum(np.where(self.places > 0, values, 0), self.bounds)


@dataclass(frozen=True)
class Smoothing:
    """Two-stage smoothing (Zhai and Lafferty, 2002), which requires only n-gram counts.

    Each order adds ``prior_weight`` pseudo-counts from the next lower order's distribution, then
    interpolates with it, giving it weight ``backoff_share``. Unigrams use add-0.5 smoothing.
    """

    order: int
    tokens: int
    vocabulary: int
    prior_weight: float = 1000.0
    backoff_share: float = 0.3

    def token_probability(self, counts: np.ndarray) -> np.ndarray:
        return np.minimum(
            1, (counts + 0.5) / (self.tokens + 0.5 * (self.vocabulary + 1))
        )

    def scores(self, block: Block, tokens: Tokens, read_levels: LevelReader) -> Columns:
        keys, key_indices = np.unique(
            tokens.ngrams(self.order).ravel(), return_inverse=True
        )
        prev_counts, *higher_order_counts = map(
            expected_counts,
            read_levels(block, keys)[key_indices].reshape(self.order, -1),
        )
        probability = self.token_probability(prev_counts)
        for context_length, counts in enumerate(higher_order_counts, start=1):
            context_counts = np.where(
                tokens.places >= context_length, np.roll(prev_counts, 1), 0
            )
            # Cap each count at those of its prefix and suffix, which removes many false positives.
            prev_counts = np.minimum(counts, np.minimum(context_counts, prev_counts))
            estimate = (prev_counts + self.prior_weight * probability) / (
                context_counts + self.prior_weight
            )
            probability = estimate + self.backoff_share * (probability - estimate)
        score = tokens.sum_by_text(np.log10(probability))
        n_tokens = np.diff(tokens.bounds) - 1
        return {
            "doc_id": block.rows["doc_id"],
            "n_tokens": n_tokens,
            "score": score,
            "perplexity": 10 ** (-score / n_tokens),
        }


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model stored as Bloom filter segments (``SEGMENTS_SCHEMA``) and smoothing parameters.

    Filters up to ``max_broadcast_bytes`` are broadcast. Larger filters stay distributed, and each
    block sends lookup requests for its distinct n-grams. Both strategies produce the same scores.
    """

    segments: DataFrame
    segment_count: int
    size_bytes: int
    smoothing: Smoothing
    max_broadcast_bytes: int = 128 * 1024 * 1024

    @classmethod
    def learn(
        cls, documents: DataFrame, order: int = 2, bits_per_entry: int = 10
    ) -> LanguageModel:
        """Train a model on the n-grams of up to ``order`` tokens in the ``text`` column.

        Null is treated as empty text, and rows are not deduplicated. At 10 bits per entry the false
        positive rate is about 2%. A model trained on no rows assigns probability 1 to every text.
        """
        if order < 1:
            raise ValueError("the order is at least 1")
        blocks = BlockedTable.of(documents.select("text"))
        segment_count = max(MIN_SEGMENTS, blocks.needed())

        def count_ngrams(block: Block) -> KeyCounts:
            tokens = Tokens.of(block)
            is_complete = tokens.places >= np.arange(order).clip(min=1)[:, None]
            return KeyCounts.of(tokens.ngrams(order)[is_complete])

        counts_by_bucket = blocks.gathered(count_ngrams, segment_count).groupBy(
            "bucket"
        )
        lazy_segments_df = counts_by_bucket.applyInArrow(
            lambda counts: _build_segment(counts, bits_per_entry), SEGMENTS_SCHEMA
        )
        segments_df = materialize(lazy_segments_df, free_shuffles=True)
        totals = compute_metrics(
            segments_df,
            size=F.sum(length("cells")),
            tokens=F.sum("tokens"),
            vocabulary=F.sum("vocabulary"),
        )
        size_bytes, n_tokens, vocab_size = (total or 0 for total in totals.values())
        return cls(
            segments_df,
            segment_count,
            size_bytes,
            Smoothing(order, n_tokens, vocab_size),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return doc_id, n_tokens, score (the log10 probability of the full text) and perplexity.

        Returns one row per row of ``documents`` (doc_id, text; other columns are ignored), including null
        and duplicate ids, for texts of any length. Null or empty text is scored as a single end token.
        """
        blocks, read_levels = self._supply(
            BlockedTable.of(documents.select("doc_id", "text"))
        )
        smoothing = self.smoothing
        return blocks.map(
            lambda block: smoothing.scores(block, Tokens.of(block), read_levels),
            SCORES_SCHEMA,
        )

    def score_beside_baseline(
        self, documents: DataFrame, was_learned: Column
    ) -> DataFrame:
        """Return the ``score`` output plus n_known and base_score from an exact-count unigram baseline.

        ``was_learned`` must select the model's training rows. Null is treated as false.
        """
        flagged_df = documents.select(
            "doc_id", "text", coalesce(was_learned, lit(False)).alias("was_learned")
        )
        blocks_with_counts = BlockedTable.of(flagged_df).counted(
            "tokens", lambda block: _count_training_tokens(block, Tokens.of(block))[0]
        )
        blocks, read_levels = self._supply(blocks_with_counts)
        smoothing = self.smoothing

        def score_block(block: Block) -> Columns:
            tokens = Tokens.of(block)
            local_counts, key_indices = _count_training_tokens(block, tokens)
            counts = block.answer("tokens", local_counts).counts
            return {
                "n_known": tokens.sum_by_text((counts > 0)[key_indices]),
                "base_score": tokens.sum_by_text(
                    np.log10(smoothing.token_probability(counts))[key_indices]
                ),
                **smoothing.scores(block, tokens, read_levels),
            }

        return blocks.map(
            score_block, f"{SCORES_SCHEMA}, n_known long, base_score double"
        )

    def _supply(self, blocks: BlockedTable) -> tuple[BlockedTable, LevelReader]:
        """Set up a broadcast or distributed filter lookup, and return the blocks and their level reader."""
        if self.size_bytes <= self.max_broadcast_bytes:
            broadcast_filter = self.segments.sparkSession.sparkContext.broadcast(
                self._whole_filter()
            )
            return blocks, lambda block, keys: broadcast_filter.value.levels(keys)

        blocks = blocks.fixed()
        order = self.smoothing.order
        # Replicate each segment to spread the load when the input is much larger than the training corpus.
        n_replicas = max(1, round(blocks.count / self.segment_count))

        def probe_segments(requests: DataFrame) -> DataFrame:
            salted_df = requests.withColumn(
                "copy", pmod(F.hash("block"), lit(n_replicas))
            )
            replicated_df = self.segments.withColumn(
                "copy", explode(sequence(lit(0), lit(n_replicas - 1)))
            )
            cogrouped = salted_df.groupBy("bucket", "copy").cogroup(
                replicated_df.groupBy("bucket", "copy")
            )
            return cogrouped.applyInArrow(_probe_segment, RESPONSES_SCHEMA)

        def build_request(block: Block) -> KeyCounts:
            return _make_zero_counts(KeyCounts.of(Tokens.of(block).ngrams(order)).keys)

        blocks = blocks.asked(
            "levels", build_request, probe_segments, self.segment_count
        )
        return (
            blocks,
            lambda block, keys: block.answer("levels", _make_zero_counts(keys)).counts,
        )

    def _whole_filter(self) -> LogFrequencyFilter:
        """Stream the segments into one array on the driver, avoiding a second copy of the filter."""
        sizes = np.ones(self.segment_count, np.int64)
        for bucket, size in self.segments.selectExpr(
            "bucket", "length(cells) div 8"
        ).collect():
            sizes[bucket] = size
        offsets = np.append(0, np.cumsum(sizes))
        cells = np.zeros(offsets[-1], np.uint64)
        for bucket, segment_bytes in self.segments.select(
            "bucket", "cells"
        ).toLocalIterator(True):
            cells[offsets[bucket] : offsets[bucket + 1]] = np.frombuffer(
                segment_bytes, np.uint64
            )
        return LogFrequencyFilter(cells, offsets)


def _make_zero_counts(keys: np.ndarray) -> KeyCounts:
    return KeyCounts(keys, np.zeros(len(keys), np.int32))


def _build_segment(requests: pa.Table, bits_per_entry: int) -> pa.Table:
    ngrams = KeyCounts.of_requests(requests)[0]
    unigram_counts = ngrams.counts[ngrams.keys & np.uint64(1) == 0]
    return pa.table(
        {
            "bucket": requests["bucket"][:1],
            "cells": [
                LogFrequencyFilter.of_counts(
                    ngrams.keys, ngrams.counts, bits_per_entry
                ).cells.tobytes()
            ],
            "tokens": [int(unigram_counts.sum())],
            "vocabulary": [len(unigram_counts)],
        }
    )


def _probe_segment(requests: pa.Table, segments: pa.Table) -> pa.Table:
    cells = segments["cells"][0].as_py() if len(segments) else bytes(8)
    segment = LogFrequencyFilter.of_segment(np.frombuffer(cells, np.uint64))
    levels = segment.levels(flatten_lists(requests["keys"]).view(np.uint64))
    return build_response(requests, np.flatnonzero(levels), levels[levels > 0])


def _count_training_tokens(
    block: Block, tokens: Tokens
) -> tuple[KeyCounts, np.ndarray]:
    """Return the block's distinct tokens with their training counts, and each token's index into them."""
    is_training = np.repeat(
        block.rows["was_learned"].to_numpy(), np.diff(tokens.bounds)
    )
    encoded = pa.array(tokens.hashes).dictionary_encode()
    keys, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    key_indices = ranks[encoded.indices.to_numpy()]
    counts = np.bincount(
        key_indices[is_training & (tokens.places > 0)], minlength=len(keys)
    )
    return KeyCounts(keys, counts), key_indices
