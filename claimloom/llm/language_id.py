"""Mixture-model language identification for multilingual documents (Lui, Lau and Baldwin, 2014).

Each language is modelled as a distribution over hashed byte 4-grams. Expectation-maximisation (EM)
estimates the mixture weights that maximise the likelihood of a document's n-grams. Forward selection
starts from the most likely language and adds more while the log-likelihood gain exceeds a penalty.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.arrays import Columns
from claimloom.llm.blocks import Block, BlockedTable
from claimloom.llm.words import STRIP_PUNCTUATION_TABLE

UNDETERMINED = "und"
PREDICTIONS_SCHEMA = "doc_id long, lang_pred string, score double, languages array<struct<lang: string, share: double>>"
NGRAM_BYTES = 4
BUCKET_BITS = 18
# Caps the size of the broadcast model, which uses 1 MB per language.
MAX_LANGUAGES = 256
# Smoothing weight of the shared background distribution, so that unseen n-grams favour no language.
BACKGROUND_SHARE = 0.01
MAX_EM_STEPS = 100
EM_TOLERANCE = 1e-3

_LETTERS_ONLY = STRIP_PUNCTUATION_TABLE.translate(
    bytes.maketrans(b"0123456789", b" " * 10)
)
_ONLY_SPACES = int.from_bytes(b" " * NGRAM_BYTES, "little")


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier. ``probabilities`` is a matrix of n-gram buckets by sorted ``languages``."""

    languages: tuple[str, ...]
    probabilities: np.ndarray

    @classmethod
    def learn(cls, documents: DataFrame) -> LanguageIdentifier:
        """Train on all ``documents`` (text, lang) that have a language label and at least one letter.

        Rows are not deduplicated. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
        """
        labelled_df = documents.select("lang", "text").filter("lang IS NOT NULL")
        if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
        partial_counts_df = BlockedTable.of(labelled_df).map(
            _count_ngrams, "lang string, bucket int, count long"
        )
        totals = (
            partial_counts_df.groupBy("lang", "bucket")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        languages = sorted(totals["lang"].unique().to_pylist())
        if not languages:
            return cls((), np.empty((0, 0), np.float32))
        counts = np.zeros((1 << BUCKET_BITS, len(languages)), np.float32)
        lang_indices = pc.index_in(totals["lang"], pa.array(languages)).to_numpy()
        counts[totals["bucket"].to_numpy(), lang_indices] = totals["count"].to_numpy()
        probs = counts / counts.sum(axis=0, dtype=np.float64).astype(np.float32)
        background = (probs.mean(axis=1, keepdims=True) + 1 / len(probs)) / 2
        return cls(
            tuple(languages),
            (1 - BACKGROUND_SHARE) * probs + BACKGROUND_SHARE * background,
        )

    def identify(self, documents: DataFrame, penalty: float = 4.0) -> DataFrame:
        """Return doc_id, lang_pred, score and the detected languages, sorted by descending mixture weight.

        Each additional language must improve the log-likelihood by ``penalty`` times the log of the
        n-gram count. The score is the largest weight, discounted when an unselected language fits the
        text almost as well. Ties are broken by language sort order.

        Returns one row per row of ``documents`` (doc_id, text; other columns are ignored), including null
        and duplicate ids. Texts are never truncated. If the text is null or has no letters, or the model
        is empty, the prediction is ``und`` with score 0 and no languages.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)

        def predict_block(block: Block) -> Columns:
            mixtures, scores = zip(
                *(
                    broadcast_model.value.mixture(text, penalty)
                    for text in block.texts()
                )
            )
            return {
                "doc_id": block.rows["doc_id"],
                "lang_pred": [
                    mixture[0][0] if mixture else UNDETERMINED for mixture in mixtures
                ],
                "score": scores,
                "languages": mixtures,
            }

        return BlockedTable.of(documents.select("doc_id", "text")).map(
            predict_block, PREDICTIONS_SCHEMA
        )

    def mixture(
        self, text: bytes, penalty: float
    ) -> tuple[list[tuple[str, float]], float]:
        """Return the (language, weight) pairs and the confidence score for one text."""
        buckets, counts = np.unique(hash_ngrams_to_buckets(text), return_counts=True)
        if not len(buckets) or not self.languages:
            return [], 0.0
        likelihoods = self.probabilities.take(buckets, axis=0)
        counts = counts.astype(np.float32)
        log_likelihoods = counts @ np.log(likelihoods)
        selected, weights = select_languages(
            likelihoods, counts, int(log_likelihoods.argmax()), penalty
        )
        # Overlapping n-grams count each byte NGRAM_BYTES times, so scale down the log-likelihoods.
        likelihood_ratios = np.exp(
            (log_likelihoods - log_likelihoods.max()).astype(np.float64) / NGRAM_BYTES
        )
        score = min(
            1.0,
            float(
                weights.max()
                * likelihood_ratios[selected].sum()
                / likelihood_ratios.sum()
            ),
        )
        detected = [
            (self.languages[index], float(weight))
            for index, weight in zip(selected, weights)
        ]
        return sorted(detected, key=lambda entry: (-entry[1], entry[0])), score


def select_languages(
    likelihoods: np.ndarray, counts: np.ndarray, initial_index: int, penalty: float
) -> tuple[list[int], np.ndarray]:
    """Run forward selection from ``initial_index`` and return the selected column indices and weights."""
    selected = [initial_index]
    weights = np.ones(1)
    mixture_probs = likelihoods[:, initial_index]
    n_ngrams = float(counts.sum())
    min_gain = penalty * math.log1p(n_ngrams)
    while True:
        # Jensen's inequality bounds each language's gain, so most candidates are pruned without running EM.
        max_gains = n_ngrams * np.log((counts / mixture_probs) @ likelihoods / n_ngrams)
        max_gains[selected] = 0
        candidates = []
        for lang_index in np.flatnonzero(max_gains > min_gain):
            components = likelihoods[:, [*selected, lang_index]]
            new_weights = estimate_shares(components, counts)
            candidates.append(
                (
                    counts @ np.log(components @ new_weights / mixture_probs),
                    int(lang_index),
                    new_weights,
                )
            )
        gain, lang_index, new_weights = max(
            candidates, key=lambda entry: entry[0], default=(0, None, None)
        )
        if gain <= min_gain:
            return selected, weights
        selected = [*selected, lang_index]
        weights = new_weights
        mixture_probs = likelihoods[:, selected] @ weights


def estimate_shares(likelihoods: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate the maximum-likelihood mixture weight of each language (column) with EM."""
    weights = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1], np.float32)
    for _ in range(MAX_EM_STEPS):
        expected_counts = weights * ((counts / (likelihoods @ weights)) @ likelihoods)
        weights, previous_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - previous_weights).max() < EM_TOLERANCE:
            break
    return weights


def hash_ngrams_to_buckets(text: bytes) -> np.ndarray:
    """Hash each n-gram of the lowercased text to a bucket, treating ASCII non-letters as spaces."""
    lowercase_text = text.decode(errors="replace").lower()
    if not any(map(str.isalpha, lowercase_text)):
        return np.empty(0, np.uint32)
    data = f"  {lowercase_text}  ".encode().translate(_LETTERS_ONLY)
    ngrams = np.ndarray(len(data) - NGRAM_BYTES + 1, "<u4", data, strides=(1,)).copy()
    return ngrams[ngrams != _ONLY_SPACES] * np.uint32(0x9E3779B1) >> np.uint32(
        32 - BUCKET_BITS
    )


def _count_ngrams(block: Block) -> Columns:
    buckets_by_lang = defaultdict(list)
    for language, text in zip(block.rows["lang"].to_pylist(), block.texts()):
        buckets_by_lang[language].append(hash_ngrams_to_buckets(text))
    histograms = (
        np.unique(np.concatenate(arrays), return_counts=True)
        for arrays in buckets_by_lang.values()
    )
    buckets, counts = zip(*histograms)
    lang_indices = np.repeat(
        np.arange(len(buckets)), [len(lang_buckets) for lang_buckets in buckets]
    )
    languages = pa.array(list(buckets_by_lang)).take(lang_indices)
    return {
        "lang": languages,
        "bucket": np.concatenate(buckets),
        "count": np.concatenate(counts),
    }
