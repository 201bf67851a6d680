import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from claimloom.llm import queries
from claimloom.llm.blocks import BlockedTable
from claimloom.llm.bloom import LogFrequencyFilter
from claimloom.llm.language_model import LanguageModel
from claimloom.llm.tables import in_fold
from claimloom.llm.words import mix64
from tests.llm.corpus import make_documents_df, generate_text, with_edge_case_rows
from tests.support import collect_sorted_rows

BOUNDARY_TOKEN = b" "
ROWS = with_edge_case_rows(
    [generate_text(seed, 5 * seed, vocabulary=30).title() for seed in range(1, 40)]
)


def tokenize_with_boundaries(text):
    return [BOUNDARY_TOKEN, *(text or "").encode().lower().split(), BOUNDARY_TOKEN]


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    keys, absent_keys = mix64(np.arange(100_000, dtype=np.uint64)).reshape(2, -1)
    counts = 50_000 // np.arange(1, 50_001)
    bloom = LogFrequencyFilter.of_counts(keys, counts, bits_per_entry=10)
    level_errors = bloom.levels(keys) - np.array(
        [int(count).bit_length() for count in counts]
    )
    assert (
        level_errors.min() == 0
        and (level_errors > 0).mean() < 0.025
        and (level_errors > 1).mean() < 0.001
    )
    assert (bloom.levels(absent_keys) > 0).mean() < 0.025


def test_scores_match_reference_model_with_quantized_counts(
    spark, tiny_blocks, either_route
):
    train_rows = [
        row
        for row in ROWS
        if row[0] is None or zlib.crc32(str(row[0]).encode()) % 5 != 1
    ]
    counts = Counter(
        tuple(tokens[start : end + 1])
        for tokens in (tokenize_with_boundaries(row[1]) for row in train_rows)
        for end in range(1, len(tokens))
        for start in range(max(0, end - 2), end + 1)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)

    def get_quantized_count(ngram):
        return (
            counts[tuple(ngram)]
            and 1.5 * 2 ** (counts[tuple(ngram)].bit_length() - 1) - 0.5
        )

    def compute_probability(ngram):
        if len(ngram) == 1:
            return (get_quantized_count(ngram) + 0.5) / smoothed_total
        lower_order_prob = compute_probability(ngram[1:])
        return 0.3 * lower_order_prob + 0.7 * (
            get_quantized_count(ngram) + 1000 * lower_order_prob
        ) / (get_quantized_count(ngram[:-1]) + 1000)

    docs_df = make_documents_df(spark, ROWS)
    model = LanguageModel.learn(
        docs_df.filter(~in_fold(1, 5)), order=3, bits_per_entry=2000
    )
    scored_rows = model.score_beside_baseline(docs_df, ~in_fold(1, 5)).collect()
    texts_by_id = {row[0]: row[1] for row in ROWS}
    assert len(scored_rows) == len(ROWS) and model.smoothing.tokens == sum(
        unigram_counts
    )
    for row in scored_rows:
        tokens = tokenize_with_boundaries(texts_by_id[row.doc_id])
        token_counts = [counts[(token,)] for token in tokens[1:]]
        ngrams = [tokens[max(0, end - 2) : end + 1] for end in range(1, len(tokens))]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 0.5) / smoothed_total) for count in token_counts),
            1e-12,
        )
        assert row.score == pytest.approx(
            sum(math.log10(compute_probability(ngram)) for ngram in ngrams), 1e-5
        )


def test_scores_match_with_and_without_broadcast(spark, tiny_blocks, either_route):
    docs_df = make_documents_df(
        spark, [*ROWS, (99, generate_text(99, 120_000, vocabulary=60))]
    )
    model = LanguageModel.learn(docs_df.filter("doc_id < 4"))
    assert (
        model.segments.count()
        < model.segment_count
        < BlockedTable.of(docs_df).needed() / 1.5
    )
    assert collect_sorted_rows(
        replace(model, max_broadcast_bytes=0).score(docs_df)
    ) == collect_sorted_rows(model.score(docs_df))


def test_handles_empty_tables(spark):
    model = LanguageModel.learn(make_documents_df(spark, []))
    assert model.score(make_documents_df(spark, [])).collect() == []
    assert collect_sorted_rows(model.score(make_documents_df(spark, ["a b"]))) == [
        (0, 3, 0.0, 1.0)
    ]


def test_bigrams_outperform_unigrams_on_held_out_texts(spark, medium_dir):
    held_out_rows = (
        queries.language_model_scores(spark, medium_dir).filter("held_out").collect()
    )
    assert len(held_out_rows) > 150
    assert sum(row.score > row.base_score for row in held_out_rows) > 0.9 * len(
        held_out_rows
    )
