import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm.arrays import build_list_array
from claimloom.llm.blocks import BlockedTable
from claimloom.llm.tallies import REQUESTS_SCHEMA, ShuffleRoute, KeyCounts, add_up
from claimloom.llm.words import (
    NORMALIZE_WHITESPACE_TABLE,
    LOWERCASE_TABLE,
    STRIP_PUNCTUATION_TABLE,
    TokenizedTexts,
)
from tests.llm.corpus import make_documents_df, generate_text, with_edge_case_rows
from tests.support import make_df, sort_rows, collect_sorted_rows

SPLITTERS = {
    NORMALIZE_WHITESPACE_TABLE: bytes.split,
    LOWERCASE_TABLE: lambda text: text.lower().split(),
    STRIP_PUNCTUATION_TABLE: lambda text: re.findall(
        rb"[a-z0-9\x80-\xff]+", text.lower()
    ),
}
TEXTS = st.lists(
    st.sampled_from(["a", "A", "É", "\0", ".", " ", "\n", "aaaaaaaa", "a" * 31]),
    max_size=20,
)


@settings(deadline=None, database=None)
@given(
    st.lists(TEXTS.map("".join).map(str.encode), max_size=5),
    st.sampled_from(list(SPLITTERS)),
)
def test_word_hashes_are_equal_iff_words_are_equal(texts, translation):
    tokenized = TokenizedTexts.of(texts, translation)
    expected = [SPLITTERS[translation](text) for text in texts]
    all_words = [word for doc_words in expected for word in doc_words]
    assert tokenized.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert (
        len(set(zip(all_words, tokenized.hashes)))
        == len(set(all_words))
        == len(set(tokenized.hashes))
    )


def test_blocks_receive_global_word_counts(spark, tiny_blocks, either_route):
    rows = with_edge_case_rows(
        [generate_text(seed, 200, vocabulary=500) for seed in range(40)]
    )
    tokenized_rows = [(row[0], (row[1] or "").encode().split()) for row in rows]
    counts = Counter(word for _, words in tokenized_rows for word in words)

    def lookup_totals(block):
        words = TokenizedTexts.of(block.texts())
        totals = block.totals("words", words.hashes)
        return {
            "doc_id": block.rows["doc_id"],
            "totals": build_list_array(totals, words.bounds),
        }

    blocks = BlockedTable.of(make_documents_df(spark, rows).select("doc_id", "text"))
    counted_blocks = blocks.counted(
        "words", lambda block: KeyCounts.of(TokenizedTexts.of(block.texts()).hashes)
    )
    assert counted_blocks.count > 20
    expected = [
        (doc_id, [counts[word] for word in words]) for doc_id, words in tokenized_rows
    ]
    assert collect_sorted_rows(
        counted_blocks.map(lookup_totals, "doc_id long, totals array<long>")
    ) == sort_rows(expected)


def test_shuffle_route_pre_aggregates_hot_key(spark):
    int32_max = 2**31 - 1
    requests_df = make_df(
        spark,
        REQUESTS_SCHEMA,
        [(0, block, 0, [7], [int32_max], [block + 5]) for block in range(400)],
    )
    route = ShuffleRoute(buckets=400, zones=20)
    assert route.deliver(requests_df).count() == 20
    assert collect_sorted_rows(route.answers(requests_df, add_up)) == [
        (block, [0], [400 * int32_max], [5]) for block in range(400)
    ]


def test_scan_is_split_into_size_bounded_blocks(spark, tiny_blocks):
    blocks = BlockedTable.of(
        make_documents_df(spark, ["x" * 936] * 100).select("text").coalesce(1)
    )
    sizes = np.ravel(
        collect_sorted_rows(
            blocks.map(lambda block: {"size": [len(block.rows)]}, "size long")
        )
    )
    assert sizes.sum() == 100 and sizes.max() == 8


def test_heavily_duplicated_rows_are_distributed_across_blocks(spark, tiny_blocks):
    rows = [
        *[(7, "again " * 20)] * 600,
        *[(None, "nameless " * 20)] * 600,
        *((n, "once " * 20) for n in range(600)),
    ]

    def hash_words(block):
        return TokenizedTexts.of(block.texts()).hashes

    def summarize_block(block):
        return {
            "rows": [len(block.rows)],
            "totals": [np.unique(block.totals("words", hash_words(block)))],
        }

    blocks = BlockedTable.of(make_documents_df(spark, rows).select("doc_id", "text"))
    counted_blocks = blocks.counted(
        "words", lambda block: KeyCounts.of(hash_words(block))
    )
    summaries = counted_blocks.map(
        summarize_block, "rows int, totals array<long>"
    ).collect()
    assert sum(summary.rows for summary in summaries) == len(rows)
    assert max(summary.rows for summary in summaries) < 80
    assert all(summary.totals == [600 * 20] for summary in summaries)
