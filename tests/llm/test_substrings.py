from collections import Counter

import pytest

from claimloom.llm import queries
from claimloom.llm.substrings import (
    DIFFERENCE_COVERS,
    remove_repeated_passages,
    deduplicate_passages,
)
from tests.llm.corpus import (
    assert_matches_reference_sql,
    make_documents_df,
    mutate_text,
    generate_text,
    with_edge_case_rows,
)
from tests.support import sort_rows, collect_sorted_rows


def deduplicate_substrings_brute_force(rows, width):
    tokenized_docs = [(row[1] or "").encode().split() for row in rows]
    windows = [
        [tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)]
        for words in tokenized_docs
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for row, words, doc_windows in zip(rows, tokenized_docs, windows):
        removed_positions = {
            pos + offset
            for pos, window in enumerate(doc_windows)
            if counts[window] > 1
            for offset in range(width)
        }
        remaining_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        ).decode()
        yield row[0], len(words), len(removed_positions), (
            None if row[1] is None else remaining_text
        )


def test_difference_covers_generate_all_residues():
    for period, cover in DIFFERENCE_COVERS.items():
        assert {(left - right) % period for left in cover for right in cover} == set(
            range(period)
        )


@pytest.mark.parametrize("width", [3, 35, 50])
def test_matches_brute_force_at_every_alignment(spark, tiny_blocks, width):
    """Check repeated passages of `width - 1` and `width` words at all relative offsets."""
    texts = []
    for i in range(130):
        passage = generate_text(1000 + i, width - i % 2)
        texts += [
            f"{generate_text(i, i % 7)} {passage}",
            f"{generate_text(-9 - i, i // 2)} {passage} end",
        ]
    base_text = generate_text(5000, 150)
    texts += [
        "ha " * (width + 1),
        "ho " * width,
        base_text.upper(),
        f"{generate_text(5001, 60)}\n" * 2,
    ]
    rows = with_edge_case_rows(
        [
            *texts,
            *(mutate_text(base_text, seed, 3) for seed in range(30)),
            *[generate_text(5002, 80)] * 150,
        ]
    )
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows), width, keep_layout=False
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "n_words", "n_removed", "text"
    ) == sort_rows(deduplicate_substrings_brute_force(rows, width))


def test_reports_spans_and_preserves_whitespace_and_other_columns(spark):
    docs_df = make_documents_df(
        spark, ["One\n a b c\ttwo\n\na b c", "a b c", "  fine  as it is\n", None]
    )
    results_by_id = {
        row.doc_id: row for row in remove_repeated_passages(docs_df, 3).collect()
    }
    assert [tuple(span) for span in results_by_id[0].spans] == [(1, 4), (5, 8)]
    deduplicated_df = deduplicate_passages(docs_df, 3)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (0, "One\n two\n\n", "clash"),
        (2, "  fine  as it is\n", "clash"),
        (3, None, "clash"),
    ]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "n_words") == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_reference_sql(
        queries.repeated_passages(spark, small_dir), "repeated_passages", small_dir
    )
