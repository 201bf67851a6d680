import math
import re

import pytest

from claimloom.llm import queries
from claimloom.llm.decontamination import find_benchmark_overlap
from tests.llm.corpus import (
    assert_matches_reference_sql,
    assert_no_python_udfs_or_cartesian,
    make_documents_df,
    mutate_text,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import make_df, sort_rows, collect_sorted_rows

# Synthetic benchmark with long, short, overlapping, duplicate, empty and null-ID items.
QUESTION = generate_text(1, 25)
ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (20, f"{QUESTION} and two more"),
    (3, "Two plus TWO?"),
    (4, "Éclair"),
    (5, "a b a b a b a b a c"),
    (6, "?!"),
    (7, None),
    (None, "no name"),
]


def make_benchmark_df(spark, items=ITEMS):
    return with_conflicting_columns(make_df(spark, "item_id long, text string", items))


def find_contamination_brute_force(rows, containment):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    items = [(item_id, tokenize(text)) for item_id, text in ITEMS]
    windows = [
        (item_id, words[pos : pos + 10])
        for item_id, words in items
        for pos in range(max(len(words) - 9, 1))
    ]
    for doc_id, text in {row[:2] for row in rows}:
        words, hit_positions, matched_ids = tokenize(text), set(), set()
        for item_id, window in windows:
            width, vocabulary = min(3, len(window)), set(window)
            offsets = range(len(window) - width + 1)
            candidate_starts = {
                pos - offset
                for pos, word in enumerate(words)
                if word in vocabulary
                for offset in offsets
            }
            for pos in candidate_starts & set(range(len(words) - len(window) + 1)):
                match_count = sum(
                    words[pos + k : pos + k + width] == window[k : k + width]
                    for k in offsets
                )
                if match_count >= math.ceil(containment * len(offsets)):
                    hit_positions.update(range(pos, pos + len(window)))
                    matched_ids.add(item_id)
        yield doc_id, len(words), len(hit_positions), sorted(
            matched_ids - {None}
        ), bool(hit_positions)


def assert_equals_brute_force(spark, containment):
    words = QUESTION.split()
    texts = [
        f"{generate_text(2, 30)} {QUESTION.upper()}, {generate_text(3, 5)}\n{'-'.join(words[3:14])}"
    ]
    texts += [
        " ".join(words[start : start + length])
        for start in (0, 7, 15)
        for length in (9, 10)
    ]
    texts += [
        f"{generate_text(seed, 4)} {mutate_text(QUESTION, seed, 2)} {generate_text(-seed, 4)}"
        for seed in range(10, 25)
    ]
    texts += [
        "two plus two plus two",
        "two plus",
        "éclair",
        "ÉCLAIR!",
        "b a b a b a c a b a",
        "No-name",
    ]
    rows = with_edge_case_rows(texts)
    overlap_df = find_benchmark_overlap(
        make_documents_df(spark, rows),
        make_benchmark_df(spark),
        min_containment=containment,
    )
    assert collect_sorted_rows(overlap_df.drop("spans")) == sort_rows(
        find_contamination_brute_force(rows, containment)
    )
    assert_no_python_udfs_or_cartesian(overlap_df)


@pytest.mark.parametrize("containment", [1.0, 0.6])
def test_overlap_matches_brute_force(spark, containment):
    assert_equals_brute_force(spark, containment)


def test_overlap_matches_brute_force_without_broadcast(spark, without_broadcasts):
    assert_equals_brute_force(spark, 1.0)


def test_spans_are_merged(spark):
    [row] = find_benchmark_overlap(
        make_documents_df(spark, [f"x {QUESTION} Éclair y no name"]),
        make_benchmark_df(spark),
    ).collect()
    assert [tuple(span) for span in row.spans] == [(1, 27), (28, 30)]


def test_handles_long_document_with_many_hits(spark):
    [row] = find_benchmark_overlap(
        make_documents_df(spark, ["Éclair or " * 100_000]), make_benchmark_df(spark)
    ).collect()
    assert (row.n_words, row.n_hit, len(row.spans), row.item_ids) == (
        200_000,
        100_000,
        100_000,
        [4],
    )


def test_handles_empty_tables(spark):
    assert (
        find_benchmark_overlap(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).collect()
        == []
    )
    overlap_df = find_benchmark_overlap(
        make_documents_df(spark, ["a b", None]), make_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(overlap_df) == [
        (0, 2, [], 0, [], False),
        (1, 0, [], 0, [], False),
    ]


def test_query_matches_reference_sql(spark, small_dir):
    result_df = queries.benchmark_contamination(spark, small_dir)
    assert_matches_reference_sql(result_df, "benchmark_contamination", small_dir)
