"""Test co-occurrence counts on synthetic patient histories, one of which is too long for a single task."""

from collections import Counter

from claimloom.models.embeddings import count_cooccurrences
from tests.support import (
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    get_shuffle_keys,
)


def test_cooccurrence_counts_shuffle_by_word_and_handle_long_and_short_histories(spark):
    histories = {0: range(4000), 1: range(0, 4000, 333), 2: [5]}
    rows = [
        (patient, offset, offset % 23)
        for patient, offsets in histories.items()
        for offset in offsets
    ]
    events_df = make_df(spark, "patient long, offset int, word long", rows)
    counts_df = count_cooccurrences(
        events_df.selectExpr("*", "date_add(DATE '2000-01-01', offset) AS claim_date")
    )
    assert {"word"} in get_shuffle_keys(get_physical_plan(counts_df))
    pair_counts = Counter(
        tuple(sorted((left_offset % 23, right_offset % 23)))
        for offsets in histories.values()
        for lag in range(1, 6)
        for left_offset, right_offset in zip(offsets, offsets[lag:])
    )
    assert collect_sorted_rows(counts_df) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if pair[0] != pair[1]
    )
