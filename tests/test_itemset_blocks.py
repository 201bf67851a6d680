"""Test frequent itemset mining on synthetic patient histories that span multiple blocks."""

import random
from collections import Counter
from itertools import combinations

from claimloom.patterns import itemsets
from tests.support import make_df, collect_sorted_rows


def test_support_counts_across_blocks_and_chunks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "PATIENTS_PER_BLOCK", 100)
    monkeypatch.setattr(itemsets, "SETS_PER_TASK", 200)
    rng = random.Random(1)
    histories = [
        sorted({f"K{int(25 * rng.random() ** 2)}" for _ in range(rng.randrange(1, 12))})
        for _ in range(300)
    ]
    rows = [
        (str(patient), code)
        for patient, codes in enumerate(histories)
        for code in codes
    ]
    itemsets_df = itemsets.find_frequent_code_sets(
        make_df(spark, "patient_id string, code string", rows * 2)
    )
    support_counts = Counter(
        subset
        for codes in histories
        for size in (2, 3, 4)
        for subset in combinations(codes, size)
    )
    expected = sorted(
        (list(subset), len(subset), count)
        for subset, count in support_counts.items()
        if count >= 10
    )
    assert collect_sorted_rows(itemsets_df) == expected and {
        size for _, size, _ in expected
    } == {2, 3, 4}
