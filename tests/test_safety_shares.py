"""Tests for safety screening on skewed data where all synthetic patients start the same drug."""

from claimloom.patterns import safety
from tests.support import get_physical_plan, collect_sorted_rows, get_shuffle_keys


def test_skewed_exposure_is_salted_and_partial_counts_sum_correctly(spark, monkeypatch):
    monkeypatch.setattr(safety, "EXPOSED_PER_TASK", 50, raising=False)
    history_expr = "stack(4, 'diag', 'first', -400L, 'drug', 'X', 0L, 'diag', 'K', id - 190, 'diag', 'last', 400L)"
    events_df = (
        spark.range(300)
        .selectExpr(
            "string(id) AS patient_id", f"{history_expr} AS (code_type, code, offset)"
        )
        .selectExpr("*", "date_add(DATE '2016-01-01', int(offset)) AS claim_date")
    )
    ratios_df = safety.compute_sequence_ratios(events_df)
    assert {*safety.EXPOSURE_COLUMNS, "share"} in get_shuffle_keys(
        get_physical_plan(ratios_df)
    )
    assert collect_sorted_rows(ratios_df) == [
        ("drug", "X", "K", 300, 109, 180, 109.5 / 180.5)
    ]
