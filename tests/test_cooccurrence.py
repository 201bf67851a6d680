"""Tests for code co-occurrence on synthetic claims that reuse claim numbers across patients and feeds."""

from claimloom.patterns.associations import find_cooccurring_codes
from tests.support import make_df, get_physical_plan, collect_sorted_rows


def test_claims_remain_distinct_after_key_columns_are_dropped(spark):
    claims = [
        (source, patient, "1") for source in ("CONDOR", "VULTURE") for patient in "abc"
    ]
    rows = [(*claim, code) for claim in claims for code in ("K1", "K2", "K2")]
    rows += [
        ("CONDOR", "a", "2", "K1"),
        ("CONDOR", "a", "3", "K3"),
        ("CONDOR", "a", None, "K2"),
    ]
    pairs_df = find_cooccurring_codes(
        make_df(
            spark,
            "source string, patient_id string, claim_number string, code string",
            rows,
        )
    )
    assert "patient_id" not in get_physical_plan(pairs_df)
    assert collect_sorted_rows(pairs_df) == [("K1", "K2", 6, 7, 6, 48 / 42)]
