"""Tests for code set cohorts on synthetic events heavily skewed toward one patient."""

from claimloom.cohorts.code_sets import build_code_set_cohorts
from tests.support import parse_date, get_physical_plan, collect_sorted_rows


def test_counts_distinct_days_and_claims_without_expand(spark):
    events_df = spark.range(6001).selectExpr(
        "'heart' AS set_name",
        "if(id < 6000, 'hot', 'blank') AS patient_id",
        "if(id < 3000, 'CONDOR', 'VULTURE') AS source",
        "string(nullif(id % 1000, 0)) AS claim_number",
        "if(id < 6000, date_add(DATE '2017-01-01', int(id % 31)), NULL) AS claim_date",
    )
    cohorts_df = build_code_set_cohorts(events_df)
    assert "Expand" not in get_physical_plan(cohorts_df)
    assert collect_sorted_rows(cohorts_df) == [
        ("heart", "blank", None, None, 0, 0),
        ("heart", "hot", parse_date("2017-01-01"), parse_date("2017-01-31"), 31, 1998),
    ]
