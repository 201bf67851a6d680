"""Tests comparing job output with hand-calculated results for five synthetic patients.

Broadcast joins are disabled, so these tests also exercise the query plans used for large datasets.
"""

import pytest

from claimloom.jobs import JOBS
from claimloom.session import changed_settings
from tests.support import (
    NO_BROADCAST_SETTINGS,
    parse_date,
    make_source_c_patient,
    make_source_b_header,
    sort_rows,
    listed,
    parse_datetime,
    make_source_a_claim,
    collect_sorted_rows,
    submit_for_selected_tests,
    write_tables,
)

TABLES = {
    "diag_code_list": [
        listed("U1"),
        listed("U1"),
        listed("U2", "OTHER_ML"),
        listed("U9"),
    ],
    "code_sets": [
        {
            "set_name": "heart",
            "set_role": "condition",
            "code_type": "diag",
            "code": "k.1",
        }
    ],
    "claim_record": [
        make_source_a_claim("ann", "2016-01-31", "K1", attending_pr_npi="D1"),
        make_source_a_claim(
            "ann",
            "2016-02-01",
            "U1",
            attending_pr_npi="D2",
            received_at=parse_datetime("2016-06-01"),
        ),
        make_source_a_claim(
            "ann",
            "2016-04-01",
            "U2",
            attending_pr_npi="D2",
            referring_pr_npi="D1",
            claim_number="1",
        ),
        make_source_a_claim(
            "ann", "2016-04-01", principal_procedure="P1", claim_number="1"
        ),
        make_source_a_claim("bob", "2016-03-05", principal_procedure="U2"),
        make_source_a_claim("bob", "2016-03-10", "u1", attending_pr_npi="0000000000"),
        make_source_a_claim(
            "cy", "2016-05-01", "U1.5", attending_pr_npi="D3", referring_pr_npi="D1"
        ),
        make_source_a_claim("c", member_adr_zip="y"),
        make_source_a_claim("dee", None, "U1", attending_pr_npi="D3"),
    ],
    "claims_header": [
        make_source_b_header(1, "ann", createdate=parse_datetime("2016-04-02"))
    ],
    "claims_detail": [
        {
            "entityid": 1,
            "servicefromdate": parse_datetime("2016-04-01"),
            "stdchglinehcpcsprocedurecode": "P1",
        },
        {"entityid": 9},
    ],
    "vw_patient": [
        *[make_source_c_patient(5, "eve", "2016-06-01")] * 2,
        make_source_c_patient(6, "bob", "2016-07-01"),
    ],
    "vw_diagnosis": [{"claimid": 5, "diagnosiscode": "U.2"}],
}
JAN_31, FEB_1, MAR_5, MAR_10, APR_1, MAY_1, JUN_1, JUL_1 = (
    parse_date(f"2016-{month_day}")
    for month_day in (
        "01-31",
        "02-01",
        "03-05",
        "03-10",
        "04-01",
        "05-01",
        "06-01",
        "07-01",
    )
)
SINGLE_SOURCE_CUBE = [
    (0, "AML", None, 1, 1),
    (0, "AML", 2016, 1, 1),
    (0, "OTHER_ML", 2016, 2, 2),
    (1, "AML", None, 2, 2),
    (1, "OTHER_ML", None, 2, 2),
    (2, None, None, 1, 1),
    (2, None, 2016, 2, 3),
    (3, None, None, 3, 4),
]
EXPECTED = {
    "cohort_attrition": [
        (1, "any_claim", 5, 0),
        (2, "listed", 4, 1),
        (3, "flagged", 4, 0),
        (4, "ml_any", 3, 1),
        (5, "aml_any", 2, 1),
        (6, "dated", 1, 1),
        (7, "new", 1, 0),
    ],
    "cohort_summary_cube": [
        (grouping_id + source_bit, source, *rest)
        for source_bit, source in ((0, "CONDOR"), (4, None))
        for grouping_id, *rest in SINGLE_SOURCE_CUBE
    ],
    "cohort_source_overlap": [
        ("listed", "seen", "absent", 1),
        ("listed", "absent", "seen", 1),
        ("listed", "absent", "absent", 1),
        ("absent", "absent", "listed", 1),
    ],
    "monthly_prevalence": [(201602, 1, 1, 0), (201603, 1, 0, 0), (201604, 1, 0, 1)],
    "utilization_around_index": [
        (-1, 1, 1, 1.0),
        (0, 1, 1, 1.0),
        (1, 1, 0, 0.0),
        (2, 1, 2, 2.0),
    ],
    "group_transitions": [("AML", "OTHER_ML", 1, 60.0)],
    "lookback_sensitivity": [
        ("calendar", 0, 201602, 1),
        ("calendar", 1, 201602, 1),
        ("whole", 0, 201602, 1),
    ],
    "monthly_count_restatement": [(201602, 0, 1, 1, 0)],
    "incidence_by_area": [("", 2016, 3, 1, 1000 / 3)],
    "monthly_new_patients_by_flag": [
        *((flag, 201602, 1, 1) for flag in ("ml_any", "aml_any", "aml")),
        ("other_ml", 201604, 1, 1),
    ],
    "study_design_sensitivity": [
        (design, 1, 0, 0, 0)
        for design in ("pooled_lists", "cleaned_codes", "diagnoses_only", "strict")
    ],
    "prefix_code_cohort": [
        ("ann", "AML", FEB_1, 1, False),
        ("ann", "OTHER_ML", APR_1, 1, False),
        ("bob", "AML", MAR_10, 1, False),
        ("cy", "AML", MAY_1, 1, True),
        ("dee", "AML", None, 1, False),
        ("eve", "OTHER_ML", JUN_1, 1, False),
    ],
    "code_set_cohorts": [("heart", "ann", JAN_31, JAN_31, 1, 1)],
    "pooled_cohort_claim_counts": [
        ("ann", "CONDOR", 3, JAN_31, APR_1, False),
        ("ann", "ALBATROSS", 1, APR_1, APR_1, False),
        ("bob", "CONDOR", 2, MAR_5, MAR_10, False),
        ("bob", "VULTURE", 1, JUL_1, JUL_1, True),
        ("dee", "CONDOR", 1, None, None, False),
        ("eve", "VULTURE", 1, JUN_1, JUN_1, False),
    ],
    "code_list_impact": [("U1", 2, 1, 1), ("U2", 2, 1, 0), ("U9", 0, 0, 0)],
    "untagged_code_near_misses": [
        ("CONDOR", "u1", "U1", 1, 1),
        ("VULTURE", "U.2", "U2", 1, 1),
    ],
    "procedure_driven_flags": [
        ("bob", "OTHER_ML", "procedure_only", 0, 1, None, MAR_5)
    ],
    "claim_link_audit": [
        ("claims_detail", 9, "orphan", 0, 1),
        ("vw_diagnosis", 5, "multiplied", 2, 1),
        ("vw_diagnosis", 6, "childless", 1, 0),
        ("vw_serviceline", 5, "childless", 2, 0),
        ("vw_serviceline", 6, "childless", 1, 0),
    ],
    "cross_source_duplicate_services": [
        ("ann", APR_1, "P1", ["ALBATROSS", "CONDOR"], 2, True)
    ],
    "patient_key_collisions": [("cy", 2, ["c", "cy"], 2)],
    "baseline_conditions": [
        ("ann", FEB_1, ["heart"], 1, 1, False),
        ("bob", MAR_10, [], 0, 1, False),
        ("eve", JUN_1, [], 0, 0, False),
    ],
    "top_codes_after_index": [
        ("AML", "diag", 1, "U1", 2, 1.0),
        ("AML", "diag", 2, "U2", 1, 0.5),
        ("AML", "proc", 1, "P1", 1, 0.5),
        ("OTHER_ML", "diag", 1, "U2", 1, 1.0),
    ],
    "code_enrichment": [
        ("diag", "K1", 1, 0, 3.0),
        ("diag", "U1", 2, 1, 5 / 3),
        ("diag", "U2", 2, 0, 25 / 3),
        ("proc", "P1", 1, 0, 3.0),
        ("proc", "U2", 1, 0, 3.0),
    ],
    "index_provider": [
        ("ann", FEB_1, "D2", "D1", JAN_31),
        ("bob", MAR_10, None, None, None),
        ("eve", JUN_1, None, None, None),
    ],
    "provider_ranking": [("D2", 1, 2, 1, 10), ("D3", 1, 1, 1, 10)],
    "referral_edges": [("D1", "D2", 1, 0.5), ("D1", "D3", 1, 0.5)],
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory, request):
    folder = write_tables(tmp_path_factory.mktemp("example"), **TABLES)
    with changed_settings(spark, NO_BROADCAST_SETTINGS):
        return submit_for_selected_tests(
            request, lambda name: collect_sorted_rows(JOBS[name](spark, folder))
        )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_hand_calculated_result(outcomes, name):
    assert outcomes[name].result() == sort_rows(EXPECTED[name])
