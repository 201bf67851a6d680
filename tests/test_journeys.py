"""Test control matching and the day thresholds for diagnosis confirmation, lines of therapy and stays."""

import datetime as dt
from collections import Counter, defaultdict

from claimloom.cohorts.controls import match_controls, matched_controls
from claimloom.cohorts.index import get_confirmed_patients
from claimloom.cohorts.linked import linked_cohort_index
from claimloom.definitions import load_sql_definition
from claimloom.journeys.history import get_activity_periods
from claimloom.journeys.stays import merge_stays
from claimloom.journeys.treatment import kaplan_meier, build_therapy_lines
from claimloom.patterns.safety import compute_sequence_ratios
from tests.support import (
    parse_date,
    make_source_c_patient,
    make_df,
    listed,
    make_source_a_claim,
    collect_sorted_rows,
    fetch_sql_rows,
    write_tables,
)


def date_from_offset(days: int) -> dt.date:
    return dt.date(2016, 1, 1) + dt.timedelta(days)


def test_confirmation_requires_any_two_diagnoses_30_to_365_days_apart(spark):
    offsets_by_patient = {
        "soon": [0, 29],
        "late": [0, 366],
        "skips": [0, 10, 30, 40],
        "second": [0, 400, 765],
    }
    rows = [
        (patient, date_from_offset(offset))
        for patient, offsets in offsets_by_patient.items()
        for offset in offsets * 2
    ]
    confirmed_df = get_confirmed_patients(
        make_df(spark, "patient_id string, claim_date date", rows)
    )
    assert collect_sorted_rows(confirmed_df) == [
        ("second", date_from_offset(400), date_from_offset(765), 1),
        ("skips", date_from_offset(0), date_from_offset(30), 0),
    ]


def test_observation_period_splits_on_gap_over_180_days(spark):
    claims_df = make_df(
        spark,
        "patient_id string, claim_date date",
        [("p", date_from_offset(n)) for n in (0, 0, 180, 361)],
    )
    assert collect_sorted_rows(get_activity_periods(claims_df)) == [
        ("p", 1, date_from_offset(0), date_from_offset(180), 2),
        ("p", 2, date_from_offset(361), date_from_offset(361), 1),
    ]


def test_adjacent_claims_merge_and_readmission_window_is_30_days(spark):
    claims = [("a", 0, 4), ("a", 5, 6), (None, 2, 3), ("b", 36, 36), ("c", 67, 67)]
    schema = "patient_id string, claim_number string, first_day date, last_day date"
    stays_df = merge_stays(
        make_df(
            spark,
            schema,
            [
                ("p", claim, date_from_offset(start), date_from_offset(end))
                for claim, start, end in claims
            ],
        )
    )
    assert collect_sorted_rows(stays_df) == [
        ("p", date_from_offset(0), date_from_offset(6), 1, True),
        ("p", date_from_offset(36), date_from_offset(36), 1, False),
        ("p", date_from_offset(67), date_from_offset(67), 1, False),
    ]


def test_therapy_line_ends_on_new_agent_after_28_days_or_gap_over_90_days(spark):
    administrations = [
        (-1, "z"),
        (0, "b"),
        (27, "a"),
        (117, "a"),
        (208, "a"),
        (236, "a"),
        (236, "c"),
    ]
    schema = "patient_id string, index_date date, claim_date date, set_name string"
    lines_df = build_therapy_lines(
        make_df(
            spark,
            schema,
            [
                ("p", date_from_offset(0), date_from_offset(n), agent)
                for n, agent in administrations
            ],
        )
    )
    assert collect_sorted_rows(lines_df) == [
        ("p", 1, date_from_offset(0), date_from_offset(117), "a+b", 3),
        ("p", 2, date_from_offset(208), date_from_offset(208), "a", 1),
        ("p", 3, date_from_offset(236), date_from_offset(236), "a+c", 1),
    ]


def test_kaplan_meier_keeps_patients_at_risk_on_censoring_day_and_can_reach_zero(spark):
    rows = [
        ("g", 1, False),
        ("g", 5, True),
        ("g", 5, False),
        ("g", 7, False),
        ("g", 9, True),
    ]
    curve_df = kaplan_meier(
        make_df(spark, "index_group string, follow_up_days int, treated boolean", rows)
    )
    assert collect_sorted_rows(curve_df) == [("g", 5, 4, 1, 0.75), ("g", 9, 1, 1, 0.0)]


def test_scarce_controls_are_assigned_in_case_order_regardless_of_partitioning(spark):
    stratum_sizes = {
        "plenty": (2, 9),
        "scarce": (3, 4),
        "none": (1, 0),
        "no cases": (0, 2),
    }
    rows = [
        (f"{stratum} {is_case} {n}", stratum, is_case)
        for stratum, counts in stratum_sizes.items()
        for is_case, count in zip((True, False), counts)
        for n in range(count)
    ]
    patients_df = make_df(
        spark, "patient_id string, stratum string, is_case boolean", rows
    )
    matches = collect_sorted_rows(match_controls(patients_df, ["stratum"]))
    assert [count for _, _, count, _ in matches] == [0, 3, 3, 2, 1, 1]
    assert matches == collect_sorted_rows(
        match_controls(patients_df.repartition(3), ["stratum"])
    )


def test_controls_are_matched_within_stratum_without_replacement(spark, medium_dir):
    cases = {
        row[0]
        for row in fetch_sql_rows(medium_dir, load_sql_definition("clean_cohort_index"))
    }
    dates_by_patient = defaultdict(set)
    for patient, _, date, *_ in fetch_sql_rows(
        medium_dir, load_sql_definition("population_claim_codes")
    ):
        if date:
            dates_by_patient[patient].add(date)
    strata = {
        p: (min(dates).year, max(dates).year, len(dates).bit_length() - 1)
        for p, dates in dates_by_patient.items()
    }
    stratum_sizes = Counter(
        (stratum, patient in cases) for patient, stratum in strata.items()
    )

    matches = collect_sorted_rows(matched_controls(spark, medium_dir))
    assert [row[0] for row in matches] == sorted(cases)
    for patient, *stratum, count, controls in matches:
        assert {strata[member] for member in [patient, *controls]} == {tuple(stratum)}
        assert controls == sorted(controls) and count == len(controls)
    assigned_controls = [control for *_, controls in matches for control in controls]
    assert len(assigned_controls) == len(set(assigned_controls) - cases)
    expected_counts = {
        stratum: min(stratum_sizes[stratum, False], 3 * stratum_sizes[stratum, True])
        for stratum in strata.values()
    }
    assert Counter(strata[control] for control in assigned_controls) == Counter(
        expected_counts
    )


def test_sequence_ratio_counts_onsets_within_fully_observed_180_day_windows(spark):
    def make_history(patient, onset, first_offset=-180, last_offset=180):
        events = [
            (first_offset, "proc", "first"),
            (0, "drug", "X"),
            (9, "drug", "X"),
            (last_offset, "proc", "last"),
        ]
        return [
            (patient, *event)
            for event in [*events, (onset, "diag", "K"), (last_offset, "diag", "K")]
        ]

    rows = [
        row
        for n, onset in enumerate([1, 1, 90, 180, -180, 0])
        for row in make_history(f"p{n}", onset)
    ]
    rows += (
        make_history("late", 181, last_offset=181)
        + make_history("new", 1, first_offset=-179)
        + make_history("gone", 1, last_offset=179)
    )
    events_df = make_df(
        spark, "patient_id string, offset int, code_type string, code string", rows
    )
    dated_df = events_df.selectExpr(
        "*", "date_add(DATE '2016-07-01', offset) AS claim_date"
    )
    assert collect_sorted_rows(compute_sequence_ratios(dated_df)) == [
        ("drug", "X", "K", 7, 4, 1, 3.0)
    ]


def test_changed_token_or_zip_creates_false_new_patient(spark, tmp_path):
    claims = [
        make_source_a_claim("old", "2015-03-01", "U1"),
        make_source_a_claim("000", "2016-01-01", "U1", member_adr_zip="1"),
    ]
    claims += [
        make_source_a_claim("new", "2016-01-01", "K1"),
        make_source_a_claim("new", "2016-02-01", "U1"),
        make_source_a_claim("000"),
    ]
    patient_records = [
        make_source_c_patient(1, "old", None, key2=" x", zip3="9"),
        make_source_c_patient(2, "new", None, key2="x", zip3=None),
    ]
    data_dir = write_tables(
        tmp_path,
        claim_record=claims,
        vw_patient=patient_records,
        diag_code_list=[listed("U1")],
    )
    columns = (
        "person_id",
        "patient_ids",
        "index_date",
        "diagnosis_days",
        "is_new",
        "new_ids",
        "false_new_ids",
    )
    assert collect_sorted_rows(linked_cohort_index(spark, data_dir), *columns) == [
        ("0001", ["0001"], parse_date("2016-01-01"), 1, False, 0, 0),
        ("new", ["new", "old", "old9"], parse_date("2015-03-01"), 2, False, 1, 1),
    ]
