"""Tests for the standard study rules and the design options that override them, on synthetic claims."""

import re
from dataclasses import replace
from itertools import pairwise

import pytest

from claimloom.functions.codes import CodeMatch
from claimloom.operators.flags import Lookback
from claimloom.plans.design import STANDARD_DESIGN
from claimloom.plans.population import Population
from claimloom.plans.study import Study
from claimloom.session import changed_settings
from claimloom.sources.feeds import SOURCE_A, SOURCE_C
from claimloom.sources.warehouse import Warehouse
from tests.support import (
    parse_date,
    make_source_c_patient,
    make_source_b_header,
    listed,
    parse_datetime,
    get_physical_plan,
    make_source_a_claim,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    folder = write_tables(
        tmp_path_factory.mktemp("study"),
        diag_code_list=[
            listed("U1"),
            listed("U1"),
            listed("U2", "aml"),
            listed("555", "OTHER_ML"),
        ],
        claim_record=[
            make_source_a_claim("month_end", "2017-01-31", "K1"),
            make_source_a_claim("month_end", "2017-02-01", "U1", diagnosis_code_8="U1"),
            make_source_a_claim("lower_case", "2017-01-01", "u1"),
            make_source_a_claim("dotted_in_a", "2017-01-01", "U.1"),
            make_source_a_claim(
                "lookalike", "2017-01-01", "U2", other_proc_code_10="555"
            ),
            make_source_a_claim("unnumbered", "2017-01-01", "U1", claim_number=None),
            make_source_a_claim("found_in_b", "2016-01-01", "K1", claim_number="1"),
            make_source_a_claim("found_in_c", "2016-01-01", "K1"),
            make_source_a_claim("x1", "2017-01-01", "U1", member_adr_zip="23"),
            make_source_a_claim("x12", "2015-01-01", "K1", member_adr_zip="3"),
            make_source_a_claim(None, "2017-01-01", "U1"),
        ],
        claims_header=[
            make_source_b_header(
                1, "found_in_b", "U1", createdate=parse_datetime("2017-03-01T10:00")
            )
        ],
        vw_patient=[make_source_c_patient(5, "found_in_c", "2017-04-01")],
        vw_diagnosis=[{"claimid": 5, "diagnosiscode": " u.1"}],
        vw_serviceline=[
            {"claimid": 5, "servicestart": "20170330", "procedurecode": "null"}
        ],
    )
    return Warehouse.from_folder(spark, folder)


def flagged(warehouse, design=STANDARD_DESIGN):
    return {
        row.patient_id: row
        for row in Study(warehouse, design=design).flagged().collect()
    }


def make_design_with_source_c(**overrides):
    return STANDARD_DESIGN.with_sources(
        lambda source: replace(source, **overrides) if source is SOURCE_C else source
    )


@pytest.fixture(scope="module")
def standard(warehouse):
    return flagged(warehouse)


def test_qualifying_code_can_remain_untagged_unless_matching_is_unified(
    warehouse, standard
):
    assert (
        standard["lower_case"].ml_any is None and standard["found_in_c"].ml_any is None
    )
    assert "dotted_in_a" not in standard and None not in standard
    unified_flags = flagged(warehouse, STANDARD_DESIGN.with_matching(CodeMatch.CLEANED))
    assert [
        unified_flags[patient_id].aml
        for patient_id in ("lower_case", "found_in_c", "dotted_in_a")
    ] == [1, 1, 1]


def test_source_c_patients_get_claims_from_other_feeds_only_when_lists_are_pooled(
    warehouse, standard
):
    assert standard["found_in_b"].first_claim_date == parse_date("2016-01-01")
    assert standard["found_in_c"].first_claim_date is None
    pooled_flags = flagged(warehouse, STANDARD_DESIGN.pooled())
    assert pooled_flags["found_in_c"].first_claim_date == parse_date("2016-01-01")


def test_procedures_are_tagged_unless_disabled(warehouse, standard):
    assert standard["lookalike"].other_ml == 1
    diagnosis_only_flags = flagged(
        warehouse, replace(STANDARD_DESIGN, tag_procedures=False)
    )
    assert diagnosis_only_flags["lookalike"].other_ml is None


def test_null_sentinels_and_extra_date_formats_are_parsed_only_when_configured(
    warehouse, standard
):
    assert (
        standard["found_in_c"].px_claim_count,
        standard["found_in_c"].last_claim_date,
    ) == (1, None)
    lenient_flags = flagged(
        warehouse,
        make_design_with_source_c(missing_codes=("NULL",), date_formats=("yyyyMMdd",)),
    )
    assert lenient_flags["found_in_c"].px_claim_count == 0
    assert lenient_flags["found_in_c"].last_claim_date == parse_date("2017-03-30")


def test_concatenated_patient_ids_collide_without_separator(warehouse, standard):
    assert standard["x123"].first_claim_date == parse_date("2015-01-01")
    design_with_separator = STANDARD_DESIGN.with_sources(
        lambda source: replace(source, patient=replace(source.patient, separator="|"))
    )
    assert flagged(warehouse, design_with_separator)[
        "x1|23"
    ].first_claim_date == parse_date("2017-01-01")


def test_group_match_is_case_insensitive_for_aml_any_but_not_aml(standard):
    assert (standard["lookalike"].aml_any, standard["lookalike"].aml) == (1, None)


def test_claim_with_null_number_sets_init_date_but_not_flag(standard):
    assert (standard["unnumbered"].aml, standard["unnumbered"].aml_init_date) == (
        None,
        parse_date("2017-01-01"),
    )


def test_counts_deduplicate_repeated_codes_and_claim_numbers_shared_across_feeds(
    standard,
):
    assert standard["month_end"].claim_count == 2
    assert (
        standard["found_in_b"].claim_count,
        standard["found_in_b"].dx_claim_count,
    ) == (2, 1)


@pytest.mark.parametrize(
    ("lookback", "expected"),
    [
        (Lookback(), ["found_in_b", "month_end", "x123"]),
        (Lookback(whole_months=True), ["found_in_b", "x123"]),
        (Lookback(min_months=15), ["x123"]),
    ],
)
def test_lookback_determines_new_patients(warehouse, lookback, expected):
    new_patients_df = Study(
        warehouse, design=replace(STANDARD_DESIGN, lookback=lookback)
    ).new_patients()
    assert [
        patient_id
        for (patient_id,) in collect_sorted_rows(new_patients_df, "patient_id")
    ] == expected


def test_nine_diagnosis_columns_are_matched_with_one_pruned_scan_and_hash_join(
    warehouse,
):
    cohort_df = SOURCE_A.cohort(warehouse, warehouse["diag_code_list"])
    plan = get_physical_plan(cohort_df)
    assert plan.count("FileScan") == 2 and "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan and "procedure" not in plan


def test_non_cohort_lines_are_filtered_before_any_shuffle(spark, warehouse):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(Study(warehouse).codes())
    operators = re.findall("Exchange hash|BroadcastHashJoin|FileScan", plan)
    assert {parent for parent, child in pairwise(operators) if child == "FileScan"} == {
        "BroadcastHashJoin"
    }


def test_population_is_stacked_without_nested_loop_joins_or_python_udfs(
    warehouse, without_broadcasts
):
    plan = get_physical_plan(Population(warehouse).codes())
    assert plan.count("FileScan parquet [claim_number") == 1
    assert not any(
        operator in plan for operator in ("NestedLoop", "Cartesian", "Python")
    )
