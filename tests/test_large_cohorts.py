"""Test a study on synthetic claims whose cohort is too large to broadcast."""

from claimloom.operators.lookup import BROADCAST_LIMIT_SETTING
from claimloom.plans.study import Study
from claimloom.session import changed_settings
from tests.support import (
    listed,
    get_physical_plan,
    make_source_a_claim,
    collect_sorted_rows,
    get_shuffle_keys,
    write_tables,
)


def test_deduplication_reuses_cohort_join_shuffle(spark, tmp_path):
    claims = [
        make_source_a_claim("in", None, "U1", diagnosis_code_2="K1"),
        make_source_a_claim("out", None, "K1"),
        make_source_a_claim(None, None, "U1"),
    ]
    data_dir = write_tables(
        tmp_path, claim_record=claims * 2, diag_code_list=[listed("U1")]
    )
    with changed_settings(spark, {BROADCAST_LIMIT_SETTING: "-1"}):
        stacked_df = Study.from_folder(spark, data_dir).stacked()
    assert not any(
        "code" in key for key in get_shuffle_keys(get_physical_plan(stacked_df))
    )
    assert collect_sorted_rows(stacked_df, "patient_id", "code", "aml_group") == [
        ("in", "K1", None),
        ("in", "U1", "AML"),
    ]
