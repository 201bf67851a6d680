"""Tests for stacking synthetic claims from a study's saved tables."""

from claimloom.plans.study import Study
from claimloom.sources.feeds import SOURCE_A
from tests.support import (
    listed,
    get_physical_plan,
    make_source_a_claim,
    collect_sorted_rows,
    get_shuffle_keys,
    write_tables,
)


def test_stack_saved_avoids_shuffle_on_code_and_splits_skewed_patient(
    spark, tmp_path, store
):
    claim_numbers = [f"{number:04d}" for number in range(2000)]
    claims = [
        make_source_a_claim("hot", None, "U1", claim_number=number)
        for number in claim_numbers
    ] * 2
    study = Study.from_folder(
        spark,
        write_tables(tmp_path, claim_record=claims, diag_code_list=[listed("U1")]),
    )
    stacked_df = study.stack_saved(
        {SOURCE_A: store.write("claims", SOURCE_A.claims(study.warehouse))}
    )
    assert not any(
        "code" in key for key in get_shuffle_keys(get_physical_plan(stacked_df))
    )
    rows = collect_sorted_rows(
        stacked_df.selectExpr("claim_number", "aml_group", "spark_partition_id()")
    )
    assert [row[:2] for row in rows] == [(number, "AML") for number in claim_numbers]
    assert len({partition_id for *_, partition_id in rows}) > 1
