"""Test outputs consumed by external tools and downstream jobs: Parquet folders, catalog tables and the data mart."""

from pathlib import Path

import pytest

from claimloom.exports.mart import ClaimsMart, claims_data_mart
from claimloom.jobs import JOBS
from claimloom.plans.chain import run_saved_step
from claimloom.plans.population import population_claim_codes
from claimloom.plans.run import cohort_study_run, publish_study
from claimloom.sources.schemas import CLAIM_SCHEMAS
from tests.support import (
    parse_date,
    make_source_c_patient,
    make_df,
    make_source_b_header,
    listed,
    get_physical_plan,
    make_source_a_claim,
    collect_sorted_rows,
    write_tables,
)

TABLES = {
    "diag_code_list": [listed("U1")],
    "claim_record": [
        make_source_a_claim("p", "2016-01-01", "K1", billing_pr_npi="D1"),
        make_source_a_claim("p", "2016-03-01", "U1"),
    ],
    "claims_header": [
        make_source_b_header(1, "", "K1"),
        make_source_b_header(2, "p", "A1"),
    ],
    "vw_patient": [make_source_c_patient(3, "a", "2016-01-01")],
    "vw_serviceline": [{"claimid": 3, "procedurecode": "K1", "drugcode": "007"}],
}


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(tmp_path / "data", **TABLES)


def test_publish_replaces_or_drops_stale_tables_without_deleting_files(
    spark, data_dir, tmp_path
):
    spark.sql("CREATE DATABASE raw")
    spark.sql(f"CREATE DATABASE study LOCATION '{tmp_path}/study'")
    for table in (*CLAIM_SCHEMAS, "diag_code_list"):
        database = "raw" if table in CLAIM_SCHEMAS else "study"
        spark.catalog.createTable(f"{database}.{table}", f"{data_dir}/{table}.parquet")
    stale_df = make_df(spark, "patient_id string", [("stale",)])
    for table in ("cohort_source_a", "cohort_combined"):
        stale_df.write.saveAsTable(f"study.{table}")
    stale_df.write.saveAsTable(
        "study.cohort_source_b", path=str(tmp_path / "elsewhere")
    )

    assert (
        collect_sorted_rows(publish_study(spark, "raw", "study"))
        == collect_sorted_rows(publish_study(spark, "raw", "study"))
        == [
            ("claims_source_a", 2, 1),
            ("claims_source_b", 1, 1),
            ("claims_source_c", 0, 0),
            ("cohort_combined", 1, 1),
            ("cohort_source_c", 0, 0),
            ("diag_code_list", 1, None),
            ("flagged_patients", 1, 1),
            ("stacked_claim_codes", 3, 1),
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/study/cohort_combined")
    ) == [("p",)]
    assert (
        spark.read.parquet(f"{tmp_path}/study/.superseded/cohort*")
        .filter("patient_id = 'stale'")
        .count()
        == 2
    )
    assert collect_sorted_rows(JOBS["referral_edges"](spark, "catalog:raw")) == []


def test_downstream_jobs_use_saved_tables_without_reading_raw_claims(
    spark, data_dir, store
):
    cohort_study_run(spark, data_dir, store.root)
    population_claim_codes(spark, data_dir, store.root)
    for table in CLAIM_SCHEMAS:
        Path(data_dir, f"{table}.parquet").write_text("out of reach")
    for job in (
        "monthly_prevalence",
        "cohort_summary_cube",
        "clean_cohort_index",
        "observation_periods",
    ):
        result_df = JOBS[job](spark, data_dir, saved_dir=store.root)
        assert collect_sorted_rows(
            result_df
        ) and "claim_record" not in get_physical_plan(result_df)

    store.write(
        "stacked_claim_codes", store.read("stacked_claim_codes").filter("code = 'U1'")
    )
    run_saved_step(spark, "flagged_patients", data_dir, store.root)
    flagged_df = spark.read.parquet(f"{store.root}/flagged_patients")
    assert collect_sorted_rows(flagged_df, "first_claim_date", "claim_count") == [
        (parse_date("2016-03-01"), 1)
    ]
    with pytest.raises(FileNotFoundError, match="clean_cohort_index"):
        run_saved_step(spark, "lines_of_therapy", data_dir, store.root)


def test_mart_assigns_surrogate_keys_incrementally_and_is_idempotent(
    spark, data_dir, store
):
    members = collect_sorted_rows(claims_data_mart(spark, data_dir, store.root))
    assert members == collect_sorted_rows(claims_data_mart(spark, data_dir, store.root))
    assert members == [
        ("diag", "A1", 3, 2, 1),
        ("diag", "K1", 1, 1, 2),
        ("diag", "U1", 2, 1, 1),
        ("drug", "007", 1, 3, 1),
        ("patient", "", 2, 2, 1),
        ("patient", "a", 3, 3, 2),
        ("patient", "p", 1, 1, 3),
        ("proc", "K1", 1, 3, 1),
        ("provider", "D1", 1, 1, 1),
    ]
    mart = ClaimsMart(store)
    member_by_key = {(dimension, key): member for dimension, member, key, *_ in members}
    facts = collect_sorted_rows(
        mart.facts(),
        "patient_key",
        "provider_key",
        "code_type",
        "code_key",
        "claim_number",
    )
    denormalized = {
        (
            member_by_key["patient", patient_key],
            member_by_key.get(("provider", provider_key)),
            code_type,
            member_by_key[code_type, code_key],
            claim_number,
        )
        for patient_key, provider_key, code_type, code_key, claim_number in facts
    }
    population_df = population_claim_codes(spark, data_dir)
    assert denormalized == set(
        collect_sorted_rows(
            population_df, "patient_id", "npi", "code_type", "code", "claim_number"
        )
    )
    with pytest.raises(ValueError, match="load 4 must come first"):
        mart.load(5, population_df)
