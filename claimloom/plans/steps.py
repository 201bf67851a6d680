"""Standalone jobs that each write one table of the standard study and return the saved table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.lookup import Lookup
from claimloom.plans import run
from claimloom.plans.design import COMBINED_LIST, SOURCE_C_LIST, PatientList
from claimloom.plans.study import Study
from claimloom.sources.feeds import SOURCE_A, SOURCE_B, SOURCE_C
from claimloom.sources.layouts import ClaimSource
from claimloom.sources.store import TableStore


def cohort_source_a(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save patients with a code list diagnosis (case-insensitive) in any slot of a wide claim record."""
    study = Study.from_folder(spark, data_dir)
    return run.save_source_list(study, TableStore(spark, output_dir), SOURCE_A)


def cohort_source_b(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save patients with a code list diagnosis (case-insensitive) in any slot of a claim header."""
    study = Study.from_folder(spark, data_dir)
    return run.save_source_list(study, TableStore(spark, output_dir), SOURCE_B)


def cohort_source_c(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save source C patients who have a claim with a code list diagnosis, ignoring dots in the code."""
    study = Study.from_folder(spark, data_dir)
    return run.save_source_list(study, TableStore(spark, output_dir), SOURCE_C)


def cohort_combined(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the combined patient list used to extract source A and B claims, then drop the per-source lists."""
    study = Study.from_folder(spark, data_dir)
    store = TableStore(spark, output_dir)
    combined = store.write(
        COMBINED_LIST.name, run.build_patient_list(study, store, COMBINED_LIST)
    )
    run.drop_source_lists(store, COMBINED_LIST)
    return combined


def claims_source_a(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save all source A claims for the combined list, with one date and one provider per claim."""
    return _save_claims(
        Study.from_folder(spark, data_dir), output_dir, SOURCE_A, COMBINED_LIST
    )


def claims_source_b(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save all source B claim headers for the combined list, one row per charge line."""
    return _save_claims(
        Study.from_folder(spark, data_dir), output_dir, SOURCE_B, COMBINED_LIST
    )


def claims_source_c(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save all source C claims for the source C list, one row per diagnosis and service line."""
    return _save_claims(
        Study.from_folder(spark, data_dir), output_dir, SOURCE_C, SOURCE_C_LIST
    )


def stacked_claim_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the cohort's diagnoses and procedures from all feeds in long format, tagged by group."""
    stacked = run.sort_partitions_by_patient(
        Study.from_folder(spark, data_dir).stacked()
    )
    return TableStore(spark, output_dir).write(run.STACKED_TABLE, stacked)


def flagged_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each cohort patient's claim date range, claim counts, and flag and first date per disease group."""
    flagged = Study.from_folder(spark, data_dir).flagged()
    return TableStore(spark, output_dir).write(run.FLAGGED_TABLE, flagged)


def _save_claims(
    study: Study, output_dir: str | None, source: ClaimSource, patient_list: PatientList
) -> DataFrame:
    claims = source.claims(
        study.warehouse, Lookup.of(study.find_patients(patient_list))
    )
    return TableStore(study.warehouse.spark, output_dir).write(
        run.get_claims_table_name(source), claims
    )
