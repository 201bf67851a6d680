"""Run a study and persist its tables: from scratch, resuming a run, or with a revised code list."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from claimloom.functions.dates import year_month
from claimloom.ingest.code_lists import read_code_list
from claimloom.operators.combine import compare_versions, union_all
from claimloom.operators.flags import (
    Flag,
    flag_patient_groups,
    flag_patients,
    count_monthly_new_patients,
)
from claimloom.operators.lookup import Lookup
from claimloom.plans.design import PatientList
from claimloom.plans.study import FLAGGED_TABLE, STACKED_TABLE, Study
from claimloom.scratch import materialize
from claimloom.session import run_concurrently
from claimloom.sources.catalog import CatalogStore
from claimloom.sources.layouts import ClaimSource
from claimloom.sources.store import TableStore
from claimloom.sources.warehouse import Warehouse

GROUP_FLAGS_TABLE = "patient_group_flags"


@dataclass(frozen=True)
class StudyRun:
    """Result of a completed run: saved tables by name, names of reused tables, and the monthly report."""

    tables: dict[str, DataFrame]
    reused: frozenset[str]
    report: DataFrame

    def summary(self) -> DataFrame:
        """Return each saved table's row and patient counts, and whether it was reused from a previous run."""
        return compute_table_sizes(self.tables).withColumn(
            "reused", col("table_name").isin(sorted(self.reused))
        )


def compute_table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return table_name, row_count and patient_count (null if the table has no patient_id column)."""

    def compute_size(name: str, df: DataFrame) -> DataFrame:
        patient_count_expr = (
            "count(DISTINCT patient_id)"
            if "patient_id" in df.columns
            else "bigint(NULL)"
        )
        counts = df.selectExpr(
            "count(*) AS row_count", f"{patient_count_expr} AS patient_count"
        )
        return counts.select(lit(name).alias("table_name"), "*")

    return union_all(compute_size(name, df) for name, df in tables.items())


def run_study(study: Study, store: TableStore, *, resume: bool = False) -> StudyRun:
    """Save the patient lists, each feed's claims, the stacked codes and the flagged patients.

    Every table is saved with a fingerprint of the design, code list and input files. With
    ``resume``, completed tables with a matching fingerprint are reused. All other tables,
    including partially written ones, are overwritten.
    """
    design = study.design
    provenance = study.provenance()
    tables: dict[str, DataFrame] = {}
    reused = set()

    def save_or_reuse(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if resume and store.note(name) == provenance:
            reused.add(name)
            tables[name] = store.read(name)
        else:
            tables[name] = store.write(name, build(), note=provenance)
        return tables[name]

    def extract_list_claims(patient_list: PatientList) -> list[DataFrame]:
        patients = Lookup.of_saved(
            save_or_reuse(
                patient_list.name,
                lambda: build_patient_list(study, store, patient_list),
            )
        )
        drop_source_lists(store, patient_list)

        def extract_source_claims(source: ClaimSource) -> DataFrame:
            return save_or_reuse(
                get_claims_table_name(source),
                lambda: source.claims(study.warehouse, patients),
            )

        return run_concurrently(
            store.spark, extract_source_claims, patient_list.sources
        )

    extracted_claims = chain.from_iterable(
        run_concurrently(store.spark, extract_list_claims, design.patient_lists)
    )
    claims_by_source = dict(zip(design.sources, extracted_claims))
    stacked = save_or_reuse(
        STACKED_TABLE,
        lambda: sort_partitions_by_patient(study.stack_saved(claims_by_source)),
    )
    flagged = save_or_reuse(FLAGGED_TABLE, lambda: flag_patients(stacked, design.flags))
    report = count_monthly_new_patients(flagged, design.reported_flag, design.lookback)
    return StudyRun(tables, frozenset(reused), report)


def rerun_study(revised_study: Study, store: TableStore) -> DataFrame:
    """Overwrite a saved study with a revised one and return a diff of the flagged patients.

    ``change`` is 'added', 'removed', 'changed' (any column differs) or 'same'. The index dates are
    the first dates of the reported flag.
    """
    old_flagged = materialize(store.read(FLAGGED_TABLE))
    new_flagged = run_study(revised_study, store).tables[FLAGGED_TABLE]
    old, new = col("old"), col("new")
    index_date_column = revised_study.design.reported_flag.date_column
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old != new, "changed")
        .otherwise("same")
    )
    return compare_versions(old_flagged, new_flagged, "patient_id", "full").select(
        "patient_id",
        change_type.alias("change"),
        old[index_date_column].alias("old_index_date"),
        new[index_date_column].alias("new_index_date"),
    )


def run_group_study(study: Study, store: TableStore) -> DataFrame:
    """Count new patients per group and month, for a code list with any number of groups.

    Saves the stacked codes, and a flag and first date per patient and group.
    """
    stacked = store.write(STACKED_TABLE, sort_partitions_by_patient(study.stacked()))
    flags = store.write(GROUP_FLAGS_TABLE, flag_patient_groups(stacked))
    return (
        flags.filter(study.design.lookback.is_new(Flag("flag", "init_date")))
        .groupBy("aml_group", year_month("init_date").alias("month"))
        .agg(count("*").alias("pat_count"))
    )


def get_source_list_table_name(source: ClaimSource) -> str:
    return f"cohort_{source.name}"


def get_claims_table_name(source: ClaimSource) -> str:
    return f"claims_{source.name}"


def save_source_list(study: Study, store: TableStore, source: ClaimSource) -> DataFrame:
    """Save the patient list for a single feed."""
    return store.write(
        get_source_list_table_name(source),
        source.cohort(study.warehouse, study.code_list),
    )


def save_claims(
    study: Study, store: TableStore, patients: Mapping[PatientList, Lookup]
) -> None:
    """Save each feed's claims, filtered to that feed's patient list."""
    patients_by_source = {
        source: patients[patient_list]
        for patient_list in patients
        for source in patient_list.sources
    }
    provenance = study.provenance()

    def save_source_claims(source: ClaimSource) -> None:
        store.write(
            get_claims_table_name(source),
            source.claims(study.warehouse, patients_by_source[source]),
            note=provenance,
        )

    run_concurrently(store.spark, save_source_claims, patients_by_source)


def build_patient_list(
    study: Study, store: TableStore, patient_list: PatientList
) -> DataFrame:
    """Return the patients in a list, saving intermediate per-feed lists if it spans multiple feeds."""
    if len(patient_list.sources) == 1:
        return study.find_patients(patient_list)
    source_lists = run_concurrently(
        store.spark,
        lambda source: save_source_list(study, store, source),
        patient_list.sources,
    )
    return union_all(source_lists).distinct()


def drop_source_lists(store: TableStore, patient_list: PatientList) -> None:
    """Drop the intermediate lists saved by ``build_patient_list``. Call after their union is saved."""
    if len(patient_list.sources) > 1:
        for source in patient_list.sources:
            store.drop(get_source_list_table_name(source))


def sort_partitions_by_patient(stacked: DataFrame) -> DataFrame:
    """Sort each partition by patient, date and claim number; a global sort would add a shuffle."""
    return stacked.sortWithinPartitions("patient_id", "claim_date", "claim_number")


def cohort_study_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    code_list_csv: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run the full study, save its tables and return the monthly count of new patients.

    The code list is read from ``code_list_csv`` if given, otherwise from the table in ``data_dir``.
    """
    code_list = read_code_list(spark, code_list_csv) if code_list_csv else None
    study = Study(Warehouse.from_folder(spark, data_dir), code_list)
    return run_study(study, TableStore(spark, output_dir), resume=resume).report


def publish_study(
    spark: SparkSession, claims_database: str, study_database: str
) -> DataFrame:
    """Run the study on ``claims_database``, write to ``study_database`` and return the sizes of all its tables.

    The code list is read from ``diag_code_list`` in the study database. Tables from previous runs are
    overwritten, and their source A and B patient lists are dropped.
    """
    code_list = Warehouse.from_catalog(spark, study_database)["diag_code_list"]
    store = CatalogStore(spark, study_database)
    run_study(Study(Warehouse.from_catalog(spark, claims_database), code_list), store)
    return compute_table_sizes(store.listed())


def cohort_study_revise(
    spark: SparkSession, data_dir: str, output_dir: str, code_list_csv: str
) -> DataFrame:
    """Rerun a saved study in place with a revised code list and return a diff of the flagged patients."""
    revised_study = Study(
        Warehouse.from_folder(spark, data_dir), read_code_list(spark, code_list_csv)
    )
    return rerun_study(revised_study, TableStore(spark, output_dir))


def cohort_study_other_groups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    set_role: str = "condition",
) -> DataFrame:
    """Run the study with the ``set_role`` code sets as groups and count new patients per set and month."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    code_sets = warehouse["code_sets"].filter(col("set_role") == set_role)
    study = Study(
        warehouse, code_sets.selectExpr("code AS diag_code", "set_name AS aml_group")
    )
    counts = run_group_study(study, TableStore(spark, output_dir))
    return counts.withColumnRenamed("aml_group", "set_name")
