"""Run downstream study steps, reports and analyses as separate jobs that share only saved tables."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from claimloom.cohorts.code_sets import get_code_set_events
from claimloom.cohorts.index import build_cohort_with_spans
from claimloom.journeys.treatment import count_pathways, build_therapy_lines
from claimloom.operators.combine import union_all
from claimloom.operators.flags import flag_patients
from claimloom.operators.lookup import Lookup
from claimloom.plans.population import Population
from claimloom.plans.run import (
    get_claims_table_name,
    sort_partitions_by_patient,
    save_claims,
)
from claimloom.plans.study import FLAGGED_TABLE, STACKED_TABLE, SavedStudy, Study
from claimloom.reports.incidence import count_new_patients_by_flag
from claimloom.reports.prevalence import claims_around_diagnosis
from claimloom.session import run_concurrently
from claimloom.sources.store import TableStore
from claimloom.sources.warehouse import Warehouse

COHORT_TABLE = "clean_cohort_index"
LINES_TABLE = "lines_of_therapy"


def _build_stacked_codes(study: SavedStudy) -> DataFrame:
    claims_by_source = {
        source: study.store.read(get_claims_table_name(source))
        for source in study.design.sources
    }
    return sort_partitions_by_patient(study.stack_saved(claims_by_source))


def _build_flagged_patients(study: SavedStudy) -> DataFrame:
    return flag_patients(study.tagged(), study.design.flags)


def _count_new_patients(study: SavedStudy) -> DataFrame:
    return count_new_patients_by_flag(
        study.milestones(), study.design.flags, study.design.lookback
    )


def _index(study: SavedStudy) -> DataFrame:
    return build_cohort_with_spans(Population.saved_in(study.store, study.warehouse))


def _build_therapy_lines(study: SavedStudy) -> DataFrame:
    population = Population.saved_in(study.store, study.warehouse)
    cohort = Lookup.of_saved(
        study.store.read(COHORT_TABLE).select("patient_id", "index_date")
    )
    return build_therapy_lines(
        get_code_set_events(population, population.code_sets("therapy"), cohort)
    )


def _count_pathways(study: SavedStudy) -> DataFrame:
    cohort = Lookup.of_saved(
        study.store.read(COHORT_TABLE).select("patient_id", "index_group")
    )
    return count_pathways(cohort, study.store.read(LINES_TABLE))


class Step(NamedTuple):
    """A function that builds a table from saved tables, and the SQL aggregate used to reconcile it."""

    build: Callable[[SavedStudy], DataFrame]
    control_total: str


STUDY_STEPS = {
    STACKED_TABLE: Step(_build_stacked_codes, "count(DISTINCT patient_id)"),
    FLAGGED_TABLE: Step(_build_flagged_patients, "sum(claim_count)"),
    "monthly_new_patients_by_flag": Step(_count_new_patients, "sum(pat_count)"),
    "utilization_around_index": Step(claims_around_diagnosis, "sum(claim_count)"),
}
POPULATION_STEPS = {
    COHORT_TABLE: Step(_index, "sum(diagnosis_days)"),
    LINES_TABLE: Step(_build_therapy_lines, "sum(therapy_days)"),
    "treatment_pathways": Step(_count_pathways, "sum(patient_count)"),
}
STEPS = STUDY_STEPS | POPULATION_STEPS


def run_saved_step(
    spark: SparkSession, table: str, data_dir: str, saved_dir: str
) -> DataFrame:
    """Build ``table`` from the existing tables in ``saved_dir``, used as is, and save it there.

    Only the code lists are read from ``data_dir``. A missing upstream table raises an error with its name.
    """
    if table not in STEPS:
        raise ValueError(f"the tables that can be built are {', '.join(STEPS)}")
    study = SavedStudy(
        Warehouse.from_folder(spark, data_dir), TableStore(spark, saved_dir)
    )
    return study.store.write(table, STEPS[table].build(study))


def saved_table_job_chain(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the cohort's claims and the population, run all downstream steps, and return control totals."""
    study = Study.from_folder(spark, data_dir)
    store = TableStore(spark, output_dir)
    study.open_tables()

    def run_and_summarize(table: str) -> DataFrame:
        return run_saved_step(spark, table, data_dir, store.root).select(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            expr(f"coalesce({STEPS[table].control_total}, 0)").alias("control_total"),
        )

    def run_study_steps() -> DataFrame:
        save_claims(study, store, study.patients)
        return union_all(map(run_and_summarize, STUDY_STEPS))

    def run_population_steps() -> DataFrame:
        Population(study.warehouse).save(store)
        return union_all(map(run_and_summarize, POPULATION_STEPS))

    return union_all(
        run_concurrently(
            spark, lambda branch: branch(), [run_study_steps, run_population_steps]
        )
    )
