"""Audits of the code list and of how claims are tagged with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lead,
    row_number,
    when,
)

from claimloom.functions.codes import DIAGNOSIS, PROCEDURE, to_alphanumeric_code
from claimloom.plans.population import Population
from claimloom.plans.study import Study


def find_near_miss_codes(study: Study) -> DataFrame:
    """Find untagged diagnosis codes that match the code list after normalizing to alphanumeric characters."""
    normalized_code_list = study.code_list.select(
        to_alphanumeric_code("diag_code").alias("listed")
    ).filter("listed != ''")

    def filter_normalized_matches(codes: DataFrame) -> DataFrame:
        return codes.join(
            normalized_code_list,
            to_alphanumeric_code("code") == col("listed"),
            "left_semi",
        )

    untagged = study.tag(study.codes([DIAGNOSIS], filter_normalized_matches)).filter(
        "aml_group IS NULL"
    )
    return (
        untagged.distinct()
        .groupBy("source", "code")
        .agg(
            to_alphanumeric_code("code").alias("reduced_code"),
            count("*").alias("row_count"),
            count_distinct("patient_id").alias("patient_count"),
        )
    )


def compute_procedure_impact(matched_codes: DataFrame) -> DataFrame:
    """Find patient-group pairs whose membership or first date comes only from a procedure code."""
    is_diagnosis, is_procedure = (
        col("code_type") == code_type for code_type in (DIAGNOSIS, PROCEDURE)
    )
    patient_groups = (
        matched_codes.distinct()
        .groupBy("patient_id", "aml_group")
        .agg(
            count_if(is_diagnosis).alias("diag_rows"),
            count_if(is_procedure).alias("proc_rows"),
            F.min(when(is_diagnosis, col("claim_date"))).alias("first_diag_date"),
            F.min(when(is_procedure, col("claim_date"))).alias("first_proc_date"),
        )
    )
    changes_first_date = expr(
        "least(first_diag_date, first_proc_date) IS DISTINCT FROM first_diag_date"
    )
    effect = when(col("diag_rows") == 0, "procedure_only").when(
        changes_first_date, "earlier_date"
    )
    return patient_groups.select(
        "patient_id", "aml_group", effect.alias("effect"), *patient_groups.columns[2:]
    ).filter("effect IS NOT NULL")


def compute_code_impact(matched_codes: DataFrame, code_list: DataFrame) -> DataFrame:
    """Count each code's patients, and those who would be excluded or get a later index date without it.

    All codes are evaluated in a single pass, using each patient's first date per matched code.
    """
    first_dates = matched_codes.groupBy("patient_id", "code").agg(
        F.min("claim_date").alias("first_date")
    )
    patient_window = Window.partitionBy("patient_id").orderBy("first_date", "code")
    ranked = first_dates.withColumns(
        {
            "leads": row_number().over(patient_window) == 1,
            "next_date": lead("first_date").over(patient_window),
        }
    )
    return (
        ranked.unionByName(code_list.select("code"), allowMissingColumns=True)
        .groupBy("code")
        .agg(
            count("patient_id").alias("patient_count"),
            expr("count_if(leads AND next_date IS NULL)").alias("lost_patients"),
            expr("count_if(leads AND next_date > first_date)").alias(
                "delayed_patients"
            ),
        )
    )


def untagged_code_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find formatting variants of code list diagnoses that exact matching leaves without a disease group."""
    return find_near_miss_codes(Study.from_folder(spark, data_dir))


def procedure_driven_flags(
    spark: SparkSession, data_dir: str, saved_dir: str | None = None
) -> DataFrame:
    """Find patients whose group or first date comes from a procedure code that collides with a diagnosis code."""
    return compute_procedure_impact(
        Study.from_folder(spark, data_dir, saved_dir).listed_codes()
    )


def code_list_impact(
    spark: SparkSession, data_dir: str, saved_dir: str | None = None
) -> DataFrame:
    """For each code in the list, count patients who would leave the cohort or get a later index date without it."""
    population = Population.from_folder(spark, data_dir, saved_dir)
    return compute_code_impact(population.listed_diagnoses(), population.code_list())
