"""Prevalence by calendar month, and claim utilization by month relative to diagnosis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
)

from claimloom.functions.dates import calendar_months, month_number
from claimloom.operators.lookup import Lookup
from claimloom.plans.study import Study
from claimloom.scratch import materialize


def count_prevalent_patients(diagnosed_df: DataFrame) -> DataFrame:
    """Count patients between diagnosis and last claim in each month, along with entries and exits.

    Patients are pre-aggregated by entry and exit month before the month ranges are exploded.
    """
    span_counts = diagnosed_df.groupBy(
        month_number("init_date").alias("entered"),
        month_number("last_claim_date").alias("exited"),
    ).agg(count("*").alias("patients"))
    span_months = span_counts.withColumn(
        "number", explode(sequence("entered", "exited"))
    )
    year_month = expr("CAST((number - 1) DIV 12 * 100 + (number - 1) % 12 + 1 AS INT)")
    return span_months.groupBy(year_month.alias("month")).agg(
        F.sum("patients").alias("prevalent_count"),
        expr("sum(if(number = entered, patients, 0))").alias("entering_count"),
        expr("sum(if(number = exited, patients, 0))").alias("leaving_count"),
    )


def claims_around_diagnosis(study: Study, months: int = 12) -> DataFrame:
    """Compute claims per observed patient for each calendar month within ``months`` of diagnosis."""
    tagged_df = study.tagged()
    claim_days = materialize(
        tagged_df.select(
            "patient_id", "source", "claim_number", "claim_date", "aml_group"
        ).distinct()
    )
    diagnosed_lookup = Lookup.of(study.diagnosed_patients(claim_days))

    first_offset = greatest(
        calendar_months("init_date", "first_claim_date"), lit(-months)
    )
    last_offset = least(calendar_months("init_date", "last_claim_date"), lit(months))
    observed_counts = (
        diagnosed_lookup.table.select(
            explode(sequence(first_offset, last_offset)).alias("month_offset")
        )
        .groupBy("month_offset")
        .agg(count("*").alias("observed_patients"))
    )
    claim_counts = (
        diagnosed_lookup.join(claim_days, "patient_id")
        .withColumn("month_offset", calendar_months("init_date", "claim_date"))
        .filter(F.abs("month_offset") <= months)
        .groupBy("month_offset")
        .agg(
            count_distinct("patient_id", "source", "claim_number").alias("claim_count")
        )
    )
    return (
        observed_counts.join(claim_counts, "month_offset", "left")
        .fillna(0, "claim_count")
        .withColumn("claims_per_patient", expr("claim_count / observed_patients"))
    )


def monthly_prevalence(
    spark: SparkSession, data_dir: str, saved_dir: str | None = None
) -> DataFrame:
    """Report monthly counts of diagnosed patients under observation, with entries and exits."""
    return count_prevalent_patients(
        Study.from_folder(spark, data_dir, saved_dir).diagnosed_patients()
    )


def utilization_around_index(
    spark: SparkSession, data_dir: str, saved_dir: str | None = None
) -> DataFrame:
    """Report claims per observed patient for each of the twelve months before and after diagnosis."""
    return claims_around_diagnosis(Study.from_folder(spark, data_dir, saved_dir))
