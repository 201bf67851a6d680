"""Cohort reports by disease group: subtotals and transitions between groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    grouping_id,
    lead,
    median,
    upper,
    year,
)

from claimloom.functions.codes import DIAGNOSIS
from claimloom.plans.study import Study


def build_summary_cube(matched_codes: DataFrame) -> DataFrame:
    """Count distinct patients and claims by source, group and year, with all subtotals.

    ``total_level`` is the grouping ID, a bitmask of the rolled-up dimensions (source = 4, group = 2,
    year = 1). It distinguishes a subtotal from the null year of undated claims.
    """
    dimensions = ["source", "aml_group", "claim_year"]
    claims = matched_codes.select(
        "source",
        "aml_group",
        year("claim_date").alias("claim_year"),
        "patient_id",
        col("source").alias("claim_source"),
        "claim_number",
    )
    totals = (
        claims.distinct()
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("total_level"),
            count_distinct("patient_id").alias("patient_count"),
            count_distinct("claim_source", "claim_number").alias("claim_count"),
        )
    )
    return totals.select("total_level", *dimensions, "patient_count", "claim_count")


def count_group_transitions(matched_codes: DataFrame) -> DataFrame:
    """Return the patient count and median days for each transition between consecutive groups."""
    group_entries = (
        matched_codes.filter("claim_date IS NOT NULL")
        .groupBy("patient_id", upper("aml_group").alias("from_group"))
        .agg(F.min("claim_date").alias("entered"))
    )
    patient_window = Window.partitionBy("patient_id").orderBy("entered", "from_group")
    transitions = group_entries.select(
        "from_group",
        lead("from_group").over(patient_window).alias("to_group"),
        datediff(lead("entered").over(patient_window), "entered").alias("days"),
    )
    return (
        transitions.filter("to_group IS NOT NULL")
        .groupBy("from_group", "to_group")
        .agg(count("*").alias("patient_count"), median("days").alias("median_days"))
    )


def cohort_summary_cube(
    spark: SparkSession, data_dir: str, saved_dir: str | None = None
) -> DataFrame:
    """Count patients and claims by source, disease group and year, with all subtotals."""
    return build_summary_cube(
        Study.from_folder(spark, data_dir, saved_dir).listed_codes()
    )


def group_transitions(
    spark: SparkSession, data_dir: str, saved_dir: str | None = None
) -> DataFrame:
    """Report patient transitions between disease groups and the median days to transition."""
    return count_group_transitions(
        Study.from_folder(spark, data_dir, saved_dir).listed_codes([DIAGNOSIS])
    )
