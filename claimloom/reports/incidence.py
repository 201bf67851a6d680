"""Incidence reports: new patients by flag, lookback rule and area, and restatements from late-arriving claims."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
    year,
)

from claimloom.functions.dates import year_month
from claimloom.operators.flags import Flag, Lookback
from claimloom.plans.study import Study
from claimloom.session import run_concurrently
from claimloom.sources.deliveries import LoadPeriod
from claimloom.sources.feeds import SOURCE_A
from claimloom.sources.layouts import ClaimSource

MONTH_RULES = {"calendar": False, "whole": True}


def count_new_patients_by_flag(
    milestones: DataFrame, flags: Sequence[Flag], lookback: Lookback
) -> DataFrame:
    """Count new patients per flag and month, with a running total per flag."""
    onset_months = [
        when(lookback.is_new(flag), year_month(flag.date_column)).alias(flag.name)
        for flag in flags
    ]
    counts = (
        milestones.select(*onset_months)
        .unpivot([], None, "flag", "month")
        .filter("month IS NOT NULL")
        .groupBy("flag", "month")
        .agg(count("*").alias("pat_count"))
    )
    cumulative_window = Window.partitionBy("flag").orderBy("month")
    return counts.withColumn(
        "cumulative_count", F.sum("pat_count").over(cumulative_window)
    )


def count_new_patients_by_lookback(
    diagnosed_patients: DataFrame, lookback_months: Sequence[int] = (0, 1, 3, 6, 12)
) -> DataFrame:
    """Count new patients per month for each lookback length, measured in both calendar and whole months."""
    rules = [
        struct(
            lit(rule).alias("month_rule"),
            lit(min_months).alias("min_months"),
            Lookback(min_months, use_whole_months)
            .is_met("first_claim_date", "init_date")
            .alias("is_met"),
        )
        for rule, use_whole_months in MONTH_RULES.items()
        for min_months in lookback_months
    ]
    return (
        diagnosed_patients.select(
            inline(array(*rules)), year_month("init_date").alias("month")
        )
        .filter("is_met")
        .groupBy("month_rule", "min_months", "month")
        .agg(count("*").alias("pat_count"))
    )


def compute_restated_counts(
    early_patients: DataFrame, final_patients: DataFrame
) -> DataFrame:
    """Compare two sets of new patients by month. A patient whose month changes counts as both lost and gained."""
    joined = early_patients.selectExpr("patient_id", "month", "true AS early").join(
        final_patients.selectExpr("patient_id", "month", "true AS final"),
        ["patient_id", "month"],
        "full",
    )
    return joined.groupBy("month").agg(
        count("early").alias("early_count"),
        count("final").alias("final_count"),
        count_if(isnull("early")).alias("gained"),
        count_if(isnull("final")).alias("lost"),
    )


def compute_incidence_by_area(
    study: Study, source: ClaimSource = SOURCE_A
) -> DataFrame:
    """Compute new patients per 1,000 active patients in one feed, by ZIP area and year."""
    active_patients = study.warehouse[source.table].select(
        source.patient.patient_id(),
        source.patient.area().alias("area"),
        year(source.own_date()).alias("claim_year"),
    )
    new_patients = study.new_patients().withColumn("claim_year", year("init_date"))
    return (
        active_patients.dropna()
        .distinct()
        .join(new_patients, ["patient_id", "claim_year"], "left")
        .groupBy("area", "claim_year")
        .agg(
            count("*").alias("active_patients"),
            count("init_date").alias("new_patients"),
        )
        .withColumn("rate_per_1000", expr("1000 * new_patients / active_patients"))
    )


def monthly_new_patients_by_flag(
    spark: SparkSession, data_dir: str, saved_dir: str | None = None
) -> DataFrame:
    """Count new patients per month for every disease flag, with running totals."""
    study = Study.from_folder(spark, data_dir, saved_dir)
    return count_new_patients_by_flag(
        study.milestones(), study.design.flags, study.design.lookback
    )


def lookback_sensitivity(
    spark: SparkSession, data_dir: str, saved_dir: str | None = None
) -> DataFrame:
    """Compare monthly new patient counts across lookback lengths and month definitions."""
    return count_new_patients_by_lookback(
        Study.from_folder(spark, data_dir, saved_dir).diagnosed_patients()
    )


def monthly_count_restatement(
    spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2017, 1, 1)
) -> DataFrame:
    """Compare the monthly report built from claims received before ``as_of`` with the final report."""
    final_study = Study.from_folder(spark, data_dir)
    early_study = Study(final_study.warehouse.received(LoadPeriod(before=as_of)))
    return compute_restated_counts(
        *run_concurrently(spark, Study.new_patients, [early_study, final_study])
    )


def incidence_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incidence among all patients active in source A, by ZIP area and year."""
    return compute_incidence_by_area(Study.from_folder(spark, data_dir))
