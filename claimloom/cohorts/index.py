"""Build the cohort and its index (diagnosis) dates using one code-matching rule for all feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, unix_date, upper

from claimloom.operators.flags import claim_span
from claimloom.operators.lookup import Lookup
from claimloom.plans.population import Population


def get_index_dates(diagnoses_df: DataFrame) -> DataFrame:
    """Return each patient's first listed diagnosis date, its group, and the count of distinct diagnosis days.

    If the first date has several groups, ``index_group`` is the one that sorts first after uppercasing.
    """
    first_diagnosis = F.min(struct("claim_date", upper("aml_group").alias("aml_group")))
    return diagnoses_df.groupBy("patient_id").agg(
        first_diagnosis["claim_date"].alias("index_date"),
        first_diagnosis["aml_group"].alias("index_group"),
        count_distinct("claim_date").alias("diagnosis_days"),
    )


def build_cohort_lookup(population: Population, *columns: str) -> Lookup:
    """Build a lookup for extracting patient histories.

    It holds patient_id, index_date and any additional ``columns`` from ``get_index_dates``.
    """
    cohort_df = get_index_dates(population.listed_diagnoses())
    return Lookup.of(cohort_df.select("patient_id", "index_date", *columns))


def with_group_share(counts_df: DataFrame, cohort: Lookup) -> DataFrame:
    """Add ``patient_share``, the row's patient_count divided by the size of its index_group."""
    group_sizes_df = cohort.table.groupBy("index_group").agg(
        count("*").alias("group_size")
    )
    share = col("patient_count") / col("group_size")
    return (
        counts_df.join(group_sizes_df, "index_group")
        .withColumn("patient_share", share)
        .drop("group_size")
    )


def build_cohort_with_spans(population: Population) -> DataFrame:
    """Return the ``get_index_dates`` columns plus the first and last date across all of a patient's codes."""
    cohort = build_cohort_lookup(population, "index_group", "diagnosis_days")
    return (
        population.codes(patients=cohort)
        .groupBy(*cohort.table.columns)
        .agg(*claim_span())
    )


def get_confirmed_patients(
    diagnoses_df: DataFrame, min_days: int = 30, max_days: int = 365
) -> DataFrame:
    """Return each patient's earliest pair of listed diagnoses ``min_days`` to ``max_days`` apart, if any.

    ``earlier_days`` counts the unconfirmed diagnosis days before that pair. The window runs over a
    patient's distinct dates, so its size is bounded by the date range.
    """
    date_window = Window.partitionBy("patient_id").orderBy(unix_date("claim_date"))
    dates_df = diagnoses_df.select("patient_id", "claim_date").distinct()
    candidates_df = dates_df.select(
        "patient_id",
        col("claim_date").alias("index_date"),
        F.min("claim_date")
        .over(date_window.rangeBetween(min_days, max_days))
        .alias("confirm_date"),
        (count("*").over(date_window) - 1).alias("earlier_days"),
    )
    # All three columns are non-decreasing by date, so their minimums come from the same row.
    min_exprs = [
        F.min(name).alias(name)
        for name in ("index_date", "confirm_date", "earlier_days")
    ]
    return (
        candidates_df.filter("confirm_date IS NOT NULL")
        .groupBy("patient_id")
        .agg(*min_exprs)
    )


def clean_cohort_index(
    spark: SparkSession, data_dir: str, saved_dir: str | None = None
) -> DataFrame:
    """Return the index date, group and claim span of patients with a dated, listed diagnosis in any feed."""
    return build_cohort_with_spans(Population.from_folder(spark, data_dir, saved_dir))


def confirmed_cohort(
    spark: SparkSession, data_dir: str, saved_dir: str | None = None
) -> DataFrame:
    """Find patients whose diagnosis recurs 30 to 365 days later, to exclude one-off codes."""
    return get_confirmed_patients(
        Population.from_folder(spark, data_dir, saved_dir).listed_diagnoses()
    )
