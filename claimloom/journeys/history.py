"""Patient observation periods and claim history before and after diagnosis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    desc,
    size,
    sort_array,
    when,
)

from claimloom.cohorts.index import build_cohort_lookup, with_group_share
from claimloom.functions.codes import CODE_KEY
from claimloom.operators.intervals import sessionize_spans
from claimloom.operators.ranking import get_top_n_per_group
from claimloom.plans.population import Population

BASELINE_DAYS = 365


def get_activity_periods(dated_codes: DataFrame, max_gap_days: int = 180) -> DataFrame:
    """Sessionize each patient's claim dates into periods with no gap longer than ``max_gap_days``."""
    claim_dates = dated_codes.select("patient_id", "claim_date").distinct()
    sessions = sessionize_spans(
        claim_dates, ["patient_id"], "claim_date", "claim_date", max_gap_days
    )
    return sessions.groupBy("patient_id", col("run").alias("period_number")).agg(
        F.min("claim_date").alias("start_date"),
        F.max("claim_date").alias("end_date"),
        count("*").alias("service_days"),
    )


def is_in_baseline(days: int = BASELINE_DAYS) -> Column:
    """Check whether claim_date is between 1 and ``days`` days before index_date."""
    return datediff("index_date", "claim_date").between(1, days)


def compute_baselines(
    history: DataFrame, condition_sets: DataFrame, days: int = BASELINE_DAYS
) -> DataFrame:
    """Summarise each patient's conditions and service days in the ``days`` before the index date.

    ``history`` holds all codes of the cohort, each with its patient's index_date.
    """
    in_baseline = is_in_baseline(days)
    events = history.join(condition_sets, CODE_KEY, "left").select(
        "patient_id",
        "index_date",
        when(in_baseline, col("set_name")).alias("condition"),
        when(in_baseline, col("claim_date")).alias("day"),
        (datediff("index_date", "claim_date") >= days).alias("is_early"),
    )
    return (
        events.distinct()
        .groupBy("patient_id", "index_date")
        .agg(
            sort_array(collect_set("condition")).alias("conditions"),
            size(collect_set("condition")).alias("condition_count"),
            size(collect_set("day")).cast("long").alias("baseline_days"),
            bool_or("is_early").alias("full_year"),
        )
    )


def get_top_codes(
    population: Population, days: int = 180, limit: int = 20
) -> DataFrame:
    """Return the top codes by patient count within ``days`` after index, per index group and code type."""
    cohort = build_cohort_lookup(population, "index_group")
    counts = (
        population.codes(patients=cohort)
        .filter(datediff("claim_date", "index_date").between(0, days))
        .groupBy("index_group", "code_type", "code")
        .agg(count_distinct("patient_id").alias("patient_count"))
    )
    top_codes = get_top_n_per_group(
        counts, ["index_group", "code_type"], [desc("patient_count"), "code"], limit
    )
    return with_group_share(top_codes, cohort).selectExpr(
        "index_group",
        "code_type",
        "rank AS code_rank",
        "code",
        "patient_count",
        "patient_share",
    )


def observation_periods(
    spark: SparkSession, data_dir: str, saved_dir: str | None = None
) -> DataFrame:
    """Infer continuous observation periods from claim activity, since feeds have no enrolment data."""
    return get_activity_periods(
        Population.from_folder(spark, data_dir, saved_dir).dated_codes()
    )


def baseline_conditions(
    spark: SparkSession, data_dir: str, saved_dir: str | None = None
) -> DataFrame:
    """Return each cohort patient's comorbidities and service days in the year before diagnosis."""
    population = Population.from_folder(spark, data_dir, saved_dir)
    history = population.codes(patients=build_cohort_lookup(population))
    return compute_baselines(history, population.code_sets("condition"))


def top_codes_after_index(
    spark: SparkSession, data_dir: str, saved_dir: str | None = None
) -> DataFrame:
    """Return the 20 most common codes per group and code type in the 180 days after diagnosis."""
    return get_top_codes(Population.from_folder(spark, data_dir, saved_dir))
