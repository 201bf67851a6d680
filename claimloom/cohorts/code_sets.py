"""Build cohorts from multiple code sets in one pass, or from code prefixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    expr,
    flatten,
    size,
    struct,
    substring,
    when,
)

from claimloom.functions.codes import ALL_CODE_TYPES, CODE_KEY, DIAGNOSIS, is_valid_code
from claimloom.operators.lookup import Lookup, repartition_skewed
from claimloom.operators.spreading import spread
from claimloom.plans.population import Population
from claimloom.scratch import compute_metrics


def get_code_set_events(
    population: Population, code_sets_df: DataFrame, patients: Lookup | None = None
) -> DataFrame:
    """Return billed codes that match a normalized code set, with ``set_name`` added.

    Duplicates are kept. Code types that no set uses are not read.
    """
    used_types = compute_metrics(code_sets_df, types=collect_set("code_type"))["types"]
    code_types = [
        code_type for code_type in ALL_CODE_TYPES if code_type in used_types
    ] or [DIAGNOSIS]
    return population.codes(
        code_types,
        patients=patients,
        refine=lambda codes_df: codes_df.join(code_sets_df, CODE_KEY),
    )


def build_code_set_cohorts(
    events_df: DataFrame, skewed_keys_df: DataFrame | None = None
) -> DataFrame:
    """Return the first and last dates and distinct day and claim counts per code set and patient.

    Events are shuffled once, by patient. Patients in ``skewed_keys_df`` are salted by claim, so their
    partial claim counts can be summed. The date sets left to merge are bounded by the date range.
    """
    claim_number = col("claim_number")
    claim_key = when(claim_number.isNotNull(), struct("source", claim_number))
    projected_df = events_df.select(
        "patient_id", "source", "claim_number", "claim_date", "set_name"
    )
    partial_agg_df = (
        repartition_skewed(
            projected_df,
            "patient_id",
            [claim_number, when(claim_number.isNull(), col("claim_date"))],
            skewed_keys_df,
        )
        .groupBy("patient_id", "part", "set_name")
        .agg(
            collect_set("claim_date").alias("days"),
            size(collect_set(claim_key)).alias("claims"),
        )
    )
    service_dates = array_distinct(flatten(collect_list("days")))
    return (
        spread(partial_agg_df, "patient_id")
        .groupBy("set_name", "patient_id")
        .agg(
            array_min(service_dates).alias("first_date"),
            array_max(service_dates).alias("last_date"),
            size(service_dates).cast("long").alias("service_days"),
            F.sum("claims").alias("claim_count"),
        )
    )


def build_code_family_cohort(population: Population) -> DataFrame:
    """Aggregate diagnoses that start with a listed code, per patient and group.

    Each billed code is truncated to the few distinct lengths in the code list, which turns the prefix
    match into an equi-join. ``prefix_only`` flags patients that an exact match would miss.
    """
    code_list_df = population.code_list().filter(is_valid_code(col("code")))
    families_df = code_list_df.withColumnRenamed("code", "family")
    prefix_lengths = families_df.select(collect_set(F.length("family"))).first()[0] or [
        0
    ]
    prefixes = array(
        *(substring("code", 1, length) for length in sorted(prefix_lengths))
    )

    def join_on_prefix(codes_df: DataFrame) -> DataFrame:
        return codes_df.withColumn("family", explode(prefixes)).join(
            families_df, "family"
        )

    return (
        population.codes([DIAGNOSIS], refine=join_on_prefix)
        .groupBy("patient_id", "aml_group")
        .agg(
            F.min("claim_date").alias("first_date"),
            count_distinct("code").alias("code_count"),
            expr("every(code != family)").alias("prefix_only"),
        )
    )


def code_set_cohorts(
    spark: SparkSession, data_dir: str, saved_dir: str | None = None
) -> DataFrame:
    """Build a cohort for every diagnosis, procedure and drug code set in one pass over the claims."""
    population = Population.from_folder(spark, data_dir, saved_dir)
    return build_code_set_cohorts(
        get_code_set_events(population, population.code_sets()),
        population.heavy_patients(),
    )


def prefix_code_cohort(
    spark: SparkSession, data_dir: str, saved_dir: str | None = None
) -> DataFrame:
    """Match listed codes as prefixes to find patients billed with sub-codes the list omits."""
    return build_code_family_cohort(Population.from_folder(spark, data_dir, saved_dir))
