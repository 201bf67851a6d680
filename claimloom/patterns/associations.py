"""Code enrichment among disease cases and diagnosis co-occurrence within claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    monotonically_increasing_id,
)

from claimloom.functions.codes import DIAGNOSIS
from claimloom.operators.lookup import Lookup
from claimloom.operators.overlap import overlapping_pairs
from claimloom.operators.spreading import spread
from claimloom.plans.population import Population
from claimloom.scratch import materialize, materialize_with_metrics


def compute_code_enrichment(population: Population) -> DataFrame:
    """Compute case and non-case patient counts and the odds ratio for each code found in cases.

    Adds 0.5 to each contingency table cell (Haldane-Anscombe correction) to keep the ratio finite.
    """
    grouped_codes = population.codes().groupBy("patient_id", "code_type", "code")
    patient_codes = materialize(
        grouped_codes.agg(bool_or(isnotnull("claim_date")).alias("is_dated"))
    )
    codes_by_patient = population.mark_listed(patient_codes).groupBy("patient_id")
    patients, totals = materialize_with_metrics(
        codes_by_patient.agg(expr("bool_or(is_listed AND is_dated)").alias("is_case")),
        cases=count_if("is_case"),
        others=expr("count_if(NOT is_case)"),
    )
    counts = (
        Lookup.of(patients.filter("is_case"))
        .join(patient_codes, "patient_id", "left")
        .groupBy("code_type", "code")
        .agg(
            count("is_case").alias("case_patients"),
            count_if(isnull("is_case")).alias("other_patients"),
        )
    )
    cases = col("case_patients")
    others = col("other_patients")
    odds_ratio = ((cases + 0.5) * (totals["others"] - others + 0.5)) / (
        (totals["cases"] - cases + 0.5) * (others + 0.5)
    )
    return counts.filter(cases > 0).withColumn("odds_ratio", odds_ratio)


def find_cooccurring_codes(codes: DataFrame, min_claims: int = 5) -> DataFrame:
    """Return code pairs that co-occur on at least ``min_claims`` claims, with their lift.

    Claims without a claim number are excluded. A surrogate key is assigned early so that the wide
    composite claim key is shuffled only once.
    """
    claim_key = ["patient_id", "claim_number", "source"]
    claim_codes = spread(
        codes.filter("claim_number IS NOT NULL").select(*claim_key, "code"), *claim_key
    )
    baskets = claim_codes.groupBy(*claim_key).agg(collect_set("code").alias("items"))
    baskets_with_id = baskets.withColumn("basket", monotonically_increasing_id())
    basket_items = materialize(
        baskets_with_id.select(explode("items").alias("item"), "basket")
    )
    return overlapping_pairs(basket_items, min_claims).select(
        col("item_a").alias("code_a"),
        col("item_b").alias("code_b"),
        col("overlap").alias("pair_claims"),
        col("size_a").alias("claims_a"),
        col("size_b").alias("claims_b"),
        expr("double(overlap) * all_baskets / (double(size_a) * size_b)").alias("lift"),
    )


def code_enrichment(
    spark: SparkSession, data_dir: str, saved_dir: str | None = None
) -> DataFrame:
    """Compare each code's prevalence between cohort patients and all other patients."""
    return compute_code_enrichment(Population.from_folder(spark, data_dir, saved_dir))


def diagnosis_cooccurrence(
    spark: SparkSession, data_dir: str, saved_dir: str | None = None
) -> DataFrame:
    """Return pairs of diagnoses billed on the same claim, with their lift."""
    return find_cooccurring_codes(
        Population.from_folder(spark, data_dir, saved_dir).codes([DIAGNOSIS])
    )
