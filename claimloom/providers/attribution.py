"""Rank providers by patient volume and attribute each patient to a diagnosing provider."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct, unix_date, when

from claimloom.functions.codes import DIAGNOSIS
from claimloom.functions.identifiers import count_claims, is_usable_npi
from claimloom.operators.lookup import Lookup
from claimloom.operators.ranking import rank_by_count
from claimloom.plans.design import COMBINED_LIST, StudyDesign
from claimloom.plans.population import Population
from claimloom.plans.study import Study
from claimloom.scratch import materialize
from claimloom.sources.feeds import SOURCES_WITH_PROVIDERS
from claimloom.sources.warehouse import Warehouse


def rank_providers(diagnoses: DataFrame) -> DataFrame:
    """Rank providers by patient count. Decile 10 holds the top providers, covering a tenth of total volume."""
    volumes = (
        diagnoses.filter(is_usable_npi("npi"))
        .groupBy("npi")
        .agg(
            count_distinct("patient_id").alias("patient_count"),
            count_claims().alias("claim_count"),
        )
    )
    return rank_by_count(materialize(volumes), "patient_count").selectExpr(
        "npi",
        "patient_count",
        "claim_count",
        "rows_above + 1 AS provider_rank",
        "CAST(10 - (10 * sum_above) DIV sum_all AS INT) AS decile",
    )


def find_diagnosing_providers(population: Population) -> DataFrame:
    """Return the provider of each patient's first diagnosis and the last different provider seen before it.

    Same-day ties are broken by the lowest NPI.
    """
    usable_npi = when(is_usable_npi("npi"), col("npi"))
    first_diagnosis = F.min(
        struct("claim_date", usable_npi.isNull(), usable_npi.alias("npi"))
    )
    cohort = Lookup.of(
        population.listed_diagnoses()
        .groupBy("patient_id")
        .agg(
            first_diagnosis["claim_date"].alias("index_date"),
            first_diagnosis["npi"].alias("index_npi"),
        )
    )
    prior_visits = (
        population.codes(patients=cohort, sources=SOURCES_WITH_PROVIDERS)
        .filter(is_usable_npi("npi"))
        .filter("claim_date < index_date AND npi IS DISTINCT FROM index_npi")
        .groupBy("patient_id", "npi")
        .agg(F.max("claim_date").alias("last_seen"))
    )
    prior_providers = prior_visits.groupBy("patient_id").agg(
        F.min(struct(-unix_date("last_seen"), "npi"))["npi"].alias("prior_npi"),
        F.max("last_seen").alias("prior_date"),
    )
    return cohort.table.join(prior_providers, "patient_id", "left")


def provider_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers by their number of diagnosed patients and assign volume deciles."""
    # Only the feeds in the combined list include provider identifiers.
    study = Study(
        Warehouse.from_folder(spark, data_dir), design=StudyDesign((COMBINED_LIST,))
    )
    return rank_providers(study.listed_codes([DIAGNOSIS]))


def index_provider(
    spark: SparkSession, data_dir: str, saved_dir: str | None = None
) -> DataFrame:
    """Return each cohort patient's first diagnosing provider and the last different provider seen earlier."""
    return find_diagnosing_providers(Population.from_folder(spark, data_dir, saved_dir))
