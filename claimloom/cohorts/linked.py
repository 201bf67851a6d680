"""Build the cohort at person level, since a patient id changes whenever the token or zip does."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, sort_array, when

from claimloom.cohorts.index import get_index_dates
from claimloom.identity.keys import resolve_person_ids
from claimloom.operators.flags import Lookback, claim_span
from claimloom.operators.lookup import Lookup
from claimloom.plans.population import Population
from claimloom.scratch import materialize


def build_linked_cohort(
    population: Population, id_map_df: DataFrame, lookback: Lookback = Lookback()
) -> DataFrame:
    """Build the cohort index across all patient ids linked to each person.

    ``id_map_df`` holds (patient_id, person_id) pairs from any linkage method. ``new_ids`` counts the ids
    that qualify as new patients on their own, and ``false_new_ids`` counts the subset whose person was
    diagnosed earlier under another id.
    """
    diagnoses_df = materialize(
        population.listed_diagnoses()
        .select("patient_id", "claim_date", "aml_group")
        .distinct()
    )
    patient_index_df = diagnoses_df.groupBy("patient_id").agg(
        F.min("claim_date").alias("own_index_date")
    )
    diagnosed_persons = Lookup.of(
        id_map_df.join(patient_index_df, "patient_id").select("person_id").distinct()
    )
    linked_ids = Lookup.of(
        diagnosed_persons.join(id_map_df, "person_id", "left_semi").select(
            "patient_id", "person_id"
        )
    )

    spans_df = (
        population.codes(patients=linked_ids).groupBy("patient_id").agg(*claim_span())
    )
    patients_df = linked_ids.table.join(spans_df, "patient_id", "left").join(
        patient_index_df, "patient_id", "left"
    )
    is_new_id = lookback.is_met("first_claim_date", "own_index_date")
    persons_df = patients_df.groupBy("person_id").agg(
        sort_array(collect_list("patient_id")).alias("patient_ids"),
        F.min("first_claim_date").alias("first_claim_date"),
        F.max("last_claim_date").alias("last_claim_date"),
        collect_list(when(is_new_id, col("own_index_date"))).alias("new_dates"),
    )
    person_diagnoses_df = linked_ids.join(diagnoses_df, "patient_id").withColumn(
        "patient_id", col("person_id")
    )
    person_index_df = get_index_dates(person_diagnoses_df).withColumnRenamed(
        "patient_id", "person_id"
    )
    return persons_df.join(person_index_df, "person_id").select(
        "person_id",
        "patient_ids",
        *person_index_df.columns[1:],
        "first_claim_date",
        "last_claim_date",
        lookback.is_met("first_claim_date", "index_date").alias("is_new"),
        expr("bigint(size(new_dates)) AS new_ids"),
        expr(
            "bigint(size(filter(new_dates, own -> own > index_date))) AS false_new_ids"
        ),
    )


def linked_cohort_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the person-level cohort, showing which "new" patients only changed their token or zip."""
    population = Population.from_folder(spark, data_dir)
    return build_linked_cohort(
        population, materialize(resolve_person_ids(population.warehouse))
    )
