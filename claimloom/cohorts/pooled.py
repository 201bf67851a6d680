"""Measure the claims a study misses by filtering each feed to its own patient list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_distinct, lit

from claimloom.operators.combine import union_all
from claimloom.operators.flags import claim_span
from claimloom.operators.lookup import Lookup
from claimloom.plans.study import Study


def count_pooled_claims(study: Study) -> DataFrame:
    """Return the distinct claim count and claim span per patient and feed for the union of all patient lists.

    ``missed`` flags histories that the study itself does not extract.
    """
    patient_lists = study.design.patient_lists
    patients_df = union_all(
        study.find_patients(patient_list).withColumn(
            "list_name", lit(patient_list.name)
        )
        for patient_list in patient_lists
    )
    membership_flags = [
        bool_or(col("list_name") == patient_list.name).alias(patient_list.name)
        for patient_list in patient_lists
    ]
    pooled_patients = Lookup.of(
        patients_df.groupBy("patient_id").agg(*membership_flags)
    )
    claims_df = union_all(
        source.claim_days(study.warehouse, pooled_patients).withColumns(
            {"source": lit(source.label), "missed": ~col(patient_list.name)}
        )
        for patient_list in patient_lists
        for source in patient_list.sources
    )
    return claims_df.groupBy("patient_id", "source").agg(
        count_distinct("claim_number").alias("claim_count"),
        *claim_span(),
        bool_or("missed").alias("missed"),
    )


def pooled_cohort_claim_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct claims in every feed for the pooled patient lists, flagging what separate lists miss."""
    return count_pooled_claims(Study.from_folder(spark, data_dir))
