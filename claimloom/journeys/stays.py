"""Merge hospital bills into inpatient stays and count the services provided during them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    datediff,
    lead,
    lit,
    when,
)

from claimloom.functions.codes import PROCEDURE
from claimloom.functions.identifiers import count_claims
from claimloom.operators.intervals import join_covering_spans, sessionize_spans
from claimloom.operators.lookup import Lookup
from claimloom.plans.population import Population
from claimloom.scratch import materialize
from claimloom.sources.feeds import SOURCE_A, SOURCE_B, SOURCE_C
from claimloom.sources.warehouse import Warehouse

STAY_KEY = ["patient_id", "stay_start", "stay_end"]


def get_hospital_bills(claim_record: DataFrame) -> DataFrame:
    """Return each bill's date range. A null or invalid end date defaults to the admission date."""
    admission_date = col("admission_date")
    statement_to = col("statement_to")
    has_valid_end = statement_to.between(
        admission_date, col("received_at").cast("date")
    )
    bills = claim_record.select(
        SOURCE_A.patient.patient_id(),
        "claim_number",
        admission_date.alias("first_day"),
        when(has_valid_end, statement_to).otherwise(admission_date).alias("last_day"),
    )
    return bills.dropna(subset=["patient_id", "first_day"])


def map_admissions_to_stays(bills: DataFrame) -> DataFrame:
    """Map each (patient_id, first_day) to its stay. Overlapping or adjacent bills form one stay."""
    spans = bills.groupBy("patient_id", "first_day").agg(
        F.max("last_day").alias("last_day")
    )
    stay_window = Window.partitionBy("patient_id", "run")
    return sessionize_spans(
        spans, ["patient_id"], "first_day", "last_day", max_gap_days=1
    ).select(
        "patient_id",
        "first_day",
        F.min("first_day").over(stay_window).alias("stay_start"),
        F.max("last_day").over(stay_window).alias("stay_end"),
    )


def merge_stays(bills: DataFrame, readmission_days: int = 30) -> DataFrame:
    """Return one row per stay, with its claim count and a flag for readmission within ``readmission_days``."""
    bills = materialize(bills)
    bills_with_stay = Lookup.of(map_admissions_to_stays(bills)).join(
        bills, ["patient_id", "first_day"]
    )
    stays = bills_with_stay.groupBy(*STAY_KEY).agg(
        count_distinct("claim_number").alias("claim_count")
    )
    next_start = lead("stay_start").over(
        Window.partitionBy("patient_id").orderBy("stay_start")
    )
    is_readmitted = datediff(next_start, "stay_end") <= readmission_days
    return stays.withColumn("readmitted", coalesce(is_readmitted, lit(False)))


def count_services_per_stay(stays: DataFrame, codes: DataFrame) -> DataFrame:
    """Count the distinct claims, procedure codes and service days within each stay."""
    stay_codes = join_covering_spans(
        codes, stays, ["patient_id"], "claim_date", "stay_start", "stay_end"
    )
    procedure_code = when(col("code_type") == PROCEDURE, col("code"))
    return (
        stay_codes.unionByName(stays, allowMissingColumns=True)
        .groupBy(*STAY_KEY)
        .agg(
            count_claims().alias("outside_claims"),
            count_distinct(procedure_code).alias("procedure_codes"),
            count_distinct("claim_date").alias("service_days"),
        )
    )


def inpatient_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping hospital bills into stays and flag 30-day readmissions."""
    return merge_stays(
        get_hospital_bills(Warehouse.from_folder(spark, data_dir)[SOURCE_A.table])
    )


def services_during_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join source B and C claims to hospital stays by date range and count the services per stay."""
    population = Population.from_folder(spark, data_dir)
    admissions = map_admissions_to_stays(
        get_hospital_bills(population.warehouse[SOURCE_A.table])
    )
    stays = materialize(admissions.filter("first_day = stay_start").select(*STAY_KEY))
    admitted_patients = Lookup.of(stays.select("patient_id").distinct())
    codes = population.dated_codes(
        patients=admitted_patients, sources=(SOURCE_B, SOURCE_C)
    )
    return count_services_per_stay(stays, codes)
