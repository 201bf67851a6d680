"""Incremental updates of the patient list and patient flags from claims arriving in any order.

The state is one row of min/max aggregates per patient. No watermark is set, because claims that
arrive years late must still be included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    struct,
    when,
)

from claimloom.functions.codes import CodeMatch
from claimloom.operators.combine import union_all
from claimloom.operators.flags import Flag, Lookback, claim_span
from claimloom.operators.matching import tag_groups
from claimloom.plans.design import AML_ANY
from claimloom.sources.feeds import SOURCES_WITH_PROVIDERS, SOURCE_A
from claimloom.sources.store import TableStore
from claimloom.streaming.arrivals import LandingZone

COHORT_ENTRIES_TABLE = "cohort_entries"
PATIENT_STATUS_TABLE = "patient_status"


def track_cohort_entries(
    landing_zone: LandingZone, code_list: DataFrame, store: TableStore
) -> DataFrame:
    """Update the combined patient list with each patient's cohort entry time and source feed.

    Ties on ``received_at`` are resolved in favour of the feed declared first.
    """
    qualifying_diagnoses = union_all(
        source.listed_diagnoses(
            landing_zone[source.table], code_list, "received_at"
        ).select(
            "patient_id",
            "received_at",
            lit(priority).alias("priority"),
            lit(source.label).alias("source"),
        )
        for priority, source in enumerate(SOURCES_WITH_PROVIDERS)
    )
    first_entry = F.min(struct("received_at", "priority", "source"))
    entries = (
        qualifying_diagnoses.filter("patient_id IS NOT NULL")
        .groupBy("patient_id")
        .agg(
            first_entry["received_at"].alias("entered_at"),
            first_entry["source"].alias("source"),
        )
    )
    return landing_zone.upsert_into(
        store, COHORT_ENTRIES_TABLE, entries, ["patient_id"]
    )


def track_patient_status(
    landing_zone: LandingZone,
    code_list: DataFrame,
    store: TableStore,
    flag: Flag = AML_ANY,
    lookback: Lookback = Lookback(),
) -> DataFrame:
    """Update each source A patient's claim span, first diagnosis date and new-patient status."""
    diagnosis_code = explode(array_distinct(array(*SOURCE_A.diagnosis_slots))).alias(
        "code"
    )
    codes = SOURCE_A.standardise(landing_zone[SOURCE_A.table], diagnosis_code).filter(
        "patient_id IS NOT NULL"
    )
    tagged_codes = tag_groups(codes, code_list, CodeMatch.EXACT)
    index_date = F.min(when(flag.selects(), col("claim_date")))
    claim_spans = tagged_codes.groupBy("patient_id").agg(
        *claim_span(), index_date.alias("index_date")
    )
    is_new = coalesce(lookback.is_met("first_claim_date", "index_date"), lit(False))
    status = claim_spans.withColumn("is_new", is_new)
    return landing_zone.upsert_into(store, PATIENT_STATUS_TABLE, status, ["patient_id"])
