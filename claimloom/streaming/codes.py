"""Incremental updates of stacked codes and weekly counts from streaming source A claims."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, explode, expr, lit, when

from claimloom.functions.dates import week_start
from claimloom.operators.lookup import Lookup
from claimloom.operators.matching import tag_claim_groups
from claimloom.plans.study import CODE_COLUMNS, STUDY_CODE_TYPES, Study
from claimloom.sources.feeds import SOURCE_A
from claimloom.sources.layouts import stack_sources
from claimloom.sources.store import TableStore
from claimloom.sources.warehouse import Warehouse
from claimloom.streaming.arrivals import LandingZone

ARRIVED_CODES_FOLDER = "arrived_claim_codes"
WEEKLY_COUNTS_TABLE = "weekly_group_counts"


def append_stacked_codes(
    landing_zone: LandingZone, code_list: DataFrame, patients: Lookup, store: TableStore
) -> DataFrame:
    """Unpivot, deduplicate, tag and append the incoming claim codes for ``patients``.

    A claim may be resent at any time, so deduplication uses no watermark. Its state grows with the
    cohort's codes; use the RocksDB state store, as in the recommended settings.
    """
    warehouse = Warehouse(landing_zone.spark, landing_zone.__getitem__)
    codes = stack_sources(warehouse, {SOURCE_A: patients}, STUDY_CODE_TYPES).select(
        *CODE_COLUMNS
    )
    tagged_codes = Study(warehouse, code_list).tag(codes.dropDuplicates())
    return landing_zone.append_into(store, ARRIVED_CODES_FOLDER, tagged_codes)


def track_weekly_counts(
    landing_zone: LandingZone,
    code_list: DataFrame,
    store: TableStore,
    max_delay_days: int = 90,
) -> DataFrame:
    """Update patient and row counts per service week and group, counting late rows separately.

    Streaming aggregations do not support exact distinct counts, so timely rows are deduplicated into
    one marker row per patient, week and group, and the markers are counted instead.
    """
    diagnosis_columns = SOURCE_A.diagnosis_slots
    claims = SOURCE_A.standardise(
        landing_zone[SOURCE_A.table], "received_at", *diagnosis_columns
    )
    valid_claims = claims.dropna(subset=["patient_id", "claim_date"])
    is_late = datediff(col("received_at").cast("date"), "claim_date") > max_delay_days
    tagged_claims = tag_claim_groups(
        valid_claims, diagnosis_columns, code_list, SOURCE_A.match
    ).select(
        week_start("claim_date").alias("week_start"),
        explode("aml_groups").alias("aml_group"),
        "patient_id",
        when(is_late, "late").otherwise("timely").alias("kind"),
    )
    markers = (
        tagged_claims.filter("kind = 'timely'")
        .dropDuplicates()
        .withColumn("kind", lit("patient"))
    )
    key = ["week_start", "aml_group"]
    counts = (
        tagged_claims.unionByName(markers)
        .groupBy(*key)
        .agg(
            expr("count_if(kind = 'patient')").alias("patient_count"),
            expr("count_if(kind = 'timely')").alias("timely_rows"),
            expr("count_if(kind = 'late')").alias("late_rows"),
        )
    )
    return landing_zone.upsert_into(store, WEEKLY_COUNTS_TABLE, counts, key)
