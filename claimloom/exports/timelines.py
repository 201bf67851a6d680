"""Export each cohort patient's daily history as JSON Lines for chart review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, sort_array, when

from claimloom.functions.codes import DIAGNOSIS, PROCEDURE
from claimloom.plans.study import Study
from claimloom.sources.store import TableStore

TIMELINE_TABLE = "patient_timelines"
UNDATED_PARTITION = "undated"


def aggregate_patient_days(tagged_df: DataFrame) -> DataFrame:
    """Collect sorted, distinct sources, diagnoses, procedures and groups per patient and day.

    Rows are deduplicated before aggregation, so array length is bounded by the size of the code systems.
    """

    def collect_sorted_set(column: Column | str) -> Column:
        return sort_array(collect_set(column))

    def collect_codes(code_type: str) -> Column:
        return collect_sorted_set(when(col("code_type") == code_type, col("code")))

    events_df = tagged_df.select(
        "patient_id", "claim_date", "source", "code_type", "code", "aml_group"
    )
    return (
        events_df.distinct()
        .groupBy("patient_id", "claim_date")
        .agg(
            collect_sorted_set("source").alias("sources"),
            collect_codes(DIAGNOSIS).alias("diag_codes"),
            collect_codes(PROCEDURE).alias("proc_codes"),
            collect_sorted_set("aml_group").alias("aml_groups"),
        )
    )


def export_timelines(patient_days_df: DataFrame, store: TableStore) -> DataFrame:
    """Write timelines as JSON partitioned by year, with a partition for undated rows, and read them back."""
    year = coalesce(F.year("claim_date").cast("string"), lit(UNDATED_PARTITION))
    exported_df = store.write(
        TIMELINE_TABLE,
        patient_days_df.withColumn("claim_year", year),
        file_format="json",
        partition_by=["claim_year"],
    )
    return exported_df.drop("claim_year")


def patient_timeline_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    saved_dir: str | None = None,
) -> DataFrame:
    """Export each cohort patient's day-by-day history as nested JSON records."""
    study = Study.from_folder(spark, data_dir, saved_dir)
    return export_timelines(
        aggregate_patient_days(study.tagged()), TableStore(spark, output_dir)
    )
