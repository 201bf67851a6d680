"""Match cohort patients to comparable controls from outside the cohort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    length,
    sort_array,
    when,
    xxhash64,
    year,
)

from claimloom.operators.lookup import Lookup
from claimloom.operators.ranking import add_position_within_group
from claimloom.plans.population import Population
from claimloom.scratch import materialize

STRATUM_COLUMNS = ("first_year", "last_year", "activity_band")


def assign_activity_strata(population: Population) -> DataFrame:
    """Return is_case, first_year, last_year and activity_band for each patient with dated codes.

    The activity band is floor(log2(number of distinct claim dates)).
    """
    codes_df = population.mark_listed(population.dated_codes())
    bit_length = length(F.bin(count_distinct("claim_date")))
    return codes_df.groupBy("patient_id").agg(
        bool_or("is_listed").alias("is_case"),
        year(F.min("claim_date")).alias("first_year"),
        year(F.max("claim_date")).alias("last_year"),
        (bit_length - 1).alias("activity_band"),
    )


def match_controls(
    patients_df: DataFrame, stratum_cols: Sequence[str], ratio: int = 3
) -> DataFrame:
    """Match each case to up to ``ratio`` controls from the same stratum, without replacement.

    Non-cases are ordered by a hash of their id and assigned round-robin to cases ordered by id.
    This avoids pairwise comparison of cases and candidates and makes the result deterministic.
    """
    sort_key = when(col("is_case"), 0).otherwise(xxhash64("patient_id"))
    patients_df = materialize(patients_df.withColumn("lot", sort_key))
    case_counts_df = (
        patients_df.filter("is_case")
        .groupBy(*stratum_cols)
        .agg(count("*").alias("cases"))
    )
    ranked_df = add_position_within_group(
        patients_df, [*stratum_cols, "is_case"], ["lot", "patient_id"]
    )
    eligible_df = Lookup.of(case_counts_df).join(ranked_df, stratum_cols)
    control_id = when(~col("is_case"), col("patient_id"))
    matched_df = (
        eligible_df.filter(col("position") < ratio * col("cases"))
        .groupBy(*stratum_cols, expr("position % cases"))
        .agg(
            F.max(when(col("is_case"), col("patient_id"))).alias("patient_id"),
            count(control_id).cast("int").alias("control_count"),
            sort_array(collect_list(control_id)).alias("control_ids"),
        )
    )
    return matched_df.select(
        "patient_id", *stratum_cols, "control_count", "control_ids"
    )


def matched_controls(
    spark: SparkSession, data_dir: str, saved_dir: str | None = None
) -> DataFrame:
    """Match up to three controls per cohort patient on first year, last year and activity level."""
    return match_controls(
        assign_activity_strata(Population.from_folder(spark, data_dir, saved_dir)),
        STRATUM_COLUMNS,
    )
