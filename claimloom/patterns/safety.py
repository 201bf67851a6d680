"""Safety signal detection: diagnoses that first occur more often after treatment initiation than before.

Uses sequence symmetry analysis (Hallas, 1996), in which each patient serves as their own control.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    datediff,
    expr,
    least,
    pmod,
    struct,
)

from claimloom.functions.codes import CODE_KEY, DIAGNOSIS
from claimloom.operators.lookup import Lookup, repartition_skewed
from claimloom.operators.products import skew_aware_join
from claimloom.operators.spreading import estimate_task_count
from claimloom.plans.population import Population
from claimloom.scratch import materialize
from claimloom.session import run_concurrently

EXPOSURE_COLUMNS = ("exposure_type", "exposure_code")
EXPOSED_PER_TASK = 100_000


def compute_sequence_ratios(
    dated: DataFrame,
    window_days: int = 180,
    min_patients: int = 5,
    heavy: DataFrame | None = None,
) -> DataFrame:
    """Compute the sequence ratio for each treatment-diagnosis pair.

    Compares the number of patients with diagnosis onset within ``window_days`` after and before treatment
    initiation. An exposure is eligible only if the patient's claims span a full window on both sides.

    Histories are first reduced to one onset per code, and codes below ``min_patients`` are pruned before
    pairing. Exposures and their in-window diagnoses are repartitioned by a salted treatment key, so each
    task aggregates only a subset of the pairs. ``heavy`` optionally provides the skewed patient IDs.
    """
    num_partitions = estimate_task_count(dated)
    onsets = materialize(
        repartition_skewed(
            dated.select("patient_id", *CODE_KEY, "claim_date"),
            "patient_id",
            ["code"],
            heavy,
        )
        .groupBy("patient_id", "part", *CODE_KEY)
        .agg(F.min("claim_date").alias("onset"), F.max("claim_date").alias("last_date"))
        .drop("part")
        .sortWithinPartitions("patient_id", "onset")
    )
    observation_periods = onsets.groupBy("patient_id").agg(
        F.min("onset").alias("since"), F.max("last_date").alias("until")
    )
    exposures = materialize(
        Lookup.of(observation_periods)
        .join(onsets.filter(col("code_type") != DIAGNOSIS), "patient_id")
        .filter(
            least(datediff("onset", "since"), datediff("until", "onset")) >= window_days
        )
        .select("patient_id", *CODE_KEY, "onset")
        .toDF("patient_id", *EXPOSURE_COLUMNS, "start")
    )
    diagnoses = onsets.filter(col("code_type") == DIAGNOSIS).selectExpr(
        "patient_id", "code AS diagnosis_code", "onset"
    )
    frequent_exposures, frequent_diagnoses = run_concurrently(
        dated.sparkSession,
        lambda grouped: Lookup.of(grouped.count().filter(col("count") >= min_patients)),
        [exposures.groupBy(*EXPOSURE_COLUMNS), diagnoses.groupBy("diagnosis_code")],
    )
    salt = pmod(F.hash("patient_id"), ceil(col("count") / EXPOSED_PER_TASK))
    histories = (
        frequent_diagnoses.join(diagnoses, "diagnosis_code", "left_semi")
        .repartition(num_partitions, "patient_id")
        .groupBy("patient_id")
        .agg(collect_list(struct("onset", "diagnosis_code")).alias("history"))
    )
    exposures_with_history = skew_aware_join(
        frequent_exposures.join(exposures, EXPOSURE_COLUMNS).withColumn("share", salt),
        histories,
        "patient_id",
    )
    codes_after, codes_before = (
        expr(
            f"filter(history, began -> datediff({datediff_args}) BETWEEN 1 AND {window_days}).diagnosis_code"
        )
        for datediff_args in ("began.onset, start", "start, began.onset")
    )
    pair_counts = (
        exposures_with_history.select(
            *EXPOSURE_COLUMNS,
            "share",
            codes_after.alias("after"),
            codes_before.alias("before"),
        )
        .repartition(num_partitions, *EXPOSURE_COLUMNS, "share")
        .selectExpr(
            *EXPOSURE_COLUMNS,
            "size(after) AS afters",
            "concat(after, before) AS around",
        )
        .selectExpr(
            *EXPOSURE_COLUMNS,
            "afters",
            "posexplode_outer(around) AS (place, diagnosis_code)",
        )
        .withColumn("is_after", col("place") < col("afters"))
        .filter("place IS NOT NULL")
        .groupBy(*EXPOSURE_COLUMNS, "diagnosis_code")
        .agg(
            count_if("is_after").alias("after_patients"),
            count_if(~col("is_after")).alias("before_patients"),
        )
        .filter(col("after_patients") + col("before_patients") >= min_patients)
    )
    return frequent_exposures.join(pair_counts, EXPOSURE_COLUMNS).selectExpr(
        *EXPOSURE_COLUMNS,
        "diagnosis_code",
        "count AS exposed_patients",
        "after_patients",
        "before_patients",
        "(after_patients + 0.5D) / (before_patients + 0.5D) AS sequence_ratio",
    )


def treatment_safety_signals(
    spark: SparkSession, data_dir: str, saved_dir: str | None = None
) -> DataFrame:
    """Screen every drug and procedure for diagnoses that first occur more often after initiation than before."""
    population = Population.from_folder(spark, data_dir, saved_dir)
    return compute_sequence_ratios(
        population.dated_codes(), heavy=population.heavy_patients()
    )
