"""Learn a crosswalk from old to new diagnosis codes using patients billed in both code systems.

A chronic condition is billed with its old code before the transition and with its new code afterwards.
The replacement is therefore the new code most overrepresented among an old code's patients.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, log, signum, struct, when

from claimloom.functions.codes import DIAGNOSIS
from claimloom.operators.lookup import Lookup
from claimloom.operators.products import skew_aware_join
from claimloom.plans.population import Population
from claimloom.scratch import materialize
from claimloom.sources.store import TableStore

CROSSWALK_TABLE = "code_crosswalk"
MAPPED_LIST_TABLE = "carried_code_list"
TRANSITION_DATE = dt.date(2015, 10, 1)


def learn_crosswalk(
    diagnoses: DataFrame, transition_date: dt.date = TRANSITION_DATE
) -> DataFrame:
    """Return each old_code with its most likely new_code, old_patients and shared_patients.

    old_patients counts only patients who also have a new code. Old codes start with a digit and are dated
    before the transition; new codes start with a letter and are dated on or after it. Candidates are ranked
    by the signed Poisson deviance between the observed and expected numbers of shared patients.
    """
    is_old = col("claim_date") < lit(transition_date)
    is_valid = when(is_old, col("code").rlike("^[0-9]")).when(
        ~is_old, col("code").rlike("^[A-Z]")
    )
    history = materialize(
        diagnoses.filter(is_valid)
        .select("patient_id", "code", is_old.alias("is_old"))
        .distinct()
    )
    patient_flags = history.groupBy("patient_id").agg(
        expr("min(is_old) != max(is_old) AS spans_change")
    )
    overlap = Lookup.of(patient_flags.filter("spans_change"))
    flagged = overlap.join(history, "patient_id", "left")
    code_counts = Lookup.of(
        flagged.groupBy("code", "is_old").agg(count("spans_change").alias("patients"))
    )

    old_codes = flagged.filter("spans_change AND is_old").selectExpr(
        "patient_id", "code AS old_code"
    )
    new_codes = flagged.filter("spans_change AND NOT is_old").selectExpr(
        "patient_id", "code AS new_code"
    )
    pairs = (
        skew_aware_join(old_codes, new_codes, "patient_id")
        .groupBy("old_code", "new_code")
        .count()
    )
    for side in ("old", "new"):
        marginals = code_counts.select(
            col("code").alias(f"{side}_code"), col("patients").alias(f"{side}_patients")
        )
        pairs = marginals.join(pairs, f"{side}_code")
    observed = col("count")
    expected = col("old_patients") / max(overlap.row_count, 1) * col("new_patients")
    deviance = signum(observed - expected) * (
        observed * log(observed / expected) - observed + expected
    )
    best_matches = pairs.groupBy("old_code").agg(
        F.max(struct(deviance, "count", "new_code")).alias("best")
    )
    return (
        code_counts.table.filter("is_old")
        .selectExpr("code AS old_code", "patients AS old_patients")
        .join(best_matches, "old_code", "left")
        .selectExpr(
            "old_code",
            "best.new_code",
            "old_patients",
            "coalesce(best.count, 0) AS shared_patients",
        )
    )


def code_system_crosswalk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    saved_dir: str | None = None,
) -> DataFrame:
    """Learn and save the diagnosis crosswalk, and use it to map the code list to the new code system."""
    population = Population.from_folder(spark, data_dir, saved_dir)
    store = TableStore(spark, output_dir)
    crosswalk = store.write(
        CROSSWALK_TABLE, learn_crosswalk(population.codes([DIAGNOSIS]))
    )
    code_list = population.code_list().withColumnRenamed("code", "old_code")
    mapped = crosswalk.filter("new_code IS NOT NULL").join(code_list, "old_code")
    mapped_code_list = mapped.selectExpr(
        "new_code AS diag_code", "aml_group", "'ICD10' AS code_type"
    )
    store.write(MAPPED_LIST_TABLE, mapped_code_list.distinct())
    listed_codes = code_list.selectExpr("old_code", "true AS listed").distinct()
    return crosswalk.join(listed_codes, "old_code", "left").fillna(False, "listed")
