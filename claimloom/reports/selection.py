"""Cohort selection reports: attrition by step and patient overlap between feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from claimloom.operators.combine import union_all
from claimloom.operators.flags import Flag
from claimloom.operators.lookup import Lookup
from claimloom.plans.design import ML_ANY
from claimloom.plans.study import Study


def compute_attrition(study: Study, any_group_flag: Flag = ML_ANY) -> DataFrame:
    """Count the patients retained and dropped at each selection step."""
    reported_flag = study.design.reported_flag
    conditions = {
        any_group_flag.name: col(any_group_flag.name) == 1,
        reported_flag.name: col(reported_flag.name) == 1,
        "dated": col(reported_flag.date_column).isNotNull(),
        "new": study.design.lookback.is_new(reported_flag),
    }
    step_names = ["any_claim", "listed", "flagged", *conditions]
    last_passed_step = lit(len(step_names))
    for name, condition in reversed(conditions.items()):
        last_passed_step = when(condition, last_passed_step).otherwise(
            step_names.index(name)
        )

    patient_id_dfs = [
        source.patient_ids(study.warehouse) for source in study.design.sources
    ]
    cohort_dfs = [patients.table for patients in study.patients.values()]
    flagged_df = study.milestones(list({any_group_flag, reported_flag}))
    patient_steps = union_all(
        [
            union_all(patient_id_dfs).withColumn("step", lit(1)),
            union_all(cohort_dfs).withColumn("step", lit(2)),
            flagged_df.select("patient_id", last_passed_step.alias("step")),
        ]
    )
    max_step_df = (
        patient_steps.dropna().groupBy("patient_id").agg(F.max("step").alias("reached"))
    )
    step_summaries = [
        struct(
            lit(step).alias("step"),
            lit(name).alias("step_name"),
            count_if(col("reached") >= step).alias("patient_count"),
            count_if(col("reached") == step - 1).alias("dropped"),
        )
        for step, name in enumerate(step_names, start=1)
    ]
    return max_step_df.select(array(*step_summaries).alias("steps")).select(
        inline("steps")
    )


def compute_source_overlap(study: Study) -> DataFrame:
    """Count cohort patients by their status in each feed: 'listed', 'seen' or 'absent'."""
    sources = study.design.sources
    cohort_lookup = Lookup.of(
        union_all(
            source.cohort(study.warehouse, study.code_list).withColumn(
                "feed", lit(source.name)
            )
            for source in sources
        ).dropna()
    )
    all_patients = union_all(
        source.patient_ids(study.warehouse).withColumn("feed", lit(source.name))
        for source in sources
    )
    seen_df = cohort_lookup.select("patient_id").join(
        all_patients, "patient_id", "left_semi"
    )
    membership_df = cohort_lookup.table.withColumn("listed", lit(True)).unionByName(
        seen_df.withColumn("listed", lit(False))
    )
    status_columns = {}
    for source in sources:
        is_listed = bool_or(when(col("feed") == source.name, col("listed")))
        status = when(is_listed, "listed").when(~is_listed, "seen").otherwise("absent")
        status_columns[f"status_{source.name.removeprefix('source_')}"] = status
    return (
        membership_df.groupBy("patient_id")
        .agg(*(status.alias(name) for name, status in status_columns.items()))
        .groupBy(*status_columns)
        .agg(count("*").alias("patient_count"))
    )


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attrition at each step, from all patients with a claim to the reported new patients."""
    return compute_attrition(Study.from_folder(spark, data_dir))


def cohort_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cohort overlap between feeds, distinguishing a qualifying diagnosis from any other record."""
    return compute_source_overlap(Study.from_folder(spark, data_dir))
