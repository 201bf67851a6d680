"""Sensitivity analysis of study results under alternative designs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from claimloom.functions.codes import CodeMatch
from claimloom.operators.combine import union_all
from claimloom.plans.design import STANDARD_DESIGN, STRICT_DESIGN, StudyDesign
from claimloom.plans.study import Study
from claimloom.scratch import checkpoint
from claimloom.session import run_concurrently

ALTERNATIVE_DESIGNS = {
    "pooled_lists": STANDARD_DESIGN.pooled(),
    "cleaned_codes": STANDARD_DESIGN.with_matching(CodeMatch.CLEANED),
    "diagnoses_only": replace(STANDARD_DESIGN, tag_procedures=False),
    "strict": STRICT_DESIGN,
}


def compare_designs(study: Study, alternatives: Mapping[str, StudyDesign]) -> DataFrame:
    """Count each alternative's new patients, and those gained, lost or moved to another month versus the baseline."""
    designs = dict(enumerate([study.design, *alternatives.values()]))
    study.open_tables()

    def find_new_patients(design_index: int) -> DataFrame:
        variant_study = Study(study.warehouse, study.code_list, designs[design_index])
        return checkpoint(
            variant_study.new_patients().withColumn("number", lit(design_index))
        )

    new_patients = union_all(
        run_concurrently(study.warehouse.spark, find_new_patients, designs)
    )
    months_by_design = (
        new_patients.groupBy("patient_id").pivot("number", list(designs)).min("month")
    )
    baseline_month, *alternative_months = (
        col(str(design_index)) for design_index in designs
    )
    count_structs = [
        struct(
            lit(name).alias("design"),
            count(month).alias("new_patients"),
            count_if(month.isNotNull() & baseline_month.isNull()).alias("gained"),
            count_if(month.isNull() & baseline_month.isNotNull()).alias("lost"),
            count_if(month != baseline_month).alias("moved"),
        )
        for name, month in zip(alternatives, alternative_months)
    ]
    return months_by_design.select(array(*count_structs).alias("tallies")).select(
        inline("tallies")
    )


def study_design_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how pooled lists, normalized codes and untagged procedures affect which patients count as new."""
    return compare_designs(Study.from_folder(spark, data_dir), ALTERNATIVE_DESIGNS)
