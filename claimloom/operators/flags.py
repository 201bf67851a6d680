"""Patient-level flags, first dates and new-patient counts aggregated from tagged codes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, upper, when

from claimloom.functions.codes import DIAGNOSIS, PROCEDURE
from claimloom.functions.dates import calendar_months, whole_months, year_month


@dataclass(frozen=True)
class Flag:
    """A flag column and its first-date column for one disease group, or any group if ``group`` is None."""

    name: str
    date_column: str
    group: str | None = None
    ignore_case: bool = False

    def selects(self) -> Column:
        """Return a predicate matching the tagged rows that count towards this flag."""
        group = col("aml_group")
        if self.group is None:
            return group.isNotNull()
        return (
            upper(group) == self.group.upper()
            if self.ignore_case
            else group == self.group
        )


@dataclass(frozen=True)
class Lookback:
    """The claim history required before a first diagnosis for a patient to count as new."""

    min_months: int = 1
    whole_months: bool = False

    def is_met(
        self, first_claim_date: Column | str, first_diagnosis_date: Column | str
    ) -> Column:
        month_diff = whole_months if self.whole_months else calendar_months
        return month_diff(first_claim_date, first_diagnosis_date) >= self.min_months

    def is_new(self, flag: Flag) -> Column:
        """Return the flag's new-patient predicate for ``compute_patient_milestones`` or ``flag_patients`` rows."""
        return (col(flag.name) == 1) & self.is_met("first_claim_date", flag.date_column)


def claim_span() -> list[Column]:
    """Return aggregate expressions for the earliest and latest claim dates."""
    return [
        F.min("claim_date").alias("first_claim_date"),
        F.max("claim_date").alias("last_claim_date"),
    ]


def compute_patient_milestones(
    tagged_codes: DataFrame, flags: Sequence[Flag]
) -> DataFrame:
    """Return each patient's claim date range, flags and first date per flag.

    Duplicates do not affect these aggregates, so the codes need no deduplication and each task
    shuffles only one row per patient.
    """
    return tagged_codes.groupBy("patient_id").agg(
        *claim_span(), *_flag_aggregates(flags)
    )


def flag_patients(stacked_codes: DataFrame, flags: Sequence[Flag]) -> DataFrame:
    """Compute patient milestones and claim counts from deduplicated stacked rows.

    ``claim_count`` counts code rows. ``dx_claim_count`` and ``px_claim_count`` count claim numbers
    with any diagnosis or procedure, and a number used by two feeds counts once. Pre-aggregating by
    claim avoids the row expansion that two distinct counts would cause.
    """
    code_type = col("code_type")
    has_claim_number = col("claim_number").isNotNull()
    per_claim = stacked_codes.groupBy("patient_id", "claim_number").agg(
        *claim_span(),
        count("*").alias("code_rows"),
        bool_or(code_type == DIAGNOSIS).alias("has_diagnosis"),
        bool_or(code_type == PROCEDURE).alias("has_procedure"),
        *_flag_aggregates(flags),
    )
    return per_claim.groupBy("patient_id").agg(
        F.min("first_claim_date").alias("first_claim_date"),
        F.max("last_claim_date").alias("last_claim_date"),
        F.sum("code_rows").alias("claim_count"),
        count_if(has_claim_number & col("has_diagnosis")).alias("dx_claim_count"),
        count_if(has_claim_number & col("has_procedure")).alias("px_claim_count"),
        *(
            F.min(name).alias(name)
            for flag in flags
            for name in (flag.name, flag.date_column)
        ),
    )


def flag_patient_groups(tagged_codes: DataFrame) -> DataFrame:
    """Return milestones in long format, one row per patient and group, for any number of groups.

    Columns: patient_id, aml_group, flag, init_date, first_claim_date.
    """
    per_group = tagged_codes.groupBy("patient_id", "aml_group").agg(
        F.min(when(col("claim_number").isNotNull(), 1)).alias("flag"),
        F.min("claim_date").alias("init_date"),
    )
    first_claim_date = expr("min(init_date) OVER (PARTITION BY patient_id)")
    return per_group.withColumn("first_claim_date", first_claim_date).filter(
        "aml_group IS NOT NULL"
    )


def new_patients(milestones: DataFrame, flag: Flag, lookback: Lookback) -> DataFrame:
    """Return patient_id, init_date and its month (yyyymm) for patients who are new for the flag."""
    return milestones.filter(lookback.is_new(flag)).select(
        "patient_id",
        col(flag.date_column).alias("init_date"),
        year_month(flag.date_column).alias("month"),
    )


def count_monthly_new_patients(
    milestones: DataFrame, flag: Flag, lookback: Lookback
) -> DataFrame:
    """Count new patients per month in chronological order, omitting months with none."""
    by_month = new_patients(milestones, flag, lookback).groupBy("month")
    return by_month.agg(count("*").alias("pat_count")).orderBy("month")


def _flag_aggregates(flags: Sequence[Flag]) -> list[Column]:
    """Build aggregates for each flag (1 or null) and its first date. Only the flag requires a claim number."""
    has_claim_number = col("claim_number").isNotNull()
    claim_date = col("claim_date")
    aggregates = []
    for flag in flags:
        matches_flag = flag.selects()
        aggregates.append(
            F.min(when(matches_flag & has_claim_number, 1)).alias(flag.name)
        )
        aggregates.append(F.min(when(matches_flag, claim_date)).alias(flag.date_column))
    return aggregates
