"""Time to treatment, lines of therapy and treatment pathways after diagnosis."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    datediff,
    desc,
    expr,
    get,
    lit,
    product,
    reverse,
    size,
    sort_array,
    struct,
    when,
)

from claimloom.cohorts.code_sets import get_code_set_events
from claimloom.cohorts.index import build_cohort_lookup, with_group_share
from claimloom.functions.codes import CODE_KEY
from claimloom.operators.lookup import Lookup
from claimloom.plans.population import Population

LINES_TYPE = "array<struct<start_date:date,end_date:date,agents:array<string>,therapy_days:bigint>>"


def get_first_treatments(history: DataFrame, therapy_sets: DataFrame) -> DataFrame:
    """Return each patient's first therapy on or after the index date, or follow-up days if untreated.

    ``history`` holds all codes of the cohort, each with its patient's index_group and index_date.
    """
    is_post_index_therapy = col("set_name").isNotNull() & (
        col("claim_date") >= col("index_date")
    )
    patient_columns = ["patient_id", "index_group", "index_date"]
    agent_dates = (
        history.join(therapy_sets, CODE_KEY, "left")
        .groupBy(
            *patient_columns,
            when(is_post_index_therapy, col("set_name")).alias("agent"),
        )
        .agg(
            F.min("claim_date").alias("first_date"),
            F.max("claim_date").alias("last_date"),
        )
    )
    first_treatment = expr(
        "min(struct(first_date, agent)) FILTER (WHERE agent IS NOT NULL)"
    )
    follow_up_end = coalesce(first_treatment["first_date"], F.max("last_date"))
    return agent_dates.groupBy(*patient_columns).agg(
        first_treatment.isNotNull().alias("treated"),
        first_treatment["first_date"].alias("treatment_date"),
        first_treatment["agent"].alias("first_agent"),
        datediff(follow_up_end, "index_date").alias("follow_up_days"),
    )


def kaplan_meier(follow_ups: DataFrame) -> DataFrame:
    """Estimate the untreated share per index group at each day with a treatment event.

    Patients are aggregated by day first, so each window partition has at most one row per follow-up day.
    """
    daily_counts = follow_ups.groupBy("index_group", "follow_up_days").agg(
        count("*").alias("leaving"), count_if("treated").alias("treated_count")
    )
    group_window = Window.partitionBy("index_group")
    at_risk = F.sum("leaving").over(group_window.orderBy(desc("follow_up_days")))
    risk_table = daily_counts.select(
        "index_group", "follow_up_days", at_risk.alias("at_risk"), "treated_count"
    )
    untreated_share = product(expr("1 - treated_count / at_risk")).over(
        group_window.orderBy("follow_up_days")
    )
    return risk_table.filter("treated_count > 0").withColumn(
        "untreated_share", untreated_share
    )


@dataclass(frozen=True)
class TherapyLineRules:
    """Agents in a line's first ``regimen_days`` form its regimen. A new agent or a long gap ends the line."""

    regimen_days: int = 28
    max_pause_days: int = 90

    def add_day(self, lines: Column, day: Column) -> Column:
        """Add a therapy day to ``lines`` (newest first), extending the current line or starting a new one."""
        line = get(lines, 0)
        date, agents = day["claim_date"], day["agents"]
        in_regimen_window = datediff(date, line["start_date"]) < self.regimen_days
        continues_regimen = (size(array_except(agents, line["agents"])) == 0) & (
            datediff(date, line["end_date"]) <= self.max_pause_days
        )
        extended_line = _make_line_array(
            line["start_date"],
            date,
            array_union(line["agents"], agents),
            line["therapy_days"] + 1,
        )
        previous_lines = F.slice(lines, 2, size(lines))
        return when(
            in_regimen_window | continues_regimen, concat(extended_line, previous_lines)
        ).otherwise(concat(_make_line_array(date, date, agents, lit(1)), lines))


def _make_line_array(*fields: Column) -> Column:
    return array(struct(*fields)).cast(LINES_TYPE)


def _format_regimen(line: Column) -> Column:
    return array_join(sort_array(line["agents"]), "+")


def build_lines_by_patient(
    events: DataFrame, rules: TherapyLineRules = TherapyLineRules()
) -> DataFrame:
    """Build a chronological ``lines`` array for each treated patient.

    Each line's end depends on the previous line's, so a patient's therapy days are folded in date
    order. Events are first aggregated to one entry per day, so the date range bounds the array size.
    """
    treatments = events.filter("claim_date >= index_date").select(
        "patient_id", "claim_date", "set_name"
    )
    daily_agents = treatments.groupBy("patient_id", "claim_date").agg(
        collect_set("set_name").alias("agents")
    )
    sorted_days = sort_array(collect_list(struct("claim_date", "agents")))
    timelines = daily_agents.groupBy("patient_id").agg(sorted_days.alias("days"))
    lines = aggregate(
        "days", array().cast(LINES_TYPE), rules.add_day, lambda acc: reverse(acc)
    )
    return timelines.select("patient_id", lines.alias("lines"))


def build_therapy_lines(
    events: DataFrame, rules: TherapyLineRules = TherapyLineRules()
) -> DataFrame:
    """Build one row per line of therapy from events with patient_id, index_date, claim_date and set_name."""
    lines = build_lines_by_patient(events, rules).selectExpr(
        "patient_id", "posexplode_outer(lines) AS (position, line)"
    )
    return lines.select(
        "patient_id",
        (col("position") + 1).alias("line_number"),
        "line.start_date",
        "line.end_date",
        _format_regimen(col("line")).alias("regimen"),
        "line.therapy_days",
    )


def count_pathways(cohort: Lookup, lines: DataFrame) -> DataFrame:
    """Count patients per index group and regimen sequence.

    ``lines`` is the output of ``build_therapy_lines``. Untreated patients have an empty pathway.
    """
    sorted_lines = sort_array(collect_list(struct("line_number", "regimen")))
    pathways = lines.groupBy("patient_id").agg(
        array_join(sorted_lines["regimen"], ">").alias("pathway")
    )
    cohort_pathways = cohort.table.join(pathways, "patient_id", "left").fillna(
        "", "pathway"
    )
    counts = cohort_pathways.groupBy("index_group", "pathway").agg(
        count("*").alias("patient_count")
    )
    return with_group_share(counts, cohort)


def time_to_treatment(
    spark: SparkSession, data_dir: str, saved_dir: str | None = None
) -> DataFrame:
    """Return each cohort patient's first therapy after diagnosis, or follow-up time if untreated."""
    population = Population.from_folder(spark, data_dir, saved_dir)
    history = population.codes(patients=build_cohort_lookup(population, "index_group"))
    return get_first_treatments(history, population.code_sets("therapy"))


def untreated_share_curve(
    spark: SparkSession, data_dir: str, saved_dir: str | None = None
) -> DataFrame:
    """Estimate the untreated share over time per disease group, accounting for censoring."""
    return kaplan_meier(time_to_treatment(spark, data_dir, saved_dir))


def lines_of_therapy(
    spark: SparkSession, data_dir: str, saved_dir: str | None = None
) -> DataFrame:
    """Split each cohort patient's treatment history into lines of therapy with their regimens."""
    population = Population.from_folder(spark, data_dir, saved_dir)
    return build_therapy_lines(
        get_code_set_events(
            population, population.code_sets("therapy"), build_cohort_lookup(population)
        )
    )


def treatment_pathways(
    spark: SparkSession, data_dir: str, saved_dir: str | None = None
) -> DataFrame:
    """Count the patients following each sequence of regimens, per disease group."""
    population = Population.from_folder(spark, data_dir, saved_dir)
    cohort = build_cohort_lookup(population, "index_group")
    events = get_code_set_events(population, population.code_sets("therapy"), cohort)
    return count_pathways(cohort, build_therapy_lines(events))
