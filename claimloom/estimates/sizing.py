"""Estimate patient counts from mergeable sketches to size a study before running it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    xxhash64,
)

from claimloom.cohorts.code_sets import get_code_set_events
from claimloom.operators.ranking import add_position_within_group
from claimloom.plans.population import Population
from claimloom.scratch import materialize
from claimloom.sources.store import TableStore

SKETCH_TABLE = "patient_sketches"
# HyperLogLog with 2^14 registers: 16 kB at most, with a standard error of 0.8%.
SKETCH_BITS = 14


def patient_sketch() -> Column:
    """Aggregate patient ids into an HLL sketch, hashing them first because sketches ignore empty strings."""
    return hll_sketch_agg(xxhash64("patient_id"), SKETCH_BITS).alias("sketch")


def sketch_codes_by_year(dated_codes_df: DataFrame) -> DataFrame:
    """Build one patient sketch per code_type, code and claim_year."""
    year = F.year("claim_date").alias("claim_year")
    return dated_codes_df.groupBy("code_type", "code", year).agg(patient_sketch())


def estimate_patients(sketches_df: DataFrame, *group_cols: str) -> DataFrame:
    """Merge sketches to estimate distinct patients, overall or by group, without reading the claims."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches_df.groupBy(*group_cols).agg(estimate.alias("patient_estimate"))


def estimate_set_overlaps(events_df: DataFrame) -> DataFrame:
    """Estimate the patient counts of the union and intersection of each pair of code sets.

    The self-join pairs sketches rather than patients, so it produces only one row per output row.
    """
    sketches_df = materialize(events_df.groupBy("set_name").agg(patient_sketch()))
    ranked_df = materialize(add_position_within_group(sketches_df, [], ["set_name"]))
    right_df = ranked_df.filter("position > 0").selectExpr(
        "set_name AS set_b",
        "sketch AS sketch_b",
        "explode(sequence(0, position - 1)) AS position",
    )
    pairs_df = ranked_df.selectExpr(
        "set_name AS set_a", "sketch AS sketch_a", "position"
    ).join(right_df, "position")
    union_size = hll_sketch_estimate(hll_union("sketch_a", "sketch_b"))
    intersection_size = (
        hll_sketch_estimate("sketch_a") + hll_sketch_estimate("sketch_b") - union_size
    )
    return pairs_df.select(
        "set_a",
        "set_b",
        union_size.alias("either_estimate"),
        least(greatest(intersection_size, lit(0)), union_size).alias("both_estimate"),
    )


def approx_patients_per_code(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    saved_dir: str | None = None,
) -> DataFrame:
    """Estimate patients per code, by year and overall (null year), and save the sketches."""
    dated_codes_df = Population.from_folder(spark, data_dir, saved_dir).dated_codes()
    sketches_df = TableStore(spark, output_dir).write(
        SKETCH_TABLE, sketch_codes_by_year(dated_codes_df)
    )
    yearly_df = sketches_df.withColumn(
        "patient_estimate", hll_sketch_estimate("sketch")
    ).drop("sketch")
    overall_df = estimate_patients(sketches_df, "code_type", "code")
    return yearly_df.unionByName(overall_df, allowMissingColumns=True)


def approx_code_set_overlap(
    spark: SparkSession, data_dir: str, saved_dir: str | None = None
) -> DataFrame:
    """Estimate the patient overlap of each pair of code sets, to size studies that combine them."""
    population = Population.from_folder(spark, data_dir, saved_dir)
    return estimate_set_overlaps(
        get_code_set_events(population, population.code_sets())
    )
