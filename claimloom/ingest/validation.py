"""Validate claims against basic data quality rules and quarantine failing rows."""

from __future__ import annotations

import datetime as dt
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
)

from claimloom.functions.dates import year_month
from claimloom.operators.combine import union_all
from claimloom.session import run_concurrently
from claimloom.sources.feeds import ALL_SOURCES
from claimloom.sources.layouts import ClaimSource
from claimloom.sources.store import TableStore
from claimloom.sources.warehouse import Warehouse

EARLIEST_PLAUSIBLE_DATE = dt.date(2000, 1, 1)


def build_failure_conditions(source: ClaimSource) -> dict[str, Column]:
    """Map each rule name to a non-null condition that flags failing rows of the feed's main table."""
    date = source.own_date()
    is_plausible = date.between(
        lit(EARLIEST_PLAUSIBLE_DATE), col("received_at").cast("date")
    )
    return {
        "no_patient": coalesce(source.patient.patient_id(), lit("")) == "",
        "no_claim_id": isnull(source.claim_id),
        "no_date": date.isNull(),
        "implausible_date": coalesce(~is_plausible, lit(False)),
    }


def validate_claims(
    warehouse: Warehouse,
    store: TableStore,
    sources: Sequence[ClaimSource] = ALL_SOURCES,
) -> DataFrame:
    """Validate each feed's main table, and count rows and failures per table and load month.

    Passing rows are written unchanged to ``<table>_valid``. Each failing row is written once to
    ``<table>_quarantine``, with its ``failed_rules``. Counts are computed from the saved tables.
    """

    def validate_source(source: ClaimSource) -> DataFrame:
        rules = build_failure_conditions(source)
        is_rejected = reduce(operator.or_, rules.values())
        failed_rules = array_compact(
            array(*(when(condition, rule) for rule, condition in rules.items()))
        )
        df = tables[source]
        valid_df = store.write(f"{source.table}_valid", df.filter(~is_rejected))
        rejected_df = store.write(
            f"{source.table}_quarantine",
            df.filter(is_rejected).withColumn("failed_rules", failed_rules),
        )
        combined_df = rejected_df.unionByName(valid_df, allowMissingColumns=True)
        return combined_df.groupBy(
            lit(source.table).alias("table_name"),
            year_month("received_at").alias("load_month"),
        ).agg(
            count("*").alias("row_count"),
            *(
                count_if(array_contains("failed_rules", rule)).alias(rule)
                for rule in rules
            ),
            count("failed_rules").alias("rejected"),
        )

    # Opening a table validates its schema, so any schema mismatch fails before the first write.
    tables = {source: warehouse[source.table] for source in sources}
    return union_all(run_concurrently(store.spark, validate_source, sources))


def claim_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all feeds, quarantine the failing rows and count failures per rule and month."""
    return validate_claims(
        Warehouse.from_folder(spark, data_dir), TableStore(spark, output_dir)
    )
