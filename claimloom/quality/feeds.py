"""Audits of the raw feeds: code slot profiling, claim-to-line referential integrity, and duplicate services."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    lit,
    when,
)

from claimloom.functions.codes import PROCEDURE, CodeMatch
from claimloom.operators.combine import union_all
from claimloom.plans.population import Population
from claimloom.plans.study import STUDY_CODE_TYPES
from claimloom.sources.feeds import ALL_SOURCES
from claimloom.sources.layouts import ClaimSource
from claimloom.sources.warehouse import Warehouse

MATCH_RULES = {"exact_hits": CodeMatch.EXACT, "clean_hits": CodeMatch.CLEANED}


def profile_slots(
    warehouse: Warehouse, sources: Sequence[ClaimSource] = ALL_SOURCES
) -> DataFrame:
    """Profile each diagnosis and procedure slot for completeness and code list matches.

    Rows are pre-aggregated by code, so each distinct value in a slot is normalized and looked up only once.
    """
    slots_by_table = {
        table: [
            name
            for code_type in STUDY_CODE_TYPES
            for name in slots_by_type.get(code_type, ())
        ]
        for source in sources
        for table, slots_by_type in source.slots_by_table().items()
    }
    slot_values = union_all(
        warehouse[table]
        .unpivot([], slot_columns, "slot", "code")
        .withColumn("table_name", lit(table))
        for table, slot_columns in slots_by_table.items()
    )
    counts = slot_values.groupBy("table_name", "slot", "code").agg(
        count("*").alias("rows")
    )
    all_slots = warehouse.spark.range(1).select(
        explode(
            create_map(*(lit(part) for item in slots_by_table.items() for part in item))
        )
    )
    zero_counts = all_slots.selectExpr(
        "key AS table_name", "explode(value) AS slot", "0L AS rows"
    )
    counts = counts.unionByName(zero_counts, allowMissingColumns=True)
    for name, match_rule in MATCH_RULES.items():
        code_list_keys = warehouse["diag_code_list"].select(
            match_rule.listed_key(col("diag_code")).alias(name)
        )
        counts = counts.join(
            code_list_keys.distinct(),
            match_rule.billed_key(col("code")) == col(name),
            "left",
        )
    return counts.groupBy("table_name", "slot").agg(
        F.sum("rows").alias("row_count"),
        expr("sum(nvl2(code, rows, 0))").alias("filled_count"),
        count("code").alias("distinct_codes"),
        *(expr(f"sum(nvl2({name}, rows, 0))").alias(name) for name in MATCH_RULES),
    )


def audit_links(
    warehouse: Warehouse, sources: Sequence[ClaimSource] = ALL_SOURCES
) -> DataFrame:
    """Find claim IDs with no parent row ('orphan'), no child rows ('childless') or join fan-out ('multiplied').

    Rows are counted per ID rather than joined, so skewed IDs add no extra cost.
    """
    link_counts = union_all(
        _count_link_rows(warehouse, source) for source in sources if source.child_tables
    )
    problem = (
        when(col("parent_rows") == 0, "orphan")
        .when(col("child_rows") == 0, "childless")
        .when(col("parent_rows") > 1, "multiplied")
    )
    return link_counts.select(
        "child_table", "claim_id", problem.alias("problem"), "parent_rows", "child_rows"
    ).filter("problem IS NOT NULL AND parent_rows + child_rows > 0")


def _count_link_rows(warehouse: Warehouse, source: ClaimSource) -> DataFrame:
    claim_ids = union_all(
        warehouse[table].select(
            col(source.claim_id).alias("claim_id"), lit(table).alias("seen")
        )
        for table in source.tables
    )
    count_exprs = {table: count_if(col("seen") == table) for table in source.tables}
    counts = (
        claim_ids.dropna()
        .groupBy("claim_id")
        .agg(
            count_exprs[source.table].alias("parent_rows"),
            *(count_exprs[child].alias(child) for child in source.child_tables),
        )
    )
    return counts.unpivot(
        ["claim_id", "parent_rows"], None, "child_table", "child_rows"
    )


def find_duplicate_services(
    procedures: DataFrame, source_labels: Sequence[str]
) -> DataFrame:
    """Find services (patient, date, procedure) reported by at least two of the given sources."""
    service_key = ["patient_id", "claim_date", "code"]
    bits_by_source = {
        label: 1 << index for index, label in enumerate(sorted(source_labels))
    }
    source_bit = coalesce(
        *(when(col("source") == label, bit) for label, bit in bits_by_source.items())
    )
    claim_bitmasks = procedures.groupBy(*service_key, "claim_number").agg(
        bit_or(source_bit).alias("bits")
    )
    claim_count = expr("nvl2(claim_number, bit_count(bits), 0)")
    services = claim_bitmasks.groupBy(*service_key).agg(
        bit_or("bits").alias("bits"),
        F.sum(claim_count).alias("claim_count"),
        bool_or(claim_count > 1).alias("same_number"),
    )
    label_exprs = [
        when(col("bits").bitwiseAND(bit) > 0, label)
        for label, bit in bits_by_source.items()
    ]
    return services.filter("bit_count(bits) > 1").select(
        *service_key,
        array_compact(array(*label_exprs)).alias("sources"),
        "claim_count",
        "same_number",
    )


def code_slot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each code slot for completeness and for exact and normalized code list matches."""
    return profile_slots(Warehouse.from_folder(spark, data_dir))


def claim_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims whose lines are missing, orphaned or duplicated when joined to their header."""
    return audit_links(Warehouse.from_folder(spark, data_dir))


def cross_source_duplicate_services(
    spark: SparkSession, data_dir: str, saved_dir: str | None = None
) -> DataFrame:
    """Find services reported by more than one feed, which would otherwise be double-counted."""
    procedures = Population.from_folder(spark, data_dir, saved_dir).dated_codes(
        [PROCEDURE]
    )
    return find_duplicate_services(procedures, [source.label for source in ALL_SOURCES])
