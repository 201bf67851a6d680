"""Export a hash-based sample of patients with their full histories, reproducible on any system."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, lit, sha2, substring, when

from claimloom.operators.combine import union_all
from claimloom.operators.lookup import Lookup
from claimloom.session import run_concurrently
from claimloom.sources.feeds import ALL_SOURCES, SOURCE_A, SOURCE_B, SOURCE_C
from claimloom.sources.layouts import ClaimSource
from claimloom.sources.store import TableStore
from claimloom.sources.warehouse import Warehouse

ROW_COUNT_COLUMNS = {
    SOURCE_A: "record_rows",
    SOURCE_B: "header_rows",
    SOURCE_C: "patient_rows",
}


def is_in_panel(patient_id: Column, one_in: int) -> Column:
    """Return whether the first four bytes of the id's SHA-256 digest are divisible by ``one_in``.

    Membership depends only on the id, so the sample is stable across deliveries.
    """
    hash_prefix = conv(substring(sha2(patient_id, 256), 1, 8), 16, 10)
    return hash_prefix.cast("long") % one_in == 0


def write_panel(
    warehouse: Warehouse,
    store: TableStore,
    one_in: int = 20,
    sources: Sequence[ClaimSource] = ALL_SOURCES,
) -> Warehouse:
    """Write the sampled patients' rows from every claims table unchanged and return them as a warehouse."""

    def write_source(source: ClaimSource) -> dict[str, DataFrame]:
        sampled_df = warehouse[source.table].filter(
            is_in_panel(source.patient.patient_id(), one_in)
        )
        tables = {source.table: store.write(source.table, sampled_df)}
        if source.child_tables:
            claim_ids = Lookup.of(
                tables[source.table].select(source.claim_id).distinct()
            )
            for table in source.child_tables:
                lines_df = claim_ids.join(
                    warehouse[table], source.claim_id, "left_semi"
                )
                tables[table] = store.write(
                    table, lines_df.select(*warehouse[table].columns)
                )
        return tables

    results = run_concurrently(store.spark, write_source, sources)
    return warehouse.replacing(
        {name: df for tables in results for name, df in tables.items()}
    )


def count_rows_per_patient(
    warehouse: Warehouse, columns: Mapping[ClaimSource, str] = ROW_COUNT_COLUMNS
) -> DataFrame:
    """Count rows per patient in each feed's main table and across all child tables (``line_rows``)."""
    count_dfs = []
    for source, column in columns.items():
        count_dfs.append(source.patient_ids(warehouse).select("*", lit(column), lit(1)))
        if source.child_tables:
            claims_df = warehouse[source.table].select(
                source.patient.patient_id(), source.claim_id
            )
            lines_df = union_all(
                warehouse[name].select(source.claim_id) for name in source.child_tables
            )
            line_counts_df = claims_df.distinct().join(
                lines_df.groupBy(source.claim_id).count(), source.claim_id
            )
            count_dfs.append(
                line_counts_df.select("patient_id", lit("line_rows"), "count")
            )
    combined_df = union_all(df.toDF("patient_id", "kind", "rows") for df in count_dfs)
    return combined_df.groupBy("patient_id").agg(
        *(
            F.sum(when(col("kind") == kind, col("rows")).otherwise(0)).alias(kind)
            for kind in (*columns.values(), "line_rows")
        )
    )


def patient_panel_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a reproducible 5% panel of patients with all their rows, and return row counts per patient."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return count_rows_per_patient(write_panel(warehouse, TableStore(spark, output_dir)))
