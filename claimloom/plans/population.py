"""Claims for all patients as a single long-format table of normalized codes."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from claimloom.functions.codes import (
    ALL_CODE_TYPES,
    CODE_KEY,
    DIAGNOSIS,
    CodeMatch,
    normalize_code,
    is_valid_code,
)
from claimloom.operators.combine import union_all
from claimloom.operators.lookup import Lookup, heavy_keys
from claimloom.plans.study import CODE_COLUMNS
from claimloom.session import run_concurrently
from claimloom.sources.feeds import ALL_SOURCES
from claimloom.sources.layouts import (
    ClaimSource,
    DataFrameTransform,
    stack_sources,
    unrefined,
)
from claimloom.sources.store import TableStore
from claimloom.sources.warehouse import Warehouse

POPULATION_TABLE = "population_claim_codes"


class Population:
    """Normalized diagnosis, procedure and drug codes, with code lists normalized the same way.

    Codes are derived from the raw tables, or read from ``saved`` if the population table has
    already been written. Analyses behave the same in both cases.
    """

    def __init__(self, warehouse: Warehouse, saved: DataFrame | None = None):
        self.warehouse = warehouse
        self._saved = saved

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, saved_dir: str | None = None
    ) -> Population:
        """Load from ``data_dir``, using the population table in ``saved_dir`` instead of raw claims if given."""
        warehouse = Warehouse.from_folder(spark, data_dir)
        return (
            cls.saved_in(TableStore(spark, saved_dir), warehouse)
            if saved_dir
            else cls(warehouse)
        )

    @classmethod
    def saved_in(cls, store: TableStore, warehouse: Warehouse) -> Population:
        return cls(warehouse, store.read(POPULATION_TABLE))

    def codes(
        self,
        code_types: Collection[str] = ALL_CODE_TYPES,
        *,
        patients: Lookup | None = None,
        sources: Collection[ClaimSource] = ALL_SOURCES,
        refine: DataFrameTransform = unrefined,
        distinct: bool = False,
    ) -> DataFrame:
        """Return codes in long format, joined to ``patients`` if given.

        Most analyses compute minimums or distinct counts, so rows are deduplicated only if ``distinct``
        is set; a saved table is already deduplicated. ``refine`` filters or tags the normalized codes
        immediately after the scan.
        """
        if self._saved is not None:
            source_labels = [source.label for source in sources]
            predicate = col("code_type").isin(*code_types) & col("source").isin(
                source_labels
            )
            codes_df = refine(self._saved.filter(predicate))
            return (
                codes_df if patients is None else patients.join(codes_df, "patient_id")
            )

        normalized_code = normalize_code("code")
        is_valid = is_valid_code(col("code"))

        def clean_codes(df: DataFrame) -> DataFrame:
            return refine(df.withColumn("code", normalized_code).filter(is_valid))

        def nullify_empty_npi(df: DataFrame) -> DataFrame:
            return df.withColumn("npi", expr("nullif(npi, '')"))

        patients_by_source = dict.fromkeys(sources, patients)
        return stack_sources(
            self.warehouse,
            patients_by_source,
            code_types,
            clean_codes,
            tidy=nullify_empty_npi,
            distinct=distinct,
        )

    def dated_codes(
        self, code_types: Collection[str] = ALL_CODE_TYPES, **options
    ) -> DataFrame:
        """Return the rows of ``codes`` with a non-null ``claim_date``."""
        return self.codes(code_types, **options).filter("claim_date IS NOT NULL")

    def heavy_patients(self) -> DataFrame:
        """Find skewed patient IDs using ``heavy_keys``, without joining the source tables."""
        if self._saved is not None:
            return heavy_keys(self._saved, ["patient_id"])
        return heavy_keys(
            union_all(source.patient_ids(self.warehouse) for source in ALL_SOURCES),
            ["patient_id"],
        )

    def code_list(self) -> DataFrame:
        """Return the study's diagnosis list as distinct pairs of normalized ``code`` and ``aml_group``."""
        code_list_df = self.warehouse["diag_code_list"]
        return code_list_df.select(
            normalize_code("diag_code").alias("code"), "aml_group"
        ).distinct()

    def code_sets(self, role: str | None = None) -> DataFrame:
        """Return distinct (set_name, code_type, normalized code) rows, optionally filtered by ``role``."""
        code_sets_df = self.warehouse["code_sets"]
        if role is not None:
            code_sets_df = code_sets_df.filter(col("set_role") == role)
        return code_sets_df.select(
            "set_name", "code_type", normalize_code("code").alias("code")
        ).distinct()

    def listed_diagnoses(self) -> DataFrame:
        """Return dated diagnoses on the study's code list with their ``aml_group``, without deduplicating."""
        code_list_df = self.code_list()
        population = (
            Population(self._around_listed_claims()) if self._saved is None else self
        )
        return population.dated_codes(
            [DIAGNOSIS], refine=lambda df: df.join(code_list_df, "code")
        )

    def _around_listed_claims(self) -> Warehouse:
        """Return the warehouse with multi-table sources prefiltered at scan time to claims with a listed diagnosis."""
        sources = [source for source in ALL_SOURCES if source.child_tables]
        self.warehouse.open(table for source in ALL_SOURCES for table in source.tables)

        def prefilter_tables(source: ClaimSource) -> dict[str, DataFrame]:
            claims = source.listed_claims(
                self.warehouse, self.warehouse["diag_code_list"], CodeMatch.CLEANED
            )
            return {
                name: claims.prefilter(self.warehouse[name], [source.claim_id])
                for name in source.tables
            }

        return self.warehouse.replacing(
            ChainMap(*run_concurrently(self.warehouse.spark, prefilter_tables, sources))
        )

    def mark_listed(self, codes_df: DataFrame) -> DataFrame:
        """Add ``is_listed``, indicating whether the row's code_type and code match a listed diagnosis."""
        code_list_df = self.code_list().select(
            lit(DIAGNOSIS).alias("code_type"), "code", lit(True).alias("is_listed")
        )
        joined_df = codes_df.join(code_list_df.distinct(), CODE_KEY, "left")
        return joined_df.fillna(False, "is_listed")

    def save(self, store: TableStore) -> DataFrame:
        """Overwrite the population table with deduplicated rows and return the saved table."""
        return store.write(
            POPULATION_TABLE, self.codes(distinct=True).select(*CODE_COLUMNS)
        )


def population_claim_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save claims from all sources as one long-format table of normalized codes for reuse across studies."""
    return Population.from_folder(spark, data_dir).save(TableStore(spark, output_dir))
