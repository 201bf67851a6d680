"""A star schema of the harmonised claims, with surrogate keys that stay stable as sources are added."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit

from claimloom.functions.codes import CODE_KEY
from claimloom.operators.lookup import Lookup, heavy_keys
from claimloom.operators.ranking import add_position_within_group
from claimloom.plans.population import Population
from claimloom.plans.study import CODE_COLUMNS
from claimloom.scratch import materialize, drop_materialized
from claimloom.sources.feeds import ALL_SOURCES
from claimloom.sources.layouts import CLAIM_DATE_KEY
from claimloom.sources.store import TableStore

MEMBER_KEY = ["dimension", "member"]
# Maps each foreign key in the fact table to its dimension and the natural key column it replaces.
KEY_COLUMNS = {
    "patient_key": ("'patient'", "patient_id"),
    "provider_key": ("'provider'", "npi"),
    "code_key": ("code_type", "code"),
}
IS_CODE = "dimension NOT IN ('patient', 'provider')"


class ClaimsMart:
    """Manages the ``dimensions`` and ``claim_facts`` tables. Each load appends one partition to both."""

    def __init__(self, store: TableStore):
        self._dimensions = TableStore(store.spark, store.folder("dimensions"))
        self._facts = TableStore(store.spark, store.folder("claim_facts"))

    def load(self, load_number: int, codes_df: DataFrame) -> None:
        """Append the distinct rows of ``codes_df`` as load ``load_number`` (1-based).

        Dimensions are written before facts and existing partitions are skipped, so loads are idempotent
        and resumable. Each dimension is joined separately so that a large patient dimension does not force
        a shuffle for codes and providers. The patient key lookup reuses the deduplication shuffle.
        """
        if self._facts.has(f"load={load_number}"):
            return
        if load_number != 1 and not self._facts.has(f"load={load_number - 1}"):
            raise ValueError(f"load {load_number - 1} must come first")
        staged_df = materialize(codes_df.select(*CODE_COLUMNS))
        if not self._dimensions.has(f"first_load={load_number}"):
            self._dimensions.write(
                f"first_load={load_number}",
                self._new_members(staged_df, is_first=load_number == 1),
            )
        self._facts.write(f"load={load_number}", self._with_keys(staged_df))
        drop_materialized(staged_df)

    def dimensions(self) -> DataFrame:
        """Read the dimension table: dimension, member, member_key and first_load."""
        return self._dimensions.spark.read.parquet(self._dimensions.root)

    def facts(self) -> DataFrame:
        """Read the fact table, with surrogate keys for patient, provider and code, and the ``load`` number."""
        return self._facts.spark.read.parquet(self._facts.root)

    def usage(self) -> DataFrame:
        """Return the dimension members with ``fact_rows``, the number of fact rows referencing each."""
        stack_args = ", ".join(
            f"{dimension}, {key}" for key, (dimension, _) in KEY_COLUMNS.items()
        )
        counts_df = (
            self.facts()
            .selectExpr(
                f"stack({len(KEY_COLUMNS)}, {stack_args}) AS (dimension, member_key)"
            )
            .groupBy("dimension", "member_key")
            .agg(count("*").alias("fact_rows"))
        )
        dimensions_df = self.dimensions()
        return dimensions_df.join(counts_df, ["dimension", "member_key"]).select(
            *dimensions_df.columns, "fact_rows"
        )

    def _with_keys(self, df: DataFrame) -> DataFrame:
        dimensions_df = self.dimensions()
        patient_lookup, provider_lookup, code_lookup = (
            Lookup.of_saved(dimensions_df.filter(condition).selectExpr(*columns))
            for condition, *columns in (
                (
                    "dimension = 'patient'",
                    "member AS patient_id",
                    "member_key AS patient_key",
                ),
                (
                    "dimension = 'provider'",
                    "member AS npi",
                    "member_key AS provider_key",
                ),
                (
                    IS_CODE,
                    "dimension AS code_type",
                    "member AS code",
                    "member_key AS code_key",
                ),
            )
        )
        joined_df = provider_lookup.join(
            code_lookup.join(df, CODE_KEY, "left"), "npi", "left"
        ).drop("code", "npi")
        facts_df = patient_lookup.join_distinct(
            joined_df,
            "patient_id",
            CLAIM_DATE_KEY,
            "left",
            lambda: heavy_keys(df, ["patient_id"]),
        )
        return facts_df.select(*CLAIM_DATE_KEY, "source", "code_type", *KEY_COLUMNS)

    def _new_members(self, df: DataFrame, is_first: bool) -> DataFrame:
        stack_args = ", ".join(
            f"{dimension}, {column}" for dimension, column in KEY_COLUMNS.values()
        )
        members_df = df.selectExpr(
            f"stack({len(KEY_COLUMNS)}, {stack_args}) AS (dimension, member)"
        ).dropna()
        existing_df = (
            members_df.limit(0).withColumn("member_key", lit(0))
            if is_first
            else self.dimensions()
        )
        new_df = materialize(
            members_df.distinct().join(existing_df, MEMBER_KEY, "left_anti")
        )
        max_keys_df = broadcast(
            existing_df.groupBy("dimension").agg(F.max("member_key").alias("last_key"))
        )
        ranked_df = add_position_within_group(new_df, ["dimension"], ["member"]).join(
            max_keys_df, "dimension", "left"
        )
        return ranked_df.selectExpr(
            *MEMBER_KEY, "coalesce(last_key, 0) + position + 1 AS member_key"
        )


def claims_data_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    saved_dir: str | None = None,
) -> DataFrame:
    """Load each feed into the star schema and return the patient, provider and code dimensions."""
    population = Population.from_folder(spark, data_dir, saved_dir)
    mart = ClaimsMart(TableStore(spark, output_dir))
    for load_number, source in enumerate(ALL_SOURCES, start=1):
        mart.load(load_number, population.codes(sources=[source]))
    return mart.usage()
