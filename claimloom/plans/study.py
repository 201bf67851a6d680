"""Cohort study transformations: select patients, extract and tag their codes, and compute flags."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, isnotnull, xxhash64

from claimloom.functions.codes import DIAGNOSIS, PROCEDURE
from claimloom.operators.combine import union_all
from claimloom.operators.flags import (
    Flag,
    flag_patients,
    new_patients,
    compute_patient_milestones,
)
from claimloom.operators.lookup import Lookup, heavy_keys, repartition_skewed
from claimloom.operators.matching import filter_by_code_list, tag_groups
from claimloom.plans.design import STANDARD_DESIGN, PatientList, StudyDesign
from claimloom.scratch import compute_metrics
from claimloom.session import run_concurrently
from claimloom.sources.files import TableFiles
from claimloom.sources.layouts import (
    CLAIM_DATE_KEY,
    ClaimSource,
    DataFrameTransform,
    stack_sources,
    unrefined,
)
from claimloom.sources.store import TableStore
from claimloom.sources.warehouse import Warehouse

STACKED_TABLE = "stacked_claim_codes"
FLAGGED_TABLE = "flagged_patients"
STUDY_CODE_TYPES = (DIAGNOSIS, PROCEDURE)
CODE_COLUMNS = (
    "patient_id",
    "claim_number",
    "claim_date",
    "npi",
    "source",
    "code_type",
    "code",
)


class Study:
    """A study design applied to a warehouse and a code list (``diag_code``, ``aml_group``).

    Patient lists are computed on first access and cached. Everything else is evaluated lazily.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        code_list: DataFrame | None = None,
        design: StudyDesign = STANDARD_DESIGN,
    ):
        self.warehouse = warehouse
        self.code_list = warehouse["diag_code_list"] if code_list is None else code_list
        self.design = design

    @staticmethod
    def from_folder(
        spark: SparkSession, data_dir: str, saved_dir: str | None = None
    ) -> Study:
        """Create the standard study over ``data_dir``, using saved results from ``saved_dir`` if given."""
        warehouse = Warehouse.from_folder(spark, data_dir)
        return (
            SavedStudy(warehouse, TableStore(spark, saved_dir))
            if saved_dir
            else Study(warehouse)
        )

    @cached_property
    def files(self) -> Mapping[str, TableFiles]:
        """The input files of each claims table."""
        self.open_tables()
        return {
            table: TableFiles.of(self.warehouse[table]) for table in self.design.tables
        }

    def provenance(self) -> dict:
        """Return the lineage metadata to save with the study's tables."""
        file_stamps = sorted(
            stamp for files in self.files.values() for stamp in files.stamps
        )
        return {
            "study": self.fingerprint,
            "view": self.warehouse.view,
            "files": file_stamps,
        }

    @cached_property
    def fingerprint(self) -> str:
        """A hash of the design and the code list contents, stored with every saved table."""
        code_groups = self.code_list.select("diag_code", "aml_group").distinct()
        metrics = compute_metrics(
            code_groups, count=count("*"), hash=bit_xor(xxhash64(*code_groups.columns))
        )
        return hashlib.sha256(repr((self.design, metrics)).encode()).hexdigest()

    def find_patients(self, patient_list: PatientList) -> DataFrame:
        """Return distinct patient IDs, including null, with a code list diagnosis in any of the list's feeds."""
        cohorts = (
            source.cohort(self.warehouse, self.code_list)
            for source in patient_list.sources
        )
        return union_all(cohorts).distinct()

    @cached_property
    def patients(self) -> Mapping[PatientList, Lookup]:
        """The patient ID lookup for each patient list."""
        self.open_tables()
        patient_lists = self.design.patient_lists
        lookups = run_concurrently(
            self.warehouse.spark,
            lambda patient_list: Lookup.of(self.find_patients(patient_list)),
            patient_lists,
        )
        return dict(zip(patient_lists, lookups))

    def open_tables(self) -> None:
        """Open all claims tables up front to fail fast on a schema mismatch."""
        self.warehouse.open(self.design.tables)

    def codes(
        self,
        code_types: Collection[str] = STUDY_CODE_TYPES,
        refine: DataFrameTransform = unrefined,
        distinct: bool = False,
    ) -> DataFrame:
        """Return all codes on the cohort's claims without group tags, deduplicated only if ``distinct``."""
        patients_by_source = {
            source: lookup
            for patient_list, lookup in self.patients.items()
            for source in patient_list.sources
        }
        return stack_sources(
            self.warehouse, patients_by_source, code_types, refine, distinct=distinct
        ).select(*CODE_COLUMNS)

    def tag(self, codes: DataFrame) -> DataFrame:
        """Add each code's disease group; a code in two groups produces two rows."""
        is_eligible = (
            None if self.design.tag_procedures else col("code_type") == DIAGNOSIS
        )
        return tag_groups(codes, self.code_list, self.design.tagging, is_eligible)

    def tagged(self) -> DataFrame:
        """Return the cohort's codes with their disease groups. May contain duplicates."""
        return self.tag(self.codes())

    def stacked(self) -> DataFrame:
        """Return the cohort's deduplicated codes with their disease groups."""
        return self.tag(self.codes(distinct=True))

    def stack_saved(
        self, claims_by_source: Mapping[ClaimSource, DataFrame]
    ) -> DataFrame:
        """Compute ``stacked`` from each feed's saved claims without rescanning the raw tables."""
        codes = union_all(
            source.labelled(source.stack_claims(df))
            for source, df in claims_by_source.items()
        )
        skewed_keys = heavy_keys(
            union_all(df.select("patient_id") for df in claims_by_source.values()),
            ["patient_id"],
        )
        repartitioned = repartition_skewed(
            codes.select(*CODE_COLUMNS), "patient_id", CLAIM_DATE_KEY, skewed_keys
        )
        return self.tag(repartitioned.distinct().drop("part"))

    def listed_codes(self, code_types: Collection[str] = STUDY_CODE_TYPES) -> DataFrame:
        """Return stacked rows that have a group, including duplicates. Other codes are filtered at the scan."""

        def filter_matching_codes(codes: DataFrame) -> DataFrame:
            return filter_by_code_list(codes, self.code_list, self.design.tagging)

        return self.tag(self.codes(code_types, filter_matching_codes)).filter(
            "aml_group IS NOT NULL"
        )

    def flagged(self) -> DataFrame:
        """Return each patient's claim date range, claim counts, and flag and first date per group."""
        return flag_patients(self.stacked(), self.design.flags)

    def milestones(
        self, flags: Sequence[Flag] | None = None, tagged_codes: DataFrame | None = None
    ) -> DataFrame:
        """Return ``flagged`` without the counts, which avoids two shuffles of the codes.

        Pass ``tagged_codes`` to reuse codes that have already been tagged.
        """
        return compute_patient_milestones(
            self.tagged() if tagged_codes is None else tagged_codes,
            flags or self.design.flags,
        )

    def diagnosed_patients(self, tagged_codes: DataFrame | None = None) -> DataFrame:
        """Return ``init_date`` and the claim date range for patients with the reported flag and a date for it."""
        flag = self.design.reported_flag
        milestones = self.milestones([flag], tagged_codes).withColumnRenamed(
            flag.date_column, "init_date"
        )
        return milestones.filter(f"{flag.name} = 1 AND init_date IS NOT NULL").drop(
            flag.name
        )

    def new_patients(self) -> DataFrame:
        """Return the patients counted in the monthly report: patient_id, init_date, month."""
        flag = self.design.reported_flag
        return new_patients(self.milestones([flag]), flag, self.design.lookback)


class SavedStudy(Study):
    """A study that reads tagged codes and flags from a previous run's tables instead of the raw claims."""

    def __init__(
        self,
        warehouse: Warehouse,
        store: TableStore,
        design: StudyDesign = STANDARD_DESIGN,
    ):
        super().__init__(warehouse, design=design)
        self.store = store

    def tagged(self):
        return self.store.read(STACKED_TABLE)

    def listed_codes(self, code_types=STUDY_CODE_TYPES):
        return self.tagged().filter(
            col("code_type").isin(*code_types) & isnotnull("aml_group")
        )

    def milestones(self, flags=None, tagged_codes=None):
        flag_columns = [
            name
            for flag in flags or self.design.flags
            for name in (flag.name, flag.date_column)
        ]
        flagged = self.store.read(FLAGGED_TABLE)
        return flagged.select(
            "patient_id", "first_claim_date", "last_claim_date", *flag_columns
        )
