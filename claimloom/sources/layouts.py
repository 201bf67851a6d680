"""A common interface for the three table layouts used by claims feeds.

* ``WideSource``: one table, with all codes of a claim in numbered columns.
* ``HeaderLineSource``: headers with the diagnoses, and charge lines with the procedures.
* ``NormalisedSource``: separate patient, diagnosis and service line tables, with dates as strings.

Methods that take a ``patients`` lookup filter to those patients and pass its other columns
through. If it is None, they keep every row with a non-null patient id.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from claimloom.functions.codes import (
    DIAGNOSIS,
    DRUG,
    PROCEDURE,
    CodeMatch,
    trim_and_upper_code,
)
from claimloom.functions.dates import ISO_DATE, parse_date
from claimloom.functions.identifiers import PatientKey
from claimloom.operators.combine import join_child_tables, union_all
from claimloom.operators.lookup import Lookup, repartition_skewed
from claimloom.operators.matching import filter_by_code_list
from claimloom.operators.products import SkewedKeys
from claimloom.operators.spreading import estimate_task_count
from claimloom.operators.stacking import stack_codes
from claimloom.session import run_concurrently
from claimloom.sources.warehouse import Warehouse

Slots = dict[str, tuple[str, ...]]
DataFrameTransform = Callable[[DataFrame], DataFrame]

NO_NPI = ""
# Combined with the patient id, these co-locate a claim's rows while splitting skewed patients across partitions.
CLAIM_DATE_KEY = ("claim_number", "claim_date")


def unrefined(coded: DataFrame) -> DataFrame:
    return coded


@dataclass(frozen=True, kw_only=True)
class ClaimSource(ABC):
    """A claims feed. ``name`` is used in table names and ``label`` in the ``source`` column."""

    name: str
    label: str
    table: str
    claim_id: str
    patient: PatientKey
    match: CodeMatch

    @property
    def child_tables(self) -> tuple[str, ...]:
        """The tables that reference ``table`` through the ``claim_id`` foreign key."""
        return ()

    @property
    def tables(self) -> tuple[str, ...]:
        return (self.table, *self.child_tables)

    @property
    def code_types(self) -> set[str]:
        return {
            code_type for slots in self.slots_by_table().values() for code_type in slots
        }

    @abstractmethod
    def slots_by_table(self) -> dict[str, Slots]:
        """Return the code columns of each table, keyed by code type."""

    @abstractmethod
    def own_date(self) -> Column:
        """Return the date expression for rows of the main table."""

    @abstractmethod
    def cohort(self, warehouse: Warehouse, code_list: DataFrame) -> DataFrame:
        """Return the distinct ``patient_id`` values, including null, with a diagnosis in ``code_list``."""

    @abstractmethod
    def claims(self, warehouse: Warehouse, patients: Lookup | None = None) -> DataFrame:
        """Return claims in the feed's own wide format, with one date per row. Duplicates are kept."""

    @abstractmethod
    def claim_days(
        self, warehouse: Warehouse, patients: Lookup | None = None
    ) -> DataFrame:
        """Return the patient_id, claim_number, claim_date and npi of ``claims``. Some duplicates may remain."""

    @abstractmethod
    def codes(
        self,
        warehouse: Warehouse,
        patients: Lookup | None,
        code_types: Collection[str],
        refine: DataFrameTransform = unrefined,
    ) -> DataFrame:
        """Return ``claims`` in long format: the ``claim_days`` columns plus ``code_type`` and ``code``.

        The result may contain duplicates. ``refine`` may transform, filter or tag rows by
        ``code_type`` and ``code``. It runs before the joins, so rows it drops are never shuffled.
        """

    @abstractmethod
    def distinct_codes(
        self,
        warehouse: Warehouse,
        patients: Lookup | None,
        code_types: Collection[str],
        refine: DataFrameTransform = unrefined,
        tidy: DataFrameTransform = unrefined,
    ) -> DataFrame:
        """Return ``codes``, deduplicated while each claim's rows are in the same partition.

        ``tidy`` may normalise ``npi`` before deduplication.
        """

    @abstractmethod
    def stack_claims(self, claims: DataFrame) -> DataFrame:
        """Unpivot the diagnosis and procedure columns of a ``claims`` result into the ``codes`` format."""

    def listed_claims(
        self, warehouse: Warehouse, code_list: DataFrame, match: CodeMatch
    ) -> Lookup:
        """Return the distinct ids of claims with a diagnosis in ``code_list``."""
        diagnoses = union_all(
            stack_codes(
                warehouse[table].select(self.claim_id, *slots[DIAGNOSIS]),
                _filter_slots(slots, [DIAGNOSIS]),
            )
            for table, slots in self.slots_by_table().items()
            if DIAGNOSIS in slots
        )
        return Lookup.of(
            filter_by_code_list(diagnoses, code_list, match)
            .select(self.claim_id)
            .distinct()
        )

    def labelled(self, df: DataFrame) -> DataFrame:
        return df.withColumn("source", lit(self.label))

    def patient_ids(self, warehouse: Warehouse) -> DataFrame:
        """Return the patient id of every row in the main table."""
        return warehouse[self.table].select(self.patient.patient_id())

    def _of_patients(
        self, df: DataFrame, warehouse: Warehouse, patients: Lookup | None
    ) -> DataFrame:
        if patients is None:
            return df.filter("patient_id IS NOT NULL")
        join_type = "inner" if _get_patient_list_columns(patients) else "left_semi"
        return patients.join(
            df,
            "patient_id",
            join_type,
            lambda: warehouse.heavy_patients(self.table, self.patient),
        )


@dataclass(frozen=True, kw_only=True)
class BilledSource(ClaimSource):
    """A feed whose main table contains provider NPIs and numbered diagnosis columns."""

    treating_npi: str
    billing_npi: str
    referring_npi: str
    diagnosis_slots: tuple[str, ...]

    def npi(self) -> Column:
        """Return the first non-null provider NPI; empty strings are not treated as null."""
        return coalesce(self.treating_npi, self.billing_npi, self.referring_npi).alias(
            "npi"
        )

    def listed_diagnoses(
        self, df: DataFrame, code_list: DataFrame, *extra_columns: str
    ) -> DataFrame:
        """Return one row per diagnosis matching ``code_list``, given batch or streaming main table rows."""
        wide_df = df.select(
            self.patient.patient_id(), *extra_columns, *self.diagnosis_slots
        )
        diagnoses = stack_codes(wide_df, {DIAGNOSIS: self.diagnosis_slots})
        return filter_by_code_list(diagnoses, code_list, self.match)

    def cohort(self, warehouse, code_list):
        matched_diagnoses = self.listed_diagnoses(warehouse[self.table], code_list)
        return matched_diagnoses.select("patient_id").distinct()


@dataclass(frozen=True, kw_only=True)
class WideSource(BilledSource):
    """A feed with one row per claim. The claim date is the first non-null value in ``date_columns``."""

    date_columns: tuple[str, ...]
    procedure_slots: tuple[str, ...]
    other_columns: tuple[str, ...] = ()

    def slots_by_table(self):
        return {
            self.table: {
                DIAGNOSIS: self.diagnosis_slots,
                PROCEDURE: self.procedure_slots,
            }
        }

    def own_date(self):
        return coalesce(*self.date_columns)

    def standardise(self, df: DataFrame, *extra_columns: Column | str) -> DataFrame:
        """Project ``df`` to patient_id, claim_number, claim_date, npi and ``extra_columns``."""
        return df.select(
            self.patient.patient_id(),
            col(self.claim_id).cast("string").alias("claim_number"),
            self.own_date().alias("claim_date"),
            self.npi(),
            *extra_columns,
        )

    def claims(self, warehouse, patients=None):
        extra_columns = (
            *self.other_columns,
            *self.diagnosis_slots,
            *self.procedure_slots,
        )
        return self._of_patients(
            self.standardise(warehouse[self.table], *extra_columns), warehouse, patients
        )

    def claim_days(self, warehouse, patients=None):
        return self._of_patients(
            self.standardise(warehouse[self.table]), warehouse, patients
        )

    def codes(self, warehouse, patients, code_types, refine=unrefined):
        slots = _filter_slots(self.slots_by_table()[self.table], code_types)
        wide_df = self.standardise(warehouse[self.table], *_get_slot_columns(slots))
        return refine(
            stack_codes(self._of_patients(wide_df, warehouse, patients), slots)
        )

    def distinct_codes(
        self, warehouse, patients, code_types, refine=unrefined, tidy=unrefined
    ):
        get_skewed_patients = partial(
            warehouse.heavy_patients, self.table, self.patient
        )
        if patients is None or patients.fits_in_memory():
            df = tidy(self.codes(warehouse, patients, code_types, refine))
            return (
                repartition_skewed(
                    df, "patient_id", CLAIM_DATE_KEY, get_skewed_patients()
                )
                .distinct()
                .drop("part")
            )
        df = tidy(self.codes(warehouse, None, code_types, refine))
        return patients.join_distinct(
            df, "patient_id", CLAIM_DATE_KEY, heavy=get_skewed_patients
        )

    def stack_claims(self, claims):
        return stack_codes(
            claims.drop(*self.other_columns), self.slots_by_table()[self.table]
        )


@dataclass(frozen=True, kw_only=True)
class LineItemSource(ClaimSource):
    """A feed whose claims have line items. A line's date, if present, overrides the header date.

    Every diagnosis on a claim applies to all of its line dates. ``codes`` therefore joins distinct
    diagnoses to distinct dates, avoiding the cross product of diagnoses and lines. Skewed claim ids,
    shared by a very large number of patients, are split across partitions.
    """

    line_table: str

    @abstractmethod
    def _claim_rows(self, warehouse: Warehouse, patients: Lookup | None) -> DataFrame:
        """Return patient_id, claim_key, head_date, npi and any code columns from the main table."""

    @abstractmethod
    def _heads(self, claim_rows: DataFrame) -> DataFrame:
        """Return the claim rows without their code columns."""

    @abstractmethod
    def _diagnoses(
        self,
        warehouse: Warehouse,
        claim_rows: DataFrame,
        skewed_keys: SkewedKeys,
        refine: DataFrameTransform,
        repartition: DataFrameTransform,
    ) -> DataFrame:
        """Return one row per claim row and distinct diagnosis after ``refine``, partitioned by ``repartition``."""

    @abstractmethod
    def _lines(self, warehouse: Warehouse, slots: Slots) -> DataFrame:
        """Return claim_key, line_is_dated, line_date and the given code columns from the line table."""

    def claim_days(self, warehouse, patients=None):
        claim_rows, warehouse = self._narrowed(warehouse, patients)
        skewed_keys = SkewedKeys.of(claim_rows, "claim_key")
        return _with_claim_date_and_number(
            skewed_keys.join(
                self._heads(claim_rows).distinct(),
                self._lines(warehouse, {}).distinct(),
                "left",
            )
        )

    def codes(self, warehouse, patients, code_types, refine=unrefined):
        return union_all(
            map(
                _with_claim_date_and_number,
                self._code_parts(warehouse, patients, code_types, refine),
            )
        )

    def distinct_codes(
        self, warehouse, patients, code_types, refine=unrefined, tidy=unrefined
    ):
        code_dfs = self._code_parts(warehouse, patients, code_types, refine)
        return union_all(
            _numbered(tidy(_with_claim_date(df)).distinct()) for df in code_dfs
        )

    def _code_parts(
        self,
        warehouse: Warehouse,
        patients: Lookup | None,
        code_types: Collection[str],
        refine: DataFrameTransform,
    ) -> list[DataFrame]:
        """Return separate DataFrames of diagnosis and service codes, each with header and line dates."""
        num_tasks = estimate_task_count(*(warehouse[table] for table in self.tables))
        claim_rows, warehouse = self._narrowed(warehouse, patients)
        skewed_keys = SkewedKeys.of(claim_rows, "claim_key")
        repartition = partial(skewed_keys.gather, tasks=num_tasks)
        code_dfs = []
        if DIAGNOSIS in code_types:
            diagnoses = self._diagnoses(
                warehouse, claim_rows, skewed_keys, refine, repartition
            )
            code_dfs.append(
                skewed_keys.join(
                    diagnoses,
                    repartition(
                        _drop_null_claim_ids(self._lines(warehouse, {}))
                    ).distinct(),
                    "left",
                )
            )
        if slots := _filter_slots(self.slots_by_table()[self.line_table], code_types):
            services = refine(
                stack_codes(_drop_null_claim_ids(self._lines(warehouse, slots)), slots)
            )
            code_dfs.append(
                skewed_keys.join(
                    repartition(self._heads(claim_rows)).distinct(),
                    repartition(services),
                )
            )
        return code_dfs

    def _narrowed(
        self, warehouse: Warehouse, patients: Lookup | None
    ) -> tuple[DataFrame, Warehouse]:
        """Return the patients' claim rows, and a warehouse whose child table scans are prefiltered to those claims."""
        claim_rows = self._claim_rows(warehouse, patients)
        if patients is None:
            return claim_rows, warehouse
        claim_lookup = Lookup.of(claim_rows)
        claim_ids = claim_lookup.select(col("claim_key").alias(self.claim_id))
        filtered_tables = {
            name: claim_ids.prefilter(warehouse[name], [self.claim_id])
            for name in self.child_tables
        }
        return claim_lookup.table, warehouse.replacing(filtered_tables)


@dataclass(frozen=True, kw_only=True)
class HeaderLineSource(BilledSource, LineItemSource):
    """A feed with claim headers dated by ``created_at`` and charge lines dated by ``served_at``."""

    created_at: str
    served_at: str
    procedure_slots: tuple[str, ...]

    @property
    def child_tables(self):
        return (self.line_table,)

    def slots_by_table(self):
        return {
            self.table: {DIAGNOSIS: self.diagnosis_slots},
            self.line_table: {PROCEDURE: self.procedure_slots},
        }

    def own_date(self):
        return col(self.created_at).cast("date")

    def procedures(self) -> list[Column]:
        """Return the line table's procedure columns, aliased to their standard names."""
        return [
            col(slot).alias(name)
            for slot, name in zip(self.procedure_slots, self._procedure_names())
        ]

    def claims(self, warehouse, patients=None):
        claim_rows, warehouse = self._narrowed(warehouse, patients)
        lines = self._lines(warehouse, self.slots_by_table()[self.line_table])
        return _with_claim_date_and_number(
            join_child_tables(claim_rows, "claim_key", lines)
        ).select(
            "patient_id",
            "claim_number",
            "claim_date",
            "npi",
            *self.procedures(),
            *self.diagnosis_slots,
            *_get_patient_list_columns(patients),
        )

    def stack_claims(self, claims):
        slots = {DIAGNOSIS: self.diagnosis_slots, PROCEDURE: self._procedure_names()}
        return _stack_code_types_separately(claims, slots)

    def _procedure_names(self) -> tuple[str, ...]:
        return tuple(
            f"procedure_{index + 1}" for index in range(len(self.procedure_slots))
        )

    def _claim_rows(self, warehouse, patients):
        headers = warehouse[self.table].select(
            self.patient.patient_id(),
            col(self.claim_id).alias("claim_key"),
            self.own_date().alias("head_date"),
            self.npi(),
            *self.diagnosis_slots,
        )
        return self._of_patients(headers, warehouse, patients)

    def _heads(self, claim_rows):
        return claim_rows.drop(*self.diagnosis_slots)

    def _diagnoses(self, warehouse, claim_rows, skewed_keys, refine, repartition):
        return repartition(
            refine(stack_codes(claim_rows, {DIAGNOSIS: self.diagnosis_slots}))
        ).distinct()

    def _lines(self, warehouse, slots):
        served_at = col(self.served_at)
        return warehouse[self.line_table].select(
            col(self.claim_id).alias("claim_key"),
            served_at.isNotNull().alias("line_is_dated"),
            served_at.cast("date").alias("line_date"),
            *_get_slot_columns(slots),
        )


@dataclass(frozen=True, kw_only=True)
class NormalisedSource(LineItemSource):
    """A feed with separate patient, diagnosis and service line tables, and no provider data.

    The claim date is parsed from the first non-null date string on the line, falling back to the
    patient row. Values in ``missing_dates`` are treated as null. Any other value that matches none
    of ``date_formats`` parses to null, with no further fallback. Codes that are in ``missing_codes``
    after trimming and uppercasing are also treated as null.
    """

    diagnosis_table: str
    processed_on: str
    line_dates: tuple[str, ...]
    diagnosis_column: str
    procedure_column: str
    drug_column: str
    date_formats: tuple[str, ...] = (ISO_DATE,)
    missing_dates: tuple[str, ...] = ("NULL",)
    missing_codes: tuple[str, ...] = ()

    @property
    def child_tables(self):
        return (self.diagnosis_table, self.line_table)

    def slots_by_table(self):
        return {
            self.diagnosis_table: {DIAGNOSIS: (self.diagnosis_column,)},
            self.line_table: {
                PROCEDURE: (self.procedure_column,),
                DRUG: (self.drug_column,),
            },
        }

    def own_date(self):
        return parse_date(col(self.processed_on), self.date_formats)

    def cohort(self, warehouse, code_list):
        matched_claims = self.listed_claims(warehouse, code_list, self.match)
        patient_claims = warehouse[self.table].select(
            self.claim_id, self.patient.patient_id()
        )
        return (
            matched_claims.join(patient_claims, self.claim_id, "left_semi")
            .select("patient_id")
            .distinct()
        )

    def claims(self, warehouse, patients=None):
        claim_rows, warehouse = self._narrowed(warehouse, patients)
        joined = join_child_tables(
            claim_rows,
            "claim_key",
            self._diagnosis_rows(warehouse),
            self._lines(warehouse, self.slots_by_table()[self.line_table]),
        )
        return joined.select(
            "patient_id",
            col("claim_key").alias("claim_number"),
            _resolve_claim_date().alias("claim_date"),
            col("code").alias("diagnosis_code_0"),
            col(self.drug_column).alias("ndc"),
            col(self.procedure_column).alias("procedure_1"),
            *_get_patient_list_columns(patients),
        )

    def stack_claims(self, claims):
        standard_columns = {
            "claim_number": col("claim_number").cast("string"),
            "npi": lit(NO_NPI),
        }
        slots = {DIAGNOSIS: ("diagnosis_code_0",), PROCEDURE: ("procedure_1",)}
        return _stack_code_types_separately(
            claims.withColumns(standard_columns).drop("ndc"), slots
        )

    def _claim_rows(self, warehouse, patients):
        patient_claims = warehouse[self.table].select(
            self.patient.patient_id(),
            col(self.claim_id).alias("claim_key"),
            self.processed_on,
        )
        has_required_fields = (
            col("claim_key").isNotNull() & col(self.processed_on).isNotNull()
        )
        return (
            self._of_patients(
                patient_claims.filter(has_required_fields), warehouse, patients
            )
            .distinct()
            .withColumns({"head_date": self.own_date(), "npi": lit(NO_NPI)})
            .drop(self.processed_on)
        )

    def _heads(self, claim_rows):
        return claim_rows

    def _diagnosis_rows(self, warehouse: Warehouse) -> DataFrame:
        return warehouse[self.diagnosis_table].select(
            col(self.claim_id).alias("claim_key"),
            lit(DIAGNOSIS).alias("code_type"),
            self._tidied(self.diagnosis_column).alias("code"),
        )

    def _diagnoses(self, warehouse, claim_rows, skewed_keys, refine, repartition):
        diagnoses = refine(
            _drop_null_claim_ids(self._diagnosis_rows(warehouse)).filter(
                "code IS NOT NULL"
            )
        )
        return skewed_keys.join(
            repartition(claim_rows), repartition(diagnoses).distinct()
        )

    def _lines(self, warehouse, slots):
        raw_date = coalesce(
            *(
                _nullify_missing(col(name), self.missing_dates)
                for name in self.line_dates
            )
        )
        return warehouse[self.line_table].select(
            col(self.claim_id).alias("claim_key"),
            raw_date.isNotNull().alias("line_is_dated"),
            parse_date(raw_date, self.date_formats).alias("line_date"),
            *(self._tidied(name).alias(name) for name in slots.get(PROCEDURE, ())),
            *slots.get(DRUG, ()),
        )

    def _tidied(self, column: str) -> Column:
        return _nullify_missing(trim_and_upper_code(column), self.missing_codes)


def stack_sources(
    warehouse: Warehouse,
    patients: Mapping[ClaimSource, Lookup | None],
    code_types: Collection[str],
    refine: DataFrameTransform = unrefined,
    *,
    tidy: DataFrameTransform = unrefined,
    distinct: bool = False,
) -> DataFrame:
    """Union each feed's ``codes`` or ``distinct_codes``, filtered to its own patients and labelled by ``source``."""
    sources = [
        source for source in patients if source.code_types.intersection(code_types)
    ]
    warehouse.open(table for source in sources for table in source.tables)

    def extract_codes(source: ClaimSource) -> DataFrame:
        if distinct:
            return source.labelled(
                source.distinct_codes(
                    warehouse, patients[source], code_types, refine, tidy
                )
            )
        return source.labelled(
            tidy(source.codes(warehouse, patients[source], code_types, refine))
        )

    return union_all(run_concurrently(warehouse.spark, extract_codes, sources))


def _stack_code_types_separately(claims: DataFrame, slots: Slots) -> DataFrame:
    """Unpivot each code type separately, deduplicating first to undo the diagnosis-to-line join fan-out."""
    id_columns = [
        name for name in claims.columns if name not in _get_slot_columns(slots)
    ]
    return union_all(
        stack_codes(
            claims.select(*id_columns, *columns).distinct(), {code_type: columns}
        )
        for code_type, columns in slots.items()
    )


def _get_patient_list_columns(patients: Lookup | None) -> list[str]:
    columns = [] if patients is None else patients.table.columns
    return [name for name in columns if name != "patient_id"]


def _filter_slots(slots: Slots, code_types: Collection[str]) -> Slots:
    return {
        code_type: columns
        for code_type, columns in slots.items()
        if code_type in code_types
    }


def _get_slot_columns(slots: Slots) -> list[str]:
    return [name for columns in slots.values() for name in columns]


def _nullify_missing(column: Column, null_values: tuple[str, ...]) -> Column:
    return when(~column.isin(*null_values), column) if null_values else column


def _resolve_claim_date() -> Column:
    return expr("if(line_is_dated, line_date, head_date)")


def _drop_null_claim_ids(child_df: DataFrame) -> DataFrame:
    """Drop rows with a null claim id, which never match in a join and would all shuffle to one partition."""
    return child_df.filter("claim_key IS NOT NULL")


def _with_claim_date(joined: DataFrame) -> DataFrame:
    return joined.withColumn("claim_date", _resolve_claim_date()).drop(
        "head_date", "line_is_dated", "line_date"
    )


def _numbered(df: DataFrame) -> DataFrame:
    other_columns = df.drop("claim_key", "claim_date").columns
    return df.select(
        *other_columns, expr("CAST(claim_key AS STRING) AS claim_number"), "claim_date"
    )


def _with_claim_date_and_number(joined: DataFrame) -> DataFrame:
    return _numbered(_with_claim_date(joined))
