"""Incrementally refresh a saved study as claims are delivered, without a full rerun."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from claimloom.functions.codes import DIAGNOSIS
from claimloom.operators.combine import compare_versions, union_all
from claimloom.operators.flags import flag_patients
from claimloom.operators.lookup import Lookup
from claimloom.operators.spreading import spread
from claimloom.plans.design import PatientList
from claimloom.plans.run import (
    get_claims_table_name,
    sort_partitions_by_patient,
    save_claims,
)
from claimloom.plans.study import (
    CODE_COLUMNS,
    FLAGGED_TABLE,
    STACKED_TABLE,
    STUDY_CODE_TYPES,
    Study,
)
from claimloom.scratch import compute_metrics, materialize
from claimloom.session import run_concurrently
from claimloom.sources.deliveries import LoadPeriod, split_into_load_periods
from claimloom.sources.layouts import CLAIM_DATE_KEY, ClaimSource
from claimloom.sources.store import TableStore
from claimloom.sources.warehouse import Warehouse

CHANGE_LOG_TABLE = "flagged_patient_changes"
CLAIM_KEY = ("patient_id", "source", "claim_number")
DEFAULT_CUTOFFS = (dt.date(2017, 7, 1), dt.date(2017, 10, 1))


@dataclass(frozen=True)
class Delivery:
    """A batch of new ``rows``, the cumulative ``history``, and the metadata (``note``) for tables that ingest it."""

    rows: Warehouse
    history: Warehouse
    note: dict


def pending_deliveries(
    study: Study, store: TableStore, cutoffs: Sequence[dt.date]
) -> list[Delivery]:
    """Return deliveries for the files the saved study has not ingested, regardless of their load times.

    Rows are split at the ``cutoffs`` later than the watermark of previously ingested rows. A study
    saved by ``run_study`` counts as the first delivery.
    """
    saved_metadata = store.note(FLAGGED_TABLE)
    provenance = study.provenance()
    if store.has(FLAGGED_TABLE) and any(
        saved_metadata.get(key) != provenance[key] for key in ("study", "view")
    ):
        raise ValueError(f"{store.root} was not built with this design and code list")
    ingested_files = saved_metadata.get("taken", saved_metadata.get("files", []))
    if saved_metadata and set(provenance["files"]) <= set(ingested_files):
        return []
    splits = {
        table: files.split(ingested_files) for table, files in study.files.items()
    }
    load_dates = union_all(
        new_df.select(col("received_at").cast("date")) for _, new_df in splits.values()
    )
    max_load_date = (
        compute_metrics(load_dates, last=F.max("received_at"))["last"] or dt.date.min
    )
    watermark = (
        dt.date.fromisoformat(saved_metadata.get("reached", str(dt.date.max)))
        if saved_metadata
        else dt.date.min
    )
    periods = split_into_load_periods(
        cutoff for cutoff in cutoffs if watermark < cutoff <= max_load_date
    )

    def build_delivery(number: int, period: LoadPeriod) -> Delivery:
        cumulative_period = LoadPeriod(before=period.before)
        new_rows = {
            table: period.select(new_df) for table, (_, new_df) in splits.items()
        }
        history = {
            table: old_df.union(cumulative_period.select(new_df))
            for table, (old_df, new_df) in splits.items()
        }
        metadata = {
            **provenance,
            "delivery": number,
            "reached": str(period.before or max(watermark, max_load_date)),
        }
        resume_state = {"taken": ingested_files} if period.before else {}
        return Delivery(
            study.warehouse.replacing(new_rows),
            study.warehouse.replacing(history),
            metadata | resume_state,
        )

    first_number = saved_metadata.get("delivery", 1) + 1 if saved_metadata else 1
    return [
        build_delivery(number, period)
        for number, period in enumerate(periods, start=first_number)
    ]


def apply_delivery(study: Study, store: TableStore, delivery: Delivery) -> None:
    """Merge a delivery into the saved patient lists, stacked codes and flags.

    The resulting tables match a full run over the delivery's history, and the change log records each
    inserted or updated flagged row. Each table tracks its last applied delivery, so replays are
    idempotent and a restart runs only the remaining steps.
    """
    last_applied = store.note(FLAGGED_TABLE).get(
        "delivery", int(store.has(FLAGGED_TABLE))
    )
    if delivery.note["delivery"] > last_applied + 1:
        raise ValueError(f"delivery {last_applied + 1} must come first")
    if delivery.note["delivery"] > last_applied:
        (_IncrementalMerge if last_applied else _InitialLoad)(
            study, store, delivery
        ).apply()


class _InitialLoad:
    """Builds the tables from the first delivery."""

    def __init__(self, study: Study, store: TableStore, delivery: Delivery):
        self.study, self.store = study, store
        self.delivered = delivery.rows
        self.history = delivery.history
        self.note = delivery.note
        self.number = delivery.note["delivery"]

    def apply(self) -> None:
        """Apply the delivery, updating patient lists late so a restart can still identify patients to backfill."""

        def update_patient_list(patient_list: PatientList) -> DataFrame:
            return self._once(
                patient_list.name,
                ["patient_id"],
                lambda: self._entrants[patient_list].table,
            )

        self._once(STACKED_TABLE, CLAIM_KEY, self._stacked_rows)
        change_log = self._once(
            CHANGE_LOG_TABLE, ["delivery", "patient_id"], self._changes
        )
        run_concurrently(
            self.store.spark, update_patient_list, self.study.design.patient_lists
        )
        changed_df = change_log.filter(col("delivery") == self.number).drop(
            "delivery", "change"
        )
        self._once(FLAGGED_TABLE, ["patient_id"], lambda: changed_df)

    def _once(
        self, table: str, key_cols: Sequence[str], build: Callable[[], DataFrame]
    ) -> DataFrame:
        if self.store.note(table) == self.note:
            return self.store.read(table)
        return self._save(table, build(), key_cols)

    @cached_property
    def _entrants(self) -> dict[PatientList, Lookup]:
        patient_lists = self.study.design.patient_lists
        new_patients = run_concurrently(
            self.store.spark,
            lambda patient_list: Lookup.of(self._newly_found(patient_list)),
            patient_lists,
        )
        return dict(zip(patient_lists, new_patients))

    def _stacked_rows(self) -> DataFrame:
        """Return the deduplicated, tagged codes to write."""

        def extract_cohort_codes(patient_list: PatientList) -> DataFrame:
            patient_lookups = new_patients[patient_list], self._listed(patient_list)
            return union_all(
                run_concurrently(
                    spark,
                    lambda source: self._codes(source, *patient_lookups),
                    patient_list.sources,
                )
            )

        spark = self.store.spark
        new_patients = self._entrants
        codes = union_all(run_concurrently(spark, extract_cohort_codes, new_patients))
        return sort_partitions_by_patient(
            self.study.tag(spread(codes, "patient_id", *CLAIM_DATE_KEY).distinct())
        )

    def _numbered(self, df: DataFrame) -> DataFrame:
        return df.select(lit(self.number).alias("delivery"), "*")

    def _save(self, table: str, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        return self.store.write(table, df, note=self.note)

    def _newly_found(self, patient_list: PatientList) -> DataFrame:
        source_cohorts = (
            source.cohort(self._to_search(source), self.study.code_list)
            for source in patient_list.sources
        )
        return union_all(source_cohorts).distinct()

    def _listed(self, patient_list: PatientList) -> Lookup:
        return self._entrants[patient_list]

    def _to_search(self, source: ClaimSource) -> Warehouse:
        return self.delivered

    def _codes(
        self, source: ClaimSource, new_patients: Lookup, cohort: Lookup
    ) -> DataFrame:
        return _extract_codes(source, self.history, cohort)

    def _changes(self) -> DataFrame:
        flagged_df = flag_patients(
            self.store.read(STACKED_TABLE), self.study.design.flags
        )
        return self._numbered(flagged_df.withColumn("change", lit("inserted")))


class _IncrementalMerge(_InitialLoad):
    """Upserts only the claims affected by the delivery and those of newly qualifying patients.

    Historical claims are scanned to find these, but unaffected claims are never shuffled or written.
    """

    def _save(self, table, df, key_cols):
        return self.store.upsert(table, df, key_cols, note=self.note)

    def _newly_found(self, patient_list):
        return (
            super()
            ._newly_found(patient_list)
            .subtract(self.store.read(patient_list.name))
        )

    def _listed(self, patient_list):
        return Lookup.of_saved(
            self.store.read(patient_list.name).union(self._entrants[patient_list].table)
        )

    def _to_search(self, source):
        """Return the tables to search for newly qualifying patients.

        A diagnosis and its patient ID can arrive in different deliveries if they are in separate tables,
        so such sources need the full history of each delivered claim.
        """
        if DIAGNOSIS in source.slots_by_table().get(source.table, {}):
            return self.delivered
        return self._whole_claims(
            source, [self.delivered[table] for table in source.tables]
        )

    def _codes(self, source, new_patients, cohort):
        """Return all rows of every affected claim, since the upsert replaces the claim's saved rows."""
        all_claims = self.history[source.table].select("*", source.patient.patient_id())
        affected_dfs = [self.delivered[table] for table in source.tables]
        affected_dfs.append(
            new_patients.join(all_claims, "patient_id", "left_semi").drop("patient_id")
        )
        if source.child_tables:
            # A late-arriving line changes the dates of its claim's earlier rows, so recompute the whole claim.
            return _extract_codes(
                source, self._whole_claims(source, affected_dfs), cohort
            )

        # Without line tables, a resubmitted claim only adds codes, so keep all rows ever saved for it.
        # Wrapping the join key in a struct makes the join null-safe for missing claim numbers.
        new_codes = materialize(
            _extract_codes(
                source,
                self.history.replacing({source.table: union_all(affected_dfs)}),
                cohort,
            )
        )
        claim_key = struct(*CLAIM_KEY).alias("claim")
        saved_codes = (
            self.store.read_with_replaced(STACKED_TABLE)
            .filter(col("source") == source.label)
            .select("*", claim_key)
        )
        retained_codes = Lookup.of(new_codes.select(claim_key).distinct()).join(
            saved_codes, "claim", "left_semi"
        )
        return new_codes.unionByName(retained_codes.select(*CODE_COLUMNS))

    def _whole_claims(self, source: ClaimSource, dfs: Sequence[DataFrame]) -> Warehouse:
        """Return the full history of every claim referenced in ``dfs``."""
        join_key = source.claim_id
        claim_ids = Lookup.of(union_all(df.select(join_key) for df in dfs).distinct())
        return self.history.replacing(
            {
                table: claim_ids.join(self.history[table], join_key, "left_semi")
                for table in source.tables
            }
        )

    def _changes(self):
        """Return inserted or updated flagged rows, recomputing flags only for patients with upserted claims."""
        affected_patients = Lookup.of(
            self.store.read_last_written(STACKED_TABLE).select("patient_id").distinct()
        )
        stacked_df = self.store.read_merged(STACKED_TABLE)
        flagged_df = flag_patients(
            affected_patients.join(stacked_df, "patient_id", "left_semi"),
            self.study.design.flags,
        )
        change_type = when(col("old").isNull(), "inserted").otherwise("updated")
        versions = compare_versions(
            self.store.read(FLAGGED_TABLE), flagged_df, "patient_id", "right"
        )
        changed_df = versions.filter("old IS DISTINCT FROM new")
        return self._numbered(changed_df.select("new.*", change_type.alias("change")))


def _extract_codes(
    source: ClaimSource, warehouse: Warehouse, cohort: Lookup
) -> DataFrame:
    codes = source.codes(warehouse, cohort.select("patient_id"), STUDY_CODE_TYPES)
    return source.labelled(codes).select(*CODE_COLUMNS)


def _publish_study_tables(study: Study, store: TableStore) -> None:
    patient_lists = study.design.patient_lists
    patched_tables = [
        STACKED_TABLE,
        FLAGGED_TABLE,
        CHANGE_LOG_TABLE,
        *(patient_list.name for patient_list in patient_lists),
    ]
    run_concurrently(store.spark, store.consolidate, patched_tables)
    claims_metadata = [
        store.note(get_claims_table_name(source)) for source in study.design.sources
    ]
    if any(metadata and metadata != study.provenance() for metadata in claims_metadata):
        save_claims(
            study,
            store,
            {
                patient_list: Lookup.of_saved(store.read(patient_list.name))
                for patient_list in patient_lists
            },
        )


def study_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[dt.date] = DEFAULT_CUTOFFS,
    keep_patches: bool = False,
) -> DataFrame:
    """Merge claims files added since the last run into the saved study and return its change log.

    New rows are split at ``cutoffs`` and applied as separate deliveries. Unless ``keep_patches`` is set, the
    tables are then compacted for external readers and any stale claims tables from a full run are rebuilt.
    """
    study = Study.from_folder(spark, data_dir)
    store = TableStore(spark, output_dir)
    for delivery in pending_deliveries(study, store, cutoffs):
        apply_delivery(study, store, delivery)
    if not keep_patches:
        _publish_study_tables(study, store)
    index_date_col = study.design.reported_flag.date_column
    return store.read(CHANGE_LOG_TABLE).select(
        "delivery",
        "patient_id",
        "change",
        "first_claim_date",
        "claim_count",
        index_date_col,
    )
