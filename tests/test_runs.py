"""Tests for saving, resuming, rerunning and incrementally refreshing studies on synthetic claims."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from claimloom.cohorts.index import build_cohort_with_spans
from claimloom.definitions import load_sql_definition
from claimloom.plans.population import Population
from claimloom.plans.refresh import (
    CHANGE_LOG_TABLE,
    apply_delivery,
    pending_deliveries,
    study_incremental_refresh,
)
from claimloom.plans.run import cohort_study_run, rerun_study, run_study
from claimloom.plans.study import FLAGGED_TABLE, STACKED_TABLE, Study
from tests.support import (
    Stopped,
    FailingStore,
    assert_matches_sql,
    parse_date,
    make_source_c_patient,
    make_source_b_header,
    sort_rows,
    listed,
    parse_datetime,
    make_source_a_claim,
    collect_sorted_rows,
    write_rows,
    write_tables,
)

EXTRACTED_TABLES = {
    "cohort_combined",
    "cohort_source_c",
    *(f"claims_source_{feed}" for feed in "abc"),
}
ALL_TABLES = EXTRACTED_TABLES | {STACKED_TABLE, FLAGGED_TABLE}
SMALL_STUDY = {
    "diag_code_list": [listed("U1"), listed("0871", system="ICD9")],
    "claim_record": [
        make_source_a_claim("old_code", "2015-01-01", "0871"),
        make_source_a_claim("both_codes", "2015-01-01", "0871"),
        make_source_a_claim("both_codes", "2016-01-01", "U1"),
        make_source_a_claim("new_code", "2016-01-01", "U1"),
    ],
}


def test_resumed_run_matches_uninterrupted_run(spark, messy_dir, store):
    with pytest.raises(Stopped):
        run_study(
            Study.from_folder(spark, messy_dir), FailingStore(store, STACKED_TABLE)
        )
    assert list(Path(store.root).glob(f"*{STACKED_TABLE}/*.parquet")) and not store.has(
        STACKED_TABLE
    )
    committed_files = {
        name: set(store.read(name).inputFiles()) for name in EXTRACTED_TABLES
    }

    resumed_run = run_study(Study.from_folder(spark, messy_dir), store, resume=True)

    assert resumed_run.reused == EXTRACTED_TABLES
    assert committed_files == {
        name: set(store.read(name).inputFiles()) for name in EXTRACTED_TABLES
    }
    assert {path.name for path in Path(store.root).glob("[!.]*")} == ALL_TABLES
    for name in ALL_TABLES:
        assert_matches_sql(
            spark.read.parquet(f"{store.root}/{name}"),
            load_sql_definition(name),
            messy_dir,
        )
    for path in Path(store.folder(STACKED_TABLE)).glob("*.parquet"):
        sort_keys = pq.read_table(
            path, columns=["patient_id", "claim_date", "claim_number"]
        ).to_pylist()
        rows = [tuple(key.values()) for key in sort_keys]
        assert rows == sort_rows(rows)


def test_rerun_cleans_up_partial_output_from_failed_runs(spark, tmp_path, store):
    study = Study.from_folder(spark, write_tables(tmp_path / "old", **SMALL_STUDY))
    for table in (
        FLAGGED_TABLE,
        "claims_source_b",
        "cohort_source_b",
        "cohort_combined",
    ):
        with pytest.raises(Stopped):
            run_study(study, FailingStore(store, table))
    updated_tables = {
        **SMALL_STUDY,
        "claim_record": [make_source_a_claim("newcomer", "2016-01-01", "U1")],
    }
    cohort_study_run(
        spark, write_tables(tmp_path / "new", **updated_tables), store.root
    )
    assert {path.name for path in Path(store.root).iterdir()} == {
        *ALL_TABLES,
        ".superseded",
    }
    assert not store.has("cohort_source_a") and collect_sorted_rows(
        store.read("cohort_combined")
    ) == [("newcomer",)]


def test_resume_recomputes_all_tables_when_claims_or_code_list_change(
    spark, tmp_path, store
):
    folder = write_tables(tmp_path, **SMALL_STUDY)
    run_study(Study.from_folder(spark, folder), store)
    write_tables(
        tmp_path, **{**SMALL_STUDY, "claim_record": SMALL_STUDY["claim_record"][:1]}
    )
    study = Study.from_folder(spark, folder)
    assert not run_study(study, store, resume=True).reused
    assert collect_sorted_rows(store.read(FLAGGED_TABLE), "patient_id") == [
        ("old_code",)
    ]
    revised_study = Study(study.warehouse, study.code_list.filter("diag_code = 'U1'"))
    assert not run_study(revised_study, store, resume=True).reused


def test_revised_code_list_removes_patients_and_updates_dates(spark, tmp_path, store):
    study = Study.from_folder(spark, write_tables(tmp_path, **SMALL_STUDY))
    run_study(study, store)
    changes_df = rerun_study(
        Study(study.warehouse, study.code_list.filter("code_type = 'ICD10'")), store
    )
    assert collect_sorted_rows(changes_df) == [
        ("both_codes", "changed", parse_date("2015-01-01"), parse_date("2016-01-01")),
        ("new_code", "same", parse_date("2016-01-01"), parse_date("2016-01-01")),
        ("old_code", "removed", parse_date("2015-01-01"), None),
    ]
    assert collect_sorted_rows(store.read("cohort_combined")) == [
        ("both_codes",),
        ("new_code",),
    ]


def test_deliveries_backfill_history_and_update_dates_despite_failures_and_replays(
    spark, tmp_path, store
):
    early_load, late_load = (
        {"received_at": parse_datetime(date)} for date in ("2017-01-01", "2017-09-01")
    )
    folder = write_tables(
        tmp_path,
        diag_code_list=[listed("U1")],
        claim_record=[
            make_source_a_claim("entrant", "2016-01-01", "K1", **early_load),
            make_source_a_claim("entrant", "2017-08-01", "U1", **late_load),
            make_source_a_claim(
                "resent", "2016-02-01", "U1", claim_number=None, **early_load
            ),
            make_source_a_claim(
                "resent", "2016-02-01", "K1", claim_number=None, **late_load
            ),
            make_source_a_claim("copied", "2016-03-01", "U1", **early_load),
            make_source_a_claim("copied", "2016-03-01", "U1", **late_load),
        ],
        claims_header=[
            make_source_b_header(
                1,
                "late_line",
                "U1",
                createdate=parse_datetime("2016-12-30"),
                **early_load,
            )
        ],
        claims_detail=[
            {
                "entityid": 1,
                "servicefromdate": parse_datetime("2016-11-05"),
                **late_load,
            }
        ],
        vw_patient=[
            make_source_c_patient(2, "late_diagnosis", "2016-12-01", **early_load)
        ],
        vw_diagnosis=[{"claimid": 2, "diagnosiscode": "U1", **late_load}],
    )
    study = Study.from_folder(spark, folder)
    first_delivery, second_delivery = pending_deliveries(
        study, store, [parse_date("2017-07-01")]
    )
    with pytest.raises(ValueError, match="must come first"):
        apply_delivery(study, store, second_delivery)
    apply_delivery(study, store, first_delivery)
    for table in (STACKED_TABLE, FLAGGED_TABLE):
        with pytest.raises(Stopped):
            apply_delivery(study, FailingStore(store, table), second_delivery)
    for delivery in (
        *pending_deliveries(study, store, [parse_date("2017-07-01")]),
        second_delivery,
        first_delivery,
    ):
        apply_delivery(study, store, delivery)

    for name in (STACKED_TABLE, FLAGGED_TABLE):
        assert_matches_sql(store.read(name), load_sql_definition(name), folder)
    changes_df = store.read(CHANGE_LOG_TABLE).filter("delivery = 2")
    assert collect_sorted_rows(
        changes_df, "patient_id", "change", "first_claim_date", "claim_count"
    ) == [
        ("entrant", "inserted", parse_date("2016-01-01"), 2),
        ("late_diagnosis", "inserted", parse_date("2016-12-01"), 1),
        ("late_line", "updated", parse_date("2016-11-05"), 1),
        ("resent", "updated", parse_date("2016-02-01"), 2),
    ]


def test_refresh_ingests_new_claims_and_rejects_changed_code_list(
    spark, tmp_path, store
):
    folder = write_tables(tmp_path, **SMALL_STUDY)

    def run_refresh(**table_overrides):
        if table_overrides:
            write_tables(tmp_path, **{**SMALL_STUDY, **table_overrides})
        change_log_df = study_incremental_refresh(spark, folder, store.root, cutoffs=())
        return collect_sorted_rows(
            change_log_df.filter("delivery > 1"), "delivery", "patient_id"
        )

    assert run_refresh() == run_refresh() == []
    new_claim = make_source_a_claim(
        "newcomer",
        "2018-01-01",
        "U1",
        received_at=parse_datetime("2018-01-01T00:00:00.000001"),
    )
    assert run_refresh(claim_record=[*SMALL_STUDY["claim_record"], new_claim]) == [
        (2, "newcomer")
    ]
    with pytest.raises(ValueError, match="code list"):
        run_refresh(diag_code_list=[listed("U1")])


def test_refresh_after_full_run_ingests_rows_with_equal_or_earlier_load_times(
    spark, tmp_path, store
):
    folder = write_tables(tmp_path, diag_code_list=SMALL_STUDY["diag_code_list"])
    Path(folder, "claim_record.parquet").unlink()
    write_rows(
        Path(folder, "claim_record.parquet/1.parquet"),
        "claim_record",
        SMALL_STUDY["claim_record"],
    )
    cohort_study_run(spark, folder, store.root)
    new_claims = [
        make_source_a_claim("tied", None, "U1"),
        make_source_a_claim(
            "old_code", "2014-01-01", "K1", received_at=parse_datetime("2014-02-01")
        ),
    ]
    write_rows(
        Path(folder, "claim_record.parquet/0.parquet"), "claim_record", new_claims
    )

    change_log_df = study_incremental_refresh(spark, folder, store.root)
    assert collect_sorted_rows(change_log_df, "delivery", "patient_id", "change") == [
        (2, "old_code", "updated"),
        (2, "tied", "inserted"),
    ]
    for name in ("cohort_combined", "claims_source_a", STACKED_TABLE, FLAGGED_TABLE):
        assert_matches_sql(
            spark.read.parquet(store.folder(name)), load_sql_definition(name), folder
        )


def test_cohort_from_saved_population_matches_sql_definition(spark, messy_dir, store):
    population = Population.from_folder(spark, messy_dir)
    saved_population = Population(population.warehouse, saved=population.save(store))
    assert_matches_sql(
        build_cohort_with_spans(saved_population),
        load_sql_definition("clean_cohort_index"),
        messy_dir,
    )
