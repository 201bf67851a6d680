"""Tests that refreshing a study of synthetic claims does not shuffle its saved rows."""

from claimloom.plans.refresh import DEFAULT_CUTOFFS, apply_delivery, pending_deliveries
from claimloom.plans.study import FLAGGED_TABLE, STACKED_TABLE, Study
from tests.support import (
    RecordingStore,
    listed,
    parse_datetime,
    make_source_a_claim,
    collect_sorted_rows,
    write_tables,
)


def test_claim_resent_twice_keeps_codes_without_joining_all_saved_rows(
    spark, tmp_path, store
):
    received_dates = {"U1": "2017-01-01", "K1": "2017-08-01", "K2": "2017-11-01"}
    claims = [
        make_source_a_claim("p", "2016-12-01", code, received_at=parse_datetime(date))
        for code, date in received_dates.items()
    ]
    study = Study.from_folder(
        spark,
        write_tables(tmp_path, claim_record=claims, diag_code_list=[listed("U1")]),
    )
    recording_store = RecordingStore(store)
    for delivery in pending_deliveries(study, recording_store, DEFAULT_CUTOFFS):
        apply_delivery(study, recording_store, delivery)
    assert collect_sorted_rows(store.read(STACKED_TABLE), "code") == [
        ("K1",),
        ("K2",),
        ("U1",),
    ]
    assert collect_sorted_rows(
        store.read(FLAGGED_TABLE), "patient_id", "claim_count"
    ) == [("p", 3)]
    assert "_newest" not in recording_store.upserted[STACKED_TABLE]
