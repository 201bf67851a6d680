"""Tests that upserting deliveries of synthetic claims does not shuffle the saved claims."""

import pytest

from claimloom.ingest.claim_versions import CLAIM_KEY, CURRENT_TABLE, upsert_delivery
from claimloom.operators.combine import merge_layers
from claimloom.operators.lookup import BROADCAST_LIMIT_SETTING
from claimloom.session import changed_settings
from claimloom.sources.warehouse import Warehouse
from tests.support import (
    RecordingStore,
    make_df,
    parse_datetime,
    make_source_a_claim,
    collect_sorted_rows,
    get_shuffle_keys,
    write_tables,
)


def test_upsert_selects_latest_claim_versions_in_one_shuffle(spark, tmp_path, store):
    recording_store = RecordingStore(store)
    for year in ("2015", "2017", "2016"):
        claims = [
            make_source_a_claim(
                token, None, year, received_at=parse_datetime(f"{year}-01-01")
            )
            for token in (year, "resent")
        ]
        warehouse = Warehouse.from_folder(
            spark, write_tables(tmp_path / year, claim_record=claims)
        )
        upsert_delivery(warehouse["claim_record"], recording_store)
    current_rows = collect_sorted_rows(
        store.consolidate(CURRENT_TABLE),
        "patient_id",
        "primary_diagnosis",
        "version_count",
    )
    assert current_rows == [
        ("2015", "2015", 1),
        ("2016", "2016", 1),
        ("2017", "2017", 1),
        ("resent", "2017", 3),
    ]
    assert get_shuffle_keys(recording_store.upserted[CURRENT_TABLE]) == [set(CLAIM_KEY)]


@pytest.mark.parametrize("limit", ["-1", "1000000"])
def test_merge_layers_distinguishes_keys_with_hash_collisions(spark, limit):
    rows_per_layer = [
        [("k", None, 0), (None, None, 0), ("k", "k", 0)],
        [(None, "k", 1), (None, None, 1), (None, None, 2)],
    ]
    layers = [
        make_df(spark, "a string, b string, value int", rows) for rows in rows_per_layer
    ]
    with changed_settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        merged_rows = collect_sorted_rows(merge_layers(layers, ["a", "b"]))
    assert merged_rows == [
        (None, None, 1),
        (None, None, 2),
        (None, "k", 1),
        ("k", None, 0),
        ("k", "k", 0),
    ]
