"""Test how the long-format claim codes table is shuffled. All claims are synthetic."""

from claimloom.operators.spreading import TASK_BYTES_SETTING, estimate_task_count
from claimloom.plans.population import POPULATION_TABLE, Population
from claimloom.scratch import materialize
from claimloom.session import changed_settings
from tests.support import (
    RecordingStore,
    parse_date,
    make_source_b_header,
    parse_datetime,
    make_source_a_claim,
    collect_sorted_rows,
    get_shuffle_keys,
    write_tables,
)


def test_deduplication_adds_no_extra_shuffle(spark, tmp_path, store):
    claims = [
        make_source_a_claim("a", "2017-01-01", "U1", attending_pr_npi=""),
        make_source_a_claim("a", "2017-01-01", "u.1"),
    ]
    headers = [
        make_source_b_header(1, "b", "U1", createdate=parse_datetime(date))
        for date in ("2017-01-05", "2017-01-06")
    ]
    lines = [
        {
            "entityid": 1,
            "servicefromdate": parse_datetime("2017-01-01"),
            "stdchglinehcpcsprocedurecode": "J1",
        }
    ] * 2
    data_dir = write_tables(
        tmp_path, claim_record=claims, claims_header=headers, claims_detail=lines
    )
    recording_store = RecordingStore(store)
    saved_df = Population.from_folder(spark, data_dir).save(recording_store)
    expected = [
        (*patient_and_code, None, parse_date("2017-01-01"))
        for patient_and_code in (("a", "U1"), ("b", "J1"), ("b", "U1"))
    ]
    assert (
        collect_sorted_rows(saved_df, "patient_id", "code", "npi", "claim_date")
        == expected
    )
    assert not any(
        "code" in key
        for key in get_shuffle_keys(recording_store.written[POPULATION_TABLE])
    )


def test_task_count_scales_with_input_file_size(spark):
    small_df, large_df = (
        materialize(spark.range(count).selectExpr("xxhash64(id) AS id"))
        for count in (10_000, 100_000)
    )
    with changed_settings(spark, {TASK_BYTES_SETTING: "10000"}):
        assert (
            8 * estimate_task_count(small_df)
            <= estimate_task_count(large_df)
            <= 10 * estimate_task_count(small_df)
        )
