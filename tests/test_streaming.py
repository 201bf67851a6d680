"""Tests for streaming jobs on synthetic deliveries, with restarts between micro-batches."""

from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from claimloom.operators.lookup import Lookup
from claimloom.session import changed_settings
from claimloom.sources.feeds import SOURCE_A
from claimloom.sources.warehouse import Warehouse
from claimloom.streaming import followers
from claimloom.streaming.arrivals import LandingZone
from claimloom.streaming.codes import WEEKLY_COUNTS_TABLE, track_weekly_counts
from claimloom.streaming.ordering import get_late_rows_folder
from claimloom.streaming.pairing import (
    PAIRED_LINES_FOLDER,
    join_headers_and_lines,
    send_heartbeat,
)
from tests.support import (
    FailingStore,
    parse_date,
    make_df,
    make_source_b_header,
    listed,
    parse_datetime,
    make_source_a_claim,
    collect_sorted_rows,
    write_rows,
    write_tables,
)

# AQE would otherwise coalesce these small shuffles into a single partition.
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def arrivals(spark, tmp_path):
    return LandingZone(spark, str(tmp_path / "landing"), files_per_batch=1)


@pytest.fixture
def land(arrivals):
    file_counter = count()

    def write_landing_file(table, *rows):
        write_rows(
            Path(arrivals.path(table), f"{next(file_counter)}.parquet"), table, rows
        )

    return write_landing_file


@pytest.fixture
def static_dir(tmp_path):
    code_list = [listed("U1"), listed("U1"), listed("U2"), listed("U2", "OTHER_ML")]
    return write_tables(
        tmp_path,
        diag_code_list=code_list,
        claim_record=[make_source_a_claim("p", None, "U1")],
    )


def test_out_of_order_claim_moves_cohort_entry_earlier(
    spark, arrivals, land, static_dir, store
):
    def run_and_collect_entries():
        return collect_sorted_rows(
            followers.follow_cohort_entries(
                spark, arrivals.folder, static_dir, store.root
            )
        )

    march = parse_datetime("2017-03-01")
    may = parse_datetime("2017-05-01")
    land(
        "claim_record",
        make_source_a_claim("p", None, "u1", received_at=may),
        make_source_a_claim("healthy", None, "K1"),
    )
    land(
        "claims_header",
        make_source_b_header(1, "tied", "U1", received_at=may),
        make_source_b_header(2, None, "U1"),
    )
    assert run_and_collect_entries() == [
        ("p", may, "CONDOR"),
        ("tied", may, "ALBATROSS"),
    ]
    land("claims_header", make_source_b_header(3, "p", "U1", received_at=march))
    land("claim_record", make_source_a_claim("tied", None, "U1", received_at=may))
    assert run_and_collect_entries() == [
        ("p", march, "ALBATROSS"),
        ("tied", may, "CONDOR"),
    ]


def test_late_claims_can_set_and_clear_new_patient_status(
    spark, arrivals, land, static_dir, store
):
    def run_and_collect_status():
        status_df = followers.follow_patient_status(
            spark, arrivals.folder, static_dir, store.root
        )
        return collect_sorted_rows(status_df, "patient_id", "is_new")

    Path(arrivals.path("claim_record")).mkdir(parents=True)
    assert run_and_collect_status() == []
    land(
        "claim_record",
        make_source_a_claim("p", "2017-05-01", "U1"),
        make_source_a_claim("codeless"),
    )
    assert run_and_collect_status() == [("codeless", False), ("p", False)]
    land("claim_record", make_source_a_claim("p", "2016-01-01"))
    assert run_and_collect_status() == [("codeless", False), ("p", True)]
    land("claim_record", make_source_a_claim("p", "2016-01-20", "U2"))
    assert run_and_collect_status() == [("codeless", False), ("p", False)]


def test_resent_claim_adds_only_new_codes(spark, arrivals, land, static_dir, store):
    land(
        "claim_record",
        make_source_a_claim("p", None, "U2"),
        make_source_a_claim("unlisted", None, "K1"),
    )
    followers.follow_stacked_codes(spark, arrivals.folder, static_dir, store.root)
    land(
        "claim_record",
        make_source_a_claim(
            "p",
            None,
            "U2",
            diagnosis_code_2="K1",
            received_at=parse_datetime("2030-01-01"),
        ),
    )
    stacked_df = followers.follow_stacked_codes(
        spark, arrivals.folder, static_dir, store.root
    )
    assert collect_sorted_rows(stacked_df, "code", "aml_group") == [
        ("K1", None),
        ("U2", "AML"),
        ("U2", "OTHER_ML"),
    ]


def test_batch_is_counted_exactly_once_after_write_failure(
    spark, arrivals, land, static_dir, store
):
    on_time = parse_datetime("2017-04-04T23:00")
    late = parse_datetime("2017-04-05")
    claim = make_source_a_claim(
        "p", "2017-01-04", "U1", diagnosis_code_2="u2", received_at=on_time
    )
    land("claim_record", claim)
    code_list_df = Warehouse.from_folder(spark, static_dir)["diag_code_list"]
    track_weekly_counts(arrivals, code_list_df, store)
    land("claim_record", claim)
    land("claim_record", make_source_a_claim("q", "2017-01-04", "U1", received_at=late))
    with pytest.raises(StreamingQueryException, match="Stopped"):
        track_weekly_counts(
            arrivals, code_list_df, FailingStore(store, WEEKLY_COUNTS_TABLE)
        )
    counts_df = followers.follow_weekly_counts(
        spark, arrivals.folder, static_dir, store.root
    )
    week_start = parse_date("2017-01-02")
    assert collect_sorted_rows(counts_df) == [
        (week_start, "AML", 1, 2, 1),
        (week_start, "OTHER_ML", 1, 2, 0),
    ]


def test_lines_join_within_thirty_days_and_heartbeat_flushes_unmatched_headers(
    spark, arrivals, land, store
):
    def run_and_collect_pairs():
        joined_df = followers.follow_paired_lines(spark, arrivals.folder, store.root)
        return collect_sorted_rows(joined_df, "claim_number", "has_line")

    def make_line(entity_id, received_at):
        return {"entityid": entity_id, "received_at": parse_datetime(received_at)}

    jan_1 = parse_datetime("2017-01-01")
    land(
        "claims_header",
        *(
            make_source_b_header(entity_id, "p", received_at=jan_1)
            for entity_id in (0, 1)
        ),
    )
    land("claims_detail", make_line(2, "2017-01-01"), make_line(9, "2017-01-01"))
    assert run_and_collect_pairs() == []
    land(
        "claims_header",
        *(
            make_source_b_header(
                entity_id, None, received_at=parse_datetime("2017-01-31")
            )
            for entity_id in (2, 3)
        ),
    )
    land(
        "claims_detail",
        make_line(0, "2017-01-31"),
        make_line(0, "2017-01-31"),
        make_line(1, "2017-01-31T00:00:01"),
    )
    assert run_and_collect_pairs() == [("0", True), ("0", True), ("2", True)]
    send_heartbeat(arrivals, parse_datetime("2017-06-01"))
    assert run_and_collect_pairs() == [
        ("0", True),
        ("0", True),
        ("1", False),
        ("2", True),
        ("3", False),
    ]
    checkpoint_path = f"{store.root}/progress/{PAIRED_LINES_FOLDER}"
    for side in ("left", "right"):
        assert (
            spark.read.format("statestore")
            .option("joinSide", side)
            .load(checkpoint_path)
            .isEmpty()
        )


def test_join_handles_out_of_order_files_salts_skewed_claim_and_saves_late_rows(
    spark, arrivals, land, store
):
    def make_line(entity_id, month, code):
        received_at = parse_datetime(f"2017-{month:02d}-05")
        return {
            "entityid": entity_id,
            "received_at": received_at,
            "stdchglinehcpcsprocedurecode": str(code),
        }

    for months in ((9, 1), (5, 11), (3, 7)):
        land(
            "claims_header",
            *(
                make_source_b_header(
                    n, "p", received_at=parse_datetime(f"2017-{n:02d}-01")
                )
                for n in months
            ),
        )
        land(
            "claims_detail",
            *(
                make_line(12 - n, 12 - n, code)
                for n in months
                for code in range(200 if n == 1 else 1)
            ),
        )
    with changed_settings(spark, NO_COALESCE_SETTINGS):
        joined_df = join_headers_and_lines(arrivals, store, salts=16)
    expected_counts = {
        str(month): 200 if month == 11 else 1 for month in range(1, 12, 2)
    }
    assert (
        dict(
            collect_sorted_rows(
                joined_df.filter("has_line").groupBy("claim_number").count()
            )
        )
        == expected_counts
    )
    assert joined_df.filter("NOT has_line").isEmpty()
    state_reader = spark.read.format("statestore").option("joinSide", "right")
    state_counts_df = (
        state_reader.load(f"{store.root}/progress/{PAIRED_LINES_FOLDER}")
        .groupBy("partition_id")
        .count()
    )
    assert (
        0
        < max(row_count for _, row_count in collect_sorted_rows(state_counts_df))
        < 120
    )

    land("claims_detail", make_line(1, 1, "late"))
    assert join_headers_and_lines(arrivals, store, salts=16).count() == 205
    assert collect_sorted_rows(
        spark.read.parquet(get_late_rows_folder(store, "claims_detail")), "entityid"
    ) == [(1,)]


def test_skewed_claim_headers_are_salted_and_each_joins_once(
    spark, arrivals, land, store
):
    received_at = parse_datetime("2017-01-01")
    land(
        "claims_header",
        *(
            make_source_b_header(1, f"p{n}", received_at=received_at)
            for n in range(200)
        ),
    )
    land("claims_detail", {"entityid": 1, "received_at": received_at})
    joined_df = join_headers_and_lines(arrivals, store, salts=1, lots=16)
    assert collect_sorted_rows(joined_df, "patient_id", "has_line") == sorted(
        (f"p{n}", True) for n in range(200)
    )
    state_reader = spark.read.format("statestore").option("joinSide", "left")
    state_counts_df = (
        state_reader.load(f"{store.root}/progress/{PAIRED_LINES_FOLDER}")
        .groupBy("key")
        .count()
    )
    assert max(collect_sorted_rows(state_counts_df, "count"))[0] < 30


def test_stream_join_spreads_skewed_patient_across_partitions_without_broadcast(
    spark, arrivals, land, store, without_broadcasts
):
    land(
        "claim_record",
        make_source_a_claim("unlisted"),
        *(make_source_a_claim("hot", claim_number=str(n)) for n in range(300)),
    )
    patient_lookup = Lookup.of(make_df(spark, "patient_id string", [("hot",)]))
    claims_df = SOURCE_A.claims(Warehouse(spark, arrivals.__getitem__), patient_lookup)
    with changed_settings(spark, NO_COALESCE_SETTINGS):
        joined_df = arrivals.append_into(
            store, "claims", claims_df.withColumn("task", spark_partition_id())
        )
    partition_sizes = [
        row_count
        for _, row_count in collect_sorted_rows(joined_df.groupBy("task").count())
    ]
    assert sum(partition_sizes) == 300 and max(partition_sizes) < 180
