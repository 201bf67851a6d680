"""Test code extraction from synthetic feeds skewed towards a single claim ID or patient."""

from pyspark.sql.functions import spark_partition_id

from claimloom.functions.codes import DIAGNOSIS, PROCEDURE
from claimloom.operators import lookup
from claimloom.session import changed_settings
from claimloom.sources import warehouse
from claimloom.sources.feeds import SOURCE_A, SOURCE_B
from tests.support import (
    parse_date,
    make_df,
    make_source_b_header,
    parse_datetime,
    make_source_a_claim,
    collect_sorted_rows,
    write_tables,
)


def test_join_on_skewed_claim_id_is_spread_across_partitions(spark, tmp_path):
    patients = [f"p{n}" for n in range(2000)]
    service_dates = ["2017-01-01", "2017-01-02", "2017-01-03"]
    headers = [
        *(make_source_b_header(0, patient, "U1") for patient in patients),
        make_source_b_header(1, "lineless", "U1", createdate=None),
    ]
    lines = [
        {
            "entityid": 0,
            "servicefromdate": parse_datetime(date),
            "stdchglinehcpcsprocedurecode": "J1",
        }
        for date in service_dates
    ]
    tables = warehouse.Warehouse.from_folder(
        spark, write_tables(tmp_path, claims_header=headers, claims_detail=lines)
    )
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        codes_df = SOURCE_B.codes(tables, None, [DIAGNOSIS, PROCEDURE]).withColumn(
            "task", spark_partition_id()
        )
        actual = collect_sorted_rows(
            codes_df, "patient_id", "code", "claim_date", "task"
        )
    expected = [
        (patient, code, parse_date(date))
        for patient in patients
        for code in ("J1", "U1")
        for date in service_dates
    ]
    assert [row[:3] for row in actual] == [("lineless", "U1", None), *sorted(expected)]
    partition_ids = [row[3] for row in actual]
    assert max(map(partition_ids.count, set(partition_ids))) < len(actual) / 6


def test_skewed_patient_keys_are_detected_once_per_feed(
    spark, tmp_path, monkeypatch, without_broadcasts
):
    calls, original_heavy_keys = [], lookup.heavy_keys
    for module in (lookup, warehouse):
        monkeypatch.setattr(
            module,
            "heavy_keys",
            lambda rows, key: calls.append(key) or original_heavy_keys(rows, key),
        )
    claims = [
        make_source_a_claim("other"),
        *[make_source_a_claim("hot", None, "U1")] * 500,
    ]
    tables = warehouse.Warehouse.from_folder(
        spark, write_tables(tmp_path, claim_record=claims)
    )
    patient_lookup = lookup.Lookup.of(make_df(spark, "patient_id string", [("hot",)]))
    assert (
        SOURCE_A.claims(tables, patient_lookup).count()
        == SOURCE_A.codes(tables, patient_lookup, [DIAGNOSIS]).count()
        == 500
    )
    assert calls == [["patient_id"]]
