"""Test loaders, validation and claim versioning. All malformed values are synthetic."""

import pytest

from claimloom.ingest import claim_versions, service_lines
from claimloom.ingest.code_lists import CODE_LIST_TABLE, load_code_list, read_code_list
from claimloom.ingest.validation import validate_claims
from claimloom.sources.csv_files import read_quoted_csv, write_quoted_csv
from claimloom.sources.deliveries import LoadPeriod
from claimloom.sources.warehouse import Warehouse
from tests.support import (
    Stopped,
    FailingStore,
    parse_date,
    make_df,
    parse_datetime,
    make_source_a_claim,
    collect_sorted_rows,
    write_rows,
    write_tables,
)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_code_list_preserves_leading_zeros_whitespace_case_and_duplicates(
    spark, tmp_path, store, line_end
):
    lines = [
        '"aml_group","code_type","code"',
        '"AML","ICD9","0871"',
        '"AML","ICD9","0871"',
    ]
    lines += ['"aml","ICD9","0871"', '"OTHER_ML",""," u1 "']
    path = tmp_path / "codes.txt"
    path.write_bytes(line_end.join([*lines, ""]).encode())
    assert collect_sorted_rows(load_code_list(spark, str(path), store.root)) == [
        ("AML", "ICD9", "0871", 2, 2),
        ("OTHER_ML", "", " u1 ", 1, 1),
        ("aml", "ICD9", "0871", 1, 2),
    ]
    assert store.read(CODE_LIST_TABLE).count() == 4


@pytest.mark.parametrize(
    "text",
    ["code,code_type,aml_group\nU1,ICD10,AML\n", "aml_group,code_type,code\nAML,U1\n"],
)
def test_code_list_with_malformed_header_or_row_is_rejected(spark, tmp_path, text):
    (tmp_path / "codes.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_code_list(spark, str(tmp_path / "codes.csv")).collect()


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    values = [
        'a,"b"',
        " padded\t",
        "two\nlines",
        "cr\r\nlf",
        "back\\",
        '\\"',
        "#hash",
        "é\xa0",
        None,
    ]
    df = make_df(
        spark, "first string, last string", [(value, value) for value in values]
    )
    write_quoted_csv(df, str(tmp_path / "csv"))
    assert collect_sorted_rows(
        read_quoted_csv(spark, str(tmp_path / "csv"), df.columns)
    ) == collect_sorted_rows(df)


def test_service_lines_are_parsed_or_quarantined_with_raw_fields(
    spark, tmp_path, store
):
    lines = [
        "claimid,servicestart,processdate,drugcode,procedurecode,received_at",
        "1, 20170131 ,2017-03-01,0001-22,é1 ,2017-04-01T00:00:00",
        "2,2017-02-30,03/01/2017,Null, ,",
        "3,soon,NULL,,,never",
        "four,2017-01-31,,,,",
    ]
    (tmp_path / "lines.csv").write_text("\n".join(lines), encoding="utf-8")
    loaded_df = service_lines.load_service_lines(
        spark, str(tmp_path / "lines.csv"), store.root
    )
    assert collect_sorted_rows(loaded_df) == [
        (None, parse_date("2017-01-31"), "servicestart", None, None, "no_claim_id"),
        (1, parse_date("2017-01-31"), "servicestart", "000122", "É1", "loaded"),
        (2, parse_date("2017-03-01"), "processdate", None, None, "loaded"),
        (3, None, None, None, None, "no_date"),
    ]
    quarantine_df = store.read(service_lines.QUARANTINE_TABLE)
    assert collect_sorted_rows(quarantine_df, "raw.claimid", "raw.servicestart") == [
        ("3", "soon"),
        ("four", "2017-01-31"),
    ]


def test_invalid_claim_is_quarantined_once_with_all_failed_rules(
    spark, tmp_path, store
):
    claims = [
        make_source_a_claim("fine", "2018-01-01"),
        make_source_a_claim("future", "2018-01-02"),
        make_source_a_claim("", None, claim_number=None),
    ]
    warehouse = Warehouse.from_folder(
        spark, write_tables(tmp_path, claim_record=claims)
    )
    assert collect_sorted_rows(validate_claims(warehouse, store)) == [
        ("claim_record", 201801, 3, 1, 1, 1, 1, 2)
    ]
    valid_df = warehouse["claim_record"].filter("patient_suffix = 'fine'")
    assert collect_sorted_rows(store.read("claim_record_valid")) == collect_sorted_rows(
        valid_df
    )
    assert collect_sorted_rows(
        store.read("claim_record_quarantine"), "patient_suffix", "failed_rules"
    ) == [
        ("", ["no_patient", "no_claim_id", "no_date"]),
        ("future", ["implausible_date"]),
    ]


def test_claim_upsert_handles_out_of_order_replayed_and_interrupted_loads(
    spark, tmp_path, store
):
    def make_claim_version(received_at, claim_date, **columns):
        return make_source_a_claim(
            "p",
            claim_date,
            claim_number="1",
            received_at=parse_datetime(received_at),
            **columns,
        )

    claims = [
        make_claim_version("2016-05-01", "2016-04-03", claim_type_code="stale"),
        make_claim_version("2017-05-01", None, claim_type_code="undated"),
        make_claim_version("2017-05-01", "2016-04-01", claim_type_code="winner"),
        make_claim_version("2017-05-01", "2016-04-01", claim_type_code="winner"),
        make_source_a_claim(
            None, "2016-04-01", received_at=parse_datetime("2016-05-01")
        ),
    ]
    claims_df = Warehouse.from_folder(
        spark, write_tables(tmp_path, claim_record=claims)
    )["claim_record"]
    earlier = LoadPeriod(before=parse_date("2017-01-01"))
    later = LoadPeriod(since=parse_date("2017-01-01"))

    def read_current_versions():
        return collect_sorted_rows(
            store.read(claim_versions.CURRENT_TABLE), "claim_type_code", "version_count"
        )

    claim_versions.upsert_delivery(later.select(claims_df), store)
    with pytest.raises(Stopped):
        claim_versions.upsert_delivery(
            earlier.select(claims_df), FailingStore(store, claim_versions.CURRENT_TABLE)
        )
    assert read_current_versions() == [("winner", 1)]
    for period in (earlier, later, LoadPeriod()):
        claim_versions.upsert_delivery(period.select(claims_df), store)
    assert read_current_versions() == [("winner", 2)]
    assert store.read(claim_versions.QUARANTINE_TABLE).count() == 1


def test_rerun_ingests_rows_with_equal_or_earlier_load_timestamps(
    spark, tmp_path, store
):
    def ingest_delivery(name, *claims):
        write_rows(
            tmp_path / f"claim_record.parquet/{name}.parquet", "claim_record", claims
        )
        claim_versions.claim_version_upsert(spark, str(tmp_path), store.root)
        current_df = spark.read.parquet(store.folder(claim_versions.CURRENT_TABLE))
        return collect_sorted_rows(current_df, "patient_id", "version_count")

    assert ingest_delivery("first", make_source_a_claim("p")) == [("p", 1)]
    backdated = [
        make_source_a_claim(token, received_at=parse_datetime("2015-01-01"))
        for token in ("p", "earlier")
    ]
    assert ingest_delivery(
        "second", make_source_a_claim("p"), make_source_a_claim("tied"), *backdated
    ) == [("earlier", 1), ("p", 2), ("tied", 1)]
