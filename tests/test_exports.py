"""Tests for the files written by the export jobs."""

import hashlib
import json
from pathlib import Path

from claimloom.exports.panel import write_panel
from claimloom.exports.release import RELEASE_TABLE, cohort_masked_release
from claimloom.exports.timelines import TIMELINE_TABLE, patient_timeline_export
from claimloom.sources.feeds import SOURCE_B
from claimloom.sources.schemas import CLAIM_SCHEMAS
from claimloom.sources.warehouse import Warehouse
from tests.support import listed, make_source_a_claim, collect_sorted_rows, write_tables


def test_timelines_are_json_lines_partitioned_by_year_and_overwrite_previous_export(
    spark, tmp_path, store
):
    claims = [
        make_source_a_claim("p", "2016-05-01", "U1", principal_procedure='é"\n'),
        make_source_a_claim("p", None, "K1"),
    ]
    for batch in ([make_source_a_claim("removed", "2014-01-01", "U1")], claims):
        data_dir = write_tables(
            tmp_path, claim_record=batch, diag_code_list=[listed("U1")]
        )
        patient_timeline_export(spark, data_dir, store.root)
    files = Path(store.root, TIMELINE_TABLE).rglob("*.json")
    records = {path.parent.name: json.loads(path.read_bytes()) for path in files}
    assert set(records) == {"claim_year=2016", "claim_year=undated"}
    assert records["claim_year=2016"] == {
        "patient_id": "p",
        "claim_date": "2016-05-01",
        "sources": ["CONDOR"],
        "diag_codes": ["U1"],
        "proc_codes": ['é"\n'],
        "aml_groups": ["AML"],
    }


def test_release_suppresses_codes_and_families_with_fewer_than_eleven_patients(
    spark, tmp_path, store
):
    claims = [
        make_source_a_claim(f"p{n}", "2016-05-01", "U1", diagnosis_code_2=f"K10{n}")
        for n in range(11)
    ]
    claims += [
        make_source_a_claim(f"p{n}", "2016-04-29", "U1X", principal_procedure="U1")
        for n in (0, *range(10))
    ]
    data_dir = write_tables(
        tmp_path, claim_record=claims, diag_code_list=[listed("U1")]
    )
    cohort_masked_release(spark, data_dir, store.root, secret="made up")
    rows = collect_sorted_rows(spark.read.parquet(store.folder(RELEASE_TABLE)))
    hashed_id = hashlib.sha256(b"made up:p0").hexdigest()
    assert len(rows) == 42 and [row[1:] for row in rows if row[0] == hashed_id] == [
        (-2, "diag", None, "hidden"),
        (-2, "proc", None, "hidden"),
        (0, "diag", "K10", "family"),
        (0, "diag", "U1", "full"),
    ]


def test_panel_sample_is_reproducible_without_spark_and_preserves_schemas(
    spark, small_dir, store
):
    def is_sampled(token, zip_code):
        if token is None or zip_code is None:
            return False
        return (
            int.from_bytes(
                hashlib.sha256(f"{token}{zip_code}".encode()).digest()[:4], "big"
            )
            % 4
            == 0
        )

    warehouse = Warehouse.from_folder(spark, small_dir)
    panel = write_panel(warehouse, store, one_in=4)
    assert {name: store.read(name).schema for name in CLAIM_SCHEMAS} == CLAIM_SCHEMAS
    expected_headers = [
        row
        for row in collect_sorted_rows(warehouse[SOURCE_B.table])
        if is_sampled(*row[1:3])
    ]
    claim_ids = {row[0] for row in expected_headers}
    expected_lines = [
        row
        for row in collect_sorted_rows(warehouse[SOURCE_B.line_table])
        if row[0] in claim_ids
    ]
    assert (
        expected_headers
        and collect_sorted_rows(panel[SOURCE_B.table]) == expected_headers
    )
    assert collect_sorted_rows(panel[SOURCE_B.line_table]) == expected_lines
