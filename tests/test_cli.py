"""Tests for the command-line interface."""

import pyarrow.parquet as pq

from claimloom.cli import build_parser, main
from claimloom.jobs import JOBS
from tests.support import parse_date, make_source_a_claim, write_tables


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_option_types_are_inferred_from_defaults():
    parse_args = build_parser().parse_args
    assert parse_args(
        ["monthly_count_restatement", "in", "--as-of", "2016-02-03"]
    ).as_of == parse_date("2016-02-03")
    refresh_args = parse_args(
        ["study_incremental_refresh", "in", "--cutoffs", "2016-01-01", "2017-01-01"]
    )
    assert refresh_args.cutoffs == [parse_date("2016-01-01"), parse_date("2017-01-01")]
    assert parse_args(["cohort_study_run", "in", "--resume"]).resume is True


def test_study_reads_csv_code_list_and_writes_outputs(spark, tmp_path, store):
    claims = [
        make_source_a_claim("p", "2016-01-01", "K1"),
        make_source_a_claim("p", "2016-03-01", "0871"),
    ]
    data_dir = write_tables(tmp_path, claim_record=claims)
    codes_path = tmp_path / "codes.csv"
    result_path = tmp_path / "result"
    codes_path.write_text('"aml_group","code_type","code"\n"AML","ICD9","0871"\n')
    options = [
        "--code-list-csv",
        str(codes_path),
        "--output-dir",
        store.root,
        "--result",
        str(result_path),
    ]
    main(["cohort_study_run", data_dir, *options])
    assert pq.read_table(result_path).to_pylist() == [{"month": 201603, "pat_count": 1}]
    assert store.has("flagged_patients")
