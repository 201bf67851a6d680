"""Tests for reading input tables and writing derived tables."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col

from claimloom.plans.design import PatientList, StudyDesign
from claimloom.plans.study import Study
from claimloom.scratch import (
    checkpoint,
    materialize,
    drop_materialized,
    get_checkpoint_folder,
)
from claimloom.sources.deliveries import LoadPeriod, split_into_load_periods
from claimloom.sources.feeds import SOURCE_A
from claimloom.sources.files import FileSystem, TableFiles
from claimloom.sources.schemas import SchemaMismatchError
from claimloom.sources.store import MAX_PATCHES, SUPERSEDED_FOLDER, TableStore
from claimloom.sources.warehouse import Warehouse
from tests.support import (
    Stopped,
    parse_date,
    make_df,
    listed,
    parse_datetime,
    get_physical_plan,
    make_source_a_claim,
    collect_sorted_rows,
    write_rows,
    write_tables,
)


def test_schema_error_reports_all_missing_columns_and_type_mismatches(spark, tmp_path):
    invalid_df = make_df(spark, "diag_code int, aml_group string", [(871, "AML")])
    invalid_df.write.parquet(str(tmp_path / "diag_code_list.parquet"))
    with pytest.raises(
        SchemaMismatchError, match="diag_code is int, not string; code_type is missing"
    ):
        Warehouse.from_folder(spark, str(tmp_path))["diag_code_list"]


def test_schema_validation_ignores_extra_columns_order_and_case(spark, tmp_path):
    schema = "note string, CODE_TYPE string, aml_group string, Diag_Code string"
    code_list_df = make_df(spark, schema, [("x", "ICD9", "AML", "0871")])
    code_list_df.write.parquet(str(tmp_path / "diag_code_list.parquet"))
    spark.sql("CREATE DATABASE claims")
    code_list_df.write.saveAsTable("claims.diag_code_list")
    for warehouse in (
        Warehouse.from_folder(spark, str(tmp_path)),
        Warehouse.from_catalog(spark, "claims"),
    ):
        assert collect_sorted_rows(warehouse["diag_code_list"]) == [
            ("0871", "AML", "ICD9")
        ]


def test_load_period_includes_start_and_excludes_end(spark, tmp_path):
    timestamps = ["2016-12-31T23:59:59", "2017-01-01T00:00:00", "2017-02-01T00:00:00"]
    rows = [
        make_source_a_claim(timestamp, received_at=parse_datetime(timestamp))
        for timestamp in timestamps
    ]
    folder = write_tables(tmp_path, claim_record=rows, diag_code_list=[listed("U1")])
    january_warehouse = Warehouse.from_folder(spark, folder).received(
        LoadPeriod(parse_date("2017-01-01"), parse_date("2017-02-01"))
    )
    assert collect_sorted_rows(january_warehouse["claim_record"], "patient_suffix") == [
        (timestamps[1],)
    ]
    assert january_warehouse["diag_code_list"].count() == 1


def test_load_periods_cover_full_time_range():
    first_cutoff = parse_date("2016-01-01")
    second_cutoff = parse_date("2017-01-01")
    expected = [
        LoadPeriod(None, first_cutoff),
        LoadPeriod(first_cutoff, second_cutoff),
        LoadPeriod(second_cutoff, None),
    ]
    assert split_into_load_periods(
        [second_cutoff, first_cutoff, first_cutoff]
    ) == expected and split_into_load_periods([]) == [LoadPeriod()]


def test_rewritten_file_is_detected_as_new(spark, tmp_path):
    def get_claim_files():
        return TableFiles.of(
            Warehouse.from_folder(spark, str(tmp_path))["claim_record"]
        )

    for part in range(4):
        write_rows(
            tmp_path / f"claim_record.parquet/part {part}.parquet",
            "claim_record",
            [make_source_a_claim("old")],
        )
    seen_stamps = get_claim_files().stamps
    write_rows(
        tmp_path / "claim_record.parquet/part 0.parquet",
        "claim_record",
        [make_source_a_claim("rewritten")],
    )
    old_rows, new_rows = (
        collect_sorted_rows(df, "patient_suffix")
        for df in get_claim_files().split(seen_stamps)
    )
    assert (old_rows, new_rows) == ([("old",)] * 3, [("rewritten",)])


def test_new_feed_requires_only_configuration(spark, empty_dir):
    clinic_source = replace(
        SOURCE_A,
        name="clinic",
        label="CLINIC",
        table="visits",
        claim_id="visit",
        patient=replace(SOURCE_A.patient, token_columns=("token",), zip_column="zip"),
        date_columns=("seen",),
        treating_npi="doctor",
        billing_npi="doctor",
        referring_npi="doctor",
        diagnosis_slots=("dx1", "dx2"),
        procedure_slots=("px",),
        other_columns=(),
    )
    schema = "visit int, token string, zip string, seen date, doctor string, "
    schema += "dx1 string, dx2 string, px string"
    visits_df = make_df(
        spark, schema, [(7, "t", "1", parse_date("2017-01-01"), "d", None, "u1", "P")]
    )
    warehouse = Warehouse.from_folder(spark, empty_dir).replacing({"visits": visits_df})
    code_list_df = make_df(spark, "diag_code string, aml_group string", [("U1", "AML")])
    study = Study(
        warehouse,
        code_list_df,
        StudyDesign((PatientList("cohort_clinic", (clinic_source,)),)),
    )
    assert collect_sorted_rows(
        study.stacked(), "patient_id", "claim_number", "source", "code_type", "code"
    ) == [
        ("t1", "7", "CLINIC", "diag", "u1"),
        ("t1", "7", "CLINIC", "proc", "P"),
    ]


def test_table_can_be_overwritten_by_query_that_reads_it(spark, store):
    original_df = store.write("numbers", spark.range(3), note={"run": 1})
    store.write("numbers", original_df.filter("id > 1"), note={"run": 2})
    reopened_store = TableStore(spark, store.root)
    assert (
        collect_sorted_rows(reopened_store.read("numbers")),
        reopened_store.note("numbers"),
    ) == ([(2,)], {"run": 2})
    assert pq.read_table(store.folder("numbers")).to_pylist() == [{"id": 2}]
    assert [
        len(pq.read_table(superseded_path))
        for superseded_path in Path(store.root, SUPERSEDED_FOLDER).iterdir()
    ] == [3]


def test_failure_between_overwrite_renames_does_not_lose_table(
    spark, store, monkeypatch
):
    original_publish = FileSystem.publish

    def failing_publish(fs, source_path, target_path):
        if target_path == store.folder("numbers"):
            raise Stopped
        original_publish(fs, source_path, target_path)

    store.write("numbers", spark.range(3))
    with monkeypatch.context() as patcher, pytest.raises(Stopped):
        patcher.setattr(FileSystem, "publish", failing_publish)
        store.write("numbers", spark.range(4))
    assert store.write("numbers", store.read("numbers").filter("id > 1")).count() == 2


def test_failed_write_preserves_previous_table(spark, store):
    store.write("numbers", spark.range(3))
    with pytest.raises(SparkRuntimeException):
        store.write(
            "numbers", spark.range(9).filter(assert_true(col("id") < 8).isNull())
        )
    assert store.read("numbers").count() == 3
    assert store.write("numbers", spark.range(5)).count() == 5


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(spark, store):
    expected_by_key = {}
    for step in range(MAX_PATCHES + 3):
        updates_by_key = {
            key: [(key, step)] * (1 + step % 2)
            for key in (None, f"k{step % 3}", f"n{step}")
        }
        rows = [row for group in updates_by_key.values() for row in group]
        upserted_df = store.upsert(
            "values", make_df(spark, "key string, step int", rows), ["key"]
        )
        expected_by_key |= updates_by_key
        if step in (2, MAX_PATCHES, MAX_PATCHES + 2):
            expected_rows = [row for group in expected_by_key.values() for row in group]
            assert collect_sorted_rows(upserted_df) == collect_sorted_rows(
                make_df(spark, "key string, step int", expected_rows)
            )
    store.consolidate("values")
    assert len(pq.read_table(store.folder("values"))) == len(expected_rows)


def test_small_patches_are_compacted_without_rewriting_large_base_table(spark, store):
    base_files = store.write(
        "values", spark.range(100_000).selectExpr("id AS key", "-1 AS step")
    ).inputFiles()
    for step in range(MAX_PATCHES + 1):
        upserted_df = store.upsert(
            "values", make_df(spark, "key long, step int", [(step % 2, step)]), ["key"]
        )
    patch_folders = {
        Path(path).parent for path in set(upserted_df.inputFiles()) ^ set(base_files)
    }
    assert len(patch_folders) == 1 and upserted_df.count() == 100_000
    assert collect_sorted_rows(upserted_df.filter("key < 3")) == [
        (0, MAX_PATCHES),
        (1, MAX_PATCHES - 1),
        (2, -1),
    ]


def test_drop_deletes_own_writes_and_archives_those_of_other_store_instances(
    spark, store
):
    store.write("earlier", spark.range(1))
    second_store = TableStore(spark, store.root)
    second_store.write("earlier", spark.range(2))
    second_store.write("own", spark.range(2))
    second_store.drop("earlier")
    second_store.drop("own")
    store.write("untouched", spark.range(3))
    second_store.drop("untouched")
    assert [path.name for path in Path(store.root).iterdir()] == [SUPERSEDED_FOLDER]
    assert sorted(
        len(pq.read_table(superseded_path))
        for superseded_path in Path(store.root, SUPERSEDED_FOLDER).iterdir()
    ) == [1, 3]


def test_drop_materialized_deletes_only_scratch_tables(spark, store):
    dfs = materialize(spark.range(1, numPartitions=1)), store.write(
        "numbers", spark.range(1, numPartitions=1)
    )
    paths = [Path(df.inputFiles()[0].removeprefix("file:")) for df in dfs]
    drop_materialized(*dfs)
    assert [path.exists() for path in paths] == [False, True]


def test_store_raises_on_path_traversal_and_missing_table(spark, store):
    with pytest.raises(ValueError, match="not a table name"):
        store.write("../outside", spark.range(1))
    with pytest.raises(FileNotFoundError):
        store.read("absent")


def test_scratch_data_is_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
    assert TableStore(spark).root.startswith(checkpoint_dir)


def test_materialize_prevents_size_estimate_growth_in_iterative_joins(spark):
    df = spark.range(10)
    for _ in range(5):
        df = materialize(df.join(df, "id").join(df, "id"))
    assert "BroadcastHashJoin" in get_physical_plan(df.join(df, "id"))


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
