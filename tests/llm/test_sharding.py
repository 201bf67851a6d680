import zlib
from collections import defaultdict

import numpy as np
import pytest

from claimloom.llm import queries
from claimloom.llm.sharding import SlotMapStore, build_shard_manifest, write_shards
from tests.llm.corpus import make_documents_df, generate_text, with_edge_case_rows
from tests.support import sort_rows, collect_sorted_rows

TEXTS = [generate_text(seed, 5 + seed % 40) for seed in range(1500)]


@pytest.fixture
def maps(spark, tmp_path):
    return SlotMapStore(spark, str(tmp_path / "maps"))


def assert_valid_manifest(manifest_df, num_shards, tolerance, position="position"):
    sizes_by_shard = defaultdict(list)
    for shard, row_index, size in collect_sorted_rows(
        manifest_df, "shard", position, "size"
    ):
        assert row_index == len(sizes_by_shard[shard])
        sizes_by_shard[shard].append(size)
    shard_bytes = np.array([sum(sizes_by_shard[shard]) for shard in range(num_shards)])
    assert (
        len(sizes_by_shard) == num_shards
        and np.abs(shard_bytes / shard_bytes.mean() - 1).max() <= tolerance
    )


def test_resharding_updates_slot_map_with_minimal_movement(spark, maps):
    docs_df = make_documents_df(spark, TEXTS)
    initial_map = maps.balance(docs_df, 4)
    assert maps.balance(docs_df, 4) == initial_map and maps.versions() == [1]
    scaled_up_map = maps.balance(docs_df, 5)
    scaled_down_map = maps.balance(docs_df, 3)
    assert [maps.read(version) for version in maps.versions()] == [
        initial_map,
        scaled_up_map,
        scaled_down_map,
    ]
    assert {
        new for old, new in zip(initial_map.owners, scaled_up_map.owners) if old != new
    } == {4}
    assert {
        old
        for old, new in zip(scaled_up_map.owners, scaled_down_map.owners)
        if old != new
    } == {3, 4}
    for slot_map in (scaled_up_map, scaled_down_map):
        assert_valid_manifest(
            build_shard_manifest(docs_df, slot_map), slot_map.shards, 0.01
        )


def test_duplicates_are_colocated_unless_they_exceed_shard_size(spark, maps):
    docs_df = make_documents_df(
        spark, ["few copies"] * 5 + [generate_text(-1, 25)] * 750 + TEXTS
    )
    slot_map = maps.balance(docs_df, 8)
    manifest_df = build_shard_manifest(docs_df, slot_map)
    assert_valid_manifest(manifest_df, 8, 0.01)
    shards = [shard for _, shard in collect_sorted_rows(manifest_df, "doc_id", "shard")]
    assert len(set(shards[:5])) == 1 and len(set(shards[5:755])) == 8


def test_edge_case_rows_appear_in_manifest_and_shards(spark, maps, tmp_path):
    rows = with_edge_case_rows(TEXTS[:20])
    docs_df = make_documents_df(spark, rows)
    encoded_rows = [(row[0], (row[1] or "").encode()) for row in rows]
    slot_map = maps.balance(docs_df, 3)
    manifest_df = build_shard_manifest(docs_df, slot_map)
    assert_valid_manifest(manifest_df, 3, tolerance=2)
    expected = sort_rows(
        (doc_id, len(content) + 1, zlib.crc32(content))
        for doc_id, content in encoded_rows
    )
    assert collect_sorted_rows(manifest_df, "doc_id", "size", "text_crc32") == expected
    write_shards(docs_df, slot_map, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df, "doc_id", "shard") == collect_sorted_rows(
        manifest_df, "doc_id", "shard"
    )


def test_slots_are_assigned_evenly_for_empty_input(spark, maps):
    slot_map = maps.balance(make_documents_df(spark, []), 8)
    assert np.bincount(slot_map.owners).tolist() == [512] * 8
    assert build_shard_manifest(make_documents_df(spark, []), slot_map).collect() == []


def test_query_balances_shards_by_byte_size(spark, small_dir):
    assert_valid_manifest(
        queries.document_shards(spark, small_dir), 8, 0.01, position="slot"
    )


def test_heavily_duplicated_rows_are_numbered_across_multiple_tasks(spark):
    docs_df = spark.range(200_100).selectExpr(
        "if(id < 100, id, NULL) AS doc_id", "'again' AS text"
    )
    manifest_df = build_shard_manifest(
        docs_df, SlotMapStore(spark).balance(docs_df, shards=2)
    )
    assignments = (
        manifest_df.selectExpr("shard", "position", "spark_partition_id() AS task")
        .toArrow()
        .to_pandas()
    )
    assert (
        len(assignments) == 200_100
        and assignments.task.value_counts().max() < len(assignments) / 2
    )
    assert all(
        sorted(shard_rows.position) == list(range(len(shard_rows)))
        for _, shard_rows in assignments.groupby("shard")
    )
