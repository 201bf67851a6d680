"""Test join, ranking and interval operators against brute-force results on data with a skewed key."""

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from claimloom.operators.combine import join_child_tables
from claimloom.operators.intervals import join_covering_spans, sessionize_spans
from claimloom.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup
from claimloom.operators.products import skew_aware_join
from claimloom.operators.projection import project_onto_principal_components
from claimloom.operators.ranking import add_position_within_group, rank_by_count
from claimloom.operators.stacking import stack_codes
from claimloom.session import changed_settings
from tests.support import (
    parse_date,
    make_df,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
)


def test_stack_codes_returns_one_row_per_non_null_code(spark):
    claims = [(1, "a", "a", ""), (2, None, "b", None)]
    wide_df = make_df(spark, "claim int, d1 string, d2 string, p string", claims)
    stacked_df = stack_codes(wide_df, {"diag": ["d1", "d2"], "proc": ["p"]})
    assert collect_sorted_rows(stacked_df, "claim", "code_type", "code") == [
        (1, "diag", "a"),
        (1, "diag", "a"),
        (1, "proc", ""),
        (2, "diag", "b"),
    ]


def test_join_child_tables_matches_left_joins(spark):
    parent_df = make_df(
        spark, "id int, p string", [(1, "a"), (1, "a"), (2, "b"), (3, "c")]
    )
    child_x_df = make_df(
        spark,
        "id int, x string",
        [(1, "x"), (1, "x"), (2, None), (9, "x"), (None, "x")],
    )
    child_y_df = make_df(spark, "id int, y string", [(1, "y"), (1, "z"), (3, "y")])
    expected_df = parent_df.join(child_x_df, "id", "left").join(
        child_y_df, "id", "left"
    )
    assert collect_sorted_rows(
        join_child_tables(parent_df, "id", child_x_df, child_y_df)
    ) == collect_sorted_rows(expected_df)


def test_lookup_is_broadcast_only_within_size_limit(spark, without_broadcasts):
    lookup = Lookup.of(
        spark.range(10).selectExpr("id", "array(struct(repeat('x', 1000))) AS load")
    )
    assert 10_000 < lookup.size_bytes < 12_000
    for limit, is_broadcast in ((12_000, True), (10_000, False)):
        with changed_settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
            plan = get_physical_plan(lookup.join(spark.range(99), "id"))
            assert ("SortMergeJoin" not in plan) == is_broadcast


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, without_broadcasts, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 2 WHEN 1 THEN 3 WHEN 2 THEN NULL ELSE id % 50 END AS key"
    df = spark.range(6000, numPartitions=8).selectExpr(key_expr, "id")
    lookup_df = spark.range(0, 50, 2).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS value"
    )
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert collect_sorted_rows(
            Lookup.of(lookup_df).join(df, "key", how)
        ) == collect_sorted_rows(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("how", ["inner", "left_anti"])
def test_shuffle_lookup_join_preserves_arbitrary_column_names(spark, how):
    column_names = [
        "_salt",
        "__salt",
        "_SALTS",
        "_key_hash",
        "_word",
        "_bits",
        "a.b",
        "c`d",
    ]
    df = spark.range(3000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", *["id"] * len(column_names)
    )
    df = df.toDF("key", *column_names)
    lookup_df = spark.range(0, 3000, 10).toDF("key")
    with changed_settings(spark, {BROADCAST_LIMIT_SETTING: "2000"}):
        joined_df = Lookup.of(lookup_df).join(df, "key", how)
        assert joined_df.columns == df.columns
        assert (
            sorted(joined_df.collect())
            == sorted(df.join(lookup_df, "key", how).collect())
            != []
        )


@pytest.mark.parametrize(
    ("limit", "most_rows"), [(10**6, 2000), (16_000, 2500), (1000, 40_000)]
)
def test_prefilter_keeps_all_matches_and_prunes_within_memory_limit(
    spark, limit, most_rows
):
    df = spark.range(40_000).selectExpr("string(id) AS key")
    lookup = Lookup.of(df.filter("int(key) % 20 = 0"))
    with changed_settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
        assert 0.8 * most_rows <= lookup.prefilter(df, ["key"]).count() <= most_rows
        assert collect_sorted_rows(lookup.join(df, "key")) == collect_sorted_rows(
            lookup.table
        )


def test_salting_spreads_duplicate_rows_across_partitions(spark, without_broadcasts):
    df = spark.range(300_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key"
    )
    fixed_partition_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with changed_settings(spark, fixed_partition_conf):
        joined_df = Lookup.of(spark.range(5000).toDF("key")).join(df, "key")
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 30_000


def test_group_positions_are_consecutive_across_range_partitions(spark):
    rows = [("big" if n % 5 else f"g{n % 3}", (n * 7919) % 1009) for n in range(1009)]
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = add_position_within_group(
            make_df(spark, "name string, value int", rows), ["name"], ["value"]
        )
    group_counts = Counter()
    for name, _, position in collect_sorted_rows(
        numbered_df, "name", "value", "position"
    ):
        assert position == group_counts[name]
        group_counts[name] += 1
    assert group_counts.total() == len(rows)


def test_tied_counts_get_same_rank(spark):
    df = make_df(spark, "n long", [(5,), (5,), (3,), (1,)])
    ranks = collect_sorted_rows(
        rank_by_count(df, "n"), "n", "rows_above", "sum_above", "sum_all"
    )
    assert ranks == [(1, 3, 13, 14), (3, 2, 10, 14), (5, 0, 0, 14), (5, 0, 0, 14)]


def test_nested_spans_do_not_end_session_early(spark):
    day_ranges = [(1, 20), (2, 3), (10, 11), (21, 21), (23, 24)]
    spans_df = make_df(
        spark,
        "k int, a date, b date",
        [(0, *(dt.date(2017, 1, n) for n in span)) for span in day_ranges],
    )
    assert [
        session_id
        for _, session_id in collect_sorted_rows(
            sessionize_spans(spans_df, ["k"], "a", "b", 1), "a", "run"
        )
    ] == [1, 1, 1, 1, 2]


def test_join_covering_spans_matches_range_join(spark):
    rng = random.Random(1)
    base_date = parse_date("1969-10-01")
    start_dates = [base_date + dt.timedelta(rng.randrange(200)) for _ in range(20)]
    spans = [
        (rng.randrange(2), start, start + dt.timedelta(rng.randrange(90)))
        for start in start_dates
    ]
    events = [(n % 3, base_date + dt.timedelta(n)) for n in range(300)] + [
        (0, None),
        (None, base_date),
    ]
    input_dfs = make_df(spark, "k int, d date", events), make_df(
        spark, "k int, a date, b date", spans
    )
    joined_df = join_covering_spans(*input_dfs, ["k"], "d", "a", "b")
    expected = [
        (key, date, start, end)
        for key, date in events
        for span_key, start, end in spans
        if key == span_key and date and start <= date <= end
    ]
    assert collect_sorted_rows(joined_df, "k", "d", "a", "b") == sort_rows(expected)


def test_skew_aware_join_returns_all_pairs_spread_across_partitions(spark):
    left_df, right_df = (
        spark.range(600).selectExpr("if(id < 500, 0, id) AS key", f"id AS {side}")
        for side in "lr"
    )
    joined_df = skew_aware_join(left_df, right_df, "key", rows_per_task=10).withColumn(
        "task", spark_partition_id()
    )
    partition_sizes = [
        count
        for _, count in collect_sorted_rows(
            joined_df.distinct().groupBy("task").count()
        )
    ]
    assert (
        sum(partition_sizes) == 500 * 500 + 100 == joined_df.count()
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


def test_principal_components_match_dense_svd(spark):
    rng = np.random.default_rng(0)
    matrix = rng.random((40, 6)) * (rng.random((40, 6)) < 0.7) + np.eye(40, 6)
    rows = [
        (n, [{"place": i, "value": v} for i, v in enumerate(row) if v])
        for n, row in enumerate(matrix)
    ]
    sparse_df = make_df(
        spark, "n long, entries array<struct<place:int,value:double>>", rows
    ).repartition(3)
    actual = np.array(
        [
            vector
            for _, vector in collect_sorted_rows(
                project_onto_principal_components(sparse_df, 6, 3)
            )
        ]
    )

    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    left_vectors, singular_values, _ = np.linalg.svd(
        normalized - normalized.mean(axis=0), full_matrices=False
    )
    expected = left_vectors[:, :3] * np.sqrt(singular_values[:3])
    expected /= np.linalg.norm(expected, axis=1, keepdims=True)
    assert np.allclose(actual @ actual.T, expected @ expected.T)
