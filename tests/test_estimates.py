"""Tests that compare estimates against exact counts."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from claimloom.definitions import load_sql_definition
from claimloom.estimates import sizing
from claimloom.estimates.completion import claim_completion_forecast
from claimloom.estimates.monitoring import (
    approx_claim_lag_quantiles,
    find_heavy_hitters,
)
from claimloom.patterns.itemsets import find_frequent_code_sets
from tests.support import (
    parse_date,
    parse_datetime,
    make_source_a_claim,
    collect_sorted_rows,
    fetch_sql_rows,
    write_tables,
)


@pytest.fixture(params=["messy_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_estimates_patients_per_code_and_union_from_saved_sketches(
    spark, data_dir, store
):
    patients = defaultdict(set)
    for patient, _, date, _, _, *code in fetch_sql_rows(
        data_dir, load_sql_definition("population_claim_codes")
    ):
        if date:
            patients[(*code, date.year)].add(patient)
            patients[(*code, None)].add(patient)
    result_df = sizing.approx_patients_per_code(spark, data_dir, store.root)
    estimates = {row[:3]: row[3] for row in collect_sorted_rows(result_df)}
    exact_counts = {key: len(patient_ids) for key, patient_ids in patients.items()}
    assert (
        estimates == pytest.approx(exact_counts, rel=0.05, abs=2)
        and min(estimates.values()) >= 1
    )

    [(total_estimate,)] = collect_sorted_rows(
        sizing.estimate_patients(store.read(sizing.SKETCH_TABLE))
    )
    assert total_estimate == pytest.approx(
        len(set().union(*patients.values())), rel=0.05
    )


def test_estimates_overlap_for_all_code_set_pairs(spark, data_dir):
    members = defaultdict(set)
    for name, patient, *_ in fetch_sql_rows(
        data_dir, load_sql_definition("code_set_cohorts")
    ):
        members[name].add(patient)
    estimates = collect_sorted_rows(sizing.approx_code_set_overlap(spark, data_dir))
    assert [row[:2] for row in estimates] == list(combinations(sorted(members), 2))
    for a, b, approx_union, approx_intersection in estimates:
        exact_union = len(members[a] | members[b])
        assert (
            approx_union == pytest.approx(exact_union, rel=0.05, abs=2)
            and 0 <= approx_intersection <= approx_union
        )
        assert approx_intersection == pytest.approx(
            len(members[a] & members[b]), abs=max(2, 0.1 * exact_union)
        )


def test_overlaps_stay_accurate_for_sets_far_larger_than_their_sketches(spark):
    set_name_expr = "explode(array(if(id < 600000, 'a', 'c'), if(id >= 400000, 'b', 'a'))) AS set_name"
    events_df = spark.range(1_000_000).selectExpr(
        "string(id) AS patient_id", set_name_expr
    )
    estimates = np.array(
        [
            row[2:]
            for row in collect_sorted_rows(sizing.estimate_set_overlaps(events_df))
        ]
    )
    assert np.allclose(estimates, [[1e6, 2e5], [1e6, 0], [6e5, 4e5]], atol=30_000)


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    lags_by_month = defaultdict(list)
    dates_sql = "SELECT coalesce(statement_from, admission_date, statement_to), received_at FROM claim_record"
    for date, received_at in fetch_sql_rows(data_dir, dates_sql):
        if date:
            lags_by_month[date.year * 100 + date.month].append(
                (received_at.date() - date).days
            )
    estimates = collect_sorted_rows(approx_claim_lag_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(
        (month, len(lags)) for month, lags in lags_by_month.items()
    )
    for month, _, *quantiles in estimates:
        lags = np.array(lags_by_month[month])
        for probability, lag in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                lag in lags
                and np.mean(lags < lag) - 0.002
                <= probability
                <= np.mean(lags <= lag) + 0.002
            )


def test_forecast_accounts_for_late_arriving_claims(spark, large_dir):
    forecast_df = claim_completion_forecast(
        spark, large_dir, parse_date("2016-10-01")
    ).filter("month >= 201607")
    received, projected = np.sum(
        collect_sorted_rows(forecast_df, "received_rows", "projected_rows"), axis=0
    )
    service_date_expr = "coalesce(statement_from, admission_date, statement_to)"
    [(final_count,)] = fetch_sql_rows(
        large_dir,
        f"SELECT count_if({service_date_expr} BETWEEN '2016-07-01' AND '2016-09-30') FROM claim_record",
    )
    assert received < 0.85 * final_count and projected == pytest.approx(
        final_count, rel=0.03
    )


def test_forecast_includes_latest_load_and_excludes_placeholder_dates_from_fit(
    spark, tmp_path
):
    load_months = {
        "1900-01": [1, 3, 3, 3],
        "2020-01": [1, 1, 2, 2, 3],
        "2020-02": [2, 3],
        "2020-03": [3, 3],
    }
    claims = [
        make_source_a_claim(
            "p", f"{month}-01", received_at=parse_datetime(f"2020-0{load_month}-20")
        )
        for month in load_months
        for load_month in load_months[month]
    ]
    assert collect_sorted_rows(
        claim_completion_forecast(spark, write_tables(tmp_path, claim_record=claims))
    ) == [
        (190001, 4, 1.0, 4.0),
        (202001, 5, 1.0, 5.0),
        (202002, 2, 0.8, 2.5),
        (202003, 2, 0.4, 5.0),
    ]


def test_finds_heavy_hitter_at_exact_threshold_among_rare_keys(spark):
    key_expr = (
        "CASE WHEN id % 200 = 0 THEN '' WHEN id % 3 = 0 THEN NULL ELSE string(id) END"
    )
    assert collect_sorted_rows(
        find_heavy_hitters(spark.range(100_000), {"k": expr(key_expr)})
    ) == [("k", "", 500)]


def test_itemset_size_is_capped_for_identical_long_histories(spark):
    codes_df = spark.range(400).selectExpr(
        "string(id % 10) AS patient_id", "string(id DIV 10) AS code"
    )
    itemset_counts_df = (
        find_frequent_code_sets(codes_df).groupBy("set_size", "patient_count").count()
    )
    assert collect_sorted_rows(itemset_counts_df) == [
        (2, 10, 780),
        (3, 10, 9880),
        (4, 10, 91390),
    ]
