"""Test models against reference solutions, held-out data and their saved parameters."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from claimloom.definitions import load_sql_definition
from claimloom.models import (
    crosswalk,
    early_detection,
    embeddings,
    propensity,
    segments,
)
from claimloom.plans.population import Population
from claimloom.sources.warehouse import Warehouse
from tests.support import (
    parse_date,
    make_df,
    listed,
    make_source_a_claim,
    collect_sorted_rows,
    fetch_sql_rows,
    write_tables,
)


def sigmoid(logit):
    return 1 / (1 + np.exp(-logit))


@pytest.mark.parametrize(
    ("treated", "conditions", "expected"),
    [
        ([True, True], [["a"], []], [(1.0, 1.0)] * 2),
        ([False, False], [["a"], []], [(0.0, 1.0)] * 2),
        ([True, False, False, False], [[]] * 4, [(0.25, 4 / 3)] * 3 + [(0.25, 4.0)]),
        ([True, False, False, False], [["a"]] * 4, [(0.25, 4 / 3)] * 3 + [(0.25, 4.0)]),
    ],
)
def test_propensity_weights_with_constant_labels_or_features(
    spark, store, treated, conditions, expected
):
    rows = [(str(n), *row) for n, row in enumerate(zip(treated, conditions))]
    patients_df = make_df(
        spark, "patient_id string, treated boolean, conditions array<string>", rows
    )
    weighted_df = propensity.compute_propensity_weights(patients_df, store)
    assert np.allclose(
        collect_sorted_rows(weighted_df, "propensity", "weight"), expected
    )


def test_covariate_balance_before_and_after_weighting(spark):
    rows = [(True, ["a", "all"], 4 / 3)] * 3 + [(True, ["all"], 4.0)]
    rows += [(False, ["a", "all"], 4.0)] + [(False, ["all"], 4 / 3)] * 3
    weighted_df = make_df(
        spark, "treated boolean, conditions array<string>, weight double", rows
    )
    imbalanced_covariate, constant_covariate = collect_sorted_rows(
        propensity.compute_covariate_balance(weighted_df)
    )
    assert imbalanced_covariate[1:] == pytest.approx(
        (0.75, 0.25, 0.5, 0.5, 0.5 / (3 / 16) ** 0.5, 0)
    )
    assert constant_covariate[-2:] == (None, None)


def test_fitted_weights_improve_covariate_balance(spark, medium_dir):
    balance_df = propensity.propensity_balance(spark, medium_dir)
    before, after = np.abs(
        collect_sorted_rows(balance_df, "difference", "weighted_difference")
    ).mean(axis=0)
    assert after < before / 2


def test_detection_features_exclude_claims_on_or_after_cutoff(spark, tmp_path):
    claims = [
        make_source_a_claim("soon", "2016-06-30", "K1"),
        make_source_a_claim("soon", "2016-07-01", "U1", diagnosis_code_2="K2"),
        make_source_a_claim("later", "2015-07-02", "K1"),
        make_source_a_claim("later", "2017-07-01", "U1"),
        make_source_a_claim("inactive", "2015-07-01", "K1"),
        make_source_a_claim("known", "2014-01-01", "U1"),
        make_source_a_claim("known", "2016-06-01", "K1"),
    ]
    data_dir = write_tables(
        tmp_path, claim_record=claims, diag_code_list=[listed("U1")]
    )
    examples_df = early_detection.build_detection_examples(
        Population.from_folder(spark, data_dir), parse_date("2016-07-01")
    )
    assert collect_sorted_rows(examples_df) == [
        ("later", 0, ["diag:K1"]),
        ("soon", 1, ["diag:K1"]),
    ]


def test_detection_is_accurate_on_held_out_patients(spark, large_dir, store):
    predictions = (
        early_detection.early_detection_model(spark, large_dir, store.root)
        .toArrow()
        .to_pandas()
    )
    positives = predictions.label.sum()
    negatives = (1 - predictions.label).sum()
    rank_sum = predictions.risk.rank()[predictions.label == 1].sum()
    auc = (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)
    assert auc > 0.7 and predictions.risk.mean() == pytest.approx(
        predictions.label.mean(), rel=0.1
    )
    assert store.read(early_detection.METRICS_TABLE).first().roc_area == pytest.approx(
        auc, abs=0.005
    )
    fold_sizes = predictions.fold.value_counts()
    assert (
        sorted(fold_sizes.index) == [0, 1, 2, 3, 4]
        and fold_sizes.max() - fold_sizes.min() <= 1
    )


def test_saved_coefficients_reproduce_risks_and_folds_have_no_label_leakage(
    spark, store
):
    examples_df = spark.range(300).selectExpr(
        "string(id) AS patient_id",
        "int(id % 3 = 0) AS label",
        "array('diag:' || id % 6) AS names",
    )
    predictions_df = early_detection.cross_validate(examples_df, store, folds=2)
    coefficients_df = store.read(early_detection.MODELS_TABLE)
    coefficients = {
        (fold, code): value
        for fold, code, value in collect_sorted_rows(
            coefficients_df, "fold", "code", "coefficient"
        )
    }
    for patient, _, fold, risk in collect_sorted_rows(predictions_df):
        logit = coefficients[fold, None] + coefficients.get(
            (fold, str(int(patient) % 6)), 0
        )
        assert risk == pytest.approx(sigmoid(logit))

    original_risks = dict(
        collect_sorted_rows(predictions_df.where("fold = 0"), "patient_id", "risk")
    )
    flipped_labels_df = predictions_df.selectExpr(
        "patient_id", "if(fold = 0, 1 - label, label) AS label"
    )
    refit_predictions_df = early_detection.cross_validate(
        flipped_labels_df.join(examples_df.drop("label"), "patient_id"), store, 2
    )
    assert dict(
        collect_sorted_rows(
            refit_predictions_df.where("fold = 0"), "patient_id", "risk"
        )
    ) == pytest.approx(original_risks)


@pytest.mark.parametrize("tables", ["messy_dir", "medium_dir"])
def test_segmentation_converges_to_compact_clusters(spark, request, store, tables):
    data_dir = request.getfixturevalue(tables)
    conditions_sql = "SELECT set_name FROM code_sets WHERE set_role = 'condition'"
    cohorts_sql = f"FROM ({load_sql_definition('code_set_cohorts')}) WHERE set_name IN ({conditions_sql})"
    condition_days = (
        pd.DataFrame(fetch_sql_rows(data_dir, cohorts_sql))
        .pivot(index=1, columns=0, values=4)
        .fillna(0)
    )
    features = (
        condition_days.div(condition_days.sum(axis=1), axis=0).dropna().sort_index()
    )

    patient_ids, assignments, distances = zip(
        *collect_sorted_rows(segments.patient_segments(spark, data_dir, store.root))
    )
    assert list(patient_ids) == list(features.index) and set(assignments) == set(
        range(8)
    )
    centroids = features.groupby(np.array(assignments)).mean()
    centroid_distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert np.allclose(
        distances, centroid_distances[np.arange(len(patient_ids)), assignments]
    )
    assert np.mean(centroid_distances.argmin(axis=1) == assignments) >= 0.98
    assert (
        np.square(distances).sum()
        < 0.65 * np.square(features - features.mean()).to_numpy().sum()
    )
    for segment, size, centroid in collect_sorted_rows(
        store.read(segments.SEGMENTS_TABLE)
    ):
        assert size == assignments.count(segment) and dict(centroid) == pytest.approx(
            dict(centroids.loc[segment])
        )


@pytest.mark.parametrize("different", [1, 3, 8])
def test_rare_condition_mixes_get_separate_segments_in_skewed_data(
    spark, store, different
):
    share_expr = f"if(id < {different}, id / 1000, 0)"
    features_df = spark.range(3000).selectExpr(
        "id AS patient_id", f"map('a', {share_expr}, 'b', 1 - {share_expr}) AS mix"
    )
    assignments_df = segments.segment_patients(features_df, store)
    [(segment_count, max_distance)] = collect_sorted_rows(
        assignments_df.select(count_distinct("segment"), F.max("distance"))
    )
    assert segment_count == different and max_distance < 1e-9


def test_cooccurrences_are_counted_across_year_boundaries(spark):
    offsets = np.cumsum(
        np.random.default_rng(0).choice([1, 1, 1, 1, 9, 9, 90, 400], 300)
    ).tolist()
    words = [offset % 23 for offset in offsets]
    events_df = make_df(spark, "offset int, word long", list(zip(offsets, words)))
    dated_df = events_df.selectExpr(
        "1 AS patient", "date_add(DATE '2000-01-01', offset) AS claim_date", "word"
    )
    pair_counts = Counter(
        tuple(sorted(pair)) for lag in range(1, 6) for pair in zip(words, words[lag:])
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if pair[0] != pair[1]
    )
    assert collect_sorted_rows(embeddings.count_cooccurrences(dated_df)) == expected


def test_rare_and_isolated_codes_get_embeddings(spark):
    common_df = spark.range(30_000).selectExpr("string(id DIV 6)", "string(id % 1500)")
    rare_df = make_df(
        spark,
        "patient_id string, code string",
        [("p", "rare"), ("p", "rarer"), ("q", "lone")],
    )
    codes_df = rare_df.union(common_df).selectExpr(
        "*", "'diag' AS code_type", "DATE '2016-01-01' AS claim_date"
    )
    vectors = dict(
        collect_sorted_rows(embeddings.learn_vectors(codes_df), "code", "vector")
    )
    assert len(vectors) == 1503 and np.allclose(
        np.linalg.norm(list(vectors.values()), axis=1), 1
    )


def test_crosswalk_preserves_held_out_code_set_membership(spark, large_dir, store):
    mappings = collect_sorted_rows(
        crosswalk.code_system_crosswalk(spark, large_dir, store.root)
    )
    sets_by_code = defaultdict(set)
    for set_name, _, code in collect_sorted_rows(
        Population.from_folder(spark, large_dir).code_sets("condition")
    ):
        sets_by_code[code].add(set_name)
    set_matches = [
        sets_by_code[old] == sets_by_code.get(new)
        for old, new, patient_count, *_ in mappings
        if patient_count >= 20 and old in sets_by_code
    ]
    assert len(set_matches) >= 50 and np.mean(set_matches) >= 0.8
    assert all(
        (new is None) == (patient_count == 0) == (shared_count == 0)
        for _, new, patient_count, shared_count, _ in mappings
    )
    mapped_codes = {
        code
        for (code,) in collect_sorted_rows(
            store.read(crosswalk.MAPPED_LIST_TABLE), "diag_code"
        )
    }
    assert (
        mapped_codes
        == {new for _, new, *_, is_listed in mappings if is_listed and new}
        != set()
    )


def test_crosswalk_prefers_specific_code_over_common_code(spark):
    before = parse_date("2015-09-30")
    after = parse_date("2015-10-01")
    rows = [
        (patient, date, code)
        for patient in "abcd"
        for date, code in ((before, "9"), (after, "Z"))
    ]
    rows += [
        (patient, date, code)
        for patient in "aab"
        for date, code in ((before, "1"), (after, "A"))
    ]
    rows += [
        ("e", before, "2"),
        ("e", before, "B"),
        ("e", after, "3"),
        ("e", None, "C"),
    ]
    mappings = collect_sorted_rows(
        crosswalk.learn_crosswalk(
            make_df(spark, "patient_id string, claim_date date, code string", rows)
        )
    )
    assert mappings == [("1", "A", 2, 2), ("2", None, 0, 0), ("9", "Z", 4, 4)]


def test_suggestions_recover_held_out_codes(spark, large_dir, store):
    embeddings_df = embeddings.code_embeddings(spark, large_dir, store.root)
    norms = np.linalg.norm(
        [vector for (vector,) in collect_sorted_rows(embeddings_df, "vector")], axis=1
    )
    assert np.allclose(norms, 1)
    assert collect_sorted_rows(embeddings_df.select("code_type").distinct()) == [
        ("diag",),
        ("drug",),
        ("proc",),
    ]
    common_codes = collect_sorted_rows(
        embeddings_df.where("is_listed AND occurrences >= 50"), "code"
    )
    held_out_codes = [code for (code,) in common_codes[::5]]
    masked_df = embeddings_df.select(
        "code_type", "code", "occurrences", "vector", "is_listed"
    ).withColumn("is_listed", col("is_listed") & ~col("code").isin(held_out_codes))
    suggestions_df = embeddings.suggest_codes(masked_df).where(
        "suggestion_rank IS NOT NULL"
    )
    recovered_codes = {
        code for (code,) in collect_sorted_rows(suggestions_df, "code")
    } & set(held_out_codes)
    assert len(held_out_codes) >= 5 and len(recovered_codes) >= 0.8 * len(
        held_out_codes
    )
