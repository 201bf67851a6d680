from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from claimloom.llm import queries
from claimloom.llm.quality import evaluate_quality, compute_text_statistics
from claimloom.llm.robust_distance import RobustDistance
from claimloom.llm.tables import read_table
from tests.llm.corpus import (
    assert_no_python_udfs_or_cartesian,
    make_documents_df,
    generate_text,
    with_edge_case_rows,
)
from tests.support import make_df, sort_rows, collect_sorted_rows


def compute_quality_metrics_brute_force(text):
    content = (text or "").encode()
    words = content.split()
    lines = [line for line in content.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    char_count, symbol_count = len(b"".join(words).decode()), sum(
        map(content.count, b"#*$%&|<>")
    )
    return (
        len(words),
        char_count,
        symbol_count,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_brute_force(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c\na b c\n\n \n \na b c \nA b c",
        "#*$%&|<> @",
        "ab c d a bc d",
        "x\r\nx\nx\r",
    ]
    rows = with_edge_case_rows(
        [*texts, *(generate_text(seed, 60, vocabulary=4) for seed in range(10))]
    )
    stats_df = compute_text_statistics(make_documents_df(spark, rows).repartition(2))
    expected = sort_rows(
        (row[0], *compute_quality_metrics_brute_force(row[1])) for row in rows
    )
    assert collect_sorted_rows(stats_df.drop("lang", "source")) == expected
    assert_no_python_udfs_or_cartesian(stats_df)


def test_estimates_are_robust_to_outlier_masking(spark, without_broadcasts):
    """For the small group, an exhaustive subset search gives the reference minimum covariance determinant (MCD)."""
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.9, 0], [0.9, 1, 0], [0, 0, 4]])
    large_group = np.vstack(
        [
            rng.multivariate_normal([0, 0, 5], covariance, 1600),
            rng.normal([2, -2, 5], 0.3, (400, 3)),
        ]
    )
    small_group = np.vstack([rng.uniform(-1, 1, (12, 3)), rng.normal(9, 1, (4, 3))])
    rows = [
        (name, n, *point)
        for name, points in (("large", large_group), ("small", small_group))
        for n, point in enumerate(points)
    ]
    points_df = make_df(
        spark, "group string, number int, x0 double, x1 double, x2 double", rows
    )
    estimator = RobustDistance([1e-3] * 3)
    model = estimator.fit(points_df)
    distances = np.array(
        [
            row[2]
            for row in collect_sorted_rows(
                estimator.distances(points_df, model), "group", "number", "distance"
            )
        ]
    )

    def mahalanobis(points, center, cov):
        return np.sqrt(
            np.einsum(
                "ni,ij,nj->n", points - center, np.linalg.inv(cov), points - center
            )
        )

    assert mahalanobis(large_group, large_group.mean(axis=0), np.cov(large_group.T))[
        1600:
    ].max() < estimator.cutoff(0.999)
    assert distances[:2000] == pytest.approx(
        mahalanobis(large_group, [0, 0, 5], covariance), rel=0.1, abs=0.1
    )
    mcd_subset = min(
        map(np.array, combinations(small_group, 12)),
        key=lambda subset: np.linalg.det(np.cov(subset.T)),
    )
    ratios = distances[2000:] / mahalanobis(
        small_group, mcd_subset.mean(axis=0), np.cov(mcd_subset.T, bias=True)
    )
    assert ratios == pytest.approx(0.96, abs=0.02)


def test_quality_is_evaluated_per_language_and_source(spark):
    def generate_markup_text(seed):
        return generate_text(seed, 100 + seed).replace(" ", " <b> ", 50 + seed % 9)

    plain_rows = [
        (seed, generate_text(seed, 50 + 3 * seed), "en", "web") for seed in range(60)
    ]
    markup_rows = [
        (seed, generate_markup_text(seed), "en", None) for seed in range(100, 160)
    ]
    # Synthetic low-quality rows: markup in the plain-text group, duplicated enough to form the majority.
    low_quality_rows = [
        (doc_id, generate_markup_text(1), "en", "web") for doc_id in range(200, 300)
    ]
    half_repeated_rows = [
        (300 + i, generate_text(7, 30 - i) + f" {generate_text(8, 15)}" * 2, "de")
        for i in (0, 1)
    ]
    edge_case_rows = [
        (row[0] and 400 + row[0], row[1], None, "odd")
        for row in with_edge_case_rows(["x"])[1:]
    ]
    rows = [
        *plain_rows,
        *markup_rows,
        *low_quality_rows,
        *half_repeated_rows,
        (302, generate_text(9, 49)),
        *edge_case_rows[:-2],
        edge_case_rows[-1],
        plain_rows[0],
    ]
    quality_df = evaluate_quality(make_documents_df(spark, rows))
    results = {
        (row.doc_id, row.base_failed, row.kept, row.distance is None)
        for row in quality_df.collect()
    }
    assert results == {
        *(
            (row[0], False, True, False)
            for row in [*plain_rows, *markup_rows, (300,), (408,), (None,)]
        ),
        *((row[0], False, False, False) for row in low_quality_rows),
        *((doc_id, True, False, True) for doc_id in (301, 302, *range(401, 408))),
    }
    assert quality_df.count() == len(rows)
    assert_no_python_udfs_or_cartesian(quality_df)


def test_distinct_texts_with_equal_statistics_are_not_deduplicated(spark):
    def make_text(seed, length, symbol_count=0):
        return " ".join(
            f"{'#' if pos < symbol_count else 'w'}{seed:03d}{pos:03d}"
            for pos in range(length)
        )

    # Synthetic texts: clean rows share only four sets of statistics, while each low-quality row has a unique set.
    clean_rows = [(seed, make_text(seed, 100 + seed % 4)) for seed in range(400)]
    low_quality_rows = [
        (500 + i, make_text(500 + i, 100 + i % 7, 50 + i)) for i in range(40)
    ]
    quality_df = evaluate_quality(
        make_documents_df(spark, clean_rows + low_quality_rows)
    )
    assert collect_sorted_rows(quality_df, "doc_id", "kept") == [
        (row[0], row in clean_rows) for row in clean_rows + low_quality_rows
    ]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []


def test_quality_filter_agrees_with_unseen_labels(spark, medium_dir):
    quality_df = queries.quality_verdicts(spark, medium_dir).filter("NOT base_failed")
    confusion_matrix = Counter(
        collect_sorted_rows(
            quality_df.join(read_table(spark, medium_dir, "labels"), "doc_id"),
            "quality",
            "kept",
        )
    )
    assert (
        confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 10 * confusion_matrix[0, True]
    )
