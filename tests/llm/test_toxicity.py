import numpy as np
import pytest

from claimloom.llm import queries
from claimloom.llm.convnet import (
    ConvNet,
    TrainingSet,
    TrainingConfig,
    predict_out_of_fold,
)
from claimloom.llm.tables import read_table
from claimloom.llm.toxicity import (
    ToxicityClassifier,
    calibrate_thresholds,
    classify_toxicity,
)
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import make_df, collect_sorted_rows

# Synthetic texts. Every fourth one contains fictional insults.
TEXTS = [
    generate_text(n, 40, vocabulary=200)
    + (" You ZORK, you utter grue!" if n % 4 == 0 else "")
    for n in range(160)
]


def labels(spark, rows):
    return with_conflicting_columns(make_df(spark, "doc_id long, toxic int", rows))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    texts = [rng.permutation(30)[:12] for _ in range(6)]
    y_true = np.array([0, 1] * 3)
    net = ConvNet.fit(TrainingSet(texts, y_true, np.ones(6)), TrainingConfig(steps=3))
    net.embeddings, net.kernels = rng.normal(
        size=net.embeddings.shape
    ), net.kernels.astype(float)
    net.weights /= 10
    embedding_indices = net.buckets.get_indexer(np.concatenate(texts))
    offsets = np.arange(0, 73, 12)

    def compute_loss():
        probabilities = net.predict(np.concatenate(texts), offsets)
        return -np.log(np.where(y_true, probabilities, 1 - probabilities)).sum()

    dense_grads, sparse_indices, sparse_grads = net.gradients(
        embedding_indices, offsets, y_true, np.ones(6)
    )
    embedding_grads = np.zeros(net.embeddings.shape)
    np.add.at(embedding_grads, sparse_indices, sparse_grads)
    for parameter, gradient in zip(
        [*net.dense(), net.embeddings[:-1]], [*dense_grads, embedding_grads[:-1]]
    ):
        step = 1e-7 * rng.normal(size=parameter.shape) * (parameter != 0)
        loss_before = compute_loss()
        parameter += step
        assert compute_loss() - loss_before == pytest.approx(
            (step * gradient).sum(), rel=1e-3
        )


def test_wide_filters_learn_word_order():
    rng = np.random.default_rng(0)
    y_true = np.arange(400) % 2
    texts = [
        np.insert(rng.integers(10, 60, 10), 5, [1, 2] if label else [2, 1])
        for label in y_true
    ]
    net = ConvNet.fit(TrainingSet(texts[:300], y_true[:300], np.ones(300)))
    y_pred = net.predict(np.concatenate(texts[300:]), np.arange(0, 1201, 12)) >= 0.5
    assert (y_pred == y_true[300:]).mean() > 0.95


def test_out_of_fold_predictions_have_no_label_leakage():
    rng = np.random.default_rng(0)
    y_true = np.arange(300) % 2
    training_set = TrainingSet(
        [rng.integers(0, 2000, 20) for _ in y_true], y_true, np.ones(300)
    )
    in_sample_scores = ConvNet.fit(training_set).predict(
        np.concatenate(training_set.texts), np.arange(0, 6001, 20)
    )
    assert (
        ((predict_out_of_fold(training_set, folds=3) >= 0.5) == y_true).mean()
        < 0.6
        < ((in_sample_scores >= 0.5) == y_true).mean()
    )


def test_classifies_unlabeled_and_edge_case_rows(spark):
    rows = with_edge_case_rows(
        [*TEXTS, f"{generate_text(-5, 20_000, vocabulary=200)} {TEXTS[0]}"]
    )
    label_rows = [(n, int(n % 4 == 0)) for n in range(120)] + [
        (0, 1),
        (None, 1),
        (121, None),
        (999, 1),
    ]
    predictions = classify_toxicity(
        make_documents_df(spark, rows), labels(spark, label_rows)
    ).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert sorted(row.doc_id for row in predictions if row.rejected) == [
        0,
        *range(0, 161, 4),
    ]
    scores = {row.doc_id: row.score for row in predictions}
    assert scores[161] == scores[162]


def test_training_sample_respects_row_and_byte_limits(spark):
    docs_df = make_documents_df(spark, [f"w{n} w{n + 1}" for n in range(400)])
    labels_df = labels(spark, [(n, n % 2) for n in range(400)])
    config = TrainingConfig(steps=1)
    assert (
        len(
            ToxicityClassifier.learn(
                docs_df, labels_df, sample_rows=40, training=config
            ).net.buckets
        )
        < 40
    )
    assert (
        len(
            ToxicityClassifier.learn(
                docs_df, labels_df, sample_bytes=300, training=config
            ).net.buckets
        )
        < 40
    )


def test_calibrates_thresholds_per_language(spark):
    scores_by_lang = {
        "low": (0.105, 0.305),
        "high": (0.705, 0.905),
        "fine": (0.105, 0.905),
        None: (0.1, 0.2),
    }
    rows = [
        (lang, scores[toxic], toxic)
        for lang, scores in scores_by_lang.items()
        for toxic in (0, 1)
        for _ in range(9)
    ]
    rows.append(("rare", 0.01, 1))
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    df = make_df(
        spark, "doc_id long, lang string, score double, toxic int", rows_with_ids
    )
    thresholds_df = calibrate_thresholds(df.drop("toxic"), df.select("doc_id", "toxic"))
    assert dict(collect_sorted_rows(thresholds_df)) == {
        "low": 0.3,
        "high": 0.71,
        "fine": 0.5,
        "rare": 0.5,
    }


def test_empty_tables(spark):
    assert (
        classify_toxicity(
            make_documents_df(spark, []), labels(spark, [(1, 1)])
        ).collect()
        == []
    )
    assert (
        collect_sorted_rows(
            classify_toxicity(make_documents_df(spark, TEXTS[:2]), labels(spark, [])),
            "rejected",
        )
        == [(False,)] * 2
    )


def test_held_out_precision_and_recall(spark, large_dir):
    held_out_df = queries.toxicity_scores(spark, large_dir).filter("held_out")
    pairs = collect_sorted_rows(
        held_out_df.join(read_table(spark, large_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    true_pos, false_neg, false_pos = (
        pairs.count(pair) for pair in ((1, 1), (1, 0), (0, 1))
    )
    assert true_pos > 0.85 * (true_pos + false_neg) and true_pos > 0.9 * (
        true_pos + false_pos
    )
