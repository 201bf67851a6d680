"""Score documents for toxicity with a convolutional classifier and apply per-language thresholds."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    floor,
    lit,
    octet_length,
    sequence,
    struct,
    transform,
    xxhash64,
)

from claimloom.llm.arrays import (
    Columns,
    flatten_lists,
    get_list_offsets,
    build_list_array,
)
from claimloom.llm.blocks import Block, BlockedTable
from claimloom.llm.convnet import (
    ConvNet,
    TrainingSet,
    TrainingConfig,
    predict_out_of_fold,
)
from claimloom.llm.words import STRIP_PUNCTUATION_TABLE, TokenizedTexts
from claimloom.operators.lookup import Lookup
from claimloom.scratch import materialize, materialize_with_metrics, drop_materialized

BUCKET_BITS = 28
DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100
CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class ToxicityClassifier:
    """Word-level toxicity classifier. Words are runs of letters, digits and non-ASCII, with A-Z lowercased.

    ``out_of_fold`` holds the text_hash of each training text and its unseen_score, the prediction of
    a network trained without that text.
    """

    net: ConvNet
    out_of_fold: pa.Table

    @classmethod
    def learn(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        sample_rows: int = 8_000,
        sample_bytes: int = 32 * 1024 * 1024,
        training: TrainingConfig = TrainingConfig(),
    ) -> ToxicityClassifier:
        """Train on a bounded sample of the ``documents`` (doc_id, text) that have ``labels`` (doc_id, toxic).

        Whole texts are sampled by hash, up to ``sample_rows`` texts and ``sample_bytes`` bytes, with half
        of each budget per class. This also bounds the model size. Duplicate texts and rows count once, as
        toxic if any duplicate is. Null ids and labels are ignored. If there are no labels, no text is
        predicted to be toxic.
        """
        sample_keys = _draw_sample(
            documents, labels, sample_rows // 2, sample_bytes // 2
        )
        texts = documents.select("doc_id", "text", xxhash64("text").alias("text_hash"))
        sampled_texts = texts.join(
            broadcast(sample_keys), ["doc_id", "text_hash"]
        ).dropDuplicates(["text_hash"])

        def encode_block(block: Block) -> Columns:
            passthrough = {
                name: block.rows[name] for name in ("text_hash", "toxic", "stands_for")
            }
            return {
                **passthrough,
                "buckets": build_list_array(*hash_words_to_buckets(block.texts())),
            }

        schema = "text_hash long, toxic int, stands_for double, buckets array<int>"
        encoded = (
            BlockedTable.of(sampled_texts)
            .map(encode_block, schema)
            .toArrow()
            .sort_by("text_hash")
        )
        buckets = np.split(
            flatten_lists(encoded["buckets"]), get_list_offsets(encoded["buckets"])[1:]
        )[:-1]
        training_set = TrainingSet(
            buckets, encoded["toxic"].to_numpy(), encoded["stands_for"].to_numpy()
        )
        oof_scores = predict_out_of_fold(training_set, CALIBRATION_FOLDS, training)
        out_of_fold = pa.table(
            {
                "text_hash": np.array(encoded["text_hash"], np.int64),
                "unseen_score": oof_scores,
            }
        )
        return cls(ConvNet.fit(training_set, training), out_of_fold)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return doc_id, lang, text_hash and score, the probability that the text is toxic.

        Produces one row per row of ``documents`` (doc_id, lang, text; other columns are ignored). The id
        and language are passed through, even if null. Texts are never truncated, identical texts get
        identical scores, and null is scored as an empty text.
        """
        broadcast_net = documents.sparkSession.sparkContext.broadcast(self.net)

        def score_block(block: Block) -> Columns:
            passthrough = {
                name: block.rows[name] for name in ("doc_id", "lang", "text_hash")
            }
            return {
                **passthrough,
                "score": broadcast_net.value.predict(
                    *hash_words_to_buckets(block.texts())
                ),
            }

        texts = documents.select(
            "doc_id", "lang", "text", xxhash64("text").alias("text_hash")
        )
        return BlockedTable.of(texts).map(
            score_block, "doc_id long, lang string, text_hash long, score double"
        )

    def as_if_unseen(self, scores: DataFrame) -> DataFrame:
        """Replace the ``scores`` of training texts with their out-of-fold scores to avoid label leakage."""
        oof_scores = broadcast(scores.sparkSession.createDataFrame(self.out_of_fold))
        return scores.join(oof_scores, "text_hash", "left").withColumn(
            "score", coalesce("unseen_score", "score")
        )


def classify_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on ``labels``, score all ``documents``, and apply each language's threshold.

    Returns doc_id, lang, score, threshold and rejected (score >= threshold) for each row. Thresholds are
    calibrated on out-of-sample scores only. A null language, or one without labels, uses a threshold
    of 0.5. See ``ToxicityClassifier`` for how nulls and duplicates are handled.
    """
    classifier = ToxicityClassifier.learn(documents, labels)
    scores = materialize(classifier.score(documents))
    return (
        Lookup.of(calibrate_thresholds(classifier.as_if_unseen(scores), labels))
        .join(scores, "lang", "left")
        .select(
            "doc_id",
            "lang",
            "score",
            coalesce("threshold", lit(DEFAULT_THRESHOLD)).alias("threshold"),
        )
        .withColumn("rejected", col("score") >= col("threshold"))
    )


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, penalty: float = 4.0
) -> DataFrame:
    """Return each lang with the threshold, in steps of 0.01, that minimizes errors on all its labels.

    Deviating from 0.5 costs ``penalty`` errors per unit, which regularizes languages with few labels.
    Ties go to the lower threshold.
    """
    histograms = (
        scores.filter("lang IS NOT NULL")
        .select("doc_id", "lang", floor(col("score") * THRESHOLD_STEPS).alias("step"))
        .join(_deduplicate_labels(labels), "doc_id")
        .groupBy("lang", "step", "toxic")
        .count()
        .groupBy("lang")
        .agg(collect_list(struct("step", "toxic", "count")).alias("bars"))
    )

    def evaluate_threshold(step: Column) -> Column:
        misclassified = F.filter(
            "bars", lambda bucket: (bucket["step"] >= step) != (bucket["toxic"] == 1)
        )
        errors = aggregate(
            misclassified, lit(0.0), lambda acc, bucket: acc + bucket["count"]
        )
        threshold = step / THRESHOLD_STEPS
        cost = errors + penalty * F.abs(threshold - DEFAULT_THRESHOLD)
        return struct(cost.alias("cost"), threshold.alias("threshold"))

    best = array_min(
        transform(sequence(lit(1), lit(THRESHOLD_STEPS - 1)), evaluate_threshold)
    )
    return histograms.select("lang", best["threshold"].alias("threshold"))


def hash_words_to_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of each word and the offsets that delimit each text's words."""
    words = TokenizedTexts.of(texts, STRIP_PUNCTUATION_TABLE)
    return (words.hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), words.bounds


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    return valid_labels.groupBy("doc_id").agg(
        F.max((col("toxic").cast("int") > 0).cast("int")).alias("toxic")
    )


def _draw_sample(
    documents: DataFrame, labels: DataFrame, rows_per_class: int, bytes_per_class: int
) -> DataFrame:
    """Return a stratified sample's ids, text hashes, labels and weights (distinct texts per sampled row)."""
    size = coalesce(octet_length("text"), lit(0))
    candidates, class_counts = materialize_with_metrics(
        documents.select(
            "doc_id", xxhash64("text").alias("text_hash"), size.alias("size")
        )
        .join(_deduplicate_labels(labels), "doc_id")
        .groupBy("text_hash", "size")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")),
        clean=count_if(col("toxic") == 0),
        toxic=count_if(col("toxic") == 1),
    )
    samples = []
    for label, class_count in enumerate(class_counts.values()):
        eligible = candidates.filter(
            (col("toxic") == label) & (col("size") <= bytes_per_class)
        )
        sample = eligible.orderBy("text_hash").limit(rows_per_class).toArrow()
        sample = sample.filter(np.cumsum(sample["size"].to_numpy()) <= bytes_per_class)
        samples.append(
            sample.append_column(
                "stands_for", [np.full(len(sample), class_count / max(1, len(sample)))]
            )
        )
    drop_materialized(candidates)
    return documents.sparkSession.createDataFrame(pa.concat_tables(samples))
