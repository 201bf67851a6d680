"""Jobs that run the corpus operators with production parameters on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, lit, sha2, size, sort_array

from claimloom.llm.decontamination import find_benchmark_overlap
from claimloom.llm.jaccard import find_similarity_components
from claimloom.llm.language_id import LanguageIdentifier
from claimloom.llm.language_model import LanguageModel
from claimloom.llm.quality import evaluate_quality
from claimloom.llm.sharding import SlotMapStore, build_shard_manifest
from claimloom.llm.shingles import Similarity
from claimloom.llm.substrings import remove_repeated_passages
from claimloom.llm.tables import in_fold, read_table
from claimloom.llm.tokenizer import PieceTokenizer
from claimloom.llm.toxicity import DEFAULT_THRESHOLD, classify_toxicity


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply its language's threshold, holding out 20% of the labels."""
    is_held_out = in_fold(0, 5)
    train_labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out)
    return classify_toxicity(
        read_table(spark, data_dir, "documents"), train_labels_df
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def document_shards(
    spark: SparkSession, data_dir: str, map_dir: str | None = None
) -> DataFrame:
    """Assign each document a position (``slot``) in one of 8 byte-balanced shards, using the map in ``map_dir``."""
    documents = read_table(spark, data_dir, "documents")
    slot_map = SlotMapStore(spark, map_dir).balance(documents, shards=8)
    return build_shard_manifest(documents, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under a bigram model and a unigram baseline, holding out 20%."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(1, 5)
    model = LanguageModel.learn(documents.filter(~is_held_out))
    return model.score_beside_baseline(documents, was_learned=~is_held_out).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.smoothing.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, holding out 25% of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 4)
    predictions_df = LanguageIdentifier.learn(documents.filter(~is_held_out)).identify(
        documents
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate 35-word windows, and hash the remaining text."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=35, keep_layout=False
    )
    digest = sha2(coalesce("text", lit("")), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-word windows matching the benchmark, and hash the matched item ids."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_benchmark_overlap(documents, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def piece_encoding(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to the original text."""
    return PieceTokenizer.from_file(model_file).encode(
        read_table(spark, data_dir, "documents")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality filter for its language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = evaluate_quality(read_table(spark, data_dir, "documents"))
    return quality_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "distance"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a Jaccard similarity threshold of 0.85."""
    documents = read_table(spark, data_dir, "documents")
    return find_similarity_components(
        documents, Similarity(shingle_words=4, threshold=0.85)
    )


JOBS = {
    job.__name__: job
    for job in (
        toxicity_scores,
        document_shards,
        language_model_scores,
        document_languages,
        repeated_passages,
        benchmark_contamination,
        piece_encoding,
        quality_verdicts,
        near_duplicate_groups,
    )
}
