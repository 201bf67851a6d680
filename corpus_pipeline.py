"""Corpus pipeline: toxicity filtering, near-duplicate and substring deduplication, decontamination, tokenization.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` holds the ``labels`` and ``benchmark`` tables.
All but the last preserve the columns of ``docs``, including any extra ones. Empty input produces empty
output, long texts are not truncated, and no stage drops a row for having null or empty text. Filters
reject documents by doc_id, so they keep rows with a null doc_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, min_by, struct

from claimloom.functions.columns import get_quoted_columns
from claimloom.llm.decontamination import find_benchmark_overlap
from claimloom.llm.jaccard import find_similarity_components
from claimloom.llm.shingles import Similarity
from claimloom.llm.substrings import deduplicate_passages
from claimloom.llm.tables import read_table
from claimloom.llm.tokenizer import PieceTokenizer
from claimloom.llm.toxicity import classify_toxicity
from claimloom.operators.lookup import Lookup
from claimloom.scratch import materialize, drop_materialized


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of documents whose toxicity score is at or above their language's threshold."""
    predictions = classify_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return _drop_rejected(docs, predictions.filter("rejected"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest doc_id in each connected component of near-duplicates.

    Similarity is Jaccard over 5-word shingles, with a threshold of 0.8. If several rows share the
    smallest id, keep the one whose text sorts first.
    """
    components = find_similarity_components(
        docs, Similarity(shingle_words=5, threshold=0.8)
    )
    canonical_docs = _drop_rejected(docs, components.filter("doc_id != component_id"))
    duplicate_ids = (
        components.filter("doc_id = component_id")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
    )
    if duplicate_ids.isEmpty():
        return canonical_docs
    rows_by_id = (
        Lookup.of(duplicate_ids.select("doc_id"))
        .join(canonical_docs, "doc_id", "left_semi")
        .groupBy("doc_id")
    )
    first_row = min_by(struct(*get_quoted_columns(docs)), struct("text")).alias("row")
    return _drop_rejected(canonical_docs, duplicate_ids).union(
        rows_by_id.agg(first_row).select("row.*")
    )


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all occurrences of repeated passages of 35 words or more, dropping any document this empties."""
    deduplicated_docs = deduplicate_passages(docs, window=35)
    if "n_chars" not in docs.columns:
        return deduplicated_docs
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    return deduplicated_docs.withColumn("n_chars", coalesce(text_length, "n_chars"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item or contain a shorter item in full."""
    overlap = find_benchmark_overlap(
        docs, read_table(spark, sf_dir, "benchmark"), window=10
    )
    return _drop_rejected(docs, overlap.filter("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece token ids, verified by a round-trip decode."""
    return PieceTokenizer.from_file().encode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeats),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    for stage in filter_stages:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir), free_shuffles=True)
        drop_materialized(previous_docs)
    return final_stage(spark, docs, sf_dir)


def _drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return (
        Lookup.of(rejected.select("doc_id"))
        .join(docs, "doc_id", "left_anti")
        .select(*get_quoted_columns(docs))
    )
