"""Document quality filtering by outlier detection per language and source, in pure Spark SQL."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from claimloom.llm.robust_distance import RobustDistance
from claimloom.llm.words import NON_WHITESPACE_PATTERN, split_words
from claimloom.scratch import materialize

METADATA_COLUMNS = ("doc_id", "lang", "source")
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3
# Maps each feature expression to its minimum meaningful standard deviation. Sizes use a log
# transform and rates a square-root transform to stabilise their variance.
FEATURES = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.02,
    "sqrt(n_dup_lines / n_lines)": 0.12,
    "sqrt(n_repeat_words / n_words)": 0.12,
}


def compute_text_statistics(
    documents: DataFrame, passthrough_columns: Sequence[str] = METADATA_COLUMNS
) -> DataFrame:
    """Return each row's ``passthrough_columns`` and counts over its full text (all 0 for null text).

    Words are split on ASCII whitespace. The counts are n_words, word_chars (code points in words),
    n_symbols, n_lines (non-blank lines), n_dup_lines (duplicates of an earlier non-blank line) and
    n_repeat_words (words covered by a trigram that occurs more than once in the text).
    """
    text = coalesce("text", lit(""))
    tokenized_df = documents.select(
        *passthrough_columns,
        split_words(text).alias("words"),
        F.filter(
            split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
        ).alias("lines"),
        regexp_count(text, lit(SYMBOL_PATTERN)).alias("n_symbols"),
    )
    count_exprs = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("n_symbols"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": col("n_repeat_words"),
    }
    return _with_repeat_words(tokenized_df).select(
        *passthrough_columns,
        *(expr.cast("long").alias(name) for name, expr in count_exprs.items()),
    )


def evaluate_quality(
    documents: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    coverage: float = 0.9999,
    support: float = 0.75,
) -> DataFrame:
    """Return the ``compute_text_statistics`` output plus base_failed, distance and kept.

    A document fails the base rules if it has no words, fewer than ``min_words``, or more than
    ``max_repeat_percent`` repeated words. The rest are compared with the densest ``support`` fraction
    of their (lang, source) group, and kept if their robust Mahalanobis distance is within the
    ``coverage`` quantile for normally distributed data. A document exactly at a threshold is kept.

    Returns one row per input row (doc_id, text, lang, source; other columns are ignored), including null
    and duplicate ids. Texts are deduplicated within each group before fitting, so that duplicates cannot
    bias the estimate. A null language or source is a separate group value. Null and empty texts fail
    the base rules, and documents that fail them have a null distance.
    """
    too_short = col("n_words") < max(1, min_words)
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    hashed_stats_df = compute_text_statistics(
        documents.withColumn("text_hash", xxhash64("text")),
        (*METADATA_COLUMNS, "text_hash"),
    )
    stats_df = materialize(hashed_stats_df).withColumn(
        "base_failed", too_short | too_repetitive
    )
    features_df = stats_df.selectExpr(
        "*",
        "struct(lang, source) AS group",
        *(
            f"IF(base_failed, NULL, {feature}) AS x{i}"
            for i, feature in enumerate(FEATURES)
        ),
    )
    estimator = RobustDistance(list(FEATURES.values()), support)
    feature_columns = (f"x{i}" for i in range(len(FEATURES)))
    deduplicated_df = (
        features_df.filter("NOT base_failed")
        .select("group", "text_hash", *feature_columns)
        .distinct()
    )
    distances_df = estimator.distances(features_df, estimator.fit(deduplicated_df))
    is_inlier = coalesce(col("distance") <= estimator.cutoff(coverage), lit(False))
    return distances_df.select(
        *stats_df.columns, "distance", is_inlier.alias("kept")
    ).drop("text_hash")


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add n_repeat_words, finding duplicate n-grams by sorting them within each row.

    The first pass sorts integers that pack an n-gram's hash (high bits) and position (low bits). Only
    the few candidates with a duplicate hash are then sorted and compared by their text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get("words", start + offset) for offset in range(REPEAT_WINDOW)]

    def pack_ngram(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    placeholders = array_repeat(lit(0), size("words") - REPEAT_WINDOW + 1)
    candidates = _filter_duplicate_keys("hashed", lambda packed: shiftright(packed, 32))
    duplicates = _filter_duplicate_keys("suspects", lambda ngram: ngram["words"])
    word_positions = transform(
        duplicates, lambda ngram: sequence(ngram.start, ngram.start + REPEAT_WINDOW - 1)
    )
    return (
        df.withColumn("hashed", sort_array(transform(placeholders, pack_ngram)))
        .withColumn("suspects", sort_array(transform(candidates, unpack_ngram)))
        .withColumn("n_repeat_words", size(array_distinct(flatten(word_positions))))
    )


def _filter_duplicate_keys(
    sorted_column: str, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array column whose key occurs more than once."""

    def is_duplicate(item: Column, index: Column) -> Column:
        return (key(item) == key(get(sorted_column, index - 1))) | (
            key(item) == key(get(sorted_column, index + 1))
        )

    return F.filter(sorted_column, is_duplicate)
