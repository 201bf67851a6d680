"""Detect benchmark contamination in documents with a prefix-filtered set join, in pure Spark SQL.

A benchmark window is a set of positional shingles. A document span that contains enough of them must
contain one of the rarest few, known as the window's prefix (Chaudhuri, Ganti and Kaushik, 2006).
Only prefixes are indexed, and the corpus is scanned once, without shuffling its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    ceil,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from claimloom.llm.words import WORD_PATTERN, lower_ascii, split_words
from claimloom.operators.lookup import Lookup
from claimloom.scratch import compute_metrics

# Every document also probes this shingle, whose index entry has no window. This keeps clean documents
# in the join output and avoids a second pass to count their words.
SENTINEL_SHINGLE = 0


def find_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle_size: int = 3,
    min_containment: float = 1.0,
) -> DataFrame:
    """Find the spans of ``documents`` (doc_id, text) that match windows of ``benchmark`` (item_id, text).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. A window is
    ``window`` consecutive words of an item, or all of a shorter item. It matches a span of equal length
    that has at least ``min_containment`` of its shingles at the same offsets; 1 requires an exact match.

    Returns doc_id, n_words, spans (merged ranges of matched word positions, end exclusive), n_hit,
    item_ids (distinct and sorted) and contaminated. Null or empty texts are clean, as are all texts if
    the benchmark is empty. Texts are never truncated, and other columns are ignored. Duplicate rows in
    either table count once. A null doc_id is passed through; an item with a null id still matches but
    is omitted from item_ids. Ties in shingle frequency do not affect the result.
    """
    if not (window >= 1 and shingle_size >= 1 and 0 < min_containment <= 1):
        raise ValueError(
            "windows and shingles have at least one word, and containment lies in (0, 1]"
        )
    index = Lookup.of(
        _build_prefix_index(
            _build_benchmark_windows(benchmark, window), shingle_size, min_containment
        )
    )
    widths = compute_metrics(index.table, widths=collect_set("width"))["widths"]

    # Bound the context on each probe row to limit shuffle size if the index is too large to broadcast.
    context_start = greatest(col("position") - window, lit(0))
    probes = index.prefilter(
        _explode_document_shingles(documents, sorted(widths)), ["shingle"]
    ).select(
        "doc_id",
        "text_hash",
        "shingle",
        "position",
        size("words").cast("long").alias("n_words"),
        context_start.alias("context_start"),
        F.slice("words", context_start + 1, 2 * window).alias("context"),
    )
    start = col("position") - col("offset")
    length = size("window")
    in_bounds = (
        col("window").isNotNull() & (start >= 0) & (start + length <= col("n_words"))
    )
    is_match = when(
        in_bounds,
        _count_matching_shingles(start - col("context_start")) >= col("needed"),
    )
    matches = (
        index.join(probes, "shingle")
        .withColumn("occurs", is_match)
        .groupBy("doc_id", "text_hash", "n_words")
        .agg(
            collect_set(when(col("occurs"), _make_span(start, start + length))).alias(
                "spans"
            ),
            collect_set(when(col("occurs"), col("item_ids"))).alias("item_ids"),
        )
    )
    hit_positions = flatten(
        transform("spans", lambda span: sequence(span.start, span.end - 1))
    )
    return matches.withColumn("hit", sort_array(array_distinct(hit_positions))).select(
        "doc_id",
        "n_words",
        _positions_to_spans("hit").alias("spans"),
        size("hit").cast("long").alias("n_hit"),
        sort_array(array_distinct(flatten("item_ids"))).alias("item_ids"),
        (size("hit") > 0).alias("contaminated"),
    )


def _tokenize_text() -> Column:
    return split_words(lower_ascii(col("text")), WORD_PATTERN).alias("words")


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct window, as an array of words, with the ids of the items containing it."""
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    return (
        benchmark.select("item_id", _tokenize_text())
        .filter(size("words") > 0)
        .withColumn("start", explode(starts))
        .groupBy(F.slice("words", col("start"), window).alias("window"))
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )


def _build_prefix_index(
    windows: DataFrame, shingle_size: int, min_containment: float
) -> DataFrame:
    """Build an index with one row per window and prefix shingle, plus a sentinel row.

    Shingles are ranked by their frequency across windows, which determines the cost of a probe. Ties go
    to the longer shingle, because long words are rare in any corpus.
    """
    shingle_count = size("window") - col("width") + 1
    hashes_by_width = [
        _hash_shingle("window", col("offset"), width)
        for width in range(1, shingle_size + 1)
    ]
    shingles = (
        windows.withColumn("width", least(size("window"), lit(shingle_size)))
        .withColumn("needed", ceil(F.round(shingle_count * min_containment, 9)))
        .withColumn("offset", explode(sequence(lit(0), shingle_count - 1)))
        .withColumn("shingle", get(array(*hashes_by_width), col("width") - 1))
    )
    char_count = F.length(
        array_join(F.slice("window", col("offset") + 1, col("width")), "")
    )
    by_frequency = Window.partitionBy("window").orderBy(
        "count", char_count.desc(), "shingle", "offset"
    )
    prefixes = (
        shingles.join(shingles.groupBy("shingle").count(), "shingle")
        .withColumn("rank", row_number().over(by_frequency))
        .filter(col("rank") <= shingle_count - col("needed") + 1)
        .drop("count", "rank")
    )
    sentinel = windows.sparkSession.range(
        SENTINEL_SHINGLE, SENTINEL_SHINGLE + 1, numPartitions=1
    ).toDF("shingle")
    return prefixes.unionByName(sentinel, allowMissingColumns=True)


def _explode_document_shingles(documents: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per word position and shingle width, plus the sentinel shingle at position -1."""
    position = col("position")
    shingles = [
        when(position < 0, lit(SENTINEL_SHINGLE)).otherwise(
            _hash_shingle("words", position, width)
        )
        for width in widths or [1]
    ]
    return (
        documents.select(
            "doc_id", xxhash64("text").alias("text_hash"), _tokenize_text()
        )
        .withColumn("position", explode(sequence(lit(-1), size("words") - 1)))
        .withColumn(
            "shingle", explode(array(*shingles)) if len(shingles) > 1 else shingles[0]
        )
    )


def _hash_shingle(words_col: str, position: Column, width: int) -> Column:
    return xxhash64(*(get(words_col, position + offset) for offset in range(width)))


def _count_matching_shingles(start_in_context: Column) -> Column:
    """Count the window's shingles found at the same offsets in the span, comparing words rather than hashes."""

    def matches_at(position: Column) -> Column:
        width = col("width")
        return F.slice("context", start_in_context + position, width) == F.slice(
            "window", position, width
        )

    return size(
        F.filter(sequence(lit(1), size("window") - col("width") + 1), matches_at)
    )


def _make_span(start: Column, end: Column) -> Column:
    return struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def _positions_to_spans(positions_col: str) -> Column:
    """Merge consecutive positions in a sorted array column into spans."""
    run_starts = F.filter(
        positions_col,
        lambda position, i: ~get(positions_col, i - 1).eqNullSafe(position - 1),
    )
    run_ends = F.filter(
        positions_col,
        lambda position, i: ~get(positions_col, i + 1).eqNullSafe(position + 1),
    )
    return zip_with(
        run_starts, run_ends, lambda first, last: _make_span(first, last + 1)
    )
