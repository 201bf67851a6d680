"""Learn code embeddings from patients' code sequences and suggest codes missing from a code list.

Each code is represented by its positive pointwise mutual information (PPMI) with the codes billed near it.
These features are hashed to a fixed width and reduced to their principal components (Levy and Goldberg,
2014). Unlike skip-gram training, which loses quality when distributed over many tasks, this needs only sums.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    log,
    pmod,
    row_number,
    signum,
    sqrt,
    struct,
    when,
    xxhash64,
    year,
    zip_with,
)

from claimloom.functions.codes import CODE_KEY, DIAGNOSIS
from claimloom.operators.components import symmetrize_edges
from claimloom.operators.lookup import Lookup, heavy_keys
from claimloom.operators.projection import project_onto_principal_components
from claimloom.operators.spreading import spread
from claimloom.plans.population import Population
from claimloom.scratch import compute_metrics, materialize
from claimloom.sources.store import TableStore

VECTORS_TABLE = "code_vectors"
NEIGHBOURS = 5
HASH_DIMENSIONS = 1024
# A code with this many occurrences has its similarity halved when ranking suggestions.
SHRINKAGE_PSEUDOCOUNT = 3


def learn_vectors(codes: DataFrame, dimensions: int = 96) -> DataFrame:
    """Return code_type, code, ``occurrences`` (patient days) and a unit-length ``vector`` for every code."""
    billed_codes = codes.select(
        xxhash64("patient_id").alias("patient"), "claim_date", *CODE_KEY
    )
    events = materialize(spread(billed_codes, "patient", "claim_date").distinct())
    events = events.withColumn("word", xxhash64(*CODE_KEY))
    vocabulary = Lookup.of(
        events.groupBy("word", *CODE_KEY).agg(count("*").alias("occurrences"))
    )
    features = _build_ppmi_features(
        count_cooccurrences(events.filter("claim_date IS NOT NULL")), vocabulary
    )
    vectors = project_onto_principal_components(
        materialize(features), HASH_DIMENSIONS, dimensions
    )
    return vocabulary.join(vectors, "word").select(*CODE_KEY, "occurrences", "vector")


def count_cooccurrences(events: DataFrame) -> DataFrame:
    """Count how often two words (src < dst) share a context window in a patient's history.

    Same-day events are ordered by hash. To limit skew, a history too long for one task is partitioned
    by year, and each year is sorted separately. The few events at both ends of each year are then sorted
    again to find pairs that cross a year boundary. Rows are repartitioned by word before counting, so
    each task aggregates only its share of all pairs.
    """
    order = ["claim_date", xxhash64("patient", "claim_date", "word")]
    by_part, by_patient = (
        Window.partitionBy(*key).orderBy(*order)
        for key in (["patient", "part"], ["patient"])
    )

    def get_next_values(column: Column | str, window: WindowSpec) -> Column:
        return array(
            *(lead(column, offset + 1).over(window) for offset in range(NEIGHBOURS))
        )

    def add_next_words(df: DataFrame) -> DataFrame:
        return spread(df, "patient", "part").withColumn(
            "next", get_next_values("word", by_part)
        )

    skewed_keys = broadcast(
        heavy_keys(events, ["patient"]).toDF("long_history", "salts")
    )
    parts = events.join(
        skewed_keys, xxhash64("patient") == col("long_history"), "left"
    ).select(
        "patient",
        "claim_date",
        "word",
        when(isnotnull("salts"), year("claim_date")).alias("part"),
    )
    yearly_events = add_next_words(parts.filter("part IS NOT NULL")).withColumn(
        "place", row_number().over(by_part)
    )
    boundary_events = yearly_events.filter(
        (col("place") <= NEIGHBOURS) | get("next", NEIGHBOURS - 1).isNull()
    )
    cross_part = (
        boundary_events.withColumn(
            "next", get_next_values(struct("word", "part"), by_patient)
        )
        .select("word", "part", explode("next").alias("other"))
        .filter("part != other.part")
        .select("word", "other.word")
    )
    same_part = spread(add_next_words(parts).select("word", "next"), "word").select(
        "word", explode("next").alias("other")
    )
    pairs = same_part.union(cross_part).filter("word != other")
    return pairs.groupBy(
        least("word", "other").alias("src"), greatest("word", "other").alias("dst")
    ).count()


def _build_ppmi_features(pairs: DataFrame, vocabulary: Lookup) -> DataFrame:
    """Return each word's hashed PPMI with all other words as sparse (place, value) entries.

    Counts are discounted by their standard error. Each word also gets a small entry for itself, so that
    a word with no co-occurrences still has a vector.
    """
    total = compute_metrics(vocabulary.table, all=F.sum("occurrences"))["all"] or 1
    contexts = vocabulary.select(
        col("word").alias("dst"), (col("occurrences") / total).alias("usual")
    )
    expected = F.sum("count").over(Window.partitionBy("src")) * col("usual")
    discounted_count = col("count") - sqrt("count")
    ppmi = (
        contexts.join(symmetrize_edges(pairs, "count"), "dst")
        .select(
            "src",
            "dst",
            log((discounted_count + 0.5) / (expected + 0.5)).alias("value"),
        )
        .filter("value > 0")
    )
    bucket = pmod("dst", lit(HASH_DIMENSIONS)).cast("int")
    sign = signum("dst")
    return (
        ppmi.union(vocabulary.table.select("word", "word", lit(0.01)))
        .groupBy(col("src").alias("word"), bucket.alias("place"))
        .agg(F.sum(sign * col("value")).alias("value"))
        .groupBy("word")
        .agg(collect_list(struct("place", "value")).alias("entries"))
    )


def suggest_codes(vectors: DataFrame, limit: int = 20) -> DataFrame:
    """Score and rank codes by cosine similarity to the listed minus the unlisted diagnosis centroid.

    ``vectors`` must have an ``is_listed`` column. ``list_similarity`` is null if no listed code has a
    vector, and ``suggestion_rank`` is set for the ``limit`` most similar unlisted diagnoses. Rare codes
    have noisy vectors, so their similarity is discounted when ranking.
    """
    components = vectors.filter(col("code_type") == DIAGNOSIS).selectExpr(
        "*", "posexplode(vector)"
    )
    listed_mean, unlisted_mean = (
        f"sum(col * {weight}) FILTER (WHERE {predicate}) / sum({weight}) FILTER (WHERE {predicate})"
        for weight, predicate in (
            ("sqrt(occurrences)", "is_listed"),
            ("occurrences", "NOT is_listed"),
        )
    )
    contrast = (
        components.groupBy("pos")
        .agg(expr(f"{listed_mean} - coalesce({unlisted_mean}, 0) AS gap"))
        .dropna()
    )
    centroid_diff = np.array([diff for _, diff in sorted(contrast.collect())])
    direction = lit(
        (centroid_diff / (np.linalg.norm(centroid_diff) or 1)).tolist()
    ).cast("array<double>")
    products = zip_with("vector", direction, lambda a, b: a * b)
    scored = vectors.withColumn(
        "list_similarity", aggregate(products, lit(0.0), lambda acc, x: acc + x)
    )
    shrinkage_factor = col("occurrences") / (col("occurrences") + SHRINKAGE_PSEUDOCOUNT)
    rank_order = [(shrinkage_factor * col("list_similarity")).desc(), "code"]
    suggestions = (
        scored.filter(
            (col("code_type") == DIAGNOSIS)
            & expr("NOT is_listed AND list_similarity > 0")
        )
        .orderBy(*rank_order)
        .limit(limit)
        .select(
            *CODE_KEY,
            row_number().over(Window.orderBy(*rank_order)).alias("suggestion_rank"),
        )
    )
    return scored.join(suggestions, CODE_KEY, "left")


def code_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    saved_dir: str | None = None,
) -> DataFrame:
    """Learn and save an embedding per code, and rank diagnoses that may be missing from the code list."""
    population = Population.from_folder(spark, data_dir, saved_dir)
    vectors = learn_vectors(population.codes())
    saved_vectors = TableStore(spark, output_dir).write(VECTORS_TABLE, vectors)
    return suggest_codes(population.mark_listed(saved_vectors))
