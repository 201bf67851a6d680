"""K-means segmentation of patients by condition mix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    map_from_arrays,
    map_from_entries,
    map_keys,
    max_by,
    struct,
    when,
)

from claimloom.cohorts.code_sets import get_code_set_events
from claimloom.plans.population import Population
from claimloom.scratch import materialize, materialize_with_metrics
from claimloom.session import run_concurrently
from claimloom.sources.store import TableStore

SEGMENTS_TABLE = "segment_means"
KMEANS_RESTARTS = 3
# Clustering has converged when at most this fraction of patients is closer to another centroid.
REASSIGNMENT_TOLERANCE = 0.01
DISTANCE_EPSILON = 1e-9


def compute_condition_mix(events: DataFrame) -> DataFrame:
    """Return each patient's ``mix``: a map from code set name to its share of the patient's claim days."""
    day_counts = (
        events.filter("claim_date IS NOT NULL")
        .groupBy("patient_id", "set_name")
        .agg(count_distinct("claim_date").alias("days"))
    )
    share = col("days") / F.sum("days").over(Window.partitionBy("patient_id"))
    entries = collect_list(struct("set_name", "share"))
    return (
        day_counts.withColumn("share", share)
        .groupBy("patient_id")
        .agg(map_from_entries(entries).alias("mix"))
    )


def segment_patients(
    mixes: DataFrame, store: TableStore, num_segments: int = 8
) -> DataFrame:
    """Return each patient's segment and centroid distance, and save the segment sizes and centroids."""
    mixes = materialize(mixes)
    keys = mixes.select(explode(map_keys("mix")).alias("name"))
    set_names = sorted(keys.select(collect_set("name")).first()[0])
    shares = array(*(coalesce(col("mix")[name], lit(0.0)) for name in set_names))
    points = mixes.select("patient_id", shares.cast("array<double>").alias("point"))
    if set_names:
        assignments = _refine_clusters(
            _run_kmeans_with_restarts(points, num_segments),
            len(set_names),
            num_segments,
        )
    else:
        assignments = points.withColumns({"segment": lit(0), "distance": lit(0.0)})
    mean_mix = map_from_arrays(lit(set_names).cast("array<string>"), "mean")
    store.write(
        SEGMENTS_TABLE,
        _compute_centroids(assignments, len(set_names)).withColumn("mean", mean_mix),
    )
    return assignments.select("patient_id", "segment", "distance")


def _run_kmeans_with_restarts(points: DataFrame, num_segments: int) -> DataFrame:
    features_df = points.withColumn("features", array_to_vector("point"))

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, tol=5e-3, predictionCol="segment").fit(
            features_df
        )

    models = run_concurrently(points.sparkSession, fit, range(KMEANS_RESTARTS))
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def _refine_clusters(
    assignments: DataFrame, dimensions: int, num_segments: int
) -> DataFrame:
    """Add ``distance``, continuing k-means if it stopped early or left a cluster empty.

    An empty cluster is reseeded with the patient farthest from their centroid.
    """
    while True:
        centroids = {
            row["segment"]: row["mean"]
            for row in _compute_centroids(assignments, dimensions).collect()
        }
        distances = array(
            *(_distance(centroids.get(segment)) for segment in range(num_segments))
        )
        min_distance = array_min("distances")
        assignments, metrics = materialize_with_metrics(
            assignments.withColumn("distances", distances).withColumn(
                "distance", expr("distances[segment]")
            ),
            unsettled=avg(
                (min_distance < col("distance") - DISTANCE_EPSILON).cast("int")
            ),
            worst_distance=F.max("distance"),
            worst_point=max_by("point", "distance"),
        )
        empty_segments = [
            segment for segment in range(num_segments) if segment not in centroids
        ]
        if empty_segments and metrics["worst_distance"] > DISTANCE_EPSILON:
            is_farthest = _distance(metrics["worst_point"]) <= DISTANCE_EPSILON
            segment = when(is_farthest, empty_segments[0]).otherwise(col("segment"))
        elif metrics["unsettled"] > REASSIGNMENT_TOLERANCE:
            segment = (array_position("distances", min_distance) - 1).cast("int")
        else:
            return assignments
        assignments = assignments.withColumn("segment", segment)


def _compute_centroids(assignments: DataFrame, dimensions: int) -> DataFrame:
    averages = ", ".join(f"avg(point[{index}])" for index in range(dimensions))
    centroid = expr(f"array({averages})").cast("array<double>")
    return assignments.groupBy("segment").agg(
        count("*").alias("size"), centroid.alias("mean")
    )


def _distance(centroid: Sequence[float] | None) -> Column:
    if centroid is None:
        return lit(None).cast("double")
    values = ", ".join(f"{value:.17e}" for value in centroid)
    squared_diffs = f"zip_with(point, array({values}), (a, b) -> (a - b) * (a - b))"
    return expr(
        f"sqrt(aggregate({squared_diffs}, 0d, (total, square) -> total + square))"
    )


def patient_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    saved_dir: str | None = None,
) -> DataFrame:
    """Cluster all patients into eight segments by the distribution of their care days across other conditions."""
    population = Population.from_folder(spark, data_dir, saved_dir)
    # Include every row of a condition code set, even if some rows have a different role.
    conditions = population.code_sets().join(
        population.code_sets("condition"), "set_name", "left_semi"
    )
    events = get_code_set_events(population, conditions)
    return segment_patients(
        compute_condition_mix(events), TableStore(spark, output_dir)
    )
