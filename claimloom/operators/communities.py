"""Modularity-based community detection using the parallel Louvain method.

See Blondel et al. (2008), and Lu, Halappanavar and Kalyanaraman (2015) for the parallel variant.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, struct, when, xxhash64

from claimloom.operators.components import symmetrize_edges, relabel
from claimloom.operators.lookup import Lookup
from claimloom.scratch import (
    checkpoint,
    materialize,
    materialize_with_metrics,
    drop_materialized,
)

# When simultaneous moves cancel out, subsample the nodes allowed to move, down to one in this many.
MAX_SUBSAMPLING = 8


def find_communities(edges: DataFrame, min_gain: float = 1e-3) -> DataFrame:
    """Detect communities in an undirected graph with one (src, dst, weight) row per edge.

    Returns node, community (its smallest node ID), community_size and inside_share, the fraction of
    the node's edge weight within its community. Alternates local moving with aggregating each
    community into a single node, for as long as modularity improves by ``min_gain``.
    """
    symmetric_edges, metrics = materialize_with_metrics(
        symmetrize_edges(edges, "weight"), total=F.sum("weight")
    )
    labelled_edges = symmetric_edges.select(
        "*", col("src").alias("home"), col("dst").alias("away")
    )
    graph = symmetric_edges
    while metrics["total"] and (
        labels := _run_local_moving(graph, float(metrics["total"]), min_gain)
    ):
        labelled_edges = relabel(labelled_edges, labels, "home", "away")
        contracted = relabel(graph, labels, "src", "dst")
        previous = graph
        graph = materialize(
            contracted.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
        )
        if previous is not symmetric_edges:
            drop_materialized(previous)

    inside_share = expr("sum(if(home = away, weight, 0)) / sum(weight)").alias(
        "inside_share"
    )
    nodes = materialize(
        labelled_edges.groupBy(col("src").alias("node"), "home").agg(inside_share)
    )
    drop_materialized(symmetric_edges, graph)
    communities = nodes.groupBy("home").agg(
        F.min("node").alias("community"), F.count("*").alias("community_size")
    )
    return Lookup.of(communities).join(nodes, "home").drop("home")


def _run_local_moving(
    graph: DataFrame, total_weight: float, min_gain: float
) -> Lookup | None:
    """Return each node's label once local moving converges, or None if modularity did not improve."""
    degrees = graph.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    initial_state = Lookup.of(
        degrees.selectExpr("node", "degree", "node AS label", "degree AS volume")
    )
    state, subsampling = initial_state, 1
    proposals, metrics = _propose_moves(graph, state, total_weight)
    for iteration in count():
        if (
            metrics["promised"] < min_gain * subsampling
            or subsampling > MAX_SUBSAMPLING
        ):
            break
        is_sampled = pmod(xxhash64("node", lit(iteration)), lit(subsampling)) == 0
        label = when(is_sampled, col("wish")).otherwise(col("label"))
        assignments = proposals.select("node", "degree", label.alias("label"))
        volumes = assignments.groupBy("label").agg(F.sum("degree").alias("volume"))
        trial_state = initial_state.bounding(
            checkpoint(initial_state.bounding(volumes).join(assignments, "label"))
        )
        trial_proposals, trial_metrics = _propose_moves(
            graph, trial_state, total_weight
        )
        gain = trial_metrics["modularity"] - metrics["modularity"]
        drop_materialized(proposals if gain > 0 else trial_proposals)
        if gain > 0:
            state = trial_state
            proposals = trial_proposals
            metrics = trial_metrics
        if gain < min_gain:
            subsampling *= 2
    drop_materialized(proposals)
    return None if state is initial_state else state.select("node", "label")


def _propose_moves(
    graph: DataFrame, state: Lookup, total_weight: float
) -> tuple[DataFrame, dict]:
    """Return each node's best community, plus the current modularity and the estimated gain from moving.

    To stop two singleton communities from swapping labels, only the one with the smaller
    (degree, label) may join the other.
    """
    self_loops = state.table.selectExpr("node AS src", "node AS dst", "0 AS weight")
    targets = state.select(
        col("node").alias("dst"),
        col("label").alias("target"),
        col("volume").alias("target_volume"),
        expr("volume = degree").alias("is_lone"),
    )
    community_weights = (
        targets.join(graph.unionByName(self_loops), "dst")
        .groupBy(col("src").alias("node"), "target", "target_volume", "is_lone")
        .agg(
            F.sum("weight").alias("tie"),
            expr("sum(if(src = dst, weight, 0))").alias("loop"),
        )
    )
    is_current = col("target") == col("label")
    degree_share = col("degree") / total_weight
    volume_without_node = col("target_volume") - when(
        is_current, col("degree")
    ).otherwise(0)
    move_score = col("tie") - col("loop") - degree_share * volume_without_node
    would_swap = expr(
        "is_lone AND volume = degree AND (target_volume, target) < (degree, label)"
    )
    proposals = (
        state.join(community_weights, "node")
        .filter(~would_swap)
        .groupBy("node", "degree", "label")
        .agg(
            F.max(struct(move_score, is_current, "target"))["target"].alias("wish"),
            (F.max(move_score) - F.max(when(is_current, move_score))).alias("gain"),
            F.max(when(is_current, col("tie") - degree_share * col("volume"))).alias(
                "cohesion"
            ),
        )
    )
    return materialize_with_metrics(
        proposals,
        modularity=F.sum("cohesion") / total_weight,
        promised=2 * F.sum("gain") / total_weight,
    )
